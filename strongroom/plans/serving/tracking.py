"""History that hubs, links and satellites do not store, derived directly from the extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
)

from strongroom.functions.hashing import to_canonical_text
from strongroom.functions.instants import OPEN_END, instant, timestamp_array
from strongroom.model import Link, Source
from strongroom.operators.frames import over
from strongroom.operators.records import (
    all_not_null,
    drop_null_keys,
    get_records_with_previous,
)
from strongroom.operators.staging import select_key_columns

WORD_BITS = 64


def build_link_effectivity(df: DataFrame, source: Source, link: Link) -> DataFrame:
    """Build validity intervals for a many-to-one link, with one row per continuous period under the same parent.

    A null foreign key closes the current interval without opening a new one. Absence from an extract has no effect.
    """
    foreign_keys = [
        column for column in source.key_of(link) if column not in source.key
    ]
    parent_changes = get_records_with_previous(df, source, foreign_keys).filter(
        "now IS DISTINCT FROM before"
    )
    intervals = parent_changes.select(
        *source.key,
        "now.*",
        "extract_ts",
        over("lead(extract_ts)", source.key, ["extract_ts"]).alias("ended_ts"),
    ).filter(all_not_null(foreign_keys))
    return select_key_columns(
        intervals,
        source,
        link,
        col("extract_ts").alias("valid_from"),
        coalesce("ended_ts", instant(OPEN_END)).alias("valid_to"),
        expr("ended_ts IS NULL AS is_current"),
    )


def build_key_tracking(
    df: DataFrame, source: Source, extract_times: Sequence[datetime]
) -> DataFrame:
    """Track when and how often each natural key was seen, how often it reappeared, and whether it is still present.

    The extracts that contain a key are encoded as a bitmap, which takes one aggregation and no sort.
    """
    extract_ts_array = timestamp_array(extract_times)
    word_indexes = range((len(extract_times) + 1) // WORD_BITS + 1)

    def bitmap_sql(position_expr: str, word_index: int) -> str:
        return f"bit_or(if(({position_expr}) DIV {WORD_BITS} = {word_index}, shiftleft(1L, int({position_expr}) % {WORD_BITS}), 0))"

    times_seen_sql = " + ".join(
        f"bit_count({bitmap_sql('place', i)})" for i in word_indexes
    )
    # Count runs of consecutive extracts: each run has exactly one set bit whose preceding bit is unset.
    run_count_sql = " + ".join(
        f"bit_count({bitmap_sql('place', i)} & ~{bitmap_sql('place + 1', i)})"
        for i in word_indexes
    )
    return (
        drop_null_keys(df, source)
        .withColumn("place", array_position(extract_ts_array, col("extract_ts")))
        .groupBy(*source.key)
        .agg(
            F.min("extract_ts").alias("first_seen"),
            F.max("extract_ts").alias("last_seen"),
            expr(f"bigint({times_seen_sql}) AS times_seen"),
            expr(f"bigint({run_count_sql} - 1) AS times_returned"),
            (F.max("extract_ts") == array_max(extract_ts_array)).alias("is_present"),
        )
    )


def build_change_log(df: DataFrame, source: Source) -> DataFrame:
    """Build an audit trail with one row for each column that differs between consecutive records of a key."""

    def diff_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            to_canonical_text(f"before.{column}", source.columns[column]).alias(
                "old_value"
            ),
            to_canonical_text(f"now.{column}", source.columns[column]).alias(
                "new_value"
            ),
            expr(f"before.{column} IS DISTINCT FROM now.{column} AS differs"),
        )

    return (
        get_records_with_previous(df, source, source.values)
        .filter("before_ts IS NOT NULL AND now IS DISTINCT FROM before")
        .select(
            *source.key,
            col("extract_ts").alias("changed_ts"),
            inline(array(*map(diff_column, source.values))),
        )
        .filter("differs")
        .drop("differs")
    )
