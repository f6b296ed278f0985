"""Filtering and deduplication of source records.

A source may deliver a row twice, correct it within one extract, or leave its key null.
Deduplication keeps the highest-precedence row for each key and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, struct

from strongroom.functions.instants import entries_in_range
from strongroom.model import Source
from strongroom.operators.frames import first_per_group, over
from strongroom.operators.skew import build_hot_key_predicate


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where none of the columns is null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_null_keys(df: DataFrame, source: Source) -> DataFrame:
    """Drop rows with a null in any natural key column."""
    return df.filter(all_not_null(source.key))


def get_null_key_rows(df: DataFrame, source: Source) -> DataFrame:
    """Return the rows that cannot be loaded because part of their natural key is null."""
    return df.filter(~all_not_null(source.key))


def deduplicate_records(df: DataFrame, source: Source) -> DataFrame:
    """Keep the highest-precedence row for each non-null key and timestamp."""
    return first_per_group(
        drop_null_keys(df, source),
        [*source.key, source.envelope.time],
        source.precedence,
    )


def thinned(df: DataFrame, source: Source) -> DataFrame:
    """Drop null keys from an extract table and deduplicate only its hot keys.

    Deduplication leaves at most one row per key and extract, so the result can be shuffled by key without
    overloading a task. Detecting the hot keys costs a scan of the key columns, whereas deduplicating all
    keys would cost an extra shuffle of full rows.
    """
    df = drop_null_keys(df, source)
    is_hot = build_hot_key_predicate(df, source.key)
    if is_hot is None:
        return df
    return df.filter(~is_hot).unionByName(
        deduplicate_records(df.filter(is_hot), source)
    )


def deduplicate_sorted(
    df: DataFrame, source: Source, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Deduplicate the output of ``thinned``, leaving it sorted for subsequent windows over the key."""
    previous_time = over(f"lag({time_col})", key_cols, [time_col, *source.precedence])
    return (
        df.withColumn("_earlier", previous_time)
        .filter(f"{time_col} IS DISTINCT FROM _earlier")
        .drop("_earlier")
    )


def find_candidate_changes(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return the key, ``extract_ts`` and ``columns`` of records that may be a key's first or change those columns.

    Expects the output of ``thinned``. A single window both deduplicates and compares records. It cannot look
    past a superseded duplicate, so the record after one is kept whether or not it changes anything.
    """
    window_spec = (source.key, ["extract_ts", *source.precedence])
    lag_exprs = {
        "_earlier": "lag(extract_ts)",
        "_second_earlier": "lag(extract_ts, 2)",
        "before": "lag(now)",
    }
    return (
        df.withColumn("now", struct(*columns))
        .withColumns(
            {name: over(lag_expr, *window_spec) for name, lag_expr in lag_exprs.items()}
        )
        .filter(
            "extract_ts IS DISTINCT FROM _earlier AND (_earlier = _second_earlier OR now IS DISTINCT FROM before)"
        )
        .select(
            *source.key,
            "extract_ts",
            *(f"now.{column}" for column in columns if column not in source.key),
        )
    )


def get_key_histories(df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate an extract table in one shuffle, leaving it partitioned by key and sorted by time."""
    return deduplicate_sorted(thinned(df, source), source, source.key, "extract_ts")


def get_latest_records(df: DataFrame, source: Source, *columns: str) -> DataFrame:
    """Return the latest record per key, including keys missing from later extracts. Select ``columns`` if given."""
    latest_df = first_per_group(
        drop_null_keys(df, source),
        source.key,
        [f"{source.envelope.time} DESC", *source.precedence],
    )
    return latest_df.select(*columns) if columns else latest_df


def get_records_with_previous(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate an extract table and pair each record with its predecessor. See ``with_previous``."""
    return with_previous(get_key_histories(df, source), source, columns)


def with_previous(
    history_df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return each record's key and ``extract_ts``, with current (``now``) and previous (``before``) ``columns``.

    ``before`` and ``before_ts`` are null for a key's first record. ``now`` and ``before`` are structs, so
    comparing them is exact and null-safe.
    """
    records_df = history_df.selectExpr(
        *source.key, "extract_ts", f"struct({', '.join(columns)}) AS now"
    )
    return records_df.withColumns(
        {
            "before": over("lag(now)", source.key, ["extract_ts"]),
            "before_ts": over("lag(extract_ts)", source.key, ["extract_ts"]),
        }
    )


def get_records_as_of(
    df: DataFrame, source: Source, calendar: Column, *columns: str
) -> DataFrame:
    """Return ``columns`` from each key's latest record as of every ``as_of_ts`` in the calendar."""
    intervals_df = get_key_histories(df, source).withColumn(
        "next_ts", over("lead(extract_ts)", source.key, ["extract_ts"])
    )
    as_of_times = entries_in_range(calendar, col("extract_ts"), col("next_ts"))
    return intervals_df.select(explode(as_of_times).alias("as_of_ts"), *columns)
