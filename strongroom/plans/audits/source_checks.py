"""Source extract checks: row validation, change detection and changes that a load would miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from strongroom.functions.hashing import SEPARATOR, to_canonical_text, hashdiff_input
from strongroom.functions.instants import first_after, timestamp_array, end_of_utc_day
from strongroom.model import Satellite, Source
from strongroom.operators.frames import (
    UP_TO_CURRENT,
    create_literal_df,
    over,
    union_all,
)
from strongroom.operators.records import (
    all_not_null,
    get_key_histories,
    deduplicate_records,
    get_records_with_previous,
)
from strongroom.plans.loads.quarantine import quarantine_keyless
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.landing import Extracts
from strongroom.sources.tables import TableStore

EXTRACT_GROUP_COLUMNS = ["source_table", "extract_ts"]


def source_table(source: Source) -> Column:
    """Return the literal ``source_table`` column that identifies a source in multi-source reports."""
    return lit(source.name).alias("source_table")


def list_extracts(extracts: Extracts) -> DataFrame:
    """Return one row per source table and extract timestamp."""
    return create_literal_df(
        extracts.spark,
        {"source_table": "string", "extract_ts": "timestamp"},
        [
            (source.name, ts)
            for source, timestamps in extracts.times.items()
            for ts in timestamps
        ],
    )


def validate_extracts(extracts: Extracts, store: TableStore) -> DataFrame:
    """Write valid rows to ``accepted_<table>``, quarantine rows with null keys, and report row counts by outcome.

    Each row is counted in the first matching category: duplicate, null key, superseded, accepted.
    """

    def write_accepted(source: Source) -> DataFrame:
        stored_df = store.replace(
            f"accepted_{source.subject}", deduplicate_records(extracts[source], source)
        )
        has_all_keys = all_not_null([*source.key, *source.references])
        return stored_df.select(
            source_table(source), "extract_ts", (~has_all_keys).alias("lacks_reference")
        )

    accepted_dfs, _ = run_concurrently(
        store.spark,
        lambda: map_concurrently(store.spark, write_accepted, extracts),
        lambda: quarantine_keyless(store, extracts),
    )
    accepted_counts = (
        union_all(accepted_dfs)
        .groupBy(*EXTRACT_GROUP_COLUMNS)
        .agg(
            count("*").alias("accepted_rows"),
            count_if("lacks_reference").alias("null_reference_rows"),
        )
    )
    raw_df = union_all(
        df.select(
            source_table(source),
            "extract_ts",
            "row_id",
            all_not_null(source.key).alias("has_key"),
        )
        for source, df in extracts.items()
    )
    return (
        raw_df.groupBy(*raw_df.columns)
        .count()
        .groupBy(*EXTRACT_GROUP_COLUMNS)
        .agg(
            F.sum("count").alias("rows_read"),
            count("*").alias("records"),
            count_if("has_key").alias("keyed"),
        )
        .join(accepted_counts, EXTRACT_GROUP_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *EXTRACT_GROUP_COLUMNS,
            "rows_read",
            "rows_read - records AS repeated_rows",
            "records - keyed AS null_key_rows",
            "keyed - accepted_rows AS superseded_rows",
            "accepted_rows",
            "null_reference_rows",
        )
    )


def compute_extract_deltas(
    rows: DataFrame, source: Source, extract_times: Sequence[datetime]
) -> DataFrame:
    """Diff consecutive full extracts into change records, each with an ``operation`` of insert, update or delete.

    A delete carries the key's last known values and the timestamp of the extract it went missing from.
    """
    key_window = (source.key, ["extract_ts"])
    operations_expr = """stack(2,
        extract_ts, CASE WHEN NOT expected_at <=> extract_ts THEN 'insert' WHEN now != before THEN 'update' END,
        due_again, CASE WHEN due_again IS DISTINCT FROM seen_again THEN 'delete' END
    ) AS (extract_ts, operation)"""
    return (
        get_records_with_previous(rows, source, source.values)
        .withColumn("seen_again", over("lead(extract_ts)", *key_window))
        .withColumns(
            {
                "due_again": first_after(
                    timestamp_array(extract_times), col("extract_ts")
                ),
                "expected_at": first_after(
                    timestamp_array(extract_times), col("before_ts")
                ),
            }
        )
        .selectExpr(operations_expr, *source.key, "now.*")
        .filter("operation IS NOT NULL")
    )


def diff_extracts(extracts: Extracts, store: TableStore) -> DataFrame:
    """Write each table's changes to ``delta_<table>`` and count the affected keys per extract."""
    extract_times = extracts.times

    def write_changes(source: Source) -> DataFrame:
        changes_df = compute_extract_deltas(
            extracts[source], source, extract_times[source]
        )
        stored_df = store.replace(f"delta_{source.subject}", changes_df)
        return stored_df.select(source_table(source), "extract_ts", "operation")

    operations = {
        "added_keys": "insert",
        "removed_keys": "delete",
        "changed_keys": "update",
    }
    change_counts = (
        union_all(map_concurrently(store.spark, write_changes, extracts))
        .groupBy(*EXTRACT_GROUP_COLUMNS)
        .agg(
            *(
                expr(f"count_if(operation = '{operation}') AS {name}")
                for name, operation in operations.items()
            )
        )
    )
    active_key_count = over(
        "sum(added_keys - removed_keys)",
        ["source_table"],
        ["extract_ts"],
        UP_TO_CURRENT,
    )
    return (
        list_extracts(extracts)
        .join(change_counts, EXTRACT_GROUP_COLUMNS, "left")
        .fillna(0)
        .withColumn(
            "unchanged_keys", active_key_count - expr("added_keys + changed_keys")
        )
    )


def change_rates(rows: DataFrame, source: Source) -> DataFrame:
    """Report how often each column changes between consecutive records of a key, and how often it is the only change.

    A column that changes much more often than the others should be split into its own satellite.
    """
    columns = source.values
    change_flags_df = (
        get_records_with_previous(rows, source, columns)
        .filter("before_ts IS NOT NULL")
        .selectExpr(
            *source.key,
            *(
                f"int(NOT now.{column} <=> before.{column}) AS {column}"
                for column in columns
            ),
        )
        .withColumn("is_sole", expr(f"int({' + '.join(columns)} = 1)"))
    )
    counts_per_key = change_flags_df.groupBy(*source.key).agg(
        count("*").alias("comparisons"),
        *(expr(f"sum({column}) AS {column}") for column in columns),
        *(expr(f"sum({column} * is_sole) AS sole_{column}") for column in columns),
    )
    column_stats = [
        expr(
            f"struct('{column}' AS column_name, coalesce(sum(comparisons), 0) AS comparisons, "
            f"coalesce(sum({column}), 0) AS changes, coalesce(sum(sole_{column}), 0) AS sole_changes, "
            f"count_if({column} > 0) AS keys_changed)"
        )
        for column in columns
    ]
    return (
        counts_per_key.agg(array(*column_stats).alias("columns"))
        .select(source_table(source), inline("columns"))
        .withColumn("change_rate", try_divide("changes", "comparisons"))
    )


def find_hashdiff_collisions(
    rows: DataFrame, source: Source, satellite: Satellite
) -> DataFrame:
    """Find records whose attributes changed while the hashdiff input string stayed the same."""

    def build_hash_input(struct_name: str) -> Column:
        return hashdiff_input(
            {
                f"{struct_name}.{name}": source.columns[name]
                for name in satellite.attributes
            }
        )

    def normalize_fields(struct_name: str) -> Column:
        canonical_fields = (
            to_canonical_text(f"{struct_name}.{name}", source.columns[name])
            for name in satellite.attributes
        )
        return array(*(coalesce(field, lit("")) for field in canonical_fields))

    return (
        get_records_with_previous(rows, source, satellite.attributes)
        .filter(
            expr("before_ts IS NOT NULL AND now != before")
            & (build_hash_input("now") == build_hash_input("before"))
        )
        .select(
            source_table(source),
            concat_ws(SEPARATOR, *source.key).alias("natural_key"),
            "extract_ts",
            when(normalize_fields("now") == normalize_fields("before"), "null_or_empty")
            .otherwise("separator")
            .alias("cause"),
        )
    )


def find_stale_dates(
    rows: DataFrame, source: Source, date_column: str, extract_times: Sequence[datetime]
) -> DataFrame:
    """Find transaction dates whose rows in the latest extract differ from those read by their daily load.

    Assumes each date was loaded once, from the first extract after the end of that day in UTC.
    """
    extract_ts_array = timestamp_array(extract_times)
    comparison_df = (
        get_key_histories(rows, source)
        .withColumn(
            "loaded_from", first_after(extract_ts_array, end_of_utc_day(date_column))
        )
        .filter("loaded_from IS NOT NULL")
        .select(
            col(date_column).alias("load_date"),
            *source.key,
            when(expr("extract_ts = loaded_from"), struct(*source.values)).alias(
                "loaded"
            ),
            when(
                col("extract_ts") == array_max(extract_ts_array), struct(*source.values)
            ).alias("newest"),
        )
        .filter("loaded IS NOT NULL OR newest IS NOT NULL")
        .groupBy("load_date", *source.key)
        .agg(F.max("loaded").alias("loaded"), F.max("newest").alias("newest"))
    )
    count_conditions = {
        "loaded": "loaded IS NOT NULL",
        "late": "loaded IS NULL",
        "gone": "newest IS NULL",
        "changed": "loaded != newest",
    }
    return (
        comparison_df.groupBy("load_date")
        .agg(
            *(
                expr(f"count_if({condition}) AS {status}")
                for status, condition in count_conditions.items()
            )
        )
        .filter("late + gone + changed > 0")
        .withColumnsRenamed(
            {status: f"{status}_{source.subject}" for status in count_conditions}
        )
    )
