"""Maintenance jobs, each run on a newly loaded vault."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, count, count_distinct, lit, when

from strongroom.operators.frames import create_literal_df, format_for_display, union_all
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import get_latest_records
from strongroom.operators.versions import build_history
from strongroom.plans.loads.inventory import list_stored_rows
from strongroom.plans.loads.loader import append_extracts, load_pending
from strongroom.plans.maintenance.compaction import compact_table
from strongroom.plans.maintenance.erasure import erase_customers
from strongroom.plans.maintenance.history_changes import (
    repair_late_extract,
    retract_load,
    split_satellite,
)
from strongroom.plans.marts.orders_by_geo import MART_TABLE, rebuild_mart
from strongroom.plans.workbench import (
    create_empty_vault,
    build_loaded_vault,
    publish_to_new_schema,
)
from strongroom.session import map_concurrently
from strongroom.sources.landing import read_source
from strongroom.sources.scratch import ScratchSpace
from strongroom.wholesale import (
    CUSTOMER_FEED,
    KEY_PART_SUPPLIER,
    LINE_ITEMS,
    PART_SUPPLIERS,
    SAT_CUSTOMER,
    SAT_LINEITEM,
    SAT_LINEITEM_DELIVERY,
    SAT_LINEITEM_PRICE,
    SAT_PART_SUPPLIER,
)


def vault_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three line item tables one extract at a time, compact them, and report row and file counts."""
    vault, extracts = create_empty_vault(spark, source_dir, *LINE_ITEMS.tables)
    for extract in extracts.one_by_one():
        append_extracts(vault, extract)
    results = map_concurrently(
        spark, lambda table: compact_table(vault, table), LINE_ITEMS.tables
    )
    file_counts_df = create_literal_df(
        spark,
        {"table_name": "string", "files_before": "bigint", "files_after": "bigint"},
        map(astuple, results),
    )
    # Count distinct keys and distinct loads separately so the key count can use bucketing and avoid a shuffle.
    table_stats_df = union_all(
        vault.read_by_key(table)
        .select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.key).alias("key_count"),
        )
        .crossJoin(
            vault.read(table).select(count_distinct("load_dts").alias("load_count"))
        )
        for table in LINE_ITEMS.tables
    )
    return table_stats_df.join(file_counts_df, "table_name")


def satellite_late_extract_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load part-supplier data without its second-oldest extract, backfill it, and report the action for each version."""
    vault, extracts = create_empty_vault(
        spark, source_dir, SAT_PART_SUPPLIER, KEY_PART_SUPPLIER
    )
    late_times = extracts.times[PART_SUPPLIERS][1:2]
    append_extracts(vault, extracts.when(lambda ts: ts not in late_times))
    before_df = vault.read(SAT_PART_SUPPLIER)
    for late_ts in late_times:
        repair_late_extract(vault, extracts, late_ts)

    version_columns = ["valid_from", *SAT_PART_SUPPLIER.attributes]
    action = (
        when(bool_and("is_after"), "inserted")
        .when(bool_or("is_after"), "kept")
        .otherwise("withdrawn")
    )
    return (
        before_df.withColumn("is_after", lit(False))
        .unionByName(vault.read(SAT_PART_SUPPLIER).withColumn("is_after", lit(True)))
        .groupBy(SAT_PART_SUPPLIER.key, *version_columns)
        .agg(action.alias("action"))
        .join(vault.read_by_key(KEY_PART_SUPPLIER), SAT_PART_SUPPLIER.key)
        .select(*PART_SUPPLIERS.key, *version_columns, "action")
    )


def vault_late_extract_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole vault without the second-newest extracts, backfill them, and list every row."""
    vault, extracts = create_empty_vault(spark, source_dir)
    late_times = extracts.all_times[-2:-1]
    load_pending(vault, extracts.when(lambda ts: ts not in late_times))
    for late_ts in late_times:
        repair_late_extract(vault, extracts, late_ts)
    return list_stored_rows(vault).drop("record_source", "is_deleted")


def vault_retract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract, retract the second-newest load, and list the rows withdrawn or inserted as a result."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_pending(vault, extracts)
    faulty_times = extracts.all_times[-2:-1]
    since = {
        source: load_ts for source in vault.model.sources for load_ts in faulty_times
    }
    before_df = list_stored_rows(vault, since)
    for load_ts in faulty_times:
        retract_load(vault, extracts, load_ts)
    snapshots = {False: before_df, True: list_stored_rows(vault, since)}
    action = when(bool_or("is_after"), "inserted").otherwise("withdrawn")
    return (
        union_all(
            df.withColumn("is_after", lit(is_after))
            for is_after, df in snapshots.items()
        )
        .groupBy("table_name", "hash_key", "load_dts", "hashdiff")
        .agg(when(count("*") == 1, action).alias("action"))
        .filter("action IS NOT NULL")
    )


def vault_sql_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize a published vault and its mart from a separate session, before and after backfilling a late extract."""
    vault, extracts = create_empty_vault(spark, source_dir)
    schema = publish_to_new_schema(vault)
    scratch = ScratchSpace(spark, "catalog")
    # Group by key first: combining a distinct count with the min and max key would sort all rows before and after the shuffle.
    summary_queries = [
        f"SELECT '{table.name}' AS table_name, nvl(sum(n_rows), 0) AS row_count, count({table.key}) AS key_count, "
        f"hex(min({table.key})) AS min_hash_key, hex(max({table.key})) AS max_hash_key, "
        f"max(load_dts) AS last_load_dts FROM (SELECT {table.key}, count(*) AS n_rows, max(load_dts) AS load_dts "
        f"FROM {schema}.{table.name} GROUP BY {table.key})"
        for table in vault.model.tables
    ]
    summary_queries.append(
        f"SELECT '{MART_TABLE}', count(*), NULL, NULL, NULL, NULL FROM {schema}.{MART_TABLE}"
    )

    def snapshot_catalog(phase: str) -> DataFrame:
        rebuild_mart(vault)
        summary_df = spark.newSession().sql(" UNION ALL ".join(summary_queries))
        return scratch.keep(summary_df.select(lit(phase).alias("moment"), "*"))

    late_times = extracts.all_times[1:2]
    load_pending(vault, extracts.when(lambda ts: ts not in late_times))
    before_df = snapshot_catalog("loaded")
    load_pending(vault, extracts, late="repair")
    return before_df.union(snapshot_catalog("repaired"))


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the customers marked as deleted in the change feed, then load the latest extract and list every version."""
    vault, extracts = create_empty_vault(spark, source_dir, SAT_CUSTOMER)
    load_pending(vault, extracts.choose(lambda _, timestamps: timestamps[:-1]))
    erase_customers(
        vault,
        get_latest_records(
            read_source(spark, source_dir, CUSTOMER_FEED), CUSTOMER_FEED
        ).filter("deleted"),
    )
    load_pending(vault, extracts)
    erased_keys_df = vault.erased_keys(SAT_CUSTOMER).withColumn("is_erased", lit(True))
    versions_df = lookup_join(
        vault.read(SAT_CUSTOMER), erased_keys_df, [SAT_CUSTOMER.key], "left"
    ).fillna({"is_erased": False})
    return format_for_display(
        versions_df.select(
            SAT_CUSTOMER.key,
            "valid_from",
            "hashdiff",
            *SAT_CUSTOMER.attributes,
            "is_erased",
        )
    )


def satellite_split_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the line item satellite into price and delivery satellites, and list their versions."""
    vault = build_loaded_vault(spark, source_dir, SAT_LINEITEM)
    targets = (SAT_LINEITEM_PRICE, SAT_LINEITEM_DELIVERY)
    split_satellite(vault, SAT_LINEITEM, targets)
    return format_for_display(
        union_all(
            build_history(vault.read_by_key(target), target.key).select(
                lit(target.name).alias("table_name"),
                target.key,
                "valid_from",
                "version_no",
            )
            for target in targets
        )
    )
