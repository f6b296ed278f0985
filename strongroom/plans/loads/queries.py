"""End-to-end load scenarios, each run in a new vault."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from strongroom.model import Hub, Link, Satellite, Source, Table
from strongroom.operators.frames import create_literal_df, format_for_display, union_all
from strongroom.operators.slicing import slice_sources
from strongroom.plans.loads.backfill import (
    compute_growth_per_date,
    get_run_dates,
    find_unreachable_keys,
)
from strongroom.plans.loads.day_by_day import backfill_keys, load_each_date
from strongroom.plans.loads.integration import (
    read_hub_with_inferred_flag,
    integrate_hub,
)
from strongroom.plans.loads.inventory import (
    list_columns,
    row_counts,
    list_stored_rows,
    summarize_tables,
)
from strongroom.plans.loads.loader import (
    LoadOptions,
    append_extracts,
    load_by_date,
    load_full,
    load_pending,
)
from strongroom.plans.loads.runs import DATED
from strongroom.plans.loads.schedule import (
    compute_growth_per_run,
    read_schedule,
    run_schedule,
)
from strongroom.plans.workbench import (
    DEFAULT_LOAD_DATE,
    build_balance_vault,
    create_empty_vault,
    build_loaded_vault,
    open_store,
    build_narrow_source_vault,
    publish_to_new_schema,
    create_vault_for_extracts,
)
from strongroom.sources.landing import Extracts, read_source
from strongroom.sources.scratch import ScratchSpace
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    HUB_CUSTOMER,
    ORDER_FEED,
    ORDERS,
    SAT_CUSTOMER_BALANCE,
    SAT_ORDER,
    WHOLESALE_MODEL,
)

LISTED_COLUMNS = ("table_name", "hash_key", "load_dts", "hashdiff")


def vault_create(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the source schemas, create the 24 empty tables and list their columns."""
    vault, _ = create_empty_vault(spark, source_dir)
    return list_columns(vault)


def vault_load_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each table's latest extract and list every stored row."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_full(vault, extracts)
    return list_stored_rows(vault).select(*LISTED_COLUMNS)


def vault_load_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only the new or changed rows of every extract and list every stored row."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_pending(vault, extracts)
    return list_stored_rows(vault).select(*LISTED_COLUMNS)


def vault_load_detect_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract as a full snapshot, with tombstones for deleted keys, and list every stored row."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_pending(vault, extracts, LoadOptions(detect_deletes=True))
    return list_stored_rows(vault).select(*LISTED_COLUMNS, "is_deleted")


def vault_load_by_date(
    spark: SparkSession,
    source_dir: str,
    load_date: date | str | None = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load one day's orders and the entities they reference, and list every stored row."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_by_date(vault, extracts, load_date)
    return list_stored_rows(vault).select(*LISTED_COLUMNS)


def vault_load_all_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all orders and only the entities they reference, and summarize each table."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_by_date(vault, extracts, None)
    return summarize_tables(vault)


def vault_load_scheduled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the scheduled dated loads in order and report what each added to each table."""
    vault, extracts = create_empty_vault(spark, source_dir)
    schedule = read_schedule(spark, source_dir)
    run_schedule(vault, extracts, schedule)
    return compute_growth_per_run(vault)


def vault_load_daily_runs(
    spark: SparkSession,
    source_dir: str,
    first: date | str | None = None,
    last: date | str | None = None,
) -> DataFrame:
    """Run daily loads from the latest extracts and list every stored row with its run's load date and timestamp."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_each_date(vault, extracts, first, last)
    # Safe to broadcast: there is at most one run per calendar day.
    dated_df = list_stored_rows(vault).join(
        broadcast(get_run_dates(vault, DATED)), "load_dts", "left"
    )
    return dated_df.select(
        "table_name", "hash_key", "load_date", "load_dts", "hashdiff"
    )


def stage_views_after_load(
    spark: SparkSession,
    source_dir: str,
    load_date: date | str | None = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Query the published stage views from a separate session after a full load and again after a dated load."""
    vault, extracts = create_empty_vault(spark, source_dir)
    schema = publish_to_new_schema(vault)
    scratch = ScratchSpace(spark, "stages")

    def build_view_query(source: Source) -> str:
        main_expr, volatile_expr, *_ = [
            *(f"hex({satellite.staged_as})" for satellite in source.satellites),
            "string(NULL)",
        ]
        return (
            f"SELECT '{source.view}' AS view_name, row_id, count(*) AS copies, hex({source.entity.key}) AS hash_key, "
            f"{main_expr} AS hashdiff_main, {volatile_expr} AS hashdiff_volatile FROM {schema}.{source.view} GROUP BY ALL"
        )

    def snapshot_stage_views(load_kind: str) -> DataFrame:
        views_df = spark.newSession().sql(
            " UNION ALL ".join(map(build_view_query, WHOLESALE_MODEL.sources))
        )
        return scratch.keep(views_df.select(lit(load_kind).alias("load_kind"), "*"))

    load_full(vault, extracts)
    after_full_df = snapshot_stage_views("full")
    load_by_date(vault, extracts, load_date)
    return after_full_df.union(snapshot_stage_views("dated"))


def vault_reload_day(
    spark: SparkSession,
    source_dir: str,
    load_date: date | str | None = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load all older extracts, then one day from the latest extracts, and list the rows added by that day."""
    vault, extracts = create_empty_vault(spark, source_dir)
    append_extracts(vault, extracts.choose(lambda _, times: times[:-1]))
    load_by_date(vault, extracts, load_date)
    latest_times = {
        source: times[-1] for source, times in extracts.times.items() if times
    }
    return list_stored_rows(vault, since=latest_times).select(*LISTED_COLUMNS)


class _SimulatedLoadFailure(Exception):
    """Raised to simulate a failure partway through a load."""


class _InterruptedVault(Vault):
    """A vault whose load fails with only the hubs, the links and the order satellite written."""

    def append(
        self, table: Table, rows: DataFrame, input_bytes: int | None = None
    ) -> None:
        if isinstance(table, Satellite) and table != SAT_ORDER:
            raise _SimulatedLoadFailure(table.name)
        super().append(table, rows, input_bytes)


def vault_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exercise failure recovery: interrupt the latest load, restart it, rerun it, and count rows after each step."""
    vault, extracts = create_empty_vault(spark, source_dir)
    load_pending(vault, extracts.when(lambda ts: ts < extracts.all_times[-1]))

    with suppress(_SimulatedLoadFailure):
        load_pending(
            _InterruptedVault(spark, vault.store.root, WHOLESALE_MODEL), extracts
        )
    counts = {"rows_at_stop": row_counts(vault)}
    load_pending(Vault(spark, vault.store.root, WHOLESALE_MODEL), extracts)
    counts["rows_after_restart"] = row_counts(vault)
    load_pending(
        Vault(spark, vault.store.root, WHOLESALE_MODEL), extracts, repeat_newest=True
    )
    counts["rows_after_repeat"] = row_counts(vault)
    return create_literal_df(
        spark,
        {"table_name": "string", **dict.fromkeys(counts, "bigint")},
        [
            (table.name, *(step_counts[table] for step_counts in counts.values()))
            for table in WHOLESALE_MODEL.tables
        ],
    )


def vault_load_narrow_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the same 24 tables from a basic order database with missing columns, and list every stored row."""
    return list_stored_rows(build_narrow_source_vault(spark, source_dir)).select(
        "table_name", "hash_key", "hashdiff"
    )


def vault_backfill_dates(
    spark: SparkSession,
    source_dir: str,
    first: date | str | None = None,
    last: date | str | None = None,
) -> DataFrame:
    """Backfill hubs and links for a range of order dates (all by default) and report what each day adds."""
    model = replace(
        WHOLESALE_MODEL,
        sources=WHOLESALE_MODEL.only(
            *WHOLESALE_MODEL.tables_of_kind(Hub, Link)
        ).sources,
    )
    extracts = Extracts.read(spark, source_dir, model.sources)
    vault = create_vault_for_extracts(extracts, model)
    backfill_keys(vault, extracts, first, last)
    return compute_growth_per_date(vault)


def slice_sources_by_date(
    spark: SparkSession,
    source_dir: str,
    load_date: date | None = DEFAULT_LOAD_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write one day's eight slices and count the occurrences of each source row in them."""
    store = open_store(spark, root)
    latest = Extracts.read(spark, source_dir, WHOLESALE_MODEL.sources).newest()
    slices = slice_sources(
        latest,
        WHOLESALE_MODEL,
        load_date,
        lambda source, df: store.replace(source.slice_name, df),
    )
    row_ids_df = union_all(
        df.select(lit(source.slice_name).alias("slice_name"), "row_id")
        for source, df in slices.items()
    )
    return row_ids_df.groupBy("slice_name", "row_id").agg(count("*").alias("copies"))


def slice_unreached_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the keys that a full load stores but dated loads skip because no order references them."""
    return find_unreachable_keys(
        Extracts.read(spark, source_dir, WHOLESALE_MODEL.sources), WHOLESALE_MODEL
    )


def hub_customer_multi_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer hub from both extracts and both change feeds, flagging keys found only in orders."""
    vault, _ = create_empty_vault(spark, source_dir, HUB_CUSTOMER)
    sources_by_priority = (CUSTOMERS, ORDERS, CUSTOMER_FEED, ORDER_FEED)
    integrate_hub(
        vault,
        HUB_CUSTOMER,
        {
            source: read_source(spark, source_dir, source)
            for source in sources_by_priority
        },
    )
    return format_for_display(read_hub_with_inferred_flag(vault, HUB_CUSTOMER))


def satellite_tombstones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order satellite with a tombstone for each deleted order and a new version if it reappears."""
    versions_df = build_loaded_vault(
        spark, source_dir, SAT_ORDER, detect_deletes=True
    ).read(SAT_ORDER)
    return format_for_display(
        versions_df.select(
            "hk_order", "valid_from", "hashdiff", *SAT_ORDER.attributes, "is_deleted"
        )
    )


def satellite_feed_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a single customer balance history from the extracts followed by the change feed."""
    versions_df = build_balance_vault(spark, source_dir).read(SAT_CUSTOMER_BALANCE)
    return format_for_display(
        versions_df.select(
            "hk_customer", "valid_from", "c_acctbal", "record_source", "is_deleted"
        )
    )
