"""Entry points that each build a mart from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Source
from strongroom.operators.records import get_latest_records
from strongroom.plans.loads.loader import load_pending
from strongroom.plans.marts import activity, sales, supply
from strongroom.plans.marts.daily_run import run_daily_pipeline
from strongroom.plans.marts.orders_by_geo import MART_INPUTS, rebuild_mart, refresh_mart
from strongroom.plans.workbench import (
    DEFAULT_LOAD_DATE,
    create_empty_vault,
    build_loaded_vault,
    open_store,
    build_narrow_source_vault,
)
from strongroom.sources.landing import Extracts, read_source, read_sources
from strongroom.sources.scratch import make_unique_path
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    NATIONS,
    ORDER_FEED,
    ORDERS,
    REGIONS,
    SUPPLIERS,
)

SALES_SOURCES = (ORDERS, CUSTOMERS, NATIONS, REGIONS)


def _read_latest_records(
    spark: SparkSession, source_dir: str, *sources: Source
) -> list[DataFrame]:
    return [
        get_latest_records(read_source(spark, source_dir, source), source)
        for source in sources
    ]


def mart_orders_by_geo_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the main mart (orders per region, country and customer) from a vault loaded with all extracts."""
    return rebuild_mart(build_loaded_vault(spark, source_dir, *MART_INPUTS))


def mart_orders_for_date(
    spark: SparkSession,
    source_dir: str,
    load_date: date | str | None = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Run the daily pipeline once on a new vault and return the main mart."""
    return run_daily_pipeline(
        spark, source_dir, make_unique_path(spark, "vault"), load_date, layout="auto"
    )


def mart_orders_narrow_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the main mart from a vault loaded once from a plain order database."""
    return rebuild_mart(build_narrow_source_vault(spark, source_dir, *MART_INPUTS))


def mart_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the groups of the stored main mart that the latest order extract inserts, updates or deletes."""
    vault, extracts = create_empty_vault(spark, source_dir, *MART_INPUTS)
    if order_extract_times := extracts.times[ORDERS]:
        load_pending(
            vault,
            extracts.when(lambda extract_ts: extract_ts < order_extract_times[-1]),
        )
    rebuild_mart(vault)
    load_pending(vault, extracts)
    return refresh_mart(vault)


def mart_orders_by_geo_effective(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the main mart with deletes and relationship changes applied, so each active order counts exactly once."""
    latest_extracts = Extracts.read(spark, source_dir, SALES_SOURCES).newest()
    tables = [
        get_latest_records(latest_extracts[source], source) for source in SALES_SOURCES
    ]
    return open_store(spark, root).replace(
        "mart_orders_by_geo_effective", sales.aggregate_orders_by_geo_customer(*tables)
    )


def mart_orders_by_geo_per_load(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate orders per region and country as of each load, to explain why reported figures changed."""
    extracts = Extracts.read(spark, source_dir, SALES_SOURCES)
    totals_per_load = sales.aggregate_orders_by_geo_per_load(
        extracts, extracts.times[ORDERS]
    )
    return open_store(spark, root).replace(
        "mart_orders_by_geo_per_load", totals_per_load
    )


def mart_geo_rollup(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Roll up orders from market segment through country and region to a grand total."""
    tables = _read_latest_records(spark, source_dir, *SALES_SOURCES)
    return open_store(spark, root).replace(
        "mart_geo_rollup", sales.rollup_orders_by_geo(*tables)
    )


def mart_top_customers(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` customers in each country by order amount."""
    return sales.rank_top_customers(
        *_read_latest_records(spark, source_dir, ORDERS, CUSTOMERS, NATIONS), places
    )


def mart_lines_by_geo_supplier(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate lines, orders, revenue and late deliveries per supplier."""
    tables = read_sources(spark, source_dir, LINE_ITEMS, SUPPLIERS, NATIONS, REGIONS)
    return open_store(spark, root).replace(
        "mart_lines_by_geo_supplier", supply.aggregate_lines_by_geo_supplier(*tables)
    )


def mart_trade_flows(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Compute monthly revenue for each pair of supplier country and customer country."""
    tables = read_sources(
        spark, source_dir, LINE_ITEMS, ORDERS, CUSTOMERS, SUPPLIERS, NATIONS
    )
    return open_store(spark, root).replace(
        "mart_trade_flows", supply.compute_trade_flows(*tables)
    )


def mart_brand_margin(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Compute revenue, supply cost and margin per brand and ship month from a vault loaded with all extracts."""
    vault = build_loaded_vault(spark, source_dir, *supply.MARGIN_INPUTS)
    return open_store(spark, root).replace(
        "mart_brand_margin", supply.compute_brand_margin(vault)
    )


def mart_order_status_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order status transitions and their durations."""
    return activity.compute_order_status_transitions(
        read_source(spark, source_dir, ORDER_FEED)
    )


def mart_daily_balances(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Compute end-of-day customer balances per country, forward-filling days without a change."""
    initial_snapshot = Extracts.read(spark, source_dir, [CUSTOMERS]).newest()[CUSTOMERS]
    messages = read_source(spark, source_dir, CUSTOMER_FEED)
    return open_store(spark, root).replace(
        "mart_daily_balances",
        activity.compute_daily_balances(initial_snapshot, messages),
    )
