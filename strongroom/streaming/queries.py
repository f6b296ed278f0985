"""Streaming job entry points. Each processes all available files in a folder of source tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Model, Source
from strongroom.operators.frames import format_for_display
from strongroom.plans.loads.inventory import compute_key_ranges, list_stored_rows
from strongroom.plans.loads.runs import DEFAULT_SOURCE_NAME
from strongroom.plans.serving.current_state import CurrentStateTable
from strongroom.plans.workbench import create_empty_vault, open_store
from strongroom.sources.landing import read_source, read_sources
from strongroom.sources.scratch import make_unique_path
from strongroom.streaming.arrival_order import ArrivalOrderSatellite
from strongroom.streaming.live_tables import (
    LiveOrdersByGeo,
    build_customer_geo_lookup,
    start_upserts,
)
from strongroom.streaming.monitors import FeedLatenessMonitor, EarlyOrderMonitor
from strongroom.streaming.runner import Landing, await_streams
from strongroom.streaming.vault_streams import start_key_stream, start_vault_stream
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LNK_LINEITEM,
    NATIONS,
    ORDER_FEED,
    REGIONS,
    SAT_CUSTOMER_BALANCE,
)


def stream_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all 24 tables from the eight extract streams, and summarize what each extract added."""
    vault, _ = create_empty_vault(spark, source_dir)
    landing = Landing(spark, source_dir)
    await_streams(
        *(
            start_vault_stream(landing, vault, source, DEFAULT_SOURCE_NAME)
            for source in vault.model.sources
        )
    )
    return compute_key_ranges(vault, "load_dts")


def stream_order_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order hub, link and satellites from the change feed, handling deletes and late messages."""
    return _stream_feed_into_vault(spark, source_dir, ORDER_FEED)


def stream_customer_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer hub, link and satellites from the change feed, which is heavily skewed on one key."""
    return _stream_feed_into_vault(spark, source_dir, CUSTOMER_FEED)


def _stream_feed_into_vault(
    spark: SparkSession, source_dir: str, feed: Source
) -> DataFrame:
    vault = Vault.create(spark, make_unique_path(spark, "vault"), Model((feed,)))
    await_streams(start_vault_stream(Landing(spark, source_dir), vault, feed, "feed"))
    return list_stored_rows(vault).drop("record_source")


def stream_lineitem_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each line item link exactly once from a stream in which most keys are duplicated many times."""
    vault, _ = create_empty_vault(spark, source_dir, LNK_LINEITEM)
    source = vault.model.source_of(LNK_LINEITEM)
    await_streams(
        start_key_stream(Landing(spark, source_dir), vault, source, DEFAULT_SOURCE_NAME)
    )
    return format_for_display(vault.read(LNK_LINEITEM))


def stream_balance_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append balance versions in arrival order, quarantining out-of-order messages."""
    model = Model((replace(CUSTOMER_FEED, tables=(SAT_CUSTOMER_BALANCE,)),))
    vault = Vault.create(spark, make_unique_path(spark, "vault"), model)
    ArrivalOrderSatellite(vault, CUSTOMER_FEED, SAT_CUSTOMER_BALANCE).catch_up(
        Landing(spark, source_dir)
    )
    versions_df = vault.read(SAT_CUSTOMER_BALANCE)
    return format_for_display(
        versions_df.select(
            "hk_customer", "valid_from", "load_dts", "c_acctbal", "is_deleted"
        )
    )


def stream_current_orders(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the order change feed into a current-state table and return the current orders."""
    orders_table = CurrentStateTable(
        open_store(spark, root), "current_orders", ORDER_FEED
    )
    await_streams(start_upserts(Landing(spark, source_dir), orders_table))
    current_df = orders_table.read().withColumnsRenamed(
        {"record_id": "msg_id", "changed_ts": "change_ts"}
    )
    return current_df.select(*ORDER_FEED.key, "msg_id", "change_ts", *ORDER_FEED.values)


def stream_mart_orders_by_geo(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return order counts and amounts per region and country, updated incrementally from the order feed."""
    store = open_store(spark, root)
    customer_geo_df = build_customer_geo_lookup(
        *read_sources(spark, source_dir, CUSTOMERS, NATIONS, REGIONS)
    )
    mart = LiveOrdersByGeo(store, store.replace("customer_places", customer_geo_df))
    await_streams(mart.start(Landing(spark, source_dir)))
    return mart.read()


def stream_orders_awaiting_customer(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the orders that arrived before their customer record, and how long they waited."""
    store = open_store(spark, root)
    known_customers_df = (
        read_source(spark, source_dir, CUSTOMERS)
        .selectExpr("c_custkey AS o_custkey")
        .distinct()
    )
    monitor = EarlyOrderMonitor(
        store, store.replace("known_customers", known_customers_df)
    )
    await_streams(monitor.start(Landing(spark, source_dir)))
    return monitor.read()


def stream_feed_lateness(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the volume and lag of both change feeds per hour of event time."""
    monitor = FeedLatenessMonitor(open_store(spark, root), CUSTOMER_FEED, ORDER_FEED)
    await_streams(monitor.start(Landing(spark, source_dir)))
    return monitor.read()
