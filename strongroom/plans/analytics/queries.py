"""Analytics entry points, each running one analysis on a directory of source tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.frames import format_for_display
from strongroom.operators.records import get_latest_records
from strongroom.plans.analytics import (
    anomalies,
    late_delivery,
    networks,
    segments,
    sketches,
)
from strongroom.plans.workbench import (
    DEFAULT_LOAD_DATE,
    build_balance_vault,
    open_store,
)
from strongroom.sources.landing import read_source, read_sources
from strongroom.sources.scratch import ScratchSpace
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    PART_SUPPLIERS,
    ORDERS,
    SUPPLIERS,
    WHOLESALE_MODEL,
)

DEFAULT_TRAINING_END = date(1998, 3, 1)
DEFAULT_SCORING_START = datetime(1998, 6, 11, tzinfo=UTC)
SKEW_PRONE_KEYS = {
    "l_orderkey": LINE_ITEMS,
    "l_partkey": LINE_ITEMS,
    "l_suppkey": LINE_ITEMS,
    "o_custkey": ORDERS,
    "c_custkey": CUSTOMER_FEED,
}


def customer_same_as_link(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Map duplicate customer accounts to one master account by matching phones and addresses transitively."""
    customers_df = get_latest_records(
        read_source(spark, source_dir, CUSTOMERS), CUSTOMERS
    )
    with ScratchSpace(spark, "same-as") as scratch:
        link_df = networks.build_same_as_link(customers_df, scratch)
        return format_for_display(
            open_store(spark, root).replace("lnk_customer_same_as", link_df)
        )


def link_graph_reach(
    spark: SparkSession, source_dir: str, day: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Find every entity reachable through links from one day's orders, with its hop count, for impact analysis."""
    source_dfs = read_sources(spark, source_dir, ORDERS, LINE_ITEMS, PART_SUPPLIERS)
    with ScratchSpace(spark, "reach") as scratch:
        return open_store(spark, None).replace(
            "link_graph_reach",
            networks.find_reachable_entities(*source_dfs, day, scratch),
        )


def approx_key_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate per-extract and cumulative distinct key counts, to size hubs and links before loading."""
    return sketches.estimate_key_growth(
        {
            source: read_source(spark, source_dir, source)
            for source in WHOLESALE_MODEL.sources
        }
    )


def approx_geo_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per supplier country, by month and overall."""
    return sketches.estimate_geo_distinct_counts(
        *read_sources(spark, source_dir, LINE_ITEMS, ORDERS, SUPPLIERS)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per customer country."""
    return sketches.estimate_order_value_quantiles(
        *read_sources(spark, source_dir, ORDERS, CUSTOMERS)
    )


def approx_hot_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy-hitter business keys in links and feeds, which cause skew in loads and marts."""
    dfs_by_column = {
        column: read_source(spark, source_dir, source)
        for column, source in SKEW_PRONE_KEYS.items()
    }
    return sketches.find_heavy_hitters(dfs_by_column)


def late_delivery_model(
    spark: SparkSession,
    source_dir: str,
    training_end: date = DEFAULT_TRAINING_END,
    root: str | None = None,
) -> DataFrame:
    """Train and save a late-delivery model on orders before ``training_end``, then score the remaining orders' lines."""
    lines_df, orders_df = read_sources(spark, source_dir, LINE_ITEMS, ORDERS)
    return late_delivery.train_and_score(
        lines_df, orders_df, open_store(spark, root), training_end
    )


def customer_value_clusters(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by order recency, frequency and monetary value (RFM)."""
    orders_df = get_latest_records(read_source(spark, source_dir, ORDERS), ORDERS)
    return segments.segment_customers(orders_df, open_store(spark, root))


def balance_anomaly_scores(
    spark: SparkSession, source_dir: str, since: datetime = DEFAULT_SCORING_START
) -> DataFrame:
    """Score balance changes from ``since`` onward against each customer's historical baseline."""
    return format_for_display(
        anomalies.score_recent_balances(build_balance_vault(spark, source_dir), since)
    )
