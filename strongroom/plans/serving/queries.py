"""Entry points that each build a serving table or view from a directory of source tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Link, Satellite, Source
from strongroom.operators.frames import format_for_display
from strongroom.operators.versions import build_history
from strongroom.plans.loads.loader import append_extracts
from strongroom.plans.serving.current_state import (
    CurrentStateTable,
    split_by_arrival_time,
)
from strongroom.plans.serving.facts import build_order_line_facts
from strongroom.plans.serving.tables import (
    rebuild_customer_dimension,
    rebuild_order_line_bridge,
    rebuild_order_pit,
)
from strongroom.plans.serving.tracking import (
    build_change_log,
    build_key_tracking,
    build_link_effectivity,
)
from strongroom.plans.serving.views import build_customer_profile, entity_rows
from strongroom.plans.workbench import (
    create_empty_vault,
    build_loaded_vault,
    open_store,
)
from strongroom.session import run_concurrently
from strongroom.sources.landing import Extracts, read_source, read_sources
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    HUB_CUSTOMER,
    KEY_LINEITEM,
    LINE_ITEMS,
    LNK_CUSTOMER_NATION,
    LNK_LINEITEM,
    LNK_NATION_REGION,
    LNK_ORDER_CUSTOMER,
    LNK_PART_SUPPLIER,
    NATIONS,
    PART_SUPPLIERS,
    ORDERS,
    SAT_CUSTOMER,
    SAT_LINEITEM_STATUS,
    SAT_NATION,
    SAT_ORDER,
    SAT_REGION,
)

DEFAULT_AS_OF = datetime(1998, 5, 7, 2, tzinfo=UTC)


def _load_current_versions(
    spark: SparkSession, source_dir: str, satellite: Satellite
) -> DataFrame:
    vault = build_loaded_vault(
        spark, source_dir, satellite.parent, satellite, detect_deletes=True
    )
    return format_for_display(entity_rows(vault, satellite.parent, [satellite]))


def current_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each order, excluding those deleted in the source."""
    return _load_current_versions(spark, source_dir, SAT_ORDER)


def current_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each customer, excluding those deleted in the source."""
    return _load_current_versions(spark, source_dir, SAT_CUSTOMER)


def current_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each nation, excluding those deleted in the source."""
    return _load_current_versions(spark, source_dir, SAT_NATION)


def current_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each region, excluding those deleted in the source."""
    return _load_current_versions(spark, source_dir, SAT_REGION)


def current_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's profile, balance, nation and region, and register a temp view of the same name."""
    vault, extracts = create_empty_vault(
        spark, source_dir, HUB_CUSTOMER, *CUSTOMERS.satellites, SAT_NATION, SAT_REGION
    )

    def write_effectivity(source: Source, link: Link) -> DataFrame:
        return vault.store.replace(
            f"eff_{link.subject}",
            build_link_effectivity(extracts[source], source, link),
        )

    _, customer_effectivity, nation_effectivity = run_concurrently(
        spark,
        lambda: append_extracts(vault, extracts),
        lambda: write_effectivity(CUSTOMERS, LNK_CUSTOMER_NATION),
        lambda: write_effectivity(NATIONS, LNK_NATION_REGION),
    )
    profile = build_customer_profile(vault, customer_effectivity, nation_effectivity)
    profile.createOrReplaceTempView("current_customer_profile")
    return profile


def current_customer_upsert(
    spark: SparkSession, source_dir: str, batches: int = 2, root: str | None = None
) -> DataFrame:
    """Return current customers by upserting the change feed into the latest extract in batches."""
    customers = CurrentStateTable(
        open_store(spark, root), "current_customer", CUSTOMER_FEED
    )
    customers.start_from(
        Extracts.read(spark, source_dir, [CUSTOMERS]).newest()[CUSTOMERS]
    )
    for batch in split_by_arrival_time(
        read_source(spark, source_dir, CUSTOMER_FEED), batches
    ):
        customers.merge(batch)
    return customers.read().drop("record_id")


def satellite_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order line's status history as numbered versions with contiguous validity intervals."""
    satellite = SAT_LINEITEM_STATUS
    versions = build_history(
        build_loaded_vault(spark, source_dir, satellite).read_by_key(satellite),
        satellite.key,
    )
    output_columns = (
        satellite.key,
        "valid_from",
        "valid_to",
        "version_no",
        *satellite.attributes,
        "is_current",
    )
    return format_for_display(versions.select(*output_columns))


def lineitem_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all order lines as recorded in the vault at the given point in time."""
    vault = build_loaded_vault(spark, source_dir, *LINE_ITEMS.satellites, KEY_LINEITEM)
    lines = entity_rows(vault, KEY_LINEITEM, LINE_ITEMS.satellites, moment)
    return lines.drop(KEY_LINEITEM.key).withColumnRenamed("valid_from", "known_since")


def pit_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the point-in-time (PIT) table: the effective version in both order satellites per order and extract."""
    vault, extracts = create_empty_vault(spark, source_dir, *ORDERS.satellites)
    _, snapshot_times = run_concurrently(
        spark, lambda: append_extracts(vault, extracts), lambda: extracts.all_times
    )
    return format_for_display(rebuild_order_pit(vault, snapshot_times))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from profile and balance history, with stable surrogate keys."""
    vault = build_loaded_vault(spark, source_dir, HUB_CUSTOMER, *CUSTOMERS.satellites)
    return format_for_display(rebuild_customer_dimension(vault))


def bridge_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bridge table that maps each order line to its order, customer, product and supplier."""
    vault = build_loaded_vault(
        spark, source_dir, LNK_LINEITEM, LNK_ORDER_CUSTOMER, LNK_PART_SUPPLIER
    )
    return format_for_display(rebuild_order_line_bridge(vault))


def fact_order_lines(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the order-line fact table with net and gross amounts, and the cost as of each line's first load."""
    tables = read_sources(spark, source_dir, LINE_ITEMS, ORDERS, PART_SUPPLIERS)
    return open_store(spark, root).replace(
        "fact_order_lines", build_order_line_facts(*tables)
    )


def lnk_customer_nation_effectivity(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the validity intervals of each customer-nation relationship."""
    effectivity = build_link_effectivity(
        read_source(spark, source_dir, CUSTOMERS), CUSTOMERS, LNK_CUSTOMER_NATION
    )
    return format_for_display(
        open_store(spark, root)
        .replace("eff_customer_nation", effectivity)
        .drop("is_current")
    )


def lineitem_key_tracking(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Track each order line's presence across extracts, to find lines that disappeared or reappeared."""
    extracts = Extracts.read(spark, source_dir, [LINE_ITEMS])
    return open_store(spark, root).replace(
        "trk_lineitem",
        build_key_tracking(
            extracts[LINE_ITEMS], LINE_ITEMS, extracts.times[LINE_ITEMS]
        ),
    )


def order_change_log(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build a column-level change log for orders, with old and new values."""
    changes = build_change_log(read_source(spark, source_dir, ORDERS), ORDERS)
    return open_store(spark, root).replace(
        "order_change_log", changes.withColumnRenamed("o_orderkey", "order_key")
    )
