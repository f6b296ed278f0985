"""Per-table queries for each load step: staging, date slicing, and the history after loading all extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strongroom import wholesale
from strongroom.model import Source, Table
from strongroom.operators.frames import format_for_display
from strongroom.operators.slicing import slice_sources
from strongroom.operators.staging import publish_stage
from strongroom.plans.workbench import DEFAULT_LOAD_DATE, build_loaded_vault
from strongroom.sources.landing import Extracts, read_source
from strongroom.sources.scratch import ScratchSpace


def _staged(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    return format_for_display(
        publish_stage(read_source(spark, source_dir, source), source)
    )


def _slice_source(
    spark: SparkSession, source_dir: str, source: Source, day: date | None
) -> DataFrame:
    model = wholesale.WHOLESALE_MODEL.leading_to(source)
    latest_extracts = Extracts.read(spark, source_dir, model.sources).newest()
    scratch = ScratchSpace(spark, "slice")

    def materialize_upstream(current_source: Source, df: DataFrame) -> DataFrame:
        return (
            df
            if current_source == source
            else scratch.keep(
                df.select(*current_source.key, *current_source.references)
            )
        )

    return slice_sources(latest_extracts, model, day, keep=materialize_upstream)[source]


def _load_and_read_table(
    spark: SparkSession, source_dir: str, table: Table
) -> DataFrame:
    return format_for_display(build_loaded_vault(spark, source_dir, table).read(table))


def stage_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage regions with their hash key and hashdiff."""
    return _staged(spark, source_dir, wholesale.REGIONS)


def stage_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage nations with the nation and region hash keys and a hashdiff."""
    return _staged(spark, source_dir, wholesale.NATIONS)


def stage_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage customers with hash keys and separate hashdiffs for profile and balance."""
    return _staged(spark, source_dir, wholesale.CUSTOMERS)


def stage_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage suppliers with hash keys and separate hashdiffs for profile and balance."""
    return _staged(spark, source_dir, wholesale.SUPPLIERS)


def stage_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage parts with their hash key and hashdiff."""
    return _staged(spark, source_dir, wholesale.PARTS)


def stage_partsupp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage part-supplier records with the part, supplier and link hash keys and a hashdiff."""
    return _staged(spark, source_dir, wholesale.PART_SUPPLIERS)


def stage_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage orders with hash keys and separate hashdiffs for attributes and status."""
    return _staged(spark, source_dir, wholesale.ORDERS)


def stage_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage line items with their nested link key and separate hashdiffs for attributes and status."""
    return _staged(spark, source_dir, wholesale.LINE_ITEMS)


def slice_orders(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the orders placed on ``day``."""
    return _slice_source(spark, source_dir, wholesale.ORDERS, day)


def slice_lineitem(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the line items of orders placed on ``day``, regardless of the line items' own dates."""
    return _slice_source(spark, source_dir, wholesale.LINE_ITEMS, day)


def slice_customer(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the customers who placed an order on ``day``."""
    return _slice_source(spark, source_dir, wholesale.CUSTOMERS, day)


def slice_supplier(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the suppliers referenced by line items of orders placed on ``day``."""
    return _slice_source(spark, source_dir, wholesale.SUPPLIERS, day)


def slice_part(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the parts referenced by line items of orders placed on ``day``."""
    return _slice_source(spark, source_dir, wholesale.PARTS, day)


def slice_partsupp(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the part-supplier pairs referenced by line items of orders placed on ``day``."""
    return _slice_source(spark, source_dir, wholesale.PART_SUPPLIERS, day)


def slice_nation(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the nations of the customers and suppliers in the slice for ``day``."""
    return _slice_source(spark, source_dir, wholesale.NATIONS, day)


def slice_region(
    spark: SparkSession, source_dir: str, day: date | None = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the regions of the customers and suppliers in the slice for ``day``."""
    return _slice_source(spark, source_dir, wholesale.REGIONS, day)


def hub_region_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the region hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_REGION)


def hub_nation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nation hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_NATION)


def hub_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_CUSTOMER)


def hub_supplier_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the supplier hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_SUPPLIER)


def hub_part_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the part hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_PART)


def hub_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order hub and return each key with its first-seen metadata."""
    return _load_and_read_table(spark, source_dir, wholesale.HUB_ORDER)


def lnk_nation_region_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all current and historical nation-region links."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_NATION_REGION)


def lnk_customer_nation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all current and historical customer-nation links."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_CUSTOMER_NATION)


def lnk_supplier_nation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all current and historical supplier-nation links."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_SUPPLIER_NATION)


def lnk_order_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all current and historical order-customer links."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_ORDER_CUSTOMER)


def lnk_part_supplier_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all part-supplier links, including discontinued ones."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_PART_SUPPLIER)


def lnk_lineitem_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return all line item links, each keyed by order, part-supplier pair and line number."""
    return _load_and_read_table(spark, source_dir, wholesale.LNK_LINEITEM)


def sat_region_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of region names and comments."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_REGION)


def sat_nation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of nation names and comments."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_NATION)


def sat_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of descriptive customer attributes."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_CUSTOMER)


def sat_customer_balance_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of customer balances."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_CUSTOMER_BALANCE)


def sat_supplier_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of descriptive supplier attributes."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_SUPPLIER)


def sat_supplier_balance_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of supplier balances."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_SUPPLIER_BALANCE)


def sat_part_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of part attributes and list prices."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_PART)


def sat_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of order amounts, dates and handling attributes."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_ORDER)


def sat_order_status_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of order statuses."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_ORDER_STATUS)


def sat_part_supplier_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of stock and cost for each part-supplier pair."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_PART_SUPPLIER)


def sat_lineitem_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of line item amounts and delivery details."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_LINEITEM)


def sat_lineitem_status_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the history of line item statuses."""
    return _load_and_read_table(spark, source_dir, wholesale.SAT_LINEITEM_STATUS)
