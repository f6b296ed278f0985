"""Reports on order lines, suppliers and products.

Functions that take DataFrames expect all rows of all extracts and use the latest record for each key.
Amounts are summed exactly and are not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc

from strongroom.functions.money import apply_discount, to_decimal
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import get_latest_records
from strongroom.plans.marts.sales import join_geography
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMERS,
    LINE_ITEMS,
    LNK_LINEITEM,
    LNK_PART_SUPPLIER,
    NATIONS,
    ORDERS,
    REGIONS,
    SAT_LINEITEM,
    SAT_PART,
    SAT_PART_SUPPLIER,
    SUPPLIERS,
)

MARGIN_INPUTS = (
    SAT_LINEITEM,
    LNK_LINEITEM,
    SAT_PART_SUPPLIER,
    LNK_PART_SUPPLIER,
    SAT_PART,
)


def aggregate_lines_by_geo_supplier(
    lines: DataFrame, suppliers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate lines, orders, products, late deliveries and revenue per supplier, with its country and region."""
    supplier_totals = (
        get_latest_records(lines, LINE_ITEMS)
        .groupBy(col("l_suppkey").alias("supp_key"))
        .agg(
            count("*").alias("lines_cnt"),
            count_distinct("l_orderkey").alias("orders_cnt"),
            count_distinct("l_partkey").alias("parts_cnt"),
            expr("count_if(l_receiptdate > l_commitdate) AS late_lines"),
            F.sum(_net_revenue()).cast("double").alias("net_amount"),
        )
    )
    latest_suppliers = get_latest_records(suppliers, SUPPLIERS).withColumnsRenamed(
        {"s_suppkey": "supp_key", "s_name": "supplier_name"}
    )
    geography = get_latest_records(nations, NATIONS), get_latest_records(
        regions, REGIONS
    )
    suppliers_with_geo = join_geography(
        latest_suppliers.select("supp_key", "supplier_name", "s_nationkey"),
        "s_nationkey",
        *geography,
    )
    supplier_details = suppliers_with_geo.selectExpr(
        "supp_key", "region", "country AS supplier_country", "supplier_name"
    )
    return supplier_details.join(supplier_totals, "supp_key")


def compute_trade_flows(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
) -> DataFrame:
    """Compute monthly lines, orders and revenue for each pair of supplier country and customer country."""

    def join_country(df: DataFrame, nation_key: str, country_column: str) -> DataFrame:
        countries = get_latest_records(nations, NATIONS).selectExpr(
            f"n_nationkey AS {nation_key}", f"n_name AS {country_column}"
        )
        return lookup_join(df, countries, [nation_key]).drop(nation_key)

    supplier_nations = get_latest_records(suppliers, SUPPLIERS).selectExpr(
        "s_suppkey AS l_suppkey", "s_nationkey"
    )
    latest_lines = get_latest_records(
        lines, LINE_ITEMS, *LINE_ITEMS.key, "l_extendedprice", "l_discount"
    )
    # One row per order and supplier country, so the row count below equals the distinct order count.
    shipments = (
        join_country(
            lookup_join(latest_lines, supplier_nations, ["l_suppkey"], skew_from=lines),
            "s_nationkey",
            "supplier_country",
        )
        .groupBy(col("l_orderkey").alias("o_orderkey"), "supplier_country")
        .agg(count("*").alias("lines"), F.sum(_net_revenue()).alias("net"))
    )

    customer_nations = get_latest_records(customers, CUSTOMERS).selectExpr(
        "c_custkey AS o_custkey", "c_nationkey"
    )
    order_month = "trunc(o_orderdate, 'month') AS order_month"
    latest_orders = get_latest_records(orders, ORDERS).selectExpr(
        "o_orderkey", "o_custkey", order_month
    )
    orders_with_country = join_country(
        lookup_join(latest_orders, customer_nations, ["o_custkey"], skew_from=orders),
        "c_nationkey",
        "customer_country",
    )
    return (
        shipments.join(orders_with_country, "o_orderkey")
        .groupBy("supplier_country", "customer_country", "order_month")
        .agg(
            F.sum("lines").alias("lines_cnt"),
            count("*").alias("orders_cnt"),
            F.sum("net").cast("double").alias("net_amount"),
        )
    )


def compute_brand_margin(vault: Vault) -> DataFrame:
    """Compute revenue, supply cost and margin of shipped lines per brand and ship month, using current versions."""
    shipped_lines = (
        vault.current(SAT_LINEITEM)
        .dropna(subset=["l_shipdate", "l_quantity", "l_extendedprice"])
        .withColumn("ship_month", trunc("l_shipdate", "month"))
        .select(
            "hlk_lineitem", "ship_month", "l_quantity", "l_extendedprice", "l_discount"
        )
    )
    line_links = vault.read_by_key(LNK_LINEITEM).select(
        "hlk_lineitem", "hlk_part_supplier"
    )
    part_suppliers = vault.read_by_key(LNK_PART_SUPPLIER).select(
        "hlk_part_supplier", "hk_part"
    )
    costs = (
        vault.current(SAT_PART_SUPPLIER)
        .select("hlk_part_supplier", "ps_supplycost")
        .dropna()
    )
    brands = vault.current(SAT_PART).select("hk_part", "p_brand")
    costs_with_brand = lookup_join(
        part_suppliers.join(costs, "hlk_part_supplier"),
        brands,
        ["hk_part"],
        skew_from=part_suppliers,
    )
    return (
        lookup_join(
            shipped_lines.join(line_links, "hlk_lineitem"),
            costs_with_brand,
            ["hlk_part_supplier"],
            skew_from=line_links,
        )
        .groupBy("p_brand", "ship_month")
        .agg(
            count("*").alias("lines_cnt"),
            F.sum(_net_revenue()).alias("net"),
            F.sum(to_decimal("l_quantity") * to_decimal("ps_supplycost")).alias("cost"),
        )
        .selectExpr(
            "p_brand",
            "ship_month",
            "lines_cnt",
            "double(net) AS net_amount",
            "double(cost) AS cost_amount",
            "double(net - cost) AS margin_amount",
        )
    )


def _net_revenue() -> Column:
    return apply_discount("l_extendedprice", "l_discount")
