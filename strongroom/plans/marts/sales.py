"""Order and customer reports in which every order counts exactly once.

Unless noted otherwise, each function expects one row per key, as returned by ``get_latest_records``.
Orders are pre-aggregated per customer before any join, so a customer with very many orders joins to
its name and nation as a single row and does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, grouping_id, lit

from strongroom.functions.instants import timestamp_array
from strongroom.functions.money import to_decimal, round_to_whole_units
from strongroom.model import Source
from strongroom.operators.frames import over
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import get_records_as_of
from strongroom.operators.slicing import SourceFrames
from strongroom.wholesale import CUSTOMERS, NATIONS, ORDERS, REGIONS


def join_geography(
    df: DataFrame, nation_key: str, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``country`` and ``region`` names, dropping rows without a matching nation and region."""
    country_lookup = nations.selectExpr(
        f"n_nationkey AS {nation_key}", "n_name AS country", "n_regionkey"
    )
    region_lookup = regions.selectExpr("r_regionkey AS n_regionkey", "r_name AS region")
    return lookup_join(
        lookup_join(df, country_lookup, [nation_key]), region_lookup, ["n_regionkey"]
    ).drop("n_regionkey")


def aggregate_orders_by_geo_customer(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate order count and amount per region, country and customer name."""
    customer_totals = _aggregate_customer_orders(
        orders,
        customers.selectExpr("c_custkey", "c_nationkey", "c_name AS customer_name"),
    )
    return (
        join_geography(customer_totals, "c_nationkey", nations, regions)
        .withColumnRenamed("country", "customer_country")
        .groupBy("region", "customer_country", "customer_name")
        .agg(*_order_measures())
        .drop("customers_cnt")
    )


def rollup_orders_by_geo(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate orders per market segment, with subtotals per country and region and a grand total.

    ``grouping_level`` is the number of columns a row is grouped by, which distinguishes a subtotal from a null name.
    """
    rollup_columns = ("region", "customer_country", "c_mktsegment")
    customer_totals = _aggregate_customer_orders(
        orders, customers.select("c_custkey", "c_nationkey", "c_mktsegment")
    )
    segment_totals = customer_totals.groupBy("c_nationkey", "c_mktsegment").agg(
        *_partial_sums()
    )
    return (
        join_geography(segment_totals, "c_nationkey", nations, regions)
        .withColumnRenamed("country", "customer_country")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("grouping_level"),
            *_order_measures(),
        )
        .filter("orders_cnt > 0")
        .select(
            "grouping_level",
            *rollup_columns,
            "orders_cnt",
            "customers_cnt",
            "orders_amount",
        )
    )


def aggregate_orders_by_geo_per_load(
    extracts: SourceFrames, load_times: Sequence[datetime]
) -> DataFrame:
    """Aggregate orders per region and country as of each load time. Expects all rows of all extracts."""
    as_of_times = timestamp_array(load_times)

    def select_as_of(source: Source, *columns: str) -> DataFrame:
        return get_records_as_of(
            extracts[source], source, as_of_times, *map(expr, columns)
        )

    orders = select_as_of(ORDERS, "o_custkey", "o_totalprice")
    customers = select_as_of(CUSTOMERS, "c_custkey", "c_nationkey")
    customer_totals = _aggregate_customer_orders(orders, customers, "as_of_ts")
    nations = select_as_of(
        NATIONS,
        "n_nationkey AS c_nationkey",
        "n_name AS customer_country",
        "n_regionkey",
    )
    regions = select_as_of(REGIONS, "r_regionkey AS n_regionkey", "r_name AS region")
    return (
        customer_totals.groupBy("as_of_ts", "c_nationkey")
        .agg(*_partial_sums())
        .join(nations, ["as_of_ts", "c_nationkey"])
        .join(regions, ["as_of_ts", "n_regionkey"])
        .groupBy("as_of_ts", "region", "customer_country")
        .agg(*_order_measures())
    )


def rank_top_customers(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, top_n: int
) -> DataFrame:
    """Return each nation's ``top_n`` customers by order amount, with their share of the nation's total.

    Spark applies the rank limit before the shuffle, so no task has to sort all of a nation's customers.
    """
    priced_orders = orders.filter("o_totalprice IS NOT NULL")
    customer_totals = _aggregate_customer_orders(
        priced_orders,
        customers.selectExpr("c_custkey", "c_nationkey AS nation_key", "c_name"),
    )
    amount_rank = over("row_number()", ["nation_key"], ["amount DESC", "c_custkey"])
    top_customers = customer_totals.withColumn("amount_rank", amount_rank).filter(
        col("amount_rank") <= top_n
    )
    nation_totals = customer_totals.groupBy("nation_key").agg(
        F.sum("amount").alias("nation_amount")
    )
    return (
        top_customers.join(nation_totals, "nation_key")
        .join(nations.selectExpr("n_nationkey AS nation_key", "n_name"), "nation_key")
        .selectExpr(
            "nation_key",
            "amount_rank",
            "n_name AS customer_country",
            "c_custkey AS cust_key",
            "c_name AS customer_name",
            "orders AS orders_cnt",
            "double(amount) AS orders_amount",
            "try_divide(double(amount), double(nation_amount)) AS nation_share",
        )
    )


def _aggregate_customer_orders(
    orders: DataFrame, customers: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the customers that have orders, with the partial sums ``orders``, ``customers`` and ``amount``."""
    totals = orders.groupBy(*extra_keys, col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("orders"), F.sum(to_decimal("o_totalprice")).alias("amount")
    )
    return totals.join(customers, [*extra_keys, "c_custkey"]).withColumn(
        "customers", lit(1)
    )


def _partial_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("orders", "customers", "amount")]


def _order_measures() -> list[Column]:
    return [
        F.sum("orders").alias("orders_cnt"),
        F.sum("customers").alias("customers_cnt"),
        round_to_whole_units(F.sum("amount")).alias("orders_amount"),
    ]
