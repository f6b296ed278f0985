"""The order-line fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, struct, try_multiply

from strongroom.functions.money import apply_discount, to_decimal, to_decimal_or_zero
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import (
    drop_null_keys,
    get_latest_records,
    get_records_with_previous,
)
from strongroom.wholesale import LINE_PRICE_COLUMNS, LINE_ITEMS, PART_SUPPLIERS, ORDERS


def build_order_line_facts(
    lines: DataFrame, orders: DataFrame, part_suppliers: DataFrame
) -> DataFrame:
    """Return each line's latest amounts, with the supply cost as of the time the line was first seen.

    Lines with no matching order, or no part-supplier record as of that time, are kept with nulls in those columns.
    """
    latest_lines = (
        drop_null_keys(lines, LINE_ITEMS)
        .groupBy(*LINE_ITEMS.key)
        .agg(
            F.min("extract_ts").alias("first_seen"),
            F.max(struct("extract_ts", "row_id", *LINE_PRICE_COLUMNS)).alias("last"),
        )
        .select(
            *LINE_ITEMS.key,
            "first_seen",
            *(f"last.{column}" for column in LINE_PRICE_COLUMNS),
        )
    )
    # Collect at most one entry per extract into an array, so the as-of match is an equi-join instead of a range join.
    cost_changes = (
        get_records_with_previous(part_suppliers, PART_SUPPLIERS, ["ps_supplycost"])
        .filter("now IS DISTINCT FROM before")
        .groupBy(*PART_SUPPLIERS.key)
        .agg(collect_list(struct("extract_ts", "now.ps_supplycost")))
        .toDF("l_partkey", "l_suppkey", "costs")
    )
    order_headers = get_latest_records(orders, ORDERS).selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey", "o_orderdate"
    )

    unit_cost = expr(
        "array_max(filter(costs, cost -> cost.extract_ts <= first_seen)).ps_supplycost"
    )
    lines_with_cost = lookup_join(
        latest_lines, cost_changes, ["l_partkey", "l_suppkey"], "left", skew_from=lines
    ).select(*LINE_ITEMS.key, *LINE_PRICE_COLUMNS, unit_cost.alias("unit_cost"))
    net = apply_discount("l_extendedprice", "l_discount")
    tax_factor = 1 + to_decimal_or_zero("l_tax")
    # The product of three very large values can overflow a decimal, so fall back to double.
    gross = coalesce(
        try_multiply(net, tax_factor).cast("double"), net.cast("double") * tax_factor
    )
    return lookup_join(
        lines_with_cost, order_headers, ["l_orderkey"], "left", skew_from=lines
    ).select(
        *LINE_ITEMS.key,
        "o_custkey",
        "o_orderdate",
        net.cast("double").alias("net_amount"),
        gross.alias("gross_amount"),
        "unit_cost",
        (to_decimal("unit_cost") * to_decimal("l_quantity"))
        .cast("double")
        .alias("cost_amount"),
    )
