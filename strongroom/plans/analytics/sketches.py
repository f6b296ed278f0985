"""Approximate aggregations using mergeable sketches.

Sketches have a fixed size and are built before the shuffle, so these aggregations stay cheap
regardless of row count or key skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from strongroom.operators.frames import UP_TO_CURRENT, over, union_all
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import all_not_null, get_latest_records
from strongroom.operators.slicing import SourceFrames
from strongroom.wholesale import CUSTOMERS, LINE_ITEMS, ORDERS, SUPPLIERS

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# The rank error of a quantile is at most 1/10,000 of the group's row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Keeps the count error of a frequent value below 0.1% of the total row count.
FREQUENCY_COUNTERS = 6_000
# Midway between the share of rows that must be reported (1%) and the share that must not (0.5%).
HOT_KEY_SHARE = 0.0075


def estimate_key_growth(extracts: SourceFrames) -> DataFrame:
    """Return the row count and the approximate distinct and cumulative key counts for each extract.

    The cumulative count estimates the size of the hub or link after the extract is loaded.
    """
    keys_df = union_all(
        df.select(
            lit(source.name).alias("source_table"),
            "extract_ts",
            when(all_not_null(source.key), xxhash64(*source.key)).alias("key"),
        )
        for source, df in extracts.items()
    )
    running_sketch = over(
        "hll_union_agg(sketch)", ["source_table"], ["extract_ts"], UP_TO_CURRENT
    )
    return (
        keys_df.groupBy("source_table", "extract_ts")
        .agg(
            count("*").alias("rows_read"),
            hll_sketch_agg("key", DISTINCT_PRECISION).alias("sketch"),
        )
        .withColumns(
            {
                "keys_in_extract": hll_sketch_estimate("sketch"),
                "keys_so_far": hll_sketch_estimate(running_sketch),
            }
        )
        .drop("sketch")
    )


def estimate_geo_distinct_counts(
    line_items: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Estimate distinct orders, customers and parts by supplier nation and ship month.

    A null month marks the total across all months. Distinct counts are not additive, so totals merge the sketches.
    """
    shipped_lines = (
        get_latest_records(line_items, LINE_ITEMS)
        .filter("l_shipdate IS NOT NULL")
        .selectExpr(*LINE_ITEMS.key, "trunc(l_shipdate, 'month') AS ship_month")
    )
    supplier_nations = (
        get_latest_records(suppliers, SUPPLIERS)
        .selectExpr("s_suppkey AS l_suppkey", "s_nationkey")
        .dropna()
    )
    order_customers = get_latest_records(orders, ORDERS).selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )
    enriched_df = lookup_join(
        lookup_join(
            shipped_lines, supplier_nations, ["l_suppkey"], skew_from=line_items
        ),
        order_customers,
        ["l_orderkey"],
        skew_from=line_items,
    )

    metric_columns = {
        "approx_orders": "l_orderkey",
        "approx_customers": "o_custkey",
        "approx_parts": "l_partkey",
    }
    monthly_df = enriched_df.groupBy("s_nationkey", "ship_month").agg(
        count("*").alias("lines_cnt"),
        *(
            hll_sketch_agg(column, DISTINCT_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    return monthly_df.groupingSets(
        [["s_nationkey", "ship_month"], ["s_nationkey"]], "s_nationkey", "ship_month"
    ).agg(
        F.sum("lines_cnt").alias("lines_cnt"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in metric_columns
        ),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of order totals by customer nation."""
    order_totals = get_latest_records(
        orders, ORDERS, "o_orderkey", "o_custkey", "o_totalprice"
    ).dropna()
    customer_nations = get_latest_records(customers, CUSTOMERS).selectExpr(
        "c_custkey AS o_custkey", "c_nationkey"
    )
    quantiles = percentile_approx(
        "o_totalprice", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(order_totals, customer_nations, ["o_custkey"], skew_from=orders)
        .groupBy("c_nationkey")
        .agg(
            count("*").alias("orders_cnt"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    dfs_by_column: Mapping[str, DataFrame], min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Return, for each column, the values estimated to make up at least ``min_share`` of its non-null rows."""
    values_df = union_all(
        df.filter(f"{column} IS NOT NULL").selectExpr(
            f"'{column}' AS column_name", f"{column} AS key_value"
        )
        for column, df in dfs_by_column.items()
    )
    # Upper bound on the number of values that can reach the threshold, with headroom for estimation error.
    top_k = math.ceil(2 / min_share)
    return (
        values_df.groupBy("column_name")
        .agg(
            count("*").alias("total_rows"),
            expr(
                f"approx_top_k(key_value, {top_k}, {max(FREQUENCY_COUNTERS, 20 * top_k)}) AS frequent"
            ),
        )
        .selectExpr(
            "column_name", "inline(frequent) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )
