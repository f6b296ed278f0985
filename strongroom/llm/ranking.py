"""Global ranks and running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from strongroom.llm.storage import materialize
from strongroom.operators.frames import create_literal_df


def with_global_rank(
    df: DataFrame, order_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Add a zero-based global ``rank``, and ``weight_before``, the total weight of all preceding rows.

    Rows are range-partitioned and numbered in parallel; only per-partition totals are collected to the driver.
    End ``order_cols`` with a unique column so that a skewed value can span multiple partitions. Sampling the
    range boundaries evaluates ``df`` a second time, so it should be materialized or cheap to recompute.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    offsets, rank_offset, weight_offset = [], 0, 0
    for partition_id, row_count, partition_weight in sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.sum(row_weight)).collect()
    ):
        offsets.append((partition_id, rank_offset, weight_offset))
        rank_offset = rank_offset + row_count
        weight_offset = weight_offset + partition_weight
    offsets_df = create_literal_df(
        df.sparkSession,
        {"_range": "int", "_rank": "bigint", "_total": "bigint"},
        offsets,
    )

    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The offsets are safe to broadcast: there is only one row per shuffle partition.
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rank") + row_number().over(partition_window) - 1).alias("rank"),
        (col("_total") + F.sum(row_weight).over(partition_window) - row_weight).alias(
            "weight_before"
        ),
    )
