"""Plan the bucketing layout of vault tables and detect tables that need more buckets.

The layout affects job performance, never results.

``bucketed``
    Every table is hash-bucketed by key, so loads and current views never shuffle its history.
    Requires permission to create tables in the current database. A many-to-one link stores all rows for a
    driving key in one bucket; if a source heavily violates that cardinality, compact the link with 0 buckets.
``plain``
    No table is bucketed. Use this for a vault whose satellites are updated from a change feed.
``auto``
    Only tables from large sources are bucketed, excluding links whose driving key is skewed in the landed data.
    Use this for a vault that is not expected to grow.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Satellite, Source, Table, bucket_key
from strongroom.operators.frames import get_broadcast_threshold, estimate_size_bytes
from strongroom.operators.skew import build_hot_key_predicate
from strongroom.session import get_shuffle_partitions, map_concurrently
from strongroom.vault import Vault

LAYOUTS = ("bucketed", "plain", "auto")

# Loads compare only keys and hashdiffs, which are a small fraction of a source. For sources up to this multiple
# of the broadcast threshold, broadcasting or shuffling them is cheaper than maintaining buckets.
UNBUCKETED_BROADCAST_FACTOR = 4
MIN_BUCKET_BYTES = 512 << 10
TARGET_BUCKET_BYTES = 1 << 30
OUTGROWN_BUCKET_BYTES = 4 * TARGET_BUCKET_BYTES

# Approximate on-disk bytes per value. Audit columns have low cardinality and compress to almost nothing.
TYPE_BYTES = {"binary": 16, "string": 12}
DEFAULT_TYPE_BYTES = 4
AUDIT_COLUMNS = ("load_dts", "record_source", "valid_from", "valid_to", "is_deleted")


def plan_bucket_counts(
    source_dfs: Mapping[Source, DataFrame], layout: str
) -> dict[Table, int]:
    """Return the bucket counts that ``layout`` assigns to the target tables of the given sources."""
    if layout not in LAYOUTS:
        raise ValueError(f"the layout must be one of {', '.join(LAYOUTS)}")
    counts = {}
    for source, df in source_dfs.items():
        source_bytes = estimate_size_bytes(df)
        spark = df.sparkSession
        if layout == "bucketed":
            counts |= estimate_bucket_counts(spark, source, source_bytes)
        elif (
            layout == "auto"
            and source_bytes
            > UNBUCKETED_BROADCAST_FACTOR * get_broadcast_threshold(spark)
        ):
            estimates = estimate_bucket_counts(spark, source, source_bytes)
            counts |= {
                table: count
                for table, count in estimates.items()
                if not _has_bucket_skew(df, source, table)
            }
    return counts


def estimate_bucket_counts(
    spark: SparkSession, source: Source, source_bytes: int
) -> dict[Table, int]:
    """Estimate a bucket count for each of a source's tables from the source size.

    A satellite's count scales with its row width. A hub or link uses the count of the widest table
    with the same bucket key, which enables bucketed joins between them.
    """
    estimated_rows = source_bytes / _width(source.landed_columns)

    def row_width(table: Table) -> int:
        peers = [
            other for other in source.tables if bucket_key(other) == bucket_key(table)
        ]
        return max(
            _width(source.layout_of(other))
            for other in ([table] if isinstance(table, Satellite) else peers)
        )

    return {
        table: bucket_count(spark, estimated_rows * row_width(table))
        for table in source.tables
    }


def bucket_count(spark: SparkSession, table_bytes: float) -> int:
    """Return the shuffle partition count, adjusted to avoid tiny or huge buckets and capped at Spark's maximum."""
    preferred = min(get_shuffle_partitions(spark), int(table_bytes // MIN_BUCKET_BYTES))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max_buckets, max(2, preferred, math.ceil(table_bytes / TARGET_BUCKET_BYTES))
    )


def find_underbucketed_tables(vault: Vault) -> dict[Table, int]:
    """Return the recommended bucket count for each table that should be compacted into more buckets."""
    sizes = map_concurrently(
        vault.spark, lambda table: vault.store.size(table.name), vault.model.tables
    )
    recommendations = {}
    for table, size in zip(vault.model.tables, sizes, strict=True):
        if size > OUTGROWN_BUCKET_BYTES:
            current_count = vault.bucket_count(table) or 1
            target_count = bucket_count(vault.spark, size)
            if (
                size > current_count * OUTGROWN_BUCKET_BYTES
                and target_count > current_count
            ):
                recommendations[table] = target_count
    return recommendations


def _has_bucket_skew(rows: DataFrame, source: Source, table: Table) -> bool:
    return (
        bucket_key(table) != table.key
        and build_hot_key_predicate(rows, source.key_of(table.driving)) is not None
    )


def _width(columns: Mapping[str, str]) -> int:
    return sum(
        TYPE_BYTES.get(dtype, DEFAULT_TYPE_BYTES)
        for name, dtype in columns.items()
        if name not in AUDIT_COLUMNS
    )
