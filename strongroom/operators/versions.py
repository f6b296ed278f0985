"""Queries over insert-only satellites: current rows, point-in-time states and validity intervals.

Stored rows are never end-dated, so the end of each validity interval is derived at read time.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, isnull, struct

from strongroom.functions.instants import OPEN_END, entries_in_range, instant
from strongroom.operators.frames import first_per_group, union_all
from strongroom.operators.timelines import with_timeline_context


def current(versions_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest version of each key, unless it is a tombstone.

    A deleted key is omitted rather than falling back to an older version. A null ``is_deleted`` counts as
    not deleted, and versions that tie on ``valid_from`` are all kept.
    """
    return first_per_group(
        versions_df, [key_col], ["valid_from DESC"], with_ties=True
    ).filter("is_deleted IS NOT TRUE")


def get_versions_as_of(
    versions_df: DataFrame, key_col: str, as_of_ts: datetime
) -> DataFrame:
    """Return the versions that were current at ``as_of_ts``."""
    return current(versions_df.filter(col("valid_from") <= instant(as_of_ts)), key_col)


def build_history(versions_df: DataFrame, key_col: str) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``is_current`` and ``valid_to`` taken from the next version.

    The validity intervals are half-open and contiguous.
    """
    validity_cols = {
        "valid_to": coalesce("next_time", "valid_to"),
        "is_current": isnull("next_time"),
    }
    numbered_df = with_timeline_context(
        versions_df, key_col, "valid_from"
    ).withColumnRenamed("place", "version_no")
    return numbered_df.withColumns(validity_cols).drop("next_time")


def build_merged_history(
    satellite_dfs: Mapping[str, DataFrame], key_col: str
) -> DataFrame:
    """Merge sibling satellites into one timeline, with a row per key and timestamp at which any of them changed.

    The result has the key, ``valid_from``, ``valid_to``, ``is_current`` and one struct per satellite, named
    as in ``satellite_dfs``. Each struct holds the version in effect, or null before the satellite's first version.
    Forward-filling versions in a single sort avoids a range join per satellite.
    """
    # Spark only recognizes that a union of bucketed tables is still bucketed if the key has its own alias.
    changes_df = union_all(
        versions_df.select(
            col(key_col).alias("_key"),
            "valid_from",
            struct(*versions_df.drop(key_col).columns).alias(name),
        )
        for name, versions_df in satellite_dfs.items()
    )
    return (
        with_timeline_context(
            changes_df, "_key", "valid_from", carry=list(satellite_dfs)
        )
        .filter("next_time IS DISTINCT FROM valid_from")
        .select(
            col("_key").alias(key_col),
            "valid_from",
            coalesce("next_time", instant(OPEN_END)).alias("valid_to"),
            expr("next_time IS NULL AS is_current"),
            *satellite_dfs,
        )
    )


def expand_to_snapshots(intervals_df: DataFrame, calendar: Column) -> DataFrame:
    """Explode each validity interval into one row per calendar ``snapshot_ts`` that falls within it."""
    snapshot_times = entries_in_range(calendar, col("valid_from"), col("valid_to"))
    return intervals_df.withColumn("snapshot_ts", explode(snapshot_times))
