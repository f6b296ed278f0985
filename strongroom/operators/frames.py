"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit, unix_micros

from strongroom.functions.instants import from_micros, format_utc
from strongroom.model import to_ddl

UP_TO_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(
    function: str, partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> Column:
    """Build a window expression from a SQL function, partition columns and SQL sort expressions."""
    return expr(
        f"{function} OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"
    )


def first_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the first row of each group.

    Spark applies the window group limit both before and after the shuffle, so even a very large group
    shuffles only one row per input partition.
    """
    rank = over("rank()" if with_ties else "row_number()", partition_by, order_by)
    return rows.withColumn("_place", rank).where("_place = 1").drop("_place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small metadata DataFrame that can be evaluated without a Python worker."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    parsed = from_json(
        lit(records_json), f"ARRAY<STRUCT<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame, preserving its partitioning, and unpersist it on exit."""
    # Spark looks up cached data by plan. Make the plan unique so a load with a different file listing cannot match it.
    rows = rows.where(lit(uuid4().hex).isNotNull()).persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def format_for_display(rows: DataFrame) -> DataFrame:
    """Format vault rows for display, with hashes as upper-case hex and ``valid_to`` as a UTC string.

    The open-ended ``valid_to``, in the year 9999, is outside the timestamp range of clients such as pandas.
    """
    formatted_columns = {
        name: F.hex(name) for name, data_type in rows.dtypes if data_type == "binary"
    }
    if ("valid_to", "timestamp") in rows.dtypes:
        formatted_columns["valid_to"] = format_utc("valid_to")
    return rows.withColumns(formatted_columns)


def get_time_range(
    rows: DataFrame, time_column: Column | str
) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column, or None if it has no non-null values."""
    min_micros, max_micros = rows.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths out of the JVM."""
    return len(rows._jdf.inputFiles())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)
