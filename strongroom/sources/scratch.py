"""Scratch space on storage shared by all executors."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros

from strongroom.sources.folders import StorageFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str, below: str | None = None) -> str:
    """Return a unique path under ``below``, which defaults to the checkpoint directory."""
    return f"{below or get_checkpoint_dir(spark)}/strongroom-{label}-{uuid4().hex}"


class ScratchSpace:
    """A dedicated directory for materializing intermediate results.

    Materializing a result truncates its lineage, protects it from executor loss and gives Spark accurate
    size statistics. When used as a context manager, the directory is deleted on exit; otherwise it is
    retained so that the results can be read later.
    """

    def __init__(self, spark: SparkSession, label: str, below: str | None = None):
        self._spark = spark
        self._folder = StorageFolder(spark, make_unique_path(spark, label, below))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and return it read back from storage."""
        location = self._folder.locate(uuid4().hex)
        df.write.parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)

    def keep_by_time(self, df: DataFrame, ts_column: str) -> DataFrame:
        """Like ``keep``, but partition by a low-cardinality timestamp column to enable partition pruning."""
        location = self._folder.locate(uuid4().hex)
        micros_df = df.withColumn(ts_column, unix_micros(ts_column))
        micros_df.write.partitionBy(ts_column).parquet(location)
        materialized_df = self._spark.read.schema(micros_df.schema).parquet(location)
        return materialized_df.withColumn(
            ts_column, timestamp_micros(ts_column)
        ).select(*df.columns)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove("")
