"""Materialize intermediate tables on shared storage so that jobs can recover from executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strongroom.sources.scratch import ScratchSpace

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchSpace):
    """Scratch space that cleans up a step's shuffle files once its result is written.

    This bounds a multi-step job's local disk usage by its largest step rather than the sum of all steps.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            if previous_value != "true":
                conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in a directory that outlives this call, so the caller can read it later."""
    return Workspace(df.sparkSession, label).keep(df)
