"""Backfill reports: rows added per order date, and keys that no dated load covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from strongroom.functions.hashing import SEPARATOR
from strongroom.model import Model
from strongroom.operators.frames import (
    UP_TO_CURRENT,
    create_literal_df,
    over,
    union_all,
)
from strongroom.operators.slicing import propagate_earliest_mark
from strongroom.plans.loads.inventory import list_stored_rows
from strongroom.plans.loads.runs import BACKFILL, read_finished_runs
from strongroom.sources.landing import Extracts
from strongroom.sources.scratch import ScratchSpace
from strongroom.vault import Vault


def get_run_dates(vault: Vault, run_kind: str) -> DataFrame:
    """Return the ``load_dts`` and ``load_date`` of every finished run of the given kind."""
    run_dates = [
        (run.load_ts, run.load_date)
        for run in read_finished_runs(vault.store)
        if run.kind == run_kind
    ]
    return create_literal_df(
        vault.spark, {"load_dts": "timestamp", "load_date": "date"}, run_dates
    )


def compute_growth_per_date(vault: Vault) -> DataFrame:
    """Return the number of rows added and the cumulative row count for each table and backfilled date.

    Rows from other loads are included in the cumulative count from the first date.
    """
    return (
        list_stored_rows(vault)
        .groupBy("table_name", "load_dts")
        .count()
        .join(get_run_dates(vault, BACKFILL), "load_dts", "left")
        .groupBy("load_date", "table_name")
        .agg(F.sum("count").alias("rows_added"))
        .withColumn(
            "rows_total",
            over("sum(rows_added)", ["table_name"], ["load_date"], UP_TO_CURRENT),
        )
        .filter("load_date IS NOT NULL")
    )


def find_unreachable_keys(extracts: Extracts, model: Model) -> DataFrame:
    """Find the natural keys in the latest extracts that no dated load would ever write."""
    scratch = ScratchSpace(extracts.spark, "reach")
    origin_sources = {step.origin for step in model.steps}
    marked_dfs = propagate_earliest_mark(
        extracts.newest(),
        model,
        lit(True),
        lambda source, df: scratch.keep(df) if source in origin_sources else df,
    )
    return union_all(
        df.filter("reached_at IS NULL").select(
            lit(source.name).alias("source_table"),
            concat_ws(SEPARATOR, *source.key).alias("natural_key"),
        )
        for source, df in marked_dfs.items()
    ).distinct()
