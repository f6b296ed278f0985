"""Daily warehouse pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strongroom.layout import plan_bucket_counts
from strongroom.plans.loads.loader import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    load_by_date,
)
from strongroom.plans.marts.orders_by_geo import rebuild_mart
from strongroom.sources.landing import Extracts
from strongroom.sources.tables import TableStore
from strongroom.vault import Vault
from strongroom.wholesale import WHOLESALE_MODEL


def run_daily_pipeline(
    spark: SparkSession,
    source_dir: str,
    vault_root: str,
    load_date: date | str | None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    layout: str = "bucketed",
) -> DataFrame:
    """Create the vault if it does not exist, load one day's orders, and rebuild the orders-by-geography mart."""
    extracts = Extracts.read(
        spark,
        source_dir,
        WHOLESALE_MODEL.sources,
        record_in=TableStore(spark, vault_root),
    )
    vault = Vault.create(
        spark, vault_root, WHOLESALE_MODEL, buckets=plan_bucket_counts(extracts, layout)
    )
    load_by_date(vault, extracts, load_date, options)
    return rebuild_mart(vault)
