"""Helpers that set up vaults and table stores for the self-contained queries.

A function in a ``queries`` module needs only a session and a directory of source tables. It runs its
job end to end in a new directory under the cluster's shared scratch directory and returns the result.
Functions that take a ``root`` store their tables there instead, overwriting or extending the output of
earlier calls. To work with a persistent vault, call the underlying jobs directly.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from strongroom.layout import plan_bucket_counts
from strongroom.model import Model, Table
from strongroom.operators.deltas import SourceBatch
from strongroom.plans.loads.integration import append_change_feed
from strongroom.plans.loads.loader import LoadOptions, append_extracts, load_full
from strongroom.plans.loads.runs import DEFAULT_SOURCE_NAME
from strongroom.sources.conforming import PlainDatabase
from strongroom.sources.landing import Extracts, read_source
from strongroom.sources.scratch import make_unique_path
from strongroom.sources.tables import TableStore
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    SAT_CUSTOMER_BALANCE,
    WHOLESALE_MODEL,
)

# Default order date for queries that take a date parameter.
DEFAULT_LOAD_DATE = date(1998, 4, 22)


def create_vault_for_extracts(extracts: Extracts, model: Model) -> Vault:
    """Create an empty vault with bucket counts sized for the extracts."""
    root = make_unique_path(extracts.spark, "vault")
    return Vault.create(
        extracts.spark, root, model, buckets=plan_bucket_counts(extracts, "auto")
    )


def publish_to_new_schema(vault: Vault) -> str:
    """Publish a vault to a uniquely named schema and return the schema name."""
    schema = f"vault_{uuid4().hex}"
    vault.publish(schema)
    return schema


def create_empty_vault(
    spark: SparkSession, source_dir: str, *tables: Table
) -> tuple[Vault, Extracts]:
    """Create an empty vault for the given tables (default: all) and return it with its source extracts."""
    model = WHOLESALE_MODEL.only(*tables) if tables else WHOLESALE_MODEL
    extracts = Extracts.read(spark, source_dir, model.sources)
    return create_vault_for_extracts(extracts, model), extracts


def build_loaded_vault(
    spark: SparkSession, source_dir: str, *tables: Table, detect_deletes: bool = False
) -> Vault:
    """Create a vault for the given tables and load the full extract history into it."""
    vault, extracts = create_empty_vault(spark, source_dir, *tables)
    append_extracts(vault, extracts, LoadOptions(detect_deletes=detect_deletes))
    return vault


def build_narrow_source_vault(
    spark: SparkSession, source_dir: str, *tables: Table
) -> Vault:
    """Create a vault for the given tables (default: all) and run one full load from a plain order database."""
    database = PlainDatabase.in_folder(spark, source_dir)
    model = database.model.only(*tables) if tables else database.model
    extracts = database.extract(model.sources, datetime.now(UTC))
    vault = create_vault_for_extracts(extracts, model)
    load_full(vault, extracts, LoadOptions(src_name="order-database"))
    return vault


def build_balance_vault(spark: SparkSession, source_dir: str) -> Vault:
    """Create a vault and load its balance satellite from the customer extracts, then the customer change feed."""
    model = WHOLESALE_MODEL.only(SAT_CUSTOMER_BALANCE)
    extracts = Extracts.read(spark, source_dir, model.sources)
    vault = Vault.create(spark, make_unique_path(spark, "vault"), model)
    append_extracts(vault, extracts)
    extract_batch = SourceBatch(CUSTOMERS, extracts[CUSTOMERS], DEFAULT_SOURCE_NAME)
    feed_batch = SourceBatch(
        CUSTOMER_FEED, read_source(spark, source_dir, CUSTOMER_FEED), "feed"
    )
    append_change_feed(vault, SAT_CUSTOMER_BALANCE, extract_batch, feed_batch)
    return vault


def open_store(spark: SparkSession, root: str | None) -> TableStore:
    """Open the table store at ``root``, or a new empty store if no root is given."""
    return TableStore(spark, root or make_unique_path(spark, "tables"))
