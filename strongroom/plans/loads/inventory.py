"""Inspect the rows, row counts and schemas of a vault's stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from strongroom.functions.instants import instant
from strongroom.model import Satellite, Source, Table
from strongroom.operators.frames import create_literal_df, union_all
from strongroom.session import map_concurrently
from strongroom.vault import Vault


def list_stored_rows(
    vault: Vault, since: Mapping[Source, datetime] | None = None
) -> DataFrame:
    """Return the table name, hex ``hash_key`` and audit columns of every row in every table.

    ``hashdiff`` and ``is_deleted`` are null for non-satellite tables. ``since`` optionally maps a
    source to the earliest load timestamp to include for its tables.
    """

    def select_audit_columns(table: Table) -> DataFrame:
        df = vault.read(table)
        is_satellite = isinstance(table, Satellite)
        if min_load_ts := (since or {}).get(vault.model.source_of(table)):
            df = df.filter(col("load_dts") >= instant(min_load_ts))
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"hex({table.key}) AS hash_key",
            "load_dts",
            "record_source",
            f"{'hex(hashdiff)' if is_satellite else 'CAST(NULL AS STRING)'} AS hashdiff",
            f"{'is_deleted' if is_satellite else 'CAST(NULL AS BOOLEAN)'} AS is_deleted",
        )

    return union_all(
        map_concurrently(vault.spark, select_audit_columns, vault.model.tables)
    )


def compute_key_ranges(vault: Vault, *group_columns: str) -> DataFrame:
    """Return the row count and min/max hash key of each non-empty table, optionally split by ``group_columns``."""
    return (
        list_stored_rows(vault)
        .groupBy("table_name", *group_columns)
        .agg(
            count("*").alias("row_count"),
            F.min("hash_key").alias("min_hash_key"),
            F.max("hash_key").alias("max_hash_key"),
        )
    )


def summarize_tables(vault: Vault) -> DataFrame:
    """Return ``compute_key_ranges`` for every table, including empty ones."""
    names_df = create_literal_df(
        vault.spark,
        {"table_name": "string"},
        [(table.name,) for table in vault.model.tables],
    )
    return names_df.join(compute_key_ranges(vault), "table_name", "left").fillna(
        {"row_count": 0}
    )


def row_counts(vault: Vault) -> dict[Table, int]:
    """Return the current row count of each table."""
    tables = vault.model.tables
    # A plain count reads little more than the file footers, whereas grouping by table would process every row.
    counts = map_concurrently(
        vault.spark,
        lambda table: vault.read(table).count() if vault.has_files(table) else 0,
        tables,
    )
    return dict(zip(tables, counts, strict=True))


def list_columns(vault: Vault) -> DataFrame:
    """Return the column names and data types of every table, in schema order."""
    tables = vault.model.tables
    schemas = map_concurrently(
        vault.spark, lambda table: vault.read(table).dtypes, tables
    )
    return create_literal_df(
        vault.spark,
        {
            "table_name": "string",
            "ordinal": "int",
            "column_name": "string",
            "data_type": "string",
        },
        [
            (table.name, ordinal, *column)
            for table, schema in zip(tables, schemas, strict=True)
            for ordinal, column in enumerate(schema, start=1)
        ],
    )
