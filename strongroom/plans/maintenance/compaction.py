"""Compact the small files produced by repeated appends into fewer, larger files."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strongroom.functions.hashing import row_checksum
from strongroom.model import Table, bucket_key
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.tables import BucketSpec, TableStore
from strongroom.vault import Vault

TARGET_FILE_BYTES = 256 << 20


class CompactionError(RuntimeError):
    """Raised when the rewritten table's rows do not match the original's."""


@dataclass(frozen=True)
class CompactionResult:
    """A table's file counts before and after compaction."""

    table_name: str
    files_before: int
    files_after: int


def compact_table(
    vault: Vault, table: Table, bucket_count: int | None = None
) -> CompactionResult:
    """Rewrite a table as one file per bucket, or as files near the target size if it is unbucketed.

    The new files replace the old ones atomically, and only after their rows have been verified. Withdrawn
    rows are dropped, and the tail of small appends is merged in. Pass ``bucket_count`` to change the
    number of buckets, or 0 to remove bucketing.
    """
    bucket_spec = vault.store.version(table.name).buckets
    if bucket_count is not None:
        bucket_spec = (
            BucketSpec(bucket_key(table), bucket_count) if bucket_count else None
        )
    return _rewrite_table(
        vault.store, table.name, vault.read(table), bucket_spec, [table.key, table.time]
    )


def compact_auxiliary_tables(vault: Vault) -> list[CompactionResult]:
    """Compact tables outside the model, such as the quarantine table, that have been appended to.

    Unbucketed tables are sorted by their first two columns, which separates old and new messages in streaming tables.
    """
    store = vault.store
    model_table_names = {table.name for table in vault.model.tables}

    def needs_compaction(name: str) -> bool:
        version = store.version(name)
        return bool(version.columns) and store.file_count(name) > max(
            1, version.published_files
        )

    def compact(name: str) -> CompactionResult:
        df = store.read(name)
        return _rewrite_table(
            store, name, df, store.version(name).buckets, df.columns[:2]
        )

    return map_concurrently(
        vault.spark,
        compact,
        filter(needs_compaction, sorted(set(store.names()) - model_table_names)),
    )


def _rewrite_table(
    store: TableStore,
    name: str,
    df: DataFrame,
    bucket_spec: BucketSpec | None,
    sort_columns: list[str],
) -> CompactionResult:
    version = store.version(name)
    files_before = store.file_count(name)
    if files_before == 0:
        store.clear(name, version.columns, bucket_spec)
        return CompactionResult(name, 0, 0)
    output_df = df
    if bucket_spec is None:
        file_count = min(files_before, math.ceil(store.size(name) / TARGET_FILE_BYTES))
        output_df = df.repartitionByRange(
            file_count, *sort_columns
        ).sortWithinPartitions(*sort_columns)

    def verify_checksum(written_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            store.spark,
            lambda: compute_checksum(df),
            lambda: compute_checksum(written_df),
        )
        if expected != actual:
            raise CompactionError(
                f"{name} had {expected} but was rewritten with {actual}"
            )

    store.replace(
        name,
        output_df,
        buckets=bucket_spec,
        notes=version.notes,
        verify=verify_checksum,
    )
    return CompactionResult(name, files_before, store.file_count(name))


def compute_checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, both independent of row order and partitioning."""
    hashable_exprs = [
        f"map_entries({name})" if data_type.startswith("map") else name
        for name, data_type in df.dtypes
    ]
    hash_sum = F.sum(row_checksum(hashable_exprs).cast("decimal(28, 0)")).alias(
        "hash_sum"
    )
    return df.agg(count("*").alias("row_count"), hash_sum).first()
