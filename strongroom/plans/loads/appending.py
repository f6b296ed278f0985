"""Apply source batches to their target vault tables.

Each table depends only on its batch and its own stored rows, so all tables are written concurrently. The
bucketed tables of an entity share a single pass that hashes the keys and shuffles the rows into buckets. Every
other table scans only the source columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.functions.instants import instant
from strongroom.model import Satellite, Table
from strongroom.operators import deltas
from strongroom.operators.deltas import SourceBatch
from strongroom.operators.frames import (
    get_broadcast_threshold,
    cached,
    estimate_size_bytes,
    fits_broadcast,
)
from strongroom.operators.joins import selective_semi_join
from strongroom.session import concurrent_jobs, map_concurrently
from strongroom.sources.tables import BucketSpec
from strongroom.vault import Vault


def append_deliveries(vault: Vault, deliveries: Sequence[SourceBatch]) -> None:
    """Append new and changed rows. Batches must not be older than the stored rows."""
    if any(batch.source.is_feed for batch in deliveries):
        raise ValueError(
            "change messages can come late or twice; load them with replay_delivery"
        )

    def append_to_table(batch: SourceBatch, table: Table) -> None:
        # One task per bucket is only worthwhile if rows are read from or written to buckets.
        bucket_spec = vault.store.buckets_in_use(table.name, _get_slice_bytes(batch))
        read_table = vault.read_by_key if bucket_spec else vault.read
        existing_df = read_table(table) if vault.has_files(table) else None
        if (
            existing_df is not None
            and batch.is_slice
            and not fits_broadcast(existing_df)
        ):
            existing_df = _filter_to_batch_keys(existing_df, batch, table, bucket_spec)
        delta_df = _compute_delta(vault, batch, table, existing_df, bucket_spec)
        if batch.load_dts is not None:
            delta_df = delta_df.withColumn("load_dts", instant(batch.load_dts))
        vault.append(table, delta_df, _get_slice_bytes(batch))

    map_concurrently(
        vault.spark,
        lambda batch: _for_each_table(vault, batch, append_to_table),
        deliveries,
    )


def replay_batch(vault: Vault, batch: SourceBatch, since: datetime) -> None:
    """Rebuild history from ``since`` onwards to incorporate late-arriving rows.

    The batch must contain every row from ``since`` onwards, including rows already loaded; a slice needs
    only those rows for its own keys. Stored rows that are already correct are left unchanged.
    """

    def replay_table(batch: SourceBatch, table: Table) -> None:
        bucket_spec = vault.buckets(table)
        if not vault.has_files(table):
            vault.append(
                table,
                _compute_delta(vault, batch, table, None, bucket_spec),
                _get_slice_bytes(batch),
            )
            return
        existing_df = vault.read_for_correction(table)
        if batch.is_slice:
            existing_df = _filter_to_batch_keys(existing_df, batch, table, bucket_spec)
        is_before_cutoff = col(table.time) < instant(since)
        rebuilt_df = _compute_delta(
            vault, batch, table, existing_df.filter(is_before_cutoff), bucket_spec
        )
        vault.correct(
            table,
            existing_df.filter(~is_before_cutoff),
            rebuilt_df,
            _get_slice_bytes(batch),
        )

    if batch.source.is_feed:
        vault.check_can_take_feed(batch.source.satellites)
    _for_each_table(vault, batch, replay_table, is_replay=True)


def _get_slice_bytes(batch: SourceBatch) -> int | None:
    """Return the size of a slice, which is known because slices are materialized before loading; otherwise None."""
    return estimate_size_bytes(batch.rows) if batch.is_slice else None


def _for_each_table(
    vault: Vault,
    batch: SourceBatch,
    write_table: Callable[[SourceBatch, Table], None],
    *,
    is_replay: bool = False,
) -> None:
    source = batch.source
    co_bucketed_tables = _get_co_bucketed_tables(vault, batch)
    with ExitStack() as stack, concurrent_jobs(batch.rows.sparkSession) as submit:
        for table in source.tables:
            if not isinstance(table, Satellite) and table not in co_bucketed_tables:
                submit(write_table, batch, table)
        # Links also need the superseded rows. Satellites do not, and share one hot-key detection pass.
        if source.satellites and not source.is_feed:
            batch = batch.thinned()
        for satellite in source.satellites:
            if satellite not in co_bucketed_tables:
                submit(write_table, batch, satellite)
        if co_bucketed_tables:
            # An unchanged record can start a version only if a stored version lies between it and the previous record.
            changes_only = batch.mostly_repeats and (
                is_replay or not any(map(vault.has_files, co_bucketed_tables))
            )
            bucketed_df = deltas.bucketed_entity_records(
                batch,
                max(map(vault.bucket_count, co_bucketed_tables)),
                changes_only=changes_only,
            )
            batch = replace(batch, shared=stack.enter_context(cached(bucketed_df)))
            for table in co_bucketed_tables:
                submit(write_table, batch, table)


def _get_co_bucketed_tables(vault: Vault, batch: SourceBatch) -> list[Table]:
    """Return the source entity's tables bucketed by key, if there are several and the batch holds full extracts."""
    source = batch.source
    if source.is_feed or batch.is_slice:
        return []
    entity_tables = {
        source.entity,
        *(
            satellite
            for satellite in source.satellites
            if satellite.parent == source.entity
        ),
    }
    bucketed_tables = [
        table
        for table in source.tables
        if table in entity_tables and _is_bucketed_by_key(vault, table)
    ]
    return bucketed_tables if len(bucketed_tables) > 1 else []


def _is_bucketed_by_key(vault: Vault, table: Table) -> bool:
    bucket_spec = vault.buckets(table)
    return bucket_spec is not None and bucket_spec.column == table.key


def _compute_delta(
    vault: Vault,
    batch: SourceBatch,
    table: Table,
    existing_df: DataFrame | None,
    bucket_spec: BucketSpec | None,
) -> DataFrame:
    if not isinstance(table, Satellite):
        keys_df = deltas.build_key_rows(batch, table)
        if bucket_spec is None:
            return deltas.filter_new_keys(keys_df, table, existing_df)
        return deltas.filter_new_keys(
            vault.arrange(table, keys_df), table, existing_df, bucket_spec.column
        )
    if batch.source.is_feed:
        return deltas.detect_cdc_changes(
            deltas.build_candidate_versions(batch, table), table, existing_df, batch
        )
    num_buckets = bucket_spec and bucket_spec.count
    # Nearly all rows of a single extract are kept, so shuffle them directly into their buckets.
    shuffle_to_buckets = batch.shared is not None or (num_buckets and batch.load_ts)
    if existing_df is None and not batch.snapshots and not shuffle_to_buckets:
        return deltas.build_initial_versions(batch, table)
    candidates_df = deltas.build_candidate_versions(batch, table, num_buckets)
    if batch.snapshots:
        return deltas.detect_snapshot_changes(
            candidates_df, table, existing_df, batch.snapshots
        )
    return deltas.detect_changed_versions(
        candidates_df, table, existing_df, once_per_key=batch.load_ts is not None
    )


def _filter_to_batch_keys(
    existing_df: DataFrame,
    batch: SourceBatch,
    table: Table,
    bucket_spec: BucketSpec | None,
) -> DataFrame:
    """Filter the stored rows to the keys present in a small batch.

    The history is scanned but not sorted, as long as the keys fit in memory: either all of them
    (broadcast join) or at least those of each bucket (shuffle hash join).
    """
    key_rows_df = deltas.build_key_rows(
        batch, table.parent if isinstance(table, Satellite) else table
    )
    keys_df = key_rows_df.select(table.key)
    broadcast_threshold = get_broadcast_threshold(existing_df.sparkSession)
    if not bucket_spec:
        return selective_semi_join(existing_df, keys_df)
    bucket_keys_df = key_rows_df.select(bucket_spec.column)
    if (
        broadcast_threshold
        < estimate_size_bytes(bucket_keys_df)
        <= broadcast_threshold * bucket_spec.count
    ):
        bucket_keys_df = bucket_keys_df.hint("shuffle_hash")
    matched_df = existing_df.join(bucket_keys_df, bucket_spec.column, "left_semi")
    return (
        matched_df
        if bucket_spec.column == table.key
        else matched_df.join(keys_df, table.key, "left_semi")
    )
