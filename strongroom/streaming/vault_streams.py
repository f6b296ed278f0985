"""Incrementally load vault tables from streams of extract rows or change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.instants import instant
from strongroom.model import Source
from strongroom.operators.deltas import SourceBatch
from strongroom.operators.frames import get_time_range
from strongroom.operators.joins import selective_semi_join
from strongroom.operators.records import drop_null_keys
from strongroom.plans.loads.appending import append_deliveries, replay_batch
from strongroom.plans.loads.quarantine import quarantine_keyless
from strongroom.plans.loads.runs import RunBook
from strongroom.session import concurrent_jobs, run_concurrently
from strongroom.sources.scratch import ScratchSpace
from strongroom.streaming.runner import Landing
from strongroom.vault import Vault


def start_vault_stream(
    landing: Landing, vault: Vault, source: Source, record_source: str
) -> StreamingQuery:
    """Start a stream that keeps a source's tables equal to a full load of all rows so far in event-time order.

    Every row is also stored in the persistent staging table ``psa_<source>``. Each batch replays the rows
    for its keys, starting from its earliest timestamp. For in-order data, that is just the batch itself and
    is append-only; a late row or correction also retracts the stored rows that it invalidates. A
    redelivered batch is staged twice, which is harmless because duplicates are ignored.

    Rows that other jobs loaded into these tables must be older than all rows in the stream. Extracts that
    were retracted before the stream starts are excluded.
    """
    if source.is_feed:
        vault.check_can_take_feed(source.satellites)
    store = vault.store
    psa_table = f"psa_{source.name}"
    time_column = source.envelope.time
    store.create(psa_table, source.landed_columns)
    retracted_times = [
        instant(extract_ts)
        for name, extract_ts in RunBook(store).retracted
        if name == source.name
    ]

    def replay_and_stage(df: DataFrame, scratch: ScratchSpace) -> None:
        time_range = get_time_range(df, time_column)
        if time_range is None:
            return
        start_ts, replay_df = min(time_range), df
        if store.has_files(psa_table):
            overlap_df = store.read(psa_table).filter(
                col(time_column) >= instant(start_ts)
            )
            matched_df = selective_semi_join(
                overlap_df, df.select(*source.key).distinct()
            )
            replay_df = df.unionByName(scratch.keep(matched_df))
        source_batch = SourceBatch(source, replay_df, record_source, is_slice=True)
        masked_df = vault.masked(source, df)
        run_concurrently(
            vault.spark,
            lambda: replay_batch(vault, source_batch, start_ts),
            lambda: store.append(psa_table, masked_df),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(vault.spark, "batch") as scratch, concurrent_jobs(
            vault.spark
        ) as submit:
            raw_df = scratch.keep(batch_df)
            submit(quarantine_keyless, store, {source: raw_df})
            replay_and_stage(
                drop_null_keys(raw_df, source).filter(
                    ~col(time_column).isin(retracted_times)
                ),
                scratch,
            )

    return landing.start(source, store, f"vault_{source.name}", process_batch)


def start_key_stream(
    landing: Landing, vault: Vault, source: Source, record_source: str
) -> StreamingQuery:
    """Start a stream that appends each of a source's hub and link keys once, with its event time when first ingested.

    The target table is the only state, so a key is deduplicated however long ago it arrived. Unlike
    ``start_vault_stream``, this never retracts a row and keeps no copy of the source.
    """
    if source.satellites:
        raise ValueError(
            "satellites depend on the order of rows; feed them with start_vault_stream"
        )
    time_column = source.envelope.time

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(vault.spark, "batch") as scratch:
            first_seen_df = batch_df.groupBy(*source.key, *source.references).agg(
                F.min(time_column).alias(time_column)
            )
            append_deliveries(
                vault,
                [
                    SourceBatch(
                        source,
                        scratch.keep(first_seen_df),
                        record_source,
                        is_slice=True,
                    )
                ],
            )

    def select_keys(df: DataFrame) -> DataFrame:
        return drop_null_keys(df, source).select(
            *source.key, *source.references, time_column
        )

    return landing.start(
        {source: select_keys}, vault.store, f"keys_{source.name}", process_batch
    )
