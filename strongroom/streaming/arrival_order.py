"""A strictly insert-only satellite, for consumers that must never see a version retracted."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from strongroom.model import Satellite, Source
from strongroom.operators.deltas import (
    SourceBatch,
    to_satellite_rows,
    detect_cdc_changes,
    versioned,
)
from strongroom.operators.joins import selective_semi_join, lookup_join
from strongroom.operators.records import drop_null_keys
from strongroom.operators.timelines import with_preceding_max
from strongroom.plans.loads.quarantine import (
    get_null_key_rejections,
    write_quarantine,
    to_quarantine_records,
)
from strongroom.session import run_concurrently
from strongroom.sources.scratch import ScratchSpace
from strongroom.streaming.runner import Landing, await_streams
from strongroom.vault import Vault


class ArrivalOrderSatellite:
    """Appends a satellite's versions strictly in message arrival order.

    A message is stale, and is quarantined, if an earlier arrival for the same key has the same or a later
    change time. No-op messages also count for this check, so all messages are logged in
    ``<satellite>_messages``. The log includes the batch ID, so a replayed batch is not compared with itself.

    Files may land out of arrival order, so micro-batches are only staged, then processed together once
    the backlog is drained. A message that lands after later arrivals were processed cannot retract their
    versions; if those make it stale, it is quarantined with a separate reason.
    """

    STALE = "stale: the same or a later change arrived first"
    OVERTAKEN = "overtaken: it landed after later arrivals had been published"

    def __init__(
        self,
        vault: Vault,
        feed: Source,
        satellite: Satellite,
        record_source: str = "feed",
    ):
        self._vault = vault
        self._feed = feed
        self._satellite = satellite
        self._record_source = record_source
        self._noted = f"{satellite.name}_messages"
        self._staged = f"{satellite.name}_staged"
        self._progress = f"{satellite.name}_progress"

    def catch_up(self, landing: Landing) -> None:
        """Stage all messages that have landed since the last checkpoint, then append their satellite versions."""
        vault = self._vault
        store = self._vault.store
        feed = self._feed
        vault.check_can_take_feed([self._satellite])
        log_columns = {
            self._satellite.key: "binary",
            "msg_id": "bigint",
            "valid_from": "timestamp",
        }
        store.create(
            self._noted,
            {**log_columns, "arrived_ts": "timestamp", "batch_id": "bigint"},
        )
        store.create(self._staged, {**feed.landed_columns, "batch_id": "bigint"})

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.append(
                self._staged,
                vault.masked(feed, batch_df).selectExpr(
                    "*", f"{batch_id}L AS batch_id"
                ),
            )

        # An interrupted run may have published versions, so finish it on the same messages before staging more.
        self._decide()
        await_streams(
            replace(landing, interval=None).start(
                feed, store, self._satellite.name, stage_batch
            )
        )
        last_processed_id = store.notes(self._progress).get("decided", -1)
        (last_staged_id,) = (
            store.read(self._staged)
            .filter(col("batch_id") > last_processed_id)
            .agg(F.max("batch_id"))
            .first()
        )
        if last_staged_id is not None:
            store.set_notes(
                self._progress,
                {"decided": last_processed_id, "deciding": last_staged_id},
            )
            self._decide()

    def _decide(self) -> None:
        """Append the versions from pending batches, and quarantine their stale and null-key messages."""
        vault = self._vault
        feed = self._feed
        progress = self._vault.store.notes(self._progress)
        if "deciding" not in progress:
            return
        batch_id = progress["deciding"]
        is_pending = col("batch_id").between(progress["decided"] + 1, batch_id)
        pending_df = vault.store.read(self._staged).filter(is_pending).drop("batch_id")
        with ScratchSpace(vault.spark, "batch") as scratch:
            messages_df = scratch.keep(self._mark_stale(pending_df, batch_id))
            stale_df = lookup_join(
                pending_df,
                messages_df.filter("is_stale").select("msg_id", "is_overtaken"),
                ["msg_id"],
            )
            reason = when(col("is_overtaken"), self.OVERTAKEN).otherwise(self.STALE)
            rejected_dfs = [
                to_quarantine_records(stale_df, feed, reason),
                get_null_key_rejections(pending_df, feed),
            ]
            log_df = messages_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            run_concurrently(
                vault.spark,
                lambda: vault.append(
                    self._satellite,
                    self._new_versions(messages_df.filter("NOT is_stale")),
                ),
                lambda: write_quarantine(vault.store, rejected_dfs),
                lambda: vault.store.append(self._noted, log_df),
            )
        vault.store.set_notes(self._progress, {"decided": batch_id})

    def _mark_stale(self, pending_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages within and across batches, and add the ``is_stale`` and ``is_overtaken`` flags."""
        key = self._satellite.key
        store = self._vault.store
        feed = self._feed
        projected_df = drop_null_keys(pending_df, feed).select(
            *feed.envelope.columns, *feed.key, *self._satellite.attributes
        )
        all_messages_df = versioned(
            projected_df, feed, self._satellite, col("change_ts")
        )
        messages_df = versioned(
            projected_df.distinct(), feed, self._satellite, col("change_ts")
        )
        if store.has_files(self._noted):
            history_df = store.read(self._noted).filter(col("batch_id") < batch_id)
            history_df = selective_semi_join(
                history_df, all_messages_df.select(key).distinct()
            )
            high_water_marks_df = history_df.groupBy(key).agg(
                F.max("valid_from").alias("mark"), F.max("arrived_ts").alias("seen_to")
            )
            messages_df = lookup_join(
                messages_df.join(history_df, "msg_id", "left_anti"),
                high_water_marks_df,
                [key],
                "left",
                skew_from=all_messages_df,
            )
        else:
            messages_df = messages_df.withColumns(
                dict.fromkeys(["mark", "seen_to"], lit(None).cast("timestamp"))
            )
        return (
            with_preceding_max(
                messages_df,
                key,
                ["arrived_ts", "msg_id"],
                "valid_from",
                "batch_mark",
                skew_from=all_messages_df,
            )
            .withColumn(
                "is_stale", expr("(valid_from <= greatest(mark, batch_mark)) IS TRUE")
            )
            .withColumn(
                "is_overtaken",
                expr("(valid_from <= mark AND arrived_ts < seen_to) IS TRUE"),
            )
            .drop("mark", "seen_to", "batch_mark")
        )

    def _new_versions(self, messages_df: DataFrame) -> DataFrame:
        satellite = self._satellite
        key = self._satellite.key
        source_batch = SourceBatch(self._feed, messages_df, self._record_source)
        incoming_df = to_satellite_rows(
            messages_df,
            source_batch.source,
            satellite,
            source_batch.record_source,
            load_dts="arrived_ts",
        )
        if not self._vault.has_files(satellite):
            return detect_cdc_changes(incoming_df, satellite, None, source_batch)
        # Stored versions at or after a key's first non-stale message can only come from a failed attempt of this batch.
        batch_starts_df = messages_df.groupBy(key).agg(
            F.min("valid_from").alias("batch_start")
        )
        stored_df = lookup_join(self._vault.read(satellite), batch_starts_df, [key])
        versions_df = detect_cdc_changes(
            incoming_df,
            satellite,
            stored_df.filter("valid_from < batch_start"),
            source_batch,
        )
        return versions_df.join(
            stored_df.filter("valid_from >= batch_start"),
            [key, "valid_from"],
            "left_anti",
        )
