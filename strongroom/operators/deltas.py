"""Compute the rows that a load appends: new keys, changed versions and tombstones.

Every delta is computed against the existing table, so reloading an extract is idempotent. A batch may
span any number of load times: it is processed in a single pass, with the same result as loading each
in chronological order. Passing None for ``existing_df`` means the target table is known to be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from strongroom.functions.hashing import hashdiff
from strongroom.functions.instants import (
    OPEN_END,
    first_after,
    instant,
    timestamp_array,
)
from strongroom.model import KeyTable, Satellite, Source, Table
from strongroom.operators.frames import UP_TO_CURRENT, first_per_group, over, union_all
from strongroom.operators.records import (
    all_not_null,
    deduplicate_sorted,
    drop_null_keys,
    find_candidate_changes,
    deduplicate_records,
    thinned,
)
from strongroom.operators.staging import key_hash, key_payload, select_key_columns
from strongroom.operators.timelines import detect_state_changes

_IS_LATER = "stored_from IS NULL OR valid_from > stored_from"


@dataclass(frozen=True)
class SourceBatch:
    """A batch of rows from one source to load into the vault.

    Attributes:
        load_ts: the load timestamp to assign to the rows of a single extract. By default each row
            keeps its source timestamp.
        is_slice: whether the rows are a subset of the source, and likely small relative to the target.
        snapshots: load times at which the rows are a full snapshot, so a missing key is treated as
            deleted. By default deletes are not inferred from missing keys.
        load_dts: the load time to store instead of ``load_ts``, which then only orders the versions.
        extract_count: the number of extracts in the batch, if known.
        shared: the output of `bucketed_entity_records`, set when the tables of the source's entity
            are loaded in a single pass.
    """

    source: Source
    rows: DataFrame
    record_source: str
    load_ts: datetime | None = None
    is_slice: bool = False
    snapshots: Sequence[datetime] = ()
    load_dts: datetime | None = None
    is_thinned: bool = False
    extract_count: int | None = None
    shared: DataFrame | None = None

    @property
    def load_time(self) -> Column:
        return (
            col(self.source.envelope.time)
            if self.load_ts is None
            else instant(self.load_ts)
        )

    @property
    def mostly_repeats(self) -> bool:
        """Whether most records may be redundant. False for snapshots, where unchanged records show a key still exists."""
        return (
            self.load_ts is None
            and not self.snapshots
            and (self.extract_count is None or self.extract_count > 2)
        )

    def thinned(self) -> SourceBatch:
        """Return the batch with its hot keys deduplicated, so that it can be shuffled by key without skew."""
        return (
            self
            if self.is_thinned
            else replace(self, rows=thinned(self.rows, self.source), is_thinned=True)
        )


def bucketed_entity_records(
    batch: SourceBatch, buckets: int, *, changes_only: bool = False
) -> DataFrame:
    """Return the `versioned` extract records, bucketed and sorted by their entity's hash key.

    The entity's hub or link and all its satellites can be loaded from the result without another shuffle.
    ``changes_only`` adds one shuffle to drop most unchanged records before their keys are hashed.
    """
    source = batch.source
    key = batch.source.entity.key
    rows = batch.thinned().rows

    def hash_and_repartition(df: DataFrame) -> DataFrame:
        return versioned(df, source, source.entity, batch.load_time).repartition(
            buckets, key
        )

    if changes_only:
        rows = hash_and_repartition(
            find_candidate_changes(rows, source, source.attributes)
        ).sortWithinPartitions(key, "valid_from")
    else:
        rows = deduplicate_sorted(
            hash_and_repartition(rows), source, [key], "valid_from"
        )
    return rows.select(
        key, "valid_from", *dict.fromkeys(source.key + source.attributes)
    )


def get_first_seen_keys(
    rows: DataFrame, source: Source, table: KeyTable, time: Column
) -> DataFrame:
    """Return the distinct keys for a hub or link, each with its earliest ``time`` as ``first_seen``.

    Superseded rows are included. Keys are hashed only after deduplication.
    """
    key_columns = source.key_of(table)
    distinct_df = (
        drop_null_keys(rows, source)
        .filter(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(F.min(time).alias("first_seen"))
    )
    return select_key_columns(distinct_df, source, table, "first_seen")


def build_key_rows(batch: SourceBatch, table: KeyTable) -> DataFrame:
    """Build hub or link rows from a batch."""
    if batch.shared is None:
        keys = get_first_seen_keys(batch.rows, batch.source, table, batch.load_time)
    else:
        earliest_df = (
            batch.shared
            if batch.load_ts
            else first_per_group(batch.shared, [table.key], ["valid_from"])
        )
        keys = earliest_df.select(
            table.key,
            *key_payload(batch.source, table),
            col("valid_from").alias("first_seen"),
        )
    return keys.withColumnRenamed("first_seen", "load_dts").withColumn(
        "record_source", lit(batch.record_source)
    )


def filter_new_keys(
    keys: DataFrame,
    table: KeyTable,
    existing_df: DataFrame | None,
    bucket_column: str | None = None,
) -> DataFrame:
    """Return the hub or link rows whose key is not yet in the target table.

    If ``bucket_column`` is a parent's key, an anti join on the link's own key would reshuffle both sides.
    In that case they are unioned and sorted within their buckets instead.
    """
    if existing_df is None:
        return keys
    if bucket_column in (None, table.key):
        return keys.join(existing_df.select(table.key), table.key, "left_anti")
    sides = {False: keys, True: existing_df.select(table.key, bucket_column)}
    # Spark only recognizes that a union of co-bucketed inputs is still bucketed if the column is aliased.
    combined_df = union_all(
        df.withColumnRenamed(bucket_column, "_key").withColumn(
            "is_stored", lit(is_stored)
        )
        for is_stored, df in sides.items()
    )
    new_keys_df = first_per_group(
        combined_df, ["_key", table.key], ["is_stored DESC"]
    ).filter("NOT is_stored")
    return new_keys_df.withColumnRenamed("_key", bucket_column).select(*keys.columns)


def build_candidate_versions(
    batch: SourceBatch, satellite: Satellite, buckets: int | None = None
) -> DataFrame:
    """Build candidate satellite versions from a batch, one per key and load time.

    Extracts are shuffled once by hash key, into the satellite's ``buckets`` if it is bucketed.
    Comparing them with the existing rows and appending them then requires no further shuffle.
    """
    source = batch.source
    if source.is_feed:
        rows = versioned(
            deduplicate_records(batch.rows, source), source, satellite, batch.load_time
        )
    elif batch.shared is not None:
        rows = (
            batch.shared.repartition(buckets, satellite.key)
            if buckets
            else batch.shared
        )
    else:
        rows = versioned(batch.thinned().rows, source, satellite, batch.load_time)
        rows = rows.repartition(buckets, satellite.key) if buckets else rows
        rows = deduplicate_sorted(rows, source, [satellite.key], "valid_from")
    return to_satellite_rows(rows, source, satellite, batch.record_source)


def build_initial_versions(batch: SourceBatch, satellite: Satellite) -> DataFrame:
    """Build the versions for the initial load of an empty satellite from extracts.

    There are no existing rows to match by hash key, so duplicates and unchanged records, which make up
    most of the input, are dropped by comparing raw values before anything is hashed.
    """
    source = batch.source
    source_df = batch.thinned().rows
    if batch.load_ts is not None:
        deduplicated_df = deduplicate_sorted(
            source_df, source, source.key, "extract_ts"
        )
    else:
        deduplicated_df = (
            find_candidate_changes(source_df, source, satellite.attributes)
            .withColumn("hashdiff", hashdiff(source.types_of(satellite.attributes)))
            .withColumn("previous", over("lag(hashdiff)", source.key, ["extract_ts"]))
            .filter("hashdiff IS DISTINCT FROM previous")
        )
    rows = versioned(deduplicated_df, source, satellite, batch.load_time)
    return to_satellite_rows(rows, source, satellite, batch.record_source)


def versioned(rows: DataFrame, source: Source, table: Table, time: Column) -> DataFrame:
    """Add a table's hash key to source rows, and set ``valid_from`` to ``time``."""
    return rows.withColumns({table.key: key_hash(source, table), "valid_from": time})


def to_satellite_rows(
    rows: DataFrame,
    source: Source,
    satellite: Satellite,
    record_source: str,
    load_dts: str = "valid_from",
) -> DataFrame:
    """Project ``versioned`` rows onto the satellite's schema, computing ``hashdiff`` if it is missing."""
    if "hashdiff" not in rows.columns:
        rows = rows.withColumn(
            "hashdiff", hashdiff(source.types_of(satellite.attributes))
        )
    return rows.withColumns(
        {"record_source": lit(record_source), "valid_to": instant(OPEN_END)}
    ).selectExpr(
        satellite.key,
        f"{load_dts} AS load_dts",
        "hashdiff",
        *satellite.attributes,
        "record_source",
        "valid_from",
        "valid_to",
        "deleted IS TRUE AS is_deleted" if source.is_feed else "false AS is_deleted",
    )


def detect_changed_versions(
    incoming_df: DataFrame,
    satellite: Satellite,
    existing_df: DataFrame | None,
    *,
    once_per_key: bool = False,
) -> DataFrame:
    """Return the extract records that differ from the previous version of their key.

    Only the immediately preceding version is compared, so values A, B, A produce three versions. A key
    whose latest version is a tombstone is reinserted even if unchanged. Records at or before the latest
    stored version are ignored: run control assigns a later time to every load except a retry. Set
    ``once_per_key`` if each key occurs once, as in a single extract, to skip comparisons within the batch.
    """
    if once_per_key and existing_df is None:
        return incoming_df
    candidates_df = incoming_df
    previous_hashdiff = over("lag(hashdiff)", [satellite.key], ["valid_from"])
    if existing_df is not None:
        latest_df = _get_latest_versions(existing_df, satellite).selectExpr(
            satellite.key,
            "valid_from AS stored_from",
            "if(is_deleted, NULL, hashdiff) AS stored_hashdiff",
        )
        candidates_df = incoming_df.join(latest_df, satellite.key, "left").filter(
            _IS_LATER
        )
        previous_hashdiff = (
            col("stored_hashdiff")
            if once_per_key
            else coalesce(previous_hashdiff, "stored_hashdiff")
        )
    changed_df = candidates_df.withColumn("previous", previous_hashdiff).filter(
        "hashdiff IS DISTINCT FROM previous"
    )
    return changed_df.drop("previous", "stored_from", "stored_hashdiff")


def detect_snapshot_changes(
    incoming_df: DataFrame,
    satellite: Satellite,
    existing_df: DataFrame | None,
    snapshots: Sequence[datetime],
) -> DataFrame:
    """Return changed versions from full snapshots, plus a tombstone whenever an active key goes missing.

    A tombstone copies the attributes of the version it closes. A key that reappears gets a new version
    even if unchanged.
    """
    key = satellite.key
    window = ([satellite.key], ["valid_from"])
    payload = (
        f"struct(hashdiff, {', '.join(satellite.attributes)}, record_source, valid_to)"
    )
    is_same_version = (
        over("lag(NOT is_deleted)", *window)
        & (over("lag(hashdiff)", *window) == col("hashdiff"))
        & (over("lag(due_again)", *window) == col("valid_from"))
    )
    rows = _union_with_latest_stored(incoming_df, satellite, existing_df)
    if existing_df is not None:
        stored_from = expr(
            f"max(if(is_stored, valid_from, NULL)) OVER (PARTITION BY {key})"
        )
        rows = rows.withColumn("stored_from", stored_from).filter(
            f"is_stored OR {_IS_LATER}"
        )
    # An active key is expected in the next snapshot (due_again). If it is missing there, it was deleted.
    flagged_df = (
        rows.withColumn(
            "due_again", first_after(timestamp_array(snapshots), col("valid_from"))
        )
        .withColumns(
            {
                "starts": ~is_same_version.eqNullSafe(True),
                "seen_again": over("lead(valid_from)", *window),
            }
        )
        .withColumn(
            "version",
            over(f"last(if(starts, {payload}, NULL), true)", *window, UP_TO_CURRENT),
        )
    )
    # Each row can emit a version at its own timestamp and a tombstone at the next snapshot.
    events_expr = """stack(2,
        starts AND NOT is_stored, valid_from, false,
        NOT is_deleted AND due_again IS NOT NULL AND due_again IS DISTINCT FROM seen_again, due_again, true
    ) AS (happens, valid_from, is_deleted)"""
    return (
        flagged_df.selectExpr(key, "version", events_expr)
        .filter("happens")
        .selectExpr(
            key, "valid_from AS load_dts", "version.*", "valid_from", "is_deleted"
        )
        .select(*incoming_df.columns)
    )


def detect_cdc_changes(
    incoming_df: DataFrame,
    satellite: Satellite,
    existing_df: DataFrame | None,
    batch: SourceBatch,
) -> DataFrame:
    """Return versions and tombstones from a CDC ``batch``, which may have any number of events per key.

    A delete closes the active version and copies its attributes; it is ignored if there is no active
    version. All of a key's versions in ``existing_df`` must be earlier than its incoming events.
    """
    payload = ("hashdiff", *satellite.attributes)
    changes_df = detect_state_changes(
        _union_with_latest_stored(incoming_df, satellite, existing_df),
        satellite.key,
        "valid_from",
        state="(is_deleted, if(is_deleted, NULL, hashdiff))",
        carry=payload,
        skew_from=versioned(
            drop_null_keys(batch.rows, batch.source),
            batch.source,
            satellite,
            batch.load_time,
        ),
    )
    return (
        changes_df.filter("NOT is_stored AND NOT (is_deleted AND previous IS NULL)")
        .withColumns(
            {
                column: expr(f"if(is_deleted, previous.{column}, {column})")
                for column in payload
            }
        )
        .select(*incoming_df.columns)
    )


def _get_latest_versions(existing_df: DataFrame, satellite: Satellite) -> DataFrame:
    latest_df = first_per_group(
        existing_df, [satellite.key], ["valid_from DESC", "hashdiff"]
    )
    return latest_df.withColumn("is_deleted", expr("coalesce(is_deleted, false)"))


def _union_with_latest_stored(
    incoming_df: DataFrame, satellite: Satellite, existing_df: DataFrame | None
) -> DataFrame:
    """Union the incoming records with each key's latest stored version, flagged by ``is_stored``."""
    flagged_df = incoming_df.withColumn("is_stored", lit(False))
    if existing_df is None:
        return flagged_df
    return flagged_df.unionByName(
        _get_latest_versions(existing_df, satellite).select(
            *incoming_df.columns, lit(True).alias("is_stored")
        )
    )
