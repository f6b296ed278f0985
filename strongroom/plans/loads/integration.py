"""Load a single vault table from multiple sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from strongroom.functions.instants import instant
from strongroom.model import Hub, Satellite, Source
from strongroom.operators.deltas import (
    SourceBatch,
    detect_cdc_changes,
    build_candidate_versions,
    filter_new_keys,
)
from strongroom.operators.frames import first_per_group, get_time_range, union_all
from strongroom.operators.staging import key_hash
from strongroom.vault import Vault


def integrate_hub(
    vault: Vault, hub: Hub, source_dfs: Mapping[Source, DataFrame]
) -> None:
    """Load every business key that appears in any source, as either a natural key or a foreign key.

    Each key gets the timestamp and record source of its earliest occurrence; ties go to the source
    listed first in ``source_dfs``. Change feed events use their arrival time. The sources that contain
    each key are tracked in ``<hub>_sources``, since they can change after the hub row is written.
    """
    primary_source = vault.model.source_of(hub)
    key_column = primary_source.bindings[hub]
    source_keys_df = union_all(
        df.select(
            col(source.bindings[hub]).alias(key_column),
            col("arrived_ts" if source.is_feed else source.envelope.time).alias(
                "seen_ts"
            ),
            lit(source.name).alias("record_source"),
            lit(source.entity == hub).alias("describes_key"),
        )
        for source, df in source_dfs.items()
    )
    first_seen_df = (
        source_keys_df.filter(f"{key_column} IS NOT NULL")
        .groupBy(key_column, "record_source", "describes_key")
        .agg(F.min("seen_ts").alias("load_dts"))
        .withColumn(hub.key, key_hash(primary_source, hub))
        .withColumnRenamed(key_column, hub.business_key)
    )
    store = vault.store
    tracking_table = _tracking_table_name(hub)
    store.create(tracking_table, dict(first_seen_df.dtypes))
    store.append(
        tracking_table,
        first_seen_df.join(
            store.read(tracking_table), [hub.key, "record_source"], "left_anti"
        ),
    )

    source_rank = array_position(
        lit([source.name for source in source_dfs]), col("record_source")
    )
    earliest_df = first_per_group(
        store.read(tracking_table).withColumn("rank", source_rank),
        [hub.key],
        ["load_dts", "rank"],
    )
    vault.append(
        hub,
        filter_new_keys(
            earliest_df, hub, vault.read_by_key(hub) if vault.has_files(hub) else None
        ),
    )


def read_hub_with_inferred_flag(vault: Vault, hub: Hub) -> DataFrame:
    """Read a multi-source hub, adding ``is_inferred`` to flag keys that appear only as foreign keys."""
    tracking_df = vault.store.read(_tracking_table_name(hub))
    inferred_df = tracking_df.groupBy(hub.key).agg(
        expr("NOT bool_or(describes_key) AS is_inferred")
    )
    return (
        vault.read_by_key(hub)
        .join(inferred_df, hub.key, "left")
        .fillna({"is_inferred": False})
    )


def append_change_feed(
    vault: Vault,
    satellite: Satellite,
    extract_batch: SourceBatch,
    feed_batch: SourceBatch,
) -> None:
    """Merge a change feed into a satellite loaded from ``extract_batch``, as if both had arrived in time order.

    A change event takes precedence over an extract with the same timestamp. Extracts from the first event
    onward are reprocessed, because events can change which of them start a new version.
    """
    vault.check_can_take_feed([satellite])
    feed_time_range = get_time_range(feed_batch.rows, feed_batch.load_time)
    if feed_time_range is None:
        return
    feed_start = instant(min(feed_time_range))
    overlapping_batch = replace(
        extract_batch,
        rows=extract_batch.rows.filter(extract_batch.load_time >= feed_start),
    )
    candidates_df = build_candidate_versions(feed_batch, satellite)
    if not overlapping_batch.rows.isEmpty():
        extract_df = build_candidate_versions(overlapping_batch, satellite)
        candidates_df = candidates_df.unionByName(
            extract_df.join(candidates_df, [satellite.key, "valid_from"], "left_anti")
        )

    existing_df = vault.read_for_correction(satellite)
    is_before_feed = col("valid_from") < feed_start
    corrected_df = detect_cdc_changes(
        candidates_df, satellite, existing_df.filter(is_before_feed), feed_batch
    )
    vault.correct(satellite, existing_df.filter(~is_before_feed), corrected_df)


def _tracking_table_name(hub: Hub) -> str:
    return f"{hub.name}_sources"
