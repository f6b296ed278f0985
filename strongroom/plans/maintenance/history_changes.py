"""Rewrite stored history: backfill a late-arriving extract, retract a faulty load, or split a satellite."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from strongroom.functions.hashing import hashdiff
from strongroom.functions.instants import MICROSECOND, as_utc
from strongroom.model import Satellite, satellite_schema
from strongroom.operators.timelines import detect_state_changes
from strongroom.plans.loads.loader import DEFAULT_LOAD_OPTIONS, LoadOptions
from strongroom.plans.loads.replaying import (
    check_extracts_available,
    replay_late_extracts,
    replay_history,
)
from strongroom.plans.loads.runs import REPAIR, RETRACTION, WHOLE, Run, RunBook
from strongroom.session import map_concurrently
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault


def repair_late_extract(
    vault: Vault,
    extracts: Extracts,
    late_ts: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Backfill the extracts at ``late_ts`` after newer ones were loaded, as if all had arrived in order.

    Versions that no longer represent a change are withdrawn. ``options`` must match those of the original loads.
    """
    late_ts, registry = as_utc(late_ts), RunBook(vault.store)
    extracts = registry.standing(extracts)
    if replay_from := {
        source: late_ts
        for source in vault.model.sources
        if late_ts in extracts.times[source]
    }:
        replay_late_extracts(
            vault,
            registry,
            extracts,
            replay_from,
            options.src_name,
            options.detect_deletes,
        )


def retract_load(
    vault: Vault,
    extracts: Extracts,
    load_ts: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Roll back a full load, leaving the tables as if its extracts had never arrived.

    Keys added by the load are redated to their next occurrence, or removed if there is none, and satellite
    histories are rebuilt without gaps. Removed rows remain available through `Vault.withdrawn`. The extracts
    are marked as retracted first, so later loads skip them; they need not still be in the landing zone.
    Rerun the retraction if it is interrupted.
    """
    load_ts, registry = as_utc(load_ts), RunBook(vault.store)
    full_loads = [run for run in registry.runs if run.kind in (WHOLE, REPAIR)]
    earlier_extracts = {
        extract
        for run in full_loads
        if run.load_ts < load_ts
        for extract in run.extracts.items()
    }
    faulty_times = dict(
        {
            extract
            for run in full_loads
            if run.load_ts == load_ts
            for extract in run.extracts.items()
        }
        - earlier_extracts
    )
    replay_from = {
        source: faulty_times[source.name]
        for source in vault.model.sources
        if source.name in faulty_times
    }
    if not replay_from:
        raise ValueError(f"no extract was first loaded whole at {load_ts}")

    later_extracts = {
        (name, ts)
        for name, ts in registry.read_by(registry.runs)
        if name in faulty_times and ts > faulty_times[name]
    }
    extracts_to_replay = extracts.choose(
        lambda source, timestamps: [
            ts for ts in timestamps if (source.name, ts) in later_extracts
        ]
    )
    check_extracts_available(
        registry,
        extracts_to_replay,
        {source: ts + MICROSECOND for source, ts in replay_from.items()},
    )
    registry.retract(faulty_times)
    replay_history(
        vault, extracts_to_replay, replay_from, options.src_name, options.detect_deletes
    )
    if all(
        (run.kind, run.load_ts) != (RETRACTION, load_ts) for run in registry.finished
    ):
        registry.finish(
            [
                Run(
                    registry.next_id,
                    load_ts,
                    options.src_name,
                    kind=RETRACTION,
                    extracts=faulty_times,
                )
            ]
        )


def split_satellite(
    vault: Vault, satellite: Satellite, targets: Sequence[Satellite]
) -> None:
    """Copy subsets of a satellite's attributes, with their full history, into new satellites.

    Each target keeps only the versions in which its own attributes changed, plus all tombstones. No
    source data is required, and the original satellite is left unchanged.
    """
    for target in targets:
        if target.parent != satellite.parent or not set(target.attributes) <= set(
            satellite.attributes
        ):
            raise ValueError(f"{target.name} is not a part of {satellite.name}")
        if target.name == satellite.name:
            raise ValueError(f"a part of {satellite.name} needs a name of its own")
    table_version = vault.store.version(satellite.name)

    def write_target(target: Satellite) -> None:
        attribute_types = {
            attribute: table_version.columns[attribute]
            for attribute in target.attributes
        }
        columns = list(satellite_schema(target, attribute_types))
        versions_df = (
            vault.read_by_key(satellite)
            .withColumn("hashdiff", hashdiff(attribute_types))
            .select(*columns)
        )
        changes_df = detect_state_changes(
            versions_df,
            target.key,
            "valid_from",
            "(hashdiff, is_deleted IS TRUE)",
            ["valid_from"],
        )
        vault.store.replace(
            target.name, changes_df.select(*columns), buckets=table_version.buckets
        )

    map_concurrently(vault.spark, write_target, targets)
