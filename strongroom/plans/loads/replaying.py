"""Rebuild stored history from the landed extracts after an extract arrives late or is retracted.

Later extracts must be reprocessed because satellites do not store unchanged records: inserting a late B
between A and A also requires restoring the second A. From the first replayed timestamp onward, the tables then
match in-order full loads under each extract's own timestamp, regardless of how they were originally loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from strongroom.model import Source
from strongroom.operators.deltas import SourceBatch
from strongroom.plans.loads.appending import replay_batch
from strongroom.plans.loads.quarantine import quarantine_keyless
from strongroom.plans.loads.runs import (
    REPAIR,
    WHOLE,
    Run,
    RunBook,
    StaleLoadError,
    get_extract_metadata,
)
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault


def replay_late_extracts(
    vault: Vault,
    registry: RunBook,
    extracts: Extracts,
    since: Mapping[Source, datetime],
    src_name: str,
    detect_deletes: bool,
) -> list[Run]:
    """Replay each source's extracts from its ``since`` timestamp, logging repair runs for new or changed ones."""
    replay_extracts = extracts.choose(
        lambda source, times: [
            ts for ts in times if source in since and ts >= since[source]
        ]
    )
    check_extracts_available(registry, replay_extracts, since)
    loaded = registry.read_by(registry.finished, WHOLE, REPAIR).items()
    repair_extracts = replay_extracts.choose(
        lambda source, times: [
            ts
            for ts in times
            if ((source.name, ts), replay_extracts.row_counts[source][ts]) not in loaded
        ]
    )
    run_concurrently(
        vault.spark,
        lambda: replay_history(vault, replay_extracts, since, src_name, detect_deletes),
        lambda: quarantine_keyless(
            vault.store, {source: repair_extracts[source] for source in since}
        ),
    )
    runs = [
        Run(
            run_id,
            extract.all_times[0],
            src_name,
            kind=REPAIR,
            **get_extract_metadata(extract, list(since)),
        )
        for run_id, extract in enumerate(repair_extracts.one_by_one(), registry.next_id)
    ]
    registry.finish(runs)
    return runs


def check_extracts_available(
    registry: RunBook, extracts: Extracts, since: Mapping[Source, datetime]
) -> None:
    """Raise `StaleLoadError` if a replay would remove rows only because they are no longer in the landing folder."""
    sources = {source.name: source for source in since}
    for (name, ts), count in registry.read_by(registry.runs).items():
        if name in sources and ts >= since[sources[name]]:
            landed_counts = extracts.row_counts[sources[name]]
            if ts not in landed_counts or (landed_counts[ts] or 0) < (count or 0):
                raise StaleLoadError(
                    f"history cannot be replayed: rows of {name} of {ts} are no longer landed"
                )


def replay_history(
    vault: Vault,
    extracts: Extracts,
    since: Mapping[Source, datetime],
    src_name: str,
    detect_deletes: bool,
) -> None:
    """Rebuild the tables of each source in ``since`` from the given extracts, starting at that source's timestamp."""

    def replay_source(source: Source) -> None:
        times = extracts.times[source]
        load_ts = times[0] if len(times) == 1 else None
        snapshots = times if detect_deletes else ()
        batch = SourceBatch(
            source, extracts[source], src_name, load_ts, snapshots=snapshots
        )
        replay_batch(vault, replace(batch, extract_count=len(times)), since[source])

    map_concurrently(
        vault.spark,
        replay_source,
        [source for source in vault.model.sources if source in since],
    )
