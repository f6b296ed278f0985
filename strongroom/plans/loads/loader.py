"""Entry points for loading extracts into a vault.

There are no cross-table transactions. Every append is deduplicated against the stored rows, so a partially
completed load can be finished by rerunning it. Any other load either gets a later timestamp than all previous
loads or is rejected, so landed rows are never silently skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from strongroom.functions.instants import as_utc
from strongroom.layout import find_underbucketed_tables
from strongroom.model import Source
from strongroom.operators.deltas import SourceBatch
from strongroom.operators.slicing import slice_sources
from strongroom.operators.staging import publish_stage
from strongroom.plans.loads.appending import append_deliveries
from strongroom.plans.loads.quarantine import quarantine_keyless
from strongroom.plans.loads.replaying import replay_late_extracts
from strongroom.plans.loads.runs import (
    DATED,
    DEFAULT_SOURCE_NAME,
    REPAIR,
    WHOLE,
    Run,
    RunBook,
    StaleLoadError,
    parse_load_date,
    get_extract_metadata,
)
from strongroom.session import concurrent_jobs
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault

logger = logging.getLogger(__name__)

LATE_EXTRACT_POLICIES = ("refuse", "repair", "skip")


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        src_name: the ``record_source`` value written to every row.
        load_ts: the load timestamp written to the rows; later extracts are ignored. By default each row
            gets its extract's timestamp, or one just after the last run if that timestamp is taken.
        run_id: defaults to the next available ID.
        detect_deletes: write a tombstone for every active key that is missing from an extract.
    """

    src_name: str = DEFAULT_SOURCE_NAME
    load_ts: datetime | None = None
    run_id: int | None = None
    detect_deletes: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


def load_full(
    vault: Vault, extracts: Extracts, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> list[Run]:
    """Load each table's latest extract in full. Return the run in a list, which is empty if nothing has landed."""
    registry = RunBook(vault.store)
    latest = registry.standing(extracts).newest(at=options.load_ts)
    runs = _get_or_create_run(registry, vault, latest, options, kind=WHOLE)
    for run in runs:
        batches = [
            _build_batch(run, source, latest[source])
            for source in vault.model.sources
            if latest.times[source]
        ]
        if options.detect_deletes:
            batches = [replace(batch, snapshots=[batch.load_ts]) for batch in batches]
        _load_full_batches(vault, registry, latest, runs, batches)
    return runs


def load_by_date(
    vault: Vault,
    extracts: Extracts,
    load_date: date | str | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    *,
    shortlist: Extracts | None = None,
) -> list[Run]:
    """Load one day's transactions from the latest extracts, along with all entities they reference.

    Without a date, all transactions are loaded. That is still a subset of ``load_full``, which also
    loads entities that no transaction references. The slices are persisted as ``src_*`` tables.

    Args:
        shortlist: a prefiltered subset of the extracts that contains all their null-key rows and the
            day's entire slice. If given, those rows are read from it instead of the full extracts.
    """
    day = parse_load_date(load_date)
    validate_dated_load(vault, options)
    registry = RunBook(vault.store)
    latest = registry.standing(extracts).newest(at=options.load_ts)
    runs = _get_or_create_run(
        registry, vault, latest, options, kind=DATED, load_date=day
    )
    if not runs:
        return runs

    def load_slice(source: Source, df: DataFrame) -> None:
        if not df.isEmpty():
            append_deliveries(
                vault,
                [replace(_build_batch(runs[0], source, df), is_slice=day is not None)],
            )

    prefiltered = (
        latest
        if shortlist is None
        else shortlist.choose(lambda source, _: latest.times[source])
    )
    slice_input = latest if day is None else prefiltered
    registry.begin(runs)
    with concurrent_jobs(vault.spark) as submit:
        submit(quarantine_unread, vault, registry, prefiltered)
        store_slices(
            vault,
            slice_input,
            day,
            then=lambda source, df: submit(load_slice, source, df),
        )
    finish(vault, registry, runs)
    return runs


def load_pending(
    vault: Vault,
    extracts: Extracts,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    *,
    late: str = "refuse",
    repeat_newest: bool = False,
) -> list[Run]:
    """Load all pending extracts, with one run per extract timestamp, oldest first.

    Each table is scanned and appended to once, regardless of how many extracts are pending.

    Args:
        late: how to handle an extract that cannot be appended, because the vault is already past its
            timestamp or its row count has changed since it was read. ``refuse`` raises `StaleLoadError`
            before any write, ``repair`` replays the history to include it, and ``skip`` ignores it.
        repeat_newest: reprocess the latest extracts even if they are already loaded, to verify a recovery.
    """
    if options.load_ts is not None:
        raise ValueError(
            "pending extracts are loaded under their own times, not under a given one"
        )
    if late not in LATE_EXTRACT_POLICIES:
        raise ValueError(f"late must be one of {', '.join(LATE_EXTRACT_POLICIES)}")
    registry = RunBook(vault.store)
    sources = vault.model.sources
    extracts = registry.standing(extracts)
    late_extracts = _find_late_extracts(registry, extracts, sources)
    repair_runs = []
    if late_extracts and late == "refuse":
        details = "; ".join(
            f"{source.name} of {', '.join(map(str, times))}"
            for source, times in late_extracts.items()
        )
        raise StaleLoadError(
            f"these extracts are late, or have changed since they were read: {details}. Fit them in with "
            "repair_late_extract or late='repair', leave them out with late='skip', or take the newest with load_full"
        )
    if late_extracts and late == "repair":
        since = {source: times[0] for source, times in late_extracts.items()}
        repair_runs = replay_late_extracts(
            vault, registry, extracts, since, options.src_name, options.detect_deletes
        )

    loaded = registry.read_by(registry.finished, WHOLE, REPAIR)
    reload_times = extracts.all_times[-1:] if repeat_newest else []

    def filter_pending_times(source: Source, times: list[datetime]) -> list[datetime]:
        candidates = [
            ts for ts in times if (source.name, ts) not in loaded or ts in reload_times
        ]
        return [
            ts
            for ts in candidates
            if source in sources and ts not in late_extracts.get(source, [])
        ]

    pending = extracts.choose(filter_pending_times)
    runs = []
    run_id = max(options.run_id or 1, registry.next_id)
    for ts, extract in zip(pending.all_times, pending.one_by_one(), strict=True):
        run = Run(
            run_id,
            ts,
            options.src_name,
            kind=WHOLE,
            **get_extract_metadata(extract, sources),
        )
        runs.append(
            next(
                (
                    started_run
                    for started_run in registry.begun
                    if _is_retry_of(run, started_run)
                ),
                run,
            )
        )
        run_id += runs[-1] is run
    if runs:
        _load_full_batches(
            vault, registry, pending, runs, _build_full_batches(vault, pending, options)
        )
    return repair_runs + runs


def append_extracts(
    vault: Vault, extracts: Extracts, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Append full extracts to the vault's tables, bypassing run control and quarantine."""
    if options.load_ts is not None:
        extracts = extracts.newest(at=options.load_ts)
    append_deliveries(vault, _build_full_batches(vault, extracts, options))


def validate_dated_load(vault: Vault, options: LoadOptions) -> None:
    """Raise ``ValueError`` if the model or the options do not support a dated load."""
    if vault.model.slice_root is None:
        raise ValueError("this vault's model does not say how to slice its sources")
    if options.detect_deletes:
        raise ValueError(
            "a dated load cannot detect deletes: a key outside its slice may well exist"
        )


def store_slices(
    vault: Vault,
    newest: Extracts,
    day: date | None,
    then: Callable[[Source, DataFrame], object] | None = None,
) -> None:
    """Overwrite the stored slices and point the stage views at them, calling ``then`` as soon as each is written."""
    with concurrent_jobs(vault.spark) as submit:

        def write_slice(source: Source, df: DataFrame) -> DataFrame:
            stored_df = vault.store.replace(source.slice_name, vault.masked(source, df))
            submit(publish_stage, stored_df, source)
            if then is not None:
                then(source, stored_df)
            return stored_df

        slice_sources(newest, vault.model, day, keep=write_slice)
    vault.define_stage_views(
        {
            source: f"SELECT * FROM ${source.slice_name}"
            for source in vault.model.sources
        }
    )


def quarantine_unread(vault: Vault, book: RunBook, newest: Extracts) -> None:
    """Quarantine null-key rows from extracts that no finished run has read at their current row count."""
    processed = book.read_by(book.finished).items()
    unprocessed_dfs = {
        source: newest[source]
        for source in vault.model.sources
        if any(
            ((source.name, ts), count) not in processed
            for ts, count in newest.row_counts[source].items()
        )
    }
    if unprocessed_dfs:
        quarantine_keyless(vault.store, unprocessed_dfs)


def finish(vault: Vault, book: RunBook, runs: Sequence[Run]) -> None:
    """Log the runs as finished and warn about tables that need more buckets."""
    with concurrent_jobs(vault.spark) as submit:
        submit(book.finish, runs)
        for table, num_buckets in find_underbucketed_tables(vault).items():
            logger.warning(
                "%s has outgrown its layout; compact it into %d buckets",
                table.name,
                num_buckets,
            )


def _get_or_create_run(
    book: RunBook, vault: Vault, newest: Extracts, options: LoadOptions, **run_fields
) -> list[Run]:
    """Return the existing run from run control on a retry, otherwise a new run with a unique timestamp."""
    metadata = get_extract_metadata(newest, vault.model.sources)
    extract_times = sorted(metadata["extracts"].values())
    requested_ts = options.load_ts and as_utc(options.load_ts)
    if not requested_ts and not extract_times:
        return []
    run = Run(
        book.next_id if options.run_id is None else options.run_id,
        requested_ts or extract_times[-1],
        options.src_name,
    )
    run = replace(run, **run_fields, **metadata)
    for last_run in book.begun[-1:]:
        if (
            last_run.work == run.work
            and options.run_id in (None, last_run.run_id)
            and requested_ts in (None, last_run.load_ts)
        ):
            return [last_run]

    available_ts = book.free_time(run.load_ts)
    if requested_ts:
        return [replace(run, last_ts=available_ts)]
    for name, ts in book.read_by(book.runs):
        if run.extracts.get(name, ts) < ts:
            raise StaleLoadError(
                f"the newest extract of {name} is older than that of {ts}, which was loaded"
            )
    first_ts = min(
        (ts for ts in extract_times if book.free_time(ts) == ts), default=available_ts
    )
    return [replace(run, load_ts=available_ts, first_ts=first_ts, last_ts=available_ts)]


def _is_retry_of(run: Run, started_run: Run) -> bool:
    """Return whether ``run`` only repeats some or all of the work of a run in run control."""
    is_subset = (
        run.extracts.items() <= started_run.extracts.items()
        and run.row_counts.items() <= started_run.row_counts.items()
    )
    return is_subset and (run.kind, run.load_ts, run.src_name) == (
        started_run.kind,
        started_run.load_ts,
        started_run.src_name,
    )


def _find_late_extracts(
    book: RunBook, extracts: Extracts, sources: Sequence[Source]
) -> Mapping[Source, list[datetime]]:
    """Return, per source, the timestamps of extracts that cannot be appended under their own timestamp."""
    loaded_counts = book.read_by(book.finished, WHOLE, REPAIR)
    started_counts = book.read_by(book.begun, WHOLE)
    resumable = {
        (name, run.load_ts)
        for run in book.begun
        if run.kind == WHOLE
        and run.last_ts == run.load_ts
        and run.extracts
        == {
            source.name: run.load_ts
            for source in sources
            if run.load_ts in extracts.times[source]
        }
        for name in run.extracts
    }
    runs = book.runs

    def is_late(name: str, ts: datetime, count: int | None) -> bool:
        if (name, ts) in loaded_counts:
            return loaded_counts[name, ts] != count
        if (name, ts) in resumable:
            return started_counts[name, ts] != count
        return any(
            run.last_ts > ts or (run.last_ts == ts and name in run.extracts)
            for run in runs
        )

    late_times = {
        source: [
            ts
            for ts, count in extracts.row_counts[source].items()
            if is_late(source.name, ts, count)
        ]
        for source in sources
    }
    return {source: times for source, times in late_times.items() if times}


def _build_batch(run: Run, source: Source, df: DataFrame) -> SourceBatch:
    shared_load_ts = run.load_ts if run.last_ts != run.load_ts else None
    return SourceBatch(
        source, df, run.src_name, run.time_for(source), load_dts=shared_load_ts
    )


def _build_full_batches(
    vault: Vault, extracts: Extracts, options: LoadOptions
) -> list[SourceBatch]:
    def build_source_batch(source: Source) -> SourceBatch:
        times = extracts.known_times(source) or []
        load_ts = options.load_ts or (times[0] if len(times) == 1 else None)
        snapshots = []
        if options.detect_deletes:
            snapshots = [load_ts] if load_ts else extracts.times[source]
        return SourceBatch(
            source, extracts[source], options.src_name, load_ts, snapshots=snapshots
        )

    return [
        build_source_batch(source)
        for source in vault.model.sources
        if extracts.known_times(source) != []
    ]


def _load_full_batches(
    vault: Vault,
    book: RunBook,
    extracts: Extracts,
    runs: Sequence[Run],
    batches: Sequence[SourceBatch],
) -> None:
    def prepare_stage_query(source: Source) -> str | None:
        """Return the stage view's query, materializing rows that SQL cannot read in place if a schema is published."""
        publish_stage(extracts[source], source)
        if landing_sql := extracts.as_sql(source):
            return landing_sql.replace("$", "$$")
        if vault.store.sql.schema is None:
            return None
        vault.store.replace(source.slice_name, vault.masked(source, extracts[source]))
        return f"SELECT * FROM ${source.slice_name}"

    book.begin(runs)
    with concurrent_jobs(vault.spark) as submit:
        submit(append_deliveries, vault, batches)
        submit(quarantine_unread, vault, book, extracts)
        vault.define_stage_views(
            {source: prepare_stage_query(source) for source in vault.model.sources}
        )
    finish(vault, book, runs)
