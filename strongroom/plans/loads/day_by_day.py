"""Load a range of transaction dates in a single pass, recording one run per day.

Only transactions are filtered by date. A daily slice contains all rows of each customer, line item or other key
it references, so only the first day that references a key can add rows for it. Instead of building one slice per
day, the earliest date is propagated through the slice steps and each row gets that day's load timestamp.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, datediff, lit, timestamp_micros, when

from strongroom.functions.instants import MICROSECOND, as_utc, to_micros
from strongroom.model import Model, Satellite
from strongroom.operators.deltas import SourceBatch
from strongroom.operators.slicing import propagate_earliest_mark
from strongroom.plans.loads.appending import append_deliveries
from strongroom.plans.loads.loader import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    validate_dated_load,
    finish,
    quarantine_unread,
    store_slices,
)
from strongroom.plans.loads.runs import (
    BACKFILL,
    DATED,
    LOAD_TS_INCREMENT,
    Run,
    RunBook,
    parse_load_date,
    get_extract_metadata,
)
from strongroom.session import concurrent_jobs
from strongroom.sources.landing import Extracts
from strongroom.sources.scratch import ScratchSpace
from strongroom.vault import Vault

OptionalDate = date | str | None


def load_each_date(
    vault: Vault,
    extracts: Extracts,
    first: OptionalDate = None,
    last: OptionalDate = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[Run]:
    """Load all tables as if a dated load ran for each day from ``first`` to ``last``, in ascending order.

    The first run uses the given load timestamp (default: the current time), and each later day adds
    ``LOAD_TS_INCREMENT``. Only the last day's slices are stored.
    """
    validate_dated_load(vault, options)
    return _load_dates(vault, vault.model, extracts, (first, last), options, DATED)


def backfill_keys(
    vault: Vault,
    extracts: Extracts,
    first: OptionalDate = None,
    last: OptionalDate = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[Run]:
    """Like `load_each_date`, but for hubs and links only. By default, runs start just after the latest extract."""
    validate_dated_load(vault, options)
    key_only_sources = [
        replace(
            source,
            tables=tuple(
                table for table in source.tables if not isinstance(table, Satellite)
            ),
        )
        for source in vault.model.sources
    ]
    return _load_dates(
        vault,
        replace(vault.model, sources=tuple(key_only_sources)),
        extracts,
        (first, last),
        options,
        BACKFILL,
    )


def _load_dates(
    vault: Vault,
    model: Model,
    extracts: Extracts,
    date_range: tuple[OptionalDate, OptionalDate],
    options: LoadOptions,
    run_kind: str,
) -> list[Run]:
    if any(
        not set(step.target.key_of(step.via)) <= set(step.target.key)
        for step in model.steps
    ):
        raise ValueError(
            "days can be loaded in one pass only if every step of the slice leads to a part of a key"
        )
    first, last = map(parse_load_date, date_range)
    date_col = col(model.slice_column)
    in_range = date_col.isNotNull()
    if first is not None:
        in_range &= date_col >= lit(first)
    if last is not None:
        in_range &= date_col <= lit(last)

    registry = RunBook(vault.store)
    latest_extracts = registry.standing(extracts).newest(at=options.load_ts)
    # Safe to collect: at most one row per calendar day.
    dates = sorted(
        load_date
        for (load_date,) in latest_extracts[model.slice_root]
        .filter(in_range)
        .select(date_col)
        .distinct()
        .collect()
    )
    if not dates:
        return []
    runs = _plan_runs(
        registry,
        dates,
        get_extract_metadata(latest_extracts, model.sources),
        options,
        run_kind,
    )
    day_offset = datediff("reached_at", lit(dates[0])).cast("long")
    load_ts_col = timestamp_micros(
        to_micros(runs[0].load_ts) + day_offset * (LOAD_TS_INCREMENT // MICROSECOND)
    )

    registry.begin(runs, show_last_only=True)
    with ScratchSpace(vault.spark, "days") as scratch, concurrent_jobs(
        vault.spark
    ) as submit:
        submit(quarantine_unread, vault, registry, latest_extracts)
        if run_kind == DATED:
            submit(store_slices, vault, latest_extracts, dates[-1])
        marked_dfs = propagate_earliest_mark(
            latest_extracts,
            model,
            when(in_range, date_col),
            lambda _, df: scratch.keep(df.filter("reached_at IS NOT NULL")),
            with_attributes=True,
        )
        timestamped_dfs = {
            source: df.withColumn("extract_ts", load_ts_col)
            for source, df in marked_dfs.items()
        }
        append_deliveries(
            vault,
            [
                SourceBatch(source, timestamped_dfs[source], options.src_name)
                for source in model.sources
            ],
        )
    finish(vault, registry, runs)
    return runs


def _plan_runs(
    registry: RunBook,
    dates: list[date],
    extract_metadata: dict[str, dict],
    options: LoadOptions,
    run_kind: str,
) -> list[Run]:
    """Return the interrupted runs from run control if they cover exactly the same work, otherwise new runs."""
    requested_ts = options.load_ts and as_utc(options.load_ts)
    start_ts = max(extract_metadata["extracts"].values()) + LOAD_TS_INCREMENT
    if run_kind == DATED:
        start_ts = max(start_ts, datetime.now(UTC).replace(microsecond=0))
    # Leave a requested timestamp that is too old unchanged, so that it is rejected later.
    start_ts = (
        requested_ts
        if requested_ts and any(requested_ts < run.load_ts for run in registry.begun)
        else registry.free_time(requested_ts or start_ts)
    )
    runs = [
        Run(
            run_id,
            start_ts + (load_date - dates[0]).days * LOAD_TS_INCREMENT,
            options.src_name,
            load_date,
            run_kind,
            **extract_metadata,
        )
        for run_id, load_date in enumerate(
            dates, max(options.run_id or 1, registry.next_id)
        )
    ]
    was_interrupted = registry.begun and registry.begun[-1] not in registry.finished
    return (
        registry.begun
        if was_interrupted
        and [run.work for run in registry.begun] == [run.work for run in runs]
        else runs
    )
