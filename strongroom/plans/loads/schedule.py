"""Run a schedule of date-based loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from strongroom.functions.instants import from_micros
from strongroom.model import Source
from strongroom.operators.frames import create_literal_df
from strongroom.operators.slicing import PlannedSlice, prefilter_sources
from strongroom.plans.loads.inventory import row_counts
from strongroom.plans.loads.loader import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    validate_dated_load,
    load_by_date,
)
from strongroom.plans.loads.runs import Run, RunBook, parse_load_date
from strongroom.sources.landing import Extracts, landing_path
from strongroom.sources.scratch import ScratchSpace
from strongroom.vault import Vault

SCHEDULE_TABLE = "load_runs"
SCHEDULE_SCHEMA = "run_id bigint, load_ts timestamp, load_date date, src_name string"
RUN_GROWTH_TABLE = "dv_run_growth"
RUN_GROWTH_COLUMNS = {
    "run_id": "bigint",
    "table_name": "string",
    "rows_added": "bigint",
    "rows_total": "bigint",
}
# Stores each table's row count from before the most recently started scheduled run.
RUN_START_TABLE = "dv_run_start"
# Number of runs that share one scan of the extracts. Larger batches would make the prefiltered data too big.
RUNS_PER_SCAN = 16


def read_schedule(spark: SparkSession, folder: str) -> list[Run]:
    """Return the scheduled runs, ordered by load timestamp and run ID."""
    schedule_df = spark.read.schema(SCHEDULE_SCHEMA).parquet(
        landing_path(folder, SCHEDULE_TABLE)
    )
    rows = schedule_df.withColumn("load_ts", unix_micros("load_ts")).collect()
    runs = [
        Run(row.run_id, from_micros(row.load_ts), row.src_name, row.load_date)
        for row in rows
    ]
    return sorted(runs, key=lambda run: (run.load_ts, run.run_id))


def run_schedule(
    vault: Vault, extracts: Extracts, schedule: Sequence[Run]
) -> list[Run]:
    """Run each unfinished date-based load against the extracts available at its scheduled time.

    Runs with the same load timestamp are treated separately. The number of rows each run adds to each
    table is recorded, and the counts for a retried run include the rows from both attempts.

    Rows for a given date and rows with null keys are spread across an extract, so finding either requires
    a full scan. Large sources are therefore scanned once per batch of runs, which share the prefiltered result.
    """
    store, current_counts = vault.store, None
    store.create(RUN_GROWTH_TABLE, RUN_GROWTH_COLUMNS)
    completed_run_ids = {
        run_id
        for (run_id,) in store.read(RUN_GROWTH_TABLE)
        .select("run_id")
        .distinct()
        .collect()
    }
    pending_runs = [run for run in schedule if run.run_id not in completed_run_ids]
    for start in range(0, len(pending_runs), RUNS_PER_SCAN):
        batch = pending_runs[start : start + RUNS_PER_SCAN]
        with ScratchSpace(vault.spark, "shortlist", below=store.root) as scratch:
            prefiltered_extracts = _prefilter_extracts(vault, extracts, batch, scratch)
            for run in batch:
                if store.notes(RUN_START_TABLE).get("run_id") != run.run_id:
                    store.set_notes(
                        RUN_START_TABLE,
                        {
                            "run_id": run.run_id,
                            "sizes": current_counts or _get_table_row_counts(vault),
                        },
                    )
                options = LoadOptions(run.src_name, run.load_ts, run.run_id)
                load_by_date(
                    vault,
                    extracts,
                    run.load_date,
                    options,
                    shortlist=prefiltered_extracts,
                )
                start_counts, current_counts = store.notes(RUN_START_TABLE)[
                    "sizes"
                ], _get_table_row_counts(vault)
                growth_rows = [
                    (run.run_id, name, count - start_counts[name], count)
                    for name, count in current_counts.items()
                ]
                store.append(
                    RUN_GROWTH_TABLE,
                    create_literal_df(vault.spark, RUN_GROWTH_COLUMNS, growth_rows),
                )
    return pending_runs


def compute_growth_per_run(vault: Vault) -> DataFrame:
    """Return the number of rows appended and the resulting row count for each scheduled run and table."""
    return vault.store.read(RUN_GROWTH_TABLE)


def _prefilter_extracts(
    vault: Vault, extracts: Extracts, runs: Sequence[Run], scratch: ScratchSpace
) -> Extracts:
    """Filter the extracts read by ``runs`` to approximately the rows they quarantine or load for their dates."""

    def materialize(source: Source, df: DataFrame) -> DataFrame:
        return scratch.keep_by_time(vault.masked(source, df), "extract_ts")

    validate_dated_load(vault, DEFAULT_LOAD_OPTIONS)
    active_extracts = RunBook(vault.store).standing(extracts)
    times_per_run = [active_extracts.newest(at=run.load_ts).times for run in runs]
    planned_slices = [
        PlannedSlice(
            load_date,
            {
                source: timestamps[0]
                for source, timestamps in times.items()
                if timestamps
            },
        )
        for run, times in zip(runs, times_per_run, strict=True)
        if (load_date := parse_load_date(run.load_date))
    ]
    required_extracts = active_extracts.choose(
        lambda source, _: sorted(
            {ts for times in times_per_run for ts in times[source]}
        )
    )
    return Extracts(
        prefilter_sources(required_extracts, vault.model, planned_slices, materialize),
        required_extracts.row_counts,
    )


def _get_table_row_counts(vault: Vault) -> dict[str, int]:
    return {table.name: count for table, count in row_counts(vault).items()}
