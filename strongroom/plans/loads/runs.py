"""Run control: track in-progress loads, finished loads and retracted extracts."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, expr, unix_micros

from strongroom.functions.instants import OPEN_END, from_micros, to_micros
from strongroom.model import Source
from strongroom.operators.frames import create_literal_df
from strongroom.sources.landing import Extracts
from strongroom.sources.tables import TableStore

logger = logging.getLogger(__name__)

RUN_CONTROL_TABLE = "dv_run_control"
RUN_LOG_TABLE = "dv_run_log"
RETRACTED_EXTRACTS_TABLE = "dv_retracted_extracts"
DEFAULT_SOURCE_NAME = "erp"
# Offset between the load timestamps of runs that would otherwise collide.
LOAD_TS_INCREMENT = timedelta(milliseconds=1)

# Run kinds.
WHOLE = "whole"
DATED = "dated"
BACKFILL = "backfill"
REPAIR = "repair"
RETRACTION = "retraction"

RUN_CONTROL_COLUMNS = {
    "run_id": "bigint",
    "load_ts": "timestamp",
    "load_date": "date",
    "open_end": "timestamp",
    "src_name": "string",
}
RUN_LOG_COLUMNS = {
    "entry": "bigint",
    "run_id": "bigint",
    "load_ts": "timestamp",
    "src_name": "string",
    "load_date": "date",
    "kind": "string",
    "extracts": "map<string,timestamp>",
    "row_counts": "map<string,bigint>",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
}
RETRACTED_COLUMNS = {"source_table": "string", "extract_ts": "timestamp"}
_TIMESTAMP_FIELDS = ("load_ts", "first_ts", "last_ts")


class StaleLoadError(ValueError):
    """Raised when a load is not later than those already started, so appending it would lose or misorder rows."""


@dataclass(frozen=True)
class Run:
    """Metadata for a single load.

    Attributes:
        extracts: the timestamp of the extract read for each source table.
        row_counts: the row count of each of those extracts, if known.
        first_ts: the earliest timestamp the run writes to a row. Defaults to ``load_ts``.
        last_ts: the latest such timestamp. It is after ``load_ts`` only if an earlier run has the same
            ``load_ts``; this run's versions are then valid from ``last_ts``, so they sort after that run's.
    """

    run_id: int
    load_ts: datetime
    src_name: str = DEFAULT_SOURCE_NAME
    load_date: date | None = None
    kind: str = field(default=DATED, compare=False)
    extracts: Mapping[str, datetime] = field(default_factory=dict, compare=False)
    row_counts: Mapping[str, int | None] = field(default_factory=dict, compare=False)
    first_ts: datetime | None = field(default=None, compare=False)
    last_ts: datetime | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        for name in ("first_ts", "last_ts"):
            object.__setattr__(self, name, getattr(self, name) or self.load_ts)

    @property
    def work(self) -> tuple:
        """The run's parameters and inputs, excluding its ID and load timestamp."""
        return (
            self.kind,
            self.load_date,
            self.src_name,
            dict(self.extracts),
            dict(self.row_counts),
        )

    def time_for(self, source: Source) -> datetime:
        """Return the timestamp for a source's rows: the extract's own, or ``last_ts`` if the run must sort later."""
        extract_ts = self.extracts[source.name]
        return (
            extract_ts
            if extract_ts >= self.first_ts and self.last_ts == self.load_ts
            else self.last_ts
        )


def get_extract_metadata(
    extracts: Extracts, sources: Sequence[Source]
) -> dict[str, dict]:
    """Return the ``extracts`` and ``row_counts`` fields for a run that reads at most one extract per source."""
    extract_times = {source: ts for source in sources for ts in extracts.times[source]}
    return {
        "extracts": {source.name: ts for source, ts in extract_times.items()},
        "row_counts": {
            source.name: extracts.row_counts[source][ts]
            for source, ts in extract_times.items()
        },
    }


def parse_load_date(value: date | str | None) -> date | None:
    """Parse a date, a ``YYYY-MM-DD`` string or None (all dates). Raise ``ValueError`` for anything else."""
    if value is None or (isinstance(value, date) and not isinstance(value, datetime)):
        return value
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return date.fromisoformat(value)
    raise ValueError(f"a load date must look like 1998-04-22, not {value!r}")


class RunBook:
    """A vault's run state, read once and cached for the duration of a job."""

    def __init__(self, store: TableStore):
        self._store = store
        self.begun = [
            _from_record(record)
            for record in store.notes(RUN_CONTROL_TABLE).get("runs", [])
        ]
        self.finished = read_finished_runs(store)
        self.retracted: set[tuple[str, datetime]] = set()
        if store.exists(RETRACTED_EXTRACTS_TABLE):
            rows = (
                store.read(RETRACTED_EXTRACTS_TABLE)
                .select("source_table", unix_micros("extract_ts"))
                .collect()
            )
            self.retracted = {(name, from_micros(micros)) for name, micros in rows}

    @property
    def runs(self) -> list[Run]:
        """The finished runs, followed by those that have started but not finished."""
        finished = set(self.finished)
        return [*self.finished, *(run for run in self.begun if run not in finished)]

    @property
    def next_id(self) -> int:
        return max((run.run_id for run in self.runs), default=0) + 1

    def free_time(self, requested_ts: datetime) -> datetime:
        """Return the earliest load timestamp at or after ``requested_ts`` that follows all existing runs."""
        return max(
            [requested_ts, *(run.last_ts + LOAD_TS_INCREMENT for run in self.runs)]
        )

    def read_by(
        self, runs: Sequence[Run], *kinds: str
    ) -> dict[tuple[str, datetime], int | None]:
        """Map each non-retracted (table, timestamp) extract read by runs of these kinds to its recorded row count."""
        return {
            extract: run.row_counts.get(extract[0])
            for run in runs
            for extract in run.extracts.items()
            if (run.kind in kinds or not kinds) and extract not in self.retracted
        }

    def standing(self, extracts: Extracts) -> Extracts:
        """Filter out retracted extracts."""
        return extracts.choose(
            lambda source, times: [
                ts for ts in times if (source.name, ts) not in self.retracted
            ]
        )

    def begin(self, runs: Sequence[Run], *, show_last_only: bool = False) -> None:
        """Overwrite the run control table with the runs that are about to append.

        A run older than the latest one in run control is rejected, unless it is already in run control.
        """
        latest_ts = max((run.load_ts for run in self.begun), default=None)
        started_runs = set(self.begun)
        for run in runs:
            if latest_ts and run.load_ts < latest_ts and run not in started_runs:
                raise StaleLoadError(
                    f"load time {run.load_ts} is older than {latest_ts} in run control"
                )
        visible_runs = runs[-1:] if show_last_only else runs
        rows = [
            (run.run_id, run.load_ts, run.load_date, OPEN_END, run.src_name)
            for run in visible_runs
        ]
        control_df = create_literal_df(self._store.spark, RUN_CONTROL_COLUMNS, rows)
        self._store.replace(
            RUN_CONTROL_TABLE, control_df, notes={"runs": list(map(_to_record, runs))}
        )
        self.begun = list(runs)
        logger.info(
            "began runs %s in %s", [run.run_id for run in runs], self._store.root
        )

    def finish(self, runs: Sequence[Run]) -> None:
        """Log runs whose writes have all succeeded, skipping any that are already logged."""
        logged_runs = set(self.finished)
        if new_runs := [run for run in runs if run not in logged_runs]:
            rows = [
                (
                    entry,
                    *(
                        getattr(run, name)
                        for name in RUN_LOG_COLUMNS
                        if name != "entry"
                    ),
                )
                for entry, run in enumerate(new_runs, len(self.finished))
            ]
            self._store.create(RUN_LOG_TABLE, RUN_LOG_COLUMNS)
            self._store.append(
                RUN_LOG_TABLE,
                create_literal_df(self._store.spark, RUN_LOG_COLUMNS, rows),
            )
            self.finished = [*self.finished, *new_runs]
        logger.info(
            "finished runs %s in %s", [run.run_id for run in runs], self._store.root
        )

    def retract(self, extracts: Mapping[str, datetime]) -> None:
        """Mark extracts as retracted so that future loads skip them."""
        if new_rows := sorted(set(extracts.items()) - self.retracted):
            self._store.create(RETRACTED_EXTRACTS_TABLE, RETRACTED_COLUMNS)
            self._store.append(
                RETRACTED_EXTRACTS_TABLE,
                create_literal_df(self._store.spark, RETRACTED_COLUMNS, new_rows),
            )
            self.retracted.update(new_rows)


def read_finished_runs(store: TableStore) -> list[Run]:
    """Return the logged runs in completion order."""
    if not store.exists(RUN_LOG_TABLE):
        return []
    serialized_columns = {
        **{name: unix_micros(name) for name in _TIMESTAMP_FIELDS},
        "load_date": col("load_date").cast("string"),
        "extracts": expr(
            "transform_values(extracts, (name, moment) -> unix_micros(moment))"
        ),
    }
    entries = sorted(
        store.read(RUN_LOG_TABLE).withColumns(serialized_columns).collect(),
        key=lambda row: row.entry,
    )
    return [
        _from_record({name: row[name] for name in RUN_LOG_COLUMNS if name != "entry"})
        for row in entries
    ]


def _to_record(run: Run) -> dict:
    return {
        **vars(run),
        **{name: to_micros(getattr(run, name)) for name in _TIMESTAMP_FIELDS},
        "load_date": run.load_date and run.load_date.isoformat(),
        "extracts": {name: to_micros(ts) for name, ts in run.extracts.items()},
    }


def _from_record(record: Mapping) -> Run:
    parsed = {
        **{name: from_micros(record[name]) for name in _TIMESTAMP_FIELDS},
        "load_date": parse_load_date(record["load_date"]),
        "extracts": {
            name: from_micros(micros) for name, micros in record["extracts"].items()
        },
    }
    return Run(**{**record, **parsed})
