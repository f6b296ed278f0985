"""A stored table of a source's current rows, kept up to date from its change feed."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.functions.instants import MICROSECOND, instant
from strongroom.model import Source
from strongroom.operators.frames import first_per_group, get_time_range
from strongroom.operators.merging import MergedTable
from strongroom.operators.records import drop_null_keys
from strongroom.sources.tables import TableStore

METADATA_COLUMNS = {
    "changed_ts": "timestamp",
    "record_id": "bigint",
    "is_message": "boolean",
    "deleted": "boolean",
}
LATEST_FIRST_ORDER = ("is_message DESC", "changed_ts DESC", "record_id DESC")


class CurrentStateTable:
    """The current record for each key: its latest CDC message, falling back to its row in the initial snapshot.

    Changes are upserted into the stored table ``<name>_log``, which keeps tombstones so that an older, late-arriving
    message cannot restore a deleted key. The active rows, one per key, can be queried in SQL as ``name``.
    """

    def __init__(self, store: TableStore, name: str, feed: Source):
        self.store = store
        self.name = name
        self.feed = feed
        columns = {**feed.columns, **METADATA_COLUMNS}
        self._table = MergedTable(
            store,
            f"{name}_log",
            columns,
            lambda df: first_per_group(df, feed.key, LATEST_FIRST_ORDER),
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(feed.key)} ORDER BY {', '.join(LATEST_FIRST_ORDER)})"
        ranked_sql = f"SELECT *, {row_number_sql} AS _place FROM ${name}_log"
        select_list = ", ".join([*feed.columns, "changed_ts", "record_id"])
        store.sql.define(
            {
                name: f"SELECT {select_list} FROM ({ranked_sql}) WHERE _place = 1 AND NOT deleted"
            }
        )

    def start_from(self, extract: DataFrame) -> None:
        """Load one extract as the initial snapshot, which any message overrides."""
        self._merge(
            extract,
            changed_ts="extract_ts",
            record_id="row_id",
            is_message="false",
            deleted="false",
        )

    def merge(self, messages: DataFrame) -> None:
        """Apply inserts, updates and deletes. Duplicate and out-of-order messages do not affect the result."""
        self._merge(
            messages,
            changed_ts="change_ts",
            record_id="msg_id",
            is_message="true",
            deleted="deleted IS TRUE",
        )

    def read(self) -> DataFrame:
        """Return the active rows, each with the ``changed_ts`` and ``record_id`` of its source record."""
        return self.store.spark.sql(self.store.sql.statement(self.name))

    def _merge(self, df: DataFrame, **metadata_exprs: str) -> None:
        aliased_exprs = (
            f"{expression} AS {name}" for name, expression in metadata_exprs.items()
        )
        self._table.merge(
            drop_null_keys(df, self.feed).selectExpr(*self.feed.columns, *aliased_exprs)
        )


def split_by_arrival_time(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into ``num_batches`` chronological batches covering equal intervals of arrival time."""
    arrival_range = get_time_range(messages, "arrived_ts")
    if arrival_range is None:
        return []
    min_ts, max_ts = arrival_range
    interval = (max_ts - min_ts) // num_batches + MICROSECOND
    bounds = [instant(min_ts + i * interval) for i in range(num_batches + 1)]
    arrived_ts = col("arrived_ts")
    return [
        messages.filter((arrived_ts >= start) & (arrived_ts < end))
        for start, end in pairwise(bounds)
    ]
