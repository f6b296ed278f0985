"""Tables that are maintained incrementally by merging batches of changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.sources.tables import TableStore

Transform = Callable[[DataFrame], DataFrame]

MAX_APPENDED_FILES = 2000


class MergedTable:
    """A keyed merge-on-read table whose rows are resolved by a ``fold`` function, such as last-write-wins.

    ``fold`` reduces rows to one per key and must be insensitive to row order and duplicates. The result
    is then the same whether a batch is replayed, arrives late or is split differently.

    Parquet cannot be updated in place, and rewriting a large table for every small batch is too
    expensive. Instead, merges append, reads apply ``fold``, and the table is compacted only once it has
    doubled in size or accumulated too many files, which keeps the write cost proportional to the changes.
    An interrupted append or compaction leaves the table readable.
    """

    def __init__(
        self, store: TableStore, name: str, columns: Mapping[str, str], fold: Transform
    ):
        store.create(name, columns)
        self._store = store
        self._name = name
        self.fold = fold

    def read(self, key_filter: Transform = lambda df: df) -> DataFrame:
        """Return one row per key. ``key_filter`` may drop entire keys first to reduce the input to ``fold``."""
        return self.fold(key_filter(self._store.read(self._name)))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, which must match the table's schema."""
        store, name = self._store, self._name
        current_version = store.version(name)
        has_doubled = store.size(name) >= 2 * current_version.published_bytes
        if (
            has_doubled
            or store.file_count(name)
            >= 2 * current_version.published_files + MAX_APPENDED_FILES
        ):
            store.replace(name, self.fold(store.read(name).unionByName(changes)))
        else:
            store.append(name, self.fold(changes))


class RunningTotals:
    """A small aggregate table of sums and maxima per group, updated exactly once per batch id.

    The totals and the last batch id are committed atomically, so a batch that is replayed after a
    failure is skipped. ``groups``, ``sums`` and ``maxima`` map column names to types.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        groups: Mapping[str, str],
        sums: Mapping[str, str],
        maxima: Mapping[str, str] | None = None,
    ):
        measures = {**sums, **(maxima or {})}
        store.create(name, {**groups, **measures})
        self._store = store
        self._name = name
        self._groups = list(groups)
        self._aggregates = [
            f"CAST({'sum' if column in sums else 'max'}({column}) AS {data_type}) AS {column}"
            for column, data_type in measures.items()
        ]

    def read(self) -> DataFrame:
        """Return the totals as of the last batch."""
        return self._store.read(self._name)

    def add(self, batch_id: int, batch_df: DataFrame, keep: str = "true") -> None:
        """Add a batch to the totals, then drop the groups that do not satisfy the SQL predicate ``keep``."""
        if self._store.version(self._name).notes.get("batch_id", -1) >= batch_id:
            return
        existing_df = self.read()
        totals_df = (
            existing_df.union(batch_df.select(*existing_df.columns))
            .groupBy(*self._groups)
            .agg(*map(expr, self._aggregates))
        )
        self._store.replace(
            self._name, totals_df.filter(keep), notes={"batch_id": batch_id}
        )
