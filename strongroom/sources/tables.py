"""Versioned Parquet tables that can be replaced atomically.

Spark's ``overwrite`` mode deletes a table before it writes the new one, so a failure loses both and
a table cannot be rebuilt from itself. Here each replacement goes to a new version folder::

    <root>/<table>/v000002/part-*.parquet
    <root>/<table>/v000002/_table.json     schema and bucketing metadata, written last
    <root>/<table>/tail_v000002/           small appends to a bucketed table

The highest-numbered folder with a ``_table.json`` is the current version. Appends are plain Spark appends
to it. A bucketed append writes one file per bucket, so small appends go to the unbucketed tail folder
instead, which is compacted by the next replacement. Only one process may write to a root at a time.
"""

from __future__ import annotations

import json
import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import to_ddl
from strongroom.sources.catalog import SqlCatalog, to_sql_literal
from strongroom.sources.folders import StorageFolder

logger = logging.getLogger(__name__)

TABLE_METADATA_FILE = "_table.json"
# Retain the current version and the previous one, which a running query may still be reading.
RETAINED_VERSIONS = 2
# Minimum input size per bucket for an append to justify writing one file per bucket.
MIN_BYTES_PER_BUCKET = 4 << 20


class MissingTableError(LookupError):
    """Raised when an expected table does not exist. A missing table is never treated as empty."""


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing specification: rows are hashed on ``column`` into ``count`` buckets."""

    column: str
    count: int


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. ``notes`` holds custom metadata, published together with the data."""

    folder: str
    columns: Mapping[str, str]
    buckets: BucketSpec | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    published_bytes: int = 0
    published_files: int = 0

    @property
    def tail(self) -> str:
        return _get_tail_folder(self.folder)

    def goes_to_tail(self, input_bytes: int | None) -> bool:
        """Return whether an append of this input size is too small to justify one file per bucket."""
        min_bucketed_bytes = (
            self.buckets.count * MIN_BYTES_PER_BUCKET if self.buckets else 0
        )
        return input_bytes is not None and input_bytes < min_bucketed_bytes


class TableStore:
    """Manages the versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = StorageFolder(spark, root)
        self._made: dict[str, list[str]] = defaultdict(list)
        self._described: dict[str, TableVersion] = {}
        self._locks: dict[str, threading.RLock] = {}
        self.sql = SqlCatalog(self)

    @property
    def root(self) -> str:
        return self._root.location

    def names(self) -> list[str]:
        """Return all table names in alphabetical order."""
        return sorted(
            {
                path.split("/")[0]
                for path in self._root.matches(f"[^_]*/v*/{TABLE_METADATA_FILE}")
            }
        )

    def exists(self, name: str) -> bool:
        """Return whether a table has a published version."""
        return self._root.count(f"{name}/v*/{TABLE_METADATA_FILE}") > 0

    def version(self, name: str) -> TableVersion:
        """Return the current version of a table."""
        published_folders = [
            path.rpartition("/")[0]
            for path in self._root.matches(f"{name}/v*/{TABLE_METADATA_FILE}")
        ]
        if not published_folders:
            raise MissingTableError(f"there is no table {name} in {self.root}")
        folder = max(published_folders, key=_parse_version_number)
        if folder not in self._described:
            metadata = json.loads(
                self._root.read_text(f"{folder}/{TABLE_METADATA_FILE}")
            )
            buckets = metadata["buckets"] and BucketSpec(**metadata["buckets"])
            self._described[folder] = TableVersion(
                **{**metadata, "folder": folder, "buckets": buckets}
            )
        return self._described[folder]

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the current version's custom metadata, or an empty mapping if the table does not exist."""
        return self.version(name).notes if self.exists(name) else {}

    def set_notes(self, name: str, notes: Mapping[str, Any]) -> None:
        """Store a small metadata record as a table with no columns. Names that start with _ are not listed."""
        with self._lock(name):
            self._publish(name, TableVersion(self._next_folder(name), {}, notes=notes))

    def location(self, name: str) -> str:
        """Return the path of a table's current version."""
        return self._root.locate(self.version(name).folder)

    def filled_locations(self, name: str) -> list[str]:
        """Return the paths of the current version folder and its tail, omitting any without data files."""
        version = self.version(name)
        folders = (
            [version.folder, version.tail] if version.buckets else [version.folder]
        )
        return [
            self._root.locate(folder)
            for folder in folders
            if self._root.has_data(folder)
        ]

    def has_files(self, name: str) -> bool:
        """Return whether a table has data files. False only if it exists and was never written to."""
        return bool(self.filled_locations(name))

    def buckets_in_use(self, name: str, input_bytes: int | None) -> BucketSpec | None:
        """Return a table's bucket spec, or None if its buckets would still be empty after appending ``input_bytes``."""
        version = self.version(name)
        is_tail_only = version.goes_to_tail(input_bytes) and not self._root.has_data(
            version.folder
        )
        return None if is_tail_only else version.buckets

    def file_count(self, name: str) -> int:
        """Return the number of data files in a table."""
        return self._file_count(self.version(name))

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return sum(map(self._root.size, self._parts(self.version(name))))

    def retired_locations(self, names: Iterable[str] | None = None) -> list[str]:
        """Return the paths of superseded versions, for all tables by default. A retention policy may delete them."""
        superseded = []
        for name in self.names() if names is None else names:
            current_version = _parse_version_number(self.version(name).folder)
            superseded += [
                folder
                for folder in self._root.matches(f"{name}/*v[0-9]*")
                if _parse_version_number(folder) < current_version
            ]
        return [self._root.locate(folder) for folder in superseded]

    def remove_own_retired(self, name: str, num_retained: int = 1) -> None:
        """Delete the table versions written by this instance, except for the latest ``num_retained``."""
        created_folders = self._made[name]
        while len(created_folders) > num_retained:
            self._root.remove(_get_tail_folder(created_folders[0]))
            self._root.remove(created_folders.pop(0))

    def read(self, name: str, *, file_column: str | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally with each row's file name. Later appends are not visible."""
        version = self.version(name)
        return _with_file_name(self._scan(version, *self._parts(version)), file_column)

    def read_bucketed(self, name: str, *, file_column: str | None = None) -> DataFrame:
        """Like ``read``, but joins and windows on the table's bucket column shuffle only its tail."""
        version = self.version(name)
        if version.buckets is None:
            return self.read(name, file_column=file_column)
        with self._in_catalog(version) as table:
            bucketed_df = _with_file_name(self.spark.table(table), file_column)
        if not self._root.has_data(version.tail):
            return bucketed_df
        tail_df = _with_file_name(self._scan(version, version.tail), file_column)
        # Spark only preserves partitioning across a union of identically bucketed inputs if the key is aliased.
        bucket_column = version.buckets.column
        aliased_dfs = [
            df.withColumnRenamed(bucket_column, "_key")
            for df in (
                bucketed_df,
                tail_df.repartition(version.buckets.count, bucket_column),
            )
        ]
        return (
            aliased_dfs[0]
            .union(aliased_dfs[1])
            .withColumnRenamed("_key", bucket_column)
        )

    def create(
        self, name: str, columns: Mapping[str, str], buckets: BucketSpec | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        with self._lock(name):
            if not self.exists(name):
                self._publish(
                    name, TableVersion(self._next_folder(name), columns, buckets)
                )

    def clear(
        self, name: str, columns: Mapping[str, str], buckets: BucketSpec | None = None
    ) -> None:
        """Truncate a table, creating it if it does not exist."""
        with self._lock(name):
            self._publish(name, TableVersion(self._next_folder(name), columns, buckets))

    def append(
        self, name: str, rows: DataFrame, *, input_bytes: int | None = None
    ) -> None:
        """Append rows, matching columns by name. Their types must match the table's schema.

        ``input_bytes`` is the size of the source data. If it is small, the rows are written to the tail.
        """
        with self._lock(name):
            version = self.version(name)
            actual_types = dict(rows.dtypes)
            mismatched_columns = [
                column
                for column, data_type in version.columns.items()
                if actual_types.get(column) != data_type
            ]
            if mismatched_columns:
                raise TypeError(
                    f"rows for {name} lack or mistype {', '.join(mismatched_columns)}"
                )
            rows = rows.selectExpr(*version.columns)
            if version.goes_to_tail(input_bytes):
                version, rows = replace(
                    version, folder=version.tail, buckets=None
                ), rows.hint("rebalance")
            self._write(version, rows)
            self.sql.follow(name)
            logger.info("appended to %s", self._root.locate(version.folder))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        buckets: BucketSpec | None = None,
        notes: Mapping[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite a table and return the rows as read back from storage.

        ``verify`` receives the written rows before they are published. If it raises, the old version stays current.
        """
        with self._lock(name):
            version = TableVersion(
                self._next_folder(name), dict(rows.dtypes), buckets, notes or {}
            )
            self._write(version, rows)
            written_df = self._scan(version, version.folder)
            if verify is not None:
                verify(written_df)
            size_bytes = self._root.size(version.folder)
            num_files = self._file_count(version)
            self._publish(
                name,
                replace(version, published_bytes=size_bytes, published_files=num_files),
            )
            logger.info(
                "published %s: %d files, %d bytes",
                self._root.locate(version.folder),
                num_files,
                size_bytes,
            )
            return written_df

    def _parts(self, version: TableVersion) -> list[str]:
        has_tail = version.buckets and self._root.has_data(version.tail)
        return [version.folder, version.tail] if has_tail else [version.folder]

    def _file_count(self, version: TableVersion) -> int:
        return sum(
            self._root.count(f"{folder}/[^_.]*") for folder in self._parts(version)
        )

    def _scan(self, version: TableVersion, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(version.columns))
        return reader.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        ).parquet(*map(self._root.locate, folders))

    def _write(self, version: TableVersion, rows: DataFrame) -> None:
        if version.buckets is None:
            rows.write.mode("append").parquet(self._root.locate(version.folder))
            return
        with self._in_catalog(version) as table:
            # One task and one file per bucket. Spark skips this shuffle if the partitioning already matches.
            rows.repartition(
                version.buckets.count, version.buckets.column
            ).write.insertInto(table)

    @contextmanager
    def _in_catalog(self, version: TableVersion) -> Iterator[str]:
        """Temporarily register a version as an external table, since Spark only buckets catalog tables."""
        table = f"strongroom_{uuid4().hex}"
        buckets = version.buckets
        self.spark.sql(
            f"CREATE TABLE {table} ({to_ddl(version.columns)}) USING parquet "
            "OPTIONS (ignoreCorruptFiles false, ignoreMissingFiles false) "
            f"CLUSTERED BY ({buckets.column}) SORTED BY ({buckets.column}) INTO {buckets.count} BUCKETS "
            f"LOCATION {to_sql_literal(self._root.locate(version.folder))}"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _publish(self, name: str, version: TableVersion) -> None:
        """Make a version current, and delete versions written by this instance beyond the retention limit."""
        self._root.write_text(
            f"{version.folder}/{TABLE_METADATA_FILE}", json.dumps(asdict(version))
        )
        self._described[version.folder] = version
        self._made[name].append(version.folder)
        self.sql.follow(name)
        self.remove_own_retired(name, RETAINED_VERSIONS)

    def _folders(self, name: str) -> list[str]:
        return self._root.matches(f"{name}/v[0-9]*")

    def _next_folder(self, name: str) -> str:
        """Return a folder numbered above all existing ones, so output from a failed write is never reused."""
        return f"{name}/v{max(map(_parse_version_number, self._folders(name)), default=0) + 1:06d}"

    def _lock(self, name: str) -> threading.RLock:
        """Return the table's write lock. Two Spark jobs must not commit to the same folder concurrently."""
        return self._locks.setdefault(name, threading.RLock())


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("v")[2])


def _get_tail_folder(folder: str) -> str:
    return "/tail_".join(folder.rsplit("/", 1))


def _with_file_name(df: DataFrame, file_column: str | None) -> DataFrame:
    return (
        df.selectExpr("*", f"_metadata.file_name AS {file_column}")
        if file_column
        else df
    )
