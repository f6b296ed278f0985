"""Read and validate landed source tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, substring_index, unix_micros

from strongroom.functions.instants import as_utc, from_micros, instant, to_micros
from strongroom.model import Source, to_ddl
from strongroom.operators.frames import file_count, union_all
from strongroom.session import map_concurrently
from strongroom.sources.catalog import empty_select_sql, parquet_relation_sql
from strongroom.sources.folders import StorageFolder
from strongroom.sources.tables import TableStore

# (stored, declared) type pairs that Spark's reader converts losslessly. Timestamps without a time zone are read as UTC.
ALLOWED_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("int", "double"),
    ("timestamp_ntz", "timestamp"),
}
# Up to this many files, it is fastest to validate each file individually.
FEW_FILES = 64

# Manifest of files that passed schema validation, with row counts per file and extract.
LANDED_FILES_TABLE = "dv_landed_files"
FILE_IDENTITY_COLUMNS = {
    "source_table": "string",
    "file_name": "string",
    "file_size": "bigint",
    "modified": "timestamp",
}
LANDED_FILE_COLUMNS = {
    **FILE_IDENTITY_COLUMNS,
    "extract_ts": "timestamp",
    "row_count": "bigint",
}

# Row counts by source and extract timestamp, oldest first; None if the count is unknown.
RowCounts = Mapping[Source, Mapping[datetime, int | None]]


class SourceSchemaError(ValueError):
    """Raised when a landed table does not match its source's declared schema."""


def landing_path(folder: str, name: str) -> str:
    """Return the path of a table in a landing directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all landed rows of a source with its declared schema, validating the files with `check_files`."""
    df = _read_with_declared_schema(spark, source, landing_path(folder, source.name))
    check_files(spark, source, [unquote(file) for file in df.inputFiles()])
    return df


def read_sources(spark: SparkSession, folder: str, *sources: Source) -> list[DataFrame]:
    """Read several sources concurrently with ``read_source``."""
    return map_concurrently(
        spark, lambda source: read_source(spark, folder, source), sources
    )


def check_files(spark: SparkSession, source: Source, files: Sequence[str]) -> None:
    """Raise ``SourceSchemaError`` if any file has missing or mistyped columns. Extra columns are allowed.

    The error names the file and the columns. Without this check, a missing column would be read as null
    and loaded as a change. Large file sets are first scanned in parallel, and only files with an all-null
    column are then validated individually. If the scan hits a type mismatch, all files are validated.
    """
    if len(files) > FEW_FILES:
        min_non_null_count = least(*map(F.count, source.landed_columns)).alias("filled")
        file_stats = (
            _read_with_declared_schema(spark, source, *files)
            .groupBy("_metadata.file_path")
            .agg(min_non_null_count)
        )
        try:
            files = [
                unquote(file) for file, _ in file_stats.filter("filled = 0").collect()
            ]
        except Py4JJavaError as exc:
            if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" not in str(exc):
                raise
    map_concurrently(
        spark, lambda file: _validate_file_schema(spark, source, file), files
    )


def _read_with_declared_schema(
    spark: SparkSession, source: Source, *paths: str
) -> DataFrame:
    return spark.read.schema(to_ddl(source.landed_columns)).parquet(*paths)


def _validate_file_schema(spark: SparkSession, source: Source, file: str) -> None:
    actual_types = {
        name.lower(): data_type for name, data_type in spark.read.parquet(file).dtypes
    }
    errors = []
    for name, declared_type in source.landed_columns.items():
        label = f"key column {name}" if name in source.key else f"column {name}"
        if name not in actual_types:
            errors.append(f"{label} is missing")
        elif actual_types[name] != declared_type and (
            name in source.key
            or (actual_types[name], declared_type) not in ALLOWED_TYPE_WIDENINGS
        ):
            errors.append(f"{label} is {actual_types[name]}, not {declared_type}")
    if errors:
        raise SourceSchemaError(f"{source.name}: {'; '.join(errors)} in {file}")


def _read_with_file_manifest(
    store: TableStore, folder: str, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return a source's landed rows and its ``LANDED_FILES_TABLE`` entries, validating and recording only new files."""
    spark = store.spark
    path = landing_path(folder, source.name)
    name = lit(source.name)
    while True:
        files = spark.read.format("binaryFile").load(path)
        df = _read_with_declared_schema(spark, source, path)
        # Retry if a file landed between the two listings; it would be loaded without being validated or counted.
        if file_count(files) == file_count(df):
            break
    listing_df = files.select(
        name, substring_index("path", "/", -1), "length", "modificationTime", "path"
    )
    listing_df = listing_df.toDF(*FILE_IDENTITY_COLUMNS, "path")
    new_files_df = listing_df.join(
        store.read(LANDED_FILES_TABLE), list(FILE_IDENTITY_COLUMNS), "left_anti"
    )
    if new_paths := [file for (file,) in new_files_df.select("path").collect()]:
        check_files(spark, source, new_paths)
        metadata_columns = [
            f"_metadata.{field}"
            for field in ("file_name", "file_size", "file_modification_time")
        ]
        new_entries = (
            _read_with_declared_schema(spark, source, *new_paths)
            .groupBy(name, *metadata_columns, "extract_ts")
            .count()
        )
        # Write a single file so that an interrupted run cannot record only some of a landed file's extracts.
        store.append(
            LANDED_FILES_TABLE, new_entries.toDF(*LANDED_FILE_COLUMNS).repartition(1)
        )
    return df, store.read(LANDED_FILES_TABLE).join(
        listing_df, list(FILE_IDENTITY_COLUMNS), "left_semi"
    )


def _row_counts(counts_df: DataFrame, sources: Iterable[Source]) -> RowCounts:
    totals_df = counts_df.groupBy("source_table", unix_micros("extract_ts")).agg(
        F.sum("row_count")
    )
    totals = sorted(totals_df.collect())
    return {
        source: {
            from_micros(micros): count
            for name, micros, count in totals
            if name == source.name
        }
        for source in sources
    }


class Extracts(Mapping[Source, DataFrame]):
    """A mapping from source to extract DataFrame. An extract is a table's rows that share one ``extract_ts``."""

    def __init__(
        self,
        dataframes: Mapping[Source, DataFrame],
        row_counts: RowCounts | None = None,
        folder: str | None = None,
    ):
        self._frames = dict(dataframes)
        self._row_counts = row_counts
        self._folder = folder

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        sources: Iterable[Source],
        record_in: TableStore | None = None,
    ) -> Extracts:
        """Read landed tables, validating every file against its declared schema.

        If ``record_in`` is given (usually a vault's store), a file manifest is maintained there so that
        each file is validated and counted only once.
        """
        sources, folder = list(sources), StorageFolder(spark, folder).location
        if record_in is None:
            return cls(
                dict(zip(sources, read_sources(spark, folder, *sources), strict=True)),
                folder=folder,
            )
        record_in.create(LANDED_FILES_TABLE, LANDED_FILE_COLUMNS)
        results = map_concurrently(
            spark,
            lambda source: _read_with_file_manifest(record_in, folder, source),
            sources,
        )
        dataframes, manifests = zip(*results, strict=True)
        return cls(
            dict(zip(sources, dataframes, strict=True)),
            _row_counts(union_all(manifests), sources),
            folder,
        )

    def __getitem__(self, source: Source) -> DataFrame:
        return self._frames[source]

    def __iter__(self) -> Iterator[Source]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.values())).sparkSession

    @property
    def row_counts(self) -> RowCounts:
        """The row count of each extract. Only one value per extract is collected, regardless of data volume."""
        if self._row_counts is None:
            # Aggregate before the union so that counting happens in the scan and no rows are copied.
            counts_df = union_all(
                df.groupBy("extract_ts")
                .count()
                .selectExpr(
                    f"'{source.name}' AS source_table",
                    "extract_ts",
                    "count AS row_count",
                )
                for source, df in self.items()
            )
            self._row_counts = _row_counts(counts_df, self)
        return self._row_counts

    @property
    def times(self) -> Mapping[Source, list[datetime]]:
        """Each table's extract timestamps, oldest first."""
        return {source: list(counts) for source, counts in self.row_counts.items()}

    def known_times(self, source: Source) -> list[datetime] | None:
        """Return a table's extract timestamps if they are available without a scan, otherwise None."""
        return None if self._row_counts is None else self.times[source]

    def as_sql(self, source: Source) -> str | None:
        """Return SQL that reads a table's extracts from the landing directory, or None if there is no directory."""
        if self._folder is None:
            return None
        if not self.times[source]:
            return empty_select_sql(source.landed_columns)
        column_exprs = {
            name: f"CAST({name} AS {declared_type})"
            for name, declared_type in source.landed_columns.items()
        }
        has_time_zone = "typeof(extract_ts) = 'timestamp'"
        column_exprs["extract_ts"] = (
            f"if({has_time_zone}, timestamp(extract_ts), timestamp(extract_ts || 'Z'))"
        )
        select_list = ", ".join(
            f"{sql} AS {name}" for name, sql in column_exprs.items()
        )
        timestamps_sql = ", ".join(
            f"timestamp_micros({to_micros(ts)})" for ts in self.times[source]
        )
        scan_sql = f"SELECT {select_list} FROM {parquet_relation_sql(landing_path(self._folder, source.name))}"
        return f"SELECT * FROM ({scan_sql}) WHERE extract_ts IN ({timestamps_sql})"

    @property
    def all_times(self) -> list[datetime]:
        """The distinct extract timestamps across all tables, oldest first."""
        return sorted({ts for timestamps in self.times.values() for ts in timestamps})

    def choose(
        self, selector: Callable[[Source, list[datetime]], list[datetime]]
    ) -> Extracts:
        """Filter each table to the extract timestamps that ``selector`` returns. The filter is pushed down to the scan."""
        times = {
            source: selector(source, timestamps)
            for source, timestamps in self.times.items()
        }
        dataframes = {
            source: (
                df
                if times[source] == self.times[source]
                else df.filter(col("extract_ts").isin(*map(instant, times[source])))
            )
            for source, df in self.items()
        }
        counts = {
            source: {ts: self.row_counts[source][ts] for ts in times[source]}
            for source in self
        }
        return Extracts(dataframes, counts, self._folder)

    def when(self, predicate: Callable[[datetime], bool]) -> Extracts:
        """Return the extracts whose timestamp satisfies ``predicate``."""
        return self.choose(
            lambda _, timestamps: [ts for ts in timestamps if predicate(ts)]
        )

    def one_by_one(self) -> Iterator[Extracts]:
        """Yield one batch of extracts per timestamp, oldest first."""
        return (self.when(ts.__eq__) for ts in self.all_times)

    def newest(self, at: datetime | None = None) -> Extracts:
        """Return each table's latest extract, or its latest at or before ``at`` if given."""
        return self.choose(
            lambda _, timestamps: [
                ts for ts in timestamps if at is None or ts <= as_utc(at)
            ][-1:]
        )
