"""Data Vault storage: a model's tables, persisted under one root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from strongroom.functions.instants import instant, to_micros
from strongroom.model import Model, Satellite, Source, Table, bucket_key
from strongroom.operators import versions
from strongroom.operators.frames import (
    estimate_size_bytes,
    fits_broadcast,
    get_time_range,
    union_all,
)
from strongroom.operators.joins import nullify_for_keys, lookup_join
from strongroom.operators.staging import key_hash, stage_select_exprs
from strongroom.session import map_concurrently
from strongroom.sources.catalog import empty_select_sql
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import BucketSpec, MissingTableError, TableStore


class Vault:
    """Insert-only hubs, links and satellites. Run control, slices and marts share the same ``store``.

    Rows are never updated in place. A row invalidated by late-arriving data gets a tombstone in the side table
    ``<table>_withdrawn``; reads filter it out, and the next compaction removes it from the data files.
    """

    def __init__(self, spark: SparkSession, root: str, model: Model):
        self.spark = spark
        self.model = model
        self.store = TableStore(spark, root)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        model: Model,
        *,
        reset: bool = False,
        buckets: Mapping[Table, int] | None = None,
    ) -> Vault:
        """Create empty tables for the model. Existing tables keep their rows unless ``reset`` is set.

        A reset truncates every table under the root, including run control, and leaves everything else untouched.

        Tables listed in ``buckets`` are bucketed by their `bucket_key`; see `strongroom.layout` for sizing.
        """
        vault = cls(spark, root, model)
        layouts: dict[str, tuple[Mapping[str, str], BucketSpec | None]] = {}
        if reset:
            existing = {name: vault.store.version(name) for name in vault.store.names()}
            layouts = {
                name: (version.columns, version.buckets)
                for name, version in existing.items()
            }
        for source in model.sources:
            for table in source.tables:
                count = (buckets or {}).get(table)
                layouts[table.name] = (
                    source.layout_of(table),
                    BucketSpec(bucket_key(table), count) if count else None,
                )
        init_table = vault.store.clear if reset else vault.store.create
        map_concurrently(spark, lambda name: init_table(name, *layouts[name]), layouts)
        if reset:
            vault.define_stage_views(dict.fromkeys(model.sources))
        return vault

    def read(self, table: Table) -> DataFrame:
        """Read a table, excluding withdrawn rows."""
        return self._standing(table, by_key=False)

    def read_by_key(self, table: Table) -> DataFrame:
        """Read a table with its bucketing preserved, for a join or window on the bucket key."""
        return self._standing(table, by_key=True)

    def current(self, satellite: Satellite) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys."""
        return versions.current(self.read_by_key(satellite), satellite.key)

    def has_files(self, table: Table) -> bool:
        """Return False only if the table exists and has never been written to."""
        return self.store.has_files(table.name)

    def buckets(self, table: Table) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        return self.store.version(table.name).buckets

    def bucket_count(self, table: Table) -> int | None:
        """Return the table's number of buckets, or None if it is not bucketed."""
        bucket_spec = self.buckets(table)
        return bucket_spec and bucket_spec.count

    def arrange(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the table's buckets, so comparing and appending them needs no further shuffle."""
        bucket_spec = self.buckets(table)
        return (
            rows.repartition(bucket_spec.count, bucket_spec.column)
            if bucket_spec
            else rows
        )

    def append(
        self, table: Table, rows: DataFrame, input_bytes: int | None = None
    ) -> None:
        """Append rows, which the caller must ensure are new. ``input_bytes`` is the size of their input, if known."""
        self.store.append(
            table.name, self._not_erased(table, rows), input_bytes=input_bytes
        )

    def check_can_take_feed(self, satellites: Sequence[Satellite]) -> None:
        """Raise ValueError if any satellite to be loaded from a change feed is bucketed.

        All versions of a key go to the same bucket, and a feed can deliver an unbounded number of them.
        """
        if bucketed := ", ".join(
            satellite.name for satellite in satellites if self.bucket_count(satellite)
        ):
            raise ValueError(
                f"a change feed cannot continue the bucketed {bucketed}; compact into 0 buckets"
            )

    def publish(self, schema: str) -> None:
        """Register all tables and stage views in a Spark catalog schema, where they stay in sync with later writes."""
        self._check_exists()
        existing_views = self.store.sql.views
        self.define_stage_views(
            {
                source: None
                for source in self.model.sources
                if source.view not in existing_views
            }
        )
        self.store.sql.publish(schema)

    def publish_views(self) -> None:
        """Register a snapshot of all tables and stage views as temp views. Requires no catalog privileges."""
        self._check_exists()
        tables = {table.name: table for table in self.model.tables}
        catalog = self.store.sql

        def register_temp_view(name: str) -> None:
            df = (
                self.read_by_key(tables[name])
                if name in tables
                else self.spark.sql(catalog.statement(name))
            )
            df.createOrReplaceTempView(name)

        map_concurrently(self.spark, register_temp_view, catalog.names())

    def define_stage_views(self, sql_by_source: Mapping[Source, str | None]) -> None:
        """Define each given source's stage view from the SQL for the last load's input. None gives an empty view."""
        views = {}
        for source, input_sql in sql_by_source.items():
            input_sql = input_sql or empty_select_sql(source.landed_columns)
            views[source.view] = (
                f"SELECT {', '.join(stage_select_exprs(source))} FROM ({input_sql})"
            )
        self.store.sql.define(views)

    def mark_erased(
        self, satellite: Satellite, keys_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Mark hash keys as erased, blocking new versions and copies of ``columns``. Return all erased keys."""
        name = _erased_table_name(satellite)
        if self.store.exists(name):
            keys_df = keys_df.union(self.store.read(name))
        notes = {
            "columns": sorted({*columns, *self.store.notes(name).get("columns", [])})
        }
        return self.store.replace(name, keys_df.distinct(), notes=notes)

    def erased_keys(self, table: Table) -> DataFrame | None:
        """Return the hash keys whose attributes were erased from the table, or None if it has had no erasure."""
        has_erasures = isinstance(table, Satellite) and self.store.exists(
            _erased_table_name(table)
        )
        return self.store.read(_erased_table_name(table)) if has_erasures else None

    def masked(self, source: Source, rows: DataFrame) -> DataFrame:
        """Null out erased attributes in source rows so they are safe to store in the vault."""
        for satellite in source.satellites:
            if (erased_keys_df := self.erased_keys(satellite)) is not None:
                columns = self.store.notes(_erased_table_name(satellite)).get(
                    "columns", []
                )
                rows = nullify_for_keys(
                    rows, key_hash(source, satellite), erased_keys_df, columns
                )
        return rows

    def withdrawn(self, table: Table) -> DataFrame:
        """Return the rows withdrawn by corrections, with each row's data file in ``stored_in``."""
        name = _withdrawn_table_name(table)
        return (
            self.store.read(name)
            if self.store.exists(name)
            else self.read_for_correction(table).limit(0)
        )

    def read_for_correction(self, table: Table) -> DataFrame:
        """Read a table with each row's data file in ``stored_in``, as required by ``correct``."""
        return self._standing(table, by_key=True, file_column="stored_in")

    def correct(
        self,
        table: Table,
        stored_df: DataFrame,
        target_df: DataFrame,
        input_bytes: int | None = None,
    ) -> None:
        """Replace ``stored_df``, a subset of the rows from ``read_for_correction``, with ``target_df``.

        Only the diff is written. Withdrawals precede inserts, so a failure in between leaves no duplicates,
        and retrying the same correction completes it. Versions of erased keys are left unchanged.
        """
        stored_df = self._not_erased(table, stored_df)
        if stored_df.isEmpty():
            self.append(table, target_df, input_bytes)
            return
        columns = list(self.store.version(table.name).columns)
        key = bucket_key(table)
        non_key_columns = [column for column in columns if column != key]
        sides = {
            False: stored_df,
            True: target_df.withColumn("stored_in", lit(None).cast("string")),
        }
        # Spark only recognizes that a union of identically bucketed inputs is still bucketed if the key is aliased.
        combined_df = union_all(
            df.select(
                col(key).alias("_bucket_key"),
                *non_key_columns,
                "stored_in",
                lit(is_target).alias("is_wanted"),
            )
            for is_target, df in sides.items()
        )
        compared_df = (
            combined_df.groupBy("_bucket_key", *non_key_columns)
            .agg(
                *(F.max(column).alias(column) for column in ("stored_in", "is_wanted"))
            )
            .withColumnRenamed("_bucket_key", key)
            .select(*columns, "stored_in", "is_wanted")
        )
        with ScratchSpace(self.spark, "correction") as scratch:
            diff_df = scratch.keep(
                compared_df.filter("stored_in IS NULL OR NOT is_wanted")
            )
            stale_df = diff_df.filter("NOT is_wanted").drop("is_wanted")
            missing_df = diff_df.filter("is_wanted")
            if not stale_df.isEmpty():
                self._withdraw(table, stale_df)
            if not missing_df.isEmpty():
                self.append(table, missing_df, estimate_size_bytes(diff_df))

    def _withdraw(self, table: Table, rows: DataFrame) -> None:
        name = _withdrawn_table_name(table)
        self.store.create(name, dict(rows.dtypes))
        join_condition = f"r.{table.key} = w.{table.key} AND r.{table.time} = w.{table.time} AND r._file = w.stored_in"
        # Most of the history predates the earliest withdrawn row, so it can skip the anti join and its shuffle.
        time_range = get_time_range(rows.unionByName(self.store.read(name)), table.time)
        maybe_withdrawn = (
            f"{table.time} >= timestamp_micros({to_micros(time_range[0])})"
            if time_range
            else "false"
        )
        live_rows_sql = (
            f"SELECT * EXCEPT (_file) FROM ${table.name} WHERE ({maybe_withdrawn}) IS NOT TRUE UNION ALL "
            f"SELECT * EXCEPT (_file) FROM (SELECT * FROM ${table.name} WHERE {maybe_withdrawn}) r "
            f"LEFT ANTI JOIN ${name} w ON {join_condition}"
        )
        self.store.sql.define({table.name: live_rows_sql})
        self.store.append(name, rows)

    def _standing(
        self, table: Table, *, by_key: bool, file_column: str | None = None
    ) -> DataFrame:
        """Read stored rows, excluding withdrawn ones. Relies on (key, time) being unique within a file."""
        read = self.store.read_bucketed if by_key else self.store.read
        if not self.store.exists(_withdrawn_table_name(table)):
            return read(table.name, file_column=file_column)
        df = read(table.name, file_column="stored_in")
        withdrawn_df = self.store.read(_withdrawn_table_name(table))
        output_columns = df.columns if file_column else df.columns[:-1]
        buckets = by_key and self.buckets(table)
        if not buckets:
            return _exclude_withdrawn(df, withdrawn_df, table).select(*output_columns)
        # Use the bucket column as the only equi-join key, so that only the withdrawn rows are shuffled.
        row_id_expr = f"struct({table.key}, {table.time}, stored_in)"
        tombstones_df = withdrawn_df.selectExpr(
            f"{buckets.column} AS _key", f"array({row_id_expr}) AS _place"
        )
        is_withdrawn = expr(
            f"{buckets.column} = _key AND array_contains(_place, {row_id_expr})"
        )
        return df.join(
            tombstones_df.repartition(buckets.count, "_key"), is_withdrawn, "left_anti"
        ).select(*output_columns)

    def _not_erased(self, table: Table, rows: DataFrame) -> DataFrame:
        erased_keys_df = self.erased_keys(table)
        return (
            rows
            if erased_keys_df is None
            else lookup_join(rows, erased_keys_df, [table.key], "left_anti")
        )

    def _check_exists(self) -> None:
        if not self.store.names():
            raise MissingTableError(f"there is no vault in {self.store.root}")


def _exclude_withdrawn(
    rows: DataFrame, withdrawn_df: DataFrame, table: Table
) -> DataFrame:
    """Remove withdrawn rows with an anti join. Rows that predate the earliest withdrawn row are never shuffled."""
    join_keys = [table.key, table.time, "stored_in"]
    if fits_broadcast(withdrawn_df.select(*join_keys)):
        return rows.join(withdrawn_df, join_keys, "left_anti")
    time_range = get_time_range(withdrawn_df, table.time)
    if time_range is None:
        return rows
    in_range = col(table.time) >= instant(time_range[0])
    return rows.filter(~in_range.eqNullSafe(True)).unionByName(
        rows.filter(in_range).join(withdrawn_df, join_keys, "left_anti")
    )


def _withdrawn_table_name(table: Table) -> str:
    return f"{table.name}_withdrawn"


def _erased_table_name(table: Table) -> str:
    return f"{table.name}_erased"
