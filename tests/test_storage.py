"""Tests for table storage, scratch space and vault creation."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from strongroom.operators.merging import MergedTable, RunningTotals
from strongroom.plans.loads.loader import load_full
from strongroom.sources.scratch import ScratchSpace, get_checkpoint_dir
from strongroom.sources.tables import BucketSpec, MissingTableError, TableStore
from strongroom.vault import Vault
from strongroom.wholesale import HUB_ORDER, ORDERS
from tests.building import make_extract_row, make_extracts, to_local_path, make_vault
from tests.comparing import get_physical_plan, sorted_rows


def test_read_distinguishes_missing_table_from_empty_table(store):
    with pytest.raises(MissingTableError):
        store.read("numbers")
    store.create("numbers", {"id": "bigint"})
    assert store.read("numbers").dtypes == [("id", "bigint")]
    assert store.read("numbers").isEmpty()


def test_append_rejects_mismatched_column_types(spark, store):
    store.create("numbers", {"id": "int"})
    with pytest.raises(TypeError, match="id"):
        store.append("numbers", spark.range(1))


def test_replace_can_read_from_target_table(spark, store):
    store.replace("numbers", spark.range(3))
    store.replace("numbers", store.read("numbers").filter("id > 0"))
    assert sorted_rows(TableStore(spark, store.root).read("numbers")) == [(1,), (2,)]


def test_failed_replace_leaves_table_unchanged(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        store.replace(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) AS id"),
        )
    assert store.read("numbers").count() == 2
    assert store.replace("numbers", spark.range(5)).count() == 5


def test_replace_deletes_only_versions_written_by_current_run(spark, store):
    store.replace("numbers", spark.range(1))
    next_run_store = TableStore(spark, store.root)
    for _ in range(3):
        next_run_store.replace("numbers", spark.range(1))
    assert [
        to_local_path(location).name for location in next_run_store.retired_locations()
    ] == ["v000001", "v000003"]


def test_bucketed_tables_aggregate_without_shuffle_and_leave_no_catalog_entry(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "it's 100% odd"))
    store.create("numbers", {"id": "bigint"}, BucketSpec("id", 3))
    store.append("numbers", spark.range(100))
    store.append("numbers", spark.range(50))
    counts_df = store.read_bucketed("numbers").groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert sorted_rows(counts_df) == [(key, 2 if key < 50 else 1) for key in range(100)]
    assert (store.file_count("numbers"), store.read("numbers").count()) == (6, 150)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchSpace(spark, "test") as scratch:
        scratch_file = to_local_path(scratch.keep(spark.range(3)).inputFiles()[0])
        assert scratch_file.exists() and scratch_file.is_relative_to(
            to_local_path(get_checkpoint_dir(spark))
        )
    assert not scratch_file.exists()
    assert to_local_path(get_checkpoint_dir(spark)).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_create_preserves_rows_and_reset_truncates_only_target_vault(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    other_vault = make_vault(spark, tmp_path, HUB_ORDER)
    for target_vault in (vault, other_vault):
        load_full(
            target_vault,
            make_extracts(spark, {ORDERS: [make_extract_row(2, o_orderkey=1)]}),
        )
    unrelated_file = to_local_path(vault.store.root) / "notes.txt"
    unrelated_file.write_text("not a table")

    assert (
        Vault.create(spark, vault.store.root, vault.model).read(HUB_ORDER).count() == 1
    )
    Vault.create(spark, vault.store.root, vault.model, reset=True)
    assert all(vault.store.read(name).isEmpty() for name in vault.store.names())
    assert unrelated_file.exists() and other_vault.read(HUB_ORDER).count() == 1
    assert load_full(
        vault, make_extracts(spark, {ORDERS: [make_extract_row(1, o_orderkey=1)]})
    )


def test_merges_append_and_compact_only_after_table_size_doubles(spark, store):
    def make_batch(row_count, value):
        return spark.range(row_count, numPartitions=1).select(
            xxhash64("id").alias("id"), lit(value).alias("value")
        )

    def get_max_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = MergedTable(
        store, "greatest", {"id": "bigint", "value": "int"}, get_max_per_id
    )
    table.merge(make_batch(5000, 1))
    initial_location = store.location("greatest")
    table.merge(make_batch(10, 2))
    table.merge(make_batch(6000, 0))
    assert store.location("greatest") == initial_location
    table.merge(make_batch(1, 3))
    assert store.read("greatest").count() == 6000
    assert sorted_rows(table.read().groupBy("value").count()) == [
        (0, 1000),
        (1, 4990),
        (2, 9),
        (3, 1),
    ]


def test_running_totals_are_idempotent_per_batch_id(spark, store):
    totals = RunningTotals(store, "totals", {"odd": "bigint"}, sums={"id": "bigint"})
    for batch_id in (0, 0, 1, 1):
        totals.add(batch_id, spark.range(4).selectExpr("id % 2 AS odd", "id"))
    assert sorted_rows(totals.read()) == [(0, 4), (1, 8)]
