"""Tests for the shuffle, sort and hashing costs of loads, repairs and audits on a bucketed vault."""

import re

import pytest
from pyspark.sql.functions import col, raise_error, when

from strongroom.operators import deltas
from strongroom.plans.audits import vault_checks
from strongroom.plans.loads.loader import load_by_date, load_pending
from strongroom.plans.maintenance.history_changes import retract_load
from strongroom.plans.maintenance.queries import vault_compaction
from strongroom.plans.workbench import publish_to_new_schema
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore
from strongroom.wholesale import LINE_ITEMS, ORDERS, SAT_LINEITEM
from tests.building import (
    make_extract_row,
    make_extracts,
    write_landing_file,
    make_vault,
    make_order_vault,
    week_ts,
)
from tests.comparing import assert_same_rows, find_unshuffled_scans


def line_item_row(week, order_key, status="OPEN", quantity=1.0):
    keys = {"l_orderkey": order_key, "l_partkey": 2, "l_suppkey": 3, "l_linenumber": 1}
    return make_extract_row(week, **keys, l_linestatus=status, l_quantity=quantity)


def build_line_item_history():
    """Build line items that never change, revert, are corrected within an extract, first appear later or have a null key."""
    return [
        *(line_item_row(week, 1) for week in (1, 2, 3, 4)),
        *(
            line_item_row(week, 2, status)
            for week, status in enumerate(["OPEN", "SHIPPED", "OPEN", "OPEN"], 1)
        ),
        *(
            line_item_row(week, 3, quantity=quantity)
            for week, quantity in [(1, 5.0), (1, 6.0), (2, 5.0), (3, 5.0)]
        ),
        *(
            line_item_row(week, 4, status)
            for week, status in [(2, None), (3, ""), (4, "OPEN")]
        ),
        *(line_item_row(week, 5) for week in (3, 4)),
        line_item_row(1, None),
    ]


def plan_without_cache_lineage(df):
    """Return a DataFrame's physical plan as text, excluding the operators that populated any cache it reads."""

    def format_plan(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        return "\n".join([node.simpleString(100), *map(format_plan, children)])

    plan = df._jdf.queryExecution().executedPlan()
    return format_plan(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.fixture
def appends(monkeypatch):
    """Capture the physical plan of the latest append to each bucketed table."""
    plans, original_append = {}, TableStore.append

    def spy_append(store, name, df, **options):
        if buckets := store.version(name).buckets:
            plans[name] = plan_without_cache_lineage(
                df.repartition(buckets.count, buckets.column)
            )
        original_append(store, name, df, **options)

    monkeypatch.setattr(TableStore, "append", spy_append)
    return plans


def load_vault(spark, base_dir, extracts, buckets):
    vault = make_vault(spark, base_dir, *LINE_ITEMS.tables, buckets=buckets)
    load_pending(vault, extracts)
    return vault


def assert_matches_baseline_load(vault, base_dir, extracts):
    unbucketed_vault = load_vault(vault.spark, base_dir, extracts, None)
    for table in LINE_ITEMS.tables:
        assert_same_rows(vault.read(table), unbucketed_vault.read(table))


@pytest.mark.parametrize("extract_count", [1, 4])
def test_link_and_satellites_share_one_shuffle_and_unpersist_cache(
    spark, tmp_path, appends, extract_count
):
    extracts = make_extracts(spark, {LINE_ITEMS: build_line_item_history()}).choose(
        lambda _, timestamps: timestamps[:extract_count]
    )
    cached_before = set(spark._jsc.getPersistentRDDs())
    vault = load_vault(spark, tmp_path, extracts, 3)
    assert len(appends) == 3 and not re.search("Exchange", "".join(appends.values()))
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    assert_matches_baseline_load(vault, tmp_path, extracts)


def test_retraction_compares_rows_without_shuffle(
    spark_at_scale, tmp_path, monkeypatch
):
    extracts = make_extracts(spark_at_scale, {LINE_ITEMS: build_line_item_history()})
    vault = load_vault(spark_at_scale, tmp_path, extracts, 3)
    plans = []
    original_keep = ScratchSpace.keep
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda scratch, df: plans.append(plan_without_cache_lineage(df))
        or original_keep(scratch, df),
    )
    retract_load(vault, extracts, week_ts(3))
    assert len(plans) == 3 and "Exchange" not in "".join(plans)
    assert_matches_baseline_load(
        vault, tmp_path, extracts.when(lambda ts: ts != week_ts(3))
    )


def test_long_replay_hashes_only_candidate_changes_and_updates_published_tables(
    spark, tmp_path, monkeypatch
):
    extracts = make_extracts(spark, {LINE_ITEMS: build_line_item_history()})
    vault = load_vault(spark, tmp_path, extracts.when(lambda ts: ts != week_ts(2)), 3)
    schema = publish_to_new_schema(vault)
    hashed_row_counts = []
    original_versioned = deltas.versioned
    with monkeypatch.context() as patch:
        patch.setattr(
            deltas,
            "versioned",
            lambda df, *args: hashed_row_counts.append(df.count())
            or original_versioned(df, *args),
        )
        load_pending(vault, extracts, late="repair")
    assert hashed_row_counts == [8]
    assert_matches_baseline_load(vault, tmp_path, extracts)
    for table in LINE_ITEMS.tables:
        assert not vault.withdrawn(table).isEmpty()
        assert_same_rows(spark.table(f"{schema}.{table.name}"), vault.read(table))


def test_incremental_extract_is_compared_only_with_stored_versions(
    spark_at_scale, tmp_path, appends
):
    extracts = make_extracts(spark_at_scale, {LINE_ITEMS: build_line_item_history()})
    vault = load_vault(
        spark_at_scale, tmp_path, extracts.when(lambda ts: ts < week_ts(4)), 3
    )
    for is_repeat in (False, True):
        load_pending(vault, extracts, repeat_newest=is_repeat)
        assert not re.search(r"Exchange|lag\(", "".join(appends.values()))
    assert_matches_baseline_load(vault, tmp_path, extracts)


def test_compaction_report_counts_keys_without_shuffling_on_hash_key(
    spark_at_scale, tmp_path
):
    write_landing_file(
        tmp_path,
        LINE_ITEMS,
        [line_item_row(1, 1), line_item_row(2, 1, "SHIPPED"), line_item_row(1, 2)],
    )
    report_df = vault_compaction(spark_at_scale, str(tmp_path))
    assert not re.search(
        "Exchange.*hlk_lineitem", plan_without_cache_lineage(report_df)
    )
    counts_by_table = {row.table_name: row[1:4] for row in report_df.collect()}
    assert counts_by_table == {
        "lnk_lineitem": (2, 2, 1),
        "sat_lineitem": (2, 2, 1),
        "sat_lineitem_status": (3, 2, 2),
    }


def test_reconciliation_hashes_key_only_on_first_occurrence(
    spark, tmp_path, monkeypatch
):
    rows = [
        line_item_row(1, 1, None),
        line_item_row(2, 1, "OPEN"),
        line_item_row(2, 1, ""),
        line_item_row(1, 2),
        line_item_row(1, 3),
        line_item_row(2, 3, quantity=2.5),
    ]
    extracts = make_extracts(spark, {LINE_ITEMS: rows})
    original_key_hash = vault_checks.key_hash

    def hash_first_extract_only(source, table):
        return when(
            col("extract_ts") == week_ts(1), original_key_hash(source, table)
        ).otherwise(raise_error("hashed again"))

    monkeypatch.setattr(vault_checks, "key_hash", hash_first_extract_only)
    report_df = vault_checks.reconcile(
        load_vault(spark, tmp_path, extracts, 3), extracts, {LINE_ITEMS: "l_quantity"}
    )
    assert [row[2:] for row in report_df.sort("extract_ts").collect()] == [
        (3, 3, 0, 0, 3.0, 3.0),
        (2, 3, 1, 1, 3.5, 4.5),
    ]


def test_reading_repaired_table_does_not_shuffle_older_rows(spark_at_scale, tmp_path):
    extracts = make_extracts(spark_at_scale, {LINE_ITEMS: build_line_item_history()})
    vault = load_vault(
        spark_at_scale, tmp_path, extracts.when(lambda ts: ts != week_ts(3)), 3
    )
    load_pending(vault, extracts, late="repair")
    for table in LINE_ITEMS.tables:
        assert not vault.withdrawn(table).isEmpty() and find_unshuffled_scans(
            vault.read(table)
        )
    assert_matches_baseline_load(vault, tmp_path, extracts)


def test_initial_load_uses_single_window_for_unchanged_rows(spark):
    batch = deltas.SourceBatch(
        LINE_ITEMS,
        make_extracts(spark, {LINE_ITEMS: build_line_item_history()})[LINE_ITEMS],
        "erp",
    )
    versions_df = deltas.build_initial_versions(batch, SAT_LINEITEM)
    assert (
        len(
            re.findall(
                r"Window \[(?!lag\(hashdiff)", plan_without_cache_lineage(versions_df)
            )
        )
        == 1
    )
    assert sorted(
        quantity for (quantity,) in versions_df.select("l_quantity").collect()
    ) == [1, 1, 1, 1, 5, 6]


def test_all_dates_load_shares_one_shuffle_across_tables(spark, tmp_path, appends):
    vault = make_order_vault(spark, tmp_path, buckets=3)
    load_by_date(
        vault,
        make_extracts(
            spark, {ORDERS: [make_extract_row(1, o_orderkey=key) for key in (1, 2, 2)]}
        ),
        None,
    )
    assert len(appends) == 2 and "Exchange" not in "".join(appends.values())
    assert [vault.read(table).count() for table in vault.model.tables] == [2, 2]
