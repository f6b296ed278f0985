"""Tests for compaction, late-arriving extracts, satellite splits and change feeds applied on top of extracts."""

import pytest

from strongroom.operators.deltas import SourceBatch
from strongroom.plans.loads.integration import (
    append_change_feed,
    read_hub_with_inferred_flag,
    integrate_hub,
)
from strongroom.plans.loads.loader import LoadOptions, append_extracts, load_pending
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.loads.runs import RUN_LOG_TABLE, read_finished_runs
from strongroom.plans.maintenance.compaction import (
    CompactionError,
    compact_table,
    compact_auxiliary_tables,
)
from strongroom.plans.maintenance.history_changes import (
    repair_late_extract,
    split_satellite,
)
from strongroom.plans.maintenance.queries import vault_compaction
from strongroom.sources.landing import Extracts, read_source
from strongroom.sources.tables import TableStore
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    HUB_CUSTOMER,
    HUB_ORDER,
    LINE_ITEMS,
    ORDERS,
    SAT_CUSTOMER_BALANCE,
    SAT_LINEITEM,
    SAT_LINEITEM_DELIVERY,
    SAT_LINEITEM_PRICE,
    SAT_LINEITEM_STATUS,
    SAT_ORDER,
    SAT_ORDER_STATUS,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    make_source_df,
    make_change_message,
    make_vault,
    week_ts,
)
from tests.comparing import assert_same_rows, assert_same_vault, select, sorted_rows
from tests.failing import stopping_at


@pytest.mark.parametrize("buckets", [None, 3])
def test_compaction_preserves_rows_and_allows_further_loads(
    spark, tmp_path, odd_dir, buckets
):
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    vault = make_vault(spark, tmp_path, SAT_ORDER, buckets=buckets)
    uncompacted_vault = make_vault(spark, tmp_path, SAT_ORDER)
    *earlier_extracts, latest_extract = extracts.one_by_one()
    for extract in earlier_extracts:
        append_extracts(vault, extract)
    result = compact_table(vault, SAT_ORDER)
    assert result.files_after == (buckets or 1) < result.files_before
    assert compact_table(vault, SAT_ORDER, bucket_count=2).files_after == 2
    append_extracts(vault, latest_extract)
    append_extracts(uncompacted_vault, extracts)
    assert_same_vault(vault, uncompacted_vault)
    assert vault.read(SAT_ORDER).schema == uncompacted_vault.read(SAT_ORDER).schema


def test_compacts_fragmented_auxiliary_tables(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    for week in (1, 2):
        load_pending(vault, make_extracts(spark, {ORDERS: [make_extract_row(week)]}))
    results = compact_auxiliary_tables(vault)
    assert [(result.table_name, result.files_after) for result in results] == [
        (QUARANTINE_TABLE, 1),
        (RUN_LOG_TABLE, 1),
    ]
    assert (
        vault.store.read(QUARANTINE_TABLE).count()
        == len(read_finished_runs(vault.store))
        == 2
    )


def test_compaction_that_loses_rows_is_not_published(spark, tmp_path, monkeypatch):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    append_extracts(
        vault,
        make_extracts(
            spark,
            {
                ORDERS: [
                    make_extract_row(1, o_orderkey=1),
                    make_extract_row(1, o_orderkey=2),
                ]
            },
        ),
    )
    original_write = TableStore._write
    monkeypatch.setattr(
        TableStore,
        "_write",
        lambda store, version, df: original_write(store, version, df.limit(1)),
    )
    with pytest.raises(CompactionError):
        compact_table(vault, HUB_ORDER)
    assert vault.read(HUB_ORDER).count() == 2


def test_compaction_report_counts_match_stored_data(spark, odd_dir):
    report = sorted_rows(vault_compaction(spark, odd_dir))
    assert [row[:4] for row in report] == select(
        odd_dir,
        """SELECT table_name, count(*), count(DISTINCT hash_key), count(DISTINCT load_dts)
        FROM whole_vault WHERE table_name LIKE '%lineitem%' GROUP BY 1 ORDER BY 1""",
    )
    assert all(files_after < files_before for *_, files_before, files_after in report)


def test_late_extract_repair_inserts_and_withdraws_versions(spark, tmp_path):
    statuses = {1: "ABA", 2: "ABB"}
    rows = [
        make_extract_row(n + 1, o_orderkey=key, o_orderstatus=statuses[key][n])
        for key in statuses
        for n in range(3)
    ]
    vault = make_vault(spark, tmp_path, SAT_ORDER_STATUS)
    extracts = make_extracts(spark, {ORDERS: rows})
    load_pending(vault, extracts.when(lambda extract_ts: extract_ts != week_ts(2)))
    with stopping_at(SAT_ORDER_STATUS.name):
        repair_late_extract(vault, extracts, week_ts(2))
    for _ in range(2):
        repair_late_extract(vault, extracts, week_ts(2))

    expected = [
        (week_ts(1), "A"),
        (week_ts(1), "A"),
        (week_ts(2), "B"),
        (week_ts(2), "B"),
        (week_ts(3), "A"),
    ]
    assert (
        sorted_rows(vault.read(SAT_ORDER_STATUS), "valid_from", "o_orderstatus")
        == expected
    )
    assert sorted_rows(
        vault.withdrawn(SAT_ORDER_STATUS), "valid_from", "o_orderstatus"
    ) == [(week_ts(3), "B")]
    assert load_pending(vault, extracts) == []
    compact_table(vault, SAT_ORDER_STATUS)
    assert (
        vault.store.read(SAT_ORDER_STATUS.name).count()
        == vault.read(SAT_ORDER_STATUS).count()
        == len(expected)
    )


def test_repair_with_delete_detection_matches_in_order_load(spark, tmp_path, odd_dir):
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    options = LoadOptions(detect_deletes=True)
    vault, in_order_vault = (
        make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER, buckets=2) for _ in range(2)
    )
    append_extracts(
        vault, extracts.when(lambda extract_ts: extract_ts != week_ts(3)), options
    )
    repair_late_extract(vault, extracts, week_ts(3), options)
    append_extracts(in_order_vault, extracts, options)
    assert_same_vault(vault, in_order_vault)


def test_split_satellites_match_direct_load_from_source(spark, tmp_path, odd_dir):
    extracts = Extracts.read(spark, odd_dir, [LINE_ITEMS])
    target_satellites = (SAT_LINEITEM_PRICE, SAT_LINEITEM_DELIVERY)
    vault = make_vault(spark, tmp_path, SAT_LINEITEM)
    direct_load_vault = make_vault(spark, tmp_path, *target_satellites)
    append_extracts(vault, extracts)
    append_extracts(direct_load_vault, extracts)
    rows_before_split = vault.read(SAT_LINEITEM).toArrow()
    split_satellite(vault, SAT_LINEITEM, target_satellites)
    assert_same_vault(vault, direct_load_vault)
    assert_same_rows(vault.read(SAT_LINEITEM), rows_before_split)
    with pytest.raises(ValueError, match="not a part"):
        split_satellite(vault, SAT_LINEITEM, [SAT_LINEITEM_STATUS])


def test_append_change_feed_is_idempotent(spark, tmp_path, odd_dir):
    vault = make_vault(spark, tmp_path, SAT_CUSTOMER_BALANCE)
    extracts = Extracts.read(spark, odd_dir, [CUSTOMERS])
    append_extracts(vault, extracts)
    extract_batch = SourceBatch(CUSTOMERS, extracts[CUSTOMERS], "erp")
    feed_batch = SourceBatch(
        CUSTOMER_FEED, read_source(spark, odd_dir, CUSTOMER_FEED), "feed"
    )
    table_sizes = []
    for _ in range(2):
        append_change_feed(vault, SAT_CUSTOMER_BALANCE, extract_batch, feed_batch)
        table_sizes.append(
            {name: vault.store.size(name) for name in vault.store.names()}
        )
    assert table_sizes[0] == table_sizes[1]


def test_late_arriving_customer_clears_inferred_flag_and_keeps_hub_row(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_CUSTOMER)
    source_dfs = {
        ORDERS: make_source_df(spark, ORDERS, [make_extract_row(1, o_custkey=7)])
    }
    columns = ("cust_key", "load_dts", "record_source", "is_inferred")
    integrate_hub(vault, HUB_CUSTOMER, source_dfs)
    assert sorted_rows(read_hub_with_inferred_flag(vault, HUB_CUSTOMER), *columns) == [
        (7, week_ts(1), "erp_orders", True)
    ]
    integrate_hub(
        vault,
        HUB_CUSTOMER,
        source_dfs
        | {
            CUSTOMER_FEED: make_source_df(
                spark, CUSTOMER_FEED, [make_change_message(1, c_custkey=7)]
            )
        },
    )
    assert sorted_rows(read_hub_with_inferred_flag(vault, HUB_CUSTOMER), *columns) == [
        (7, week_ts(1), "erp_orders", False)
    ]
