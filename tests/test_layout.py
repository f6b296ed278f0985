"""Tests for bucket sizing, small appends, shuffle avoidance and the limitations of bucketed tables."""

import logging
import re
from dataclasses import replace
from datetime import date

import pytest

from strongroom import layout
from strongroom.model import Model
from strongroom.operators import deltas
from strongroom.plans.loads.loader import load_by_date, load_full, load_pending
from strongroom.plans.maintenance.compaction import compact_table
from strongroom.plans.marts.orders_by_geo import (
    MART_INPUTS,
    compute_orders_by_geo_customer,
)
from strongroom.sources.landing import Extracts
from strongroom.streaming.runner import Landing
from strongroom.streaming.vault_streams import start_vault_stream
from strongroom.vault import Vault
from strongroom.wholesale import (
    HUB_ORDER,
    LINE_ITEMS,
    LNK_ORDER_CUSTOMER,
    ORDER_FEED,
    ORDERS,
    SAT_LINEITEM,
    SAT_LINEITEM_STATUS,
    SAT_ORDER,
    SAT_ORDER_STATUS,
    WHOLESALE_MODEL,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    make_source_df,
    make_vault,
    make_order_vault,
)
from tests.comparing import assert_same_rows, get_physical_plan, find_unshuffled_scans


def test_huge_source_gets_per_table_bucket_counts_within_spark_limit(spark, tmp_path):
    bucket_counts = layout.estimate_bucket_counts(spark, LINE_ITEMS, 100 << 40)
    assert 10_000 < bucket_counts[SAT_LINEITEM_STATUS] < bucket_counts[SAT_LINEITEM] / 2
    vault = Vault.create(
        spark,
        str(tmp_path),
        WHOLESALE_MODEL.only(*LINE_ITEMS.tables),
        buckets=bucket_counts,
    )
    assert vault.read_by_key(SAT_LINEITEM).columns == list(
        LINE_ITEMS.layout_of(SAT_LINEITEM)
    )


def test_explicit_layout_is_used_regardless_of_source_size(spark, sample_dir):
    extracts = Extracts.read(spark, sample_dir, [ORDERS])
    assert layout.plan_bucket_counts(extracts, "bucketed") == dict.fromkeys(
        ORDERS.tables, 2
    )
    assert layout.plan_bucket_counts(extracts, "plain") == {}


def test_load_warns_when_table_outgrows_its_layout(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(layout, "OUTGROWN_BUCKET_BYTES", 100)
    with caplog.at_level(logging.WARNING):
        load_full(
            make_vault(spark, tmp_path, HUB_ORDER),
            make_extracts(spark, {ORDERS: [make_extract_row(1, o_orderkey=1)]}),
        )
    assert "hub_order has outgrown its layout; compact it into 2 buckets" in caplog.text


def test_small_daily_load_writes_one_file_regardless_of_bucket_count(spark, tmp_path):
    vault = make_order_vault(spark, tmp_path, buckets=64)
    load_date = date(1998, 4, 22)
    rows = [
        make_extract_row(1, o_orderkey=key, o_orderdate=load_date)
        for key in range(1500)
    ]
    load_by_date(vault, make_extracts(spark, {ORDERS: rows}), load_date)
    assert [vault.store.file_count(table.name) for table in vault.model.tables] == [
        1,
        1,
    ]
    assert compact_table(vault, SAT_ORDER).files_after == 64
    assert (
        vault.current(SAT_ORDER).count()
        == vault.read_by_key(HUB_ORDER).count()
        == len(rows)
    )


def test_repaired_satellite_history_is_not_shuffled(
    spark_at_scale, tmp_path, sample_dir
):
    extracts = Extracts.read(spark_at_scale, sample_dir, [ORDERS])
    vault, expected_vault = (
        make_vault(spark_at_scale, tmp_path, SAT_ORDER, buckets=3) for _ in range(2)
    )
    load_pending(vault, extracts.when(lambda ts: ts != extracts.all_times[1]))
    load_pending(vault, extracts, late="repair")
    load_pending(expected_vault, extracts)
    assert (
        len(vault.store.filled_locations(SAT_ORDER.name)) == 2
        and not vault.withdrawn(SAT_ORDER).isEmpty()
    )

    (history_scan,) = find_unshuffled_scans(vault.current(SAT_ORDER))
    assert "Bucketed: true" in history_scan
    assert_same_rows(vault.current(SAT_ORDER), expected_vault.current(SAT_ORDER))


def test_order_hub_and_link_use_bucket_count_of_widest_order_satellite(spark):
    bucket_counts = layout.estimate_bucket_counts(spark, ORDERS, 20 << 40)
    assert (
        bucket_counts[HUB_ORDER]
        == bucket_counts[LNK_ORDER_CUSTOMER]
        == bucket_counts[SAT_ORDER]
        > bucket_counts[SAT_ORDER_STATUS]
    )


def test_auto_layout_does_not_bucket_link_with_skewed_driving_key(spark_at_scale):
    uniform_rows = [
        make_extract_row(1, o_orderkey=key, o_custkey=1) for key in range(200)
    ]
    hot_key_rows = [
        make_extract_row(1, o_orderkey=7, o_custkey=key) for key in range(100)
    ]

    def get_bucketed_tables(rows):
        return set(
            layout.plan_bucket_counts(
                {ORDERS: make_source_df(spark_at_scale, ORDERS, rows)}, "auto"
            )
        )

    assert get_bucketed_tables(uniform_rows) - get_bucketed_tables(
        uniform_rows + hot_key_rows
    ) == {LNK_ORDER_CUSTOMER}


def test_mart_does_not_shuffle_on_order_key(spark_at_scale, tmp_path, sample_dir):
    vault = make_vault(spark_at_scale, tmp_path, *MART_INPUTS, buckets=3)
    load_pending(vault, Extracts.read(spark_at_scale, sample_dir, vault.model.sources))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        get_physical_plan(compute_orders_by_geo_customer(vault)),
    )
    assert shuffle_keys and not [keys for keys in shuffle_keys if "hk_order" in keys]


def test_new_key_filter_does_not_shuffle_repaired_link_bucketed_by_driving_key(
    spark_at_scale, tmp_path
):
    link = LNK_ORDER_CUSTOMER
    weekly_keys = [(1, 10, 1), (2, 10, 2), (2, 20, 1), (3, 10, 2), (3, 10, 3)]
    rows = [
        make_extract_row(week, o_orderkey=order_key, o_custkey=customer_key)
        for week, order_key, customer_key in weekly_keys
    ]
    extracts = make_extracts(spark_at_scale, {ORDERS: rows})
    vault, unbucketed_vault = (
        make_vault(spark_at_scale, tmp_path, link, buckets=count) for count in (3, None)
    )
    load_pending(vault, extracts.when(lambda ts: ts != extracts.all_times[1]))
    load_pending(vault, extracts, late="repair")
    load_pending(unbucketed_vault, extracts)
    assert (
        vault.buckets(link).column == "hk_order" and vault.withdrawn(link).count() == 1
    )
    assert_same_rows(vault.read_by_key(link), unbucketed_vault.read(link))

    incoming_df = make_source_df(
        spark_at_scale,
        ORDERS,
        [make_extract_row(4, o_orderkey=10, o_custkey=key) for key in (1, 2, 3, 4)],
    )
    keys_df = vault.arrange(
        link,
        deltas.build_key_rows(deltas.SourceBatch(ORDERS, incoming_df, "erp"), link),
    )
    new_keys_df = deltas.filter_new_keys(
        keys_df, link, vault.read_by_key(link), "hk_order"
    )
    (history_scan,) = find_unshuffled_scans(vault.arrange(link, new_keys_df))
    assert "Bucketed: true" in history_scan and new_keys_df.count() == 1


def test_bucketed_satellite_rejects_change_feed_until_unbucketed(
    spark, tmp_path, sample_dir
):
    feed = replace(ORDER_FEED, tables=(SAT_ORDER,))
    vault = Vault.create(spark, str(tmp_path), Model((feed,)), buckets={SAT_ORDER: 4})
    with pytest.raises(ValueError, match="cannot continue the bucketed sat_order"):
        start_vault_stream(Landing(spark, sample_dir), vault, feed, "feed")
    compact_table(vault, SAT_ORDER, bucket_count=0)
    vault.check_can_take_feed([SAT_ORDER])
