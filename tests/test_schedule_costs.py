"""Tests for the scan and shuffle costs of scheduled loads by date."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strongroom.operators import joins
from strongroom.operators.slicing import PlannedSlice, prefilter_sources, slice_sources
from strongroom.plans.loads.loader import LoadOptions, load_by_date
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.loads.runs import Run
from strongroom.plans.loads.schedule import compute_growth_per_run, run_schedule
from strongroom.sources.landing import Extracts
from strongroom.sources.tables import TableStore
from strongroom.vault import Vault
from strongroom.wholesale import (
    LINE_ITEMS,
    LNK_LINEITEM,
    PART_SUPPLIERS,
    ORDERS,
    SAT_ORDER,
    SAT_PART_SUPPLIER,
    WHOLESALE_MODEL,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    write_landing_file,
    to_local_path,
    make_order_vault,
    week_ts,
)
from tests.comparing import assert_same_rows, get_physical_plan, sorted_rows

MONDAY = date(1998, 4, 20)
TUESDAY = date(1998, 4, 21)
FRIDAY = date(1998, 4, 24)
MODEL = replace(
    WHOLESALE_MODEL.leading_to(PART_SUPPLIERS),
    sources=WHOLESALE_MODEL.only(SAT_ORDER, LNK_LINEITEM, SAT_PART_SUPPLIER).sources,
)


def order_row(week, order_key, order_date):
    return make_extract_row(week, o_orderkey=order_key, o_orderdate=order_date)


def line_item_row(week, order_key, part_key):
    return make_extract_row(
        week, l_orderkey=order_key, l_partkey=part_key, l_suppkey=1, l_linenumber=1
    )


def offer_row(week, part_key):
    return make_extract_row(week, ps_partkey=part_key, ps_suppkey=1, ps_availqty=week)


def create_extracts(spark, base_dir, rows_by_source):
    for source in rows_by_source:
        write_landing_file(base_dir / "landed", source, rows_by_source[source])
    return Extracts.read(spark, str(base_dir / "landed"), rows_by_source)


@pytest.fixture
def writes(monkeypatch):
    """Record the table name and DataFrame of every TableStore append and replace call."""
    recorded_writes = []

    def make_spy(write):
        return lambda store, name, rows, **options: recorded_writes.append(
            (name, rows)
        ) or write(store, name, rows, **options)

    for method in ("append", "replace"):
        monkeypatch.setattr(TableStore, method, make_spy(getattr(TableStore, method)))
    return recorded_writes


def test_scheduled_runs_share_one_scan_and_match_individual_runs(
    spark_at_scale, tmp_path, writes
):
    # The tables are extracted in different weeks, order 2 changes date, and some rows are duplicates or have null keys.
    rows_by_source = {
        ORDERS: [
            order_row(1, 1, MONDAY),
            order_row(1, 2, FRIDAY),
            order_row(1, None, FRIDAY),
        ]
        + [
            order_row(3, 1, MONDAY),
            order_row(3, 2, TUESDAY),
            order_row(3, 3, None),
            order_row(5, None, MONDAY),
        ],
        LINE_ITEMS: [line_item_row(1, 1, 10)] * 2
        + [
            line_item_row(2, 1, 11),
            line_item_row(2, 2, 12),
            line_item_row(2, 3, 13),
            line_item_row(2, None, 14),
        ],
        PART_SUPPLIERS: [
            offer_row(week, part_key)
            for week in (2, 3, 4)
            for part_key in (10, 11, 12, 13, 14, None)
        ],
    }
    extracts = create_extracts(spark_at_scale, tmp_path, rows_by_source)
    load_dates = [MONDAY, MONDAY, MONDAY, TUESDAY, None]
    schedule = [
        Run(week + 1, week_ts(week) + timedelta(hours=1), "erp", load_date)
        for week, load_date in enumerate(load_dates)
    ]
    vault, expected_vault = (
        Vault.create(spark_at_scale, str(tmp_path / name), MODEL)
        for name in ("scheduled", "single")
    )

    run_schedule(vault, extracts, schedule)
    tables_from_landing = [
        name
        for name, df in writes
        if any("/landed/" in file for file in df.inputFiles())
    ]
    assert sorted(tables_from_landing) == sorted(
        source.slice_name for source in MODEL.sources
    )
    assert not list(to_local_path(vault.store.root).glob("*shortlist*"))

    for run in schedule:
        load_by_date(
            expected_vault,
            extracts,
            run.load_date,
            LoadOptions(run.src_name, run.load_ts, run.run_id),
        )
    for name in (QUARANTINE_TABLE, *(table.name for table in MODEL.tables)):
        assert_same_rows(vault.store.read(name), expected_vault.store.read(name))
    assert vault.store.read(QUARANTINE_TABLE).count() == 5
    growth = [
        row[2:]
        for row in sorted_rows(compute_growth_per_run(vault))
        if row[1] == SAT_PART_SUPPLIER.name
    ]
    assert growth == [(0, 0), (0, 0), (1, 1), (1, 2), (3, 5)]


@pytest.mark.parametrize(
    "filter_bytes", [joins.SHARED_FILTER_BYTES, joins.BYTES_PER_WORD]
)
def test_prefilter_is_selective_or_falls_back_to_full_source(
    spark_at_scale, monkeypatch, filter_bytes
):
    monkeypatch.setattr(joins, "SHARED_FILTER_BYTES", filter_bytes)
    rows_by_source = {
        ORDERS: [
            order_row(1, key, MONDAY if key < 20 else FRIDAY) for key in range(500)
        ],
        LINE_ITEMS: [
            line_item_row(week, key, 1)
            for week in (1, 2)
            for key in (*range(500), None)
        ],
    }
    extracts = make_extracts(spark_at_scale, rows_by_source)
    planned_slices = [
        PlannedSlice(MONDAY, {ORDERS: week_ts(1), LINE_ITEMS: week_ts(2)})
    ]
    prefiltered_df = prefilter_sources(
        extracts,
        WHOLESALE_MODEL.leading_to(LINE_ITEMS),
        planned_slices,
        lambda _, df: df,
    )[LINE_ITEMS]
    required_ids = {
        row["row_id"]
        for row in rows_by_source[LINE_ITEMS][500:521] + rows_by_source[LINE_ITEMS][-1:]
    }
    actual_ids = {row.row_id for row in prefiltered_df.collect()}
    assert required_ids <= actual_ids
    assert (
        len(actual_ids) == 1002
        if filter_bytes == joins.BYTES_PER_WORD
        else len(actual_ids) < 40
    )


def test_all_dates_slice_shuffles_only_keys_above_broadcast_threshold(spark, tmp_path):
    session, plans = spark.newSession(), {}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "500")
    rows_by_source = {
        ORDERS: [order_row(1, key, MONDAY) for key in range(2000)],
        LINE_ITEMS: [line_item_row(1, key, 1) for key in range(2003)],
    }
    rows_by_source[LINE_ITEMS] += [
        rows_by_source[LINE_ITEMS][0],
        line_item_row(1, None, 1),
    ]
    cached_before = set(spark._jsc.getPersistentRDDs())

    def capture_plan(source, df):
        plans[source] = get_physical_plan(df).partition("InMemoryRelation")[0]
        return df

    line_items_df = slice_sources(
        create_extracts(session, tmp_path, rows_by_source),
        WHOLESALE_MODEL.leading_to(LINE_ITEMS),
        None,
        capture_plan,
    )[LINE_ITEMS]
    assert "Exchange hashpartitioning" not in plans[LINE_ITEMS]
    assert tuple(line_items_df.agg(count("*"), F.max("l_orderkey")).first()) == (
        2001,
        1999,
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_daily_loads_skip_repartition_while_table_has_no_bucketed_data(
    spark, tmp_path, writes
):
    vault = make_order_vault(spark, tmp_path, buckets=5)
    extracts = make_extracts(
        spark, {ORDERS: [order_row(1, 1, MONDAY), order_row(1, 2, TUESDAY)]}
    )
    for load_date in (MONDAY, TUESDAY, MONDAY):
        load_by_date(vault, extracts, load_date)
    plans = [
        get_physical_plan(df)
        for name, df in writes
        if name in {table.name for table in vault.model.tables}
    ]
    assert len(plans) == 6 and "REPARTITION_BY_NUM" not in "".join(plans)
    assert [vault.read(table).count() for table in vault.model.tables] == [2, 2]
