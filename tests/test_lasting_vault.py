"""Tests for loads into a vault with existing history: every landed row is loaded correctly or explicitly rejected."""

from datetime import UTC, date, datetime, timedelta

import pytest

from strongroom.plans.loads.day_by_day import backfill_keys, load_each_date
from strongroom.plans.loads.loader import (
    LoadOptions,
    load_by_date,
    load_full,
    load_pending,
)
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.loads.queries import vault_load_daily_runs
from strongroom.plans.loads.runs import (
    RUN_CONTROL_TABLE,
    LOAD_TS_INCREMENT,
    Run,
    StaleLoadError,
    read_finished_runs,
)
from strongroom.plans.loads.schedule import compute_growth_per_run, run_schedule
from strongroom.plans.maintenance.history_changes import (
    repair_late_extract,
    retract_load,
)
from strongroom.streaming.runner import Landing, await_streams
from strongroom.streaming.vault_streams import start_vault_stream
from strongroom.wholesale import (
    CUSTOMERS,
    HUB_CUSTOMER,
    HUB_ORDER,
    ORDERS,
    SAT_ORDER,
    SAT_ORDER_STATUS,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    write_landing_file,
    md5,
    make_vault,
    make_order_vault,
    week_ts,
)
from tests.comparing import assert_same_vault, select, sorted_rows
from tests.failing import stopping_at

MONDAY = date(1998, 4, 20)
TUESDAY = date(1998, 4, 21)


def orders(spark, *rows):
    return make_extracts(spark, {ORDERS: rows})


def read_order_totals(vault):
    return sorted_rows(vault.read(SAT_ORDER), "valid_from", "o_totalprice")


@pytest.fixture
def corrected_order(spark):
    """Return one extract with an order whose date is corrected from Monday to Tuesday, plus a row with a null key."""
    rows = [
        make_extract_row(1, o_orderkey=1, o_orderdate=day, o_totalprice=total)
        for day, total in [(MONDAY, 1), (TUESDAY, 2)]
    ]
    return orders(spark, *rows, make_extract_row(1, o_orderdate=MONDAY))


def test_extract_older_than_first_load_is_rejected_skipped_or_repaired(spark, tmp_path):
    vault, expected_vault = (
        make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER) for _ in range(2)
    )
    older_rows = [
        make_extract_row(1, o_orderkey=1),
        make_extract_row(1, o_orderkey=2),
        make_extract_row(1),
    ]
    newer_row = make_extract_row(2, o_orderkey=2)
    load_pending(vault, orders(spark, newer_row))
    all_extracts = orders(spark, *older_rows, newer_row)
    with pytest.raises(StaleLoadError, match="erp_orders of 1998-04-23"):
        load_pending(vault, all_extracts)
    assert load_pending(vault, all_extracts, late="skip") == []

    assert [
        run.load_ts for run in load_pending(vault, all_extracts, late="repair")
    ] == [week_ts(1)]
    load_pending(expected_vault, all_extracts)
    assert_same_vault(vault, expected_vault)
    assert load_pending(vault, all_extracts) == []
    assert vault.store.read(QUARANTINE_TABLE).count() == 1


def test_rows_added_to_loaded_extract_are_rejected_or_replayed(spark, tmp_path):
    vault = make_vault(spark, tmp_path, SAT_ORDER)
    initial_row = make_extract_row(1, o_orderkey=1, o_totalprice=1)
    load_pending(vault, orders(spark, initial_row))
    updated_extracts = orders(
        spark,
        initial_row,
        make_extract_row(1, o_orderkey=1, o_totalprice=2),
        make_extract_row(1, o_orderkey=2, o_totalprice=3),
    )
    with pytest.raises(StaleLoadError, match="have changed"):
        load_pending(vault, updated_extracts, repeat_newest=True)
    load_pending(vault, updated_extracts, late="repair")
    assert read_order_totals(vault) == [(week_ts(1), 2), (week_ts(1), 3)]


def test_pending_extracts_older_than_interrupted_full_load_are_rejected_or_repaired(
    spark, tmp_path
):
    vault, expected_vault = (
        make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER) for _ in range(2)
    )
    extracts = orders(
        spark,
        *(make_extract_row(week, o_orderkey=1, o_totalprice=week) for week in (1, 2, 3))
    )
    with stopping_at(HUB_ORDER.name):
        load_full(vault, extracts)
    with pytest.raises(StaleLoadError):
        load_pending(vault, extracts)
    assert not read_finished_runs(vault.store)
    load_pending(vault, extracts, late="repair")
    load_pending(expected_vault, extracts)
    assert_same_vault(vault, expected_vault)


def test_repairing_one_table_also_completes_interrupted_load(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_ORDER, HUB_CUSTOMER)
    extracts = make_extracts(
        spark,
        {
            ORDERS: [make_extract_row(n, o_orderkey=n) for n in (1, 2, 3)],
            CUSTOMERS: [make_extract_row(2, c_custkey=1), make_extract_row(3)],
        },
    )
    with stopping_at(HUB_CUSTOMER.name):
        load_pending(vault, extracts.when(lambda ts: ts > week_ts(1)))
    load_pending(vault, extracts, late="repair")
    assert (
        vault.read(HUB_ORDER).count(),
        sorted_rows(vault.read(HUB_CUSTOMER), "load_dts"),
    ) == (3, [(week_ts(2),)])
    assert load_pending(vault, extracts) == []


def test_replay_fails_when_loaded_extracts_are_missing_from_landing_zone(
    spark, tmp_path
):
    vault = make_vault(spark, tmp_path, HUB_ORDER)
    load_pending(vault, orders(spark, make_extract_row(2, o_orderkey=2)))
    with pytest.raises(StaleLoadError, match="no longer landed"):
        repair_late_extract(
            vault, orders(spark, make_extract_row(1, o_orderkey=1)), week_ts(1)
        )


def test_runs_on_same_extract_get_distinct_load_ts_but_retries_reuse_it(
    spark, tmp_path, corrected_order
):
    vault = make_order_vault(spark, tmp_path)
    load_by_date(vault, corrected_order, TUESDAY)
    with stopping_at(SAT_ORDER.name, after_write=True):
        load_by_date(vault, corrected_order, MONDAY)
    load_by_date(vault, corrected_order, MONDAY)
    load_full(vault, corrected_order)
    assert read_order_totals(vault) == [
        (week_ts(1), 2),
        (week_ts(1) + LOAD_TS_INCREMENT, 1),
        (week_ts(1) + 2 * LOAD_TS_INCREMENT, 2),
    ]
    assert [run.run_id for run in read_finished_runs(vault.store)] == [1, 2, 3]
    assert (
        vault.store.read(QUARANTINE_TABLE).count(),
        vault.store.file_count(QUARANTINE_TABLE),
    ) == (1, 1)


def test_scheduled_runs_with_same_load_ts_preserve_order_and_per_run_counts(
    spark, tmp_path, corrected_order
):
    vault = make_order_vault(spark, tmp_path)
    schedule = [
        Run(run_id, week_ts(2), "erp", day)
        for run_id, day in enumerate([MONDAY, TUESDAY, TUESDAY, MONDAY])
    ]
    with stopping_at(SAT_ORDER.name):
        run_schedule(vault, corrected_order, schedule)
    run_schedule(vault, corrected_order, schedule)
    growth = sorted_rows(compute_growth_per_run(vault))
    assert [row[2:] for row in growth if row[1] == SAT_ORDER.name] == [
        (1, 1),
        (1, 2),
        (0, 2),
        (1, 3),
    ]
    assert [row[2:] for row in growth if row[1] == HUB_ORDER.name] == [
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 1),
    ]
    assert sorted_rows(vault.current(SAT_ORDER), "load_dts", "o_totalprice") == [
        (week_ts(2), 1)
    ]


def test_single_pass_daily_load_recovers_from_failure_and_supports_later_loads(
    spark, tmp_path, corrected_order
):
    vault = make_order_vault(spark, tmp_path)
    start_ts = datetime.now(UTC) - timedelta(seconds=1)
    with stopping_at(SAT_ORDER.name, after_write=True):
        load_each_date(vault, corrected_order)
    runs = load_each_date(vault, corrected_order) + load_each_date(
        vault, corrected_order, last=MONDAY
    )
    assert runs == read_finished_runs(vault.store) and runs[0].load_ts > start_ts
    assert read_order_totals(vault) == [
        (run.load_ts, total) for run, total in zip(runs, (1, 2, 1), strict=True)
    ]
    assert sorted_rows(vault.store.read(RUN_CONTROL_TABLE), "run_id", "load_date") == [
        (3, MONDAY)
    ]
    assert sorted_rows(vault.store.read("src_orders"), "o_totalprice") == [(1,)]
    with pytest.raises(StaleLoadError):
        backfill_keys(vault, corrected_order, options=LoadOptions(load_ts=week_ts(2)))


def test_single_pass_daily_load_matches_loading_one_slice_per_day(
    spark_at_scale, odd_dir
):
    loaded_df = vault_load_daily_runs(spark_at_scale, odd_dir)
    assert sorted_rows(loaded_df.drop("load_dts")) == select(
        odd_dir,
        """SELECT table_name, hash_key, load_date, hashdiff FROM cut_vault JOIN slicings USING (purpose, run_id)
        WHERE purpose = 'each' QUALIFY hashdiff IS DISTINCT FROM
            lag(hashdiff, 1, '') OVER (PARTITION BY table_name, hash_key ORDER BY load_date)
        ORDER BY ALL""",
    )
    load_dates, load_timestamps = zip(
        *sorted_rows(loaded_df.select("load_date", "load_dts").distinct()), strict=True
    )
    assert len(set(load_dates)) == len(load_dates) and list(load_timestamps) == sorted(
        set(load_timestamps)
    )


def test_retracted_load_is_not_reloaded_and_does_not_block_later_loads(spark, tmp_path):
    statuses = {1: "ABAC", 2: "ABBB", 3: " X  "}
    weekly_statuses = [
        (week, key, status)
        for key in statuses
        for week, status in enumerate(statuses[key])
    ]
    rows = [
        make_extract_row(week, o_orderkey=key, o_orderstatus=status)
        for week, key, status in weekly_statuses
        if status != " "
    ]
    vault = make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER_STATUS)
    extracts = orders(spark, *rows)
    load_pending(vault, extracts.when(lambda ts: ts < week_ts(3)))
    with stopping_at(SAT_ORDER_STATUS.name):
        retract_load(vault, extracts, week_ts(1))
    for _ in range(2):
        retract_load(vault, extracts, week_ts(1))
    assert [run.load_ts for run in load_pending(vault, extracts)] == [week_ts(3)]
    write_landing_file(tmp_path, ORDERS, rows)
    await_streams(
        start_vault_stream(
            Landing(spark, str(tmp_path)), vault, vault.model.sources[0], "erp"
        )
    )

    expected_vault = make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER_STATUS)
    load_pending(expected_vault, extracts.when(lambda ts: ts != week_ts(1)))
    assert_same_vault(vault, expected_vault)
    assert sorted_rows(vault.withdrawn(HUB_ORDER), "hk_order") == [(md5(3),)]
    with pytest.raises(ValueError, match="no extract was first loaded"):
        retract_load(vault, extracts, week_ts(9))
