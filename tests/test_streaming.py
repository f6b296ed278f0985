"""Check that streaming results match the reference SQL regardless of micro-batch boundaries and failure points."""

from dataclasses import replace

import pytest

from strongroom.model import Model
from strongroom.operators.frames import format_for_display
from strongroom.plans.loads.inventory import list_stored_rows
from strongroom.plans.loads.loader import load_pending
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.serving.current_state import CurrentStateTable
from strongroom.sources.landing import Extracts, read_source, read_sources
from strongroom.streaming import queries
from strongroom.streaming.arrival_order import ArrivalOrderSatellite
from strongroom.streaming.live_tables import (
    LiveOrdersByGeo,
    build_customer_geo_lookup,
    start_upserts,
)
from strongroom.streaming.monitors import FeedLatenessMonitor, EarlyOrderMonitor
from strongroom.streaming.runner import Landing, await_streams
from strongroom.streaming.vault_streams import start_key_stream, start_vault_stream
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    LNK_LINEITEM,
    NATIONS,
    ORDER_FEED,
    ORDERS,
    REGIONS,
    SAT_CUSTOMER_BALANCE,
    SAT_ORDER,
)
from tests.building import (
    make_extract_row,
    write_landing_file,
    read_landed_rows,
    make_change_message,
    make_vault,
)
from tests.comparing import (
    assert_result_matches_sql,
    assert_same_rows,
    assert_same_vault,
    select,
    sorted_rows,
)
from tests.failing import stopping_at


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def run_in_thirds(landing, odd_dir):
    """Land the sources in three chunks and run a stream after each. The second run gets an injected write failure and is retried."""

    def run(start_stream, sources, stop_at, *, after_write=False, sort_key=None):
        rows_by_source = {
            source: read_landed_rows(odd_dir, source) for source in sources
        }
        for chunk_index in range(3):
            for source, rows in rows_by_source.items():
                rows = sorted(rows, key=sort_key) if sort_key else rows
                # Overlap each chunk with the previous one to simulate duplicate delivery.
                write_landing_file(
                    landing.folder,
                    source,
                    rows[
                        max(0, chunk_index * len(rows) // 3 - 9) : (chunk_index + 1)
                        * len(rows)
                        // 3
                    ],
                )
            if chunk_index == 1:
                with stopping_at(stop_at, after_write=after_write):
                    await_streams(*filter(None, [start_stream()]))
            await_streams(*filter(None, [start_stream()]))

    return run


@pytest.mark.parametrize("buckets", [None, 3])
def test_out_of_order_extract_stream_matches_batch_load(
    spark, tmp_path, odd_dir, landing, run_in_thirds, buckets
):
    vault = make_vault(spark, tmp_path, *ORDERS.tables, buckets=buckets)
    run_in_thirds(
        lambda: start_vault_stream(landing, vault, ORDERS, "erp"),
        [ORDERS],
        SAT_ORDER.name,
    )
    batch_vault = make_vault(spark, tmp_path, *ORDERS.tables)
    load_pending(batch_vault, Extracts.read(spark, odd_dir, [ORDERS]))
    assert_same_vault(vault, batch_vault)
    assert_same_rows(
        vault.store.read(QUARANTINE_TABLE), batch_vault.store.read(QUARANTINE_TABLE)
    )
    assert not vault.withdrawn(SAT_ORDER).isEmpty()


def test_order_cdc_load_is_independent_of_arrival_order(
    spark, tmp_path, odd_dir, landing, run_in_thirds
):
    vault = Vault.create(spark, str(tmp_path / "vault"), Model((ORDER_FEED,)))
    run_in_thirds(
        lambda: start_vault_stream(landing, vault, ORDER_FEED, "feed"),
        [ORDER_FEED],
        "psa_feed_orders",
    )
    assert_result_matches_sql(
        list_stored_rows(vault).drop("record_source"),
        queries.stream_order_vault_load,
        odd_dir,
    )


def test_each_link_is_appended_exactly_once(
    spark, tmp_path, odd_dir, landing, run_in_thirds
):
    vault = make_vault(spark, tmp_path, LNK_LINEITEM)
    (source,) = vault.model.sources
    run_in_thirds(
        lambda: start_key_stream(landing, vault, source, "erp"),
        [LINE_ITEMS],
        LNK_LINEITEM.name,
        after_write=True,
    )
    expected = select(odd_dir, "SELECT hlk_lineitem FROM last_line ORDER BY 1")
    assert (
        sorted_rows(format_for_display(vault.read(LNK_LINEITEM)), "hlk_lineitem")
        == expected
    )


@pytest.mark.parametrize(
    "stop_at", ["sat_customer_balance", "sat_customer_balance_messages"]
)
def test_balances_are_appended_in_arrival_order(
    spark, tmp_path, odd_dir, landing, run_in_thirds, stop_at
):
    model = Model((replace(CUSTOMER_FEED, tables=(SAT_CUSTOMER_BALANCE,)),))
    vault, single_run_vault = (
        Vault.create(spark, str(tmp_path / name), model) for name in ("parts", "whole")
    )

    def run_catch_up(vault=vault, landing=landing):
        return ArrivalOrderSatellite(
            vault, CUSTOMER_FEED, SAT_CUSTOMER_BALANCE
        ).catch_up(landing)

    run_in_thirds(
        run_catch_up,
        [CUSTOMER_FEED],
        stop_at,
        sort_key=lambda row: (row["arrived_ts"], row["msg_id"]),
    )
    versions_df = vault.read(SAT_CUSTOMER_BALANCE)
    actual_df = versions_df.select(
        "hk_customer", "valid_from", "load_dts", "c_acctbal", "is_deleted"
    )
    assert_result_matches_sql(
        format_for_display(actual_df), queries.stream_balance_satellite, odd_dir
    )
    run_catch_up(single_run_vault, Landing(spark, odd_dir))
    assert_same_rows(
        vault.store.read(QUARANTINE_TABLE),
        single_run_vault.store.read(QUARANTINE_TABLE),
    )
    reasons = sorted_rows(
        vault.store.read(QUARANTINE_TABLE).select("reason").distinct()
    )
    assert reasons == [("null key: c_custkey",), (ArrivalOrderSatellite.STALE,)]


@pytest.mark.parametrize(
    "stop_at", ["sat_customer_balance_staged", "sat_customer_balance"]
)
def test_balances_from_unsorted_files_are_independent_of_batch_boundaries(
    spark, tmp_path, odd_dir, landing, stop_at
):
    rows = read_landed_rows(odd_dir, CUSTOMER_FEED)
    for chunk_index in range(3):
        write_landing_file(landing.folder, CUSTOMER_FEED, rows[chunk_index::3])
    vault = Vault.create(
        spark,
        str(tmp_path / "vault"),
        Model((CUSTOMER_FEED,)).only(SAT_CUSTOMER_BALANCE),
    )
    satellite = ArrivalOrderSatellite(vault, CUSTOMER_FEED, SAT_CUSTOMER_BALANCE)
    with stopping_at(stop_at, after_write=True):
        satellite.catch_up(replace(landing, max_files=1))
    satellite.catch_up(replace(landing, max_files=1))
    write_landing_file(
        landing.folder,
        CUSTOMER_FEED,
        [{**make_change_message(-(10**6), c_custkey=1), "msg_id": -1}],
    )
    satellite.catch_up(landing)

    actual_df = vault.read(SAT_CUSTOMER_BALANCE).select(
        "hk_customer", "valid_from", "load_dts", "c_acctbal", "is_deleted"
    )
    assert_result_matches_sql(
        format_for_display(actual_df), queries.stream_balance_satellite, odd_dir
    )
    out_of_order_df = vault.store.read(QUARANTINE_TABLE).filter(
        f"reason = '{ArrivalOrderSatellite.OVERTAKEN}'"
    )
    assert sorted_rows(out_of_order_df, "record_id") == [(-1,)]


def test_order_upserts_recover_after_restart(store, odd_dir, landing, run_in_thirds):
    state_table = CurrentStateTable(store, "orders", ORDER_FEED)
    run_in_thirds(
        lambda: start_upserts(landing, state_table),
        [ORDER_FEED],
        "orders_log",
        after_write=True,
    )
    expected = select(odd_dir, "SELECT o_orderkey, msg_id FROM fed_order ORDER BY 1")
    assert sorted_rows(state_table.read(), "o_orderkey", "record_id") == expected


@pytest.mark.parametrize(
    "stop_at", [LiveOrdersByGeo.NAME, f"{LiveOrdersByGeo.NAME}_orders"]
)
def test_live_mart_retracts_changed_orders_exactly_once(
    spark, store, odd_dir, landing, run_in_thirds, stop_at
):
    geo_lookup_df = store.replace(
        "places",
        build_customer_geo_lookup(
            *read_sources(spark, odd_dir, CUSTOMERS, NATIONS, REGIONS)
        ),
    )
    run_in_thirds(
        lambda: LiveOrdersByGeo(store, geo_lookup_df).start(landing),
        [ORDER_FEED],
        stop_at,
        after_write=True,
    )
    assert_result_matches_sql(
        LiveOrdersByGeo(store, geo_lookup_df).read(),
        queries.stream_mart_orders_by_geo,
        odd_dir,
    )


@pytest.mark.parametrize(
    "stop_at", [FeedLatenessMonitor.NAME, FeedLatenessMonitor.SEEN]
)
def test_lateness_monitor_counts_each_message_exactly_once(
    store, odd_dir, landing, run_in_thirds, stop_at
):
    feeds = (CUSTOMER_FEED, ORDER_FEED)
    run_in_thirds(
        lambda: FeedLatenessMonitor(store, *feeds).start(landing),
        feeds,
        stop_at,
        after_write=True,
    )
    assert_result_matches_sql(
        FeedLatenessMonitor(store, *feeds).read(), queries.stream_feed_lateness, odd_dir
    )


def test_orders_awaiting_customer_are_resolved_across_restarts(
    spark, store, odd_dir, landing, run_in_thirds
):
    write_landing_file(
        landing.folder,
        CUSTOMERS,
        [make_extract_row(1, c_custkey=key) for key in (1, 2, 2, None)],
    )
    known_customers_df = read_source(spark, landing.folder, CUSTOMERS).selectExpr(
        "c_custkey AS o_custkey"
    )
    feeds = (CUSTOMER_FEED, ORDER_FEED)
    run_in_thirds(
        lambda: EarlyOrderMonitor(store, known_customers_df).start(landing),
        feeds,
        EarlyOrderMonitor.NAME,
    )
    pending_orders_df = EarlyOrderMonitor(store, known_customers_df).read()
    assert_result_matches_sql(
        pending_orders_df, queries.stream_orders_awaiting_customer, landing.folder
    )
    assert not pending_orders_df.isEmpty()


def test_running_stream_processes_new_files_on_arrival(store, odd_dir, landing):
    state_table = CurrentStateTable(store, "orders", ORDER_FEED)
    rows = read_landed_rows(odd_dir, ORDER_FEED)
    write_landing_file(landing.folder, ORDER_FEED, [])
    query = start_upserts(
        replace(landing, interval="100 milliseconds", max_files=1), state_table
    )
    try:
        write_landing_file(landing.folder, ORDER_FEED, rows[:100])
        write_landing_file(landing.folder, ORDER_FEED, rows[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(state_table.read().count(),)] == select(
        odd_dir, "SELECT count(*) FROM fed_order"
    )
