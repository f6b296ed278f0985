"""Tests for current views, upserts, the materialized mart, source audits and vault integrity checks."""

from pyspark.sql.functions import col, lit

from strongroom.operators.versions import get_versions_as_of, current
from strongroom.plans.audits.source_checks import diff_extracts, validate_extracts
from strongroom.plans.audits.vault_checks import (
    LINK_ERRORS_TABLE,
    check_invariants,
    check_link_parents,
    reconcile,
)
from strongroom.plans.loads.loader import (
    LoadOptions,
    append_extracts,
    load_full,
    load_pending,
)
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.marts.orders_by_geo import (
    MART_TABLE,
    MART_INPUTS,
    compute_orders_by_geo_customer,
    rebuild_mart,
    refresh_mart,
)
from strongroom.plans.serving.current_state import CurrentStateTable
from strongroom.plans.serving.tracking import build_key_tracking
from strongroom.plans.serving.views import dimension
from strongroom.sources.landing import Extracts
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    HUB_CUSTOMER,
    HUB_ORDER,
    LNK_ORDER_CUSTOMER,
    ORDERS,
    SAT_ORDER,
    SAT_ORDER_STATUS,
)
from tests.building import (
    make_arrow_table,
    make_extract_row,
    make_extracts,
    make_source_df,
    md5,
    make_change_message,
    make_vault,
    week_ts,
)
from tests.comparing import assert_same_rows, sorted_rows


def test_current_versions_handle_tombstones_null_flags_and_ties(spark):
    schema = {"key": "string", "valid_from": "timestamp", "is_deleted": "boolean"}
    history = [
        ("gone", 1, False),
        ("gone", 2, True),
        ("unflagged", 2, None),
        ("tied", 2, False),
        ("tied", 2, False),
    ]
    rows = [
        {"key": key, "valid_from": week_ts(week), "is_deleted": is_deleted}
        for key, week, is_deleted in history
    ]
    versions_df = spark.createDataFrame(make_arrow_table(schema, rows))
    assert sorted_rows(current(versions_df, "key"), "key") == [
        ("tied",),
        ("tied",),
        ("unflagged",),
    ]
    assert sorted_rows(get_versions_as_of(versions_df, "key", week_ts(1)), "key") == [
        ("gone",)
    ]


def test_dimension_has_validity_gap_while_entity_is_deleted(spark, tmp_path):
    vault = make_vault(spark, tmp_path, HUB_CUSTOMER, *CUSTOMERS.satellites)
    rows = [
        make_extract_row(1, c_custkey=1),
        make_extract_row(2),
        make_extract_row(3, c_custkey=1),
        make_extract_row(4, c_custkey=1, c_acctbal=1.0),
    ]
    append_extracts(
        vault, make_extracts(spark, {CUSTOMERS: rows}), LoadOptions(detect_deletes=True)
    )
    expired_df = dimension(vault, HUB_CUSTOMER, CUSTOMERS.satellites).filter(
        "NOT is_current"
    )
    assert sorted_rows(expired_df, "valid_from", "valid_to") == [
        (week_ts(1), week_ts(2)),
        (week_ts(3), week_ts(4)),
    ]


def test_key_tracking_spans_multiple_bitmap_words(spark):
    weeks_by_key = {1: range(1, 131), 2: [1, 62, 63, 64, 66, 127, 129]}
    rows = [
        make_extract_row(week, o_orderkey=key)
        for key in weeks_by_key
        for week in weeks_by_key[key]
    ]
    tracking_df = build_key_tracking(
        make_source_df(spark, ORDERS, rows),
        ORDERS,
        [week_ts(week) for week in weeks_by_key[1]],
    )
    assert sorted_rows(tracking_df) == [
        (1, week_ts(1), week_ts(130), 130, 0, True),
        (2, week_ts(1), week_ts(129), 7, 4, False),
    ]


def test_upsert_ignores_stale_and_duplicate_messages(spark, store):
    state_table = CurrentStateTable(store, "customers", CUSTOMER_FEED)
    state_table.start_from(
        make_source_df(
            spark,
            CUSTOMERS,
            [
                make_extract_row(5, c_custkey=key, c_name="dumped")
                for key in (1, 2, 3, 4)
            ],
        )
    )
    recent_messages = [
        make_change_message(9, c_custkey=1),
        make_change_message(9, c_custkey=2, deleted=True),
    ]
    late_messages = [
        make_change_message(-5, c_custkey=key, c_name="late") for key in (1, 2, 3)
    ]
    for batch in (recent_messages, late_messages, late_messages):
        state_table.merge(make_source_df(spark, CUSTOMER_FEED, batch))
    assert sorted_rows(state_table.read(), "c_custkey", "c_name") == [
        (1, None),
        (3, "late"),
        (4, "dumped"),
    ]


def test_incremental_mart_refresh_matches_full_rebuild_with_deletes(
    spark, tmp_path, sample_dir
):
    vault = make_vault(spark, tmp_path, *MART_INPUTS)
    options = LoadOptions(detect_deletes=True)
    extracts = Extracts.read(spark, sample_dir, vault.model.sources)
    load_pending(
        vault,
        extracts.when(lambda extract_ts: extract_ts < extracts.all_times[-2]),
        options,
    )
    rebuild_mart(vault)
    load_pending(vault, extracts, options)
    assert not refresh_mart(vault).isEmpty()
    assert refresh_mart(vault).isEmpty()
    assert_same_rows(
        vault.store.read(MART_TABLE), compute_orders_by_geo_customer(vault)
    )


def test_mart_refresh_includes_new_rows_with_already_processed_load_timestamp(
    spark, tmp_path, sample_dir
):
    vault = make_vault(spark, tmp_path, *MART_INPUTS)
    extracts = Extracts.read(spark, sample_dir, vault.model.sources)
    load_full(
        vault,
        Extracts({**extracts, ORDERS: extracts[ORDERS].filter("o_totalprice < 1000")}),
    )
    rebuild_mart(vault)
    load_full(vault, extracts)
    assert not refresh_mart(vault).isEmpty()
    assert_same_rows(
        vault.store.read(MART_TABLE), compute_orders_by_geo_customer(vault)
    )


def test_source_audits_write_accepted_quarantined_and_delta_rows(spark, store):
    rows = [
        make_extract_row(1, o_orderkey=1),
        make_extract_row(1, o_orderkey=2),
        make_extract_row(2, o_orderkey=2, o_clerk=""),
        make_extract_row(2),
    ]
    extracts = Extracts({ORDERS: make_source_df(spark, ORDERS, [*rows, rows[0]])})
    validate_extracts(extracts, store)
    diff_extracts(extracts, store)
    assert (
        store.read("accepted_orders").count(),
        store.read(QUARANTINE_TABLE).count(),
    ) == (3, 1)
    assert sorted_rows(
        store.read("delta_orders"), "extract_ts", "o_orderkey", "operation"
    ) == [
        (week_ts(1), 1, "insert"),
        (week_ts(1), 2, "insert"),
        (week_ts(2), 1, "delete"),
        (week_ts(2), 2, "update"),
    ]


def test_delete_detection_leaves_no_stale_keys(spark, tmp_path, odd_dir):
    vault = make_vault(spark, tmp_path, HUB_ORDER, SAT_ORDER)
    extracts = Extracts.read(spark, odd_dir, [ORDERS])
    append_extracts(vault, extracts, LoadOptions(detect_deletes=True))
    report_df = reconcile(vault, extracts, {ORDERS: "o_totalprice"})
    assert report_df.filter(
        "stale_keys = 0 AND source_amount <=> vault_amount"
    ).count() == len(extracts.all_times)


def test_vault_checks_detect_integrity_violations(spark, tmp_path):
    vault = make_vault(
        spark, tmp_path, HUB_ORDER, HUB_CUSTOMER, LNK_ORDER_CUSTOMER, SAT_ORDER_STATUS
    )
    append_extracts(
        vault,
        make_extracts(
            spark, {ORDERS: [make_extract_row(1, o_orderkey=1, o_custkey=404)]}
        ),
    )
    vault.append(
        HUB_ORDER, vault.read(HUB_ORDER).withColumn("order_key", col("order_key") + 1)
    )
    vault.append(
        SAT_ORDER_STATUS,
        vault.read(SAT_ORDER_STATUS).withColumn(
            "valid_from", lit(None).cast("timestamp")
        ),
    )
    assert sorted_rows(check_invariants(vault)) == [
        ("hub_customer", 0, 0, 0, 0),
        ("hub_order", 2, 1, 1, 0),
        ("lnk_order_customer", 1, 0, 0, 0),
        ("sat_order_status", 2, 0, 0, 1),
    ]
    check_link_parents(vault)
    assert sorted_rows(
        vault.store.read(LINK_ERRORS_TABLE), "parent_name", "parent_key"
    ) == [("hub_customer", md5(404))]
