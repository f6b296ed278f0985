"""Tests for cross-session visibility of a published vault and for customer data erasure. All names are fictional."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from strongroom.plans.audits.vault_checks import check_invariants
from strongroom.plans.loads.loader import load_by_date, load_full, load_pending
from strongroom.plans.maintenance.compaction import compact_table
from strongroom.plans.maintenance.erasure import erase_customers
from strongroom.plans.marts.orders_by_geo import MART_TABLE, rebuild_mart
from strongroom.plans.serving.current_state import CurrentStateTable
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    HUB_ORDER,
    NATIONS,
    ORDERS,
    REGIONS,
    SAT_CUSTOMER,
    SAT_ORDER,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    make_source_df,
    write_landing_file,
    to_local_path,
    make_change_message,
    make_vault,
    make_order_vault,
    week_ts,
)
from tests.comparing import sorted_rows
from tests.failing import stopping_at

DAY = date(1998, 4, 22)


def test_open_session_sees_loads_repairs_compaction_and_resets(spark, tmp_path):
    base_dir = tmp_path / "it's $5"
    initial_vault = make_order_vault(spark, base_dir, buckets=2)
    initial_vault.publish("followed")
    vault = Vault(spark, initial_vault.store.root, initial_vault.model)
    reader_session = spark.newSession()

    def land_orders(*rows):
        write_landing_file(base_dir, ORDERS, rows)
        return Extracts.read(spark, str(base_dir), [ORDERS])

    def read_column(table_name, column):
        return [
            value
            for (value,) in sorted_rows(
                reader_session.table(f"followed.{table_name}"), column
            )
        ]

    assert (
        reader_session.table("followed.sat_order").dtypes
        == vault.read(SAT_ORDER).dtypes
    )
    assert (
        read_column("hub_order", "load_dts")
        == read_column("v_src_order", "order_key")
        == []
    )
    load_pending(
        vault, land_orders(make_extract_row(2, o_orderkey=1), make_extract_row(2))
    )
    assert (
        read_column("hub_order", "load_dts"),
        read_column("v_src_order", "order_key"),
    ) == ([week_ts(2)], [None, 1])
    load_pending(vault, land_orders(make_extract_row(1, o_orderkey=1)), late="repair")
    assert (
        read_column("hub_order", "load_dts")
        == read_column("sat_order", "valid_from")
        == [week_ts(1)]
    )
    compact_table(vault, HUB_ORDER)
    load_by_date(
        vault,
        land_orders(
            make_extract_row(3, o_orderkey=7, o_orderdate=DAY),
            make_extract_row(3, o_orderkey=8),
        ),
        DAY,
    )
    assert read_column("hub_order", "order_key") == [1, 7]
    assert (
        read_column("v_src_order", "order_key")
        == read_column("src_orders", "o_orderkey")
        == [7]
    )
    assert read_column("dv_run_control", "load_date") == [DAY]

    Vault(reader_session, vault.store.root, vault.model).publish_views()
    assert reader_session.table("v_src_order").count() == 1
    with pytest.raises(ValueError, match="already published"):
        vault.publish("elsewhere")
    Vault.create(spark, vault.store.root, vault.model, reset=True).publish("followed")
    assert (
        read_column("hub_order", "order_key")
        == read_column("v_src_order", "order_key")
        == []
    )


def test_published_upsert_table_excludes_deleted_and_superseded_rows(spark, store):
    state_table = CurrentStateTable(store, "current_customer", CUSTOMER_FEED)
    store.sql.publish("upserted")
    state_table.start_from(
        make_source_df(
            spark,
            CUSTOMERS,
            [make_extract_row(5, c_custkey=key, c_name="old") for key in range(500)],
        )
    )
    changes = [
        make_change_message(1, c_custkey=0, deleted=True),
        make_change_message(1, c_custkey=1, c_name="new"),
    ]
    state_table.merge(make_source_df(spark, CUSTOMER_FEED, changes))
    published_df = spark.newSession().sql(
        "SELECT c_custkey, c_name FROM upserted.current_customer WHERE c_custkey < 3"
    )
    assert store.read("current_customer_log").count() == 502
    assert sorted_rows(published_df) == [(1, "new"), (2, "old")]


def read_parquet_as_text(vault):
    return str(
        [
            pq.read_table(file).to_pylist()
            for file in to_local_path(vault.store.root).rglob("*.parquet")
        ]
    )


def customer_rows(week, name_prefix):
    return [
        make_extract_row(
            week,
            c_custkey=key,
            c_name=f"{name_prefix} {key}",
            c_nationkey=1,
            c_mktsegment="TOYS",
        )
        for key in (1, 2)
    ]


def test_erased_pii_is_removed_from_all_files_and_not_reloaded(spark, tmp_path):
    other_source_rows = {
        ORDERS: [
            make_extract_row(1, o_orderkey=key, o_custkey=key, o_orderdate=DAY)
            for key in (1, 2)
        ],
        NATIONS: [make_extract_row(1, n_nationkey=1, n_regionkey=1)],
        REGIONS: [make_extract_row(1, r_regionkey=1)],
    }
    vault = make_vault(spark, tmp_path)
    load_by_date(
        vault,
        make_extracts(
            spark, {**other_source_rows, CUSTOMERS: customer_rows(1, "Person")}
        ),
        DAY,
    )
    rebuild_mart(vault)
    assert "Person 1" in read_parquet_as_text(vault)

    erasure_keys_df = spark.sql("SELECT explode(array(1L, 1L, NULL)) AS c_custkey")
    with stopping_at(SAT_CUSTOMER.name):
        erase_customers(vault, erasure_keys_df)
    assert erase_customers(vault, erasure_keys_df) == []
    load_by_date(
        vault,
        make_extracts(
            spark, {**other_source_rows, CUSTOMERS: customer_rows(2, "Renamed Person")}
        ),
        DAY,
    )
    assert "Person 1" not in read_parquet_as_text(vault)
    versions = sorted_rows(vault.read(SAT_CUSTOMER), "c_name", "c_mktsegment")
    assert versions == [
        (None, "TOYS"),
        ("Person 2", "TOYS"),
        ("Renamed Person 2", "TOYS"),
    ]
    assert sorted_rows(vault.store.read(MART_TABLE), "customer_name") == [
        (None,),
        ("Person 2",),
    ]
    satellite_vault = Vault(spark, vault.store.root, vault.model.only(SAT_CUSTOMER))
    assert sorted_rows(check_invariants(satellite_vault)) == [
        ("sat_customer", 3, 0, 0, 0)
    ]


def test_erasure_lists_previous_run_directories_for_removal_and_survives_repair(
    spark, tmp_path
):
    previous_vault = make_vault(spark, tmp_path, SAT_CUSTOMER)
    rows = [*customer_rows(1, "Person"), *customer_rows(2, "Person")]
    load_full(previous_vault, make_extracts(spark, {CUSTOMERS: rows}))
    old_location = previous_vault.store.location(SAT_CUSTOMER.name)
    vault = Vault(spark, previous_vault.store.root, previous_vault.model)
    assert erase_customers(vault, spark.sql("SELECT 1L AS c_custkey")) == [old_location]
    assert to_local_path(old_location).exists()
    load_pending(vault, make_extracts(spark, {CUSTOMERS: rows}), late="repair")
    assert sorted_rows(vault.read(SAT_CUSTOMER), "c_name", "valid_from") == [
        (None, week_ts(2)),
        ("Person 2", week_ts(1)),
    ]
