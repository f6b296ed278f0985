"""Tests for the marts, comparing output on a small synthetic dataset with hand-computed results."""

from datetime import date

import pytest

from strongroom.plans.loads.day_by_day import backfill_keys
from strongroom.plans.loads.loader import load_full, load_pending
from strongroom.plans.marts import queries
from strongroom.plans.marts.orders_by_geo import (
    MART_TABLE,
    MART_INPUTS,
    compute_orders_by_geo_customer,
    rebuild_mart,
    refresh_mart,
)
from strongroom.plans.serving.queries import fact_order_lines
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    NATIONS,
    PART_SUPPLIERS,
    ORDERS,
    PARTS,
    REGIONS,
    SUPPLIERS,
)
from tests.building import (
    make_extract_row,
    make_extracts,
    write_landing_file,
    make_change_message,
    make_vault,
)
from tests.comparing import assert_same_rows, sorted_rows

MARCH, APRIL = date(1998, 3, 1), date(1998, 4, 1)


def line_item_row(week, order_key, part_key, quantity, price, **extra_columns):
    keys = {
        "l_orderkey": order_key,
        "l_partkey": part_key,
        "l_suppkey": 7,
        "l_linenumber": part_key,
    }
    return make_extract_row(
        week, **keys, l_quantity=quantity, l_extendedprice=price, **extra_columns
    )


# Two customers named Ada in Norway; Bo moves from Norway to Peru; order 10 is repriced and part 1's supply cost rises.
SOURCE_ROWS = {
    REGIONS: [
        make_extract_row(1, r_regionkey=1, r_name="North"),
        make_extract_row(1, r_regionkey=2, r_name="South"),
    ],
    NATIONS: [
        make_extract_row(1, n_nationkey=1, n_name="Norway", n_regionkey=1),
        make_extract_row(1, n_nationkey=2, n_name="Peru", n_regionkey=2),
    ],
    CUSTOMERS: [
        make_extract_row(
            1, c_custkey=3, c_name="Bo", c_nationkey=1, c_mktsegment="TOYS"
        ),
        make_extract_row(
            2,
            c_custkey=1,
            c_name="Ada",
            c_nationkey=1,
            c_mktsegment="TOYS",
            c_acctbal=10,
        ),
        make_extract_row(
            2,
            c_custkey=2,
            c_name="Ada",
            c_nationkey=1,
            c_mktsegment="FOOD",
            c_acctbal=-4,
        ),
        make_extract_row(
            2, c_custkey=3, c_name="Bo", c_nationkey=2, c_mktsegment="TOYS", c_acctbal=1
        ),
    ],
    SUPPLIERS: [make_extract_row(1, s_suppkey=7, s_name="Sol", s_nationkey=2)],
    PARTS: [
        make_extract_row(1, p_partkey=1, p_brand="Acme"),
        make_extract_row(1, p_partkey=2),
        make_extract_row(2, p_partkey=2, p_brand=""),
    ],
    PART_SUPPLIERS: [
        make_extract_row(1, ps_partkey=1, ps_suppkey=7, ps_supplycost=3),
        make_extract_row(2, ps_partkey=1, ps_suppkey=7, ps_supplycost=4),
        make_extract_row(2, ps_partkey=2, ps_suppkey=7, ps_supplycost=1),
    ],
    ORDERS: [
        make_extract_row(
            1,
            o_orderkey=10,
            o_custkey=1,
            o_totalprice=999,
            o_orderdate=date(1998, 3, 31),
        ),
        make_extract_row(
            2,
            o_orderkey=10,
            o_custkey=1,
            o_totalprice=100.25,
            o_orderdate=date(1998, 3, 31),
        ),
        make_extract_row(
            2,
            o_orderkey=20,
            o_custkey=2,
            o_totalprice=50.25,
            o_orderdate=date(1998, 3, 2),
        ),
        make_extract_row(
            2, o_orderkey=30, o_custkey=3, o_totalprice=7, o_orderdate=APRIL
        ),
        make_extract_row(
            2, o_orderkey=40, o_custkey=404, o_totalprice=1, o_orderdate=APRIL
        ),
    ],
    LINE_ITEMS: [
        line_item_row(
            1, 10, 1, 2, 100, l_discount=0.1, l_tax=0.5, l_shipdate=date(1998, 4, 30)
        ),
        line_item_row(1, 10, 2, 5, 20, l_shipdate=date(1998, 4, 2)),
        line_item_row(2, 20, 1, 1, 30, l_shipdate=APRIL),
        line_item_row(2, 30, 1, 3, 6),
    ],
    CUSTOMER_FEED: [
        make_change_message(1, c_custkey=1, c_nationkey=1, c_acctbal=30),
        make_change_message(24 * 60, c_custkey=2, c_nationkey=2, c_acctbal=-5),
        make_change_message(24 * 60, c_custkey=3, deleted=True),
    ],
}

EXPECTED_MART_ROWS = {
    queries.mart_orders_by_geo_customer: [
        ("North", "Norway", "Ada", 2, 151),
        ("North", "Norway", "Bo", 1, 7),
        ("South", "Peru", "Bo", 1, 7),
    ],
    queries.mart_trade_flows: [
        ("Peru", "Norway", MARCH, 3, 2, 140),
        ("Peru", "Peru", APRIL, 1, 1, 6),
    ],
    queries.mart_brand_margin: [
        (None, APRIL, 1, 20, 5, 15),
        ("Acme", APRIL, 2, 120, 12, 108),
    ],
    queries.mart_geo_rollup: [
        (0, None, None, None, 3, 3, 158),
        (1, "North", None, None, 2, 2, 151),
        (1, "South", None, None, 1, 1, 7),
        (2, "North", "Norway", None, 2, 2, 151),
        (2, "South", "Peru", None, 1, 1, 7),
        (3, "North", "Norway", "FOOD", 1, 1, 50),
        (3, "North", "Norway", "TOYS", 1, 1, 100),
        (3, "South", "Peru", "TOYS", 1, 1, 7),
    ],
    queries.mart_daily_balances: [
        (date(1998, 5, 21), 1, 2, 1, 26),
        (date(1998, 5, 21), 2, 1, 0, 1),
        (date(1998, 5, 22), 1, 1, 0, 30),
        (date(1998, 5, 22), 2, 1, 1, -5),
    ],
    fact_order_lines: [
        (10, 1, 7, 1, 1, date(1998, 3, 31), 90, 135, 3, 6),
        (10, 2, 7, 2, 1, date(1998, 3, 31), 20, 20, None, None),
        (20, 1, 7, 1, 2, date(1998, 3, 2), 30, 30, 4, 4),
        (30, 1, 7, 1, 3, APRIL, 6, 6, 4, 12),
    ],
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("by_hand")
    for source, rows in SOURCE_ROWS.items():
        write_landing_file(landing_dir, source, rows)
    return str(landing_dir)


@pytest.mark.parametrize("query", EXPECTED_MART_ROWS, ids=lambda query: query.__name__)
def test_mart_matches_expected_rows(spark, source_dir, query):
    assert sorted_rows(query(spark, source_dir)) == EXPECTED_MART_ROWS[query]


def test_join_fan_out_counts_order_once_and_sums_amount_per_path(spark, tmp_path):
    same_name_nations = [
        make_extract_row(1, n_nationkey=key, n_name="Norway", n_regionkey=1)
        for key in (1, 2)
    ]
    customer_data = [(1, "Ada", 1), (2, "Ada", 1), (3, "Bo", 1), (3, "Bo", 2)]
    customers = [
        make_extract_row(1, c_custkey=key, c_name=name, c_nationkey=nation_key)
        for key, name, nation_key in customer_data
    ]
    order_data = [
        (10, 1, 100),
        (10, 2, 100),
        (10, 3, 100),
        (20, 1, 10),
        (30, 2, 20),
        (40, 3, 1),
        (50, 3, None),
    ]
    orders = [
        make_extract_row(1, o_orderkey=key, o_custkey=customer_key, o_totalprice=price)
        for key, customer_key, price in order_data
    ]
    vault = make_vault(spark, tmp_path, *MART_INPUTS)
    load_pending(
        vault,
        make_extracts(
            spark,
            {
                **SOURCE_ROWS,
                NATIONS: same_name_nations,
                CUSTOMERS: customers,
                ORDERS: orders,
            },
        ),
    )
    totals = sorted_rows(
        compute_orders_by_geo_customer(vault),
        "customer_name",
        "orders_cnt",
        "orders_amount",
    )
    assert totals == [("Ada", 3, 230), ("Bo", 3, 202)]


def test_refresh_matches_rebuild_after_staggered_extracts_and_backfill(spark, tmp_path):
    vault = make_vault(spark, tmp_path)

    def build_extracts(customer_row, order_row):
        return make_extracts(
            spark, {**SOURCE_ROWS, CUSTOMERS: [customer_row], ORDERS: [order_row]}
        )

    def refresh_and_verify():
        changes = sorted_rows(
            refresh_mart(vault), "customer_country", "customer_name", "action"
        )
        assert_same_rows(
            vault.store.read(MART_TABLE), compute_orders_by_geo_customer(vault)
        )
        return changes

    order = {"o_orderkey": 1, "o_custkey": 1, "o_orderdate": APRIL}
    load_full(
        vault,
        build_extracts(
            make_extract_row(1, c_custkey=1, c_name="Ada", c_nationkey=1),
            make_extract_row(3, **order),
        ),
    )
    rebuild_mart(vault)
    load_full(
        vault,
        build_extracts(
            make_extract_row(2, c_custkey=1, c_name="Bo", c_nationkey=1),
            make_extract_row(4, **order),
        ),
    )
    assert refresh_and_verify() == [
        ("Norway", "Ada", "delete"),
        ("Norway", "Bo", "insert"),
    ]
    backfill_keys(
        vault,
        build_extracts(
            make_extract_row(3, c_custkey=1, c_nationkey=2),
            make_extract_row(4, **order),
        ),
    )
    assert refresh_and_verify() == [("Peru", "Bo", "insert")]

    mart_location = vault.store.location(MART_TABLE)
    assert (
        refresh_mart(vault).isEmpty()
        and vault.store.location(MART_TABLE) == mart_location
    )
