"""Tests that a refresh changing few groups of a large mart writes only those groups. Customer data is synthetic."""

import shutil

import pytest

from strongroom.plans.loads.loader import load_full
from strongroom.plans.maintenance.erasure import erase_customers
from strongroom.plans.marts.orders_by_geo import (
    MART_TABLE,
    MART_INPUTS,
    MART_PATCH_TABLE,
    compute_orders_by_geo_customer,
    read_mart,
    rebuild_mart,
    refresh_mart,
)
from strongroom.vault import Vault
from strongroom.wholesale import CUSTOMERS, NATIONS, ORDERS, REGIONS
from tests.building import (
    make_extract_row,
    make_extracts,
    make_source_df,
    to_local_path,
    make_vault,
)
from tests.comparing import assert_same_rows

KEYS = range(8000)


def load_customer_names(vault, week, names_by_key, orders=()):
    rows_by_source = {
        REGIONS: [make_extract_row(week, r_regionkey=1, r_name="North")],
        NATIONS: [
            make_extract_row(week, n_nationkey=1, n_name="Norway", n_regionkey=1)
        ],
        CUSTOMERS: [
            make_extract_row(week, c_custkey=key, c_name=name, c_nationkey=1)
            for key, name in names_by_key.items()
        ],
        ORDERS: [
            make_extract_row(week, o_orderkey=key, o_custkey=key, o_totalprice=key)
            for key in orders
        ],
    }
    load_full(vault, make_extracts(vault.spark, rows_by_source))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    vault = make_vault(spark, tmp_path_factory.mktemp("patched"), *MART_INPUTS)
    load_customer_names(vault, 1, {key: f"Person {key}" for key in KEYS}, orders=KEYS)
    rebuild_mart(vault)
    load_customer_names(vault, 2, {1: "Ada", 2: None})
    assert (
        refresh_mart(vault).count() == vault.store.read(MART_PATCH_TABLE).count() == 4
    )
    return vault


@pytest.fixture
def patched(spark, original, tmp_path):
    """A vault whose mart has a patch for two renamed customers."""
    return Vault(
        spark,
        str(shutil.copytree(to_local_path(original.store.root), tmp_path / "vault")),
        original.model,
    )


def test_small_refresh_patches_mart_and_large_refresh_rewrites_it(spark, patched):
    mart_location = patched.store.location(MART_TABLE)
    reader_session = spark.newSession()
    patched.publish("patched_mart")
    load_customer_names(patched, 3, {2: "Person 2", 3: "Ada"})
    assert refresh_mart(patched).count() == 4 and refresh_mart(patched).isEmpty()
    assert patched.store.location(MART_TABLE) == mart_location
    assert_same_rows(
        reader_session.table(f"patched_mart.{MART_TABLE}"),
        compute_orders_by_geo_customer(patched),
    )

    load_customer_names(patched, 4, {key: f"Account {key}" for key in KEYS[3::2]})
    refresh_mart(patched)
    assert not patched.store.has_files(MART_PATCH_TABLE)
    assert_same_rows(
        patched.store.read(MART_TABLE), compute_orders_by_geo_customer(patched)
    )
    assert_same_rows(
        reader_session.table(f"patched_mart.{MART_TABLE}"),
        patched.store.read(MART_TABLE),
    )


def test_refresh_recovers_from_rebuild_interrupted_after_clearing_patch(
    patched, monkeypatch
):
    original_clear = patched.store.clear

    def clear_and_raise(*args):
        original_clear(*args)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(patched.store, "clear", clear_and_raise)
        rebuild_mart(patched)
    assert read_mart(patched).count() == len(KEYS)
    assert refresh_mart(patched).count() == 4
    assert_same_rows(read_mart(patched), compute_orders_by_geo_customer(patched))


def test_erasure_removes_customer_name_from_patch(spark, patched):
    patch_location = patched.store.location(MART_PATCH_TABLE)
    locations_to_remove = erase_customers(
        patched,
        make_source_df(spark, CUSTOMERS, [make_extract_row(2, c_custkey=1)]).select(
            "c_custkey"
        ),
    )
    assert patch_location in locations_to_remove and not patched.store.has_files(
        MART_PATCH_TABLE
    )
    assert read_mart(patched).filter("customer_name = 'Ada'").isEmpty()
