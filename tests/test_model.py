"""Tests for declaring and validating a Data Vault model."""

from dataclasses import replace

import pytest

from strongroom import Extracts, Hub, Link, Model, Satellite, Source, Vault
from strongroom.plans.loads.loader import load_pending
from strongroom.plans.loads.queries import vault_create
from strongroom.wholesale import (
    HUB_ORDER,
    HUB_PART,
    LINE_ITEMS,
    NATIONS,
    ORDER_FEED,
    ORDERS,
    PARTS,
    WHOLESALE_MODEL,
)
from tests.building import make_extract_row, make_source_df, md5
from tests.comparing import sorted_rows


def test_wholesale_vault_creates_24_tables_with_expected_schemas(spark, sample_dir):
    schemas = {}
    for table, _, column, data_type in sorted_rows(vault_create(spark, sample_dir)):
        schemas.setdefault(table, []).append(f"{column} {data_type}")
    assert [
        sum(name.startswith(prefix) for name in schemas)
        for prefix in ("hub", "lnk", "sat")
    ] == [6, 6, 12]
    metadata_columns = ["load_dts timestamp", "record_source string"]
    assert schemas["hub_customer"] == [
        "hk_customer binary",
        "cust_key bigint",
        *metadata_columns,
    ]
    assert schemas["lnk_nation_region"] == [
        "hlk_nation_region binary",
        "hk_nation binary",
        "hk_region binary",
        *metadata_columns,
    ]
    line_item_keys = [
        "hlk_lineitem binary",
        "hk_order binary",
        "hlk_part_supplier binary",
        "l_linenumber int",
    ]
    assert schemas["lnk_lineitem"] == [*line_item_keys, *metadata_columns]
    assert ", ".join(schemas["sat_part_supplier"]) == (
        "hlk_part_supplier binary, load_dts timestamp, hashdiff binary, ps_availqty int, ps_supplycost double, "
        "ps_comment string, record_source string, valid_from timestamp, valid_to timestamp, is_deleted boolean"
    )


def test_every_attribute_is_in_exactly_one_satellite():
    for source in WHOLESALE_MODEL.sources:
        satellite_attributes = [
            attribute
            for satellite in source.satellites
            for attribute in satellite.attributes
        ]
        assert sorted(
            [*satellite_attributes, *source.key, *source.references]
        ) == sorted(source.columns)


def test_keys_and_slice_paths_are_derived_from_declarations():
    assert LINE_ITEMS.key == ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
    assert NATIONS.references == ("n_regionkey",)
    assert set(WHOLESALE_MODEL.leading_to(PARTS).sources) == {ORDERS, LINE_ITEMS, PARTS}


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Link("alone", (HUB_ORDER,)), "two or more"),
        (lambda: Satellite("empty", HUB_ORDER, ()), "at least one"),
        (lambda: replace(ORDERS, tables=(HUB_PART,)), "binds no column"),
        (
            lambda: replace(
                ORDERS, tables=(Satellite("weight", HUB_ORDER, ("o_weight",)),)
            ),
            "o_weight",
        ),
        (
            lambda: replace(
                ORDERS, columns={**ORDERS.columns, "valid_to": "date", "a b": "int"}
            ),
            "valid_to, a b",
        ),
        (lambda: Model((ORDERS, ORDER_FEED)), "more than one source"),
    ],
)
def test_rejects_invalid_declarations(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()


def test_loads_custom_domain_model(spark, tmp_path):
    ship_hub = Hub("ship", "call_sign")
    port_hub = Hub("port", "port_code")
    ship_port_link = Link("ship_port", (ship_hub, port_hub))
    ship_satellite = Satellite("ship", ship_hub, ("tonnage",))
    fleet_source = Source(
        name="fleet",
        subject="ship",
        view="v_src_ship",
        columns={"sign": "string", "home": "string", "tonnage": "int"},
        entity=ship_hub,
        bindings={ship_hub: "sign", port_hub: "home"},
        tables=(ship_hub, ship_port_link, ship_satellite),
    )
    rows = [
        make_extract_row(1, sign="AB1", home="X", tonnage=5),
        make_extract_row(2, sign="AB1", home="Y", tonnage=6),
    ]
    vault = Vault.create(spark, str(tmp_path), Model((fleet_source,)))
    load_pending(
        vault, Extracts({fleet_source: make_source_df(spark, fleet_source, rows)})
    )
    assert sorted_rows(vault.current(ship_satellite), "hk_ship", "tonnage") == [
        (md5("AB1"), 6)
    ]
    assert vault.read(ship_port_link).count() == 2
