"""Serving views over the vault: current and as-of records, point-in-time tables, dimensions and bridges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col

from strongroom.functions.hashing import to_canonical_text, link_key
from strongroom.functions.instants import timestamp_array
from strongroom.model import Hub, KeyMap, Satellite
from strongroom.operators.joins import lookup_join
from strongroom.operators.versions import (
    get_versions_as_of,
    expand_to_snapshots,
    build_merged_history,
)
from strongroom.vault import Vault
from strongroom.wholesale import (
    HUB_CUSTOMER,
    LNK_LINEITEM,
    LNK_ORDER_CUSTOMER,
    LNK_PART_SUPPLIER,
    SAT_CUSTOMER,
    SAT_CUSTOMER_BALANCE,
    SAT_NATION,
    SAT_REGION,
)


def entity_rows(
    vault: Vault,
    keys: Hub | KeyMap,
    satellites: Sequence[Satellite],
    moment: datetime | None = None,
) -> DataFrame:
    """Return the business keys and satellite attributes of each active entity, currently or as of ``moment``.

    ``valid_from`` is the time of the latest change across the satellites. Tables with the same bucketing
    are joined without a shuffle.
    """

    def get_effective_versions(satellite: Satellite) -> DataFrame:
        versions = (
            vault.current(satellite)
            if moment is None
            else get_versions_as_of(vault.read_by_key(satellite), keys.key, moment)
        )
        return versions.selectExpr(
            keys.key, *satellite.attributes, f"valid_from AS {satellite.name}_from"
        )

    valid_from_columns = [f"{satellite.name}_from" for satellite in satellites]
    joined = _read_business_keys(vault, keys)
    for satellite in satellites:
        joined = joined.join(get_effective_versions(satellite), keys.key)
    return joined.withColumn("valid_from", array_max(array(*valid_from_columns))).drop(
        *valid_from_columns
    )


def build_customer_profile(
    vault: Vault, customer_effectivity: DataFrame, nation_effectivity: DataFrame
) -> DataFrame:
    """Build one denormalized current row per customer, including the current nation and region names.

    Links do not record which relationship is current, so that is read from their effectivity tables.
    """
    geo_df = customer_effectivity.filter("is_current").select(
        "hk_customer", "hk_nation"
    )
    geo_df = lookup_join(
        geo_df, vault.current(SAT_NATION).select("hk_nation", "n_name"), ["hk_nation"]
    )
    geo_df = lookup_join(
        geo_df,
        nation_effectivity.filter("is_current").select("hk_nation", "hk_region"),
        ["hk_nation"],
        "left",
    )
    geo_df = lookup_join(
        geo_df,
        vault.current(SAT_REGION).select("hk_region", "r_name"),
        ["hk_region"],
        "left",
    )
    return (
        entity_rows(vault, HUB_CUSTOMER, (SAT_CUSTOMER, SAT_CUSTOMER_BALANCE))
        .withColumnRenamed("valid_from", "changed_ts")
        .join(geo_df, "hk_customer", "left")
        .drop("hk_customer", "hk_nation", "hk_region")
    )


def build_pit_table(
    vault: Vault,
    satellites_by_column: Mapping[str, Satellite],
    snapshots: Sequence[datetime],
) -> DataFrame:
    """Build a point-in-time (PIT) table with each satellite's effective ``valid_from`` per key and snapshot.

    A key appears in every snapshot from its first version onward. The table lets as-of queries use
    equi-joins instead of range joins. ``satellites_by_column`` maps each output column to its satellite;
    all satellites must share the same key.
    """
    (key,) = {satellite.key for satellite in satellites_by_column.values()}
    history = build_merged_history(
        {
            column: vault.read_by_key(satellite).select(key, "valid_from")
            for column, satellite in satellites_by_column.items()
        },
        key,
    )
    return expand_to_snapshots(history, timestamp_array(snapshots)).selectExpr(
        key,
        "snapshot_ts",
        *(f"{column}.valid_from AS {column}" for column in satellites_by_column),
    )


def dimension(vault: Vault, hub: Hub, satellites: Sequence[Satellite]) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per interval in which none of the hub's satellites changed.

    The surrogate key ``<subject>_sk`` hashes the hub key and the interval start, so it is stable across
    rebuilds without a global sequence. Intervals in which the entity was deleted are excluded.
    """
    history = build_merged_history(
        {
            sat.name: vault.read_by_key(sat).select(
                hub.key, "valid_from", "is_deleted", *sat.attributes
            )
            for sat in satellites
        },
        hub.key,
    )
    return (
        history.filter(
            " AND ".join(
                f"{satellite.name}.is_deleted IS NOT TRUE" for satellite in satellites
            )
        )
        .join(_read_business_keys(vault, hub), hub.key)
        .select(
            hub.business_key,
            "valid_from",
            "valid_to",
            link_key(
                [col(hub.key)], [to_canonical_text("valid_from", "timestamp")]
            ).alias(f"{hub.subject}_sk"),
            *(
                f"{satellite.name}.{attribute}"
                for satellite in satellites
                for attribute in satellite.attributes
            ),
            "is_current",
        )
    )


def build_order_line_bridge(vault: Vault) -> DataFrame:
    """Build a bridge table from each order line to the hash keys of its order, customers, part and supplier.

    ``complete_from`` is the latest load timestamp of the three joined links.
    """
    line_items = vault.read(LNK_LINEITEM).selectExpr(
        "hlk_lineitem", "hk_order", "hlk_part_supplier", "load_dts AS line_dts"
    )
    order_customers = vault.read(LNK_ORDER_CUSTOMER).selectExpr(
        "hk_order", "hk_customer", "load_dts AS buyer_dts"
    )
    part_suppliers = (
        vault.read(LNK_PART_SUPPLIER)
        .drop("record_source")
        .withColumnRenamed("load_dts", "offer_dts")
    )
    joined = lookup_join(line_items, part_suppliers, ["hlk_part_supplier"]).drop(
        "hlk_part_supplier"
    )
    return lookup_join(
        joined, order_customers, ["hk_order"], skew_from=line_items
    ).selectExpr(
        "hlk_lineitem",
        "hk_customer",
        "hk_order",
        "hk_part",
        "hk_supplier",
        "greatest(line_dts, buyer_dts, offer_dts) AS complete_from",
    )


def _read_business_keys(vault: Vault, keys: Hub | KeyMap) -> DataFrame:
    return vault.read_by_key(keys).drop("load_dts", "record_source")
