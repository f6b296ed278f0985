"""The main mart: order count and amount per region, country and customer, built only from the vault.

Links are never end-dated, so an order counts under every nation its customer has belonged to. Rows are
grouped by name, so customers with the same name in the same nation are merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from strongroom.functions.instants import from_micros, instant, to_micros
from strongroom.functions.money import to_decimal, round_to_whole_units
from strongroom.model import Table
from strongroom.operators.frames import union_all
from strongroom.operators.joins import selective_semi_join, lookup_join
from strongroom.operators.versions import current
from strongroom.plans.loads.runs import REPAIR, RETRACTION, Run, read_finished_runs
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore
from strongroom.vault import Vault
from strongroom.wholesale import (
    HUB_ORDER,
    LNK_CUSTOMER_NATION,
    LNK_NATION_REGION,
    LNK_ORDER_CUSTOMER,
    SAT_CUSTOMER,
    SAT_NATION,
    SAT_ORDER,
    SAT_REGION,
)

MART_TABLE = "mart_orders_by_geo_customer"
MART_CHANGES_TABLE = f"{MART_TABLE}_changes"
# Holds all groups changed since the mart's base files were written, up to MAX_PATCH_RATIO of their size.
MART_PATCH_TABLE = f"{MART_TABLE}_patch"
MAX_PATCH_RATIO = 0.1
GROUP_COLUMNS = ("region", "customer_country", "customer_name")
MEASURE_COLUMNS = ("orders_cnt", "orders_amount")
MART_INPUTS = (
    SAT_ORDER,
    HUB_ORDER,
    LNK_ORDER_CUSTOMER,
    SAT_CUSTOMER,
    LNK_CUSTOMER_NATION,
    SAT_NATION,
    LNK_NATION_REGION,
    SAT_REGION,
)


def compute_orders_by_geo_customer(vault: Vault) -> DataFrame:
    """Compute the mart from the current state of the vault."""
    order_customers = vault.read_by_key(LNK_ORDER_CUSTOMER).select(
        "hk_order", "hk_customer"
    )
    sales = _aggregate_customer_sales(
        order_customers, vault.read_by_key(HUB_ORDER), vault.read_by_key(SAT_ORDER)
    )
    return _aggregate_group_totals(
        vault, vault.current(SAT_CUSTOMER), sales, order_customers
    )


def read_mart(vault: Vault) -> DataFrame:
    """Read the stored mart as of its last rebuild or refresh, exactly as SQL queries see it."""
    return vault.spark.sql(vault.store.sql.statement(MART_TABLE))


def rebuild_mart(vault: Vault) -> DataFrame:
    """Recompute the mart from scratch, overwrite the stored table and return it."""
    load_metadata = _build_load_metadata(read_finished_runs(vault.store))
    return _overwrite_mart(
        vault.store, compute_orders_by_geo_customer(vault), load_metadata
    )


def refresh_mart(vault: Vault) -> DataFrame:
    """Incrementally refresh the stored mart, recomputing only the groups that new loads can affect.

    Returns the changed groups, each with its ``action``, and also stores them in the changes table.
    Small change sets are upserted into a patch table, which `read_mart` and SQL queries merge on read. The base
    files are rewritten only once the patch grows large, so write volume stays proportional to the changes.
    Late-arriving rows inserted by a stream are not detected: rebuild the mart if the vault is loaded by streaming.
    """
    store = vault.store
    runs = read_finished_runs(store)
    stored_mart = read_mart(vault)
    with ScratchSpace(vault.spark, "refresh") as scratch:
        since = _get_refresh_start_time(
            store.notes(MART_PATCH_TABLE) or store.notes(MART_TABLE), runs
        )
        if since is None:
            before, after = stored_mart, compute_orders_by_geo_customer(vault)
        else:
            names = scratch.keep(_find_affected_names(vault, since))
            before, after = _filter_by_names(
                stored_mart, "customer_name", names
            ), _compute_groups_for_names(vault, names, scratch)
        changes = store.replace(MART_CHANGES_TABLE, _diff_mart_rows(before, after))

    if changes.isEmpty():
        return changes
    patch_bytes = sum(
        store.size(name)
        for name in (MART_PATCH_TABLE, MART_CHANGES_TABLE)
        if store.exists(name)
    )
    if patch_bytes <= MAX_PATCH_RATIO * store.size(MART_TABLE):
        _write_patch(store, changes, _build_load_metadata(runs))
    else:
        merged = (
            _apply_changes(stored_mart, changes)
            .filter("action IS DISTINCT FROM 'delete'")
            .drop("action")
        )
        _overwrite_mart(store, merged, _build_load_metadata(runs))
    return changes


def _aggregate_customer_sales(
    order_customers: DataFrame, order_hub: DataFrame, order_versions: DataFrame
) -> DataFrame:
    """Aggregate ``n_orders`` and ``amount`` per customer. All steps but the last reuse the bucketing by order key.

    An order linked to several customers can reach one group through two customers with the same name, and must
    count only once there. Such orders are therefore kept in separate rows, with the order key in ``shared_order``.
    """
    amounts = (
        current(order_versions, "hk_order")
        .groupBy("hk_order")
        .agg(F.sum(to_decimal("o_totalprice")).alias("amount"))
    )
    customer_counts = order_customers.groupBy("hk_order").agg(
        count("*").alias("n_buyers")
    )
    orders = amounts.join(order_hub, "hk_order", "left_semi").join(
        customer_counts, "hk_order"
    )
    return (
        lookup_join(order_customers, orders, ["hk_order"])
        .groupBy(
            "hk_customer",
            expr("if(n_buyers > 1, hk_order, NULL)").alias("shared_order"),
        )
        .agg(count("*").alias("n_orders"), F.sum("amount").alias("amount"))
    )


def _aggregate_group_totals(
    vault: Vault, customers: DataFrame, sales: DataFrame, order_customers: DataFrame
) -> DataFrame:
    """Aggregate sales per group. When joins fan out, amounts are summed per join path but orders count only once."""
    nations = vault.current(SAT_NATION).selectExpr(
        "hk_nation", "n_name AS customer_country"
    )
    nation_regions = vault.read(LNK_NATION_REGION).select("hk_nation", "hk_region")
    regions = vault.current(SAT_REGION).selectExpr("hk_region", "r_name AS region")
    geography = (
        lookup_join(nation_regions, regions, ["hk_region"])
        .join(nations, "hk_nation")
        .drop("hk_region")
    )
    customer_nations = vault.read_by_key(LNK_CUSTOMER_NATION).select(
        "hk_customer", "hk_nation"
    )
    named_customers = customer_nations.join(
        customers.selectExpr("hk_customer", "c_name AS customer_name"), "hk_customer"
    )
    groups = lookup_join(
        named_customers, geography, ["hk_nation"], skew_from=customer_nations
    ).select("hk_customer", *GROUP_COLUMNS)
    return (
        lookup_join(sales, groups, ["hk_customer"], skew_from=order_customers)
        .groupBy(
            *GROUP_COLUMNS,
            "shared_order",
            expr("if(shared_order IS NULL, hk_customer, NULL)").alias("sole_buyer"),
        )
        .agg(F.max("n_orders").alias("n_orders"), F.sum("amount").alias("amount"))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            expr("sum(if(shared_order IS NULL, n_orders, 1))").alias("orders_cnt"),
            round_to_whole_units(F.sum("amount")).alias("orders_amount"),
        )
    )


def _compute_groups_for_names(
    vault: Vault, names: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the mart rows for the given customer names, filtering out other orders' versions before the sort."""
    customers = scratch.keep(
        _filter_by_names(
            vault.current(SAT_CUSTOMER).select("hk_customer", "c_name"), "c_name", names
        )
    )
    links = vault.read(LNK_ORDER_CUSTOMER).select("hk_order", "hk_customer")
    order_customers = scratch.keep(
        selective_semi_join(links, customers.select("hk_customer"))
    )
    order_keys = scratch.keep(order_customers.select("hk_order").distinct())
    order_hub, order_versions = (
        selective_semi_join(vault.read_by_key(table), order_keys)
        for table in (HUB_ORDER, SAT_ORDER)
    )
    return _aggregate_group_totals(
        vault,
        customers,
        _aggregate_customer_sales(order_customers, order_hub, order_versions),
        order_customers,
    )


def _overwrite_mart(
    store: TableStore, df: DataFrame, metadata: Mapping[str, int]
) -> DataFrame:
    """Overwrite the mart, clearing the patch just before the new files are published.

    A failure between the two steps leaves the mart in its pre-patch state with matching metadata, and the next
    refresh resumes from there. A stale patch is never applied to new files.
    """

    def clear_patch(written_df: DataFrame) -> None:
        if store.exists(MART_PATCH_TABLE) and store.has_files(MART_PATCH_TABLE):
            store.clear(MART_PATCH_TABLE, store.version(MART_PATCH_TABLE).columns)

    return store.replace(MART_TABLE, df, notes=metadata, verify=clear_patch)


def _write_patch(
    store: TableStore, changes: DataFrame, metadata: Mapping[str, int]
) -> None:
    columns = ", ".join([*GROUP_COLUMNS, *MEASURE_COLUMNS])
    join_condition = " AND ".join(
        f"m.{column} <=> p.{column}" for column in GROUP_COLUMNS
    )
    unchanged_sql = f"SELECT {columns} FROM ${MART_TABLE} m LEFT ANTI JOIN ${MART_PATCH_TABLE} p ON {join_condition}"
    store.create(MART_PATCH_TABLE, dict(changes.dtypes))
    store.sql.define(
        {
            MART_TABLE: f"{unchanged_sql} UNION ALL SELECT {columns} FROM ${MART_PATCH_TABLE} WHERE action != 'delete'"
        }
    )
    store.replace(
        MART_PATCH_TABLE,
        _apply_changes(store.read(MART_PATCH_TABLE), changes).hint("rebalance"),
        notes=metadata,
    )


def _apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``df``, matching on the group columns."""
    join_condition = [
        df[column].eqNullSafe(changes[column]) for column in GROUP_COLUMNS
    ]
    return union_all([df.join(changes, join_condition, "left_anti"), changes])


def _build_load_metadata(runs: Sequence[Run]) -> dict[str, int]:
    """Build the table metadata that records which loads the mart includes."""
    return (
        {"runs": len(runs), "load_micros": max(to_micros(run.load_ts) for run in runs)}
        if runs
        else {}
    )


def _get_refresh_start_time(
    metadata: Mapping[str, int], runs: Sequence[Run]
) -> datetime | None:
    """Return the load time from which vault rows may be missing from the mart, or None if any row may have changed."""
    new_runs = runs[metadata.get("runs", 0) :]
    if not metadata or any(run.kind in (REPAIR, RETRACTION) for run in new_runs):
        return None
    # An abandoned run is not logged, but its rows are later than the mart's high-water mark.
    return min(
        [from_micros(metadata["load_micros"] + 1), *(run.first_ts for run in new_runs)]
    )


def _find_affected_names(vault: Vault, since: datetime) -> DataFrame:
    """Return all past and current names of customers with new customer, order or geography rows in the vault."""

    def get_changed_keys(key: str, *tables: Table) -> DataFrame:
        return union_all(
            vault.read(table).filter(col("load_dts") >= instant(since)).select(key)
            for table in tables
        )

    def get_linked_keys(link: Table, keys: DataFrame, target_key: str) -> DataFrame:
        key_pairs = vault.read(link).select(*keys.columns, target_key)
        return selective_semi_join(key_pairs, keys.distinct()).select(target_key)

    region_keys = get_changed_keys("hk_region", SAT_REGION)
    linked_nation_keys = get_linked_keys(LNK_NATION_REGION, region_keys, "hk_nation")
    nation_keys = get_changed_keys("hk_nation", SAT_NATION, LNK_NATION_REGION).union(
        linked_nation_keys
    )
    order_keys = get_changed_keys("hk_order", SAT_ORDER, HUB_ORDER)
    customer_keys = union_all(
        [
            get_changed_keys(
                "hk_customer", SAT_CUSTOMER, LNK_CUSTOMER_NATION, LNK_ORDER_CUSTOMER
            ),
            get_linked_keys(LNK_CUSTOMER_NATION, nation_keys, "hk_customer"),
            get_linked_keys(LNK_ORDER_CUSTOMER, order_keys, "hk_customer"),
        ]
    )
    versions = vault.read_by_key(SAT_CUSTOMER).join(
        customer_keys.distinct(), "hk_customer", "left_semi"
    )
    return versions.select(_null_safe_name_key("c_name")).distinct()


def _filter_by_names(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    return lookup_join(
        df.select("*", _null_safe_name_key(column)), names, ["name_key"], "left_semi"
    ).drop("name_key")


def _null_safe_name_key(column: str) -> Column:
    """Build a null-safe join key from a name column."""
    return expr(f"coalesce('=' || {column}, '') AS name_key")


def _diff_mart_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = union_all(
        df.select(*GROUP_COLUMNS, struct(*MEASURE_COLUMNS).alias(side))
        for side, df in {"old": before, "new": after}.items()
    )
    return (
        combined.groupBy(*GROUP_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *GROUP_COLUMNS,
            "new.*",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        )
    )
