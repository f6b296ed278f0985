"""Graph analytics: customer entity resolution and reachability."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    regexp_replace,
    translate,
    trim,
)

from strongroom.functions.hashing import to_canonical_text, hash_key, link_key
from strongroom.operators.frames import union_all
from strongroom.operators.graphs import connected_components, compute_hop_counts
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import drop_null_keys
from strongroom.sources.scratch import ScratchSpace
from strongroom.wholesale import LINE_ITEMS, PART_SUPPLIERS, ORDERS

NODE_TYPES = ("order", "customer", "part", "supplier")


def build_same_as_link(customers_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each customer to the minimum key in its connected component of accounts with shared contact details.

    ``customers_df`` must have one row per key. Phones match on their digits, and addresses match ignoring leading
    and trailing spaces and ASCII case. Each account is linked only to the minimum key with the same contact,
    so the edge count stays linear rather than quadratic even if millions of accounts share a contact.
    """
    contacts_df = scratch.keep(
        customers_df.select(
            col("c_custkey").alias("cust_key"),
            regexp_replace("c_phone", "[^0-9]", "").alias("phone"),
            translate(
                trim("c_address"), string.ascii_uppercase, string.ascii_lowercase
            ).alias("address"),
        )
    )
    explode_expr = "posexplode(array(phone, address)) AS (kind, contact)"
    exploded_df = contacts_df.selectExpr("cust_key", explode_expr).filter(
        "contact != ''"
    )
    shared_contacts_df = (
        exploded_df.groupBy("kind", "contact")
        .agg(F.min("cust_key").alias("least_key"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges_df = lookup_join(exploded_df, shared_contacts_df, ["kind", "contact"]).select(
        "cust_key", "least_key"
    )
    duplicates_df = connected_components(edges_df, scratch).toDF(
        "cust_key", "master_key"
    )

    group_sizes_df = duplicates_df.groupBy("master_key").agg(
        (count("*") + 1).alias("group_size")
    )
    master_key_expr = "coalesce(master_key, cust_key) AS master_key"
    resolved_df = contacts_df.join(duplicates_df, "cust_key", "left").selectExpr(
        "cust_key", master_key_expr
    )
    return lookup_join(
        resolved_df, group_sizes_df, ["master_key"], "left", skew_from=duplicates_df
    ).select(
        "cust_key",
        "master_key",
        expr("coalesce(group_size, 1) AS group_size"),
        link_key(
            [
                hash_key(to_canonical_text(key, "bigint"))
                for key in ("cust_key", "master_key")
            ]
        ).alias("hlk_same_as"),
    )


def find_reachable_entities(
    orders_df: DataFrame,
    lines_df: DataFrame,
    part_suppliers_df: DataFrame,
    day: date,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return every order, customer, part and supplier reachable from one day's orders, with its hop count.

    The inputs contain all rows of all extracts, since links are never end-dated.
    """
    orders_df = drop_null_keys(orders_df, ORDERS)
    lines_df = drop_null_keys(lines_df, LINE_ITEMS)
    part_suppliers_df = drop_null_keys(part_suppliers_df, PART_SUPPLIERS)

    def build_bidirectional_edges(df: DataFrame, **endpoints: str) -> DataFrame:
        src, dst = (
            f"struct({NODE_TYPES.index(kind)} AS kind, {key} AS node_key)"
            for kind, key in endpoints.items()
        )
        pairs_df = df.select(*endpoints.values()).dropna().distinct()
        directed_df = pairs_df.selectExpr(
            f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)"
        )
        return directed_df.select("node.*", "neighbour")

    edges_df = union_all(
        [
            build_bidirectional_edges(
                orders_df, order="o_orderkey", customer="o_custkey"
            ),
            build_bidirectional_edges(lines_df, order="l_orderkey", part="l_partkey"),
            build_bidirectional_edges(
                lines_df, order="l_orderkey", supplier="l_suppkey"
            ),
            build_bidirectional_edges(
                part_suppliers_df, part="ps_partkey", supplier="ps_suppkey"
            ),
        ]
    )
    start_nodes_df = orders_df.filter(col("o_orderdate") == lit(day)).selectExpr(
        f"{NODE_TYPES.index('order')} AS kind", "o_orderkey AS node_key"
    )
    node_type = get(lit(list(NODE_TYPES)), col("kind"))
    return compute_hop_counts(scratch.keep(edges_df), start_nodes_df, scratch).select(
        node_type.alias("node_type"), "node_key", "hops"
    )
