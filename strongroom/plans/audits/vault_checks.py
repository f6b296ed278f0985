"""Vault checks: referential integrity, table invariants and reconciliation with the sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from strongroom.functions.hashing import hashdiff, row_checksum
from strongroom.functions.instants import timestamp_array
from strongroom.functions.money import to_decimal
from strongroom.model import Hub, Link, Satellite, Source
from strongroom.operators.frames import (
    UP_TO_CURRENT,
    create_literal_df,
    over,
    union_all,
)
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import drop_null_keys, thinned
from strongroom.operators.staging import key_hash, recompute_hash_key
from strongroom.operators.versions import expand_to_snapshots, build_merged_history
from strongroom.plans.audits.source_checks import (
    EXTRACT_GROUP_COLUMNS,
    list_extracts,
    source_table,
)
from strongroom.session import map_concurrently
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault

LINK_ERRORS_TABLE = "err_orphan_links"
RECONCILIATION_TABLE = "audit_reconciliation"


def check_link_parents(vault: Vault) -> DataFrame:
    """Count, for each link and parent, the rows whose parent is missing or was loaded after them.

    Loads do not enforce referential integrity. Violating rows are written to an error table, with a null
    ``parent_load_dts`` where the parent is missing.
    """
    links = vault.model.tables_of_kind(Link)
    link_parent_pairs = [(link, parent) for link in links for parent in link.parents]

    def find_violations(pair: tuple[Link, Hub | Link]) -> DataFrame:
        link, parent = pair
        link_df = vault.read(link).selectExpr(
            f"{link.key} AS link_key", f"{parent.key} AS parent_key", "load_dts"
        )
        parent_df = vault.read(parent).selectExpr(
            f"{parent.key} AS parent_key", "load_dts AS parent_load_dts"
        )
        return (
            lookup_join(link_df, parent_df, ["parent_key"], "left")
            .filter("parent_load_dts IS NULL OR parent_load_dts > load_dts")
            .selectExpr(
                f"'{link.name}' AS link_name", f"'{parent.name}' AS parent_name", "*"
            )
        )

    violation_counts = (
        vault.store.replace(
            LINK_ERRORS_TABLE,
            union_all(
                map_concurrently(vault.spark, find_violations, link_parent_pairs)
            ),
        )
        .groupBy("link_name", "parent_name")
        .agg(
            expr("count_if(parent_load_dts IS NULL) AS orphan_rows"),
            expr(
                "count(DISTINCT if(parent_load_dts IS NULL, parent_key, NULL)) AS missing_parents"
            ),
            count("parent_load_dts").alias("early_rows"),
        )
    )
    link_row_counts = (
        union_all(
            vault.read(link).select(lit(link.name).alias("link_name")) for link in links
        )
        .groupBy("link_name")
        .agg(count("*").alias("link_rows"))
    )
    name_pairs = [(link.name, parent.name) for link, parent in link_parent_pairs]
    return (
        create_literal_df(
            vault.spark, {"link_name": "string", "parent_name": "string"}, name_pairs
        )
        .join(link_row_counts, "link_name", "left")
        .join(violation_counts, ["link_name", "parent_name"], "left")
        .fillna(0)
    )


def find_link_fanout(rows: DataFrame, source: Source, link: Link) -> DataFrame:
    """Find keys with multiple parents in a many-to-one link, with the latest linked parent and the current one.

    The two differ when a key reverts to an earlier parent, because that adds no row to the link.
    """
    child_column, parent_column = source.key_of(link)
    return (
        drop_null_keys(rows, source)
        .groupBy(
            col(child_column).alias("child_key"), col(parent_column).alias("parent")
        )
        .agg(
            F.min("extract_ts").alias("loaded"),
            F.max(struct("extract_ts", "row_id")).alias("last_seen"),
        )
        .groupBy("child_key")
        .agg(
            count("parent").alias("parent_count"),
            expr(
                "(max(struct(loaded, parent)) FILTER (WHERE parent IS NOT NULL)).parent AS newest_link_parent"
            ),
            max_by("parent", "last_seen").alias("current_parent"),
        )
        .filter("parent_count > 1")
        .select(lit(link.name).alias("link_name"), "*")
    )


def check_invariants(vault: Vault) -> DataFrame:
    """Count, for every table, the rows that violate constraints Parquet cannot enforce.

    ``repeated_rows`` duplicate the key of another row (in a satellite, the key and ``valid_from``).
    ``wrong_hashes`` have a hash key or hashdiff that differs from the recomputed one; erased versions have no hashdiff.
    ``unstamped_rows`` have a null key, timestamp or record source.
    """

    def count_violations(table: Hub | Link | Satellite) -> DataFrame:
        df = vault.read_by_key(table)
        erased_keys = vault.erased_keys(table)
        if erased_keys is None:
            df = df.withColumn("is_erased", lit(None))
        else:
            df = df.join(
                erased_keys.withColumn("is_erased", lit(True)), table.key, "left"
            )
        primary_key = (
            [table.key, "valid_from"] if isinstance(table, Satellite) else [table.key]
        )
        null_condition = " OR ".join(
            f"{column} IS NULL"
            for column in (*primary_key, "load_dts", "record_source")
        )
        return (
            df.groupBy(*primary_key)
            .agg(
                count("*").alias("copies"),
                count_if(~_has_valid_hash_key(table, dict(df.dtypes))).alias("wrong"),
                expr(f"count_if({null_condition}) AS unstamped"),
            )
            .selectExpr(
                f"'{table.name}' AS table_name",
                "sum(copies) AS row_count",
                "sum(copies - 1) AS repeated_rows",
                "sum(wrong) AS wrong_hashes",
                "sum(unstamped) AS unstamped_rows",
            )
        )

    return union_all(
        map_concurrently(
            vault.spark,
            count_violations,
            vault.model.tables_of_kind(Hub, Link, Satellite),
        )
    ).fillna(0)


def _has_valid_hash_key(
    table: Hub | Link | Satellite, dtypes: Mapping[str, str]
) -> Column:
    if isinstance(table, Satellite):
        is_redacted = col("is_erased").isNotNull() & col("hashdiff").isNull()
        return is_redacted | col("hashdiff").eqNullSafe(
            hashdiff({name: dtypes[name] for name in table.attributes})
        )
    return col(table.key).eqNullSafe(recompute_hash_key(table, dtypes))


def reconcile(
    vault: Vault, extracts: Extracts, control_totals: Mapping[Source, str]
) -> DataFrame:
    """Rebuild every past extract from the stored vault, compare it with the original, and write the report.

    ``stale_keys`` were deleted from the source but have no tombstone. ``differing_keys`` have changes that
    the hashdiff does not detect. ``control_totals`` maps each source to an amount column to sum on both sides.
    Rows on both sides are reduced to one checksum and that amount before the shuffle.
    """

    def reconcile_source(source: Source) -> DataFrame:
        key = source.entity.key
        amount_column = control_totals.get(source, "NULL")

        def build_measures(satellite: Satellite) -> Column:
            satellite_amount = to_decimal(
                amount_column if amount_column in satellite.attributes else "NULL"
            )
            checksum = row_checksum(satellite.attributes)
            return struct(
                checksum.alias("checksum"), satellite_amount.alias("amount")
            ).alias("content")

        versions = {
            sat.name: vault.read_by_key(sat).select(
                key, "valid_from", "is_deleted", build_measures(sat)
            )
            for sat in source.satellites
        }
        history_df = build_merged_history(versions, key).join(
            vault.read_by_key(source.entity).select(key, "load_dts"), key
        )
        active_df = history_df.filter(
            " AND ".join(f"{name}.is_deleted IS NOT TRUE" for name in versions)
        )
        vault_measures = _combine_satellite_measures(
            [col(f"{name}.content") for name in versions], "vault"
        )
        rebuilt_df = (
            expand_to_snapshots(
                active_df.withColumns(vault_measures),
                timestamp_array(extracts.times[source]),
            )
            .filter("snapshot_ts >= load_dts")
            .selectExpr(key, "snapshot_ts AS extract_ts", *vault_measures)
        )
        source_measures = _combine_satellite_measures(
            [build_measures(satellite) for satellite in source.satellites], "source"
        )
        source_df = _add_entity_hash_key(
            extracts[source].withColumns(source_measures), source
        )
        return (
            source_df.select(key, "extract_ts", *source_measures)
            .join(rebuilt_df, [key, "extract_ts"], "full")
            .groupBy(source_table(source), "extract_ts")
            .agg(
                count("in_source").alias("source_keys"),
                count("in_vault").alias("vault_keys"),
                expr("count_if(in_source IS NULL) AS stale_keys"),
                expr("count_if(in_source != in_vault) AS differing_keys"),
                F.sum("_source_amount").cast("double").alias("source_amount"),
                F.sum("_vault_amount").cast("double").alias("vault_amount"),
            )
        )

    report_df = (
        list_extracts(extracts)
        .join(
            union_all(
                map_concurrently(vault.spark, reconcile_source, vault.model.sources)
            ),
            EXTRACT_GROUP_COLUMNS,
            "left",
        )
        .fillna(0, ["source_keys", "vault_keys", "stale_keys", "differing_keys"])
    )
    return vault.store.replace(RECONCILIATION_TABLE, report_df)


def _combine_satellite_measures(
    measures: Sequence[Column], side: str
) -> dict[str, Column]:
    """Combine the measures of sibling satellites, some of which may be null, into one checksum and one amount."""
    checksums = [coalesce(measure["checksum"], lit(0)) for measure in measures]
    amounts = [measure["amount"] for measure in measures]
    return {f"in_{side}": xxhash64(*checksums), f"_{side}_amount": coalesce(*amounts)}


def _add_entity_hash_key(rows: DataFrame, source: Source) -> DataFrame:
    """Deduplicate by key and extract, and add the entity's hash key, computed once per key and forward-filled."""
    key = source.entity.key
    key_window = (source.key, ["extract_ts", *source.precedence])
    return (
        thinned(rows, source)
        .withColumn("_earlier", over("lag(extract_ts)", *key_window))
        .filter("extract_ts IS DISTINCT FROM _earlier")
        .withColumn(key, when(isnull("_earlier"), key_hash(source, source.entity)))
        .withColumn(key, over(f"first({key})", *key_window, UP_TO_CURRENT))
    )
