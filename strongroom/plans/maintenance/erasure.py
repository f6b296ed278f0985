"""Permanently erase personally identifiable information (PII) from all tables in a vault."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline

from strongroom.model import Satellite, to_ddl
from strongroom.operators.joins import nullify_for_keys, lookup_join
from strongroom.operators.records import drop_null_keys
from strongroom.operators.staging import key_hash
from strongroom.plans.loads.quarantine import QUARANTINE_TABLE
from strongroom.plans.marts.orders_by_geo import (
    MART_TABLE,
    MART_CHANGES_TABLE,
    MART_PATCH_TABLE,
    rebuild_mart,
)
from strongroom.session import map_concurrently
from strongroom.vault import Vault
from strongroom.wholesale import CUSTOMER_PII_COLUMNS, SAT_CUSTOMER

logger = logging.getLogger(__name__)


def erase_customers(vault: Vault, keys_df: DataFrame) -> list[str]:
    """Erase each ``c_custkey``'s name, address, phone and comment from the vault and the orders-by-geography mart.

    See `erase_attributes` for details.
    """
    retired_paths = erase_attributes(vault, SAT_CUSTOMER, keys_df, CUSTOMER_PII_COLUMNS)
    store = vault.store
    if store.exists(MART_TABLE):
        rebuild_mart(vault)
    if store.exists(MART_CHANGES_TABLE):
        store.clear(MART_CHANGES_TABLE, store.version(MART_CHANGES_TABLE).columns)
    return retired_paths + _purge_tables(
        vault,
        [
            name
            for name in (MART_TABLE, MART_CHANGES_TABLE, MART_PATCH_TABLE)
            if store.exists(name)
        ],
    )


def erase_attributes(
    vault: Vault, satellite: Satellite, keys_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Set ``columns`` to null in every version of the given business keys, and prevent them from being reloaded.

    All versions are retained, but their hashdiffs are nulled because they could be used to infer the erased values.
    The columns are also nulled in every other table that contains the key, such as withdrawn rows, slices and staged
    messages. Quarantined records for the keys lose their payload but keep their reason. The keys are recorded first,
    so later loads add no versions for them. Each table is replaced atomically; rerun the erasure if it is interrupted.

    Returns:
        The retired directories created by earlier runs. They still contain the erased values, so the erasure is
        complete only once they are deleted. Directories created by this ``vault`` instance are deleted immediately.
    """
    if not set(columns) <= set(satellite.attributes):
        raise ValueError(
            f"not all of {', '.join(columns)} are attributes of {satellite.name}"
        )
    source = vault.model.source_of(satellite)
    store = vault.store
    hash_key_expr = key_hash(source, satellite)
    erased_keys_df = vault.mark_erased(
        satellite,
        drop_null_keys(keys_df, source).select(hash_key_expr.alias(satellite.key)),
        columns,
    )

    def erase_from_table(name: str) -> bool:
        """Rewrite the table if it contains values to erase. Return True if its schema can hold such values."""
        version = store.version(name)
        df = store.read(name)
        pii_columns = [column for column in columns if column in version.columns]
        if name == QUARANTINE_TABLE:
            parsed_record = from_json("record", to_ddl(source.types_of(source.key)))
            df = df.select("*", inline(array(parsed_record)))
            join_key = hash_key_expr
            pii_columns = ["record"]
        elif pii_columns and satellite.key in version.columns:
            join_key = col(satellite.key)
            pii_columns = [*pii_columns, *version.columns.keys() & {"hashdiff"}]
        elif pii_columns and set(source.key) <= set(version.columns):
            join_key = hash_key_expr
        else:
            return False
        if _has_unerased_values(df, join_key, erased_keys_df, pii_columns):
            masked_df = nullify_for_keys(
                vault.read(satellite) if name == satellite.name else df,
                join_key,
                erased_keys_df,
                pii_columns,
            )
            store.replace(
                name,
                masked_df.select(*version.columns),
                buckets=version.buckets,
                notes=version.notes,
            )
        return True

    table_names = [name for name in store.names() if store.version(name).columns]
    # Reading the satellite also reads its withdrawn-rows table, so the two must not be replaced concurrently.
    other_tables = [name for name in table_names if name != satellite.name]
    erase_from_table(satellite.name)
    pii_tables = compress(
        other_tables, map_concurrently(vault.spark, erase_from_table, other_tables)
    )
    return _purge_tables(vault, [satellite.name, *pii_tables])


def _has_unerased_values(
    df: DataFrame, join_key: Column, erased_keys_df: DataFrame, columns: Sequence[str]
) -> bool:
    populated_keys_df = df.dropna("all", subset=list(columns)).select(
        join_key.alias(erased_keys_df.columns[0])
    )
    return not lookup_join(
        populated_keys_df, erased_keys_df, erased_keys_df.columns, "left_semi"
    ).isEmpty()


def _purge_tables(vault: Vault, table_names: Sequence[str]) -> list[str]:
    for name in table_names:
        vault.store.remove_own_retired(name)
    retired_paths = vault.store.retired_locations(table_names)
    if retired_paths:
        logger.warning(
            "erased details remain until these retired folders are removed: %s",
            ", ".join(retired_paths),
        )
    return retired_paths
