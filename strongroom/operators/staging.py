"""Staging: add hash keys and hashdiffs to source rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from strongroom.functions.hashing import (
    to_canonical_text,
    hash_key,
    hash_key_sql,
    hashdiff_sql,
    link_key,
    link_key_sql,
    canonical_text_sql,
)
from strongroom.model import Hub, KeyMap, KeyTable, Link, Source, Table


def key_hash(source: Source, table: Table) -> Column:
    """Compute a table's hash key from a source's business keys. The result is null if any business key is null."""
    return expr(_key_hash_sql(source, table))


def _key_hash_sql(source: Source, table: Table) -> str:
    if isinstance(table, Hub):
        column = source.bindings[table]
        return hash_key_sql(canonical_text_sql(column, source.columns[column]))
    if isinstance(table, Link):
        parent_keys = [_key_hash_sql(source, parent) for parent in table.parents]
        return link_key_sql(
            parent_keys,
            [
                canonical_text_sql(column, source.columns[column])
                for column in table.dependents
            ],
        )
    return _key_hash_sql(source, table.parent)


def _key_payload_sql(source: Source, table: KeyTable) -> dict[str, str]:
    """Map each column that a hub, link or key map stores alongside its hash key to its SQL expression."""
    if isinstance(table, Hub):
        return {table.business_key: source.bindings[table]}
    if isinstance(table, Link):
        parent_keys = {
            parent.key: _key_hash_sql(source, parent) for parent in table.parents
        }
        return {**parent_keys, **{column: column for column in table.dependents}}
    return {column: column for column in source.key_of(table)}


def recompute_hash_key(table: Hub | Link, column_types: Mapping[str, str]) -> Column:
    """Recompute the hash key of a hub or link from its other stored columns."""
    if isinstance(table, Hub):
        return hash_key(
            to_canonical_text(table.business_key, column_types[table.business_key])
        )
    parent_keys = [col(parent.key) for parent in table.parents]
    return link_key(
        parent_keys,
        [
            to_canonical_text(column, column_types[column])
            for column in table.dependents
        ],
    )


def key_payload(source: Source, table: KeyTable) -> list[Column]:
    """Derive the columns that a hub, link or key map stores alongside its hash key from a source's business keys."""
    return [
        expr(f"{sql} AS {name}")
        for name, sql in _key_payload_sql(source, table).items()
    ]


def select_key_columns(
    rows: DataFrame, source: Source, table: KeyTable, *extra_cols: Column | str
) -> DataFrame:
    """Project source rows to the key columns of a hub, link or key map, followed by ``extra_cols``."""
    payload_df = rows.select(*key_payload(source, table), *extra_cols)
    hash_key_col = (
        key_hash(source, table)
        if isinstance(table, KeyMap)
        else recompute_hash_key(table, source.layout_of(table))
    )
    return payload_df.select(hash_key_col.alias(table.key), "*")


def stage_rows(rows: DataFrame, source: Source) -> DataFrame:
    """Project every source row, without filtering, to its envelope columns, keys, attributes and hashdiffs."""
    return rows.selectExpr(*stage_select_exprs(source))


def stage_select_exprs(source: Source) -> list[str]:
    """Build the SQL select list that stages a source."""
    entity = source.entity
    entity_key = {entity.key: _key_hash_sql(source, entity)}
    payload = _key_payload_sql(source, entity)
    key_exprs = (
        {**entity_key, **payload}
        if isinstance(entity, Hub)
        else {**payload, **entity_key}
    )
    key_exprs |= {
        hub.key: _key_hash_sql(source, hub)
        for hub, name in source.bindings.items()
        if name in source.references
    }
    return [
        *source.envelope.columns,
        *(f"{sql} AS {name}" for name, sql in key_exprs.items()),
        *source.attributes,
        *(
            f"{hashdiff_sql(source.types_of(sat.attributes))} AS {sat.staged_as}"
            for sat in source.satellites
        ),
    ]


def publish_stage(rows: DataFrame, source: Source) -> DataFrame:
    """Stage rows and register them as a temporary view under the source's view name."""
    staged_df = stage_rows(rows, source)
    staged_df.createOrReplaceTempView(source.view)
    return staged_df
