"""Quarantine table for rejected source rows and their rejection reasons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, to_json

from strongroom.model import Source
from strongroom.operators.frames import union_all
from strongroom.operators.records import get_null_key_rows
from strongroom.sources.tables import TableStore

QUARANTINE_TABLE = "dv_quarantine"
QUARANTINE_COLUMNS = {
    "source_table": "string",
    "record_id": "bigint",
    "source_ts": "timestamp",
    "reason": "string",
    "record": "string",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def to_quarantine_records(df: DataFrame, source: Source, reason: Column) -> DataFrame:
    """Convert rows to the quarantine schema, serializing each full record as JSON."""
    return df.select(
        lit(source.name),
        source.envelope.record_id,
        source.envelope.time,
        reason,
        to_json(expr(f"struct({', '.join(source.landed_columns)})"), _JSON_OPTIONS),
    ).toDF(*QUARANTINE_COLUMNS)


def get_null_key_rejections(df: DataFrame, source: Source) -> DataFrame:
    """Return quarantine records for rows with a null in their natural key, listing the null columns in the reason."""
    null_columns = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in source.key
    )
    return to_quarantine_records(
        get_null_key_rows(df, source),
        source,
        expr(f"'null key: ' || concat_ws(', ', {null_columns})"),
    )


def write_quarantine(store: TableStore, rejected_dfs: Iterable[DataFrame]) -> None:
    """Append rejected rows to the quarantine table, deduplicating redelivered or reloaded rows."""
    store.create(QUARANTINE_TABLE, QUARANTINE_COLUMNS)
    df = union_all(rejected_dfs).distinct()
    if store.has_files(QUARANTINE_TABLE):
        df = df.join(
            store.read(QUARANTINE_TABLE), ["source_table", "record"], "left_anti"
        )
    store.append(QUARANTINE_TABLE, df)


def quarantine_keyless(store: TableStore, frames: Mapping[Source, DataFrame]) -> None:
    """Quarantine the null-key rows of multiple sources in a single write."""
    write_quarantine(
        store, (get_null_key_rejections(df, source) for source, df in frames.items())
    )
