"""Test helpers for building small source tables and vaults."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strongroom.model import Model, Source, Table
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault
from strongroom.wholesale import HUB_ORDER, ORDERS, SAT_ORDER, WHOLESALE_MODEL

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)


def week_ts(week: int) -> datetime:
    """Return the timestamp of the given week's extract."""
    return datetime(1998, 4, 16, 2, tzinfo=UTC) + timedelta(weeks=week)


def md5(value: object) -> bytes:
    return hashlib.md5(str(value).encode()).digest()


def make_extract_row(week: int, **values) -> dict:
    """Build a row of a weekly extract. Its higher ``row_id`` supersedes previously built rows with the same key."""
    return {"row_id": next(_id_counter), "extract_ts": week_ts(week), **values}


def make_change_message(
    change_minute: float, arrival_minute: float | None = None, **values
) -> dict:
    """Build a change message, with times given in minutes after the week 5 extract."""
    change_ts, arrived_ts = (
        week_ts(5) + timedelta(minutes=m)
        for m in (change_minute, arrival_minute or change_minute)
    )
    return {
        "msg_id": next(_id_counter),
        "change_ts": change_ts,
        "arrived_ts": arrived_ts,
        **values,
    }


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given columns. Values missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source.landed_columns, rows))


def write_landing_file(landing_dir: Path, source: Source, rows: Iterable[dict]) -> None:
    """Append rows to a source's landing table as one Parquet file."""
    table_dir = Path(landing_dir) / f"{source.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(source.landed_columns, rows), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"{next(_id_counter):06d}.parquet")


def to_local_path(uri: str) -> Path:
    """Convert a file URI reported by Spark to a local path."""
    return Path(uri.removeprefix("file:"))


def read_landed_rows(landing_dir: str, source: Source) -> list[dict]:
    return pq.read_table(Path(landing_dir) / f"{source.name}.parquet").to_pylist()


def make_extracts(
    spark: SparkSession, rows: Mapping[Source, Iterable[dict]]
) -> Extracts:
    """Build extracts for all wholesale sources. Sources missing from ``rows`` are empty."""
    return Extracts(
        {
            source: make_source_df(spark, source, rows.get(source, []))
            for source in WHOLESALE_MODEL.sources
        }
    )


def make_vault(
    spark: SparkSession, base_dir: Path, *tables: Table, buckets: int | None = None
) -> Vault:
    """Create an empty vault with the given tables, or all wholesale tables by default."""
    return _make_vault_from_model(
        spark,
        base_dir,
        WHOLESALE_MODEL.only(*tables) if tables else WHOLESALE_MODEL,
        buckets,
    )


def make_order_vault(
    spark: SparkSession, base_dir: Path, buckets: int | None = None
) -> Vault:
    """Create an empty vault with the order hub and satellite that supports loading by date."""
    model = replace(
        WHOLESALE_MODEL.leading_to(ORDERS),
        sources=WHOLESALE_MODEL.only(HUB_ORDER, SAT_ORDER).sources,
    )
    return _make_vault_from_model(spark, base_dir, model, buckets)


def _make_vault_from_model(
    spark: SparkSession, base_dir: Path, model: Model, buckets: int | None
) -> Vault:
    root = str(base_dir / f"vault-{next(_id_counter)}")
    return Vault.create(
        spark, root, model, buckets=dict.fromkeys(model.tables, buckets)
    )
