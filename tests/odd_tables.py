"""Generate small random source tables with a high rate of edge cases.

All names, phone numbers and texts are synthetic. Values are drawn from small pools to produce duplicate keys,
values that revert to earlier ones, name collisions, timestamp ties and orphaned foreign keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from strongroom.model import Source
from strongroom.wholesale import (
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_ITEMS,
    NATIONS,
    PART_SUPPLIERS,
    ORDER_FEED,
    ORDERS,
    PARTS,
    REGIONS,
    SUPPLIERS,
)
from tests.building import make_arrow_table, write_landing_file, week_ts

KEY_RANGES = {
    "regionkey": 4,
    "nationkey": 7,
    "custkey": 24,
    "suppkey": 6,
    "partkey": 7,
    "orderkey": 70,
    "linenumber": 2,
}
ENTITY_COUNTS = {
    REGIONS: 8,
    NATIONS: 14,
    CUSTOMERS: 36,
    SUPPLIERS: 12,
    PARTS: 12,
    PART_SUPPLIERS: 70,
    ORDERS: 90,
    LINE_ITEMS: 170,
}
VALUE_POOLS = {
    "string": ["", "", "a", "a|", "|a", "A ", "café", "café", "'q'\t\n"],
    "double": [0.0, 0.05, 0.25, 0.5, -0.5, 1.0, 73.0, -1234.56, 12345678.9],
    "int": [0, 1, -3],
    "date": [date(1998, 4, 22)] * 3
    + [date(1998, 1, 31), date(1998, 4, 23), date(1998, 4, 29), date(1998, 6, 1)],
    "c_phone": [f"{prefix}{number}" for prefix in ("", "+(") for number in range(20)]
    + ["", "n/a"],
    "c_address": [
        f"{prefix}{number}" for prefix in ("dock ", " DOCK ") for number in range(20)
    ]
    + ["", " ", "É"],
    "c_acctbal": [0.0, -0.01, 5.0, 5.0, 9999999999999.99],
}
# Unlike extracts, plain database tables may contain extra decimal places and values that are not valid amounts.
EDGE_CASE_AMOUNTS = [0.125, -2.675, 1e13, float("nan"), float("inf")]
PLAIN_COLUMNS = {
    REGIONS: "r_regionkey r_name",
    NATIONS: "n_nationkey n_name n_regionkey",
    CUSTOMERS: "c_custkey c_name c_nationkey c_acctbal c_mktsegment",
    SUPPLIERS: "s_suppkey s_name s_nationkey s_acctbal",
    PARTS: "p_partkey p_name p_brand p_type p_size p_retailprice",
    ORDERS: "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
    LINE_ITEMS: " ".join(list(LINE_ITEMS.columns)[:11]),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for source in ENTITY_COUNTS:
        write_landing_file(output_dir, source, _generate_extracts(rng, source))
    for source in PLAIN_COLUMNS:
        _write_plain_table(output_dir, rng, source)
    for feed in (CUSTOMER_FEED, ORDER_FEED):
        write_landing_file(output_dir, feed, _generate_messages(rng, feed))

    load_date = date(1998, 4, 22)
    one_hour = timedelta(hours=1)
    runs = [
        (4, week_ts(0), None),
        (1, week_ts(1), load_date),
        (3, week_ts(5) + one_hour, None),
        (2, week_ts(3) + one_hour, load_date),
    ]
    runs += [
        (5, week_ts(3) + one_hour, load_date + timedelta(1)),
        (6, week_ts(3) + one_hour, load_date),
    ]
    schema = {
        "run_id": "bigint",
        "load_ts": "timestamp",
        "load_date": "date",
        "src_name": "string",
    }
    rows = [dict(zip(schema, (*run, "erp"), strict=True)) for run in runs]
    pq.write_table(make_arrow_table(schema, rows), output_dir / "load_runs.parquet")


def _random_value(rng: random.Random, source: Source, column: str):
    key_range = KEY_RANGES.get(column.partition("_")[2])
    if rng.random() < (0.04 if key_range else 0.15):
        return None
    if key_range:
        return 1 if rng.random() < 0.15 else rng.randrange(key_range)
    return rng.choice(VALUE_POOLS.get(column) or VALUE_POOLS[source.columns[column]])


def _random_row(rng: random.Random, source: Source) -> dict:
    return {column: _random_value(rng, source, column) for column in source.columns}


def _mutate_row(rng: random.Random, source: Source, row: dict) -> dict:
    """Return a copy of the row with one value resampled, or with a change that its hashdiff cannot detect."""
    stable_columns = source.satellites[0].attributes
    last_two_columns = stable_columns[-2:]
    if rng.random() < 0.3 and all(
        source.columns[column] == "string" for column in last_two_columns
    ):
        return row | dict(
            zip(
                last_two_columns,
                rng.choice([("a|", ""), ("a", "|"), ("a|", None)]),
                strict=True,
            )
        )
    column = rng.choice(source.values)
    return row | {column: _random_value(rng, source, column)}


def _generate_extracts(rng: random.Random, source: Source) -> list[dict]:
    # Not all tables are extracted on the same schedule.
    extract_times = [week_ts(week) for week in range(1, 6)]
    if source in (NATIONS, PARTS):
        extract_times = [
            extract_ts - timedelta(hours=3, microseconds=1)
            for extract_ts in extract_times[1:]
        ]
    elif source == PART_SUPPLIERS:
        extract_times = extract_times[:4]
    entities = [_random_row(rng, source) for _ in range(ENTITY_COUNTS[source])]
    rows = []
    for extract_ts in extract_times:
        entities = [
            _mutate_row(rng, source, row) if rng.random() < 0.5 else row
            for row in entities
        ]
        rows += [
            row | {"extract_ts": extract_ts} for row in entities if rng.random() < 0.85
        ]
    if source in (ORDERS, LINE_ITEMS):
        # Add an extract with no valid rows.
        rows.append(
            entities[0]
            | {source.key[0]: None, "extract_ts": week_ts(2) + timedelta(days=1)}
        )
    return _assign_ids_and_duplicate(rng, rows, "row_id")


def _generate_messages(rng: random.Random, feed: Source) -> list[dict]:
    latest_by_key, rows = {}, []
    for _ in range(500):
        new_row = _random_row(rng, feed)
        key = new_row[feed.key[0]]
        row = latest_by_key.setdefault(key, new_row)
        latest_by_key[key] = _mutate_row(rng, feed, row) if rng.random() < 0.8 else row
        # Some messages predate the latest extracts or have exactly the same timestamp.
        change_ts = week_ts(rng.choice([4, 5, 5, 6, 7])) + timedelta(
            minutes=rng.choice([0, 1, 2, 3, 9, 10, 25, 1319])
        )
        arrived_ts = change_ts + timedelta(
            seconds=rng.choice([0, 0, 1.5, -2, 60, 600, 600.001, 90_000])
        )
        deleted = rng.choice([True, None, False, False, False])
        rows.append(
            latest_by_key[key]
            | {"change_ts": change_ts, "arrived_ts": arrived_ts, "deleted": deleted}
        )
    return _assign_ids_and_duplicate(rng, rows, "msg_id")


def _assign_ids_and_duplicate(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign unique IDs in random order, duplicate some of the rows and shuffle the result."""
    rows_with_ids = [
        row | {id_column: n}
        for row, n in zip(rows, rng.sample(range(len(rows)), len(rows)), strict=True)
    ]
    rows_with_ids += rng.choices(rows_with_ids, k=len(rows) // 10) + [
        rows_with_ids[0]
    ] * (len(rows) // 3)
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _write_plain_table(output_dir: Path, rng: random.Random, source: Source) -> None:
    column_types = source.types_of(PLAIN_COLUMNS[source].split())
    rows = [_random_row(rng, source) for _ in range(3 * ENTITY_COUNTS[source])]
    rows = [row for row in rows if row[source.key[0]] is not None]
    if source == LINE_ITEMS:
        rows += [_mutate_row(rng, source, row) for row in rows[:100]]
    else:
        rows = list({row[source.key[0]]: row for row in rows}.values())
    for row in rows:
        for column, dtype in column_types.items():
            if dtype == "double" and rng.random() < 0.2:
                row[column] = rng.choice(EDGE_CASE_AMOUNTS)
            elif dtype == "date" and row[column]:
                row[column] = datetime.combine(row[column], datetime.max.time())
    schema = {
        column: "timestamp_ntz" if dtype == "date" else dtype
        for column, dtype in column_types.items()
    }
    schema |= {
        column: "int"
        for column in column_types
        if column.endswith(("nationkey", "regionkey"))
    }
    pq.write_table(
        make_arrow_table(schema, rows), output_dir / f"{source.subject}.parquet"
    )
