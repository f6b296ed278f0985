"""Tests for the hashing, money and timestamp column functions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from strongroom.functions import instants
from strongroom.functions.hashing import (
    hashdiff_input,
    hash_key,
    link_key,
    row_checksum,
)
from strongroom.functions.money import to_decimal, to_amount, round_to_whole_units
from tests.building import make_arrow_table, md5
from tests.comparing import as_tuples


def evaluate(spark, column, **inputs):
    """Evaluate a column expression on a single row whose input columns are given as (type, value) pairs."""
    column_types = {
        "unused": "int",
        **{name: data_type for name, (data_type, _) in inputs.items()},
    }
    df = spark.createDataFrame(
        make_arrow_table(
            column_types, [{name: value for name, (_, value) in inputs.items()}]
        )
    )
    return as_tuples(df.select(column))[0][0]


def test_hub_and_link_keys_match_known_hashes(spark):
    hk1, hk2, hk3 = (hash_key(lit(str(number))) for number in (1, 2, 3))
    inner_link_key = link_key([hk2, hk3])
    keys = [
        hk1,
        hash_key(lit("Ünï")),
        inner_link_key,
        link_key([hk3, hk2]),
        link_key([hk1, inner_link_key], [lit("4")]),
    ]
    assert evaluate(spark, array(*map(F.hex, keys))) == [
        "C4CA4238A0B923820DCC509A6F75849B",
        md5("Ünï").hex().upper(),
        "457078A0B6C1012F7CF615E73D00E9BF",
        "6C0552095FF55CA0FC73193698083B26",
        "DD1BFFF2A1B4B5C66127C58AA9F4A0E7",
    ]


def test_link_key_is_null_when_any_component_is_null(spark):
    valid_key = hash_key(lit("1"))
    null_string = lit(None).cast("string")
    keys = array(
        link_key([valid_key, hash_key(null_string)]),
        link_key([valid_key, valid_key], [null_string]),
    )
    assert evaluate(spark, keys) == [None, None]


@pytest.mark.parametrize(
    ("kind", "value", "text"),
    [
        ("double", 12345678.9, "12345678.90"),
        ("double", -9999999999999.99, "-9999999999999.99"),
        ("double", -0.0, "0.00"),
        ("double", None, ""),
        ("date", date(998, 1, 2), "0998-01-02"),
        ("string", " a|B\t", " a|B\t"),
        ("timestamp", datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC), "1000000"),
    ],
)
def test_hashdiff_input_serialization(spark, kind, value, text):
    column = hashdiff_input({"a": kind, "b": "int"})
    assert evaluate(spark, column, a=(kind, value), b=("int", None)) == f"{text}|"


def test_row_checksum_distinguishes_rows_with_colliding_hashdiffs(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("x|", ""), ("x", "|")]
    df = spark.createDataFrame(
        make_arrow_table(
            {"a": "string", "b": "string"}, [{"a": a, "b": b} for a, b in pairs]
        )
    )
    assert df.select(row_checksum(["a", "b"])).distinct().count() == len(pairs)


@pytest.mark.parametrize("sign", [1, -1])
def test_decimal_sums_are_exact_and_round_half_away_from_zero(spark, sign):
    cents_df = spark.range(250, numPartitions=7).select(
        lit(sign * 0.01).alias("amount")
    )
    assert (
        cents_df.agg(round_to_whole_units(F.sum(to_decimal("amount")))).first()[0]
        == sign * 3
    )


@pytest.mark.parametrize(
    ("number", "amount"),
    [
        (0.125, 0.13),
        (-0.125, -0.13),
        (1e13, None),
        (float("nan"), None),
        (float("-inf"), None),
    ],
)
def test_to_amount(spark, number, amount):
    assert evaluate(spark, to_amount("x"), x=("double", number)) == amount


@pytest.mark.parametrize(
    "text",
    ["1998-04-05 02:30:00.5", "1969-12-31 23:59:59.999999", "9999-12-31 00:00:00"],
)
def test_timestamp_functions_use_utc(spark, text):
    ts = datetime.fromisoformat(text).replace(tzinfo=UTC)
    result_struct = struct(
        instants.format_utc("t").alias("text"),
        instants.utc_date("t").alias("day"),
        instants.period_start("t", timedelta(hours=1)).alias("hour"),
        instants.instant(ts.replace(tzinfo=None)).alias("literal"),
    )
    assert evaluate(spark, result_struct, t=("timestamp", ts)) == {
        "text": text[:19],
        "day": ts.date(),
        "hour": ts.replace(minute=0, second=0, microsecond=0),
        "literal": ts,
    }
