"""Test helpers for comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strongroom.crosscheck import get_reference_sql, with_shared_ctes
from strongroom.vault import Vault

# Spark and DuckDB may differ in the last bit when casting a decimal to a double.
SIGNIFICANT_DIGITS = 15


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
        )
    return connection


def select(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the library's shared CTEs."""
    return as_tuples(
        connect_duckdb(data_dir).sql(with_shared_ctes(sql)).to_arrow_table()
    )


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as timezone-aware datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Count the occurrences of each row, with floats rounded, for order-insensitive comparison."""
    return Counter(
        tuple(
            (
                float(f"{value:.{SIGNIFICANT_DIGITS}g}")
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in as_tuples(table)
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=str)[:3]}"
    )


def assert_result_matches_sql(
    result_df: DataFrame, query: Callable, data_dir: str | Path
) -> None:
    """Assert that a result has the same schema and rows as the query's reference SQL run in DuckDB."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(get_reference_sql(query)).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str | Path
) -> None:
    assert_result_matches_sql(query(spark, str(data_dir)), query, data_dir)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return as_tuples(selected_df.orderBy(*selected_df.columns))


def assert_same_vault(actual: Vault, expected: Vault) -> None:
    for table in expected.model.tables:
        assert_same_rows(actual.read(table), expected.read(table))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unshuffled_scans(df: DataFrame) -> list[str]:
    """Return the leaf nodes of the physical plan that have no Exchange above them."""

    def collect_leaves(node) -> list[str]:
        if "Exchange" in node.nodeName():
            return []
        children = [node.children().apply(i) for i in range(node.children().size())]
        return (
            [leaf for child in children for leaf in collect_leaves(child)]
            if children
            else [node.toString()]
        )

    return collect_leaves(df._jdf.queryExecution().executedPlan().initialPlan())
