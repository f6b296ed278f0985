"""Check that every query with reference SQL returns exactly the same result as DuckDB.

Each query runs twice: on the sample tables, and on edge-case tables with the physical plans used for large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strongroom.crosscheck import get_reference_sql
from strongroom.queries import discover_queries
from tests.comparing import assert_query_matches_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, sample_dir, odd_dir):
    """Yield a future per selected comparison. They run concurrently because each one leaves most cores idle."""
    datasets = {"sample": (spark, sample_dir), "odd": (spark_at_scale, odd_dir)}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name, tables):
        session, data_dir = datasets[tables]
        assert_query_matches_sql(session, QUERIES[name], data_dir)

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
