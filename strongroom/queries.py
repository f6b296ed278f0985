"""Registry of built-in queries. Each takes a session and a source directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.analytics import queries as analytics
from strongroom.plans.audits import queries as audits
from strongroom.plans.loads import queries as loads
from strongroom.plans.loads import table_queries
from strongroom.plans.maintenance import queries as maintenance
from strongroom.plans.marts import queries as marts
from strongroom.plans.serving import queries as serving
from strongroom.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            table_queries,
            loads,
            maintenance,
            serving,
            marts,
            audits,
            analytics,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
