"""Reference SQL for validating query results in DuckDB.

Each statement is stored under the query's name in the ``sql`` directory next to its module. It is written
directly from the query's specification, reads views named after the source tables, and may use the
CTEs in ``shared.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def get_reference_sql(query_fn: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no exact expected result."""
    sql_path = (
        Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    )
    return with_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` statement."""
    return f"{(files(__package__) / 'shared.sql').read_text()}SELECT * FROM (\n{select_sql}\n)"
