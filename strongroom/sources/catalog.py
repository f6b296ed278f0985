"""Expose stored tables to Spark SQL by name.

Each table is registered as a catalog view that reads Parquet directories by path. Every query therefore
lists the files again, and no session caches a stale listing. The view is replaced whenever the table's
location changes.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from string import Template
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from strongroom.sources.tables import TableStore

VIEWS_PATH = "_views"
SCHEMA_PATH = "_schema"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_relation_sql(location: str) -> str:
    """Return the SQL table reference for a Parquet file or directory."""
    return f"parquet.`{location.replace('`', '``')}`"


def empty_select_sql(columns: Mapping[str, str]) -> str:
    """Build a SELECT statement that has the given columns and returns no rows."""
    return f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in columns.items())} WHERE false"


class SqlCatalog:
    """SQL catalog of a store's tables and views. View definitions and the schema name are persisted in the store."""

    def __init__(self, store: TableStore):
        self._store = store
        self._announced: dict[str, str] = {}
        self._defining = threading.RLock()

    @property
    def schema(self) -> str | None:
        """The schema in which the store is published, if any."""
        return self._store.notes(SCHEMA_PATH).get("name")

    @property
    def views(self) -> Mapping[str, str]:
        with self._defining:
            return self._store.notes(VIEWS_PATH)

    def names(self) -> list[str]:
        """Return the sorted names of all views and of all tables that have columns."""
        store = self._store
        return sorted(
            {
                *self.views,
                *(name for name in store.names() if store.version(name).columns),
            }
        )

    def define(self, views: Mapping[str, str]) -> None:
        """Create or replace views. A view shadows any table with the same name.

        In a view's SQL, ``$name`` expands to that table's stored rows plus a ``_file`` column with the file
        name. Use ``$$`` for a literal dollar sign.
        """
        with self._defining:
            existing_views = self.views
            if not views.items() <= existing_views.items():
                self._store.set_notes(VIEWS_PATH, {**existing_views, **views})
        if schema := self.schema:
            for name in views:
                self._announce(schema, name)

    def statement(self, name: str) -> str:
        """Return SQL that any session can run to read the current version of a table or view."""
        template = Template(
            self.views.get(name) or f"SELECT * EXCEPT (_file) FROM ${name}"
        )
        return template.substitute(
            {
                table: f"({self._stored_sql(table)})"
                for table in template.get_identifiers()
            }
        )

    def publish(self, schema: str) -> None:
        """Register all tables and views in a schema, creating it if needed. Later writes keep them in sync."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", schema):
            raise ValueError(f"{schema!r} is not a plain schema name")
        if self.schema not in (None, schema):
            raise ValueError(
                f"{self._store.root} is already published as {self.schema}"
            )
        # Dropping a schema deletes its location, so give it a dedicated empty directory.
        schema_location = to_sql_literal(f"{self._store.root}/_sql")
        self._store.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location}"
        )
        if self.schema is None:
            self._store.set_notes(SCHEMA_PATH, {"name": schema})
        self._announced.clear()
        for name in self.names():
            self._announce(schema, name)

    def follow(self, table: str) -> None:
        """Refresh the published views that depend on a table."""
        if (schema := self.schema) and self._store.version(table).columns:
            dependent_views = [
                name
                for name, sql in self.views.items()
                if table in Template(sql).get_identifiers()
            ]
            for name in {table, *dependent_views}:
                self._announce(schema, name)

    def _announce(self, schema: str, name: str) -> None:
        statement = self.statement(name)
        # An in-memory catalog is lost when its application exits. If the schema is missing, skip the view
        # so that loads keep working until the vault is republished.
        if self._announced.get(
            name
        ) != statement and self._store.spark.catalog.databaseExists(schema):
            self._store.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{name} AS {statement}"
            )
            self._announced[name] = statement

    def _stored_sql(self, table: str) -> str:
        columns = self._store.version(table).columns
        select_clause = f"SELECT {', '.join(columns)}, _metadata.file_name AS _file"
        scans = [
            f"{select_clause} FROM {parquet_relation_sql(location)}"
            for location in self._store.filled_locations(table)
        ]
        return " UNION ALL ".join(scans) or empty_select_sql(
            {**columns, "_file": "string"}
        )
