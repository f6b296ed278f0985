"""Data Vault model definitions: tables, the sources that populate them and the rules for slicing those sources."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar

# Audit columns and the intermediate columns used by the loaders.
RESERVED_COLUMNS = frozenset(
    "load_dts record_source hashdiff valid_from valid_to is_deleted now before previous first_seen version".split()
)


@dataclass(frozen=True)
class Hub:
    """A hub table, with one row per distinct business key."""

    subject: str
    business_key: str
    time: ClassVar[str] = "load_dts"

    @property
    def name(self) -> str:
        return f"hub_{self.subject}"

    @property
    def key(self) -> str:
        return f"hk_{self.subject}"


@dataclass(frozen=True)
class Link:
    """A link table, with one row per distinct relationship between hubs or other links.

    ``dependents`` are dependent child keys: source columns, such as a line number, that distinguish rows
    with the same parents. In a many-to-one link, ``driving`` is the parent with only a few rows per key,
    such as the order in an order-to-customer link. The link is then co-bucketed with that hub and its satellites.
    """

    subject: str
    parents: tuple[Hub | Link, ...]
    dependents: tuple[str, ...] = ()
    driving: Hub | None = None
    time: ClassVar[str] = "load_dts"

    def __post_init__(self) -> None:
        if len({parent.key for parent in self.parents}) < max(2, len(self.parents)):
            raise ValueError(f"{self.name} needs two or more different parents")
        if self.driving not in (None, *self.parents):
            raise ValueError(f"{self.name} can be driven only by one of its parents")

    @property
    def name(self) -> str:
        return f"lnk_{self.subject}"

    @property
    def key(self) -> str:
        return f"hlk_{self.subject}"


@dataclass(frozen=True)
class Satellite:
    """A satellite table, with one row per version of a set of hub or link attributes.

    The attributes are hashed in the order given. ``staged_as`` is the name of that hashdiff column in
    the staging view, which is shared by all satellites of a source.
    """

    subject: str
    parent: Hub | Link
    attributes: tuple[str, ...]
    staged_as: str = "hashdiff"
    time: ClassVar[str] = "valid_from"

    def __post_init__(self) -> None:
        if not self.attributes:
            raise ValueError(f"{self.name} needs at least one attribute")

    @property
    def name(self) -> str:
        return f"sat_{self.subject}"

    @property
    def key(self) -> str:
        return self.parent.key


@dataclass(frozen=True)
class KeyMap:
    """A table that maps each hash key of a link to its business keys.

    A link may reference parents that are never loaded into their hubs, so the business keys cannot
    always be recovered from the hubs.
    """

    parent: Link
    time: ClassVar[str] = "load_dts"

    @property
    def name(self) -> str:
        return f"key_{self.parent.subject}"

    @property
    def key(self) -> str:
        return self.parent.key


KeyTable = Hub | Link | KeyMap
Table = KeyTable | Satellite


def bucket_key(table: Table) -> str:
    """Return a table's bucketing column: the driving hub's hash key if it has one, otherwise its own."""
    return table.driving.key if isinstance(table, Link) and table.driving else table.key


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Envelope:
    """The metadata columns that an ingestion method adds before the business columns."""

    record_id: str
    time: str
    extras: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> dict[str, str]:
        return {self.record_id: "bigint", self.time: "timestamp", **self.extras}


EXTRACT = Envelope("row_id", "extract_ts")
FEED = Envelope(
    "msg_id", "change_ts", {"arrived_ts": "timestamp", "deleted": "boolean"}
)


@dataclass(frozen=True)
class Source:
    """A landing table and the vault tables that it populates. Sources are compared by name only.

    Attributes:
        subject: used to name the source's slice (``src_<subject>``).
        view: the name of its staging view.
        columns: the business columns and their types, in table order. Doubles are treated as amounts
            with two decimal places; use a decimal type for higher precision.
        entity: the hub or link that each row describes.
        bindings: maps each referenced hub to the column that holds its business key.
        tie_break: sort order for rows with the same key and timestamp; the first row is kept. Defaults
            to the highest record id.
    """

    name: str
    subject: str = field(compare=False)
    view: str = field(compare=False)
    columns: Mapping[str, str] = field(compare=False, repr=False)
    entity: Hub | Link = field(compare=False, repr=False)
    bindings: Mapping[Hub, str] = field(compare=False, repr=False)
    tables: tuple[Table, ...] = field(compare=False, repr=False)
    envelope: Envelope = field(default=EXTRACT, compare=False, repr=False)
    tie_break: tuple[str, ...] = field(default=(), compare=False, repr=False)

    def __post_init__(self) -> None:
        reserved = RESERVED_COLUMNS | self.envelope.columns.keys()
        invalid = [
            name
            for name in self.columns
            if name in reserved or not re.fullmatch("[a-z][a-z0-9_]*", name)
        ]
        if invalid:
            raise ValueError(
                f"{self.name} must rename {', '.join(invalid)}: reserved, or no lower-case SQL name"
            )
        for table in (self.entity, *self.tables):
            attributes = table.attributes if isinstance(table, Satellite) else ()
            missing = [
                column
                for column in (*self.key_of(table), *attributes)
                if column not in self.columns
            ]
            if missing:
                raise ValueError(
                    f"{self.name} cannot feed {table.name}: it has no column {', '.join(missing)}"
                )

    def key_of(self, table: Table) -> tuple[str, ...]:
        """Return the source columns that make up a table's hash key."""
        if isinstance(table, Hub):
            if table not in self.bindings:
                raise ValueError(f"{self.name} binds no column to {table.name}")
            return (self.bindings[table],)
        if isinstance(table, Link):
            return (
                *(column for parent in table.parents for column in self.key_of(parent)),
                *table.dependents,
            )
        return self.key_of(table.parent)

    def types_of(self, columns: Iterable[str]) -> dict[str, str]:
        """Map the given business columns to their types."""
        return {column: self.columns[column] for column in columns}

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns."""
        return self.key_of(self.entity)

    @property
    def references(self) -> tuple[str, ...]:
        """Foreign key columns: those outside the natural key that reference a hub."""
        return tuple(
            column for column in self.bindings.values() if column not in self.key
        )

    @property
    def values(self) -> tuple[str, ...]:
        """All columns outside the natural key."""
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def satellites(self) -> tuple[Satellite, ...]:
        return tuple(table for table in self.tables if isinstance(table, Satellite))

    @property
    def attributes(self) -> tuple[str, ...]:
        """The distinct columns stored in this source's satellites, in declaration order."""
        return tuple(
            dict.fromkeys(
                name for satellite in self.satellites for name in satellite.attributes
            )
        )

    @property
    def is_feed(self) -> bool:
        """Whether rows are individually timestamped CDC events rather than batch extract records."""
        return self.envelope == FEED

    @property
    def precedence(self) -> tuple[str, ...]:
        return self.tie_break or (f"{self.envelope.record_id} DESC",)

    @property
    def landed_columns(self) -> dict[str, str]:
        return {**self.envelope.columns, **self.columns}

    @property
    def slice_name(self) -> str:
        return f"src_{self.subject}"

    def layout_of(self, table: Table) -> dict[str, str]:
        """Return the schema of a vault table populated by this source, in storage order."""
        if isinstance(table, Satellite):
            return satellite_schema(table, self.columns)
        if isinstance(table, Hub):
            payload = {table.business_key: self.columns[self.bindings[table]]}
        elif isinstance(table, Link):
            payload = {
                **{parent.key: "binary" for parent in table.parents},
                **self.types_of(table.dependents),
            }
        else:
            payload = self.types_of(self.key_of(table))
        return {
            table.key: "binary",
            **payload,
            "load_dts": "timestamp",
            "record_source": "string",
        }


def satellite_schema(
    satellite: Satellite, column_types: Mapping[str, str]
) -> dict[str, str]:
    """Return a satellite's schema in storage order, given the types of its attributes."""
    return {
        satellite.key: "binary",
        "load_dts": "timestamp",
        "hashdiff": "binary",
        **{attribute: column_types[attribute] for attribute in satellite.attributes},
        "record_source": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_deleted": "boolean",
    }


@dataclass(frozen=True)
class Step:
    """A slicing step: semi-join ``target`` to the selected rows of ``origin`` on the key of ``via``."""

    origin: Source
    target: Source
    via: Hub | Link


@dataclass(frozen=True)
class Model:
    """A complete Data Vault model.

    A slice starts from the transactions in ``slice_root`` with a given date in ``slice_column``, and
    follows ``steps`` to related sources. A model without these settings can only be loaded in full.
    """

    sources: tuple[Source, ...]
    slice_root: Source | None = None
    slice_column: str | None = None
    steps: tuple[Step, ...] = ()

    def __post_init__(self) -> None:
        names = [table.name for table in self.tables]
        duplicates = sorted({name for name in names if names.count(name) > 1})
        if duplicates:
            raise ValueError(f"more than one source feeds {', '.join(duplicates)}")

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(table for source in self.sources for table in source.tables)

    def tables_of_kind(self, *table_types: type) -> tuple[Table, ...]:
        """Return the tables of the given types, such as ``Hub`` and ``Link``."""
        return tuple(table for table in self.tables if isinstance(table, table_types))

    def source_of(self, table: Table) -> Source:
        """Return the source that populates a table."""
        for source in self.sources:
            if table in source.tables:
                return source
        raise ValueError(f"no source feeds {table.name}")

    def only(self, *tables: Table) -> Model:
        """Return a model with only the given tables. A new satellite or key map uses its parent's source."""
        tables_by_source: dict[Source, list[Table]] = {}
        for table in tables:
            inherits_source = table not in self.tables and isinstance(
                table, Satellite | KeyMap
            )
            tables_by_source.setdefault(
                self.source_of(table.parent if inherits_source else table), []
            ).append(table)
        return Model(
            tuple(
                replace(source, tables=tuple(targets))
                for source, targets in tables_by_source.items()
            )
        )

    def leading_to(self, target: Source) -> Model:
        """Return the model pruned to ``target`` and the upstream sources that its slice depends on."""
        required = {target}
        while (
            upstream := {step.origin for step in self.steps if step.target in required}
            - required
        ):
            required |= upstream
        return replace(
            self,
            sources=tuple(source for source in self.sources if source in required),
            steps=tuple(step for step in self.steps if step.target in required),
        )
