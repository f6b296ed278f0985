"""Hash keys and hashdiffs, computed as 16-byte MD5 digests of UTF-8 text.

Text is hashed as is, with no trimming, case folding or entity type prefix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, md5, unhex

from strongroom.functions.money import DECIMAL_TYPE

SEPARATOR = "|"


def canonical_text_sql(column: str, data_type: str) -> str:
    """Return the SQL equivalent of `to_canonical_text`."""
    if data_type == "double":
        column = f"CAST({column} AS {DECIMAL_TYPE})"
    elif data_type == "timestamp":
        column = f"unix_micros({column})"
    return f"CAST({column} AS STRING)"


def to_canonical_text(column: str, data_type: str) -> Column:
    """Cast a column to text independent of session settings: ISO dates, two-decimal doubles, epoch microseconds."""
    return expr(canonical_text_sql(column, data_type))


def hash_key(text: Column) -> Column:
    """Compute a hub's hash key from its business key text. Returns null for null input."""
    return unhex(md5(text))


def link_key(parents: Sequence[Column], dependents: Sequence[Column] = ()) -> Column:
    """Compute a link's hash key from its parent hash keys and the text of its dependent child keys.

    Parent keys are encoded as uppercase hex and their order matters. Returns null if any input is null.
    """
    first, *rest = [*map(F.hex, parents), *dependents]
    separator = lit(SEPARATOR)
    return hash_key(
        concat(first, *(token for part in rest for token in (separator, part)))
    )


def hashdiff_input(attributes: Mapping[str, str]) -> Column:
    """Build the hashdiff input string from a mapping of attribute names to data types.

    Nulls are encoded as empty strings and the separator is not escaped, so distinct rows can
    produce the same string.
    """
    return expr(_hashdiff_input_sql(attributes))


def _hashdiff_input_sql(attributes: Mapping[str, str]) -> str:
    parts = ", ".join(
        f"coalesce({canonical_text_sql(name, data_type)}, '')"
        for name, data_type in attributes.items()
    )
    return f"concat_ws('{SEPARATOR}', {parts})"


def row_checksum(columns: Sequence[str]) -> Column:
    """Compute a fast 64-bit row hash that, unlike a hashdiff, has no null or separator ambiguity."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    return expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def hashdiff(attributes: Mapping[str, str]) -> Column:
    """Compute the hashdiff used to detect attribute changes. The result is never null."""
    return expr(hashdiff_sql(attributes))


def hash_key_sql(text: str) -> str:
    """Return the SQL equivalent of `hash_key`, for use in persistent views."""
    return f"unhex(md5({text}))"


def link_key_sql(parents: Sequence[str], dependents: Sequence[str] = ()) -> str:
    """Return the SQL equivalent of `link_key`."""
    parts = f", '{SEPARATOR}', ".join(
        [*(f"hex({parent})" for parent in parents), *dependents]
    )
    return hash_key_sql(f"concat({parts})")


def hashdiff_sql(attributes: Mapping[str, str]) -> str:
    """Return the SQL equivalent of `hashdiff`."""
    return hash_key_sql(_hashdiff_input_sql(attributes))
