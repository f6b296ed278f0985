"""Column expressions for text and spans that use only built-in functions and scale near-linearly with text length.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from strongroom.functions.arrays import powers_of_two_below

# Words are delimited by ASCII whitespace only, since Spark's \S matches every other character.
WORD_PATTERN = r"\S+"
# A term is a sequence of letters, digits and combining marks.
TERM_PATTERN = r"[\p{LD}\p{M}]+"

# Names of the columns returned by `document_key`.
DOCUMENT_KEY_COLUMNS = ["id", "version"]


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes, aliased as ``text``."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return non-null key columns that distinguish documents, even those with a null or duplicate ID.

    When sorting by this key, null IDs come last and a hash of the text breaks ties.
    """
    non_null_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [non_null_id.alias("id"), F.hash(text_or_empty()).alias("version")]


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Referenced in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so that Spark does not inline them into downstream filters and lambdas."""
    return inline(
        F.array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_slice(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``. Inside a lambda, the built-in ``slice`` would copy the whole array."""
    return transform(
        index_range(least(end, size(values)) - start),
        lambda offset: values[start + offset],
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array."""
    return _scan(numbers, lambda current, previous: current + previous)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, since appending element by element takes quadratic time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    return let(
        values,
        lambda array: aggregate(powers_of_two_below(size(array)), array, scan_step),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match. The pattern must not match the empty string."""

    def to_spans(match_values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_values))
        ends = cumulative_sums(
            zip_with(gaps, match_values, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            match_values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(match_values) > 0, spans).otherwise(F.array())

    return let(matches(text, pattern), to_spans)


def replace_spans(text: Column, edits: Column) -> Column:
    """Apply an array of edits to a text. Each edit is a struct of ``start``, ``end`` and ``replacement``.

    Overlapping edits are merged and use the replacement of the earliest edit, with ties going to the longest.
    """
    sorted_edits = sort_array(
        transform(
            edits,
            lambda edit: struct(
                edit["start"].alias("start"),
                (-edit["end"]).alias("tie"),
                edit.alias("edit"),
            ),
        )
    )["edit"]

    def apply_edits(
        characters: Column, bound_edits: Column, bound_max_ends: Column
    ) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(array_slice(characters, start, end), "")

        def build_segment(edit: Column, i: Column) -> Column:
            prev_end = coalesce(get(bound_max_ends, i - 1), lit(0))
            return when(
                edit["start"] >= prev_end,
                concat(substring(prev_end, edit["start"]), edit["replacement"]),
            )

        suffix = substring(element_at(bound_max_ends, -1), size(characters))
        return concat(array_join(transform(bound_edits, build_segment), ""), suffix)

    max_ends = _scan(sorted_edits["end"], greatest)
    bindings = struct(
        split(text, "").alias("characters"),
        sorted_edits.alias("steps"),
        max_ends.alias("reached"),
    )
    edited_text = let(
        bindings,
        lambda bound: apply_edits(
            bound["characters"], bound["steps"], bound["reached"]
        ),
    )
    return when(size(edits) > 0, edited_text).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns. Unpack with ``row.*``."""
    return struct("*").alias("row")
