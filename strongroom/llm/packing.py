"""Pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so `plan_layouts` only needs the length histogram. Pieces are then
ranked globally by length, and each piece's sequence is computed from its rank. Packing covers the whole
dataset and is independent of partitioning.

Ties in length are broken by document id and piece number. Duplicate rows and rows with a null id each get
their own slot. Empty input produces no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from strongroom.llm.columns import row_struct
from strongroom.llm.packing_plan import PackingLayout, plan_layouts
from strongroom.llm.ranking import with_global_rank
from strongroom.llm.storage import Workspace
from strongroom.operators.frames import create_literal_df

SLOT_SCHEMA = dict.fromkeys(
    [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "per_sequence",
    ],
    "bigint",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, *, groups: int = 400, small_share: float = 1 / 8
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Args:
        pieces: rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
            `tokenize_into_pieces`. Other columns are passed through.
        groups: number of size classes that large lengths are rounded up to. Rounding wastes about one in every
            ``2 * groups`` sequences for each large piece that a sequence holds.
        small_share: pieces up to this fraction of the capacity are not rounded and are used to fill gaps.
    """
    if groups < 1 or not 0 <= small_share < 1:
        raise ValueError(
            "packing needs a group or more, and a small share from 0 up to 1"
        )
    with Workspace(pieces.sparkSession, "packing") as workspace:
        items = workspace.keep(
            pieces.select(row_struct(), col("length").cast("long"), "doc_id", "piece")
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(items.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        ranked = with_global_rank(items, ["length", "doc_id", "piece"])

    layouts = plan_layouts(
        histogram, capacity, groups, small=int(small_share * capacity)
    )
    # Safe to broadcast: each length and group adds at most a few layouts, so the settings bound the plan size
    # regardless of corpus size.
    slots = broadcast(
        create_literal_df(pieces.sparkSession, SLOT_SCHEMA, _iter_slot_ranges(layouts))
    )
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *[col("row")[name].alias(name) for name in passthrough_columns],
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces.

    A sequence never has more pieces than tokens, so each collected list is small.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _iter_slot_ranges(layouts: Sequence[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range assigned to each length in each layout, as rows matching ``SLOT_SCHEMA``."""
    slots, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in sorted(layout.lengths.items(), reverse=True):
            slots.append(
                (length, sequence_id, offset, per_sequence, layout.count * per_sequence)
            )
            offset += length * per_sequence
        sequence_id += layout.count
    rank = 0
    for length, sequence_id, offset, per_sequence, count in sorted(slots):
        yield length, rank, rank + count, sequence_id, offset, per_sequence
        rank += count
