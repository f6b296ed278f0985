"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Instead, texts are split into overlapping
fragments so that identical strings fall in fragments with the same anchor. Fragments from many anchors are
batched into a block, a task sorts the block's suffixes in two stages, and adjacent suffixes with a long common
prefix identify the repeats. Hashes are only used to partition the fragments; matching compares actual bytes.

Identical fragments are counted before the shuffle and sorted once, so a large group of duplicates costs no
more than two copies. A passage that appears in many different contexts can still skew a single anchor. That
anchor's fragments are then reprocessed with the whole string as the anchor, which fully redistributes them.

Every row is a separate document, with or without an id, so identical rows count as duplicates of each other.
Null text is treated as empty, texts shorter than ``length`` are unchanged, and empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from strongroom.llm.batches import (
    Batches,
    find_equal_runs,
    flat_map,
    merge_spans,
    uncovered_slices,
    split_batches,
)
from strongroom.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, let, text_bytes
from strongroom.llm.repeats import find_candidate_windows
from strongroom.llm.storage import Workspace, materialize
from strongroom.llm.suffix_array import build_lcp_array, build_suffix_array
from strongroom.operators.frames import union_all
from strongroom.operators.joins import lookup_join

BLOCK_BYTES = 1 << 18


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, *, crowd_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs elsewhere.

    All occurrences are removed, including the first. They may overlap or fall within the same document, but
    never cross a document boundary.

    Args:
        crowd_bytes: the skew threshold, as the maximum number of bytes a task sorts together for one anchor.
            Sorting needs about 80 times this much memory. It does not affect the result.

    Returns:
        Each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end``, and the
        remaining bytes as ``kept``. A span boundary can split a multibyte character, so use
        ``make_valid_utf8`` to convert ``kept`` to text.
    """
    if length < 1:
        raise ValueError("a repeated string needs a length of one byte or more")
    texts_df = docs.select(*document_key(), col("doc_id").cast("long"), text_bytes())
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        starts_df = _find_repeated_starts(
            texts_df.drop("doc_id"),
            length,
            min(64, (length + 2) // 3),
            crowd_bytes,
            workspace,
        )
        spans = collect_set(
            array("start", col("start") + col("count") + length - 1)
        ).alias("spans")
        spans_df = materialize(
            starts_df.groupBy(DOCUMENT_KEY_COLUMNS).agg(spans), "repeats"
        )

    def remove_spans(
        doc_id: int | None, text: bytes, spans: list | None
    ) -> Iterator[tuple]:
        removed_spans = merge_spans(spans or [])
        yield doc_id, len(text), removed_spans, b"".join(
            text[part] for part in uncovered_slices(removed_spans, len(text))
        )

    texts_with_spans_df = texts_df.join(spans_df, DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return flat_map(texts_with_spans_df, remove_spans, schema)


def _find_repeated_starts(
    texts_df: DataFrame,
    length: int,
    seed_length: int,
    crowd_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return runs of offsets at which a repeated string begins, as the text's key columns, ``start`` and ``count``."""
    key_columns = [name for name in texts_df.columns if name != "text"]
    fragments_df = workspace.keep(
        find_candidate_windows(
            texts_df, lambda text: np.frombuffer(text, np.uint8), length, seed_length
        )
        .select(
            *key_columns,
            inline(let(col("text"), lambda text: _extract_fragments(text, length))),
        )
        .withColumn("fragment", unhex(sha2("text", 256)))
    )
    distinct_fragments_df = workspace.keep(
        fragments_df.groupBy("anchor", "fragment", "text").agg(
            count("*").alias("copies")
        )
    )
    anchor_sizes_df = distinct_fragments_df.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("size")
    )
    skewed_anchors_df = workspace.keep(
        anchor_sizes_df.filter(
            (col("size") > crowd_bytes) & lit(seed_length < length)
        ).select("anchor")
    )

    if skewed_anchors_df.isEmpty():
        repeats_df = _search_blocks(distinct_fragments_df, length)
    else:
        skewed_fragments_df = workspace.keep(
            lookup_join(
                distinct_fragments_df, skewed_anchors_df, ["anchor"], "left_semi"
            )
        )
        skewed_repeats_df = _find_repeated_starts(
            skewed_fragments_df.selectExpr("fragment AS parent", "text"),
            length,
            length,
            crowd_bytes,
            workspace,
        )
        full_range_exprs = ("0 AS start", f"length(text) - {length - 1} AS count")
        duplicate_fragments_df = skewed_fragments_df.filter("copies > 1").selectExpr(
            "fragment", *full_range_exprs
        )
        unskewed_repeats_df = _search_blocks(
            lookup_join(
                distinct_fragments_df, skewed_anchors_df, ["anchor"], "left_anti"
            ),
            length,
        )
        repeats_df = union_all(
            [
                unskewed_repeats_df,
                skewed_repeats_df.withColumnRenamed("parent", "fragment"),
                duplicate_fragments_df,
            ]
        )
    offsets_df = fragments_df.select(*key_columns, "fragment", "offset")
    return lookup_join(offsets_df, workspace.keep(repeats_df), ["fragment"]).selectExpr(
        *key_columns, "offset + start AS start", "count"
    )


def _extract_fragments(text: Column, length: int) -> Column:
    def build_fragment(candidate: Column) -> Column:
        fragment_text = substring(
            text, candidate["start"] + 1, candidate["count"] + length - 1
        )
        return struct(
            candidate["anchor"].alias("anchor"),
            candidate["start"].alias("offset"),
            fragment_text.alias("text"),
        )

    return transform("suspects", build_fragment)


def _search_blocks(distinct_fragments_df: DataFrame, length: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        return (
            _find_repeats_in_block(block, length)
            for block in _rebatch_by_anchor(batches)
        )

    partitioned_df = distinct_fragments_df.repartition("anchor").sortWithinPartitions(
        "anchor"
    )
    return partitioned_df.mapInArrow(
        search_partition, "fragment binary, start int, count int"
    )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Regroup fragments into blocks that never split an anchor. The input must be sorted by anchor."""
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches(batches, BLOCK_BYTES):
        block = pa.concat_batches([*buffered, batch])
        last_anchor_start = find_equal_runs(block["anchor"].to_numpy())[0][-1]
        if last_anchor_start:
            yield block.slice(0, last_anchor_start)
        buffered = [block.slice(last_anchor_start)]
    yield from buffered


def _find_repeats_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of offsets at which a repeated string begins, for each fragment in a block.

    Each suffix is weighted by its fragment's copy count, or by zero if its first ``length`` bytes extend past
    the end of the fragment.
    """
    texts = block["text"].to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    fragment_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets)
    )
    weights = np.where(
        np.arange(len(data)) + length <= offsets[fragment_indices + 1],
        block["copies"].to_numpy()[fragment_indices],
        0,
    )

    suffixes = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data, suffixes, length) < length)
    occurrences = np.add.reduceat(weights[suffixes], group_starts)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffixes] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(data))
    )

    labels = np.where(is_repeated & (weights > 0), fragment_indices, -1)
    starts, counts = find_equal_runs(labels)
    starts, counts = starts[labels[starts] >= 0], counts[labels[starts] >= 0]
    return pa.record_batch(
        {
            "fragment": block["fragment"].take(fragment_indices[starts]),
            "start": pa.array(starts - offsets[fragment_indices[starts]], pa.int32()),
            "count": pa.array(counts, pa.int32()),
        }
    )
