"""Deduplicate long word sequences using a compacted De Bruijn graph, keeping the first occurrence.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last k - 1, so a
text is a walk through the graph. Edges that cannot repeat are filtered out. A node is a junction if its visits
do not all share the same incoming and outgoing edges. Joining the junctions back to the visits splits the walks
into nonbranching paths of any length in a single step (cf. Minkin et al., "TwoPaCo", 2017). Wherever one edge
of such a path occurs, the whole path occurs. Each path's words are then read from the source text and compared
with its first occurrence by SHA-256, so a node hash collision can only shorten a path.

Nodes and paths are pre-aggregated before the shuffle, and the joins salt hot keys.

Occurrences are ordered by ``doc_id`` and then by start position. Rows with a null id sort last, and different
texts that share an id are ordered by checksum. Duplicate rows count as one document and get the same result.
A null text has no words, and empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, struct, transform

from strongroom.llm.batches import (
    Batches,
    flat_map,
    merge_spans,
    uncovered_slices,
    mix64,
    split_batches,
    window_hashes,
    word_hashes,
)
from strongroom.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, text_bytes
from strongroom.llm.repeats import find_candidate_windows
from strongroom.llm.storage import Workspace, materialize
from strongroom.operators.joins import selective_semi_join, lookup_join

# A walk is identified by its document key and the offset of its first word in that document.
WALK_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "offset"]


def find_repeated_paths(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return every occurrence of each nonbranching path except the first.

    Each row has the `document_key` columns, the word range as ``start`` and ``end``, and the location of the
    first occurrence as ``source_id`` and ``source_start``. Together, the paths contain exactly the windows that
    also occur earlier in the input.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    with Workspace(docs.sparkSession, "graph") as workspace:
        walks_df = workspace.keep(
            _build_candidate_walks(_texts(docs).drop("doc_id"), window)
        )
        visits_df = _explode_node_visits(walks_df, window)
        nodes_df = visits_df.groupBy("node").agg(
            (F.min("way") != F.max("way")).alias("branches")
        )
        junctions_df = workspace.keep(nodes_df.filter("branches").select("node"))
        junction_visits_df = selective_semi_join(visits_df.drop("way"), junctions_df)
        split_points_df = workspace.keep(
            junction_visits_df.groupBy(WALK_KEY_COLUMNS).agg(
                collect_set("step").alias("cuts")
            )
        )
        paths_df = workspace.keep(
            _split_into_paths(
                walks_df.join(split_points_df, WALK_KEY_COLUMNS, "left"), window
            )
        )

        position = struct(*DOCUMENT_KEY_COLUMNS, "start")
        position_bounds_df = paths_df.groupBy("words").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
        first_occurrences_df = position_bounds_df.filter("first != last").drop("last")
        duplicates_df = lookup_join(paths_df, first_occurrences_df, ["words"]).filter(
            position != col("first")
        )
        result_df = duplicates_df.selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "end",
            "first.id AS source_id",
            "first.start AS source_start",
        )
        return materialize(result_df, "paths")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the input.

    Returns:
        Each row's ``doc_id``, ``n_words``, the maximal ``removed`` word spans as ``start`` and ``end``, and
        the remaining words joined by single spaces as ``kept``.
    """
    spans_df = (
        find_repeated_paths(docs, window)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(array("start", "end")).alias("spans"))
    )

    def remove_spans(
        doc_id: int | None, text: bytes, spans: list | None
    ) -> Iterator[tuple]:
        words = text.split()
        removed_spans = merge_spans(spans or [])
        remaining_words = chain.from_iterable(
            words[part] for part in uncovered_slices(removed_spans, len(words))
        )
        yield doc_id, len(words), removed_spans, b" ".join(remaining_words)

    texts_with_spans_df = (
        _texts(docs)
        .join(spans_df, DOCUMENT_KEY_COLUMNS, "left")
        .select("doc_id", "text", "spans")
    )
    schema = "doc_id long, n_words long, removed array<struct<start long, end long>>, kept binary"
    return flat_map(texts_with_spans_df, remove_spans, schema).withColumn(
        "kept", col("kept").cast("string")
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), col("doc_id").cast("long"), text_bytes())


def _build_candidate_walks(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the maximal runs of edges that may repeat, each with its words as ``text``."""

    def extract_walks(
        doc_id: int, version: int, text: bytes, edge_spans: list
    ) -> Iterator[tuple]:
        words = text.split()
        for start, end in merge_spans(edge_spans):
            yield doc_id, version, start, b" ".join(words[start : end + window - 1])

    candidates_df = find_candidate_windows(
        texts_df, word_hashes, window, seed=(window + 2) // 3
    )
    edge_spans = transform(
        "suspects",
        lambda candidate: array(
            candidate["start"], candidate["start"] + candidate["count"]
        ),
    )
    texts_with_edges_df = candidates_df.select(
        *DOCUMENT_KEY_COLUMNS, "text", edge_spans.alias("edges")
    )
    return flat_map(
        texts_with_edges_df,
        extract_walks,
        "id long, version int, offset int, text binary",
    )


def _explode_node_visits(walks_df: DataFrame, window: int) -> DataFrame:
    """Return the ``node`` at each ``step`` of each walk, with a hash of its incoming and outgoing edges as ``way``."""

    def compute_visits(batches: Batches) -> Batches:
        sentinel = np.zeros(1, np.uint64)
        for batch in split_batches(batches):
            walks = [word_hashes(text) for text in batch["text"].to_pylist()]
            words = np.concatenate(
                [sentinel, *chain.from_iterable((walk, sentinel) for walk in walks)]
            )
            n_nodes = np.array([len(walk) for walk in walks]) - window + 2
            walk_indices = np.repeat(np.arange(len(walks)), n_nodes)
            steps = (
                np.arange(len(walk_indices))
                - (np.cumsum(n_nodes) - n_nodes)[walk_indices]
            )
            positions = np.arange(len(walk_indices)) + walk_indices * (window - 1) + 1
            edge_pair_hashes = (
                mix64(words[positions - 1]) + words[positions + window - 1]
            )
            yield (
                batch.select(WALK_KEY_COLUMNS)
                .take(walk_indices)
                .append_column("step", pa.array(steps, pa.int32()))
                .append_column(
                    "node",
                    pa.array(
                        window_hashes(words, window - 1)[positions].view(np.int64)
                    ),
                )
                .append_column("way", pa.array(edge_pair_hashes.view(np.int64)))
            )

    return walks_df.mapInArrow(
        compute_visits,
        "id long, version int, offset int, step int, node long, way long",
    )


def _split_into_paths(walks_df: DataFrame, window: int) -> DataFrame:
    """Split each walk into paths at its junctions, with a SHA-256 digest of each path's text as ``words``."""

    def extract_paths(
        doc_id: int, version: int, offset: int, text: bytes, split_points: list | None
    ) -> Iterator[tuple]:
        words = text.split()
        for first, last in pairwise(
            sorted({0, *(split_points or []), len(words) - window + 1})
        ):
            end = last + window - 1
            yield doc_id, version, offset + first, offset + end, sha256(
                b" ".join(words[first:end])
            ).digest()

    return flat_map(
        walks_df,
        extract_paths,
        "id long, version int, start int, end int, words binary",
    )
