"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Similar sets share a prefix token under every token ordering (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The first ordering sorts the rarest shingles first and
generates candidate pairs. Each additional ordering permutes the shingles with a different hash, and a
candidate must pass all of them before its full sets are compared. Frequent shingles sort last in every ordering.

The orderings use approximate corpus-wide counts stored in fixed-size tables. Count errors affect run time but
not recall. Identical sets are deduplicated before the join. Shingles are compared by 64-bit hash, after
ASCII lowercasing.

A text shorter than the shingle width produces a single shingle of all its words. Rows with a null text, no
words or a null id never match. Rows that share an id are treated as one document, which can match through any
of its texts. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from strongroom.llm import linking
from strongroom.llm.batches import (
    Batches,
    mix64,
    split_batches,
    window_hashes,
    word_hashes,
)
from strongroom.llm.columns import text_bytes, row_struct
from strongroom.llm.linking import PrefixIndex, JaccardThreshold
from strongroom.llm.repeats import filter_repeated_keys, with_occurrence_numbers
from strongroom.llm.storage import Workspace, materialize
from strongroom.operators.frames import first_per_group
from strongroom.operators.joins import selective_semi_join

# Shingles and words share one table of about 5 million counters, indexed by the high bits of their hashes.
SHINGLE_BITS, WORD_BITS = 22, 20
NUM_COUNTERS = (1 << SHINGLE_BITS) + (1 << WORD_BITS)
COUNTERS_PER_ROW = 1 << 14


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard index of at least ``similarity``."""

    shingle_words: int = 5
    similarity: float = 0.8
    orders: int = 3

    def __post_init__(self):
        JaccardThreshold.of(self.similarity)
        if self.shingle_words < 1 or self.orders < 2:
            raise ValueError(
                "the join needs a word or more in a shingle, and two orders or more"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component)."""
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            components_df = _ShingleIndex(self, docs, workspace).components()
        return components_df.selectExpr(
            "doc_id", "bigint(size) AS n_shingles", "component_id"
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs (``a``, ``b``) of distinct sets, and a ``doc_id`` to ``representative_id`` mapping."""
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            index = _ShingleIndex(self, docs, workspace)
            return index.links(), materialize(
                index.representatives().drop("size"), "members"
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the first row of each component, ordered by id and then text. Rows with a null id are all kept."""
        canonical_ids = (
            self.components(docs).filter("doc_id = component_id").select("doc_id")
        )
        rows = first_per_group(
            docs.filter("doc_id IS NOT NULL").select("doc_id", row_struct()),
            ["doc_id"],
            ["row.text"],
        )
        return (
            rows.join(canonical_ids, "doc_id", "left_semi")
            .select("row.*")
            .union(docs.filter("doc_id IS NULL"))
        )


class _ShingleIndex(PrefixIndex):
    """Stores prefixes for the first ordering only. Full sets are recomputed for the few texts that need them."""

    def __init__(self, join: JaccardJoin, docs: DataFrame, workspace: Workspace):
        self._join = join
        self._texts = docs.select(col("doc_id").cast("long"), text_bytes())
        # The broadcast has a fixed size of one byte per counter.
        self._levels = docs.sparkSession.sparkContext.broadcast(
            _compute_frequency_levels(self._texts, join.shingle_words)
        )
        sets = workspace.keep(_build_initial_prefixes(self._texts, join, self._levels))
        postings = workspace.keep(
            _build_shared_postings(linking.deduplicate_sets(sets))
        )
        super().__init__(
            sets, postings, JaccardThreshold.of(join.similarity), workspace
        )

    def tokens_of(self, ids: DataFrame) -> DataFrame:
        return self._profiles_of(ids, orders=range(0)).drop("prefixes")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filter under every additional ordering and meet the threshold."""
        candidate_ids = self.work.keep(
            pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
        )
        profiles = self.work.keep(
            self._profiles_of(candidate_ids, orders=range(1, self._join.orders))
        )
        prefixes_overlap = expr(
            "forall(zip_with(of_a, of_b, (a, b) -> arrays_overlap(a, b)), shares -> shares)"
        )
        filtered_pairs = linking.join_pair_values(
            pairs, profiles.select("doc_id", "prefixes")
        ).filter(prefixes_overlap)
        candidate_pairs = self.work.keep(filtered_pairs.select("a", "b"))
        return linking.verified(
            candidate_pairs, profiles.select("doc_id", "tokens"), self.threshold
        )

    def _profiles_of(self, ids: DataFrame, orders: range) -> DataFrame:
        """Build shingle profiles for at least the given ids.

        Profiles are only looked up by id, so computing a few extra is harmless and cheaper than shuffling the texts.
        """
        return _build_shingle_profiles(
            selective_semi_join(self._texts, ids, exactly=False),
            self._join,
            self._levels,
            orders,
        )


class _ShingleBatch:
    """Shingle hashes for a batch of texts, stored in one flat array. Short texts are padded to one shingle."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        texts = [word_hashes(text.lower()) for text in batch["text"].to_pylist()]
        texts = [
            np.pad(words, (0, width - len(words))) if 0 < len(words) < width else words
            for words in texts
        ]
        offsets = np.cumsum([0, *map(len, texts)]).tolist()
        self._width = width
        self._parts = [
            slice(start, max(start, end - width + 1))
            for start, end in pairwise(offsets)
        ]
        words = np.concatenate(texts)
        self._hashes = mix64(window_hashes(words, width))
        self._shingle_counters = (self._hashes >> np.uint64(64 - SHINGLE_BITS)).astype(
            np.int64
        )
        self._word_counters = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64) + (
            1 << SHINGLE_BITS
        )

    def counters(self) -> np.ndarray:
        """Return the counter index of every word and shingle occurrence."""
        return np.concatenate(
            [
                self._word_counters,
                *(self._shingle_counters[text_slice] for text_slice in self._parts),
            ]
        )

    def sets(
        self, levels: np.ndarray, orders: range, threshold: JaccardThreshold
    ) -> Iterator[tuple[np.ndarray, list]]:
        """Yield each text's sorted distinct shingles and its prefix under each of the given orderings."""
        sort_keys = [self._ranks(levels, order) for order in orders]
        for text_slice in self._parts:
            shingles, first_indices = np.unique(
                self._hashes[text_slice].view(np.int64), return_index=True
            )
            length = threshold.prefix_length(len(shingles))
            yield shingles, [
                shingles[_smallest_key_indices(keys[text_slice][first_indices], length)]
                for keys in sort_keys
            ]

    def _ranks(self, levels: np.ndarray, order: int) -> np.ndarray:
        """Build sort keys from shingle frequency, then word frequency (first ordering only), then a hash."""
        sort_keys = levels[self._shingle_counters].astype(np.uint64) << np.uint64(58)
        if order == 0 and len(sort_keys):
            word_levels = np.convolve(
                levels[self._word_counters], np.ones(self._width, np.int64), "valid"
            )
            sort_keys |= np.minimum(word_levels, 1023).astype(np.uint64) << np.uint64(
                48
            )
        return sort_keys | mix64(self._hashes + np.uint64(order)) >> np.uint64(16)


def _smallest_key_indices(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest keys in ascending key order, breaking ties by index."""
    indices = (
        np.flatnonzero(keys <= np.partition(keys, k)[k])
        if k < len(keys)
        else np.arange(len(keys))
    )
    return indices[np.argsort(keys[indices], kind="stable")[:k]]


def _compute_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Return the log-scaled count of each counter. Shingle levels are 0 unless they exceed hash collision noise."""

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(NUM_COUNTERS, np.uint32)
        for batch in split_batches(batches):
            np.add.at(counts, _ShingleBatch(batch, width).counters(), np.uint32(1))
        for start in range(0, NUM_COUNTERS, COUNTERS_PER_ROW):
            if (chunk := counts[start : start + COUNTERS_PER_ROW]).any():
                yield pa.record_batch({"first": [start], "counts": [chunk.tobytes()]})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS_PER_ROW, np.uint64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.record_batch(
            {"first": [key[0].as_py()], "counts": [total.astype(np.float32).tobytes()]}
        )

    schema = "first long, counts binary"
    counts = np.zeros(NUM_COUNTERS, np.float32)
    partial_counts = texts.select("text").mapInArrow(count_shingles, schema)
    for start, merged_counts in (
        partial_counts.groupBy("first").applyInArrow(merge_counts, schema).collect()
    ):
        counts[start : start + COUNTERS_PER_ROW] = np.frombuffer(
            merged_counts, np.float32
        )
    shingle_counts = counts[: 1 << SHINGLE_BITS]
    shingle_counts /= 1.5 * shingle_counts.mean() + 2
    return np.log2(1 + counts).astype(np.uint8)


def _build_initial_prefixes(
    texts: DataFrame, join: JaccardJoin, levels: Broadcast
) -> DataFrame:
    """Return the ``size``, ``digest`` (null if empty) and first-ordering ``prefix`` of each row's shingle set."""
    width = join.shingle_words
    threshold = JaccardThreshold.of(join.similarity)

    def extract_prefixes(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets, prefixes = zip(
                *_ShingleBatch(batch, width).sets(levels.value, range(1), threshold),
                strict=True,
            )
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                    "prefix": pa.array(
                        [prefix for (prefix,) in prefixes], pa.list_(pa.int64())
                    ),
                }
            )

    return texts.mapInArrow(
        extract_prefixes, "doc_id long, size int, digest binary, prefix array<long>"
    )


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    def generate_postings(batches: Batches) -> Batches:
        return with_occurrence_numbers(map(_explode_postings, batches), "token")

    schema = "doc_id long, size int, token long, position int, turn int"
    return filter_repeated_keys(
        sets.select("doc_id", "size", "prefix").mapInArrow(generate_postings, schema),
        "token",
    )


def _explode_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["prefix"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    postings = (
        batch.drop_columns("prefix")
        .take(row_indices)
        .append_column("token", batch["prefix"].flatten())
    )
    return postings.append_column("position", pa.array(positions, pa.int32()))


def _build_shingle_profiles(
    texts: DataFrame, join: JaccardJoin, levels: Broadcast, orders: range
) -> DataFrame:
    """Return each row's shingles as ``tokens``, along with its ``prefixes`` under the given orderings."""
    width = join.shingle_words
    threshold = JaccardThreshold.of(join.similarity)

    def build_profiles(batches: Batches) -> Batches:
        tokens_type = pa.list_(pa.int64())
        for batch in split_batches(batches):
            sets, prefixes = zip(
                *_ShingleBatch(batch, width).sets(levels.value, orders, threshold),
                strict=True,
            )
            columns = {
                "tokens": pa.array(sets, tokens_type),
                "prefixes": pa.array(prefixes, pa.list_(tokens_type)),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return texts.mapInArrow(
        build_profiles, "doc_id long, tokens array<long>, prefixes array<array<long>>"
    )
