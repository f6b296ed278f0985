"""Find candidate duplicate windows in a corpus, with no false negatives and without shuffling the text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, count, greatest, lit, struct

from strongroom.llm.batches import (
    Batches,
    find_equal_runs,
    mix64,
    split_batches,
    window_hashes,
)

BUFFER_ROWS = 1 << 19
# Small enough for the working arrays to fit in the CPU cache, regardless of text length.
STARTS_PER_SLICE = 1 << 15


def with_occurrence_numbers(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Add ``turn`` for `filter_repeated_keys`: a 1-based row number per key and buffer, or 0 if the key is unique there."""

    def number_occurrences(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        keys = table[key_col].to_numpy()
        sort_indices = np.argsort(keys, kind="stable")
        starts, counts = find_equal_runs(keys[sort_indices])
        occurrence_numbers = np.empty(len(keys), np.int32)
        occurrence_numbers[sort_indices] = np.arange(len(keys)) - np.repeat(
            starts - (counts > 1), counts
        )
        return table.append_column("turn", pa.array(occurrence_numbers)).to_batches()

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= BUFFER_ROWS:
            yield from number_occurrences(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield from number_occurrences(buffer)


def filter_repeated_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows from `with_occurrence_numbers` whose key occurs more than once, using a single shuffle.

    A key that repeats within a buffer is already a known duplicate, so only its first row is grouped with the
    single occurrences from other buffers. The remaining rows are salted by occurrence number to limit skew, so a
    hot key contributes at most one row per buffer to each window partition.
    """
    salted_window = Window.partitionBy(key_col, greatest("turn", lit(1)))
    return (
        df.withColumn("met", count("*").over(salted_window))
        .filter("turn > 0 OR met > 1")
        .drop("turn", "met")
    )


def find_candidate_windows(
    texts_df: DataFrame,
    to_symbols: Callable[[bytes], np.ndarray],
    window_size: int,
    seed: int,
) -> DataFrame:
    """Return the texts that may contain a duplicate window, with the candidate windows in ``suspects``.

    A window's anchor is its minimizer: the k-gram of ``seed`` symbols with the smallest hash, as in Schleimer et
    al., "Winnowing" (2003). Identical windows have the same anchor, and adjacent windows usually share one. Only
    the anchors are shuffled, and a window whose anchor is unique in the corpus is ruled out.

    Args:
        texts_df: a binary ``text`` column and non-null key columns.
        to_symbols: converts a text to an array of bytes or word hashes.

    Returns:
        The columns of ``texts_df``, plus an array of (``anchor``, ``start``, ``count``) structs. Each describes
        ``count`` consecutive windows, beginning at ``start``, that share that anchor.
    """
    key_cols = [name for name in texts_df.columns if name != "text"]

    def find_anchors(batches: Batches) -> Batches:
        return with_occurrence_numbers(
            (
                _compute_batch_anchors(batch, to_symbols, window_size, seed)
                for batch in split_batches(batches)
            ),
            "anchor",
        )

    schema = f"{texts_df.select(key_cols).schema.toDDL()}, anchor long, start int, count int, turn int"
    repeated_anchors_df = filter_repeated_keys(
        texts_df.mapInArrow(find_anchors, schema), "anchor"
    )
    candidates_df = repeated_anchors_df.groupBy(key_cols).agg(
        collect_set(struct("anchor", "start", "count")).alias("suspects")
    )
    return texts_df.join(candidates_df, key_cols)


def _compute_batch_anchors(
    batch: pa.RecordBatch, to_symbols: Callable, window_size: int, seed: int
) -> pa.RecordBatch:
    """Compute anchors over a batch's concatenated texts, excluding windows that cross a text boundary."""
    symbol_arrays = [to_symbols(text) for text in batch["text"].to_pylist()]
    offsets = np.cumsum([0, *map(len, symbol_arrays)])
    symbols = np.concatenate(symbol_arrays)
    slices = [
        _compute_slice_anchors(symbols, slice_start, window_size, seed)
        for slice_start in range(0, len(symbols) + 1, STARTS_PER_SLICE)
    ]
    anchors, positions, starts, ends = map(np.concatenate, zip(*slices, strict=True))

    row_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(starts, offsets[row_indices])
    ends = np.minimum(ends, offsets[row_indices + 1] - window_size + 1)
    return (
        batch.drop_columns("text")
        .take(row_indices)
        .append_column("anchor", pa.array(anchors.view(np.int64)))
        .append_column("start", pa.array(starts - offsets[row_indices], pa.int32()))
        .append_column("count", pa.array(ends - starts, pa.int32()))
        .filter(ends > starts)
    )


def _compute_slice_anchors(
    symbols: np.ndarray, slice_start: int, window_size: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and position of each anchor in a slice, and the range of window starts that share it."""
    kgram_hashes = window_hashes(
        symbols[slice_start : slice_start + STARTS_PER_SLICE + window_size - 1], seed
    )
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = mix64(kgram_hashes) & ~position_mask | np.arange(
        len(kgram_hashes), dtype=np.uint64
    )
    n_covered = 1
    kgrams_per_window = window_size - seed + 1
    while n_covered < kgrams_per_window:
        step = min(n_covered, kgrams_per_window - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    starts, counts = find_equal_runs(rolling_min)
    positions = (rolling_min[starts] & position_mask).astype(np.int64)
    return (
        kgram_hashes[positions],
        slice_start + positions,
        slice_start + starts,
        slice_start + starts + counts,
    )
