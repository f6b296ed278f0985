"""Array helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 20
# Odd multipliers with well-spread bits: the golden ratio, and the first of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Batches:
    """The same rows in batches whose ``text`` passes ``limit`` bytes by at most one row. None is empty."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts, counts = find_equal_runs((np.cumsum(sizes) - sizes) // limit)
        yield from map(batch.slice, starts, counts)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= SPLITMIX_MULTIPLIER
    return mixed


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, a word being a run of anything but ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of the unsigned 64-bit integer that starts at each byte, but for the last seven."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive bytes or word hashes, built by joining ever longer windows."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    covered = 8 if symbols.dtype == np.uint8 and width >= 8 else 1
    hashes = (sliding_uint64_view(symbols) if covered == 8 else symbols).astype(
        np.uint64
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return hashes


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that some spans of start and end cover, in order. Spans that touch form one run."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def uncovered_slices(runs: list[tuple[int, int]], length: int) -> Iterator[slice]:
    """The parts of a sequence before, between and after some ordered runs."""
    return map(
        slice, [0, *(end for _, end in runs)], [*(start for start, _ in runs), length]
    )


def flat_map(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The rows that ``work`` yields from the values of each row with a ``text``, passed in Arrow batches."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def apply(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            inputs = zip(*[column.to_pylist() for column in batch.columns], strict=True)
            if outputs := [output for values in inputs for output in work(*values)]:
                yield pa.record_batch(
                    list(zip(*outputs, strict=True)), schema=arrow_fields
                )

    apply.__name__ = work.__name__
    return rows.mapInArrow(apply, fields)
