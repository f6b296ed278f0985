"""Join helpers that use salting for skewed keys and Bloom filters for selective joins."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from strongroom.operators.frames import get_broadcast_threshold, cached, fits_broadcast
from strongroom.operators.records import all_not_null
from strongroom.operators.skew import build_hot_key_predicate
from strongroom.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# A Bloom filter is stored as rows of a word index and a 64-bit word. Each key sets three bits in one word.
BYTES_PER_WORD = 16
# These load factors give false positive rates of about 1% and 50%, respectively.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32
# A shared filter saves many scans, so it may reach this size even if the session's broadcast threshold is lower.
SHARED_FILTER_BYTES = 16 << 20
# Its output is materialized, so its load factors are lower: false positive rates of 1 in 400, and at most 1 in 30.
SHARED_KEYS_PER_WORD = 2
MAX_SHARED_KEYS_PER_WORD = 8


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has only a few rows per key, salting any hot keys.

    If either side is within the broadcast threshold, or there are no hot keys, this is a plain join.
    Otherwise the fact rows of each hot key are salted across all partitions, and only the dimension rows
    for those keys are replicated for every salt. The salt is a hash of the row, so partitioning is
    deterministic across task retries. Both sides are shuffled directly below the join, which also lets
    adaptive query execution split a partition that is skewed by exact duplicates of one row.

    Args:
        on: join key columns, with the same names and types on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skew_from: a DataFrame for hot key detection that is cheaper to scan than ``facts`` and has a
            similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    on = list(on)
    is_hot = (
        None
        if fits_broadcast(dimension)
        else build_hot_key_predicate(facts if skew_from is None else skew_from, on)
    )
    if is_hot is None:
        return facts.join(dimension, on, how)

    if facts.select(*on).dtypes != dimension.select(*on).dtypes:
        raise TypeError(
            f"the two sides of a lookup disagree on the types of {', '.join(on)}"
        )
    num_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    key_salt = pmod(xxhash64(*on), num_salts)
    fact_salt = when(is_hot, pmod(xxhash64(*facts.columns), num_salts)).otherwise(
        key_salt
    )
    dimension_salts = when(is_hot, expr(f"sequence(0L, {num_salts - 1}L)")).otherwise(
        array(key_salt)
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(
            dimension.withColumn("_salt", explode(dimension_salts)), [*on, "_salt"], how
        )
        .drop("_salt")
    )


def selective_semi_join(
    rows: DataFrame, keys: DataFrame, *, exactly: bool = True
) -> DataFrame:
    """Semi-join ``rows`` to distinct ``keys``, optimized for when only a small fraction of rows match.

    Keys that exceed the broadcast threshold would force a shuffle of all rows. To avoid this, a Bloom
    filter small enough to broadcast drops most rows during the scan, and an exact join then removes the
    false positives. Pass ``exactly=False`` to skip that join if false positives are acceptable.
    """
    filtered_df = rows
    max_words = get_broadcast_threshold(rows.sparkSession) // BYTES_PER_WORD
    if max_words > 0 and not fits_broadcast(keys) and not fits_broadcast(rows):
        key_count = keys.count()
        if key_count <= MAX_KEYS_PER_WORD * max_words:
            filtered_df = _apply_bloom_filter(
                rows, keys, words=min(max_words, key_count // KEYS_PER_WORD + 1)
            )
            if not exactly:
                return filtered_df
        else:
            logger.warning(
                "%d keys overfill a filter within the broadcast limit, so all rows are shuffled",
                key_count,
            )
    return lookup_join(
        filtered_df, keys, keys.columns, "left_semi", skew_from=rows
    ).select(*rows.columns)


@contextmanager
def most_matching(rows: DataFrame, keys: DataFrame) -> Iterator[DataFrame]:
    """Semi-join ``rows`` to distinct ``keys``, optimized for when nearly all rows match.

    Keys that exceed the broadcast threshold would force a shuffle of all rows. Instead, only the key columns
    are shuffled to find the unmatched keys. If those can be broadcast, an anti join filters the rows without
    shuffling them. The result must be consumed inside the ``with`` block.
    """
    join_keys = keys.columns
    if fits_broadcast(keys) or fits_broadcast(rows):
        yield lookup_join(rows, keys, join_keys, "left_semi").select(*rows.columns)
        return
    rows = rows.filter(all_not_null(join_keys))
    with cached(
        rows.select(*join_keys).distinct().join(keys, join_keys, "left_anti")
    ) as unmatched_df:
        yield lookup_join(rows, unmatched_df, join_keys, "left_anti").select(
            *rows.columns
        )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, *, also: Column
) -> DataFrame | None:
    """Return the rows that match ``keys`` or satisfy ``also``, plus a few Bloom filter false positives.

    The rows are scanned once and not shuffled. Returns None if there are too many keys for the maximum filter size.
    """
    key_count = keys.count()
    max_words = (
        max(SHARED_FILTER_BYTES, get_broadcast_threshold(rows.sparkSession))
        // BYTES_PER_WORD
    )
    if key_count > MAX_SHARED_KEYS_PER_WORD * max_words:
        return None
    bloom_df, word_matches, bits_match = _build_bloom_filter(
        keys, min(max_words, key_count // SHARED_KEYS_PER_WORD + 1)
    )
    return (
        rows.join(bloom_df, word_matches, "left")
        .filter(bits_match | also)
        .select(*rows.columns)
    )


def nullify_for_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null in the rows whose ``key`` is in ``keys_df``, which must be distinct."""
    flags_df = keys_df.toDF("_key").withColumn("_listed", lit(True))
    select_exprs = [
        f"if(_listed, NULL, {name}) AS {name}" if name in columns else name
        for name in rows.columns
    ]
    return lookup_join(
        rows.withColumn("_key", key), flags_df, ["_key"], "left"
    ).selectExpr(*select_exprs)


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    bloom_df, word_matches, bits_match = _build_bloom_filter(keys, words)
    return rows.join(bloom_df, word_matches & bits_match, "left_semi")


def _build_bloom_filter(
    keys: DataFrame, words: int
) -> tuple[DataFrame, Column, Column]:
    """Return the Bloom filter DataFrame, the join condition for a key's word, and the predicate that tests its bits."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    # Safe to broadcast: the filter has at most ``words`` rows, which the caller keeps bounded.
    return (
        broadcast(bloom_df),
        word_index == col("_word"),
        mask.bitwiseAND(col("_bits")) == mask,
    )
