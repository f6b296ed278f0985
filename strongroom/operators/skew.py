"""Hot key detection for handling data skew."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from strongroom.operators.frames import fits_broadcast
from strongroom.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

MAX_HOT_KEYS = 1000
SKETCH_COUNTERS = 20 * MAX_HOT_KEYS


def build_hot_key_predicate(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would each fill over half a shuffle partition, or None if there are none.

    Runs one job, which scans only the key columns into a fixed-size frequent-items sketch. The job is
    skipped if the input is small enough to broadcast. Null keys are counted like any other. The predicate
    only controls how rows are distributed, so estimation error can affect performance but never correctness.
    """
    if fits_broadcast(df):
        return None
    key_hash = xxhash64(*key_cols)
    sketch = expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {SKETCH_COUNTERS})")
    row_count, frequent_items = (
        df.select(key_hash.alias("key_hash")).agg(count("*"), sketch).first()
    )
    threshold = max(1, row_count / (2 * get_shuffle_partitions(df.sparkSession)))
    hot_hashes = sorted(
        entry["item"] for entry in frequent_items if entry["count"] > threshold
    )
    logger.info(
        "%d hot values of (%s) among %d rows",
        len(hot_hashes),
        ", ".join(key_cols),
        row_count,
    )
    return key_hash.isin(hot_hashes) if hot_hashes else None
