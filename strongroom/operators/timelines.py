"""Skew-tolerant window operations over per-key timelines.

In a change feed, one key can account for a large share of all messages, so a window partitioned by key would
process them in a single task. These operators split each hot key's timeline into short periods, process the
periods in parallel, and pass only a few rows per period through a window over the whole key.

If ``skew_from`` is given, hot keys are detected in it instead. It should be a DataFrame that is cheaper to scan
and has the same keys and timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    greatest,
    lit,
    unix_micros,
    when,
)

from strongroom.functions.arrays import count_leading_matches
from strongroom.functions.instants import period_number
from strongroom.operators.frames import BEFORE_CURRENT, UP_TO_CURRENT, over
from strongroom.operators.skew import build_hot_key_predicate
from strongroom.session import get_shuffle_partitions

MAX_PERIOD = timedelta(minutes=10)
PERIODS_PER_PARTITION = 8


def detect_state_changes(
    df: DataFrame,
    key_col: str,
    time_col: str,
    state: str,
    carry: Sequence[str],
    *,
    skew_from: DataFrame | None = None,
    max_period: timedelta = MAX_PERIOD,
) -> DataFrame:
    """Return each key's first row and the rows where the SQL expression ``state`` changes. Null counts as a state.

    Adds a ``previous`` struct with the ``carry`` columns of the key's previous change, or null
    for its first row. ``df`` must contain at most one row per key and timestamp.
    """
    state, previous_expr = f"struct({state})", f"lag(struct({', '.join(carry)}))"

    def drop_unchanged(
        timeline_df: DataFrame,
        partition_cols: Sequence[str],
        is_known_change: str = "false",
    ) -> DataFrame:
        lagged_df = timeline_df.withColumn(
            "_before", over(f"lag({state})", partition_cols, [time_col])
        )
        return lagged_df.filter(
            f"{is_known_change} OR {state} IS DISTINCT FROM _before"
        )

    skew_df = df if skew_from is None else skew_from
    is_hot = build_hot_key_predicate(skew_df, [key_col])
    if is_hot is None:
        return drop_unchanged(df, [key_col]).select(
            *df.columns, over(previous_expr, [key_col], [time_col]).alias("previous")
        )

    period_df = df.withColumn("_period", _period(skew_df, is_hot, time_col, max_period))
    period_keys = [key_col, "_period"]
    changes_df = drop_unchanged(period_df, period_keys).withColumns(
        {
            "previous": over(previous_expr, period_keys, [time_col]),
            "_place": over("row_number()", period_keys, [time_col]),
            "_next": over(f"lead({time_col})", period_keys, [time_col]),
        }
    )
    # A period's first row may just repeat the final state of the previous period. Dropping it
    # also changes the second row's predecessor. All later rows are already correct.
    is_boundary = is_hot & expr("_place <= 2 OR _next IS NULL")
    previous = when(
        expr("_place <= 2"), over(previous_expr, [key_col], [time_col])
    ).otherwise(col("previous"))
    boundary_df = drop_unchanged(
        changes_df.filter(is_boundary), [key_col], is_known_change="_place > 1"
    ).withColumn("previous", previous)
    return (
        changes_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .select(*df.columns, "previous")
    )


def with_preceding_max(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    skew_from: DataFrame | None = None,
    max_period: timedelta = MAX_PERIOD,
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over the preceding rows with the same key.

    ``order_by`` must start with a timestamp column and be unique within a key.
    """
    skew_df = df if skew_from is None else skew_from
    is_hot = build_hot_key_predicate(skew_df, [key_col])
    if is_hot is None:
        return df.withColumn(
            output_col, over(f"max({value_col})", [key_col], order_by, BEFORE_CURRENT)
        )

    period_df = df.withColumn(
        "_period", _period(skew_df, is_hot, order_by[0], max_period)
    )
    period_keys = [key_col, "_period"]
    prior_max_df = (
        period_df.filter(is_hot)
        .groupBy(*period_keys)
        .agg(F.max(value_col).alias("_max"))
        .select(
            *period_keys,
            over("max(_max)", [key_col], ["_period"], BEFORE_CURRENT).alias(
                "_inherited"
            ),
        )
    )
    preceding_max = greatest(
        over(f"max({value_col})", period_keys, order_by, BEFORE_CURRENT), "_inherited"
    )
    return period_df.join(prior_max_df, period_keys, "left").select(
        *df.columns, preceding_max.alias(output_col)
    )


def with_timeline_context(
    df: DataFrame, key_col: str, time_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key, and ``next_time``, the timestamp of the key's next row.

    Nulls in the ``carry`` columns are forward-filled. Among rows with the same key and
    timestamp, the last one holds the combined values of all of them.
    """

    def add_window_columns(
        timeline_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        filled_cols = {
            name: over(f"last({name}, true)", partition_cols, [time_col], UP_TO_CURRENT)
            for name in carry
        }
        return timeline_df.withColumns(
            {
                **filled_cols,
                "place": over("row_number()", partition_cols, [time_col]),
                "next_time": over(f"lead({time_col})", partition_cols, [time_col]),
            }
        )

    is_hot = build_hot_key_predicate(df, [key_col])
    if is_hot is None:
        return add_window_columns(df, [key_col])

    period_df = df.withColumn("_period", _period(df, is_hot, time_col, MAX_PERIOD))
    period_keys = [key_col, "_period"]
    cross_period_window = ([key_col], ["_period"])
    last_values = [
        expr(f"max_by({name}, if({name} IS NULL, NULL, {time_col})) AS {name}")
        for name in carry
    ]
    period_context_df = (
        period_df.filter(is_hot)
        .groupBy(*period_keys)
        .agg(count("*").alias("_rows"), F.min(time_col).alias("_first"), *last_values)
        .select(
            *period_keys,
            over("sum(_rows)", *cross_period_window, BEFORE_CURRENT).alias(
                "_rows_before"
            ),
            over("lead(_first)", *cross_period_window).alias("_next_period"),
            *(
                over(f"last({name}, true)", *cross_period_window, BEFORE_CURRENT).alias(
                    f"_earlier_{name}"
                )
                for name in carry
            ),
        )
    )
    return (
        add_window_columns(
            period_df.join(period_context_df, period_keys, "left"), period_keys
        )
        .withColumns({name: coalesce(name, f"_earlier_{name}") for name in carry})
        .withColumn("next_time", coalesce("next_time", "_next_period"))
        .selectExpr(
            *df.columns, "int(place + nvl(_rows_before, 0)) AS place", "next_time"
        )
    )


def _period(
    skew_df: DataFrame, is_hot: Column, time_col: str, max_period: timedelta
) -> Column:
    """Return a period ID that increases with time for hot keys. All other keys get a single period.

    Periods are also split at quantiles of the hot keys' timestamps, to spread out bursts wherever they occur.
    """
    num_periods = PERIODS_PER_PARTITION * get_shuffle_partitions(skew_df.sparkSession)
    probabilities = ", ".join(f"{i / num_periods}D" for i in range(1, num_periods))
    quantiles_expr = f"percentile_approx(unix_micros({time_col}), array({probabilities}), {4 * num_periods})"
    (boundaries_json,) = (
        skew_df.filter(is_hot).selectExpr(f"to_json({quantiles_expr})").first()
    )
    quantile_index = count_leading_matches(
        from_json(lit(boundaries_json or "[]"), "array<long>"),
        lambda boundary: boundary < unix_micros(time_col),
    )
    return when(is_hot, period_number(time_col, max_period) + quantile_index).otherwise(
        0
    )
