"""Reports on activity over time, derived from the change data capture (CDC) feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from strongroom.functions.instants import entries_in_range, micros_between, utc_date
from strongroom.functions.money import to_decimal
from strongroom.operators.frames import UP_TO_CURRENT, first_per_group, over, union_all
from strongroom.operators.records import (
    drop_null_keys,
    get_latest_records,
    deduplicate_records,
)
from strongroom.operators.timelines import detect_state_changes
from strongroom.wholesale import CUSTOMER_FEED, CUSTOMERS, ORDER_FEED


def compute_order_status_transitions(messages_df: DataFrame) -> DataFrame:
    """Count the transitions between order statuses and measure the time spent in the previous status."""
    key_column = "o_orderkey"
    status_column = "o_orderstatus"
    statuses_df = (
        deduplicate_records(messages_df, ORDER_FEED)
        .filter("deleted IS NOT TRUE")
        .select(key_column, "change_ts", status_column)
    )
    changes_df = detect_state_changes(
        statuses_df,
        key_column,
        "change_ts",
        status_column,
        [status_column, "change_ts"],
        skew_from=messages_df,
    )
    duration_micros = micros_between("previous.change_ts", "change_ts")
    return (
        changes_df.filter("previous IS NOT NULL")
        .groupBy(
            expr("previous.o_orderstatus AS from_status"),
            expr("o_orderstatus AS to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("o_orderkey").alias("orders_cnt"),
            (
                F.sum(duration_micros.cast("decimal(28, 0)")).cast("double")
                / count("*")
                / 1e6
            ).alias("mean_seconds"),
            (F.max(duration_micros) / 1e6).alias("max_seconds"),
        )
    )


def compute_daily_balances(snapshot_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute end-of-day customer balances per nation for each UTC day with at least one feed message.

    ``snapshot_df`` is the initial customer extract that the feed's changes apply to. To avoid a row per
    customer per day, each customer state adds a positive delta to its nation on its start day and a
    negative delta on its end day. Running sums over the much smaller set of daily deltas give the totals.
    """
    dated_df = messages_df.withColumn("day", utc_date("change_ts"))
    days = sorted(day for (day,) in dated_df.select("day").distinct().collect())
    end_of_day_df = first_per_group(
        drop_null_keys(dated_df, CUSTOMER_FEED),
        ["c_custkey", "day"],
        ["change_ts DESC", "msg_id DESC"],
    )

    # Snapshot rows have a null day, so they sort first.
    state_columns = ("c_custkey", "c_nationkey", "c_acctbal")
    states_df = union_all(
        [
            get_latest_records(snapshot_df, CUSTOMERS, *state_columns),
            end_of_day_df.select(*state_columns, "day", "deleted"),
        ]
    )
    deltas_df = (
        states_df.withColumn("end_day", over("lead(day)", ["c_custkey"], ["day"]))
        .filter("deleted IS NOT TRUE")
        .withColumn("balance", to_decimal("c_acctbal"))
        .selectExpr(
            "c_nationkey", "balance", "stack(2, day, 1, end_day, -1) AS (day, sign)"
        )
        .filter("sign = 1 OR day IS NOT NULL")
    )
    measures = {
        "customers_cnt": "sign",
        "overdrawn_cnt": "if(balance < 0, sign, 0)",
        "balances_cnt": "if(balance IS NULL, 0, sign)",
        "total": "if(sign = 1, balance, -balance)",
    }
    nation_window = (["c_nationkey"], ["day"])
    running_totals_df = (
        deltas_df.groupBy("c_nationkey", "day")
        .agg(
            *(
                expr(f"sum({delta_expr}) AS {name}")
                for name, delta_expr in measures.items()
            )
        )
        .withColumns(
            {
                name: over(f"sum({name})", *nation_window, UP_TO_CURRENT)
                for name in measures
            }
        )
        .withColumn("end_day", over("lead(day)", *nation_window))
    )
    days_in_range = entries_in_range(
        lit(days).cast("array<date>"), col("day"), col("end_day")
    )
    return running_totals_df.filter("customers_cnt > 0").select(
        explode(days_in_range).alias("balance_date"),
        "c_nationkey",
        "customers_cnt",
        "overdrawn_cnt",
        expr("if(balances_cnt > 0, double(total), NULL) AS total_balance"),
    )
