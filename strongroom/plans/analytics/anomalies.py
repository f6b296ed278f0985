"""Anomaly detection for new balance versions, based on each customer's historical balance movements.

The baseline is the median absolute movement. Unlike the variance, the median is robust to
the outliers being detected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log, percentile_approx

from strongroom.functions.instants import instant
from strongroom.functions.money import to_decimal
from strongroom.operators.joins import lookup_join
from strongroom.operators.timelines import detect_state_changes
from strongroom.sources.scratch import ScratchSpace
from strongroom.vault import Vault
from strongroom.wholesale import SAT_CUSTOMER_BALANCE

PROFILES_TABLE = "balance_profiles"
SCORES_TABLE = "balance_anomaly_scores"

# Each customer's baseline is shrunk towards the global baseline, which is weighted as this many movements.
PRIOR_MOVEMENTS = 10
# Converts a median absolute movement to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826
MIN_MOVEMENT = 0.01
ANOMALY_THRESHOLD = 6.0
MEDIAN_ACCURACY = 1_000


def score_recent_balances(vault: Vault, since: datetime) -> DataFrame:
    """Fit profiles on balance movements before ``since``, score the remaining ones, and store profiles and scores."""
    with ScratchSpace(vault.spark, "anomalies") as scratch:
        movements_df = scratch.keep(
            compute_balance_movements(vault.read(SAT_CUSTOMER_BALANCE))
        )
        is_recent = col("valid_from") >= instant(since)
        profiles_df = vault.store.replace(
            PROFILES_TABLE, fit_profiles(movements_df.filter(~is_recent))
        )
        return vault.store.replace(
            SCORES_TABLE, score_movements(movements_df.filter(is_recent), profiles_df)
        )


def compute_balance_movements(versions_df: DataFrame) -> DataFrame:
    """Return the non-deleted satellite versions that change a non-null balance, with the delta as ``movement``."""
    balances_df = versions_df.filter(
        "is_deleted IS NOT TRUE AND c_acctbal IS NOT NULL"
    ).select("hk_customer", "valid_from", "record_source", "c_acctbal")
    return (
        detect_state_changes(
            balances_df, "hk_customer", "valid_from", "c_acctbal", ["c_acctbal"]
        )
        .filter("previous IS NOT NULL")
        .select(
            *balances_df.columns,
            col("previous.c_acctbal").alias("previous_balance"),
            (to_decimal("c_acctbal") - to_decimal("previous.c_acctbal"))
            .cast("double")
            .alias("movement"),
        )
    )


def fit_profiles(movements_df: DataFrame) -> DataFrame:
    """Compute each customer's movement count (``past_movements``) and median absolute movement (``median_size``)."""
    return movements_df.groupBy("hk_customer").agg(
        count("*").alias("past_movements"),
        percentile_approx(F.abs("movement"), 0.5, MEDIAN_ACCURACY).alias("median_size"),
    )


def score_movements(movements_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add an ``anomaly_score``: the absolute movement divided by the customer's robust standard deviation.

    Customers with little or no history are scored mostly against the global median.
    """
    (global_median,) = profiles_df.agg(
        percentile_approx("median_size", 0.5, MEDIAN_ACCURACY)
    ).first()
    if global_median is None:
        (global_median,) = movements_df.agg(
            percentile_approx(F.abs("movement"), 0.5, MEDIAN_ACCURACY)
        ).first()
    log_global_median = log(lit(max(global_median or 0, MIN_MOVEMENT)))
    log_customer_median = log(greatest("median_size", lit(MIN_MOVEMENT)))
    weight = col("past_movements") / (col("past_movements") + PRIOR_MOVEMENTS)
    return (
        lookup_join(movements_df, profiles_df, ["hk_customer"], "left")
        .fillna({"past_movements": 0})
        .withColumn(
            "usual_movement",
            exp(weight * log_customer_median + (1 - weight) * log_global_median),
        )
        .withColumn(
            "anomaly_score",
            F.abs("movement") / (MAD_SCALE_FACTOR * col("usual_movement")),
        )
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
        .drop("median_size")
    )
