"""Prediction of which order lines will arrive after their commit date.

The model is a logistic regression on features known at order time: the historical late rates of the ship
mode and the supplier, the lead time, and the quantity.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
)

from strongroom.operators.frames import create_literal_df
from strongroom.operators.joins import lookup_join
from strongroom.operators.records import get_latest_records
from strongroom.session import map_concurrently
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore
from strongroom.wholesale import LINE_ITEMS, ORDERS

logger = logging.getLogger(__name__)

SCORES_TABLE = "late_delivery_scores"
METRICS_TABLE = "late_delivery_quality"
MODEL_NAME = "late_delivery_regression"
METRICS_SCHEMA = {
    "labelled_lines": "bigint",
    "late_lines": "bigint",
    "brier_score": "double",
    "roc_area": "double",
}

# Categorical columns that are target-encoded using their late rate in the training data.
TARGET_ENCODED_COLUMNS = ("l_shipmode", "l_suppkey")
# Each category's late rate is smoothed towards the overall rate, which is weighted as this many lines.
PRIOR_LINES = 20
# Lead time is scaled roughly linearly up to this many days and logarithmically beyond, to dampen data entry errors.
DEFAULT_LEAD_DAYS = 30
REGULARIZATION = 0.001
# Used instead of infinity, which the optimizer cannot scale by the zero standard deviation of a constant feature.
COEFFICIENT_BOUND = 1e6


def train_and_score(
    lines_df: DataFrame, orders_df: DataFrame, store: TableStore, training_end: date
) -> DataFrame:
    """Train on orders before ``training_end``, score the remaining orders' lines, and store the scores and metrics."""
    is_training = col("o_orderdate") < lit(training_end)
    with ScratchSpace(store.spark, "late-delivery") as scratch:
        labelled_df = scratch.keep(build_labelled_lines(lines_df, orders_df))
        train(labelled_df.filter(is_training), store)
        scored_df = store.replace(
            SCORES_TABLE, score_lines(labelled_df.filter(~is_training), store)
        )
    metrics = compute_metrics(scored_df)
    store.replace(
        METRICS_TABLE,
        create_literal_df(
            store.spark, METRICS_SCHEMA, [[metrics[name] for name in METRICS_SCHEMA]]
        ),
    )
    logger.info("late-delivery model saved in %s: %s", store.root, metrics)
    return scored_df


def build_labelled_lines(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the latest record of each line whose order has a date, with raw features and the ``is_late`` label."""
    order_dates_df = (
        get_latest_records(orders_df, ORDERS)
        .selectExpr("o_orderkey AS l_orderkey", "o_orderdate")
        .dropna()
    )
    latest_lines_df = get_latest_records(lines_df, LINE_ITEMS).selectExpr(
        *LINE_ITEMS.key,
        "l_shipmode",
        "l_quantity",
        "l_commitdate",
        "l_receiptdate > l_commitdate AS is_late",
    )
    raw_lead_days = datediff("l_commitdate", "o_orderdate")
    lead_days = DEFAULT_LEAD_DAYS * asinh(raw_lead_days / DEFAULT_LEAD_DAYS)
    joined_df = lookup_join(
        latest_lines_df, order_dates_df, ["l_orderkey"], skew_from=lines_df
    )
    return joined_df.withColumn("lead_days", lead_days).drop("l_commitdate")


@dataclass(frozen=True)
class _FeatureEncoder:
    """Encodes order lines as numeric features, using statistics from the training data."""

    late_share: float
    mean_lead_days: float
    records: Mapping[str, DataFrame]

    @classmethod
    def read(cls, store: TableStore) -> _FeatureEncoder:
        stats_dfs = {
            column: store.read(f"record_{column}") for column in TARGET_ENCODED_COLUMNS
        }
        late_share, mean_lead_days = (
            stats_dfs[TARGET_ENCODED_COLUMNS[0]]
            .selectExpr(
                "(coalesce(sum(late), 0) + 1) / (coalesce(sum(lines), 0) + 2)",
                "coalesce(try_divide(sum(lead_days), sum(lines_with_lead)), 0)",
            )
            .first()
        )
        return cls(late_share, mean_lead_days, stats_dfs)

    def apply(self, lines_df: DataFrame, *, in_training: bool) -> DataFrame:
        """Add the feature array ``inputs``. Training rows use leave-one-out target encoding."""
        excluded_count, excluded_label = (
            (1, col("is_late").cast("int")) if in_training else (0, 0)
        )
        encoded_df = lines_df
        for column, stats_df in self.records.items():
            smoothed_late = (
                coalesce(col("late") - excluded_label, lit(0))
                + PRIOR_LINES * self.late_share
            )
            smoothed_total = (
                coalesce(col("lines") - excluded_count, lit(0)) + PRIOR_LINES
            )
            encoded_df = (
                lookup_join(
                    encoded_df,
                    stats_df.select(column, "lines", "late"),
                    [column],
                    "left",
                    skew_from=lines_df,
                )
                .withColumn(
                    f"{column}_odds",
                    log(smoothed_late / (smoothed_total - smoothed_late)),
                )
                .drop("lines", "late")
            )
        feature_cols = [
            *(col(f"{column}_odds") for column in self.records),
            coalesce(col("lead_days") - self.mean_lead_days, lit(0.0)),
            log1p(F.abs(coalesce("l_quantity", lit(0.0)))),
        ]
        return encoded_df.select(
            *lines_df.columns, array(*feature_cols).alias("inputs")
        )


def train(history_df: DataFrame, store: TableStore) -> None:
    """Fit the model on the rows from ``build_labelled_lines`` that have a non-null label, and save it in the store."""
    labelled_df = history_df.filter("is_late IS NOT NULL")

    def save_category_stats(column: str) -> None:
        stats_df = labelled_df.groupBy(column).agg(
            count("*").alias("lines"),
            count_if("is_late").alias("late"),
            F.sum("lead_days").alias("lead_days"),
            count("lead_days").alias("lines_with_lead"),
        )
        store.replace(f"record_{column}", stats_df)

    map_concurrently(store.spark, save_category_stats, TARGET_ENCODED_COLUMNS)
    examples_df = (
        _FeatureEncoder.read(store)
        .apply(labelled_df, in_training=True)
        .select("inputs", "is_late")
    )
    # Add a late and an on-time example with identical features, so the fit is defined even if a class is missing.
    zero_features = [0.0] * (len(TARGET_ENCODED_COLUMNS) + 2)
    prior_df = create_literal_df(
        store.spark,
        dict(examples_df.dtypes),
        [(zero_features, True), (zero_features, False)],
    )
    training_df = examples_df.union(prior_df).select(
        _feature_vector(), col("is_late").cast("double").alias("label")
    )
    # Leave-one-out encoding lowers a late line's own encoded values. A negative coefficient could exploit this leakage.
    lower_bounds = [0.0] * len(TARGET_ENCODED_COLUMNS) + [-COEFFICIENT_BOUND] * 2
    estimator = LogisticRegression(
        regParam=REGULARIZATION,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(zero_features), lower_bounds),
    )
    model = estimator.fit(training_df)
    store.clear(MODEL_NAME, {})
    model.save(_model_location(store))


def score_lines(lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Predict ``late_probability`` for rows from ``build_labelled_lines`` using the saved model."""
    model = LogisticRegressionModel.load(_model_location(store))
    features_df = (
        _FeatureEncoder.read(store)
        .apply(lines_df, in_training=False)
        .select(*LINE_ITEMS.key, "is_late", _feature_vector())
    )
    late_probability = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select(
        *LINE_ITEMS.key, "is_late", late_probability.alias("late_probability")
    )


def compute_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute evaluation metrics on the labelled lines. ROC AUC is None unless both classes are present."""
    labelled_df = scored_df.filter("is_late IS NOT NULL").selectExpr(
        "late_probability", "double(is_late) AS label"
    )
    metrics = labelled_df.selectExpr(
        "count(*) AS labelled_lines",
        "count_if(label = 1) AS late_lines",
        "avg(pow(late_probability - label, 2)) AS brier_score",
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    roc_auc = (
        evaluator.evaluate(labelled_df)
        if 0 < metrics.late_lines < metrics.labelled_lines
        else None
    )
    return {**metrics.asDict(), "roc_area": roc_auc}


def _feature_vector() -> Column:
    return array_to_vector(col("inputs")).alias("features")


def _model_location(store: TableStore) -> str:
    return f"{store.location(MODEL_NAME)}/model"
