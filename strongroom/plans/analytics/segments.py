"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from strongroom.functions.money import to_decimal
from strongroom.operators.frames import create_literal_df
from strongroom.session import map_concurrently, run_concurrently
from strongroom.sources.scratch import ScratchSpace
from strongroom.sources.tables import TableStore

ASSIGNMENTS_TABLE = "customer_clusters"
CENTRES_TABLE = "customer_cluster_centres"
RFM_COLUMNS = ("recency_days", "orders_cnt", "orders_amount")
# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4, 5)
MAX_ITERATIONS = 60
# Convergence threshold in standard deviations: training stops when no centroid moves further than this.
TOLERANCE = 0.01


def segment_customers(
    orders: DataFrame, store: TableStore, num_clusters: int = 5
) -> DataFrame:
    """Cluster customers on log-transformed, standardized RFM features, then write and return the assignments.

    ``orders`` must have one row per key. The centroids are also written, in standardized units.
    """
    customer_totals = (
        orders.dropna(subset=["o_custkey", "o_orderdate", "o_totalprice"])
        .groupBy(F.col("o_custkey").alias("cust_key"))
        .agg(
            F.max("o_orderdate").alias("last_order"),
            count("*").alias("orders_cnt"),
            F.sum(to_decimal("o_totalprice")).cast("double").alias("orders_amount"),
        )
    )
    with ScratchSpace(store.spark, "segments") as scratch:
        customer_totals = scratch.keep(customer_totals)
        (latest_order_date,) = customer_totals.agg(F.max("last_order")).first()
        recency = datediff(lit(latest_order_date).cast("date"), "last_order")
        rfm_df = customer_totals.withColumn("recency_days", recency).select(
            "cust_key", *RFM_COLUMNS
        )
        scaled_features = _standardize_features(rfm_df)
        if scaled_features is None:
            assignments_df = rfm_df.withColumn("cluster_id", lit(0))
            centroids = [] if latest_order_date is None else [[0.0] * len(RFM_COLUMNS)]
        else:
            features_df = rfm_df.withColumn(
                "features", array_to_vector(scaled_features)
            )
            model = _fit_best_kmeans(features_df, num_clusters)
            assignments_df = model.transform(features_df).drop("features")
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]

        centroid_schema = {
            "cluster_id": "int",
            **{f"{column}_score": "double" for column in RFM_COLUMNS},
        }
        centroid_rows = [
            (cluster_id, *centroid) for cluster_id, centroid in enumerate(centroids)
        ]
        stored_df, _ = run_concurrently(
            store.spark,
            lambda: store.replace(ASSIGNMENTS_TABLE, assignments_df),
            lambda: store.replace(
                CENTRES_TABLE,
                create_literal_df(store.spark, centroid_schema, centroid_rows),
            ),
        )
    return stored_df


def _standardize_features(rfm_df: DataFrame) -> Column | None:
    """Return the z-scores of the log-transformed features as an array column, or None if none of them varies."""
    log_features = [log1p(greatest(F.col(column), lit(0))) for column in RFM_COLUMNS]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
        for col in log_features
    ]
    stats = rfm_df.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in stats):
        return None
    z_scores = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats, strict=True)
    ]
    return array(*z_scores)


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            solver="row",
        )
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    return min(
        map_concurrently(features_df.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
