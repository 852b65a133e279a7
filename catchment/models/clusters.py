"""Behavioural customer segmentation using k-means instead of fixed score bands."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.measures import as_double, or_zero
from catchment.session import run_concurrently
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.scratch import materialize

NUM_CLUSTERS = 5

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (0, 1, 2)

Z_SCORE_COLUMNS = ("recency_z", "frequency_z", "monetary_z")


def cluster_customers(
    customers: DataFrame, layer: Layer, num_clusters: int = NUM_CLUSTERS
) -> Snapshot:
    """Cluster customers and publish ``cluster_scaling``, ``cluster_means`` and ``customer_clusters``.

    ``customers`` holds each customer's days since last purchase, transaction count and total
    spend. Clusters are numbered from 1 by ascending mean spend.
    """
    features = materialize(customers.select("customer_id", *_feature_columns()))
    with layer.change() as change:
        change.replace("cluster_scaling", _compute_scaling_stats(features))
        assignments = _assign_clusters(
            _standardise(features, change["cluster_scaling"]), num_clusters
        )

        centroids = assignments.groupBy("group").agg(
            F.count("*").alias("customers"),
            *(F.avg(name).alias(name) for name in Z_SCORE_COLUMNS)
        )
        cluster_id = F.row_number().over(
            Window.orderBy(*reversed(Z_SCORE_COLUMNS), "group")
        )
        change.replace("cluster_means", centroids.withColumn("cluster_id", cluster_id))

        labelled = assignments.join(
            change["cluster_means"].select("group", "cluster_id"), "group"
        )
        change.replace(
            "customer_clusters",
            labelled.select("customer_id", *Z_SCORE_COLUMNS, "cluster_id"),
        )
    return change


def _feature_columns() -> list[Column]:
    """Return the RFM features, log-transforming long-tailed counts and spend to dampen outliers."""
    features = (
        as_double(F.greatest("days_since_last_purchase", F.lit(0))),
        F.log1p("total_transactions"),
        F.log1p(or_zero("total_spend_kes")),
    )
    return [feature.alias(name) for name, feature in zip(Z_SCORE_COLUMNS, features)]


def _compute_scaling_stats(features: DataFrame) -> DataFrame:
    unpivoted = features.unpivot([], list(Z_SCORE_COLUMNS), "feature", "value")
    has_variance = F.min("value") < F.max("value")
    return unpivoted.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.when(has_variance, F.stddev_pop("value")).otherwise(0).alias("deviation"),
    )


def _standardise(features: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    return features.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in scaling_stats.collect()
        }
    )


def _assign_clusters(standardised: DataFrame, num_clusters: int) -> DataFrame:
    if standardised.isEmpty():
        return standardised.withColumn("group", F.lit(0))
    training_df = standardised.withColumn(
        "features", array_to_vector(F.array(*Z_SCORE_COLUMNS))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="group"
        )
        return kmeans.fit(training_df)

    models = run_concurrently(training_df.sparkSession, fit_kmeans, SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        training_df
    )
