"""Clustering of resources by their time-of-day spend profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, greatest, lit, when

from costlake.functions.times import DAY, second_of_day
from costlake.model import RESOURCE_KEY_COLUMNS
from costlake.operators.intraday import compute_hourly_increments
from costlake.session import run_concurrently
from costlake.sources.folders import materialize

SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")

_MAX_ITERATIONS = 300
_NUM_INITIALIZATIONS = 4


def spend_profiles(snapshots: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the share of each resource's spend in each quarter of the UTC day. Refunds count as zero spend."""
    spend = greatest("increment", lit(0.0))
    quarter = floor(second_of_day("hour_start") / (DAY // len(SHARE_COLUMNS)))
    sums = [
        F.sum(when(quarter == i, spend).otherwise(0.0)).alias(name)
        for i, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        compute_hourly_increments(snapshots)
        .groupBy(*RESOURCE_KEY_COLUMNS)
        .agg(count("*").alias("hours"), F.sum(spend).alias("spend"), *sums)
        .filter((col("hours") >= min_hours) & (col("spend") > 0))
        .select(
            *RESOURCE_KEY_COLUMNS,
            *((col(name) / col("spend")).alias(name) for name in SHARE_COLUMNS)
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the spend shares until convergence."""
    # Round to nine decimals so that profiles differing only by floating-point error map to the same point.
    features = array_to_vector(array(*(F.round(name, 9) for name in SHARE_COLUMNS)))
    points = materialize(profiles).withColumn("features", features)
    effective_k = points.select("features").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return points.drop("features").withColumn("cluster_id", lit(0))
    return _fit_best_kmeans(points, effective_k).transform(points).drop("features")


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the best of several initializations, since one run can converge to a single-outlier or empty cluster."""
    params = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "maxIter": _MAX_ITERATIONS,
        "predictionCol": "cluster_id",
    }
    fit_tasks = (
        partial(KMeans(seed=seed, **params).fit, points)
        for seed in range(_NUM_INITIALIZATIONS)
    )
    models = run_concurrently(points.sparkSession, *fit_tasks)
    models.sort(key=lambda model: model.summary.trainingCost)
    return next(
        (model for model in models if all(model.summary.clusterSizes)), models[0]
    )
