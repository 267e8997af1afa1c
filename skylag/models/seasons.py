"""Cluster airports by the seasonality of their arrival delays."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import is_valid_month
from skylag.functions.columns import all_not_null
from skylag.operators.ranking import add_row_number
from skylag.plans.lineage import Checkpoint, checkpoint

# Profiles that agree to this many decimals differ only by floating-point noise.
_PROFILE_DECIMALS = 13
_MAX_ATTEMPTS = 20


def cluster_season_profiles(flights: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the output of ``build_season_profiles`` into at most ``k`` clusters.

    Identical profiles always share a cluster. ``cluster_no`` numbers the clusters by their lowest
    airport code, and ``centre_distance`` is the Euclidean distance from a profile to its centroid.
    """
    profiles = checkpoint(build_season_profiles(flights)).frame
    assignments = _run_kmeans(
        profiles, profiles.select("profile").distinct().limit(k).count(), seed
    ).frame
    centroids = assignments.groupBy("cluster").agg(
        F.min("dest").alias("first_dest"),
        F.array(*(F.expr(f"avg(profile[{month}])") for month in range(12))).alias(
            "centre"
        ),
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(
        add_row_number(centroids, [F.asc("first_dest")]), "cluster"
    ).selectExpr(
        "dest",
        "peak_month",
        "position AS cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def build_season_profiles(flights: DataFrame) -> DataFrame:
    """Return ``profile`` and ``peak_month`` for each destination with arrivals in all 12 months.

    A profile is the mean-centred vector of monthly late-arrival rates, pooled across years.
    """
    monthly_rates = (
        flights.filter(all_not_null("dest", "arrdelay") & is_valid_month())
        .groupBy("dest", "month")
        .agg(F.expr("count_if(arrdelay > 0) / count(*) AS share"))
    )
    return (
        monthly_rates.groupBy("dest")
        .agg(F.expr("sort_array(collect_list(struct(month, share))).share AS shares"))
        .filter("size(shares) = 12")
        .withColumn(
            "mean",
            F.expr("aggregate(shares, 0D, (total, share) -> total + share) / 12"),
        )
        .selectExpr(
            "dest",
            "int(array_position(shares, array_max(shares))) AS peak_month",
            f"transform(shares, share -> round(share - mean, {_PROFILE_DECIMALS})) AS profile",
        )
    )


def _run_kmeans(profiles: DataFrame, k: int, seed: int) -> Checkpoint:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    if k < 2:
        return checkpoint(profiles.withColumn("cluster", F.lit(0)))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, tol=1e-9, maxIter=1000, predictionCol="cluster"
        )
        model = kmeans.setInitSteps(2 + attempt).fit(features_df)
        assignments = checkpoint(
            model.transform(features_df).drop("features"),
            clusters=F.size(F.collect_set("cluster")),
        )
        if assignments.metrics["clusters"] == k:
            return assignments
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in {_MAX_ATTEMPTS} attempts"
    )
