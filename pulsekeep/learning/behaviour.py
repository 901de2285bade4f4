"""Cluster machines by heartbeat pattern so that each cluster can be configured separately."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.model import GRACE_MS
from pulsekeep.operators.beats import compute_heartbeat_gaps
from pulsekeep.workspace import checkpoint_and_measure

FEATURES = ("log_mean", "log_spread", "long_share")

# A standard deviation at or below this is floating-point noise, so the feature counts as constant.
_EPSILON = 1e-12


def build_heartbeat_profiles(heartbeats_df: DataFrame, min_gaps: int = 50) -> DataFrame:
    """Compute each machine's log-gap mean and stddev, and share of gaps over the grace period."""
    gap_ms = F.col("gap_ms")
    return (
        compute_heartbeat_gaps(heartbeats_df)
        .groupBy("machine_name")
        .agg(
            F.count(gap_ms).alias("gaps"),
            F.avg(F.log(gap_ms)).alias("log_mean"),
            F.stddev_pop(F.log(gap_ms)).alias("log_spread"),
            F.avg((gap_ms > GRACE_MS).cast("double")).alias("long_share"),
        )
        .filter(F.col("gaps") >= min_gaps)
        .drop("gaps")
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add `cluster_no` using k-means on standardized features, keeping the best of `num_runs`."""
    profiles_df, stats = checkpoint_and_measure(
        profiles_df,
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    non_constant_features = [
        name for name in FEATURES if (stats[f"spread_{name}"] or 0) > _EPSILON
    ]
    if not non_constant_features:
        return profiles_df.withColumn("cluster_no", F.lit(0))

    z_scores = [
        (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in non_constant_features
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    kmeans = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=200, predictionCol="cluster_no"
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(models, key=score_model).transform(features_df).drop("features")
