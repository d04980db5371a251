"""Cluster symbols by price behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import clip
from quotemill.operators.daily import daily_returns
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize_with_metrics

_FEATURES = ("median_return", "median_move", "up_share")
_MAX_Z_SCORE = 3.0


def behaviour_profiles(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each symbol's drift, volatility and fraction of up days, all robust to bad prices."""
    log_return = F.col("log_return")
    return (
        returns.groupBy("symbol")
        .agg(
            F.median(log_return).alias("median_return"),
            F.median(F.abs(log_return)).alias("median_move"),
            (F.count_if(log_return > 0) / F.count("*")).alias("up_share"),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` from the best of ``num_runs`` k-means runs on standardised features."""
    moments = {
        name: F.struct(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )
        for name in _FEATURES
    }
    profiles, metrics = materialize_with_metrics(
        profiles, "profiles", symbols=F.count("*"), **moments
    )
    if not metrics["symbols"]:
        return profiles.withColumn("cluster_id", F.lit(0))

    scaled_features = []
    for name in _FEATURES:
        mean, stddev = metrics[name]
        z_score = (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        scaled_features.append(clip(z_score, _MAX_Z_SCORE))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(k=num_clusters, maxIter=100, tol=0.005, predictionCol="cluster_id")
    models = (
        k_means.fit(features_df, {k_means.seed: seed}) for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five behaviour clusters, such as stable, volatile, rising or falling."""
    return cluster_profiles(
        behaviour_profiles(daily_returns(HISTORY.read(spark, data_dir)))
    )
