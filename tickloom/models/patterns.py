"""Clustering of symbols by intraday trading profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
    zip_with,
)

from tickloom.functions.clock import integer_divide
from tickloom.operators.sessions import join_sessions
from tickloom.sources.scratch import materialize

_SEEDS = range(10)


def build_trading_profiles(
    trades: DataFrame, sessions: DataFrame, num_slices: int = 13, min_trades: int = 50
) -> DataFrame:
    """Build each symbol's ``profile``: the fraction of its trades in each equal-length slice of a session."""
    opens_us = col("opens_us")
    slice_index = integer_divide(
        num_slices * (col("time_ms") * 1000 - opens_us), col("closes_us") - opens_us
    )
    trade_fractions = (
        count_if(col("slice") == i) / count("*") for i in range(num_slices)
    )
    return (
        join_sessions(trades, sessions)
        .withColumn("slice", slice_index)
        .groupBy("symbol")
        .agg(count("*").alias("trades"), array(*trade_fractions).alias("profile"))
        .filter(col("trades") >= min_trades)
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=500, tol=1e-10, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"Found no {num_clusters} clusters that all have members")


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each symbol to a ``cluster`` and compute the Euclidean ``distance`` from its profile to the centroid."""
    profiles = materialize(profiles, "trading-profiles")
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.select(
            "symbol", "trades", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_kmeans(features_df, num_clusters)
    centroid = get(
        lit([center.tolist() for center in model.clusterCenters()]), col("cluster")
    )
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(features_df).select(
        "symbol", "trades", "cluster", distance.alias("distance")
    )
