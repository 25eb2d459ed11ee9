"""Cluster locations by climate so that they can share hazard bands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    parse_plain_decimal,
)
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.dedup import get_latest_observations
from galewatch.session import materialize

FEATURES = ("temperature_mean", "temperature_sd", "humidite_mean")
_ROUNDING_TOLERANCE = 1e-9


def compute_climate_features(
    observations: DataFrame, min_observations: int = 24
) -> DataFrame:
    """Compute temperature mean and standard deviation, and mean humidity, for locations with enough valid data."""
    latest_df = with_columns_no_pushdown(
        get_latest_observations(observations), humidite=parse_plain_decimal("humidite")
    )
    return (
        latest_df.filter(
            TEMPERATURE_RANGE.holds("temperature") & HUMIDITY_RANGE.holds("humidite")
        )
        .groupBy("location")
        .agg(
            F.count("*").alias("observations"),
            F.avg("temperature").alias("temperature_mean"),
            F.stddev_pop("temperature").alias("temperature_sd"),
            F.avg("humidite").alias("humidite_mean"),
        )
        .filter(F.col("observations") >= min_observations)
        .drop("observations")
    )


def cluster_climates(
    observations: DataFrame, n_clusters: int = 5, n_init: int = 2
) -> DataFrame:
    """Return each location's features and ``cluster``, from the best of ``n_init`` k-means runs on z-scores."""
    features_df = materialize(compute_climate_features(observations))
    feature_stats = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return features_df.withColumn("cluster", F.lit(0))
    z_scores = (
        (F.col(name) - mean) / stddev if stddev > _ROUNDING_TOLERANCE else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    scaled_df = features_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    models = (
        KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
            scaled_df
        )
        for seed in range(n_init)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(scaled_df)
        .drop("features")
    )
