"""Cluster grid cells by their daily CO2 profile, as an alternative to manually defined zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, when

from sensorlake.cluster import materialize
from sensorlake.functions.grid import cell_axes
from sensorlake.operators.silver import filter_timestamped
from sensorlake.rules import DEFAULT_RULES, NIGHT, Rules


def build_day_profiles(
    silver: DataFrame, cells_per_degree: int = 1000, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return mean CO2 per time-of-day band, as ``<band>_co2``, for cells with readings in every band."""
    bands = dict.fromkeys([*(band.name for band in rules.day_bands), NIGHT])
    means = (
        avg(when(col("time_of_day") == band, col("co2_ppm"))).alias(f"{band}_co2")
        for band in bands
    )
    return (
        filter_timestamped(silver)
        .groupBy(*cell_axes(cells_per_degree))
        .agg(*means)
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the unscaled profiles, weighting all cells equally."""
    feature_cols = [name for name in profiles.columns if name.endswith("_co2")]
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    if features_df.isEmpty():
        return features_df.select(*profiles.columns, lit(0).alias("cluster_id"))
    # A single outlier can dominate an initialisation step, so use one step per cluster.
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        predictionCol="cluster_id",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
