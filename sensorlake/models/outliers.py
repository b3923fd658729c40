"""Detect readings that pass the range checks but are multivariate CO2, noise and temperature outliers in their zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
)

from sensorlake import schemas

PLAUSIBLE_CELSIUS = (-50, 60)

# The 99.9% quantile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# Below this determinant a correlation matrix is singular up to floating-point error.
_SINGULARITY_TOLERANCE = 1e-12


def find_outliers(
    silver: DataFrame, min_score: float = OUTLIER_THRESHOLD, min_rows: int = 30
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from their zone's mean exceeds ``min_score``.

    Zone statistics use only rows with plausible temperatures. Zones with too few such rows or a singular covariance
    matrix are skipped. The statistics have one row per configured zone and are broadcast to avoid shuffling readings.
    """
    axes = {"c": "co2_ppm", "n": "noise_db", "t": "temperature_c"}
    stddevs = {axis: stddev_samp(name) for axis, name in axes.items()}
    cn = col("corr_cn")
    ct = col("corr_ct")
    nt = col("corr_nt")
    zone_stats = (
        silver.filter(col("temperature_c").between(*PLAUSIBLE_CELSIUS))
        .groupBy("zone")
        .agg(
            count("*").alias("fitted_rows"),
            *(avg(name).alias(f"mean_{axis}") for axis, name in axes.items()),
            *(stddevs[axis].alias(f"spread_{axis}") for axis in axes),
            *(
                try_divide(covar_samp(axes[x], axes[y]), stddevs[x] * stddevs[y]).alias(
                    f"corr_{x}{y}"
                )
                for x, y in ("cn", "ct", "nt")
            ),
        )
        .withColumn("determinant", 1 + 2 * cn * ct * nt - cn * cn - ct * ct - nt * nt)
        .filter(
            (col("fitted_rows") >= min_rows)
            & (col("determinant") > _SINGULARITY_TOLERANCE)
        )
    )
    # The quadratic form of the z-scores with the inverse correlation matrix, expanded using cofactors.
    c, n, t = (
        (col(name) - col(f"mean_{axis}")) / col(f"spread_{axis}")
        for axis, name in axes.items()
    )
    squared_terms = (
        c * c * (1 - nt * nt) + n * n * (1 - ct * ct) + t * t * (1 - cn * cn)
    )
    cross_terms = (
        c * n * (ct * nt - cn) + c * t * (cn * nt - ct) + n * t * (cn * ct - nt)
    )
    return (
        silver.filter(F.abs("temperature_c") < float("inf"))
        .join(broadcast(zone_stats), "zone")
        .select(
            "zone",
            *schemas.BRONZE_COLUMNS,
            ((squared_terms + 2 * cross_terms) / col("determinant")).alias("score"),
        )
        .filter(col("score") > min_score)
    )
