"""Queries that fit a model to the readings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.models import calibration, imputation, outliers, outlook, profiles
from sensorlake.plans import sql
from sensorlake.plans.inputs import load_silver
from sensorlake.sources.captures import load

TRAINING_END = datetime(2025, 3, 31, tzinfo=UTC)


def impute_co2(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict CO2 from each reading's other fields, for all usable rows outside the training set."""
    return imputation.with_predicted_co2(
        load(spark, data_dir, "bronze_readings"), train_before
    )


def forecast_zone_co2(
    spark: SparkSession, data_dir: str, *, start: datetime = TRAINING_END
) -> DataFrame:
    """Forecast each zone's hourly mean CO2 for the week beginning at ``start``."""
    return outlook.forecast_co2(load_silver(spark, data_dir), start)


def predict_high_impact(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict high-impact risk from location and time features only, for all readings outside the training set."""
    return outlook.predict_high_impact_risk(load_silver(spark, data_dir), train_before)


def cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into four clusters by their daily CO2 profile."""
    return profiles.cluster_profiles(
        profiles.build_day_profiles(load_silver(spark, data_dir))
    )


def score_odd_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range readings that are multivariate outliers for their zone in CO2, noise and temperature."""
    return outliers.find_outliers(load_silver(spark, data_dir))


# The squared Mahalanobis distance is the sum of three squared standardised residuals:
# CO2, noise given CO2, and temperature given both.
SCORE_ODD_READINGS_SQL = f"""
WITH {sql.LAYER_CTES},
fits AS (
    SELECT zone, avg(co2_ppm) AS mean_c, avg(noise_db) AS mean_n, avg(temperature_c) AS mean_t,
        var_samp(co2_ppm) AS var_c, covar_samp(co2_ppm, noise_db) / var_c AS n_on_c,
        covar_samp(co2_ppm, temperature_c) / var_c AS t_on_c, var_samp(noise_db) - n_on_c ** 2 * var_c AS var_n,
        (covar_samp(noise_db, temperature_c) - n_on_c * t_on_c * var_c) / var_n AS t_on_n,
        var_samp(temperature_c) - t_on_c ** 2 * var_c - t_on_n ** 2 * var_n AS var_t
    FROM silver WHERE temperature_c BETWEEN -50 AND 60
    GROUP BY zone HAVING count(*) >= 30 AND least(var_c, var_n, var_t) > 1e-9),
residuals AS (
    SELECT *, co2_ppm - mean_c AS c, noise_db - mean_n - n_on_c * c AS n,
        temperature_c - mean_t - t_on_c * c - t_on_n * n AS t
    FROM silver JOIN fits USING (zone) WHERE isfinite(temperature_c))
SELECT zone, "timestamp", co2_ppm, noise_db, temperature_c, latitude, longitude,
    c * c / var_c + n * n / var_n + t * t / var_t AS score
FROM residuals WHERE score > 16.27
"""


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's CO2 offset relative to the other sensors in the same grid cell and hour."""
    return calibration.estimate_sensor_offsets(load(spark, data_dir, "fleet_readings"))


def _calibration_step_sql(number: int) -> str:
    return f"""
offsets_{number} AS (
    SELECT sensor_id, count(*) AS slot_count, sum(m - level) / (slot_count + 1) AS offset_ppm FROM (
        SELECT sensor_id, m, avg(m - offset_ppm) OVER (PARTITION BY slot) AS level
        FROM means JOIN offsets_{number - 1} USING (sensor_id))
    GROUP BY sensor_id)"""


CALIBRATE_SENSORS_SQL = f"""
WITH {sql.FLEET_CTE},
means AS MATERIALIZED (
    SELECT sensor_id, (floor(latitude * 1000), floor(longitude * 1000), date_trunc('hour', event_time)) AS slot,
        avg(co2_ppm) AS m
    FROM timed WHERE {sql.CO2_IN_RANGE} AND {sql.HAS_VALID_COORDINATES}
    GROUP BY sensor_id, slot QUALIFY count(*) OVER (PARTITION BY slot) >= 2),
offsets_0 AS (SELECT DISTINCT sensor_id, 0 AS offset_ppm FROM means),
{",".join(map(_calibration_step_sql, range(1, 11)))}
SELECT * FROM offsets_10
"""
