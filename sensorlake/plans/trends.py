"""Queries for air quality and noise trends by zone and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.cluster import new_scratch_path
from sensorlake.operators import gold, sketches, trends
from sensorlake.plans import sql
from sensorlake.plans.inputs import load_gold, load_silver
from sensorlake.sources.captures import load
from sensorlake.sources.tables import Table

TOWN_TIME_ZONE = "Europe/Brussels"

_LOCAL_TIME = f"timezone('{TOWN_TIME_ZONE}', timezone('UTC', timestamp_parsed))"


def gold_local_hours(
    spark: SparkSession, data_dir: str, *, time_zone: str = TOWN_TIME_ZONE
) -> DataFrame:
    """Compute the Gold measures by local hour, so rush hours stay aligned across daylight saving transitions."""
    return gold.summarise_by_local_hour(load_silver(spark, data_dir), time_zone)


GOLD_LOCAL_HOURS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, hour({_LOCAL_TIME})::INT AS local_hour, {sql.MEASURES}
FROM silver GROUP BY ALL
"""


def zone_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold measures per zone and one-hour tumbling window."""
    return gold.summarise_by_window(load_silver(spark, data_dir))


ZONE_WINDOW_SUMMARY_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, date_trunc('hour', timestamp_parsed) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    {sql.MEASURES}
FROM silver WHERE timestamp_parsed IS NOT NULL GROUP BY zone, window_start
"""


def unusual_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly windows where a zone's CO2 is anomalous compared with the same hour over the previous two weeks."""
    return trends.find_anomalous_hours(zone_window_summary(spark, data_dir))


UNUSUAL_ZONE_HOURS_SQL = f"""
WITH hourly AS ({ZONE_WINDOW_SUMMARY_SQL})
SELECT now.zone, now.window_start, now.avg_co2, count(*) AS baseline_days, avg(past.avg_co2) AS baseline_mean,
    greatest(stddev_samp(past.avg_co2), 1) AS baseline_sd, (now.avg_co2 - baseline_mean) / baseline_sd AS z_score
FROM hourly now JOIN hourly past ON past.zone = now.zone AND hour(past.window_start) = hour(now.window_start)
    AND date_diff('day', past.window_start, now.window_start) BETWEEN 1 AND 14
GROUP BY now.zone, now.window_start, now.avg_co2 HAVING baseline_days >= 7 AND abs(z_score) > 2
"""


def pollution_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clean, moderate and high-impact readings by zone and time of day, with subtotals."""
    return trends.compute_category_shares(load_silver(spark, data_dir))


POLLUTION_MIX_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT *, record_count / sum(record_count) OVER (PARTITION BY zone, time_of_day) AS share FROM (
    SELECT coalesce(s.zone, 'all') AS zone, coalesce(s.time_of_day, 'all') AS time_of_day, pollution_category,
        count(*) AS record_count
    FROM silver s GROUP BY pollution_category, CUBE (s.zone, s.time_of_day))
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top three and bottom three hours by mean CO2 and by mean noise."""
    return trends.find_extreme_hours(load_gold(spark, data_dir))


PEAK_HOURS_SQL = f"""
WITH {sql.LAYER_CTES},
means AS (
    SELECT *, unnest(['highest', 'lowest']) AS direction
    FROM gold UNPIVOT (mean_value FOR metric IN (avg_co2, avg_noise)) WHERE hour IS NOT NULL)
SELECT zone, metric, direction, (row_number() OVER ranking)::INT AS place, hour, mean_value
FROM means
WINDOW ranking AS (
    PARTITION BY zone, metric, direction ORDER BY round(mean_value, 6) * if(direction = 'highest', -1, 1), hour)
QUALIFY place <= 3
"""


def daily_noise_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily noise per zone, including the energy-equivalent level (Leq), which a plain dB mean understates."""
    return trends.summarise_daily_noise(load_silver(spark, data_dir))


DAILY_NOISE_LEVELS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, timestamp_parsed::DATE AS event_date, 10 * log10(avg(pow(10, noise_db / 10))) AS leq_db,
    avg(noise_db) AS avg_noise, list(noise_db ORDER BY noise_db)[(count(*) + 9) // 10] AS background_db,
    list(noise_db ORDER BY noise_db)[(9 * count(*) + 9) // 10] AS loud_db, max(noise_db) AS max_db,
    count(*) AS record_count
FROM silver WHERE timestamp_parsed IS NOT NULL GROUP BY zone, event_date
"""


def day_evening_night_noise(
    spark: SparkSession, data_dir: str, *, time_zone: str = TOWN_TIME_ZONE
) -> DataFrame:
    """Compute each zone's daily Lden, which adds a 5 dB penalty to evening noise and 10 dB to night noise."""
    return trends.compute_lden(load_silver(spark, data_dir), time_zone)


DAY_EVENING_NIGHT_NOISE_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, local_time::DATE AS local_date,
    10 * log10(avg(energy) FILTER (hour(local_time) BETWEEN 7 AND 18)) AS day_db,
    10 * log10(avg(energy) FILTER (hour(local_time) BETWEEN 19 AND 22)) AS evening_db,
    10 * log10(avg(energy) FILTER (hour(local_time) NOT BETWEEN 7 AND 22)) AS night_db,
    10 * log10((12 * 10 ** (day_db / 10) + 4 * 10 ** ((evening_db + 5) / 10) + 8 * 10 ** ((night_db + 10) / 10)) / 24)
        AS lden_db,
    count(*) AS record_count
FROM (SELECT zone, 10 ** (noise_db / 10) AS energy, {_LOCAL_TIME} AS local_time FROM silver)
WHERE local_time IS NOT NULL GROUP BY zone, local_date
"""


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of CO2 and noise for each Gold group."""
    return sketches.estimate_zone_percentiles(load_silver(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of active sensors per zone and day, then estimate distinct counts and rollups from the sketches."""
    sketch_table = Table(
        spark,
        new_scratch_path(spark, "sensor-sketches"),
        sketches.SENSOR_SKETCHES_SCHEMA,
    )
    sketch_table.append(
        sketches.build_sensor_sketches(load(spark, data_dir, "fleet_readings"))
    )
    return sketches.estimate_active_sensors(sketch_table.read())
