"""Sensor health and time-series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import clocks, faults, sketches, timelines
from sensorlake.operators.fleet import deduplicate
from sensorlake.plans import sql
from sensorlake.plans.inputs import load_fleet
from sensorlake.sources.captures import load

_CLOCK_OFFSET = sql.micros_between("arrival_time", "event_time")
_PAUSE = sql.micros_between("lag(event_time) OVER w", "event_time")
_BY_EVENT_TIME = "WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)"
_IN_RANGE = f"first_copies WHERE {sql.CO2_IN_RANGE} AND {sql.NOISE_IN_RANGE}"
_FROZEN_RUNS = sql.numbered_runs_cte(
    f"first_copies WHERE {sql.HAS_ALL_VALUES}", sql.VALUES_UNCHANGED
)


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and event time, keeping the earliest arrival and counting the copies."""
    return deduplicate(load(spark, data_dir, "fleet_readings"))


DEDUPLICATE_READINGS_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT sensor_id, event_time, seq, arrival_time, temperature, humidity, co2_ppm, noise_dba, latitude, longitude,
    battery, fw, copies
FROM first_copies
JOIN (SELECT sensor_id, event_time, count(*) AS copies FROM timed GROUP BY ALL) USING (sensor_id, event_time)
"""


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three readings in which a sensor's values stay constant while event time advances."""
    return faults.find_frozen_runs(load_fleet(spark, data_dir))


STUCK_RUNS_SQL = f"""
WITH {sql.FLEET_CTE}, {_FROZEN_RUNS}
SELECT sensor_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS run_length,
    min(co2_ppm) AS co2_ppm, min(noise_dba) AS noise_dba
FROM runs GROUP BY sensor_id, run HAVING run_length >= 3
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's ten-second time series and estimate the number of missing readings."""
    return faults.find_gaps(load_fleet(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT sensor_id, lag(event_time) OVER w AS gap_start, event_time AS gap_end, {_PAUSE} / 1e6 AS gap_seconds,
    greatest(({_PAUSE} + 5000000) // 10000000 - 1, 1) AS missed
FROM first_copies {_BY_EVENT_TIME} QUALIFY gap_seconds > 13.5
"""


def clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's clock skew as the exact median of event time minus arrival time."""
    return clocks.estimate_skew(load_fleet(spark, data_dir))


CLOCK_SKEW_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT sensor_id, count(*) AS reading_count, median({_CLOCK_OFFSET}) / 1e6 AS skew_seconds,
    abs(skew_seconds) > 30 AS out_of_spec
FROM timed GROUP BY sensor_id
"""


def correct_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading's event time by subtracting its sensor's clock skew."""
    fleet = load_fleet(spark, data_dir)
    corrected = clocks.with_corrected_time(fleet.timed, fleet)
    return corrected.select(
        "seq", "sensor_id", "event_time", "skew_micros", "corrected_time"
    )


CORRECT_CLOCKS_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT seq, sensor_id, event_time, floor(median({_CLOCK_OFFSET}) OVER (PARTITION BY sensor_id))::BIGINT AS skew_micros,
    make_timestamp(epoch_us(event_time) - skew_micros) AS corrected_time
FROM timed
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that arrive after a newer reading from the same sensor, with their event-time lateness."""
    return clocks.find_late_arrivals(load_fleet(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT seq, sensor_id, event_time, arrival_time, max(event_time) OVER earlier AS newest_seen,
    {sql.micros_between("event_time", "newest_seen")} / 1e6 AS late_seconds
FROM timed WHERE event_time <= arrival_time + INTERVAL 24 HOUR
WINDOW earlier AS (PARTITION BY sensor_id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_time < newest_seen
"""


def watermark_delay_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would treat as too late."""
    return clocks.count_late_by_watermark(load(spark, data_dir, "fleet_readings"))


WATERMARK_DELAY_STUDY_SQL = f"""
WITH {sql.FLEET_CTE},
used AS (
    SELECT {sql.micros_between("event_time", "max(event_time) OVER earlier")} AS lateness
    FROM fleet WHERE event_time < arrival_time + INTERVAL 5 MINUTE
    WINDOW earlier AS (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, late_count / nullif(total_count, 0) AS late_share FROM (
    SELECT delay_minutes, (SELECT count(*) FROM used WHERE lateness > delay_minutes * 60e6) AS late_count,
        (SELECT count(*) FROM used) AS total_count
    FROM unnest([1, 10, 60, 360, 1440]) candidates(delay_minutes))
"""


def arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buffer flushes: at least three arrivals from one sensor, each within two seconds of the previous one."""
    return faults.find_bursts(load_fleet(spark, data_dir))


ARRIVAL_BURSTS_SQL = f"""
WITH {sql.FLEET_CTE},
{sql.numbered_runs_cte("timed", "arrival_time <= lag(arrival_time) OVER w + INTERVAL 2 SECOND", "arrival_time, seq")}
SELECT sensor_id, min(arrival_time) AS burst_start, max(arrival_time) AS burst_end, count(*) AS burst_size,
    min(event_time) AS oldest_event
FROM runs GROUP BY sensor_id, run HAVING burst_size >= 3
"""


def co2_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CO2 values that pass the range check but deviate sharply from the sensor's rolling median."""
    return faults.find_spikes(load_fleet(spark, data_dir))


CO2_SPIKES_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT sensor_id, event_time, co2_ppm, median(co2_ppm) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
FROM first_copies WHERE {sql.CO2_IN_RANGE} {_BY_EVENT_TIME} QUALIFY abs(co2_ppm - local_median) > 300
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position changes between a sensor's consecutive readings that exceed both distance and speed thresholds."""
    return faults.find_position_jumps(load_fleet(spark, data_dir))


POSITION_JUMPS_SQL = f"""
WITH {sql.FLEET_CTE},
moves AS (
    SELECT *, lag(event_time) OVER w AS left_at, lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
    FROM first_copies WHERE {sql.HAS_VALID_COORDINATES} {_BY_EVENT_TIME})
SELECT sensor_id, left_at, event_time, latitude, longitude,
    2 * 6371000 * asin(sqrt(sin(radians(latitude - from_lat) / 2) ** 2
        + cos(radians(from_lat)) * cos(radians(latitude)) * sin(radians(longitude - from_lon) / 2) ** 2)) AS metres,
    metres * 1e6 / {sql.micros_between("left_at", "event_time")} AS speed
FROM moves WHERE metres > 500 AND speed > 50
"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a maintenance report with one row of combined fault metrics per sensor."""
    return faults.build_health_report(load_fleet(spark, data_dir))


SENSOR_HEALTH_REPORT_SQL = f"""
SELECT traffic.*, coalesce(gaps.n, 0)::BIGINT AS missed_count, coalesce(stuck.n, 0)::BIGINT AS stuck_count,
    coalesce(late.n, 0) AS late_count, coalesce(bursts.n, 0) AS burst_count, skew_seconds
FROM (
    SELECT sensor_id, count(*) AS message_count, {sql.to_utc("max(arrival_time)")} AS last_seen,
        count(*) - count(event_time) AS untimed_count, count(event_time) - count(DISTINCT event_time) AS duplicate_count
    FROM fleet_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id) traffic
LEFT JOIN (SELECT sensor_id, sum(missed) AS n FROM ({REPORTING_GAPS_SQL}) GROUP BY ALL) gaps USING (sensor_id)
LEFT JOIN (SELECT sensor_id, sum(run_length) AS n FROM ({STUCK_RUNS_SQL}) GROUP BY ALL) stuck USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) AS n FROM ({LATE_ARRIVALS_SQL}) GROUP BY ALL) late USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) AS n FROM ({ARRIVAL_BURSTS_SQL}) GROUP BY ALL) bursts USING (sensor_id)
LEFT JOIN ({CLOCK_SKEW_SQL}) USING (sensor_id)
"""


def trusted_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold after removing duplicate and stuck readings and correcting clock skew."""
    return faults.build_fault_filtered_gold(load_fleet(spark, data_dir))


TRUSTED_GOLD_SQL = f"""
WITH {sql.FLEET_CTE}, {_FROZEN_RUNS}
SELECT {sql.ZONE} AS zone, hour(corrected_time)::INT AS hour, {sql.MEASURES}, count(DISTINCT sensor_id) AS sensor_count
FROM first_copies JOIN (SELECT seq, corrected_time FROM ({CORRECT_CLOCKS_SQL})) USING (seq)
WHERE {sql.IS_VALID} AND seq NOT IN (SELECT seq FROM runs QUALIFY count(*) OVER (PARTITION BY sensor_id, run) >= 3)
GROUP BY ALL
"""


def chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (sensors that send over 1% of a day's messages) using bounded memory."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "fleet_readings"))


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's battery discharge cycles and their drain rates."""
    return timelines.find_discharge_cycles(load_fleet(spark, data_dir))


BATTERY_CYCLES_SQL = f"""
WITH {sql.FLEET_CTE},
{sql.numbered_runs_cte("first_copies WHERE battery BETWEEN 0 AND 100", "battery <= lag(battery) OVER w + 10")}
SELECT sensor_id, min(event_time) AS start_time, max(event_time) AS end_time,
    arg_min(battery, event_time) AS start_level, arg_max(battery, event_time) AS end_level, count(*) AS reading_count,
    (start_level - end_level) / nullif({sql.micros_between("start_time", "end_time")} / 3600e6, 0) AS drain_per_hour
FROM runs GROUP BY sensor_id, run
"""


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each sensor's firmware version, including rollbacks."""
    return timelines.find_firmware_periods(load_fleet(spark, data_dir))


FIRMWARE_HISTORY_SQL = f"""
WITH {sql.FLEET_CTE}, {sql.numbered_runs_cte("first_copies WHERE fw IS NOT NULL", "fw = lag(fw) OVER w")}
SELECT sensor_id, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY sensor_id ORDER BY run) AS valid_to, fw, count(*) AS reading_count
FROM runs GROUP BY sensor_id, run, fw
"""


def high_impact_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor stayed in the high-impact category for at least a minute."""
    return timelines.find_high_impact_episodes(load_fleet(spark, data_dir))


HIGH_IMPACT_EPISODES_SQL = f"""
WITH {sql.FLEET_CTE},
flagged AS (SELECT *, co2_ppm >= 800 OR noise_dba >= 70 AS high FROM {_IN_RANGE}),
{sql.numbered_runs_cte("flagged", f"high = lag(high) OVER w AND {_PAUSE} <= 60e6")}
SELECT sensor_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reading_count,
    max(co2_ppm) AS peak_co2, max(noise_dba) AS peak_noise
FROM runs WHERE high GROUP BY sensor_id, run HAVING end_time >= start_time + INTERVAL 60 SECOND
"""


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each sensor's readings into zone visits, with the mean CO2 and previous zone of each visit."""
    return timelines.find_zone_visits(load_fleet(spark, data_dir))


ZONE_VISITS_SQL = f"""
WITH {sql.FLEET_CTE},
located AS (SELECT *, {sql.ZONE} AS zone FROM first_copies WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
{sql.numbered_runs_cte("located", f"zone = lag(zone) OVER w AND {_PAUSE} <= 300e6")}
SELECT sensor_id, min(event_time) AS entered_at, max(event_time) AS left_at, zone,
    lag(zone) OVER (PARTITION BY sensor_id ORDER BY run) AS previous_zone, count(*) AS reading_count,
    avg(co2_ppm) FILTER ({sql.CO2_IN_RANGE}) AS avg_co2
FROM runs GROUP BY sensor_id, run, zone
"""


def rolling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean CO2 and peak noise over a trailing 15-minute window at every reading."""
    return timelines.compute_rolling_exposure(load_fleet(spark, data_dir))


ROLLING_EXPOSURE_SQL = f"""
WITH {sql.FLEET_CTE}
SELECT sensor_id, event_time, count(*) OVER w AS window_count, avg(co2_ppm) OVER w AS avg_co2,
    max(noise_dba) OVER w AS max_noise
FROM {_IN_RANGE}
WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_us(event_time) RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW)
"""


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's CO2 to one-minute intervals, linearly interpolating gaps of up to five minutes."""
    return timelines.resample_co2(load_fleet(spark, data_dir))


RESAMPLE_MINUTES_SQL = f"""
WITH {sql.FLEET_CTE},
kept AS (SELECT sensor_id, event_time, co2_ppm FROM first_copies WHERE {sql.CO2_IN_RANGE}),
grid AS (
    SELECT DISTINCT sensor_id, date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS grid_time FROM kept)
SELECT grid.sensor_id, grid_time,
    a.co2_ppm + (b.co2_ppm - a.co2_ppm) * {sql.micros_between("a.event_time", "grid_time")}
        / greatest({sql.micros_between("a.event_time", "b.event_time")}, 1) AS co2_ppm,
    {sql.micros_between("a.event_time", "b.event_time")} / 1e6 AS span_seconds
FROM grid
ASOF JOIN kept a ON a.sensor_id = grid.sensor_id AND a.event_time <= grid_time
ASOF JOIN kept b ON b.sensor_id = grid.sensor_id AND b.event_time >= grid_time
WHERE span_seconds <= 300
"""
