"""Reports on air quality and noise trends by zone and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    from_utc_timestamp,
    greatest,
    lit,
    log10,
    pmod,
    row_number,
    stddev_samp,
    when,
    zeroifnull,
)

from sensorlake.cluster import materialize
from sensorlake.functions.times import DAY, period_number, utc_date, utc_hour
from sensorlake.operators.panels import unpivot_hourly_means
from sensorlake.operators.series import OrderedSeries, sum_aggregate
from sensorlake.operators.silver import filter_timestamped

SUBTOTAL_LABEL = "all"

# The periods of the day-evening-night noise level (Lden): local start hour, length in hours and penalty in dB.
_NOISE_PERIODS = {"day": (7, 12, 0), "evening": (19, 4, 5), "night": (23, 8, 10)}


def compute_category_shares(silver: DataFrame) -> DataFrame:
    """Compute each pollution category's count and share by zone and time of day, with subtotals labelled ``all``."""
    counts = silver.groupBy("zone", "time_of_day", "pollution_category").count()
    group_window = Window.partitionBy("zone", "time_of_day")
    grouping_sets = [("zone", "time_of_day"), ("zone",), ("time_of_day",), ()]
    return (
        counts.groupingSets(
            [(*keys, "pollution_category") for keys in grouping_sets],
            *counts.columns[:3],
        )
        .agg(F.sum("count").alias("record_count"))
        .fillna(SUBTOTAL_LABEL, ["zone", "time_of_day"])
        .withColumn(
            "share", col("record_count") / F.sum("record_count").over(group_window)
        )
    )


def find_extreme_hours(gold: DataFrame, top_n: int = 3) -> DataFrame:
    """Find each zone's ``top_n`` highest and lowest hours of day per metric.

    Means are compared to 6 decimal places, and the earlier hour ranks first in a tie.
    """
    rounded = F.round("mean_value", 6)
    rank_window = Window.partitionBy("zone", "metric", "direction").orderBy(
        when(col("direction") == "highest", -rounded).otherwise(rounded), "hour"
    )
    return (
        unpivot_hourly_means(gold)
        .withColumn("direction", explode(lit(["highest", "lowest"])))
        .select(
            "zone",
            "metric",
            "direction",
            row_number().over(rank_window).alias("place"),
            "hour",
            "mean_value",
        )
        .filter(col("place") <= top_n)
    )


def summarise_daily_noise(silver: DataFrame) -> DataFrame:
    """Compute the energy-equivalent noise level (Leq), mean, exact p10 and p90, and peak per zone and day.

    Readings are pre-aggregated to one count per distinct level, and the percentiles come from the cumulative count.
    """
    group_keys = ("zone", "event_date")
    histogram = materialize(
        filter_timestamped(silver)
        .groupBy("zone", utc_date("timestamp_parsed").alias("event_date"), "noise_db")
        .count()
    )
    noise, count = col("noise_db"), col("count")
    cumulative = OrderedSeries.of(
        histogram, keys=group_keys, order=["noise_db"]
    ).with_totals(
        histogram,
        before={"quieter": sum_aggregate(count)},
        overall={"readings": sum_aggregate(count)},
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count) / F.sum(count)

    def decile(n: int) -> Column:
        return F.min(
            when((zeroifnull("quieter") + count) * 10 >= col("readings") * n, noise)
        )

    return cumulative.groupBy(*group_keys).agg(
        (10 * log10(weighted_mean(F.pow(10.0, noise / 10)))).alias("leq_db"),
        weighted_mean(noise).alias("avg_noise"),
        decile(1).alias("background_db"),
        decile(9).alias("loud_db"),
        F.max(noise).alias("max_db"),
        F.sum(count).alias("record_count"),
    )


def compute_lden(silver: DataFrame, time_zone: str) -> DataFrame:
    """Compute the day, evening and night Leq, and the combined ``lden_db``, per zone and local date.

    Lden is the indicator used for noise limits. It is null unless all three periods have readings.
    """
    local_time = from_utc_timestamp("timestamp_parsed", time_zone)
    energy = F.pow(10.0, col("noise_db") / 10)
    hour = utc_hour(local_time)
    period_levels, weighted_energies = [], []
    for name, (start_hour, duration_hours, penalty_db) in _NOISE_PERIODS.items():
        mean_energy = avg(when(pmod(hour - start_hour, 24) < duration_hours, energy))
        period_levels.append((10 * log10(mean_energy)).alias(f"{name}_db"))
        weighted_energies.append(
            mean_energy * (duration_hours / 24 * 10 ** (penalty_db / 10))
        )
    return (
        filter_timestamped(silver)
        .groupBy("zone", utc_date(local_time).alias("local_date"))
        .agg(
            *period_levels,
            (10 * log10(sum(weighted_energies))).alias("lden_db"),
            F.count("*").alias("record_count"),
        )
    )


def find_anomalous_hours(
    hourly: DataFrame, lookback_days: int = 14, min_days: int = 7, threshold: float = 2
) -> DataFrame:
    """Find hours whose mean CO2 is more than ``threshold`` standard deviations from the same hour on previous days.

    ``hourly`` has one row per zone and ``window_start``. The standard deviation has a floor of 1 ppm, so that minor
    fluctuations around a flat baseline are not flagged as anomalies.
    """
    baseline_window = (
        Window.partitionBy("zone", utc_hour("window_start"))
        .orderBy(period_number("window_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        hourly.select(
            "zone",
            "window_start",
            "avg_co2",
            F.count("avg_co2").over(baseline_window).alias("baseline_days"),
            avg("avg_co2").over(baseline_window).alias("baseline_mean"),
            greatest(stddev_samp("avg_co2").over(baseline_window), lit(1.0)).alias(
                "baseline_sd"
            ),
        )
        .withColumn(
            "z_score", (col("avg_co2") - col("baseline_mean")) / col("baseline_sd")
        )
        .filter((col("baseline_days") >= min_days) & (F.abs("z_score") > threshold))
    )
