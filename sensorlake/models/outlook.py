"""Forecast CO2 and predict the risk of high-impact readings using only location and time features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from sensorlake.functions.grid import cell_axes
from sensorlake.functions.times import HOUR, is_weekend, to_micros, utc_hour
from sensorlake.models.backoff import BackoffMeans
from sensorlake.operators.silver import filter_timestamped, is_high_impact


def _with_time_features(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns(
        {"hour": utc_hour(timestamp_col), "weekend": is_weekend(timestamp_col)}
    )


def forecast_co2(silver: DataFrame, start: datetime, hours: int = 168) -> DataFrame:
    """Forecast each zone's hourly mean CO2 from ``start``, using its earlier weekday and weekend profiles."""
    history = _with_time_features(
        filter_timestamped(silver).filter(col("timestamp_parsed") < start),
        "timestamp_parsed",
    )
    model = BackoffMeans.fit(
        history, col("co2_ppm"), [["zone"], ["hour"], ["weekend"]], prior_weight=1
    )
    forecast_windows = (
        model.totals.groupBy("zone")
        .agg(F.sum("row_count").alias("training_rows"))
        .withColumn("ahead", explode(sequence(lit(0), lit(hours - 1))))
        .withColumn(
            "window_start",
            timestamp_micros(unix_micros(lit(start)) + col("ahead") * to_micros(HOUR)),
        )
    )
    predictions = model.with_prediction(
        _with_time_features(forecast_windows, "window_start"), "forecast_co2"
    )
    return predictions.select("zone", "window_start", "training_rows", "forecast_co2")


def predict_high_impact_risk(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Return the predicted risk and observed label for readings at or after ``train_before``.

    The risk is the historical rate of high-impact readings for that hour and day type (weekday or weekend), refined
    by zone, then by grid cells of about 1 km and 100 m.
    """
    readings = _with_time_features(
        filter_timestamped(silver), "timestamp_parsed"
    ).select(
        "*",
        is_high_impact().alias("is_high"),
        *cell_axes(100, "area"),
        *cell_axes(1000, "block"),
    )
    is_training = col("timestamp_parsed") < train_before
    hierarchy = [
        ["hour", "weekend"],
        ["zone"],
        ["area_y", "area_x"],
        ["block_y", "block_x"],
    ]
    model = BackoffMeans.fit(
        readings.filter(is_training),
        col("is_high").cast("int"),
        hierarchy,
        prior_weight=3,
    )
    predictions = model.with_prediction(readings.filter(~is_training), "risk")
    return predictions.select(
        "timestamp_parsed", "latitude", "longitude", "zone", "is_high", "risk"
    )
