"""Impute CO2 from a reading's other fields to recover rows that fail validation only on CO2."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    cos,
    count,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sin,
    unix_seconds,
    when,
)

from sensorlake import schemas
from sensorlake.cluster import materialize
from sensorlake.functions.labels import all_of, is_number, within
from sensorlake.functions.times import DAY, SECOND, is_weekend
from sensorlake.models.outliers import PLAUSIBLE_CELSIUS
from sensorlake.operators.silver import filter_timestamped, enrich_readings
from sensorlake.rules import DEFAULT_RULES, Rules

_DAILY_HARMONICS = 3
_RIDGE_PENALTY = 0.001

# The model's numeric inputs and the bin widths used to aggregate training rows: half an hour, 5 dB and 5 degrees.
_BIN_WIDTHS = {"day_share": 1 / 48, "loudness": 0.5, "warmth": 0.5}


def _with_normalised_inputs(readings: DataFrame) -> DataFrame:
    """Add model inputs, centring noise and temperature on typical urban values and limiting the effect of outliers."""
    temperature = col("temperature_c")
    seconds_per_day = DAY // SECOND
    return readings.withColumns(
        {
            "weekend": is_weekend("timestamp_parsed"),
            "day_share": pmod(unix_seconds("timestamp_parsed"), seconds_per_day)
            / seconds_per_day,
            "loudness": (least(greatest("noise_db", lit(30)), lit(90)) - 55) / 10,
            "warmth": when(
                temperature.between(*PLAUSIBLE_CELSIUS), (temperature - 15) / 10
            ).otherwise(0.0),
        }
    )


def _with_features(inputs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``features``: noise, temperature and daily Fourier terms, plus their weekend and zone interactions."""
    angles = (
        col("day_share") * (2 * math.pi * harmonic)
        for harmonic in range(1, _DAILY_HARMONICS + 1)
    )
    terms = [
        lit(1.0),
        "loudness",
        "warmth",
        *(trig_fn(angle) for angle in angles for trig_fn in (sin, cos)),
    ]
    zones = dict.fromkeys(box.name for box in rules.zone_boxes)
    indicators = [col("weekend"), *(col("zone") == zone for zone in zones)]
    zeros = array_repeat(lit(0.0), len(terms))
    features = concat(
        "terms",
        *(when(indicator, col("terms")).otherwise(zeros) for indicator in indicators),
    )
    return inputs.withColumn("terms", array(*terms)).withColumn(
        "features", array_to_vector(features)
    )


def _aggregate_into_bins(training_df: DataFrame) -> DataFrame:
    """Aggregate training data into one weighted row per bin. The bin count is bounded regardless of input size."""
    bin_cols = (
        floor(col(name) / width).alias(f"{name}_pool")
        for name, width in _BIN_WIDTHS.items()
    )
    return training_df.groupBy("zone", "weekend", *bin_cols).agg(
        *(avg(name).alias(name) for name in _BIN_WIDTHS),
        avg(log("co2_ppm")).alias("label"),
        count("*").alias("weight"),
        F.min("co2_ppm").alias("least"),
        F.max("co2_ppm").alias("greatest"),
    )


def with_predicted_co2(
    bronze: DataFrame, train_before: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``predicted_co2`` to timestamped readings whose non-CO2 fields are valid, excluding the training rows.

    The model is a ridge regression on log CO2, which limits the effect of spikes. It is trained in one pass on valid
    values before ``train_before``. Predictions are clamped to the training range, or null without training data.
    """
    other_columns = (name for name in schemas.MEASURED_COLUMNS if name != "co2_ppm")
    valid_df = bronze.filter(
        all_of(map(is_number, other_columns)) & within("noise_db", rules.noise_range)
    )
    readings = _with_normalised_inputs(
        filter_timestamped(enrich_readings(valid_df, rules))
    )
    has_valid_co2 = (
        isnotnull("co2_ppm") & within("co2_ppm", rules.co2_range) & (col("co2_ppm") > 0)
    )
    is_training = has_valid_co2 & (col("timestamp_parsed") < train_before)
    training_bins = materialize(_aggregate_into_bins(readings.filter(is_training)))
    scoring_df = readings.filter(~is_training)

    min_co2, max_co2 = training_bins.agg(F.min("least"), F.max("greatest")).first()
    if min_co2 == max_co2:
        return scoring_df.select(
            *schemas.BRONZE_COLUMNS, lit(min_co2).cast("double").alias("predicted_co2")
        )
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="normal", weightCol="weight"
    )
    scored = regression.fit(_with_features(training_bins, rules)).transform(
        _with_features(scoring_df, rules)
    )
    predicted = least(greatest(exp("prediction"), lit(min_co2)), lit(max_co2))
    return scored.select(*schemas.BRONZE_COLUMNS, predicted.alias("predicted_co2"))
