"""Bronze-to-Silver cleaning and enrichment. The transforms need no shuffle and work in both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from sensorlake import schemas
from sensorlake.functions.labels import (
    all_of,
    first_match,
    is_number,
    pollution_category,
    time_of_day,
    within,
    assign_zone,
)
from sensorlake.functions.times import parse_time, utc_date, utc_hour
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.rules import DEFAULT_RULES, HIGH_IMPACT, Rules


def cleaning_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the ordered data quality checks that a reading must pass, keyed by rejection reason.

    The timestamp is not checked, and temperature and position only need to be present.
    """
    return {
        "incomplete": all_of(map(is_number, schemas.MEASURED_COLUMNS)),
        "co2_range": within("co2_ppm", rules.co2_range),
        "noise_range": within("noise_db", rules.noise_range),
    }


def clean_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop incomplete and out-of-range readings."""
    return readings.filter(all_of(cleaning_checks(rules).values()))


def with_zone(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``zone`` column based on each reading's coordinates."""
    return readings.withColumn(
        "zone", assign_zone(col("latitude"), col("longitude"), rules)
    )


def enrich_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add parsed time, UTC hour, time of day, pollution category and zone. Invalid timestamps give a null hour."""
    return (
        readings.withColumn("timestamp_parsed", parse_time(col("timestamp")))
        .withColumn("hour", utc_hour("timestamp_parsed"))
        .withColumns(
            {
                "time_of_day": time_of_day(col("hour"), rules),
                "pollution_category": pollution_category(
                    col("co2_ppm"), col("noise_db"), rules
                ),
            }
        )
        .transform(with_zone, rules)
    )


def build_silver(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean and enrich Bronze rows. Duplicates are kept and extra columns pass through."""
    return enrich_readings(clean_readings(bronze, rules), rules)


def filter_timestamped(silver: DataFrame) -> DataFrame:
    """Keep Silver rows with a parsed timestamp. Downstream filters and joins on it will not re-parse the string."""
    time_columns = {name: col(name) for name in ("timestamp_parsed", "hour")}
    return (
        with_columns_evaluated_once(silver, **time_columns)
        .filter(isnotnull("timestamp_parsed"))
        .select(*silver.columns)
    )


def is_high_impact() -> Column:
    """Return a predicate that matches rows in the most severe pollution category."""
    return col("pollution_category") == HIGH_IMPACT


def summarise_cleaning_outcomes(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily count and share of Bronze rows by outcome: ``kept`` or the first failed check."""
    outcome = first_match(
        ((~check, reason) for reason, check in cleaning_checks(rules).items()), "kept"
    )
    return (
        bronze.groupBy(
            utc_date(parse_time(col("timestamp"))).alias("event_date"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share",
            col("row_count")
            / F.sum("row_count").over(Window.partitionBy("event_date")),
        )
    )
