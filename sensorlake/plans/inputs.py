"""Input loaders shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.fleet import Fleet
from sensorlake.operators.gold import build_gold
from sensorlake.operators.silver import build_silver
from sensorlake.sources.captures import open_capture, load
from sensorlake.sources.messages import LogSource


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the captured Bronze table."""
    return build_silver(load(spark, data_dir, "bronze_readings"))


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the captured Bronze table."""
    return build_gold(load_silver(spark, data_dir))


def load_fleet(spark: SparkSession, data_dir: str) -> Fleet:
    """Load the captured fleet readings."""
    return Fleet(load(spark, data_dir, "fleet_readings"))


def open_broker_log(spark: SparkSession, data_dir: str, **source_options) -> LogSource:
    """Open the captured broker log as a source, subscribed to the main topic by default."""
    return LogSource(
        open_capture(spark, data_dir, "broker_messages").path, **source_options
    )
