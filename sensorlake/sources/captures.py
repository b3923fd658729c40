"""A town's captured input tables, each stored as a ``<name>.parquet`` file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.sources.tables import Table

CAPTURE_SCHEMAS = {
    "broker_messages": schemas.MESSAGES,
    "batch_messages": schemas.MESSAGES,
    "device_messages": schemas.DEVICE_MESSAGES,
    "bronze_readings": schemas.BRONZE,
    "fleet_readings": schemas.FLEET_READINGS,
    "zone_boxes": schemas.ZONE_BOXES,
    "topic_routes": schemas.TOPIC_ROUTES,
}


def open_capture(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open a captured table for batch or streaming reads."""
    return Table(
        spark, f"{str(data_dir).rstrip('/')}/{name}.parquet", CAPTURE_SCHEMAS[name]
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table as a batch DataFrame."""
    return open_capture(spark, data_dir, name).read()
