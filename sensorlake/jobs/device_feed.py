"""Process the nested device feed through its own Bronze, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, row_number, when

from sensorlake import schemas
from sensorlake.jobs.layers import rebuild_layers
from sensorlake.operators.decode import (
    DEVICE_BRONZE_SCHEMA,
    decode_nested,
    with_event_time,
)
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources.versioned import VersionedTable


def deduplicate_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Keep the first message received per sensor and event time. Rows with no time can't be matched, so all are kept."""
    null_time_key = when(isnull("event_time"), col("message_id"))
    # Spark applies the rank limit within each task first, so full groups of duplicates are never shuffled.
    dedup_window = Window.partitionBy("event_time", "sensor_id", null_time_key).orderBy(
        "received_at", "message_id"
    )
    ranked_df = with_event_time(bronze_df).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return ranked_df.filter(col("copy") == 1).select(*bronze_df.columns)


class DeviceFeed:
    """Device feed Bronze, Silver and Gold tables under ``root``. Unlike the main Silver, this keeps ``sensor_id``."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        self.bronze = VersionedTable(spark, f"{root}/bronze", DEVICE_BRONZE_SCHEMA)
        self.silver = VersionedTable(
            spark, f"{root}/silver", f"sensor_id string, {schemas.SILVER}"
        )
        self.gold = VersionedTable(spark, f"{root}/gold", schemas.GOLD)
        self._rules = rules

    def build(self, messages: DataFrame) -> None:
        """Overwrite Bronze (decoded), Silver (deduplicated and cleaned) and Gold (aggregated) from ``messages``."""
        self.bronze.replace(decode_nested(messages))
        readings_df = deduplicate_deliveries(self.bronze.read()).select(
            "sensor_id", *schemas.BRONZE_COLUMNS
        )
        rebuild_layers(readings_df, self.silver, self.gold, self._rules)
