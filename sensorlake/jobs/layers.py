"""Build and maintain Silver and Gold in batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from sensorlake.cluster import materialize
from sensorlake.functions.times import utc_date
from sensorlake.operators.decode import decode_flat
from sensorlake.operators.gold import build_gold
from sensorlake.operators.silver import build_silver
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources.versioned import VersionedTable


def rebuild_layers(
    bronze_df: DataFrame,
    silver: VersionedTable,
    gold: VersionedTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite Silver with the valid rows of ``bronze_df``, then Gold with aggregates of the stored Silver."""
    silver.replace(build_silver(bronze_df, rules))
    gold.replace(build_gold(silver.read()))


class IncrementalGold:
    """Gold aggregates per zone, date and hour, updated with each load so that late readings correct earlier dates.

    Stores sums instead of averages, so merging a load only requires its own messages and the existing rows for the
    affected dates.
    """

    _KEYS = ("zone", "event_date", "hour")
    _SUMS = ("co2_sum", "noise_sum", "record_count", "load_count")
    _SCHEMA = (
        "zone string, event_date date, hour int, co2_sum double, noise_sum double, record_count bigint, "
        "load_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.table = VersionedTable(
            spark, path, self._SCHEMA, partition=trunc("event_date", "month")
        )
        self._rules = rules

    def merge(self, messages: DataFrame, load: str | Column) -> None:
        """Merge a named load of flat messages. Merging the same load name again is a no-op.

        For a backlog of several loads, pass a column expression that gives each message's load name. All loads are
        then aggregated in a single pass and merged in name order.
        """
        self.table.begin()
        tagged_df = messages.withColumn("load", lit(load))
        totals_df = materialize(
            build_silver(decode_flat(tagged_df, ["load"]), self._rules)
            .groupBy("load", "zone", utc_date("timestamp_parsed"), "hour")
            .agg(F.sum("co2_ppm"), F.sum("noise_db"), count("*"), lit(1))
            .toDF("load", *self._KEYS, *self._SUMS)
        )
        for (load_name,) in sorted(totals_df.select("load").distinct().collect()):
            self.table.merge(
                totals_df.filter(col("load") == load_name).drop("load"),
                self._added_up,
                load_name,
            )

    def read(self) -> DataFrame:
        """Return each group's averages and record count across all loads, and the number of contributing loads."""
        return self.table.read().select(
            *self._KEYS,
            (col("co2_sum") / col("record_count")).alias("avg_co2"),
            (col("noise_sum") / col("record_count")).alias("avg_noise"),
            "record_count",
            "load_count",
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEYS).agg(
            *(F.sum(column).alias(column) for column in self._SUMS)
        )
