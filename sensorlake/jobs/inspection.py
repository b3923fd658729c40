"""Read-only inspection and reconciliation of the stored layers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from sensorlake.cluster import materialize
from sensorlake.operators.panels import (
    ZONE_HOUR_COLUMNS,
    preview_co2,
    counts,
    select_raw_positions,
    preview_rows,
)
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LakeInspector:
    """Previews and reconciles snapshots of Bronze, Silver and Gold."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame

    @classmethod
    def of(
        cls, bronze: Table, silver: Table | VersionedTable, gold: Table | VersionedTable
    ) -> LakeInspector:
        """Snapshot downstream layers first, so that no layer is ahead of its source while streams are running."""
        return cls(gold=gold.read(), silver=silver.read(), bronze=bronze.read())

    @cached_property
    def silver_counts(self) -> DataFrame:
        """Silver row ``count`` per zone and hour, materialized once and shared by all reports."""
        return materialize(counts(self.silver, *ZONE_HOUR_COLUMNS))

    def previews(self) -> dict[str, DataFrame]:
        """Return previews of up to 20 rows for manual inspection, keyed by name."""
        zone_counts_df = self.silver_counts.groupBy("zone").agg(
            F.sum("count").alias("count")
        )
        return {
            "bronze": preview_rows(self.bronze),
            "bronze_positions": preview_rows(select_raw_positions(self.bronze)),
            "silver": preview_rows(self.silver),
            "silver_counts_by_zone": preview_rows(zone_counts_df, ["zone"]),
            "silver_counts_by_zone_and_hour": preview_rows(
                self.silver_counts, ZONE_HOUR_COLUMNS
            ),
            "silver_co2_by_zone_and_hour": preview_co2(self.silver),
            "gold": preview_rows(self.gold, ZONE_HOUR_COLUMNS),
        }

    def side_by_side(self) -> DataFrame:
        """Compare each Silver zone-hour count with its zone total, its Gold count and the total Bronze row count."""
        silver_df = self.silver_counts.alias("silver")
        join_condition = [
            col(f"silver.{key}").eqNullSafe(col(f"gold.{key}"))
            for key in ZONE_HOUR_COLUMNS
        ]
        return silver_df.join(
            broadcast(self.gold.alias("gold")), join_condition, "left"
        ).select(
            "silver.zone",
            "silver.hour",
            col("count").alias("silver_count"),
            F.sum("count").over(Window.partitionBy("silver.zone")).alias("zone_count"),
            col("record_count").alias("gold_count"),
            self.bronze.agg(count("*")).scalar().alias("bronze_rows"),
        )
