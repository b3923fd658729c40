"""Smoothed group means that back off to coarser groups where data is sparse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, zeroifnull

from sensorlake.cluster import can_broadcast, prepare_lookup, materialize


@dataclass(frozen=True)
class BackoffMeans:
    """Hierarchical group means, with each level shrunk towards its parent's prediction.

    A group's prediction is its mean after adding ``prior_weight`` pseudo-observations at its parent's prediction.
    Large groups stay near their own mean, unseen groups use their parent's prediction, and all predictions stay
    within the range of the training values.
    """

    totals: DataFrame
    levels: tuple[tuple[str, ...], ...]
    prior_weight: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        hierarchy: Sequence[Sequence[str]],
        prior_weight: float,
    ) -> BackoffMeans:
        """Fit in one aggregation. Each ``hierarchy`` entry lists the grouping columns added at that level."""
        levels = tuple(
            tuple(name for columns in hierarchy[: depth + 1] for name in columns)
            for depth in range(len(hierarchy))
        )
        totals = df.groupBy(*levels[-1]).agg(
            F.sum(target).alias("target_sum"), count(target).alias("row_count")
        )
        return cls(materialize(totals), levels, prior_weight)

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction for each row; null if there were no training rows."""
        # The finest level's row count bounds all levels. If it is too large to broadcast, each is counted separately.
        finest_count = self.totals.count()
        max_rows = (
            finest_count if can_broadcast(df.sparkSession, finest_count) else None
        )
        prediction = self.totals.agg(
            try_divide(F.sum("target_sum"), F.sum("row_count"))
        ).scalar()
        joined = df
        for depth, keys in enumerate(self.levels):
            sum_col = f"_sum_{depth}"
            count_col = f"_count_{depth}"
            level_totals = self.totals.groupBy(*keys).agg(
                F.sum("target_sum").alias(sum_col), F.sum("row_count").alias(count_col)
            )
            joined = joined.join(
                prepare_lookup(level_totals, max_rows), list(keys), "left"
            )
            smoothed_sum = zeroifnull(sum_col) + self.prior_weight * prediction
            prediction = smoothed_sum / (zeroifnull(count_col) + self.prior_weight)
        return joined.select(*df.columns, prediction.alias(output_col))
