"""Accept valid messages, quarantine invalid ones with their raw payload, and release those that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.cluster import cached
from sensorlake.operators.validation import (
    VALID_STATUS,
    validate_messages,
    repair_messages,
)
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.runner import Run, start_foreach_batch

_LINEAGE_COLUMNS = (*schemas.SOURCE_COLUMNS, "byte_count")
_ACCEPTED_SCHEMA = (
    f"{schemas.MESSAGE_SOURCE}, byte_count int, {schemas.BRONZE}, repaired_from string"
)
_REJECTED_SCHEMA = (
    f"{schemas.MESSAGE_SOURCE}, byte_count int, value binary, reason string"
)


class Quarantine:
    """Manages the ``valid`` and ``rejected`` tables under ``root``. Each ingested message is in exactly one."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        self.valid = VersionedTable(spark, f"{root}/valid", _ACCEPTED_SCHEMA)
        self.rejected = VersionedTable(spark, f"{root}/rejected", _REJECTED_SCHEMA)
        self._rules = rules

    def admit(self, messages: DataFrame, load: str) -> None:
        """Validate a load and route it to the two tables. A retry after a crash completes it without duplicates."""
        is_valid = col("status") == VALID_STATUS
        validated_df = validate_messages(
            messages.select(*schemas.SOURCE_COLUMNS, "value"), self._rules
        ).withColumns(
            {"byte_count": length("value"), "value": when(~is_valid, col("value"))}
        )
        repaired_from = lit(None).cast("string").alias("repaired_from")
        reason = col("status").alias("reason")
        with cached(validated_df):
            self.valid.append(
                validated_df.filter(is_valid).select(
                    *_LINEAGE_COLUMNS, *schemas.BRONZE_COLUMNS, repaired_from
                ),
                load,
            )
            self.rejected.append(
                validated_df.filter(~is_valid).select(
                    *_LINEAGE_COLUMNS, "value", reason
                ),
                load,
            )

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start a streaming query that validates and routes each micro-batch."""
        self.valid.begin()
        self.rejected.begin()
        return start_foreach_batch(messages, self.admit, [], run)

    def release_repairable(self) -> int:
        """Repair rejected messages, move the recovered ones to the valid table, and return their count.

        The valid table is written first, skipping messages it already contains. If a run fails between the two
        writes, the next run completes it, and further runs are no-ops.
        """
        rejected_df = self.rejected.read()
        with cached(repair_messages(rejected_df, self._rules)) as repair_results_df:
            recovered_df = repair_results_df.filter("recovered")
            recovered_count = recovered_df.count()
            if recovered_count:
                unreleased_df = recovered_df.join(
                    self.released(), list(schemas.MESSAGE_KEY), "left_anti"
                )
                repaired_from = col("reason").alias("repaired_from")
                self.valid.append(
                    unreleased_df.select(
                        *_LINEAGE_COLUMNS, *schemas.BRONZE_COLUMNS, repaired_from
                    )
                )
                self.rejected.replace(
                    repair_results_df.filter("not recovered").select(
                        *rejected_df.columns
                    )
                )
        return recovered_count

    def released(self) -> DataFrame:
        """Return the valid rows released from quarantine, with the original rejection reason in ``repaired_from``."""
        return self.valid.read().filter(isnotnull("repaired_from"))

    def statuses(self) -> DataFrame:
        """Return every stored message with its ``status``: ``valid`` or the rejection reason."""
        return (
            self.valid.read()
            .select(*_LINEAGE_COLUMNS, lit(VALID_STATUS).alias("status"))
            .unionByName(
                self.rejected.read().select(
                    *_LINEAGE_COLUMNS, col("reason").alias("status")
                )
            )
        )
