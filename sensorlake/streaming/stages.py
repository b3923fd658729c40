"""The Bronze, Silver and Gold streaming stages. They are coupled only by their tables, so each can run on its own."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.jobs.revisions import DateRange, RevisableSilver
from sensorlake.operators.decode import decode_flat
from sensorlake.operators.frames import union_all
from sensorlake.operators.gold import gold_measures_from_totals, build_gold, totals
from sensorlake.operators.silver import build_silver
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources import files
from sensorlake.sources.lake import Lake
from sensorlake.sources.messages import MessageSource
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.runner import (
    CONTINUOUSLY,
    Run,
    start_append_stream,
    start_foreach_batch,
    await_queries,
    start_overwrite_stream,
)


def start_ingest(
    source: MessageSource,
    bronze: Table,
    run: Run,
    keep: Sequence[str] = (),
    add_fields: str | None = None,
) -> StreamingQuery:
    """Decode each message into one unvalidated Bronze row. ``keep`` lists the message columns to store with it.

    ``add_fields``, e.g. ``battery int, fw string``, adds payload fields to the schema for this and all later runs.
    """
    if add_fields:
        bronze.widen(add_fields)
    messages_df = source.stream(bronze.spark, run.checkpoint)
    return start_append_stream(
        bronze,
        decode_flat(messages_df, keep, bronze.widened(schemas.FLAT_PAYLOAD)),
        run,
    )


def start_enrichment(
    bronze: Table,
    silver: Table,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean and label existing and newly appended Bronze rows, and append them to Silver.

    Rows covered by a backfill or matched by a retraction are skipped.
    """
    revisable_silver = RevisableSilver(silver)
    bronze_df = bronze.stream(
        files_per_batch, checkpoint=run.checkpoint, skip=revisable_silver.backfilled()
    )
    return start_append_stream(
        silver, revisable_silver.without_retracted(build_silver(bronze_df, rules)), run
    )


def start_withdrawals(
    bronze: Table, silver: Table, run: Run, rules: Rules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Store the readings that retractions exclude from Silver, alongside the enrichment ``run``.

    No query is started if there are no retractions.
    """
    revisable_silver = RevisableSilver(silver)
    if (is_retracted := revisable_silver.retracted_on_arrival()) is None:
        return []

    def append_withdrawn(batch_df: DataFrame, load_id: str) -> None:
        if not batch_df.isEmpty():
            revisable_silver.withdrawn.append(batch_df, load_id)

    retracted_df = build_silver(bronze.stream(skip=~is_retracted), rules)
    return [
        start_foreach_batch(
            retracted_df,
            append_withdrawn,
            [],
            replace(run, checkpoint=f"{run.checkpoint}/withdrawals"),
        )
    ]


def start_summary(
    silver: Table,
    gold: Table | VersionedTable,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain Gold as the aggregate of all Silver rows, including expired readings in Silver's archive.

    There is no watermark, so late rows are always counted. State is at most 25 rows per zone. After a batch job
    modifies Silver, the aggregates are recomputed from the stored table.
    """
    revisable_silver = RevisableSilver(silver)
    if revisable_silver.revision:
        run = replace(
            run, checkpoint=f"{run.checkpoint}/revision-{revisable_silver.revision}"
        )
        # With no data files, no micro-batch will run to overwrite the stale aggregates.
        if (
            not files.exists(silver.spark, run.checkpoint)
            and silver.data_files().isEmpty()
        ):
            gold.replace(
                revisable_silver.gold().drop(
                    "live_count", "archived_count", "archive_rows"
                )
            )
    silver_df = silver.stream(files_per_batch, checkpoint=run.checkpoint)
    if (archived_df := revisable_silver.archived()) is None:
        return start_overwrite_stream(gold, build_gold(silver_df), run)

    def merge_archived_totals(live_df: DataFrame) -> DataFrame:
        return (
            union_all(live_df, archived_df)
            .groupBy("zone", "hour")
            .agg(*gold_measures_from_totals())
        )

    return start_overwrite_stream(
        gold, totals(silver_df, "zone", "hour"), run, merge_archived_totals
    )


def retract(
    lake: Lake,
    latitude: float,
    longitude: float,
    dates: DateRange,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Remove a faulty station's existing and late-arriving readings from Silver, and recompute Gold.

    Stop the streams first. Bronze is neither modified nor replayed.
    """
    bronze = lake.bronze().table
    silver = lake.silver()
    gold = lake.gold()
    high_water_mark = bronze.history().mark_now()
    await_queries(start_enrichment(bronze, silver.table, Run(silver.checkpoint), rules))
    if bronze.history().mark_now().time != high_water_mark.time:
        raise RuntimeError(
            "Bronze is still growing: stop the ingest job before a retraction"
        )
    RevisableSilver(silver.table).retract(latitude, longitude, dates, high_water_mark)
    await_queries(start_summary(silver.table, gold.table, Run(gold.checkpoint)))


@dataclass(frozen=True)
class StreamingPipeline:
    """Runs the ingest, enrichment and summary stages on one lake, each with its own checkpoint."""

    source: MessageSource
    lake: Lake
    rules: Rules = DEFAULT_RULES

    def catch_up(self) -> None:
        """Process all available messages through to Gold, running the stages sequentially, then stop."""
        for query in self._started(interval=None):
            await_queries(query)

    def run_until_stopped(self, interval: str = CONTINUOUSLY) -> None:
        """Run all stages until the process is interrupted or one of them fails."""
        with self.running(interval) as queries:
            await_queries(*queries)

    @contextmanager
    def running(self, interval: str = CONTINUOUSLY) -> Iterator[list[StreamingQuery]]:
        """Run all stages concurrently within a ``with`` block. Yields the queries, upstream first."""
        queries: list[StreamingQuery] = []
        try:
            for query in self._started(interval):
                queries.append(query)
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _started(self, interval: str | None) -> Iterator[StreamingQuery]:
        self.lake.create()
        bronze = self.lake.bronze()
        silver = self.lake.silver()
        gold = self.lake.gold()
        yield start_ingest(self.source, bronze.table, Run(bronze.checkpoint, interval))
        yield start_enrichment(
            bronze.table, silver.table, Run(silver.checkpoint, interval), self.rules
        )
        yield from start_withdrawals(
            bronze.table, silver.table, Run(silver.checkpoint, interval), self.rules
        )
        yield start_summary(silver.table, gold.table, Run(gold.checkpoint, interval))
