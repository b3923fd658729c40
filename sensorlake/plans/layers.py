"""Queries that build and maintain Bronze, Silver and Gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, zeroifnull

from sensorlake import schemas
from sensorlake.cluster import new_scratch_path
from sensorlake.functions.times import utc_date, utc_week_start
from sensorlake.jobs.inspection import LakeInspector
from sensorlake.jobs.layers import IncrementalGold
from sensorlake.jobs.revisions import DateRange, RevisableSilver
from sensorlake.operators.decode import decode_flat
from sensorlake.operators.frames import union_all
from sensorlake.operators.gold import summarise
from sensorlake.operators.silver import summarise_cleaning_outcomes
from sensorlake.plans import sql
from sensorlake.plans.inputs import open_broker_log, load_gold, load_silver
from sensorlake.rules import DEFAULT_RULES, OpenRange, Rules
from sensorlake.sources.captures import open_capture, load
from sensorlake.sources.history import in_several_files
from sensorlake.sources.lake import Lake
from sensorlake.sources.messages import MESSAGES_PER_BATCH, LogSource
from sensorlake.sources.tables import TARGET_FILE_BYTES, Table
from sensorlake.streaming.runner import Run, await_queries
from sensorlake.streaming.stages import (
    StreamingPipeline,
    retract,
    start_enrichment,
    start_ingest,
    start_summary,
)

_BRONZE_COLUMNS = '"timestamp", co2_ppm, noise_db, temperature_c, latitude, longitude'


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _create_pipeline_with_empty_log(
    spark: SparkSession,
) -> tuple[StreamingPipeline, Table]:
    """Create a streaming pipeline on a new lake, and return it with its empty source message log."""
    lake = _create_lake(spark)
    log = Table(spark, f"{lake.root}/log", schemas.MESSAGES)
    return StreamingPipeline(LogSource(log.path, messages_per_batch=None), lake), log


def _join_gold_with_counts(
    gold: DataFrame, readings: DataFrame, count_column: str
) -> DataFrame:
    """Return Gold's measures, if any, and the row count of ``readings`` for each zone and hour in either input."""
    grouped = union_all(
        gold, readings.select("zone", "hour", lit(1).alias("reading"))
    ).groupBy("zone", "hour")
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("avg_co2", "avg_noise")),
        zeroifnull(F.max("record_count")).alias("record_count"),
        count("reading").alias(count_column),
    )


def bronze_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the main topic's messages into Bronze rows in one batch pass."""
    return decode_flat(open_broker_log(spark, data_dir).read(spark))


BRONZE_DECODE_SQL = f"WITH {sql.DECODED_CTE} SELECT {_BRONZE_COLUMNS} FROM main_feed"


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich Bronze into Silver rows in one batch pass."""
    return load_silver(spark, data_dir)


SILVER_ENRICH_SQL = f"WITH {sql.LAYER_CTES} SELECT * FROM silver"


def gold_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2, mean noise and reading count per zone and hour of day from Bronze in one batch pass."""
    return load_gold(spark, data_dir)


GOLD_ZONE_HOUR_SQL = f"WITH {sql.LAYER_CTES} SELECT * FROM gold"


def messages_to_bronze(
    spark: SparkSession, data_dir: str, *, messages_per_batch: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Run the ingest stream over the main topic and return the Bronze table: one unvalidated row per message."""
    bronze = _create_lake(spark).bronze()
    source = open_broker_log(spark, data_dir, messages_per_batch=messages_per_batch)
    await_queries(start_ingest(source, bronze.table, Run(bronze.checkpoint)))
    return bronze.table.read()


MESSAGES_TO_BRONZE_SQL = BRONZE_DECODE_SQL


def ingest_topics_from_offsets(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: str = "sensor-data,env.telemetry.v1",
    starting: str | datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Ingest several topics from a starting position into one Bronze table, with topic, partition and offset."""
    base_path = new_scratch_path(spark, "traced-bronze")
    bronze = Table(spark, f"{base_path}/table", schemas.TRACED_BRONZE)
    source = open_broker_log(
        spark, data_dir, topics=topics, starting=starting, messages_per_batch=None
    )
    await_queries(
        start_ingest(
            source, bronze, Run(f"{base_path}/checkpoint"), keep=schemas.SOURCE_COLUMNS
        )
    )
    return bronze.read()


INGEST_TOPICS_FROM_OFFSETS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT topic, partition_id, msg_offset, broker_time, {_BRONZE_COLUMNS}
FROM decoded WHERE topic IN ('sensor-data', 'env.telemetry.v1')
QUALIFY msg_offset >= min(msg_offset) FILTER (broker_time >= '2025-03-17') OVER (PARTITION BY topic, partition_id)
"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream over Bronze and return the Silver table: the valid readings with their labels."""
    silver = _create_lake(spark).silver()
    await_queries(
        start_enrichment(
            open_capture(spark, data_dir, "bronze_readings"),
            silver.table,
            Run(silver.checkpoint),
        )
    )
    return silver.table.read()


BRONZE_TO_SILVER_SQL = SILVER_ENRICH_SQL


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows per day that are kept in Silver or dropped by each validation check."""
    return summarise_cleaning_outcomes(load(spark, data_dir, "bronze_readings"))


CLEANING_LOSSES_SQL = f"""
SELECT ({sql.parse_timestamp('"timestamp"')})::DATE AS event_date,
    CASE WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete' WHEN NOT ({sql.CO2_IN_RANGE}) THEN 'co2_range'
        WHEN NOT ({sql.NOISE_IN_RANGE}) THEN 'noise_range' ELSE 'kept' END AS outcome,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM bronze_readings GROUP BY event_date, outcome
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary stream over a stored Silver table and return the Gold table."""
    lake = _create_lake(spark)
    silver, gold = lake.silver(), lake.gold()
    silver.table.append(load_silver(spark, data_dir))
    await_queries(start_summary(silver.table, gold.table, Run(gold.checkpoint)))
    return gold.table.read()


SILVER_TO_GOLD_SQL = GOLD_ZONE_HOUR_SQL


def messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-stage streaming pipeline over the main topic and return the Gold table.

    No stage keeps state that grows with its input, so micro-batches are sized for the cluster, not by message count.
    """
    lake = _create_lake(spark)
    StreamingPipeline(
        open_broker_log(spark, data_dir, messages_per_batch=None), lake
    ).catch_up()
    return lake.gold().table.read()


MESSAGES_TO_GOLD_SQL = (
    f"WITH {sql.DECODED_CTE}, {sql.layer_ctes('main_feed')} SELECT * FROM gold"
)


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    first_stop: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Stop and restart the streaming pipeline from its checkpoints, and report table metrics after each run.

    The first run processes the messages before ``first_stop``, the second the rest, and the third has no new input.
    """
    pipeline, log = _create_pipeline_with_empty_log(spark)
    lake = pipeline.lake
    messages = open_broker_log(spark, data_dir).read(spark)
    before_cutoff = col("broker_time") < first_stop

    reports, previous_bronze_count = [], 0
    for run_no, new_messages in enumerate(
        [messages.filter(before_cutoff), messages.filter(~before_cutoff), None], start=1
    ):
        if new_messages is not None:
            log.append(new_messages)
        pipeline.catch_up()
        bronze_count = lake.bronze().table.read().count()
        silver_count = lake.silver().table.read().count()
        gold = lake.gold().table.read()
        total_records = F.sum("record_count")
        reports.append(
            gold.agg(
                lit(run_no).alias("run_no"),
                lit(bronze_count - previous_bronze_count)
                .cast("bigint")
                .alias("new_messages"),
                lit(bronze_count).cast("bigint").alias("bronze_rows"),
                lit(silver_count).cast("bigint").alias("silver_rows"),
                count("*").alias("gold_rows"),
                zeroifnull(total_records).alias("gold_records"),
                (F.sum(col("avg_co2") * col("record_count")) / total_records).alias(
                    "overall_co2"
                ),
            )
        )
        previous_bronze_count = bronze_count
    return union_all(*reports)


RESUME_AFTER_STOP_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.layer_ctes("main_feed")},
stops(run_no, since, until) AS (VALUES
    (1, TIMESTAMP '-infinity', TIMESTAMP '2025-03-24'),
    (2, TIMESTAMP '2025-03-24', TIMESTAMP 'infinity'),
    (3, TIMESTAMP 'infinity', TIMESTAMP 'infinity'))
SELECT run_no, bronze_state.*, silver_state.*
FROM stops,
    (SELECT count(*) FILTER (broker_time >= since) AS new_messages, count(*) AS bronze_rows
     FROM main_feed WHERE broker_time < until) bronze_state,
    (SELECT count(*) AS silver_rows, count(DISTINCT (zone, hour)) AS gold_rows, count(*) AS gold_records,
        avg(co2_ppm) AS overall_co2
     FROM silver WHERE broker_time < until) silver_state
"""


def reset_and_replay(
    spark: SparkSession, data_dir: str, *, co2_below: float = 1000
) -> DataFrame:
    """Reset Silver and Gold, replay Bronze with a lower CO2 limit, and return the new Gold with the previous counts."""
    bronze = open_capture(spark, data_dir, "bronze_readings")
    lake = _create_lake(spark)

    def stream_to_gold(rules: Rules) -> DataFrame:
        silver, gold = lake.silver(), lake.gold()
        await_queries(
            start_enrichment(bronze, silver.table, Run(silver.checkpoint), rules)
        )
        await_queries(start_summary(silver.table, gold.table, Run(gold.checkpoint)))
        return gold.table.read()

    old_gold = stream_to_gold(DEFAULT_RULES).alias("old")
    lake.reset("silver", "gold")
    new_gold = stream_to_gold(
        Rules(co2_range=OpenRange(DEFAULT_RULES.co2_range.above, co2_below))
    ).alias("new")
    join_condition = [
        new_gold[key].eqNullSafe(old_gold[key]) for key in ("zone", "hour")
    ]
    return new_gold.join(old_gold, join_condition, "left").select(
        "new.*", old_gold["record_count"].alias("previous_count")
    )


RESET_AND_REPLAY_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT replayed.*, gold.record_count AS previous_count
FROM (SELECT zone, hour, {sql.MEASURES} FROM silver WHERE co2_ppm < 1000 GROUP BY ALL) replayed
JOIN gold ON gold.zone = replayed.zone AND gold.hour IS NOT DISTINCT FROM replayed.hour
"""


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 3, 17),
    last: date = date(2025, 3, 23),
) -> DataFrame:
    """Create and backfill Silver, overwrite a date range, and summarise the stored table by date and zone."""
    bronze = open_capture(spark, data_dir, "bronze_readings")
    silver = _create_lake(spark).silver().table
    RevisableSilver(silver).backfill(bronze)
    RevisableSilver(silver).backfill(bronze, DateRange(first, last))
    return summarise(
        silver.read(), utc_date("timestamp_parsed").alias("event_date"), "zone"
    )


SILVER_BACKFILL_SQL = f"""
WITH {sql.LAYER_CTES} SELECT timestamp_parsed::DATE AS event_date, zone, {sql.MEASURES} FROM silver GROUP BY ALL
"""


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    go_live: datetime = datetime(2025, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Backfill Silver in batch, continue streaming into the same table, and return Gold after each phase."""
    pipeline, log = _create_pipeline_with_empty_log(spark)
    bronze = pipeline.lake.bronze()
    silver = pipeline.lake.silver()
    gold = pipeline.lake.gold()
    messages = open_broker_log(spark, data_dir).read(spark)
    is_historical = col("broker_time") < go_live

    def build_report(phase: str) -> DataFrame:
        inspector = LakeInspector.of(bronze.table, silver.table, gold.table)
        return _join_gold_with_counts(
            inspector.gold, inspector.silver, "silver_count"
        ).select(lit(phase).alias("phase"), "*")

    log.append(messages.filter(is_historical))
    bronze.table.create()
    await_queries(start_ingest(pipeline.source, bronze.table, Run(bronze.checkpoint)))
    RevisableSilver(silver.table).backfill(bronze.table)
    await_queries(start_summary(silver.table, gold.table, Run(gold.checkpoint)))
    backfill_report = build_report("backfilled")

    log.append(messages.filter(~is_historical))
    pipeline.catch_up()
    return union_all(backfill_report, build_report("live"))


BACKFILL_THEN_STREAM_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.layer_ctes("main_feed")}
SELECT phase, zone, hour, {sql.MEASURES}, count(*) AS silver_count
FROM silver JOIN (VALUES ('backfilled', TIMESTAMP '2025-03-15'), ('live', TIMESTAMP 'infinity')) phases(phase, until)
    ON broker_time < until
GROUP BY ALL
"""


def retract_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    latitude: float = 51.727143,
    longitude: float = 5.363371,
    first: date = date(2025, 3, 17),
    last: date = date(2025, 3, 30),
    noticed: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Retract a faulty station's readings at detection time (``noticed``), resume streaming, and return Gold."""
    pipeline, log = _create_pipeline_with_empty_log(spark)
    messages = open_broker_log(spark, data_dir).read(spark)
    before_cutoff = col("broker_time") < noticed
    log.append(messages.filter(before_cutoff))
    pipeline.catch_up()
    retract(pipeline.lake, latitude, longitude, DateRange(first, last))
    log.append(messages.filter(~before_cutoff))
    pipeline.catch_up()
    retracted = RevisableSilver(pipeline.lake.silver().table).withdrawn.read()
    return _join_gold_with_counts(
        pipeline.lake.gold().table.read(), retracted, "withdrawn_count"
    )


RETRACT_READINGS_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.layer_ctes("main_feed")}
SELECT zone, hour, avg(co2_ppm) FILTER (NOT faulty) AS avg_co2, avg(noise_db) FILTER (NOT faulty) AS avg_noise,
    count(*) FILTER (NOT faulty) AS record_count, count(*) FILTER (faulty) AS withdrawn_count
FROM (
    SELECT *, (latitude = 51.727143e0 AND longitude = 5.363371e0
        AND timestamp_parsed::DATE BETWEEN '2025-03-17' AND '2025-03-30') IS TRUE AS faulty
    FROM silver)
GROUP BY ALL
"""


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = (
        datetime(2025, 3, 17, tzinfo=UTC),
        datetime(2025, 3, 24, tzinfo=UTC),
    ),
) -> DataFrame:
    """Roll up expired Silver readings by hour at each cutoff, and rebuild Gold from the live and archived data."""
    lake = _create_lake(spark)
    silver = RevisableSilver(lake.silver().table)
    silver.backfill(open_capture(spark, data_dir, "bronze_readings"))
    for cutoff in cutoffs:
        silver.expire(cutoff, f"{lake.root}/archive")
    return silver.gold()


SILVER_RETENTION_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, hour, {sql.MEASURES}, count(*) FILTER (NOT expired) AS live_count,
    count(*) FILTER (expired) AS archived_count, count(DISTINCT timestamp_parsed::DATE) FILTER (expired) AS archive_rows
FROM (SELECT *, (timestamp_parsed < '2025-03-24') IS TRUE AS expired FROM silver) GROUP BY ALL
"""


def evolve_bronze_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: str = "battery int, fw string",
    widened_at: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Ingest all topics in two runs that share a table and checkpoint, adding payload fields in the second run."""
    base_path = new_scratch_path(spark, "widened-bronze")
    log = Table(spark, f"{base_path}/log", schemas.MESSAGES)
    run = Run(f"{base_path}/checkpoint")
    bronze = Table(
        spark,
        f"{base_path}/table",
        f"topic string, partition_id int, msg_offset bigint, {schemas.BRONZE}",
    )
    source = LogSource(log.path, topics=None, messages_per_batch=None)
    messages = load(spark, data_dir, "broker_messages")
    before_cutoff = col("broker_time") < widened_at
    for new_messages, extra_fields in (
        (messages.filter(before_cutoff), None),
        (messages.filter(~before_cutoff), fields),
    ):
        log.append(new_messages)
        await_queries(
            start_ingest(source, bronze, run, schemas.MESSAGE_KEY, extra_fields)
        )
    return bronze.read()


EVOLVE_BRONZE_SCHEMA_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT topic, partition_id, msg_offset, {_BRONZE_COLUMNS},
    CASE WHEN json_type(wide, '$.battery') LIKE '%BIGINT' THEN try_cast(wide ->> '$.battery' AS INT) END AS battery,
    wide ->> '$.fw' AS fw
FROM (SELECT *, CASE WHEN broker_time >= '2025-03-24' THEN doc END AS wide FROM decoded)
"""


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    appends: int = 8,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write Silver in at least ``appends`` micro-batches, compact it, and summarise it by zone."""
    bronze = in_several_files(open_capture(spark, data_dir, "bronze_readings"), appends)
    silver, checkpoint = _create_lake(spark).silver()
    files_per_append = max(1, bronze.data_files().count() // appends)
    await_queries(
        start_enrichment(
            bronze, silver, Run(checkpoint), files_per_batch=files_per_append
        )
    )

    files_before = lit(silver.data_files().count()).cast("bigint")
    silver.compact(target_bytes)
    files_after = lit(silver.data_files().count()).cast("bigint")
    return summarise(silver.read(), "zone").withColumns(
        {"files_before": files_before, "files_after": files_after}
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the main topic in weekly loads into a date-keyed Gold table, so that late readings update earlier dates."""
    gold = IncrementalGold(spark, new_scratch_path(spark, "dated-gold"))
    load_id = concat(lit("week-"), utc_week_start("broker_time").cast("string"))
    gold.merge(open_broker_log(spark, data_dir).read(spark), load=load_id)
    return gold.read()


GOLD_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.layer_ctes("main_feed")}
SELECT zone, timestamp_parsed::DATE AS event_date, hour, {sql.MEASURES},
    count(DISTINCT date_trunc('week', broker_time)) AS load_count
FROM silver GROUP BY ALL
"""
