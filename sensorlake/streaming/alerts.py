"""Streaming alerts for readings far above baseline, frozen sensors and sensor outages.

The last two process each sensor's readings in arrival order. Spark's per-key stateful operators would send all rows of
a hot key through one task, so these jobs keep their state in a small dedicated table and process it with each
micro-batch as an ordinary DataFrame. Only changed state is written back. Output is written before state, and writes
are idempotent per load, so a crash at any point neither loses nor duplicates an alert.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.cluster import cached
from sensorlake.functions.labels import all_of, first_match
from sensorlake.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from sensorlake.operators.decode import decode_flat
from sensorlake.operators.fleet import (
    ARRIVAL_ORDER,
    SENSOR_VALUE_COLUMNS,
    has_all_values,
    has_sensor_and_event_time,
)
from sensorlake.operators.series import OrderedSeries
from sensorlake.operators.silver import filter_timestamped, build_silver
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import UpsertTable, VersionedTable
from sensorlake.streaming.runner import Run, start_append_stream, start_foreach_batch
from sensorlake.streaming.upserts import sensor_bucket

BASELINE_ALERTS_SCHEMA = (
    "partition_id int, msg_offset bigint, timestamp_parsed timestamp, zone string, co2_ppm double, noise_db double, "
    "avg_co2 double, avg_noise double, reason string"
)
FROZEN_ALERTS_SCHEMA = "alert_seq bigint, sensor_id string, run_start timestamp, alert_time timestamp, co2_ppm int, noise_dba double"
_OUTAGES_SCHEMA = "sensor_id string, last_seen timestamp, resumed_at timestamp"

_LAST_READINGS_SCHEMA = (
    "sensor_id string, arrival_time timestamp, seq bigint, "
    "sensed struct<temperature double, humidity double, co2_ppm int, noise_dba double>"
)
_LAST_SEEN_SCHEMA = "sensor_id string, last_seen timestamp, reported boolean"


def start_baseline_alerts(
    messages: DataFrame,
    gold_df: DataFrame,
    table: Table,
    run: Run,
    co2_factor: float = 1.5,
    noise_margin: float = 15,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append an alert for each valid reading far above the Gold average for its zone and hour.

    Gold has at most 25 rows per zone. It is collected once, so the baseline stays fixed when the stored table is
    updated, and it is broadcast, so the stream needs neither a shuffle nor state.
    """
    baseline_df = table.spark.createDataFrame(gold_df.toArrow(), gold_df.schema)
    thresholds_df = baseline_df.withColumns(
        {
            "co2_limit": F.round(col("avg_co2") * co2_factor, 6),
            "noise_limit": F.round(col("avg_noise") + noise_margin, 6),
        }
    )
    high_co2 = col("co2_ppm") > col("co2_limit")
    high_noise = col("noise_db") > col("noise_limit")
    alerts = (
        filter_timestamped(
            build_silver(decode_flat(messages, ["partition_id", "msg_offset"]), rules)
        )
        .join(broadcast(thresholds_df), ["zone", "hour"])
        .filter(high_co2 | high_noise)
        .select(
            *(
                "partition_id",
                "msg_offset",
                "timestamp_parsed",
                "zone",
                "co2_ppm",
                "noise_db",
                "avg_co2",
                "avg_noise",
            ),
            first_match(
                [(high_co2 & high_noise, "both"), (high_co2, "co2")], otherwise="noise"
            ).alias("reason"),
        )
    )
    return start_append_stream(table, alerts, run)


def start_frozen_alerts(
    fleet_readings: DataFrame, alerts: VersionedTable, run: Run, repeats: int = 6
) -> StreamingQuery:
    """Append an alert as soon as a sensor sends the same four values ``repeats`` times in a row, once per streak."""

    def get_latest_readings(rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("sensor_id").orderBy(
            *map(desc, ARRIVAL_ORDER)
        )
        return (
            rows.withColumn("age", row_number().over(newest_first))
            .filter(col("age") <= repeats)
            .drop("age")
        )

    state_table = UpsertTable(
        alerts.spark,
        f"{run.checkpoint}/last_readings",
        _LAST_READINGS_SCHEMA,
        get_latest_readings,
        sensor_bucket(),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lag_matches = [
            lag("sensed", offset).over(window).eqNullSafe(col("sensed"))
            for offset in range(1, repeats + 1)
        ]
        return {
            "completes_run": all_of(lag_matches[:-1]) & ~lag_matches[-1],
            "run_start": lag("arrival_time", repeats - 1).over(window),
            "is_recent": lead("seq", repeats).over(window).isNull(),
        }

    def process_batch(batch_df: DataFrame, load: str) -> None:
        if not state_table.has_load(load):
            with cached(batch_df):
                detect_frozen_sensors(batch_df, load)

    def detect_frozen_sensors(batch_df: DataFrame, load: str) -> None:
        state_df = state_table.read().join(
            batch_df.select("sensor_id").distinct(), "sensor_id", "left_semi"
        )
        rows = batch_df.withColumn("is_new", lit(True)).unionByName(
            state_df.withColumn("is_new", lit(False))
        )
        # Sample only the batch: a few state rows cannot cause skew, and including them would cost two more lookups.
        series = OrderedSeries.of(batch_df, keys=["sensor_id"], order=ARRIVAL_ORDER)
        should_keep = col("is_new") & (col("completes_run") | col("is_recent"))
        with cached(
            series.with_neighbours(
                rows, repeats, build_window_columns, keep=should_keep
            )
        ) as flagged_df:
            alerts_df = flagged_df.filter("completes_run").select(
                col("seq").alias("alert_seq"),
                "sensor_id",
                "run_start",
                col("arrival_time").alias("alert_time"),
                "sensed.co2_ppm",
                "sensed.noise_dba",
            )
            if not alerts_df.isEmpty():
                alerts.append(alerts_df, load)
            state_table.upsert(
                flagged_df.filter("is_recent").select(*batch_df.columns), load
            )

    valid_df = fleet_readings.filter(has_sensor_and_event_time() & has_all_values())
    readings_df = valid_df.select(
        "sensor_id", *ARRIVAL_ORDER, struct(*SENSOR_VALUE_COLUMNS).alias("sensed")
    )
    alerts.begin()
    return start_foreach_batch(readings_df, process_batch, [state_table], run)


def _merge_outage_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id", "last_seen").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def _get_last_seen(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "reported")).alias("last")
    return rows.groupBy("sensor_id").agg(latest).select("sensor_id", "last.*")


def outages_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of :func:`start_outage_tracking`, partitioned by outage start date."""
    return UpsertTable(
        spark,
        path,
        _OUTAGES_SCHEMA,
        _merge_outage_records,
        partition=utc_date("last_seen"),
    )


def start_outage_tracking(
    fleet_readings: DataFrame,
    outages: UpsertTable,
    run: Run,
    silence: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Open an outage when a sensor has been inactive for longer than ``silence``, and close it when readings resume.

    The current time is the latest arrival time across all sensors, never the wall clock, so replays are deterministic.
    """
    state_table = UpsertTable(
        outages.spark,
        f"{run.checkpoint}/last_signs",
        _LAST_SEEN_SCHEMA,
        _get_last_seen,
        sensor_bucket(),
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        if state_table.has_load(load):
            return
        # An outage cannot fit inside a period of length `silence`, so aggregate each period to its first and last
        # arrival. This bounds the rows per sensor by the time span, regardless of its message rate.
        activity_df = (
            batch_df.groupBy(
                "sensor_id", period_number("arrival_time", silence).alias("period")
            )
            .agg(
                F.min("arrival_time").alias("first_seen"),
                F.max("arrival_time").alias("last_seen"),
            )
            .select(
                "sensor_id",
                "first_seen",
                "last_seen",
                lit(False).alias("reported"),
                lit(True).alias("is_new"),
            )
            .unionByName(
                state_table.read().withColumns(
                    {"first_seen": col("last_seen"), "is_new": lit(False)}
                )
            )
        )
        sensor_window = Window.partitionBy("sensor_id").orderBy(
            "first_seen", "last_seen"
        )
        with cached(
            activity_df.withColumn("resumed_at", lead("first_seen").over(sensor_window))
        ) as gaps_df:
            latest_arrival = gaps_df.agg(F.max("last_seen")).scalar()
            is_outage = micros_between(
                "last_seen", coalesce("resumed_at", latest_arrival)
            ) > to_micros(silence)
            outage_updates_df = gaps_df.filter(
                is_outage & (isnotnull("resumed_at") | ~col("reported"))
            )
            outages.upsert(
                outage_updates_df.select("sensor_id", "last_seen", "resumed_at"), load
            )
            state_updates_df = gaps_df.filter(
                isnull("resumed_at") & (col("is_new") | (is_outage & ~col("reported")))
            )
            state_table.upsert(
                state_updates_df.select(
                    "sensor_id", "last_seen", is_outage.alias("reported")
                ),
                load,
            )

    heartbeats_df = fleet_readings.filter(isnotnull("sensor_id")).select(
        "sensor_id", "arrival_time"
    )
    return start_foreach_batch(
        heartbeats_df, process_batch, [outages, state_table], run
    )
