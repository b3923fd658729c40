"""Queries for the dashboard and for inspecting the Bronze, Silver and Gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorlake import schemas
from sensorlake.cluster import new_scratch_path
from sensorlake.functions.times import DAY, utc_date
from sensorlake.jobs.dashboard import Dashboard
from sensorlake.jobs.exports import export
from sensorlake.jobs.inspection import LakeInspector
from sensorlake.jobs.layers import rebuild_layers
from sensorlake.operators import panels
from sensorlake.operators.gold import build_gold
from sensorlake.plans import sql
from sensorlake.plans.inputs import open_broker_log, load_gold, load_silver
from sensorlake.rules import DEFAULT_RULES
from sensorlake.sources.captures import open_capture, load
from sensorlake.sources.history import Inbox
from sensorlake.sources.lake import Lake
from sensorlake.sources.messages import LogSource
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.stages import StreamingPipeline

Zones = Sequence[str] | None
NAMED_ZONES = tuple(box.name for box in DEFAULT_RULES.zone_boxes)

_SECONDS_BETWEEN_ANSWERS = 0.1
_ANSWERS = "load_no int, streams string, age_seconds int, total_records bigint, total_zones bigint, total_hours bigint"
_IN_NAMED_ZONES = "zone IN ('residential', 'industrial', 'construction')"
_HEADLINE = """
SELECT coalesce(sum(record_count), 0)::BIGINT AS total_records, count(DISTINCT zone) AS total_zones,
    count(DISTINCT hour) AS total_hours
FROM gold"""


def _materialise_layers(
    spark: SparkSession, data_dir: str
) -> tuple[VersionedTable, VersionedTable]:
    output_dir = new_scratch_path(spark, "layers")
    silver = VersionedTable(spark, f"{output_dir}/silver", schemas.SILVER)
    gold = VersionedTable(spark, f"{output_dir}/gold", schemas.GOLD)
    rebuild_layers(load(spark, data_dir, "bronze_readings"), silver, gold)
    return silver, gold


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, zones: Zones = NAMED_ZONES
) -> DataFrame:
    """Materialise Silver and Gold, export all dashboard panels, and return the table panel with the KPIs."""
    silver, gold = _materialise_layers(spark, data_dir)
    output_dir = new_scratch_path(spark, "panels")
    with closing(Dashboard(gold, silver)) as dashboard:
        export(dashboard.snapshot().all_panels(zones), output_dir)
    return spark.read.parquet(f"{output_dir}/table")


DASHBOARD_REFRESH_SQL = f"""
WITH {sql.LAYER_CTES}, headline AS ({_HEADLINE})
SELECT (row_number() OVER (ORDER BY zone, hour NULLS FIRST))::INT AS position, gold.*,
    (SELECT total_records FROM headline) AS total_records, (SELECT total_zones FROM headline) AS total_zones,
    (SELECT total_hours FROM headline) AS total_hours
FROM gold WHERE {_IN_NAMED_ZONES}
"""


def dashboard_live_reads(
    spark: SparkSession, data_dir: str, *, span: timedelta = 14 * DAY
) -> DataFrame:
    """Poll the dashboard KPIs while the three streams are running, and return one row per poll.

    The main topic is replayed one ``span`` at a time. While the streams process each load, the dashboard repeatedly
    reloads Gold and its KPIs are recorded. They are recorded once more after the streams have caught up.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    inbox = Inbox(open_broker_log(spark, data_dir).read(spark), "broker_time", span)
    results = VersionedTable(spark, f"{lake.root}/answers", _ANSWERS)
    results.begin()
    pipeline = StreamingPipeline(
        LogSource(inbox.table.path, messages_per_batch=None), lake
    )
    dashboard = Dashboard(lake.gold().table, lake.silver().table)

    def record_kpis(load_no: int, stream_status: str) -> None:
        kpis = dashboard.refresh().headline()
        metadata = {
            "load_no": load_no,
            "streams": stream_status,
            "age_seconds": int(dashboard.age_seconds()),
        }
        results.append(
            kpis.withColumns({name: lit(value) for name, value in metadata.items()})
        )

    with ThreadPoolExecutor(1) as pool, pipeline.running() as queries, closing(
        dashboard
    ):
        for load_no, _ in enumerate(inbox.deliveries(), start=1):
            futures = [pool.submit(query.processAllAvailable) for query in queries]
            while wait(futures, _SECONDS_BETWEEN_ANSWERS).not_done:
                record_kpis(load_no, "writing")
            for future in futures:
                future.result()
            record_kpis(load_no, "caught up")
    return results.read()


def inspect_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise Silver and Gold, export previews of all three layers, and compare their row counts."""
    inspector = LakeInspector.of(
        open_capture(spark, data_dir, "bronze_readings"),
        *_materialise_layers(spark, data_dir),
    )
    export(inspector.previews(), new_scratch_path(spark, "previews"))
    return inspector.side_by_side()


INSPECT_LAYERS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone, hour, record_count AS silver_count, (sum(record_count) OVER (PARTITION BY zone))::BIGINT AS zone_count,
    record_count AS gold_count, (SELECT count(*) FROM bronze_readings) AS bronze_rows
FROM gold
"""


def gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: the number of readings, zones and hours that Gold covers."""
    return panels.headline(load_gold(spark, data_dir))


GOLD_KPIS_SQL = f"WITH {sql.LAYER_CTES} {_HEADLINE}"


def distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones available in the dashboard's zone filter."""
    return panels.get_zone_names(load_gold(spark, data_dir))


DISTINCT_ZONES_SQL = f"WITH {sql.LAYER_CTES} SELECT DISTINCT zone FROM gold"


def hourly_chart_series(
    spark: SparkSession, data_dir: str, *, zones: Zones = NAMED_ZONES
) -> DataFrame:
    """Return line chart points: mean CO2 and mean noise by hour of day for each selected zone."""
    return panels.build_chart_series(load_gold(spark, data_dir), zones)


HOURLY_CHART_SERIES_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT metric, zone, hour, (row_number() OVER (PARTITION BY metric, zone ORDER BY hour))::INT AS point_no, mean_value
FROM gold UNPIVOT (mean_value FOR metric IN (avg_co2, avg_noise))
WHERE {_IN_NAMED_ZONES} AND hour IS NOT NULL
"""


def records_by_zone(
    spark: SparkSession, data_dir: str, *, zones: Zones = None
) -> DataFrame:
    """Return bar chart data: the number of readings aggregated into Gold for each zone."""
    return panels.count_readings_by_zone(load_gold(spark, data_dir), zones)


RECORDS_BY_ZONE_SQL = f"WITH {sql.LAYER_CTES} SELECT zone, count(*) AS record_count FROM silver GROUP BY zone"


def map_points(
    spark: SparkSession, data_dir: str, *, zones: Zones = NAMED_ZONES
) -> DataFrame:
    """Return the position, labels and measurements of every Silver reading in the selected zones."""
    return panels.select_map_readings(load_silver(spark, data_dir), zones)


MAP_POINTS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT latitude, longitude, zone, pollution_category, co2_ppm, noise_db, "timestamp" FROM silver WHERE {_IN_NAMED_ZONES}
"""


def silver_in_gold_zones(
    spark: SparkSession, data_dir: str, *, gold_date: date = date(2025, 3, 10)
) -> DataFrame:
    """Return the Silver rows that the dashboard can show when Gold lags and covers only ``gold_date``."""
    silver = load_silver(spark, data_dir)
    return panels.filter_to_gold_zones(
        silver, build_gold(silver.filter(utc_date("timestamp_parsed") == gold_date))
    )


SILVER_IN_GOLD_ZONES_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT * FROM silver WHERE zone IN (SELECT zone FROM silver WHERE timestamp_parsed::DATE = '2025-03-10')
"""


def bronze_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw position and timestamp string of every Bronze row, to inspect device data before cleaning."""
    return panels.select_raw_positions(load(spark, data_dir, "bronze_readings"))


BRONZE_POSITIONS_SQL = 'SELECT latitude, longitude, "timestamp" FROM bronze_readings'


def silver_co2_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 Silver CO2 readings, ordered by zone and hour."""
    return panels.preview_co2(load_silver(spark, data_dir))


def count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows per zone, to check the zone bounding boxes without waiting for Gold."""
    return panels.counts(load_silver(spark, data_dir), "zone")


COUNT_BY_ZONE_SQL = (
    f"WITH {sql.LAYER_CTES} SELECT zone, count(*) AS count FROM silver GROUP BY ALL"
)


def count_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows, grouped and sorted by zone and hour, to spot hours with missing readings."""
    return panels.counts(
        load_silver(spark, data_dir), *panels.ZONE_HOUR_COLUMNS
    ).orderBy(*panels.ZONE_HOUR_COLUMNS)


COUNT_BY_ZONE_HOUR_SQL = f"""
WITH {sql.LAYER_CTES} SELECT zone, hour, count(*) AS count FROM silver GROUP BY ALL ORDER BY zone, hour NULLS FIRST
"""


def gold_sorted(
    spark: SparkSession, data_dir: str, *, zones: Zones = None
) -> DataFrame:
    """Return all Gold rows for the selected zones, ordered by zone and hour with nulls first."""
    return panels.filter_by_zones(load_gold(spark, data_dir), zones).orderBy(
        *panels.ZONE_HOUR_COLUMNS
    )


GOLD_SORTED_SQL = (
    f"WITH {sql.LAYER_CTES} SELECT * FROM gold ORDER BY zone, hour NULLS FIRST"
)
