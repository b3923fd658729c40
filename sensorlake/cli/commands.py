"""CLI command handlers. Each handler's docstring is also its help text."""

from __future__ import annotations

from argparse import Namespace
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.cli.values import UsageError, choice
from sensorlake.jobs.dashboard import Dashboard
from sensorlake.jobs.device_feed import DeviceFeed
from sensorlake.jobs.exports import RollingExporter, export
from sensorlake.jobs.inspection import LakeInspector
from sensorlake.jobs.layers import IncrementalGold
from sensorlake.jobs.quarantine import Quarantine
from sensorlake.jobs.revisions import DateRange, RevisableSilver
from sensorlake.operators.encode import encode_flat
from sensorlake.plans import catalogue
from sensorlake.sources import messages
from sensorlake.sources.lake import LAYERS, Lake, open_layer_table
from sensorlake.sources.tables import ALL_FILES, Table
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming import (
    alerts,
    devices,
    domains,
    monitor,
    stages,
    upserts,
    windows,
)
from sensorlake.streaming.runner import Run, await_queries

# Streaming jobs that consume fleet readings: job name -> (output table factory, query start function).
FLEET_JOBS = {
    "zone-windows": (
        partial(Table, schema=windows.ZONE_WINDOWS),
        windows.start_zone_windows,
    ),
    "zone-alerts": (
        partial(Table, schema=windows.ZONE_ALERTS),
        windows.start_zone_alerts,
    ),
    "deduplicate": (
        partial(Table, schema=schemas.FLEET_READINGS),
        windows.start_deduplication,
    ),
    "latest-state": (upserts.sensor_states_table, upserts.start_state_merge),
    "frozen-alerts": (
        partial(VersionedTable, schema=alerts.FROZEN_ALERTS_SCHEMA),
        alerts.start_frozen_alerts,
    ),
    "outages": (alerts.outages_table, alerts.start_outage_tracking),
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode messages and append them to Bronze."""
    if args.keep_source and not args.bronze:
        raise UsageError(
            "--keep-source adds columns, so it needs a table of its own: give --bronze"
        )
    bronze = _table(spark, args, "bronze")
    source_columns = schemas.SOURCE_COLUMNS if args.keep_source else ()
    await_queries(
        stages.start_ingest(
            _build_source(args),
            bronze,
            _build_stage_run(spark, args, "bronze"),
            source_columns,
            args.add_fields,
        )
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Clean and label Bronze records and append them to Silver."""
    bronze = _table(spark, args, "bronze")
    silver = _table(spark, args, "silver")
    stage_args = bronze, silver, _build_stage_run(spark, args, "silver"), args.rules
    await_queries(
        stages.start_enrichment(*stage_args), *stages.start_withdrawals(*stage_args)
    )


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Keep the Gold aggregates in sync with Silver."""
    silver = _table(spark, args, "silver")
    gold = _table(spark, args, "gold")
    await_queries(
        stages.start_summary(silver, gold, _build_stage_run(spark, args, "gold"))
    )


def run_stages(spark: SparkSession, args: Namespace) -> None:
    """Run the ingestion, enrichment and aggregation stages together."""
    pipeline = stages.StreamingPipeline(
        _build_source(args), Lake(spark, args.root, args.format), args.rules
    )
    if args.interval is None:
        pipeline.catch_up()
    else:
        pipeline.run_until_stopped(args.interval)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the given layers and all downstream layers. No data is deleted."""
    print("Reset:", ", ".join(Lake(spark, args.root, args.format).reset(*args.layers)))


def backfill_silver(spark: SparkSession, args: Namespace) -> None:
    """Backfill Silver from Bronze in batch, or overwrite a date range. Streams resume from that point."""
    bronze = _table(spark, args, "bronze")
    silver = _table(spark, args, "silver")
    RevisableSilver(silver).backfill(
        bronze, args.dates and DateRange(*args.dates), args.rules
    )


def retract(spark: SparkSession, args: Namespace) -> None:
    """Retract a faulty station's readings for a date range from Silver, including late arrivals, and correct Gold."""
    stages.retract(
        Lake(spark, args.root, args.format),
        *args.position,
        DateRange(*args.dates),
        args.rules,
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace old Silver readings with archived hourly aggregates, which remain included in Gold."""
    RevisableSilver(_table(spark, args, "silver")).expire(args.before, args.archive)


def merge_gold(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of messages into a Gold table by date and hour. Each batch is merged only once."""
    batch_df = messages.LogSource(args.log, topics=args.topics).read(spark)
    IncrementalGold(spark, args.output, args.rules).merge(batch_df, args.name)


def device_feed(spark: SparkSession, args: Namespace) -> None:
    """Build Bronze, Silver and Gold from nested device messages, deduplicating redeliveries."""
    DeviceFeed(spark, args.output, args.rules).build(
        _get_device_messages_table(spark, args).read()
    )


def device_readings(spark: SparkSession, args: Namespace) -> None:
    """Convert nested device messages to the fleet readings consumed by the watch command."""
    table = Table(spark, args.readings, schemas.FLEET_READINGS)
    run = Run(args.checkpoint, args.interval)
    await_queries(
        devices.start_fleet_readings(
            _get_device_messages_table(spark, args).stream(), table, run
        )
    )


def bridge(spark: SparkSession, args: Namespace) -> None:
    """Flatten nested device messages and publish them to one topic as keyed messages for the ingest command."""
    run = Run(args.checkpoint, args.interval)
    await_queries(
        devices.start_bridge(
            _get_device_messages_table(spark, args).stream(),
            _build_sink(args),
            run,
            args.topic,
        )
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a layer's small files into larger ones."""
    table = _table(spark, args, args.layer)
    before = table.data_files().count()
    output_dir = table.compact(args.target_bytes)
    print(
        f"Files: {before} before, {table.data_files().count()} after"
        + (f", all in {output_dir}" if output_dir else "")
    )


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Preview the three layers and compare their counts."""
    inspector = LakeInspector.of(*(_table(spark, args, layer) for layer in LAYERS))
    _show_listings(
        {
            **inspector.previews(),
            "counts_side_by_side": inspector.side_by_side().orderBy("zone", "hour"),
        }
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard panels or export them for a front end, once or periodically."""
    if not args.output:
        output_panels = _show_listings
    else:
        output_panels = (
            partial(export, folder=args.output)
            if args.every is None
            else RollingExporter(spark, args.output)
        )
    with closing(
        Dashboard(
            _table(spark, args, "gold"), _table(spark, args, "silver"), args.every or 0
        )
    ) as live_dashboard:
        for snapshot in islice(
            live_dashboard.renewals(), 1 if args.every is None else args.times
        ):
            output_panels(snapshot.all_panels(args.zones))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish Bronze records as flat messages."""
    _build_sink(args).publish(
        encode_flat(_table(spark, args, "bronze").read(), args.topic)
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Validate messages and split them into valid and quarantine tables."""
    run = _build_output_run(args)
    await_queries(
        Quarantine(spark, args.output, args.rules).start(
            _build_source(args).stream(spark, run.checkpoint), run
        )
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Release the quarantined messages that can be repaired. Stop the quarantine job first."""
    print("Released:", Quarantine(spark, args.output, args.rules).release_repairable())


def route(spark: SparkSession, args: Namespace) -> None:
    """Write each sensor domain's messages or hourly aggregates to a separate table."""
    routes = domains.Routes.from_table(
        Table(spark, args.routes, schemas.TOPIC_ROUTES).read()
    )
    if args.hourly:
        schema, start_query, known_domains = (
            domains.DOMAIN_WINDOWS_SCHEMA,
            domains.start_domain_windows,
            list(routes.topics),
        )
    else:
        schema, start_query, known_domains = (
            schemas.MESSAGES,
            domains.start_routing,
            routes.destinations,
        )
    if not set(args.domains or ()) <= set(known_domains):
        raise UsageError(f"choose domains from {known_domains}")
    tables = domains.DomainTables(spark, args.output, schema)
    await_queries(
        *(
            start_query(_build_source(args), routes, domain, tables, args.interval)
            for domain in args.domains or known_domains
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory of fleet readings appended in arrival order."""
    open_table, start_query = FLEET_JOBS[args.job]
    readings_df = Table(spark, args.readings, schemas.FLEET_READINGS).stream(ALL_FILES)
    job_kwargs = {"rules": args.rules} if args.job.startswith("zone-") else {}
    query = start_query(
        readings_df,
        open_table(spark, f"{args.output}/table"),
        _build_output_run(args),
        **job_kwargs,
    )
    if args.progress:
        monitor.ProgressLog(
            monitor.open_progress_table(spark, f"{args.output}/progress")
        ).follow(query)
    else:
        await_queries(query)


def combine(spark: SparkSession, args: Namespace) -> None:
    """Join an air topic and a noise topic, given in that order, on device and time."""
    source = replace(_build_source(args), keep_order=True)
    run = _build_output_run(args)
    if len(source.topic_names) != 2:
        raise UsageError("give --topics AIR,NOISE")
    messages_df = source.stream(spark, run.checkpoint)
    air_df, noise_df = (
        messages_df.filter(messages_df["topic"] == topic)
        for topic in source.topic_names
    )
    table = Table(spark, f"{args.output}/table", windows.COMBINED_READINGS)
    hot_key_splits = {
        key.encode(): (int(air_splits), int(noise_splits))
        for key, air_splits, noise_splits in args.flood
    }
    await_queries(
        windows.start_air_noise_join(
            air_df, noise_df, table, run, rules=args.rules, floods=hot_key_splits
        )
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Write an alert for each reading far above the mean for its zone and hour, as read from Gold at startup."""
    gold_df = _table(spark, args, "gold").read()
    run = _build_output_run(args)
    if gold_df.isEmpty():
        raise UsageError(
            "Gold has no rows to compare with, so no alert could ever be raised"
        )
    table = Table(spark, f"{args.output}/table", alerts.BASELINE_ALERTS_SCHEMA)
    messages_df = _build_source(args).stream(spark, run.checkpoint)
    await_queries(
        alerts.start_baseline_alerts(messages_df, gold_df, table, run, rules=args.rules)
    )


def merge_uploads(spark: SparkSession, args: Namespace) -> None:
    """Upsert overlapping gateway array messages, keeping one current row per sensor and timestamp."""
    table = upserts.open_uploads_table(spark, f"{args.output}/table")
    run = _build_output_run(args)
    await_queries(
        upserts.start_upload_merge(
            _build_source(args).stream(spark, run.checkpoint), table, run
        )
    )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of captured tables."""
    query = catalogue()[args.name]
    result_df = query(
        spark, args.data, **dict(choice(query, assignment) for assignment in args.set)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_listings({args.name: result_df})


def _show_listings(listings: dict[str, DataFrame]) -> None:
    for title, df in listings.items():
        print(title)
        df.show(100, truncate=60)


def _table(spark: SparkSession, args: Namespace, layer: str) -> Table | VersionedTable:
    if getattr(args, layer):
        return open_layer_table(spark, layer, getattr(args, layer), args.format)
    if not args.root:
        raise UsageError(f"give --root or --{layer}")
    return Lake(spark, args.root, args.format).layer(layer).table


def _build_stage_run(spark: SparkSession, args: Namespace, layer: str) -> Run:
    if bool(args.checkpoint) != bool(getattr(args, layer)):
        raise UsageError(
            f"a table and its checkpoint belong together: give both --{layer} and --checkpoint"
        )
    if args.checkpoint:
        return Run(args.checkpoint, args.interval)
    lake = Lake(spark, args.root, args.format)
    lake.create()
    return Run(lake.layer(layer).checkpoint, args.interval)


def _build_output_run(args: Namespace) -> Run:
    return Run(f"{args.output}/checkpoint", args.interval)


def _get_device_messages_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.messages, schemas.DEVICE_MESSAGES)


def _build_sink(args: Namespace) -> messages.MessageSink:
    return (
        messages.LogSink(args.log)
        if args.log
        else messages.KafkaSink(args.topic, args.servers)
    )


def _build_source(args: Namespace) -> messages.MessageSource:
    option_names = ("topics", "starting", "messages_per_batch", "fail_on_data_loss")
    subscription_options = {name: getattr(args, name) for name in option_names}
    if args.log:
        return messages.LogSource(
            args.log, args.messages_per_file, **subscription_options
        )
    return messages.KafkaSource(
        args.servers, args.consumer_group, **subscription_options
    )
