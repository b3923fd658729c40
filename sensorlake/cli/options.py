"""Argument definitions for the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date
from functools import partial

from sensorlake.cli import commands
from sensorlake.cli.values import instant, rules_file, starting_point
from sensorlake.plans import catalogue
from sensorlake.rules import DEFAULT_RULES
from sensorlake.sources import messages
from sensorlake.sources.lake import LAYERS
from sensorlake.sources.tables import TARGET_FILE_BYTES
from sensorlake.streaming.runner import CONTINUOUSLY


def _add_lake_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--root",
        required=required,
        help="folder that holds the layers and their checkpoints",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="table format, such as parquet (default), orc or delta",
    )


def _add_path_args(parser: ArgumentParser) -> None:
    _add_lake_args(parser, required=False)
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}",
            help=f"path of the {layer.title()} table, instead of the one under --root",
        )


def _add_checkpoint_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="checkpoint that goes with a table path of your own"
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--interval",
        default=CONTINUOUSLY,
        help="time between micro-batches, like '30 seconds'",
    )
    group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def _add_broker_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--servers",
        default=messages.LOCAL_BROKER,
        help="Kafka brokers (default %(default)s)",
    )
    group.add_argument(
        "--log", help="folder of Parquet message files to use instead of Kafka"
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics",
        default=messages.MAIN_TOPIC,
        help="separated by commas (default %(default)s)",
    )


def _add_source_args(parser: ArgumentParser) -> None:
    _add_broker_args(parser)
    _add_topic_args(parser)
    add_arg = parser.add_argument
    add_arg(
        "--starting",
        type=starting_point,
        default=messages.EARLIEST,
        help="earliest, latest, a time or JSON offsets",
    )
    add_arg(
        "--messages-per-batch",
        type=int,
        default=messages.MESSAGES_PER_BATCH,
        help="limit (default %(default)s)",
    )
    add_arg(
        "--messages-per-file",
        type=int,
        default=messages.MESSAGES_PER_FILE,
        help="the most that a --log file holds",
    )
    add_arg(
        "--fail-on-data-loss",
        action="store_true",
        help="stop when unread messages have expired",
    )
    add_arg("--consumer-group", help="Kafka consumer group (default: one per query)")


def _add_rules_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        type=rules_file,
        default=DEFAULT_RULES,
        help="JSON file of limits, bands and zones",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder that holds the job's tables"
    )


def _add_date_args(parser: ArgumentParser, required: bool = False) -> None:
    metavar = ("FIRST", "LAST")
    parser.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        required=required,
        metavar=metavar,
        help="UTC dates",
    )


def _add_sink_args(parser: ArgumentParser) -> None:
    _add_broker_args(parser)
    parser.add_argument(
        "--topic",
        default=messages.MAIN_TOPIC,
        help="topic to publish on (default %(default)s)",
    )


def _add_device_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--messages", required=True, help="folder of Parquet files with device messages"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which the job keeps its progress"
    )
    _add_trigger_args(parser)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="sensorlake", description="Run jobs on air and noise sensor telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    add_arg = add_command(
        "ingest",
        commands.ingest,
        _add_source_args,
        _add_path_args,
        _add_checkpoint_args,
        _add_trigger_args,
    )
    add_arg(
        "--keep-source",
        action="store_true",
        help="also store each message's topic, partition, offset and time",
    )
    add_arg(
        "--add-fields",
        metavar="FIELDS",
        help="payload fields to store from now on, like 'battery int, fw string'",
    )
    add_command(
        "enrich",
        commands.enrich,
        _add_path_args,
        _add_checkpoint_args,
        _add_trigger_args,
        _add_rules_args,
    )
    add_command(
        "summarise",
        commands.summarise,
        _add_path_args,
        _add_checkpoint_args,
        _add_trigger_args,
    )
    add_command(
        "run",
        commands.run_stages,
        _add_source_args,
        _add_lake_args,
        _add_trigger_args,
        _add_rules_args,
    )

    add_arg = add_command("reset", commands.reset, _add_lake_args)
    add_arg("layers", nargs="+", choices=LAYERS)
    add_command(
        "backfill",
        commands.backfill_silver,
        _add_path_args,
        _add_date_args,
        _add_rules_args,
    )
    add_arg = add_command(
        "retract",
        commands.retract,
        _add_lake_args,
        partial(_add_date_args, required=True),
        _add_rules_args,
    )
    add_arg(
        "--position",
        nargs=2,
        type=float,
        required=True,
        metavar=("LAT", "LON"),
        help="the station's exact position",
    )
    add_arg = add_command("expire", commands.expire, _add_path_args)
    add_arg(
        "--before",
        type=instant,
        required=True,
        help="cutoff time, in UTC unless it says otherwise",
    )
    add_arg("--archive", required=True, help="path of the table of hourly summaries")
    add_arg = add_command(
        "merge-gold",
        commands.merge_gold,
        _add_topic_args,
        _add_output_args,
        _add_rules_args,
    )
    add_arg("name", help="name of the load, such as week-2025-03-10")
    add_arg(
        "--log", required=True, help="folder of Parquet files with the load's messages"
    )
    add_arg = add_command(
        "device-feed", commands.device_feed, _add_output_args, _add_rules_args
    )
    add_arg("--messages", required=True, help="Parquet table of device messages")
    add_arg = add_command(
        "device-readings", commands.device_readings, _add_device_stream_args
    )
    add_arg("--readings", required=True, help="path of the table of fleet readings")
    add_command("bridge", commands.bridge, _add_device_stream_args, _add_sink_args)
    add_arg = add_command("compact", commands.compact, _add_path_args)
    add_arg("layer", choices=("bronze", "silver"))
    add_arg(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size to aim for (default %(default)s)",
    )

    add_command("inspect", commands.inspect, _add_path_args)
    add_arg = add_command("dashboard", commands.dashboard, _add_path_args)
    add_arg("--zones", nargs="*", help="zones to select (default: all)")
    add_arg(
        "--output",
        help="new folder to write the panels to, as Parquet; with --every, to numbered folders in it",
    )
    add_arg(
        "--every",
        type=float,
        metavar="SECONDS",
        help="load the layers afresh at this interval, until stopped",
    )
    add_arg("--times", type=int, help="with --every, stop after so many times")

    add_command("replay", commands.replay, _add_path_args, _add_sink_args)
    add_command(
        "quarantine",
        commands.quarantine,
        _add_source_args,
        _add_output_args,
        _add_trigger_args,
        _add_rules_args,
    )
    add_command("repair", commands.repair, _add_output_args, _add_rules_args)
    add_arg = add_command(
        "route", commands.route, _add_source_args, _add_output_args, _add_trigger_args
    )
    add_arg(
        "--routes",
        required=True,
        help="Parquet table of topic and domain; it takes the place of --topics",
    )
    add_arg("--domains", nargs="+", help="run only these domains")
    add_arg(
        "--hourly",
        action="store_true",
        help="store hourly aggregates instead of the messages",
    )
    add_arg = add_command(
        "combine",
        commands.combine,
        _add_source_args,
        _add_output_args,
        _add_trigger_args,
        _add_rules_args,
    )
    flood_metavar = ("KEY", "AIR_PARTS", "NOISE_PARTS")
    add_arg(
        "--flood",
        nargs=3,
        action="append",
        default=[],
        metavar=flood_metavar,
        help="spread a key that floods a topic",
    )
    add_command(
        "alert",
        commands.alert,
        _add_source_args,
        _add_path_args,
        _add_output_args,
        _add_trigger_args,
        _add_rules_args,
    )
    add_command(
        "merge-uploads",
        commands.merge_uploads,
        _add_source_args,
        _add_output_args,
        _add_trigger_args,
    )
    add_arg = add_command(
        "watch", commands.watch, _add_output_args, _add_trigger_args, _add_rules_args
    )
    add_arg("job", choices=commands.FLEET_JOBS)
    add_arg(
        "--readings", required=True, help="folder of Parquet files with fleet readings"
    )
    add_arg(
        "--progress",
        action="store_true",
        help="also store each micro-batch's input, watermark, state and late rows",
    )

    add_arg = add_command("query", commands.run_query)
    add_arg("name", choices=catalogue(), metavar="name", help="one of: %(choices)s")
    add_arg("--data", required=True, help="folder of captured tables")
    add_arg(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="the query's choices, like zones=harbour,park",
    )
    add_arg("--output", help="new folder to write the result to, as Parquet")
    return parser
