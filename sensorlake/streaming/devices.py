"""Stream nested device messages into the fleet readings table that monitors consume, or onto the main topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.decode import to_fleet_readings
from sensorlake.operators.encode import flatten_device_messages
from sensorlake.sources.messages import MAIN_TOPIC, MessageSink
from sensorlake.sources.tables import Table
from sensorlake.streaming.runner import Run, start_append_stream, start_publish_stream


def start_fleet_readings(
    device_messages: DataFrame, table: Table, run: Run
) -> StreamingQuery:
    """Append one unvalidated fleet reading per message. The table is created up front so monitors can read from it."""
    table.create()
    return start_append_stream(table, to_fleet_readings(device_messages), run)


def start_bridge(
    device_messages: DataFrame, sink: MessageSink, run: Run, topic: str = MAIN_TOPIC
) -> StreamingQuery:
    """Publish each message to ``topic``, keyed by sensor, in the flat format that the ingest job reads."""
    return start_publish_stream(
        sink, flatten_device_messages(device_messages, topic), run
    )
