"""One table, checkpoint and watermark per sensor domain, so that a stalled domain does not block the others."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.labels import within
from sensorlake.functions.times import HOUR
from sensorlake.operators.frames import union_all
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources.files import create_empty_df
from sensorlake.sources.messages import MessageSource
from sensorlake.sources.tables import Table
from sensorlake.streaming.runner import Run, start_append_stream
from sensorlake.streaming.timeliness import (
    DEFAULT_TIMELINESS,
    Timeliness,
    duration_text,
    timed_readings,
)

UNROUTED = "unrouted"
DOMAIN_WINDOWS_SCHEMA = (
    "window_start timestamp, message_count bigint, avg_co2 double, avg_noise double"
)


@dataclass(frozen=True)
class Routes:
    """Routing configuration that maps each domain to its topics and determines which queries run."""

    topics: Mapping[str, Sequence[str]]

    @classmethod
    def from_table(cls, routes_df: DataFrame) -> Routes:
        """Load the routes from a routing table with one row per topic."""
        topics = defaultdict(list)
        for route in routes_df.collect():
            topics[route["domain"]].append(route["topic"])
        return cls(dict(sorted(topics.items())))

    @property
    def destinations(self) -> list[str]:
        """All domains, including the fallback domain for unrouted topics."""
        return sorted({*self.topics, UNROUTED})

    def routed_to(self, domain: str, source: MessageSource) -> MessageSource:
        """Return a copy of ``source`` subscribed only to the topics routed to ``domain``."""
        return replace(source, topics=tuple(self.topics[domain]))


@dataclass(frozen=True)
class DomainTables:
    """Storage layout with one directory per domain under ``root``, holding its table and checkpoint."""

    spark: SparkSession
    root: str
    schema: str
    format: str = "parquet"

    def table(self, domain: str) -> Table:
        """Return the domain's table."""
        return Table(
            self.spark, f"{self._folder(domain)}/table", self.schema, self.format
        )

    def checkpoint(self, domain: str) -> str:
        """Return the domain's checkpoint location."""
        return f"{self._folder(domain)}/checkpoint"

    def read(self, domains: Sequence[str]) -> DataFrame:
        """Return the union of the given domains' tables, with an added ``domain`` column."""
        domain_dfs = (
            self.table(domain).read().withColumn("domain", lit(domain))
            for domain in domains
        )
        return union_all(
            create_empty_df(self.spark, f"domain string, {self.schema}"), *domain_dfs
        )

    def _folder(self, domain: str) -> str:
        # Domain names come from data, so they may contain slashes or differ only in case or whitespace.
        slug = re.sub(r"[^a-z0-9]", "", domain.lower())[:40]
        if not slug or slug != domain:
            slug = (
                f"{slug or 'domain'}-{hashlib.sha256(domain.encode()).hexdigest()[:16]}"
            )
        return f"{self.root}/{slug}"


def start_routing(
    source: MessageSource,
    routes: Routes,
    domain: str,
    tables: DomainTables,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one domain's messages, unchanged, to its table."""
    run = Run(tables.checkpoint(domain), interval)
    if domain == UNROUTED:
        routed_topics = [
            topic
            for name, topics in routes.topics.items()
            if name != UNROUTED
            for topic in topics
        ]
        messages = replace(source, topics=None).stream(tables.spark, run.checkpoint)
        return start_append_stream(
            tables.table(domain),
            messages.filter(~col("topic").isin(routed_topics)),
            run,
        )
    return start_append_stream(
        tables.table(domain),
        routes.routed_to(domain, source).stream(tables.spark, run.checkpoint),
        run,
    )


def start_domain_windows(
    source: MessageSource,
    routes: Routes,
    domain: str,
    tables: DomainTables,
    interval: str | None = None,
    length: timedelta = HOUR,
    rules: Rules = DEFAULT_RULES,
    timeliness: Timeliness = DEFAULT_TIMELINESS,
) -> StreamingQuery:
    """Append a domain's message count and averages of in-range values for each window that its watermark closes."""
    run = Run(tables.checkpoint(domain), interval)
    messages = routes.routed_to(domain, replace(source, keep_order=True)).stream(
        tables.spark, run.checkpoint
    )
    windowed_df = (
        timeliness.watermarked(timed_readings(messages), "broker_time")
        .groupBy(window("event_time", duration_text(length)))
        .agg(
            count("*").alias("message_count"),
            avg(when(within("co2_ppm", rules.co2_range), col("co2_ppm"))).alias(
                "avg_co2"
            ),
            avg(when(within("noise_db", rules.noise_range), col("noise_db"))).alias(
                "avg_noise"
            ),
        )
        .select(
            col("window.start").alias("window_start"),
            "message_count",
            "avg_co2",
            "avg_noise",
        )
    )
    return start_append_stream(tables.table(domain), windowed_df, run)
