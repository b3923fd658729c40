"""Batch changes to a Silver table that streams write and read: backfills, retractions and retention.

Each operation atomically rewrites only the affected dates, and records metadata in the table history that lets the
streams resume. Stop the enrichment and summary streams first; snapshot readers can keep running.

Rows moving from Silver to another table are first written to a staging folder referenced by the new history. This run
or the next then publishes them exactly once, so a crash between the two writes neither loses nor duplicates a reading.
"""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc, when

from sensorlake import schemas
from sensorlake.functions.labels import any_of
from sensorlake.functions.times import (
    DAY,
    HOUR,
    floor_time,
    parse_time,
    utc_date,
    utc_hour,
)
from sensorlake.operators.frames import union_all
from sensorlake.operators.gold import gold_measures_from_totals, totals
from sensorlake.operators.silver import build_silver
from sensorlake.rules import DEFAULT_RULES, Rules
from sensorlake.sources import files
from sensorlake.sources.tables import FileWatermark, Revision, Table
from sensorlake.sources.versioned import VersionedTable

ARCHIVE_SCHEMA = "zone string, hour_start timestamp, co2_sum double, noise_sum double, record_count bigint"
_TIME_COLUMN = "timestamp_parsed"


class DateRange(NamedTuple):
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def each(self) -> list[str]:
        """Return every date in the range as an ISO string."""
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )
        return [
            (self.first + offset * DAY).isoformat()
            for offset in range((self.last - self.first).days + 1)
        ]

    def as_note(self) -> list[str]:
        """Return the start and end dates as ISO strings for the history metadata."""
        return [self.first.isoformat(), self.last.isoformat()]


def _in_date_range(event_time: Column | str, bounds: list[str] | None) -> Column:
    """True if ``event_time`` is within the date bounds, or if there are none. A null time is outside any range."""
    return (
        lit(True)
        if bounds is None
        else utc_date(event_time)
        .between(*map(date.fromisoformat, bounds))
        .eqNullSafe(True)
    )


def _matches_retraction(retraction: dict, event_time: Column | str) -> Column:
    at_station = (col("latitude") == retraction["latitude"]) & (
        col("longitude") == retraction["longitude"]
    )
    return at_station.eqNullSafe(True) & _in_date_range(event_time, retraction["dates"])


class RevisableSilver:
    """A stored Silver table and its history of batch revisions."""

    def __init__(self, table: Table):
        self.table = table
        self.withdrawn = VersionedTable(
            table.spark, f"{table.path}/_withdrawn", schemas.SILVER
        )
        self._history = table.history()

    @property
    def revision(self) -> int:
        """The number of batch revisions so far. Aggregates computed from an earlier revision are invalid."""
        return self._history.notes.get("revision", 0)

    def backfill(
        self,
        bronze: Table,
        dates: DateRange | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Overwrite the table, or only the given dates, with the valid Bronze rows, creating the table if needed.

        Files for other dates and undated rows are untouched. A date whose rows no longer pass the rules becomes empty.
        The enrichment stream then processes exactly the Bronze rows that the backfill did not cover. Expired dates are
        rejected, since their readings would be double-counted.
        """
        if cutoff := self._history.notes.get("expired_before"):
            if not dates or datetime.combine(
                dates.first, time(), UTC
            ) < datetime.fromisoformat(cutoff):
                raise ValueError(
                    f"the readings before {cutoff} are archived: choose dates from then on"
                )
        self.table.create()
        bronze_history = bronze.history()
        backfill_entry = {
            "dates": dates and dates.as_note(),
            "bronze": bronze_history.mark_now(),
        }
        rebuilt_df = build_silver(
            bronze_history.table_rows(backfill_entry["bronze"]).select(
                *schemas.BRONZE_COLUMNS
            ),
            rules,
        )
        revision = self._revise(dates and dates.each())
        is_replaced = _in_date_range(_TIME_COLUMN, backfill_entry["dates"])
        revised_df = revision.rows.filter(~is_replaced).unionByName(
            self.without_retracted(rebuilt_df).filter(is_replaced)
        )
        self._commit(
            revision,
            revised_df,
            backfills=[*(self._noted("backfills") if dates else ()), backfill_entry],
        )

    def backfilled(self) -> Column | None:
        """Return a predicate for Bronze rows covered by a backfill, or ``None`` if there are no backfills."""
        event_time = parse_time(col("timestamp"))
        backfills = self._noted("backfills")
        conditions = [
            FileWatermark(*entry["bronze"]).covers()
            & _in_date_range(event_time, entry["dates"])
            for entry in backfills
        ]
        return any_of(conditions) if conditions else None

    def retract(
        self,
        latitude: float,
        longitude: float,
        dates: DateRange,
        watermark: FileWatermark,
    ) -> None:
        """Move readings at this exact position on the given dates to ``withdrawn``, and exclude late arrivals too.

        ``watermark`` marks the Bronze files already processed into Silver. Repeating a retraction is a no-op.
        """
        retraction = {
            "latitude": latitude,
            "longitude": longitude,
            "dates": dates.as_note(),
        }
        if not any(
            retraction.items() <= entry.items() for entry in self._noted("retractions")
        ):
            revision = self._revise(dates.each())
            is_retracted = _matches_retraction(retraction, _TIME_COLUMN)
            retractions = [
                *self._noted("retractions"),
                retraction | {"bronze": watermark},
            ]
            staging_id = self._set_aside(revision.rows.filter(is_retracted))
            self._commit(
                revision,
                revision.rows.filter(~is_retracted),
                retractions=retractions,
                to_withdraw=staging_id,
            )
        self._hand_over()

    def without_retracted(self, readings_df: DataFrame) -> DataFrame:
        """Filter out Silver rows that match any retraction."""
        for retraction in self._noted("retractions"):
            readings_df = readings_df.filter(
                ~_matches_retraction(retraction, _TIME_COLUMN)
            )
        return readings_df

    def retracted_on_arrival(self) -> Column | None:
        """Return a predicate for Bronze rows that arrived after a matching retraction; ``None`` if no retractions."""
        event_time = parse_time(col("timestamp"))
        conditions = [
            ~FileWatermark(*entry["bronze"]).covers()
            & _matches_retraction(entry, event_time)
            for entry in self._noted("retractions")
        ]
        return any_of(conditions) if conditions else None

    def expire(self, cutoff: datetime, archive_path: str) -> None:
        """Remove readings before ``cutoff`` and archive them as one aggregate per zone, date and hour.

        Rows without a timestamp never expire. Late readings for an archived hour are merged into it on the next run.
        """
        if cutoff.tzinfo is None:
            raise ValueError("a cutoff needs a time zone")
        if self._history.notes.get("archive", archive_path) != archive_path:
            raise ValueError(
                f"this table's archive is {self._history.notes['archive']}"
            )
        cutoff_date = cutoff.astimezone(UTC).date().isoformat()
        revision = self._revise(
            [day for day in self._history.dates if day <= cutoff_date]
        )
        is_expired = (col(_TIME_COLUMN) < cutoff).eqNullSafe(True)
        if not (expired_df := revision.rows.filter(is_expired)).isEmpty():
            staging_id = self._set_aside(
                totals(
                    expired_df,
                    "zone",
                    floor_time(_TIME_COLUMN, HOUR).alias("hour_start"),
                )
            )
            latest_cutoff = max(
                cutoff.astimezone(UTC).isoformat(),
                self._history.notes.get("expired_before", ""),
            )
            notes = {
                "archive": archive_path,
                "to_archive": staging_id,
                "expired_before": latest_cutoff,
            }
            self._commit(revision, revision.rows.filter(~is_expired), **notes)
        self._hand_over()

    def archived(self) -> DataFrame | None:
        """Return the aggregates of all expired readings with their ``hour`` of day, or ``None`` if none expired."""
        if not (staging_id := self._history.notes.get("to_archive")):
            return None
        archive = self._archive()
        versions = archive.current()
        archived_df = (
            archive.read(versions=versions)
            if versions
            else files.create_empty_df(self.table.spark, ARCHIVE_SCHEMA)
        )
        if not any(version.load == staging_id for version in versions):
            archived_df = archived_df.unionByName(
                self._set_aside_rows(staging_id, ARCHIVE_SCHEMA)
            )
        return archived_df.withColumn("hour", utc_hour("hour_start"))

    def gold(self) -> DataFrame:
        """Build Gold from live and archived readings, with per-group counts of both and of archive rows."""
        totals_df = totals(self._history.table_rows(), "zone", "hour").withColumn(
            "is_live", lit(True)
        )
        if (archived_df := self.archived()) is not None:
            totals_df = union_all(
                totals_df, archived_df.withColumn("is_live", lit(False))
            )
        is_live = col("is_live")
        record_count = col("record_count")
        return totals_df.groupBy("zone", "hour").agg(
            *gold_measures_from_totals(),
            F.sum(when(is_live, record_count).otherwise(0)).alias("live_count"),
            F.sum(when(is_live, 0).otherwise(record_count)).alias("archived_count"),
            count_if(~is_live).alias("archive_rows"),
        )

    def _noted(self, key: str) -> list[dict]:
        return self._history.notes.get(key, [])

    def _revise(self, dates: list[str] | None) -> Revision:
        self._history = self.table.history()
        self._hand_over()
        return self._history.revise(_TIME_COLUMN, dates)

    def _commit(self, revision: Revision, df: DataFrame, **notes: object) -> None:
        revision.commit(df, revision=self.revision + 1, **notes)
        self._history = self.table.history()

    def _archive(self) -> VersionedTable:
        month = trunc(utc_date("hour_start"), "month")
        return VersionedTable(
            self.table.spark,
            self._history.notes["archive"],
            ARCHIVE_SCHEMA,
            partition=month,
        )

    def _set_aside(self, df: DataFrame) -> str:
        staging_id = uuid.uuid4().hex
        df.write.parquet(f"{self.table.path}/_set_aside/{staging_id}")
        return staging_id

    def _set_aside_rows(self, staging_id: str, schema: str) -> DataFrame:
        return self.table.spark.read.schema(schema).parquet(
            f"{self.table.path}/_set_aside/{staging_id}"
        )

    def _hand_over(self) -> None:
        def sum_by_zone_hour(df: DataFrame) -> DataFrame:
            return df.groupBy("zone", "hour_start").agg(
                *(F.sum(column).alias(column) for column in df.columns[2:])
            )

        if staging_id := self._history.notes.get("to_withdraw"):
            self.withdrawn.append(
                self._set_aside_rows(staging_id, schemas.SILVER), staging_id
            )
        if staging_id := self._history.notes.get("to_archive"):
            self._archive().merge(
                self._set_aside_rows(staging_id, ARCHIVE_SCHEMA),
                sum_by_zone_hour,
                staging_id,
            )
