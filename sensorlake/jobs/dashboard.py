"""Serve dashboard panel data from the stored layers. Rendering is left to the front end."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sensorlake.operators import panels
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import VersionedTable

MAX_AGE_SECONDS = 60


@dataclass(frozen=True)
class Snapshot:
    """Point-in-time view of Gold and Silver that keeps all panels consistent. ``zones=None`` selects all zones."""

    gold: DataFrame
    silver: DataFrame
    loaded_at: float

    def zones(self) -> DataFrame:
        """Return the zones available for filtering."""
        return panels.get_zone_names(self.gold)

    def headline(self) -> DataFrame:
        """Return the unfiltered counts of readings, zones and hours."""
        return panels.headline(self.gold)

    def series(self, zones: Sequence[str] | None = None) -> DataFrame:
        """Return the CO2 and noise series for the line charts."""
        return panels.build_chart_series(self.gold, zones)

    def records(self, zones: Sequence[str] | None = None) -> DataFrame:
        """Return the reading count per zone for the bar chart."""
        return panels.count_readings_by_zone(self.gold, zones)

    def table(self, zones: Sequence[str] | None = None) -> DataFrame:
        """Return the Gold rows with row numbers."""
        return panels.build_summary_table(self.gold, zones)

    def map_points(self, zones: Sequence[str] | None = None) -> DataFrame:
        """Return all readings for the selected zones in Gold. The result grows with Silver: export or aggregate it."""
        return panels.select_map_readings(
            panels.filter_to_gold_zones(self.silver, self.gold), zones
        )

    def all_panels(self, zones: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Return all panels keyed by name. Each is evaluated lazily."""
        return {
            "zones": self.zones(),
            "headline": self.headline(),
            "series": self.series(zones),
            "records": self.records(zones),
            "table": self.table(zones),
            "map_points": self.map_points(zones),
        }


class Dashboard:
    """Caches a snapshot of the stored layers and refreshes it on expiry, while streams keep writing."""

    def __init__(
        self,
        gold: Table | VersionedTable,
        silver: Table | VersionedTable,
        max_age_seconds: float = MAX_AGE_SECONDS,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._gold, self._silver = gold, silver
        self._max_age_seconds = max_age_seconds
        self._clock = clock
        self._snapshot: Snapshot | None = None

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, refreshing it if it is missing or expired."""
        if self._snapshot is None or self.age_seconds() >= self._max_age_seconds:
            return self.refresh()
        return self._snapshot

    def renewals(
        self, sleep: Callable[[float], None] = time.sleep
    ) -> Iterator[Snapshot]:
        """Yield a new snapshot immediately, then another each time the previous one expires."""
        while True:
            yield self.refresh()
            sleep(max(0.0, self._max_age_seconds - self.age_seconds()))

    def age_seconds(self) -> float:
        """Return the seconds elapsed since the current snapshot was loaded."""
        return self._clock() - self._snapshot.loaded_at

    def refresh(self) -> Snapshot:
        """Load a new snapshot. Gold is persisted; for Silver, only the file listing is held in memory."""
        self.close()
        loaded_at = self._clock()
        self._snapshot = Snapshot(
            self._gold.read().persist(), self._silver.read(), loaded_at
        )
        return self._snapshot

    def close(self) -> None:
        """Unpersist and discard the current snapshot."""
        if self._snapshot is not None:
            self._snapshot.gold.unpersist()
            self._snapshot = None
