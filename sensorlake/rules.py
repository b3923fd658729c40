"""Configurable rules for validating and labelling readings."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

# Fallback labels for readings that match no day band, pollution level or zone box.
NIGHT = "night"
HIGH_IMPACT = "High Impact"
UNKNOWN_ZONE = "unknown"


class OpenRange(NamedTuple):
    """The valid range of a measurement. Both bounds are exclusive."""

    above: float
    below: float


class DayBand(NamedTuple):
    """A named part of the day, from ``start_hour`` (inclusive) to ``end_hour`` (exclusive)."""

    name: str
    start_hour: int
    end_hour: int


class PollutionLevel(NamedTuple):
    """A category for readings below both the CO2 and noise thresholds."""

    name: str
    co2_below: float
    noise_below: float


class ZoneBox(NamedTuple):
    """A named bounding box in degrees. All bounds are inclusive."""

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Rules:
    """Validation ranges and labelling rules. Within each list, the first matching rule applies."""

    # The town's default valid ranges (ppm, dB), day bands, pollution categories and zones.
    co2_range: OpenRange = OpenRange(0, 10000)
    noise_range: OpenRange = OpenRange(10, 150)
    day_bands: tuple[DayBand, ...] = (
        DayBand("morning", 5, 12),
        DayBand("afternoon", 12, 17),
        DayBand("evening", 17, 21),
    )
    pollution_levels: tuple[PollutionLevel, ...] = (
        PollutionLevel("Clean & Quiet", 400, 50),
        PollutionLevel("Moderate", 800, 70),
    )
    zone_boxes: tuple[ZoneBox, ...] = (
        ZoneBox("residential", 51.728, 51.730, 5.360, 5.364),
        ZoneBox("industrial", 51.726, 51.728, 5.360, 5.366),
        ZoneBox("construction", 51.729, 51.731, 5.365, 5.368),
    )

    def __post_init__(self) -> None:
        for bounds in (self.co2_range, self.noise_range):
            if not bounds.above < bounds.below:
                raise ValueError(f"{bounds} would drop every reading")

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Read settings such as ``{"co2_range": {"above": 0, "below": 1000}}``. Absent ones keep their default."""
        range_fields = ("co2_range", "noise_range")
        entry_types = {
            "day_bands": DayBand,
            "pollution_levels": PollutionLevel,
            "zone_boxes": ZoneBox,
        }
        settings = {}
        for name, value in json.loads(text).items():
            if name in range_fields:
                settings[name] = OpenRange(**value)
            elif name in entry_types:
                settings[name] = tuple(entry_types[name](**entry) for entry in value)
            else:
                raise ValueError(
                    f"unknown rule {name!r}; expected one of {[*range_fields, *entry_types]}"
                )
        return cls(**settings)


DEFAULT_RULES = Rules()
