"""Column expressions for the validation checks and labels defined by :class:`sensorlake.rules.Rules`."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, lit, when

from sensorlake.rules import (
    DEFAULT_RULES,
    HIGH_IMPACT,
    NIGHT,
    UNKNOWN_ZONE,
    OpenRange,
    Rules,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, str]], otherwise: str) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none match."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def is_number(name: str) -> Column:
    """Return true if the column is neither null nor NaN."""
    return isnotnull(name) & ~isnan(name)


def within(name: str, bounds: OpenRange) -> Column:
    """Return true if the column is strictly between the bounds. Null and NaN never match."""
    value = col(name)
    return (value > bounds.above) & (value < bounds.below)


def time_of_day(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map an hour to its time-of-day band. Null and hours outside all bands default to night."""
    return first_match(
        (
            ((hour >= band.start_hour) & (hour < band.end_hour), band.name)
            for band in rules.day_bands
        ),
        NIGHT,
    )


def pollution_category(
    co2: Column, noise: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the lowest pollution level with both values below its thresholds, defaulting to high impact."""
    levels = rules.pollution_levels
    return first_match(
        (
            ((co2 < level.co2_below) & (noise < level.noise_below), level.name)
            for level in levels
        ),
        HIGH_IMPACT,
    )


def assign_zone(
    latitude: Column, longitude: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the first zone whose bounding box contains the point. Unmatched, null and NaN points map to unknown."""
    cases = (
        (
            latitude.between(box.lat_min, box.lat_max)
            & longitude.between(box.lon_min, box.lon_max),
            box.name,
        )
        for box in rules.zone_boxes
    )
    return first_match(cases, UNKNOWN_ZONE)
