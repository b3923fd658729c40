"""Parsers for command-line option values."""

from __future__ import annotations

from argparse import ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import get_args, get_type_hints

from sensorlake.rules import Rules
from sensorlake.sources import messages


class UsageError(Exception):
    """Raised when options are individually valid but cannot be used together."""


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``6h`` or ``7d``."""
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units or int(text[:-1]) < 1:
        raise ValueError(
            "a duration is a positive whole number followed by s, m, h or d"
        )
    return timedelta(**{units[text[-1]]: int(text[:-1])})


def starting_point(text: str) -> str | datetime:
    """Parse a subscription's starting position: earliest, latest, JSON offsets, or a timestamp (UTC by default)."""
    if text in (messages.EARLIEST, messages.LATEST) or text.startswith("{"):
        return messages.Subscription(starting=text).starting
    return instant(text)


def rules_file(path: str) -> Rules:
    """Load rules from a JSON file."""
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    datetime: instant,
    timedelta: duration,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    str: str,
}


def choice(query: Callable, text: str) -> tuple[str, object]:
    """Parse ``name=value`` into a keyword argument for ``query``, using the parameter's type hint."""
    name, _, value = text.partition("=")
    supported_params = list(query.__kwdefaults__ or ())
    if name not in supported_params:
        raise UsageError(
            f"{query.__name__} has no choice {name!r}; it has {supported_params}"
        )
    type_hint = get_type_hints(query)[name]
    parse = next(
        (
            _PARSERS_BY_TYPE[type_]
            for type_ in _PARSERS_BY_TYPE
            if type_ in (type_hint, *get_args(type_hint))
        ),
        None,
    )
    if parse is None:
        raise UsageError(f"{name} can only be chosen from Python")
    try:
        return name, parse(value)
    except ValueError as error:
        raise UsageError(f"{text}: {error}") from error
