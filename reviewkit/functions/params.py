"""Checks of query parameters, done once on the driver before a plan is built."""

from __future__ import annotations

import datetime as dt
import re

_ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_day(text: str | dt.date, name: str = "date") -> dt.date:
    """A ``yyyy-MM-dd`` text naming a real day, as a date; ValueError otherwise."""
    if isinstance(text, dt.datetime):
        raise ValueError(f"{name} must be a day, not a timestamp: {text!r}")
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _ISO_DAY.match(text):
        raise ValueError(f"{name} must be yyyy-MM-dd, got {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real day: {text!r}") from exc


def parse_period(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Both ends of an inclusive period; start after end is allowed and selects nothing."""
    return parse_day(start, "start"), parse_day(end, "end")


def positive_size(n: int, name: str = "n") -> int:
    """A ranking size of at least 1."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"{name} must be an integer, got {n!r}")
    if n < 1:
        raise ValueError(f"{name} must be at least 1, got {n}")
    return n


def any_limit(n: int, name: str = "limit") -> int:
    """A limit that may be zero or negative (negative drops rows from the end)."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"{name} must be an integer, got {n!r}")
    return n
