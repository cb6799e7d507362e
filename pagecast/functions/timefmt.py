"""Time expressions: event-time parsing, request bounds, report bounds.

All of them assume the session time zone is UTC (see ``session.ensure_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time as the feed writes it; fractional seconds and offsets are refused.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# Any other way to write a moment to the second: a fraction, and Z or an offset.
MOMENT_REGEX = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]{1,9})?"
                r"(?:Z|([+-])(0[0-9]|1[0-7]|18(?=:00)):([0-5][0-9]))\z")

# Request and report bounds.
BOUND_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BOUND_PATTERN = "yyyy-MM-dd HH:mm:ss"
_PY_BOUND = "%Y-%m-%d %H:%M:%S"


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` exactly; anything else gives null."""
    parsed = F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))
    return F.when(text.rlike(EVENT_TIME_REGEX), parsed)


def parse_moment(text: Column) -> Column:
    """Parse a date and time with an optional fraction, which is cut off, and ``Z``
    or an offset of at most 18 hours; anything else gives null."""
    def part(group: int) -> Column:
        return F.regexp_extract(text, MOMENT_REGEX, group)

    local = F.try_to_timestamp(part(1), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    offset = F.when(part(2) == "", 0).otherwise(
        F.concat(part(2), part(3)).try_cast("int") * 3600
        + F.concat(part(2), part(4)).try_cast("int") * 60)
    return F.timestamp_seconds(F.unix_seconds(local) - offset)


def parse_bound(text: Column) -> Column:
    """Parse a request bound ``yyyy-MM-dd HH:mm:ss`` exactly, else null."""
    parsed = F.try_to_timestamp(text, F.lit(BOUND_PATTERN))
    return F.when(text.rlike(BOUND_REGEX), parsed)


def truncate_minute(ts: Column) -> Column:
    """The minute a timestamp falls in (the event or arrival minute)."""
    return F.date_trunc("minute", ts)


def truncate_hour(ts: Column) -> Column:
    """The UTC hour a timestamp falls in."""
    return F.date_trunc("hour", ts)


def format_bound(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, BOUND_PATTERN)


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Accept a bound as text or datetime; text must be ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.strptime(value, _PY_BOUND)


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the Python time zone."""
    return F.to_timestamp(F.lit(value.strftime(_PY_BOUND)), BOUND_PATTERN)


def text_bound(value: dt.datetime) -> str:
    """A bound as ``yyyy-MM-dd HH:mm:ss`` text, for report entries."""
    return value.strftime(_PY_BOUND)


def anchor(as_of: str | dt.datetime, unit: str) -> dt.datetime:
    """The report anchor: ``as_of`` truncated to the hour or to the minute."""
    moment = to_datetime(as_of)
    if unit == "hour":
        return moment.replace(minute=0, second=0, microsecond=0)
    if unit == "minute":
        return moment.replace(second=0, microsecond=0)
    raise ValueError(f"unknown anchor unit {unit!r}")
