"""Wire-time parsing and zone-free time arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event and send times on the wire: local wall-clock text with 1-3 fraction
# digits and no zone, read as UTC.
WIRE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# The exact shape a wire time must have before it is parsed.
WIRE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}$"

MICROS_PER_SECOND = 1_000_000
_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_time(c: Column | str, source_tz: str = "UTC") -> Column:
    """Wire time text -> timestamp; null unless the text has the exact shape
    and names a real date and time.

    The text is wall-clock time of ``source_tz`` (UTC by default).  The zone is
    appended to the text and parsed with it, so the result does not depend on
    the session time zone.
    """
    c = _col(c)
    if source_tz.upper() in ("UTC", "Z"):
        zoned, pattern = F.concat(c, F.lit("Z")), WIRE_TIME_PATTERN + "X"
    else:
        zoned, pattern = F.concat(c, F.lit(" " + source_tz)), WIRE_TIME_PATTERN + " VV"
    return F.when(c.rlike(WIRE_TIME_SHAPE), F.try_to_timestamp(zoned, F.lit(pattern)))


def format_wire_time(c: Column | str) -> Column:
    """Timestamp -> wire time text in UTC, cut to milliseconds; :func:`parse_wire_time` reads it back."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), WIRE_TIME_PATTERN)


def duration_micros(spec: str | int | float) -> int:
    """``"5 minutes"``, ``"30 seconds"`` or a number of seconds -> microseconds."""
    if isinstance(spec, (int, float)):
        return int(spec * MICROS_PER_SECOND)
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", spec.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {spec!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def epoch_micros(c: Column | str) -> Column:
    """Timestamp -> microseconds since the epoch (bigint)."""
    return F.unix_micros(_col(c))


def from_epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch -> timestamp."""
    return F.timestamp_micros(_col(c))


def floor_time(c: Column | str, step: str | int) -> Column:
    """Start of the step-aligned bucket holding a timestamp, aligned to the epoch."""
    step_us = duration_micros(step)
    us = epoch_micros(c)
    return from_epoch_micros(us - F.pmod(us, F.lit(step_us)))
