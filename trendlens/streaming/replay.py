"""Micro-batches of a recorded topic.

A streaming job triggered every ``interval`` processes, in each non-empty
trigger, the messages the broker appended during that interval.  Over a
recorded topic this is a pure function of the broker timestamp: the
``interval``-long bucket counted from ``origin``.  Non-empty buckets are
numbered 0, 1, 2 in time order - the micro-batch ids - and a batch's
processing clock is its bucket end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import duration_micros

# Start of the recorded traffic the buckets are counted from.
DEFAULT_ORIGIN = dt.datetime(2024, 6, 15, 18, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_INTERVAL = "10 seconds"


def origin_micros(origin: dt.datetime = DEFAULT_ORIGIN) -> int:
    return int(origin.timestamp()) * 1_000_000 + origin.microsecond


def with_bucket(messages: DataFrame, origin: dt.datetime = DEFAULT_ORIGIN,
                interval: str = DEFAULT_INTERVAL, ts_col: str = "timestamp") -> DataFrame:
    """Add ``bucket`` (interval index from ``origin``) and ``clock_us`` (bucket end, epoch micros)."""
    step = duration_micros(interval)
    o = origin_micros(origin)
    b = F.floor((F.unix_micros(ts_col) - F.lit(o)) / F.lit(step)).cast("long")
    return (messages.withColumn("bucket", b)
                    .withColumn("clock_us", F.lit(o) + (F.col("bucket") + 1) * F.lit(step)))
