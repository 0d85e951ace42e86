"""Selecting event kinds from the archive and deriving their times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import parse_wire_time
from trendlens.schemas import BROWSE_TOPIC, SEARCH_TOPIC


def with_times(events: DataFrame) -> DataFrame:
    """Add ``event_time`` (from ``timestamp``) and ``producer_ts`` (from ``producer_timestamp``)."""
    return (events.withColumn("event_time", parse_wire_time("timestamp"))
                  .withColumn("producer_ts", parse_wire_time("producer_timestamp")))


def of_topic(archive: DataFrame, topic: str) -> DataFrame:
    """Rows whose topic is exactly ``topic`` (case and blanks matter)."""
    return archive.where(F.col("topic") == F.lit(topic))


def browse_rows(archive: DataFrame, topic: str = BROWSE_TOPIC) -> DataFrame:
    """Browse events of the archive, every row counted, repeats included."""
    return of_topic(archive, topic)


def search_rows(archive: DataFrame, topic: str = SEARCH_TOPIC) -> DataFrame:
    """Search events of the archive, every row counted, repeats included."""
    return of_topic(archive, topic)


def known_topics(archive: DataFrame, topics=(BROWSE_TOPIC, SEARCH_TOPIC)) -> DataFrame:
    """Rows of the known topics only; other topics, including other case, are dropped."""
    return archive.where(F.col("topic").isin(*topics))
