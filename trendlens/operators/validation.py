"""Checking archived events against the event format and saying why a row fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import parse_wire_time
from trendlens.schemas import BROWSE_TOPIC, SEARCH_TOPIC

# Allowed values of browse event types and search platforms.
EVENT_TYPES = ("view", "click", "add_cart", "purchase")
PLATFORMS = ("mobile", "pc", "tablet")


def _not_in(c: Column, allowed) -> Column:
    return c.isNull() | ~c.isin(*allowed)


def failed_checks(topic_col: str = "topic") -> Column:
    """Names of the failed checks of a row, in a fixed order; empty when the row is valid.

    Comparisons are exact (case and blanks matter).  Rows of an unknown topic
    get no kind-specific checks.
    """
    topic = F.col(topic_col)
    browse, search = topic == BROWSE_TOPIC, topic == SEARCH_TOPIC
    known = topic.isNotNull() & (browse | search)
    checks = [
        ("unknown_topic", ~known | topic.isNull()),
        ("missing_user", F.col("user_id").isNull()),
        ("bad_event_time", parse_wire_time("timestamp").isNull()),
        ("bad_send_time", parse_wire_time("producer_timestamp").isNull()),
        ("missing_product", browse & F.col("product_id").isNull()),
        ("bad_event_type", browse & _not_in(F.col("event_type"), EVENT_TYPES)),
        ("missing_keyword", search & (F.col("keyword").isNull() | (F.col("keyword") == ""))),
        ("bad_platform", search & _not_in(F.col("platform"), PLATFORMS)),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_compact(F.array(*flags))


def validate(events: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed checks in order) and ``valid`` (no failed check)."""
    return (events.withColumn("reasons", failed_checks())
                  .withColumn("valid", F.size("reasons") == 0))
