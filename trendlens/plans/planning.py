"""Jobs that look ahead: demand forecasts, and what a watermark delay would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.functions.codec import decode_payload
from trendlens.functions.times import MICROS_PER_SECOND, duration_micros, parse_wire_time
from trendlens.operators.events import browse_rows, known_topics
from trendlens.operators.windows import window_columns
from trendlens.plans.common import load, wire_time_sql
from trendlens.session import materialize

WINDOW = "5 minutes"
MINUTE_US = duration_micros("1 minute")
#: Sliding windows of five minutes that hold one event.
WINDOWS = 5
DELAYS_SEC = (0, 10, 30, 60, 120, 300)
#: Broker time, in microseconds, whose messages one task compares.
STRETCH_US = 10 * MICROS_PER_SECOND


def forecast(counts: DataFrame, size_us: int) -> DataFrame:
    """Predict every item's count in each window from the windows before it.

    ``counts`` has ``item``, ``start`` (a window's start in epoch micros) and
    ``n``.  A forecast lies between the item's mean so far and its last count.  How
    far it leans to the last count is what would have given the least squared
    error over all items in all earlier windows.  Items are forecast from the
    window after their first one up to the window that follows the latest, whose
    ``actual`` is null.
    """
    counts = materialize(counts)
    latest = counts.agg(F.max("start")).first()[0] or 0
    ahead = F.explode(F.sequence(F.col("first"), F.lit(latest + size_us), F.lit(size_us)))
    grid = counts.groupBy("item").agg(F.min("start").alias("first")).select("item", "first", ahead.alias("start"))
    own = Window.partitionBy("item").orderBy("start")
    filled = (grid.join(counts, ["item", "start"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
              .withColumn("last", F.lag("n").over(own))
              .withColumn("mean", F.avg("n").over(own.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.col("start") > F.col("first"))
              .select("item", "start", "last", "mean", F.when(F.col("start") <= latest, F.col("n")).alias("actual")))
    filled = materialize(filled)
    step = F.col("last") - F.col("mean")
    past = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per window, so a single task can add them up.
    lean = (filled.groupBy("start").agg(F.sum((F.col("actual") - F.col("mean")) * step).alias("with"), F.sum(step * step).alias("all"))
            .select("start", (F.sum("with").over(past) / F.nullif(F.sum("all").over(past), F.lit(0.0))).alias("lean")))
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("lean", F.lit(0.5))))
    return filled.join(lean, "start").select("item", "start", (F.col("mean") + weight * step).alias("predicted"), "actual")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's browse events in the next five minutes, forecast for every window of the archive and the one to come."""
    sent, size_us = F.unix_micros(parse_wire_time("producer_timestamp")), duration_micros(WINDOW)
    counts = (browse_rows(load(spark, data_dir, "event_archive")).where("product_id is not null")
              .groupBy(F.col("product_id").alias("item"), (sent - F.pmod(sent, F.lit(size_us))).alias("start"))
              .agg(F.count(F.lit(1)).alias("n")).where("start is not null"))
    return forecast(counts, size_us).select(
        *window_columns(F.col("start"), WINDOW), F.col("item").alias("product_id"),
        F.col("predicted").alias("predicted_count"), F.col("actual").alias("actual_count"))


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each watermark delay would lose of either topic's events, counted per event and five-minute window.

    A window misses an event if it had ended by the newest event time seen
    before, less the delay.  The newest time is carried on from one stretch of
    broker time to the next, so no task holds a whole topic.
    """
    event = parse_wire_time(decode_payload("value", StructType([StructField("timestamp", StringType())])).getField("timestamp"))
    events = (known_topics(load(spark, data_dir, "topic_messages"))
              .select("topic", F.unix_micros("timestamp").alias("read_at"), F.unix_micros(event).alias("at"))
              .where("at is not null")
              .withColumn("stretch", F.floor(F.col("read_at") / STRETCH_US)))
    earlier = Window.partitionBy("topic").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("topic", "stretch").agg(F.max("at").alias("newest"))
               .select("topic", "stretch", F.max("newest").over(earlier).alias("carried")))
    before = Window.partitionBy("topic", "stretch").orderBy("read_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = (events.withColumn("inside", F.max("at").over(before)).join(carried, ["topic", "stretch"])
            .withColumn("ahead", F.greatest("inside", "carried") - F.col("at") + F.pmod("at", F.lit(MINUTE_US))))
    # Windows that hold an event end 1 to 5 minutes after the event's own minute began.
    lost = {delay: F.greatest(F.lit(0), F.least(F.lit(WINDOWS), F.coalesce(
        F.floor((F.col("ahead") - delay * MICROS_PER_SECOND) / MINUTE_US), F.lit(0)))) for delay in DELAYS_SEC}
    totals = seen.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), F.array(*(
        F.struct(F.lit(delay).cast("long").alias("delay_sec"), F.count(F.when(pairs > 0, 1)).alias("late_events"),
                 F.sum(pairs).cast("long").alias("lost_pairs")) for delay, pairs in lost.items())).alias("delays"))
    return (totals.select("topic", "events", F.explode("delays").alias("of"))
            .select("topic", "of.delay_sec", "events", "of.late_events", "of.lost_pairs",
                    (F.col("of.lost_pairs") / (WINDOWS * F.col("events"))).alias("lost_share")))


# Reference SQL (DuckDB) for the job above.
_EVENT_TIME = wire_time_sql("CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.timestamp') END")

WATERMARK_DELAY_CHOICE_SQL = f"""
WITH m AS (SELECT topic, epoch_us("timestamp") AS read_at, epoch_us({_EVENT_TIME}) AS event_us
           FROM topic_messages WHERE topic IN ('user_browse', 'user_search')),
     s AS (SELECT *, max(event_us) OVER (PARTITION BY topic ORDER BY read_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM m WHERE event_us IS NOT NULL),
     p AS (SELECT topic, d.delay_sec, s.rowid_, count(*) FILTER (WHERE (event_us // 60000000 + w.i) * 60000000
                                                               <= newest - d.delay_sec * 1000000) AS lost
           FROM (SELECT *, row_number() OVER () AS rowid_ FROM s) s,
                (SELECT unnest([0, 10, 30, 60, 120, 300])::BIGINT AS delay_sec) d, range(1, 6) w(i) GROUP BY ALL)
SELECT topic, delay_sec, count(*) AS events, count(*) FILTER (WHERE lost > 0) AS late_events,
       sum(lost)::BIGINT AS lost_pairs, sum(lost) / (5 * count(*)) AS lost_share
FROM p GROUP BY ALL
"""
