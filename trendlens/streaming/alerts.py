"""Alerts for items whose traffic surges from one window to the next.

A message counts for the windows that hold it, and again as earlier traffic for
those that start five minutes later.  One streaming aggregate thus knows both
counts of every (window, item), its state ends with the later window, and an item
with any share of all messages is counted in parts before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.sources.messages import decode_browse, decode_search
from trendlens.streaming.jobs import SIZE, SLIDE, TRIGGER, start_query
from trendlens.streaming.stores import CompactedLog

ITEM = ["product_id", "product_name", "category", "keyword"]
ALERT = ("topic string, window_start timestamp, window_end timestamp, product_id string, product_name string, "
         "category string, keyword string, event_count bigint, previous_count bigint")
LOGGED = f"{ALERT}, batch_id bigint, raised_in bigint"
LEAST_EVENTS = 10
GROWTH = 3


def items(messages: DataFrame) -> DataFrame:
    """Both topics' messages as ``topic``, ``timestamp`` and the item that each is about."""
    browse = decode_browse(messages.withColumnRenamed("timestamp", "sent"), keep=("topic", "sent"))
    search = decode_search(messages.withColumnRenamed("timestamp", "sent"), keep=("topic", "sent"))
    none = F.lit(None).cast("string")
    return (browse.select("topic", "sent", *ITEM[:3], none.alias("keyword"))
            .unionByName(search.select("topic", "sent", *(none.alias(name) for name in ITEM[:3]), "keyword")))


def surge_counts(messages: DataFrame, lateness: str = "30 seconds") -> DataFrame:
    """Per (window, item): its messages and those of the window that starts five minutes earlier."""
    counted = items(messages).select("topic", *ITEM, F.explode(F.array(
        F.struct(F.col("sent").alias("at"), F.lit(1).alias("now")),
        F.struct((F.col("sent") + F.expr(f"INTERVAL {SIZE}")).alias("at"), F.lit(0).alias("now")))).alias("_e")).select("topic", *ITEM, "_e.*")
    # The later copy of a message is a window's length ahead, and so is the watermark.
    counts = (counted.withWatermark("at", f"{SIZE} {lateness}").groupBy(F.window("at", SIZE, SLIDE).alias("window"), "topic", *ITEM)
              .agg(F.sum("now").alias("event_count"), F.sum(1 - F.col("now")).alias("previous_count")))
    return counts.select("topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *ITEM,
                         "event_count", "previous_count")


def _latest(rows: DataFrame) -> DataFrame:
    """Every alert as logged last, with the batch that raised it."""
    row = F.max(F.struct("batch_id", "event_count", "previous_count")).alias("_l")
    key = ["topic", "window_start", "window_end", *ITEM]
    return rows.groupBy(*key).agg(row, F.min("raised_in").alias("raised_in")).select(
        *key, "_l.event_count", "_l.previous_count", "_l.batch_id", "raised_in")


class SurgeAlerts:
    """Raises alerts while the stream runs, and keeps them with their latest counts.

    An alert is raised by the first batch that finds it; ``notify`` gets only
    those.  Windows whose earlier window began before the topic's first message
    raise none, as that window isn't fully recorded.  A replayed batch replaces
    what it logged, so that no alert is lost or kept twice; ``notify`` may see
    the alerts of a replayed batch again, under the same batch id.
    """

    def __init__(self, spark: SparkSession, path: str, notify=None):
        self.alerts = CompactedLog(spark, f"{path}/alerts", _latest)
        first = F.min("first_window").alias("first_window")
        self.openings = CompactedLog(spark, f"{path}/openings", lambda rows: rows.groupBy("topic").agg(first))
        self.notify = notify

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("event_count > 0").persist()
        known = {row["topic"]: row["first_window"] for row in self._openings().collect()}
        opened = batch.groupBy("topic").agg(F.min("window_start").alias("first_window"))
        for topic, first in known.items():
            opened = opened.where((F.col("topic") != topic) | (F.col("first_window") < F.lit(first)))
        opened = opened.collect()
        if opened:
            self.openings.add(batch.sparkSession.createDataFrame(opened, "topic string, first_window timestamp"), batch_id)
        changed = self._surging(batch.where(F.col("event_count") >= LEAST_EVENTS)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # A surge that late messages of the window before have ended is logged too, if it was an alert.
        before = self._raised().withColumnRenamed("raised_in", "_before").where(F.col("_before") < batch_id)
        same = [changed[name].eqNullSafe(before[name]) for name in ("topic", "window_start", *ITEM)]
        found = (changed.join(before, same, "left").where("surging or _before is not null")
                 .select(*(changed[name] for name in changed.columns if name != "surging"),
                         F.coalesce("_before", F.lit(batch_id)).cast("long").alias("raised_in"))).persist()
        if not found.isEmpty():
            self.alerts.add(found, batch_id)
            if self.notify:
                self.notify(found.where(F.col("raised_in") == batch_id), batch_id)
        found.unpersist()
        batch.unpersist()

    def _openings(self) -> DataFrame:
        return self.openings.read("topic string, first_window timestamp")

    def _raised(self) -> DataFrame:
        return self.alerts.read(LOGGED).select("topic", "window_start", *ITEM, "raised_in")

    def _surging(self, rows: DataFrame) -> DataFrame:
        """Mark rows that are alerts; those of windows without a full earlier one are left out."""
        # The first message's minute ends the slides of its first window; its earlier window must start there or later.
        full = F.expr(f"first_window + INTERVAL {SIZE} - INTERVAL {SLIDE} + INTERVAL {SIZE}")
        return (rows.join(F.broadcast(self._openings()), "topic").where(F.col("window_start") >= full).drop("first_window")
                .withColumn("surging", F.col("event_count") >= GROWTH * F.col("previous_count")))

    def read(self) -> DataFrame:
        """All alerts with their latest counts."""
        return self._surging(self.alerts.read(LOGGED)).where("surging").select(*(part.split()[0] for part in ALERT.split(", ")))


def surge_alert_stream(messages: DataFrame, alerts: SurgeAlerts, checkpoint: str, trigger: str | None = TRIGGER,
                       available_now: bool = False, timeout: float | None = None) -> StreamingQuery:
    """Watch both topics' messages (by broker time) and hand every trigger's changed counts to ``alerts``."""
    writer = (surge_counts(messages).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(alerts))
    return start_query(writer, trigger, available_now, timeout)
