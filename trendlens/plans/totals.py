"""All-time totals that are exact up to the last batch run and current beyond it.

The batch run counts the archive up to a cutoff and stores its counts under that
cutoff.  The stream counts messages by the minute they were sent in.  A reader adds
the newest batch run's counts and the stream's minutes from its cutoff on, so a new
batch run takes over in one step: no event is missed or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.codec import decode_payload
from trendlens.functions.times import duration_micros, floor_time, parse_wire_time
from trendlens.operators.boards import ITEM_COLS
from trendlens.operators.events import known_topics
from trendlens.operators.ranking import leaderboard_order, rank_in_ranges
from trendlens.plans.common import load, wire_time_sql
from trendlens.schemas import ARCHIVE, BROWSE_TOPIC, SEARCH_TOPIC
from trendlens.session import run_folder
from trendlens.streaming.jobs import start_query
from trendlens.streaming.recorded import replay_in_order
from trendlens.streaming.stores import CompactedLog, Versions, complete_versions

CUTOFF = dt.datetime(2024, 6, 15, 19, 0, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ITEM = ["topic", *ITEM_COLS]
BATCH_COUNTS = "topic string, product_id string, product_name string, category string, keyword string, batch_count bigint"
STREAM_COUNTS = BATCH_COUNTS.replace("batch_count", "sent_minute timestamp, stream_count")


def sent_items(events: DataFrame) -> DataFrame:
    """The item that each event of a known topic is about, and when the event was sent (``sent``)."""
    topic = F.col("topic")
    own = {name: BROWSE_TOPIC for name in ITEM_COLS} | {"keyword": SEARCH_TOPIC}
    return known_topics(events).select("topic", *(F.when(topic == of, F.col(name)).alias(name) for name, of in own.items()),
                                       parse_wire_time("producer_timestamp").alias("sent"))


def _summed_minutes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ITEM, "sent_minute").agg(F.sum("stream_count").alias("stream_count"))


class MergedTotals:
    """Batch and stream counts kept in one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.runs = Versions(spark, f"{folder}/batch-runs")
        self.stream = CompactedLog(spark, f"{folder}/stream", _summed_minutes)

    def run_batch(self, archive: DataFrame, cutoff: dt.datetime) -> None:
        """Count what was sent before ``cutoff``, a whole minute, or has no send time; readers then use these counts."""
        since = (cutoff - EPOCH) // dt.timedelta(microseconds=1)
        if since % duration_micros("1 minute"):
            raise ValueError(f"the cutoff must be a whole minute: {cutoff}")
        counted = (sent_items(archive).where(F.col("sent").isNull() | (F.unix_micros("sent") < since))
                   .groupBy(*ITEM).agg(F.count(F.lit(1)).alias("batch_count")))
        self.runs.publish(counted, since)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Count a micro-batch of messages; one that is replayed replaces its first attempt."""
        payload = decode_payload("value", ARCHIVE)
        events = messages.select("topic", payload.alias("_e")).select(
            "topic", *(F.col("_e").getField(name).alias(name) for name in (*ITEM_COLS, "producer_timestamp")))
        self.stream.add(sent_items(events).where("sent is not null")
                        .groupBy(*ITEM, floor_time("sent", "1 minute").alias("sent_minute"))
                        .agg(F.count(F.lit(1)).alias("stream_count")), batch_id)

    def read(self) -> DataFrame:
        """Current totals per topic and item, ranked within the topic."""
        runs = complete_versions(self.spark, f"{self.folder}/batch-runs")
        since = max(runs, default=None)
        streamed = self.stream.read(STREAM_COUNTS)
        batch = self.spark.createDataFrame([], BATCH_COUNTS)
        if since is not None:
            batch = self.spark.read.schema(BATCH_COUNTS).parquet(runs[since])
            streamed = streamed.where(F.unix_micros("sent_minute") >= since)
        none = F.lit(0).cast("long")
        both = (batch.select(*ITEM, "batch_count", none.alias("stream_count"))
                .unionByName(streamed.select(*ITEM, none.alias("batch_count"), "stream_count")))
        totals = (both.groupBy(*ITEM).agg(F.sum("batch_count").alias("batch_count"), F.sum("stream_count").alias("stream_count"))
                  .withColumn("total_count", F.col("batch_count") + F.col("stream_count")))
        return rank_in_ranges(totals, ["topic"], leaderboard_order("total_count", ITEM_COLS)).select(
            "topic", "rank", *ITEM_COLS, "batch_count", "stream_count", "total_count")


def merged_trend_totals(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """All-time totals per product and keyword: the batch run's counts up to ``cutoff`` plus what the stream got since."""
    folder = run_folder(spark, "totals")
    totals = MergedTotals(spark, folder)
    totals.run_batch(load(spark, data_dir, "event_archive"), cutoff)
    messages = replay_in_order(load(spark, data_dir, "topic_messages"), folder)
    start_query(messages.writeStream.foreachBatch(totals.add).option("checkpointLocation", f"{folder}/checkpoint"),
                None, available_now=True, timeout=None)
    return totals.read()


# Reference SQL (DuckDB) for the job above.

def _item_sql(value: str) -> str:
    fields = [(name, SEARCH_TOPIC if name == "keyword" else BROWSE_TOPIC) for name in ITEM_COLS]
    return ", ".join(f"CASE WHEN topic = '{topic}' THEN {value.format(name)} END AS {name}" for name, topic in fields)


MERGED_TREND_TOTALS_SQL = f"""
WITH a AS (SELECT topic, {_item_sql('{}')}, 1 AS batch, 0 AS stream, {wire_time_sql('producer_timestamp')} AS sent
           FROM event_archive WHERE topic IN ('{BROWSE_TOPIC}', '{SEARCH_TOPIC}')),
     j AS (SELECT topic, decode(value) AS txt FROM topic_messages
           WHERE topic IN ('{BROWSE_TOPIC}', '{SEARCH_TOPIC}') AND json_valid(decode(value))),
     p AS (SELECT topic, {_item_sql("json_extract_string(txt, '$.{}')")},
                  json_extract_string(txt, '$.producer_timestamp') AS producer_timestamp FROM j),
     m AS (SELECT * EXCLUDE producer_timestamp, 0 AS batch, 1 AS stream, {wire_time_sql('producer_timestamp')} AS sent FROM p),
     t AS (SELECT topic, product_id, product_name, category, keyword, sum(batch)::BIGINT AS batch_count,
                  sum(stream)::BIGINT AS stream_count, count(*) AS total_count
           FROM (SELECT * FROM a WHERE sent IS NULL OR sent < TIMESTAMP '2024-06-15 19:00:00'
                 UNION ALL SELECT * FROM m WHERE sent >= TIMESTAMP '2024-06-15 19:00:00') GROUP BY ALL)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY total_count DESC, product_id NULLS LAST, product_name NULLS LAST,
                                 category NULLS LAST, keyword NULLS LAST) AS rank,
       product_id, product_name, category, keyword, batch_count, stream_count, total_count
FROM t
"""
