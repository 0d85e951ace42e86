"""Jobs over recorded topic messages: decoding, offset audit, archiving and latency by micro-batch.

``topic_messages`` has the record shape of a Kafka topic read
(``topic, partition, offset, timestamp, value``); ``value`` is a UTF-8 JSON
object of one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.functions.codec import decode_payload
from trendlens.functions.times import parse_wire_time
from trendlens.operators.latency import (
    histogram_figures,
    histogram_percentiles,
    latency_histogram,
    latency_ms,
    sketched_percentiles,
)
from trendlens.operators.runlogs import latest_metric_lines
from trendlens.operators.sequence import ordinal_within
from trendlens.plans.common import load, wire_time_sql
from trendlens.schemas import BROWSE_TOPIC, METRICS_LINE, SEARCH_TOPIC
from trendlens.sources.messages import decode_browse, decode_search
from trendlens.streaming.replay import with_bucket
from trendlens.streaming.stores import CompactedLog
from trendlens.session import materialize, run_folder

SEND_TIME_ONLY = StructType([StructField("producer_timestamp", StringType(), True)])


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_messages")


def decode_browse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse-topic messages as typed browse events, bad payloads kept with null fields."""
    return decode_browse(_messages(spark, data_dir), BROWSE_TOPIC)


def decode_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-topic messages as typed search events, bad payloads kept with null fields."""
    return decode_search(_messages(spark, data_dir), SEARCH_TOPIC)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, messages read, and offsets in the range with no message."""
    agg = _messages(spark, data_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"))
    return agg.withColumn("missing_offsets",
                          F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def browse_latencies(messages: DataFrame, topic: str = BROWSE_TOPIC) -> DataFrame:
    """Browse messages with their micro-batch bucket, clock and ``latency_ms`` (clock - send time).

    Only the send time is decoded from the payload.
    """
    sent = parse_wire_time(decode_payload("value", SEND_TIME_ONLY).getField("producer_timestamp"))
    b = with_bucket(messages.where(F.col("topic") == topic).select("timestamp", "value"))
    return b.select("bucket", "clock_us", latency_ms(F.col("clock_us"), sent).alias("latency_ms"))


def latency_log(latencies: DataFrame, interval_sec: int = 10) -> DataFrame:
    """The latency monitor's metrics lines from per-record latencies with micro-batch buckets.

    One line per micro-batch with a positive latency: batch id, ordinal of the
    written line, record count, mean/P95/P99 of positive latencies,
    throughput and the batch clock in epoch seconds.  Records are first
    reduced to a histogram per (bucket, latency), checkpointed, and every
    figure is derived from it.
    """
    hist = materialize(latency_histogram(latencies, ["bucket", "clock_us"]))
    figures = histogram_figures(hist, ["bucket", "clock_us"], interval_sec=interval_sec)
    numbered = ordinal_within(figures, [], "bucket", "batch_id").withColumn("batch_id", F.col("batch_id") - 1)
    pct = histogram_percentiles(hist, ["bucket"])
    lines = numbered.where(F.col("positive_count") > 0).join(pct, on="bucket")
    numbered = ordinal_within(lines, [], "batch_id", "batch_num")
    return numbered.select(
        F.col("batch_id").cast("long"), "batch_num", "record_count", "avg_latency_ms",
        F.col("p95").cast("double").alias("p95_latency_ms"),
        F.col("p99").cast("double").alias("p99_latency_ms"),
        "throughput",
        (F.col("clock_us") / F.lit(1_000_000)).alias("timestamp"))


def latency_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch latency and throughput of the browse stream on a fixed processing clock.

    The lines are written to a log under their batch ids, as the latency monitor
    keeps them, and read back from it.
    """
    log = CompactedLog(spark, run_folder(spark, "latency-log"), lambda lines: latest_metric_lines(lines, ("batch_id",)))
    log.add(latency_log(browse_latencies(_messages(spark, data_dir))), 0)
    return log.read(METRICS_LINE).select(*METRICS_LINE.fieldNames())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch P95 and P99 latency of the browse stream from one quantile sketch."""
    sk = sketched_percentiles(browse_latencies(_messages(spark, data_dir)), ["bucket"])
    numbered = ordinal_within(sk, [], "bucket", "batch_id").withColumn("batch_id", F.col("batch_id") - 1)
    return numbered.where(F.col("positive_count") > 0).select(
        "batch_id", "positive_count", "p95_latency_ms", "p99_latency_ms")


def run_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """True latency percentiles over the whole browse run, not means of per-batch figures.

    Per-batch clocks give each record its latency; the run's histogram (one
    row per distinct latency) then yields the exact figures.
    """
    lat = browse_latencies(_messages(spark, data_dir)).withColumn("_run", F.lit(0))
    hist = materialize(latency_histogram(lat, ["_run"]))
    figures = histogram_figures(hist, ["_run"])
    pct = histogram_percentiles(hist, ["_run"])
    return figures.join(pct, on="_run", how="left").select(
        "record_count", "positive_count", "avg_latency_ms",
        F.col("p95").cast("double").alias("p95_latency_ms"),
        F.col("p99").cast("double").alias("p99_latency_ms"))


# Reference SQL (DuckDB) for the jobs above.

def _field(name: str) -> str:
    return f"CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.{name}') END AS {name}"


def _decode_sql(topic: str, fields: tuple[str, ...]) -> str:
    cols = ", ".join(_field(f) for f in fields)
    return f"""
SELECT partition, "offset", {', '.join(fields)},
       {wire_time_sql('"timestamp"')} AS event_time, {wire_time_sql('producer_timestamp')} AS producer_ts
FROM (SELECT partition, "offset", {cols}
      FROM (SELECT partition, "offset", decode(value) AS txt FROM topic_messages WHERE topic = '{topic}'))
"""


DECODE_BROWSE_MESSAGES_SQL = _decode_sql(BROWSE_TOPIC, (
    "user_id", "product_id", "product_name", "category", "event_type", "timestamp", "producer_timestamp"))
DECODE_SEARCH_MESSAGES_SQL = _decode_sql(SEARCH_TOPIC, (
    "user_id", "keyword", "platform", "timestamp", "producer_timestamp"))

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM topic_messages GROUP BY topic, partition
"""

_BROWSE_LATENCIES = f"""
SELECT bucket, clock_us, (clock_us - epoch_us(sent)) // 1000 AS latency_ms
FROM (SELECT (epoch_us("timestamp") - 1718474400000000) // 10000000 AS bucket,
             1718474400000000 + ((epoch_us("timestamp") - 1718474400000000) // 10000000 + 1) * 10000000 AS clock_us,
             {wire_time_sql("CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.producer_timestamp') END")} AS sent
      FROM topic_messages WHERE topic = 'user_browse')
"""

_BATCH_LINES = f"""
WITH l AS ({_BROWSE_LATENCIES}),
     b AS (SELECT bucket, row_number() OVER (ORDER BY bucket) - 1 AS batch_id FROM (SELECT DISTINCT bucket FROM l)),
     c AS (SELECT bucket, latency_ms, count(*) AS n FROM l WHERE latency_ms > 0 GROUP BY ALL),
     cum AS (SELECT bucket, latency_ms,
                    sum(n) OVER (PARTITION BY bucket ORDER BY latency_ms) AS cum,
                    sum(n) OVER (PARTITION BY bucket) AS tot FROM c),
     p AS (SELECT bucket, min(latency_ms) FILTER (WHERE cum * 100 >= tot * 95) AS p95,
                  min(latency_ms) FILTER (WHERE cum * 100 >= tot * 99) AS p99 FROM cum GROUP BY bucket),
     f AS (SELECT bucket, clock_us, count(*) AS record_count, count(*) FILTER (WHERE latency_ms > 0) AS pos,
                  sum(latency_ms) FILTER (WHERE latency_ms > 0) AS pos_sum FROM l GROUP BY ALL)
SELECT b.batch_id, f.record_count, f.pos, f.pos_sum, p.p95, p.p99, f.clock_us
FROM f JOIN b USING (bucket) JOIN p USING (bucket) WHERE f.pos > 0
"""

# Half-even rounding of an integer ratio, in integer arithmetic.
def half_even_sql(num: str, den: str, scale: int) -> str:
    n = f"({num}) * {10 ** scale}"
    q = f"(({n}) // ({den}))"
    r = f"(({n}) - {q} * ({den}))"
    return (f"(({q} + CASE WHEN 2 * {r} > ({den}) THEN 1 WHEN 2 * {r} < ({den}) THEN 0 "
            f"ELSE {q} % 2 END)::DOUBLE / {10 ** scale})")


LATENCY_BY_BATCH_SQL = f"""
SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS batch_num, record_count,
       {half_even_sql('pos_sum', 'pos', 2)} AS avg_latency_ms,
       p95::DOUBLE AS p95_latency_ms, p99::DOUBLE AS p99_latency_ms,
       {half_even_sql('record_count', '10', 0)}::BIGINT AS throughput,
       clock_us / 1000000 AS "timestamp"
FROM ({_BATCH_LINES})
"""

RUN_LATENCY_PERCENTILES_SQL = f"""
WITH l AS ({_BROWSE_LATENCIES}),
     c AS (SELECT latency_ms, count(*) AS n FROM l WHERE latency_ms > 0 GROUP BY ALL),
     cum AS (SELECT latency_ms, sum(n) OVER (ORDER BY latency_ms) AS cum, sum(n) OVER () AS tot FROM c)
SELECT (SELECT count(*) FROM l) AS record_count,
       (SELECT count(*) FROM l WHERE latency_ms > 0) AS positive_count,
       (SELECT {half_even_sql('sum(latency_ms)', 'count(*)', 2)} FROM l WHERE latency_ms > 0) AS avg_latency_ms,
       (SELECT min(latency_ms) FROM cum WHERE cum * 100 >= tot * 95)::DOUBLE AS p95_latency_ms,
       (SELECT min(latency_ms) FROM cum WHERE cum * 100 >= tot * 99)::DOUBLE AS p99_latency_ms
"""
