"""Jobs over the delivery log of streaming runs: exactly-once audit and end-to-end latency.

``run_deliveries`` has a row for every message that a run's sink wrote; topic,
partition and offset name the message in ``topic_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.codec import decode_payload
from trendlens.functions.times import parse_wire_time
from trendlens.operators.latency import histogram_figures, histogram_percentiles, latency_histogram, latency_ms
from trendlens.operators.sequence import running_sum_within
from trendlens.operators.sketches import latency_summaries, merged_summaries, summary_percentiles
from trendlens.plans.common import load, wire_time_sql
from trendlens.plans.messages import SEND_TIME_ONLY, half_even_sql
from trendlens.session import materialize, run_folder

MESSAGE = ["topic", "partition", "offset"]
STRETCH = ["run_id", "topic", "partition"]


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which messages each streaming run missed or wrote more than once, per topic partition.

    A run is held to the messages between the first and the last offset it
    delivered.  Their number comes from one running count over each partition's
    messages, read off at both ends of every run, so no run is joined with all
    messages of its stretch.  Offsets that the topic itself skips aren't missed.
    """
    source = load(spark, data_dir, "topic_messages").select(*MESSAGE).distinct()
    delivered = load(spark, data_dir, "run_deliveries").groupBy(*STRETCH, "offset").agg(F.count("*").alias("times"))
    runs = materialize(
        delivered.join(source.withColumn("known", F.lit(1)), MESSAGE, "left").groupBy(*STRETCH).agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count("known").alias("known_messages"),
            F.count(F.when(F.col("times") > 1, 1)).alias("repeated_messages"),
            F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_messages")))
    # Messages stand at even places; a run begins just before its first message and ends just after its last.
    ends = runs.select(*STRETCH, F.explode(F.array(
        F.struct((F.col("first_offset") * 2 - 1).alias("place"), F.lit(-1).alias("sign")),
        F.struct((F.col("last_offset") * 2 + 1).alias("place"), F.lit(1).alias("sign")))).alias("end"))
    places = source.select("topic", "partition", (F.col("offset") * 2).alias("place"), F.lit(1).alias("one")).unionByName(
        ends.select(*STRETCH, "end.*").withColumn("one", F.lit(0)), allowMissingColumns=True)
    counted = (running_sum_within(places, ["topic", "partition"], "place", "one", "before").where("sign is not null")
               .groupBy(*STRETCH).agg(F.sum(F.col("before") * F.col("sign")).alias("source_messages")))
    missed = F.col("source_messages") - F.col("known_messages")
    return runs.join(counted, STRETCH).select(
        *STRETCH, "first_offset", "last_offset", "source_messages", missed.alias("missed_messages"),
        "repeated_messages", "unknown_messages",
        ((missed == 0) & (F.col("repeated_messages") == 0) & (F.col("unknown_messages") == 0)).alias("exactly_once"))


def stream_end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of each streaming run from sending a message to its first write, restarts included.

    ``record_count`` has all messages, the other figures only those with a
    positive latency.
    """
    sent = parse_wire_time(decode_payload("value", SEND_TIME_ONLY).getField("producer_timestamp"))
    source = (load(spark, data_dir, "topic_messages").select(*MESSAGE, sent.alias("sent"))
              .groupBy(*MESSAGE).agg(F.max("sent").alias("sent")))
    written = (load(spark, data_dir, "run_deliveries").groupBy("run_id", *MESSAGE)
               .agg(F.min("written_at").alias("written_at")))
    latencies = written.join(source, MESSAGE).select(
        "run_id", "topic", latency_ms(F.unix_micros("written_at"), F.col("sent")).alias("latency_ms"))
    run = ["run_id", "topic"]
    histogram = materialize(latency_histogram(latencies, run))
    longest = histogram.where("latency_ms > 0").groupBy(*run).agg(F.max("latency_ms").alias("longest"))
    return (histogram_figures(histogram, run).join(histogram_percentiles(histogram, run), run, "left")
            .join(longest, run, "left")
            .select(*run, "record_count", "avg_latency_ms", F.col("p95").cast("double").alias("p95_latency_ms"),
                    F.col("p99").cast("double").alias("p99_latency_ms"),
                    F.col("longest").cast("double").alias("max_latency_ms")))


def latency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles per topic for every minute, every hour and the whole time.

    Each minute is stored as one small summary.  Hours and the whole are merged
    from the stored summaries alone, so the history outlives the messages.
    """
    sent = parse_wire_time(decode_payload("value", SEND_TIME_ONLY).getField("producer_timestamp"))
    source = load(spark, data_dir, "topic_messages").select(*MESSAGE, sent.alias("sent"))
    latencies = load(spark, data_dir, "run_deliveries").join(source, MESSAGE).select(
        "topic", F.date_trunc("minute", "written_at").alias("period_start"),
        latency_ms(F.unix_micros("written_at"), F.col("sent")).alias("latency_ms"))
    stored = run_folder(spark, "latency-history")
    latency_summaries(latencies, ["topic", "period_start"]).write.parquet(stored)
    minutes = spark.read.parquet(stored)
    hours = merged_summaries(minutes.withColumn("period_start", F.date_trunc("hour", "period_start")), ["topic", "period_start"])
    whole = merged_summaries(minutes, ["topic"]).withColumn("period_start", F.lit(None).cast("timestamp"))
    levels = [part.withColumn("level", F.lit(level)) for level, part in (("minute", minutes), ("hour", hours), ("all", whole))]
    return summary_percentiles(levels[0].unionByName(levels[1]).unionByName(levels[2])).select(
        "topic", "level", "period_start", "record_count", "positive_count", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms")


# Reference SQL (DuckDB) for the jobs above.

STREAM_DELIVERY_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
     d AS (SELECT run_id, topic, partition, "offset", count(*) AS times FROM run_deliveries GROUP BY ALL),
     r AS (SELECT run_id, topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
                  count(*) FILTER (WHERE times > 1) AS repeated_messages FROM d GROUP BY ALL),
     s AS (SELECT r.run_id, r.topic, r.partition, count(m."offset") AS source_messages,
                  count(m."offset") FILTER (WHERE d.times IS NULL) AS missed_messages
           FROM r LEFT JOIN m ON m.topic = r.topic AND m.partition = r.partition
                             AND m."offset" BETWEEN r.first_offset AND r.last_offset
           LEFT JOIN d ON d.run_id = r.run_id AND d.topic = m.topic AND d.partition = m.partition
                      AND d."offset" = m."offset" GROUP BY ALL),
     u AS (SELECT run_id, topic, partition, count(*) AS unknown_messages
           FROM d ANTI JOIN m USING (topic, partition, "offset") GROUP BY ALL)
SELECT run_id, topic, partition, first_offset, last_offset, source_messages, missed_messages, repeated_messages,
       coalesce(unknown_messages, 0) AS unknown_messages,
       missed_messages = 0 AND repeated_messages = 0 AND coalesce(unknown_messages, 0) = 0 AS exactly_once
FROM r JOIN s USING (run_id, topic, partition) LEFT JOIN u USING (run_id, topic, partition)
"""

_SENT_SQL = wire_time_sql(
    "CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.producer_timestamp') END")

STREAM_END_TO_END_LATENCY_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", {_SENT_SQL} AS sent FROM topic_messages),
     d AS (SELECT run_id, topic, partition, "offset", min(written_at) AS written_at FROM run_deliveries GROUP BY ALL),
     l AS (SELECT run_id, topic, (epoch_us(written_at) - epoch_us(sent)) // 1000 AS ms
           FROM d JOIN m USING (topic, partition, "offset"))
SELECT run_id, topic, count(*) AS record_count,
       CASE WHEN count(*) FILTER (WHERE ms > 0) > 0 THEN
           {half_even_sql('sum(ms) FILTER (WHERE ms > 0)', 'count(*) FILTER (WHERE ms > 0)', 2)} END AS avg_latency_ms,
       (quantile_disc(ms, 0.95) FILTER (WHERE ms > 0))::DOUBLE AS p95_latency_ms,
       (quantile_disc(ms, 0.99) FILTER (WHERE ms > 0))::DOUBLE AS p99_latency_ms,
       (max(ms) FILTER (WHERE ms > 0))::DOUBLE AS max_latency_ms
FROM l GROUP BY run_id, topic
"""
