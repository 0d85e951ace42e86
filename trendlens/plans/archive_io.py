"""Archive scans, validation, publishing, snapshots, lateness and rates, and topic archiving."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.functions.codec import decode_payload, encode_payload
from trendlens.functions.times import duration_micros, epoch_micros, floor_time
from trendlens.operators.events import known_topics, with_times
from trendlens.operators.ranking import leaderboard_order, top_n
from trendlens.operators.sampling import weighted_sample
from trendlens.operators.validation import validate
from trendlens.plans.common import load, wire_time_sql
from trendlens.schemas import (
    ARCHIVE_FIELDS,
    BROWSE_FIELDS,
    BROWSE_TOPIC,
    PRODUCT_SNAPSHOT,
    SEARCH_FIELDS,
    SEARCH_TOPIC,
    VALIDATED_EVENT,
)
from trendlens.session import run_folder
from trendlens.sources.snapshots import read_json_output, write_snapshot
from trendlens.sources.tables import stream_table

PRODUCT_KEYS = ["product_id", "product_name", "category"]
PARSED_COLUMNS = ["topic", "user_id", "product_id", "product_name", "category", "event_type", "keyword",
                  "platform", "timestamp", "producer_timestamp"]


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "event_archive")


def parse_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the archive: rows of the two known topics with event and send times.

    Rows with unparsable times are kept with null times; other topics (including
    other case) are dropped.
    """
    rows = with_times(known_topics(_archive(spark, data_dir)))
    return rows.select(*PARSED_COLUMNS, "event_time", "producer_ts")


def validate_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every archived row against the event format; route it to clean output or quarantine.

    One write, partitioned by ``valid``, lands valid rows under ``valid=true``
    (the clean table) and failing rows with their reasons under ``valid=false``
    (the quarantine), so the archive is scanned once.  The routed rows are read
    back as the result.
    """
    out = output_dir or run_folder(spark, "validated")
    checked = validate(_archive(spark, data_dir))
    checked.select(*PARSED_COLUMNS, "reasons", "valid").write.mode("overwrite").partitionBy("valid").parquet(out)
    back = spark.read.schema(VALIDATED_EVENT).parquet(out)
    return back.select(*PARSED_COLUMNS, "valid", "reasons")


def publish_messages(events: DataFrame) -> DataFrame:
    """Archive rows -> ``topic, value`` messages: a JSON object of the kind's fields per row.

    Non-ASCII text is written as is; null fields are left out; there is no key.
    """
    topic = F.col("topic")
    value = (F.when(topic == BROWSE_TOPIC, encode_payload(BROWSE_FIELDS))
              .when(topic == SEARCH_TOPIC, encode_payload(SEARCH_FIELDS)))
    return known_topics(events).select("topic", value.alias("value"))


def publish_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Encode archived browse and search rows as UTF-8 JSON messages, written offline per topic.

    Messages land as JSON-lines text under ``topic=<name>`` folders (the offline
    stand-in for producing to each row's topic; ``sources.messages.write_kafka``
    publishes the same rows to a broker) and are read back.
    """
    out = output_dir or run_folder(spark, "published")
    publish_messages(_archive(spark, data_dir)).write.mode("overwrite").partitionBy("topic").text(out)
    back = spark.read.schema(StructType([StructField("value", StringType()), StructField("topic", StringType())]))
    return back.text(out).select("topic", "value")


def snapshot_roundtrip(spark: SparkSession, data_dir: str, batch_id: int = 0,
                       process_time: dt.datetime = dt.datetime(2024, 6, 15, 20, 0, tzinfo=dt.timezone.utc),
                       snapshot_path: str | None = None, n: int = 10) -> DataFrame:
    """Publish the all-time top-``n`` product snapshot as one JSON file replacing the last,
    stamped with ``batch_id`` and ``process_time``, and read it back with a declared schema."""
    path = snapshot_path or os.path.join(run_folder(spark, "snapshot"), "top_products")
    browse = _archive(spark, data_dir).where(F.col("topic") == BROWSE_TOPIC)
    counts = browse.groupBy(*PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("view_count"))
    board = top_n(counts, leaderboard_order("view_count", PRODUCT_KEYS), n)
    stamped = board.select(*PRODUCT_KEYS, "view_count", F.lit(batch_id).cast("long").alias("batch_id"),
                           F.lit(process_time).cast("timestamp").alias("process_time"))
    write_snapshot(stamped, path)
    return read_json_output(spark, path, PRODUCT_SNAPSHOT)


def lateness_profile(spark: SparkSession, data_dir: str, delay: str = "30 seconds") -> DataFrame:
    """Per topic: events on time, late within the watermark delay, later, or of unknown lateness."""
    rows = with_times(known_topics(_archive(spark, data_dir)))
    lag = epoch_micros("producer_ts") - epoch_micros("event_time")
    bucket = (F.when(F.col("event_time").isNull() | F.col("producer_ts").isNull(), "unknown")
               .when(lag <= 0, "on_time")
               .when(lag <= F.lit(duration_micros(delay)), "within_delay")
               .otherwise("beyond_delay"))
    counts = rows.groupBy("topic", bucket.alias("lateness")).agg(F.count(F.lit(1)).alias("events"))
    from trendlens.operators.shares import share_within
    return share_within(counts, "events", ["topic"])


def minute_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per topic and minute of send time, with the late ones and the rate per second."""
    rows = with_times(known_topics(_archive(spark, data_dir)))
    late = F.col("event_time") < F.col("producer_ts")
    return (rows.groupBy("topic", floor_time("producer_ts", "1 minute").alias("minute_start"))
                .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(late, 1)).alias("late_events"))
                .withColumn("events_per_second", F.col("events") / 60))


def weighted_product_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Stand-in product picks with replacement, each with probability proportional to its weight.

    ``n`` defaults to 200 draws per catalog row, so the work grows with the catalog.
    """
    catalog = load(spark, data_dir, "product_catalog")
    draws = n if n is not None else 200 * catalog.count()
    return weighted_sample(spark, catalog, draws, seed, "product_id").select(
        "row_id", *PRODUCT_KEYS)


def weighted_keyword_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Stand-in search keywords with replacement, each with probability proportional to its weight.

    ``n`` defaults to 200 draws per dictionary row.
    """
    terms = load(spark, data_dir, "search_terms")
    draws = n if n is not None else 200 * terms.count()
    return weighted_sample(spark, terms, draws, seed, "keyword").select("row_id", "keyword")


# All payload fields of either kind, parsed once per message.
ANY_EVENT_PAYLOAD = StructType([StructField(f, StringType(), True) for f in ARCHIVE_FIELDS if f != "topic"])


def tag_messages(messages: DataFrame) -> DataFrame:
    """Topic messages -> archive rows with ``topic, partition, offset`` and the kind's fields.

    The payload is parsed once; fields that do not belong to the message's kind
    are null even when the payload carries them.
    """
    topic = F.col("topic")
    e = decode_payload("value", ANY_EVENT_PAYLOAD)
    own = {f: topic.isin(BROWSE_TOPIC, SEARCH_TOPIC) for f in ("user_id", "timestamp", "producer_timestamp")}
    own.update({f: topic == BROWSE_TOPIC for f in ("product_id", "product_name", "category", "event_type")})
    own.update({f: topic == SEARCH_TOPIC for f in ("keyword", "platform")})
    fields = [F.when(own[f], F.col("_e").getField(f)).alias(f) for f in ARCHIVE_FIELDS if f != "topic"]
    return (messages.where(topic.isin(BROWSE_TOPIC, SEARCH_TOPIC))
                    .select("topic", "partition", "offset", e.alias("_e"))
                    .select("topic", "partition", "offset", *fields))


ARCHIVED_COLUMNS = ["topic", "partition", "offset", "user_id", "product_id", "product_name", "category",
                    "event_type", "timestamp", "producer_timestamp", "keyword", "platform"]


def archive_topic_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land both topics' messages in one tagged archive, partitioned by topic, as a stream.

    A Structured Streaming query reads the recorded topic, tags each message
    with its topic and decoded fields, and appends to a Parquet sink
    partitioned by topic.  The sink's commit log and the checkpoint make a
    restart neither lose nor repeat messages.  The archive is read back.
    """
    from trendlens.streaming.jobs import archive_stream
    out = output_dir or run_folder(spark, "archive")
    source = stream_table(spark, data_dir, "topic_messages")
    archive_stream(source, os.path.join(out, "archive"), os.path.join(out, "checkpoint"), available_now=True)
    return spark.read.parquet(os.path.join(out, "archive")).select(*ARCHIVED_COLUMNS)


# Reference SQL (DuckDB) for the jobs above.

PARSE_ARCHIVE_EVENTS_SQL = f"""
SELECT topic, user_id, product_id, product_name, category, event_type, keyword, platform, "timestamp",
       producer_timestamp, {wire_time_sql('"timestamp"')} AS event_time,
       {wire_time_sql('producer_timestamp')} AS producer_ts
FROM event_archive WHERE topic IN ('user_browse', 'user_search')
"""

VALIDATE_EVENTS_SQL = f"""
SELECT topic, user_id, product_id, product_name, category, event_type, keyword, platform, "timestamp",
       producer_timestamp, len(reasons) = 0 AS valid, reasons
FROM (SELECT *, list_filter([
        CASE WHEN topic IS NULL OR topic NOT IN ('user_browse', 'user_search') THEN 'unknown_topic' END,
        CASE WHEN user_id IS NULL THEN 'missing_user' END,
        CASE WHEN ({wire_time_sql('"timestamp"')}) IS NULL THEN 'bad_event_time' END,
        CASE WHEN ({wire_time_sql('producer_timestamp')}) IS NULL THEN 'bad_send_time' END,
        CASE WHEN topic = 'user_browse' AND product_id IS NULL THEN 'missing_product' END,
        CASE WHEN topic = 'user_browse' AND (event_type IS NULL
             OR event_type NOT IN ('view', 'click', 'add_cart', 'purchase')) THEN 'bad_event_type' END,
        CASE WHEN topic = 'user_search' AND (keyword IS NULL OR keyword = '') THEN 'missing_keyword' END,
        CASE WHEN topic = 'user_search' AND (platform IS NULL OR platform NOT IN ('mobile', 'pc', 'tablet'))
             THEN 'bad_platform' END], lambda x: x IS NOT NULL) AS reasons
      FROM event_archive)
"""

SNAPSHOT_ROUNDTRIP_SQL = """
SELECT product_id, product_name, category, count(*) AS view_count, 0::BIGINT AS batch_id,
       TIMESTAMP '2024-06-15 20:00:00' AS process_time
FROM event_archive WHERE topic = 'user_browse'
GROUP BY ALL
ORDER BY view_count DESC, product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST
LIMIT 10
"""

LATENESS_PROFILE_SQL = f"""
SELECT topic, lateness, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM (SELECT topic,
             CASE WHEN event_time IS NULL OR producer_ts IS NULL THEN 'unknown'
                  WHEN producer_ts <= event_time THEN 'on_time'
                  WHEN producer_ts - event_time <= INTERVAL 30 SECOND THEN 'within_delay'
                  ELSE 'beyond_delay' END AS lateness
      FROM (SELECT topic, {wire_time_sql('"timestamp"')} AS event_time,
                   {wire_time_sql('producer_timestamp')} AS producer_ts
            FROM event_archive WHERE topic IN ('user_browse', 'user_search')))
GROUP BY topic, lateness
"""

MINUTE_EVENT_RATES_SQL = f"""
SELECT topic, date_trunc('minute', producer_ts) AS minute_start, count(*) AS events,
       count(*) FILTER (WHERE event_time < producer_ts) AS late_events, count(*) / 60 AS events_per_second
FROM (SELECT topic, {wire_time_sql('"timestamp"')} AS event_time,
             {wire_time_sql('producer_timestamp')} AS producer_ts
      FROM event_archive WHERE topic IN ('user_browse', 'user_search'))
GROUP BY ALL
"""

ARCHIVE_TOPIC_EVENTS_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.user_id') END AS user_id,
       CASE WHEN topic = 'user_browse' AND json_valid(txt) THEN json_extract_string(txt, '$.product_id') END
           AS product_id,
       CASE WHEN topic = 'user_browse' AND json_valid(txt) THEN json_extract_string(txt, '$.product_name') END
           AS product_name,
       CASE WHEN topic = 'user_browse' AND json_valid(txt) THEN json_extract_string(txt, '$.category') END
           AS category,
       CASE WHEN topic = 'user_browse' AND json_valid(txt) THEN json_extract_string(txt, '$.event_type') END
           AS event_type,
       CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.timestamp') END AS "timestamp",
       CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.producer_timestamp') END AS producer_timestamp,
       CASE WHEN topic = 'user_search' AND json_valid(txt) THEN json_extract_string(txt, '$.keyword') END
           AS keyword,
       CASE WHEN topic = 'user_search' AND json_valid(txt) THEN json_extract_string(txt, '$.platform') END
           AS platform
FROM (SELECT topic, partition, "offset", decode(value) AS txt FROM topic_messages
      WHERE topic IN ('user_browse', 'user_search'))
"""
