"""Declared schemas of every table and payload the jobs read or write.

Nothing is ever inferred: every reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Topic names of the two event kinds.
BROWSE_TOPIC = "user_browse"
SEARCH_TOPIC = "user_search"

# Fields of a browse event payload, in wire order.
BROWSE_FIELDS = (
    "user_id", "product_id", "product_name", "category", "event_type", "timestamp", "producer_timestamp",
)
# Fields of a search event payload, in wire order.
SEARCH_FIELDS = ("user_id", "keyword", "platform", "timestamp", "producer_timestamp")

# Columns of the tagged event archive: both kinds in one table.
ARCHIVE_FIELDS = (
    "topic", "user_id", "product_id", "product_name", "category", "event_type",
    "timestamp", "producer_timestamp", "keyword", "platform",
)

BROWSE_PAYLOAD = StructType(_strings(*BROWSE_FIELDS))
SEARCH_PAYLOAD = StructType(_strings(*SEARCH_FIELDS))
ARCHIVE = StructType(_strings(*ARCHIVE_FIELDS))

# A message as a topic reader sees it (Kafka's record shape).
TOPIC_MESSAGE = StructType([
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])

PRODUCT_CATALOG = StructType(_strings("product_id", "product_name", "category") + [
    StructField("weight", LongType(), True),
])
SEARCH_TERMS = StructType(_strings("keyword") + [StructField("weight", LongType(), True)])

# One line of the latency monitor's metrics log.
METRICS_LINE_FIELDS = [
    StructField("batch_id", LongType(), True),
    StructField("batch_num", LongType(), True),
    StructField("record_count", LongType(), True),
    StructField("avg_latency_ms", DoubleType(), True),
    StructField("p95_latency_ms", DoubleType(), True),
    StructField("p99_latency_ms", DoubleType(), True),
    StructField("throughput", LongType(), True),
    StructField("timestamp", DoubleType(), True),
]
METRICS_LINE = StructType(METRICS_LINE_FIELDS)
BATCH_METRICS = StructType([StructField("run_id", LongType(), True)] + METRICS_LINE_FIELDS)

WINDOW = StructType([
    StructField("start", TimestampType(), True),
    StructField("end", TimestampType(), True),
])

BOARD_ROWS = StructType([
    StructField("run_id", LongType(), True),
    StructField("board", StringType(), True),
    StructField("batch_id", LongType(), True),
    StructField("process_time", TimestampType(), True),
    StructField("window", WINDOW, True),
    StructField("product_id", StringType(), True),
    StructField("product_name", StringType(), True),
    StructField("category", StringType(), True),
    StructField("view_count", LongType(), True),
    StructField("keyword", StringType(), True),
    StructField("search_count", LongType(), True),
])

RUN_STAGES = StructType([
    StructField("run_id", LongType(), True),
    StructField("stage", StringType(), True),
    StructField("status", StringType(), True),
    StructField("started_at", TimestampType(), True),
    StructField("elapsed_sec", DoubleType(), True),
    StructField("total_records", LongType(), True),
])

# What the sinks of streaming runs received, message by message.
RUN_DELIVERIES = StructType([
    StructField("run_id", LongType(), True),
    StructField("batch_id", LongType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", LongType(), True),
    StructField("offset", LongType(), True),
    StructField("written_at", TimestampType(), True),
])

# Published product snapshot (one JSON file per publication).
PRODUCT_SNAPSHOT = StructType(_strings("product_id", "product_name", "category") + [
    StructField("view_count", LongType(), True),
    StructField("batch_id", LongType(), True),
    StructField("process_time", TimestampType(), True),
])
KEYWORD_SNAPSHOT = StructType(_strings("keyword") + [
    StructField("search_count", LongType(), True),
    StructField("batch_id", LongType(), True),
    StructField("process_time", TimestampType(), True),
])

VALIDATED_EVENT = StructType(ARCHIVE.fields + [
    StructField("valid", BooleanType(), False),
    StructField("reasons", ArrayType(StringType(), False), False),
])

# Tables by name, for readers that load a data folder.
TABLES = {
    "event_archive": ARCHIVE,
    "topic_messages": TOPIC_MESSAGE,
    "product_catalog": PRODUCT_CATALOG,
    "search_terms": SEARCH_TERMS,
    "batch_metrics": BATCH_METRICS,
    "board_rows": BOARD_ROWS,
    "run_stages": RUN_STAGES,
    "run_deliveries": RUN_DELIVERIES,
}
