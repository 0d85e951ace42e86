"""The live streaming jobs over a recorded topic.

Each job starts the same Structured Streaming query as the service, fed with the
recorded messages in time order over a dozen triggers, waits until all are read
and returns what the query has published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from trendlens.plans.common import load
from trendlens.schemas import BROWSE_TOPIC, KEYWORD_SNAPSHOT, PRODUCT_SNAPSHOT, SEARCH_TOPIC
from trendlens.session import run_folder
from trendlens.sources.messages import decode_browse
from trendlens.sources.snapshots import TIME_FORMAT
from trendlens.streaming import jobs
from trendlens.streaming.recorded import replay_in_order
from trendlens.streaming.stores import read_newest

WINDOW = [StructField("window_start", TimestampType()), StructField("window_end", TimestampType())]


def _topic(spark: SparkSession, data_dir: str, topic: str, folder: str) -> DataFrame:
    return replay_in_order(load(spark, data_dir, "topic_messages").where(F.col("topic") == topic), folder)


def _board(spark: SparkSession, data_dir: str, kind: str, trailing: bool) -> DataFrame:
    """Run the trending board over one topic and return the snapshot published last."""
    folder = run_folder(spark, f"{kind}-board")
    topic, columns = ((BROWSE_TOPIC, PRODUCT_SNAPSHOT) if kind == "products"
                      else (SEARCH_TOPIC, KEYWORD_SNAPSHOT))
    jobs.trending_stream(spark, _topic(spark, data_dir, topic, folder), f"{folder}/board", kind, trailing,
                         available_now=True)
    schema = StructType(columns.fields + WINDOW)
    keys = [name for name in schema.fieldNames() if name not in ("window_start", "window_end", "batch_id",
                                                                 "process_time")]
    return (read_newest(spark, f"{folder}/board/snapshot", schema, "json", **TIME_FORMAT)
            .select(*keys, "window_start", "window_end", "batch_id", "process_time"))


def trending_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed products of the newest window, as the stream published them last."""
    return _board(spark, data_dir, "products", trailing=False)


def trending_keywords_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched keywords of the newest window, as the stream published them last."""
    return _board(spark, data_dir, "keywords", trailing=False)


def trailing_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed products of the full trailing five minutes, as the stream published them last."""
    return _board(spark, data_dir, "products", trailing=True)


def trailing_keywords_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched keywords of the full trailing five minutes, as the stream published them last."""
    return _board(spark, data_dir, "keywords", trailing=True)


def changed_top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trigger's ten highest running window counts among the product groups it changed."""
    folder = run_folder(spark, "changed-products")
    events = decode_browse(_topic(spark, data_dir, BROWSE_TOPIC, folder))
    jobs.window_count_stream(events, jobs.PRODUCT_KEYS, "view_count",
                             jobs.changed_rows_sink(f"{folder}/log", jobs.PRODUCT_KEYS, "view_count"),
                             f"{folder}/checkpoint", available_now=True)
    return spark.read.parquet(f"{folder}/log").select("batch_id", "rank", "window_start", "window_end",
                                                      *jobs.PRODUCT_KEYS, "view_count")


def latency_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics line of every trigger: records, latency and throughput on the broker's clock."""
    folder = run_folder(spark, "latency-monitor")
    messages = _topic(spark, data_dir, BROWSE_TOPIC, folder).withColumnRenamed("timestamp", "broker_ts")
    jobs.latency_monitor_stream(spark, decode_browse(messages, keep=("broker_ts",)), folder, available_now=True,
                                clock_col="broker_ts")
    return jobs.read_latency_log(spark, f"{folder}/log")
