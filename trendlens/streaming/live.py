"""Running the live streaming jobs over a recorded topic, one trigger per 10-second bucket.

This is the slow, literal path: each non-empty bucket of the recording is
replayed as one micro-batch of the real query, on a fixed clock (the bucket
end), with the state store, watermark, update mode, checkpoints and sinks of
the live service.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from trendlens.schemas import KEYWORD_SNAPSHOT, PRODUCT_SNAPSHOT
from trendlens.sources.snapshots import TIME_FORMAT
from trendlens.sources.tables import read_table
from trendlens.streaming import jobs
from trendlens.streaming.recorded import replay_stream, write_replay_files
from trendlens.streaming.replay import with_bucket
from trendlens.streaming.stores import read_newest


def _bucket_clock(messages: DataFrame):
    """batch id -> bucket end, for the non-empty buckets of ``messages`` in time order."""
    ends = sorted(r.clock_us for r in with_bucket(messages).select("clock_us").distinct().collect())

    def clock(batch_id: int) -> dt.datetime:
        return dt.datetime.fromtimestamp(ends[batch_id] / 1_000_000, tz=dt.timezone.utc)
    return clock


def replay_trending(spark: SparkSession, data_dir: str, out_dir: str, topic: str = "user_browse",
                    trailing: bool = False, timeout: float | None = None) -> DataFrame:
    """Replay one topic of ``topic_messages`` through the live trending board; return the last snapshot."""
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    write_replay_files(messages, out_dir)
    kind = "products" if topic == "user_browse" else "keywords"
    jobs.trending_stream(spark, replay_stream(spark, out_dir), os.path.join(out_dir, "board"), kind, trailing,
                         available_now=True, timeout=timeout, clock=_bucket_clock(messages))
    base = PRODUCT_SNAPSHOT if kind == "products" else KEYWORD_SNAPSHOT
    schema = StructType(base.fields + [StructField("window_start", TimestampType()),
                                       StructField("window_end", TimestampType())])
    return read_newest(spark, os.path.join(out_dir, "board", "snapshot"), schema, "json", **TIME_FORMAT)


def replay_latency_monitor(spark: SparkSession, data_dir: str, out_dir: str,
                           timeout: float | None = None) -> DataFrame:
    """Replay the browse topic through the live latency monitor; return its metrics log."""
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == "user_browse")
    write_replay_files(messages, out_dir)
    jobs.latency_monitor(spark, replay_stream(spark, out_dir), os.path.join(out_dir, "monitor"),
                         available_now=True, timeout=timeout, clock=_bucket_clock(messages))
    return jobs.read_latency_log(spark, os.path.join(out_dir, "monitor", "log"))


def replay_window_counts(spark: SparkSession, data_dir: str, out_dir: str, topic: str = "user_browse",
                         timeout: float | None = None) -> DataFrame:
    """Replay one topic through the live watermarked window-count stream (update mode) and return
    each group's final running total, read back from the update log."""
    from trendlens.sources.messages import decode_browse, decode_search
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    write_replay_files(messages, out_dir)
    stream = replay_stream(spark, out_dir)
    if topic == "user_browse":
        events, keys, count_col = decode_browse(stream), ["product_id", "product_name", "category"], "view_count"
    else:
        events, keys, count_col = decode_search(stream), ["keyword"], "search_count"
    log = os.path.join(out_dir, "counts", "log")
    jobs.window_count_stream(events, keys, count_col, jobs.update_log_sink(log), os.path.join(out_dir, "counts",
                             "checkpoint"), available_now=True, timeout=timeout)
    return jobs.current_counts(spark, log, keys, count_col)


__all__ = ["replay_latency_monitor", "replay_trending", "replay_window_counts"]
