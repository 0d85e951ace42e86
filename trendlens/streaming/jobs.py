"""Structured Streaming jobs of the trending service.

* ``window_count_stream``   - running counts per sliding window and keys, with an
  event-time watermark, emitted in update mode to a sink callable.
* ``leaderboard_stream``    - the trending board: each non-empty trigger merges
  the changed counts into an update log keyed by batch id, ranks every group
  of the newest (or trailing) window, and replaces the published snapshot.
* ``latency_monitor_stream`` - stateless; per micro-batch, one metrics line
  (record count, mean/P95/P99 latency, throughput) keyed by batch id.
* ``archive_stream``        - lands both topics in one tagged archive.
* ``closed_window_boards_stream`` - append mode: the final board of every
  window, published once, when the watermark closes it.

Every sink is keyed by the micro-batch id, so the batch a restarted query
replays replaces its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.functions.times import duration_micros
from trendlens.operators.latency import latency_figures, latency_ms
from trendlens.operators.ranking import leaderboard_order, top_n, top_n_per_group
from trendlens.operators.sequence import ordinal_within
from trendlens.schemas import METRICS_LINE
from trendlens.sources.snapshots import TIME_FORMAT
from trendlens.streaming.sinks import write_batch_partition
from trendlens.streaming.stores import CompactedLog, Versions

SIZE = "5 minutes"
SLIDE = "1 minute"
DELAY = "30 seconds"
TRIGGER = "10 seconds"
#: What the latency monitor logs for every micro-batch.
LOGGED = StructType([field for field in METRICS_LINE.fields if field.name != "batch_num"])


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def start_query(writer, trigger: str | None, available_now: bool, timeout: float | None,
                no_data_batches: bool = False) -> StreamingQuery:
    """Start a query, by default with one micro-batch per trigger that has data.

    Without extra batches when only the watermark moved, batch ids count the
    triggers that received data.  Jobs that publish windows once they close need
    such batches, or the last windows would wait for new data.  The setting holds
    for this query alone.
    """
    session = SparkSession.getActiveSession()
    before = session.conf.get(NO_DATA_BATCHES)
    session.conf.set(NO_DATA_BATCHES, str(no_data_batches).lower())
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    try:
        query = writer.start()
    finally:
        session.conf.set(NO_DATA_BATCHES, before)
    if available_now and query.awaitTermination(timeout) is False:
        query.stop()
        raise TimeoutError(f"the stream had not read all input after {timeout} seconds")
    return query


def windowed_counts(events: DataFrame, keys: list[str], count_col: str, size: str = SIZE, slide: str = SLIDE,
                    delay: str = DELAY, time_col: str = "event_time") -> DataFrame:
    """Streaming aggregate: rows per (sliding window, keys) under an event-time watermark.

    Spark drops a late row from a window only once that window has closed,
    and evicts closed windows from state, so state stays bounded.
    """
    agg = (events.withWatermark(time_col, delay)
                 .groupBy(F.window(time_col, size, slide).alias("window"), *keys)
                 .agg(F.count(F.lit(1)).alias(count_col)))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *keys, count_col)


def window_count_stream(events: DataFrame, keys: list[str], count_col: str,
                        sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = TRIGGER,
                        available_now: bool = False, timeout: float | None = None, name: str | None = None,
                        **window) -> StreamingQuery:
    """Run ``windowed_counts`` in update mode: each trigger hands only the changed groups,
    with their running totals, to ``sink(batch_df, batch_id)``."""
    counts = windowed_counts(events, keys, count_col, **window)
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return start_query(writer.queryName(name) if name else writer, trigger, available_now, timeout)


def update_log_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A sink writing each trigger's changed groups to ``path/batch_id=N`` (replay-safe)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    return sink


def current_counts(spark: SparkSession, log_path: str, keys: list[str], count_col: str) -> DataFrame:
    """Current running total per (window, keys) from an update log: the row of the greatest batch id."""
    log = spark.read.parquet(log_path)
    latest = F.max(F.struct("batch_id", count_col)).alias("_l")
    return (log.groupBy("window_start", "window_end", *keys).agg(latest)
               .select("window_start", "window_end", *keys, F.col(f"_l.{count_col}").alias(count_col)))


def latest_counts(rows: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Of every (window, keys) the count that the latest batch logged."""
    latest = F.max(F.struct("batch_id", count_col)).alias("_l")
    return (rows.groupBy("window_start", "window_end", *keys).agg(latest)
                .select("window_start", "window_end", *keys, "_l.*"))


def changed_rows_sink(path: str, keys: list[str], count_col: str, n: int = 10) -> Callable[[DataFrame, int], None]:
    """A sink that keeps, by batch id, the ``n`` highest running counts among the groups a trigger changed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        order = leaderboard_order(count_col, keys, [F.col("window_start").asc()])
        write_batch_partition(top_n(batch, order, n).withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    return sink


def leaderboard_sink(spark: SparkSession, log_path: str, snapshot_path: str, keys: list[str], count_col: str,
                     n: int = 10, trailing: bool = False, size: str = SIZE, slide: str = SLIDE,
                     clock: Callable[[int], dt.datetime] | None = None,
                     scope: str = "all") -> Callable[[DataFrame, int], None]:
    """A sink that keeps an update log and republishes the top-``n`` board of the newest window.

    An empty trigger publishes nothing, so the last snapshot stays in place.
    Otherwise the changed groups go to a compacted log, which keeps the latest
    count of every group and forgets windows older than the one on the board.
    All groups of that window are ranked (``scope="all"``), or only those that
    this trigger changed (``scope="changed"``), as a board built straight from
    update-mode output would be.  Every board is a version of its own, so readers
    always find a complete one.
    """
    back = dt.timedelta(microseconds=duration_micros(size) - duration_micros(slide) if trailing else 0)

    newest: dt.datetime | None = None

    def open_windows(rows: DataFrame) -> DataFrame:
        return latest_counts(rows if newest is None else rows.where(F.col("window_start") >= F.lit(newest - back)), keys, count_col)

    log = CompactedLog(spark, log_path, open_windows)
    boards = Versions(spark, snapshot_path, "json", **TIME_FORMAT)

    def sink(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        batch = batch.select("window_start", "window_end", *keys, count_col,
                             F.lit(batch_id).cast("long").alias("batch_id")).persist()
        start = batch.agg(F.max("window_start")).first()[0]
        if start is None:
            batch.unpersist()
            return
        if newest is None:  # this run's first batch: an earlier run may have seen a newer window
            newest = log.read(batch.schema).agg(F.max("window_start")).first()[0]
        newest = max(start, newest or start)
        log.add(batch, batch_id)
        shown = log.read(batch.schema).where(F.col("window_start") == F.lit(newest - back))
        if scope == "changed":
            shown = shown.where(F.col("batch_id") == batch_id)
        board = top_n(shown, leaderboard_order(count_col, keys), n).select(*keys, count_col, "window_start", "window_end")
        now = clock(batch_id) if clock else dt.datetime.now(dt.timezone.utc)
        boards.publish(board.withColumn("batch_id", F.lit(batch_id).cast("long"))
                            .withColumn("process_time", F.lit(now).cast("timestamp")).coalesce(1), batch_id)
        batch.unpersist()
    return sink


def leaderboard_stream(spark: SparkSession, events: DataFrame, keys: list[str], count_col: str, out_dir: str,
                       n: int = 10, trailing: bool = False, trigger: str | None = TRIGGER,
                       available_now: bool = False, timeout: float | None = None,
                       clock: Callable[[int], dt.datetime] | None = None,
                       scope: str = "all") -> StreamingQuery:
    """The trending board stream: windowed counts in update mode feeding ``leaderboard_sink``.

    ``out_dir`` holds ``checkpoint``, ``log`` (keep or discard it together with
    the checkpoint) and ``snapshot`` (the published boards, one version each).
    """
    sink = leaderboard_sink(spark, os.path.join(out_dir, "log"), os.path.join(out_dir, "snapshot"), keys,
                            count_col, n, trailing, clock=clock, scope=scope)
    return window_count_stream(events, keys, count_col, sink, os.path.join(out_dir, "checkpoint"), trigger,
                               available_now, timeout)


def latency_sink(spark: SparkSession, log_path: str, clock: Callable[[int], dt.datetime] | None = None,
                 interval_sec: int = 10, clock_col: str | None = None) -> Callable[[DataFrame, int], None]:
    """A sink logging one metrics line per micro-batch of decoded browse events.

    The clock is read once per batch; in a replay of recorded messages it is the
    latest value of ``clock_col``, the time the broker got them.  Batches without a
    positive latency write nothing.  A replayed batch replaces its line;
    :func:`read_latency_log` numbers the lines.
    """
    log = CompactedLog(spark, log_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        now = clock(batch_id) if clock else dt.datetime.now(dt.timezone.utc)
        now_us = int(now.timestamp()) * 1_000_000 + now.microsecond
        if clock_col:
            batch = batch.select("producer_ts", clock_col).persist()
            now_us = batch.agg(F.max(F.unix_micros(clock_col))).first()[0] or now_us
        line = (latency_figures(batch.select(latency_ms(F.lit(now_us), F.col("producer_ts")).alias("latency_ms")), interval_sec)
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .withColumn("timestamp", F.lit(now_us / 1_000_000))).first()
        if clock_col:
            batch.unpersist()
        if line["avg_latency_ms"] is not None:
            log.add(spark.createDataFrame([tuple(line[name] for name in LOGGED.fieldNames())], LOGGED), batch_id)
    return sink


def read_latency_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The latency monitor's lines, numbered from 1 by batch id."""
    lines = ordinal_within(CompactedLog(spark, log_path).read(LOGGED), [], "batch_id", "batch_num")
    return lines.select(*METRICS_LINE.fieldNames())


def latency_monitor_stream(spark: SparkSession, events: DataFrame, out_dir: str,
                           trigger: str | None = TRIGGER, available_now: bool = False,
                           timeout: float | None = None,
                           clock: Callable[[int], dt.datetime] | None = None,
                           clock_col: str | None = None) -> StreamingQuery:
    """Stateless append-mode stream of decoded browse events feeding ``latency_sink``."""
    sink = latency_sink(spark, os.path.join(out_dir, "log"), clock, clock_col=clock_col)
    writer = (events.writeStream.outputMode("append")
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
              .foreachBatch(sink))
    return start_query(writer, trigger, available_now, timeout)


def archive_stream(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   available_now: bool = False, timeout: float | None = None) -> StreamingQuery:
    """Tag each topic message with its kind's fields and append it to a Parquet archive
    partitioned by topic (exactly once, through the file sink's commit log)."""
    from trendlens.plans.archive_io import tag_messages
    writer = (tag_messages(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("topic")
              .option("path", path))
    return start_query(writer, trigger, available_now, timeout)


PRODUCT_KEYS = ["product_id", "product_name", "category"]


def trending_stream(spark: SparkSession, messages: DataFrame, out_dir: str, kind: str = "products",
                    trailing: bool = False, n: int = 10, trigger: str | None = TRIGGER,
                    available_now: bool = False, timeout: float | None = None,
                    clock: Callable[[int], dt.datetime] | None = None) -> StreamingQuery:
    """The trending-products (or keywords) service from raw topic messages.

    Keeps the kind's topic, decodes payloads with the declared schema, and runs
    ``leaderboard_stream``: 30 s watermark, 5-minute windows sliding by 1
    minute, update mode, a trigger every 10 s, the board republished on each
    non-empty trigger, and a checkpoint under ``out_dir``.
    """
    from trendlens.sources.messages import decode_browse, decode_search
    if kind == "products":
        events, keys, count_col = decode_browse(messages), PRODUCT_KEYS, "view_count"
    else:
        events, keys, count_col = decode_search(messages), ["keyword"], "search_count"
    return leaderboard_stream(spark, events, keys, count_col, out_dir, n, trailing, trigger, available_now,
                              timeout, clock)


def latency_monitor(spark: SparkSession, messages: DataFrame, out_dir: str, trigger: str | None = TRIGGER,
                    available_now: bool = False, timeout: float | None = None,
                    clock: Callable[[int], dt.datetime] | None = None) -> StreamingQuery:
    """The latency monitor from raw topic messages: browse events, one metrics line per micro-batch."""
    from trendlens.sources.messages import decode_browse
    return latency_monitor_stream(spark, decode_browse(messages), out_dir, trigger, available_now, timeout, clock)



def closed_window_boards_sink(log_path: str, keys: list[str], count_col: str,
                              n: int = 10) -> Callable[[DataFrame, int], None]:
    """A sink ranking windows that have closed: each arrives once, with its final counts.

    In append mode a window's counts are emitted a single time, after the
    watermark passes its end, so ranking inside the trigger is complete for
    that window.  Boards are written under the trigger's batch id (replay-safe).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ranked = top_n_per_group(batch, ["window_start"], leaderboard_order(count_col, keys), n)
        write_batch_partition(ranked.withColumn("batch_id", F.lit(batch_id).cast("long")), log_path)
    return sink


def closed_window_boards_stream(events: DataFrame, keys: list[str], count_col: str, out_dir: str, n: int = 10,
                                trigger: str | None = TRIGGER, available_now: bool = False,
                                timeout: float | None = None, **window) -> StreamingQuery:
    """Final top-``n`` board of every window, published once the window closes.

    The windowed counts run in append mode (state for a window is dropped once
    it is emitted), and ``closed_window_boards_sink`` ranks each emitted window.
    Boards land in ``out_dir/boards``; the checkpoint in ``out_dir/checkpoint``.
    """
    counts = windowed_counts(events, keys, count_col, **window)
    writer = (counts.writeStream.outputMode("append")
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
              .foreachBatch(closed_window_boards_sink(os.path.join(out_dir, "boards"), keys, count_col, n)))
    return start_query(writer, trigger, available_now, timeout, no_data_batches=True)


PLATFORM_SHARE = ("window_start timestamp, window_end timestamp, platform string, search_count bigint, share double, "
                  "batch_id bigint")


def platform_share_stream(searches: DataFrame, out_dir: str, trigger: str | None = TRIGGER, available_now: bool = False,
                          timeout: float | None = None) -> StreamingQuery:
    """Publish every window's platforms, with their shares of its searches, once the window has closed.

    Searches are first counted by window and platform.  A second stateful
    aggregate gathers the few platforms of each window: windows end a slide apart,
    so a slide-long window over their end times holds exactly one of them.  The
    shares land in ``out_dir/shares`` under the batch that closed the window.
    """
    counts = (searches.withWatermark("event_time", DELAY)
              .groupBy(F.window("event_time", SIZE, SLIDE).alias("window"), "platform").agg(F.count(F.lit(1)).alias("search_count")))
    closed = (counts.groupBy(F.window(F.window_time("window"), SLIDE).alias("last_slide"))
              .agg(F.sum("search_count").alias("total"), F.collect_list(F.struct("platform", "search_count")).alias("platforms")))
    shares = closed.select(F.expr(f"last_slide.end - INTERVAL {SIZE}").alias("window_start"), F.col("last_slide.end").alias("window_end"),
                           "total", F.explode("platforms").alias("_p")).select(
        "window_start", "window_end", "_p.platform", "_p.search_count", (F.col("_p.search_count") / F.col("total")).alias("share"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(out_dir, "shares"))

    writer = (shares.writeStream.outputMode("append").option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
              .foreachBatch(sink))
    return start_query(writer, trigger, available_now, timeout, no_data_batches=True)
