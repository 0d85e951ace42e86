"""What the streaming jobs publish over a recorded topic, evaluated exactly in batch.

Each job here states the result of one of the Structured Streaming jobs in
``trendlens.streaming.jobs`` run over the recorded ``topic_messages`` with
10-second triggers, a 30-second watermark and 5-minute windows sliding by
1 minute (see ``tests.stream_model`` for the semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.times import duration_micros, from_epoch_micros
from trendlens.operators.ranking import leaderboard_order, top_n, top_n_per_group
from trendlens.operators.windows import window_columns
from trendlens.plans.common import load
from trendlens.plans.messages import browse_latencies, latency_log
from trendlens.schemas import BROWSE_TOPIC, METRICS_LINE, SEARCH_TOPIC
from trendlens.session import materialize, run_folder
from tests import stream_model as model
from trendlens.streaming.sinks import write_batch_partition

PRODUCT_KEYS = ["product_id", "product_name", "category"]
SIZE_US = duration_micros(model.SIZE)
SLIDE_US = duration_micros(model.SLIDE)


def _renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_messages").withColumnRenamed("timestamp", "broker_ts")


def _watermarks(panes: DataFrame) -> DataFrame:
    """Per-micro-batch watermarks, materialized: one row per trigger, read by several later steps."""
    return materialize(model.watermarks(panes))


def _stream_counts(panes: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    counts = model.final_counts(model.window_pairs(panes, keys, _watermarks(panes)), keys)
    return (counts.where(F.col("stream_count") > 0)
                  .select(*window_columns(F.col("window_start_us"), model.SIZE), *keys,
                          F.col("stream_count").alias(count_col)))


def _published_board(panes: DataFrame, keys: list[str], count_col: str, trailing: bool, n: int) -> DataFrame:
    counts = model.newest_window_counts(panes, keys, trailing).withColumnRenamed("count", count_col)
    board = top_n(counts, leaderboard_order(count_col, keys), n)
    wms = _watermarks(panes)
    published = (model.window_pairs(panes, [], wms).where(F.col("kept") > 0)
                      .select("batch_id").distinct())
    last = (wms.join(published, on="batch_id", how="left_semi")
               .agg(F.max(F.struct("batch_id", "clock_us")).alias("_l"))
               .select(F.col("_l.batch_id").alias("batch_id"),
                       from_epoch_micros(F.col("_l.clock_us")).alias("process_time")))
    return board.join(F.broadcast(last)).select(
        *keys, F.col(count_col).cast("long").alias(count_col),
        *window_columns(F.col("window_start_us"), model.SIZE), "batch_id", "process_time")


def board_history(panes: DataFrame, keys: list[str], count_col: str, n: int = 10) -> DataFrame:
    """Every trigger's published top-``n`` board of ``keys`` for the newest window.

    For each batch with an event time, the newest window is the one holding the
    latest event time seen so far; its groups are ranked by their counts over
    batches up to that one (the newest window never loses a late row).  Per
    (window, group) running counts are kept only at batches where the group
    changed, and each board takes, per group, the latest running count at or
    before its batch.
    """
    wms = _watermarks(panes)
    boards = (wms.where(F.col("max_us").isNotNull())
                 .select(F.col("batch_id").alias("board_batch"),
                         (F.col("seen_us") - F.pmod(F.col("seen_us"), F.lit(SLIDE_US))).alias("window_start_us")))
    newest = boards.select("window_start_us").distinct()
    pairs = (model.window_pairs(panes, keys, wms)
                  .join(newest, on="window_start_us", how="left_semi"))
    w = Window.partitionBy("window_start_us", *keys).orderBy("batch_id")
    running = (pairs.withColumn(count_col, F.sum("pairs").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("_next", F.lead("batch_id").over(w)))
    valid = (running.join(boards, on="window_start_us")
                    .where((F.col("board_batch") >= F.col("batch_id"))
                           & (F.col("_next").isNull() | (F.col("board_batch") < F.col("_next")))))
    ranked = top_n_per_group(valid, ["board_batch"], leaderboard_order(count_col, keys), n)
    return ranked.select(F.col("board_batch").alias("batch_id"), "rank",
                         *window_columns(F.col("window_start_us"), model.SIZE), *keys,
                         F.col(count_col).cast("long").alias(count_col))


def changed_groups(panes: DataFrame, keys: list[str]) -> DataFrame:
    """Per micro-batch, the (window, keys) groups it changed, with their running totals (update mode)."""
    pairs = model.window_pairs(panes, keys, _watermarks(panes)).where(F.col("kept") > 0)
    w = (Window.partitionBy("window_start_us", *keys).orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pairs.withColumn("running", F.sum("kept").over(w).cast("long"))


def latency_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics lines the latency monitor stream logs, one per micro-batch with a positive latency."""
    return latency_log(browse_latencies(load(spark, data_dir, "topic_messages")))


def latency_log_resume(spark: SparkSession, data_dir: str, fail_after_batch: int | None = None,
                       log_path: str | None = None) -> DataFrame:
    """The metrics log read back after the latency monitor failed past batch ``k`` and restarted.

    Lines are keyed by batch id (one log partition per batch), so the replayed
    batch replaces its own line; ``batch_num`` counts written lines in batch
    order across the restart.
    """
    lines = materialize(latency_log(browse_latencies(load(spark, data_dir, "topic_messages"))))
    path = log_path or run_folder(spark, "latency-log")
    k = fail_after_batch
    if k is None:
        k = lines.select((F.max("batch_id") / 2).cast("long")).first()[0] or 0
    write_batch_partition(lines.where(F.col("batch_id") <= k), path)
    write_batch_partition(lines.where(F.col("batch_id") >= k), path)
    return spark.read.schema(METRICS_LINE).parquet(path).select(*METRICS_LINE.fieldNames())


# Reference SQL (DuckDB) for the jobs above: a brute-force statement of the same semantics.

_ORIGIN_US = 1718474400000000  # 2024-06-15T18:00:00Z, start of the recorded traffic
_BROWSE_FIELDS = ("product_id", "product_name", "category", "timestamp")
_SEARCH_FIELDS = ("keyword", "platform", "timestamp")


def _events_sql(topic: str, fields: tuple[str, ...]) -> str:
    from trendlens.plans.common import wire_time_sql
    cols = ", ".join(f"CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.{f}') END AS {f}" for f in fields)
    return f"""
SELECT *, {wire_time_sql('"timestamp"')} AS event_time FROM (
  SELECT partition, "offset", (epoch_us(broker_ts) - {_ORIGIN_US}) // 10000000 AS bucket, {cols}
  FROM (SELECT partition, "offset", "timestamp" AS broker_ts, decode(value) AS txt
        FROM topic_messages WHERE topic = '{topic}'))
"""


def _batches_sql(events: str) -> str:
    return f"""
WITH m AS ({events}),
     mb AS (SELECT bucket, max(epoch_us(event_time)) AS mx FROM m GROUP BY bucket),
     b AS (SELECT bucket, mx, row_number() OVER (ORDER BY bucket) - 1 AS batch_id FROM mb),
     w AS (SELECT bucket, batch_id, mx,
                  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000000 AS wm
           FROM b),
     p AS (SELECT m.*, w.batch_id, w.wm, (epoch_us(m.event_time) // 60000000 - r.i) * 60000000 AS ws
           FROM m JOIN w USING (bucket), range(5) r(i) WHERE m.event_time IS NOT NULL)
"""


def _stream_counts_sql(events: str, keys: list[str], count_col: str) -> str:
    k = ", ".join(keys)
    return _batches_sql(events) + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, {k},
       count(*) FILTER (WHERE wm IS NULL OR ws + 300000000 > wm) AS {count_col}
FROM p GROUP BY ws, {k} HAVING count(*) FILTER (WHERE wm IS NULL OR ws + 300000000 > wm) > 0
"""


_BROWSE_EVENTS = _events_sql(BROWSE_TOPIC, _BROWSE_FIELDS)
_SEARCH_EVENTS = _events_sql(SEARCH_TOPIC, _SEARCH_FIELDS)

STREAM_PRODUCT_COUNTS_SQL = _stream_counts_sql(_BROWSE_EVENTS, PRODUCT_KEYS, "view_count")
STREAM_KEYWORD_COUNTS_SQL = _stream_counts_sql(_SEARCH_EVENTS, ["keyword"], "search_count")
STREAM_KEYWORD_PLATFORM_SHARE_SQL = f"""
SELECT *, search_count / sum(search_count) OVER (PARTITION BY window_start, keyword) AS share
FROM ({_stream_counts_sql(_SEARCH_EVENTS, ["keyword", "platform"], "search_count")})
"""

STREAM_BATCH_RECONCILE_SQL = _batches_sql(_BROWSE_EVENTS) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       product_id, product_name, category,
       count(*) FILTER (WHERE wm IS NULL OR ws + 300000000 > wm) AS stream_count, count(*) AS batch_count,
       count(*) FILTER (WHERE wm IS NOT NULL AND ws + 300000000 <= wm) AS difference
FROM p GROUP BY ws, product_id, product_name, category
"""

STREAM_LATE_DATA_SQL = _batches_sql(_BROWSE_EVENTS) + """,
     d AS (SELECT batch_id, count(*) AS dropped_pairs, count(DISTINCT (partition, "offset")) AS late_events
           FROM p WHERE wm IS NOT NULL AND ws + 300000000 <= wm GROUP BY batch_id),
     i AS (SELECT bucket, count(*) AS input_rows, count(event_time) AS timed_rows FROM m GROUP BY bucket)
SELECT w.batch_id, make_timestamp(w.wm) AS watermark, i.input_rows, i.timed_rows,
       coalesce(d.dropped_pairs, 0) AS dropped_pairs, coalesce(d.late_events, 0) AS late_events
FROM w JOIN i USING (bucket) LEFT JOIN d USING (batch_id)
"""


def _published_sql(events: str, keys: list[str], count_col: str, back_minutes: int) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{x} NULLS LAST" for x in keys)
    return _batches_sql(events) + f""",
     s AS (SELECT make_timestamp((max(epoch_us(event_time)) // 60000000 - {back_minutes}) * 60000000) AS ws FROM m),
     pub AS (SELECT max(batch_id) AS batch_id, max(bucket) AS bucket FROM p
             WHERE wm IS NULL OR ws + 300000000 > wm)
SELECT {k}, count(*) AS {count_col}, s.ws AS window_start, s.ws + INTERVAL 5 MINUTE AS window_end,
       pub.batch_id, make_timestamp({_ORIGIN_US} + (pub.bucket + 1) * 10000000) AS process_time
FROM m, s, pub
WHERE m.event_time >= s.ws AND m.event_time < s.ws + INTERVAL 5 MINUTE
GROUP BY {k}, s.ws, pub.batch_id, pub.bucket
ORDER BY {count_col} DESC, {order}
LIMIT 10
"""


TRENDING_PRODUCTS_STREAM_SQL = _published_sql(_BROWSE_EVENTS, PRODUCT_KEYS, "view_count", 0)
TRENDING_KEYWORDS_STREAM_SQL = _published_sql(_SEARCH_EVENTS, ["keyword"], "search_count", 0)
TRAILING_PRODUCTS_STREAM_SQL = _published_sql(_BROWSE_EVENTS, PRODUCT_KEYS, "view_count", 4)
TRAILING_KEYWORDS_STREAM_SQL = _published_sql(_SEARCH_EVENTS, ["keyword"], "search_count", 4)

def _board_history_sql(events: str, keys: list[str], count_col: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{x} NULLS LAST" for x in keys)
    return _batches_sql(events) + f""",
     s AS (SELECT batch_id, (seen // 60000000) * 60000000 AS ws
           FROM (SELECT batch_id, mx, max(mx) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS seen FROM w)
           WHERE mx IS NOT NULL),
     e AS (SELECT m.*, w.batch_id AS eb FROM m JOIN w USING (bucket) WHERE m.event_time IS NOT NULL)
SELECT s.batch_id,
       row_number() OVER (PARTITION BY s.batch_id ORDER BY count(*) DESC, {order}) AS rank,
       make_timestamp(s.ws) AS window_start, make_timestamp(s.ws + 300000000) AS window_end,
       {k}, count(*) AS {count_col}
FROM s JOIN e ON e.eb <= s.batch_id AND epoch_us(e.event_time) >= s.ws AND epoch_us(e.event_time) < s.ws + 300000000
GROUP BY s.batch_id, s.ws, {k}
QUALIFY rank <= 10
"""


LEADERBOARD_HISTORY_SQL = _board_history_sql(_BROWSE_EVENTS, PRODUCT_KEYS, "view_count")
KEYWORD_LEADERBOARD_HISTORY_SQL = _board_history_sql(_SEARCH_EVENTS, ["keyword"], "search_count")
