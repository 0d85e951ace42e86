"""The batch trend report: four leaderboards over the event archive and a run report.

Reports (one row per position):

* ``top_products``         - the 10 (product_id, product_name, category) with most browse rows;
* ``peak_product_windows`` - the 20 busiest (sliding window, product_id, product_name) pairs;
* ``top_keywords``         - the 10 most searched keywords;
* ``category_views``       - every category with its browse rows.

The archive is scanned once (declared schema, only the needed columns) into
per-minute counts by (topic, minute, product, category, keyword), which also
give the record counts; rows
without a valid event time keep a null minute and still count in the
all-time reports.  That small table is checkpointed, and every report is
derived from it, so the raw rows are hashed and shuffled once.  Each report
is written as one JSON file replacing the previous one, and a run report
records record counts, five stage times, the total time and records per
second.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from trendlens.functions.times import duration_micros, epoch_micros, from_epoch_micros, parse_wire_time
from trendlens.operators.ranking import leaderboard_order, rank_all, top_n
from trendlens.plans.common import load, sliding_pairs_sql
from trendlens.schemas import BROWSE_TOPIC, SEARCH_TOPIC
from trendlens.session import materialize, run_folder
from trendlens.sources.snapshots import read_json_output, write_snapshot

REPORT = StructType([
    StructField("report", StringType()),
    StructField("position", LongType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("keyword", StringType()),
    StructField("event_count", LongType()),
])
REPORT_COLUMNS = REPORT.fieldNames()
SIZE_US = duration_micros("5 minutes")
SLIDE_US = duration_micros("1 minute")
PANE_KEYS = ["topic", "_pane", "product_id", "product_name", "category", "keyword"]


def minute_counts(archive: DataFrame) -> DataFrame:
    """Archive rows per (topic, minute pane, product, category, keyword); every topic is kept so
    the record counts come from the same table."""
    t = epoch_micros(parse_wire_time("timestamp"))
    return (archive.groupBy("topic", (t - F.pmod(t, F.lit(SLIDE_US))).alias("_pane"),
                            "product_id", "product_name", "category", "keyword")
                   .agg(F.count(F.lit(1)).alias("_n")))


def _shape(df: DataFrame, report: str) -> DataFrame:
    cols = []
    for c in REPORT_COLUMNS:
        if c == "report":
            cols.append(F.lit(report).alias("report"))
        elif c in df.columns:
            cols.append(F.col(c).cast(REPORT[c].dataType).alias(c))
        else:
            cols.append(F.lit(None).cast(REPORT[c].dataType).alias(c))
    return df.select(*cols)


def top_products_report(panes: DataFrame, n: int = 10) -> DataFrame:
    keys = ["product_id", "product_name", "category"]
    counts = (panes.where(F.col("topic") == BROWSE_TOPIC).groupBy(*keys)
                   .agg(F.sum("_n").alias("event_count")))
    return _shape(top_n(counts, leaderboard_order("event_count", keys), n, "position"), "top_products")


def peak_windows_report(panes: DataFrame, n: int = 20) -> DataFrame:
    keys = ["product_id", "product_name"]
    starts = F.array(*[F.col("_pane") - F.lit(i * SLIDE_US) for i in range(SIZE_US // SLIDE_US)])
    fanned = (panes.where((F.col("topic") == BROWSE_TOPIC) & F.col("_pane").isNotNull())
                   .groupBy("_pane", *keys).agg(F.sum("_n").alias("_n"))
                   .select(*keys, "_n", F.explode(starts).alias("_ws")))
    counts = fanned.groupBy("_ws", *keys).agg(F.sum("_n").alias("event_count"))
    counts = counts.select(from_epoch_micros(F.col("_ws")).alias("window_start"),
                           from_epoch_micros(F.col("_ws") + F.lit(SIZE_US)).alias("window_end"), *keys,
                           "event_count")
    order = leaderboard_order("event_count", keys, [F.col("window_start").asc()])
    return _shape(top_n(counts, order, n, "position"), "peak_product_windows")


def top_keywords_report(panes: DataFrame, n: int = 10) -> DataFrame:
    counts = (panes.where(F.col("topic") == SEARCH_TOPIC).groupBy("keyword")
                   .agg(F.sum("_n").alias("event_count")))
    return _shape(top_n(counts, leaderboard_order("event_count", ["keyword"]), n, "position"), "top_keywords")


def category_report(panes: DataFrame) -> DataFrame:
    counts = (panes.where(F.col("topic") == BROWSE_TOPIC).groupBy("category")
                   .agg(F.sum("_n").alias("event_count")))
    return _shape(rank_all(counts, leaderboard_order("event_count", ["category"]), "position"),
                  "category_views")


STAGES = (
    ("hot_products", top_products_report),
    ("windowed_products", peak_windows_report),
    ("hot_keywords", top_keywords_report),
    ("category_stats", category_report),
)


def run_batch_report(spark: SparkSession, archive: DataFrame, output_dir: str) -> tuple[DataFrame, dict]:
    """Run the four reports over ``archive`` into ``output_dir``; returns (report rows, run report)."""
    timings: dict[str, float] = {}
    start = time.perf_counter()
    panes = materialize(minute_counts(archive))
    topic = F.col("topic")
    totals = panes.agg(
        F.sum("_n").alias("total"),
        F.sum(F.when(topic == BROWSE_TOPIC, F.col("_n")).otherwise(0)).alias("browse"),
        F.sum(F.when(topic == SEARCH_TOPIC, F.col("_n")).otherwise(0)).alias("search")).first()
    timings["load"] = time.perf_counter() - start
    for stage, build in STAGES:
        t0 = time.perf_counter()
        write_snapshot(build(panes), os.path.join(output_dir, stage))
        timings[stage] = time.perf_counter() - t0
    total_time = sum(timings.values())
    run = {
        "total_records": totals["total"],
        "browse_records": totals["browse"],
        "search_records": totals["search"],
        **{f"{s}_time_sec": round(v, 2) for s, v in timings.items()},
        "total_time_sec": round(total_time, 2),
        "throughput_per_sec": round(totals["total"] / total_time) if total_time else None,
    }
    spark.createDataFrame([json.dumps(run)], StringType()).coalesce(1).write.mode("overwrite").text(
        os.path.join(output_dir, "run_report"))
    reports = [read_json_output(spark, os.path.join(output_dir, s), REPORT) for s, _ in STAGES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(*REPORT_COLUMNS), run


def batch_trend_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch trend report over the archive and return the four reports' rows."""
    out = output_dir or run_folder(spark, "batch-report")
    rows, _ = run_batch_report(spark, load(spark, data_dir, "event_archive"), out)
    return rows


# Reference SQL (DuckDB) for the report rows.

BATCH_TREND_REPORT_SQL = f"""
WITH b AS (SELECT * FROM event_archive WHERE topic = 'user_browse'),
     s AS (SELECT * FROM event_archive WHERE topic = 'user_search'),
     tp AS (SELECT product_id, product_name, category, count(*) AS event_count FROM b GROUP BY ALL),
     pw AS (SELECT window_start, window_end, product_id, product_name, count(*) AS event_count
            FROM ({sliding_pairs_sql(BROWSE_TOPIC)}) GROUP BY ALL),
     tk AS (SELECT keyword, count(*) AS event_count FROM s GROUP BY ALL),
     cv AS (SELECT category, count(*) AS event_count FROM b GROUP BY ALL)
SELECT * FROM (
  SELECT 'top_products' AS report,
         row_number() OVER (ORDER BY event_count DESC, product_id NULLS LAST, product_name NULLS LAST,
                            category NULLS LAST) AS position,
         NULL::TIMESTAMP AS window_start, NULL::TIMESTAMP AS window_end, product_id, product_name, category,
         NULL::VARCHAR AS keyword, event_count FROM tp QUALIFY position <= 10)
UNION ALL SELECT * FROM (
  SELECT 'peak_product_windows', row_number() OVER (ORDER BY event_count DESC, window_start,
                            product_id NULLS LAST, product_name NULLS LAST) AS position,
         window_start, window_end, product_id, product_name, NULL, NULL, event_count FROM pw QUALIFY position <= 20)
UNION ALL SELECT * FROM (
  SELECT 'top_keywords', row_number() OVER (ORDER BY event_count DESC, keyword NULLS LAST) AS position,
         NULL, NULL, NULL, NULL, NULL, keyword, event_count FROM tk QUALIFY position <= 10)
UNION ALL
SELECT 'category_views', row_number() OVER (ORDER BY event_count DESC, category NULLS LAST),
       NULL, NULL, NULL, NULL, category, NULL, event_count FROM cv
"""
