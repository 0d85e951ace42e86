"""Reports over the latency metrics log of streaming runs and the stage log of batch runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.runlogs import latest_metric_lines, run_report, stage_shares, stage_times
from trendlens.operators.sequence import ordinal_within
from trendlens.plans.common import load
from trendlens.schemas import BATCH_METRICS
from trendlens.session import run_folder
from trendlens.sources.logs import upsert_partitioned


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_metric_lines(load(spark, data_dir, "batch_metrics"))


def metrics_log_dedup(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Upsert the metrics log so each (run, micro-batch) keeps exactly one line, the latest write.

    The lines are merged into a log keyed by run and batch id (partitioned by
    groups of runs); a replayed batch replaces its earlier line instead of adding one.
    The log is read back as the result.
    """
    lines = load(spark, data_dir, "batch_metrics")
    path = log_path or run_folder(spark, "metrics-log")
    log = upsert_partitioned(spark, lines, path, "run_id", latest_metric_lines, BATCH_METRICS)
    return log.select(*BATCH_METRICS.fieldNames())


def exact_mean(c: str, scale: int = 6, divisor: int = 1) -> Column:
    """Mean of a column summed exactly as decimals (the logged figures have 2 decimals), divided
    once at the end, so the result does not depend on the order rows are added in."""
    total = F.sum(F.col(c).cast(f"decimal(38,{scale})")).cast("double")
    return total / (F.count(c) * F.lit(divisor))


def stream_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streaming run: batches, records, unweighted means of avg/P95/P99 latency and throughput.

    ``mean_p95_ms`` is a mean of per-batch P95 values, not a percentile of the run.
    """
    return _metrics(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("record_count").alias("total_records"),
        exact_mean("avg_latency_ms").alias("mean_avg_latency_ms"),
        exact_mean("p95_latency_ms").alias("mean_p95_ms"),
        exact_mean("p99_latency_ms").alias("mean_p99_ms"),
        exact_mean("throughput", 0).alias("mean_throughput"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run latency and throughput series in batch order, with the run's mean throughput."""
    lines = _metrics(spark, data_dir)
    ordered = ordinal_within(lines, ["run_id"], "batch_id", "batch_order")
    means = lines.groupBy("run_id").agg(F.avg("throughput").alias("mean_throughput"))
    return ordered.join(means, on="run_id").select(
        "run_id", "batch_id", "batch_order", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms",
        "throughput", "mean_throughput")


def batch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per batch run: records, five stage times, total time and records per second."""
    return run_report(load(spark, data_dir, "run_stages"))


def stage_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage's time and share of the total, for every complete batch run."""
    return stage_shares(load(spark, data_dir, "run_stages"))


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming versus batch processing: runs, typical latency in seconds and throughput."""
    stream = _metrics(spark, data_dir).agg(
        F.count_distinct("run_id").alias("runs"),
        exact_mean("avg_latency_ms", divisor=1000).alias("latency_sec"),
        exact_mean("throughput", 0).alias("throughput"))
    complete = stage_times(load(spark, data_dir, "run_stages")).where(F.col("complete"))
    rated = complete.withColumn(
        "_rate", F.try_divide(F.col("total_records").cast("double"), F.col("total_sec").cast("double")))
    batch = rated.agg(
        F.count(F.lit(1)).alias("runs"),
        exact_mean("total_sec").alias("latency_sec"),
        exact_mean("_rate", 10).alias("throughput"))
    return (stream.select(F.lit("stream").alias("mode"), "*")
                  .unionByName(batch.select(F.lit("batch").alias("mode"), "*")))


# Reference SQL (DuckDB) for the jobs above.

_LATEST_LINES = """
SELECT run_id, batch_id, l.batch_num AS batch_num, l.record_count AS record_count,
       l.avg_latency_ms AS avg_latency_ms, l.p95_latency_ms AS p95_latency_ms, l.p99_latency_ms AS p99_latency_ms,
       l.throughput AS throughput, l."timestamp" AS "timestamp"
FROM (SELECT run_id, batch_id,
             max({'timestamp': "timestamp", 'batch_num': batch_num, 'record_count': record_count,
                  'avg_latency_ms': avg_latency_ms, 'p95_latency_ms': p95_latency_ms,
                  'p99_latency_ms': p99_latency_ms, 'throughput': throughput}) AS l
      FROM batch_metrics GROUP BY run_id, batch_id)
"""

METRICS_LOG_DEDUP_SQL = f"SELECT * FROM ({_LATEST_LINES})"

STREAM_RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS batches, sum(record_count) AS total_records,
       sum(avg_latency_ms::DECIMAL(38,6))::DOUBLE / count(avg_latency_ms) AS mean_avg_latency_ms,
       sum(p95_latency_ms::DECIMAL(38,6))::DOUBLE / count(p95_latency_ms) AS mean_p95_ms,
       sum(p99_latency_ms::DECIMAL(38,6))::DOUBLE / count(p99_latency_ms) AS mean_p99_ms,
       sum(throughput::DECIMAL(38,0))::DOUBLE / count(throughput) AS mean_throughput,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({_LATEST_LINES}) GROUP BY run_id
"""

LATENCY_TREND_SQL = f"""
SELECT run_id, batch_id, row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS batch_order,
       avg_latency_ms, p95_latency_ms, p99_latency_ms, throughput,
       avg(throughput) OVER (PARTITION BY run_id) AS mean_throughput
FROM ({_LATEST_LINES})
"""

_STAGE_TIMES = """
SELECT run_id, max(total_records) AS total_records,
       max({'s': started_at, 'e': elapsed_sec}) FILTER (WHERE stage = 'load' AND status = 'ok').e AS load_sec,
       max({'s': started_at, 'e': elapsed_sec}) FILTER (WHERE stage = 'hot_products' AND status = 'ok').e
           AS hot_products_sec,
       max({'s': started_at, 'e': elapsed_sec}) FILTER (WHERE stage = 'windowed_products' AND status = 'ok').e
           AS windowed_products_sec,
       max({'s': started_at, 'e': elapsed_sec}) FILTER (WHERE stage = 'hot_keywords' AND status = 'ok').e
           AS hot_keywords_sec,
       max({'s': started_at, 'e': elapsed_sec}) FILTER (WHERE stage = 'category_stats' AND status = 'ok').e
           AS category_stats_sec
FROM run_stages GROUP BY run_id
"""

_STAGE_TOTALS = f"""
SELECT *, CASE WHEN load_sec IS NOT NULL AND hot_products_sec IS NOT NULL AND windowed_products_sec IS NOT NULL
                    AND hot_keywords_sec IS NOT NULL AND category_stats_sec IS NOT NULL
               THEN load_sec::DECIMAL(38,6) + hot_products_sec::DECIMAL(38,6) + windowed_products_sec::DECIMAL(38,6)
                    + hot_keywords_sec::DECIMAL(38,6) + category_stats_sec::DECIMAL(38,6) END AS total_sec
FROM ({_STAGE_TIMES})
"""

BATCH_RUN_REPORT_SQL = f"""
SELECT run_id, total_records,
       round_even(load_sec::DECIMAL(38,6), 2)::DOUBLE AS load_time_sec,
       round_even(hot_products_sec::DECIMAL(38,6), 2)::DOUBLE AS hot_products_time_sec,
       round_even(windowed_products_sec::DECIMAL(38,6), 2)::DOUBLE AS windowed_products_time_sec,
       round_even(hot_keywords_sec::DECIMAL(38,6), 2)::DOUBLE AS hot_keywords_time_sec,
       round_even(category_stats_sec::DECIMAL(38,6), 2)::DOUBLE AS category_stats_time_sec,
       round_even(total_sec, 2)::DOUBLE AS total_time_sec,
       CASE WHEN total_sec <> 0 THEN round_even(total_records::DOUBLE / total_sec::DOUBLE, 0)::BIGINT END
           AS throughput_per_sec
FROM ({_STAGE_TOTALS})
"""

STAGE_TIME_SHARE_SQL = f"""
WITH t AS (SELECT * FROM ({_STAGE_TOTALS}) WHERE total_sec IS NOT NULL),
     u AS (UNPIVOT (SELECT run_id, load_sec AS load, hot_products_sec AS hot_products,
                           windowed_products_sec AS windowed_products, hot_keywords_sec AS hot_keywords,
                           category_stats_sec AS category_stats,
                           load_sec + hot_products_sec + windowed_products_sec + hot_keywords_sec
                           + category_stats_sec AS total FROM t)
           ON load, hot_products, windowed_products, hot_keywords, category_stats
           INTO NAME stage VALUE elapsed_sec)
SELECT run_id, stage, elapsed_sec, elapsed_sec / total AS share FROM u
"""

MODE_COMPARISON_SQL = f"""
SELECT 'stream' AS mode, count(DISTINCT run_id) AS runs,
       sum(avg_latency_ms::DECIMAL(38,6))::DOUBLE / (count(avg_latency_ms) * 1000) AS latency_sec,
       sum(throughput::DECIMAL(38,0))::DOUBLE / count(throughput) AS throughput
FROM ({_LATEST_LINES})
UNION ALL
SELECT 'batch', count(*), sum(total_sec)::DOUBLE / count(total_sec),
       sum(r::DECIMAL(38,10))::DOUBLE / count(r)
FROM (SELECT *, CASE WHEN total_sec <> 0 THEN total_records::DOUBLE / total_sec::DOUBLE END AS r
      FROM ({_STAGE_TOTALS}) WHERE total_sec IS NOT NULL)
"""
