"""Operators over the logs the service's runs leave behind.

* Latency metrics log: one line per micro-batch of a streaming run; a restart
  replays batches and writes their lines again.
* Stage log: one row per stage attempt of a batch report run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import round_decimal_half_even

# Stages of a batch report run, in run order.
STAGES = ("load", "hot_products", "windowed_products", "hot_keywords", "category_stats")

METRIC_FIELDS = ("batch_num", "record_count", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms",
                 "throughput", "timestamp")

# Exact decimal form of stage times (they are written with at most 6 decimals).
EXACT_SECONDS = "decimal(38,6)"


def latest_metric_lines(metrics: DataFrame, key=("run_id", "batch_id")) -> DataFrame:
    """Keep one line per (run, batch): the latest write.

    Latest means greatest ``timestamp``, then ``batch_num``, then
    ``record_count``; exact repeats count once.  A struct max per key is a
    map-side-combined aggregate, so replays of a hot run never meet in one task.
    """
    latest = F.max(F.struct("timestamp", "batch_num", "record_count", "avg_latency_ms", "p95_latency_ms",
                            "p99_latency_ms", "throughput")).alias("_l")
    return (metrics.groupBy(*key).agg(latest)
                   .select(*key, *[F.col("_l").getField(f).alias(f) for f in METRIC_FIELDS]))


def _stage_time(stage: str) -> Column:
    ok = (F.col("stage") == stage) & (F.col("status") == "ok")
    return F.max(F.when(ok, F.struct("started_at", "elapsed_sec"))).getField("elapsed_sec")


def stage_times(stages: DataFrame) -> DataFrame:
    """One row per run: ``total_records`` and each stage's time (``<stage>_sec``).

    A stage's time is the ``elapsed_sec`` of its latest ``ok`` attempt; failed
    attempts are ignored.  ``complete`` is true when all five stages have a
    time, and ``total_sec`` is then their exact decimal sum.
    """
    per_run = stages.groupBy("run_id").agg(
        F.max("total_records").alias("total_records"),
        *[_stage_time(s).alias(f"{s}_sec") for s in STAGES])
    times = [F.col(f"{s}_sec") for s in STAGES]
    complete = F.lit(True)
    for t in times:
        complete = complete & t.isNotNull()
    exact_total = times[0].cast(EXACT_SECONDS)
    for t in times[1:]:
        exact_total = exact_total + t.cast(EXACT_SECONDS)
    return (per_run.withColumn("complete", complete)
                   .withColumn("total_sec", F.when(complete, exact_total)))


def run_report(stages: DataFrame) -> DataFrame:
    """One report row per batch run: records, five stage times, total time and records per second.

    Times are rounded half-even to 2 decimals and throughput to a whole number,
    each from unrounded values.
    """
    t = stage_times(stages)
    throughput = F.try_divide(F.col("total_records").cast("double"), F.col("total_sec").cast("double"))
    return t.select(
        "run_id", "total_records",
        *[round_decimal_half_even(F.col(f"{s}_sec")).alias(f"{s}_time_sec") for s in STAGES],
        F.bround(F.col("total_sec"), 2).cast("double").alias("total_time_sec"),
        F.when(F.col("total_sec") != 0, F.bround(throughput, 0)).cast("long").alias("throughput_per_sec"),
    )


def stage_shares(stages: DataFrame) -> DataFrame:
    """For every complete run, five rows: each stage's time and its share of the run's total."""
    t = stage_times(stages).where(F.col("complete"))
    total = sum((F.col(f"{s}_sec") for s in STAGES[1:]), F.col(f"{STAGES[0]}_sec"))
    long = t.withColumn("_total", total).unpivot(
        ["run_id", "_total"], [f"{s}_sec" for s in STAGES], "stage", "elapsed_sec")
    return long.select(
        "run_id",
        F.regexp_replace("stage", "_sec$", "").alias("stage"),
        "elapsed_sec",
        F.try_divide(F.col("elapsed_sec"), F.col("_total")).alias("share"),
    )
