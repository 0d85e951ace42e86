"""Latency and throughput of micro-batches: exact and sketched percentiles, rounded as logged.

Exact figures are computed from a latency histogram - counts per (group,
latency) - which a map-side-combined aggregate builds in one pass.  Record
counts, means and percentiles all follow from it, so raw rows are read once
and no group's raw values ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import div_round_half_even
from trendlens.operators.sequence import running_sum_within


def latency_ms(clock_us: Column, sent: Column) -> Column:
    """Milliseconds from a send time to a clock (epoch micros), exact to the microsecond."""
    return (clock_us - F.unix_micros(sent)) / F.lit(1000)


def _micros(latency: Column) -> Column:
    return F.round(latency * 1000).cast("long")


def latency_figures(latencies: DataFrame, interval_sec: int = 10, latency_col: str = "latency_ms") -> DataFrame:
    """One metrics line over all latencies in a single aggregate, rounded as logged.

    Mean and percentiles are over positive latencies, null where there are none.
    """
    positive = F.when(F.col(latency_col) > 0, F.col(latency_col))
    disc = "percentile_disc({}) WITHIN GROUP (ORDER BY _p)"
    totals = latencies.select(positive.alias("_p")).agg(
        F.count(F.lit(1)).alias("record_count"), F.count("_p").alias("_n"), F.sum(_micros(F.col("_p"))).alias("_sum"),
        *(F.expr(disc.format(p / 100)).alias(f"_p{p}") for p in (95, 99)))
    return totals.select(
        "record_count", div_round_half_even(F.col("_sum"), F.col("_n") * 1000, 2).alias("avg_latency_ms"),
        *(F.bround(f"_p{p}", 2).alias(f"p{p}_latency_ms") for p in (95, 99)),
        div_round_half_even(F.col("record_count"), interval_sec, 0).cast("long").alias("throughput"))


def latency_histogram(latencies: DataFrame, group_cols: list[str], latency_col: str = "latency_ms") -> DataFrame:
    """Records per (group, latency); null latencies form their own row."""
    return latencies.groupBy(*group_cols, latency_col).agg(F.count(F.lit(1)).alias("records"))


def histogram_percentiles(hist: DataFrame, group_cols: list[str], latency_col: str = "latency_ms",
                          percents=(95, 99)) -> DataFrame:
    """Per group, the smallest positive latency with at least p% of positive latencies at or below it.

    Running counts over the histogram come from ``running_sum_within``.  Result
    columns are ``p<p>``.
    """
    keyed = hist if group_cols else hist.withColumn("_all", F.lit(0))
    groups = group_cols or ["_all"]
    pos = keyed.where(F.col(latency_col) > 0)
    cum = running_sum_within(pos, groups, latency_col, "records", "_cum")
    totals = pos.groupBy(*groups).agg(F.sum("records").alias("_tot"))
    joined = cum.join(totals if group_cols else F.broadcast(totals), on=groups)
    picks = [F.bround(F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, F.col(latency_col))).cast("double"), 2).alias(f"p{p}")
             for p in percents]
    out = joined.groupBy(*groups).agg(*picks)
    return out if group_cols else out.drop("_all")


def histogram_figures(hist: DataFrame, group_cols: list[str], latency_col: str = "latency_ms",
                      interval_sec: int = 10) -> DataFrame:
    """Per group: record count, positive count, mean positive latency and throughput.

    ``record_count`` counts every record (also null or non-positive latency);
    the mean is over positive latencies, rounded half-even to 2 decimals from the
    exact ratio; throughput is ``record_count / interval_sec`` rounded
    half-even to a whole number.
    """
    lat = F.col(latency_col)
    pos = lat > 0
    agg = hist.groupBy(*group_cols).agg(
        F.sum("records").alias("record_count"),
        F.sum(F.when(pos, F.col("records")).otherwise(0)).alias("positive_count"),
        F.sum(F.when(pos, _micros(lat) * F.col("records"))).alias("_pos_sum"))
    return (agg.withColumn("avg_latency_ms", div_round_half_even(F.col("_pos_sum"), F.col("positive_count") * 1000, 2))
               .withColumn("throughput", div_round_half_even(F.col("record_count"), interval_sec, 0).cast("long"))
               .drop("_pos_sum"))


def exact_percentiles(values: DataFrame, group_cols: list[str], value_col: str, percents=(95, 99)) -> DataFrame:
    """Per group, exact percentiles of the positive values (see ``histogram_percentiles``)."""
    return histogram_percentiles(latency_histogram(values, group_cols, value_col), group_cols, value_col, percents)


def batch_figures(latencies: DataFrame, group_cols: list[str], latency_col: str = "latency_ms",
                  interval_sec: int = 10) -> DataFrame:
    """Per group figures from raw latencies (see ``histogram_figures``)."""
    return histogram_figures(latency_histogram(latencies, group_cols, latency_col), group_cols, latency_col,
                             interval_sec)


def sketched_percentiles(latencies: DataFrame, group_cols: list[str], latency_col: str = "latency_ms",
                         accuracy: int = 10_000) -> DataFrame:
    """Per group, P95 and P99 of positive latencies from one quantile sketch.

    The sketch's rank error is at most ``1 / accuracy`` of the group's count.
    Every group is returned, also those without a positive latency (null
    percentiles, ``positive_count`` 0), so callers can number groups from the
    same pass.
    """
    lat = F.col(latency_col)
    q = F.percentile_approx(F.when(lat > 0, lat), [0.95, 0.99], accuracy)
    return (latencies.groupBy(*group_cols)
                     .agg(F.count(F.when(lat > 0, 1)).alias("positive_count"), q.alias("_q"))
                     .select(*group_cols, "positive_count",
                             F.col("_q")[0].cast("double").alias("p95_latency_ms"),
                             F.col("_q")[1].cast("double").alias("p99_latency_ms")))
