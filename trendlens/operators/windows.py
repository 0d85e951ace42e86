"""Event-time windows: sliding and tumbling counts, and (event, window) assignment.

Windows are aligned to the epoch: a window of ``size`` sliding by ``slide``
starts at every multiple of ``slide`` and holds times ``start <= t < start + size``.
Results carry flat ``window_start`` / ``window_end`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import duration_micros, epoch_micros, from_epoch_micros


def _keys(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def window_start_offsets(size_us: int, slide_us: int) -> int:
    """How many sliding windows can hold one instant."""
    return -(-size_us // slide_us)


def assign_windows(df: DataFrame, time_col: str, size: str = "5 minutes", slide: str = "1 minute",
                   start_col: str = "window_start_us") -> DataFrame:
    """One row per (row, window holding its time), with the window start in epoch micros.

    Rows with a null time fall in no window.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    n = window_start_offsets(size_us, slide_us)
    t = epoch_micros(time_col)
    last = t - F.pmod(t, F.lit(slide_us))
    starts = F.array(*[last - F.lit(i * slide_us) for i in range(n)])
    out = df.where(F.col(time_col).isNotNull()).withColumn(start_col, F.explode(starts))
    if size_us % slide_us:
        out = out.where(F.col(start_col) + F.lit(size_us) > epoch_micros(time_col))
    return out


def window_columns(start_us: Column, size: str) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps for a start in epoch micros."""
    size_us = duration_micros(size)
    return [from_epoch_micros(start_us).alias("window_start"),
            from_epoch_micros(start_us + F.lit(size_us)).alias("window_end")]


def sliding_counts(df: DataFrame, time_col: str, keys, size: str = "5 minutes", slide: str = "1 minute",
                   count_col: str = "count") -> DataFrame:
    """Rows per (window, keys) over sliding windows; null times fall in none.

    When ``slide`` divides ``size`` the rows are first counted per slide-long
    pane and keys (one pass over the raw rows, map-side combined), and only the
    much smaller pane counts are fanned out to the ``size/slide`` windows each
    pane belongs to and summed.  This hashes every raw row once instead of once
    per window.  Otherwise each row is assigned to its windows directly.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    keys = _keys(keys)
    key_names = [df.select(k).columns[0] for k in keys]
    if size_us % slide_us == 0:
        n = size_us // slide_us
        t = epoch_micros(time_col)
        # Rows without a time form one null pane that is dropped only after the windows are
        # fanned out: a filter any earlier would be pushed below the count and parse every
        # row's time twice.
        panes = (df.groupBy((t - F.pmod(t, F.lit(slide_us))).alias("_pane"), *keys)
                   .agg(F.count(F.lit(1)).alias("_n")))
        if n == 1:
            counted = (panes.withColumnRenamed("_pane", "_ws").withColumnRenamed("_n", count_col)
                            .where(F.col("_ws").isNotNull()))
        else:
            starts = F.array(*[F.col("_pane") - F.lit(i * slide_us) for i in range(n)])
            counted = (panes.select(*key_names, "_n", F.explode(starts).alias("_ws"))
                            .where(F.col("_ws").isNotNull())
                            .groupBy("_ws", *key_names)
                            .agg(F.sum("_n").alias(count_col)))
    else:
        counted = (assign_windows(df, time_col, size, slide, "_ws")
                   .groupBy("_ws", *keys).agg(F.count(F.lit(1)).alias(count_col)))
    return counted.select(*window_columns(F.col("_ws"), size), *key_names, count_col)


def tumbling_counts(df: DataFrame, time_col: str, keys, size: str = "5 minutes",
                    count_col: str = "count") -> DataFrame:
    """Rows per (non-overlapping window, keys); each timed row lies in exactly one window."""
    return sliding_counts(df, time_col, keys, size, size, count_col)
