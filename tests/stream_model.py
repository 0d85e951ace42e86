"""Exact batch evaluation of the streaming jobs' micro-batch semantics over a recorded topic.

Replaying hours of a topic through a live query costs one trigger per 10-second
interval, each with fixed scheduling and state-store overhead.  What the
stream computes, though, is a pure function of the recording and its
micro-batch boundaries (``replay``), so it can be evaluated as ordinary
distributed batch jobs:

* Batch ``b`` drops an (event, window) pair when the window ends at or before
  its watermark: the latest event time of batches up to ``b - 2`` minus the
  delay (Spark filters late rows with the watermark the previous batch ran
  with, which the batch before that produced).
* A group's final running total is the number of pairs that were kept.
* The running total of a group after batch ``b`` is the kept pairs of batches
  up to ``b``.

The raw messages are read once, into counts per (bucket, one-minute pane,
keys) with the pane's latest event time.  Windows are unions of panes, so every
later step - micro-batch numbering, watermarks, window fan-out, late-pair
counts, newest-window boards - works on that far smaller table, and Spark
reuses its exchange wherever the plan needs it again.  Per-batch tables have
one row per micro-batch (bounded by the recording's length, not its volume)
and are numbered and scanned with the blocked running operators, never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import duration_micros, epoch_micros
from trendlens.operators.sequence import running_within
from trendlens.streaming.replay import with_bucket

SIZE = "5 minutes"
SLIDE = "1 minute"
DELAY = "30 seconds"


def pane_counts(decoded: DataFrame, keys: list[str], slide: str = SLIDE) -> DataFrame:
    """Decoded messages (broker time in ``broker_ts``) -> rows per (bucket, pane, keys).

    ``pane_us`` is the slide-aligned start of the event time (null without a
    time); ``n`` counts messages and ``max_us`` is their latest event time.
    """
    slide_us = duration_micros(slide)
    t = epoch_micros("event_time")
    b = with_bucket(decoded, ts_col="broker_ts")
    return b.groupBy("bucket", "clock_us", (t - F.pmod(t, F.lit(slide_us))).alias("pane_us"), *keys).agg(
        F.count(F.lit(1)).alias("n"), F.max(t).alias("max_us"))


def watermarks(panes: DataFrame, delay: str = DELAY) -> DataFrame:
    """Per micro-batch: ``bucket, clock_us, batch_id``, its latest event time ``max_us``, the latest
    so far ``seen_us``, and the late-row watermark ``wm_us`` (null until a batch two or more
    before has an event time)."""
    per_bucket = (panes.groupBy("bucket", "clock_us").agg(F.max("max_us").alias("max_us"))
                       .withColumn("_one", F.lit(1).cast("long")))
    running = running_within(per_bucket, [], "bucket", [("_ordinal", "_one", "sum"), ("seen_us", "max_us", "max")])
    seen = running.withColumn("batch_id", F.col("_ordinal") - 1).drop("_one", "_ordinal")
    shifted = seen.select((F.col("batch_id") + 2).alias("batch_id"),
                          (F.col("seen_us") - F.lit(duration_micros(delay))).alias("wm_us"))
    return seen.join(shifted, on="batch_id", how="left")


def window_pairs(panes: DataFrame, keys: list[str], wms: DataFrame, size: str = SIZE,
                 slide: str = SLIDE) -> DataFrame:
    """(batch, window, keys) -> ``pairs`` (all event-window pairs) and ``kept`` (pairs the watermark let in)."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    n = size_us // slide_us
    starts = F.array(*[F.col("pane_us") - F.lit(i * slide_us) for i in range(n)])
    fanned = (panes.join(wms.select("bucket", "batch_id", "wm_us"), on="bucket")
                   .select("batch_id", *keys, "n", "wm_us", F.explode(starts).alias("window_start_us"))
                   .where(F.col("window_start_us").isNotNull()))
    keep = F.col("wm_us").isNull() | (F.col("window_start_us") + F.lit(size_us) > F.col("wm_us"))
    return (fanned.groupBy("batch_id", "window_start_us", *keys)
                  .agg(F.sum("n").alias("pairs"), F.sum(F.when(keep, F.col("n")).otherwise(0)).alias("kept")))


def final_counts(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per (window, keys): ``batch_count`` (every pair) and ``stream_count`` (kept pairs)."""
    return pairs.groupBy("window_start_us", *keys).agg(
        F.sum("pairs").alias("batch_count"), F.sum("kept").alias("stream_count"))


def late_profile(panes: DataFrame, wms: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Per micro-batch: watermark, input rows, timed rows, dropped (event, window) pairs and late events.

    An event's windows end at its pane end plus 0..n-1 slides; those ending at
    or before the watermark are dropped, so the count follows from the pane.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    n = size_us // slide_us
    first_end = F.col("pane_us") + F.lit(slide_us)
    reach = F.floor((F.col("wm_us") - first_end) / F.lit(slide_us)) + 1
    dropped = F.when(F.col("pane_us").isNull() | F.col("wm_us").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(reach, F.lit(0)), F.lit(n)))
    per_pane = (panes.join(wms.select("bucket", "batch_id", "wm_us"), on="bucket")
                     .withColumn("_dropped", dropped))
    return per_pane.groupBy("batch_id", "wm_us").agg(
        F.sum("n").alias("input_rows"),
        F.sum(F.when(F.col("pane_us").isNotNull(), F.col("n")).otherwise(0)).alias("timed_rows"),
        F.sum(F.col("n") * F.col("_dropped")).cast("long").alias("dropped_pairs"),
        F.sum(F.when(F.col("_dropped") > 0, F.col("n")).otherwise(0)).alias("late_events"))


def newest_window_counts(panes: DataFrame, keys: list[str], trailing: bool = False, size: str = SIZE,
                         slide: str = SLIDE) -> DataFrame:
    """Per keys, events in the newest window (greatest start) or, with ``trailing``, in the earliest
    window holding the newest event; with ``window_start_us``."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    newest = panes.select(F.max("max_us")).scalar()
    start = newest - F.pmod(newest, F.lit(slide_us))
    if trailing:
        start = start - F.lit(size_us - slide_us)
    inside = (F.col("pane_us") >= start) & (F.col("pane_us") < start + F.lit(size_us))
    return (panes.where(inside).groupBy(*keys).agg(F.sum("n").alias("count"))
                 .withColumn("window_start_us", start))
