"""Operators over published leaderboard rows.

A snapshot is everything one trigger published: the rows of one
``(run_id, board, batch_id, process_time)``; identical repeated rows count
once.  Product boards name an item by ``(product_id, product_name, category)``
and count ``view_count``; keyword boards name it by ``keyword`` and count
``search_count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import leaderboard_order
from trendlens.operators.sequence import ordinal_within, running_max_within
from trendlens.session import materialize

ITEM_COLS = ["product_id", "product_name", "category", "keyword"]
SNAPSHOT_KEY = ["run_id", "board", "batch_id", "process_time"]
PRODUCTS = "products"
KEYWORDS = "keywords"
#: Stretch of publication time, in microseconds, that one task handles.
STRETCH_US = 3600 * 1_000_000


def board_items(rows: DataFrame) -> DataFrame:
    """Distinct published rows with flat window columns, item columns and ``item_count``.

    Item columns of the other board kind are set to null.
    """
    b = F.col("board")
    is_p, is_k = b == PRODUCTS, b == KEYWORDS
    return rows.distinct().select(
        *SNAPSHOT_KEY,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.when(is_p, F.col("product_id")).alias("product_id"),
        F.when(is_p, F.col("product_name")).alias("product_name"),
        F.when(is_p, F.col("category")).alias("category"),
        F.when(is_k, F.col("keyword")).alias("keyword"),
        F.when(is_p, F.col("view_count")).when(is_k, F.col("search_count")).alias("item_count"),
    )


def ranked_snapshots(items: DataFrame) -> DataFrame:
    """Rank the rows of every snapshot 1, 2, 3: count desc, then item keys asc, nulls last.

    A snapshot is a single trigger's output (a handful of rows), so the
    per-snapshot window is always small.
    """
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(*leaderboard_order("item_count", ITEM_COLS))
    return items.withColumn("rank", F.row_number().over(w).cast("long"))


def latest_snapshots(items: DataFrame) -> DataFrame:
    """Rows of each (run, board)'s latest snapshot: greatest batch_id, then latest process_time.

    The latest key per (run, board) is a combined aggregate over snapshot keys;
    rows are then picked by an equi-join on the full snapshot key.
    """
    keys = items.select(*SNAPSHOT_KEY).distinct()
    latest = (keys.groupBy("run_id", "board")
                  .agg(F.max(F.struct("batch_id", "process_time")).alias("_k"))
                  .select("run_id", "board", F.col("_k.batch_id").alias("batch_id"),
                          F.col("_k.process_time").alias("process_time")))
    return items.join(latest, on=SNAPSHOT_KEY, how="left_semi")


def previous_snapshot_keys(items: DataFrame) -> DataFrame:
    """Each snapshot key with the key of the run and board's preceding snapshot.

    Snapshots are ordered by batch_id, then process_time.  The predecessor is
    the earlier publication of the same batch id when there is one (a
    re-published trigger), else the latest publication of the previous batch
    id.  Batch ids are numbered per (run, board) with the blocked ordinal, so a
    run with a third of all snapshots is still spread over many tasks; every
    other step works on groups of one batch id.
    """
    keys = items.select(*SNAPSHOT_KEY).distinct()
    same_batch = Window.partitionBy("run_id", "board", "batch_id").orderBy("process_time")
    keys = keys.withColumn("_same_prev", F.lag("process_time").over(same_batch))
    per_batch = keys.groupBy("run_id", "board", "batch_id").agg(F.max("process_time").alias("_latest"))
    numbered = ordinal_within(per_batch, ["run_id", "board"], "batch_id", "_ord")
    earlier = numbered.select("run_id", "board", (F.col("_ord") + 1).alias("_ord"),
                              F.col("batch_id").alias("_prev_batch"), F.col("_latest").alias("_prev_latest"))
    linked = (keys.join(numbered.select("run_id", "board", "batch_id", "_ord"), on=["run_id", "board", "batch_id"])
                  .join(earlier, on=["run_id", "board", "_ord"], how="left"))
    same = F.col("_same_prev").isNotNull()
    return linked.select(
        *SNAPSHOT_KEY,
        F.when(same, F.col("batch_id")).otherwise(F.col("_prev_batch")).alias("prev_batch_id"),
        F.when(same, F.col("_same_prev")).otherwise(F.col("_prev_latest")).alias("prev_process_time"))


def rank_changes(items: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Every snapshot row with the same item's rank in the preceding snapshot and the change.

    ``ranked`` may pass ``ranked_snapshots(items)`` already materialized; it is
    read twice (current and preceding snapshots).
    """
    ranked = ranked if ranked is not None else ranked_snapshots(items)
    with_prev = ranked.join(previous_snapshot_keys(ranked.drop("rank")), on=SNAPSHOT_KEY, how="inner")
    prev = ranked.select(
        "run_id", "board",
        F.col("batch_id").alias("prev_batch_id"),
        F.col("process_time").alias("prev_process_time"),
        *[F.col(c).alias(f"prev_{c}") for c in ITEM_COLS],
        F.col("rank").alias("previous_rank"))
    cond = [with_prev["run_id"] == prev["run_id"], with_prev["board"] == prev["board"],
            with_prev["prev_batch_id"] == prev["prev_batch_id"],
            with_prev["prev_process_time"] == prev["prev_process_time"]]
    cond += [with_prev[c].eqNullSafe(prev[f"prev_{c}"]) for c in ITEM_COLS]
    joined = with_prev.join(prev, on=cond, how="left")
    return joined.select(
        with_prev["run_id"], with_prev["board"], with_prev["batch_id"], with_prev["process_time"],
        with_prev["rank"], *[with_prev[c] for c in ITEM_COLS], with_prev["item_count"],
        prev["previous_rank"],
        (prev["previous_rank"] - with_prev["rank"]).alias("rank_change"))


ITEM_KEY = ["run_id", "board", "window_start", "window_end", *ITEM_COLS]


def latest_updates(items: DataFrame) -> DataFrame:
    """Per (run, board, window, item), its latest published row (greatest batch_id, then process_time).

    Input and output have the same columns, so merged state can be merged again
    with newer updates.
    """
    latest = F.max(F.struct("batch_id", "process_time", "item_count")).alias("_l")
    return (items.groupBy(*ITEM_KEY).agg(latest)
                 .select("run_id", "board", F.col("_l.batch_id").alias("batch_id"),
                         F.col("_l.process_time").alias("process_time"), "window_start", "window_end",
                         *ITEM_COLS, F.col("_l.item_count").alias("item_count")))


def current_counts(items: DataFrame) -> DataFrame:
    """Per (run, board, window, item): the count of its latest publication and that batch id."""
    return latest_updates(items).select(
        *ITEM_KEY, F.col("item_count").alias("current_count"), F.col("batch_id").alias("last_batch_id"))


def shown_periods(snapshots: DataFrame) -> DataFrame:
    """When each snapshot of ``snapshots`` (distinct snapshot keys) was on show, for those that ever were.

    A snapshot goes on show when it is published, unless one of a greater batch
    was published by then, and stays until the next one does: ``shown_from`` and
    ``shown_until``, null for a (run, board)'s last.
    """
    board = ["run_id", "board"]
    moments = (snapshots.groupBy(*board, "process_time").agg(F.max("batch_id").alias("batch_id"))
               .withColumn("_at", F.unix_micros("process_time")))
    shown = running_max_within(moments, board, "_at", "batch_id", "_newest", STRETCH_US).where("batch_id = _newest")
    numbered = materialize(ordinal_within(shown, board, "_at", "_number", STRETCH_US)
                           .select(*board, "batch_id", "process_time", "_number"))
    following = numbered.select(*board, (F.col("_number") - 1).alias("_number"), F.col("process_time").alias("shown_until"))
    return (numbered.join(following, [*board, "_number"], "left")
            .select(*SNAPSHOT_KEY, F.col("process_time").alias("shown_from"), "shown_until"))
