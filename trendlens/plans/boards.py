"""Reports over the leaderboard rows streaming runs published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.operators.boards import (
    ITEM_COLS,
    SNAPSHOT_KEY,
    board_items,
    latest_snapshots,
    latest_updates,
    rank_changes,
    ranked_snapshots,
    shown_periods,
)
from trendlens.schemas import BOARD_ROWS
from trendlens.session import materialize, run_folder, use_utc
from trendlens.sources.logs import read_published, upsert_partitioned
from trendlens.sources.tables import table_path
from trendlens.streaming.stores import BoardHistory


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return board_items(read_published(spark, table_path(data_dir, "board_rows"), BOARD_ROWS))


def dashboard_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """What a dashboard shows: each run's latest published board, re-ranked, top ``n``."""
    ranked = ranked_snapshots(latest_snapshots(_items(spark, data_dir)))
    return ranked.where(F.col("rank") <= n).select(
        "run_id", "board", "rank", "batch_id", "process_time", "window_start", "window_end",
        *ITEM_COLS, "item_count")


def board_current_counts(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Current count per (run, board, window, item): its latest publication wins.

    The published rows are merged into a state table keyed by run, window and
    item (partitioned by groups of runs): each key keeps only its latest update,
    so a newer publication replaces the older count and only the groups touched
    are rewritten.  The state is read back as current counts.
    """
    items = _items(spark, data_dir)
    path = state_path or run_folder(spark, "board-state")
    schema = StructType(items.schema.fields)
    state = upsert_partitioned(spark, items, path, "run_id", latest_updates, schema)
    return state.select("run_id", "board", "window_start", "window_end", *ITEM_COLS,
                        F.col("item_count").alias("current_count"), F.col("batch_id").alias("last_batch_id"))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published row's rank against the same item's rank in the run's previous board."""
    ranked = materialize(ranked_snapshots(_items(spark, data_dir)))
    return rank_changes(ranked.drop("rank"), ranked).select(
        "run_id", "board", "batch_id", "process_time", "rank", *ITEM_COLS, "item_count",
        "previous_rank", "rank_change")


def board_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaderboard that was ever on show, with the time it went on show and the time it was replaced.

    The boards are kept in a history of complete publications, from which the
    timeline is read.
    """
    history = BoardHistory(spark, run_folder(spark, "board-history"))
    history.publish(_items(spark, data_dir))
    items = history.read()
    periods = shown_periods(items.select(*SNAPSHOT_KEY).distinct())
    return ranked_snapshots(items.join(periods, SNAPSHOT_KEY)).select(
        "run_id", "board", "batch_id", "shown_from", "shown_until", "rank", "window_start", "window_end",
        *ITEM_COLS, "item_count")


# Reference SQL (DuckDB) for the jobs above.

_ITEMS = """
SELECT DISTINCT run_id, board, batch_id, process_time, "window"."start" AS window_start,
       "window"."end" AS window_end,
       CASE WHEN board = 'products' THEN product_id END AS product_id,
       CASE WHEN board = 'products' THEN product_name END AS product_name,
       CASE WHEN board = 'products' THEN category END AS category,
       CASE WHEN board = 'keywords' THEN keyword END AS keyword,
       CASE WHEN board = 'products' THEN view_count WHEN board = 'keywords' THEN search_count END AS item_count
FROM board_rows
"""

_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, board, batch_id, process_time
                             ORDER BY item_count DESC, product_id NULLS LAST, product_name NULLS LAST,
                                      category NULLS LAST, keyword NULLS LAST) AS rank
FROM ({_ITEMS})
"""

DASHBOARD_LEADERBOARD_SQL = f"""
WITH r AS ({_RANKED}),
     k AS (SELECT run_id, board, max({{'b': batch_id, 'p': process_time}}) AS m FROM r GROUP BY ALL)
SELECT r.run_id, r.board, rank, batch_id, process_time, window_start, window_end,
       product_id, product_name, category, keyword, item_count
FROM r JOIN k ON r.run_id = k.run_id AND r.board = k.board AND r.batch_id = k.m.b AND r.process_time = k.m.p
WHERE rank <= 10
"""

BOARD_CURRENT_COUNTS_SQL = f"""
SELECT run_id, board, window_start, window_end, product_id, product_name, category, keyword,
       max({{'b': batch_id, 'p': process_time, 'c': item_count}}).c AS current_count,
       max({{'b': batch_id, 'p': process_time, 'c': item_count}}).b AS last_batch_id
FROM ({_ITEMS}) GROUP BY ALL
"""

RANK_MOVEMENT_SQL = f"""
WITH r AS ({_RANKED}),
     s AS (SELECT DISTINCT run_id, board, batch_id, process_time FROM r),
     p AS (SELECT *, lag(batch_id) OVER (PARTITION BY run_id, board ORDER BY batch_id, process_time) AS pb,
                     lag(process_time) OVER (PARTITION BY run_id, board ORDER BY batch_id, process_time) AS pp
           FROM s)
SELECT r.run_id, r.board, r.batch_id, r.process_time, r.rank, r.product_id, r.product_name, r.category,
       r.keyword, r.item_count, q.rank AS previous_rank, q.rank - r.rank AS rank_change
FROM r JOIN p USING (run_id, board, batch_id, process_time)
LEFT JOIN r q ON q.run_id = r.run_id AND q.board = r.board AND q.batch_id = p.pb AND q.process_time = p.pp
     AND q.product_id IS NOT DISTINCT FROM r.product_id AND q.product_name IS NOT DISTINCT FROM r.product_name
     AND q.category IS NOT DISTINCT FROM r.category AND q.keyword IS NOT DISTINCT FROM r.keyword
"""

BOARD_TIMELINE_SQL = f"""
WITH r AS ({_RANKED}),
     k AS (SELECT DISTINCT run_id, board, batch_id, process_time FROM r),
     s AS (SELECT * FROM k WHERE NOT EXISTS (
               SELECT 1 FROM k o WHERE o.run_id = k.run_id AND o.board = k.board AND o.batch_id > k.batch_id
                                   AND o.process_time <= k.process_time)),
     n AS (SELECT *, lead(process_time) OVER (PARTITION BY run_id, board ORDER BY process_time) AS shown_until FROM s)
SELECT run_id, board, batch_id, process_time AS shown_from, shown_until, rank, window_start, window_end,
       product_id, product_name, category, keyword, item_count
FROM r JOIN n USING (run_id, board, batch_id, process_time)
"""
