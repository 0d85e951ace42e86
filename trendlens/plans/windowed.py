"""Sliding- and tumbling-window counts and leaderboards over the event archive.

Event time is ``timestamp`` read as UTC when it has the wire shape
``yyyy-MM-dd'T'HH:mm:ss.SSS`` (1-3 fraction digits) and a real date; other
rows have no time and fall in no window.  Windows are 5 minutes long and start
every whole minute unless stated otherwise.  Nothing is dropped for lateness:
these are the batch counts a streaming job converges to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.times import duration_micros, epoch_micros, from_epoch_micros, parse_wire_time
from trendlens.operators.events import browse_rows, search_rows
from trendlens.operators.ranking import leaderboard_order, top_n, top_n_per_group
from trendlens.operators.shares import share_within
from trendlens.operators.windows import sliding_counts, tumbling_counts
from trendlens.plans.common import load, sliding_pairs_sql, timed_rows_sql
from trendlens.schemas import BROWSE_TOPIC, SEARCH_TOPIC

SIZE = "5 minutes"
SLIDE = "1 minute"
PRODUCT_KEYS = ["product_id", "product_name", "category"]


def _timed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_time", parse_wire_time("timestamp"))


def _browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed(browse_rows(load(spark, data_dir, "event_archive")))


def _search(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed(search_rows(load(spark, data_dir, "event_archive")))


def sliding_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse rows per (5-minute window sliding by 1 minute, product_id, product_name)."""
    return sliding_counts(_browse(spark, data_dir), "event_time", ["product_id", "product_name"],
                          SIZE, SLIDE, "view_count")


def sliding_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rows per (5-minute window sliding by 1 minute, keyword as written)."""
    return sliding_counts(_search(spark, data_dir), "event_time", ["keyword"], SIZE, SLIDE, "search_count")


def tumbling_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse rows per (non-overlapping 5-minute window, product_id, product_name, category)."""
    return tumbling_counts(_browse(spark, data_dir), "event_time", PRODUCT_KEYS, SIZE, "view_count")


def peak_product_windows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest (window, product_id, product_name) pairs over all sliding windows.

    A product may appear in several windows.  Ties go to the earlier window,
    then to the smaller keys.
    """
    counts = sliding_counts(_browse(spark, data_dir), "event_time", ["product_id", "product_name"],
                            SIZE, SLIDE, "view_count")
    order = leaderboard_order("view_count", ["product_id", "product_name"], [F.col("window_start").asc()])
    return top_n(counts, order, n).select("rank", "window_start", "window_end", "product_id", "product_name",
                                          "view_count")


def window_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most browsed products of every 5-minute window sliding by 1 minute."""
    counts = sliding_counts(_browse(spark, data_dir), "event_time", PRODUCT_KEYS, SIZE, SLIDE, "view_count")
    ranked = top_n_per_group(counts, ["window_start"], leaderboard_order("view_count", PRODUCT_KEYS), n)
    return ranked.select("window_start", "window_end", "rank", *PRODUCT_KEYS, "view_count")


def window_top_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords of every 5-minute window sliding by 1 minute."""
    counts = sliding_counts(_search(spark, data_dir), "event_time", ["keyword"], SIZE, SLIDE, "search_count")
    ranked = top_n_per_group(counts, ["window_start"], leaderboard_order("search_count", ["keyword"]), n)
    return ranked.select("window_start", "window_end", "rank", "keyword", "search_count")


def window_top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Category leaderboard (top ``n``) of every sliding window."""
    counts = sliding_counts(_browse(spark, data_dir), "event_time", ["category"], SIZE, SLIDE, "view_count")
    ranked = top_n_per_group(counts, ["window_start"], leaderboard_order("view_count", ["category"]), n)
    return ranked.select("window_start", "window_end", "rank", "category", "view_count")


def window_top_keywords_by_platform(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords per sliding window and platform (as written)."""
    counts = sliding_counts(_search(spark, data_dir), "event_time", ["platform", "keyword"], SIZE, SLIDE,
                            "search_count")
    ranked = top_n_per_group(counts, ["window_start", "platform"],
                             leaderboard_order("search_count", ["keyword"]), n)
    return ranked.select("window_start", "window_end", "platform", "rank", "keyword", "search_count")


def keyword_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rows per (sliding window, keyword, platform) and each platform's share of
    the keyword's window total."""
    counts = sliding_counts(_search(spark, data_dir), "event_time", ["keyword", "platform"], SIZE, SLIDE,
                            "search_count")
    return share_within(counts, "search_count", ["window_start", "keyword"])


def rising_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per sliding window, the ``n`` products whose browse count grew most over the window one
    slide earlier - the fastest risers, not merely the biggest.  Products that did not grow are left out.

    A product absent from the earlier window counts 0 there.  Ties go to the
    higher current count, then to the smaller keys.  The earlier window is found
    by an equi-join of the window counts on (start - slide, keys), so both sides
    are already aggregated.
    """
    counts = sliding_counts(_browse(spark, data_dir), "event_time", PRODUCT_KEYS, SIZE, SLIDE, "view_count")
    slide_us = duration_micros(SLIDE)
    now = counts.withColumn("_ws", epoch_micros("window_start"))
    before = counts.select((epoch_micros("window_start") + F.lit(slide_us)).alias("_ws"),
                           *[F.col(k).alias(f"_prev_{k}") for k in PRODUCT_KEYS],
                           F.col("view_count").alias("previous_count"))
    cond = [now["_ws"] == before["_ws"]] + [now[k].eqNullSafe(before[f"_prev_{k}"]) for k in PRODUCT_KEYS]
    joined = now.join(before, on=cond, how="left").select(
        "window_start", "window_end", *PRODUCT_KEYS, "view_count",
        F.coalesce(F.col("previous_count"), F.lit(0)).alias("previous_count"))
    growth = joined.withColumn("growth", F.col("view_count") - F.col("previous_count")).where("growth > 0")
    order = [F.col("growth").desc(), F.col("view_count").desc()] + [F.col(k).asc_nulls_last() for k in PRODUCT_KEYS]
    ranked = top_n_per_group(growth, ["window_start"], order, n)
    return ranked.select("window_start", "window_end", "rank", *PRODUCT_KEYS, "view_count", "previous_count",
                         "growth")


def newest_window_board(rows: DataFrame, keys: list[str], count_col: str, n: int = 10,
                        trailing: bool = False, size: str = SIZE, slide: str = SLIDE,
                        text_col: str = "timestamp") -> DataFrame:
    """Top ``n`` keys of the newest sliding window of timed rows.

    The newest window has the greatest start, so it holds under one slide of
    events.  With ``trailing`` the window starts ``size - slide`` earlier: the
    earliest window holding the newest event, covering nearly a full ``size``.

    The newest time is found first (one scalar).  The window is then also
    stated as a range on the wire-time text, a literal predicate Parquet can
    check against row-group statistics, so a time-ordered archive is read only
    where the window lies; the exact filter on the parsed time still decides.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    timed = rows.where(F.col("event_time").isNotNull())
    newest = timed.select(epoch_micros(F.max("event_time"))).first()[0]
    if newest is None:
        empty = rows.sparkSession.createDataFrame([], timed.select(*keys).schema)
        start_us = 0
        counts = empty.withColumn(count_col, F.lit(0).cast("long")).limit(0)
    else:
        start_us = newest - newest % slide_us - (size_us - slide_us if trailing else 0)
        lo = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=start_us)
        fmt = "%Y-%m-%dT%H:%M:%S"
        text = F.col(text_col)
        t = epoch_micros("event_time")
        near = text >= F.lit(lo.strftime(fmt))
        size = dt.timedelta(microseconds=size_us)
        if lo < dt.datetime.max.replace(tzinfo=dt.timezone.utc) - size:  # else no later text exists
            near &= text < F.lit((lo + size).strftime(fmt))
        counts = (timed.where(near)
                       .where((t >= F.lit(start_us)) & (t < F.lit(start_us + size_us)))
                       .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)))
    board = top_n(counts, leaderboard_order(count_col, keys), n)
    return board.select("rank", from_epoch_micros(F.lit(start_us)).alias("window_start"),
                        from_epoch_micros(F.lit(start_us + size_us)).alias("window_end"), *keys, count_col)


def latest_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top products of the newest sliding window in the archive, ranking all its products."""
    return newest_window_board(_browse(spark, data_dir), PRODUCT_KEYS, "view_count", n)


def latest_top_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top keywords of the newest sliding window in the archive, ranking all its keywords."""
    return newest_window_board(_search(spark, data_dir), ["keyword"], "search_count", n)


def trailing_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top products of the full trailing five minutes (earliest window holding the newest event)."""
    return newest_window_board(_browse(spark, data_dir), PRODUCT_KEYS, "view_count", n, trailing=True)


def trailing_top_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top keywords of the full trailing five minutes (earliest window holding the newest event)."""
    return newest_window_board(_search(spark, data_dir), ["keyword"], "search_count", n, trailing=True)


# Reference SQL (DuckDB) for the jobs above.

_BROWSE_PAIRS = sliding_pairs_sql(BROWSE_TOPIC)
_SEARCH_PAIRS = sliding_pairs_sql(SEARCH_TOPIC)

SLIDING_PRODUCT_COUNTS_SQL = f"""
SELECT window_start, window_end, product_id, product_name, count(*) AS view_count
FROM ({_BROWSE_PAIRS}) GROUP BY ALL
"""

SLIDING_KEYWORD_COUNTS_SQL = f"""
SELECT window_start, window_end, keyword, count(*) AS search_count
FROM ({_SEARCH_PAIRS}) GROUP BY ALL
"""

TUMBLING_PRODUCT_COUNTS_SQL = f"""
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
       product_id, product_name, category, count(*) AS view_count
FROM ({timed_rows_sql(BROWSE_TOPIC)}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

PEAK_PRODUCT_WINDOWS_SQL = f"""
SELECT row_number() OVER (ORDER BY view_count DESC, window_start, product_id NULLS LAST,
                                   product_name NULLS LAST) AS rank,
       window_start, window_end, product_id, product_name, view_count
FROM (SELECT window_start, window_end, product_id, product_name, count(*) AS view_count
      FROM ({_BROWSE_PAIRS}) GROUP BY ALL)
QUALIFY rank <= 20
"""

WINDOW_TOP_PRODUCTS_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id NULLS LAST,
                          product_name NULLS LAST, category NULLS LAST) AS rank,
       product_id, product_name, category, view_count
FROM (SELECT window_start, window_end, product_id, product_name, category, count(*) AS view_count
      FROM ({_BROWSE_PAIRS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

WINDOW_TOP_KEYWORDS_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, keyword NULLS LAST) AS rank,
       keyword, search_count
FROM (SELECT window_start, window_end, keyword, count(*) AS search_count FROM ({_SEARCH_PAIRS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

WINDOW_TOP_CATEGORIES_SQL = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, category NULLS LAST) AS rank,
       category, view_count
FROM (SELECT window_start, window_end, category, count(*) AS view_count FROM ({_BROWSE_PAIRS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

WINDOW_TOP_KEYWORDS_BY_PLATFORM_SQL = f"""
SELECT window_start, window_end, platform,
       row_number() OVER (PARTITION BY window_start, platform ORDER BY search_count DESC, keyword NULLS LAST)
           AS rank,
       keyword, search_count
FROM (SELECT window_start, window_end, platform, keyword, count(*) AS search_count
      FROM ({_SEARCH_PAIRS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

KEYWORD_PLATFORM_SHARE_SQL = f"""
SELECT window_start, window_end, keyword, platform, count(*) AS search_count,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start, keyword) AS share
FROM ({_SEARCH_PAIRS}) GROUP BY window_start, window_end, keyword, platform
"""


def _newest_board_sql(topic: str, keys: list[str], count_col: str, back_minutes: int) -> str:
    key_list = ", ".join(keys)
    order = ", ".join(f"{k} NULLS LAST" for k in keys)
    return f"""
WITH e AS ({timed_rows_sql(topic)}),
     m AS (SELECT make_timestamp((epoch_us(max(event_time)) // 60000000 - {back_minutes}) * 60000000) AS ws
           FROM e WHERE event_time IS NOT NULL)
SELECT row_number() OVER (ORDER BY count(*) DESC, {order}) AS rank,
       m.ws AS window_start, m.ws + INTERVAL 5 MINUTE AS window_end, {key_list}, count(*) AS {count_col}
FROM e, m
WHERE e.event_time >= m.ws AND e.event_time < m.ws + INTERVAL 5 MINUTE
GROUP BY m.ws, {key_list}
QUALIFY rank <= 10
"""


LATEST_TOP_PRODUCTS_SQL = _newest_board_sql(BROWSE_TOPIC, PRODUCT_KEYS, "view_count", 0)
LATEST_TOP_KEYWORDS_SQL = _newest_board_sql(SEARCH_TOPIC, ["keyword"], "search_count", 0)
TRAILING_TOP_PRODUCTS_SQL = _newest_board_sql(BROWSE_TOPIC, PRODUCT_KEYS, "view_count", 4)
TRAILING_TOP_KEYWORDS_SQL = _newest_board_sql(SEARCH_TOPIC, ["keyword"], "search_count", 4)

RISING_PRODUCTS_SQL = f"""
WITH c AS (SELECT window_start, window_end, product_id, product_name, category, count(*) AS view_count
           FROM ({_BROWSE_PAIRS}) GROUP BY ALL)
SELECT c.window_start, c.window_end,
       row_number() OVER (PARTITION BY c.window_start
                          ORDER BY c.view_count - coalesce(p.view_count, 0) DESC, c.view_count DESC,
                                   c.product_id NULLS LAST, c.product_name NULLS LAST, c.category NULLS LAST) AS rank,
       c.product_id, c.product_name, c.category, c.view_count, coalesce(p.view_count, 0) AS previous_count,
       c.view_count - coalesce(p.view_count, 0) AS growth
FROM c LEFT JOIN c p ON p.window_start = c.window_start - INTERVAL 1 MINUTE
     AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.product_name IS NOT DISTINCT FROM c.product_name
     AND p.category IS NOT DISTINCT FROM c.category
WHERE c.view_count > coalesce(p.view_count, 0)
QUALIFY rank <= 10
"""
