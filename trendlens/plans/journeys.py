"""Jobs that follow users from what they search to what they browse and buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.times import parse_wire_time
from trendlens.operators.events import known_topics
from trendlens.operators.sequence import running_max_within
from trendlens.plans.common import load, timed_rows_sql
from trendlens.schemas import BROWSE_TOPIC, SEARCH_TOPIC

#: Stretch of a user's time, in milliseconds, that one window handles; it bounds the rows of a very busy user.
STRETCH_MS = 10 * 60 * 1000


def search_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which searches lead to browsing and buying: each browse event counts for its user's latest search.

    Of several keywords searched at the same time the first one counts.  Events
    are first counted per user and millisecond; the latest search is then carried
    forward stretch by stretch, so that no task holds all events of one user.
    """
    searched, browsed = F.col("topic") == SEARCH_TOPIC, F.col("topic") == BROWSE_TOPIC
    events = (known_topics(load(spark, data_dir, "event_archive"))
              .select("topic", "user_id", "keyword", "event_type",
                      F.unix_millis(parse_wire_time("timestamp")).alias("at"))
              .where("user_id is not null and at is not null"))
    moments = events.groupBy("user_id", "at").agg(
        F.count(F.when(searched, 1)).alias("searches"),
        F.min(F.when(searched, F.col("keyword"))).alias("keyword"),
        F.count(F.when(browsed, 1)).alias("browse_events"),
        F.count(F.when(browsed & (F.col("event_type") == "purchase"), 1)).alias("purchases"))
    search = F.when(F.col("searches") > 0, F.struct("at", "keyword"))
    followed = running_max_within(moments.withColumn("search", search), ["user_id"], "at", "search", "latest",
                                  STRETCH_MS)
    credited = (followed.where("latest is not null and browse_events > 0")
                .select("latest.keyword", F.lit(0).alias("searches"), "browse_events", "purchases"))
    searches = events.where(searched).select("keyword", F.lit(1).alias("searches"), F.lit(0).alias("browse_events"),
                                             F.lit(0).alias("purchases"))
    totals = searches.unionByName(credited).groupBy("keyword").agg(
        *(F.sum(name).alias(name) for name in ("searches", "browse_events", "purchases")))
    return totals.withColumn("purchases_per_search", F.col("purchases") / F.col("searches"))


# Reference SQL (DuckDB) for the job above.
SEARCH_TO_PURCHASE_SQL = f"""
WITH s AS (SELECT * FROM ({timed_rows_sql(SEARCH_TOPIC)}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     b AS (SELECT * FROM ({timed_rows_sql(BROWSE_TOPIC)}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     latest AS (SELECT user_id, event_time, min(keyword) AS keyword FROM s GROUP BY ALL),
     credited AS (SELECT latest.keyword, count(*) AS browse_events,
                         count(*) FILTER (WHERE b.event_type = 'purchase') AS purchases
                  FROM b ASOF JOIN latest ON b.user_id = latest.user_id AND b.event_time >= latest.event_time
                  GROUP BY ALL),
     searched AS (SELECT keyword, count(*) AS searches FROM s GROUP BY ALL)
SELECT searched.keyword, searches, coalesce(browse_events, 0) AS browse_events, coalesce(purchases, 0) AS purchases,
       coalesce(purchases, 0) / searches AS purchases_per_search
FROM searched LEFT JOIN credited ON searched.keyword IS NOT DISTINCT FROM credited.keyword
"""
