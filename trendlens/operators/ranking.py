"""Repeatable rankings: count descending, then keys ascending by code point, nulls last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize


def leaderboard_order(count_col: str, keys, leading: list[Column] | None = None) -> list[Column]:
    """Sort order of every board: count desc, then ``leading`` columns, then keys asc, nulls last.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    order = [F.col(count_col).desc()]
    order += list(leading or [])
    order += [F.col(k).asc_nulls_last() for k in keys]
    return order


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ranks 1..n.

    Sort and limit stay adjacent so Spark plans a per-partition top-n
    (``TakeOrderedAndProject``); only n rows per partition are ever exchanged.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group with ranks 1..n, no gaps or shared ranks.

    A ``row_number() <= n`` filter lets Spark insert a group limit before the
    exchange, so each partition sends at most n rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
              .where(F.col(rank_col) <= n))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3 in ``order``.

    Meant for already-aggregated, small results (one row per category, say):
    a global numbering needs every row in one ordered partition.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_in_ranges(df: DataFrame, group_cols: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of every group 1, 2, 3 in ``order``, however many rows a group has.

    Rows are dealt out by ranges of ``order``, numbered inside each range, and
    shifted by the rows of the ranges before.  ``order`` must leave no ties.
    """
    dealt = materialize(df.repartitionByRange(*group_cols, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    inside = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(before, [*group_cols, "_range"])
            .withColumn(rank_col, F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside"))
