"""Shares of a total: a group's count over its enclosing total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count over all rows)`` to already-aggregated counts.

    Meant for low-cardinality dimensions (categories, event types): the
    aggregated rows meet in one partition to be summed, so the raw input is
    scanned once - a separate total would scan it a second time.
    """
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def share_within(counts: DataFrame, count_col: str, group_cols: list[str], share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the rows of the same group (already-aggregated rows)."""
    w = Window.partitionBy(*group_cols)
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))
