"""Running totals and row numbers within a group, without gathering a group into one task.

A group is split into blocks of consecutive integer order values.  Each block
is summed on its own (a small window over at most ``block_size`` distinct
order values), and offset by the totals of the group's earlier blocks, which
come from a small per-block table.  A group holding a third of all rows is
therefore still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096


def _over(group_cols: list[str]) -> Window:
    return Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))


_AGGS = {
    "sum": (F.sum, lambda before, inner: F.coalesce(before, F.lit(0)) + inner),
    "max": (F.max, lambda before, inner: F.greatest(before, inner)),
}


def running_within(df: DataFrame, group_cols: list[str], order_col: str, specs: list[tuple[str, str, str]],
                   block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add several running aggregates in one blocked pass.

    ``specs`` lists ``(out_col, value_col, kind)`` with ``kind`` ``"sum"`` or
    ``"max"``; each ``out_col`` aggregates ``value_col`` over rows of the group
    up to and including this one, in ascending integer ``order_col``.  One
    per-block aggregate, one window over blocks and one window inside blocks
    serve all of them.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    sizes = blocked.groupBy(*group_cols, "_block").agg(
        *[_AGGS[kind][0](value).alias(f"_bt_{out}") for out, value, kind in specs])
    before = _over(group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_block",
                           *[_AGGS[kind][0](f"_bt_{out}").over(before).alias(f"_off_{out}")
                             for out, _, kind in specs])
    inner = (Window.partitionBy(*group_cols, "_block").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = blocked
    for out, value, kind in specs:
        summed = summed.withColumn(f"_in_{out}", _AGGS[kind][0](value).over(inner))
    joined = summed.join(offsets, on=[*group_cols, "_block"], how="inner")
    for out, _, kind in specs:
        joined = joined.withColumn(out, _AGGS[kind][1](F.col(f"_off_{out}"), F.col(f"_in_{out}")))
    return joined.drop("_block", *[f"_off_{o}" for o, _, _ in specs], *[f"_in_{o}" for o, _, _ in specs])


def _running(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
             block_size: int, kind: str) -> DataFrame:
    return running_within(df, group_cols, order_col, [(out_col, value_col, kind)], block_size)


def running_sum_within(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
                       block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add the running sum of ``value_col`` over rows of the group up to and including this one,
    in ascending integer ``order_col`` (ties are summed in an arbitrary order)."""
    return _running(df, group_cols, order_col, value_col, out_col, block_size, "sum")


def running_max_within(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out_col: str,
                       block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add the greatest ``value_col`` over rows of the group up to and including this one,
    in ascending integer ``order_col``; nulls are skipped."""
    return _running(df, group_cols, order_col, value_col, out_col, block_size, "max")


def ordinal_within(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                   block_size: int = BLOCK_SIZE) -> DataFrame:
    """Number the rows of each group 1, 2, 3 by ascending integer ``order_col``."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_sum_within(ones, group_cols, order_col, "_one", out_col, block_size)
    return out.withColumn(out_col, F.col(out_col).cast("long")).drop("_one")
