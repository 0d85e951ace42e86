"""Weighted draws with replacement, repeatable and independent of partitioning.

Each item owns the integer range ``[lo, lo + weight)`` of the running weight
total.  Draw ``i`` hashes ``(seed, i)`` to a point of ``[0, total)`` and takes
the item whose range holds it.  The lookup is an equi-join on a coarse bucket
of the point (each item range is listed under the few buckets it overlaps)
plus a range check, so no draw is compared with every item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Draws hash to 62 bits, far more than any total weight, so the modulo bias is negligible.
_HASH_MASK = (1 << 62) - 1
BLOCKS = 1024


def weight_ranges(items: DataFrame, order_col: str, weight_col: str = "weight") -> DataFrame:
    """Items with positive weight and their ``[lo, hi)`` ranges of the running total.

    Items are hashed into a fixed number of blocks and laid out block by block,
    in ``order_col`` order inside each, so no task sorts the whole dictionary and
    the ranges don't depend on how it is partitioned.
    """
    blocked = items.where(F.col(weight_col) > 0).withColumn("_block", F.pmod(F.xxhash64(order_col), F.lit(BLOCKS)))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy("_block").agg(F.sum(weight_col).alias("_sum"))
               .select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    return (blocked.withColumn("hi", F.sum(weight_col).over(inside)).join(F.broadcast(offsets), "_block")
            .withColumn("hi", F.col("hi") + F.col("_before"))
            .withColumn("lo", F.col("hi") - F.col(weight_col)).drop("_block", "_before"))


def weighted_sample(spark: SparkSession, items: DataFrame, n: int, seed: int, order_col: str,
                    weight_col: str = "weight", buckets: int | None = None) -> DataFrame:
    """``n`` draws (``row_id`` 0..n-1) of item rows with probability weight / total weight.

    The same ``n`` and ``seed`` give the same rows on any cluster layout.
    """
    ranges = weight_ranges(items, order_col, weight_col)
    total = ranges.agg(F.max("hi")).first()[0] or 0
    if total <= 0:
        return spark.range(0).select(F.col("id").alias("row_id")).join(ranges.limit(0)).drop("lo", "hi")
    n_buckets = buckets or max(1, ranges.count())
    width = max(1, -(-total // n_buckets))
    listed = ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("lo") / width).cast("long"),
                                        F.floor((F.col("hi") - 1) / width).cast("long"))))
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("id")).bitwiseAND(F.lit(_HASH_MASK))
    draws = spark.range(n).select(F.col("id").alias("row_id"), F.pmod(h, F.lit(total)).alias("_point"))
    draws = draws.withColumn("_bucket", F.floor(F.col("_point") / width).cast("long"))
    joined = draws.join(listed, on="_bucket").where((F.col("_point") >= F.col("lo")) & (F.col("_point") < F.col("hi")))
    return joined.drop("_bucket", "_point", "lo", "hi")
