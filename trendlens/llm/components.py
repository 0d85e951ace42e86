"""Groups of things that links join: inside one task, and over a whole table."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import materialize


def forest(size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member of everyone's group among 0 to ``size - 1``, for links given in arrays."""
    root = np.arange(size)
    for a, b in links:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the group of every ``node`` in the links ``a``, ``b``.

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, until nothing changes; the rounds grow
    with the logarithm of the longest chain.  Every round is checkpointed, so a
    lost executor costs one round at most, and no group is held by one task.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                     F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(lowest, "high")
                   .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                           .alias("link")).select("link.*"))
        links = materialize(smaller.where("high <> low").distinct())
