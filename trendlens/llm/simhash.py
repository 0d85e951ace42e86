"""Near-duplicate documents by SimHash.

Fingerprints of similar texts differ in few bits.  Distinct fingerprints are
dealt out by bands of their bits, so that two within the distance meet in at
least one bucket.  Buckets are searched with an index over the fingerprints in
Gray order: neighbours in that order share most bits, each group of them is
summed up by the bits all its members have in common, and two groups whose
common bits already differ too much are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components, forest
from trendlens.llm.corpus import hashes_of, read_corpus, words_of
from trendlens.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 3
#: Buckets with more fingerprints are dealt out again by further bits.
BUCKET_ROWS = 4096
#: Rows that one task searches, roughly.
SHARD_ROWS = 50_000
FANOUT = 8
#: Pairs of index nodes compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 19


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A text of fewer words is one shingle; a null or blank text has fingerprint 0.
    """
    words = words_of(text)
    if not words:
        return 0
    if len(words) > shingle_words:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    else:
        words = [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(words), 1 << 16):
        hashes = hashes_of(words[start:start + (1 << 16)])
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(words), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(text, shingle_words) for text in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def band_masks(fixed: int, bands: int) -> list[int]:
    """The bits outside ``fixed`` in ``bands`` runs, each joined with ``fixed``."""
    free = [bit for bit in range(63, -1, -1) if not fixed >> bit & 1]
    runs = [free[len(free) * i // bands:len(free) * (i + 1) // bands] for i in range(bands)]
    return [fixed | sum(1 << bit for bit in run) for run in runs]


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Where each value stands in the order in which neighbours differ by one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _search(values: np.ndarray, buckets: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in one bucket that differ in at most ``distance`` bits, some at a time.

    ``values`` are sorted by bucket, then by Gray rank.  Level 0 of the index is
    the values themselves; a node above covers ``FANOUT`` nodes and keeps the
    bits they agree on (``every`` and ``some`` agree there) and their buckets.
    """
    levels = [(values, values, buckets, buckets)]
    while len(levels[-1][0]) > 1:
        every, some, first, last = levels[-1]
        starts = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts),
                       first[starts], np.maximum.reduceat(last, starts)))
    steps = np.arange(FANOUT)
    left, right = (x.ravel() for x in np.meshgrid(steps, steps, indexing="ij"))
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        every, some, first, last = levels[level]
        meet = (first[a] <= last[b]) & (first[b] <= last[a])
        a, b = a[meet], b[meet]
        common = ~((every[a] ^ some[a]) | (every[b] ^ some[b]))
        close = np.bitwise_count((every[a] ^ every[b]) & common) <= distance
        a, b = a[close], b[close]
        if level == 0:
            yield a[a < b], b[a < b]
        elif len(a):
            below, part = len(levels[level - 1][0]), PAIRS_AT_ONCE // FANOUT ** 2
            for start in range(0, len(a), part):
                x = (a[start:start + part, None] * FANOUT + left).ravel()
                y = (b[start:start + part, None] * FANOUT + right).ravel()
                inside = (x <= y) & (y < below)
                waiting.append((level - 1, x[inside], y[inside]))


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits.

    Returns edges ``a``, ``b`` that join exactly the fingerprints which chains of
    such pairs join; a bucket's links are thinned to a tree, so edges grow with
    the fingerprints and not with the pairs.

    Two fingerprints within the distance agree on one of ``distance + 1`` bands
    of bits and meet in its bucket.  The fingerprints of a crowded bucket, which
    agree on that band, are dealt out again by bands of their other bits, until
    no bucket is crowded or too few free bits are left to crowd one.
    """
    bands = distance + 1
    masks = band_masks(0, bands)
    rows = fingerprints.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    dealt = None
    while True:
        rows = rows.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        splittable = [m for m in masks if 1 << (64 - m.bit_count()) > bucket_rows]
        sizes = rows.groupBy("mask", "bucket").agg(F.count("*").alias("rows")).where(F.col("rows") > bucket_rows)
        crowded = materialize(sizes.drop("rows")) if splittable else None
        if crowded is None or crowded.isEmpty():
            dealt = rows if dealt is None else dealt.unionByName(rows)
            break
        settled = rows.join(crowded, ["mask", "bucket"], "left_anti")
        dealt = settled if dealt is None else dealt.unionByName(settled)
        finer = {m: band_masks(m, bands) for m in masks}
        deeper = F.coalesce(*(F.when(F.col("mask") == _signed(m), F.array(*(F.lit(_signed(x)) for x in parts)))
                              for m, parts in finer.items()))
        rows = (rows.join(crowded, ["mask", "bucket"], "left_semi")
                .select("fingerprint", F.explode(deeper).alias("mask")))
        masks = [x for parts in finer.values() for x in parts]

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard.fingerprint.to_numpy(np.int64).view(np.uint64)
        keys = pd.MultiIndex.from_frame(shard[["mask", "bucket"]])
        buckets = keys.factorize()[0]
        order = np.lexsort((_gray_rank(values), buckets))
        values, buckets = values[order], buckets[order]
        joined = forest(len(values), (
            (a[same], b[same]) for a, b in _search(values, buckets, distance)
            for same in [buckets[a] == buckets[b]]))
        linked = joined != np.arange(len(values))
        return pd.DataFrame({"a": values[joined[linked]].view(np.int64), "b": values[linked].view(np.int64)})

    shards = 12 + fingerprints.count() * bands // SHARD_ROWS
    return dealt.withColumn("shard", F.pmod(F.xxhash64("mask", "bucket"), F.lit(shards))).groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints chains of near pairs join.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row of ``docs``.  Null and blank
    texts have fingerprint 0 and are grouped like any other.  A group whose ids
    are all null has a null ``component_id``.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group: ``doc_id``, ``fingerprint`` in hex and ``component_id``."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, with the columns of ``docs``.

    Rows that repeat an id count as one document, of which one row stays.  Rows
    without an id can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
