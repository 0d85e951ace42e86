"""Similar documents by the Jaccard similarity of their word shingles, found exactly.

The global order of all shingles (that of their hashes) is cut into fragments.
Sets within the threshold differ in few shingles, so they have a whole fragment in
common: equal fragments tell which sets may be similar.  Among those, fragments are
compared one after the other, and the overlaps are summed per pair.

A crowd of near copies is never compared pair by pair.  Its members are written as
differences from their majority; those near enough to it are linked through one of
them, and all others can only be similar to sets that share a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendlens.llm.components import connected_components, forest
from trendlens.llm.corpus import hashed_words, read_corpus
from trendlens.session import materialize, run_folder

SHINGLE_WORDS = 3
#: Sets of x and y shingles link at a similarity of 0.9: if they differ in (x + y) / 19 shingles at most.
SHARE = 19
#: A set differs from a larger one in a ninth of its own shingles at most.
PART = 9
#: Numbers of fragments that the order is cut into, for small to large sets.
CUTS = [2]
while CUTS[-1] < 1 << 40:
    CUTS.append(CUTS[-1] * 3 // 2 + CUTS[-1] % 2)
#: Members, and shingles, of sets that one task compares with each other.
CROWD = 2048
CROWD_SHINGLES = 4_000_000
#: Characters of text hashed at once, and cells of one fragment's table; both bound a task's memory.
CHUNK_CHARS = 4_000_000
CELLS = 1 << 23
#: Keys are dealt into 2 ** BIN_BITS bins; inside one, 32 more bits tell them apart.
BIN_BITS = 10
#: Rows of a table of candidates that are sent to every task at once.
SMALL_TABLE = 1_000_000
#: Times that the texts are read to find the candidates; for more of them, texts are sorted by place.
SCANS = 8


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit values, all bits spread."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values


def shingle_sets(texts: list[bytes | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as rising 64-bit hashes.

    A text of fewer words is one shingle; a null or blank text has none.
    """
    hashes, counts = hashed_words(texts)
    for part in np.split(hashes, counts.cumsum()[:-1]):
        size = min(words, len(part))
        spots = len(part) - size + 1 if size else 0
        found = np.full(spots, size, np.uint64)
        for i in range(size):
            found = _mixed(found + part[i:i + spots])
        yield np.unique(found)


def _spare(cuts: int) -> int:
    """Fragments looked at beyond those needed, so that empty ones can be left out."""
    return min(2, cuts // 12)


def _cut(size: int) -> int:
    """Which number of fragments suits a set: more than it can differ in from a larger one."""
    return next(i for i, cuts in enumerate(CUTS) if cuts > size // PART + _spare(cuts))


def fragment_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set's fragments; two different sets within the threshold have one in common.

    As many fragments are taken as the sets can differ in, and one more.  A set is
    cut like the smallest one it can be similar to as well as like its own size.
    Empty fragments have a key only where a set has more than the spare ones.
    """
    size, keys = len(shingles), [np.zeros(0, np.uint64)]
    if size < PART:  # any difference is too much
        return keys[0]
    for cuts in CUTS[_cut(-(-size * PART // (PART + 1))):_cut(size) + 1]:
        taken = min(cuts, size // PART + 1 + _spare(cuts))
        of = ((shingles >> np.uint64(32)) * np.uint64(cuts) >> np.uint64(32)).astype(np.int64)
        inside = np.searchsorted(of, taken)
        starts = np.flatnonzero(np.diff(of[:inside], prepend=-1))
        sums = np.zeros(taken, np.uint64)
        if len(starts):
            sums[of[starts]] = np.add.reduceat(shingles[:inside], starts)
        places = np.arange(taken) if taken - len(starts) > _spare(cuts) else of[starts]
        keys.append(_mixed(sums[places] + _mixed(places.astype(np.uint64) + np.uint64(cuts << 20))))
    return np.concatenate(keys)


def _set_id(shingles: np.ndarray) -> int:
    found = xxh64_intdigest(shingles.tobytes())
    return found - (1 << 64) if found >> 63 else found


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows with a text, some at a time, and the texts' shingles."""
    for batch in batches:
        sizes = batch.text.str.len().fillna(0).to_numpy(np.int64)
        for _, part in batch.groupby((sizes.cumsum() - sizes) // CHUNK_CHARS):
            yield part, list(shingle_sets(part.text.tolist()))


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part, sets in _sets(batches):
        yield pd.DataFrame({"doc_id": part.doc_id.astype("Int64").to_numpy(), "place": part.place.to_numpy(), "n_shingles": list(map(len, sets)),
                            "set_id": list(map(_set_id, sets))})


def _deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of all sets, dealt into bins: a row holds many keys and the set of each, which takes 12 bytes a key."""
    for _, sets in _sets(batches):
        found = {_set_id(x): fragment_keys(x) for x in sets}
        keys, ids = np.concatenate(list(found.values())), np.repeat(np.array(list(found), np.int64), list(map(len, found.values())))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        bins, starts = np.unique(keys >> np.uint64(64 - BIN_BITS), return_index=True)
        if len(bins):
            yield pd.DataFrame({"bin": bins.astype(np.int64), "keys": np.split(keys.astype(np.uint32).view(np.int32), starts[1:]),
                                "sets": np.split(ids, starts[1:])})


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from the smallest set with a key to all others that have it, for the keys of one bin."""
    keys, sets = np.concatenate(rows["keys"].to_list()), np.concatenate(rows.sets.to_list())
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    _, starts, holders = np.unique(keys, return_index=True, return_counts=True)
    links = pd.DataFrame({"a": np.repeat(sets[starts], holders), "b": sets})
    return links[links.a != links.b].drop_duplicates()


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part, sets in _sets(batches):
        same = np.array(list(map(_set_id, sets)), np.int64) == part.set_id.to_numpy()
        rows = part.loc[same, ["crowd", "set_id"]]
        found = [x.view(np.int64) for x, keep in zip(sets, same, strict=True) if keep]
        yield rows.assign(size=list(map(len, found)), parts=found)


def _compare(members: pd.DataFrame) -> pd.DataFrame:
    """Links that join what pairs within the threshold join, for sets given as differences (``parts``) from one set."""
    members = members.drop_duplicates("set_id")
    ids, sizes = members.set_id.to_numpy(), members["size"].to_numpy(np.int64)
    apart = members.parts.str.len().to_numpy(np.int64)
    holder = np.repeat(np.arange(len(ids)), apart)
    _, column, holders = np.unique(np.concatenate(members.parts.to_list()), return_inverse=True, return_counts=True)
    shared = holders > 1
    column, holder = (shared.cumsum() - 1)[column[shared[column]]], holder[shared[column]]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    column, holder, width = column[order], holder[order], max(1, CELLS // len(ids))
    for first in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(column, (first, first + width))
        fragment = np.zeros((len(ids), min(width, int(shared.sum()) - first)), np.float32)
        fragment[holder[start:end], column[start:end] - first] = 1
        overlap += fragment @ fragment.T
    a, b = np.nonzero(SHARE * (apart[:, None] + apart - 2 * overlap) <= sizes[:, None] + sizes)
    root = forest(len(ids), [(a, b)])
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})


def _thinned(crowds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of crowded sets through their majority, and the smaller crowds that hold all other similar pairs.

    With ``far`` = 19 times a set's differences less its size, sets whose ``far``
    add up to 0 at most are similar, whatever they share; each of them is then
    linked with the nearest one.  In every other similar pair one set is farther
    off than that, and both share many differences: at least one stands among the
    first of either.  Shingles that most members lack come first, as few share
    them.  A crowd that shares a difference has at most half as many members.
    """
    counts = crowds.groupBy("crowd").agg(F.count("*").alias("members"))
    held = crowds.select("crowd", F.explode("parts").alias("part")).groupBy("crowd", "part").agg(F.count("*").alias("holders"))
    majority = (held.join(counts, "crowd").where("2 * holders > members")
                .groupBy("crowd").agg(F.collect_list("part").alias("majority")))
    most = F.coalesce("majority", F.array().cast("array<bigint>"))
    moved = materialize(crowds.join(majority, "crowd", "left").select(
        "crowd", "set_id", "size",
        F.concat(F.array_sort(F.array_except("parts", most)), F.array_sort(F.array_except(most, "parts"))).alias("parts"))
        .withColumn("far", SHARE * F.size("parts") - F.col("size")))
    nearest = moved.groupBy("crowd").agg(F.min(F.struct("far", "set_id")).alias("nearest"))
    ranged = moved.join(nearest, "crowd").withColumn("sum", F.col("far") + F.col("nearest.far"))
    links = ranged.where("sum <= 0 and set_id <> nearest.set_id").select(F.col("nearest.set_id").alias("a"), F.col("set_id").alias("b"))
    least = F.when(F.col("sum") > 0, F.col("sum")).otherwise(F.col("far") - F.col("nearest.far") + 1)
    common = F.greatest(F.lit(1), F.ceil(least / (2 * SHARE)), F.size("parts") - F.floor(F.col("size") / PART))
    first = F.greatest(F.lit(0), F.size("parts") - common + 1).cast("int")
    shared = (ranged.select("crowd", "set_id", "sum", F.explode(F.slice("parts", F.lit(1), first)).alias("part"))
              .select("crowd", "set_id", "sum", F.xxhash64("crowd", "part").alias("finer")))
    several = shared.groupBy("finer").agg(F.count("*").alias("members"), F.max("sum").alias("sum")).where("members > 1 and sum > 0")
    finer = shared.join(several, "finer", "left_semi").groupBy("crowd", "set_id").agg(F.collect_set("finer").alias("finer"))
    return links, moved.join(finer, ["crowd", "set_id"]).select(F.explode("finer").alias("crowd"), "set_id", "size", "parts")


def similar_sets(members: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join exactly what similar pairs within each ``crowd`` join.

    ``members`` have ``crowd``, ``set_id``, ``size`` and ``parts``, the shingles.
    Crowds of more than ``crowd`` members are thinned until none is left.
    """
    links = []
    while True:
        sizes = members.groupBy("crowd").agg(F.count("*").alias("members"), F.sum(F.size("parts")).alias("shingles"))
        large = materialize(sizes.where((F.col("members") > crowd) | (F.col("members") > 2) & (F.col("shingles") > CROWD_SHINGLES))
                            .select("crowd"))
        settled = members.join(large, "crowd", "left_anti")
        links.append(settled.groupBy("crowd").applyInPandas(_compare, "a bigint, b bigint"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, links)
        near, finer = _thinned(members.join(large, "crowd", "left_semi"))
        links.append(near)
        members = materialize(finer)


def similar_documents(docs: DataFrame, folder: str, crowd: int = CROWD) -> DataFrame:
    """Group documents whose sets of three-word shingles chains of pairs with a similarity of 0.9 or more join.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row of ``docs``.  Texts without words have
    no shingles and are linked with nothing, not with each other either.  A group
    whose ids are all null has a null ``component_id``.  Sets are written to
    ``folder``; equal sets are searched once.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("place"), F.col("text").cast("binary").alias("text"))
    (texts.mapInPandas(_describe, "doc_id bigint, place bigint, n_shingles bigint, set_id bigint")
     .write.parquet(f"{folder}/sets"))
    described = docs.sparkSession.read.parquet(f"{folder}/sets")
    rows = described.select("doc_id", "n_shingles", "set_id")
    bins = texts.select("text").mapInPandas(_deal, "bin bigint, keys array<int>, sets array<bigint>")
    met = connected_components(bins.groupBy("bin").applyInPandas(_meet, "a bigint, b bigint"))
    crowds = met.select(F.col("node").alias("set_id"), F.col("root").alias("crowd")).unionByName(
        met.select(F.col("root").alias("set_id"), F.col("root").alias("crowd")).distinct())

    distinct = materialize(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("place").alias("place")))
    wanted = materialize(distinct.join(crowds, "set_id").select("place", "set_id", "crowd"))
    scans = -(-wanted.count() // SMALL_TABLE) or 1
    parts = [F.broadcast(wanted.where(F.pmod(F.xxhash64("place"), F.lit(scans)) == i)) for i in range(scans)] if scans <= SCANS else [wanted]
    for part in parts:
        (texts.join(part, "place").select("text", "set_id", "crowd")
         .mapInPandas(_members, "crowd bigint, set_id bigint, size bigint, parts array<bigint>").write.mode("append").parquet(f"{folder}/members"))
    roots = connected_components(similar_sets(docs.sparkSession.read.parquet(f"{folder}/members"), crowd))

    named = distinct.join(roots, distinct.set_id == roots.node, "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("set_id", "component_id")
    return (rows.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
            .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by the similarity of their shingles."""
    return similar_documents(read_corpus(spark, data_dir, "documents"), run_folder(spark, "shingles"))
