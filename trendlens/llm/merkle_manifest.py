"""A Merkle manifest of a table: one digest for the whole, and a short proof for every row.

Rows of one language form a tree whose runs of eight nodes are hashed together
level by level; the trees' roots form the tree of the whole table.  Nodes are kept
as an append log in postorder, the order in which they are completed: aligned
builders each hash the leaves below one node and write what they complete.  Where
a node stands in the log follows from the sizes of the subtrees before it, so the
siblings that prove a row are found by position, without pointers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.corpus import read_corpus
from trendlens.session import materialize, run_folder

#: Nodes hashed together.
ARITY = 8
#: Levels that one builder completes; it is given ``ARITY ** BUILDER_LEVELS`` nodes at most.
BUILDER_LEVELS = 4
#: Tables of trees up to this many rows are sent to every task.
SMALL_TABLE = 10_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

LOG = "tree string, leaves bigint, builder bigint, level int, index bigint, position bigint, digest string, is_root boolean"


def hashed(text: str) -> str:
    """The SHA-256 of a text, in lowercase hex."""
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """A row's SHA-256: of each value its length in bytes, ``:`` and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


@cache
def level_sizes(leaves: int) -> tuple[int, ...]:
    """Nodes on every level of a tree, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // ARITY))
    return tuple(sizes)


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree holds node ``index`` of a level.

    When the node is completed, all leaves up to its last one are written, with
    every node above them that ends there or before, as far as its own level, and
    with those of higher levels that ended before.
    """
    ended = min((index + 1) * ARITY ** level, leaves)
    before = ended - 1
    for above in range(1, len(level_sizes(leaves))):
        size = ARITY ** above
        before += -(-ended // size) if above <= level else (ended - 1) // size
    return before


def run_positions(level: int, index: int, leaves: int) -> list[int]:
    """Positions of the nodes hashed together with node ``index`` of a level, itself included."""
    first = index - index % ARITY
    return [log_position(level, i, leaves) for i in range(first, min(first + ARITY, level_sizes(leaves)[level]))]


def completed_nodes(digests: list[str], first: int, leaves: int, base: int, levels: int) -> Iterator[tuple[int, int, str]]:
    """Level, index and digest of the nodes that a builder completes, in that order.

    It is given the digests of level ``base`` from ``first`` on, and stops
    ``levels`` levels above, or at the root.
    """
    sizes = level_sizes(leaves)
    top = min(base + levels, len(sizes) - 1)
    runs: dict[int, list[str]] = {level: [] for level in range(base, top + 1)}
    for index, digest in enumerate(digests, first):
        level = base
        if base == 0:
            yield level, index, digest
        runs[level].append(digest)
        while level < top and (index % ARITY == ARITY - 1 or index == sizes[level] - 1):
            digest = hashed("".join(runs[level]))
            runs[level].clear()
            level, index = level + 1, index // ARITY
            yield level, index, digest
            runs[level].append(digest)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``index`` within its ``tree`` by ``order``, from 0, and the tree's number of ``leaves``.

    Rows are sorted over the whole cluster, so a tree of any size is spread over many tasks.
    """
    placed = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("start"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "start", F.sum("rows").over(tree).alias("leaves"), (
        F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"))
    return (placed.join(parts, ["tree", "part"])
            .withColumn("index", F.col("at") - F.col("start") + F.col("before")).drop("part", "at", "start", "before"))


def _builder(base: int, levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """What builders of one round do with their nodes, all of level ``base``."""

    def build(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("index")
        tree, leaves, builder = nodes.tree.iloc[0], int(nodes.leaves.iloc[0]), nodes.builder.iloc[0]
        last = len(level_sizes(leaves)) - 1
        done = completed_nodes(nodes.digest.tolist(), int(nodes["index"].iloc[0]), leaves, base, levels)
        return pd.DataFrame([(tree, leaves, builder, level, index, log_position(level, index, leaves), digest, level == last)
                             for level, index, digest in done],
                            columns=["tree", "leaves", "builder", "level", "index", "position", "digest", "is_root"])

    return build


def node_log(leaves: DataFrame, folder: str, levels: int = BUILDER_LEVELS) -> DataFrame:
    """Build the trees over numbered leaves (``tree``, ``leaves``, ``index``, ``digest``) and write their log to ``folder``.

    Each round of builders completes ``levels`` levels of every tree.
    """
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    nodes, base = leaves.select("tree", "leaves", "index", "digest"), 0
    while True:
        (nodes.withColumn("builder", F.floor(F.col("index") / ARITY ** levels)).groupBy("tree", "builder")
         .applyInPandas(_builder(base, levels), LOG).write.parquet(f"{folder}/base={base}"))
        base += levels
        log = spark.read.schema(f"{LOG}, base int").parquet(folder)
        if ARITY ** base >= largest:
            return log
        nodes = log.where((F.col("level") == base) & (F.col("leaves") > ARITY ** base))


def proven(rows: DataFrame, folder: str, levels: int = BUILDER_LEVELS) -> DataFrame:
    """Put rows into a manifest, and check a second digest of each against it.

    ``rows`` have ``doc_id``, ``lang``, ``leaf`` (the digest to keep) and
    ``seen`` (the digest of the row as found later, null if it is the same).
    Returns ``doc_id``, ``leaf``, ``subroot`` of the language, ``root``,
    ``proof_sha256`` (the digest of all siblings up to the root),
    ``folded_root`` (what the row as found and its siblings hash to) and
    ``verified``.  Rows are ordered by ``doc_id``, null first, then by ``leaf``;
    a null language is a tree of its own and comes first.  Without rows there is
    no tree and no result.
    """
    # An empty name is the null language; all others are marked, which keeps their order.
    keyed = rows.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                        F.col("leaf").alias("digest"), "seen")
    leaves = materialize(numbered(materialize(keyed), ["doc_id", "digest"]))
    log = node_log(leaves, f"{folder}/rows", levels)
    roots = log.where("is_root").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "leaves")
    places = materialize(numbered(roots.withColumnRenamed("leaves", "size"), ["name"]))
    top_log = node_log(places, f"{folder}/trees", levels)
    top = top_log.where("is_root").select("digest", "leaves").first()
    root, trees = (top["digest"], top["leaves"]) if top else (None, 0)
    places = places.select(F.col("name").alias("tree"), F.col("index").alias("place"), F.col("digest").alias("subroot"), "size")
    places = F.broadcast(places) if trees <= SMALL_TABLE else places

    def addresses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for tree, builder, size, place in zip(batch.tree, batch.builder, batch["size"], batch.place, strict=True):
                index = int(builder)
                for level in range(levels, len(level_sizes(size)) - 1):
                    found += [(tree, builder, False, p) for p in run_positions(level, index, size)]
                    index //= ARITY
                index = int(place)
                for level in range(len(level_sizes(trees)) - 1):
                    found += [(tree, builder, True, p) for p in run_positions(level, index, trees)]
                    index //= ARITY
            yield pd.DataFrame(found, columns=["tree", "builder", "above", "position"])

    first_round = log.where("base = 0")
    builders = first_round.where("level = 0").select("tree", "builder").distinct().join(places, "tree")
    wanted = builders.select("tree", "builder", "size", "place").mapInPandas(
        addresses, "tree string, builder bigint, above boolean, position bigint")
    high = log.where(F.col("level") >= levels).select("tree", "position", "digest")
    nodes = (first_round.where(F.col("level") < levels).select("tree", "builder", F.lit(False).alias("above"), "position", "digest")
             .unionByName(wanted.where("not above").join(high, ["tree", "position"]))
             .unionByName(wanted.where("above").join(top_log.select("position", "digest"), "position")))

    def check(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        digests = dict(zip(zip(known.above, known.position, strict=True), known.digest, strict=True))

        @cache
        def run(above: bool, level: int, index: int, size: int) -> list[str]:
            return [digests[above, position] for position in run_positions(level, index * ARITY, size)]

        found = []
        for doc_id, leaf, seen, index, size, place, subroot in zip(
                group.doc_id, group.digest, group.seen, group["index"], group.leaves, group.place, group.subroot, strict=True):
            folded, proof = seen or leaf, []
            for above, at, count in ((False, index, size), (True, place, trees)):
                for level in range(len(level_sizes(count)) - 1):
                    at, slot = divmod(at, ARITY)
                    digests_of_run = run(above, level, at, count)
                    left, right = "".join(digests_of_run[:slot]), "".join(digests_of_run[slot + 1:])
                    proof += left, right
                    folded = hashed(left + folded + right)
            found.append((doc_id, leaf, subroot, root, hashed("".join(proof)), folded, folded == root))
        return pd.DataFrame(found, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
                            ).astype({"doc_id": "Int64"})

    asked = (leaves.withColumn("builder", F.floor(F.col("index") / ARITY ** levels)).join(places.drop("size"), "tree")
             .select("doc_id", "tree", "builder", "digest", "seen", "index", "leaves", "place", "subroot"))
    return asked.groupBy("tree", "builder").cogroup(nodes.groupBy("tree", "builder")).applyInPandas(
        check, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")


def audited_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into a manifest and check them against it after a third were changed.

    The change lower-cases the letters A-Z of texts whose id's CRC-32 three
    divides; only texts that have such letters fail their proof.
    """
    docs = read_corpus(spark, data_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", upper, upper.lower())
    seen = row_digest(*(changed if name == "text" else F.col(name) for name in FIELDS))
    rows = docs.select("doc_id", "lang", row_digest(*map(F.col, FIELDS)).alias("leaf"),
                       F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, seen).alias("seen"))
    return proven(rows, run_folder(spark, "manifest"))
