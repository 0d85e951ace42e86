"""Document fingerprints from chains of content words that follow common words (SpotSigs).

Common words occur all over running text but seldom in lists and menus, so the
content words after them mark what a document says.  The set of these chains is
the fingerprint, and two documents are as alike as their sets (Jaccard).
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import hashed_words, read_corpus

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """a an the of to in is was be are that this it for on with as at by from and or
der die das den dem des ein eine und in zu ist mit auf für von nicht sich als auch
le la les un une des du de et est en que qui dans pour par sur au avec pas
el los las un una y que del se no al por con su para""".split()
CHAIN = 3
#: In a run of content words without a common one, every so many words a chain begins all the same.
RUN = 4
#: Buckets of neighbouring documents, which bounds what is sent to every task.
BUCKETS = 100_000
BUCKET_ROWS = 4096
TEXTS = 256

_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_COMMON = np.sort(hashed_words([" ".join(sorted(set(COMMON_WORDS))).encode()])[0])


def signatures(texts: list[bytes]) -> list[np.ndarray]:
    """The signature set of every text, sorted.

    A signature stands for an anchor and the next ``CHAIN`` content words of the
    same text.  Anchors are common words, the beginning of a text, and every
    ``RUN`` th word of a run without common words.  A text too short for a chain
    has one signature of all its words; one without words has none.
    """
    words, sizes = hashed_words(text.translate(_BLANK) for text in texts)
    ends = sizes.cumsum()
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(words))
    begins = (ends - sizes)[owner]
    common = _COMMON[np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)] == words
    last = np.maximum.accumulate(np.where(common, place, -1)) if len(words) else place
    content = np.flatnonzero(~common)
    run = place - np.maximum(last, begins - 1) - 1
    anchors = np.flatnonzero(common | (place == begins) | (run % RUN == RUN - 1))
    follows = np.searchsorted(content, anchors, "right")
    whole = follows + CHAIN <= len(content)
    anchors, follows = anchors[whole], follows[whole]
    same = owner[content[follows + CHAIN - 1]] == owner[anchors] if len(anchors) else np.zeros(0, bool)
    anchors, follows = anchors[same], follows[same]
    chain = np.where(common[anchors], words[anchors], np.uint64(0))
    for step in range(CHAIN):
        chain = (chain ^ (chain >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[content[follows + step]]
    chain = (chain * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)
    cuts = np.searchsorted(owner[anchors], np.arange(len(texts) + 1))
    found = []
    for text, size in enumerate(sizes):
        own = chain[cuts[text]:cuts[text + 1]]
        if size and not len(own):
            own = np.array([int(sum(words[ends[text] - size:ends[text]].tolist())) >> 8 & 0xFFFFFFFF], np.uint64)
        found.append(np.unique(own.astype(np.uint32)))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def as_text(signature_set: np.ndarray) -> str:
    """A set as a string: eight hex digits for each signature, in order."""
    return signature_set.astype(">u4").tobytes().hex()


def in_id_buckets(docs: DataFrame) -> DataFrame:
    """Add ``bucket``: neighbouring ids share one, and all hold about as many documents.

    Limits are quantiles of the ids, so a few outlying ids or dense clusters crowd no
    bucket.  Documents without an id are in the first one.
    """
    buckets = min(BUCKETS, docs.count() // BUCKET_ROWS + 1)
    shares = [k / buckets for k in range(1, buckets)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 10 * buckets).alias("at")).first()["at"] if shares else []
    # Ids are compared as doubles: very large neighbours may share a bucket for that, but never swap places.
    splits = sorted({-math.inf, math.inf, *map(float, limits or [0])})
    placed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))
    return (Bucketizer(splits=splits, inputCol="_id", outputCol="_at").transform(placed)
            .withColumn("bucket", F.col("_at").cast("int")).drop("_id", "_at"))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next larger ``doc_id``; the last is followed by the first.

    Documents are sorted in buckets of neighbouring ids.  The first document of
    every bucket visits the bucket before, so that no sort spans the corpus.
    Rows without an id come first; null texts are empty.
    """
    rows = in_id_buckets(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    order = Window.orderBy("bucket")
    firsts = (rows.groupBy("bucket").agg(F.min("doc_id").alias("first_id"))
              .select("first_id", F.lag("bucket").over(order).alias("before"), F.max("bucket").over(
                  order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"))
              .select("first_id", F.coalesce("before", "last").alias("visited")))
    placed = (rows.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
              .select("doc_id", "text", F.explode(F.when(F.col("visited").isNull(), F.array(
                  F.struct("bucket", F.lit(0).alias("visitor")))).otherwise(F.array(
                      F.struct("bucket", F.lit(0).alias("visitor")),
                      F.struct(F.col("visited").alias("bucket"), F.lit(1).alias("visitor"))))).alias("at")))
    in_order = Window.partitionBy("at.bucket").orderBy("at.visitor", "doc_id")
    return (placed.withColumn("next_text", F.lead("text").over(in_order)).where("at.visitor = 0")
            .select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text: its second half replaced by the next document's beginning.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and how alike the document is to its edited text
    (``near_edited``) and to the next document (``near_next``).
    """

    @F.pandas_udf("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, others in batches:
            rows = []
            for start in range(0, len(texts), TEXTS):
                own, following = texts.iloc[start:start + TEXTS], others.iloc[start:start + TEXTS]
                edited = [(text[:len(text) - len(text) // 2] + other[:len(text) // 2]).encode()
                          for text, other in zip(own, following, strict=True)]
                sets = [signatures(some) for some in ([t.encode() for t in own], edited,
                                                      [t.encode() for t in following])]
                rows += [(len(text), hashlib.sha256(new).hexdigest(), as_text(a), as_text(b), likeness(a, b),
                          likeness(a, c)) for text, new, a, b, c in zip(own, edited, *sets, strict=True)]
            yield pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"])

    return with_next(docs).select("doc_id", compare("text", "next_text").alias("of")).select("doc_id", "of.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document of the corpus; see :func:`edited_fingerprints`."""
    return edited_fingerprints(read_corpus(spark, data_dir, "documents"))
