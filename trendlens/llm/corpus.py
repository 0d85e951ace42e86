"""Reading corpus tables, splitting text into words and drawing labelled training rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the table ``name`` of a corpus folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, split at ASCII white space; none for null."""
    return text.lower().split() if text else []


def hashes_of(words: list[bytes]) -> np.ndarray:
    """The XXH64 hash of every word."""
    return np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))


_POWERS = [np.ones(1, np.uint64)] * 2


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < size:
        base = 0x9E3779B97F4A7C15
        for k, factor in enumerate((base, pow(base, -1, 1 << 64))):
            steps = np.full(max(size, 1 << 20), factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = steps.cumprod()
    return _POWERS


def hashed_words(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, one after the other, and each text's number of words.

    The words are those of :func:`words_of`.  All are hashed at once from running
    sums over the bytes, several times faster than one by one.
    """
    texts = [text or b"" for text in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(len(raw))
    sums = (raw * powers[:len(raw)]).cumsum(dtype=np.uint64)
    found = (sums[ends] - sums[starts]) * inverse[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        found = (found ^ (found >> np.uint64(shift))) * np.uint64(factor)
    limits = np.cumsum([len(text) + 1 for text in texts])
    return found, np.diff(np.searchsorted(starts, limits), prepend=0)


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null and blank texts."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(F.size(F.split(trimmed, r"\s+")))


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` labelled documents of either class, none of them held out.

    Returns ``doc_id``, ``text``, ``label`` (0 or 1) and ``part`` (0 or 1), which
    halves the sample so that a model can be calibrated on texts it was not built
    from.  Documents are drawn by a hash of their id: all of a class that has
    fewer than ``per_class``, else an even share.  A document labelled more than
    once counts as 1 if any label says so.
    """
    known = (labels.select("doc_id", F.col(label).alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    sizes = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(
        min(1.0, per_class / sizes.get(0, 1)))
    drawn = known.where(place < share)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn), "doc_id")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)).cast("int")))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> list[float]:
    """Weights of a logistic model, its intercept last, by Newton's method.

    Where only one class (or no row at all) is given, the model is the smoothed
    share of class 1.
    """
    features = np.asarray(features, float)
    features = features[:, None] if features.ndim == 1 else features
    labels = np.asarray(labels, float)
    ones = labels.sum()
    if ones in (0, len(labels)):
        return [0.0] * features.shape[1] + [math.log((ones + 1) / (len(labels) - ones + 1))]
    centre, spread = features.mean(0), features.std(0) + 1e-12
    x = np.column_stack([(features - centre) / spread, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - ridge * len(labels) * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(labels) * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    scaled = w[:-1] / spread
    return [*scaled.tolist(), float(w[-1] - scaled @ centre)]
