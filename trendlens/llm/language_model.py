"""Scoring documents by how much better a target language model predicts them than a background one.

Both are bigram models over every word of the corpus, with the same smoothing.
The target is learned from all labelled good texts, the background from every
document.  A document's score is the mean over its words of background loss less
target loss: above 0 it reads like the target.

Pairs of two frequent words are counted in a small square table that every task
has.  All other pairs go to the bucket of their rarer word, which holds all there
is to know about that word, and come back as sums for each document; so no task
needs all pairs, and none gets a word that a large part of the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import hashed_words, is_held_out, read_corpus

#: Rows of the table of frequent words: 0 is for all rarer words, the last for the beginning of a text.
VOCABULARY = 2048
START = VOCABULARY - 1
SMOOTHING = 20.0
#: Texts hashed at once.
TEXTS = 256
#: Buckets of rarer words: this many, or more so that each stands for about so many words of text.
BUCKETS = 96
BUCKET_WORDS = 1 << 20
#: Up to so many ids of target texts are sent to every task, which spares a shuffle of all texts.
SENT_IDS = 4_000_000
#: Marks a pair kept with its second word; others are kept with their first.
SECOND = np.uint32(1 << 31)


def _in_groups(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(texts), TEXTS):
        yield hashed_words(texts.iloc[start:start + TEXTS])


def frequent_words(docs: DataFrame, size: int = VOCABULARY - 2) -> tuple[np.ndarray, int]:
    """Hashes of the ``size`` most frequent words, sorted, and how many different words there are.

    Ties go to the smaller hash.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, _ in _in_groups(batch.text):
                words, times = np.unique(hashes, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "times": times})

    counts = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word bigint, times bigint")
              .groupBy("word").agg(F.sum("times").alias("times")))
    seen = Observation()
    top = (counts.observe(seen, F.count(F.lit(1)).alias("words"))
           .orderBy(F.desc("times"), "word").limit(size).toPandas())
    return np.sort(top.word.to_numpy(np.int64).view(np.uint64)), seen.get["words"]


def places(hashes: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word, and of the one before it, in the table of frequent words."""
    at = np.searchsorted(words, hashes)
    known = words[np.minimum(at, len(words) - 1)] == hashes if len(words) else np.zeros(len(hashes), bool)
    place = np.where(known, at + 1, 0)
    before = np.roll(place, 1)
    before[(sizes.cumsum() - sizes)[sizes > 0]] = START
    return place, before


def pair_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each word follows each in the documents, as a square table.

    Every task adds up its own table, so at most ``VOCABULARY`` squared sums leave
    it, and as many reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(VOCABULARY ** 2, np.int64)
        for batch in batches:
            for hashes, sizes in _in_groups(batch.text):
                place, before = places(hashes, sizes, words)
                cells, times = np.unique(before * VOCABULARY + place, return_counts=True)
                table[cells] += times
        cells = table.nonzero()[0]
        for start in range(0, len(cells), 100_000):
            part = cells[start:start + 100_000]
            yield pd.DataFrame({"cell": part, "times": table[part]})

    sums = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "cell int, times bigint")
            .groupBy("cell").agg(F.sum("times").cast("float").alias("times")).toArrow())
    table = np.zeros(VOCABULARY ** 2, np.float32)
    for part in sums.to_batches():
        table[part["cell"].to_numpy()] = part["times"].to_numpy()
    return table.reshape(VOCABULARY, VOCABULARY)


def _times(keys: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For every key, how often it stands among those that are ``counted`` (0 or 1, a row for each way of counting)."""
    _, at = np.unique(keys, return_inverse=True)
    return np.stack([np.bincount(at, weights)[at] for weights in counted])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two columns."""
    a = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Models:
    """What all tasks know of the target (row 0) and the background (row 1): frequent words and their pairs.

    Counts are scaled to one total, which gives both models the same weight
    against their smoothing: towards a word's own frequency, and that towards an
    even one.
    """

    def __init__(self, words: np.ndarray, different: int, tables: list[np.ndarray]):
        self.words = words
        self.pairs = [table.ravel() for table in tables]
        sums = np.array([table.sum(dtype=float) for table in tables])
        self.total = next((size for size in sums if size), 1.0)
        self.scale = (self.total / np.maximum(sums, 1.0))[:, None]
        self.different = different
        self.buckets = max(BUCKETS, int(sums[1]) // BUCKET_WORDS)
        self.singles = np.stack([table.sum(axis=0, dtype=float) for table in tables])
        self.singles[:, START] = [table[START].sum(dtype=float) for table in tables]

    def pair_loss(self, pairs: np.ndarray, singles: np.ndarray) -> np.ndarray:
        """Loss of words seen so often after the one before and in all, but for :meth:`before_loss`."""
        even = (self.scale * singles + 1) / (self.total + self.different)
        return -np.log(self.scale * pairs + SMOOTHING * even)

    def before_loss(self, singles: np.ndarray) -> np.ndarray:
        """What the word before, seen so often, adds to the loss of the next."""
        return np.log(self.scale * singles + SMOOTHING)


def _sums(of: np.ndarray, losses: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(of, row, size) for row in losses])


def frequent_losses(models: Models, place: np.ndarray, before: np.ndarray, owner: np.ndarray,
                    good: np.ndarray) -> np.ndarray:
    """Summed losses of each text, as far as frequent words tell them."""
    both = (place > 0) & (before > 0)
    keys, own = np.unique((owner[both] * VOCABULARY + before[both]) * VOCABULARY + place[both], return_counts=True)
    text, cell = np.divmod(keys, VOCABULARY ** 2)
    others = np.stack([table[cell] for table in models.pairs]) - own * np.stack([good[text], np.ones(len(text))])
    losses = own * models.pair_loss(others, models.singles[:, cell % VOCABULARY])
    return (_sums(text, losses, len(good))
            + _sums(owner[before > 0], models.before_loss(models.singles)[:, before[before > 0]], len(good)))


def rare_losses(models: Models, word: np.ndarray, other: np.ndarray, text: np.ndarray, good: np.ndarray,
                goes_on: np.ndarray) -> np.ndarray:
    """Loss of every pair of a bucket; ``goes_on`` tells whether another word follows a rarer one."""
    second = other >= SECOND
    counted = np.stack([good, np.ones(len(good))])
    pair = _mixed(word, other.astype(np.uint64))
    text = text.astype(np.uint64)
    pairs = _times(pair, counted) - _times(_mixed(pair, text), counted)
    singles = _times(word, counted * second) - _times(_mixed(word, text), counted * second)
    wanted = np.where(second, singles, models.singles[:, np.where(second, 0, other)])
    return models.pair_loss(pairs, wanted) + models.before_loss(singles) * (second & goes_on)


def score_like(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Compare every document with those whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``n_words``, the mean losses per word ``target_loss`` and
    ``background_loss``, and ``score``, the second less the first.  A document's
    own pairs and rarer words are left out of the counts that it is judged by.
    Texts without words have losses and score 0.  Without any target text the
    target model is an even one.
    """
    marked = target.where("doc_id is not null").select(F.col("doc_id").alias("_good_id")).distinct()
    if marked.count() <= SENT_IDS:
        marked = F.broadcast(marked)
    docs = (docs.join(marked, docs.doc_id == F.col("_good_id"), "left")
            .select("doc_id", F.col("text").cast("binary").alias("text"), F.col("_good_id").isNotNull().alias("good")))
    words, different = frequent_words(docs)
    models = Models(words, different, [pair_counts(docs.where("good"), words), pair_counts(docs, words)])
    shared = docs.sparkSession.sparkContext.broadcast(models)
    buckets = models.buckets
    del models

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, group = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), 2 * TEXTS):
                part = batch.iloc[start:start + 2 * TEXTS]
                good = part.good.to_numpy(bool)
                hashes, sizes = hashed_words(part.text)
                owner = np.repeat(np.arange(len(part)), sizes)
                place, before = places(hashes, sizes, models.words)
                losses = frequent_losses(models, place, before, owner, good)
                previous = np.where(before == START, np.uint64(0), np.roll(hashes, 1))
                goes_on = np.ones(len(hashes), bool)
                goes_on[sizes.cumsum()[sizes > 0] - 1] = False
                rare = np.flatnonzero((place == 0) | (before == 0))
                second = place[rare] == 0
                word = np.where(second, hashes[rare], previous[rare])
                other = np.where(second, (previous[rare] >> np.uint64(33)).astype(np.uint32) | SECOND,
                                 place[rare].astype(np.uint32))
                text = (owner[rare] * 4 + goes_on[rare] * 2 + good[owner[rare]]).astype(np.uint16)
                bucket = (word % np.uint64(buckets)).astype(np.int16 if buckets < 1 << 15 else np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                word, other, text = word[order], other[order], text[order]
                home = ((group >> 32) + group) % buckets
                rows = [(group, k, len(part), word[a:b].tobytes(), other[a:b].tobytes(), text[a:b].tobytes(),
                         *((part.id.tolist(), sizes.astype(np.int64).tobytes(), losses.tobytes()) if k == home
                           else (None, None, None)))
                        for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                        if a < b or k == home]
                yield pd.DataFrame(rows, columns=["group", "bucket", "texts", "word", "other", "text", "ids", "sizes",
                                                  "losses"])
                group += 1

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group")
        word, other, text = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (
            ("word", np.uint64), ("other", np.uint32), ("text", np.uint16)))
        starts = rows.texts.cumsum().to_numpy() - rows.texts.to_numpy()
        owner = np.repeat(starts, rows.text.str.len() // 2) + text // 4
        size = int(rows.texts.sum())
        sums = _sums(owner, rare_losses(shared.value, word, other, owner, text % 2, text // 2 % 2 == 1), size)
        sums = sums.astype(np.float32)
        return rows[["group", "bucket", "ids", "sizes", "losses"]].assign(
            rare=[sums[:, a:a + n].tobytes() for a, n in zip(starts.tolist(), rows.texts.tolist(), strict=True)])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        home = rows[rows.sizes.notna()].iloc[0]
        sizes = np.frombuffer(home.sizes, np.int64)
        sums = np.frombuffer(home.losses, float) + sum(np.frombuffer(x, np.float32).astype(float) for x in rows.rare)
        means = sums.reshape(2, -1) / np.maximum(sizes, 1)
        return pd.DataFrame({"id": list(home.ids), "n_words": sizes, "target_loss": means[0],
                             "background_loss": means[1]})

    home = "ids array<string>, sizes binary, losses binary"
    return (docs.select(F.col("doc_id").cast("string").alias("id"), "text", "good")
            .mapInPandas(deal, f"group bigint, bucket int, texts int, word binary, other binary, text binary, {home}")
            .groupBy("bucket").applyInPandas(judge, f"group bigint, bucket int, {home}, rare binary")
            .groupBy("group").applyInPandas(add_up, "id string, n_words bigint, target_loss double, "
                                                    "background_loss double")
            .select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "target_loss",
                    "background_loss", (F.col("background_loss") - F.col("target_loss")).alias("score")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against all labelled good texts but those held out; see :func:`score_like`."""
    good = read_corpus(spark, data_dir, "labels").where((F.col("quality") == 1) & ~is_held_out(F.col("doc_id")))
    return score_like(read_corpus(spark, data_dir, "documents"), good)
