"""Document quality from compression: does a text compress better beside good or beside bad text?

Two zstandard dictionaries are built, one from labelled good text and one from
labelled bad text.  A document is compressed with either, passage by passage so
that the dictionary and not the document's own beginning explains it.  The
difference of both sizes over their sum is turned into a probability by a
logistic curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import fit_logistic, is_held_out, labelled_sample, read_corpus

PASSAGE_BYTES = 512
EXCERPT_CHARS = 8192
DICTIONARY_BYTES = 110 * 1024
#: Bytes that every zstandard frame spends whatever its content.
FRAME_BYTES = 5


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    curve: list[float]


def _dictionary(texts: list[bytes]) -> bytes:
    """What the texts have in common; for texts too few to train on, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """(bad - good) / (bad + good) of the compressed sizes: above 0 for text like the good one.

    Null and empty texts have 0.
    """

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        like_good, like_bad = _compressor(good).compress, _compressor(bad).compress

        def of(text: bytes | None) -> float:
            parts = [text[i:i + PASSAGE_BYTES] for i in range(0, len(text or b""), PASSAGE_BYTES)]
            a = sum(map(len, map(like_good, parts))) - FRAME_BYTES * len(parts)
            b = sum(map(len, map(like_bad, parts))) - FRAME_BYTES * len(parts)
            return (b - a) / max(1, a + b)

        for batch in batches:
            yield pd.Series([of(text) for text in batch], dtype="float64")

    return difference(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> QualityModel:
    """Build the model from about ``per_class`` labelled documents of either class.

    Half of them give the dictionaries, each through one excerpt of at most
    ``EXCERPT_CHARS`` characters; the whole texts of the others give the curve.
    Without labels every text gets the same score.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), room.cast("bigint")).cast("int") + 1
    excerpts = (sample.where("part = 0")
                .select("doc_id", "label", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
                .toPandas().sort_values(["doc_id", "excerpt"]))
    good, bad = (_dictionary([t.encode() for t in excerpts.excerpt[excerpts.label == k] if t]) for k in (1, 0))
    rest = (sample.where("part = 1").select("label", size_difference(F.col("text"), good, bad).alias("difference"))
            .toPandas())
    return QualityModel(good, bad, fit_logistic(rest.difference.to_numpy(), rest.label.to_numpy()))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that a document is good, judged on its whole text."""
    difference = size_difference(F.col("text"), model.good, model.bad)
    slope, base = (float(w) for w in model.curve)
    return docs.withColumn(column, 1 / (1 + F.exp(-(difference * slope + base))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``held_out`` marks the documents whose labels the model has not seen.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    scored = with_quality(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose score is at least 0.5, with the columns of ``docs``."""
    model = fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    kept = with_quality(docs, model, "_quality").where(F.col("_quality") >= 0.5)
    return kept.select(*(F.col(f"`{name}`") for name in docs.columns))
