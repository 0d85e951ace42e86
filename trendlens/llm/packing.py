"""Packing documents into training batches of equal padded length.

Documents become sequences of at most ``longest`` tokens.  A dynamic programme
over the histogram of all sequence lengths chooses the bucket lengths that waste
the fewest padding tokens; inside a bucket, sequences fill batches up to a token
budget.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import read_corpus
from trendlens.session import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits a text before merging bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of blanks are encoded in parts, as the encoder fails on very long ones.
BLANKS = re.compile(r"\s{5000}")

LONGEST = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
BLOCK_ROWS = 50_000


def best_buckets(counts: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths with the least padding for these lengths.

    ``counts`` has how many sequences there are of each length.  Every sequence
    is padded to the smallest chosen length that holds it.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    if not len(lengths):
        return []
    number = np.array([counts[int(x)] for x in lengths], dtype=np.float64)
    rows = np.concatenate([[0.0], number.cumsum()])
    tokens = np.concatenate([[0.0], (number * lengths).cumsum()])
    # cost[j]: least padding of the first j lengths with the buckets so far
    cost = np.concatenate([[0.0], lengths * rows[1:] - tokens[1:]])
    choice = [np.zeros(len(lengths) + 1, dtype=np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        following, chosen = cost.copy(), np.zeros_like(choice[0])
        for j in range(1, len(lengths) + 1):
            padding = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            chosen[j] = padding.argmin()
            following[j] = padding[chosen[j]]
        cost = following
        choice.append(chosen)
    ends, j = [], len(lengths)
    for chosen in reversed(choice):
        if j == 0:
            break
        ends.append(int(lengths[j - 1]))
        j = int(chosen[j])
    return ends[::-1]


def pack(lengths: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place every document of ``lengths`` (``doc_id``, ``n_tokens``) in batches.

    A document longer than ``longest`` is cut into sequences of ``longest``
    tokens and a rest, so no token is lost and the histogram has at most
    ``longest`` lengths.  Documents without tokens (0 or null) need no place and
    have no row.  Returns a row for each sequence: ``doc_id``, ``piece`` (from
    0), ``first_token``, ``n_tokens``, ``padded_tokens`` (its bucket),
    ``batch`` (from 0 in each bucket) and ``place`` in that batch.  Only the
    last batch of a bucket may be short.  Rows that repeat a document are placed
    one by one.
    """
    size = F.col("n_tokens").cast("bigint")
    sequences = (lengths.select("doc_id", size.alias("all")).where("all > 0")
                 .select("doc_id", "all", F.posexplode(F.sequence(F.lit(0), F.col("all") - 1, F.lit(longest))))
                 .select("doc_id", F.col("pos").alias("piece"), F.col("col").cast("bigint").alias("first_token"),
                         F.least(F.col("all") - F.col("col"), F.lit(longest)).cast("int").alias("n_tokens")))
    counts = {row["n_tokens"]: row["n"]
              for row in sequences.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    ends = best_buckets(counts, buckets)
    if not ends:
        return sequences.select("*", F.lit(0).alias("padded_tokens"), F.lit(0).cast("bigint").alias("batch"),
                                F.lit(0).alias("place"))
    fitting = F.coalesce(*(F.when(F.col("n_tokens") <= end, end) for end in ends))
    # A bucket may hold most sequences: blocks of it are numbered apart, then shifted by the blocks before.
    blocks = -(-sum(counts.values()) // block_rows)
    placed = sequences.withColumns({
        "padded_tokens": fitting, "block": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))})
    group = ["padded_tokens", "block"]
    before = (placed.groupBy(*group).agg(F.count("*").alias("rows"))
              .withColumn("before", F.sum("rows").over(
                  Window.partitionBy("padded_tokens").orderBy("block")
                  .rowsBetween(Window.unboundedPreceding, -1))))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "piece")) - 1
    numbered = (placed.withColumn("number", number)
                .join(before.select(*group, F.coalesce("before", F.lit(0)).alias("before")), group)
                .withColumn("number", F.col("number") + F.col("before")))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    return numbered.select("doc_id", "piece", "first_token", "n_tokens", "padded_tokens",
                           F.floor(F.col("number") / room).alias("batch"),
                           (F.col("number") % room).cast("int").alias("place"))


@lru_cache(maxsize=1)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level encoding whose token ranks are in the file ``ranks``."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLITS, mergeable_ranks=tokens, special_tokens={})


def encoded_length(text: str | None, encode: tiktoken.Encoding) -> int:
    """How many tokens a whole text has; 0 for none.  Special tokens' names are ordinary text."""
    start, size = 0, 0
    for blanks in BLANKS.finditer(text or ""):
        size += len(encode.encode_ordinary(text[start:blanks.end()]))
        start = blanks.end()
    return size + len(encode.encode_ordinary((text or "")[start:]))


def token_lengths(text: Column, ranks: str) -> Column:
    """The number of tokens in each text under the vocabulary file ``ranks``."""

    @F.pandas_udf("bigint")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoding(ranks)
        for batch in batches:
            yield pd.Series([encoded_length(text, encode) for text in batch], dtype="int64")

    return lengths(text)


def packed(docs: DataFrame, ranks: str | None = None, **settings: int) -> DataFrame:
    """Pack documents by the number of tokens in their whole texts; see :func:`pack`.

    ``ranks`` is a file of token ranks; by default one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    if not ranks and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a file of token ranks, or set TOKENIZER_DIR to the folder that holds " + RANKS_FILE)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(materialize(docs.select("doc_id", token_lengths(F.col("text"), path).alias("n_tokens"))), **settings)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document of the corpus to training batches; see :func:`pack`."""
    return packed(read_corpus(spark, data_dir, "documents"))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that earlier stages kept."""
    return packed(docs)
