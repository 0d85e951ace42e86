"""Aligning two tokenizers' tokens of the same texts.

Both tokenizers cut a text's bytes; where both cut, tokens before and after belong
to different groups.  Groups are found by divide and conquer: a shared cut near the
middle of an interval splits it, and intervals without one inside are groups.  All
tokens of a group are linked with each other, and links that many documents hold
tell which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.corpus import read_corpus
from trendlens.session import run_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text aligned at once, which bounds a task's memory.
CHUNK_CHARS = 3_000_000
#: Groups with more links are counted by distinct tokens.
MANY_LINKS = 4096

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, chunk bigint, "
           "pairs array<bigint>, times array<bigint>")
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Tokenizers:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the bytes of all their tokens."""

    def __init__(self, byte_json: bytes, piece_model: bytes):
        spec = json.loads(byte_json)
        letters, special = byte_letters(), {token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.b_sizes = np.array([len(token) for token in self.b_bytes], np.int64)
        ids_a, ids_b = range(len(self.a_sizes)), range(len(self.b_bytes))
        #: Every id as it is written within a group and at its end: A's, then B's.
        self.names = [f"{i}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for i in ids]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of a space and each text; none where the ids don't give back its bytes."""
        texts = [text or "" for text in texts]
        a = [self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if text else np.zeros(0, np.int64)
             for text in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            raw = b" " + text.encode()
            if self.a_sizes[a[i]].sum() != len(raw) or b"".join(map(self.b_bytes.__getitem__, b[i])) != raw:
                a[i], b[i] = a[i][:0], []
        return a, [np.array(ids, np.int64) for ids in b]


@lru_cache(1)
def _tokenizers(byte_json: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_json, piece_model)


def leaf_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut intervals at all ends that A's and B's tokens share; returns each group's first token in A and in B.

    ``a_ends`` and ``b_ends`` rise; interval ``i`` holds the tokens from
    ``a_first[i]`` and ``b_first[i]`` to those of the next, and both kinds end
    where it ends.  All intervals of one depth are halved together.  From the
    middle, the search leaps from an end of A's to the next of B's and back until
    they meet, first forwards, then backwards.
    """
    in_b, in_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    shared = b_ends[in_b] == a_ends
    back_a = in_a - (a_ends[in_a] != b_ends)
    lo, hi = a_first, np.append(a_first[1:], len(a_ends)) - 1
    b_lo, leaves = b_first, []
    while len(lo):
        middle = (lo + hi) // 2
        cut = np.full(len(lo), -1)
        for forwards in (True, False):
            open_ = np.flatnonzero((cut < 0) & (lo < hi))
            at = middle[open_] if forwards else middle[open_] - 1
            while len(open_):
                inside = (at < hi[open_]) if forwards else (at >= lo[open_])
                open_, at = open_[inside], at[inside]
                met = shared[at]
                cut[open_[met]] = at[met]
                open_, at = open_[~met], at[~met]
                if forwards:
                    at = in_a[in_b[at]]
                else:
                    before = in_b[at] - 1
                    inside = before >= 0
                    open_, at = open_[inside], back_a[before[inside]]
        whole = cut < 0
        leaves.append((lo[whole], b_lo[whole]))
        lo, hi, b_lo, cut = lo[~whole], hi[~whole], b_lo[~whole], cut[~whole]
        lo, hi, b_lo = np.concatenate([lo, cut + 1]), np.concatenate([cut, hi]), np.concatenate([b_lo, in_b[cut] + 1])
    a_start, b_start = (np.concatenate(x) for x in zip(*leaves, strict=True)) if leaves else (a_first, b_first)
    order = np.argsort(a_start)
    return a_start[order], b_start[order]


def _links(a: np.ndarray, b: np.ndarray, a_start: np.ndarray, b_start: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
           width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The group, the pair (A's id times ``width`` plus B's) and the number of all links between tokens of one group."""
    few = np.flatnonzero(n_a * n_b <= MANY_LINKS)
    left = np.repeat(few, n_a[few])
    a_at = np.arange(len(left)) - np.repeat(n_a[few].cumsum() - n_a[few], n_a[few]) + a_start[left]
    times = n_b[left]
    group = np.repeat(left, times)
    b_at = np.arange(len(group)) - np.repeat(times.cumsum() - times, times) + b_start[group]
    yield group, np.repeat(a[a_at], times) * width + b[b_at], np.ones(len(group), np.int64)
    for g in np.flatnonzero(n_a * n_b > MANY_LINKS):
        ids_a, count_a = np.unique(a[a_start[g]:a_start[g] + n_a[g]], return_counts=True)
        ids_b, count_b = np.unique(b[b_start[g]:b_start[g] + n_b[g]], return_counts=True)
        pairs = (ids_a[:, None] * width + ids_b).ravel()
        yield np.full(len(pairs), g), pairs, np.outer(count_a, count_b).ravel()


def align(tokenizers: Tokenizers, texts: list[str | None]) -> pd.DataFrame:
    """Per text: its tokens, groups and links, the groups' digest, and its distinct pairs with their number of links."""
    parts_a, parts_b = tokenizers.encode(texts)
    size_a, size_b = (np.array([len(part) for part in parts], np.int64) for parts in (parts_a, parts_b))
    a, b, width = np.concatenate(parts_a), np.concatenate(parts_b), len(tokenizers.b_bytes)
    some = np.flatnonzero(size_a)
    out = pd.DataFrame({"n_a": size_a, "n_b": size_b, "n_groups": 0, "n_links": 0, "groups_sha256": ""})
    none = np.zeros(0, np.int64)
    out["pairs"], out["times"] = [none] * len(texts), [none] * len(texts)
    if not len(some):
        return out
    first_a, first_b = size_a.cumsum() - size_a, size_b.cumsum() - size_b
    a_start, b_start = leaf_groups(tokenizers.a_sizes[a].cumsum(), tokenizers.b_sizes[b].cumsum(), first_a[some], first_b[some])
    n_a, n_b = np.diff(a_start, append=len(a)), np.diff(b_start, append=len(b))
    text_of = some[np.searchsorted(first_a[some], a_start, "right") - 1]
    out["n_groups"] = np.bincount(text_of, minlength=len(texts))

    # The written groups: A's tokens stand before B's of the same group.
    named = np.empty(len(a) + len(b), np.int64)
    a_end, b_end = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_end[a_start + n_a - 1] = b_end[b_start + n_b - 1] = 1
    named[np.arange(len(a)) + np.repeat(b_start, n_a)] = a + a_end * len(tokenizers.a_sizes)
    named[np.arange(len(b)) + np.repeat(a_start + n_a, n_b)] = b + b_end * width + 2 * len(tokenizers.a_sizes)
    ends = (size_a + size_b).cumsum()
    digests = [""] * len(texts)
    for i in some:
        written = "".join(map(tokenizers.names.__getitem__, named[ends[i] - size_a[i] - size_b[i]:ends[i]].tolist()))
        digests[i] = sha256(written[:-1].encode()).hexdigest()
    out["groups_sha256"] = digests

    group, pair, times = (np.concatenate(x) for x in zip(*_links(a, b, a_start, b_start, n_a, n_b, width), strict=True))
    key = text_of[group] * (len(tokenizers.a_sizes) * width) + pair
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times[order], starts)
    owner, pair = np.divmod(key[starts], len(tokenizers.a_sizes) * width)
    limits = np.searchsorted(owner, np.arange(1, len(texts)))
    out["pairs"], out["times"] = np.split(pair, limits), np.split(times, limits)
    out["n_links"] = [int(part.sum()) for part in out["times"]]
    return out


def aligned_documents(docs: DataFrame, folder: str, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align two tokenizers over all documents and weigh every link by how many documents hold its pair of ids.

    The vocabularies are a byte-level BPE (``tokenizers`` JSON) and a piece BPE
    (``sentencepiece`` model).  Returns ``doc_id``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is the most
    widespread of its A id, ties included; ``count_sum`` over the links'
    document counts; and ``groups_sha256``.  Null and empty texts, and texts that
    either vocabulary can't give back byte for byte, have no tokens: all zeros and
    an empty digest.  Repeated rows count as documents of their own.

    Texts are tokenized once.  Links are written to ``folder`` in chunks of
    documents; only each chunk's distinct pairs meet the counts of the whole corpus.
    """
    spark = docs.sparkSession
    files = []
    for name in (byte_vocabulary, piece_vocabulary):
        with open(name, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(tuple(files))
    width = len(sentencepiece.SentencePieceProcessor(model_proto=files[1]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, chunk = _tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch.text.str.len().fillna(0).to_numpy(np.int64)
            for _, part in batch.groupby((sizes.cumsum() - sizes) // CHUNK_CHARS):
                found = align(tokenizers, part.text.tolist())
                yield found.assign(doc_id=part.doc_id.astype("Int64").to_numpy(), chunk=chunk)[
                    [column.split()[0] for column in ALIGNED.split(", ")]]
                chunk += 1

    docs.select("doc_id", "text").mapInPandas(run, ALIGNED).write.option("compression", "zstd").parquet(f"{folder}/links")
    links = spark.read.schema(ALIGNED).parquet(f"{folder}/links")
    (links.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("docs"))
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    of_a = Window.partitionBy(F.floor(F.col("pair") / width))  # at most one row for each id of B
    totals = (pairs.groupBy("pair").agg(F.sum("docs").alias("total"))
              .withColumn("is_best", F.col("total") == F.max("total").over(of_a)))
    known = pairs.select("chunk", "pair").join(totals, "pair")

    def weigh(found: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        sizes = found.pairs.str.len().to_numpy(np.int64)
        owner = np.repeat(np.arange(len(found)), sizes)
        at = np.searchsorted(known.pair.to_numpy(), np.concatenate(found.pairs.to_list()))
        times = np.concatenate(found.times.to_list())
        sums = np.zeros((2, len(found)), np.int64)
        if len(at):
            np.add.at(sums[0], owner, times * known.is_best.to_numpy(np.int64)[at])
            np.add.at(sums[1], owner, times * known.total.to_numpy(np.int64)[at])
        found = found.assign(n_best=sums[0], count_sum=sums[1], doc_id=found.doc_id.astype("Int64"))
        return found[[column.split()[0] for column in RESULT.split(", ")]]

    return links.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(weigh, RESULT)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece vocabulary of ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_corpus(spark, data_dir, "documents"), run_folder(spark, "alignment"),
                             os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
