"""Counting tokens with a unigram model, once for every distinct word and shared beginning.

A word's tokens are the pieces of the vocabulary that spell it with the highest
total score.  The distinct words of many texts, in alphabetical order, are a trie
read depth first: the best scores up to the letters that a word shares with the
one before are kept, and only those of its other letters are computed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import read_corpus

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Words whose counts a task keeps, and texts whose new words it looks at together.
REMEMBERED = 500_000
TEXTS = 512


def read_vocabulary(path: str) -> dict[str, float]:
    """Scores of the pieces of a sentencepiece vocabulary.

    Its pieces are ordered by frequency, so a piece's log probability is taken
    from its rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts the tokens of words; remembers words it has seen."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Count new words: letters shared with the word before keep their scores."""
        scores, longest = self.scores, self.longest
        best, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            spelled = WORD_START + word
            shared = len(os.path.commonprefix((before, spelled)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(spelled) + 1):
                # a letter that no piece spells is written as its bytes
                letter = len(spelled[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + letter * self.unknown, tokens[end - 1] + letter
                for start in range(max(0, end - longest), end):
                    score = scores.get(spelled[start:end])
                    if score is not None and (best[start] + score, -tokens[start] - 1) > (top, -count):
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            before = spelled

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of every text; 0 for null."""
        split = [text.split() if text else [] for text in texts]
        new = set().union(*split) - self.counts.keys()
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts.clear()
            new = set().union(*split)
        self.add(new)
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Number of tokens of the whole text under a vocabulary's ``scores``; 0 for null and blank texts."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(scores)
        for batch in batches:
            yield pd.Series([n for start in range(0, len(batch), TEXTS)
                             for n in counter.count(batch.iloc[start:start + TEXTS].tolist())], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document: ``doc_id`` and ``n_tokens``.

    ``vocabulary`` is the path of a sentencepiece model; by default one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), read_vocabulary(path)).alias("n_tokens"))
