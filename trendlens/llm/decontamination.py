"""Finding benchmark items inside documents.

Windows as long as the items slide over every document and get a SimHash.  The
items' fingerprints are indexed by blocks of bits: one within the radius of a
window agrees with it, but for a bit or so, in at least one block.  Candidates
are verified by comparing the word shingles of item and passage, each weighted by
how rare it is among the items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import hashed_words, read_corpus, words_of

#: A changed word breaks two pairs of words.  Items with three words changed keep about half their weight, while
#: passages that have nothing to do with an item hardly ever share a tenth.
SHINGLE_WORDS = 2
SIMILARITY = 0.35
#: Shorter items are ordinary phrases, which tell nothing about a leak; they aren't searched.
LEAST_WORDS = 8
#: Items searched in one pass over the documents, which bounds what every task holds.
ITEMS_AT_ONCE = 20_000
#: Largest number of bits in which a window and an item's fingerprint may differ.
RADIUS = 10
BLOCKS = 4
#: Item lengths less than this factor apart share one window length.
STEP = 1.25
LONGEST_WINDOW = 127
#: Texts, and positions in them, handled at once.
TEXTS = 256
POSITIONS = 1 << 14

#: Every byte with its bits spread over the eight bytes of a word, so that eight bits are counted in one addition.
SPREAD = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], dtype=np.uint64)
TOP_BITS = np.uint64(0x8080808080808080)


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each of the 64 bits, eight to a word; differences of up to 127 hashes are exact."""
    sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    SPREAD[hashes.view(np.uint8)].reshape(-1, 8).cumsum(axis=0, dtype=np.uint64, out=sums[1:])
    return sums


def window_fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words (127 at most), given the running counts of their hashes.

    A bit is set where over half of the window's words set it.
    """
    count = sums[length:] - sums[:-length]
    # adding 127 - half carries into the top bit of each byte where more than half are set
    count += np.uint64((127 - length // 2) * 0x0101010101010101)
    count &= TOP_BITS
    return np.packbits(count.view(np.uint8), bitorder="little").view("<u8")


class ItemIndex:
    """The items' fingerprints by window length, block of bits and value of that block."""

    def __init__(self, items: list[tuple[int, list[bytes]]], radius: int = RADIUS):
        self.radius = radius
        self.shingles = {item: shingle_counts(words) for item, words in items}
        self.sizes = {item: len(words) for item, words in items}
        often = Counter(shingle for found in self.shingles.values() for shingle in found)
        self.weights = {shingle: 1 + math.log(len(items) / n) for shingle, n in often.items()}
        self.by_length: dict[int, list[tuple[int, int, int]]] = {}
        for item, words in items:
            length = min(len(words), LONGEST_WINDOW, int(STEP ** int(math.log(len(words), STEP) + 1e-9)))
            prints = window_fingerprints(bit_sums(hashed_words([b" ".join(words)])[0]), length)
            for start in {0, len(prints) // 2, len(prints) - 1, *range(0, len(prints), LONGEST_WINDOW)}:
                self.by_length.setdefault(length, []).append((int(prints[start]), item, start))
        self.tables = {length: self._table(found) for length, found in self.by_length.items()}

    def _table(self, found: list[tuple[int, int, int]]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """For each block, which values come near an item's, and these values in order with their fingerprints.

        The bits in which blocks may differ add up, with one more for each, to one
        more than the radius: where all blocks differ in more, so do the fingerprints.
        """
        marks, lists = np.zeros((BLOCKS, 1 << 16), bool), []
        for block in range(BLOCKS):
            near = np.array([sum(bits) for n in range((self.radius + 1 + block) // BLOCKS)
                             for bits in combinations([1 << bit for bit in range(16)], n)])
            values = np.concatenate([(value >> 16 * block & 0xFFFF) ^ near for value, _, _ in found])
            order = values.argsort(kind="stable")
            marks[block, values] = True
            lists.append((values[order], order // len(near)))
        return marks, lists

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Windows within the radius of an item's: first word, length, item and where in the item it begins."""
        longest = max(self.tables, default=1)
        for start in range(0, len(hashes), POSITIONS):
            sums = bit_sums(hashes[start:start + POSITIONS + longest - 1])
            for length, (marks, lists) in self.tables.items():
                if len(sums) <= length:
                    continue
                known = self.by_length[length]
                prints = np.array([value for value, _, _ in known], np.uint64)
                windows = window_fingerprints(sums, length)[:POSITIONS]
                for block, (values, owners) in enumerate(lists):
                    part = windows.view("<u2")[block::BLOCKS]
                    at = marks[block][part].nonzero()[0]
                    first = np.searchsorted(values, part[at])
                    times = np.searchsorted(values, part[at], "right") - first
                    at = np.repeat(at, times)
                    entry = np.arange(len(at)) + np.repeat(first - (times.cumsum() - times), times)
                    close = np.bitwise_count(windows[at] ^ prints[owners[entry]]) <= self.radius
                    for x, owner in zip(at[close].tolist(), owners[entry[close]].tolist(), strict=True):
                        yield start + x, length, *known[owner][1:]

    def similarity(self, item: int, words: list[bytes]) -> float:
        """Weight of the shingles both have, over that of all; repeats count."""
        there, here = self.shingles[item], shingle_counts(words)
        if not there.keys() & here.keys():
            return 0.0
        heaviest = 1 + math.log(max(1, len(self.sizes)))
        weight = {shingle: self.weights.get(shingle, heaviest) for shingle in there.keys() | here.keys()}
        total = sum(w * max(there[s], here[s]) for s, w in weight.items())
        return sum(w * min(there[s], here[s]) for s, w in weight.items()) / total if total else 0.0

    def matches(self, texts: list[bytes | None], similarity: float) -> dict[tuple[int, int], tuple[float, int]]:
        """By text and item found, the similarity and first word of the most similar passage."""
        hashes, sizes = hashed_words(texts)
        ends = sizes.cumsum()
        places = set()
        for at, length, item, offset in self.candidates(hashes):
            text = int(np.searchsorted(ends, at, "right"))
            if at + length <= ends[text]:  # else it runs over the end of a text
                places.add((text, item, max(0, at - int(ends[text] - sizes[text]) - offset)))
        words = {text: words_of(texts[text]) for text in {text for text, _, _ in places}}
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, start in sorted(places):
            alike = self.similarity(item, words[text][start:start + self.sizes[item]])
            if alike >= similarity and alike > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = (alike, start)
        return best


def shingle_counts(words: list[bytes]) -> Counter:
    """How often each pair of neighbouring words occurs; a single word is a run of its own."""
    if len(words) <= SHINGLE_WORDS:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Where documents hold benchmark items.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for the most
    similar passage of every item that a document has; other documents have no
    row.  Items of fewer than eight words or without text match nothing, and neither
    do documents without text.  The benchmark, not the corpus, is held in memory
    by every task; a large one is searched part by part.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    parts = 1 + items.count() // ITEMS_AT_ONCE
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return reduce(DataFrame.unionByName, (_passages(docs, items.where(part == at), similarity) for at in range(parts)))


def _passages(docs: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """What :func:`benchmark_passages` finds of a benchmark that fits in memory."""
    items = [(at, row["item_id"], words_of(bytes(row["text"]))) for at, row in enumerate(benchmark.collect())]
    names = {at: item for at, item, _ in items}
    wanted = [(at, words) for at, _, words in items if len(words) >= LEAST_WORDS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(wanted)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                ids = batch.doc_id.iloc[start:start + TEXTS]
                found = index.matches(batch.text.iloc[start:start + TEXTS].tolist(), similarity)
                yield pd.DataFrame({"doc_id": ids.iloc[[text for text, _ in found]].reset_index(drop=True),
                                    "item_id": [names[item] for _, item in found],
                                    "similarity": [alike for alike, _ in found.values()],
                                    "first_word": [first for _, first in found.values()]})

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
            f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, similarity double, first_word bigint"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(scan, kinds)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item; see :func:`benchmark_passages`."""
    return benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; rows without an id stay."""
    found = benchmark_passages(docs, read_corpus(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
