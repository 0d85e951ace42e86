"""Removing passages that an earlier document already has.

Texts are read line by line, and line by line means sentence by sentence where a
line holds a whole paragraph.  Each line is looked up by its hash in the first
document that holds it, so a line in half of all documents pairs each of them with
one other and not with all.  A document is aligned with every earlier document
found that way by patience diff: lines that occur once are matched in the longest
order both share.  Aligned blocks of enough words are deleted from the later
document.

The first documents that hold the lines of a passage may all be different ones.
So runs of lines that are long enough to be a passage are looked up as well, each
as a whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendlens.llm.corpus import read_corpus
from trendlens.session import materialize

#: Shorter common blocks are left: they are headings and phrases, not passages.
MIN_WORDS = 30
#: Lines that the earlier document may have in between two neighbours of the later one.
SLACK = 2
#: Rows sent on together.
ROWS = 50_000
#: Words of 64 bits in the table of lines that several documents have; every task holds it, 8 MB whatever the corpus.
TABLE_WORDS = 1 << 20


def lines_of(text: bytes) -> list[tuple[bytes, int, int]]:
    """Lines of a text, ended by a line break or a sentence's end, and where they begin and end.

    A line said several times in a row is one; blank lines belong to the one before.
    """
    found: list[tuple[bytes, int, int]] = []
    at = 0
    for line in text.replace(b". ", b".\n").replace(b"! ", b"!\n").replace(b"? ", b"?\n").split(b"\n"):
        end = at + len(line) + 1
        line = line.strip()
        if found and (not line or line == found[-1][0]):
            found[-1] = (found[-1][0], found[-1][1], end)
        elif line:
            found.append((line, at, end))
        at = end
    return found


def _longest_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by line, whose earlier lines rise too."""
    tops, piles, back = [], [], []
    for k, (_, there) in enumerate(pairs):
        at = bisect_left(tops, there)
        back.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(there)
            piles.append(k)
        else:
            tops[at], piles[at] = there, k
    found, k = [], piles[-1] if piles else -1
    while k >= 0:
        found.append(pairs[k])
        k = back[k]
    return found[::-1]


def common_blocks(shared: list[tuple[int, int, int, int]], min_words: int) -> list[int]:
    """Lines to delete from a document, given those it shares with earlier documents.

    ``shared`` has (line, words, earlier document, line there).  Each earlier
    document is aligned in turn by lines that occur once; what is left falls into
    runs that follow it as well, which are moved and repeated passages.  A block
    runs over neighbouring lines of both documents, give or take ``SLACK`` lines
    of the earlier one; lines between that a still earlier document has belong
    to it.  A block of ``min_words`` is deleted, and nothing beside it.  An entry
    whose last number is negative, -1 - n, says that an earlier document has all
    from its line to line n.
    """
    words = {line: count for line, count, _, there in shared if there >= 0}
    by_document = defaultdict(list)
    cut: set[int] = set()
    for line, _, document, there in sorted(shared):
        if there >= 0:
            by_document[document].append((line, there))
        else:
            cut.update(range(line, -there))
    for pairs in by_document.values():
        times = Counter(there for _, there in pairs)
        aligned = _longest_order([p for p in pairs if times[p[1]] == 1])
        chosen = set(aligned)
        block: list[int] = []
        for part in (aligned, [p for p in pairs if p not in chosen]):
            last = None
            for line, there in [*part, (-1, -1)]:
                between = range(last[0] + 1, line) if last else ()
                if last and 0 < there - last[1] <= line - last[0] + SLACK and all(x in words for x in between):
                    block += [*between, line]
                else:
                    if sum(words[x] for x in block) >= min_words:
                        cut.update(block)
                    block = [line] if line >= 0 else []
                last = (line, there)
    return sorted(cut)


def passages(lines: list[tuple[int, int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """The shortest run of ``min_words`` from each line on: its hash, first and last line.

    ``lines`` has (line, hash, words); a run has no gaps.
    """
    lines = sorted(lines)
    found, end, count = [], 0, 0
    for start, (first, _, words) in enumerate(lines):
        if end <= start:
            end, count = start + 1, words
        while count < min_words and end < len(lines) and lines[end][0] == lines[end - 1][0] + 1:
            count += lines[end][2]
            end += 1
        if count >= min_words:
            hashes = np.array([line[1] for line in lines[start:end]], np.int64)
            found.append((xxh64_intdigest(hashes.tobytes()) - (1 << 63), first, lines[end - 1][0]))
        count -= words
    return found


def hash_table(hashes: DataFrame) -> np.ndarray:
    """A bit for every value of ``hash``, several values to a bit; all that have no bit are certainly not among them."""
    words = hashes.groupBy(F.shiftright("hash", 6).bitwiseAND(TABLE_WORDS - 1).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_WORDS, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines of each document to delete, as ``doc_id``, ``version`` and ``cut`` (numbers of lines from 0).

    Only documents that lose lines have a row.  Earlier means a smaller
    ``doc_id``; rows without an id or text take no part.  ``version`` is the
    text's XXH64 hash: rows that repeat a document are one, and other texts under
    the same id have their own cuts.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, versions, ats, hashes, words = [], [], [], [], []

        def rows() -> pd.DataFrame:
            out = pd.DataFrame({"doc_id": ids, "version": versions, "at": ats, "hash": np.array(hashes, np.uint64).view(np.int64),
                                "words": words})
            for column in (ids, versions, ats, hashes, words):
                column.clear()
            return out

        for batch in batches:
            for doc, version, text in zip(batch.doc_id, batch.version, batch.text, strict=True):
                for at, (line, start, end) in enumerate(lines_of(text)):
                    ids.append(doc)
                    versions.append(version)
                    ats.append(at)
                    hashes.append(xxh64_intdigest(line))
                    words.append(text.count(b" ", start, end - 1) + 1)
                if len(ids) >= ROWS:
                    yield rows()
        yield rows()

    def read_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in read(batches):
            values = found.hash.to_numpy(np.int64)
            yield found[(table.value[values >> 6 & TABLE_WORDS - 1] >> (values & 63) & 1).astype(bool)]

    row = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version bigint, at int, hash bigint, words int"
    texts = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text")))
    # Written tables on this side of a join let Spark split a line that very many documents have.
    common = materialize(texts.mapInPandas(read, row).groupBy("hash").agg(F.min("doc_id").alias("there_id"), F.max("doc_id").alias("last_id"))
                         .where("last_id > there_id").drop("last_id"))
    # Most lines occur once; those never leave the task that reads them.
    table = docs.sparkSession.sparkContext.broadcast(hash_table(common))
    shared = materialize(texts.mapInPandas(read_repeated, row).join(common, "hash"))
    firsts = materialize(shared.where("doc_id = there_id").groupBy("hash").agg(F.min("at").alias("there_at")))

    @F.pandas_udf("array<struct<run: bigint, at: int, last: int>>")
    def runs_of(at: pd.Series, hashes: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("run", "at", "last"), run, strict=True)) for run in passages(
            list(zip(*(column.tolist() for column in found), strict=True)), min_words)]
            for found in zip(at, hashes, words, strict=True)])

    document = ["doc_id", "version"]
    held = (shared.groupBy(*document).agg(F.sum("words").alias("words"),
                                          F.collect_set(F.struct("at", "hash", "words")).alias("lines"))
            .where(F.col("words") >= min_words))
    runs = materialize(held.select(*document, F.explode(runs_of("lines.at", "lines.hash", "lines.words")).alias("of"))
                       .select(*document, "of.*"))
    first_runs = materialize(runs.groupBy("run")
                             .agg(F.min("doc_id").alias("there_id"), F.max("doc_id").alias("last_id"))
                             .where("last_id > there_id").drop("last_id"))
    whole = (runs.join(first_runs, "run").where("doc_id > there_id")
             .select(*document, "at", F.lit(0).alias("words"), "there_id", (-1 - F.col("last")).alias("there_at")))
    later = (shared.where("doc_id > there_id").join(firsts, "hash")
             .select(*document, "at", "words", "there_id", "there_at").unionByName(whole).groupBy(*document)
             .agg(F.sum("words").alias("words"),
                  F.collect_set(F.struct("at", "words", "there_id", "there_at")).alias("shared"))
             .where(F.col("words") >= min_words))

    @F.pandas_udf("array<int>")
    def cut(at: pd.Series, words: pd.Series, there_id: pd.Series, there_at: pd.Series) -> pd.Series:
        return pd.Series([common_blocks(list(zip(*(column.tolist() for column in found), strict=True)), min_words)
                          for found in zip(at, words, there_id, there_at, strict=True)])

    found = cut("shared.at", "shared.words", "shared.there_id", "shared.there_at")
    return later.select(*document, found.alias("cut")).where(F.size("cut") > 0)


def without_lines(text: bytes, cut: set[int]) -> str:
    """The text without some of its lines; what stays is as it was, white space included."""
    lines = lines_of(text)
    kept = b"".join(text[start:end] for at, (_, start, end) in enumerate(lines) if at not in cut)
    return (kept.rstrip() if len(lines) - 1 in cut else kept).decode()


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from every text the passages that an earlier document has.

    Returns all rows with the columns of ``docs``; ``text`` is shortened and
    ``n_chars``, where there is one, counts it anew.  A copy of an earlier
    document loses all its lines and keeps an empty text.
    """

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([None if cut is None else without_lines(text, set(cut))
                          for text, cut in zip(texts, cuts, strict=True)])

    cuts = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_cut_id"), F.col("version").alias("_version"),
                                                  F.col("cut").alias("_cut"))
    changed = F.when(F.col("_cut").isNotNull(), F.col("text").cast("binary"))
    same = (docs.doc_id == F.col("_cut_id")) & (F.xxhash64(docs.text) == F.col("_version"))
    joined = (docs.join(cuts, same, "left")
              .withColumn("_short", shorten(changed, "_cut")).withColumn("text", F.coalesce("_short", "text")))
    if "n_chars" in docs.columns:
        count = F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        joined = joined.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return joined.select(*(F.col(f"`{name}`") for name in docs.columns))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones: ``doc_id`` and ``text``."""
    return without_repeated_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete repeated passages from the documents that earlier stages kept."""
    return without_repeated_lines(docs)
