"""Classifiers, language-model scores and token counts on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from tests.llm.conftest import documents, prose, words
from trendlens.llm.corpus import is_held_out
from trendlens.llm.language_model import SMOOTHING, START, score_like
from trendlens.llm.quality import fit_quality, good_documents, with_quality
from trendlens.llm.token_counts import WORD_START, TokenCounter, token_count
from trendlens.llm.toxicity import (GRAMMAR, INSULTS, NEGATION, REPORTED, TARGETED, THREAT, WORD_CLASSES, Reader,
                                    clause_features, fit_toxicity)


def _labelled(spark, folder, ill):
    """120 documents, every third one made worse by ``ill``, with their labels written to ``folder``."""
    texts = {k: ill(k) if k % 3 == 0 else prose(k) for k in range(120)}
    labels = spark.createDataFrame([(k, int(k % 3 != 0), int(k % 3 == 0)) for k in texts],
                                   "doc_id bigint, quality int, toxic int")
    labels.write.parquet(folder + "/labels.parquet")
    return documents(spark, texts), labels


def test_quality_of_unseen_texts(spark, scratch_dir):
    docs, labels = _labelled(spark, scratch_dir, lambda k: prose(k).replace(" ", "*** ").upper())
    scored = with_quality(docs, fit_quality(docs, labels)).where(is_held_out(F.col("doc_id"))).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored)
    kept = good_documents(spark, docs.withColumn("score", F.lit("mine")), scratch_dir)
    assert kept.columns == [*docs.columns, "score"] and 75 <= kept.count() <= 85


def test_toxicity_learns_insults_and_their_endings(spark, scratch_dir):
    # "zorkel" is an insult made up for this test
    docs, labels = _labelled(spark, scratch_dir,
                             lambda k: prose(k) + f" Du zorkel{words(k, 1)[0]} und zorkel{words(k + 1, 1)[0]}.")
    lexicon, curve = fit_toxicity(docs, labels)
    assert any("zorkel".startswith(term) or term.startswith("zorkel") for term in lexicon)
    new = documents(spark, {1: "Ein zorkelheim kommt.", 2: prose(500)}).select(
        "doc_id", clause_features(F.col("text"), lexicon).alias("f")).select("doc_id", "f.*").collect()
    score = {r.doc_id: r.strongest * curve[0] + r.total * curve[1] + curve[2] for r in new}
    assert score[1] > 0 > score[2]


def test_clauses_weigh_insults_by_what_surrounds_them():
    read = Reader(dict.fromkeys(INSULTS, 3.0)).clause_weights
    plain, aimed, denied, quoted = (read(text)[0] for text in (
        "what an idiot", "you are an idiot", "this is not an idiot", "he said idiot"))
    assert denied < plain < aimed and quoted < aimed
    assert read("i will kill you. a fine day") == [3.0]
    threat, denied, quoted, game = (sum(read(text)) for text in (
        "I will kill you", "I will not kill you", "he said he will kill you", "I will beat you at chess"))
    assert threat > quoted > denied > game == 0
    assert read("nothing here! not. one idiot")[-1] == 3.0  # a negation ends with its clause
    assert read("") == []


def test_the_composed_machine_does_what_its_parts_do():
    parts, pick = (NEGATION, REPORTED, TARGETED, THREAT), random.Random(5)
    for _ in range(200):
        whole, states = 0, [0] * len(parts)
        for word in pick.choices(WORD_CLASSES, k=12):
            moves = [part.get((state, word), (state, 1.0, 0.0)) for part, state in zip(parts, states, strict=True)]
            states = [move[0] for move in moves]
            whole, factor, own = GRAMMAR[whole][word]
            assert math.isclose(factor, math.prod(move[1] for move in moves)) and own == sum(move[2] for move in moves)


def test_short_insults_are_learned_whole(spark, scratch_dir):
    # "zok" is an insult made up for this test
    docs, labels = _labelled(spark, scratch_dir, lambda k: prose(k) + " You zok.")
    lexicon, _ = fit_toxicity(docs, labels)
    read = Reader(lexicon).clause_weights
    assert read("you zok")[0] > 0 and read("you zokel") == []


def test_target_texts_score_higher(spark):
    docs = documents(spark, {k: " ".join(random.Random(k).choices(["red", "green"] if k % 2 else ["up", "down"], k=40))
                             for k in range(20)} | {50: None, 51: ""})
    rows = {r.doc_id: r for r in score_like(docs, docs.where("doc_id in (1, 3, 5, 7)")).collect()}
    assert min(rows[k].score for k in range(1, 20, 2)) > max(rows[k].score for k in range(0, 20, 2))
    assert rows[50].score == rows[51].score == 0 and rows[1].n_words == 40
    assert math.isclose(rows[3].score, rows[3].background_loss - rows[3].target_loss)


def test_rarer_words_are_learned_as_well(spark):
    frequent = [f"w{k}" for k in range(START - 1)]
    texts = {k: " ".join(random.Random(k).choices(["red", "green", "w1", "w2"] if k % 2 else ["up", "down", "w1", "w2"],
                                                  k=9)) for k in range(20)} | {50: " ".join(frequent * 120)}
    good = {1, 3, 5, 7}
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in score_like(docs, docs.where(F.col("doc_id").isin(good))).collect()}
    assert min(rows[k].score for k in range(1, 20, 2)) > max(rows[k].score for k in range(0, 20, 2))

    words = {k: ["", *text.split()] for k, text in texts.items()}
    sizes = [sum(len(words[k]) - 1 for k in some) for some in (good, texts)]
    for k in range(20):
        losses = []
        for some, size in zip((good, texts), sizes, strict=True):
            scale = sizes[0] / size
            pairs = Counter(pair for j in some if j != k for pair in pairwise(words[j]))
            single = Counter(w for j in some for w in words[j] if j != k or w in ("", "w1", "w2"))
            losses.append(sum(
                math.log(scale * single[v] + SMOOTHING)
                - math.log(scale * pairs[v, w] + SMOOTHING * (scale * single[w] + 1) / (sizes[0] + START + 3))
                for v, w in pairwise(words[k])) / 9)
        assert math.isclose(rows[k].target_loss, losses[0], rel_tol=1e-5)
        assert math.isclose(rows[k].background_loss, losses[1], rel_tol=1e-5)


def test_token_counts_match_every_segmentation():
    pick = random.Random(1)
    pieces = {"".join(pick.choices("ab" + WORD_START, k=pick.randint(1, 4))) for _ in range(60)}
    scores = {piece: -pick.random() * 9 for piece in pieces | {"a", "b", WORD_START}}

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        ends = [(scores[text[:n]], best(text[n:])) for n in range(1, len(text) + 1) if text[:n] in scores]
        return max((score + rest[0], rest[1] - 1) for score, rest in ends)

    for _ in range(40):
        some = ["".join(pick.choices("ab", k=pick.randint(1, 9))) for _ in range(12)]
        assert TokenCounter(scores).count([" ".join(some)]) == [-sum(best(WORD_START + word)[1] for word in some)]
    assert TokenCounter({WORD_START: -1.0}).count(["é", None, " "]) == [3, 0, 0]  # two bytes and the word's start


def test_odd_rows(spark, odd_documents, no_documents, scratch_dir):
    labels = spark.createDataFrame([(1, 1, None), (5, 0, 1), (5, 1, 0), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    for docs in (odd_documents, no_documents):
        count = docs.count()
        for known in (labels, labels.where("false")):
            scores = with_quality(docs, fit_quality(docs, known), "q").collect()
            assert len(scores) == count and all(0 <= r.q <= 1 for r in scores)
            assert len(fit_toxicity(docs, known)[1]) == 3
        assert score_like(docs, docs.where("false")).count() == count
        assert docs.select(token_count(F.col("text"), {WORD_START: -1.0}).alias("n")).where("n >= 0").count() == count
