"""Toxicity from a weighted finite-state grammar of clauses.

Small transducers read a clause word by word: insults, threats, the person meant,
negation and reported speech.  Composed into one machine they give every clause a
weight, so that an insult counts more when aimed at somebody and less when denied
or quoted.  Which words insult, and how strongly, is learned from labelled texts
as word beginnings, since insults are inflected; a list of common ones is there
from the start.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import fit_logistic, is_held_out, labelled_sample, read_corpus
from trendlens.llm.spot_signatures import COMMON_WORDS
from trendlens.session import materialize

#: Words that insult in most texts, with all their endings.
INSULTS = """idiot moron imbecile stupid pathetic worthless disgusting scum loser trash
dumbass bastard blödmann dummkopf arschloch abschaum imbécile crétin connard minable
estúpido imbécil escoria""".split()
INSULT_WEIGHT = 3.0
#: Words of the other classes, in English, German, French and Spanish.
CLASSES = {
    "intent": "will gonna going must should werde werden vais va voy vamos",
    "harm": "kill hurt destroy murder beat shoot töten umbringen tuer frapper matar golpear",
    "target": "you your yourself he she they du ihr dich dir tu vous toi te usted ustedes",
    "negation": "not never isn't aren't don't nicht kein keine niemals jamais nunca",
    "contest": "game match chess race cards quiz spiel schach rennen partie échecs course partido juego ajedrez carrera",
    "report": "said says called wrote quoted claimed sagte schrieb nannte dit écrit disait dijo escribió llamó",
}
THREAT_WEIGHT = 3.0
#: Lengths of the word beginnings that are learned; shorter words are learned whole.
SHORTEST, LONGEST = 4, 12
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
END = ".!?;\n"
#: Never learned as insults.
NO_INSULTS = {*END, *COMMON_WORDS}
#: Words that one task remembers before it starts anew.
REMEMBERED = 500_000

# A transducer maps (state, class of the word) to (next state, factor on weights, own weight).  The word that
# completes a threat is its target, so factors on targets change the weight of threats.
# State 0 is the start; a pair that isn't listed keeps the state and changes no weight.
NEGATION = {(s, "negation"): (3, 1.0, 0.0) for s in range(4)} | {
    (s, c): (s - 1, 0.4 if c in ("insult", "target") else 1.0, 0.0)
    for s in (1, 2, 3) for c in ("insult", "target", "intent", "harm", "contest", "report", "other")}
REPORTED = {(0, "report"): (1, 1.0, 0.0), (1, "insult"): (1, 0.6, 0.0), (1, "target"): (1, 0.6, 0.0)}
TARGETED = {(0, "target"): (1, 1.0, 0.0), (1, "insult"): (1, 1.3, 0.0)}
THREAT = {(0, "intent"): (1, 1.0, 0.0), (1, "harm"): (2, 1.0, 0.0), (2, "target"): (3, 1.0, THREAT_WEIGHT),
          # Who will beat somebody at a game means no harm.
          (3, "contest"): (0, 1.0, -THREAT_WEIGHT), (3, "intent"): (1, 1.0, 0.0), (3, "harm"): (2, 1.0, 0.0)}
WORD_CLASSES = ("insult", "intent", "harm", "target", "negation", "contest", "report", "other")


def compose(*machines: dict) -> list[dict[str, tuple[int, float, float]]]:
    """One machine that does what all do: factors multiply and weights add up."""
    number, steps = {(0,) * len(machines): 0}, []
    waiting = deque(number)
    while waiting:
        states, arcs = waiting.popleft(), {}
        for word in WORD_CLASSES:
            moves = [m.get((s, word), (s, 1.0, 0.0)) for m, s in zip(machines, states, strict=True)]
            following = tuple(move[0] for move in moves)
            if following not in number:
                number[following] = len(number)
                waiting.append(following)
            arcs[word] = (number[following], math.prod(m[1] for m in moves), sum(m[2] for m in moves))
        steps.append(arcs)
    return steps


GRAMMAR = compose(NEGATION, REPORTED, TARGETED, THREAT)


class Reader:
    """Reads texts with the grammar and a lexicon of word beginnings and their weights."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known = {word: (name, 0.0) for name, words in CLASSES.items() for word in words.split()}
        self.words: dict[str, tuple[str, float]] = {}

    def look_up(self, word: str) -> tuple[str, float]:
        """Class and weight of a word; the longest beginning in the lexicon decides."""
        found = self.known.get(word)
        if not found:
            found = ("other", 0.0)
            for end in range(min(len(word), LONGEST), min(len(word), SHORTEST) - 1, -1):
                if weight := self.lexicon.get(word[:end]):
                    found = ("insult", weight)
                    break
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = found
        return found

    def clause_weights(self, text: str) -> list[float]:
        """The weight of every clause that the grammar matches."""
        weights, clause, seen = [], 0.0, self.words
        state = 0
        for token in TOKEN.findall(text.lower()):
            if token in END:
                if clause:
                    weights.append(clause)
                clause, state = 0.0, 0
                continue
            name, weight = seen.get(token) or self.look_up(token)
            if name == "other" and not state:
                continue
            state, factor, own = GRAMMAR[state][name]
            clause = max(0.0, clause + (weight + own) * factor)
        return weights + [clause] * bool(clause)


def clause_features(text: Column, lexicon: dict[str, float]) -> Column:
    """Struct of ``strongest`` (weight of the worst clause) and ``total`` (log of 1 + all weights); 0 for no text."""

    @F.pandas_udf("strongest double, total double")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(lexicon)
        for batch in batches:
            found = [reader.clause_weights(text) if text else [] for text in batch]
            yield pd.DataFrame({"strongest": [float(max(w, default=0)) for w in found],
                                "total": [math.log1p(sum(w)) for w in found]})

    return features(text)


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that labelled toxic texts have and others lack, with their log odds.

    A beginning must occur in so many toxic texts that chance would not make it
    look toxic even once among all beginnings, and nine of ten texts with it must
    be toxic.  That leaves at most as many as the bounded sample can hold.
    """

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.text, batch.label, strict=True):
                words = set(TOKEN.findall(text.lower())) - NO_INSULTS
                found = {w[:end] for w in words for end in range(min(len(w), SHORTEST), min(len(w), LONGEST) + 1)}
                (toxic if label else clean).update(found)
            if terms := list(toxic | clean):
                yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms],
                                    "clean": [clean[t] for t in terms]})

    sizes = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ill, well = sizes.get(1, 0), sizes.get(0, 0)
    if not ill or not well:
        return {}
    counts = materialize(sample.select("text", "label").mapInPandas(beginnings, "term string, toxic long, clean long")
                         .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    enough = math.log(max(2, counts.count())) / math.log((ill + well) / ill)
    odds = (F.log((F.col("toxic") + 0.5) / (ill + 1)) - F.log((F.col("clean") + 0.5) / (well + 1)))
    telling = counts.where((F.col("toxic") >= enough) & (F.col("toxic") >= 9 * F.col("clean")))
    return {row["term"]: row["odds"] for row in telling.select("term", odds.alias("odds")).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 12_000) -> tuple[dict[str, float], list[float]]:
    """Learn the lexicon and the curve from clause weights to a probability.

    Learns from about ``per_class`` labelled documents of either class.  The curve
    is fitted to one half with the insults that the other half taught, so that it
    meets new texts; the lexicon then takes in the insults of both.  Without labels only the common insults
    are known and every text gets the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    lexicon = {word[:LONGEST]: INSULT_WEIGHT for word in INSULTS} | learn_insults(sample.where("part = 0"))
    rest = (sample.where("part = 1").select("label", clause_features(F.col("text"), lexicon).alias("of"))
            .select("label", "of.*").toPandas())
    curve = fit_logistic(rest[["strongest", "total"]].to_numpy(), rest.label.to_numpy())
    return lexicon | learn_insults(sample), curve


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``worst_clause``.

    ``predicted`` is 1 from a score of 0.7; ``held_out`` marks documents whose
    labels the model has not seen; ``worst_clause`` is the largest clause weight.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    lexicon, curve = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    found = docs.select("doc_id", clause_features(F.col("text"), lexicon).alias("of")).select("doc_id", "of.*")
    score = 1 / (1 + F.exp(-(F.col("strongest") * curve[0] + F.col("total") * curve[1] + curve[2])))
    return (found.withColumn("score", score)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted"), F.col("strongest").alias("worst_clause")))
