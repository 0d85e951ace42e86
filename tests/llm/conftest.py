"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return ["".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 3)))
            for _ in range(count)]


def prose(seed: int, sentences: int = 8) -> str:
    """Made-up sentences of ten words."""
    all_words = words(seed, 10 * sentences)
    return " ".join(" ".join(all_words[i:i + 10]).capitalize() + "." for i in range(0, len(all_words), 10))


def documents(spark, texts: dict):
    rows = [(key, text, None, None, None if text is None else len(text)) for key, text in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def odd_documents(spark):
    """Null, empty, blank, very long, repeated and foreign texts, a null id, and a column that clashes with results."""
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "word " * 50_000), (5, prose(5)), (6, prose(5)),
            (6, prose(5)), (None, prose(7)), (8, "çà ñandú ß 漢字 🎉   end"), (9, "?!. ... \n\n\n")]
    return spark.createDataFrame([(key, text, "x", "y", 1, 0.5, "f") for key, text in rows],
                                 DOCS + ", score double, fingerprint string")


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
