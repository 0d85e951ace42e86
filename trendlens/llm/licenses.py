"""Finding licence notices in documents.

Every template is summed up by winnowed fingerprints, the smallest hash among
neighbouring word triples.  An inverted index of them picks the places of a
document where a template may stand, and a banded alignment of the words there
tells how much of the template is present and where.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import hashed_words, read_corpus, words_of

#: Licence notices as their authors ask to have them written.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 terms": "you may not use this file except in compliance with the License. "
                        "You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files, to deal in the Software without restriction",
    "BSD terms": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation",
    "LGPL terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation",
    "AGPL terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                  "published by the Free Software Foundation",
    "ISC terms": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0 long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
GRAM = 3
WINDOW = 2
#: Words by which a passage may be shifted against the template.
BAND = 6
COVERAGE = 0.8
TEXTS = 256

_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _grams(hashes: np.ndarray) -> np.ndarray:
    """A hash for every run of ``GRAM`` words."""
    count = max(0, len(hashes) - GRAM + 1)
    found = np.zeros(count, np.uint64)
    for step in range(GRAM):
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[step:step + count]
    return found * np.uint64(0xBF58476D1CE4E5B9)


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in every window of ``WINDOW`` neighbours, the last of equals."""
    if len(grams) <= WINDOW:
        return np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(axis=1))


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Most template words found in order in ``words``, and the first and last word they take.

    Template word ``i`` may stand within ``BAND`` words of ``i + shift``.
    """
    none = (0, 0, -1, -1)  # matched words, skipped words (negative), first, last
    row: dict[int, tuple[int, int, int, int]] = {}
    for i, wanted in enumerate(template):
        following, left = {}, none
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            best = max(left, row.get(j, none))
            if words[j] == wanted:
                matched, skipped, first, last = row.get(j - 1, none)
                gap = j - last - 1 if last >= 0 else 0
                best = max(best, (matched + 1, skipped - gap, first if first >= 0 else j, j))
            following[j] = left = best
        row = following
    matched, _, first, last = max(row.values(), default=none)
    return matched, first, last


class TemplateIndex:
    """The winnowed fingerprints of the templates and where they stand."""

    def __init__(self, templates: dict[str, str]):
        self.words = {name: words_of(text.encode().translate(_BLANK)) for name, text in templates.items()}
        places = []
        for name, words in self.words.items():
            grams = _grams(hashed_words([b" ".join(words)])[0])
            places += [(int(grams[at]), name, int(at)) for at in winnow(grams)]
        places.sort()
        self.prints = np.array([place[0] for place in places], np.uint64)
        self.places = [place[1:] for place in places]
        self.marks = np.zeros(1 << 16, bool)
        self.marks[(self.prints >> np.uint64(48)).astype(np.int64)] = True

    def find(self, texts: list[bytes | None], coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Text, template, coverage, and the first and last byte.

        Coverage is the share of words that template and passage have in common,
        so words put in between lower it.  Of overlapping matches the best stays.
        """
        texts = [(text or b"").translate(_BLANK) for text in texts]
        hashes, sizes = hashed_words(texts)
        ends = sizes.cumsum()
        grams = _grams(hashes)
        maybe = np.flatnonzero(self.marks[(grams >> np.uint64(48)).astype(np.int64)])
        first = np.searchsorted(self.prints, grams[maybe])
        last = np.searchsorted(self.prints, grams[maybe], "right")
        shifts: dict[int, set[tuple[str, int]]] = {}
        for at, low, high in zip(maybe.tolist(), first.tolist(), last.tolist(), strict=True):
            for name, there in self.places[low:high]:
                text = int(np.searchsorted(ends, at, "right"))
                shifts.setdefault(text, set()).add((name, at - int(ends[text] - sizes[text]) - there))
        for text, found in shifts.items():
            spans = [m.span() for m in _WORD.finditer(texts[text])]
            words = words_of(texts[text])
            taken: dict[str, int] = {}
            matches: list[tuple[float, int, int, int, str]] = []
            for name, shift in sorted(found):
                if shift + BAND <= taken.get(name, -BAND - len(words)):
                    continue
                matched, start, end = align(self.words[name], words, shift)
                size = len(self.words[name]) + end - start + 1 - matched
                if matched and matched >= coverage * size:
                    if start <= taken.get(name, -1):
                        continue
                    taken[name] = end
                    matches.append((-matched / size, -matched, start, end, name))
            kept: list[tuple[int, int, float, str]] = []
            for share, _, start, end, name in sorted(matches):
                if all(end < first or start > last for first, last, _, _ in kept):
                    kept.append((start, end, -share, name))
            for start, end, share, name in sorted(kept):
                yield text, name, share, spans[start][0], spans[end][1]


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Find licence notices in every whole text.

    Returns a row for each: ``doc_id``, ``license`` (the template's name),
    ``coverage`` (share of words in common, in order), ``start`` and ``end``
    (characters from 0, end excluded) and ``notice``, the text between.  Case
    and punctuation don't matter.  Null and empty texts have none.
    """
    wanted = NOTICES if templates is None else templates

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(wanted)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                texts = part.text.tolist()
                rows = [(text, name, share, len(texts[text][:start].decode()), texts[text][start:end].decode())
                        for text, name, share, start, end in index.find(texts, coverage)]
                if not rows:
                    continue
                yield pd.DataFrame({"doc_id": part.doc_id.iloc[[row[0] for row in rows]].reset_index(drop=True),
                                    "license": [row[1] for row in rows], "coverage": [row[2] for row in rows],
                                    "start": [row[3] for row in rows], "end": [row[3] + len(row[4]) for row in rows],
                                    "notice": [row[4] for row in rows]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        scan, f"doc_id {kind}, license string, coverage double, start bigint, end bigint, notice string")


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document of the corpus; see :func:`license_notices`."""
    return license_notices(read_corpus(spark, data_dir, "documents"))
