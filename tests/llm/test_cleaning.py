"""Line dedup, benchmark passages and licence notices on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import documents, prose, words
from trendlens.llm.corpus import hashed_words, words_of
from trendlens.llm.decontamination import SIMILARITY, ItemIndex, benchmark_passages, bit_sums, window_fingerprints
from trendlens.llm.licenses import NOTICES, license_notices
from trendlens.llm.line_dedup import common_blocks, lines_of, without_lines, without_repeated_lines


def test_repeated_passages_go_from_the_later_document(spark):
    passage = prose(100, 7)
    docs = documents(spark, {
        1: prose(1) + "\n" + passage, 2: prose(2) + " " + passage + "\n" + prose(3), 3: prose(4),
        4: prose(1) + "\n" + passage, 5: prose(4, 2) + "\n" + prose(5)})
    new = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert new[1].text == prose(1) + "\n" + passage and new[3].text == prose(4)
    assert new[2].text == prose(2) + " " + prose(3)
    assert new[4].text == "" and new[4].n_chars == 0
    assert new[5].text == prose(4, 2) + "\n" + prose(5)  # twenty words are no passage


def test_only_aligned_blocks_are_deleted():
    """Three lines stand in document 1, the next two in other documents: these two are no passage."""
    shared = [(0, 12, 1, 0), (1, 12, 1, 1), (2, 12, 1, 2), (3, 3, 9, 0), (4, 3, 7, 5)]
    assert common_blocks(shared, 30) == [0, 1, 2]


def test_passage_of_lines_that_others_had_first(spark):
    lines = [" ".join(words(60 + k, 13)) + "." for k in range(4)]
    docs = documents(spark, {k + 1: prose(k) + " " + line for k, line in enumerate(lines)} | {
        100: prose(10) + " " + " ".join(lines), 200: prose(20) + " " + " ".join(lines) + " " + prose(21)})
    new = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert new[100] == prose(10) + " " + " ".join(lines) and new[200] == prose(20) + " " + prose(21)


def test_rows_that_share_an_id(spark, odd_documents):
    new = without_repeated_lines(odd_documents).where("doc_id in (5, 6)").collect()
    assert sorted((r.doc_id, r.text) for r in new) == [(5, prose(5)), (6, ""), (6, "")]
    docs = documents(spark, {1: prose(1)}).union(documents(spark, {2: prose(1)})).union(documents(spark, {2: prose(2)}))
    assert sorted(r.text for r in without_repeated_lines(docs).where("doc_id = 2").collect()) == ["", prose(2)]


def test_moved_and_repeated_blocks_are_aligned():
    there = [(line, 10, 1, (line + 5) % 10) for line in range(10)]  # the two halves have changed places
    assert common_blocks(there, 50) == list(range(10))
    assert common_blocks(there, 51) == []
    assert common_blocks([(k, 30, 1, 2) for k in range(3)], 30) == [0, 1, 2]


def test_lines_cover_the_text():
    text = b"\n One. Two!  Two! Two?\n\nEnd"
    assert b"".join(text[a:b] for _, a, b in lines_of(text)) == text.lstrip(b"\n")
    assert without_lines(text, set()) == text.decode().lstrip("\n")


def test_benchmark_passages_are_found(spark):
    item, other = prose(50, 4), prose(51, 2)
    changed = item.split()
    changed[20] = "changed"
    docs = documents(spark, {1: prose(1) + " " + item.upper() + " " + prose(2), 2: prose(3), 3: item,
                             4: prose(4) + "\n" + " ".join(changed), 5: " ".join(item.split()[:20])})
    bench = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, bench, 0.7).collect()}
    assert set(found) == {(1, 7), (3, 7), (4, 7)}
    assert found[1, 7].first_word == 80 and found[1, 7].similarity == 1 and found[4, 7].similarity < 1


@pytest.mark.parametrize("changes", [0, 1, 2, 3])
def test_edited_items_are_found(changes):
    """Against comparing every passage with every item; nothing else is reported."""
    pick = random.Random(changes)
    items = [(k, words_of(" ".join(words(900 + k, pick.randint(15, 60))).encode())) for k in range(60)]
    items.append((60, words_of(prose(77, 40).encode())))  # longer than any window
    texts, held = [], set()
    for k, item in items:
        item = list(item)
        for at in pick.sample(range(len(item)), changes):
            item[at] = b"changed%d" % at
        texts += [" ".join(words(k, 40)).encode() + b" " + b" ".join(item) + b" and so on", " ".join(words(2000 + k, 90)).encode()]
        held.add((len(texts) - 2, k))
    index = ItemIndex(items)
    split = [words_of(text) for text in texts]
    plain = {(t, k) for t, there in enumerate(split) for k, item in items
             if any(index.similarity(k, there[at:at + len(item)]) >= SIMILARITY for at in range(max(1, len(there) - len(item) + 1)))}
    found = set(index.matches(texts, SIMILARITY))
    assert plain == held and found <= plain and len(found) >= 0.9 * len(plain)


def test_short_items_are_not_searched(spark):
    docs = documents(spark, {1: "the end " + prose(1), 2: " ".join(words(5, 8))})
    bench = spark.createDataFrame([(1, "the end"), (2, " ".join(words(5, 8)))], "item_id bigint, text string")
    assert [(row.doc_id, row.item_id) for row in benchmark_passages(docs, bench).collect()] == [(2, 2)]


def test_window_fingerprints_and_index_match_brute_force():
    hashes = hashed_words([prose(9, 30).encode()])[0]
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).astype(int)
    plain = [np.packbits(2 * bits[i:i + 20].sum(0) > 20, bitorder="little").view("<u8")[0] for i in range(281)]
    assert window_fingerprints(bit_sums(hashes), 20).tolist() == plain
    index = ItemIndex([(0, words_of(prose(9, 2).encode())), (1, words_of(prose(8, 2).encode()))], radius=24)
    near = {(at, length, item, offset) for length, known in index.by_length.items()
            for at, value in enumerate(window_fingerprints(bit_sums(hashes), length).tolist())
            for other, item, offset in known if (value ^ other).bit_count() <= 24}
    assert near and set(index.candidates(hashes)) == near


def test_licence_notices_and_their_place(spark):
    notice = "Licensed under the Apache\nLicense, version 2.0"
    docs = documents(spark, {1: "Ñandú " + prose(1) + " " + notice + ". " + prose(2), 2: prose(3) + " the License",
                             3: "Released under MIT License", 4: "released  under the MIT license!"})
    found = {r.doc_id: r for r in license_notices(docs).collect()}
    assert found.keys() == {1, 4}
    assert (found[1].license, found[1].notice, found[1].coverage) == ("Apache-2.0", notice, 1.0)
    assert found[1].start == len("Ñandú " + prose(1) + " ") and found[1].end == found[1].start + len(notice)


def test_only_the_best_licence_of_a_passage_is_reported(spark):
    lesser = NOTICES["GPL terms"].replace("General", "Lesser General")
    docs = documents(spark, {1: "Licensed under CC BY-NC 4.0", 2: lesser,
                             3: "Licensed under CC BY 4.0. " + prose(1) + " Released under the MIT License"})
    assert sorted((r.doc_id, r.license, r.coverage) for r in license_notices(docs).collect()) == [
        (1, "CC-BY-NC-4.0", 1.0), (2, "LGPL terms", 1.0), (3, "CC-BY-4.0", 1.0), (3, "MIT", 1.0)]


def test_odd_rows(spark, odd_documents, no_documents):
    bench = spark.createDataFrame([(1, prose(5)), (None, "one")], "item_id bigint, text string")
    for docs, rows in ((odd_documents, 11), (no_documents, 0)):
        new = without_repeated_lines(docs)
        assert new.columns == docs.columns and new.count() == rows
        assert license_notices(docs).count() == 0
        found = benchmark_passages(docs, bench).collect()
        assert sorted((r.doc_id, r.item_id) for r in found if r.item_id) == [(5, 1), (6, 1), (6, 1)] * (rows > 0)
