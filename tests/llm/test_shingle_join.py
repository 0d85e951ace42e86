"""The similarity join of shingle sets against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import documents, words
from trendlens.llm import shingle_join
from trendlens.llm.shingle_join import fragment_keys, shingle_groups, similar_documents


def shingles(text) -> set:
    split = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    split = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in split]
    return {tuple(split[i:i + 3]) for i in range(max(1, len(split) - 2))} if split else set()


def groups(texts: dict) -> dict:
    """Size of every text's set and the smallest id that links reach, by comparing all pairs."""
    sets, root = {key: shingles(text) for key, text in texts.items()}, {key: key for key in texts}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {key: (len(sets[key]), top(key)) for key in texts}


def near_copies(seed: int, count: int, size: int) -> list[str]:
    """Copies of copies, each with a word changed, added or left out."""
    pick, found = random.Random(seed), [words(seed, size)]
    while len(found) < count:
        copy = list(found[0] if pick.random() < 0.5 else pick.choice(found))
        for _ in range(pick.randint(1, 2)):
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice([[], ["New"], [copy[at], "more"]])
        found.append(copy)
    return [" ".join(copy) for copy in found]


@pytest.mark.parametrize("crowd", [2, 7, 2048])
def test_groups_equal_comparing_all_pairs(spark, scratch_dir, crowd):
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE two three", "É a b", "é a b"]
    for seed, (count, size) in enumerate([(60, 70), (40, 150), (12, 24), (12, 11), (5, 900)]):
        texts += near_copies(seed, count, size)
    random.Random(5).shuffle(texts)
    texts = dict(enumerate(texts))
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in similar_documents(documents(spark, texts), f"{scratch_dir}/work", crowd).collect()}
    assert found == groups(texts)
    assert len({component for _, component in found.values()}) < len(texts) - 60


def test_large_crowd_splits_into_few_rows(spark):
    """Near copies of one set are hardly ever repeated for the shingles that they lack or add."""
    pick, members = random.Random(3), []
    for i in range(300):
        lost = pick.randrange(0, 40)
        parts = sorted(set(range(400)) - set(range(start := pick.randrange(360), start + lost))) + [1000 * (i + 1) + k for k in range(lost)]
        members.append((1, i, len(parts), parts))
    links, finer = shingle_join._thinned(spark.createDataFrame(members, "crowd bigint, set_id bigint, size bigint, parts array<bigint>"))
    assert links.count() > 100
    assert finer.count() < 10 * len(members)


def test_candidates_are_found_in_several_scans(spark, scratch_dir, monkeypatch):
    texts = dict(enumerate(near_copies(1, 20, 80) + near_copies(2, 20, 60)))
    for scans in (8, 1):  # all parts are sent to the tasks, or the texts are joined in one go
        monkeypatch.setattr(shingle_join, "SMALL_TABLE", 10)
        monkeypatch.setattr(shingle_join, "SCANS", scans)
        found = similar_documents(documents(spark, texts), f"{scratch_dir}/{scans}").collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == groups(texts)


@settings(max_examples=300, deadline=None)
@given(st.integers(9, 400), st.integers(0, 2**32), st.floats(0, 1))
def test_similar_sets_share_a_fragment(size, seed, skew):
    """However a pair at the threshold differs, it has a key in common."""
    pick = np.random.default_rng(seed)
    whole = np.unique(pick.integers(0, 2**64, size * 2, np.uint64) >> np.uint64(pick.integers(0, 3)))
    small = pick.choice(whole, min(size, len(whole)), replace=False)
    added = int(skew * (len(small) // 9))
    rest = np.setdiff1d(whole, small)
    lost = 0
    while 19 * (added + lost + 1) <= 2 * len(small) + added - lost - 1:
        lost += 1
    other = np.union1d(small[lost:], rest[:added])
    small.sort()
    if not np.array_equal(small, other) and 19 * len(np.setxor1d(small, other)) <= len(small) + len(other):
        assert np.intersect1d(fragment_keys(small), fragment_keys(other)).size


def test_odd_rows_and_no_rows(spark, scratch_dir, odd_documents, no_documents):
    odd_documents.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    found = sorted((row.doc_id is None, row.doc_id or 0, row.component_id) for row in shingle_groups(spark, f"{scratch_dir}/odd").collect())
    assert [x for _, _, x in found] == [0, 1, 2, 3, 4, 5, 5, 5, 8, 9, None]
    no_documents.write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert shingle_groups(spark, f"{scratch_dir}/none").count() == 0
