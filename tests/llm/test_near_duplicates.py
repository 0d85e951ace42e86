"""SimHash fingerprints and groups against plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.conftest import documents, prose
from trendlens.llm.components import connected_components, forest
from trendlens.llm.simhash import near_duplicate_groups, near_links, one_of_each_group, simhash


def _plain_simhash(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(values: list[int], distance: int) -> list[set[int]]:
    groups = {v: {v} for v in values}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= distance and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    return sorted({frozenset(g) for g in groups.values()}, key=min)


@pytest.mark.parametrize("text", [None, "", " \t", "A", "a B", "a b c", "Ä É a b ñ\x0bC d", prose(1), "x " * 999])
def test_fingerprints_match_their_definition(text):
    assert simhash(text.encode() if text is not None else None) == _plain_simhash(text)


@pytest.mark.parametrize("bucket_rows", [4096, 4])
def test_links_join_exactly_what_near_pairs_join(spark, bucket_rows):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1, 7, 15}
    for value in list(values)[:30]:
        for _ in range(5):
            value ^= sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, 4)))
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 3, bucket_rows)
    root = {r.node: r.root for r in connected_components(links).collect()}
    groups = {}
    for value in signed:
        groups.setdefault(root.get(value, value), set()).add(value % 2 ** 64)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, _plain_groups(sorted(values), 3)))


def test_long_chains_are_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.where("a < 0")).count() == 0
    assert forest(5, [(np.array([3, 4]), np.array([4, 1]))]).tolist() == [0, 1, 2, 1, 1]


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, {5: prose(1, 40), 3: prose(1, 40), 9: prose(1, 40) + " ok", 4: prose(2), 7: prose(3)})
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]


def test_odd_rows(spark, odd_documents, no_documents):
    groups = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(odd_documents).collect()}
    assert {(0, 0, 0), (1, 0, 0), (2, 0, 0)} <= groups
    assert {g[2] for g in groups if g[0] in (5, 6)} == {5}
    kept = [r.doc_id for r in one_of_each_group(spark, odd_documents, "").collect()]
    assert sorted(kept, key=str) == [0, 3, 4, 5, 8, 9, None]
    assert near_duplicate_groups(no_documents).count() == 0
