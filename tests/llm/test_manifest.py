"""The Merkle manifest against a plain version that hashes whole levels in memory."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from trendlens.llm.merkle_manifest import (FIELDS, audited_manifest, completed_nodes, level_sizes, log_position, proven,
                                           row_digest)


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the siblings of one of them, level by level."""
    siblings = []
    while len(nodes) > 1:
        first = at // 8 * 8
        siblings += [x for i, x in enumerate(nodes[first:first + 8], first) if i != at]
        nodes, at = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows) -> dict:
    """The whole manifest of rows with distinct ids, by id."""
    trees: dict = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        trees.setdefault(row.lang, []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {name: [leaf(r, r.text) for r in trees[name]] for name in names}
    subroots = [climb(leaves[name], 0)[0] for name in names]
    found = {}
    for place, name in enumerate(names):
        root, above = climb(subroots, place)
        for at, row in enumerate(trees[name]):
            siblings = climb(leaves[name], at)[1] + above
            text = row.text
            if text is not None and crc32(str(row.doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            found[row.doc_id] = (leaves[name][at], subroots[place], root, sha("".join(siblings)), text == row.text)
    return found


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 100, 513])
def test_positions_are_the_order_of_completion(leaves):
    nodes = list(completed_nodes([str(i) for i in range(leaves)], 0, leaves, 0, 9))
    assert [log_position(level, index, leaves) for level, index, _ in nodes] == list(range(sum(level_sizes(leaves))))


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_plain_version(spark, scratch_dir, levels):
    rows = [(i * 7 % 1000, None if i % 11 == 0 else f"Text {i} çÉ" if i % 2 else f"text {i}", lang, None if i % 5 else "s", i)
            for i in range(700) for lang in [None if i % 90 == 0 else ["en", "é", "EN", "", "z" * 40][i % 13 % 5]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    want = expected(docs.collect())
    if levels == 4:
        found = audited_manifest(spark, scratch_dir).collect()
        assert {r.doc_id: r.verified for r in found} == {key: x[4] for key, x in want.items()}
        assert all((r.folded_root == r.root) == r.verified for r in found)
    else:
        leaves = docs.selectExpr("*", "cast(null as string) as seen").withColumn("leaf", row_digest(*map(docs.__getitem__, FIELDS)))
        found = proven(leaves, f"{scratch_dir}/log", levels).collect()
        assert all(r.verified for r in found)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == {key: x[:4] for key, x in want.items()}
    assert len(found) == len(rows)


def test_odd_rows_are_proven(spark, scratch_dir, odd_documents, no_documents):
    odd_documents.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    found = audited_manifest(spark, f"{scratch_dir}/odd").collect()
    assert len(found) == odd_documents.count()
    assert len({r.root for r in found}) == 1 and {r.doc_id for r in found if r.doc_id is None or r.doc_id < 5 and r.verified} >= {None, 0, 1}
    no_documents.write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert audited_manifest(spark, f"{scratch_dir}/none").count() == 0
