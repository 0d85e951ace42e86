"""Token alignment against a plain version that walks over one text at a time."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import documents, prose
from trendlens.llm.token_alignment import byte_letters, document_alignments, leaf_groups


def plain_groups(tokenizer_dir: str, texts: dict) -> dict:
    """Groups of (A ids, B ids) by document, from the vocabularies' own libraries."""
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    letters, found = byte_letters(), {}

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode()

    for key, text in texts.items():
        found[key] = []
        if not text:
            continue
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            continue
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (gap := sum(len(x) for _, x in left) - sum(len(x) for _, x in right)) != 0:
                (right if gap > 0 else left).append((b if gap > 0 else a).pop(0))
            found[key].append(([i for i, _ in left], [i for i, _ in right]))
    return found


def test_alignment_equals_plain_version(spark, scratch_dir):
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {i: prose(i, 1 + i % 7) for i in range(60)}
    texts |= {70: None, 71: "", 72: " ", 73: "a ▁ b", 74: "<|endoftext|> <s> </s>", 75: "漢字 🎉 ñandú x\r\n\t y", 76: "a" * 3000,
              77: "  two  spaces  ", 78: prose(3), 79: "don't they'll 12345,678 $$$$", 80: "\x00\x1c\x85é　.", 81: "ab" * 900}
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {row.doc_id: row for row in document_alignments(spark, scratch_dir).collect()}
    groups, holders = plain_groups(tokenizer_dir, texts), defaultdict(int)
    links = {key: Counter((a, b) for left, right in parts for a in left for b in right) for key, parts in groups.items()}
    for counts in links.values():
        for pair in counts:
            holders[pair] += 1
    best: dict = defaultdict(int)
    for (a, _), count in holders.items():
        best[a] = max(best[a], count)
    assert found.keys() == texts.keys()
    for key, parts in groups.items():
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in parts)
        assert found[key] == (
            key, sum(len(x) for x, _ in parts), sum(len(x) for _, x in parts), len(parts), sum(links[key].values()),
            sum(n for (a, b), n in links[key].items() if holders[a, b] == best[a]),
            sum(n * holders[pair] for pair, n in links[key].items()), sha256(written.encode()).hexdigest() if parts else ""), key
    assert not groups[73] and groups[74] and groups[76]


@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30)), st.integers(31, 40)), min_size=1, max_size=5))
def test_groups_end_at_every_shared_end(intervals):
    a, b, a_first, b_first, start = [], [], [], [], 0
    for inner_a, inner_b, size in intervals:
        a_first.append(len(a))
        b_first.append(len(b))
        a += [start + x for x in sorted(inner_a | {size})]
        b += [start + x for x in sorted(inner_b | {size})]
        start += size
    found_a, found_b = leaf_groups(*map(np.array, (a, b, a_first, b_first)))
    shared = sorted(set(a) & set(b))
    assert found_a.tolist() == [0] + [a.index(x) + 1 for x in shared[:-1]]
    assert found_b.tolist() == [0] + [b.index(x) + 1 for x in shared[:-1]]


def test_odd_rows_and_no_rows(spark, scratch_dir, odd_documents, no_documents):
    odd_documents.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    found = document_alignments(spark, f"{scratch_dir}/odd").collect()
    assert len(found) == odd_documents.count() and all(row.n_a for row in found if row.doc_id in (None, 2, 3, 4, 5, 6, 8, 9))
    no_documents.write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert document_alignments(spark, f"{scratch_dir}/none").count() == 0
