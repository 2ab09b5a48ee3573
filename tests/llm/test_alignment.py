"""Alignment of tokenizers against a plain loop over whole texts with the original libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from made_up_texts import ODD, prose
from tokenizers import Tokenizer

from encore.llm import alignment


def _byte_of():
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def plain_groups():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = _byte_of()

    def groups(text):
        """[(ids a, ids b), ...] of a text, empty if a vocabulary does not spell it."""
        if not text:
            return []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text) for p in [second.id_to_piece(i)]]
        raw = (" " + text).encode()
        if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
            return []
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        found, at = [], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            group = []
            for k, side in enumerate((a, b)):
                own = []
                while at[k] < len(side) and sum(len(t) for _, t in side[:at[k] + 1]) <= end:
                    own.append(side[at[k]][0])
                    at[k] += 1
                group.append(own)
            found.append(tuple(group))
        return found

    return groups


TEXTS = [*(prose(i, 40) for i in range(12)), prose(1, 40), "naïve  café — ﬁne ａ 日本語のテキスト \n\n  x", "end<|endoftext|></s><s> <0x41>",
         "a ▁ b", " lead", "trail ", "tabs\t and\r\n spaces   many", "====" * 70, "don't I'll 12345678 3.14",
         *(t[:300] if t else t for t in ODD)]


@pytest.mark.parametrize("block_chars", [1 << 24, 500])
def test_matches_a_plain_loop(docs_of, plain_groups, monkeypatch, block_chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    grouped = {i: plain_groups(t) for i, t in enumerate(TEXTS, 1)}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in grouped.items()}
    docs_with = Counter(pair for own in links.values() for pair in own)
    most = {}
    for (x, _), n in docs_with.items():
        most[x] = max(most.get(x, 0), n)
    docs = docs_of(TEXTS).withColumnRenamed("component", "block").withColumnRenamed("line_no", "count")
    found = {r["id"]: r for r in alignment.align(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert set(found) == set(grouped)
    assert sum(not g for g in grouped.values()) == 3  # null, empty, and the one with the sign that stands for a space
    for i, g in grouped.items():
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert found[i].asDict() == {
            "id": i, "n_a": sum(len(a) for a, _ in g), "n_b": sum(len(b) for _, b in g), "n_groups": len(g),
            "n_links": sum(links[i].values()), "n_best": sum(n for p, n in links[i].items() if docs_with[p] == most[p[0]]),
            "count_sum": sum(n * docs_with[p] for p, n in links[i].items()),
            "groups_sha256": hashlib.sha256(spelled.encode()).hexdigest() if g else ""}, repr(TEXTS[i - 1])


def test_tables_without_texts(docs_of):
    assert alignment.align(docs_of(["a"]).where("false"), os.environ["TOKENIZER_DIR"]).count() == 0
    assert [r["n_a"] for r in alignment.align(docs_of([None, ""]), os.environ["TOKENIZER_DIR"]).collect()] == [0, 0]


def test_sparse_products_match_dense_ones():
    draw = np.random.default_rng(4)
    a, b = draw.integers(0, 3, (9, 7)), draw.integers(0, 3, (7, 5))

    def sparse(dense):
        rows, columns = np.nonzero(dense)
        return alignment.Csr.build(rows, columns, dense[rows, columns], len(dense))

    product = sparse(a).times(sparse(b))
    assert np.array_equal(np.bincount(product.rows() * 5 + product.columns, product.values, 45).reshape(9, 5), a @ b)
    assert all(np.array_equal(x, y) for x, y in zip(sparse(a).transposed(7), sparse(a.T), strict=True))
