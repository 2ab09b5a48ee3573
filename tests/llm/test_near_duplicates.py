"""SimHash, vectors, lines and components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from made_up_texts import ODD, components, prose

from encore.llm import embeddings, lines, simhash
from encore.llm.components import connected_components


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs_of):
    base = [prose(i) for i in range(40)]
    near = [text.replace(" ", " x ", 1) for text in base[:15]] + [text + " end" for text in base[:15]]
    texts = base + near + base[:5] * 3 + ODD
    found = {r["id"]: r for r in simhash.group_documents(docs_of(texts)).collect()}
    prints = {i + 1: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fp"] & (1 << 64) - 1 for i, r in found.items()} == prints
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r["component"] for i, r in found.items()} == components(list(prints), links)
    left = simhash.drop_near_duplicates(docs_of(texts))
    assert left.columns == docs_of(texts).columns
    assert {r["doc_id"] for r in left.collect()} == set(components(list(prints), links).values())


def test_fingerprints_in_several_tiles_lose_no_link(spark):
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 30).tolist()
    prints += [p ^ 1 << int(draw.integers(63)) ^ 1 << int(draw.integers(63)) for p in prints * 10]
    prints = sorted(set(prints))
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, fp long")
    found = {r["fp"]: r["component"] for r in simhash.near_duplicates(table, tile_rows=3).collect()}
    links = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(list(range(len(prints))), links)
    assert found == {p: expected[i] for i, p in enumerate(prints)}


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = [(c + draw.normal(scale=0.09, size=16)).astype(np.float32).tolist() for c in centres for _ in range(9)]
    vectors += vectors[:4] * 5 + [[2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, links int")
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    group = components(list(range(len(vectors) + len(odd))), zip(*map(np.ndarray.tolist, np.nonzero(close)), strict=True))
    counts = [*close.sum(1).tolist(), *[0] * len(odd)]
    assert 100 < close.sum() < close.size / 2
    for tile_rows in (8192, 10):
        found = embeddings.link_vectors(table, tile_rows=tile_rows).collect()
        assert {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
            i: (n, group[i], group[i] == i) for i, n in enumerate(counts)}
        assert len(found) == len(counts)


def test_only_the_first_of_similar_lines_stays(docs_of):
    long = [prose(i, 10) * 3 for i in range(4)]
    texts = ["\n".join([long[0], "short", long[1]]), "\n".join([long[0][:-4] + "!", "", "short", long[2]]), long[3], None, "", long[3], "short\nshort"]
    docs = docs_of(texts)
    result = lines.drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {
        1: texts[0], 2: "\n" + long[2], 3: long[3], 4: None, 5: "", 6: "", 7: ""}


def test_one_changed_character_in_short_lines(docs_of):
    made = [prose(i, 30).replace("\n", " ")[:40 + i] for i in range(31)]
    changed = [line[:20] + "#" + line[21:] for line in made]
    result = lines.drop_repeated_lines(docs_of(["\n".join(made), "\n".join(changed)]))
    first, second = (r["text"] for r in result.orderBy("doc_id").collect())
    assert first == "\n".join(made) and second == ""


def test_lines_dropped_match_all_pairs(docs_of):
    """At least 98 % of what a comparison of all lines drops, and nothing else."""
    draw = random.Random(8)
    texts = []
    for i in range(250):
        line = prose(i, 12).replace("\n", " ")
        texts.append(line)
        for _ in range(draw.randint(0, 4)):  # letters changed in some places, so similarities lie around the threshold
            places = set(draw.sample(range(len(line)), min(len(line), draw.randint(1, 4))))
            texts.append("".join("#" if j in places else c for j, c in enumerate(line)))
    shingles = [{(t + "\0\0\0")[j:j + 4] for j in range(len(t))} for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    plain = {i + 1 for i, first in components(list(range(len(texts))), links).items() if i != first}
    dropped = {r["doc_id"] for r in lines.drop_repeated_lines(docs_of(texts)).where("text = ''").collect()}
    assert len(plain) > 200 and dropped <= plain and len(dropped) >= 0.98 * len(plain)


def test_lines_of_white_space_stay(docs_of):
    texts = ["one line\r\n\r\n\t\r\nlast", "another\r\n\r\n\t\r\nend"]
    assert [r["text"] for r in lines.drop_repeated_lines(docs_of(texts)).orderBy("doc_id").collect()] == texts


def test_similar_lines_of_a_large_group_are_all_joined(docs_of):
    """More near copies than a tile holds, each a little further from the first."""
    line = prose(1, 60).replace("\n", " ")
    texts = [line[:i] + "#" + line[i + 1:] for i in range(0, 300)]
    left = lines.drop_repeated_lines(docs_of(texts)).where("text != ''").collect()
    assert [r["doc_id"] for r in left] == [1]


def test_large_buckets_of_lines_lose_no_link(docs_of, monkeypatch):
    """Whatever the size of the buckets, no table between the steps has more rows than there are lines."""
    sizes = []

    class Counted(lines.Stored):
        def __init__(self, df, name):
            super().__init__(df, name)
            sizes.append(self.df.count())

    monkeypatch.setattr(lines, "Stored", Counted)
    # made-up lines, alike but for a number
    texts = [f"a line that all of these pages hold with one number in it: {i:03}" for i in range(60)]
    for rows in (lines.BUCKET_ROWS, 16):
        monkeypatch.setattr(lines, "BUCKET_ROWS", rows)
        left = lines.drop_repeated_lines(docs_of(texts)).where("text != ''").collect()
        assert [r["text"] for r in left] == texts[:1]
        if rows > len(texts):
            assert max(sizes) <= len(texts)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000 + i, 1000) for i in range(1, 80)]
    table = spark.createDataFrame([*chain, *star, (5, 5), (7, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table, "a", "b").collect()}
    assert found == {n: 1 if n < 1000 else 1000 for edge in chain + star for n in edge if n not in (1, 1000)}


def test_empty_tables(spark, docs_of):
    docs = docs_of(["x"]).limit(0)
    assert simhash.group_documents(docs).count() == lines.drop_repeated_lines(docs).count() == 0
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
