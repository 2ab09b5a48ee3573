"""Classifiers by held-out accuracy; rules and mixing against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from made_up_texts import ODD, prose
from pyspark.sql import functions as F

from encore.llm import language, mixing, quality, rules, toxicity

#: Stands for abuse in these made-up texts.
INSULTS = ["blargh", "zwock", "kwimfle"]
OTHER = ["ein", "sch", "ung", "lich", "auf", "ver", "keit", "zu"]


def _labelled(spark, flags):
    return spark.createDataFrame([(i + 1, flag) for i, flag in enumerate(flags)], "doc_id long, label int")


def test_toxic_words_are_found_in_new_texts(spark, docs_of):
    texts, flags = [], []
    for i in range(240):
        words = prose(i).split(" ")
        if i % 3 == 0:
            words[7 + i % 20] = INSULTS[i // 3 % 3]
        texts.append(" ".join(words))
        flags.append(int(i % 3 == 0))
    docs = docs_of(texts + ODD)
    model = toxicity.learn(docs, _labelled(spark, flags).where("doc_id <= 160"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i + 1] >= 0.5) == flags[i] for i in range(160, 240)]
    assert sum(right) / len(right) >= 0.95
    assert all(scores[i] < 0.5 for i in range(241, 241 + len(ODD)))


def test_inflected_and_misspelt_abuse_scores_higher_than_clean_text(spark, docs_of):
    texts = [prose(i) for i in range(150)]
    flags = [int(i % 3 == 0) for i in range(150)]
    for i in range(0, 150, 3):
        texts[i] = texts[i].replace(" ", f" {INSULTS[i // 3 % 3]} ", 1)
    # made-up variants of the made-up insults, none of which the labelled texts hold
    variants = ["blarghs", "blarghing", "blarghhh", "zwocks", "kwimfles", "kwimfled", "unkwimfle"]
    new = [prose(1000 + i).replace(" ", f" {variant} ", 1) for i, variant in enumerate(variants)]
    clean = [prose(1000 + i) for i in range(len(variants))]
    docs = docs_of(texts + new + clean)
    model = toxicity.learn(docs, _labelled(spark, flags))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert min(scores[151 + i] for i in range(len(new))) > max(scores[151 + len(new) + i] for i in range(len(clean)))


def test_windows_without_toxic_pieces_save_nothing():
    known = toxicity.Dictionaries(" ".join(prose(i) for i in range(20)), " blargh  zwock ")
    assert known.savings(prose(50))[0].size == 0 and known.savings("")[1] == 0
    whole, part = (known.savings(f"cor den {word} fi")[0].sum() for word in ("blargh", "blarghing"))
    assert whole >= part > 0


def test_quality_neighbours(spark, docs_of):
    texts = [prose(i) if i % 2 else re.sub(" ", "### ", prose(i)) if i % 4 else prose(i).upper() for i in range(200)]
    docs = docs_of(texts + ODD)
    model = quality.learn(docs, _labelled(spark, [i % 2 for i in range(120)]))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i + 1] >= 0.5) == i % 2 for i in range(120, 200))


def test_languages(spark, docs_of):
    texts = [prose(i, 30, OTHER if i % 2 else None) for i in range(120)]
    docs = docs_of(texts + ["123 !?", None, ""], langs=["ab" if i % 2 else "cd" for i in range(123)])
    labels = docs.where("doc_id <= 80").select("doc_id", F.col("lang").alias("label"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, language.learn(docs, labels)).collect()}
    assert all(found[i + 1][0] == ("ab" if i % 2 else "cd") for i in range(80, 120))
    assert [found[i] for i in (121, 122, 123)] == [("und", 0.0)] * 3


@pytest.mark.parametrize("operator", [toxicity, quality, language])
def test_classifiers_without_labels_or_rows(spark, docs_of, operator):
    docs, score = docs_of(["text", None]), operator.identify if operator is language else operator.score
    none = spark.createDataFrame([], f"doc_id long, label {'string' if operator is language else 'int'}")
    model = operator.learn(docs, none)
    assert [r["score"] for r in score(docs, model).collect()] == [0.0, 0.0]
    assert score(docs.limit(0), model).count() == 0


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rules_measure_like_plain_python(docs_of):
    texts = [prose(i, 60, ["a", "b"]) for i in range(20)] + [prose(i) * (1 + i % 3) for i in range(20)] + ODD
    found = {r["doc_id"]: r for r in rules.judge(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        row, expected = found[i + 1], _counts(text)
        assert tuple(row[1:6]) == expected
        assert row["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row["kept"] in (not row["base_failed"], False)


def test_rules_reject_what_is_unusual_for_its_source(docs_of):
    texts = [prose(i) for i in range(60)] + [re.sub(" ", "%% ", prose(i)) for i in range(60, 64)]
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(docs_of(texts, langs=[None] * 64)).collect()}
    assert kept == {i + 1: i < 60 for i in range(64)}


def test_rules_hold_in_a_source_with_much_junk(docs_of):
    # made up: two fifths of one source are littered with symbols
    texts = [re.sub(" ", " %%%% ", prose(i)) if i % 5 < 2 and i < 250 else prose(i) for i in range(300)]
    docs = docs_of(texts, sources=["littered" if i < 250 else "clean" for i in range(300)])
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(docs).collect()}
    assert kept == {i + 1: i % 5 >= 2 or i >= 250 for i in range(300)}


def test_raked_weights_meet_all_targets(spark):
    rows = [(s, lang, 10 * (i + 1) * (j + 2)) for i, s in enumerate(["a", "b", None]) for j, lang in enumerate(["x", "y"])]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 30.0), ("y", 70.0)], "lang string, target double")}
    fitted = mixing.rake(cells, ["source", "lang"], targets).collect()
    for column, wanted in (("source", {"a": 0.5, "b": 0.25, None: 0.25}), ("lang", {"x": 0.3, "y": 0.7})):
        for value, share in wanted.items():
            assert sum(r["weight"] for r in fitted if r[column] == value) == pytest.approx(share, abs=1e-6)


def test_mixture_lifts_small_sources_and_keeps_columns(docs_of):
    texts = [prose(i) for i in range(600)] + ODD
    docs = docs_of(texts, sources=["big" if i % 6 else None for i in range(len(texts))])
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r["probability"] <= 1 and r["tokens"] >= 1 for r in rows)
    chance = {s: [r["probability"] for r in rows if r["source"] == s] for s in ("big", None)}
    assert sum(chance["big"]) / len(chance["big"]) < sum(chance[None]) / len(chance[None])
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokens_kept_meet_the_targets_of_a_small_source(spark, docs_of):
    docs = docs_of([prose(i) for i in range(2000)], langs=["en" if i % 3 else "fr" for i in range(2000)],
                   sources=["small" if i % 20 == 0 else "big" for i in range(2000)])
    targets = {"source": spark.createDataFrame([("small", 1.0), ("big", 1.0)], "source string, target double"),
               "lang": spark.createDataFrame([("en", 1.0), ("fr", 1.0)], "lang string, target double")}
    rows = mixing.mix(docs, targets=targets).collect()
    expected = sum(r["tokens"] * r["probability"] for r in rows)
    for column, value in (("source", "small"), ("lang", "fr")):
        assert sum(r["tokens"] * r["probability"] for r in rows if r[column] == value) / expected == pytest.approx(0.5, abs=0.01)
    kept = sum(r["tokens"] for r in rows if r["kept"])
    assert sum(r["tokens"] for r in rows if r["kept"] and r["source"] == "small") / kept == pytest.approx(0.5, abs=0.12)
    assert expected > 0.05 * sum(r["tokens"] for r in rows)
