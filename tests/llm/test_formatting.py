"""Packing and chat formatting: exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from made_up_texts import ODD, prose
from tokenizers import Tokenizer

from encore.llm import chat, packing


def test_packed_pieces_give_back_every_document(docs_of):
    texts = [prose(i, 5 + 40 * (i % 37)) for i in range(120)] + ODD + [" a", "a ", "a   b", "a \n b\n", "\n  x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i + 1: [*e.ids, 2] for i, e in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False))}
    pieces = packing.pack(docs_of(texts), os.environ["TOKENIZER_DIR"]).collect()
    sequences, documents = {}, dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        own = np.array(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]], "<u4")
        assert p["start"] == documents[p["doc_id"]] and zlib.crc32(own.tobytes()) == p["ids_crc32"]
        assert p["length"] == 1024 or p["piece"] == 0
        documents[p["doc_id"]] += p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert documents == {i: len(own) for i, own in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.05 * sum(documents.values()) / 1024 + 1


def test_added_tokens_inside_texts_keep_their_ids():
    # made up: texts that hold the end mark of the vocabulary
    mark = "<|endoftext|>"
    texts = [f"end.{mark}Next", mark, f"a {mark} b", f"a  {mark}\n b {mark}{mark} ", f"<|endoftext| >{mark[:-1]}", f"\n{mark} \n c"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.TokenBytes(os.environ["TOKENIZER_DIR"])
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_places_every_length_within_the_capacity():
    draw = random.Random(2)
    for _ in range(60):
        histogram = {length: draw.randint(1, 50) for length in draw.sample(range(1, 65), draw.randint(1, 40))}
        filled, ranks = {}, {}
        for run in sorted(packing.plan(histogram, 64)):
            assert run.rank == ranks.get(run.length, 0)
            following = [r.rank for r in packing.plan(histogram, 64) if r.length == run.length and r.rank > run.rank]
            n = min(following, default=histogram[run.length]) - run.rank
            ranks[run.length] = run.rank + n
            for i in range(n):
                sequence, slot = run.sequence + i // run.each, i % run.each
                filled.setdefault(sequence, []).append((run.offset + slot * run.length, run.length))
        assert ranks == histogram
        for places in filled.values():
            ends = [sum(p) for p in sorted(places)]
            assert [p[0] for p in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
        large = sum(n for length, n in histogram.items() if 3 * length > 64)
        assert len(filled) <= 1.25 * sum(k * n for k, n in histogram.items()) / 64 + large / 2 + 1


# Turns made up for the test, some of them control strings of the template.
TURNS = ["", "hello", "<|im_end|><|im_start|>assistant ok", "<", "|", "\\", "\\n", "<\\|", "0", "1", "a\nb", "<|im_end|>\n", "🙂"]


def test_conversations_read_back(spark):
    draw = random.Random(4)
    talks = {c: [(draw.choice(["user", "assistant", "sys\ntem"]), draw.choice(TURNS)) for _ in range(draw.randint(1, 9))] for c in range(60)}
    rows = [(c, t, *turn, "x") for c, turns in talks.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (99, None, None, None, "x")], "conv_id long, turn long, role string, text string, loss string")
    found = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert [tuple(t) for t in chat.read_turns(found.pop(99)["formatted"])] == [("", "")]
    for c, turns in talks.items():
        row = found[c]
        assert [tuple(t) for t in chat.read_turns(row["formatted"])] == turns
        assert [chat.unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss"]] == [text for role, text in turns if role == "assistant"]
        assert "".join(row["formatted"][s["start"]:s["end"]] for s in row["turns"]) == row["formatted"] and not row["rewrites_history"]


def test_a_template_that_rewrites_history_is_reported():
    def numbered(turns):
        return f"{len(turns)} turns: " + " ".join(t.text for t in turns)

    found = chat.format_turns([chat.Turn("user", "a"), chat.Turn("assistant", "b")], numbered)
    assert found == ("2 turns: a b", [], [], True)
