"""Packing tokenized documents into training sequences of a fixed length.

How well documents fit together depends on their lengths alone, and there are at most
``capacity`` of those. So the packing is worked out on the histogram of lengths, which is the
same small table for a thousand documents or a trillion, and every document then looks up its
place by its rank among the documents of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import store

CAPACITY = 1024
#: Pieces of one length are ranked in so many shares, as one length may have a large part of them.
SHARES = 64
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000
RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its added tokens, which stand for themselves wherever a text holds them.
VOCABULARY = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenBytes:
    """The token ids of a text as consecutive little-endian 32-bit numbers.

    A single space always starts a new pre-token, so a text is cut there and each distinct word
    is encoded once. Only white space that runs across such a cut needs the text as a whole.
    """

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(os.path.join(tokenizer_dir, VOCABULARY), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = None if not word or word[-1].isspace() else self.whole(" " + word)
        found = [known[word] for word in words]
        if None in found or first[-1:].isspace():
            return self.whole(text)
        return self.whole(first) + b"".join(found)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` tokens; only the first may be short."""
    first = n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def tokenize(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenBytes(tokenizer_dir)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                rows += [(i, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            if rows:
                of, piece, start, length, crc = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                    [id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


class Run(NamedTuple):
    """Pieces of one length with ranks from ``rank`` on: ``each`` of them in every sequence from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    offset: int
    each: int


def plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Places for all pieces, given how many there are of each length.

    Pieces of more than a third of the capacity share a sequence with at most one other such
    piece: the longest is matched with the longest that fits beside it. Shorter pieces then go,
    longest first, where they leave the smallest gap.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    placed = dict.fromkeys(left, 0)
    large = sorted(length for length in left if 3 * length > capacity)
    runs: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), smallest gap first
    sequences = 0

    def put(length: int, sequence: int, many: int, offset: int, each: int = 1) -> None:
        runs.append(Run(length, placed[length], sequence, offset, each))
        placed[length] += many * each
        left[length] -= many * each

    while large:
        longest = large[-1]
        at = bisect_left(large, min(longest, capacity - longest) + 1) - 1
        if at >= 0 and large[at] == longest and left[longest] == 1:
            at -= 1
        if at < 0:
            many, gap = left[longest], capacity - longest
            put(longest, sequences, many, 0)
        elif (mate := large[at]) == longest:
            many, gap = left[longest] // 2, capacity - 2 * longest
            put(longest, sequences, many, 0, 2)
        else:
            many, gap = min(left[longest], left[mate]), capacity - longest - mate
            put(longest, sequences, many, 0)
            put(mate, sequences, many, longest)
        if gap:
            insort(gaps, (gap, sequences, many))
        sequences += many
        large = [length for length in large if left[length]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                most = capacity // length
                gap, first, many = capacity, sequences, -(-left[length] // most)
                sequences += many
            else:
                gap, first, many = gaps.pop(at)
            each = min(gap // length, left[length])
            used = min(many, left[length] // each)
            put(length, first, used, capacity - gap, each)
            if gap - each * length:
                insort(gaps, (gap - each * length, first, used))
            if used < many:
                insort(gaps, (gap, first + used, many - used))
    return runs


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. Each document ends with ``end_id``, so a null or empty text is one token long.
    Only documents longer than a sequence are cut. ``id_col`` must be unique; other columns are
    ignored.
    """
    pieces = store(tokenize(docs, tokenizer_dir, capacity, end_id, id_col, text_col), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = sorted(plan(histogram, capacity))
    table = np.array(runs, np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 44) + table[:, 1]

    shared = pieces.withColumn("share", F.pmod(F.xxhash64(id_col, "piece"), F.lit(SHARES)))
    # at most capacity * SHARES rows
    before = shared.groupBy("length", "share").count().select(
        "length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    ranked = shared.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(id_col, "piece")) - 1
    ).join(F.broadcast(before), ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    columns = [id_col, "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, offset, each = table[np.searchsorted(starts, (length << 44) + rank, "right") - 1].T
            bins, slot = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence + bins), pa.array(offset + slot * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns, "rank").mapInArrow(place, schema + ", sequence_id long, offset long")
