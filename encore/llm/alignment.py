"""Alignment of the tokens that two tokenizers make of the same text.

Both vocabularies spell out bytes, so tokens are compared by the bytes they cover. Tokens that overlap are
linked, and so are all tokens between two places where both tokenizers end a token: such a group spells
the same bytes in either vocabulary. How many documents link a pair of ids tells which ids stand for each other.

No token of either vocabulary runs across a space that follows a letter, digit or sign. Texts are cut there,
and each distinct piece is aligned once for a block of documents. Blocks keep a table of the id pairs they link.
The corpus-wide counts come back to a block as one row per pair, so nothing is broadcast, and texts are
tokenized once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.lines import blocks
from encore.llm.packing import PATTERN, RANKS
from encore.llm.storage import store
from encore.llm.tiles import Meeting, hold_meetings

PIECES = "piece_bpe_32k.model"
#: Characters in a block of documents; a longer document is a block of its own.
BLOCK_CHARS = 1 << 22
#: What is known of a document before the counts of the whole corpus are.
KNOWN = ("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
CUT = re.compile(r"(?<=\S)(?= )")
SPACE = "▁"


class Csr(NamedTuple):
    """A sparse matrix by rows: row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Csr:
        """From entries in any order; entries in the same place are added up."""
        order = np.argsort(rows * (int(columns.max(initial=0)) + 1) + columns, kind="stable")
        rows, columns, values = rows[order], columns[order], values[order]
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
        at = np.flatnonzero(first)
        summed = np.add.reduceat(values, at) if len(at) else values
        return cls(np.searchsorted(rows[at], np.arange(n_rows + 1)), columns[at], summed)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, n_columns: int) -> Csr:
        return Csr.build(self.columns, self.rows(), self.values, n_columns)

    def times(self, other: Csr) -> Csr:
        """Gustavson's product: each row is the sum of the rows of ``other`` that its entries point to."""
        entry, at = spread(other.starts[self.columns], np.diff(other.starts)[self.columns])
        return Csr.build(self.rows()[entry], other.columns[at], self.values[entry] * other.values[at], len(self.starts) - 1)


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of many ranges, one after the other, each with the range that it comes from."""
    which = np.repeat(np.arange(len(lengths)), lengths)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths)


def incidence(lengths: np.ndarray) -> Csr:
    """Tokens (rows) against the bytes (columns) that they cover, given the length of each token."""
    ends = np.cumsum(lengths)
    return Csr(np.append(0, ends), np.arange(ends[-1] if len(ends) else 0), np.ones(lengths.sum(), np.int64))


def overlaps(a: np.ndarray, b: np.ndarray) -> Csr:
    """Tokens of one kind (rows) against those of another: the number of bytes that both cover."""
    return incidence(a).times(incidence(b).transposed(b.sum()))


def groups(overlap: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row token and the first column token of each group.

    A row token starts a group when it shares no column token with the row token before.
    """
    first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    starts = np.append(True, first[1:] > last[:-1])[:len(first)]
    return np.cumsum(starts) - 1, first[starts]


class Vocabularies:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = sorted(ranks, key=ranks.get)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.space = self.b.piece_to_id(SPACE)

    def encode(self, pieces: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of pieces that start with a space; none for pieces that either vocabulary does not spell."""
        a = [self.a.encode_ordinary(piece) for piece in pieces]
        # this tokenizer puts a space before every text that is not empty
        b = [ids or [self.space] for ids in self.b.encode([piece[1:] for piece in pieces], num_threads=1)]
        if not _spelled(a, self.bytes_a) == "".join(pieces).encode() == _spelled(b, self.bytes_b):
            for i, piece in enumerate(pieces):
                if not _spelled(a[i:i + 1], self.bytes_a) == piece.encode() == _spelled(b[i:i + 1], self.bytes_b):
                    a[i], b[i] = [], []
        return _tokens(a, self.bytes_a), _tokens(b, self.bytes_b)


class Tokens(NamedTuple):
    """The tokens of many pieces in a row: ids, numbers of bytes, and how many each piece has."""

    ids: np.ndarray
    sizes: np.ndarray
    in_piece: np.ndarray


def _spelled(ids: list[list[int]], vocabulary: list[bytes]) -> bytes:
    return b"".join([vocabulary[i] for i in chain.from_iterable(ids)])


def _tokens(ids: list[list[int]], vocabulary: list[bytes]) -> Tokens:
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    return Tokens(flat, np.fromiter(map(len, vocabulary), np.int64)[flat], np.fromiter(map(len, ids), np.int64, len(ids)))


class Aligned(NamedTuple):
    """Distinct pieces of text: their numbers of tokens and groups, the groups in writing, and the id pairs they link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    spelled: list[str]
    links: Csr
    pairs: np.ndarray


def align_pieces(pieces: list[str], vocabularies: Vocabularies) -> Aligned:
    """Align every piece on its own. ``links`` has pieces as rows and numbers of ``pairs`` as columns.

    A pair is ``(id a << 32) + id b``. Pieces that a vocabulary does not spell out have no tokens.
    """
    a, b = vocabularies.encode(pieces)
    group_a, first_b = groups(overlaps(a.sizes, b.sizes))
    n_groups = len(first_b)
    group_b = np.repeat(np.arange(n_groups), np.diff(np.append(first_b, len(b.ids))))
    first_a = np.searchsorted(group_a, np.arange(n_groups))
    piece_of = np.repeat(np.arange(len(pieces)), a.in_piece)[first_a]

    # ids that a group repeats are counted, so a long run of the same tokens stays small
    in_a = Csr.build(group_a, a.ids, np.ones(len(a.ids), np.int64), n_groups)
    in_b = Csr.build(group_b, b.ids, np.ones(len(b.ids), np.int64), n_groups)
    # a row for each id that a group has on side a, times the ids that the group has on side b
    shared = Csr(np.arange(len(in_a.columns) + 1), in_a.rows(), in_a.values).times(in_b)
    row = shared.rows()
    pairs, number = np.unique((in_a.columns[row] << 32) + shared.columns, return_inverse=True)
    links = Csr.build(piece_of[in_a.rows()[row]], number, shared.values, len(pieces))

    sides = [_joined(tokens.ids, first) for tokens, first in ((a, first_a), (b, first_b))]
    texts = list(map("|".join, zip(*sides, strict=True)))
    bounds = np.searchsorted(piece_of, np.arange(len(pieces) + 1))
    spelled = [";".join(texts[x:y]) for x, y in pairwise(bounds.tolist())]
    return Aligned(a.in_piece, b.in_piece, np.diff(bounds), spelled, links, pairs)


def _joined(ids: np.ndarray, first: np.ndarray) -> list[str]:
    """The ids of each group in writing."""
    texts = list(map(str, ids.tolist()))
    return [texts[x] if y - x == 1 else ",".join(texts[x:y]) for x, y in pairwise([*first.tolist(), len(texts)])]


def _align_block(block: int, ids: pa.Array, texts: list[str], vocabularies: Vocabularies) -> Iterator[dict]:
    """The rows of one block: first its documents, then its pairs."""
    numbers: dict[str, int] = {}
    pieces = [[numbers.setdefault(piece, len(numbers)) for piece in CUT.split(" " + text)] if text else [] for text in texts]
    aligned = align_pieces(list(numbers), vocabularies)
    unspelled = set(np.flatnonzero(aligned.n_a == 0).tolist())
    if unspelled:
        pieces = [own if unspelled.isdisjoint(own) else [] for own in pieces]
    piece = np.fromiter(chain.from_iterable(pieces), np.int64)
    starts = np.append(0, np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))))
    links = Csr(starts, piece, np.ones(len(piece), np.int64)).times(aligned.links)
    spelled = aligned.spelled
    yield {"block": [block] * len(texts), "id": ids,
           **{name: row_sums(starts, n[piece]) for name, n in (("n_a", aligned.n_a), ("n_b", aligned.n_b), ("n_groups", aligned.n_groups))},
           "n_links": row_sums(links.starts, links.values),
           "groups_sha256": [hashlib.sha256(";".join([spelled[i] for i in own]).encode()).hexdigest() if own else "" for own in pieces],
           **{name: [part[x:y].tobytes() for x, y in pairwise(links.starts.tolist())]
              for name, part in (("pairs", links.columns.astype(np.int32)), ("times", links.values.astype(np.int32)))}}
    yield {"block": [block] * len(aligned.pairs), "number": np.arange(len(aligned.pairs)), "a": aligned.pairs >> 32,
           "b": aligned.pairs & 0xFFFFFFFF, "docs": np.bincount(links.columns, minlength=len(aligned.pairs))}


def row_sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the ranges that begin at ``starts``, the last of which is where they end."""
    return np.diff(np.append(0, np.cumsum(values))[starts])


def align_blocks(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents aligned within their blocks, and the id pairs of each block.

    A document has a digest of its groups, and the numbers of the ``pairs`` it links and how many ``times``. The
    other rows say what pair (``a``, ``b``) a ``number`` stands for in the block, and how many ``docs`` link it.
    """
    schema = (f"block long, id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs binary, times binary, number int, a int, b int, docs long")
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, block = Vocabularies(tokenizer_dir), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            for start, stop in blocks(pc.utf8_length(texts).to_pylist(), BLOCK_CHARS):
                for rows in _align_block(block, ids[start:stop], texts[start:stop].to_pylist(), vocabularies):
                    n = len(rows["block"])
                    yield pa.RecordBatch.from_arrays(
                        [column if isinstance(column := rows.get(f.name), pa.Array) else
                         pa.nulls(n, f.type) if column is None else pa.array(column, f.type) for f in target], schema=target)
                block += 1

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """For each id pair of aligned blocks the number of documents that link it, and whether that is the most for ``a``."""
    counts = aligned.where("docs is not null").groupBy("a", "b").agg(F.sum("docs").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


class _Block(Meeting):
    """Adds up the corpus-wide counts of a block's pairs for its documents."""

    def __init__(self):
        self.rated, self.by_number = [], None

    def reside(self, rows: dict) -> Iterator[dict]:
        self.rated.append([rows[name] for name in ("number", "best", "count")])
        return iter(())

    def visit(self, rows: dict) -> Iterator[dict]:
        if self.by_number is None:
            number, *rated = (np.concatenate(column) for column in zip(*self.rated, [[], [], []], strict=False))
            self.by_number = [values[np.argsort(number)].astype(np.int64) for values in rated]
        pairs, times = (np.frombuffer(b"".join(rows[name]), np.int32) for name in ("pairs", "times"))
        starts = np.append(0, np.cumsum([len(own) // 4 for own in rows["pairs"]]))
        best, count = (row_sums(starts, values[pairs] * times) for values in self.by_number)
        yield {**{name: rows[name] for name in KNOWN}, "n_best": best, "count_sum": count}


def align(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that sums up how its tokens in both vocabularies line up.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and pairs of tokens in one group. ``n_best`` counts
    the links whose id pair more documents hold than any other pair of the same id a (or as many); ``count_sum`` adds up
    the number of documents over the links. ``groups_sha256`` is the digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not spelled out by a vocabulary have zeros and an empty
    digest. Repeated rows count as documents of their own; other columns are ignored; no documents give no rows.
    """
    aligned = store(align_blocks(docs, tokenizer_dir, id_col, text_col), "aligned")
    ids = store(linked_ids(aligned), "linked-ids")
    kind = aligned.schema["id"].dataType.simpleString()
    pairs = aligned.where("docs is not null").select("block", "number", "a", "b").join(ids, ["a", "b"])
    of_document = [*KNOWN, "pairs", "times"]
    texts = ("id", "groups_sha256", "pairs", "times")
    nothing = [F.lit(None if name in texts else 0).cast(aligned.schema[name].dataType).alias(name) for name in of_document]
    rows = aligned.where("pairs is not null").select(
        "block", F.lit(0).alias("tile"), F.lit(True).alias("visitor"), *of_document,
        F.lit(0).alias("number"), F.lit(0).cast("long").alias("count"), F.lit(False).alias("best")).unionAll(
        pairs.select("block", F.lit(0), F.lit(False), *nothing, "number", "count", "best"))
    return hold_meetings(rows, ["block"], _Block, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                         "n_best long, count_sum long, groups_sha256 string", texts=texts)
