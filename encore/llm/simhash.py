"""Near-duplicate documents by SimHash, compared exactly.

Every document gets a 64-bit fingerprint; two documents are linked when their fingerprints
differ in at most ``radius`` bits. No banding is involved, so no link can be missed: distinct
fingerprints are grouped by the number of bits set in each quarter, and since a changed bit
changes exactly one of these counts by one, only groups whose counts differ by at most the
radius in total are compared, tile against tile, by exclusive-or and bit counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import store
from encore.llm.tiles import Meeting, hold_meetings, local_links, tiles_to_meet

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
QUARTERS = 4
#: Numbers of bits set per quarter (0 to 16) are packed into one number with this base.
BASE = 32
TILE_ROWS = 4096
BLOCK = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is set when more than half of the shingle hashes have it.

    A-Z are lower-cased; a text of fewer words than a shingle is one shingle; no word gives 0.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # long texts in blocks
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint's bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, fp long")


class _Fingerprints(Meeting):
    def __init__(self, radius: int):
        self.radius, self.fp, self.id = radius, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _links(self, fp: np.ndarray, ids: np.ndarray) -> Iterator[dict]:
        for start in range(0, len(fp), BLOCK):
            near = np.bitwise_count(self.fp[:, None] ^ fp[None, start:start + BLOCK]) <= self.radius
            if near.any():
                a, b = local_links(near, self.id, ids[start:start + BLOCK])
                if (a != b).any():
                    yield {"a": a[a != b], "b": b[a != b]}

    def reside(self, rows: dict) -> Iterator[dict]:
        self.fp = np.concatenate([self.fp, rows["fp"].view(np.uint64)])
        self.id = np.concatenate([self.id, rows["id"]])
        yield from self._links(rows["fp"].view(np.uint64), rows["id"])

    def visit(self, rows: dict) -> Iterator[dict]:
        yield from self._links(rows["fp"].view(np.uint64), rows["id"])


def _bits_set(column: str):
    """Bits set in each quarter of the fingerprint, packed into one number."""
    quarter = 64 // QUARTERS
    return sum(F.bit_count(F.shiftrightunsigned(column, quarter * i).bitwiseAND(F.lit((1 << quarter) - 1)))
               * F.lit(BASE ** i) for i in range(QUARTERS))


def _steps(radius: int) -> list[int]:
    """Packed differences to the groups a group has to meet, each pair of groups once."""
    steps = (s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius)
    return sorted(n for s in steps if (n := sum(x * BASE ** i for i, x in enumerate(s))) > 0)


def near_duplicates(prints: DataFrame, radius: int = 2, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Groups of fingerprints within ``radius`` bits, chains included.

    Takes ``id`` (long) and ``fp`` per document; returns ``fp`` and ``component``, the smallest
    id reachable through links. Equal fingerprints count once, so copies cost nothing here.
    """
    classes = store(prints.groupBy("fp").agg(F.min("id").alias("id")).withColumn("bits", _bits_set("fp")),
                    "fingerprints")
    # at most 17 ** 4 groups exist, so this table stays small whatever the corpus
    tiles = F.broadcast(classes.groupBy("bits").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fp"), "tiles").cast("int")
    at_home = classes.join(tiles, "bits").withColumn("own", own).select(
        "bits", F.explode(tiles_to_meet(F.col("own"), F.col("tiles"))).alias("tile"), "own", "fp", "id")
    abroad = (classes.withColumn("bits", F.explode(F.array(*(F.col("bits") + s for s in _steps(radius)))))
              .join(tiles, "bits")
              .select("bits", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
                      F.lit(-1).alias("own"), "fp", "id"))
    dealt = at_home.unionAll(abroad).select("bits", "tile", (F.col("own") != F.col("tile")).alias("visitor"), "fp", "id")
    links = hold_meetings(dealt, ["bits"], lambda: _Fingerprints(radius), "a long, b long")
    components = connected_components(links, "a", "b")
    return (classes.join(components, classes["id"] == components["node"], "left")
            .select("fp", F.coalesce("component", "id").alias("component")))


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns ``id`` (long), ``fp`` and ``component`` (the smallest id of the group). A null or
    empty text has fingerprint 0 and is linked like any other; other columns are ignored.
    """
    prints = store(simhash(docs, id_col, text_col, shingle_words), "simhash")
    return prints.join(near_duplicates(prints, radius), "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         radius: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of every group of near duplicates."""
    groups = group_documents(docs, id_col, text_col, shingle_words, radius)
    repeats = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias(id_col))
    return docs.join(repeats, id_col, "left_anti")
