"""Exact copies of texts, also of texts that earlier batches brought.

The history of a corpus is one row per distinct text: its SHA-256 digest, the document that stays
for it and its number of copies. To look texts up without shuffling the history each time, it is
written as an index of shards. Each shard is a minimal perfect hash: every digest of the history has a slot
of its own, and no slot is empty. A slot holds the whole digest and the document that
stays. Since a perfect hash also sends unknown digests to some slot, the digests are compared byte for byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import store

#: Digests in a shard, and those looked up in a shard at a time: a few megabytes each.
SHARD_ROWS = 1 << 16
#: Bits per digest in each level of the hash.
SPARE = 2
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_ODD = np.random.default_rng(13).integers(0, 1 << 63, (64, 4), np.uint64) * np.uint64(2) + np.uint64(1)


def _words(digests: pa.Array) -> np.ndarray:
    """SHA-256 digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _bit(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (words * (_ODD[level % len(_ODD)] + np.uint64(2 * (level // len(_ODD))))).sum(1, dtype=np.uint64)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Levels of bits. A digest alone on its bit in a level stays there, the others go on to the next."""
    levels = []
    while len(words):
        size = SPARE * len(words)
        at = _bit(words, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest: the number of bits set before its own. Unknown digests get any slot or -1."""
    found, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, alone in enumerate(levels):
        at = _bit(words[left], level, len(alone))
        here = alone[at]
        found[left[here]] = before + np.cumsum(alone)[at[here]] - 1
        left, before = left[~here], before + np.count_nonzero(alone)
    return found


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``digest`` of every row; runs of white space count as one space, a null text as empty."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def distinct_texts(hashed: DataFrame) -> DataFrame:
    """One row per digest: ``digest``, ``keep_id`` (the smallest id) and ``copies``."""
    return hashed.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))


def build_index(history: DataFrame) -> DataFrame:
    """The history (``digest``, ``keep_id``, each digest once) as one row per shard, ready to be stored."""
    shards = max(1, -(-history.count() // SHARD_ROWS))
    kind = history.schema["keep_id"].dataType.simpleString()

    def index(rows: pa.Table) -> pa.Table:
        digest = rows["digest"].combine_chunks()
        words = _words(digest)
        levels = perfect_hash(words)
        order = pa.array(np.argsort(slots(words, levels)))
        return pa.table({
            "shard": rows["shard"][:1], "shards": pa.array([shards], pa.int32()),
            "levels": [[np.packbits(level).tobytes() for level in levels]], "sizes": [[len(level) for level in levels]],
            **{name: pa.ListArray.from_arrays([0, len(order)], column.take(order))
               for name, column in (("digests", digest), ("keep_ids", rows["keep_id"].combine_chunks()))}})

    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    return history.select(shard, "digest", "keep_id").groupBy("shard").applyInArrow(
        index, f"shard int, shards int, levels array<binary>, sizes array<long>, digests array<binary>, keep_ids array<{kind}>")


def look_up(index: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` (``digest``, ``keep_id``, ``copies``) with the history's ``keep_id`` where it has the text.

    ``known`` says whether it has. An index without rows knows nothing.
    """
    shards = (index.agg(F.max("shards")).first()[0] or 1)
    parts = max(1, -(-texts.count() // (shards * SHARD_ROWS)))  # so that no task takes in more than it can hold
    kind = texts.schema["keep_id"].dataType.simpleString()

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns = [asked[name].combine_chunks() for name in ("digest", "keep_id", "copies")]
        known = np.zeros(len(asked), bool)
        if len(held) and len(asked):
            shard = {name: held[name][0] for name in ("levels", "sizes", "digests", "keep_ids")}
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                      for bits, size in zip(shard["levels"].as_py(), shard["sizes"].as_py(), strict=True)]
            words = _words(columns[0])
            slot = slots(words, levels)
            known = (slot >= 0) & (_words(shard["digests"].values)[slot] == words).all(1)
            theirs = shard["keep_ids"].values.take(pa.array(np.where(known, slot, 0)))
            columns[1] = pa.compute.if_else(pa.array(known), theirs, columns[1])
        return pa.table([*columns, pa.array(known)], ["digest", "keep_id", "copies", "known"])

    by_hash = F.xxhash64("digest")
    asked = texts.select(F.pmod(by_hash, F.lit(shards)).cast("int").alias("shard"),
                         F.pmod(F.shiftright(by_hash, 32), F.lit(parts)).cast("int").alias("part"), "digest", "keep_id", "copies")
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInArrow(
        find, f"digest binary, keep_id {kind}, copies long, known boolean")


def add_batch(history: DataFrame, index: DataFrame, batch: DataFrame) -> DataFrame:
    """The history after a batch of hashed documents: known texts gain copies, new ones get rows of their own."""
    found = store(look_up(index, store(distinct_texts(batch), "batch-texts")), "looked-up")
    repeats = found.where("known").select("digest", F.col("copies").alias("more"))
    grown = history.join(repeats, "digest", "left").select(
        "digest", "keep_id", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
    return grown.unionByName(found.where(~F.col("known")).drop("known"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the document that stays for its text: ``id``, ``digest``, ``keep_id``, ``copies``, ``kept``.

    The half with the smaller ids serves as history for the other half, so of equal texts the
    smallest id stays. ``id_col`` is a number. Rows that share id and text are kept or dropped together. A
    row without an id stays only if no copy has one. Other columns are ignored; no documents give no rows.
    """
    hashed = store(digests(docs, id_col, text_col), "digests")
    middle = hashed.agg(F.percentile_approx("id", 0.5)).first()[0]
    older = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))
    history = store(distinct_texts(hashed.where(older)), "history")
    index = store(build_index(history), "index")
    texts = add_batch(history, index, hashed.where(~older))
    return hashed.join(texts, "digest").select(
        "id", "digest", "keep_id", "copies", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
