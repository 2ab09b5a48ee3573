"""Fuzzy line de-duplication over a whole corpus.

Lines that say the same but for a few characters are found by MinHash over character shingles,
checked by their exact Jaccard similarity and joined into components; of each component only the
line that comes first in the corpus stays. Exact copies are folded together by hash before
anything else, so a line that every page repeats costs as much as a rare one.

Lines of one bucket are first compared by their signatures. Only lines that are likely to have a
near copy are fetched, each once, and compared in full with those they may belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.llm.components import connected_components
from encore.llm.storage import Stored
from encore.llm.tiles import Meeting, deal, hold_meetings

#: Characters in a shingle. A line is padded at its end, so lines of any length have shingles.
#: With 4, one changed character is forgiven in lines from 36 characters on.
SHINGLE = 4
SIMILARITY = 0.8
#: 8 bands of 4 minima miss 1.5 % of pairs at a similarity of exactly 0.8 and 0.01 % at 0.9.
BANDS, ROWS = 8, 4
#: Equal minima, of 32, from which a pair is compared in full. Of the pairs at a similarity of exactly 0.8
#: that share a bucket, 0.3 % have fewer.
LIKELY = 20
TILE_ROWS = 256
#: Signatures take little room, so that many of a bucket are compared in one task.
BUCKET_ROWS = 4096
#: Bands whose buckets are compared in one pass over the signatures; more take more disk at a time.
PASS = 2
#: Characters hashed at a time, which bounds the memory for long lines and large batches.
BLOCK_CHARS = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A line's place in the corpus is doc * PLACES + line_no: one number, so that Spark can take minima by hash.
PLACES = 1 << 31


def _place(doc: str, line_no: str) -> Column:
    return F.col(doc).cast("decimal(19,0)") * F.lit(PLACES).cast("decimal(10,0)") + F.col(line_no)


def _shingles(lines: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for the shingle starting at each character, and where each line begins."""
    pad = "\0" * (size - 1)
    codes = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed, width, part, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:  # windows of 1, 2, 4, ... characters, joined to the size asked for
        if size & width:
            if part is None:
                part = hashed
            else:
                longer = hashed[done:]
                part = part[:len(longer)] * _MIX + longer[:len(part)]
            done += width
        if done == size:
            break
        # powers, as factors close to each other would give many windows the same hash
        hashed = hashed[:-width] * np.uint64(pow(int(_MIX), 2 * width + 1, 1 << 64)) + hashed[width:]
        width *= 2
    ends = np.cumsum([len(line) for line in lines])
    padding = (ends + np.arange(len(lines)) * (size - 1))[:-1, None] + np.arange(size - 1)
    real = np.ones(len(part), bool)
    real[padding.ravel()] = False
    part = part[real]
    part ^= part >> np.uint64(29)
    part *= np.uint64(0xBF58476D1CE4E5B9)
    return part, np.append(0, ends[:-1])


def _orders(n: int) -> Iterator[tuple[np.uint32, np.uint32]]:
    """Pairs of a mask and an odd factor. Masked and then multiplied, all 32-bit hashes come in another order.

    A factor alone would leave the same hashes close to zero in every order.
    """
    masks, factors = np.random.default_rng(7).integers(0, 1 << 32, (2, n), np.uint64).astype(np.uint32)
    return zip(masks, factors | np.uint32(1), strict=True)


def band_keys(lines: list[str], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """For each non-empty line one key per band; similar lines are likely to share one.

    A key holds 16 bits of each of its minima, so all keys of a line together are its signature.
    """
    hashed, begins = _shingles(lines)
    low = (hashed >> np.uint64(32)).astype(np.uint32)
    minima, scratch = np.empty((len(lines), bands * rows), np.uint16), np.empty_like(low)
    for i, (mask, factor) in enumerate(_orders(bands * rows)):
        np.bitwise_xor(low, mask, out=scratch)
        np.multiply(scratch, factor, out=scratch)
        minima[:, i] = np.minimum.reduceat(scratch, begins)
    return minima.view(np.int64).T


def blocks(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``limit``; a larger item goes alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _with_keys(lines: DataFrame) -> DataFrame:
    names = [f"band_{i}" for i in range(BANDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("line").to_pylist()
            found = [band_keys(texts[a:b]) for a, b in blocks([len(t) for t in texts], BLOCK_CHARS)]
            if found:
                keys = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, keys)],
                                                 ["doc", "line_no", "x", "y", *names])

    return lines.select("doc", "line_no", "x", "y", "line").mapInArrow(
        run, "doc long, line_no int, x long, y int, " + ", ".join(f"{n} long" for n in names))


def _likely(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree in enough minima; the arrays are broadcast against each other."""
    return (keys.view(np.uint16) == others.view(np.uint16)).sum(-1, dtype=np.uint8) >= LIKELY


def _join_up(a: np.ndarray, b: np.ndarray) -> dict:
    """The smallest node that links lead to, for every node on a link."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(at, 2)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    return {"a": nodes, "b": nodes[label]}


def _link_small_buckets(members: DataFrame) -> DataFrame:
    """Likely pairs in buckets that fit into a tile, joined up: ``a`` and ``b``.

    Many buckets are compared at a time: each row with the next, then with the one after that, and so on.
    A larger bucket is only counted: a row without ``a`` has its key as ``b`` and its size as ``n``.
    """
    names = [f"band_{i}" for i in range(BANDS)]

    def link(key: np.ndarray, node: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        if (large := sizes > BUCKET_ROWS).any():
            yield counted(key[starts[large]], sizes[large])
            fits = np.repeat(~large, sizes)
            key, node, keys = key[fits], node[fits], keys[fits]
        found, at, step = [], np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            for part in np.array_split(at, len(at) // BLOCK_CHARS + 1):
                near = part[_likely(keys[part], keys[part + step])]
                found.append((node[near], node[near + step]))
        if sum(len(a) for a, _ in found):
            joined = _join_up(*map(np.concatenate, zip(*found, strict=True)))
            yield pa.RecordBatch.from_pydict(joined | {"n": pa.nulls(len(joined["a"]), pa.int64())})

    def counted(key: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": pa.nulls(len(key), pa.int64()), "b": key, "n": size})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, size = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.stack([batch.column(n).to_numpy() for n in names], 1)]
            if size:  # of a bucket that is too large, one row is kept
                more = np.searchsorted(rows[0], rest[0][0], "right")
                size += more
                if more == len(rows[0]):
                    continue
                yield counted(rest[0][:1], np.array([size]))
                rows, size = [column[more:] for column in rows], 0
            elif rest:
                rows = [np.concatenate(pair) for pair in zip(rest, rows, strict=True)]
            whole = np.searchsorted(rows[0], rows[0][-1])  # the last bucket may go on in the next batch
            yield from link(*(column[:whole] for column in rows))
            rest = [column[whole:] for column in rows]
            if len(rest[0]) > BUCKET_ROWS:
                rest, size = [column[:1] for column in rest], len(rest[0])
        if size:
            yield counted(rest[0], np.array([size]))
        elif rest:
            yield from link(*rest)

    return (members.select("key", "node", *names).repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long, n long"))


class _Bucket(Meeting):
    """Joins likely pairs of one large bucket by their signatures."""

    def __init__(self):
        self.held = []

    def _meet(self, rows: dict, stay: bool) -> Iterator[dict]:
        keys = np.stack([rows[f"band_{i}"] for i in range(BANDS)], 1)
        for start in range(0, len(keys), TILE_ROWS):
            here = keys[start:start + TILE_ROWS], rows["node"][start:start + TILE_ROWS]
            if stay:
                self.held.append(here)
            for others, nodes in self.held:
                a, b = np.nonzero(_likely(here[0][:, None], others[None]))
                if len(a):
                    yield _join_up(here[1][a], nodes[b])

    def reside(self, rows: dict) -> Iterator[dict]:
        return self._meet(rows, True)

    def visit(self, rows: dict) -> Iterator[dict]:
        return self._meet(rows, False)


class _Lines(Meeting):
    """Joins similar lines of one group; lines already joined are not compared again."""

    def __init__(self, similarity: float):
        self.similarity, self.nodes, self.sets, self.parent = similarity, [], [], {}

    def _root(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        if min(len(a), len(b)) < self.similarity * max(len(a), len(b)):
            return False
        merged = np.sort(np.concatenate([a, b]))
        both = np.count_nonzero(merged[1:] == merged[:-1])
        return both >= self.similarity * (len(a) + len(b) - both)

    def _meet(self, rows: dict, stay: bool) -> Iterator[dict]:
        hashed, begins = _shingles(rows["line"])
        for node, own in zip(rows["node"].tolist(), np.split(hashed, begins[1:]), strict=True):
            own = np.sort(own)
            shingles = own[np.append(True, own[1:] != own[:-1])]
            self.parent.setdefault(node, node)
            for other, theirs in zip(self.nodes, self.sets, strict=True):
                if (a := self._root(node)) != (b := self._root(other)) and self._similar(shingles, theirs):
                    self.parent[max(a, b)] = min(a, b)
            if stay:
                self.nodes.append(node)
                self.sets.append(shingles)
        return iter(())

    def reside(self, rows: dict) -> Iterator[dict]:
        return self._meet(rows, True)

    def visit(self, rows: dict) -> Iterator[dict]:
        return self._meet(rows, False)

    def close(self) -> Iterator[dict]:
        joined = [(node, root) for node in self.parent if (root := self._root(node)) != node]
        if joined:
            yield dict(zip("ab", np.array(joined, np.int64).T, strict=True))


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that holds more than white space, with two hashes that tell it from any other."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumns({"x": F.xxhash64("line"), "y": F.hash("line")})


def _texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node`` and ``line`` for the lines in ``wanted`` (node, doc, line_no).

    Documents are joined whole and then opened, so only the lines asked for become rows.
    """
    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct("node", "line_no")).alias("asked"))
    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(asked, "doc")
    return found.select(F.inline(let(F.split("text", "\n"), lambda lines: F.transform(
        "asked", lambda a: F.struct(a["node"].alias("node"), F.get(lines, a["line_no"]).alias("line"))))))


def _likely_groups(distinct: DataFrame) -> DataFrame:
    """``node`` and ``group`` for the lines whose signatures are like those of others."""
    bands = [f"band_{i}" for i in range(BANDS)]
    # a few bands at a time, as every band sends all signatures to their buckets
    found = [Stored(_link_small_buckets(distinct.select(F.explode(F.array(*bands[i:i + PASS])).alias("key"), "node", *bands)), "likely")
             for i in range(0, BANDS, PASS)]
    links = reduce(DataFrame.unionAll, [part.df for part in found])
    large = links.where(F.col("a").isNull()).groupBy(F.col("b").alias("key")).agg(F.sum("n").alias("n"))
    pairs = links.where(F.col("a").isNotNull()).select("a", "b")
    if not large.isEmpty():
        # there is at most one large bucket for every BUCKET_ROWS / BANDS lines, so their keys can go to every task
        members = distinct.select(F.explode(F.array(*bands)).alias("key"), "node", *bands).join(F.broadcast(large), "key")
        dealt = deal(members, F.ceil(F.col("n") / BUCKET_ROWS), ["node"]).drop("n")
        found.append(Stored(hold_meetings(dealt, ["key"], _Bucket, "a long, b long"), "likely"))
        pairs = pairs.unionAll(found[-1].df)
    groups = connected_components(pairs, "a", "b")
    for part in found:
        part.drop()
    return groups.unionAll(groups.select("component", "component").distinct()).toDF("node", "group")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """The lines to drop: ``doc`` and ``line_no`` of all but the first line of each component."""
    lines = _split(docs, id_col, text_col)
    bands = [f"band_{i}" for i in range(BANDS)]
    stored = Stored(
        _with_keys(lines).groupBy("x", "y").agg(F.min(_place("doc", "line_no")).alias("first"), *(F.max(b).alias(b) for b in bands))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-lines")
    distinct = stored.df
    groups = _likely_groups(distinct)
    groups = Stored(groups.join(groups.groupBy("group").agg(F.count("*").alias("n")), "group"), "groups")
    line_no = F.pmod("first", F.lit(PLACES))
    wanted = Stored(
        groups.df.select("node").join(distinct.withColumn("line_no", line_no), "node")
        .select("node", ((F.col("first") - F.col("line_no")) / PLACES).cast("long").alias("doc"), F.col("line_no").cast("int")),
        "candidate-places")
    texts = Stored(_texts(docs, wanted.df, id_col, text_col), "candidate-lines")
    wanted.drop()
    dealt = deal(groups.df.join(texts.df, "node"), F.ceil(F.col("n") / TILE_ROWS), ["node"]).drop("n")
    links = Stored(hold_meetings(dealt, ["group"], lambda: _Lines(similarity), "a long, b long", texts=("line",)), "similar")
    texts.drop()
    groups.drop()
    components = connected_components(links.df, "a", "b")
    links.drop()
    grouped = distinct.join(components, "node", "left").select(
        "x", "y", "first", F.coalesce("component", "node").alias("component"))
    keepers = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    repeats = Stored(
        lines.select("doc", "line_no", "x", "y")
        .join(grouped.join(keepers, "component").select("x", "y", "kept"), ["x", "y"])
        .where(_place("doc", "line_no") != F.col("kept"))
        .select("doc", "line_no"), "repeats")
    stored.drop()
    return repeats.df


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with every fuzzy repeat of an earlier line cut out of its text.

    "Earlier" means a smaller id, or a smaller line number in the same document. All documents
    and columns stay, also a document that loses its last line (its text is then empty); a null
    text stays null, and lines of white space are kept as they are. ``id_col`` must be a unique
    whole number.
    """
    repeats = repeated_lines(docs, id_col, text_col, similarity)
    cut = repeats.groupBy("doc").agg(F.collect_list("line_no").alias("cut"))
    columns = docs.columns
    joined = docs.join(cut.select(F.col("doc").alias("_doc"), F.col("cut").alias("_cut")), F.col(id_col) == F.col("_doc"), "left")
    return joined.withColumn(text_col, F.when(F.col("_cut").isNull(), F.col(text_col))
                             .otherwise(_without_lines(F.col(text_col), F.col("_cut")))).select(columns)


def _without_lines(text: Column, cut: Column) -> Column:
    def keep(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), keep)
