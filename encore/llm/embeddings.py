"""Near-duplicate vectors: every pair compared, most of them in eight bits.

Unit vectors are rounded to signed bytes. Their products are multiplied tile against tile, and
the length of each vector's rounding error bounds how far such a product can be from the true
cosine. Only pairs that could reach the threshold within that bound are computed again from the
original components in double precision, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import store
from encore.llm.tiles import Meeting, deal, hold_meetings, local_links

TILE_ROWS = 8192
BLOCK = 1024
#: Covers the rounding of the single-precision scales in the bound.
SLACK = 1e-5


class Quantised:
    """Vectors with their 8-bit form: unit vector = scale * codes + error."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = np.abs(unit).max(1, keepdims=True) / 127
        codes = np.rint(unit / scale)
        rounded = codes * scale
        self.codes, self.scale = codes.astype(np.int8), scale[:, 0]
        self.error, self.length = np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)

    def linked(self, other: Quantised, threshold: float) -> np.ndarray:
        """Which pairs have a cosine of at least ``threshold``.

        x.y = (x' + e).(y' + f) differs from x'.y' by at most |e||y'| + |f|, as |x| = 1.
        """
        # products of bytes are whole numbers below 2 ** 24 for up to 1,040 components: exact in single precision
        kind = np.float32 if self.codes.shape[1] <= 1040 else np.float64
        product = self.codes.astype(kind) @ other.codes.astype(kind).T
        # x'.y' + |e||y'| + |f| >= threshold, divided by both scales
        bound = (threshold - SLACK - other.error[None, :] - self.error[:, None] * other.length[None, :])
        near = product >= bound / (self.scale[:, None] * other.scale[None, :])
        rows, columns = np.nonzero(near)
        for start in range(0, len(rows), 1 << 16):
            r, c = rows[start:start + (1 << 16)], columns[start:start + (1 << 16)]
            a, b = self.exact[r], other.exact[c]
            cosine = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
            near[r, c] = cosine >= threshold
        return near


class _Vectors(Meeting):
    def __init__(self, threshold: float):
        self.threshold, self.blocks = threshold, []

    def _meet(self, rows: dict, newcomers: bool) -> Iterator[dict]:
        for start in range(0, len(rows["id"]), BLOCK):
            ids, copies = rows["id"][start:start + BLOCK], rows["copies"][start:start + BLOCK]
            here = Quantised(np.stack(rows["vector"][start:start + BLOCK]).astype(np.float64))
            for there, other_ids, other_copies in self.blocks:
                yield from self._count(here.linked(there, self.threshold), ids, copies, other_ids, other_copies, True)
            if newcomers:
                near = here.linked(here, self.threshold)
                np.fill_diagonal(near, False)
                yield from self._count(near, ids, copies, ids, copies, False)
                self.blocks.append((here, ids, copies))

    def _count(self, near, ids, copies, other_ids, other_copies, both: bool) -> Iterator[dict]:
        if near.any():
            member, label = local_links(near, ids, other_ids)
            yield {"id": member, "other": label, "links": np.zeros(len(member), np.int64)}
            yield {"id": ids, "other": ids, "links": near @ other_copies}
            if both:
                yield {"id": other_ids, "other": other_ids, "links": copies @ near}

    def reside(self, rows: dict) -> Iterator[dict]:
        yield from self._meet(rows, True)

    def visit(self, rows: dict) -> Iterator[dict]:
        yield from self._meet(rows, False)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: ``id`` (long), ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the vector that
    has it. Vectors that are null, empty, zero or hold a null or non-finite component are linked
    to nothing, and so are vectors of different length to each other. Equal vectors are compared
    once and counted by their number.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = store(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")), "vectors")
    # one row per vector length, of which a table of embeddings has a handful
    tiles = classes.groupBy("size").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = deal(classes.join(tiles, "size").withColumnRenamed("first", "id"), F.col("tiles"), ["id"]).drop("tiles")
    met = store(hold_meetings(dealt, ["size"], lambda: _Vectors(threshold), "id long, other long, links long"),
                "vector-links")
    counts = met.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "counted")
    components = connected_components(met, "id", "other")
    found = (classes.join(counts, F.col("first") == F.col("counted"), "left")
             .join(components, F.col("first") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "first").alias("component")))
    joined = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(found, "vector", "left")
    return joined.select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component", "id").alias("component_id"),
                         (F.col("id") == F.coalesce("component", "id")).alias("kept"))
