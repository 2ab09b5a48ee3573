"""The nearest neighbours of every point, without comparing every pair.

Space is cut into cells by a k-d tree that is fitted on a bounded sample. Each point first looks
for neighbours in its own cell. The distance to the last of them tells which other cells can hold
something closer, and only those are searched, so the result is exact. Equal points are searched
for once, however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.skew import join_by_size
from encore.session import materialize

#: Points that the tree is fitted on, and the fewest of them that make a cell.
SAMPLE_ROWS = 1 << 16
SAMPLE_PER_CELL = 16
CELL_ROWS = 2048
#: Points from elsewhere that are compared with a cell in one task.
VISITORS = 1 << 14
#: Ids of equal points are gathered in so many shares, as one point may have a large part of them.
SHARES = 64


class Cells(NamedTuple):
    """A full k-d tree: ``feature`` and ``limit`` of each split, level by level, and the corners of each cell."""

    feature: np.ndarray
    limit: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at, rows = np.zeros(len(points), int), np.arange(len(points))
        for _ in range((len(self.feature) + 1).bit_length() - 1):
            at = 2 * at + 1 + (points[rows, self.feature[at]] > self.limit[at])
        return at - len(self.feature)

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """The cells that reach into a ball."""
        beyond = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((beyond ** 2).sum(1) <= radius ** 2)


def fit_cells(sample: np.ndarray, depth: int) -> Cells:
    """Split at the median of the feature that varies most, ``depth`` times."""
    feature, limit, parts = [], [], [sample]
    low, high = [np.full(sample.shape[1], -np.inf)], [np.full(sample.shape[1], np.inf)]
    for _ in range(depth):
        halves = []
        for i, part in enumerate(parts):
            widest = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            middle = float(np.median(part[:, widest])) if len(part) else 0.0
            feature.append(widest)
            limit.append(middle)
            above = part[:, widest] > middle
            halves += [part[~above], part[above]]
        corners = feature[-len(parts):], limit[-len(parts):]
        low = [corner for at, f, x in zip(low, *corners, strict=True) for corner in (at, np.where(np.arange(len(at)) == f, x, at))]
        high = [corner for at, f, x in zip(high, *corners, strict=True) for corner in (np.where(np.arange(len(at)) == f, x, at), at)]
        parts = halves
    return Cells(np.array(feature, int), np.array(limit, float), np.array(low), np.array(high))


def _points(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _search(asked: np.ndarray, held: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest of the points held for each point asked, nearest first, and their distances."""
    most, rows = min(most, len(held)), []
    for block in np.array_split(asked, len(asked) * len(held) // (1 << 22) + 1):
        squares = (block ** 2).sum(1)[:, None] - 2 * block @ held.T + (held ** 2).sum(1)
        near = np.argpartition(squares, most - 1, axis=1)[:, :most]
        # subtracted before squaring, so that small distances are exact
        distance = np.sqrt(((block[:, None] - held[near]) ** 2).sum(2))
        order = np.argsort(distance, axis=1, kind="stable")
        rows.append((np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)))
    return tuple(np.concatenate(part) for part in zip(*rows, strict=True))


def _distinct(points: DataFrame, id_col: str, most: int) -> DataFrame:
    """One row per distinct point: ``first``, ``vector`` and up to ``most`` of its ``ids``."""
    share = F.pmod(F.xxhash64(id_col), F.lit(SHARES)).alias("share")
    rank = F.row_number().over(Window.partitionBy("vector", "share").orderBy("id"))
    some = points.select(F.col(id_col).alias("id"), "vector", share).withColumn("rank", rank).where(F.col("rank") <= most)
    ids = F.slice(F.array_sort(F.collect_list("id")), 1, most)
    return some.groupBy("vector").agg(ids.alias("ids")).select(F.get("ids", 0).alias("first"), "vector", "ids")


FOUND = "first long, vector array<double>, cell int, near array<struct<distance:double,ids:array<long>>>"


def _near(distances: np.ndarray, at: np.ndarray, ids: list) -> list:
    return [[{"distance": d, "ids": ids[i]} for d, i in zip(*row, strict=True)]
            for row in zip(distances.tolist(), at.tolist(), strict=True)]


def nearest_neighbours(points: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` nearest other points of every point: id, ``rank`` (from 1), ``neighbour_id`` and ``distance``.

    Ids are whole numbers, each with one vector of finite numbers, all of one length. Distances are Euclidean; which
    of several points at the same distance comes first is open. With fewer than ``k`` others all are returned.
    """
    points = materialize(points.select(id_col, F.col(vector_col).cast("array<double>").alias("vector")))
    distinct = materialize(_distinct(points, id_col, k + 1))
    count = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()
    cells = min(count / CELL_ROWS, len(sample) / SAMPLE_PER_CELL)
    width = len(sample[0]["vector"]) if sample else 0
    tree = fit_cells(np.array([row["vector"] for row in sample], float).reshape(len(sample), width), int(np.ceil(np.log2(max(cells, 1)))))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                cell = tree.of(_points(pa.chunked_array([batch.column("vector")])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    def at_home(rows: pa.Table) -> pa.Table:
        vectors = _points(rows["vector"])
        at, distances = _search(vectors, vectors, k + 1)
        return pa.table([rows["first"], rows["vector"], rows["cell"], _near(distances, at, rows["ids"].to_pylist())],
                        schema=target)

    def cells_to_visit(batches):
        for batch in batches:
            vectors = _points(pa.chunked_array([batch.column("vector")])) if batch.num_rows else []
            radius = [near[k]["distance"] if len(near) > k else np.inf for near in batch.column("near").to_pylist()]
            found = [tree.within(vector, r) for vector, r in zip(vectors, radius, strict=True)]
            found = [own[own != home] for own, home in zip(found, batch.column("cell").to_pylist(), strict=True)]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("first").take(rows), batch.column("vector").take(rows), pa.array(np.array(radius)).take(rows),
                 pa.array(np.concatenate([*found, np.zeros(0, int)]), pa.int32())], ["first", "vector", "radius", "cell"])

    def abroad(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return target.empty_table()
        at, distances = _search(_points(asked["vector"]), _points(held["vector"]), k + 1)
        near = _near(distances, at, held["ids"].to_pylist())
        near = [[one for one in row if one["distance"] <= r] for row, r in zip(near, asked["radius"].to_pylist(), strict=True)]
        return pa.table([asked["first"], asked["vector"], asked["cell"], near], schema=target)

    target = pa.schema([("first", pa.int64()), ("vector", pa.list_(pa.float64())), ("cell", pa.int32()),
                        ("near", pa.list_(pa.struct([("distance", pa.float64()), ("ids", pa.list_(pa.int64()))])))])
    placed = materialize(distinct.mapInArrow(place, "first long, vector array<double>, ids array<long>, cell int"))
    home = materialize(placed.groupBy("cell").applyInArrow(at_home, FOUND))
    visits = materialize(home.mapInArrow(cells_to_visit, "first long, vector array<double>, radius double, cell int"))
    # a row for each cell; cells that many points look into are searched by several tasks
    parts = materialize(visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts")))
    asked = visits.join(F.broadcast(parts), "cell").select(
        "first", "vector", "radius", "cell", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int").alias("part"))
    copies = parts.select(F.col("cell").alias("visited"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("copy"))
    held = placed.join(F.broadcast(copies), F.col("cell") == F.col("visited")).select("vector", "ids", "visited", "copy")
    away = asked.groupBy("cell", "part").cogroup(held.groupBy("visited", "copy")).applyInArrow(abroad, FOUND)

    near = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1)
    merged = home.unionAll(away).groupBy("first").agg(near.alias("near"))
    lists = materialize(distinct.join(merged, "first").select("vector", "near"))
    single = F.flatten(F.transform("near", lambda one: F.transform(
        one["ids"], lambda other: F.struct(one["distance"].alias("distance"), other.alias("id")))))
    others = F.slice(F.filter(single, lambda one: one["id"] != F.col(id_col)), 1, k)
    return join_by_size(points, lists, "vector", "inner").select(id_col, F.posexplode(others).alias("at", "one")).select(
        id_col, (F.col("at") + 1).alias("rank"), F.col("one.id").alias("neighbour_id"), F.col("one.distance").alias("distance"))
