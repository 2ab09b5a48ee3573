"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

Sums and centred products are added up inside each task, and only those totals are shuffled. The
covariance matrix has as many rows as a vector has components, so its leading eigenvectors are
found on the driver. They are then applied to every vector where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
EPSILON = np.finfo(float).eps
#: Eigenvalues closer than this part of the largest get eigenvectors that are made orthogonal to each other.
CLUSTER = 1e-3


class Whitening(NamedTuple):
    """What the vectors have in common: their number, sums and variance, and the leading components."""

    n: int
    sums: list
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def usable(vector: Column) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _blocks(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(vectors: DataFrame, vector_col: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``measure`` over all blocks of vectors, number by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_blocks(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "total"])

    parts = vectors.select(vector_col).mapInArrow(run, f"at int, total {kind}")
    return [row["total"] for row in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def covariance(vectors: DataFrame, vector_col: str) -> tuple[int, list, np.ndarray]:
    """Number of vectors, sum of each component (exact for whole numbers) and covariance matrix, divisor n.

    Components are centred before they are multiplied, so a large common offset costs no digits.
    """
    whole = vectors.schema[vector_col].dataType.elementType.simpleString() == "bigint"
    n, sums = vectors.count(), _totals(vectors, vector_col, lambda block: block.sum(0), "long" if whole else "double")
    mean = np.array([total / n for total in sums])

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred)[np.triu_indices(len(mean))]

    matrix = np.zeros((len(sums), len(sums)))
    matrix[np.triu_indices(len(sums))] = _totals(vectors, vector_col, products, "double")
    return n, sums, (matrix + np.triu(matrix, 1).T) / max(n, 1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the Householder reflections that bring a symmetric matrix into this form."""
    matrix, reflections = matrix.copy(), []
    side = np.zeros(max(len(matrix) - 1, 0))
    for k in range(len(side)):
        mirror = matrix[k + 1:, k].copy()
        side[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= side[k]
        mirror /= np.linalg.norm(mirror) or 1.0
        rest = matrix[k + 1:, k + 1:]
        seen = rest @ mirror
        moved = 2 * (seen - (seen @ mirror) * mirror)
        rest -= np.outer(mirror, moved) + np.outer(moved, mirror)
        reflections.append(mirror)
    return np.diag(matrix).copy(), side, reflections


def count_below(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each limit (a Sturm sequence)."""
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), 1e-200) * EPSILON
    below, pivot = np.zeros(len(limits), int), np.ones(len(limits))
    for entry, square in zip(diagonal, np.append(0, side ** 2), strict=True):
        pivot = entry - limits - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, all bisected together until no number lies between."""
    around = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low = np.full(k, (diagonal - around).min() * (1 - np.sign((diagonal - around).min()) * 1e-12))
    high = np.full(k, (diagonal + around).max() * (1 + np.sign((diagonal + around).max()) * 1e-12))
    wanted, least = len(diagonal) - np.arange(k), EPSILON ** 2 * np.abs([low, high]).max()
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= least)).all():
            return middle
        above = count_below(diagonal, side, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and, as columns, unit eigenvectors; zeros are left out."""
    diagonal, side, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, min(k, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * np.trace(matrix)]
    form = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    draw, found, shift = np.random.default_rng(11), np.zeros((len(diagonal), len(values))), np.inf
    for i, value in enumerate(values):
        shift = min(value + 2 * EPSILON * values[0], shift - 4 * EPSILON * values[0])  # never twice the same
        cluster = found[:, :i][:, values[:i] - value <= CLUSTER * values[0]]
        vector = draw.normal(size=len(diagonal))
        for _ in range(4):
            vector = np.linalg.solve(form - shift * np.eye(len(form)), vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        found[:, i] = vector / np.linalg.norm(vector)
    for k, mirror in reversed(list(enumerate(reflections))):
        found[k + 1:] -= 2 * np.outer(mirror, mirror @ found[k + 1:])
    return values, found


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all ``vectors``, which are usable and of one length.

    There are fewer components where the vectors do not vary in that many directions, and none for no vectors.
    """
    n, sums, matrix = covariance(vectors, vector_col)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    return Whitening(n, sums, *leading_components(matrix, components), float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with a column of their components, strongest first, in units of the standard deviation."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema) + f", `{into}` array<double>"
    mean, axes = model.mean, model.vectors / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = (_blocks(batch.column(vector_col)) - mean) @ axes
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found.ravel())],
                                                 [*batch.schema.names, into])

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: its largest difference in any entry."""
    _, sums, matrix = covariance(whitened, column)
    return float(np.abs(matrix - np.eye(len(sums))).max(initial=0))


def of_common_length(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The usable vectors of the length that most of them have (of two such lengths, the greater)."""
    good = vectors.where(usable(F.col(vector_col)))
    sizes = good.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(vector_col) == (sizes["length"] if sizes else 0))
