"""Quality classification by the votes of the nearest labelled documents.

Documents are described by how they are written, not by what they say: sequences of character
classes (letters, capitals, single signs) and repeated words and lines. Latent semantic analysis
of labelled texts turns these counts into short vectors. Every document is compared with every
labelled vector, block by block, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.lines import blocks
from encore.llm.sampling import labelled_texts

#: Labelled texts of each kind; they bound the table of vectors that every task gets.
SAMPLE = 3000
LATENT, NEIGHBOURS = 32, 25
BLOCK_CHARS, BLOCK_TEXTS = 1 << 20, 256

CLASSES = 16
SIGNS = " \n.,#*%$&|!"


def _classes() -> np.ndarray:
    table = np.full(256, 3, np.uint8)  # other ASCII signs
    table[128:] = 0
    for b in range(128):
        if chr(b).isalpha():
            table[b] = 0 if chr(b).islower() else 1
        elif chr(b).isdigit():
            table[b] = 2
        elif chr(b) in SIGNS:
            table[b] = 4 + SIGNS.index(chr(b))
    return table


CLASS_OF = _classes()
TERMS = CLASSES ** 3 + 2


def term_shares(texts: list[str]) -> np.ndarray:
    """For each text the square roots of the shares of its terms, one row per text."""
    encoded = [t.encode("utf-8", "replace") + b"\n\n\n" for t in texts]
    classes = CLASS_OF[np.frombuffer(b"".join(encoded), np.uint8)].astype(np.int64)
    size = np.array([len(e) for e in encoded])
    codes = classes[:-2] * CLASSES ** 2 + classes[1:-1] * CLASSES + classes[2:]
    codes = np.append(codes, [0, 0]) + np.repeat(np.arange(len(texts)) * TERMS, size)
    counts = np.bincount(codes, minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)
    shares = counts / size[:, None]
    for row, text in zip(shares, texts, strict=True):
        words, lines = text.split(), text.split("\n")
        row[-2] = sum(map(eq, words, words[1:])) / max(1, len(words))
        row[-1] = 1 - len(set(lines)) / len(lines)
    return np.sqrt(shares)


class Model:
    """Latent vectors of labelled texts, with their labels and the weight of their votes."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, stands_for: np.ndarray):
        used = terms > 0
        self.columns = np.flatnonzero(used.mean(0) >= 0.005)
        self.rarity = np.log(len(terms) / used[:, self.columns].sum(0)) + 1
        weighed = terms[:, self.columns] * self.rarity
        self.middle = weighed.mean(0)
        _, _, axes = np.linalg.svd(weighed - self.middle, full_matrices=False)
        self.axes = axes[:LATENT].T.astype(np.float32)
        self.vectors, self.labels = self._project(terms), labels.astype(np.float64)
        self.stands_for = stands_for

    def _project(self, terms: np.ndarray) -> np.ndarray:
        latent = ((terms[:, self.columns] * self.rarity - self.middle).astype(np.float32)) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def votes(self, texts: list[str]) -> np.ndarray:
        cosines = self._project(term_shares(texts)) @ self.vectors.T
        most = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(np.float64) ** 2 * self.stands_for[nearest]
        return (weight * self.labels[nearest]).sum(1) / weight.sum(1)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Model | None:
    """Vectors of up to ``sample`` texts of each label; ``labels`` has the id and ``label`` (1: good).

    Returns None when there is no labelled text.
    """
    texts = labelled_texts(docs, labels, id_col, text_col, sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            for a, b in _blocks(found):
                rows = [row.astype(np.float16).tobytes() for row in term_shares(found[a:b])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *(c[a:b] for c in batch.columns[1:])], ["terms", "label", "weight"])

    rows = texts.select("text", F.col("label").cast("int"), "stands_for").mapInArrow(
        describe, "terms binary, label int, weight double").toPandas()
    if rows.empty:
        return None
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    return Model(terms, rows["label"].to_numpy(), rows["weight"].to_numpy())


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    return blocks([max(len(t), BLOCK_CHARS // BLOCK_TEXTS) for t in texts], BLOCK_CHARS)


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every document, read to its end.

    Null texts are scored as empty ones; without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            if texts:
                votes = [shared.value.votes(texts[a:b]) for a, b in _blocks(texts)] if shared.value else [np.zeros(len(texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(votes))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, score double")
