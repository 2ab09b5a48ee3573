"""Toxicity by compression distance.

Two zstandard dictionaries are learned, one from ordinary text and one that also holds what toxic
text says more often. A window of running text that gets much shorter with the second is toxic.
Parts of words count too, so inflected and misspelt abuse saves most of what the usual form saves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.sampling import labelled_texts
from encore.llm.storage import store

#: Labelled texts of each kind that the dictionaries and thresholds are learned from.
SAMPLE = 5000
#: Letters in a piece, the unit that is counted and matched; the most telling pieces that are used.
PIECE, PIECES = 5, 20_000
#: A telling piece occurs in this many different contexts and so many times as often as in ordinary text.
CONTEXTS, EXCESS = 4, 8
#: The dictionaries hold a passage from each of so many ordinary texts, and so many toxic passages.
ORDINARY_PASSAGES, PASSAGE_LENGTH, TOXIC_PASSAGES = 1500, 96, 3000
#: Words in a window.
WINDOW = 4
#: Bytes saved from which a window counts; the number and share of windows above each are weighed.
THRESHOLDS = (2, 5, 9, 14, 20, 28)
WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def codes(text: bytes) -> np.ndarray:
    """Four bytes for each byte of a text, made from it and the ones after it.

    zstandard finds matches of a few bytes in short inputs only where literals are dear. Written
    like this, two texts match wherever they share a piece.
    """
    letters = np.frombuffer(text + bytes(PIECE - 1), np.uint8)
    code = np.zeros(len(text), np.uint32)
    for i in range(PIECE):
        code = (code + letters[i:i + len(text)] + np.uint32(1)) * np.uint32(2654435761)
        code ^= code >> np.uint32(15)
    return code


class Dictionaries:
    """How much shorter windows of text get with the dictionary that knows toxic text."""

    def __init__(self, ordinary: str, toxic: str):
        self.ordinary, self.toxic = ordinary, toxic
        common, marked = codes(ordinary.encode()), codes(toxic.encode())
        self._plain = self._compressor(common)
        self._informed = self._compressor(np.concatenate([marked, common]))
        #: The dictionaries differ in these codes alone: windows without any of them save nothing.
        self._marked = np.zeros(1 << 20, bool)
        self._marked[marked >> np.uint32(12)] = True

    def __reduce__(self):
        return Dictionaries, (self.ordinary, self.toxic)

    @staticmethod
    def _compressor(content: np.ndarray) -> zstandard.ZstdCompressor:
        held = content.tobytes() or bytes(8)
        dictionary = zstandard.ZstdCompressionDict(held, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        parameters = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=256, dict_size=len(held), strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=5,
            write_content_size=False, write_dict_id=False, write_checksum=False)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

    def savings(self, text: str) -> tuple[np.ndarray, int]:
        """Bytes saved on each window that saves any, and the number of all windows."""
        found = words(text)
        if not found:
            return np.zeros(0), 0
        spaced = f" {' '.join(found)} ".encode()
        code = codes(spaced)
        starts = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)[:-1:WINDOW]
        ends = np.append(starts[1:], len(spaced) - 1) + 1
        marked = np.flatnonzero(self._marked[code >> np.uint32(12)])
        saved = []
        for i in np.unique(np.searchsorted(starts, marked, "right") - 1):
            window = code[starts[i]:ends[i]].tobytes()
            saved.append(len(self._plain.compress(window)) - len(self._informed.compress(window)))
        saved = np.array(saved, float)
        return saved[saved > 0], len(starts)

    def features(self, text: str) -> np.ndarray:
        """The three largest savings, how many windows and what share pass each threshold, and the text's length.

        All of them are 0 for a text in which no window saves anything, however long or short.
        """
        saved, windows = self.savings(text)
        if not len(saved):
            return np.zeros(4 + 2 * len(THRESHOLDS))
        top = np.zeros(3)
        largest = np.sort(saved)[::-1][:3]
        top[:len(largest)] = largest
        passed = np.array([(saved >= t).sum() for t in THRESHOLDS])
        return np.concatenate([top, np.log1p(passed), np.log1p(100 * passed / windows), [np.log1p(windows)]])


class Calibration:
    """A logistic curve over a text's features, fitted by Newton's method."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.middle, self.spread = features.mean(0), features.std(0) + 1e-9
        x = self._scaled(features)
        self.slope = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], 1e-3 * weights.sum())
        penalty[-1] = 1e-9
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.slope, -30, 30)))
            gradient = x.T @ (weights * (p - labels)) + penalty * self.slope
            step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
            self.slope -= np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-6:
                break

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - self.middle) / self.spread, np.ones(len(features))])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._scaled(features) @ self.slope, -30, 30)))


class Model:
    def __init__(self, dictionaries: Dictionaries, calibration: Calibration | None):
        self.dictionaries, self.calibration = dictionaries, calibration

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.calibration is None or not texts:
            return np.zeros(len(texts))
        return self.calibration(np.stack([self.dictionaries.features(text or "") for text in texts]))


def _count_words(texts: DataFrame) -> DataFrame:
    """In how many contexts toxic and ordinary texts have each word.

    A word is counted once for each word it follows. Copies of a text therefore count once,
    while a word that people put into many different sentences counts each time.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(), set()]
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = words(text)
                found[label].update(zip(own, ["", *own], strict=False))
            for label, seen in enumerate(found):
                if seen:
                    word, before = zip(*seen, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word), pa.array(before), pa.array([label] * len(word), pa.int32())], ["word", "before", "label"])

    contexts = texts.select("text", "label").mapInArrow(pairs, "word string, before string, label int").distinct()
    return store(contexts.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")), "word-counts")


def _telling_pieces(counts: DataFrame) -> set[str]:
    """The pieces of words that mark toxic texts."""
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    pieces = F.transform(F.sequence(F.lit(1), F.length(spaced) - PIECE + 1), lambda i: F.substring(spaced, i, F.lit(PIECE)))
    counted = (counts.where(F.length(spaced) >= PIECE).select(F.explode(F.array_distinct(pieces)).alias("piece"), "toxic", "ordinary")
               .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"))
    excess = (F.col("toxic") / F.col("all_toxic")) / ((F.col("ordinary") + 0.5) / F.greatest("all_ordinary", F.lit(1)))
    telling = (counted.where(F.col("toxic") >= CONTEXTS).crossJoin(totals).withColumn("excess", excess)
               .where(F.col("excess") >= EXCESS).orderBy(F.desc("excess"), "piece").limit(PIECES))
    return {row["piece"] for row in telling.select("piece").collect()}


def _toxic_passages(word: str, telling: set[str]) -> list[str]:
    """The longest parts of a word of which every piece is telling."""
    spaced, parts, start = f" {word} ", [], None
    for i in range(len(spaced) - PIECE + 2):
        if spaced[i:i + PIECE] in telling and i <= len(spaced) - PIECE:
            start = i if start is None else start
        elif start is not None:
            parts.append(spaced[start:i - 1 + PIECE])
            start = None
    return parts


def _ordinary_passage(text: str, telling: set[str]) -> str | None:
    """The first passage of a text without a telling piece."""
    spaced = f" {' '.join(words(text))} "
    for start in range(0, len(spaced), PASSAGE_LENGTH):
        passage = spaced[start:start + PASSAGE_LENGTH]
        if len(passage) >= PIECE and not any(passage[i:i + PIECE] in telling for i in range(len(passage) - PIECE + 1)):
            return passage
    return None


def _train(texts: DataFrame) -> Dictionaries:
    counts = _count_words(texts)
    telling = _telling_pieces(counts)

    def toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(part, n) for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True) for part in _toxic_passages(word, telling)]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["passage", "n"])

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_ordinary_passage(text, telling) for text in batch.column(0).to_pylist()], pa.string())], ["passage"])

    marks = (counts.where("toxic > 0").select("word", "toxic").mapInArrow(toxic, "passage string, n long")
             .groupBy("passage").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "passage").limit(TOXIC_PASSAGES))
    prose = (texts.where("label = 0").select("text").mapInArrow(ordinary, "passage string").dropna().distinct()
             .orderBy(F.xxhash64("passage"), "passage").limit(ORDINARY_PASSAGES))
    # what is nearest to the end of a dictionary is cheapest to refer to
    return Dictionaries("".join(row["passage"] for row in prose.collect()), "".join(row["passage"] for row in reversed(marks.collect())))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Model:
    """Learn from up to ``sample`` texts of each label; ``labels`` has the id and ``label`` (1: toxic).

    Without labels of both kinds the model scores every text 0.
    """
    texts = labelled_texts(docs, labels, id_col, text_col, sample).withColumn("label", F.col("label").cast("int"))
    dictionaries = _train(texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [dictionaries.features(text).tolist() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), *batch.columns[1:]], ["features", "label", "weight"])

    rows = texts.select("text", "label", "stands_for").mapInArrow(measure, "features array<double>, label int, weight double").toPandas()
    if rows["label"].nunique() < 2:
        return Model(dictionaries, None)
    return Model(dictionaries, Calibration(np.stack(rows["features"]), rows["label"].to_numpy(), rows["weight"].to_numpy()))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every document. Null texts are scored as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, score double")
