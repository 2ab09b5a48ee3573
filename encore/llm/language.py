"""Language identification with Bloom filters that answer for all languages at once.

The frequent byte n-grams of every language are put into one table with a bit per language in
each slot. Looking up an n-gram's slots and combining them by "and" gives the languages that know
it. A text belongs to the language that knows most of its n-grams, after subtracting the hits
that each language's filter would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.lines import blocks
from encore.llm.sampling import labelled_texts

#: Labelled texts per language that the filters are built from.
SAMPLE = 3000
NGRAM = 4
#: An n-gram belongs to a language when at least this share of its texts use it.
FREQUENT = 0.02
HASHES = 3
SLOTS_PER_NGRAM = 16
BLOCK_CHARS = 1 << 20
#: ASCII letters and all bytes of other characters count; anything else separates words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, and where each text begins; every text has at least one."""
    parts = [text.lower().encode("utf-8", "replace").translate(LETTERS) + b" " * NGRAM for text in texts]
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    grams = codes.copy()
    for i in range(1, NGRAM):
        grams[:-i] = (grams[:-i] << np.uint32(8)) | codes[i:]
    return grams, np.cumsum([0, *map(len, parts[:-1])])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class Filters:
    """Bit-sliced Bloom filters, at most 64 languages to a table."""

    def __init__(self, known: dict[str, np.ndarray]):
        self.languages = sorted(known)
        total = sum(map(len, known.values()))
        self.shift = np.uint32(32 - max(10, int(np.ceil(np.log2(total * SLOTS_PER_NGRAM + 1)))))
        self.tables = []
        for start in range(0, len(self.languages), 64):
            group = self.languages[start:start + 64]
            kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if len(group) <= 8 * np.dtype(k).itemsize)
            table = np.zeros(1 << (32 - int(self.shift)), kind)
            for i, language in enumerate(group):
                for slots in self._slots(known[language]):
                    table[slots] |= kind(1 << i)
            self.tables.append(table)
        #: how often each filter claims an n-gram it has never seen
        self.chance = np.array([np.mean(table >> table.dtype.type(i) & table.dtype.type(1)) ** HASHES
                                for table in self.tables for i in range(min(64, len(self.languages)))][:len(self.languages)])

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[:HASHES]:
            mixed = grams * np.uint32(factor)
            yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> self.shift

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text the share of its n-grams that each language knows, corrected for chance."""
        grams, begins = ngrams(texts)
        slots = list(self._slots(grams))
        hits = []
        for table in self.tables:
            masks = table[slots[0]]
            for more in slots[1:]:
                masks &= table[more]
            for i in range(min(64, len(self.languages) - len(hits))):
                hits.append(np.add.reduceat((masks >> table.dtype.type(i) & table.dtype.type(1)).astype(np.uint8), begins, dtype=np.int64))
        size = np.diff(np.append(begins, len(grams)))
        return np.clip((np.array(hits).T / size[:, None] - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        shares = self.shares(texts)
        best, total = shares.argmax(1), shares.sum(1)
        return [self.languages[i] for i in best], np.divide(shares.max(1), total, out=np.zeros(len(texts)), where=total > 0)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> Filters:
    """Build the filters from up to ``sample`` texts of each language in ``labels`` (id, ``label``)."""
    texts = labelled_texts(docs, labels, id_col, text_col, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for language in sorted(set(rows["label"])):
                own = [t for t, of in zip(rows["text"], rows["label"], strict=True) if of == language]
                for a, b in blocks([len(t) for t in own], BLOCK_CHARS):
                    grams, begins = ngrams(own[a:b])
                    of = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(np.append(begins, len(grams))))
                    found, n = np.unique(np.unique(of << np.uint64(32) | grams) & np.uint64(0xFFFFFFFF), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)], ["label", "gram", "n"])

    counts = texts.select("text", "label").mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    sizes = texts.groupBy("label").agg(F.count("*").alias("texts"))
    # a text has few n-grams that 2 % of all texts share, so this is small whatever the sample
    frequent = (counts.join(sizes, "label").where(F.col("n") >= F.greatest(F.lit(2), F.col("texts") * FREQUENT))
                .groupBy("label").agg(F.collect_list("gram").alias("grams")).collect())
    known = {row["label"]: np.array(row["grams"], np.uint32) for row in frequent}
    return Filters(known or {UNKNOWN: np.zeros(0, np.uint32)})


def identify(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every document, read to its end.

    A text that is null or has no letter is ``und`` with score 0. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            languages, scores = [], []
            for a, b in blocks([len(t or "") + 1 for t in texts], BLOCK_CHARS):
                found, score = filters.predict([t or "" for t in texts[a:b]])
                spoken = [has_letter(t) for t in texts[a:b]]
                languages += [language if s else UNKNOWN for language, s in zip(found, spoken, strict=True)]
                scores.append(np.where(spoken, score, 0.0))
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(languages), pa.array(np.concatenate(scores))], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, lang_pred string, score double")
