"""Chat formatting with any template, and loss masks that cover exactly the assistant's words.

A template is a black box: a function from a list of turns to a text. To find where each turn
went, the conversation is rendered turn by turn and every output compared with the one before.
What was added is the turn's span; if the earlier output changed, the template rewrites history
and its spans cannot be trusted, which is reported.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


class Formatted(NamedTuple):
    """A rendered conversation; spans are (start, end) in characters."""

    text: str
    turns: list[tuple[int, int]]
    loss: list[tuple[int, int]]
    rewrites_history: bool


START, END = "<|im_start|>", "<|im_end|>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Take the control strings out of a text: no escaped text contains ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: "\n" if found[1] == "n" else found[1], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between a start mark with its role and an end mark."""
    return "".join(f"{START}{escape(turn.role).replace('\n', '\\n')}\n{escape(turn.text)}{END}\n" for turn in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``marked_turns`` made."""
    turns = [part.removesuffix(f"{END}\n").split("\n", 1) for part in formatted.split(START)[1:]]
    return [Turn(unescape(role), unescape(text)) for role, text in turns]


def _same_start(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def format_turns(turns: list[Turn], template: Callable[[list[Turn]], str] = marked_turns, learner: str = "assistant") -> Formatted:
    """Render ``turns`` and find each turn's span and the text that the learner is trained on."""
    before, spans, loss = template([]), [], []
    for i, turn in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return Formatted(template(turns), [], [], True)
        spans.append((len(before), len(now)))
        if turn.role == learner:
            # two texts that differ in every character show where the template puts a turn's text
            a, b = (template([*turns[:i], Turn(turn.role, probe)]) for probe in "01")
            start = _same_start(a, b)
            loss.append((start, len(now) - _same_start(a[:start - 1:-1], b[:start - 1:-1])))
        before = now
    return Formatted(before, spans, loss, False)


SPANS = "array<struct<start:int,end:int>>"


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id, ``formatted``, ``turns``, ``loss`` and ``rewrites_history``.

    Turns are ordered by number, unnumbered ones first, then by role and text. Null roles and
    texts are empty; repeated rows are turns of their own. A conversation becomes one text, so it
    has to fit into a row.
    """
    gathered = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")))).alias("rows"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [format_turns([Turn(row["role"], row["text"]) for row in turns], template) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.text for f in found], pa.string()),
                 *(pa.array([[{"start": a, "end": b} for a, b in f[i]] for f in found], spans) for i in (1, 2)),
                 pa.array([f.rewrites_history for f in found], pa.bool_())],
                [id_col, "formatted", "turns", "loss", "rewrites_history"])

    kind = rows.schema[id_col].dataType.simpleString()
    return gathered.mapInArrow(run, f"{id_col} {kind}, formatted string, turns {SPANS}, loss {SPANS}, rewrites_history boolean")


def summarise(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of what can be read back from conversations in the default template.

    Returns the id, ``n_turns``, ``turns_sha256`` (role and text of every turn, each followed by a
    line break), ``loss_chars`` and ``loss_sha256`` (the text under the loss spans) and
    ``formatted_chars``. Comparing them with the input shows that formatting lost nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in loss)
                rows.append((len(turns), _digest("".join(f"{t.role}\n{t.text}\n" for t in turns)), len(learned), _digest(learned), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], [id_col, *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(id_col, "formatted", "loss").mapInArrow(
        run, f"{id_col} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
