"""Mixing sources to target weights by iterative proportional fitting (raking).

Token counts are summed per combination of, say, source, language and topic. The sums are scaled
to the targets of each column in turn until the targets of all columns hold at once. The ratio of
the fitted to the original weight of a combination, relative to the highest, then is the
probability with which its documents are kept. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import Stored, store

#: Passes over all columns. The error left shrinks with each by a factor that depends on how
#: closely the columns are tied to each other.
ROUNDS = 20
#: Passes in one query. A plan with all of them would take the driver more memory than the table itself.
ROUNDS_AT_ONCE = 4
#: Default targets are the natural shares raised to this power, which lifts small groups.
FLATTEN = 0.85
#: Size of the mixture aimed at, as a part of the largest for which every single value has enough
#: tokens. Closer to 1 more is kept, but the fit needs more rounds.
FULLNESS = 0.8
TOPICS = 12
#: Fewest letters of a word that can stand for a topic.
TOPIC_LETTERS = 6


def estimated_tokens(text: Column) -> Column:
    """One token for about four characters and one for the end of the document."""
    return F.floor(F.coalesce(F.length(text), F.lit(0)) / 4) + 1


def topic_of(docs: DataFrame, text_col: str, topics: int = TOPICS) -> Column:
    """The rarest of the corpus's ``topics`` most frequent long words that a text uses, or ``other``.

    The frequent words come from one mergeable sketch over every word of every document.
    """
    words = F.split(F.lower(text_col), r"\P{L}+")
    counted = docs.select(F.explode(F.filter(words, lambda w: F.length(w) >= TOPIC_LETTERS)).alias("word"))
    frequent = counted.agg(F.expr(f"approx_top_k(word, {topics}, {topics * 500})").alias("top")).first()["top"]
    rarest_first = F.array(*(F.lit(row["item"]) for row in reversed(frequent))).cast("array<string>")
    return F.coalesce(F.get(F.array_intersect(rarest_first, words), F.lit(0)), F.lit("other"))


def _shares(cells: DataFrame, column: str, targets: DataFrame | None) -> DataFrame:
    """The share of all tokens that each value of ``column`` is to have; the shares add up to 1.

    ``size`` is that of the largest mixture for which the value has enough tokens.
    """
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("tokens"))
    if targets is None:
        wanted = sums.select(F.col(column).alias("value"), "tokens", F.pow("tokens", F.lit(FLATTEN)).alias("target"))
    else:
        given = targets.select(F.col(column).alias("given"), "target")
        wanted = (sums.join(given, F.col(column).eqNullSafe(F.col("given")), "left")
                  .select(F.col(column).alias("value"), "tokens", F.coalesce("target", F.lit(0)).alias("target")))
    share = F.try_divide("target", "all")
    return wanted.crossJoin(wanted.agg(F.sum("target").alias("all"))).select(
        "value", share.alias("share"), F.try_divide(F.col("tokens"), share).alias("size"))


def rake(cells: DataFrame, columns: list[str], targets: dict[str, DataFrame] | None = None,
         rounds: int = ROUNDS, fullness: float | None = None) -> DataFrame:
    """Add ``weight`` to a table of combinations with their ``tokens``.

    The weights add up to 1, and those of each value of each column to its target. With
    ``fullness`` all rounds but the last also keep each combination within the tokens it has for a
    mixture of that size, and others with the same values make up for it. Otherwise one rare
    combination with a very high rate would thin out everything else.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column in columns:
        shares = _shares(cells, column, (targets or {}).get(column)).withColumnsRenamed(
            {"share": f"share_{column}", "size": f"size_{column}"})
        fitted = fitted.join(shares, F.col(column).eqNullSafe(F.col("value"))).drop("value")
    if fullness:
        size = F.min(F.array_min(F.array(*(f"size_{c}" for c in columns))))
        fitted = fitted.crossJoin(fitted.agg((size * fullness).alias("size")))
    written = Stored(fitted, "weights")
    for start in range(0, rounds, ROUNDS_AT_ONCE):
        fitted = written.df
        for i in range(start, min(start + ROUNDS_AT_ONCE, rounds)):
            for column in columns:
                now = F.sum("weight").over(Window.partitionBy(column))
                weight = F.when(now > 0, F.col("weight") * F.col(f"share_{column}") / now).otherwise(0.0)
                if fullness and i < rounds - 1:
                    weight = F.least(weight, F.col("tokens") / F.col("size"))
                fitted = fitted.withColumn("weight", weight)
        before, written = written, Stored(fitted, "weights")
        before.drop()
    return written.df.select(*columns, "tokens", "weight")


def mix(docs: DataFrame, columns: tuple[str, ...] = ("source", "lang"), targets: dict[str, DataFrame] | None = None,
        id_col: str = "doc_id", text_col: str = "text", seed: int = 17) -> DataFrame:
    """Decide for every document whether the mixture keeps it.

    Documents are weighed by tokens and balanced on ``columns`` and on their topic. ``targets``
    has, for any of these columns, a table of its values with a ``target`` in any unit; a value
    that the table lacks gets none. Columns without a table follow their natural shares,
    flattened. Probabilities are in proportion to the fitted rates, so the tokens kept can be
    expected to meet the targets; a high target for a small group makes the mixture small. The
    choice depends on ``seed`` and the id alone, so a repeated task repeats it.

    Returns the id, ``columns``, ``topic``, ``tokens``, ``probability`` and ``kept``. A null is a
    value like any other, a null or empty text has one token and the topic ``other``.
    """
    labelled = store(docs.select(id_col, *columns, topic_of(docs, text_col).alias("topic"),
                                 estimated_tokens(F.col(text_col)).alias("tokens")), "labelled")
    by = [*columns, "topic"]
    cells = store(labelled.groupBy(*by).agg(F.sum("tokens").alias("tokens")), "combinations")
    rates = store(rake(cells, by, targets, fullness=FULLNESS).select(*by, (F.col("weight") / F.col("tokens")).alias("rate")), "rates")
    full = rates.agg(F.max("rate").alias("full"))
    rates = rates.crossJoin(full).select(
        *(F.col(c).alias(f"_{c}") for c in by),
        F.coalesce(F.try_divide("rate", "full"), F.lit(0.0)).alias("probability"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    return (labelled.join(rates, same).drop(*(f"_{c}" for c in by))
            .withColumn("kept", chance < F.col("probability")))


def sample_mixture(docs: DataFrame, columns: tuple[str, ...] = ("source", "lang"),
                   targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the mixture keeps, with all their columns."""
    kept = mix(docs, columns, targets, id_col, text_col).where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")
