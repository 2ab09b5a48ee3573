"""Quality rules whose thresholds follow the data.

Each document is measured once. Two fixed base rules reject texts that are short or mostly
repetition. The other limits are learned: a quantile sketch per language and source describes
what is usual there, and a document is rejected when it lies far outside. Sketches merge, so
small sources lean on the thresholds of their language, and new data only adds sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.llm.storage import store

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: With this many documents a source's limits count as much as those of its language, with more they count more.
EVEN_GROUP = 200
#: How many spreads above the median a share may lie. The spread is twice the distance from the
#: lower quartile to the median: junk has high shares, and up to half of a source may be junk.
REACH = 6.0
#: The measures with learned limits, and the least spread that counts, so that a group in which
#: nearly all documents have none of something does not reject the first that has a little.
LEAST_SPREAD = {"symbol_share": 0.01, "repeated_line_share": 0.05}


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text.

    Windows are hashed and sorted together with their position: the upper bits hold the hash, the
    lower ones, as many as this text needs, the position. Equal windows are then neighbours.
    """
    hashes = F.transform(F.slice(words, 1, n - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        unit = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double")))).cast("long")
        packed = F.array_sort(F.transform(h, lambda x, i: x - F.pmod(x, unit) + i))

        def count(p: Column) -> Column:
            def window(i: Column) -> Column:
                return F.get(h, F.pmod(F.get(p, i), unit).cast("int"))

            twice = F.filter(p, lambda x, i: F.coalesce(window(i) == window(i + 1), F.lit(False))
                             | F.coalesce(window(i) == window(i - 1), F.lit(False)))
            places = F.array_sort(F.transform(twice, lambda x: F.pmod(x, unit).cast("int")))
            return F.aggregate(
                places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                lambda a, at: F.struct((at + 3).alias("end"), (a["total"] + at + 3 - F.greatest(at, a["end"])).alias("total")),
                lambda a: a["total"])

        return let(packed, count)

    return F.when(n < 4, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measure(text: Column) -> Column:
    """A struct of the counts that the rules use; a null text counts as empty."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, F.size(words)).cast("long").alias("n_repeat_words"),
        let(lines, F.size).cast("long").alias("n_lines")))


def _limits(measured: DataFrame) -> DataFrame:
    """The highest usual value of each share, per language and source."""
    sketched = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in LEAST_SPREAD))
    by_lang = sketched.groupBy(F.col("lang").alias("of")).agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in LEAST_SPREAD))
    joined = sketched.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))

    def usual(sketch: str, spread: float) -> Column:
        quartiles = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.5)))
        return let(quartiles, lambda q: q[1] + REACH * F.greatest(2 * (q[1] - q[0]), F.lit(spread)))

    def limit(name: str, spread: float) -> Column:
        own = F.col("n") / (F.col("n") + EVEN_GROUP)
        return (own * usual(name, spread) + (1 - own) * usual(f"all_{name}", spread)).alias(f"max_{name}")

    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                         *(limit(m, s) for m, s in LEAST_SPREAD.items()))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns the id, the counts of ``measure``, ``base_failed`` (fewer than 50 words, or more than
    half of them inside repeated windows), the learned limits that applied and ``kept``. Null
    languages or sources form groups of their own.
    """
    measured = store(
        docs.select(id_col, F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), measure(F.col(text_col)).alias("m"))
        .select(id_col, "lang", "source", "m.*"), "measures"
    ).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        "symbol_share": F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)),
        "repeated_line_share": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)),
    })
    limits = _limits(measured.where(~F.col("base_failed")))
    usual = [F.col(m) <= F.col(f"max_{m}") for m in LEAST_SPREAD]
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & usual[0] & usual[1]).alias("kept"),
                    *(f"max_{m}" for m in LEAST_SPREAD)))
