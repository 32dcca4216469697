"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure and every threshold is a built-in Spark expression, so a corpus
is judged in a single pass over its texts, without a shuffle and without
Python on the executors. The measures of a text are one struct, evaluated once
a row: each intermediate array is bound to a name by ``_let`` and not repeated.

Defined results for odd rows: a null or empty text has no words and fails; a
repeated row is judged alike each time; an empty table gives no rows; columns
of the input that share a name with a measure do not matter, since only the
text and the id are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import documents

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
#: Words in a window; a power of two.
WINDOW = 8
#: Function words of English, French, German and Spanish, a few dozen of each.
STOP_WORDS = (
    "the of and to in is that for was with as it on be at by are this an or from a not have "
    "de la le et les des en un une du que pour dans est sur par qui au ne pas ce il "
    "der die das und ist von den mit zu ein eine nicht auf im dem sich "
    "el los las y del se con su una por al lo como más"
).split()
#: Measure, least and greatest value that a kept document may have; null is no bound.
THRESHOLDS = (
    ("n_words", 20, None),
    ("repeat_word_ratio", None, 0.30),
    ("mean_word_length", 2.5, 12.0),
    ("symbol_ratio", None, 0.10),
    ("stop_word_ratio", 0.05, None),
    ("dup_line_ratio", None, 0.50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            def same(j: Column, k: Column) -> Column:
                return F.get(s, j)["h"] == F.get(s, k)["h"]

            return F.sort_array(F.transform(
                F.filter(s, lambda x, j: F.coalesce(same(j, j - 1), F.lit(False)) | F.coalesce(same(j, j + 1), F.lit(False))),
                lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(_let(placed, positions), start,
                           lambda acc, p: F.struct((acc["total"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("total"),
                                                   p.alias("last")),
                           lambda acc: acc["total"])

    def doubled(runs: Column, size: int = 1) -> Column:
        """Hashes of runs of WINDOW words, each made of two of half the length."""
        if size == WINDOW:
            return F.slice(runs, 1, F.size(runs) - WINDOW + 1)
        return _let(F.transform(runs, lambda x, i: F.xxhash64(x, F.get(runs, i + size))), lambda longer: doubled(longer, 2 * size))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        _let(doubled(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """Struct of counts and ratios of a text."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _let(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER)),
                 lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"),
                                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
                 ).alias("lines"))

    def with_ratios(m: Column) -> Column:
        words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["lines"]["n_lines"], F.lit(1))
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            (m["word_chars"] / words).alias("mean_word_length"), (m["n_symbols"] / words).alias("symbol_ratio"),
            (m["n_stop_words"] / words).alias("stop_word_ratio"), (m["n_repeat_words"] / words).alias("repeat_word_ratio"),
            (m["lines"]["n_dup_lines"] / lines).alias("dup_line_ratio"))

    return _let(_let(F.array_remove(F.split(text, SPACE, -1), ""), of_words), with_ratios)


def passes(measured: Column, thresholds: Iterable[tuple[str, float | None, float | None]] = THRESHOLDS) -> Column:
    """Whether a struct of measures keeps every bound of the table."""
    verdict = F.lit(True)
    for name, least, greatest in thresholds:
        if least is not None:
            verdict = verdict & (measured[name] >= F.lit(least))
        if greatest is not None:
            verdict = verdict & (measured[name] <= F.lit(greatest))
    return verdict


def judge(docs: DataFrame, thresholds=THRESHOLDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of each document."""
    m = F.col("measured")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return docs.select(F.col(id_column), measures(F.col(text_column)).alias("measured")).select(
        id_column, *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"), (~base_failed & passes(m, thresholds)).alias("kept"),
        m["symbol_ratio"].alias("symbol_ratio"), m["stop_word_ratio"].alias("stop_word_ratio"),
        m["dup_line_ratio"].alias("dup_line_ratio"))


def keep_good(docs: DataFrame, thresholds=THRESHOLDS, text_column: str = "text") -> DataFrame:
    """The documents that keep every threshold, with their columns as they are."""
    return docs.filter(_let(measures(F.col(text_column)), lambda m: passes(m, thresholds)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, symbol, stop-word and line measures, and whether it is worth training on."""
    return judge(documents(spark, folder))
