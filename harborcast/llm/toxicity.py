"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

The model is P(grade > j) = logistic(w . x - threshold j): one set of word
weights shared by all grades, and one rising threshold a grade. ``x`` says
which of the telling words occur: those that stand in harmful texts more often
than chance explains. Training uses a bounded sample of graded documents, of
which it keeps telling words alone; scoring reads every whole text in one pass,
with the weights sent along.

Defined results for odd rows: a null or empty text has no words and gets the
severity that the thresholds alone give; repeated rows are scored alike, and an
id with several texts or labels trains with the first text and the highest
grade; a text whose chance of harm is exactly one half counts as harmful;
without any graded document above 0, every severity is 0; an empty table gives
no rows; other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import documents, table
from harborcast.llm.words import PUNCTUATION, buffers, pieces, word_hashes
from harborcast.session import materialize

#: Most graded documents that the model is fitted on by default, the first by hash of their ids.
SAMPLE = 10_000
#: A telling word deviates from chance by so many standard errors.
TELLING = 3.0
RIDGE = 0.05
#: How often a harmful text counts in training: to miss one is worse than to suspect a harmless one.
HARM_WEIGHT = 3.0


@dataclass(frozen=True)
class GradeModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    harm: int = 1  # the lowest grade that is harmful

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > j) for each text and threshold."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None, :], -50, 50)))


def _word_sets(batches):
    """Each piece of a batch, with text number and word hash of every distinct word."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words, ends = word_hashes(*buffers(piece.column("text")), PUNCTUATION)
            yield piece, words, np.repeat(np.arange(piece.num_rows), np.diff(ends))


def _gather(texts: DataFrame) -> DataFrame:
    def run(batches):
        for piece, words, rows in _word_sets(batches):
            bounds = np.searchsorted(rows, np.arange(piece.num_rows + 1))
            sets = [np.unique(words[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"grade": piece.column("grade"), "words": pa.array(sets, pa.list_(pa.int64()))})

    return texts.select("grade", "text").mapInArrow(run, "grade int, words array<long>")


def fit(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, counts: np.ndarray, n_words: int, rounds: int = 800,
        ridge: float = RIDGE) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the penalised likelihood, by gradient steps of adaptive size.

    Text ``rows[i]`` has word ``words[i]``; a text counts as often as ``counts`` says. Thresholds are a first value and
    positive gaps, so they stay in order. Telling words only ever add harm, so a
    long text cannot outweigh them.
    """
    n, d, levels = len(grades), n_words, int(grades.max())
    share = np.array([np.average(grades > j, weights=counts) for j in range(levels)])
    first = np.log((1 - share) / share)
    free = np.concatenate((np.zeros(d), first[:1], np.log(np.maximum(np.diff(first), 1e-2))))
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for t in range(1, rounds + 1):
        gaps = np.exp(free[d + 1:])
        cuts = free[d] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, weights=free[words], minlength=n)
        up = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -50, 50)))
        full = np.column_stack((np.ones(n), up, np.zeros(n)))
        chance = np.maximum(full[np.arange(n), grades] - full[np.arange(n), grades + 1], 1e-12)
        slope = full * (1 - full)
        push = np.zeros((n, levels))
        for j in range(levels):
            push[:, j] = counts * ((grades == j + 1) * slope[:, j + 1] - (grades == j) * slope[:, j + 1]) / chance
        of_cuts = -push.sum(axis=0)
        of_words = np.bincount(words, weights=push.sum(axis=1)[rows], minlength=d)
        gradient = np.concatenate((of_words - ridge * free[:d], [of_cuts.sum()], gaps * np.cumsum(of_cuts[::-1])[::-1][1:])) / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        free = free + 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        free[:d] = np.maximum(free[:d], 0)
    return free[:d], free[d] + np.concatenate(([0.0], np.cumsum(np.exp(free[d + 1:]))))


def _places(words: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are telling ones, and which each of those is."""
    at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    known = telling[at] == words
    return known, at[known]


def train(graded: DataFrame, harm: int = 1) -> GradeModel:
    """A model from texts with a whole-number ``grade`` from 0, harmful from ``harm`` on; ``graded`` is a sample of bounded size."""
    rows = materialize(_gather(graded.where("grade is not null")))
    texts, harmful = rows.agg(F.count("*"), F.coalesce(F.sum((F.col("grade") >= harm).cast("long")), F.lit(0))).first()
    if not harmful:
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, np.inf))
    share = harmful / texts
    deviation = (F.col("harmful") - share * F.col("seen")) / F.sqrt(F.greatest(share * (1 - share) * F.col("seen"), F.lit(1.0)))
    counted = (rows.select((F.col("grade") >= harm).cast("long").alias("harm"), F.explode("words").alias("word"))
               .groupBy("word").agg(F.count("*").alias("seen"), F.sum("harm").alias("harmful")).where(deviation >= TELLING))
    words = np.sort(counted.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))

    def keep_telling(batches):
        for batch in batches:
            column = batch.column("words")
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            known, at = _places(column.flatten().to_numpy().view(np.uint64), words) if len(words) else (np.zeros(ends[-1], bool), np.zeros(0, np.int64))
            kept = np.concatenate(([0], np.cumsum(known)))[ends]
            yield pa.record_batch({"grade": batch.column("grade"),
                                   "words": pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(at, pa.int32()))})

    held = rows.mapInArrow(keep_telling, "grade int, words array<int>").toArrow()
    # Grades that no text has leave no gap.
    levels, grades = np.unique(np.append(0, held.column("grade").to_numpy()), return_inverse=True)
    lowest = int(np.searchsorted(levels, harm))
    found = held.column("words").combine_chunks()
    at = np.repeat(np.arange(texts), np.diff(found.offsets.to_numpy()))
    counts = np.where(grades[1:] >= lowest, HARM_WEIGHT, 1.0)
    weights, thresholds = fit(at, found.flatten().to_numpy(), grades[1:], counts, len(words))
    return GradeModel(words, weights, thresholds, lowest)


def grade(docs: DataFrame, model: GradeModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, toxicity, severity, grade): chance of any harm, expected grade and likeliest grade bound."""
    def run(batches):
        for piece, words, rows in _word_sets(batches):
            score = np.zeros(piece.num_rows)
            if len(model.words):
                known, at = _places(words, model.words)
                once = np.unique(rows[known] * len(model.words) + at)
                np.add.at(score, once // len(model.words), model.weights[once % len(model.words)])
            above = model.above(score)
            yield pa.record_batch({"id": piece.column("id"), "toxicity": pa.array(above[:, model.harm - 1]),
                                   "severity": pa.array(above.sum(axis=1)), "grade": pa.array((above >= 0.5).sum(axis=1).astype(np.int32))})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, toxicity double, severity double, grade int").withColumnRenamed("id", id_column)


def severity_grade() -> Column:
    """How much stands against a labelled text: 0 nothing, 1 its low quality, 2 that it is toxic."""
    return F.when(F.col("toxic") > 0, 2).when(F.col("toxic") == 0, F.when(F.col("quality") == 0, 1).otherwise(0)).cast("int")


#: The grade of toxic texts.
TOXIC = 2


def document_toxicity(spark: SparkSession, folder: str, sample: int = SAMPLE) -> DataFrame:
    """Chance of harm and expected severity of every document, learnt from at most ``sample`` labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    grades = table(spark, folder, "labels").withColumn("grade", severity_grade()).where("doc_id is not null and grade is not null")
    chosen = grades.groupBy("doc_id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    graded = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("grade").alias("grade"))
    return grade(docs, train(graded, TOXIC)).withColumn("toxic", F.col("toxicity") >= 0.5)
