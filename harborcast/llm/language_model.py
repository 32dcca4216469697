"""Scoring texts by a word-pair language model in Elias-Fano tries.

The first level of the trie holds the hash and count of every training token,
in order of hash; a token's place is its number. The second level holds every
pair of neighbouring tokens as ``context * tokens + successor``, a rising
sequence in which the successors of a context stand together, packed in
Elias-Fano form beside one 16-bit code a pair for its smoothed log
probability. A pair's probability leans on that of the token alone, with
PRIOR imagined observations: (pairs + PRIOR * p(token)) / (context + PRIOR).

Both levels are counted and built on the cluster. The second is dealt by hash of
the pair, so that frequent words do not gather in one task; each build task holds
a bounded number of pairs. The files go to the shared folder. Where that is
mounted as a file system, tasks map them into memory as they lie there; from any
other store, Spark first copies them to the executors. The model grows with the
corpus, at four to five bytes a distinct pair.

Defined results for odd rows: a null or empty text is just its end token; tokens
that training never saw get the probability of one unseen token; without
training texts every token is unseen; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.elias_fano import Sequence, pack
from harborcast.llm.tables import documents
from harborcast.llm.words import buffers, mix, pieces, word_hashes
from harborcast.session import delete_on_exit, drop_finished_shuffles, materialize, scratch_path

PRIOR = 50.0
#: Training tokens for each part of the second level, and distinct tokens for each of the first.
PART = 1 << 22
#: Steps of the codes in a log10 probability.
STEPS = 4096
END = np.uint64(1)


def _tokens(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and its end, and where each text starts and ends among them."""
    words, ends = word_hashes(*buffers(piece.column("text")))
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def _write(folder: str, arrays: list[np.ndarray]) -> str:
    path = f"{folder}/{uuid.uuid4().hex}.level"
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(place, compression=None) as out:
        for a in arrays:
            out.write(a.tobytes())
    return path


@lru_cache(maxsize=4096)
def _mapped(name: str) -> np.ndarray:
    return np.memmap(name if name.startswith("/") else SparkFiles.get(name), np.uint64, "r")


class Tokens:
    """The first level: files of sorted hashes, then their counts."""

    def __init__(self, names: list[str], total: int) -> None:
        self.parts = [np.split(_mapped(n), 2) for n in names]
        self.starts = np.cumsum([0, *(len(h) for h, _ in self.parts)])
        self.distinct, self.total = int(self.starts[-1]), total

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (one past the last if unknown) and count of each token."""
        number, count = np.full(len(hashes), self.distinct, np.int64), np.zeros(len(hashes))
        for (known, counts), start in zip(self.parts, self.starts):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            number[hit], count[hit] = at[hit] + start, counts[at[hit]]
        return number, count

    def alone(self, count: np.ndarray) -> np.ndarray:
        return (count + 1) / (self.total + self.distinct + 1)


def train(docs: DataFrame) -> dict:
    """Names of the model's files on the executors, from (id, text) rows."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")

    def count(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens, times = np.unique(_tokens(piece)[0], return_counts=True)
                yield pa.record_batch({"token": pa.array(tokens.view(np.int64)), "n": pa.array(times.astype(np.int64))})

    counts = materialize(docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not distinct:
        return {"tokens": [], "pairs": [], "total": 0}

    # Hashes are unsigned in the files and signed in Spark: the shifted order of one is the order of the other.
    order = F.col("token").bitwiseXOR(F.lit(-(1 << 63)))

    def first_level(batches):
        rows = pa.Table.from_batches(list(batches))
        if rows.num_rows:
            tokens = rows["token"].to_numpy().view(np.uint64)
            yield pa.record_batch({"first": pa.array([int(rows["place"][0].as_py())], pa.int64()),
                                   "path": [_write(folder, [tokens, rows["n"].to_numpy().astype(np.uint64)])]})

    ranges = counts.withColumn("place", order).repartitionByRange(-(-distinct // PART), "place").sortWithinPartitions("place")
    paths = [r["path"] for r in materialize(ranges.mapInArrow(first_level, "first long, path string")).orderBy("first").collect()]
    delete_on_exit(spark, folder)
    names = _ship(spark, paths)
    parts = -(-total // PART)

    def pair(batches):
        known = Tokens(names, total)
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, ends = _tokens(piece)
                pairs, times = np.unique(_numbered(known, hashes)[0], return_counts=True)
                part = (mix(pairs) % np.uint64(parts)).astype(np.int64)
                by = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by], np.arange(parts + 1))
                full = [p for p in range(parts) if cuts[p + 1] > cuts[p]]
                yield pa.record_batch({"part": pa.array(full, pa.int32()),
                                       "pairs": [pairs[by[cuts[p]:cuts[p + 1]]].tobytes() for p in full],
                                       "times": [times[by[cuts[p]:cuts[p + 1]]].astype(np.uint32).tobytes() for p in full]})

    def second_level(key, rows):
        known = Tokens(names, total)
        pairs = np.concatenate([np.frombuffer(b.as_py(), np.uint64) for b in rows["pairs"]])
        times = np.concatenate([np.frombuffer(b.as_py(), np.uint32) for b in rows["times"]])
        pairs, place = np.unique(pairs, return_inverse=True)
        times = np.bincount(place, weights=times)
        every = np.concatenate([c for _, c in known.parts]).astype(float)
        context, successor = np.divmod(pairs, np.uint64(known.distinct + 1))
        chance = (times + PRIOR * known.alone(every[successor.astype(np.int64)])) / (every[context.astype(np.int64)] + PRIOR)
        codes = np.minimum(np.rint(-np.log10(chance) * STEPS), 65535).astype(np.uint16)
        codes = np.append(codes, np.zeros(-len(codes) % 4, np.uint16))
        return pa.table({"part": [key[0]], "path": [_write(folder, [*pack(pairs), codes.view(np.uint64)])]},
                        schema=pa.schema([("part", pa.int32()), ("path", pa.string())]))

    built = materialize(docs.select("text").mapInArrow(pair, "part int, pairs binary, times binary")
                        .groupBy("part").applyInArrow(second_level, "part int, path string"))
    drop_finished_shuffles(spark)
    files = {r["part"]: r["path"] for r in built.collect()}
    return {"tokens": names, "pairs": _ship(spark, [files.get(p, "") for p in range(parts)]), "total": total}


def _numbered(known: Tokens, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token after the one before it as one number, and the counts of both; a text starts after an end."""
    number, count = known.look_up(hashes)
    end, of_end = known.look_up(np.array([END]))
    before, of_before = np.append(end, number[:-1]), np.append(of_end, count[:-1])
    return before.astype(np.uint64) * np.uint64(known.distinct + 1) + number.astype(np.uint64), count, of_before


def _ship(spark: SparkSession, paths: list[str]) -> list[str]:
    """Where tasks find the files: a path on a mounted folder, or the name of a copy on each executor."""
    found = []
    for path in paths:
        system, place = fs.FileSystem.from_uri(path) if path else (None, "")
        if path and not isinstance(system, fs.LocalFileSystem):
            spark.sparkContext.addFile(path)
            place = path.rsplit("/", 1)[-1]
        found.append(place)
    return found


def score(docs: DataFrame, model: dict) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score): log10 probabilities of each text by single tokens and by pairs."""
    def run(batches):
        known = Tokens(model["tokens"], model["total"])
        parts = len(model["pairs"])
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, ends = _tokens(piece)
                pairs, count, of_before = _numbered(known, hashes)
                alone = known.alone(count)
                chance = np.log10((PRIOR * alone) / (of_before + PRIOR))
                part = (mix(pairs) % np.uint64(max(1, parts))).astype(np.int64)
                by = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by], np.arange(parts + 1))
                for p in range(parts):
                    asked = by[cuts[p]:cuts[p + 1]]
                    if len(asked) and model["pairs"][p]:
                        words = _mapped(model["pairs"][p])
                        level = Sequence(words)
                        at = level.find(pairs[asked])
                        hit = at >= 0
                        chance[asked[hit]] = words[level.length:].view(np.uint16)[at[hit]] / -STEPS
                sums = [np.add.reduceat(x, ends[:-1]) if len(ends) > 1 else np.zeros(0) for x in ((count > 0).astype(np.int64), np.log10(alone), chance)]
                yield pa.record_batch([piece.column("id"), pa.array(np.diff(ends)), *map(pa.array, sums)],
                                      ["id", "n_tokens", "n_known", "base_score", "score"])

    return docs.mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = documents(spark, folder).select(F.col("doc_id").alias("id"), "text", held_out.alias("held_out"))
    model = train(docs.where("not held_out").select("id", "text"))
    scored = score(docs.select("id", "text"), model)
    return scored.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2).alias("held_out"),
                         "n_tokens", "n_known", F.lit(model["total"]).cast("long").alias("train_tokens"), "base_score", "score")
