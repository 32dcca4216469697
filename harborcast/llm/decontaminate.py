"""Benchmark decontamination by a prefix-filtered join of word shingles.

A benchmark item leaks into a document where one of its windows, ten
consecutive words, occurs; an item of fewer words is one window. A window is a
set of placed shingles of up to five words, and a document contains it only
if it contains every one of them. So it is enough to join each window's rarest
shingle, its necessary prefix, with the corpus. A hit fixes where the window
would start; the start must leave room for the whole window inside the
document, and the shingles that cover the window must stand at their places.

How rare a shingle is comes from counts over all documents. The corpus is cut
into words once, and only positions that carry a shingle of the benchmark are
kept. Spark broadcasts the benchmark's shingles when they are small, and
shuffles otherwise. Shingles are compared by 64-bit hashes, a window by those of
all its words.

Defined results for odd rows: a null or empty text has no words and is clean,
on either side; documents without an id, or that share one, are judged by
themselves; equal ids in the benchmark are one item, and an item without an id
marks words but is not listed; an empty benchmark leaves all documents clean;
other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from harborcast.llm.tables import documents, key_rows, table
from harborcast.llm.words import PUNCTUATION, buffers, pieces, shingle_hashes, word_hashes
from harborcast.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _shingles(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """(id, other columns, n_words, k, shingles) of each text for every ``k`` of ``lengths``, in text order."""
    kept = [c for c in texts.columns if c != "text"]

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, ends = word_hashes(*buffers(piece.column("text")), PUNCTUATION)
                counts = np.diff(ends)
                for k in lengths:
                    shingles, places = shingle_hashes(words, ends, k)
                    short = np.repeat(counts < k, np.diff(places))
                    places = np.concatenate(([0], np.cumsum(~short)))[places] if short.any() else places
                    yield pa.record_batch({
                        **{c: piece.column(c) for c in kept}, "n_words": pa.array(counts, pa.int64()),
                        "k": pa.array(np.full(len(counts), k, np.int32)),
                        "shingles": pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(shingles[~short].view(np.int64)))})

    names = ", ".join(f"{name} {kind}" for name, kind in texts.select(*kept).dtypes)
    return texts.mapInArrow(run, f"{names}, n_words long, k int, shingles array<long>")


def _windows(items: DataFrame, window: int, k: int) -> DataFrame:
    """(item, w, size, k, offset, shingle): the shingles of every distinct window of the benchmark."""
    sizes = _shingles(items, list(range(1, k + 1)))
    full = F.least(F.col("n_words"), F.lit(window)).cast("int")
    rows = sizes.where((F.col("n_words") > 0) & (F.col("k") == F.least(F.col("n_words"), F.lit(k)))).select(
        F.col("id").alias("item"), full.alias("size"), "k", "n_words", "shingles")
    starts = rows.select("item", "size", "k", "shingles", F.explode(F.sequence(F.lit(0), F.col("n_words").cast("int") - F.col("size"))).alias("start"))
    parts = starts.select("item", "size", "k", F.slice("shingles", F.col("start") + 1, F.col("size") - F.col("k") + 1).alias("parts"))
    return parts.select("item", "size", "k", F.sha2(F.concat_ws(",", "size", F.array_join(F.col("parts").cast("array<string>"), ",")), 256).alias("w"), "parts")


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text_column: str = "text", window: int = WINDOW_WORDS, k: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_words, n_hit, items) of every document: words inside benchmark windows, and the items found."""
    if window > 2 * k:
        raise ValueError("two shingles must cover a window")
    texts = key_rows(docs.select(F.col(doc_id).cast("long").alias("own"), F.col(text_column).alias("text")), "own", "id")
    windows = materialize(_windows(items.select(F.col(item_id).cast("string").alias("id"), F.col(text_column).alias("text")), window, k))
    distinct = windows.select("w", "size", "k", "parts").dropDuplicates(["w"])
    placed = distinct.select("w", "size", "k", F.posexplode("parts").alias("offset", "shingle"))
    wanted = materialize(placed.select("k", "shingle").distinct())
    lengths = sorted(r["k"] for r in wanted.select("k").distinct().collect()) or [k]

    cut = _shingles(texts, lengths)
    found = cut.select("id", "own", "n_words", "k", F.posexplode_outer("shingles").alias("at", "shingle"))
    # Every document keeps its row of the first position, which carries its number of words.
    first = (F.col("k") == lengths[0]) & (F.coalesce("at", F.lit(0)) == 0)
    marked = wanted.withColumn("wanted", F.lit(True))
    found = materialize(found.join(marked, ["k", "shingle"], "left").where(first | F.col("wanted"))
                        .select("id", "own", "n_words", "k", "at", "shingle", "wanted", first.alias("first")))
    hits = found.where("wanted").select("id", "n_words", "k", "at", "shingle")

    counts = hits.groupBy("k", "shingle").count()
    rarest = (placed.join(counts, ["k", "shingle"], "left").groupBy("w")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("r"),
                   F.first("size").alias("size"), F.first("k").alias("k"),
                   F.min_by("shingle", "offset").alias("head"), F.max_by("shingle", "offset").alias("tail"))
              .where("r.count > 0").select("w", "size", "k", "head", "tail", F.col("r.offset").alias("offset"), F.col("r.shingle").alias("shingle")))
    start = F.col("at") - F.col("offset")
    candidates = (hits.join(rarest, ["k", "shingle"]).withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words")))
                  .select("id", "w", "size", "k", "start", "head", "tail"))
    at = hits.select("id", "k", "at", "shingle")
    leaks = (candidates.join(at.toDF("id", "k", "start", "head"), ["id", "k", "start", "head"], "left_semi")
             .withColumn("end", F.col("start") + F.col("size") - F.col("k"))
             .join(at.toDF("id", "k", "end", "tail"), ["id", "k", "end", "tail"], "left_semi"))
    leaks = materialize(leaks.select("id", "w", "start", "size"))

    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = leaks.groupBy("id", "start").agg(F.max("size").alias("size"))
    covered = F.coalesce(F.max(F.col("start") + F.col("size")).over(before), F.lit(0))
    words = (spans.withColumn("fresh", F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest("start", covered)))
             .groupBy("id").agg(F.sum("fresh").alias("n_hit")))
    named = leaks.select("id", "w").distinct().join(windows.select("w", "item").distinct(), "w") \
        .groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (found.where("first").select("id", "own", "n_words").join(words.join(named, "id"), "id", "left")
            .select(F.col("own").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand inside benchmark passages, and of which items."""
    leaks = find_leaks(documents(spark, folder), table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
