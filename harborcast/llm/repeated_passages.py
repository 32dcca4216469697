"""Removing repeated passages, found with suffix arrays.

Of every string of SPAN bytes that starts at more than one place, the first
place keeps its bytes and all others lose theirs. Places are ordered by document
id, then by position.

A suffix array of a whole corpus would be one huge sort. Equal strings contain
equal 32-byte grams, so each SPAN-byte window is filed under the smallest gram
hash inside it, and only windows of one file can be equal. Neighbouring windows
share a file and travel as one segment. Files with a single segment are done
with. Equal segments need only their hash: all but the first are repeats. What is
left, different segments in one file, is cut from the texts again. Bytes that no
window with a recurring hash covers are cut away, and a suffix array over the rest
of a few files at a time shows which windows occur earlier.

Defined results for odd rows: a null or empty text has no bytes; texts shorter
than SPAN stay as they are; of equal texts the one with the smallest id stays;
an empty table gives no rows. Rows that share an id are documents of their own:
one has the place of the id, and the others, like rows without an id, come after
all documents. So one of several equal rows stays. Ids are whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.suffix_array import suffix_array
from harborcast.llm.tables import documents, key_rows
from harborcast.llm.words import STEP, _byte_values, _powers, buffers, mix
from harborcast.session import broadcast_if_small, materialize

SPAN = 100
GRAM = 32
#: Bytes that one suffix array covers, unless a single file of windows holds more.
CHUNK = 1 << 14


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, windows, file, hash and self-overlap of all segments of some texts."""
    values, _ = _byte_values((), False)
    found = []
    low = np.uint64((1 << 22) - 1)
    for at in range(0, len(data), STEP):
        block = data[at:at + STEP + SPAN - 1]
        if len(block) < SPAN:
            break
        up, down = _powers(STEP + SPAN)
        total = np.concatenate(([np.uint64(0)], np.cumsum(values[block] * up[:len(block)], dtype=np.uint64)))
        grams = mix((total[GRAM:] - total[:-GRAM]) * down[:len(total) - GRAM])
        places = np.arange(len(grams), dtype=np.uint64)
        width = SPAN - GRAM + 1
        first = (_least((grams & ~low) | places, width) & low).astype(np.int64)
        file = grams[first]
        text = np.searchsorted(ends, np.arange(at, at + len(file)), side="right") - 1
        inside = np.arange(at, at + len(file)) + SPAN <= ends[text + 1]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1] | (file[1:] != file[:-1]) | (text[1:] != text[:-1])
        start = np.flatnonzero(fresh)
        if not len(start):
            continue
        number = np.cumsum(fresh) - 1
        windows = np.bincount(number[inside], minlength=len(start))
        # Equal windows of one segment have their smallest gram at the same distance, so its place changes between them.
        moved = np.append(False, first[1:] != first[:-1]) & inside & ~fresh
        doubled = np.bincount(number[moved], minlength=len(start)) > 0
        stop = start + windows + SPAN - 1
        body = mix((total[stop] - total[start]) * down[start] + windows.astype(np.uint64))
        found.append((text[start], start + at - ends[text[start]], windows, file[start], body, doubled))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    return tuple(np.concatenate(c) for c in zip(*found))


def _filed(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            text, start, windows, file, body, doubled = _segments(*buffers(batch.column("text")))
            yield pa.record_batch({"id": batch.column("id").take(pa.array(text)), "start": pa.array(start), "windows": pa.array(windows),
                                   "file": pa.array(file.view(np.int64)), "body": pa.array(body.view(np.int64)), "doubled": pa.array(doubled)})

    return docs.mapInArrow(run, "id long, start long, windows long, file long, body long, doubled boolean")


def recurring(slices: list[bytes]) -> list[tuple[int, int, int]]:
    """(slice, start, end) of the bytes under windows whose hash occurs more than once in ``slices``."""
    data = np.frombuffer(b"".join(slices), np.uint8)
    if len(data) < SPAN:
        return []
    sizes = np.array([len(s) for s in slices])
    ends = np.cumsum(sizes)
    values, _ = _byte_values((), False)
    up, down = _powers(1 << len(data).bit_length())
    total = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)))
    hashes = (total[SPAN:] - total[:-SPAN]) * down[:len(total) - SPAN]
    owner = np.repeat(np.arange(len(slices)), sizes)
    places = np.flatnonzero(np.arange(SPAN, len(data) + 1) <= ends[owner[:len(hashes)]])
    _, which, times = np.unique(hashes[places], return_inverse=True, return_counts=True)
    again = places[times[which] > 1]
    if not len(again):
        return []
    cut = np.flatnonzero(np.diff(again) != 1)
    first, last = again[np.append(0, cut + 1)], again[np.append(cut, len(again) - 1)]
    of = owner[first]
    before = ends[of] - sizes[of]
    return list(zip(of.tolist(), (first - before).tolist(), (last - before + SPAN).tolist()))


def earlier_windows(slices: list[bytes], ids: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """(id, start, end) of the bytes of ``slices`` under windows that also start earlier."""
    sizes = np.array([len(s) for s in slices])
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.zeros(offsets[-1], np.int64)
    owner = np.repeat(np.arange(len(slices)), sizes + 1)
    for i, s in enumerate(slices):
        text[offsets[i]:offsets[i] + len(s)] = np.frombuffer(s, np.uint8)
        text[offsets[i] + len(s)] = 256 + i
    order = suffix_array(text)
    order = order[order + SPAN <= offsets[owner[order] + 1] - 1]
    if not len(order):
        return []
    bytes_ = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint8), SPAN)
    same = np.concatenate(([False], (bytes_[order[1:]] == bytes_[order[:-1]]).all(axis=1)))
    run = np.cumsum(~same)
    ranked = np.lexsort((starts[owner[order]] + order - offsets[owner[order]], ids[owner[order]], run))
    again = order[ranked[np.concatenate(([False], run[ranked][1:] == run[ranked][:-1]))]]
    again.sort()
    cut = np.flatnonzero(np.diff(again) != 1)
    return [(int(ids[owner[a]]), int(starts[owner[a]] + a - offsets[owner[a]]), int(starts[owner[a]] + b - offsets[owner[a]] + SPAN))
            for a, b in zip(again[np.append(0, cut + 1)], again[np.append(cut, len(again) - 1)])] if len(again) else []


def _compare(slices: DataFrame) -> DataFrame:
    """Repeats among (file, id, start, slice) rows; a file's rows stand together."""
    def run(batches):
        held, size, last = [], 0, None

        def solve():
            parts = recurring([h[2] for h in held])
            found = earlier_windows([held[i][2][a:b] for i, a, b in parts], np.array([held[i][0] for i, _, _ in parts]),
                                    np.array([held[i][1] + a for i, a, _ in parts])) if parts else []
            return pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["id", "start", "end"])

        for batch in batches:
            for file, *row in zip(*(batch.column(c).to_pylist() for c in ("file", "id", "start", "slice"))):
                if file != last and size >= CHUNK:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
                last = file
        if held:
            yield solve()

    # A stated number of partitions is kept as it is; small ones would be packed into a few tasks, and these compute long.
    spread = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return slices.repartition(spread, "file").sortWithinPartitions("file").mapInArrow(run, "id long, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, start, end) of bytes of (id, text) rows, with distinct ids, that stand in an earlier SPAN-byte string; spans may overlap."""
    filed = materialize(_filed(docs))
    busy = filed.groupBy("file").agg(F.count("*").alias("n"), F.max("doubled").alias("d")).where("n > 1 or d").select("file")
    shared = materialize(filed.join(busy, "file", "left_semi"))
    bodies = materialize(shared.groupBy("file", "body", "windows").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"), F.max("doubled").alias("doubled")))
    copies = shared.join(bodies.where("n > 1").select("file", "body", "windows", "first"), ["file", "body", "windows"]).where(
        (F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start"))).select(
        "id", "start", (F.col("start") + F.col("windows") + SPAN - 1).alias("end"))

    mixed = bodies.groupBy("file").agg(F.count("*").alias("n"), F.max("doubled").alias("d")).where("n > 1 or d").select("file")
    wanted = materialize(bodies.join(mixed, "file", "left_semi").groupBy(F.col("first.id").alias("id"))
                         .agg(F.collect_list(F.struct("file", F.col("first.start").alias("start"), "windows")).alias("cuts")))
    ids = broadcast_if_small(wanted.select("id"))
    cuts = docs.join(ids, "id", "left_semi").join(wanted, "id").select("id", F.encode("text", "utf-8").alias("bytes"), F.explode("cuts").alias("c"))
    slices = cuts.select("c.file", "id", "c.start", F.substring("bytes", F.col("c.start").cast("int") + 1, F.col("c.windows").cast("int") + SPAN - 1).alias("slice"))
    return copies.union(materialize(_compare(slices)))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): what is left of every text's bytes without repeated passages."""
    docs = key_rows(docs.select(F.col(id_column).cast("long").alias("name"), F.col(text_column).alias("text")), "name", "id")
    spans = materialize(repeated_spans(docs.select("id", "text")).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def run(batches):
        for batch in batches:
            data, ends = buffers(batch.column("text"))
            rows = []
            for i, (starts, stops) in enumerate(zip(batch.column("starts"), batch.column("ends"))):
                text, removed, runs = data[ends[i]:ends[i + 1]], 0, 0
                if starts.is_valid:
                    steps = np.zeros(len(text) + 1, np.int64)
                    np.add.at(steps, starts.values.to_numpy(), 1)
                    np.add.at(steps, stops.values.to_numpy(), -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = text[~gone]
                rows.append((int(ends[i + 1] - ends[i]), removed, runs, text.tobytes()))
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.record_batch([batch.column("name"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  ["name", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "id", "left").mapInArrow(run, "name long, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("name", id_column)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and the digest of what is left."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
