"""Hard negatives for contrastive training, by the threshold algorithm.

A vector's components become whole numbers, so that scores are exact. For each
anchor, its positives are the rows of its label that score highest. Its hard
negatives are rows of other labels that score almost as high as a positive, but
no higher: each positive opens a window of scores, and the best rows in it are
taken.

Rows are dealt into blocks. A block reads one sorted list for each dimension,
from both ends at once, and keeps its rows in the order in which they turn up.
Anchors are streamed past it in groups: the rows that have turned up are scored
by random access, for a whole group with one matrix product. What an anchor
would score with the last values read bounds every row not seen yet: once that
threshold lies below the worst row held in each window, or below the window
itself, the block has nothing more to give to it. Each block gives back a few
rows for each anchor, so no group of rows is ever gathered and a label may hold
any share of them. Positives are sought in lists of the anchor's label alone.

Defined results for odd rows: rows without an id, a label or a vector, or with
a component that is null or not finite, take no part; of several rows with one
id, that with the smallest label and vector does; shorter vectors count as
followed by zeros; equal scores are ranked by id; an anchor without positives,
and a window without rows, give no rows; an empty table gives none; other
columns are not read. Scores must fit 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.session import discard, materialize

POSITIVES = NEGATIVES = 5
#: Least score of a negative, in hundredths of the positive's.
LEAST = 80
#: Steps into which a component's unit is cut.
STEPS = 256
#: Most rows in a block, and fewest for which another block is worth its while.
LARGE_BLOCK, SMALL_BLOCK = 1 << 16, 1 << 12
#: Rows scored before the threshold is first looked at, and most rows scored at once.
FIRST, MOST = 256, 1 << 13
#: Anchors scored at once.
GROUP = 128
#: Scores of any size: the window of positives.
ANY = (-(1 << 62), 1 << 62)


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix, filled up with zeros or cut to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def _norm(units: np.ndarray) -> float:
    """The largest length of a row."""
    return float(np.sqrt(np.square(units.astype(np.float64)).sum(axis=1).max(initial=0)))


class Lists:
    """Rows in the order in which they turn up when the sorted list of each dimension is read from both ends."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray):
        n = len(ids)
        ends = np.minimum(np.arange(n), np.arange(n)[::-1])
        depth = np.full(n, n)
        for values in units.T:
            order = np.argsort(values)
            depth[order] = np.minimum(depth[order], ends)
        order = np.argsort(depth, kind="stable")
        self.ids, self.labels, self.units, depth = ids[order], labels[order], units[order], depth[order]
        self.norm, self.largest = _norm(units), np.abs(units).max(axis=0, initial=0).astype(np.float64)
        if self.norm ** 2 < 2 ** 24:
            self.units = self.units.astype(np.float32)
        levels = np.sort(units, axis=0)
        #: From and to which row to score at a time, and the least and most that later rows have in each dimension.
        self.steps, end = [], 0
        while end < n:
            begin, end = end, min(n, end + min(MOST, max(FIRST, end)))
            at = depth[end] if end < n else n // 2
            self.steps.append((begin, end, levels[at].astype(np.float64), levels[n - 1 - at].astype(np.float64)))

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, least: np.ndarray, most: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best rows in each anchor's windows of scores: number of the window, id and score.

        ``least`` and ``most`` have a row for each anchor and a column for each of its windows.
        """
        # Whole numbers are exact in floats, and multiplied much faster, as long as no part of a sum can pass 2**24 or 2**53.
        exact = float((np.abs(anchors).astype(np.float64) @ self.largest).max(initial=0)) < 2 ** 53
        kind = np.float32 if self.norm * _norm(anchors) < 2 ** 24 else np.float64 if exact else np.int64
        typed = anchors.astype(kind)
        up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
        goals = least.shape[1]
        # What a row must reach to enter a window and, if it only equals that, the id it must come before.
        floor, before = least.copy(), np.full(least.shape, np.iinfo(np.int64).max)
        window, found, score = (np.zeros(0, np.int64) for _ in range(3))
        open_ = np.flatnonzero((least <= most).any(axis=1))
        for begin, end, lowest, highest in self.steps:
            if not len(open_):
                break
            scores = typed[open_] @ self.units[begin:end].astype(kind, copy=False).T
            fits = scores >= floor[open_].min(axis=1).astype(kind)[:, None]
            if not same_label:
                fits &= scores <= most[open_].max(axis=1).astype(kind)[:, None]
                fits &= self.labels[begin:end] != labels[open_][:, None]
            at, row = np.nonzero(fits)
            value, at, row = scores[at, row].astype(np.int64), open_[at], self.ids[begin:end][row]
            if same_label:
                other = row != ids[at]
                value, at, row = value[other], at[other], row[other]
            new = [(window, found, score)]
            for goal in range(goals):
                low = floor[at, goal]
                inside = (value <= most[at, goal]) & ((value > low) | ((value == low) & (row < before[at, goal])))
                new.append((at[inside] * goals + goal, row[inside], value[inside]))
            window, found, score = (np.concatenate(c) for c in zip(*new))
            order = np.lexsort((found, -score, window))
            window, found, score = window[order], found[order], score[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            window, found, score, rank = (c[rank < k] for c in (window, found, score, rank))
            last = rank == k - 1
            floor.flat[window[last]], before.flat[window[last]] = score[last], found[last]
            if exact:
                threshold = (up[open_] @ highest + down[open_] @ lowest)[:, None]
                open_ = open_[((threshold >= floor[open_]) & (least[open_] <= most[open_])).any(axis=1)]
        return window, found, score


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int, least: int) -> DataFrame:
    """For each anchor, and each of its ``goals`` if other labels are sought, the k best rows of every block."""
    nothing = F.lit(None).cast("array<long>")
    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    columns = ["id", "label", "units"]
    stream = (rows.select("block", F.lit(False).alias("anchor"), *columns, nothing.alias("goals"), nothing.alias("goal_scores"))
              .unionByName(everywhere.select("block", F.lit(True).alias("anchor"), *columns, "goals", "goal_scores"))
              .repartitionById(blocks, "block").sortWithinPartitions("block", "anchor", "label"))

    def search(lists: Lists, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
        goals, scores = np.zeros((len(ids), 1), np.int64), np.zeros((len(ids), 1), np.int64)
        low, high = np.full(goals.shape, ANY[0]), np.full(goals.shape, ANY[1])
        if not same_label:
            goals, scores = _matrix(part.column("goals")), _matrix(part.column("goal_scores"))
            given = np.arange(goals.shape[1]) < np.diff(part.column("goals").offsets.to_numpy())[:, None]
            low, high = np.where(given, -(-least * scores // 100), ANY[1]), np.where(given, scores, ANY[0])
        window, found, score = lists.search(ids, labels, _matrix(part.column("units"), lists.units.shape[1]), low, high, k, same_label)
        return pa.record_batch([pa.array(c) for c in (ids[window // goals.shape[1]], goals.flat[window], scores.flat[window], found, score)],
                               names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number, block, lists, of_label = None, None, None, None
        for batch in batches:
            of, is_anchor, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "anchor", "label"))
            changes = (np.diff(of) != 0) | (np.diff(is_anchor.astype(np.int8)) != 0)
            if same_label:
                changes |= is_anchor[1:] & (np.diff(labels) != 0)
            edges = np.flatnonzero(changes) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if number != of[a]:
                    number, held, block, lists = of[a], [], None, None
                if not is_anchor[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                if not held and block is None:
                    continue
                if block is None:
                    table, held = pa.Table.from_batches(held).combine_chunks(), []
                    block = table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("units").chunk(0))
                if lists is None or (same_label and of_label != labels[a]):
                    of_label = labels[a]
                    lists = Lists(*(c[block[1] == of_label] for c in block) if same_label else block)
                for start in range(a, b, GROUP):
                    yield search(lists, batch.slice(start, min(GROUP, b - start)))

    return stream.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, id long, score long")


def mine_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` picks by their ``id``, for each of their positives.

    A negative of another label scores at least ``least`` hundredths of the
    positive's score and no more than the whole. Gives anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), units.alias("units")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    stored = materialize(rows)
    count = stored.count()
    spread = min(stored.sparkSession.sparkContext.defaultParallelism, -(-count // SMALL_BLOCK))
    blocks = max(1, spread, -(-count // LARGE_BLOCK))
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    chosen = stored.where(anchors)

    nothing = F.lit(None).cast("array<long>")
    near = _search(dealt, chosen.select("*", nothing.alias("goals"), nothing.alias("goal_scores")), blocks, True, positives, least)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    goals = materialize(near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
                        .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("goal"))
                        .select("id", F.col("goal.id").alias("goals"), F.col("goal.score").alias("goal_scores")))
    hard = _search(dealt, chosen.join(goals, "id"), blocks, False, negatives, least)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    result = materialize(hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
                         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                 F.col("score").alias("negative_score")))
    discard(goals)
    discard(stored)
    return result
