"""Walk-forward backtest of gradient-boosted regression trees.

Spark expands each series into one training set per cut: the cut's own row
plus the rows before it (all of them, or the last ``window``). Those sets
are grouped by (series, mode, cut), so every fit is its own group and the
fits spread over the cluster by series and cut. A set is bounded by the
months of one series.

The learner (Friedman 2001, with histogram split finding) minimises squared
error: it starts from the training mean and adds ``rounds`` trees, each
grown best-first to at most ``max_leaves`` leaves of at least ``min_leaf``
rows on features binned into at most ``max_bins`` quantile bins, with leaf
values shrunk by ``rate``. There is no sampling, so fits are deterministic.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.operators.backtest import CUT_COUNTS, MIN_TRAIN, MODES, SLIDING_WINDOW, finish_detail
from harborcast.operators.common import series_partition, series_window, spread_groups

ROUNDS = 200
RATE = 0.1
MAX_LEAVES = 31
MIN_LEAF = 20
MAX_BINS = 255
#: Steps of the largest gradient, and the least gain for each row, in squared steps.
STEPS = float(1 << 36)
LEAST_GAIN = 1e-12 * STEPS ** 2


def _bins(X: np.ndarray, max_bins: int) -> list[np.ndarray]:
    edges = []
    for j in range(X.shape[1]):
        u = np.unique(X[:, j])
        if len(u) > max_bins:
            cuts = np.unique(np.quantile(X[:, j], np.linspace(0, 1, max_bins + 1)[1:-1]))
        else:
            cuts = (u[:-1] + u[1:]) / 2
        edges.append(cuts)
    return edges


def _histogram(Bo: np.ndarray, g: np.ndarray, idx: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Rows ``idx`` and their gradients, summed by feature and bin.

    ``Bo`` holds each row's bin per feature, offset so that every feature has
    bins of its own; one ``bincount`` then histograms all features at once.
    """
    flat = Bo[idx].ravel()
    size = shape[0] * shape[1]
    sums = np.bincount(flat, weights=np.repeat(g[idx], shape[0]), minlength=size)
    return np.stack((np.bincount(flat, minlength=size).astype(float), sums)).reshape(2, *shape)


def _best_split(histogram: np.ndarray, min_leaf: int):
    """(gain, feature, bin threshold) of the best split of a leaf, or None."""
    n, G = histogram[:, 0].sum(axis=1)
    if n < 2 * min_leaf:
        return None
    cnt, gl = histogram.cumsum(axis=2)[:, :, :-1]
    ok = (cnt >= min_leaf) & (n - cnt >= min_leaf)
    if not ok.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, gl ** 2 / cnt + (G - gl) ** 2 / (n - cnt) - G * G / n, -np.inf)
    j, t = np.unravel_index(int(np.argmax(gain)), gain.shape)
    return (float(gain[j, t]), int(j), int(t)) if gain[j, t] > LEAST_GAIN * n else None


def fit_predict(X: np.ndarray, y: np.ndarray, x_new: np.ndarray, rounds: int = ROUNDS, rate: float = RATE,
                max_leaves: int = MAX_LEAVES, min_leaf: int = MIN_LEAF, max_bins: int = MAX_BINS) -> float:
    """Fit boosted trees on (X, y) and predict the row ``x_new``.

    Splits are chosen by gradients in whole steps of a fixed fraction of the
    largest. Their sums are exact, so that a leaf's histogram less that of its
    smaller half is the other half's, and features that split the rows alike tie.
    """
    edges = _bins(X, max_bins)
    B = np.column_stack([np.searchsorted(e, X[:, j], side="right") for j, e in enumerate(edges)]).astype(np.int64)
    b_new = np.array([np.searchsorted(e, x_new[j], side="right") for j, e in enumerate(edges)])
    shape = (B.shape[1], max(len(e) for e in edges) + 1)
    Bo = B + shape[1] * np.arange(shape[0])
    everything = np.arange(len(y))
    pred = np.full(len(y), y.mean())
    out = float(y.mean())
    for _ in range(rounds):
        g = pred - y
        largest = np.abs(g).max()
        if largest == 0:
            break
        steps = np.rint(g / largest * STEPS)
        leaves = [(everything, True, _histogram(Bo, steps, everything, shape))]
        heap = []
        split = _best_split(leaves[0][2], min_leaf)
        if split:
            heapq.heappush(heap, (-split[0], 0, split))
        while heap and len(leaves) < max_leaves:
            _, pos, (_, j, t) = heapq.heappop(heap)
            idx, has_new, whole = leaves[pos]
            below = B[idx, j] <= t
            left, right = idx[below], idx[~below]
            new_left = has_new and b_new[j] <= t
            if len(left) <= len(right):
                of_left = _histogram(Bo, steps, left, shape)
                of_right = whole - of_left
            else:
                of_right = _histogram(Bo, steps, right, shape)
                of_left = whole - of_right
            leaves[pos] = (left, new_left, of_left)
            leaves.append((right, has_new and not new_left, of_right))
            for p in (pos, len(leaves) - 1):
                s = _best_split(leaves[p][2], min_leaf)
                if s:
                    heapq.heappush(heap, (-s[0], p, s))
        for idx, has_new, _ in leaves:
            step = -rate * g[idx].mean()
            pred[idx] += step
            if has_new:
                out += step
    return out


def training_sets(matrix: DataFrame, keys: Sequence[str], cut_counts: Sequence[int], modes: Sequence[str],
                  min_train: int, window: int) -> DataFrame:
    """One row per (series, mode, cut, row) for every row the cut trains on, plus the cut row.

    ``_runs`` lists the cut counts that a series is long enough for; the longest
    run holds the cuts of all others, which are fitted once.
    """
    keys = list(keys)
    rows = F.count(F.lit(1)).over(series_partition(keys))
    runs = F.filter(F.array(*[F.lit(c) for c in cut_counts]), lambda c: F.col("_n") - c >= min_train)
    pos = (matrix.withColumn("_pos", F.row_number().over(series_window(keys)) - 1).withColumn("_n", rows)
           .withColumn("_runs", runs).filter(F.size("_runs") > 0)
           .withColumn("mode", F.explode(F.array(*[F.lit(m) for m in modes]))))
    first_cut = F.col("_n") - F.array_max("_runs")
    with_cuts = pos.withColumn("cut", F.explode(F.sequence(F.greatest(first_cut, F.col("_pos")), F.col("_n") - 1)))
    return with_cuts.filter((F.col("mode") == "expanding") | (F.col("_pos") >= F.col("cut") - window))


def boosted_backtest(matrix: DataFrame, features: Sequence[str], keys: Sequence[str] = ("office",),
                     target: str = "y", cut_counts: Sequence[int] = CUT_COUNTS, modes: Sequence[str] = MODES,
                     min_train: int = MIN_TRAIN, window: int = SLIDING_WINDOW, rounds: int = ROUNDS,
                     log_target: bool = False) -> DataFrame:
    """Boosted-tree forecasts at every cut, fitted on earlier rows only; same columns as the other backtests.

    With ``log_target``, trees fit the logarithm, the model is named 'boosted_log', and
    cuts whose training rows are not all positive forecast nothing.
    """
    keys = list(keys)
    features = list(features)
    rows = training_sets(matrix.select(*keys, "month", F.col(target).cast("double").alias("_y"),
                                       *[F.col(c).cast("double").alias(c) for c in features]),
                         keys, cut_counts, modes, min_train, window)

    def per_cut(pdf: pd.DataFrame) -> pd.DataFrame:
        cut = int(pdf["cut"].iloc[0])
        train = pdf[pdf["_pos"] < cut]
        test = pdf[pdf["_pos"] == cut]
        y = train["_y"].to_numpy(dtype=float)
        if log_target and (y <= 0).any():
            pred = None
        else:
            pred = fit_predict(train[features].to_numpy(dtype=float), np.log(y) if log_target else y,
                               test[features].to_numpy(dtype=float)[0], rounds=rounds)
            pred = float(np.exp(pred)) if log_target else pred
        # The row counts for each run that has a cut here.
        runs = [int(c) for c in test["_runs"].iloc[0] if cut >= test["_n"].iloc[0] - c]
        out = test.loc[test.index.repeat(len(runs)), [*keys, "mode", "month", "_y"]].copy()
        out["n_cuts"] = runs
        out["model"] = "boosted_log" if log_target else "boosted"
        out["position"] = cut
        out["train_size"] = len(train)
        out["observed"] = out["_y"]
        out["predicted"] = pred
        return out[[*keys, "model", "n_cuts", "mode", "position", "month", "train_size", "observed", "predicted"]]

    schema = ", ".join([f"{k} {matrix.schema[k].dataType.simpleString()}" for k in keys]
                       + ["model string", "n_cuts int", "mode string", "position int", "month date",
                          "train_size int", "observed double", "predicted double"])
    groups = [*keys, "mode", "cut"]
    fitted = spread_groups(rows, groups).groupBy(*groups).applyInPandas(per_cut, schema)
    return finish_detail(fitted, keys)
