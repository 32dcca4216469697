"""Walk-forward one-step backtests for every series of a feature matrix.

Each of the last ``n_cuts`` rows of a series is forecast from earlier rows
only: all of them (``expanding``) or the last ``window`` (``sliding``). A
series needs at least ``min_train`` rows before its first cut.

* Baseline models are window expressions (lags and a first value over a
  frame that ends before the cut), so every cut of every series comes out of
  one select; nothing loops over cuts.
* Ridge models are refit at every cut. A series is one group (bounded by the
  months it spans); all its cuts are solved in NumPy inside that group's task,
  from running cross products, so the work spreads over the cluster by series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import series_partition, series_window, spread_groups

CUT_COUNTS = (24, 36)
MODES = ("expanding", "sliding")
MIN_TRAIN = 36
SLIDING_WINDOW = 36
SEASON = 12
RIDGE_ALPHA = 1.0
BASELINE_MODELS = ("naive_1", "seasonal_naive", "drift")
DETAIL_COLUMNS = ["model", "n_cuts", "mode", "position", "month", "train_size", "observed", "predicted", "error",
                  "abs_error"]


def with_positions(matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 0-based row position and the row count of each series."""
    keys = list(keys)
    return (matrix.withColumn("position", (F.row_number().over(series_window(keys)) - 1).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(series_partition(keys)).cast("int")))


def baseline_backtest(matrix: DataFrame, keys: Sequence[str] = ("office",), target: str = "y",
                      cut_counts: Sequence[int] = CUT_COUNTS, modes: Sequence[str] = MODES,
                      min_train: int = MIN_TRAIN, window: int = SLIDING_WINDOW,
                      models: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """Naive, seasonal naive and drift forecasts at every cut, as one select over a series window."""
    keys = list(keys)
    pos = with_positions(matrix.select(*keys, "month", F.col(target).alias("_y")), keys)
    w = series_window(keys)
    y = F.col("_y")
    prev1 = F.lag("_y", 1).over(w)
    prev_season = F.lag("_y", SEASON).over(w)
    first_all = F.first("_y").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_slide = F.lag("_y", window).over(w)
    pos = pos.select("*", prev1.alias("_p1"), prev_season.alias("_p12"), first_all.alias("_f_exp"),
                     first_slide.alias("_f_sl"))
    options = []
    for n_cuts in cut_counts:
        for mode in modes:
            train = F.col("position") if mode == "expanding" else F.least(F.col("position"), F.lit(window))
            first = F.col("_f_exp") if mode == "expanding" else F.col("_f_sl")
            is_cut = (F.col("position") >= F.col("_n") - n_cuts) & (F.col("_n") - n_cuts >= min_train)
            preds = {
                "naive_1": F.col("_p1"),
                "seasonal_naive": F.when(train >= SEASON, F.col("_p12")).otherwise(F.col("_p1")),
                "drift": F.col("_p1") + C.safe_div(F.col("_p1") - first, train - 1),
            }
            for model in models:
                options.append(F.when(is_cut, F.struct(
                    F.lit(model).alias("model"), F.lit(n_cuts).alias("n_cuts"), F.lit(mode).alias("mode"),
                    train.cast("int").alias("train_size"), preds[model].cast("double").alias("predicted"))))
    exploded = pos.select(*keys, "month", "position", y.alias("observed"),
                          F.explode(F.array_compact(F.array(*options))).alias("_m"))
    out = exploded.select(*keys, "_m.model", "_m.n_cuts", "_m.mode", "position", "month", "_m.train_size",
                          "observed", "_m.predicted")
    return finish_detail(out, keys)


def finish_detail(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    err = F.col("observed") - F.col("predicted")
    return df.select(*keys, "model", F.col("n_cuts").cast("int"), "mode", F.col("position").cast("int"), "month",
                     F.col("train_size").cast("int"), "observed", "predicted", err.alias("error"),
                     F.abs(err).alias("abs_error"))


def ridge_forecasts(X, y, starts, cuts, alpha=RIDGE_ALPHA):
    """For each cut, the forecast of its row by ridge fitted on the rows from its start up to it.

    Features are standardised by the training rows' mean and population sd (a
    constant one counts as sd 1); the intercept is not penalised. Running sums of
    the rows and of their cross products give every training set's moments by one
    subtraction, so that no cut goes through its rows again, and all systems are
    solved at once. Sums are taken of values standardised by the rows before the
    first cut, which keeps them accurate and lets no later row play a part.
    """
    import numpy as np

    k = X.shape[1]
    rows = np.column_stack((X, y))
    known = rows[:cuts.min()]
    centre, scale = known.mean(axis=0), known.std(axis=0)
    scale[scale == 0] = 1.0
    R = (rows - centre) / scale
    nothing = np.zeros((1, k + 1))
    sums = np.concatenate((nothing, np.cumsum(R, axis=0)))
    cross = np.concatenate((nothing[..., None] * nothing, np.cumsum(R[:, :, None] * R[:, None, :], axis=0)))
    size = (cuts - starts)[:, None]
    mean = (sums[cuts] - sums[starts]) / size
    cov = (cross[cuts] - cross[starts]) / size[..., None] - mean[:, :, None] * mean[:, None, :]
    # Where each row's value last changed: rounding would leave constant features a tiny variance.
    changed = np.maximum.accumulate(np.where(np.diff(rows, axis=0, prepend=rows[:1]) != 0, np.arange(len(rows))[:, None], 0), axis=0)
    constant = changed[cuts - 1] <= starts[:, None]
    cov = np.where(constant[:, :, None] | constant[:, None, :], 0.0, cov)
    sd = np.where(constant, 1.0, np.sqrt(np.maximum(np.diagonal(cov, axis1=1, axis2=2), 0.0)))[:, :k]
    A = size[..., None] * cov[:, :k, :k] / (sd[:, :, None] * sd[:, None, :]) + alpha * np.eye(k)
    beta = np.linalg.solve(A, (size * cov[:, :k, k] / sd)[..., None])[..., 0]
    fit = mean[:, k] + (((R[cuts, :k] - mean[:, :k]) / sd) * beta).sum(axis=1)
    return fit * scale[k] + centre[k]


def ridge_backtest(matrix: DataFrame, feature_sets: Mapping[str, Sequence[str]], keys: Sequence[str] = ("office",),
                   target: str = "y", cut_counts: Sequence[int] = CUT_COUNTS, modes: Sequence[str] = MODES,
                   min_train: int = MIN_TRAIN, window: int = SLIDING_WINDOW, alpha: float = RIDGE_ALPHA,
                   log_target: bool | Sequence[str] = False) -> DataFrame:
    """Ridge refit at every cut on earlier rows only, once per named feature set.

    A last row without a target is forecast like the others. The set's name is the ``model`` column. Sets named in ``log_target`` (or
    every set, when it is True) fit ln y and forecast exp of the fit; for them
    a series with any y <= 0 gives no rows. Features are standardised by the
    training rows' mean and population sd (sd 0 counts as 1), so no later row
    influences a forecast. All sets of a series are fitted in one task.
    """
    import numpy as np
    import pandas as pd

    keys = list(keys)
    sets = {name: list(cols) for name, cols in feature_sets.items()}
    all_features = sorted({c for cols in sets.values() for c in cols})
    logged = set(sets) if log_target is True else set(log_target or ())

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        n = len(pdf)
        y = pdf["_y"].to_numpy(dtype=float)
        rows = []
        positive = bool(np.all(np.isfinite(y)) and np.all(y > 0))
        runs = [c for c in cut_counts if n - c >= min_train]
        most = max(runs, default=0)
        for name, cols in sets.items():
            as_log = name in logged
            if not most or (as_log and not positive):
                continue
            fit_y = np.log(y) if as_log else y
            X = pdf[cols].to_numpy(dtype=float)
            for mode in modes:
                # Runs that differ in their number of cuts share the fits of their last ones.
                cuts = np.arange(n - most, n)
                starts = np.zeros_like(cuts) if mode == "expanding" else np.maximum(cuts - window, 0)
                fits = ridge_forecasts(X, fit_y, starts, cuts, alpha)
                fits = np.exp(fits) if as_log else fits
                for n_cuts in runs:
                    rows.extend((name, n_cuts, mode, p, pdf["month"].iloc[p], p - start, y[p], fit)
                                for p, start, fit in zip(cuts[-n_cuts:].tolist(), starts[-n_cuts:].tolist(), fits[-n_cuts:].tolist()))
        res = pd.DataFrame(rows, columns=["model", "n_cuts", "mode", "position", "month", "train_size",
                                          "observed", "predicted"])
        for k in reversed(keys):
            res.insert(0, k, pdf[k].iloc[0] if n else None)
        return res

    schema = ", ".join([f"{k} {matrix.schema[k].dataType.simpleString()}" for k in keys]
                       + ["model string", "n_cuts int", "mode string", "position int", "month date",
                          "train_size int", "observed double", "predicted double"])
    data = matrix.select(*keys, "month", F.col(target).cast("double").alias("_y"),
                         *[F.col(c).cast("double").alias(c) for c in all_features])
    fitted = spread_groups(data, keys).groupBy(*keys).applyInPandas(per_series, schema)
    return finish_detail(fitted, keys)
