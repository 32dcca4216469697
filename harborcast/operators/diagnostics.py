"""Time-series diagnostics over monthly panels.

Every window is partitioned by the series keys and ordered by month, so a
window partition holds one series (a few hundred months at most), never
record-level data. Positional operators count rows, not calendar months;
run ``densify_calendar`` first when a row lag must mean a calendar lag.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.functions.stats import pearson
from harborcast.operators.common import keyed_join, series_partition, series_window

ROBUST_Z_SCALE = 0.6745


def trailing_mean(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), window: int = 12,
                  name: str | None = None) -> DataFrame:
    """Mean of the current row and the ``window - 1`` before it; null unless all of them exist and are non-null."""
    keys = list(keys)
    frame = series_window(keys).rowsBetween(-(window - 1), 0)
    full = F.count(F.col(value)).over(frame) == window
    return panel.withColumn(name or f"mean_{window}", F.when(full, F.avg(value).over(frame)))


def lag_features(panel: DataFrame, value: str, keys: Sequence[str] = ("office",),
                 lags: Sequence[int] = (1, 2, 3, 6, 12), prefix: str = "lag") -> DataFrame:
    """One positional lag column per offset."""
    w = series_window(list(keys))
    out = panel
    for k in lags:
        out = out.withColumn(f"{prefix}_{k}", F.lag(value, k).over(w))
    return out


def rolling_features(panel: DataFrame, value: str, keys: Sequence[str] = ("office",),
                     windows: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Rolling mean and sample sd over the ``v`` rows before the current one (current excluded); full windows only."""
    keys = list(keys)
    out = panel
    for v in windows:
        frame = series_window(keys).rowsBetween(-v, -1)
        full = F.count(F.col(value)).over(frame) == v
        out = (out.withColumn(f"mean_{v}", F.when(full, F.avg(value).over(frame)))
               .withColumn(f"sd_{v}", F.when(full, F.stddev_samp(value).over(frame))))
    return out


def stationarize(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), name: str = "change") -> DataFrame:
    """Log difference when every non-null value of the series is positive, else plain difference."""
    keys = list(keys)
    positive = F.coalesce(F.min(F.col(value)).over(series_partition(keys)) > 0, F.lit(True))
    prev = F.lag(value, 1).over(series_window(keys))
    log_diff = F.when((F.col(value) > 0) & (prev > 0), F.log(F.col(value)) - F.log(prev))
    return (panel.withColumn("method", F.when(positive, "log_diff").otherwise("diff"))
            .withColumn(name, F.when(F.col("method") == "log_diff", log_diff).otherwise(F.col(value) - prev)))


def robust_zscore(df: DataFrame, value: str, keys: Sequence[str], name: str = "z") -> DataFrame:
    """0.6745 (x - median) / MAD per series; 0 for every non-null value when MAD is 0 or undefined."""
    keys = list(keys)
    med = df.groupBy(*keys).agg(F.median(value).alias("_m"))
    with_m = keyed_join(df, med, keys, "left")
    mad = with_m.groupBy(*keys).agg(F.median(F.abs(F.col(value) - F.col("_m"))).alias("_mad"))
    out = keyed_join(with_m, mad, keys, "left")
    z = F.when(F.col(value).isNull(), F.lit(None).cast("double")) \
        .when(F.col("_mad").isNull() | (F.col("_mad") == 0), F.lit(0.0)) \
        .otherwise(ROBUST_Z_SCALE * (F.col(value) - F.col("_m")) / F.col("_mad"))
    return out.withColumn(name, z).drop("_m", "_mad")


def unpivot_measures(panel: DataFrame, measures: Sequence[str], keys: Sequence[str],
                     extra: Sequence[str] = ("month",)) -> DataFrame:
    """(keys, extra, measure, value) with one row per panel row and measure."""
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return (panel.select(*keys, *extra, F.explode(F.array(*rows)).alias("_x"))
            .select(*keys, *extra, "_x.measure", "_x.value"))


def extreme_months(panel: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("office",),
                   z_threshold: float = 3.5, k_iqr: float = 1.5) -> DataFrame:
    """Months strictly outside the IQR fences or with abs(robust z) above the threshold; flagged, not removed."""
    keys = list(keys)
    long = unpivot_measures(panel, measures, keys).filter(F.col("value").isNotNull())
    gk = [*keys, "measure"]
    quart = long.groupBy(*gk).agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    z = robust_zscore(long, "value", gk)
    j = keyed_join(z, quart, gk, "left")
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    outside = (F.col("value") < q1 - k_iqr * iqr) | (F.col("value") > q3 + k_iqr * iqr)
    return (j.withColumn("outside_fences", outside)
            .filter(F.col("outside_fences") | (F.abs("z") > z_threshold))
            .select(*keys, "measure", "month", "value", "z", "outside_fences",
                    F.lit("pending_review").alias("status")))


def extreme_cooccurrence(extremes: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("office",)) -> DataFrame:
    """Per extreme month: a flag per measure, how many were extreme, and joint (> 1) or isolated."""
    keys = list(keys)
    flags = [F.coalesce(F.bool_or(F.col("measure") == m), F.lit(False)).alias(f"{m}_extreme") for m in measures]
    out = extremes.groupBy(*keys, "month").agg(*flags)
    n = sum(F.col(f"{m}_extreme").cast("int") for m in measures)
    return (out.withColumn("n_measures", n.cast("int"))
            .withColumn("kind", F.when(F.col("n_measures") > 1, "joint").otherwise("isolated")))


def heteroscedasticity(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), window: int = 12) -> DataFrame:
    """Does spread grow with level? Correlation and log-log slope of rolling sd on rolling mean, and a verdict."""
    keys = list(keys)
    frame = series_window(keys).rowsBetween(-(window - 1), 0)
    full = F.count(F.col(value)).over(frame) == window
    roll = (panel.withColumn("_mean", F.when(full, F.avg(value).over(frame)))
            .withColumn("_sd", F.when(full, F.stddev_samp(value).over(frame)))
            .filter(F.col("_mean").isNotNull()))
    positive = F.bool_and((F.col("_mean") > 0) & (F.col("_sd") > 0))
    stats = roll.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_windows"), pearson("_mean", "_sd").alias("_r"), positive.alias("_pos"),
        F.regr_slope(F.log(F.when(F.col("_sd") > 0, F.col("_sd"))), F.log(F.when(F.col("_mean") > 0, F.col("_mean"))))
        .alias("_slope"))
    series_keys = panel.select(*keys).distinct()
    out = keyed_join(series_keys, stats, keys, "left").withColumn("n_windows", F.coalesce("n_windows", F.lit(0)))
    enough = F.col("n_windows") > 2
    r = F.when(enough, F.col("_r"))
    slope = F.when(enough & F.coalesce(F.col("_pos"), F.lit(False)), F.col("_slope"))
    verdict = (F.when(r.isNull(), "insufficient")
               .when((r > 0.5) & (slope.isNull() | (slope > 0.5)), "proportional")
               .when(r < 0.2, "additive").otherwise("mixed"))
    return out.select(*keys, F.col("n_windows").cast("bigint"), r.alias("r"), slope.alias("slope"),
                      verdict.alias("verdict"))


def classical_decomposition(panel: DataFrame, value: str, keys: Sequence[str] = ("office",),
                            period: int = 12) -> DataFrame:
    """Additive decomposition: centred ``period``-row mean trend, phase-mean seasonal (not re-centred), residual."""
    keys = list(keys)
    kept = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("value"))
    w = series_window(keys)
    half = period // 2
    frame = w.rowsBetween(-half, period - half - 1)
    kept = (kept.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("trend", F.when(F.count("value").over(frame) == period, F.avg("value").over(frame))))
    phase = Window.partitionBy(*keys, F.col("_i") % period)
    return (kept.withColumn("seasonal", F.avg(F.col("value") - F.col("trend")).over(phase))
            .withColumn("residual", F.col("value") - F.col("trend") - F.col("seasonal"))
            .select(*keys, "month", "value", "trend", "seasonal", "residual"))


def _lagged_pairs(series: DataFrame, keys: Sequence[str], x: str, y: str, max_lag: int) -> DataFrame:
    """(keys, lag, xv, yv): y at row t with x at row t - lag, for lag 0..max_lag (positional)."""
    w = series_window(keys)
    lagged = F.array(*[F.lag(x, k).over(w) for k in range(max_lag + 1)])
    return (series.select(*keys, F.col(y).alias("_y"), lagged.alias("_xs"))
            .select(*keys, "_y", F.posexplode("_xs").alias("lag", "_x")))


def autocorrelation(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), max_lag: int = 24) -> DataFrame:
    """Pearson correlation of overlapping pairs (x_t, x_{t-k}) per lag; 1 at lag 0; white-noise band 1.96/sqrt(n)."""
    keys = list(keys)
    s = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("_v"))
    pairs = _lagged_pairs(s, keys, "_v", "_v", max_lag)
    per = pairs.groupBy(*keys, "lag").agg(pearson("_y", "_x").alias("_r"))
    n = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = keyed_join(per, n, keys, "inner")
    r = F.when(F.col("lag") == 0, F.lit(1.0)).otherwise(F.col("_r"))
    band = 1.96 / F.sqrt(F.col("n").cast("double"))
    return out.select(*keys, F.col("lag").cast("int"), "n", r.alias("r"), band.alias("band"),
                      F.coalesce(F.abs(r) > band, F.lit(False)).alias("significant"))


def _pacf_from_acf(group: pd.DataFrame, max_lag: int) -> pd.DataFrame:
    """Yule-Walker partial autocorrelations from one series' autocovariances."""
    g = group.sort_values("lag")
    n = int(g["n"].iloc[0])
    c = g["c"].to_numpy(dtype=float)
    out = np.full(max_lag + 1, np.nan)
    out[0] = 1.0
    top = min(max_lag, n // 2 - 1)
    if c[0] != 0 and np.isfinite(c[0]):
        rho = c / c[0]
        for k in range(1, top + 1):
            toeplitz = np.array([[rho[abs(i - j)] for j in range(k)] for i in range(k)])
            try:
                phi = np.linalg.solve(toeplitz, rho[1:k + 1])
                out[k] = phi[-1]
            except np.linalg.LinAlgError:
                out[k] = np.nan
    else:
        out[:] = np.nan
    res = pd.DataFrame({"lag": np.arange(max_lag + 1, dtype="int32"), "pacf": out})
    for k in g.columns:
        if k not in ("lag", "c", "n"):
            res.insert(0, k, g[k].iloc[0])
    res["pacf"] = res["pacf"].astype(object).where(res["pacf"].notna(), None)
    return res


def partial_autocorrelation(panel: DataFrame, value: str, keys: Sequence[str] = ("office",),
                            max_lag: int = 24) -> DataFrame:
    """Yule-Walker PACF on biased autocovariances up to min(max_lag, n div 2 - 1).

    The autocovariances are Spark aggregations over lagged pairs; only the
    tiny per-series Toeplitz solves (at most ``max_lag`` lags) run in pandas.
    """
    keys = list(keys)
    s = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("_v"))
    stats = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("_m"))
    centred = keyed_join(s, stats, keys, "inner").withColumn("_d", F.col("_v") - F.col("_m"))
    pairs = _lagged_pairs(centred, keys, "_d", "_d", max_lag)
    acov = (pairs.groupBy(*keys, "lag").agg(F.coalesce(F.sum(F.col("_y") * F.col("_x")), F.lit(0.0)).alias("_s")))
    acov = keyed_join(acov, stats.select(*keys, "n"), keys, "inner").withColumn("c", F.col("_s") / F.col("n"))
    schema = ", ".join([f"{k} {panel.schema[k].dataType.simpleString()}" for k in keys] + ["lag int", "pacf double"])
    grouped = acov.select(*keys, F.col("lag").cast("int"), "c", "n")
    if keys:
        return grouped.groupBy(*keys).applyInPandas(lambda g: _pacf_from_acf(g, max_lag), schema)
    return grouped.groupBy(F.lit(0)).applyInPandas(lambda g: _pacf_from_acf(g, max_lag), schema)


def change_points(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), minimum: int = 12) -> DataFrame:
    """Every split k in [m, n - m - 1]: means before and after, % change and Welch's t; ranked by t."""
    keys = list(keys)
    s = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("_v"))
    w = series_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = series_window(keys, F.col("month").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = (s.withColumn("_k", F.row_number().over(w) - 1)
         .withColumn("_n", F.count(F.lit(1)).over(series_partition(keys)))
         .withColumn("mean_before", F.avg("_v").over(before)).withColumn("_var_b", F.var_samp("_v").over(before))
         .withColumn("mean_after", F.avg("_v").over(after)).withColumn("_var_a", F.var_samp("_v").over(after)))
    s = s.filter((F.col("_k") >= minimum) & (F.col("_k") <= F.col("_n") - minimum - 1))
    denom = F.sqrt(F.col("_var_b") / F.col("_k") + F.col("_var_a") / (F.col("_n") - F.col("_k")))
    t = F.when(denom > 0, F.abs(F.col("mean_after") - F.col("mean_before")) / denom).otherwise(F.lit(0.0))
    rank = F.row_number().over(series_partition(keys).orderBy(F.col("t").desc(), F.col("_k")))
    return (s.withColumn("change_pct", 100 * C.safe_div(F.col("mean_after") - F.col("mean_before"), F.col("mean_before")))
            .withColumn("t", t).withColumn("rank", rank.cast("int"))
            .select(*keys, F.col("month").alias("split_month"), "mean_before", "mean_after", "change_pct", "t", "rank"))


def _transformed(col: str, keys: Sequence[str]) -> Column:
    """The column in the row's ``mode``: as is, first difference, or log difference when the series is positive."""
    w = series_window(keys)
    prev = F.lag(col, 1).over(w)
    positive = F.coalesce(F.min(F.col(col)).over(series_partition(keys)) > 0, F.lit(True))
    log_diff = F.when((F.col(col) > 0) & (prev > 0), F.log(F.col(col)) - F.log(prev))
    return (F.when(F.col("mode") == "level", F.col(col))
            .when((F.col("mode") == "difference") | ~positive, F.col(col) - prev)
            .otherwise(log_diff))


def cross_correlation(df: DataFrame, target: str, variables: Sequence[str],
                      modes: Sequence[str] = ("stationary", "difference", "level"), max_lag: int = 12,
                      keys: Sequence[str] = ()) -> DataFrame:
    """corr(y_t, x_{t-k}) for k = 0..max_lag per variable and mode, with pair count, band and usability.

    The variables and modes are stacked once (one row per month, variable and
    mode), so every transform, lag and correlation is one windowed plan
    partitioned by (keys, variable, mode).
    """
    keys = list(keys)
    gk = [*keys, "variable", "mode"]
    stacked = df.select(*keys, "month", F.col(target).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("_x")) for v in variables])).alias("_v"))
    stacked = stacked.select(*keys, "month", "_y", "_v.variable", "_v._x",
                             F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode"))
    parts = stacked.select(*gk, "month", _transformed("_y", gk).alias("_yt"), _transformed("_x", gk).alias("_xt"))
    pairs = _lagged_pairs(parts, gk, "_xt", "_yt", max_lag)
    both = F.col("_y").isNotNull() & F.col("_x").isNotNull()
    per = pairs.groupBy(*gk, "lag").agg(F.count_if(both).alias("n"), pearson("_y", "_x").alias("r"))
    band = F.when(F.col("n") > 0, 1.96 / F.sqrt(F.col("n").cast("double")))
    sig = F.when((F.col("n") > 2) & F.col("r").isNotNull(), F.abs(F.col("r")) > band)
    return per.select(*gk, F.col("lag").cast("int"), "n", "r", band.alias("band"), sig.alias("significant"),
                      (F.col("lag") >= 1).alias("usable"))


def best_usable_lag(cc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per variable and mode: the significant usable lag with the largest abs(r) (smaller lag on ties)."""
    keys = list(keys)
    gk = [*keys, "variable", "mode"]
    ok = cc.filter(F.col("usable") & F.coalesce(F.col("significant"), F.lit(False)))
    best = (ok.withColumn("_rk", F.row_number().over(Window.partitionBy(*gk).orderBy(F.abs("r").desc(), F.col("lag"))))
            .filter(F.col("_rk") == 1).select(*gk, "lag", "r"))
    allk = cc.select(*gk).distinct()
    return (keyed_join(allk, best, gk, "left")
            .select(*gk, F.col("lag").isNotNull().alias("signal"), F.col("lag").cast("int"), "r"))
