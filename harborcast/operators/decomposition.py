"""Seasonal-trend decomposition by LOESS (STL) for every series of a panel.

The procedure follows Cleveland, Cleveland, McRae and Terpenning (1990): an
inner loop alternates cycle-subseries smoothing, a low-pass filter and trend
smoothing; an outer loop down-weights large residuals with bisquare weights
so that outliers do not bend the trend or the seasonal pattern. Defaults:
period 12, seasonal span 7, trend span the smallest odd number at least
1.5 period / (1 - 1.5 / seasonal span), low-pass span the smallest odd
number at least the period, local-linear fits, 2 inner and 15 outer passes.

Each series (one row per month, bounded by the calendar) is one
``applyInPandas`` group; the smoothing runs in NumPy inside that group's
task, so a panel of many series spreads over the cluster by series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.operators.common import spread_groups

PERIOD = 12
SEASONAL_SPAN = 7
INNER_PASSES = 2
OUTER_PASSES = 15


def _odd_at_least(x: float) -> int:
    k = int(math.ceil(x))
    return k if k % 2 == 1 else k + 1


def _loess(y: np.ndarray, weights: np.ndarray, span: int, at: np.ndarray) -> np.ndarray:
    """Local-linear LOESS of ``y`` (at positions 0..n-1) with tricube weights, evaluated at ``at``."""
    n = len(y)
    x = np.arange(n, dtype=float)
    q = min(span, n)
    out = np.empty(len(at))
    for i, x0 in enumerate(at):
        d = np.abs(x - x0)
        h = np.partition(d, q - 1)[q - 1]
        if span > n:
            h += (span - n) / 2.0
        h = max(h, 1e-12)
        u = np.clip(d / h, 0.0, 1.0)
        tricube = (1 - u ** 3) ** 3 * (u < 1)
        w = weights * tricube
        sw = w.sum()
        if sw <= 0:
            # Every neighbour was down-weighted to zero: fit on distance alone.
            w = tricube
            sw = w.sum()
        if sw <= 0:
            out[i] = np.nan
            continue
        xm = (w * x).sum() / sw
        ym = (w * y).sum() / sw
        sxx = (w * (x - xm) ** 2).sum()
        slope = (w * (x - xm) * (y - ym)).sum() / sxx if sxx > 1e-12 * sw else 0.0
        out[i] = ym + slope * (x0 - xm)
    return out


def _moving_average(v: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], v]))
    return (c[length:] - c[:-length]) / length


def stl(values: np.ndarray, period: int = PERIOD, seasonal: int = SEASONAL_SPAN, trend: int | None = None,
        low_pass: int | None = None, inner: int = INNER_PASSES, outer: int = OUTER_PASSES
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trend, seasonal, residual) of one gap-free series."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    trend = trend or _odd_at_least(1.5 * period / (1 - 1.5 / seasonal))
    low_pass = low_pass or _odd_at_least(period)
    robustness = np.ones(n)
    T = np.zeros(n)
    S = np.zeros(n)
    for o in range(outer + 1):
        for _ in range(inner):
            detrended = x - T
            C = np.zeros(n + 2 * period)
            for k in range(period):
                idx = np.arange(k, n, period)
                m = len(idx)
                if m == 0:
                    continue
                smooth = _loess(detrended[idx], robustness[idx], seasonal, np.arange(-1, m + 1, dtype=float))
                C[k + period * np.arange(0, m + 2)] = smooth
            low = _moving_average(_moving_average(_moving_average(C, period), period), 3)
            L = _loess(low, np.ones(n), low_pass, np.arange(n, dtype=float))
            S = C[period:period + n] - L
            T = _loess(x - S, robustness, trend, np.arange(n, dtype=float))
        if o < outer:
            r = np.abs(x - T - S)
            h = 6.0 * np.median(r)
            u = np.clip(r / h, 0.0, 1.0) if h > 0 else np.zeros(n)
            robustness = (1 - u ** 2) ** 2
    return T, S, x - T - S


def stl_decomposition(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), period: int = PERIOD,
                      seasonal: int = SEASONAL_SPAN, robust: bool = True) -> DataFrame:
    """Trend, seasonal and residual of each series' non-null values (rows in month order).

    A series shorter than two periods has too few cycles to separate a
    seasonal pattern; its rows come back with null components.
    """
    keys = list(keys)
    outer = OUTER_PASSES if robust else 0

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        x = pdf["value"].to_numpy(dtype=float)
        out = pdf[[*keys, "month", "value"]].copy()
        if len(x) >= 2 * period:
            t, s, r = stl(x, period, seasonal, outer=outer)
            out["trend"], out["seasonal"], out["residual"] = t, s, r
        else:
            out["trend"] = out["seasonal"] = out["residual"] = None
        return out

    schema = ", ".join([f"{k} {panel.schema[k].dataType.simpleString()}" for k in keys]
                       + ["month date", "value double", "trend double", "seasonal double", "residual double"])
    rows = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).cast("double").alias("value"))
    return spread_groups(rows, keys).groupBy(*keys).applyInPandas(per_series, schema)
