"""Model-ready features for every series of a monthly panel.

All features are window expressions over one series in month order, so the
whole feature table is one select over a partitioned window: no Python, and
each window partition is one series (bounded by the months it spans).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborcast.functions.stats import pearson
from harborcast.operators.common import series_window
from harborcast.operators.diagnostics import lag_features, rolling_features

TARGET_LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6, 12)
EXTERNAL_LAGS = (1, 2, 3)
CALENDAR_COLUMNS = ("month_number", "quarter", "days_in_month", "trend", "month_sin", "month_cos")
LEAK_THRESHOLD = 0.999


def calendar_columns(keys: Sequence[str], include_year: bool = True) -> list[Column]:
    """Month number, quarter, (year), days in month, 0-based row trend, and the annual sine and cosine."""
    m = F.month("month")
    cols = [m.cast("int").alias("month_number"), F.quarter("month").cast("int").alias("quarter")]
    if include_year:
        cols.append(F.year("month").cast("int").alias("year"))
    angle = 2 * math.pi * m / 12
    cols += [F.dayofmonth(F.last_day("month")).cast("int").alias("days_in_month"),
             (F.row_number().over(series_window(keys)) - 1).cast("bigint").alias("trend"),
             F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos")]
    return cols


def calendar_features(panel: DataFrame, keys: Sequence[str] = ("office",)) -> DataFrame:
    keys = list(keys)
    return panel.select(*keys, "month", *calendar_columns(keys, include_year=True))


def external_lags(panel: DataFrame, external: DataFrame, column: str, keys: Sequence[str],
                  lags: Sequence[int] = EXTERNAL_LAGS, prefix: str | None = None) -> DataFrame:
    """Attach a monthly external series (broadcast: one row per month) and add positional lags of it.

    The lag is taken after the join, within each series' rows, and the
    same-month value is dropped so no feature sees the current month.
    """
    prefix = prefix or column
    joined = panel.join(F.broadcast(external.select("month", column)), "month", "left")
    w = series_window(list(keys))
    for k in lags:
        joined = joined.withColumn(f"{prefix}_lag_{k}", F.lag(column, k).over(w))
    return joined.drop(column)


def feature_columns(externals: Sequence[str]) -> list[str]:
    cols = [f"lag_{k}" for k in TARGET_LAGS]
    for v in ROLLING_WINDOWS:
        cols += [f"mean_{v}", f"sd_{v}"]
    cols += list(CALENDAR_COLUMNS)
    for e in externals:
        cols += [f"{e}_lag_{k}" for k in EXTERNAL_LAGS]
    return cols


def feature_matrix(panel: DataFrame, target: str, keys: Sequence[str] = ("office",),
                   externals: Sequence[tuple[DataFrame, str, str]] = (), ahead: bool = False) -> DataFrame:
    """(keys, month, y, features...) with incomplete rows dropped.

    ``externals`` is a list of (monthly frame, value column, feature prefix).
    The trend is numbered before rows are dropped, so it keeps counting the
    series' rows from its first month. With ``ahead``, each series ends with a
    row for the month after its last one, which has features but no ``y`` yet.
    """
    keys = list(keys)
    base = panel.select(*keys, "month", F.col(target).cast("double").alias("y"))
    if ahead:
        after = base.groupBy(*keys).agg(F.add_months(F.max("month"), 1).alias("month"), F.lit(None).cast("double").alias("y"))
        base = base.withColumn("_ahead", F.lit(False)).unionByName(after.withColumn("_ahead", F.lit(True)))
    out = lag_features(base, "y", keys, TARGET_LAGS)
    out = rolling_features(out, "y", keys, ROLLING_WINDOWS)
    out = out.select("*", *calendar_columns(keys, include_year=False))
    for frame, column, prefix in externals:
        out = external_lags(out, frame, column, keys, EXTERNAL_LAGS, prefix)
    cols = feature_columns([p for _, _, p in externals])
    if ahead:
        complete = F.forall(F.array(*[F.col(c).isNotNull() for c in ("y", *cols)]), lambda known: known)
        out = out.filter(F.col("_ahead") | complete)
        return out.select(*keys, "month", "y", *cols)
    return out.select(*keys, "month", "y", *cols).dropna(subset=["y", *cols])


def leakage_audit(matrix: DataFrame, features: Sequence[str], keys: Sequence[str] = ("office",),
                  target: str = "y", threshold: float = LEAK_THRESHOLD, min_pairs: int = 3) -> DataFrame:
    """Correlation of each feature with the same-row target; suspect above ``threshold`` in absolute value."""
    keys = list(keys)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]
    long = (matrix.select(*keys, F.col(target).alias("_y"), F.explode(F.array(*rows)).alias("_f"))
            .select(*keys, "_y", "_f.feature", "_f.x"))
    both = F.col("x").isNotNull() & F.col("_y").isNotNull()
    per = long.groupBy(*keys, "feature").agg(F.count_if(both).alias("n_pairs"), pearson("_y", "x").alias("r"))
    return (per.filter(F.col("n_pairs") >= min_pairs)
            .select(*keys, "feature", "n_pairs", "r",
                    F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("suspect")))


def variance_inflation(matrix: DataFrame, features: Sequence[str], keys: Sequence[str] = ("office",),
                       redundant_r2: float = 0.9) -> DataFrame:
    """R-squared of each feature on all the others (with intercept), its VIF and a redundancy flag.

    Each series' rows (one per month) are one group; the least-squares fits
    run in NumPy inside that group's task.
    """
    import numpy as np
    import pandas as pd

    keys = list(keys)
    features = list(features)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        X = pdf[features].to_numpy(dtype=float)
        out = []
        for j, name in enumerate(features):
            xj = X[:, j]
            sst = float(((xj - xj.mean()) ** 2).sum()) if len(xj) else 0.0
            if len(xj) == 0 or sst == 0.0:
                r2 = 0.0
            else:
                others = np.delete(X, j, axis=1)
                A = np.column_stack([np.ones(len(xj)), others])
                coef, *_ = np.linalg.lstsq(A, xj, rcond=None)
                ssr = float(((xj - A @ coef) ** 2).sum())
                r2 = min(max(1.0 - ssr / sst, 0.0), 1.0)
            vif = math.inf if r2 >= 1.0 else 1.0 / (1.0 - r2)
            out.append((name, r2, vif, r2 >= redundant_r2))
        res = pd.DataFrame(out, columns=["feature", "r2", "vif", "redundant"])
        for k in reversed(keys):
            res.insert(0, k, pdf[k].iloc[0])
        return res

    schema = ", ".join([f"{k} {matrix.schema[k].dataType.simpleString()}" for k in keys]
                       + ["feature string", "r2 double", "vif double", "redundant boolean"])
    data = matrix.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    return data.groupBy(*keys).applyInPandas(per_series, schema)
