"""Forecast evaluation for every office series: features, backtests, accuracy, intervals and alerts.

The feature matrix and the backtest detail are small (offices x months and
offices x models x cuts) and feed many reports, so each is computed once per
session call and checkpointed; every report is then a cheap aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import alerts, backtest, boosting, features, intervals, metrics
from harborcast.operators.common import keyed_join, series_partition, series_window
from harborcast.plans import customs, integration, port
from harborcast.session import materialize

OFFICE = ["office"]
EXTERNALS = ("exchange_rate", "oni")
FEATURES = features.feature_columns(EXTERNALS)
LEADERBOARD_MODELS = ("naive_1", "seasonal_naive", "drift", "ridge")
LOG_MODELS = ("ridge_log", "boosted_log")
CHAMPION_CUTS = 24
INTERVAL_CUTS = (24, 36)

LAGS = [f"lag_{k}" for k in features.TARGET_LAGS]
ROLLING = [f"{s}_{v}" for v in features.ROLLING_WINDOWS for s in ("mean", "sd")]
ABLATION_SETS = {
    "lags": LAGS,
    "lags_rolling": LAGS + ROLLING,
    "lags_calendar": LAGS + list(features.CALENDAR_COLUMNS),
    "lags_exchange": LAGS + [f"exchange_rate_lag_{k}" for k in features.EXTERNAL_LAGS],
    "lags_climate": LAGS + [f"oni_lag_{k}" for k in features.EXTERNAL_LAGS],
    "all": FEATURES,
}

CROSS_OWN = ["cif_lag_1", "cif_lag_2", "cif_lag_3", "cif_lag_12", "cif_mean_1_3"]
CROSS_CALENDAR = ["month_number", "trend"]
CROSS_PORT = ["total_lag_1", "total_lag_2", "total_lag_3", "container_total_lag_1", "total_mean_1_3"]
CROSS_CONTEXT = ["exchange_rate_lag_1", "exchange_rate_lag_2", "exchange_rate_lag_3", "oni_anomaly_lag_1"]
CROSS_SETS = {
    "own": CROSS_OWN,
    "own_calendar": CROSS_OWN + CROSS_CALENDAR,
    "own_port": CROSS_OWN + CROSS_PORT,
    "own_context": CROSS_OWN + CROSS_CONTEXT,
    "all": CROSS_OWN + CROSS_CALENDAR + CROSS_PORT + CROSS_CONTEXT,
}


def _feature_matrix(spark: SparkSession, folder: str, panel: DataFrame | None = None) -> DataFrame:
    panel = (panel if panel is not None else customs.monthly_series(spark, folder)).select("office", "month", "cif_usd")
    rate = integration.exchange_rate_monthly(spark, folder)
    oni = integration.climate(spark, folder).select("month", F.col("oni_anomaly").alias("oni"))
    return features.feature_matrix(panel, "cif_usd", OFFICE,
                                   externals=[(rate, "exchange_rate", "exchange_rate"), (oni, "oni", "oni")])


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_matrix(spark, folder)


def stored_feature_matrix(spark: SparkSession, folder: str, panel: DataFrame | None = None) -> DataFrame:
    return materialize(_feature_matrix(spark, folder, panel))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(customs.monthly_series(spark, folder), OFFICE)


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    fm = _feature_matrix(spark, folder).filter(F.col("office") == customs.MAIN_OFFICE)
    return features.variance_inflation(fm, FEATURES, OFFICE).select("feature", "r2", "vif", "redundant")


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return features.leakage_audit(_feature_matrix(spark, folder), FEATURES, OFFICE)


def _baselines(fm: DataFrame) -> DataFrame:
    return backtest.baseline_backtest(fm, OFFICE)


def _ridges(fm: DataFrame) -> DataFrame:
    return backtest.ridge_backtest(fm, {"ridge": FEATURES, "ridge_log": FEATURES}, OFFICE, log_target=["ridge_log"])


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _baselines(_feature_matrix(spark, folder))


def ridge_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _ridges(_feature_matrix(spark, folder))


def boosted_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward backtest of boosted regression trees on every office's feature matrix."""
    return boosting.boosted_backtest(stored_feature_matrix(spark, folder), FEATURES, OFFICE)


class Evaluation:
    """Backtest detail, metrics and leaderboard of one folder, each computed once."""

    def __init__(self, spark: SparkSession, folder: str, panel: DataFrame | None = None):
        self.matrix = stored_feature_matrix(spark, folder, panel)
        self.detail = materialize(_baselines(self.matrix).unionByName(_ridges(self.matrix)))

    def metrics(self) -> DataFrame:
        return metrics.forecast_metrics(self.detail, OFFICE)

    def scaled(self) -> DataFrame:
        return metrics.scaled_error(self.metrics(), self.matrix, OFFICE)

    def skill(self) -> DataFrame:
        return metrics.relative_skill(self.detail, self.metrics(), OFFICE)

    def leaderboard(self, models=LEADERBOARD_MODELS) -> DataFrame:
        sizes = self.matrix.groupBy("office").agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("least"))
        return metrics.model_leaderboard(sizes, self.metrics(), self.scaled(), self.skill(), models,
                                         backtest.CUT_COUNTS, "expanding", backtest.MIN_TRAIN, OFFICE, LOG_MODELS)

    def champions(self) -> DataFrame:
        return metrics.champion_selection(self.leaderboard(), OFFICE, CHAMPION_CUTS)

    def champion_detail(self, cut_counts=INTERVAL_CUTS) -> DataFrame:
        champ = self.champions().select("office", F.col("champion").alias("model"))
        rows = self.detail.filter((F.col("mode") == "expanding") & F.col("n_cuts").isin(*cut_counts))
        return keyed_join(rows, champ, ["office", "model"])


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Evaluation(spark, folder).metrics()


def scaled_error(spark: SparkSession, folder: str) -> DataFrame:
    return Evaluation(spark, folder).scaled()


def relative_skill(spark: SparkSession, folder: str) -> DataFrame:
    return Evaluation(spark, folder).skill()


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return Evaluation(spark, folder).leaderboard()


def ridge_log_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the log-target ridge, and its place among the other ranked models."""
    return Evaluation(spark, folder).leaderboard((*LEADERBOARD_MODELS, "ridge_log")).filter(F.col("model") == "ridge_log")


def full_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every model ranked on each office, boosted trees and log-target models included."""
    ev = Evaluation(spark, folder)
    for log_target in (False, True):
        ev.detail = ev.detail.unionByName(boosting.boosted_backtest(ev.matrix, FEATURES, OFFICE, modes=("expanding",), log_target=log_target))
    ev.detail = materialize(ev.detail)
    return ev.leaderboard((*LEADERBOARD_MODELS, "boosted", *LOG_MODELS))


def champion_selection(spark: SparkSession, folder: str) -> DataFrame:
    return Evaluation(spark, folder).champions()


def model_stability(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.model_stability(Evaluation(spark, folder).leaderboard(), OFFICE)


def model_tie_test(spark: SparkSession, folder: str) -> DataFrame:
    ev = Evaluation(spark, folder)
    return metrics.model_tie_test(ev.leaderboard(), ev.detail, OFFICE, CHAMPION_CUTS)


def residual_interval(spark: SparkSession, folder: str) -> DataFrame:
    detail = Evaluation(spark, folder).champion_detail((CHAMPION_CUTS,))
    return intervals.residual_interval(detail, OFFICE)


def conformal_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.conformal_intervals(Evaluation(spark, folder).champion_detail(INTERVAL_CUTS), OFFICE)


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.interval_coverage(conformal_intervals(spark, folder), OFFICE)


def calibrate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.calibrate_alerts(customs.monthly_series(spark, folder), "cif_usd", OFFICE)


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each champion forecast judged against its office's history and calibrated alert rules."""
    ev = Evaluation(spark, folder)
    detail = ev.champion_detail((CHAMPION_CUTS,))
    bounds = intervals.conformal_intervals(detail, OFFICE).filter(F.col("kind") == "quantile").select(
        "office", "month", "lower", "upper")
    forecasts = detail.select("office", "month", "predicted").transform(lambda f: keyed_join(f, bounds, ["office", "month"], "left"))
    panel = customs.monthly_series(spark, folder)
    return alerts.evaluate_alerts(panel, "cif_usd", forecasts, calibrate_alerts(spark, folder), OFFICE)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge accuracy of each feature set per office, and its WAPE gain over lags alone."""
    fm = stored_feature_matrix(spark, folder)
    detail = backtest.ridge_backtest(fm, ABLATION_SETS, OFFICE, cut_counts=(CHAMPION_CUTS,), modes=("expanding",))
    m = metrics.forecast_metrics(detail, OFFICE).select("office", F.col("model").alias("feature_set"), "wape", "mae")
    sizes = fm.groupBy("office").agg(F.count(F.lit(1)).alias("n"))
    grid = sizes.select("office", "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature_set"), F.lit(len(cols)).alias("n_features"))
        for name, cols in ABLATION_SETS.items()])).alias("_s")).select("office", "n", "_s.*")
    j = keyed_join(grid, m, ["office", "feature_set"], "left")
    ok = F.col("n") - CHAMPION_CUTS >= backtest.MIN_TRAIN
    base = F.max(F.when(F.col("feature_set") == "lags", F.col("wape"))).over(series_partition(OFFICE))
    return j.select("office", "feature_set", F.col("n_features").cast("int"),
                    F.when(ok, "ok").otherwise("insufficient_history").alias("status"),
                    F.when(ok, F.col("wape")).alias("wape"), F.when(ok, F.col("mae")).alias("mae"),
                    F.when(ok, base - F.col("wape")).alias("gain"))


def cross_domain_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The integrated view with every cross-domain feature, complete rows only."""
    view = integration.integrated_view(spark, folder)
    cont = port.category_series(spark, folder).filter(F.col("zone") == port.MAIN_ZONE).select(
        "month", "container_total")
    rows = view.join(cont, "month", "left").withColumn("_series", F.lit("integrated"))
    w = series_window(["_series"])
    lag = lambda c, k: F.lag(c, k).over(w)
    feats = [
        lag("cif_usd", 1).alias("cif_lag_1"), lag("cif_usd", 2).alias("cif_lag_2"),
        lag("cif_usd", 3).alias("cif_lag_3"), lag("cif_usd", 12).alias("cif_lag_12"),
        ((lag("cif_usd", 1) + lag("cif_usd", 2) + lag("cif_usd", 3)) / 3).alias("cif_mean_1_3"),
        F.month("month").cast("int").alias("month_number"),
        (F.row_number().over(w) - 1).cast("bigint").alias("trend"),
        lag("total", 1).alias("total_lag_1"), lag("total", 2).alias("total_lag_2"),
        lag("total", 3).alias("total_lag_3"), lag("container_total", 1).alias("container_total_lag_1"),
        ((lag("total", 1) + lag("total", 2) + lag("total", 3)) / 3).alias("total_mean_1_3"),
        lag("exchange_rate", 1).alias("exchange_rate_lag_1"), lag("exchange_rate", 2).alias("exchange_rate_lag_2"),
        lag("exchange_rate", 3).alias("exchange_rate_lag_3"), lag("oni_anomaly", 1).alias("oni_anomaly_lag_1"),
    ]
    full = rows.select("_series", "month", F.col("cif_usd").alias("y"), *feats)
    return full.dropna(subset=["y", *CROSS_SETS["all"]])


def cross_domain_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge WAPE of own-history, calendar, port, context and full sets beside three baselines."""
    rows = materialize(cross_domain_rows(spark, folder))
    keys = ["_series"]
    ridge = backtest.ridge_backtest(rows, CROSS_SETS, keys, cut_counts=(CHAMPION_CUTS,), modes=("expanding",))
    base = backtest.baseline_backtest(rows, keys, cut_counts=(CHAMPION_CUTS,), modes=("expanding",))
    m = metrics.forecast_metrics(ridge.unionByName(base), keys)
    sizes = {name: len(cols) for name, cols in CROSS_SETS.items()}
    n_feat = F.coalesce(*[F.when(F.col("model") == k, F.lit(v)) for k, v in sizes.items()], F.lit(0))
    own = F.max(F.when(F.col("model") == "own", F.col("wape"))).over(series_partition(keys))
    return m.select(F.col("model").alias("feature_set"), n_feat.cast("int").alias("n_features"),
                    F.bround("wape", 3).alias("wape"), F.bround(F.bround(own, 3) - F.bround("wape", 3), 3).alias("gain"))


# SQL restatements (DuckDB) of the feature matrix, the baseline backtest and two reports built on them.
_FEATURE_SQL_COLUMNS = ",\n  ".join(
    [f"lag(y, {k}) OVER w AS lag_{k}" for k in features.TARGET_LAGS]
    + [f"CASE WHEN count(y) OVER w{v} = {v} THEN {fn}(y) OVER w{v} END AS {name}_{v}"
       for v in features.ROLLING_WINDOWS for name, fn in (("mean", "avg"), ("sd", "stddev_samp"))]
    + ["CAST(month(month) AS INTEGER) AS month_number", "CAST(quarter(month) AS INTEGER) AS quarter",
       "CAST(day(last_day(month)) AS INTEGER) AS days_in_month", "row_number() OVER w - 1 AS trend",
       "sin(2 * pi() * month(month) / 12) AS month_sin", "cos(2 * pi() * month(month) / 12) AS month_cos"]
    + [f"lag(rate, {k}) OVER w AS exchange_rate_lag_{k}" for k in features.EXTERNAL_LAGS]
    + [f"lag(oni, {k}) OVER w AS oni_lag_{k}" for k in features.EXTERNAL_LAGS])

FEATURE_MATRIX_SQL = f"""
WITH panel AS ({customs.MONTHLY_SERIES_SQL}),
r AS (SELECT month, rate FROM ({integration.RESAMPLE_MONTHLY_SQL}) WHERE rule = 'end_of_month'),
k AS (SELECT date_trunc('month', month)::DATE AS month, oni_anomaly AS oni FROM climate_index),
j AS (SELECT p.office, p.month, p.cif_usd AS y, r.rate, k.oni FROM panel p LEFT JOIN r ON r.month = p.month
      LEFT JOIN k ON k.month = p.month),
f AS (SELECT office, month, y,
  {_FEATURE_SQL_COLUMNS}
  FROM j WINDOW w AS (PARTITION BY office ORDER BY month),
    w3 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w6 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    w12 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT * FROM f WHERE y IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}
"""

BASELINE_BACKTEST_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
p AS (SELECT office, month, y, row_number() OVER w - 1 AS position, count(*) OVER (PARTITION BY office) AS n,
        lag(y, 1) OVER w AS p1, lag(y, 12) OVER w AS p12, first_value(y) OVER w AS f_exp, lag(y, 36) OVER w AS f_sl
      FROM fm WINDOW w AS (PARTITION BY office ORDER BY month)),
opts AS (SELECT * FROM (VALUES (24, 'expanding'), (24, 'sliding'), (36, 'expanding'), (36, 'sliding')) t(n_cuts, mode)),
models AS (SELECT unnest(['naive_1', 'seasonal_naive', 'drift']) AS model),
g AS (SELECT p.*, o.n_cuts, o.mode, m.model,
        CASE WHEN o.mode = 'expanding' THEN position ELSE least(position, 36) END AS train_size,
        CASE WHEN o.mode = 'expanding' THEN f_exp ELSE f_sl END AS first
      FROM p CROSS JOIN opts o CROSS JOIN models m WHERE position >= n - o.n_cuts AND n - o.n_cuts >= 36),
f AS (SELECT *, CASE model WHEN 'naive_1' THEN p1 WHEN 'seasonal_naive' THEN CASE WHEN train_size >= 12 THEN p12 ELSE p1 END
                ELSE p1 + (p1 - first) / nullif(train_size - 1, 0) END AS predicted FROM g)
SELECT office, model, CAST(n_cuts AS INTEGER) AS n_cuts, mode, CAST(position AS INTEGER) AS position, month,
  CAST(train_size AS INTEGER) AS train_size, y AS observed, predicted, y - predicted AS error,
  abs(y - predicted) AS abs_error
FROM f
"""

LEAKAGE_AUDIT_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
long AS ({" UNION ALL ".join(f"SELECT office, '{c}' AS feature, CAST({c} AS DOUBLE) AS x, y FROM fm" for c in FEATURES)})
SELECT office, feature, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
       THEN corr(y, x) END AS r,
  coalesce(abs(CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END) > 0.999, false) AS suspect
FROM long GROUP BY office, feature
HAVING count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 3
"""

CALIBRATE_ALERTS_SQL = f"""
WITH panel AS ({customs.MONTHLY_SERIES_SQL}),
s AS (SELECT office, cif_usd AS x, row_number() OVER w AS pos, count(*) OVER (PARTITION BY office) AS n,
        100 * (cif_usd / nullif(lag(cif_usd, 12) OVER w, 0) - 1) AS yoy,
        100 * (cif_usd / nullif(lag(cif_usd, 1) OVER w, 0) - 1) AS mom
      FROM panel WINDOW w AS (PARTITION BY office ORDER BY month)),
t AS (SELECT * FROM s WHERE pos <= n - 24),
m AS (SELECT office, count(*) AS n_train, quantile_cont(x, 0.5) AS level_median, quantile_cont(yoy, 0.5) AS yoy_med,
        count(yoy) AS n_yoy, quantile_cont(abs(mom), 0.75) AS q75, quantile_cont(abs(mom), 0.90) AS q90,
        count(mom) AS n_mom FROM t GROUP BY office),
d AS (SELECT t.office, quantile_cont(abs(t.x - m.level_median), 0.5) AS level_mad,
        quantile_cont(abs(t.yoy - m.yoy_med), 0.5) AS yoy_mad
      FROM t JOIN m ON m.office IS NOT DISTINCT FROM t.office GROUP BY t.office)
SELECT m.office, m.n_train, m.level_median, d.level_mad,
  CASE WHEN m.n_yoy > 8 THEN m.yoy_med END AS yoy_median, CASE WHEN m.n_yoy > 8 THEN d.yoy_mad END AS yoy_mad,
  CASE WHEN m.n_mom > 8 THEN m.q75 ELSE 10.0 END AS watch_pct, CASE WHEN m.n_mom > 8 THEN m.q90 ELSE 20.0 END AS alert_pct
FROM m JOIN d ON d.office IS NOT DISTINCT FROM m.office
"""
