"""Hand-computed answers for metrics, baselines, concentration, audits and windows on small built frames.

Every series, office code and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from harborcast.operators import backtest, composition, diagnostics, integrate, metrics, quality, series


def month(i: int, start=(2020, 1)) -> dt.date:
    y, m = divmod(start[1] - 1 + i, 12)
    return dt.date(start[0] + y, m + 1, 1)


def detail(spark, ys, preds, model="m", n_cuts=24, mode="expanding", office="35"):
    rows = [(office, model, n_cuts, mode, i, month(i), 10, float(y), float(p) if p is not None else None)
            for i, (y, p) in enumerate(zip(ys, preds))]
    df = spark.createDataFrame(rows, "office string, model string, n_cuts int, mode string, position int, "
                                     "month date, train_size int, observed double, predicted double")
    return backtest.finish_detail(df, ["office"])


def test_wape_of_ten(spark):
    m = metrics.forecast_metrics(detail(spark, [100, 200, 300], [110, 180, 330])).first()
    assert m.wape == pytest.approx(10.0)


def test_mae_and_rmse_on_zero_actuals(spark):
    m = metrics.forecast_metrics(detail(spark, [0, 0, 0], [1, -1, 2])).first()
    assert m.mae == pytest.approx(4 / 3)
    assert m.rmse == pytest.approx(math.sqrt(2))
    assert m.wape is None and m.mape is None


def test_positive_bias_is_under_forecast(spark):
    assert metrics.forecast_metrics(detail(spark, [100, 100], [90, 90])).first().bias == pytest.approx(10.0)


def test_mape_skips_zero_actuals(spark):
    assert metrics.forecast_metrics(detail(spark, [0, 100], [10, 110])).first().mape == pytest.approx(10.0)


def test_mase_of_one(spark):
    history = [10, 12, 14, 16, 18]
    ys = history + [20, 22]
    matrix = spark.createDataFrame([("35", month(i), float(y)) for i, y in enumerate(ys)], "office string, month date, y double")
    d = detail(spark, [20, 22], [18, 20], n_cuts=2)
    m = metrics.forecast_metrics(d)
    assert metrics.scaled_error(m, matrix).first().mase_1 == pytest.approx(1.0)


def test_cuts_won_a_third(spark):
    a = detail(spark, [10, 10, 10], [10, 12, 15], model="a")
    b = detail(spark, [10, 10, 10], [11, 11, 11], model="seasonal_naive")
    d = a.unionByName(b)
    s = {r.model: r for r in metrics.relative_skill(d, metrics.forecast_metrics(d)).collect()}
    assert s["a"].pct_cuts_won == pytest.approx(100 / 3)
    assert s["seasonal_naive"].pct_cuts_won == 0 and s["seasonal_naive"].skill == 0


def _series(spark, ys, office="35"):
    return spark.createDataFrame([(office, month(i), float(y)) for i, y in enumerate(ys)],
                                 "office string, month date, y double")


def test_baselines_at_the_last_cut(spark):
    ys = list(range(40))
    d = backtest.baseline_backtest(_series(spark, ys), cut_counts=(1,), modes=("expanding",), min_train=36)
    got = {r.model: r.predicted for r in d.collect()}
    assert got["naive_1"] == 38
    assert got["seasonal_naive"] == 39 - 12
    assert got["drift"] == pytest.approx(38 + (38 - 0) / 38)


def test_short_series_gives_no_cuts(spark):
    d = backtest.baseline_backtest(_series(spark, range(30)), cut_counts=(24,), min_train=36)
    assert d.count() == 0


def test_ridge_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    n = 50
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([("35", month(i), float(y[i]), float(x1[i]), float(x2[i])) for i in range(n)],
                               "office string, month date, y double, a double, b double")
    got = {r.position: r.predicted for r in backtest.ridge_backtest(
        df, {"ridge": ["a", "b"]}, cut_counts=(5,), modes=("expanding", "sliding"), min_train=36, window=36)
        .filter(F.col("mode") == "sliding").collect()}
    X = np.column_stack([x1, x2])
    for p in range(n - 5, n):
        Xt, yt = X[p - 36:p], y[p - 36:p]
        mu, sd = Xt.mean(0), Xt.std(0)
        Z = (Xt - mu) / sd
        beta = np.linalg.solve(Z.T @ Z + np.eye(2), Z.T @ (yt - yt.mean()))
        assert got[p] == pytest.approx(yt.mean() + ((X[p] - mu) / sd) @ beta, rel=1e-9)


def test_hhi_one_and_ten_categories(spark):
    one = spark.createDataFrame([("a", 5.0), ("a", 7.0)], "cat string, v double")
    ten = spark.createDataFrame([(str(i), 3.0) for i in range(10)], "cat string, v double")
    assert composition.concentration_index(one, ["cat"], "v").first().hhi == pytest.approx(10000)
    assert composition.concentration_index(ten, ["cat"], "v").first().hhi == pytest.approx(1000)


def test_funnel_losses(spark):
    stages = [(name, spark.range(n)) for name, n in (("a", 1000), ("b", 400), ("c", 380))]
    rows = quality.stage_funnel(stages).orderBy("stage_order").collect()
    assert [r.loss for r in rows] == [None, 600, 20]
    assert [r.loss_pct for r in rows] == [None, 60.0, 5.0]


def test_coverage_marks_the_gap(spark):
    recs = spark.createDataFrame([("35", dt.date(2024, m, 3)) for m in (1, 2, 4)], "office string, month date")
    rows = series.monthly_coverage(recs).orderBy("month").collect()
    assert len(rows) == 4 and [r.observed for r in rows] == [True, True, False, True]


def test_reconcile_within_tolerance(spark):
    own = spark.createDataFrame([("35", month(0), 100.0), ("35", month(1), 200.0)], "office string, month date, cif_usd double")
    off = spark.createDataFrame([("35", month(0), 100.2), ("35", month(1), 210.0)], "office string, month date, cif_usd double")
    rows = integrate.reconcile_totals(own, off).orderBy("month").collect()
    assert [r.within for r in rows] == [True, False]


def test_availability_rule(spark):
    specs = spark.createDataFrame([("a", "m", 45, 1, True, "s"), ("b", "m", 45, 3, True, "s"), ("c", "m", 0, 1, True, "s")],
                                  "variable string, frequency string, delay_days int, lag_months int, revisable boolean, source string")
    months = spark.createDataFrame([(dt.date(2026, 6, 1),)], "month date")
    got = {r.variable: r.available for r in integrate.availability_calendar(specs, months).collect()}
    assert got == {"a": False, "b": True, "c": True}


def test_unit_value_null_without_weight(spark):
    recs = spark.createDataFrame([("35", dt.date(2024, 1, 5), 1000.0, 0.0, 1.0, 1.0)],
                                 "office string, month date, cif_usd double, net_kg double, fob_usd double, gross_kg double")
    assert series.monthly_series(recs).first().unit_value is None


def test_trailing_mean_needs_a_full_window(spark):
    df = _series(spark, range(24)).withColumnRenamed("y", "v")
    rows = diagnostics.trailing_mean(df, "v").orderBy("month").collect()
    assert rows[10].mean_12 is None and rows[11].mean_12 == pytest.approx(5.5)


def test_zero_mad_gives_zero_scores(spark):
    df = _series(spark, [10] * 9 + [1000]).withColumnRenamed("y", "v")
    assert {r.z for r in diagnostics.robust_zscore(df, "v", ["office"]).collect()} == {0.0}


def test_alert_levels_and_reasons(spark):
    from harborcast.operators import alerts

    ys = [100.0 + (i % 3) for i in range(60)]
    panel = spark.createDataFrame([("35", month(i), y) for i, y in enumerate(ys)], "office string, month date, v double")
    rules = alerts.calibrate_alerts(panel, "v")
    forecasts = spark.createDataFrame([("35", month(50), 101.0, 90.0, 110.0), ("35", month(51), 200.0, 90.0, 110.0)],
                                      "office string, month date, predicted double, lower double, upper double")
    got = {r.month: r for r in alerts.evaluate_alerts(panel, "v", forecasts, rules).collect()}
    calm, wild = got[month(50)], got[month(51)]
    assert calm.level == "normal" and list(calm.reasons) == []
    assert wild.level == "alert"
    assert "outside the prediction interval" in wild.reasons and "month-on-month change is large" in wild.reasons
    assert wild.pct_rank_all == 100.0 and wild.mom_pct == pytest.approx(100 * (200 / ys[50] - 1))


def test_log_ridge_is_exp_of_a_fit_on_logs(spark):
    import numpy as np

    rng = np.random.default_rng(9)
    n = 45
    x = rng.normal(size=n)
    y = np.exp(2 + 0.5 * x + rng.normal(scale=0.05, size=n))
    df = spark.createDataFrame([("35", month(i), float(y[i]), float(x[i])) for i in range(n)],
                               "office string, month date, y double, a double")
    rows = backtest.ridge_backtest(df, {"plain": ["a"], "logged": ["a"]}, cut_counts=(3,), modes=("expanding",),
                                   min_train=36, log_target=["logged"]).collect()
    got = {(r.model, r.position): r.predicted for r in rows}
    for p in range(n - 3, n):
        xt, lt = x[:p], np.log(y[:p])
        z = (xt - xt.mean()) / xt.std()
        b = (z @ (lt - lt.mean())) / (z @ z + 1.0)
        assert got[("logged", p)] == pytest.approx(np.exp(lt.mean() + b * (x[p] - xt.mean()) / xt.std()), rel=1e-9)
        assert ("plain", p) in got
    negative = df.withColumn("y", F.col("y") - 100)
    assert backtest.ridge_backtest(negative, {"logged": ["a"]}, cut_counts=(3,), modes=("expanding",),
                                   log_target=True).count() == 0


def test_boosted_forecasts_use_only_earlier_rows(spark):
    import numpy as np

    from harborcast.operators import boosting

    rng = np.random.default_rng(3)
    n = 64
    x = rng.normal(size=n)
    y = np.where(x > 0, 50.0, 10.0) + rng.normal(scale=0.5, size=n)
    rows = [("35", month(i), float(y[i]), float(x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "office string, month date, y double, a double")
    base = {(r.mode, r.position): r for r in boosting.boosted_backtest(df, ["a"], cut_counts=(4,), rounds=50).collect()}
    assert {p for _, p in base} == set(range(n - 4, n))
    assert all(r.train_size == (r.position if m == "expanding" else 36) for (m, _), r in base.items())
    changed = spark.createDataFrame(rows[:-1] + [("35", month(n - 1), 1e6, float(x[-1]))], df.schema)
    again = {(r.mode, r.position): r.predicted for r in boosting.boosted_backtest(
        changed, ["a"], cut_counts=(4,), rounds=50).collect()}
    for (mode, p), r in base.items():
        assert again[(mode, p)] == r.predicted
        if mode == "sliding":
            # 36 rows cannot form two leaves of 20: every tree is empty and the forecast is the window mean.
            assert r.predicted == pytest.approx(y[p - 36:p].mean())
        else:
            assert abs(r.predicted - r.observed) < 10
