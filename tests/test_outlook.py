"""Forecast reports recomputed series by series with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from harborcast.operators import backtest, boosting
from harborcast.plans import customs, forecasting, outlook, port


def direct_ridge(X, y, x_new, alpha=1.0):
    """One ridge fit from its rows alone."""
    mu, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    Z = (X - mu) / sd
    beta = np.linalg.solve(Z.T @ Z + alpha * np.eye(X.shape[1]), Z.T @ (y - y.mean()))
    return y.mean() + ((x_new - mu) / sd) @ beta


def test_running_fits_equal_direct_ones():
    rng = np.random.default_rng(4)
    X = np.column_stack((np.arange(120), 1e8 + 1e6 * rng.normal(size=120).cumsum(), rng.integers(1, 5, 120), np.full(120, 7.25),
                         np.repeat([0.5, 0.75, 0.25], 40)))
    y = 1e9 + 1e7 * rng.normal(size=120).cumsum()
    y[-1] = np.nan
    cuts = np.arange(60, 120)
    for starts in (np.zeros_like(cuts), cuts - 36):
        got = backtest.ridge_forecasts(X, y, starts, cuts)
        want = [direct_ridge(X[a:b], y[a:b], X[b]) for a, b in zip(starts, cuts)]
        assert got == pytest.approx(want, rel=1e-9)


def model_rows(months, values, ahead=False):
    """Complete feature rows of one series: targets and features in the order of the port models."""
    y = pd.Series([*values, *[np.nan] * ahead], dtype=float)
    m = pd.Series(pd.to_datetime([*months, *[months.iloc[-1] + pd.DateOffset(months=1)] * ahead]))
    past = y.shift(1)
    f = pd.DataFrame({**{f"lag_{k}": y.shift(k) for k in (1, 2, 3, 12)},
                      **{f"{s}_{w}": getattr(past.rolling(w), fn)() for w in (3, 12) for s, fn in (("mean", "mean"), ("sd", "std"))},
                      "month_number": m.dt.month, "quarter": m.dt.quarter, "days_in_month": m.dt.days_in_month, "trend": np.arange(len(y)),
                      "month_sin": np.sin(2 * np.pi * m.dt.month / 12), "month_cos": np.cos(2 * np.pi * m.dt.month / 12)})
    keep = f[outlook.FEATURES].notna().all(axis=1) & (y.notna() | (np.arange(len(y)) == len(y) - 1) & ahead)
    return y[keep].to_numpy(), f.loc[keep, outlook.FEATURES].to_numpy(float)


def forecasts(y, X, p):
    """Every model's forecast of row ``p`` from the rows before it."""
    return {"naive_1": y[p - 1], "seasonal_naive": y[p - 12], "drift": y[p - 1] + (y[p - 1] - y[0]) / (p - 1),
            "ridge": direct_ridge(X[:p], y[:p], X[p])}


def test_port_backtest(spark, small):
    got = outlook.port_backtest(spark, small).toPandas()
    series = port.category_series(spark, small).toPandas().sort_values("month")
    assert len(got)
    for (zone, indicator), rows in got.groupby(["zone", "indicator"]):
        own = series[series.zone == zone]
        y, X = model_rows(own.month, own["total" if indicator == "total" else "container_total"])
        for r in rows.itertuples():
            assert r.observed == pytest.approx(y[r.position]) and r.train_size == r.position
            assert r.predicted == pytest.approx(forecasts(y, X, r.position)[r.model], rel=1e-8, abs=1e-6)
        for _, run in rows.sort_values("position").groupby(["model", "n_cuts"]):
            errors = (run.observed - run.predicted).to_numpy()
            for j, r in enumerate(run.itertuples()):
                if j < 12:
                    assert pd.isna(r.lower) and r.hit is None
                else:
                    low, high = np.percentile(errors[:j], (10, 90))
                    assert (r.lower, r.upper) == pytest.approx((r.predicted + low, r.predicted + high), rel=1e-8, abs=1e-6)


def test_port_forecast_evaluation(spark, small):
    got = outlook.port_forecast_evaluation(spark, small).toPandas()
    detail = outlook.port_backtest(spark, small).toPandas()
    zones = port.category_series(spark, small).toPandas().zone.nunique()
    assert len(got) == zones * 2 * 5 * 2 and set(got.model) == set(outlook.MODELS)
    judged = got[got.status == "ok"]
    assert len(judged) and got[got.status != "ok"][["wape", "rank", "champion", "verdict"]].isna().all().all()
    for r in judged[judged.model != "boosted"].itertuples():
        run = detail[(detail.zone == r.zone) & (detail.indicator == r.indicator) & (detail.model == r.model) & (detail.n_cuts == r.n_cuts)]
        error = (run.observed - run.predicted).abs()
        assert r.wape == pytest.approx(100 * error.sum() / run.observed.abs().sum()) and r.mae == pytest.approx(error.mean())
        assert r.n_evaluated == run.hit.notna().sum() and r.coverage == pytest.approx(run.hit.dropna().astype(float).mean())
    for _, run in judged.groupby(["zone", "indicator", "n_cuts"]):
        assert run.sort_values(["wape", "model"])["rank"].tolist() == list(range(1, 6))
    for _, rows in judged.groupby(["zone", "indicator"]):
        best = rows[(rows.n_cuts == 24) & (rows["rank"] == 1)].model.iloc[0]
        assert (rows.champion == (rows.model == best)).all()


def test_next_month_forecast(spark, small):
    got = {(r.kind, r.series, r.indicator): r for r in outlook.next_month_forecast(spark, small).collect()}
    offices, zones = customs.monthly_series(spark, small).toPandas(), port.flow_totals(spark, small).toPandas()
    series = {("office", None if pd.isna(o) else o, m): rows.sort_values("month")[["month", m]]
              for o, rows in offices.groupby("office", dropna=False) for m in ("cif_usd", "net_kg")}
    series |= {("zone", z, "total"): rows.sort_values("month")[["month", "total"]] for z, rows in zones.groupby("zone", dropna=False)}
    assert set(got) == set(series) and {r.status for r in got.values()} >= {"ok"}
    for key, own in series.items():
        r, values = got[key], own.iloc[:, 1]
        y, X = model_rows(own.month, values, ahead=True)
        n = len(y) - 1
        assert r.n_rows == max(n, 0) and pd.Timestamp(r.target_month) == pd.Timestamp(own.month.iloc[-1]) + pd.DateOffset(months=1)
        if n < 60:
            assert r.status == "insufficient_history" and r.champion is None and r.forecast is None and r.lower is None
            continue
        past = pd.DataFrame([forecasts(y, X, p) for p in range(n - 24, n)])
        errors = -past.sub(y[n - 24:n], axis=0)
        wape = errors.abs().sum() / np.abs(y[n - 24:n]).sum()
        best = min(wape.index, key=lambda m: (wape[m], m))
        coming = forecasts(y, X, n)[best]
        low, high = np.percentile(errors[best], (10, 90))
        assert r.champion == best
        assert (r.forecast, r.lower, r.upper) == pytest.approx((coming, coming + low, coming + high), rel=1e-7)
        assert r.change_pct == pytest.approx(100 * (coming / values.iloc[-1] - 1), rel=1e-6, abs=1e-6)


def test_boosted_runs_share_their_fits(spark):
    rng = np.random.default_rng(2)
    rows = [("a", (pd.Timestamp("2015-01-01") + pd.DateOffset(months=i)).date(), float(i % 12 + rng.normal()), float(i % 12), float(i)) for i in range(64)]
    matrix = spark.createDataFrame(rows, "k string, month date, y double, phase double, trend double")
    got = boosting.boosted_backtest(matrix, ["phase", "trend"], ["k"], cut_counts=(4, 8, 40), rounds=20).toPandas()
    assert got.groupby(["n_cuts", "mode"]).size().to_dict() == {(c, m): c for c in (4, 8) for m in ("expanding", "sliding")}
    both = got[got.n_cuts == 4].merge(got[got.n_cuts == 8], on=["mode", "position"])
    assert len(both) == 8 and (both.predicted_x == both.predicted_y).all()
    assert np.abs(got.error).mean() < np.abs(got.observed - got.observed.mean()).mean()


def test_cross_domain_gain_is_the_difference_of_what_is_shown(spark, small):
    got = forecasting.cross_domain_ablation(spark, small).toPandas().set_index("feature_set")
    assert set(got.index) == {*forecasting.CROSS_SETS, *backtest.BASELINE_MODELS}
    assert np.allclose(got.gain, (got.wape["own"] - got.wape).round(3), atol=1e-12)
