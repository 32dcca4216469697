"""Reports recomputed directly in pandas from the rows they summarise."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from helpers import duck

from harborcast.plans import customs, forecasting, quality, series_reports
from harborcast.sources.tables import TABLES

SPARK_TYPES = {"string": "string", "large_string": "string", "int64": "bigint", "int32": "int", "double": "double",
               "date32[day]": "date", "timestamp[us]": "timestamp", "bool": "boolean"}


def test_schema_profile(spark, small):
    got = {(r.source, r.column_name): r for r in quality.schema_profile(spark, small).collect()}
    want, types = {}, {}
    for t in TABLES:
        table = pq.read_table(os.path.join(small, f"{t}.parquet"))
        pdf = table.to_pandas()
        for field in table.schema:
            col = pdf[field.name]
            dtype = SPARK_TYPES[str(field.type)]
            want[(t, field.name)] = (dtype, len(pdf), int(table.column(field.name).null_count),
                                     int(col.dropna().nunique()))
            types.setdefault(field.name, set()).add(dtype)
    assert set(got) == set(want)
    for key, (dtype, rows, nulls, distinct) in want.items():
        r = got[key]
        assert (r.data_type, r.n_rows, r.n_nulls, r.n_distinct, r.n_types) == (
            dtype, rows, nulls, distinct, len(types[key[1]])), key


def test_approximate_percentiles_stay_within_rank_tolerance(spark, small):
    got = {r.office: r for r in series_reports.approx_distribution_profile(spark, small).collect()}
    exact = {r.office: r for r in series_reports.distribution_profile(spark, small).collect()}
    vals = duck(small).sql(f"SELECT {customs.decl.OFFICE_KEY_SQL} AS office, cif_usd FROM ("
                           f"{customs.decl.TRUSTED_DECLARATIONS_SQL}) WHERE cif_usd IS NOT NULL").df()
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for office, g in vals.groupby("office", dropna=False):
        key = None if (isinstance(office, float) and math.isnan(office)) else office
        v = np.sort(g["cif_usd"].to_numpy())
        n = len(v)
        r, e = got[key], exact[key]
        assert (r.n, r.min_value, r.max_value) == (e.n, e.min_value, e.max_value)
        assert r.mean == pytest.approx(e.mean) and (r.sd is None) == (e.sd is None)
        picks = [getattr(r, c) for c in names]
        assert picks == sorted(picks) and v[0] <= picks[0] and picks[-1] <= v[-1]
        for p, x in zip(probs, picks):
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


@pytest.fixture(scope="module")
def evaluation(spark, small):
    ev = forecasting.Evaluation(spark, small)
    return {
        "detail": ev.detail.toPandas(),
        "metrics": ev.metrics().toPandas(),
        "leaderboard": ev.leaderboard().toPandas(),
        "champions": ev.champions().toPandas(),
        "sizes": ev.matrix.groupBy("office").count().toPandas(),
    }


def test_leaderboard_rows_ranks_and_statuses(evaluation):
    lb, m, sizes = evaluation["leaderboard"], evaluation["metrics"], evaluation["sizes"]
    n = dict(zip(sizes["office"], sizes["count"]))
    assert len(lb) == len(n) * 4 * 2
    for (office, cuts), g in lb.groupby(["office", "n_cuts"]):
        ok = n[office] - cuts >= 36
        assert set(g["status"]) == {"ok" if ok else "insufficient_history"}
        if not ok:
            assert g[["wape", "mae", "rank"]].isna().all().all()
            continue
        ranked = g.sort_values(["wape", "model"])
        assert list(ranked["rank"]) == list(range(1, len(g) + 1))
        for row in g.itertuples():
            want = m[(m.office == office) & (m.model == row.model) & (m.n_cuts == cuts) & (m["mode"] == "expanding")]
            assert row.wape == pytest.approx(want["wape"].iloc[0]) and row.mae == pytest.approx(want["mae"].iloc[0])


def test_champion_is_the_lowest_wape_at_24_cuts(evaluation):
    lb, champs = evaluation["leaderboard"], evaluation["champions"]
    ok = lb[(lb.n_cuts == 24) & (lb.status == "ok")]
    want = ok.sort_values(["office", "wape", "model"]).groupby("office").head(1)
    got = champs.set_index("office")
    assert set(got.index) == set(want["office"])
    for row in want.itertuples():
        assert got.loc[row.office, "champion"] == row.model
        assert got.loc[row.office, "wape"] == pytest.approx(row.wape)


def test_stability_and_tie_test(spark, small, evaluation):
    lb, detail = evaluation["leaderboard"], evaluation["detail"]
    stab = forecasting.model_stability(spark, small).toPandas()
    ok = lb[lb.status == "ok"]
    for row in stab.itertuples():
        w = ok[(ok.office == row.office) & (ok.model == row.model)]["wape"]
        assert row.n_windows == len(w) and row.mean_wape == pytest.approx(w.mean())
        sd = w.std(ddof=1) if len(w) > 1 else None
        assert (row.sd_wape is None or math.isnan(row.sd_wape)) if sd is None else row.sd_wape == pytest.approx(sd)
        assert row.stable == ((sd or 0.0) < 1)
    ties = forecasting.model_tie_test(spark, small).toPandas()
    for row in ties.itertuples():
        rows = detail[(detail.office == row.office) & (detail.n_cuts == 24) & (detail["mode"] == "expanding")]
        a = rows[rows.model == row.model_a].set_index("position")
        b = rows[rows.model == row.model_b].set_index("position")
        wape = lambda d: 100 * d["abs_error"].sum() / d["observed"].abs().sum()
        assert row.wape_a == pytest.approx(wape(a)) and row.wape_b == pytest.approx(wape(b))
        both = a.join(b, lsuffix="_a", rsuffix="_b", how="inner")
        assert row.pct_a_wins == pytest.approx(100 * (both.abs_error_a < both.abs_error_b).mean())
        assert row.verdict == ("material" if abs(row.gap) / max(row.wape_a, row.wape_b) >= 0.05 else "tie")


def test_interval_coverage_from_its_intervals(spark, small):
    ci = forecasting.conformal_intervals(spark, small).toPandas()
    cov = forecasting.interval_coverage(spark, small).toPandas()
    assert len(cov) == ci.groupby(["office", "n_cuts", "kind"]).ngroups
    for row in cov.itertuples():
        g = ci[(ci.office == row.office) & (ci.n_cuts == row.n_cuts) & (ci.kind == row.kind) & ci.hit.notna()]
        assert row.n == len(g)
        if len(g) == 0:
            assert row.verdict == "no_data" and len(row.missed_months) == 0
            continue
        c = g.hit.astype(float).mean()
        se = math.sqrt(c * (1 - c) / len(g))
        assert row.coverage == pytest.approx(c) and row.se == pytest.approx(se)
        assert list(row.missed_months) == sorted(pd.to_datetime(g[~g.hit.astype(bool)].month).dt.strftime("%Y-%m"))
        verdict = "under" if c + 1.96 * se < 0.8 else "over" if c - 1.96 * se > 0.9 else "compatible"
        assert row.verdict == verdict


def test_feature_ablation_gains(spark, small):
    ab = forecasting.feature_ablation(spark, small).toPandas()
    assert set(ab.feature_set) == set(forecasting.ABLATION_SETS)
    for office, g in ab.groupby("office"):
        g = g.set_index("feature_set")
        for name, cols in forecasting.ABLATION_SETS.items():
            assert g.loc[name, "n_features"] == len(cols)
            if g.loc[name, "status"] == "ok":
                assert g.loc[name, "gain"] == pytest.approx(g.loc["lags", "wape"] - g.loc[name, "wape"])


def test_variance_inflation_matches_least_squares(spark, small):
    fm = forecasting.feature_matrix(spark, small).toPandas()
    fm = fm[fm.office == customs.MAIN_OFFICE]
    got = {r.feature: r for r in forecasting.variance_inflation(spark, small).collect()}
    X = fm[forecasting.FEATURES].to_numpy(dtype=float)
    for j, name in enumerate(forecasting.FEATURES):
        y = X[:, j]
        A = np.column_stack([np.ones(len(y)), np.delete(X, j, axis=1)])
        res = y - A @ np.linalg.lstsq(A, y, rcond=None)[0]
        sst = ((y - y.mean()) ** 2).sum()
        r2 = 0.0 if sst == 0 else min(max(1 - (res ** 2).sum() / sst, 0.0), 1.0)
        assert got[name].r2 == pytest.approx(r2, abs=1e-9)
        assert got[name].redundant == (r2 >= 0.9)


def test_metrics_skill_and_scaled_error_recomputed(spark, small, evaluation):
    detail = evaluation["detail"]
    ev = forecasting.Evaluation(spark, small)
    m = ev.metrics().toPandas().set_index(["office", "model", "n_cuts", "mode"])
    sk = ev.skill().toPandas().set_index(["office", "model", "n_cuts", "mode"])
    sc = ev.scaled().toPandas().set_index(["office", "model", "n_cuts", "mode"])
    fm = ev.matrix.toPandas().sort_values(["office", "month"])
    for key, g in detail.groupby(["office", "model", "n_cuts", "mode"]):
        e, y = g.observed - g.predicted, g.observed
        r = m.loc[key]
        assert r["mae"] == pytest.approx(e.abs().mean()) and r["rmse"] == pytest.approx(math.sqrt((e ** 2).mean()))
        assert r["wape"] == pytest.approx(100 * e.abs().sum() / y.abs().sum())
        assert r["bias"] == pytest.approx(e.mean()) and r["max_abs_error"] == pytest.approx(e.abs().max())
        office, model, cuts, mode = key
        bench = detail[(detail.office == office) & (detail.model == "seasonal_naive") & (detail.n_cuts == cuts)
                       & (detail["mode"] == mode)].set_index("position")
        both = g.set_index("position").join(bench, rsuffix="_b", how="inner")
        assert sk.loc[key, "pct_cuts_won"] == pytest.approx(100 * (both.abs_error < both.abs_error_b).mean())
        assert sk.loc[key, "skill"] == pytest.approx(100 * (1 - r["mae"] / bench.abs_error.mean()))
        ys = fm[fm.office == office]["y"].to_numpy()
        hist = ys[:len(ys) - cuts]
        for season in (1, 12):
            scale = np.abs(hist[season:] - hist[:-season]).mean() if len(hist) > season else None
            want = None if not scale else r["mae"] / scale
            got = sc.loc[key, f"mase_{season}"]
            assert (got is None or math.isnan(got)) if want is None else got == pytest.approx(want)


def test_residual_intervals_from_all_champion_errors(spark, small, evaluation):
    detail, champs = evaluation["detail"], evaluation["champions"]
    got = forecasting.residual_interval(spark, small).toPandas()
    for row in champs.itertuples():
        d = detail[(detail.office == row.office) & (detail.model == row.champion) & (detail.n_cuts == 24)
                   & (detail["mode"] == "expanding")].sort_values("position")
        err = d.error.to_numpy()
        rel = (d.error / d.predicted)[d.predicted != 0].to_numpy()
        for kind, sample in (("quantile", err), ("proportional", rel)):
            g = got[(got.office == row.office) & (got.kind == kind)].sort_values("position")
            assert list(g.position) == list(d.position)
            if len(sample) < 8:
                assert g.lower.isna().all()
                continue
            lo, hi = np.percentile(sample, [10, 90])
            p = d.predicted.to_numpy()
            want_lo, want_hi = (p + lo, p + hi) if kind == "quantile" else (p * (1 + lo), p * (1 + hi))
            assert np.allclose(g.lower, want_lo) and np.allclose(g.upper, want_hi)
