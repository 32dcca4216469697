"""Distributed operators against direct single-machine computations on the same rows.

The series and values built here are made up for the tests; the file digests use the stored test tables.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from harborcast.operators import diagnostics, intervals
from harborcast.operators.order_stats import exact_percentiles, sortable_number, top_share
from harborcast.sources import fingerprints


def skewed_values(spark, seed=3):
    """One hot key holding a third of the rows, several small keys, and repeated values."""
    rng = np.random.default_rng(seed)
    rows = [("hot", float(v)) for v in rng.lognormal(5, 2, 3000)]
    rows += [("hot", 7.0)] * 200
    for k in range(6):
        rows += [(f"k{k}", float(v)) for v in rng.normal(100, 30, 1 + 800 * k)]
    rows += [("one", 42.0)]
    return spark.createDataFrame(rows, "key string, v double"), pd.DataFrame(rows, columns=["key", "v"])


def test_sortable_numbers_are_the_bits_of_doubles(spark):
    rng = np.random.default_rng(1)
    powers = np.ldexp(1.0, np.arange(-1074, 1024))
    v = np.concatenate((powers, np.nextafter(powers, 0), np.nextafter(powers, np.inf), rng.normal(0, 1, 2000) ** 9, [0.0, np.inf]))
    v = np.concatenate((v, -v))
    bits = v.view(np.int64)
    want = np.where(np.signbit(v), -(bits & np.int64(2 ** 63 - 1)), bits)
    df = spark.createDataFrame(pd.DataFrame({"v": v, "want": want}))
    assert df.count() == df.where(sortable_number(F.col("v")) == F.col("want")).count()


def test_percentiles_of_close_values_and_odd_keys(spark):
    """Values that differ in their last bits only, of either sign, under a null key and beside nulls and NaN."""
    close = [1.0 + k * 2.0 ** -52 for k in range(50)] + [-1e-310, 0.0, -5.5, 3e200, math.inf]
    rows = [(None, v) for v in close] + [("x", None), ("x", math.nan), ("y", -1.0), ("y", None)]
    df = spark.createDataFrame(rows, "key string, v double")
    got = {r.key: r for r in exact_percentiles(df, ["key"], "v", (0.25, 0.5, 0.75), ("a", "b", "c")).collect()}
    assert set(got) == {None, "y"} and [got["y"][i] for i in (1, 2, 3)] == [-1.0] * 3
    assert [got[None][i] for i in (1, 2, 3)] == list(np.percentile(close, (25, 50, 75)))
    assert exact_percentiles(df.limit(0), ["key"], "v", (0.5,), ("m",)).count() == 0


def test_exact_percentiles_match_numpy(spark):
    df, pdf = skewed_values(spark)
    probs = (0.01, 0.25, 0.5, 0.9, 0.99)
    got = {r.key: r for r in exact_percentiles(df, ["key"], "v", probs, [f"p{i}" for i in range(5)]).collect()}
    for key, g in pdf.groupby("key"):
        want = np.percentile(g["v"].to_numpy(), [100 * p for p in probs])
        assert [getattr(got[key], f"p{i}") for i in range(5)] == pytest.approx(list(want), rel=1e-12)


def test_top_share_matches_sorting(spark):
    df, pdf = skewed_values(spark, seed=5)
    cuts = (0.001, 0.01, 0.1)
    got = {(r.key, r.cut): r.share_pct for r in top_share(df, ["key"], "v", cuts).collect()}
    for key, g in pdf.groupby("key"):
        v = np.sort(g["v"].to_numpy())[::-1]
        for c in cuts:
            k = max(1, math.ceil(len(v) * c))
            assert got[(key, c)] == pytest.approx(100 * v[:k].sum() / v.sum(), rel=1e-9)


def test_manifest_matches_hashlib(spark, small):
    lines = spark.read.parquet(os.path.join(small, "delivery_lines.parquet"))
    got = {(r.archive, r.member): r for r in fingerprints.member_manifest(lines, partitions=3).collect()}
    pdf = pd.read_parquet(os.path.join(small, "delivery_lines.parquet")).sort_values("line_no")
    assert len(got) == pdf.groupby(["archive", "member"]).ngroups
    for (a, m), g in pdf.groupby(["archive", "member"]):
        content = "\n".join(g["line"]).encode("utf-8")
        r = got[(a, m)]
        assert (r.n_lines, r.n_bytes, r.sha256) == (len(g), len(content), hashlib.sha256(content).hexdigest())


def test_fingerprint_ignores_order_but_not_content(spark):
    base = [("a", None, 1), ("b", "", 2), ("b", "", 2), ("c", "x", 3)]
    schema = "k string, s string, n int"
    fp = lambda rows, parts=1: fingerprints.table_fingerprint(
        spark.createDataFrame(rows, schema).repartition(parts)).first()
    ref = fp(base)
    assert ref.n_rows == 4
    assert fp(list(reversed(base)), 3).fingerprint == ref.fingerprint
    assert fp(base[:3] + [("c", "x", 4)]).fingerprint != ref.fingerprint
    assert fp([base[0], base[1], base[3]]).fingerprint != ref.fingerprint
    assert fp([("a", "", 1)] + base[1:]).fingerprint != ref.fingerprint


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(11)
    x = np.zeros(120)
    for t in range(2, 120):
        x[t] = 0.6 * x[t - 1] - 0.3 * x[t - 2] + rng.normal()
    df = spark.createDataFrame([("s", (pd.Timestamp(2010, 1, 1) + pd.DateOffset(months=i)).date(), float(v))
                                for i, v in enumerate(x)], "office string, month date, v double")
    got = {r.lag: r.pacf for r in diagnostics.partial_autocorrelation(df, "v", max_lag=6).collect()}
    d = x - x.mean()
    c = np.array([(d[k:] * d[:len(d) - k]).sum() / len(d) for k in range(7)])
    rho = c / c[0]
    for k in range(1, 7):
        R = np.array([[rho[abs(i - j)] for j in range(k)] for i in range(k)])
        assert got[k] == pytest.approx(np.linalg.solve(R, rho[1:k + 1])[-1], rel=1e-9)
    assert got[0] == 1.0


def test_conformal_bounds_use_only_earlier_errors(spark):
    rng = np.random.default_rng(2)
    err = rng.normal(0, 5, 30)
    pred = 100 + rng.normal(0, 1, 30)
    rows = [("35", 24, "expanding", "m", i, (pd.Timestamp(2020, 1, 1) + pd.DateOffset(months=i)).date(),
             float(pred[i] + err[i]), float(pred[i])) for i in range(30)]
    df = spark.createDataFrame(rows, "office string, n_cuts int, mode string, model string, position int, "
                                     "month date, observed double, predicted double")
    df = df.withColumn("error", F.col("observed") - F.col("predicted"))
    got = {(r.kind, r.position): r for r in intervals.conformal_intervals(df).collect()}
    for j in range(30):
        q = got[("quantile", j)]
        if j < 12:
            assert q.lower is None and q.hit is None
            continue
        lo, hi = np.percentile(err[:j], [10, 90])
        assert q.lower == pytest.approx(pred[j] + lo) and q.upper == pytest.approx(pred[j] + hi)
        rel = err[:j] / pred[:j]
        plo, phi = np.percentile(rel, [10, 90])
        p = got[("proportional", j)]
        assert p.lower == pytest.approx(pred[j] * (1 + plo)) and p.upper == pytest.approx(pred[j] * (1 + phi))


def test_stl_recovers_a_planted_season_and_isolates_an_outlier(spark):
    from harborcast.operators import decomposition

    rng = np.random.default_rng(4)
    t = np.arange(120)
    season = 10 * np.sin(2 * np.pi * t / 12)
    x = 100 + 0.5 * t + season + rng.normal(0, 1, 120)
    x[50] += 60
    rows = [("35", (pd.Timestamp(2012, 1, 1) + pd.DateOffset(months=i)).date(), float(v)) for i, v in enumerate(x)]
    rows += [("short", (pd.Timestamp(2012, 1, 1) + pd.DateOffset(months=i)).date(), 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "office string, month date, v double")
    got = decomposition.stl_decomposition(df, "v").toPandas().sort_values(["office", "month"])
    main = got[got.office == "35"]
    assert np.allclose(main["trend"] + main["seasonal"] + main["residual"], main["value"])
    assert np.corrcoef(main["seasonal"], season)[0, 1] > 0.99
    assert main["residual"].abs().idxmax() == main.index[50] and main["residual"].iloc[50] > 50
    assert got[got.office == "short"]["trend"].isna().all()
