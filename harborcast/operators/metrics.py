"""Accuracy of backtested forecasts: error metrics, scaled error, skill and the leaderboard.

Every metric is a grouped aggregation over backtest detail rows (one row
per series, model and cut), so it is one partial aggregation and a shuffle
of per-group buffers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join, series_window

RUN_KEYS = ("model", "n_cuts", "mode")
BENCHMARK = "seasonal_naive"
STABLE_SD = 1.0
MATERIAL_GAP = 0.05


def forecast_metrics(detail: DataFrame, keys: Sequence[str] = ("office",)) -> DataFrame:
    """n, MAE, RMSE, MAPE (non-zero actuals), WAPE, bias, relative bias and max error per run."""
    keys = list(keys)
    ok = detail.filter(F.col("observed").isNotNull() & F.col("predicted").isNotNull())
    e = F.col("observed") - F.col("predicted")
    y = F.col("observed")
    sum_abs_y = F.sum(F.abs(y))
    return ok.groupBy(*keys, *RUN_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("mape"),
        (100 * C.safe_div(F.sum(F.abs(e)), sum_abs_y)).alias("wape"),
        F.avg(e).alias("bias"),
        (100 * C.safe_div(F.avg(e), F.avg(F.abs(y)))).alias("bias_pct"),
        F.max(F.abs(e)).alias("max_abs_error"))


def scaled_error(metrics: DataFrame, matrix: DataFrame, keys: Sequence[str] = ("office",), target: str = "y",
                 seasons: Sequence[int] = (1, 12)) -> DataFrame:
    """MAE over the mean absolute lag-m difference of the rows before each run's first cut."""
    keys = list(keys)
    w = series_window(keys)
    hist = matrix.select(*keys, (F.row_number().over(w) - 1).alias("_t"),
                         F.count(F.lit(1)).over(Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0)))
                         .alias("_n"),
                         *[F.abs(F.col(target) - F.lag(target, m).over(w)).alias(f"_d{m}") for m in seasons])
    cuts = metrics.select("n_cuts").distinct()
    per_cut = hist.join(F.broadcast(cuts), F.col("_t") < F.col("_n") - F.col("n_cuts"))
    scales = per_cut.groupBy(*keys, "n_cuts").agg(
        F.max("_n").alias("_n"),
        *[F.avg(F.when(F.col("_t") >= m, F.col(f"_d{m}"))).alias(f"_s{m}") for m in seasons],
        F.count(F.lit(1)).alias("_h"))
    j = keyed_join(metrics, scales, [*keys, "n_cuts"], "left")
    cols = [F.when((F.col("_h") > m) & (F.col(f"_s{m}") != 0), F.col("mae") / F.col(f"_s{m}")).alias(f"mase_{m}")
            for m in seasons]
    return j.select(*keys, *RUN_KEYS, *cols)


def relative_skill(detail: DataFrame, metrics: DataFrame, keys: Sequence[str] = ("office",),
                   benchmark: str = BENCHMARK) -> DataFrame:
    """% of shared cuts won against the benchmark and 100 (1 - MAE / benchmark MAE)."""
    keys = list(keys)
    bench = detail.filter(F.col("model") == benchmark).select(
        *keys, "n_cuts", "mode", "position", F.col("abs_error").alias("_b_err"))
    paired = keyed_join(detail, bench, [*keys, "n_cuts", "mode", "position"], "inner")
    both = F.col("abs_error").isNotNull() & F.col("_b_err").isNotNull()
    won = paired.groupBy(*keys, *RUN_KEYS).agg(
        (100 * C.safe_div(F.count_if(both & (F.col("abs_error") < F.col("_b_err"))), F.count_if(both)))
        .alias("pct_cuts_won"))
    bench_mae = metrics.filter(F.col("model") == benchmark).select(*keys, "n_cuts", "mode",
                                                                   F.col("mae").alias("_b_mae"))
    j = keyed_join(keyed_join(metrics.select(*keys, *RUN_KEYS, "mae"), bench_mae, [*keys, "n_cuts", "mode"], "left"),
                   won, [*keys, *RUN_KEYS], "left")
    skill = F.when(F.col("_b_mae") != 0, 100 * (1 - F.col("mae") / F.col("_b_mae")))
    return j.select(*keys, *RUN_KEYS, "pct_cuts_won", skill.alias("skill"))


def model_leaderboard(series: DataFrame, metrics: DataFrame, mase: DataFrame, skill: DataFrame,
                      models: Sequence[str], cut_counts: Sequence[int], mode: str = "expanding",
                      min_train: int = 36, keys: Sequence[str] = ("office",), log_models: Sequence[str] = ()) -> DataFrame:
    """Every series x model x cut count: metrics and rank by WAPE, or a row that says why there are none.

    ``series`` holds one row per series with its row count ``n`` and its ``least`` target
    value, which must be positive for ``log_models``.
    """
    keys = list(keys)
    grid = series.select(*keys, "n", "least", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(c).alias("n_cuts")) for m in models for c in cut_counts]))
        .alias("_g")).select(*keys, "n", "least", "_g.model", "_g.n_cuts")
    run = [*keys, "model", "n_cuts"]
    m = metrics.filter(F.col("mode") == mode).select(*run, "wape", "mae", "rmse", "bias")
    s = mase.filter(F.col("mode") == mode).select(*run, "mase_1")
    k = skill.filter(F.col("mode") == mode).select(*run, "skill", "pct_cuts_won")
    j = keyed_join(keyed_join(keyed_join(grid, m, run, "left"), s, run, "left"), k, run, "left")
    j = j.withColumn("status", F.when(F.col("n") - F.col("n_cuts") < min_train, "insufficient_history")
                     .when(F.col("model").isin(*log_models) & (F.col("least") <= 0), "not_positive").otherwise("ok"))
    ok = F.col("status") == "ok"
    metric_cols = ["wape", "mae", "rmse", "bias", "mase_1", "skill", "pct_cuts_won"]
    j = j.select(*keys, "model", F.col("n_cuts").cast("int"), "status",
                 *[F.when(ok, F.col(c)).alias(c) for c in metric_cols])
    rank_w = Window.partitionBy(*keys, "n_cuts", "status").orderBy(F.col("wape").asc_nulls_last(), "model")
    return j.withColumn("rank", F.when(F.col("status") == "ok", F.row_number().over(rank_w)).cast("int"))


def champion_selection(leaderboard: DataFrame, keys: Sequence[str] = ("office",), n_cuts: int = 24) -> DataFrame:
    """The lowest-WAPE model per series at ``n_cuts`` (model name breaks ties)."""
    keys = list(keys)
    ok = leaderboard.filter((F.col("n_cuts") == n_cuts) & (F.col("status") == "ok") & F.col("wape").isNotNull())
    best = F.min_by(F.struct("model", "wape"), F.struct("wape", "model"))
    return ok.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b.model").alias("champion"),
                                                           F.col("_b.wape").alias("wape"))


def model_stability(leaderboard: DataFrame, keys: Sequence[str] = ("office",), stable_sd: float = STABLE_SD
                    ) -> DataFrame:
    """Spread of each model's WAPE across cut counts; stable when its sd (null as 0) is below ``stable_sd``."""
    keys = list(keys)
    ok = leaderboard.filter(F.col("status") == "ok")
    out = ok.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("wape").alias("mean_wape"),
        F.stddev_samp("wape").alias("sd_wape"), F.min("wape").alias("min_wape"), F.max("wape").alias("max_wape"))
    return out.select(*keys, "model", "n_windows", "mean_wape", "sd_wape", "min_wape", "max_wape",
                      (F.col("max_wape") - F.col("min_wape")).alias("range_wape"),
                      (F.coalesce(F.col("sd_wape"), F.lit(0.0)) < stable_sd).alias("stable"))


def model_tie_test(leaderboard: DataFrame, detail: DataFrame, keys: Sequence[str] = ("office",), n_cuts: int = 24,
                   mode: str = "expanding", material: float = MATERIAL_GAP) -> DataFrame:
    """Champion (rank 1) against runner-up (rank 2): WAPEs, gap, relative gap, % of cuts A wins, verdict."""
    keys = list(keys)
    ok = leaderboard.filter((F.col("n_cuts") == n_cuts) & (F.col("status") == "ok"))
    pair = ok.groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == 1, F.col("model"))).alias("model_a"),
        F.max(F.when(F.col("rank") == 2, F.col("model"))).alias("model_b")).filter(F.col("model_b").isNotNull())
    rows = detail.filter((F.col("n_cuts") == n_cuts) & (F.col("mode") == mode))
    a = rows.select(*keys, "model", "position", F.col("observed").alias("_ya"), F.col("predicted").alias("_pa"),
                    F.col("abs_error").alias("_ea"))
    b = rows.select(*keys, "model", "position", F.col("observed").alias("_yb"), F.col("predicted").alias("_pb"),
                    F.col("abs_error").alias("_eb"))
    ja = keyed_join(pair, a.withColumnRenamed("model", "model_a"), [*keys, "model_a"], "inner")
    jb = keyed_join(pair, b.withColumnRenamed("model", "model_b"), [*keys, "model_b"], "inner")
    jab = keyed_join(ja, jb, [*keys, "model_a", "model_b", "position"], "full")
    okA = F.col("_ya").isNotNull() & F.col("_pa").isNotNull()
    okB = F.col("_yb").isNotNull() & F.col("_pb").isNotNull()
    both = F.col("_ea").isNotNull() & F.col("_eb").isNotNull()
    agg = jab.groupBy(*keys, "model_a", "model_b").agg(
        (100 * C.safe_div(F.sum(F.when(okA, F.abs(F.col("_ya") - F.col("_pa")))),
                          F.sum(F.when(okA, F.abs("_ya"))))).alias("wape_a"),
        (100 * C.safe_div(F.sum(F.when(okB, F.abs(F.col("_yb") - F.col("_pb")))),
                          F.sum(F.when(okB, F.abs("_yb"))))).alias("wape_b"),
        (100 * C.safe_div(F.count_if(both & (F.col("_ea") < F.col("_eb"))), F.count_if(both))).alias("pct_a_wins"))
    gap = F.col("wape_a") - F.col("wape_b")
    rel = C.safe_div(F.abs(gap), F.greatest("wape_a", "wape_b"))
    return agg.select(*keys, "model_a", "model_b", "wape_a", "wape_b", gap.alias("gap"), rel.alias("rel_gap"),
                      "pct_a_wins", F.when(rel >= material, "material").otherwise("tie").alias("verdict"))
