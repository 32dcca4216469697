"""Forecasts of port tonnage and of every series' next month, and what known events coincide with.

Series are months of one office or zone, so each report is a few windows and
aggregations over small stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators import backtest, boosting, features, integrate, intervals, metrics
from harborcast.operators import diagnostics as diag
from harborcast.operators.common import keyed_join
from harborcast.plans import customs, port
from harborcast.session import materialize
from harborcast.sources.tables import read_table

ZONE_INDICATOR = ["zone", "indicator"]
SERIES = ["kind", "series", "indicator"]
FEATURES = ["lag_1", "lag_2", "lag_3", "lag_12", "mean_3", "sd_3", "mean_12", "sd_12", *features.CALENDAR_COLUMNS]
MODELS = (*backtest.BASELINE_MODELS, "ridge", "boosted")
CHAMPION_CUTS = 24
#: Share of the champion's earlier errors that lies below each bound of a forecast.
BOUNDS = (0.1, 0.9)


def tonnage(spark: SparkSession, folder: str) -> DataFrame:
    """Total and container tonnage of every zone as one long (zone, indicator, month, tonnes) table."""
    both = F.array(F.struct(F.lit("total").alias("indicator"), F.col("total").alias("tonnes")),
                   F.struct(F.lit("container").alias("indicator"), F.col("container_total").alias("tonnes")))
    return port.category_series(spark, folder).select("zone", "month", F.explode(both).alias("_s")).select("zone", "month", "_s.*")


def backtests(matrix: DataFrame, keys: list[str], cut_counts=backtest.CUT_COUNTS) -> DataFrame:
    """Baselines and ridge at every cut, each trained on all earlier rows."""
    run = {"keys": keys, "cut_counts": cut_counts, "modes": ("expanding",)}
    return backtest.baseline_backtest(matrix, **run).unionByName(backtest.ridge_backtest(matrix, {"ridge": FEATURES}, **run))


def port_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of every port zone's total and container tonnage, with intervals from earlier errors only."""
    matrix = materialize(features.feature_matrix(tonnage(spark, folder), "tonnes", ZONE_INDICATOR))
    detail = materialize(backtests(matrix, ZONE_INDICATOR))
    run = [*ZONE_INDICATOR, "model", "n_cuts", "position"]
    bounds = intervals.conformal_intervals(detail, [*ZONE_INDICATOR, "model"], kinds=("quantile",)).select(*run, "lower", "upper", "hit")
    return keyed_join(detail, bounds, run).select(
        *ZONE_INDICATOR, "model", "n_cuts", "position", "month", "train_size", "observed", "predicted", "lower", "upper", "hit")


def port_forecast_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Which model forecasts each zone's tonnage best, by how much, and whether its intervals hold what they promise."""
    series = materialize(tonnage(spark, folder))
    matrix = materialize(features.feature_matrix(series, "tonnes", ZONE_INDICATOR))
    detail = materialize(backtests(matrix, ZONE_INDICATOR).unionByName(
        boosting.boosted_backtest(matrix, FEATURES, ZONE_INDICATOR, modes=("expanding",))))
    accuracy = materialize(metrics.forecast_metrics(detail, ZONE_INDICATOR))
    of_model = [*ZONE_INDICATOR, "model"]
    coverage = materialize(intervals.interval_coverage(intervals.conformal_intervals(detail, of_model, kinds=("quantile",)), of_model))

    run = [*of_model, "n_cuts"]
    grid = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("n_cuts")) for m in MODELS for c in backtest.CUT_COUNTS]))
    sizes = matrix.groupBy(*ZONE_INDICATOR).agg(F.count(F.lit(1)).alias("_n"))
    out = keyed_join(series.select(*ZONE_INDICATOR).distinct(), sizes, ZONE_INDICATOR, "left").withColumn("_g", grid).select("*", "_g.*").drop("_g")
    for part in (accuracy.select(*run, "wape", "mae", "bias_pct", "max_abs_error"),
                 metrics.scaled_error(accuracy, matrix, ZONE_INDICATOR).select(*run, "mase_12"),
                 metrics.relative_skill(detail, accuracy, ZONE_INDICATOR).select(*run, "skill", "pct_cuts_won"),
                 coverage.select(*run, F.col("n").alias("n_evaluated"), "coverage", "verdict")):
        out = keyed_join(out, part, run, "left")
    ok = F.coalesce(F.col("_n") - F.col("n_cuts") >= backtest.MIN_TRAIN, F.lit(False))
    of_run = Window.partitionBy(*ZONE_INDICATOR, "n_cuts").orderBy(F.col("wape").asc_nulls_last(), "model")
    ranked = out.withColumn("status", F.when(ok, "ok").otherwise("insufficient_history")).withColumn(
        "rank", F.when(ok, F.row_number().over(of_run)).cast("int"))
    best = F.max(F.when((F.col("n_cuts") == CHAMPION_CUTS) & (F.col("rank") == 1), F.col("model"))).over(Window.partitionBy(*ZONE_INDICATOR))
    return ranked.withColumn("champion", F.when(ok, F.coalesce(F.col("model") == best, F.lit(False)))).select(
        *run, "status", "wape", "mae", "bias_pct", "max_abs_error", "mase_12", "skill", "pct_cuts_won", "rank", "champion",
        "n_evaluated", "coverage", "verdict")


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Import value and net weight of every office, and tonnage of every zone, as one long table."""
    offices = customs.monthly_series(spark, folder).select(
        F.lit("office").alias("kind"), F.col("office").alias("series"), "month",
        F.explode(F.array(*[F.struct(F.lit(m).alias("indicator"), F.col(m).alias("value")) for m in ("cif_usd", "net_kg")])).alias("_s"))
    zones = port.flow_totals(spark, folder).select(F.lit("zone").alias("kind"), F.col("zone").alias("series"), F.lit("total").alias("indicator"),
                                                   "month", F.col("total").alias("value"))
    return offices.select("kind", "series", "_s.indicator", "month", "_s.value").unionByName(zones)


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the month after each series' last, by its best model of the last 24 months, with an 80 percent interval.

    The coming month is one more row of the feature matrix and one more cut of
    the backtest, so that it is forecast just as the months that judge the models.
    """
    series = materialize(forecast_series(spark, folder))
    matrix = materialize(features.feature_matrix(series, "value", SERIES, ahead=True))
    detail = materialize(backtests(matrix, SERIES, (CHAMPION_CUTS + 1,)))
    past = detail.filter(F.col("observed").isNotNull())
    best = metrics.forecast_metrics(past, SERIES).groupBy(*SERIES).agg(
        F.min_by("model", F.struct(F.col("wape").isNull().alias("none"), "wape", "model")).alias("model"))
    low, high = F.percentile("error", F.array(*map(F.lit, BOUNDS)))[0], F.percentile("error", F.array(*map(F.lit, BOUNDS)))[1]
    errors = keyed_join(past, best, [*SERIES, "model"]).groupBy(*SERIES, "model").agg(low.alias("_low"), high.alias("_high"))
    coming = detail.filter(F.col("observed").isNull()).select(*SERIES, "model", F.col("predicted").alias("forecast"))
    forecasts = keyed_join(errors, coming, [*SERIES, "model"], "left")

    ends = series.groupBy(*SERIES).agg(F.add_months(F.max("month"), 1).alias("target_month"), F.max_by("value", "month").alias("_last"))
    sizes = matrix.groupBy(*SERIES).agg(F.count("y").alias("n_rows"))
    out = keyed_join(keyed_join(ends, sizes, SERIES, "left"), forecasts, SERIES, "left")
    enough = F.col("n_rows") >= CHAMPION_CUTS + backtest.MIN_TRAIN
    return out.select(*SERIES, "target_month", "n_rows", F.when(enough, "ok").otherwise("insufficient_history").alias("status"),
                      F.col("model").alias("champion"), "forecast", (F.col("forecast") + F.col("_low")).alias("lower"),
                      (F.col("forecast") + F.col("_high")).alias("upper"),
                      (100 * (C.safe_div("forecast", "_last") - 1)).alias("change_pct"))


def event_coincidence(spark: SparkSession, folder: str) -> DataFrame:
    """Known events beside the extreme months and the strongest level shift of the main office's value and the main zone's tonnage.

    It reports what falls into the same months, not what caused it.
    """
    customs_value = customs.monthly_series(spark, folder).filter(F.col("office") == customs.MAIN_OFFICE).select(
        F.lit("customs").alias("series"), "month", F.col("cif_usd").alias("value"))
    port_tonnage = port.flow_totals(spark, folder).filter(F.col("zone") == port.MAIN_ZONE).select(
        F.lit("port").alias("series"), "month", F.col("total").alias("value"))
    both = materialize(customs_value.unionByName(port_tonnage))
    extreme = diag.extreme_months(both, ["value"], ["series"]).select("series", "month", F.lit(True).alias("extreme"))
    shift = diag.change_points(both, "value", ["series"], minimum=12).filter("rank = 1").select(
        "series", F.col("split_month").alias("month"), F.lit(True).alias("shift"))
    months = both.select("series", "month").join(extreme, ["series", "month"], "left").join(shift, ["series", "month"], "left")

    events = read_table(spark, folder, "event_catalog").select("event", "domain", "start_month", "end_month")
    named = events.select("event", F.explode(F.when(F.col("domain") == "both", F.array(F.lit("customs"), F.lit("port")))
                                             .when(F.col("domain").isin("customs", "port"), F.array("domain"))).alias("series")).distinct()
    covered = integrate.event_months(events).select("event", "month").distinct().join(months, "month")
    found = covered.groupBy("event", "series").agg(
        F.count(F.lit(1)).alias("n_months"), F.sort_array(F.collect_list(F.when(F.col("extreme"), C.year_month_text("month")))).alias("extremes"),
        F.max(F.when(F.col("shift"), F.col("month"))).alias("shift_month"))
    out = keyed_join(named, found, ["event", "series"], "left")
    extremes = F.coalesce("extremes", F.array().cast("array<string>"))
    return out.select("event", "series", F.coalesce("n_months", F.lit(0).cast("long")).alias("n_months"), extremes.alias("extremes"),
                      "shift_month", ((F.size(extremes) > 0) | F.col("shift_month").isNotNull()).alias("coincides"))


# The event report restated in SQL (DuckDB), over both series at once.
EVENT_COINCIDENCE_SQL = f"""
WITH v AS (
  SELECT 'customs' AS series, month, cif_usd AS v FROM ({customs.MONTHLY_SERIES_SQL}) WHERE office = '{customs.MAIN_OFFICE}'
  UNION ALL SELECT 'port', month, total FROM ({port.FLOW_TOTALS_SQL}) WHERE zone = '{port.MAIN_ZONE}'),
q AS (SELECT series, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY series),
d AS (SELECT series, quantile_cont(abs(v - med), 0.5) AS mad FROM v JOIN q USING (series) GROUP BY series),
x AS (SELECT series, month FROM v JOIN q USING (series) JOIN d USING (series)
      WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) OR (mad > 0 AND abs(0.6745 * (v - med) / mad) > 3.5)),
k AS (SELECT series, month, row_number() OVER w - 1 AS k, count(*) OVER (PARTITION BY series) AS n,
        avg(v) OVER past AS mb, var_samp(v) OVER past AS vb, avg(v) OVER rest AS ma, var_samp(v) OVER rest AS va
      FROM v WHERE v IS NOT NULL
      WINDOW w AS (PARTITION BY series ORDER BY month),
        past AS (PARTITION BY series ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        rest AS (PARTITION BY series ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
c AS (SELECT series, month FROM k WHERE k >= 12 AND k <= n - 13
      QUALIFY row_number() OVER (PARTITION BY series ORDER BY coalesce(abs(ma - mb) / nullif(sqrt(vb / k + va / (n - k)), 0), 0) DESC, k) = 1),
e AS (SELECT DISTINCT event, unnest(CASE WHEN domain = 'both' THEN ['customs', 'port'] ELSE [domain] END) AS series FROM event_catalog),
m AS (SELECT DISTINCT e.event, v.series, v.month FROM event_catalog e JOIN v ON strftime(v.month, '%Y-%m') BETWEEN e.start_month AND e.end_month)
SELECT e.event, e.series, count(m.month) AS n_months,
  coalesce(list(strftime(x.month, '%Y-%m') ORDER BY x.month) FILTER (WHERE x.month IS NOT NULL), []) AS extremes,
  max(c.month) AS shift_month, count(x.month) > 0 OR count(c.month) > 0 AS coincides
FROM e LEFT JOIN m ON m.event IS NOT DISTINCT FROM e.event AND m.series = e.series
LEFT JOIN x ON x.series = m.series AND x.month = m.month LEFT JOIN c ON c.series = m.series AND c.month = m.month
GROUP BY e.event, e.series
"""
