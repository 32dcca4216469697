"""Alert rules calibrated on each series' training history.

Calibration reads only rows before the last ``holdout`` months of a series,
so rules never see the months they are later applied to. Each statistic is
a grouped exact median or percentile over one series' rows (bounded by the
months it spans).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join, series_partition, series_window

HOLDOUT = 24
MIN_GROWTH_VALUES = 8
# Month-on-month change thresholds (%) used when the history is too short.
DEFAULT_WATCH_PCT = 10.0
DEFAULT_ALERT_PCT = 20.0


def growth_pct(value: str, lag: int, keys: Sequence[str]):
    prev = F.lag(value, lag).over(series_window(keys))
    return 100 * (C.safe_div(F.col(value), prev) - 1)


def calibrate_alerts(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), holdout: int = HOLDOUT,
                     min_values: int = MIN_GROWTH_VALUES) -> DataFrame:
    """Level median and MAD, year-on-year median and MAD, and watch / alert thresholds per series."""
    keys = list(keys)
    s = (panel.select(*keys, "month", F.col(value).cast("double").alias("_x"))
         .withColumn("_pos", F.row_number().over(series_window(keys)))
         .withColumn("_n", F.count(F.lit(1)).over(series_partition(keys)))
         .withColumn("_yoy", growth_pct("_x", 12, keys))
         .withColumn("_mom", growth_pct("_x", 1, keys)))
    train = s.filter(F.col("_pos") <= F.col("_n") - holdout)
    med = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"), F.median("_x").alias("level_median"),
        F.median("_yoy").alias("_yoy_med"), F.count("_yoy").alias("_n_yoy"),
        F.percentile(F.abs("_mom"), F.array(F.lit(0.75), F.lit(0.90))).alias("_mom_q"),
        F.count("_mom").alias("_n_mom"))
    j = keyed_join(train, med, keys, "inner")
    mad = j.groupBy(*keys).agg(
        F.median(F.abs(F.col("_x") - F.col("level_median"))).alias("level_mad"),
        F.median(F.abs(F.col("_yoy") - F.col("_yoy_med"))).alias("_yoy_mad"))
    out = keyed_join(med, mad, keys, "inner")
    enough_yoy = F.col("_n_yoy") > min_values
    enough_mom = F.col("_n_mom") > min_values
    return out.select(*keys, "n_train", "level_median", "level_mad",
                      F.when(enough_yoy, F.col("_yoy_med")).alias("yoy_median"),
                      F.when(enough_yoy, F.col("_yoy_mad")).alias("yoy_mad"),
                      F.when(enough_mom, F.col("_mom_q")[0]).otherwise(F.lit(DEFAULT_WATCH_PCT)).alias("watch_pct"),
                      F.when(enough_mom, F.col("_mom_q")[1]).otherwise(F.lit(DEFAULT_ALERT_PCT)).alias("alert_pct"))


# Robust-z thresholds of the year-on-year change for the watch and alert levels.
YOY_Z_WATCH = 1.5
YOY_Z_ALERT = 2.5
LEVELS = ("normal", "watch", "alert")
ACTIONS = ("no action", "review the driving categories", "escalate and explain before publishing")


def _strict_pct(history: str, value: str):
    """% of history values strictly below the value (null with no history)."""
    below = F.size(F.filter(F.col(history), lambda x: x < F.col(value)))
    return F.when(F.size(history) > 0, 100.0 * below / F.size(history))


def evaluate_alerts(panel: DataFrame, value: str, forecasts: DataFrame, rules: DataFrame,
                    keys: Sequence[str] = ("office",)) -> DataFrame:
    """Judge each forecast against its series' history and calibrated rules: level, reasons and action.

    ``forecasts`` holds (keys, month, predicted, lower, upper); the history of
    a forecast is the series' rows before its month, gathered by ordered
    frames (at most one series long), so no pairs of rows are formed.
    """
    keys = list(keys)
    w = series_window(keys)
    hist = panel.select(*keys, "month", F.col(value).cast("double").alias("_x")).select(
        *keys, "month",
        F.lag("_x", 1).over(w).alias("_last"), F.lag("_x", 12).over(w).alias("_same_month"),
        F.when(F.count("_x").over(w.rowsBetween(-12, -1)) == 12, F.avg("_x").over(w.rowsBetween(-12, -1)))
        .alias("_mean12"),
        F.collect_list("_x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_all"),
        F.collect_list("_x").over(w.rowsBetween(-24, -1)).alias("_recent"))
    j = keyed_join(keyed_join(forecasts, hist, [*keys, "month"], "inner"), rules, keys, "left")
    p = F.col("predicted")
    mom = 100 * (C.safe_div(p, F.col("_last")) - 1)
    yoy = 100 * (C.safe_div(p, F.col("_same_month")) - 1)
    vs_mean = 100 * (C.safe_div(p, F.col("_mean12")) - 1)
    j = j.select("*", mom.alias("mom_pct"), yoy.alias("yoy_pct"), vs_mean.alias("vs_mean12_pct"),
                 _strict_pct("_all", "predicted").alias("pct_rank_all"),
                 _strict_pct("_recent", "predicted").alias("pct_rank_24"))
    z = F.when(F.col("yoy_mad") > 0, 0.6745 * (F.col("yoy_pct") - F.col("yoy_median")) / F.col("yoy_mad"))
    j = j.withColumn("yoy_z", z)
    az, amom, amean = F.abs("yoy_z"), F.abs("mom_pct"), F.abs("vs_mean12_pct")
    outside = (p < F.col("lower")) | (p > F.col("upper"))
    checks = [
        (F.when(az >= YOY_Z_ALERT, 2).when(az >= YOY_Z_WATCH, 1), "year-on-year change is unusual"),
        (F.when(amom >= F.col("alert_pct"), 2).when(amom >= F.col("watch_pct"), 1), "month-on-month change is large"),
        (F.when(amean >= F.col("alert_pct"), 1), "far from the 12-month mean"),
        (F.when(outside, 2), "outside the prediction interval"),
    ]
    severity = F.greatest(F.lit(0), *[F.coalesce(s, F.lit(0)) for s, _ in checks])
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(s, F.lit(0)) > 0, F.lit(r)) for s, r in checks]))
    level = F.element_at(F.array(*[F.lit(x) for x in LEVELS]), severity + 1)
    action = F.element_at(F.array(*[F.lit(x) for x in ACTIONS]), severity + 1)
    return j.select(*keys, "month", "predicted", "lower", "upper", "mom_pct", "yoy_pct", "vs_mean12_pct",
                    "pct_rank_all", "pct_rank_24", "yoy_z", level.alias("level"), reasons.alias("reasons"),
                    action.alias("action"))
