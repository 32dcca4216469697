"""Prediction intervals from backtest errors and their measured coverage.

Errors come from backtest detail: one row per series and cut, so an error
sample is bounded by the number of cuts. Quantiles are exact, linearly
interpolated order statistics of that sample. The causal intervals use a
running frame that ends before the cut, so no interval sees its own or a
later error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join

LEVEL = 0.80
MIN_ERRORS = 8
MIN_CALIBRATION = 12
KINDS = ("quantile", "proportional")
# Over-coverage is flagged only beyond this margin above the nominal level.
OVER_MARGIN = 0.10


def array_quantile(sorted_values: Column, q: float) -> Column:
    """Linearly interpolated quantile of an ascending array (null when empty)."""
    n = F.size(sorted_values)
    pos = F.lit(q) * (n - 1)
    lo_i = F.floor(pos).cast("int") + 1
    hi_i = F.ceil(pos).cast("int") + 1
    lo = F.element_at(sorted_values, lo_i)
    hi = F.element_at(sorted_values, hi_i)
    return F.when(n > 0, lo + (pos - F.floor(pos)) * (hi - lo))


def _errors(kind: str) -> Column:
    """The error sample of a kind: absolute errors, or errors relative to the forecast."""
    if kind == "quantile":
        return F.col("error")
    return F.when(F.col("predicted") != 0, F.col("error") / F.col("predicted"))


def _bounds(kind: str, q_lo: Column, q_hi: Column) -> tuple[Column, Column]:
    p = F.col("predicted")
    if kind == "quantile":
        return p + q_lo, p + q_hi
    return p * (1 + q_lo), p * (1 + q_hi)


def _stack_kinds(detail: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return detail.select("*", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), _errors(k).alias("_e")) for k in kinds])).alias("_k")) \
        .select("*", "_k.kind", "_k._e").drop("_k")


def residual_interval(detail: DataFrame, keys: Sequence[str] = ("office",), level: float = LEVEL,
                      min_errors: int = MIN_ERRORS, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Forecast plus the empirical error quantiles at (1 - level) / 2 and its complement, per series."""
    keys = list(keys)
    a = (1 - level) / 2
    stacked = _stack_kinds(detail, kinds)
    qs = stacked.groupBy(*keys, "kind").agg(
        F.count("_e").alias("_m"), F.percentile("_e", F.array(F.lit(a), F.lit(1 - a))).alias("_q"))
    j = keyed_join(stacked, qs, [*keys, "kind"], "left")
    parts = []
    for kind in kinds:
        enough = F.col("_m") >= min_errors
        lo, hi = _bounds(kind, F.col("_q")[0], F.col("_q")[1])
        parts.append(F.when(F.col("kind") == kind, F.struct(F.when(enough, lo).alias("lower"),
                                                             F.when(enough, hi).alias("upper"))))
    b = F.coalesce(*parts)
    return j.select(*keys, "kind", F.col("position").cast("int"), "month", "predicted",
                    b["lower"].alias("lower"), b["upper"].alias("upper"))


def conformal_intervals(detail: DataFrame, keys: Sequence[str] = ("office",), level: float = LEVEL,
                        min_calibration: int = MIN_CALIBRATION, kinds: Sequence[str] = KINDS) -> DataFrame:
    """At cut j, bounds from the errors of cuts 0..j-1 only; null before ``min_calibration`` cuts.

    The running error sample is an ordered frame ending one row before the
    cut; it is bounded by the number of cuts of one series.
    """
    keys = list(keys)
    a = (1 - level) / 2
    stacked = _stack_kinds(detail, kinds)
    part = [*keys, "n_cuts", "kind"]
    w = Window.partitionBy(*part).orderBy("position")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    stacked = (stacked.withColumn("_j", F.row_number().over(w) - 1)
               .withColumn("_past", F.array_sort(F.collect_list("_e").over(earlier))))
    parts = []
    for kind in kinds:
        lo, hi = _bounds(kind, array_quantile(F.col("_past"), a), array_quantile(F.col("_past"), 1 - a))
        parts.append(F.when(F.col("kind") == kind, F.struct(lo.alias("lower"), hi.alias("upper"))))
    b = F.coalesce(*parts)
    ready = F.col("_j") >= min_calibration
    out = stacked.select(*keys, F.col("n_cuts").cast("int"), "kind", F.col("position").cast("int"), "month",
                         "observed", "predicted", F.when(ready, b["lower"]).alias("lower"),
                         F.when(ready, b["upper"]).alias("upper"))
    hit = (F.col("lower") <= F.col("observed")) & (F.col("observed") <= F.col("upper"))
    width = F.col("upper") - F.col("lower")
    return out.select("*", hit.alias("hit"), width.alias("width"),
                      C.safe_div(width, F.col("predicted")).alias("rel_width"))


def interval_coverage(intervals: DataFrame, keys: Sequence[str] = ("office",), level: float = LEVEL,
                      over_margin: float = OVER_MARGIN) -> DataFrame:
    """Coverage with a binomial 95% band, mean widths, missed months and a calibration verdict."""
    keys = list(keys)
    evaluable = F.col("hit").isNotNull()
    agg = intervals.groupBy(*keys, "n_cuts", "kind").agg(
        F.count_if(evaluable).alias("n"),
        F.avg(F.col("hit").cast("double")).alias("coverage"),
        F.avg(F.when(evaluable, F.col("width"))).alias("mean_width"),
        F.avg(F.when(evaluable, F.col("rel_width"))).alias("mean_rel_width"),
        F.sort_array(F.collect_list(F.when(evaluable & ~F.col("hit"), C.year_month_text("month"))))
        .alias("missed_months"))
    c = F.col("coverage")
    se = F.sqrt(c * (1 - c) / F.col("n"))
    has = F.col("n") > 0
    verdict = (F.when(~has, "no_data").when(c + 1.96 * se < level, "under")
               .when(c - 1.96 * se > level + over_margin, "over").otherwise("compatible"))
    return agg.select(*keys, "n_cuts", "kind", "n", F.when(has, c).alias("coverage"), F.when(has, se).alias("se"),
                      F.when(has, F.greatest(F.lit(0.0), c - 1.96 * se)).alias("ci_low"),
                      F.when(has, F.least(F.lit(1.0), c + 1.96 * se)).alias("ci_high"),
                      F.when(has, F.col("mean_width")).alias("mean_width"),
                      F.when(has, F.col("mean_rel_width")).alias("mean_rel_width"),
                      "missed_months", verdict.alias("verdict"))
