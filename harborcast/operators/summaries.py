"""Descriptive summaries of series and of record-level value distributions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.functions.stats import sample_excess_kurtosis, sample_sd, sample_skewness
from harborcast.operators.common import keyed_join, series_partition, series_window
from harborcast.operators.diagnostics import unpivot_measures
from harborcast.operators.order_stats import exact_percentiles, top_share
from harborcast.session import materialize

PROFILE_PROBS = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
PROFILE_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99")
TOP_RECORD_CUTS = (0.001, 0.01, 0.05, 0.10)


def _moments(value: str):
    v = F.col(value)
    return [F.count(v).alias("n"), F.avg(v).alias("mean"), sample_sd(v).alias("sd"),
            sample_skewness(v).alias("skewness"), sample_excess_kurtosis(v).alias("kurtosis"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def series_summary(panel: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("office",)) -> DataFrame:
    """Per series and measure over non-null values: n, span, mean, median, sd, cv, range, G1, G2, peak month."""
    keys = list(keys)
    long = unpivot_measures(panel, measures, keys).filter(F.col("value").isNotNull())
    out = long.groupBy(*keys, "measure").agg(
        *_moments("value"), F.median("value").alias("median"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.min_by("month", F.struct(-F.col("value"), F.col("month"))).alias("peak_month"))
    return out.select(*keys, "measure", "n", "first_month", "last_month", "mean", "median", "sd",
                      C.safe_div(F.col("sd"), F.col("mean")).alias("cv"), "min_value", "max_value",
                      "skewness", "kurtosis", "peak_month")


def distribution_profile(df: DataFrame, value: str, keys: Sequence[str] = ("office",), exact: bool = True,
                         accuracy: int = 10000) -> DataFrame:
    """Moments, extremes and percentiles 1..99 of a record-level value per key.

    Moments are one partial aggregation. Percentiles are exact (distributed
    order statistics, no group held in one task) or, with ``exact=False``,
    sketches whose rank error is at most n / accuracy.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v"))
    if exact:
        # The percentile passes and the moments all read one stored copy of the values.
        vals = materialize(vals)
    vals = vals.filter(F.col("_v").isNotNull())
    mom = vals.groupBy(*keys).agg(*_moments("_v"))
    if exact:
        pct = exact_percentiles(vals, keys, "_v", PROFILE_PROBS, PROFILE_NAMES)
    else:
        approx = vals.groupBy(*keys).agg(F.percentile_approx("_v", list(PROFILE_PROBS), accuracy).alias("_p"))
        pct = approx.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(PROFILE_NAMES)])
    return keyed_join(mom, pct, keys, "left").select(*keys, "n", "mean", "sd", "skewness", "kurtosis",
                                                      "min_value", "max_value", *PROFILE_NAMES)


def value_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in equal-width bins from min to max (last bin closed; all in bin 1 when max = min)."""
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    binned = vals.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("_max") == F.col("_min"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("_v") - F.col("_min")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("_min", "_max", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), (F.col("_min") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_min") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def seasonal_index(panel: DataFrame, value: str, keys: Sequence[str] = ("office",)) -> DataFrame:
    """100 x calendar-month mean / overall mean (4 dp), with counts; no detrending."""
    keys = list(keys)
    vals = panel.filter(F.col(value).isNotNull())
    per = vals.groupBy(*keys, F.month("month").alias("month_number")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.sum(value).alias("_s"))
    p = series_partition(keys)
    overall = F.sum("_s").over(p) / F.sum("n").over(p)
    return per.select(*keys, F.col("month_number").cast("int"), "n", "mean",
                      F.bround(100 * C.safe_div(F.col("mean"), overall), 4).alias("index"))


def subperiod_comparison(panel: DataFrame, value: str, cuts: Sequence[date], keys: Sequence[str] = ("office",)) -> DataFrame:
    """Split each series at the cuts strictly inside its range; level and spread per segment."""
    keys = list(keys)
    cuts_arr = F.array(*[F.lit(c) for c in sorted(set(cuts))])
    vals = panel.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("_v"))
    p = series_partition(keys)
    first, last = F.min("month").over(p), F.max("month").over(p)
    vals = vals.withColumn("_first", first).withColumn("_last", last)
    seg_raw = F.size(F.filter(cuts_arr, lambda c: (c > F.col("_first")) & (c < F.col("_last")) & (c <= F.col("month"))))
    vals = vals.withColumn("_seg", seg_raw)
    per = vals.groupBy(*keys, "_seg").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"), F.median("_v").alias("median"), sample_sd("_v").alias("sd"))
    w = series_partition(keys).orderBy("_seg")
    prev = F.lag("median").over(w)
    return per.select(*keys, F.dense_rank().over(w).cast("int").alias("segment"), "start_month", "end_month", "n",
                      "mean", "median", "sd", C.safe_div(F.col("sd"), F.col("mean")).alias("cv"),
                      (100 * C.safe_div(F.col("median") - prev, prev)).alias("median_change_pct"))


def top_record_concentration(df: DataFrame, value: str, keys: Sequence[str] = ("office",),
                             cuts: Sequence[float] = TOP_RECORD_CUTS) -> DataFrame:
    """Share of each key's total held by its largest 0.1 / 1 / 5 / 10 % of records (exact)."""
    return top_share(df, keys, value, cuts)


def largest_moves(panel: DataFrame, value: str, keys: Sequence[str] = ("office",), top: int = 8) -> DataFrame:
    """The ``top`` largest absolute month-on-month % changes per series (earlier month on ties)."""
    keys = list(keys)
    prev = F.lag(value).over(series_window(keys))
    moves = panel.withColumn("change_pct", 100 * C.safe_div(F.col(value) - prev, prev)).filter(F.col("change_pct").isNotNull())
    rank = F.row_number().over(series_partition(keys).orderBy(F.abs("change_pct").desc(), F.col("month")))
    return (moves.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select(*keys, "rank", "month", F.col(value).alias(value), "change_pct"))


def top_categories(df: DataFrame, dimension: str, value: str, top: int) -> DataFrame:
    """The ``top`` categories by value sum (ties by category, null last)."""
    sums = df.groupBy(dimension).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_s"))
    rank = F.row_number().over(Window.orderBy(F.col("_s").desc(), F.col(dimension).asc_nulls_last()))
    return sums.withColumn("_rk", rank).filter(F.col("_rk") <= top).select(dimension)


def extreme_crosstab(records: DataFrame, extreme_months: DataFrame, row_dim: str, col_dim: str, value: str,
                     top: int = 10) -> DataFrame:
    """Zero-filled row x column value sums within the extreme months, cut to the top rows and columns."""
    months = extreme_months.select("month").distinct()
    within = records.join(F.broadcast(months), "month", "left_semi")
    pair_sums = within.groupBy(row_dim, col_dim).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("value"))
    rows = top_categories(pair_sums, row_dim, "value", top)
    cols = top_categories(pair_sums, col_dim, "value", top)
    grid = rows.crossJoin(F.broadcast(cols))
    return keyed_join(grid, pair_sums, [row_dim, col_dim], "left").select(
        row_dim, col_dim, F.coalesce("value", F.lit(0.0)).alias("value"))
