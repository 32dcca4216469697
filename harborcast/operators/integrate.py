"""Joining the customs and port domains, which share only the calendar month.

Both sides are monthly aggregates before they meet, so every join here is
between small frames (series x months); context tables are broadcast because
their size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join, series_partition, series_window


def integrate_monthly(customs: DataFrame, port: DataFrame, context: Sequence[DataFrame] = ()) -> DataFrame:
    """Inner join of two monthly aggregates on month, then each context frame left-joined on month."""
    out = customs.join(port, "month", "inner")
    for ctx in context:
        out = out.join(F.broadcast(ctx), "month", "left")
    return out


def link_coverage(left_months: DataFrame, right_months: DataFrame) -> DataFrame:
    """Sizes, common and one-sided month counts, linked percentages and the common span."""
    a = left_months.select("month").distinct().withColumn("_a", F.lit(True))
    b = right_months.select("month").distinct().withColumn("_b", F.lit(True))
    both = a.join(b, "month", "full")
    common = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    agg = both.agg(
        F.count("_a").alias("n_customs"), F.count("_b").alias("n_port"),
        F.count_if(common).alias("n_common"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("only_customs"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNull()).alias("only_port"),
        F.min(F.when(common, F.col("month"))).alias("first_common"),
        F.max(F.when(common, F.col("month"))).alias("last_common"))

    def pct(side: str):
        return F.when(F.col(side) > 0, F.bround(100.0 * F.col("n_common") / F.col(side), 2)).otherwise(F.lit(0.0))

    return agg.select("n_customs", "n_port", "n_common", "only_customs", "only_port",
                      pct("n_customs").alias("pct_customs_linked"), pct("n_port").alias("pct_port_linked"),
                      "first_common", "last_common")


def reconcile_totals(own: DataFrame, official: DataFrame, keys: Sequence[str] = ("office",),
                     value: str = "cif_usd", tolerance: float = 0.005) -> DataFrame:
    """Own against official monthly values on months where both are non-null.

    ``within`` is abs(difference / official) <= tolerance, false when the
    official value is 0.
    """
    keys = list(keys)
    a = own.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("own"))
    b = official.filter(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("official"))
    j = keyed_join(a, b, [*keys, "month"], "inner")
    rel = C.safe_div(F.col("own") - F.col("official"), F.col("official"))
    return (j.withColumn("difference", F.col("own") - F.col("official"))
            .withColumn("relative", rel)
            .withColumn("within", F.coalesce(F.abs(rel) <= tolerance, F.lit(False)))
            .select(*keys, "month", "own", "official", "difference", "relative", "within"))


def event_months(events: DataFrame) -> DataFrame:
    """One row per event and month of its inclusive range; ranges without a valid start and end, in order, have none."""
    start, end = C.month_start_from_text("start_month"), C.month_start_from_text("end_month")
    return events.withColumn("_start", start).withColumn("_end", end).filter(F.col("_start") <= F.col("_end")).withColumn(
        "month", F.explode(F.sequence("_start", "_end", F.expr("interval 1 month")))).drop("_start", "_end")


def event_overlay(months: DataFrame, events: DataFrame) -> DataFrame:
    """Tag each month with every event whose inclusive month range contains it.

    Events are spread over the months they cover first, so that ranges are
    matched by equal months, whatever the number of events. Months without an
    event keep one row with null event.
    """
    return (months.select("month").distinct().join(event_months(events).select("month", "event", "domain"), "month", "left")
            .select("month", "event", "domain"))


def availability_calendar(specs: DataFrame, target_months: DataFrame) -> DataFrame:
    """For each variable and target month: reference month, publication date and availability.

    publication = last day of (target - lag months) + delay days; available
    when strictly before the first day of the target month. Specs are one row
    per published indicator, so they are broadcast.
    """
    t = target_months.select(F.trunc("month", "month").alias("target_month")).distinct()
    s = specs.select("variable", "delay_days", "lag_months")
    grid = t.join(F.broadcast(s), how="inner")
    ref = F.add_months("target_month", -F.col("lag_months"))
    pub = F.date_add(F.last_day(ref), F.col("delay_days"))
    return grid.select("variable", "target_month", ref.alias("reference_month"), pub.alias("publication_date"),
                       (pub < F.col("target_month")).alias("available"))


def unavailable_summary(calendar: DataFrame) -> DataFrame:
    """Per variable: count, first and last target month whose value is not yet published."""
    return (calendar.filter(~F.col("available")).groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n_unavailable"), F.min("target_month").alias("first_month"),
                 F.max("target_month").alias("last_month")))


def exogenous_lags(panel: DataFrame, external: DataFrame, column: str, keys: Sequence[str] = ("office",),
                   lags: Sequence[int] = (1, 2, 3), keep_same_month: bool = False) -> DataFrame:
    """Attach an external monthly series, lag it by rows within each series, drop its same-month value."""
    keys = list(keys)
    joined = panel.join(F.broadcast(external.select("month", column)), "month", "left")
    w = series_window(keys)
    for k in lags:
        joined = joined.withColumn(f"{column}_lag_{k}", F.lag(column, k).over(w))
    return joined if keep_same_month else joined.drop(column)


def rebase_index(df: DataFrame, columns: Sequence[str], names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Drop rows where any column is null, then index each column to 100 at the first remaining row."""
    keys = list(keys)
    complete = None
    for c in columns:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    kept = df.filter(complete)
    w = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = kept
    for c, n in zip(columns, names):
        base = F.first(c).over(w)
        out = out.withColumn(n, 100 * C.safe_div(F.col(c), base))
    return out.select(*keys, "month", *names)


def median_ratio(df: DataFrame, numerator: str, denominator: str, factor: float = 1.0,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Median over months of numerator * factor / denominator, where both exist and denominator != 0."""
    r = df.select(*keys, (F.col(numerator) * factor / F.when(F.col(denominator) != 0, F.col(denominator))).alias("_r"))
    return r.groupBy(*keys).agg(F.count("_r").alias("n_months"), F.median("_r").alias("median_ratio"))
