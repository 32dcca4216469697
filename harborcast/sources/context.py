"""External context series: the daily exchange rate and the monthly climate index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLE_RULES = ("end_of_month", "mean")


def latest_publication(rates: DataFrame, date_col: str = "rate_date", published_col: str = "published_at") -> DataFrame:
    """Keep, per date, only the row published last (later corrections replace earlier rates).

    A max-by aggregation per date: partial on the map side, no window over
    the whole table.
    """
    return (rates.groupBy(date_col)
            .agg(F.max_by(F.struct(*[c for c in rates.columns if c != date_col]), F.col(published_col)).alias("_r"))
            .select(date_col, "_r.*"))


def resample_monthly(rates: DataFrame, rules=RESAMPLE_RULES, date_col: str = "rate_date",
                     value_col: str = "rate_cop_usd") -> DataFrame:
    """Daily values to monthly ones, by last available value and/or by mean; the rule is a column.

    Every calendar month with at least one date gets a row per rule; the rate is
    null when the month has no non-null value.
    """
    rules = list(rules) if not isinstance(rules, str) else [rules]
    bad = [r for r in rules if r not in RESAMPLE_RULES]
    if bad:
        raise ValueError(f"unknown resampling rule(s) {bad}; use {RESAMPLE_RULES}")
    daily = latest_publication(rates)
    v = F.col(value_col)
    monthly = daily.groupBy(F.trunc(date_col, "month").alias("month")).agg(
        F.max_by(F.when(v.isNotNull(), v), F.when(v.isNotNull(), F.col(date_col))).alias("end_of_month"),
        F.avg(v).alias("mean"))
    stacked = monthly.select("month", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("rate")) for r in rules])).alias("_x"))
    return stacked.select("month", "_x.rule", "_x.rate")


def monthly_exchange_rate(rates: DataFrame, rule: str = "end_of_month") -> DataFrame:
    """(month, exchange_rate) for one rule."""
    return resample_monthly(rates, [rule]).select("month", F.col("rate").alias("exchange_rate"))


def climate_monthly(climate: DataFrame) -> DataFrame:
    return climate.select(F.trunc("month", "month").alias("month"), "oni_anomaly", "enso_phase")
