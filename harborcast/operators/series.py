"""Monthly panels: record-level facts rolled up to one row per series and month.

Every operator takes ``keys`` (the series dimensions) and works on a whole
panel in one plan. Aggregations are partial on the map side, so a hot key that
holds a large share of the records is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join

CUSTOMS_MEASURES = ("cif_usd", "fob_usd", "net_kg", "gross_kg")
FLOWS = ("imports", "exports", "transshipment")


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def monthly_series(df: DataFrame, keys: Sequence[str] = ("office",), date_col: str = "month",
                   measures: Sequence[str] = CUSTOMS_MEASURES) -> DataFrame:
    """Sum measures and count records per series and month; unit value is a ratio of sums.

    Rows without a month are dropped; null keys form their own group. A sum
    of only nulls is 0; ``unit_value`` is null unless the summed weight is > 0.
    """
    keys = list(keys)
    out = (df.filter(F.col(date_col).isNotNull())
           .groupBy(*keys, F.trunc(date_col, "month").alias("month"))
           .agg(*[_sum0(m) for m in measures], F.count(F.lit(1)).alias("n_records")))
    if "cif_usd" in measures and "net_kg" in measures:
        out = out.withColumn("unit_value", F.when(F.col("net_kg") > 0, F.col("cif_usd") / F.col("net_kg")))
    return out


def flow_totals(movements: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Monthly imports, exports, transshipment, their total and foreign trade (no transshipment)."""
    return (movements.groupBy(*keys, "month").agg(*[F.sum(f).alias(f) for f in FLOWS])
            .withColumn("total", F.col("imports") + F.col("exports") + F.col("transshipment"))
            .withColumn("foreign_trade", F.col("imports") + F.col("exports")))


def category_flow_share(movements: DataFrame, keys: Sequence[str] = ("zone",),
                        category: str = "cargo_type") -> DataFrame:
    """Flows per series, month and category with the category's % of its month's total."""
    keys = list(keys)
    per = (movements.groupBy(*keys, "month", category).agg(*[F.sum(f).alias(f) for f in FLOWS])
           .withColumn("total", F.col("imports") + F.col("exports") + F.col("transshipment")))
    month_total = F.sum("total").over(Window.partitionBy(*keys, "month"))
    return per.withColumn("share_pct", 100 * C.safe_div(F.col("total"), month_total))


def category_series(movements: DataFrame, keys: Sequence[str] = ("zone",), category: str = "cargo_type",
                    value: str = "CONTENEDORES", prefix: str = "container") -> DataFrame:
    """All-cargo totals beside the flows of one category; 0 where the category is absent."""
    is_cat = F.trim(F.col(category)) == value
    agg = [F.sum(f).alias(f) for f in FLOWS] + [
        F.coalesce(F.sum(F.when(is_cat, F.col(f))), F.lit(0.0)).alias(f"{prefix}_{f}") for f in FLOWS]
    return (movements.groupBy(*keys, "month").agg(*agg)
            .withColumn("total", F.col("imports") + F.col("exports") + F.col("transshipment"))
            .withColumn("foreign_trade", F.col("imports") + F.col("exports"))
            .withColumn(f"{prefix}_total", sum(F.col(f"{prefix}_{f}") for f in FLOWS))
            .select(*keys, "month", *FLOWS, "total", "foreign_trade", *[f"{prefix}_{f}" for f in FLOWS],
                    f"{prefix}_total"))


def month_calendar(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every calendar month from each series' first to last month.

    The calendar is generated per series from its min and max only, so its
    size is bounded by the number of series times the months they span.
    """
    keys = list(keys)
    return (panel.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
            .select(*keys, F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")))


def densify_calendar(panel: DataFrame, keys: Sequence[str] = ("office",),
                     measures: Sequence[str] = ("cif_usd", "net_kg", "n_records"),
                     flag_measure: str = "cif_usd") -> DataFrame:
    """One row per calendar month per series; gaps stay null and are flagged ``missing``."""
    keys = list(keys)
    cal = month_calendar(panel, keys)
    right = panel.select(*keys, "month", *measures)
    joined = keyed_join(cal, right, [*keys, "month"], "left")
    return joined.withColumn("missing", F.col(flag_measure).isNull())


def monthly_coverage(records: DataFrame, keys: Sequence[str] = ("office",), date_col: str = "month") -> DataFrame:
    """Every month from each series' first to last observed month, with record counts (0 in gaps)."""
    keys = list(keys)
    counts = (records.filter(F.col(date_col).isNotNull())
              .groupBy(*keys, F.trunc(date_col, "month").alias("month")).agg(F.count(F.lit(1)).alias("n_records")))
    cal = month_calendar(counts, keys)
    return (keyed_join(cal, counts, [*keys, "month"], "left")
            .withColumn("n_records", F.coalesce("n_records", F.lit(0)))
            .withColumn("observed", F.col("n_records") > 0)
            .select(*keys, "month", "observed", "n_records"))


def continuity_report(panel: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Expected months, observed rows, sorted absent months ('YYYY-MM') and a continuity flag."""
    keys = list(keys)
    cal = month_calendar(panel, keys)
    present = panel.select(*keys, "month").distinct()
    absent = keyed_join(cal, present, [*keys, "month"], "left_anti")
    stats = panel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observed_rows"),
        (F.months_between(F.max("month"), F.min("month")).cast("bigint") + 1).alias("expected_months"))
    gaps = absent.groupBy(*keys).agg(F.sort_array(F.collect_list(C.year_month_text("month"))).alias("missing_months"))
    out = keyed_join(stats, gaps, keys, "left").select(
        *keys, "expected_months", "observed_rows",
        F.coalesce("missing_months", F.array().cast("array<string>")).alias("missing_months"))
    return out.withColumn("continuous", F.size("missing_months") == 0)
