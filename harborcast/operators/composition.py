"""Composition and concentration: who holds the total and who moved it.

Record-level inputs are first aggregated to (keys, month, category) sums with
map-side partial aggregation; every ranking, share and decomposition then runs
on that aggregate, whose size is bounded by categories x months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join, series_partition

# Herfindahl-Hirschman class limits: below 1500 low, 1500 to 2500 moderate, above high.
HHI_MODERATE_FROM = 1500.0
HHI_HIGH_ABOVE = 2500.0
CARGO_TYPES = ("CONTENEDORES", "CARBON AL GRANEL", "GRANEL SOLIDO DIFERENTE DE CARBON", "GRANEL LIQUIDO", "GENERAL")


def hhi_class(c: str | Column) -> Column:
    x = C.col_(c)
    return (F.when(x.isNull(), "no_data").when(x < HHI_MODERATE_FROM, "low")
            .when(x <= HHI_HIGH_ABOVE, "moderate").otherwise("high"))


def _hhi(sum_sq: Column, total: Column) -> Column:
    return F.when(total > 0, 10000.0 * sum_sq / (total * total))


def hhi_from_sums(sums: DataFrame, keys: Sequence[str], value: str = "s") -> DataFrame:
    """HHI per group from category sums: 10000 * sum(s^2) / (sum s)^2, null when sum s <= 0."""
    return (sums.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_categories"),
                 F.sum(F.col(value) * F.col(value)).alias("_sq"), F.sum(value).alias("_tot"))
            .withColumn("hhi", _hhi(F.col("_sq"), F.col("_tot")))
            .withColumn("class", hhi_class("hhi")).drop("_sq", "_tot"))


def concentration_index(df: DataFrame, dimensions: Sequence[str], value: str,
                        keys: Sequence[str] = ()) -> DataFrame:
    """HHI of ``value`` across the categories of each dimension, one row per dimension.

    All dimensions are summed in one scan with grouping sets; null categories
    are left out.
    """
    keys, dims = list(keys), list(dimensions)
    sets = [[*keys, d] for d in dims]
    sums = (df.groupingSets(sets, *keys, *dims)
            .agg(F.sum(value).alias("s"), F.grouping_id().alias("_gid")))
    n = len(dims)
    labelled = None
    for i, d in enumerate(dims):
        # grouping_id sets bit (n - 1 - j) for every dimension j not grouped.
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        part = sums.filter((F.col("_gid") == gid) & F.col(d).isNotNull()).select(
            *keys, F.lit(d).alias("dimension"), F.col(d).alias("category"), "s")
        labelled = part if labelled is None else labelled.unionByName(part)
    return hhi_from_sums(labelled, [*keys, "dimension"]).select(*keys, "dimension", "n_categories", "hhi", "class")


def concentration_by_period(df: DataFrame, entity: str, value: str, period: str = "month",
                            keys: Sequence[str] = ()) -> DataFrame:
    """HHI among entities per period, with the count of entities reporting that period."""
    keys = list(keys)
    sums = (df.filter(F.col(entity).isNotNull()).groupBy(*keys, period, entity).agg(F.sum(value).alias("s")))
    return (hhi_from_sums(sums, [*keys, period]).withColumnRenamed("n_categories", f"n_{entity}s")
            .select(*keys, period, f"n_{entity}s", "hhi", "class"))


def like_for_like_concentration(df: DataFrame, entity: str, value: str, year: str = "year",
                                keys: Sequence[str] = ()) -> DataFrame:
    """Yearly HHI over all entities and over the entities still positive in the latest year."""
    keys = list(keys)
    sums = df.filter(F.col(entity).isNotNull()).groupBy(*keys, year, entity).agg(F.sum(value).alias("s"))
    latest = F.max(year).over(series_partition(keys))
    current = (sums.withColumn("_latest", latest).filter((F.col(year) == F.col("_latest")) & (F.col("s") > 0))
               .select(*keys, entity))
    flagged = keyed_join(sums, current.withColumn("_kept", F.lit(True)), [*keys, entity], "left")
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    return (flagged.groupBy(*keys, year).agg(
        F.count(F.lit(1)).alias("n_all"),
        _hhi(F.sum(F.col("s") * F.col("s")), F.sum("s")).alias("hhi_all"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        _hhi(F.sum(F.when(kept, F.col("s") * F.col("s"))), F.sum(F.when(kept, F.col("s")))).alias("hhi_kept"))
        .select(*keys, F.col(year).cast("int").alias(year), "n_all", "hhi_all", "n_kept", "hhi_kept"))


def _two_month_frame(df: DataFrame, dimension: str, measures: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Category sums of the latest month (current) and the latest month before it (previous).

    Returns (keys, dimension, <measure>_0, <measure>_1) for categories present
    in either month; series without an earlier month give no rows.
    """
    keys = list(keys)
    monthly = (df.filter(F.col("month").isNotNull()).groupBy(*keys, "month", dimension)
               .agg(*[F.sum(m).alias(m) for m in measures]))
    months = monthly.select(*keys, "month").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("month").desc()) if keys else Window.orderBy(F.col("month").desc())
    last_two = (months.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= 2)
                .withColumn("_n", F.count(F.lit(1)).over(series_partition(keys))).filter(F.col("_n") == 2))
    tagged = keyed_join(monthly, last_two.select(*keys, "month", (2 - F.col("_pos")).alias("_which")),
                        [*keys, "month"], "inner")
    aggs = []
    for m in measures:
        for which in (0, 1):
            aggs.append(F.sum(F.when(F.col("_which") == which, F.col(m))).alias(f"{m}_{which}"))
    aggs.append(F.max(F.when(F.col("_which") == 0, F.col("month"))).alias("month_0"))
    aggs.append(F.max(F.when(F.col("_which") == 1, F.col("month"))).alias("month_1"))
    return tagged.groupBy(*keys, dimension).agg(*aggs)


def rank_window(keys: Sequence[str], *order: Column) -> Window:
    keys = list(keys)
    return (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*order)


def change_contribution(df: DataFrame, dimension: str, value: str = "cif_usd", keys: Sequence[str] = (),
                        top: int = 10) -> DataFrame:
    """Each category's part in the change of the total between the last two observed months.

    Absent categories count as 0, so the changes of all categories add up to
    the change of the total. Ranked by absolute change; ``top=0`` keeps all.
    """
    keys = list(keys)
    frame = _two_month_frame(df, dimension, [value], keys)
    p = series_partition(keys)
    out = (frame.select(*keys, dimension,
                        F.coalesce(F.col(f"{value}_0"), F.lit(0.0)).alias("value_previous"),
                        F.coalesce(F.col(f"{value}_1"), F.lit(0.0)).alias("value_current"))
           .withColumn("change", F.col("value_current") - F.col("value_previous"))
           .withColumn("pct_of_previous_total", 100 * C.safe_div(F.col("change"), F.sum("value_previous").over(p)))
           .withColumn("pct_of_total_change", 100 * C.safe_div(F.col("change"), F.sum("change").over(p)))
           .withColumn("rank", F.row_number().over(
               rank_window(keys, F.abs("change").desc(), F.col(dimension).asc_nulls_last()))))
    if top:
        out = out.filter(F.col("rank") <= top)
    return out.select(*keys, "rank", dimension, "value_previous", "value_current", "change",
                      "pct_of_previous_total", "pct_of_total_change")


def unit_value_by_category(df: DataFrame, dimension: str, keys: Sequence[str] = (), top: int = 20,
                           value: str = "cif_usd", weight: str = "net_kg") -> DataFrame:
    """Value, weight, records, ratio-of-sums unit value and shares per category; top N by value."""
    keys = list(keys)
    p = series_partition(keys)
    out = (df.groupBy(*keys, dimension).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("weight"),
        F.count(F.lit(1)).alias("records"))
        .withColumn("unit_value", F.when(F.col("weight") > 0, F.col("value") / F.col("weight")))
        .withColumn("value_share_pct", 100 * C.safe_div(F.col("value"), F.sum("value").over(p)))
        .withColumn("weight_share_pct", 100 * C.safe_div(F.col("weight"), F.sum("weight").over(p)))
        .withColumn("rank", F.row_number().over(rank_window(keys, F.col("value").desc(),
                                                             F.col(dimension).asc_nulls_last()))))
    if top:
        out = out.filter(F.col("rank") <= top)
    return out.select(*keys, "rank", dimension, "value", "weight", "records", "unit_value",
                      "value_share_pct", "weight_share_pct")


def price_mix_effect(df: DataFrame, dimension: str, keys: Sequence[str] = (),
                     value: str = "cif_usd", weight: str = "net_kg") -> DataFrame:
    """Split the change in unit value between the last two months into price and mix effects.

    With u the category unit value and w its weight share: price = w0 (u1 - u0)
    and mix = (w1 - w0) u1, a missing u or w counting as 0.
    """
    keys = list(keys)
    frame = _two_month_frame(df, dimension, [value, weight], keys)
    p = series_partition(keys)
    cols = {}
    for i in (0, 1):
        wt = F.coalesce(F.col(f"{weight}_{i}"), F.lit(0.0))
        cols[f"u{i}"] = F.when(F.col(f"{weight}_{i}") > 0, F.col(f"{value}_{i}") / F.col(f"{weight}_{i}"))
        cols[f"w{i}"] = C.safe_div(F.col(f"{weight}_{i}"), F.sum(wt).over(p))
    out = frame.select(*keys, dimension, *[c.alias(n) for n, c in cols.items()])
    z = {n: F.coalesce(F.col(n), F.lit(0.0)) for n in ("u0", "u1", "w0", "w1")}
    return (out.withColumn("price_effect", z["w0"] * (z["u1"] - z["u0"]))
            .withColumn("mix_effect", (z["w1"] - z["w0"]) * z["u1"])
            .select(*keys, dimension, "u0", "u1", "w0", "w1", "price_effect", "mix_effect"))


def share_ranking(df: DataFrame, dimension: str, value: str, keys: Sequence[str] = (), top: int = 15) -> DataFrame:
    """Category totals with share, cumulative share and rank, all computed before the cut to ``top``."""
    keys = list(keys)
    p = series_partition(keys)
    order = rank_window(keys, F.col("value").desc(), F.col(dimension).asc_nulls_last())
    out = (df.groupBy(*keys, dimension).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("value"))
           .withColumn("share_pct", 100 * C.safe_div(F.col("value"), F.sum("value").over(p)))
           .withColumn("rank", F.row_number().over(order))
           .withColumn("cumulative_share_pct",
                       F.sum("share_pct").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    if top:
        out = out.filter(F.col("rank") <= top)
    return out.select(*keys, dimension, "value", "share_pct", "cumulative_share_pct", "rank")


def specialization_profile(df: DataFrame, entity: str, category: str, value: str,
                           categories: Sequence[str] = CARGO_TYPES, keys: Sequence[str] = ()) -> DataFrame:
    """Each entity's value split over a fixed list of categories, in % of its own total (1 dp)."""
    keys = list(keys)
    sums = df.groupBy(*keys, entity, category).agg(F.sum(value).alias("s"))
    totals = df.groupBy(*keys, entity).agg(F.sum(value).alias("_total"))
    grid = totals.select(*keys, entity, "_total", F.explode(F.array(*[F.lit(c) for c in categories])).alias(category))
    joined = keyed_join(grid, sums, [*keys, entity, category], "left")
    pct = F.when(F.col("_total") != 0, F.bround(100 * F.coalesce(F.col("s"), F.lit(0.0)) / F.col("_total"), 1))
    return joined.select(*keys, entity, category, pct.alias("pct"))


def activity_matrix(df: DataFrame, entity: str, period: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-filled entity x period totals in long form: every entity of a group times every period of it."""
    keys = list(keys)
    sums = df.groupBy(*keys, entity, period).agg(F.sum(value).alias("tonnes"))
    periods = df.groupBy(*keys).agg(F.collect_set(period).alias("_periods"))
    entities = df.select(*keys, entity).distinct()
    grid = keyed_join(entities, periods, keys, "inner").select(*keys, entity, F.explode("_periods").alias(period))
    return (keyed_join(grid, sums, [*keys, entity, period], "left")
            .select(*keys, entity, period, F.coalesce("tonnes", F.lit(0.0)).alias("tonnes")))


def reporting_lifespan(df: DataFrame, entity: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """First and last month, active months, last year with positive value and a stopped flag per entity."""
    keys = list(keys)
    yearly = df.groupBy(*keys, entity, F.year("month").alias("_year")).agg(F.sum(value).alias("_s"))
    last_pos = yearly.groupBy(*keys, entity).agg(F.max(F.when(F.col("_s") > 0, F.col("_year"))).alias("last_positive_year"))
    spans = df.groupBy(*keys, entity).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                                          F.countDistinct("month").alias("active_months"))
    latest = df.groupBy(*keys).agg(F.max(F.year("month")).alias("_latest_year"))
    out = keyed_join(keyed_join(spans, last_pos, [*keys, entity], "left"), latest, keys, "left")
    stopped = F.col("last_positive_year").isNull() | (F.col("last_positive_year") < F.col("_latest_year"))
    return out.select(*keys, entity, "first_month", "last_month", "active_months",
                      F.col("last_positive_year").cast("int").alias("last_positive_year"), stopped.alias("stopped"))


def endpoint_growth(panel: DataFrame, components: Sequence[str], keys: Sequence[str] = ("office",),
                    span: int = 12) -> DataFrame:
    """Mean of the first and of the last ``span`` rows of each component, and the % change."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month")
    ranked = (panel.withColumn("_pos", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(series_partition(keys))))
    long = ranked.select(*keys, "_pos", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(c).cast("double").alias("v")) for c in components])).alias("_c"))
    long = long.select(*keys, "_pos", "_n", "_c.component", "_c.v")
    out = long.groupBy(*keys, "component").agg(
        F.avg(F.when(F.col("_pos") <= span, F.col("v"))).alias("first_mean"),
        F.avg(F.when(F.col("_pos") > F.col("_n") - span, F.col("v"))).alias("last_mean"))
    return out.withColumn("pct_change", 100 * (C.safe_div(F.col("last_mean"), F.col("first_mean")) - 1))


def growth_decomposition(growth: DataFrame, keys: Sequence[str] = ("office",), reference: str = "cif_usd") -> DataFrame:
    """Log growth per component, its % form, and its share of the reference component's log growth."""
    keys = list(keys)
    g = F.when((F.col("first_mean") > 0) & (F.col("last_mean") > 0), F.log(F.col("last_mean") / F.col("first_mean")))
    with_g = growth.withColumn("log_growth", g)
    ref = with_g.filter(F.col("component") == reference).select(*keys, F.col("log_growth").alias("_g_ref"))
    return (keyed_join(with_g, ref, keys, "left")
            .select(*keys, "component", "log_growth", (100 * (F.exp("log_growth") - 1)).alias("growth_pct"),
                    (100 * C.safe_div(F.col("log_growth"), F.col("_g_ref"))).alias("share_pct")))
