"""Reports over the office panel: summaries, distributions and time-series diagnostics.

The panel holds one row per office and month, so every window here is
bounded by the months a series spans. Record-level reports (distribution
profiles, top-record shares, histograms) aggregate the trusted declarations
with map-side partial aggregation and distributed order statistics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import composition as comp
from harborcast.operators import decomposition
from harborcast.operators import diagnostics as diag
from harborcast.operators import summaries as summ
from harborcast.plans import customs, integration

OFFICE = ["office"]
SUMMARY_MEASURES = ("cif_usd", "net_kg", "n_records", "unit_value")
EXTREME_MEASURES = ("cif_usd", "net_kg", "unit_value")
GROWTH_COMPONENTS = ("cif_usd", "net_kg", "unit_value")
# Dates at which the office series are split for the sub-period comparison.
SUBPERIOD_CUTS = (date(2016, 1, 1), date(2020, 3, 1), date(2022, 1, 1))
CONTEXT_VARIABLES = ("total", "exchange_rate", "oni_anomaly")


def panel(spark: SparkSession, folder: str) -> DataFrame:
    return customs.monthly_series(spark, folder)


def office_values(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null CIF values of every trusted declaration with its normalised office."""
    t = customs.with_office_key(customs.trusted(spark, folder))
    return t.select("office", "cif_usd").filter(F.col("cif_usd").isNotNull())


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = panel(spark, folder).withColumn("n_records", F.col("n_records").cast("double"))
    return summ.series_summary(p, SUMMARY_MEASURES, OFFICE)


def distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summ.distribution_profile(office_values(spark, folder), "cif_usd", OFFICE, exact=True)


def approx_distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summ.distribution_profile(office_values(spark, folder), "cif_usd", OFFICE, exact=False)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summ.value_histogram(customs.office_records(spark, folder), "cif_usd", bins=30)


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    return summ.seasonal_index(panel(spark, folder), "cif_usd", OFFICE)


def subperiod_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return summ.subperiod_comparison(panel(spark, folder), "cif_usd", SUBPERIOD_CUTS, OFFICE)


def top_record_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return summ.top_record_concentration(office_values(spark, folder), "cif_usd", OFFICE)


def largest_moves(spark: SparkSession, folder: str) -> DataFrame:
    return summ.largest_moves(panel(spark, folder), "cif_usd", OFFICE, top=8)


def endpoint_growth(spark: SparkSession, folder: str) -> DataFrame:
    return comp.endpoint_growth(panel(spark, folder), GROWTH_COMPONENTS, OFFICE).select(
        "office", "component", "first_mean", "last_mean", "pct_change")


def growth_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return comp.growth_decomposition(endpoint_growth(spark, folder), OFFICE)


def trailing_mean(spark: SparkSession, folder: str) -> DataFrame:
    return diag.trailing_mean(panel(spark, folder), "cif_usd", OFFICE).select("office", "month", "cif_usd", "mean_12")


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return diag.lag_features(panel(spark, folder), "cif_usd", OFFICE).select(
        "office", "month", "cif_usd", "lag_1", "lag_2", "lag_3", "lag_6", "lag_12")


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return diag.rolling_features(panel(spark, folder), "cif_usd", OFFICE).select(
        "office", "month", "mean_3", "sd_3", "mean_6", "sd_6", "mean_12", "sd_12")


def stationarize(spark: SparkSession, folder: str) -> DataFrame:
    return diag.stationarize(panel(spark, folder), "cif_usd", OFFICE).select("office", "month", "method", "change")


def robust_zscore(spark: SparkSession, folder: str) -> DataFrame:
    p = panel(spark, folder).select("office", "month", "cif_usd")
    return diag.robust_zscore(p, "cif_usd", OFFICE).select("office", "month", "cif_usd", "z")


def extreme_months(spark: SparkSession, folder: str) -> DataFrame:
    return diag.extreme_months(panel(spark, folder), EXTREME_MEASURES, OFFICE)


def extreme_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return diag.extreme_cooccurrence(extreme_months(spark, folder), EXTREME_MEASURES, OFFICE)


def heteroscedasticity(spark: SparkSession, folder: str) -> DataFrame:
    return diag.heteroscedasticity(panel(spark, folder), "cif_usd", OFFICE)


def classical_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return diag.classical_decomposition(panel(spark, folder), "cif_usd", OFFICE)


def stl_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Robust seasonal-trend decomposition of each office's monthly value."""
    return decomposition.stl_decomposition(panel(spark, folder), "cif_usd", OFFICE)


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return diag.autocorrelation(panel(spark, folder), "cif_usd", OFFICE, max_lag=24)


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return diag.partial_autocorrelation(panel(spark, folder), "cif_usd", OFFICE, max_lag=24)


def change_points(spark: SparkSession, folder: str) -> DataFrame:
    return diag.change_points(panel(spark, folder), "cif_usd", OFFICE, minimum=12)


def cross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    view = integration.integrated_view(spark, folder)
    return diag.cross_correlation(view, "cif_usd", CONTEXT_VARIABLES, max_lag=12)


def best_usable_lag(spark: SparkSession, folder: str) -> DataFrame:
    return diag.best_usable_lag(cross_correlation(spark, folder))


def extreme_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    ext = extreme_months(spark, folder).filter(
        (F.col("office") == customs.MAIN_OFFICE) & (F.col("measure") == "cif_usd"))
    valued = customs.office_records(spark, folder).filter(F.col("cif_usd").isNotNull())
    return summ.extreme_crosstab(valued, ext, "origin", "chapter", "cif_usd", top=10)


# SQL restatement (DuckDB) for the series reports, over views named like the stored tables.
_PANEL = f"panel AS ({customs.MONTHLY_SERIES_SQL})"

LAG_FEATURES_SQL = f"""
WITH {_PANEL}
SELECT office, month, cif_usd,
  lag(cif_usd, 1) OVER w AS lag_1, lag(cif_usd, 2) OVER w AS lag_2, lag(cif_usd, 3) OVER w AS lag_3,
  lag(cif_usd, 6) OVER w AS lag_6, lag(cif_usd, 12) OVER w AS lag_12
FROM panel WINDOW w AS (PARTITION BY office ORDER BY month)
"""

TRAILING_MEAN_SQL = f"""
WITH {_PANEL}
SELECT office, month, cif_usd,
  CASE WHEN count(cif_usd) OVER w = 12 THEN avg(cif_usd) OVER w END AS mean_12
FROM panel WINDOW w AS (PARTITION BY office ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

SEASONAL_INDEX_SQL = f"""
WITH {_PANEL},
per AS (SELECT office, CAST(month(month) AS INTEGER) AS month_number, count(*) AS n, avg(cif_usd) AS mean,
          sum(cif_usd) AS s FROM panel WHERE cif_usd IS NOT NULL GROUP BY ALL)
SELECT office, month_number, n, mean,
  round_even(100 * mean / nullif(sum(s) OVER (PARTITION BY office) / sum(n) OVER (PARTITION BY office), 0), 4)
    AS index
FROM per
"""

LARGEST_MOVES_SQL = f"""
WITH {_PANEL},
moves AS (
  SELECT office, month, cif_usd,
    100 * (cif_usd - lag(cif_usd) OVER (PARTITION BY office ORDER BY month))
      / nullif(lag(cif_usd) OVER (PARTITION BY office ORDER BY month), 0) AS change_pct
  FROM panel
)
SELECT office, CAST(row_number() OVER (PARTITION BY office ORDER BY abs(change_pct) DESC, month) AS INTEGER) AS rank,
  month, cif_usd, change_pct
FROM moves WHERE change_pct IS NOT NULL QUALIFY rank <= 8
"""

ROBUST_ZSCORE_SQL = f"""
WITH {_PANEL},
med AS (SELECT office, quantile_cont(cif_usd, 0.5) AS m FROM panel GROUP BY office),
mad AS (SELECT p.office, quantile_cont(abs(p.cif_usd - med.m), 0.5) AS mad
        FROM panel p JOIN med USING (office) GROUP BY p.office)
SELECT p.office, p.month, p.cif_usd,
  CASE WHEN p.cif_usd IS NULL THEN NULL WHEN mad.mad IS NULL OR mad.mad = 0 THEN 0.0
       ELSE 0.6745 * (p.cif_usd - med.m) / mad.mad END AS z
FROM panel p JOIN med USING (office) JOIN mad USING (office)
"""

DISTRIBUTION_PROFILE_SQL = f"""
WITH trusted AS ({customs.decl.TRUSTED_DECLARATIONS_SQL}),
v AS (SELECT {customs.decl.OFFICE_KEY_SQL} AS office, cif_usd FROM trusted WHERE cif_usd IS NOT NULL)
SELECT office, count(*) AS n, avg(cif_usd) AS mean, stddev_samp(cif_usd) AS sd,
  CASE WHEN count(*) >= 3 AND var_pop(cif_usd) > 0 THEN skewness(cif_usd) END AS skewness,
  CASE WHEN count(*) >= 4 AND var_pop(cif_usd) > 0 THEN kurtosis(cif_usd) END AS kurtosis,
  min(cif_usd) AS min_value, max(cif_usd) AS max_value,
  quantile_cont(cif_usd, 0.01) AS p01, quantile_cont(cif_usd, 0.05) AS p05, quantile_cont(cif_usd, 0.25) AS p25,
  quantile_cont(cif_usd, 0.50) AS p50, quantile_cont(cif_usd, 0.75) AS p75, quantile_cont(cif_usd, 0.95) AS p95,
  quantile_cont(cif_usd, 0.99) AS p99
FROM v GROUP BY office
"""

SERIES_SUMMARY_SQL = f"""
WITH {_PANEL},
long AS (
  SELECT office, month, 'cif_usd' AS measure, cif_usd AS value FROM panel
  UNION ALL SELECT office, month, 'net_kg', net_kg FROM panel
  UNION ALL SELECT office, month, 'n_records', CAST(n_records AS DOUBLE) FROM panel
  UNION ALL SELECT office, month, 'unit_value', unit_value FROM panel
)
SELECT office, measure, count(*) AS n, min(month) AS first_month, max(month) AS last_month, avg(value) AS mean,
  quantile_cont(value, 0.5) AS median, stddev_samp(value) AS sd,
  stddev_samp(value) / nullif(avg(value), 0) AS cv, min(value) AS min_value, max(value) AS max_value,
  CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skewness,
  CASE WHEN count(*) >= 4 AND var_pop(value) > 0 THEN kurtosis(value) END AS kurtosis,
  arg_min(month, struct_pack(v := -value, m := month)) AS peak_month
FROM long WHERE value IS NOT NULL GROUP BY office, measure
"""

ROLLING_FEATURES_SQL = f"""
WITH {_PANEL}
SELECT office, month,
  CASE WHEN count(cif_usd) OVER w3 = 3 THEN avg(cif_usd) OVER w3 END AS mean_3,
  CASE WHEN count(cif_usd) OVER w3 = 3 THEN stddev_samp(cif_usd) OVER w3 END AS sd_3,
  CASE WHEN count(cif_usd) OVER w6 = 6 THEN avg(cif_usd) OVER w6 END AS mean_6,
  CASE WHEN count(cif_usd) OVER w6 = 6 THEN stddev_samp(cif_usd) OVER w6 END AS sd_6,
  CASE WHEN count(cif_usd) OVER w12 = 12 THEN avg(cif_usd) OVER w12 END AS mean_12,
  CASE WHEN count(cif_usd) OVER w12 = 12 THEN stddev_samp(cif_usd) OVER w12 END AS sd_12
FROM panel WINDOW
  w3 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w6 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
  w12 AS (PARTITION BY office ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

STATIONARIZE_SQL = f"""
WITH {_PANEL},
m AS (SELECT *, CASE WHEN coalesce(min(cif_usd) OVER (PARTITION BY office) > 0, true) THEN 'log_diff' ELSE 'diff' END
        AS method, lag(cif_usd) OVER (PARTITION BY office ORDER BY month) AS prev FROM panel)
SELECT office, month, method,
  CASE WHEN method = 'log_diff' THEN ln(CASE WHEN cif_usd > 0 THEN cif_usd END) - ln(CASE WHEN prev > 0 THEN prev END)
       ELSE cif_usd - prev END AS change
FROM m
"""

CALENDAR_FEATURES_SQL = f"""
WITH {_PANEL}
SELECT office, month, CAST(month(month) AS INTEGER) AS month_number, CAST(quarter(month) AS INTEGER) AS quarter,
  CAST(year(month) AS INTEGER) AS year, CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
  row_number() OVER (PARTITION BY office ORDER BY month) - 1 AS trend,
  sin(2 * pi() * month(month) / 12) AS month_sin, cos(2 * pi() * month(month) / 12) AS month_cos
FROM panel
"""

_GROWTH = f"""{_PANEL},
r AS (SELECT *, row_number() OVER (PARTITION BY office ORDER BY month) AS pos, count(*) OVER (PARTITION BY office) AS n
      FROM panel),
long AS (
  SELECT office, pos, n, 'cif_usd' AS component, cif_usd AS v FROM r
  UNION ALL SELECT office, pos, n, 'net_kg', net_kg FROM r
  UNION ALL SELECT office, pos, n, 'unit_value', unit_value FROM r
),
g AS (SELECT office, component, avg(v) FILTER (WHERE pos <= 12) AS first_mean, avg(v) FILTER (WHERE pos > n - 12)
        AS last_mean FROM long GROUP BY ALL)"""

ENDPOINT_GROWTH_SQL = f"""
WITH {_GROWTH}
SELECT office, component, first_mean, last_mean, 100 * (last_mean / nullif(first_mean, 0) - 1) AS pct_change FROM g
"""

GROWTH_DECOMPOSITION_SQL = f"""
WITH {_GROWTH},
l AS (SELECT office, component,
        CASE WHEN first_mean > 0 AND last_mean > 0 THEN ln(last_mean / first_mean) END AS log_growth FROM g)
SELECT office, component, log_growth, 100 * (exp(log_growth) - 1) AS growth_pct,
  100 * log_growth / nullif(max(CASE WHEN component = 'cif_usd' THEN log_growth END) OVER (PARTITION BY office), 0)
    AS share_pct
FROM l
"""

SUBPERIOD_COMPARISON_SQL = f"""
WITH {_PANEL},
v AS (SELECT office, month, cif_usd, min(month) OVER (PARTITION BY office) AS f, max(month) OVER (PARTITION BY office) AS l
      FROM panel WHERE cif_usd IS NOT NULL),
s AS (SELECT office, month, cif_usd,
        len(list_filter([DATE '2016-01-01', DATE '2020-03-01', DATE '2022-01-01'],
                        lambda c: c > f AND c < l AND c <= month)) AS seg FROM v),
per AS (SELECT office, seg, min(month) AS start_month, max(month) AS end_month, count(*) AS n, avg(cif_usd) AS mean,
          quantile_cont(cif_usd, 0.5) AS median, stddev_samp(cif_usd) AS sd FROM s GROUP BY ALL)
SELECT office, CAST(dense_rank() OVER (PARTITION BY office ORDER BY seg) AS INTEGER) AS segment, start_month, end_month,
  n, mean, median, sd, sd / nullif(mean, 0) AS cv,
  100 * (median - lag(median) OVER (PARTITION BY office ORDER BY seg))
    / nullif(lag(median) OVER (PARTITION BY office ORDER BY seg), 0) AS median_change_pct
FROM per
"""

CLASSICAL_DECOMPOSITION_SQL = f"""
WITH {_PANEL},
k AS (SELECT office, month, cif_usd AS value, row_number() OVER (PARTITION BY office ORDER BY month) - 1 AS i
      FROM panel WHERE cif_usd IS NOT NULL),
t AS (SELECT *, CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS trend FROM k
      WINDOW w AS (PARTITION BY office ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)),
s AS (SELECT *, avg(value - trend) OVER (PARTITION BY office, i % 12) AS seasonal FROM t)
SELECT office, month, value, trend, seasonal, value - trend - seasonal AS residual FROM s
"""

CHANGE_POINTS_SQL = f"""
WITH {_PANEL},
k AS (SELECT office, month, cif_usd AS v, row_number() OVER (PARTITION BY office ORDER BY month) - 1 AS k,
        count(*) OVER (PARTITION BY office) AS n FROM panel WHERE cif_usd IS NOT NULL),
m AS (SELECT *,
        avg(v) OVER (PARTITION BY office ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_before,
        var_samp(v) OVER (PARTITION BY office ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vb,
        avg(v) OVER (PARTITION BY office ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean_after,
        var_samp(v) OVER (PARTITION BY office ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS va
      FROM k),
t AS (SELECT *, CASE WHEN sqrt(vb / k + va / (n - k)) > 0
                     THEN abs(mean_after - mean_before) / sqrt(vb / k + va / (n - k)) ELSE 0.0 END AS t
      FROM m WHERE k >= 12 AND k <= n - 13)
SELECT office, month AS split_month, mean_before, mean_after,
  100 * (mean_after - mean_before) / nullif(mean_before, 0) AS change_pct, t,
  CAST(row_number() OVER (PARTITION BY office ORDER BY t DESC, k) AS INTEGER) AS rank
FROM t
"""

EXTREME_MONTHS_SQL = f"""
WITH {_PANEL},
long AS (
  SELECT office, month, 'cif_usd' AS measure, cif_usd AS value FROM panel WHERE cif_usd IS NOT NULL
  UNION ALL SELECT office, month, 'net_kg', net_kg FROM panel WHERE net_kg IS NOT NULL
  UNION ALL SELECT office, month, 'unit_value', unit_value FROM panel WHERE unit_value IS NOT NULL
),
q AS (SELECT office, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        quantile_cont(value, 0.5) AS med FROM long GROUP BY ALL),
d AS (SELECT l.office, l.measure, quantile_cont(abs(l.value - q.med), 0.5) AS mad
      FROM long l JOIN q ON q.office IS NOT DISTINCT FROM l.office AND q.measure = l.measure GROUP BY ALL),
z AS (
  SELECT l.office, l.measure, l.month, l.value,
    CASE WHEN d.mad IS NULL OR d.mad = 0 THEN 0.0 ELSE 0.6745 * (l.value - q.med) / d.mad END AS z,
    l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1) AS outside_fences
  FROM long l JOIN q ON q.office IS NOT DISTINCT FROM l.office AND q.measure = l.measure
  JOIN d ON d.office IS NOT DISTINCT FROM l.office AND d.measure = l.measure
)
SELECT office, measure, month, value, z, outside_fences, 'pending_review' AS status FROM z
WHERE outside_fences OR abs(z) > 3.5
"""

EXTREME_COOCCURRENCE_SQL = f"""
WITH e AS ({EXTREME_MONTHS_SQL})
SELECT office, month, bool_or(measure = 'cif_usd') AS cif_usd_extreme, bool_or(measure = 'net_kg') AS net_kg_extreme,
  bool_or(measure = 'unit_value') AS unit_value_extreme,
  CAST(bool_or(measure = 'cif_usd')::INT + bool_or(measure = 'net_kg')::INT + bool_or(measure = 'unit_value')::INT
       AS INTEGER) AS n_measures,
  CASE WHEN bool_or(measure = 'cif_usd')::INT + bool_or(measure = 'net_kg')::INT
            + bool_or(measure = 'unit_value')::INT > 1 THEN 'joint' ELSE 'isolated' END AS kind
FROM e GROUP BY office, month
"""

AUTOCORRELATION_SQL = f"""
WITH {_PANEL},
x AS (SELECT office, cif_usd AS v, row_number() OVER (PARTITION BY office ORDER BY month) AS t FROM panel
      WHERE cif_usd IS NOT NULL),
n AS (SELECT office, count(*) AS n FROM x GROUP BY office),
lags AS (SELECT CAST(unnest(range(0, 25)) AS INTEGER) AS lag),
pairs AS (SELECT a.office, l.lag, a.v AS y, b.v AS z FROM x a CROSS JOIN lags l
          JOIN x b ON b.office IS NOT DISTINCT FROM a.office AND b.t = a.t - l.lag),
r AS (SELECT office, lag, CASE WHEN count(*) >= 2 AND var_pop(y) > 0 AND var_pop(z) > 0 THEN corr(y, z) END AS r
      FROM pairs GROUP BY ALL),
g AS (SELECT n.office, l.lag, n.n FROM n CROSS JOIN lags l)
SELECT g.office, g.lag, g.n, CASE WHEN g.lag = 0 THEN 1.0 ELSE r.r END AS r, 1.96 / sqrt(g.n) AS band,
  coalesce(abs(CASE WHEN g.lag = 0 THEN 1.0 ELSE r.r END) > 1.96 / sqrt(g.n), false) AS significant
FROM g LEFT JOIN r ON r.office IS NOT DISTINCT FROM g.office AND r.lag = g.lag
"""

HETEROSCEDASTICITY_SQL = f"""
WITH {_PANEL},
w AS (SELECT office,
        CASE WHEN count(cif_usd) OVER f = 12 THEN avg(cif_usd) OVER f END AS m,
        CASE WHEN count(cif_usd) OVER f = 12 THEN stddev_samp(cif_usd) OVER f END AS s
      FROM panel WINDOW f AS (PARTITION BY office ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
a AS (SELECT office, count(m) AS n_windows,
        CASE WHEN count(m) >= 2 AND var_pop(m) > 0 AND var_pop(s) > 0 THEN corr(m, s) END AS r0,
        bool_and(m > 0 AND s > 0) FILTER (WHERE m IS NOT NULL) AS pos,
        regr_slope(ln(CASE WHEN s > 0 THEN s END), ln(CASE WHEN m > 0 THEN m END)) AS slope0
      FROM w GROUP BY office),
b AS (SELECT office, n_windows, CASE WHEN n_windows > 2 THEN r0 END AS r,
        CASE WHEN n_windows > 2 AND coalesce(pos, false) THEN slope0 END AS slope FROM a)
SELECT office, n_windows, r, slope,
  CASE WHEN r IS NULL THEN 'insufficient' WHEN r > 0.5 AND (slope IS NULL OR slope > 0.5) THEN 'proportional'
       WHEN r < 0.2 THEN 'additive' ELSE 'mixed' END AS verdict
FROM b
"""

VALUE_HISTOGRAM_SQL = f"""
WITH trusted AS ({customs.decl.TRUSTED_DECLARATIONS_SQL}),
v AS (SELECT cif_usd AS x FROM trusted WHERE office IS NOT NULL AND ({customs.decl.OFFICE_KEY_SQL}) = '{customs.MAIN_OFFICE}'
      AND cif_usd IS NOT NULL),
r AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
b AS (SELECT CASE WHEN r.mx = r.mn THEN 1
                  ELSE least(CAST(floor((x - r.mn) / ((r.mx - r.mn) / 30)) AS BIGINT) + 1, 30) END AS bin
      FROM v CROSS JOIN r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, r.mn + (g.bin - 1) * ((r.mx - r.mn) / 30) AS lower,
  r.mn + g.bin * ((r.mx - r.mn) / 30) AS upper, coalesce(c.n, 0) AS count
FROM (SELECT unnest(range(1, 31)) AS bin) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""

TOP_RECORD_CONCENTRATION_SQL = f"""
WITH trusted AS ({customs.decl.TRUSTED_DECLARATIONS_SQL}),
v AS (SELECT {customs.decl.OFFICE_KEY_SQL} AS office, cif_usd AS x FROM trusted WHERE cif_usd IS NOT NULL),
r AS (SELECT office, x, row_number() OVER (PARTITION BY office ORDER BY x DESC) AS rk,
        count(*) OVER (PARTITION BY office) AS n FROM v),
cuts AS (SELECT unnest([0.001, 0.01, 0.05, 0.10]::DOUBLE[]) AS cut)
SELECT r.office, c.cut, any_value(r.n) AS n, CAST(greatest(1, ceil(any_value(r.n) * c.cut)) AS BIGINT) AS k,
  100 * sum(r.x) FILTER (WHERE r.rk <= greatest(1, ceil(r.n * c.cut))) / nullif(sum(r.x), 0) AS share_pct
FROM r CROSS JOIN cuts c GROUP BY r.office, c.cut
"""

CROSS_CORRELATION_SQL = f"""
WITH v AS ({integration.INTEGRATE_MONTHLY_SQL}),
t AS (SELECT *, row_number() OVER (ORDER BY month) AS i FROM v),
long AS (
  SELECT i, 'total' AS variable, cif_usd AS y, total AS x FROM t
  UNION ALL SELECT i, 'exchange_rate', cif_usd, exchange_rate FROM t
  UNION ALL SELECT i, 'oni_anomaly', cif_usd, oni_anomaly FROM t
),
modes AS (SELECT unnest(['stationary', 'difference', 'level']) AS mode),
lg AS (SELECT l.*, m.mode, lag(y) OVER w AS py, lag(x) OVER w AS px,
         coalesce(min(y) OVER p > 0, true) AS ypos, coalesce(min(x) OVER p > 0, true) AS xpos
       FROM long l CROSS JOIN modes m
       WINDOW w AS (PARTITION BY l.variable, m.mode ORDER BY l.i), p AS (PARTITION BY l.variable, m.mode)),
tr AS (SELECT variable, mode, i,
  CASE WHEN mode = 'level' THEN y WHEN mode = 'difference' OR NOT ypos THEN y - py
       ELSE ln(CASE WHEN y > 0 THEN y END) - ln(CASE WHEN py > 0 THEN py END) END AS yt,
  CASE WHEN mode = 'level' THEN x WHEN mode = 'difference' OR NOT xpos THEN x - px
       ELSE ln(CASE WHEN x > 0 THEN x END) - ln(CASE WHEN px > 0 THEN px END) END AS xt
  FROM lg),
lags AS (SELECT CAST(unnest(range(0, 13)) AS INTEGER) AS lag),
pairs AS (SELECT a.variable, a.mode, k.lag, a.yt, b.xt FROM tr a CROSS JOIN lags k
          JOIN tr b ON b.variable = a.variable AND b.mode = a.mode AND b.i = a.i - k.lag
          WHERE a.yt IS NOT NULL AND b.xt IS NOT NULL),
agg AS (SELECT variable, mode, lag, count(*) AS n,
          CASE WHEN count(*) >= 2 AND var_pop(yt) > 0 AND var_pop(xt) > 0 THEN corr(yt, xt) END AS r
        FROM pairs GROUP BY ALL),
grid AS (SELECT DISTINCT variable, mode FROM tr)
SELECT g.variable, g.mode, k.lag, coalesce(a.n, 0) AS n, a.r,
  CASE WHEN coalesce(a.n, 0) > 0 THEN 1.96 / sqrt(a.n) END AS band,
  CASE WHEN coalesce(a.n, 0) > 2 AND a.r IS NOT NULL THEN abs(a.r) > 1.96 / sqrt(a.n) END AS significant,
  k.lag >= 1 AS usable
FROM grid g CROSS JOIN lags k LEFT JOIN agg a ON a.variable = g.variable AND a.mode = g.mode AND a.lag = k.lag
"""

BEST_USABLE_LAG_SQL = f"""
WITH cc AS ({CROSS_CORRELATION_SQL}),
ok AS (SELECT * FROM cc WHERE usable AND coalesce(significant, false)),
best AS (SELECT variable, mode, arg_min(lag, struct_pack(a := -abs(r), l := lag)) AS lag,
           arg_min(r, struct_pack(a := -abs(r), l := lag)) AS r FROM ok GROUP BY ALL)
SELECT g.variable, g.mode, b.lag IS NOT NULL AS signal, b.lag, b.r
FROM (SELECT DISTINCT variable, mode FROM cc) g LEFT JOIN best b USING (variable, mode)
"""

EXTREME_CROSSTAB_SQL = f"""
WITH e AS (SELECT month FROM ({EXTREME_MONTHS_SQL}) WHERE office = '{customs.MAIN_OFFICE}' AND measure = 'cif_usd'),
trusted AS ({customs.decl.TRUSTED_DECLARATIONS_SQL}),
o AS (SELECT * FROM trusted WHERE office IS NOT NULL AND ({customs.decl.OFFICE_KEY_SQL}) = '{customs.MAIN_OFFICE}'
      AND cif_usd IS NOT NULL AND month IN (SELECT month FROM e)),
ro AS (SELECT origin FROM o GROUP BY origin ORDER BY sum(cif_usd) DESC, origin ASC NULLS LAST LIMIT 10),
co AS (SELECT chapter FROM o GROUP BY chapter ORDER BY sum(cif_usd) DESC, chapter ASC NULLS LAST LIMIT 10),
pairs AS (SELECT origin, chapter, sum(cif_usd) AS value FROM o GROUP BY ALL)
SELECT ro.origin, co.chapter, coalesce(p.value, 0) AS value
FROM ro CROSS JOIN co LEFT JOIN pairs p
  ON p.origin IS NOT DISTINCT FROM ro.origin AND p.chapter IS NOT DISTINCT FROM co.chapter
"""
