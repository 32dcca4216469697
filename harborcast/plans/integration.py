"""Queries joining customs, port and context series by month, and the official totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import integrate as integ
from harborcast.plans import customs, port
from harborcast.sources import context as ctx
from harborcast.sources import official as off
from harborcast.sources.tables import read_table

INTEGRATED_COLUMNS = [
    "month", "cif_usd", "fob_usd", "net_kg", "gross_kg", "n_records", "unit_value", "imports", "exports",
    "transshipment", "total", "foreign_trade", "exchange_rate", "oni_anomaly", "enso_phase",
]


def exchange_rate_monthly(spark: SparkSession, folder: str, rule: str = "end_of_month") -> DataFrame:
    return ctx.monthly_exchange_rate(read_table(spark, folder, "exchange_rates"), rule)


def climate(spark: SparkSession, folder: str) -> DataFrame:
    return ctx.climate_monthly(read_table(spark, folder, "climate_index"))


def main_office_series(spark: SparkSession, folder: str) -> DataFrame:
    return customs.office_panel(spark, folder).filter(F.col("office") == customs.MAIN_OFFICE)


def integrated_view(spark: SparkSession, folder: str) -> DataFrame:
    """The main office's customs series joined 1:1 with the main zone's port series, plus context."""
    c = main_office_series(spark, folder).drop("office")
    p = port.zone_series(spark, folder).drop("zone")
    return integ.integrate_monthly(c, p, [exchange_rate_monthly(spark, folder), climate(spark, folder)]).select(
        *INTEGRATED_COLUMNS)


def resample_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return ctx.resample_monthly(read_table(spark, folder, "exchange_rates"))


def integrate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return integrated_view(spark, folder)


def link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return integ.link_coverage(main_office_series(spark, folder), port.zone_series(spark, folder))


def official_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    return off.merge_latest_vintage(read_table(spark, folder, "official_totals"))


def revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    return off.revision_diff(read_table(spark, folder, "official_totals"))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    official = official_totals_merge(spark, folder).withColumn("office", customs.decl.office_key("office"))
    return integ.reconcile_totals(customs.office_panel(spark, folder), official, keys=["office"])


def event_overlay(spark: SparkSession, folder: str) -> DataFrame:
    return integ.event_overlay(integrated_view(spark, folder), read_table(spark, folder, "event_catalog"))


def availability_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return integ.availability_calendar(read_table(spark, folder, "release_specs"), integrated_view(spark, folder))


def unavailable_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: how many target months, and which first and last, lack a published lagged value."""
    return integ.unavailable_summary(availability_calendar(spark, folder))


def exogenous_lags(spark: SparkSession, folder: str) -> DataFrame:
    panel = customs.office_panel(spark, folder).select("office", "month", "cif_usd")
    return integ.exogenous_lags(panel, exchange_rate_monthly(spark, folder), "exchange_rate", keys=["office"]).select(
        "office", "month", "cif_usd", "exchange_rate_lag_1", "exchange_rate_lag_2", "exchange_rate_lag_3")


def rebase_index(spark: SparkSession, folder: str) -> DataFrame:
    return integ.rebase_index(integrated_view(spark, folder), ["cif_usd", "total"], ["customs_index", "port_index"])


def cross_domain_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Median of port import tonnes x 1000 / customs net kg over months both report."""
    return integ.median_ratio(integrated_view(spark, folder), "imports", "net_kg", 1000.0)


def concentration_index(spark: SparkSession, folder: str) -> DataFrame:
    """HHI of the main office's value by origin, chapter and department, and of zone tonnage by operator."""
    from harborcast.operators import composition as comp

    valued = customs.office_records(spark, folder).filter(F.col("cif_usd").isNotNull())
    customs_hhi = comp.concentration_index(valued, ["origin", "chapter", "department"], "cif_usd")
    port_hhi = comp.concentration_index(port.zone_movements(spark, folder), ["operator"], "value")
    return customs_hhi.unionByName(port_hhi)


# SQL restatement (DuckDB) for the official-totals and context queries.
RESAMPLE_MONTHLY_SQL = """
WITH daily AS (
  SELECT rate_date, arg_max_null(rate_cop_usd, published_at) AS rate FROM exchange_rates GROUP BY rate_date
),
m AS (
  SELECT date_trunc('month', rate_date)::DATE AS month,
    arg_max(rate, rate_date) FILTER (WHERE rate IS NOT NULL) AS end_of_month, avg(rate) AS mean
  FROM daily GROUP BY 1
)
SELECT month, 'end_of_month' AS rule, end_of_month AS rate FROM m
UNION ALL SELECT month, 'mean', mean FROM m
"""

OFFICIAL_TOTALS_MERGE_SQL = """
WITH latest AS (
  SELECT adua AS office, month, max(vintage) AS vintage FROM official_totals GROUP BY ALL
),
cur AS (SELECT o.* FROM official_totals o JOIN latest l ON o.adua = l.office AND o.month = l.month
        AND o.vintage = l.vintage),
rev AS (
  SELECT c.adua AS office, c.month, bool_or(
    (o.cif_usd IS DISTINCT FROM c.cif_usd) OR (o.fob_usd IS DISTINCT FROM c.fob_usd)
    OR (o.net_kg IS DISTINCT FROM c.net_kg) OR (o.records IS DISTINCT FROM c.records)) AS revised
  FROM cur c JOIN official_totals o ON o.adua = c.adua AND o.month = c.month AND o.vintage < c.vintage
  GROUP BY ALL
)
SELECT c.adua AS office, c.month, c.vintage, c.cif_usd, c.fob_usd, c.net_kg, c.records,
  coalesce(r.revised, false) AS revised
FROM cur c LEFT JOIN rev r ON r.office = c.adua AND r.month = c.month
"""

REVISION_DIFF_SQL = """
WITH b AS (SELECT min(vintage) AS first_v, max(vintage) AS last_v FROM official_totals),
long AS (
  SELECT adua AS office, month, vintage, 'cif_usd' AS variable, cif_usd AS v FROM official_totals
  UNION ALL SELECT adua, month, vintage, 'fob_usd', fob_usd FROM official_totals
  UNION ALL SELECT adua, month, vintage, 'net_kg', net_kg FROM official_totals
  UNION ALL SELECT adua, month, vintage, 'records', CAST(records AS DOUBLE) FROM official_totals
),
old AS (SELECT office, month, variable, v AS old_value FROM long WHERE vintage = (SELECT first_v FROM b)),
new AS (SELECT office, month, variable, v AS new_value FROM long WHERE vintage = (SELECT last_v FROM b))
SELECT coalesce(old.office, new.office) AS office, coalesce(old.month, new.month) AS month,
  coalesce(old.variable, new.variable) AS variable, old_value, new_value, new_value - old_value AS difference,
  100 * (new_value - old_value) / nullif(old_value, 0) AS pct,
  coalesce(abs(new_value - old_value) > 0, false) AS revised
FROM old FULL JOIN new ON old.office = new.office AND old.month = new.month AND old.variable = new.variable
"""

INTEGRATE_MONTHLY_SQL = f"""
WITH c AS (SELECT * FROM ({customs.MONTHLY_SERIES_SQL}) WHERE office = '{customs.MAIN_OFFICE}'),
p AS (SELECT * FROM ({port.FLOW_TOTALS_SQL}) WHERE zone = '{port.MAIN_ZONE}'),
r AS (SELECT month, rate AS exchange_rate FROM ({RESAMPLE_MONTHLY_SQL}) WHERE rule = 'end_of_month')
SELECT c.month, c.cif_usd, c.fob_usd, c.net_kg, c.gross_kg, c.n_records, c.unit_value, p.imports, p.exports,
  p.transshipment, p.total, p.foreign_trade, r.exchange_rate, k.oni_anomaly, k.enso_phase
FROM c JOIN p ON c.month = p.month LEFT JOIN r ON r.month = c.month
LEFT JOIN climate_index k ON date_trunc('month', k.month)::DATE = c.month
"""

LINK_COVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT month FROM ({customs.MONTHLY_SERIES_SQL}) WHERE office = '{customs.MAIN_OFFICE}'),
p AS (SELECT DISTINCT month FROM ({port.FLOW_TOTALS_SQL}) WHERE zone = '{port.MAIN_ZONE}'),
common AS (SELECT month FROM c INTERSECT SELECT month FROM p)
SELECT (SELECT count(*) FROM c) AS n_customs, (SELECT count(*) FROM p) AS n_port,
  (SELECT count(*) FROM common) AS n_common,
  (SELECT count(*) FROM c) - (SELECT count(*) FROM common) AS only_customs,
  (SELECT count(*) FROM p) - (SELECT count(*) FROM common) AS only_port,
  coalesce(round_even(100.0 * (SELECT count(*) FROM common) / nullif((SELECT count(*) FROM c), 0), 2), 0)
    AS pct_customs_linked,
  coalesce(round_even(100.0 * (SELECT count(*) FROM common) / nullif((SELECT count(*) FROM p), 0), 2), 0)
    AS pct_port_linked,
  (SELECT min(month) FROM common) AS first_common, (SELECT max(month) FROM common) AS last_common
"""

RECONCILE_TOTALS_SQL = f"""
WITH own AS (SELECT office, month, cif_usd FROM ({customs.MONTHLY_SERIES_SQL})),
off AS (SELECT CASE WHEN regexp_replace(trim(office), '^0+', '') = '' THEN '0'
                    ELSE regexp_replace(trim(office), '^0+', '') END AS office, month, cif_usd
        FROM ({OFFICIAL_TOTALS_MERGE_SQL}))
SELECT own.office, own.month, own.cif_usd AS own, off.cif_usd AS official, own.cif_usd - off.cif_usd AS difference,
  (own.cif_usd - off.cif_usd) / nullif(off.cif_usd, 0) AS relative,
  coalesce(abs((own.cif_usd - off.cif_usd) / nullif(off.cif_usd, 0)) <= 0.005, false) AS within
FROM own JOIN off ON own.office = off.office AND own.month = off.month
WHERE own.cif_usd IS NOT NULL AND off.cif_usd IS NOT NULL
"""

CROSS_DOMAIN_RATIO_SQL = f"""
WITH v AS ({INTEGRATE_MONTHLY_SQL}),
r AS (SELECT imports * 1000 / net_kg AS ratio FROM v
      WHERE imports IS NOT NULL AND net_kg IS NOT NULL AND net_kg <> 0)
SELECT count(*) AS n_months, quantile_cont(ratio, 0.5) AS median_ratio FROM r
"""

_MONTH_TEXT = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-(0[1-9]|1[0-2])') " \
              "THEN CAST(trim({c}) || '-01' AS DATE) END"

EVENT_OVERLAY_SQL = f"""
WITH v AS ({INTEGRATE_MONTHLY_SQL}),
m AS (SELECT DISTINCT month FROM v),
e AS (SELECT event, domain, {_MONTH_TEXT.format(c="start_month")} AS s, {_MONTH_TEXT.format(c="end_month")} AS f
      FROM event_catalog)
SELECT m.month, e.event, e.domain FROM m LEFT JOIN e ON m.month >= e.s AND m.month <= e.f
"""

AVAILABILITY_CALENDAR_SQL = f"""
WITH v AS ({INTEGRATE_MONTHLY_SQL}),
t AS (SELECT DISTINCT month AS target_month FROM v),
g AS (SELECT s.variable, t.target_month, CAST(t.target_month - to_months(s.lag_months) AS DATE) AS reference_month,
        s.delay_days FROM t CROSS JOIN release_specs s)
SELECT variable, target_month, reference_month, CAST(last_day(reference_month) + delay_days AS DATE) AS publication_date,
  CAST(last_day(reference_month) + delay_days AS DATE) < target_month AS available
FROM g
"""

FORECAST_ELIGIBILITY_SQL = f"""
WITH c AS (SELECT * FROM ({customs.MONTHLY_SERIES_SQL}) WHERE office = '{customs.MAIN_OFFICE}'),
p AS (SELECT * FROM ({port.CATEGORY_SERIES_SQL}) WHERE zone = '{port.MAIN_ZONE}'),
r AS (SELECT month, rate FROM ({RESAMPLE_MONTHLY_SQL}) WHERE rule = 'end_of_month'),
long AS (
  SELECT 'import_cif_usd' AS indicator, month, cif_usd AS value FROM c
  UNION ALL SELECT 'import_net_kg', month, net_kg FROM c
  UNION ALL SELECT 'port_total_tonnes', month, total FROM p
  UNION ALL SELECT 'port_container_tonnes', month, container_total FROM p
  UNION ALL SELECT 'exchange_rate', month, rate FROM r
  UNION ALL SELECT 'oni_anomaly', date_trunc('month', month)::DATE, oni_anomaly FROM climate_index
),
s AS (SELECT indicator, count(DISTINCT month) FILTER (WHERE value IS NOT NULL) AS n_obs,
        min(month) FILTER (WHERE value IS NOT NULL) AS first_month,
        max(month) FILTER (WHERE value IS NOT NULL) AS last_month FROM long GROUP BY indicator)
SELECT s.indicator, s.n_obs, s.first_month, s.last_month,
  coalesce(s.n_obs = date_diff('month', s.first_month, s.last_month) + 1, false) AS continuous, r.delay_days,
  s.n_obs >= 36 AND coalesce(s.n_obs = date_diff('month', s.first_month, s.last_month) + 1, false) AS eligible
FROM s LEFT JOIN release_specs r ON r.variable = s.indicator
"""

CONCENTRATION_INDEX_SQL = f"""
WITH trusted AS ({customs.decl.TRUSTED_DECLARATIONS_SQL}),
o AS (SELECT * FROM trusted WHERE office IS NOT NULL AND ({customs.decl.OFFICE_KEY_SQL}) = '{customs.MAIN_OFFICE}'
      AND cif_usd IS NOT NULL),
z AS (SELECT *, imports + exports + transshipment AS value FROM ({port.MOVEMENT_LOAD_SQL})
      WHERE zone = '{port.MAIN_ZONE}'),
sums AS (
  SELECT 'origin' AS dimension, origin AS category, sum(cif_usd) AS s FROM o WHERE origin IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'chapter', chapter, sum(cif_usd) FROM o WHERE chapter IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'department', department, sum(cif_usd) FROM o WHERE department IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'operator', operator, sum(value) FROM z WHERE operator IS NOT NULL GROUP BY ALL
),
h AS (SELECT dimension, count(*) AS n_categories,
        CASE WHEN sum(s) > 0 THEN 10000 * sum(s * s) / (sum(s) * sum(s)) END AS hhi FROM sums GROUP BY dimension)
SELECT dimension, n_categories, hhi,
  CASE WHEN hhi IS NULL THEN 'no_data' WHEN hhi < 1500 THEN 'low' WHEN hhi <= 2500 THEN 'moderate'
       ELSE 'high' END AS class
FROM h
"""

REBASE_INDEX_SQL = f"""
WITH v AS (SELECT * FROM ({INTEGRATE_MONTHLY_SQL}) WHERE cif_usd IS NOT NULL AND total IS NOT NULL)
SELECT month, 100 * cif_usd / nullif(first_value(cif_usd) OVER w, 0) AS customs_index,
  100 * total / nullif(first_value(total) OVER w, 0) AS port_index
FROM v WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EXOGENOUS_LAGS_SQL = f"""
WITH panel AS ({customs.MONTHLY_SERIES_SQL}),
r AS (SELECT month, rate FROM ({RESAMPLE_MONTHLY_SQL}) WHERE rule = 'end_of_month'),
j AS (SELECT p.office, p.month, p.cif_usd, r.rate FROM panel p LEFT JOIN r ON r.month = p.month)
SELECT office, month, cif_usd, lag(rate, 1) OVER w AS exchange_rate_lag_1, lag(rate, 2) OVER w AS exchange_rate_lag_2,
  lag(rate, 3) OVER w AS exchange_rate_lag_3
FROM j WINDOW w AS (PARTITION BY office ORDER BY month)
"""

UNAVAILABLE_INDICATORS_SQL = f"""
WITH c AS ({AVAILABILITY_CALENDAR_SQL})
SELECT variable, count(*) AS n_unavailable, min(target_month) AS first_month, max(target_month) AS last_month
FROM c WHERE NOT available GROUP BY variable
"""
