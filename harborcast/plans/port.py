"""Port queries: typed movements, the zone panel, its composition and its operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import composition as comp
from harborcast.operators import diagnostics as diag
from harborcast.operators import series
from harborcast.sources import movements as mv
from harborcast.sources.tables import read_table

# The port zone whose series the single-series reports follow.
MAIN_ZONE = "PUERTO ALBORADA"


def movements(spark: SparkSession, folder: str) -> DataFrame:
    return mv.load_movements(read_table(spark, folder, "port_traffic"))


def zone_movements(spark: SparkSession, folder: str, zone: str = MAIN_ZONE) -> DataFrame:
    """Movements of one zone with value = imports + exports + transshipment."""
    return (mv.zone_filter(movements(spark, folder), zone)
            .withColumn("value", F.col("imports") + F.col("exports") + F.col("transshipment")))


def port_panel(spark: SparkSession, folder: str) -> DataFrame:
    return series.flow_totals(movements(spark, folder), keys=["zone"])


def zone_series(spark: SparkSession, folder: str, zone: str = MAIN_ZONE) -> DataFrame:
    return port_panel(spark, folder).filter(F.col("zone") == zone)


def movement_load(spark: SparkSession, folder: str) -> DataFrame:
    return movements(spark, folder).select(*mv.MOVEMENT_COLUMNS)


def zone_movement_extract(spark: SparkSession, folder: str) -> DataFrame:
    return mv.extract_zone_movements(movements(spark, folder), MAIN_ZONE).select(
        "year", "month_number", "cargo_type", "operator", "imports", "exports", "transshipment")


def flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return port_panel(spark, folder).select(
        "zone", "month", "imports", "exports", "transshipment", "total", "foreign_trade")


def category_flow_share(spark: SparkSession, folder: str) -> DataFrame:
    return series.category_flow_share(movements(spark, folder), keys=["zone"]).select(
        "zone", "month", "cargo_type", "imports", "exports", "transshipment", "total", "share_pct")


def category_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.category_series(movements(spark, folder), keys=["zone"])


def port_extreme_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a zone's total or container tonnage was extreme, for review."""
    return diag.extreme_months(category_series(spark, folder), ["total", "container_total"], ["zone"])


def continuity_report(spark: SparkSession, folder: str) -> DataFrame:
    return series.continuity_report(port_panel(spark, folder), keys=["zone"])


def concentration_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return comp.concentration_by_period(zone_movements(spark, folder), "operator", "value", "month")


def like_for_like_concentration(spark: SparkSession, folder: str) -> DataFrame:
    z = zone_movements(spark, folder).withColumn("year", F.year("month"))
    return comp.like_for_like_concentration(z, "operator", "value", "year")


def specialization_profile(spark: SparkSession, folder: str) -> DataFrame:
    return comp.specialization_profile(zone_movements(spark, folder), "operator", "cargo_type", "value")


def activity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    z = zone_movements(spark, folder).withColumn("year", F.year("month"))
    return comp.activity_matrix(z, "operator", "year", "value").select(
        "operator", F.col("year").cast("int").alias("year"), "tonnes")


def reporting_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    return comp.reporting_lifespan(zone_movements(spark, folder), "operator", "value")


# SQL restatement (DuckDB) for the port queries, over a view named ``port_traffic``.
MOVEMENT_LOAD_SQL = """
SELECT upper(trim(zona_portuaria)) AS zone, trim(sociedad_portuaria) AS operator, trim(tipo_carga) AS cargo_type,
  CASE WHEN mes_vigencia BETWEEN 1 AND 12 AND anno_vigencia IS NOT NULL
       THEN make_date(anno_vigencia, greatest(1, least(12, mes_vigencia)), 1) END AS month,
  coalesce(CASE WHEN NOT isnan(TRY_CAST(trim(sum_importacion) AS DOUBLE))
                THEN TRY_CAST(trim(sum_importacion) AS DOUBLE) END, 0) AS imports,
  coalesce(CASE WHEN NOT isnan(TRY_CAST(trim(sum_exportacion) AS DOUBLE))
                THEN TRY_CAST(trim(sum_exportacion) AS DOUBLE) END, 0) AS exports,
  coalesce(CASE WHEN NOT isnan(TRY_CAST(trim(sum_transbordo) AS DOUBLE))
                THEN TRY_CAST(trim(sum_transbordo) AS DOUBLE) END, 0) AS transshipment
FROM port_traffic
"""

_MOVES = f"moves AS ({MOVEMENT_LOAD_SQL})"

FLOW_TOTALS_SQL = f"""
WITH {_MOVES}
SELECT zone, month, sum(imports) AS imports, sum(exports) AS exports, sum(transshipment) AS transshipment,
  sum(imports) + sum(exports) + sum(transshipment) AS total, sum(imports) + sum(exports) AS foreign_trade
FROM moves GROUP BY zone, month
"""

ZONE_MOVEMENT_EXTRACT_SQL = f"""
WITH {_MOVES}
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_number, cargo_type, operator,
  sum(imports) AS imports, sum(exports) AS exports, sum(transshipment) AS transshipment
FROM moves WHERE zone = '{MAIN_ZONE}' GROUP BY ALL
"""

CATEGORY_FLOW_SHARE_SQL = f"""
WITH {_MOVES},
per AS (SELECT zone, month, cargo_type, sum(imports) AS imports, sum(exports) AS exports,
          sum(transshipment) AS transshipment, sum(imports) + sum(exports) + sum(transshipment) AS total
        FROM moves GROUP BY ALL)
SELECT *, 100 * total / nullif(sum(total) OVER (PARTITION BY zone, month), 0) AS share_pct FROM per
"""

CONCENTRATION_BY_PERIOD_SQL = f"""
WITH {_MOVES},
per AS (SELECT month, operator, sum(imports + exports + transshipment) AS s
        FROM moves WHERE zone = '{MAIN_ZONE}' GROUP BY ALL),
h AS (SELECT month, count(*) AS n_operators,
        CASE WHEN sum(s) > 0 THEN 10000 * sum(s * s) / (sum(s) * sum(s)) END AS hhi FROM per GROUP BY month)
SELECT month, n_operators, hhi,
  CASE WHEN hhi IS NULL THEN 'no_data' WHEN hhi < 1500 THEN 'low' WHEN hhi <= 2500 THEN 'moderate'
       ELSE 'high' END AS class
FROM h
"""

_ZONE = f"""{_MOVES},
zone_rows AS (SELECT *, imports + exports + transshipment AS value FROM moves WHERE zone = '{MAIN_ZONE}')"""

SPECIALIZATION_PROFILE_SQL = f"""
WITH {_ZONE},
ops AS (SELECT operator, sum(value) AS total FROM zone_rows GROUP BY operator),
types AS (SELECT unnest(['CONTENEDORES', 'CARBON AL GRANEL', 'GRANEL SOLIDO DIFERENTE DE CARBON', 'GRANEL LIQUIDO',
                         'GENERAL']) AS cargo_type),
pairs AS (SELECT operator, cargo_type, sum(value) AS s FROM zone_rows GROUP BY ALL)
SELECT o.operator, t.cargo_type,
  CASE WHEN o.total = 0 THEN NULL ELSE round_even(100 * coalesce(p.s, 0) / o.total, 1) END AS pct
FROM ops o CROSS JOIN types t LEFT JOIN pairs p ON p.operator = o.operator AND p.cargo_type = t.cargo_type
"""

ACTIVITY_MATRIX_SQL = f"""
WITH {_ZONE},
ops AS (SELECT DISTINCT operator FROM zone_rows),
years AS (SELECT DISTINCT CAST(year(month) AS INTEGER) AS year FROM zone_rows),
per AS (SELECT operator, CAST(year(month) AS INTEGER) AS year, sum(value) AS s FROM zone_rows GROUP BY ALL)
SELECT o.operator, y.year, coalesce(p.s, 0) AS tonnes
FROM ops o CROSS JOIN years y LEFT JOIN per p ON p.operator = o.operator AND p.year = y.year
"""

REPORTING_LIFESPAN_SQL = f"""
WITH {_ZONE},
yearly AS (SELECT operator, year(month) AS year, sum(value) AS s FROM zone_rows GROUP BY ALL),
latest AS (SELECT max(year(month)) AS y FROM zone_rows),
pos AS (SELECT operator, CAST(max(year) AS INTEGER) AS last_positive_year FROM yearly WHERE s > 0 GROUP BY operator)
SELECT z.operator, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS active_months,
  any_value(pos.last_positive_year) AS last_positive_year,
  coalesce(any_value(pos.last_positive_year) < (SELECT y FROM latest), true) AS stopped
FROM zone_rows z LEFT JOIN pos USING (operator) GROUP BY z.operator
"""

LIKE_FOR_LIKE_CONCENTRATION_SQL = f"""
WITH {_ZONE},
per AS (SELECT CAST(year(month) AS INTEGER) AS year, operator, sum(value) AS s FROM zone_rows GROUP BY ALL),
cur AS (SELECT operator FROM per WHERE year = (SELECT max(year) FROM per) AND s > 0)
SELECT year, count(*) AS n_all,
  CASE WHEN sum(s) > 0 THEN 10000 * sum(s * s) / (sum(s) * sum(s)) END AS hhi_all,
  count(*) FILTER (WHERE operator IN (SELECT operator FROM cur)) AS n_kept,
  CASE WHEN sum(s) FILTER (WHERE operator IN (SELECT operator FROM cur)) > 0
       THEN 10000 * sum(s * s) FILTER (WHERE operator IN (SELECT operator FROM cur))
            / (sum(s) FILTER (WHERE operator IN (SELECT operator FROM cur))
               * sum(s) FILTER (WHERE operator IN (SELECT operator FROM cur))) END AS hhi_kept
FROM per GROUP BY year
"""

CATEGORY_SERIES_SQL = f"""
WITH {_MOVES}
SELECT zone, month, sum(imports) AS imports, sum(exports) AS exports, sum(transshipment) AS transshipment,
  sum(imports) + sum(exports) + sum(transshipment) AS total, sum(imports) + sum(exports) AS foreign_trade,
  coalesce(sum(imports) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0) AS container_imports,
  coalesce(sum(exports) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0) AS container_exports,
  coalesce(sum(transshipment) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0) AS container_transshipment,
  coalesce(sum(imports) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0)
    + coalesce(sum(exports) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0)
    + coalesce(sum(transshipment) FILTER (WHERE cargo_type = 'CONTENEDORES'), 0) AS container_total
FROM moves GROUP BY zone, month
"""

CONTINUITY_REPORT_SQL = f"""
WITH ft AS ({FLOW_TOTALS_SQL}),
span AS (SELECT zone, min(month) AS f, max(month) AS l, count(*) AS n FROM ft GROUP BY zone),
cal AS (SELECT zone, unnest(generate_series(f, l, INTERVAL 1 MONTH))::DATE AS month FROM span),
absent AS (SELECT c.zone, c.month FROM cal c ANTI JOIN ft ON ft.zone = c.zone AND ft.month = c.month),
gaps AS (SELECT zone, list(strftime(month, '%Y-%m') ORDER BY month) AS missing FROM absent GROUP BY zone)
SELECT s.zone, date_diff('month', s.f, s.l) + 1 AS expected_months, s.n AS observed_rows,
  coalesce(g.missing, []) AS missing_months, coalesce(len(g.missing), 0) = 0 AS continuous
FROM span s LEFT JOIN gaps g USING (zone)
"""
