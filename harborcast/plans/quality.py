"""Audit queries over the raw, trusted and aggregated layers of both domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import quality as qa
from harborcast.operators import series
from harborcast.plans import customs, integration, port
from harborcast.sources import declarations as decl
from harborcast.session import materialize
from harborcast.sources.tables import TABLES, read_table

# Fixed widths of the delivered code columns.
CODE_WIDTHS = {"adua": 2, "paisgen": 3, "paispro": 3, "paiscom": 3, "deptodes": 2, "naban": 10}
COMPLETENESS_VARIABLES = ["cif_usd", "fob_usd", "net_kg", "gross_kg", "freight_usd", "insurance_usd", "origin",
                          "tariff_code"]
UNKNOWN_CODE_COLUMNS = ["origin", "shipped_from", "purchase_country", "department"]


def analysis_rules():
    """Ordered exclusion rules for the analysis table of one office."""
    return [
        ("no_month", F.col("month").isNull()),
        ("no_value", F.col("cif_usd").isNull()),
        ("non_positive_value", F.col("cif_usd") <= 0),
        ("no_weight", F.col("net_kg").isNull() | (F.col("net_kg") <= 0)),
        ("exact_duplicate", None),
    ]


def exclusion(spark: SparkSession, folder: str):
    return qa.exclusion_ledger(customs.office_records(spark, folder), analysis_rules())


def exclusion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return exclusion(spark, folder)[0]


def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    return exclusion(spark, folder)[1]


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each stage, counted while the last stage's rows are written: declarations are parsed once."""
    seen = Observation()
    dated, of_office = F.col("month").isNotNull(), decl.has_code("office", customs.MAIN_OFFICE)
    trusted = customs.trusted(spark, folder).observe(
        seen, F.count(F.lit(1)).alias("harmonized"), F.count_if(dated).alias("dated"), F.count_if(dated & of_office).alias("office"))
    _, survivors = qa.exclusion_ledger(trusted.filter(of_office), analysis_rules())
    counts = seen.get
    return qa.stage_funnel([("raw", read_table(spark, folder, "declarations")),
                            *[(stage, counts[stage]) for stage in ("harmonized", "dated", "office")],
                            ("analysis", survivors)])


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qa.schema_profile([(t, read_table(spark, folder, t)) for t in TABLES])


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_coverage(customs.with_office_key(customs.trusted(spark, folder)), keys=["office"])


def densify_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return series.densify_calendar(customs.office_panel(spark, folder), keys=["office"])


def duplicate_layers(spark: SparkSession, folder: str):
    """The audited layers; the trusted rows are parsed once and stored, as two layers read them."""
    trusted = materialize(customs.trusted(spark, folder))
    panel = series.monthly_series(customs.with_office_key(trusted), keys=["office"]).select(
        "office", "month", "cif_usd", "fob_usd", "net_kg", "gross_kg", "n_records", "unit_value")
    return [
        ("raw_declarations", read_table(spark, folder, "declarations"), ["archive", "member", "line_no"]),
        ("trusted_declarations", trusted, ["archive", "member", "line_no"]),
        ("movements", port.movement_load(spark, folder), ["zone", "operator", "cargo_type", "month"]),
        ("port_series", port.flow_totals(spark, folder), ["zone", "month"]),
        ("customs_series", panel, ["office", "month"]),
    ]


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_audit(duplicate_layers(spark, folder))


def code_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.code_format_audit(read_table(spark, folder, "declarations"), CODE_WIDTHS)


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = customs.trusted(spark, folder).filter(F.col("month").isNotNull())
    return qa.completeness(t, COMPLETENESS_VARIABLES, by="month").select(
        "month", "variable", "rows", "nulls", "null_pct")


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = decl.harmonize_with_source(read_table(spark, folder, "declarations"))
    variables = {name: f"src_{raw}" for raw, name in decl.NUMBER_COLUMNS.items()}
    order = ["cif_usd", "fob_usd", "net_kg", "gross_kg", "freight_usd", "insurance_usd"]
    return qa.domain_violations(t, {v: variables[v] for v in order}, F.col("decimal_comma"))


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    return qa.unknown_codes(customs.trusted(spark, folder), UNKNOWN_CODE_COLUMNS)


def value_coherence(spark: SparkSession, folder: str) -> DataFrame:
    return qa.value_coherence(customs.with_office_key(customs.trusted(spark, folder)), keys=["office"])


def weight_coherence(spark: SparkSession, folder: str) -> DataFrame:
    return qa.weight_coherence(customs.with_office_key(customs.trusted(spark, folder)), keys=["office"])


def movement_quality(spark: SparkSession, folder: str) -> DataFrame:
    return qa.movement_quality(port.movements(spark, folder), keys=["zone"])


INDICATORS = ("import_cif_usd", "import_net_kg", "port_total_tonnes", "port_container_tonnes", "exchange_rate", "oni_anomaly")


def indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate forecast indicators as one long (indicator, month, value) frame."""
    office = integration.main_office_series(spark, folder)
    zone = port.category_series(spark, folder).filter(F.col("zone") == port.MAIN_ZONE)
    parts = [
        office.select(F.lit("import_cif_usd").alias("indicator"), "month", F.col("cif_usd").alias("value")),
        office.select(F.lit("import_net_kg").alias("indicator"), "month", F.col("net_kg").alias("value")),
        zone.select(F.lit("port_total_tonnes").alias("indicator"), "month", F.col("total").alias("value")),
        zone.select(F.lit("port_container_tonnes").alias("indicator"), "month", F.col("container_total").alias("value")),
        integration.exchange_rate_monthly(spark, folder).select(
            F.lit("exchange_rate").alias("indicator"), "month", F.col("exchange_rate").alias("value")),
        integration.climate(spark, folder).select(
            F.lit("oni_anomaly").alias("indicator"), "month", F.col("oni_anomaly").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return qa.forecast_eligibility(indicator_series(spark, folder), read_table(spark, folder, "release_specs"), INDICATORS)


# SQL restatement (DuckDB) for the trusted-layer audits.
COMPLETENESS_SQL = f"""
WITH trusted AS ({decl.TRUSTED_DECLARATIONS_SQL}),
d AS (SELECT * FROM trusted WHERE month IS NOT NULL)
SELECT month, variable, rows, nulls, 100.0 * nulls / rows AS null_pct FROM (
  SELECT month, count(*) AS rows,
    count(*) - count(cif_usd) AS cif_usd, count(*) - count(fob_usd) AS fob_usd,
    count(*) - count(net_kg) AS net_kg, count(*) - count(gross_kg) AS gross_kg,
    count(*) - count(freight_usd) AS freight_usd, count(*) - count(insurance_usd) AS insurance_usd,
    count(*) - count(origin) AS origin, count(*) - count(tariff_code) AS tariff_code
  FROM d GROUP BY month
) UNPIVOT (nulls FOR variable IN (cif_usd, fob_usd, net_kg, gross_kg, freight_usd, insurance_usd, origin,
                                  tariff_code))
"""

UNKNOWN_CODES_SQL = f"""
WITH trusted AS ({decl.TRUSTED_DECLARATIONS_SQL}),
long AS (
  SELECT 'origin' AS column_name, origin AS v FROM trusted
  UNION ALL SELECT 'shipped_from', shipped_from FROM trusted
  UNION ALL SELECT 'purchase_country', purchase_country FROM trusted
  UNION ALL SELECT 'department', department FROM trusted
)
SELECT column_name, count(*) AS rows,
  count(*) FILTER (WHERE v IS NULL OR trim(v) IN ('', '0', '00', '000', '999', 'ZZ', 'NA')) AS unknown,
  round_even(100.0 * count(*) FILTER (WHERE v IS NULL OR trim(v) IN ('', '0', '00', '000', '999', 'ZZ', 'NA'))
        / count(*), 4) AS unknown_pct
FROM long GROUP BY column_name
"""

_TRUSTED_KEYED = (f"trusted AS ({decl.TRUSTED_DECLARATIONS_SQL}), "
                  f"keyed AS (SELECT * REPLACE ({decl.OFFICE_KEY_SQL} AS office) FROM trusted)")

VALUE_COHERENCE_SQL = f"""
WITH {_TRUSTED_KEYED}
SELECT office, count(*) AS rows,
  count(*) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL) AS n_ratio,
  quantile_cont(cif_usd / fob_usd, 0.01) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL) AS p01,
  quantile_cont(cif_usd / fob_usd, 0.5) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL) AS median,
  quantile_cont(cif_usd / fob_usd, 0.99) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL) AS p99,
  count(*) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL AND cif_usd / fob_usd < 1) AS below_one,
  100.0 * count(*) FILTER (WHERE fob_usd > 0 AND cif_usd IS NOT NULL AND cif_usd / fob_usd < 1) / count(*)
    AS below_one_pct,
  count(*) FILTER (WHERE fob_usd IS NULL OR fob_usd <= 0) AS fob_invalid
FROM keyed GROUP BY office
"""

WEIGHT_COHERENCE_SQL = f"""
WITH {_TRUSTED_KEYED}
SELECT office, count(*) AS rows,
  count(*) FILTER (WHERE net_kg > 0 AND gross_kg IS NOT NULL) AS n_ratio,
  quantile_cont(gross_kg / net_kg, 0.5) FILTER (WHERE net_kg > 0 AND gross_kg IS NOT NULL) AS median_ratio,
  count(*) FILTER (WHERE gross_kg < net_kg) AS gross_below_net,
  100.0 * count(*) FILTER (WHERE gross_kg < net_kg) / count(*) AS gross_below_net_pct,
  count(*) FILTER (WHERE net_kg = 0) AS zero_net,
  coalesce(bool_or(gross_kg / net_kg > 100 OR gross_kg / net_kg < 0.01)
           FILTER (WHERE net_kg > 0 AND gross_kg IS NOT NULL), false) AS mixed_units
FROM keyed GROUP BY office
"""

MONTHLY_COVERAGE_SQL = f"""
WITH {_TRUSTED_KEYED},
counts AS (SELECT office, month, count(*) AS n FROM keyed WHERE month IS NOT NULL GROUP BY ALL),
span AS (SELECT office, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
         FROM counts GROUP BY office)
SELECT s.office, s.month, coalesce(c.n, 0) > 0 AS observed, coalesce(c.n, 0) AS n_records
FROM span s LEFT JOIN counts c ON c.office IS NOT DISTINCT FROM s.office AND c.month = s.month
"""

MOVEMENT_QUALITY_SQL = f"""
WITH moves AS ({port.MOVEMENT_LOAD_SQL}),
long AS (
  SELECT zone, 'imports' AS flow, imports AS v FROM moves
  UNION ALL SELECT zone, 'exports', exports FROM moves
  UNION ALL SELECT zone, 'transshipment', transshipment FROM moves
),
types AS (SELECT zone, month, count(DISTINCT cargo_type) AS k FROM moves GROUP BY ALL),
z AS (SELECT zone, count(*) FILTER (WHERE k < 5) AS months_short, min(k) AS min_types, max(k) AS max_types
      FROM types GROUP BY zone)
SELECT l.zone, l.flow, count(*) AS rows, count(*) FILTER (WHERE v < 0) AS negatives,
  count(*) FILTER (WHERE v = 0) AS zeros, min(v) AS min_value, max(v) AS max_value,
  any_value(z.months_short) AS months_short, any_value(z.min_types) AS min_types, any_value(z.max_types) AS max_types
FROM long l JOIN z USING (zone) GROUP BY l.zone, l.flow
"""

DENSIFY_CALENDAR_SQL = f"""
WITH panel AS ({customs.MONTHLY_SERIES_SQL}),
cal AS (SELECT office, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM panel GROUP BY office)
SELECT c.office, c.month, p.cif_usd, p.net_kg, p.n_records, p.cif_usd IS NULL AS missing
FROM cal c LEFT JOIN panel p ON p.office IS NOT DISTINCT FROM c.office AND p.month = c.month
"""

_LEDGER = f"""
trusted AS ({decl.TRUSTED_DECLARATIONS_SQL}),
office_rows AS (SELECT * FROM trusted WHERE office IS NOT NULL AND ({decl.OFFICE_KEY_SQL}) = '{customs.MAIN_OFFICE}'),
tagged AS (SELECT *, CASE WHEN month IS NULL THEN 1 WHEN cif_usd IS NULL THEN 2 WHEN cif_usd <= 0 THEN 3
                          WHEN net_kg IS NULL OR net_kg <= 0 THEN 4 END AS _r FROM office_rows),
passed AS (SELECT * EXCLUDE (_r) FROM tagged WHERE _r IS NULL),
removed AS (
  SELECT _r AS rule_order, count(*) AS removed FROM tagged WHERE _r IS NOT NULL GROUP BY _r
  UNION ALL SELECT 5, (SELECT count(*) FROM passed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passed))
),
spec AS (SELECT * FROM (VALUES (1, 'no_month'), (2, 'no_value'), (3, 'non_positive_value'), (4, 'no_weight'),
                               (5, 'exact_duplicate')) t(rule_order, rule)),
ledger AS (
  SELECT CAST(s.rule_order AS INTEGER) AS rule_order, s.rule, coalesce(r.removed, 0) AS removed,
    (SELECT count(*) FROM office_rows) - coalesce(sum(coalesce(r.removed, 0)) OVER (
      ORDER BY s.rule_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_in
  FROM spec s LEFT JOIN removed r USING (rule_order)
)"""

EXCLUSION_LEDGER_SQL = f"""
WITH {_LEDGER}
SELECT rule_order, rule, rows_in, removed, rows_in - removed AS rows_out,
  round_even(100.0 * removed / nullif(rows_in, 0), 4) AS pct_removed
FROM ledger
"""

STAGE_FUNNEL_SQL = f"""
WITH {_LEDGER},
stages AS (
  SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM declarations) AS rows
  UNION ALL SELECT 2, 'harmonized', (SELECT count(*) FROM trusted)
  UNION ALL SELECT 3, 'dated', (SELECT count(*) FROM trusted WHERE month IS NOT NULL)
  UNION ALL SELECT 4, 'office', (SELECT count(*) FROM office_rows WHERE month IS NOT NULL)
  UNION ALL SELECT 5, 'analysis', (SELECT rows_in - removed FROM ledger WHERE rule_order = 5)
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, rows,
  lag(rows) OVER (ORDER BY stage_order) - rows AS loss,
  round_even(100.0 * (lag(rows) OVER (ORDER BY stage_order) - rows)
             / nullif(lag(rows) OVER (ORDER BY stage_order), 0), 4) AS loss_pct
FROM stages
"""

DUPLICATE_AUDIT_SQL = f"""
WITH trusted AS ({decl.TRUSTED_DECLARATIONS_SQL}),
moves AS ({port.MOVEMENT_LOAD_SQL}),
flows AS ({port.FLOW_TOTALS_SQL}),
panel AS ({customs.MONTHLY_SERIES_SQL}),
layers AS (
  SELECT 'raw_declarations' AS layer, (SELECT count(*) FROM declarations) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM declarations)) AS d,
    (SELECT count(*) FROM (SELECT DISTINCT archive, member, line_no FROM declarations)) AS k
  UNION ALL SELECT 'trusted_declarations', (SELECT count(*) FROM trusted),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM trusted)),
    (SELECT count(*) FROM (SELECT DISTINCT archive, member, line_no FROM trusted))
  UNION ALL SELECT 'movements', (SELECT count(*) FROM moves), (SELECT count(*) FROM (SELECT DISTINCT * FROM moves)),
    (SELECT count(*) FROM (SELECT DISTINCT zone, operator, cargo_type, month FROM moves))
  UNION ALL SELECT 'port_series', (SELECT count(*) FROM flows), (SELECT count(*) FROM (SELECT DISTINCT * FROM flows)),
    (SELECT count(*) FROM (SELECT DISTINCT zone, month FROM flows))
  UNION ALL SELECT 'customs_series', (SELECT count(*) FROM panel),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM panel)), (SELECT count(*) FROM (SELECT DISTINCT office, month FROM panel))
)
SELECT layer, rows, rows - d AS exact_surplus, rows - k AS key_surplus,
  CASE WHEN rows > 0 THEN round_even(100.0 * (rows - k) / rows, 6) ELSE 0.0 END AS key_pct
FROM layers
"""

CODE_FORMAT_AUDIT_SQL = """
WITH widths AS (SELECT * FROM (VALUES ('adua', 2), ('paisgen', 3), ('paispro', 3), ('paiscom', 3), ('deptodes', 2),
                                      ('naban', 10)) t(column_name, expected_length)),
lens AS (
  SELECT 'adua' AS column_name, coalesce(length(adua), 0) AS len FROM declarations
  UNION ALL SELECT 'paisgen', coalesce(length(paisgen), 0) FROM declarations
  UNION ALL SELECT 'paispro', coalesce(length(paispro), 0) FROM declarations
  UNION ALL SELECT 'paiscom', coalesce(length(paiscom), 0) FROM declarations
  UNION ALL SELECT 'deptodes', coalesce(length(deptodes), 0) FROM declarations
  UNION ALL SELECT 'naban', coalesce(length(naban), 0) FROM declarations
),
freq AS (SELECT column_name, len, count(*) AS n FROM lens GROUP BY ALL),
modal AS (SELECT column_name, arg_min(len, struct_pack(a := -n, b := len)) AS modal_length FROM freq GROUP BY ALL),
types AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'declarations')
SELECT w.column_name, CAST(w.expected_length AS INTEGER) AS expected_length, t.data_type IS NOT NULL AS present,
  CAST(m.modal_length AS INTEGER) AS modal_length,
  (SELECT sum(n) FROM freq f WHERE f.column_name = w.column_name AND f.len <> w.expected_length)::BIGINT
    AS wrong_length,
  coalesce(t.data_type <> 'VARCHAR', false) AS zero_loss_risk
FROM widths w LEFT JOIN modal m USING (column_name) LEFT JOIN types t USING (column_name)
"""

DOMAIN_VIOLATIONS_SQL = ("WITH " + decl.DELIVERED_FILES_SQL.strip() + ",\n"
                         + decl.TYPED_DECLARATIONS_SQL.replace("{source}", "kept").strip() + ",\n" + r"""
long AS (
  SELECT 'cif_usd' AS variable, cif_usd AS x, raw_vacid AS raw, vacid AS txt, comma FROM typed
  UNION ALL SELECT 'fob_usd', fob_usd, raw_vafodo, vafodo, comma FROM typed
  UNION ALL SELECT 'net_kg', net_kg, raw_pnk, pnk, comma FROM typed
  UNION ALL SELECT 'gross_kg', gross_kg, raw_pbk, pbk, comma FROM typed
  UNION ALL SELECT 'freight_usd', freight_usd, raw_flete, flete, comma FROM typed
  UNION ALL SELECT 'insurance_usd', insurance_usd, raw_seguros, seguros, comma FROM typed
),
v AS (SELECT variable, CASE WHEN isnan(x) OR abs(x) >= 1e300 THEN NULL ELSE x END AS v,
        raw IS NOT NULL AND raw <> '' AND TRY_CAST(CASE WHEN comma THEN replace(replace(txt, '.', ''), ',', '.')
                                                      ELSE txt END AS DOUBLE) IS NULL AS bad
      FROM long)
SELECT variable, count(v) AS n_values, count(*) FILTER (WHERE v < 0) AS negatives,
  count(*) FILTER (WHERE v = 0) AS zeros, count(*) FILTER (WHERE v < 0) AS out_of_bounds,
  count(*) FILTER (WHERE bad) AS non_numeric, min(v) AS min_value, max(v) AS max_value
FROM v GROUP BY variable
""")

# Columns of the stored tables, as delivered; used to restate the schema profile in SQL.
STORED_COLUMNS = {
    "declarations": ["archive", "member", "line_no", "fech", "adua", "paisgen", "paispro", "paiscom", "deptodes",
                     "viatrans", "pbk", "pnk", "naban", "vafodo", "flete", "vacid", "seguros", "coda", "regimen"],
    "delivery_lines": ["archive", "member", "line_no", "line"],
    "port_traffic": ["anno_vigencia", "mes_vigencia", "zona_portuaria", "sociedad_portuaria", "tipo_carga",
                     "sum_importacion", "sum_exportacion", "sum_transbordo"],
    "official_totals": ["vintage", "adua", "month", "cif_usd", "fob_usd", "net_kg", "records"],
    "exchange_rates": ["rate_date", "rate_cop_usd", "published_at"],
    "climate_index": ["month", "oni_anomaly", "enso_phase"],
    "event_catalog": ["event", "start_month", "end_month", "domain", "source"],
    "release_specs": ["variable", "frequency", "delay_days", "lag_months", "revisable", "source"],
}

_COLUMN_STATS = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS source, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct FROM {t}"
    for t, cs in STORED_COLUMNS.items() for c in cs)

SCHEMA_PROFILE_SQL = f"""
WITH stats AS (
  {_COLUMN_STATS}
),
types AS (
  SELECT table_name AS source, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
      WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
)
SELECT s.source, s.column_name, t.data_type, s.n_rows, s.n_nulls, s.n_distinct,
  count(DISTINCT t.data_type) OVER (PARTITION BY s.column_name) AS n_types
FROM stats s JOIN types t ON t.source = s.source AND t.column_name = s.column_name
"""
