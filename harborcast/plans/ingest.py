"""File-level jobs: parsing delivered lines, file manifests, table fingerprints and streaming totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborcast.session import scratch_path
from harborcast.sources import declarations as decl
from harborcast.sources import fingerprints
from harborcast.sources import ingest as ing
from harborcast.sources.tables import read_table, table_path
from harborcast.streaming import monthly_totals as mt


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_lines")


def declaration_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ing.ingest_declarations(lines(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return ing.ingest_report(lines(spark, folder))


def member_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.member_manifest(lines(spark, folder))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.table_fingerprint(read_table(spark, folder, "declarations"))


def streaming_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental totals stream over the declarations table to completion and read the sink."""
    work = scratch_path(spark, "monthly-totals")
    query = mt.start_monthly_totals(spark, table_path(folder, "declarations"), f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    return mt.read_monthly_totals(spark, f"{work}/sink").select(
        "office", "month", "cif_usd", "fob_usd", "net_kg", "gross_kg", "n_records", "unit_value")


# SQL restatement (DuckDB) of the raw-line parsing, over a view named ``delivery_lines``.
_RAW_NAMES = ("FECH", "ADUA", "PAISGEN", "PAISPRO", "PAISCOM", "DEPTODES", "VIATRANS", "PBK", "PNK", "NABAN",
              "VAFODO", "FLETE", "VACID", "SEGUROS", "CODA", "REGIMEN")
_FIELD_COLUMNS = ",\n    ".join(
    f"CASE WHEN list_position(names, '{n}') > 0 THEN fields[list_position(names, '{n}')] END AS {n.lower()}"
    for n in _RAW_NAMES)

_PARSED_LINES = r"""
heads AS (
  SELECT archive, member, line,
    CASE WHEN length(line) - length(replace(line, ';', '')) > length(line) - length(replace(line, ',', ''))
         THEN ';' ELSE ',' END AS sep
  FROM delivery_lines WHERE line_no = 1
),
hdr AS (
  SELECT archive, member, sep, {member_month} AS month_no,
    list_transform(string_split(line, sep), lambda h: upper(regexp_replace(
      trim(replace(replace(trim(h), '"', ''), 'ï»¿', '')), '^[^A-Za-z]+', ''))) AS names
  FROM heads
),
hfiles AS (SELECT DISTINCT archive, month_no FROM hdr),
skipped AS (
  SELECT h.archive, h.member FROM hdr h JOIN (
    SELECT s.archive, s.month_no FROM hfiles s JOIN hfiles o
      ON o.archive = regexp_replace(s.archive, '_b\.zip$', '.zip') AND o.month_no = s.month_no
    WHERE ends_with(s.archive, '_b.zip') AND NOT ends_with(o.archive, '_b.zip')) d
  ON d.archive = h.archive AND d.month_no = h.month_no
),
parsed AS (
  SELECT l.archive, l.member, l.line_no, l.line, h.sep, h.names, string_split(l.line, h.sep) AS fields,
    CASE WHEN trim(l.line) = '' THEN 'empty'
         WHEN len(string_split(l.line, h.sep)) <> len(h.names) THEN 'malformed' ELSE 'record' END AS status
  FROM delivery_lines l JOIN hdr h ON h.archive = l.archive AND h.member = l.member
  WHERE l.line_no > 1
),
records AS (
  SELECT archive, member, line_no, sep = ';' AS comma,
    {fields}
  FROM parsed WHERE status = 'record'
)""".replace("{member_month}", decl.MEMBER_MONTH_SQL).replace("{fields}", _FIELD_COLUMNS)

DECLARATION_INGEST_SQL = ("WITH " + _PARSED_LINES.strip() + ",\n"
                          + "kept AS (SELECT r.* FROM records r ANTI JOIN skipped s "
                            "ON s.archive = r.archive AND s.member = r.member),\n"
                          + decl.TYPED_DECLARATIONS_SQL.replace("{source}", "kept").strip() + "\n"
                          + decl.TRUSTED_COLUMNS_SQL)

INGEST_REPORT_SQL = ("WITH " + _PARSED_LINES.strip() + ",\n"
                     + decl.TYPED_DECLARATIONS_SQL.replace("{source}", "records").strip() + ",\n"
                     + "t AS (" + decl.TRUSTED_COLUMNS_SQL + "),\n" + r"""
per AS (SELECT archive, member, count(*) FILTER (WHERE status = 'record') AS n_records,
          count(*) FILTER (WHERE status = 'malformed') AS discarded_lines FROM parsed GROUP BY ALL),
typed_counts AS (SELECT archive, member, count(*) FILTER (WHERE month IS NULL) AS rows_without_month,
                   count(*) FILTER (WHERE cif_usd IS NULL) AS rows_without_cif FROM t GROUP BY ALL)
SELECT h.archive, h.member, h.sep AS separator, CASE WHEN h.sep = ';' THEN 'comma' ELSE 'point' END AS decimal,
  CAST(len(h.names) AS BIGINT) AS n_columns,
  list_filter(['FECH', 'ADUA', 'PAISGEN', 'PAISPRO', 'PAISCOM', 'DEPTODES', 'VIATRANS', 'PBK', 'PNK', 'NABAN',
               'VAFODO', 'FLETE', 'VACID', 'SEGUROS', 'CODA', 'REGIMEN'],
              lambda c: NOT list_contains(h.names, c)) AS missing_columns,
  coalesce(p.n_records, 0) AS n_records, coalesce(p.discarded_lines, 0) AS discarded_lines,
  coalesce(c.rows_without_month, 0) AS rows_without_month, coalesce(c.rows_without_cif, 0) AS rows_without_cif,
  s.archive IS NOT NULL AS skipped
FROM hdr h
LEFT JOIN per p ON p.archive = h.archive AND p.member = h.member
LEFT JOIN typed_counts c ON c.archive = h.archive AND c.member = h.member
LEFT JOIN skipped s ON s.archive = h.archive AND s.member = h.member
""")

MEMBER_MANIFEST_SQL = """
SELECT archive, member, count(*) AS n_lines,
  CAST(strlen(string_agg(line, chr(10) ORDER BY line_no)) AS BIGINT) AS n_bytes,
  sha256(string_agg(line, chr(10) ORDER BY line_no)) AS sha256
FROM delivery_lines GROUP BY archive, member
"""
