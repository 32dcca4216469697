"""Typing and cleaning raw customs declarations.

The raw table holds every field as delivered text. Cleaning is one narrow
projection (no shuffle) plus an anti-join against the small set of
(package, month) pairs, which removes a package that re-delivers a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.session import broadcast_if_small, materialize

# Delivered column names and the names used in the trusted table.
CODE_COLUMNS = {
    "adua": "office",
    "paisgen": "origin",
    "paispro": "shipped_from",
    "paiscom": "purchase_country",
    "deptodes": "department",
    "viatrans": "transport_mode",
    "naban": "tariff_code",
    "coda": "unit",
}
NUMBER_COLUMNS = {
    "pbk": "gross_kg",
    "pnk": "net_kg",
    "vafodo": "fob_usd",
    "flete": "freight_usd",
    "seguros": "insurance_usd",
    "vacid": "cif_usd",
}
TRUSTED_COLUMNS = [
    "archive", "member", "line_no", "month", "office", "origin", "shipped_from",
    "purchase_country", "department", "transport_mode", "tariff_code", "chapter",
    "unit", "regime", "gross_kg", "net_kg", "fob_usd", "freight_usd", "insurance_usd", "cif_usd",
]
TARIFF_WIDTH = 10
# From this delivery year on, numbers use a decimal comma and dot thousands.
COMMA_DECIMAL_FROM_YEAR = 2021


def trusted_projection(decimal_comma: Column) -> list[Column]:
    """The typed columns of a trusted declaration, from delivered text columns."""
    tariff = C.zero_fill(C.clean_code("naban"), TARIFF_WIDTH)
    out = [
        F.col("archive"), F.col("member"), F.col("line_no").cast("bigint").alias("line_no"),
        C.month_from_yymm("fech").alias("month"),
    ]
    for raw, name in CODE_COLUMNS.items():
        if raw == "naban":
            out += [tariff.alias("tariff_code"), F.substring(tariff, 1, 2).alias("chapter")]
        else:
            out.append(C.clean_code(raw).alias(name))
    out.append(F.col("regimen").alias("regime"))
    for raw, name in NUMBER_COLUMNS.items():
        out.append(C.parse_number(raw, decimal_comma).alias(name))
    return out


def redelivered_files(files: DataFrame) -> DataFrame:
    """(archive, month_no) pairs of '_b' packages whose original package has that month.

    ``files`` holds one row per delivered (archive, month_no); it is small (at
    most twelve rows per package), so it is broadcast.
    """
    originals = files.filter(~C.is_redelivery("archive")).select(
        F.col("archive").alias("_base"), F.col("month_no").alias("_base_month"))
    seconds = files.filter(C.is_redelivery("archive")).withColumn("_base", C.base_archive("archive"))
    return (seconds.join(F.broadcast(originals),
                         (seconds["_base"] == originals["_base"]) & (seconds["month_no"] == originals["_base_month"]),
                         "left_semi")
            .select("archive", "month_no"))


def typed_records(raw: DataFrame, decimal_comma: str) -> DataFrame:
    """The columns of ``trusted_projection``, made in steps, for tables that are written whole.

    Each step uses the columns of the one before more than once, so Spark keeps
    the steps apart and compiles each into a function of its own, which is much
    faster than one projection. A filter on the result would be slower, as it
    repeats the steps for every mention of a column.
    """
    numbers = {raw_name: F.col(raw_name) for raw_name in NUMBER_COLUMNS}
    codes = {raw_name: F.col(raw_name) for raw_name in CODE_COLUMNS}
    rest = [F.col("archive"), F.col("member"), F.col("line_no"), F.col("regimen")]
    comma = F.col(decimal_comma)
    texts = raw.select(*rest, comma, C.month_from_yymm("fech").alias("month"), *[C.clean_text(c).alias(c) for c in (*codes, *numbers)])
    cleaned = texts.select(*rest, comma, "month", *[F.when(C.is_code(t), t).alias(c) for c, t in codes.items()],
                           *[F.when(comma, C.decimal_point(t)).otherwise(t).alias(c) for c, t in numbers.items()])
    parsed = cleaned.select(*rest, "month", *[c for c in codes if c != "naban"], C.zero_fill("naban", TARIFF_WIDTH).alias("naban"),
                            *[C.decimal_number(t).alias(c) for c, t in numbers.items()])
    names = {"regimen": "regime", "naban": "tariff_code", **CODE_COLUMNS}
    return (parsed.select("archive", "member", F.col("line_no").cast("bigint").alias("line_no"), "month",
                          *[F.col(c).alias(name) for c, name in names.items()], F.substring("naban", 1, 2).alias("chapter"),
                          *[F.when(C.is_value(v), v).alias(NUMBER_COLUMNS[c]) for c, v in numbers.items()])
            .select(*TRUSTED_COLUMNS))


def second_deliveries(raw: DataFrame) -> DataFrame:
    """Files (archive, member) of a '_b' package for a month that its original package has.

    The delivery month is read from the file path once per distinct file, not
    once per row: a filter on the month would be moved below the first grouping
    and tested on every record, so the month is looked at within the second.
    One grouping of the distinct files by package and month finds those to
    drop; a group holds a few files.
    """
    second, month = C.is_redelivery("archive"), C.member_month("member")
    groups = (raw.select("archive", "member").distinct()
              .groupBy(F.when(second, C.base_archive("archive")).otherwise(F.col("archive")).alias("_base"), month.alias("month_no"))
              .agg(F.bool_or(~second & month.isNotNull()).alias("_original"), F.collect_list(F.struct("archive", "member")).alias("_files"))
              .filter("_original"))
    return groups.select(F.explode("_files").alias("_f")).select("_f.*").filter(second)


def drop_redeliveries(raw: DataFrame) -> DataFrame:
    """Remove rows of a '_b' package that re-delivers a month its original package has.

    The list of their files is stored, so that its size is known before the join
    and records needn't be shuffled by file.
    """
    return raw.join(broadcast_if_small(materialize(second_deliveries(raw))), ["archive", "member"], "left_anti")


def comma_dialect() -> Column:
    """True for rows of packages delivered in a decimal-comma year."""
    return F.coalesce(C.delivery_year("archive") >= COMMA_DECIMAL_FROM_YEAR, F.lit(False))


def _complete(raw: DataFrame) -> DataFrame:
    for name in list(CODE_COLUMNS) + list(NUMBER_COLUMNS) + ["regimen", "fech"]:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    return raw


def harmonize_declarations(raw: DataFrame) -> DataFrame:
    """Trusted declarations: typed codes, numbers and reference month; re-deliveries dropped.

    Numbers follow the dialect of the delivery year in the package name: a
    decimal point up to 2020, a decimal comma (dots are thousands marks) after.
    Repeated rows are kept; audits count them.
    """
    kept = drop_redeliveries(_complete(raw)).withColumn("_comma", comma_dialect())
    return kept.select(*trusted_projection(F.col("_comma")))


def harmonize_whole(raw: DataFrame) -> DataFrame:
    """The rows of ``harmonize_declarations``, faster where all of them are written, slower where they are filtered."""
    return typed_records(drop_redeliveries(_complete(raw)).withColumn("_comma", comma_dialect()), "_comma")


def harmonize_with_source(raw: DataFrame) -> DataFrame:
    """Trusted declarations plus the delivered number text and the row's dialect flag.

    Audits of parse failures need the text each typed value came from.
    """
    kept = drop_redeliveries(_complete(raw)).withColumn("_comma", comma_dialect())
    comma = F.col("_comma")
    return kept.select(*trusted_projection(comma), *[F.col(c).alias(f"src_{c}") for c in NUMBER_COLUMNS],
                       comma.alias("decimal_comma"))


def office_key(c: str | Column = "office") -> Column:
    """Office code as grouped in series: trimmed, without leading zeros."""
    return C.strip_zeros(c)


def has_code(column: str, code: str) -> Column:
    """Whether a code matches ``code`` once both are trimmed and stripped of leading zeros."""
    return C.strip_zeros(column) == C.strip_zeros(F.lit(code))


def filter_by_code(df: DataFrame, column: str, code: str) -> DataFrame:
    return df.filter(has_code(column, code))


def write_trusted_declarations(trusted: DataFrame, path: str) -> str:
    """Publish trusted declarations partitioned by reference year.

    The table is replaced whole by a new version, so a rerun after a stop
    neither duplicates nor loses packages.
    """
    from harborcast.sources.sinks import publish_table

    return publish_table(trusted.withColumn("year", F.year("month")), path, partition_by=["year"])


# The trusted declarations restated in SQL (DuckDB dialect) over a view named
# ``declarations``: the same cleaning rules, used to check the Spark job. The
# parts are reused by other restatements: the re-delivery filter, and the
# typing of any relation with the delivered text columns and a ``comma`` flag.
# Month number named by a delivery file path, in SQL (accent-folded, any case; first month in calendar order).
MEMBER_MONTH_SQL = r"""CASE
      WHEN contains(lower(strip_accents(member)), 'enero') THEN 1
      WHEN contains(lower(strip_accents(member)), 'febrero') THEN 2
      WHEN contains(lower(strip_accents(member)), 'marzo') THEN 3
      WHEN contains(lower(strip_accents(member)), 'abril') THEN 4
      WHEN contains(lower(strip_accents(member)), 'mayo') THEN 5
      WHEN contains(lower(strip_accents(member)), 'junio') THEN 6
      WHEN contains(lower(strip_accents(member)), 'julio') THEN 7
      WHEN contains(lower(strip_accents(member)), 'agosto') THEN 8
      WHEN contains(lower(strip_accents(member)), 'septiembre') THEN 9
      WHEN contains(lower(strip_accents(member)), 'octubre') THEN 10
      WHEN contains(lower(strip_accents(member)), 'noviembre') THEN 11
      WHEN contains(lower(strip_accents(member)), 'diciembre') THEN 12
    END"""

DELIVERED_FILES_SQL = r"""raw AS (
  SELECT *,
    coalesce(TRY_CAST(regexp_extract(archive, '(?i)impo_([0-9]{4})', 1) AS INTEGER) >= 2021, false) AS comma,
    {member_month} AS month_no
  FROM declarations
),
files AS (SELECT DISTINCT archive, month_no FROM raw),
dropped AS (
  SELECT s.archive, s.month_no
  FROM files s JOIN files o
    ON o.archive = regexp_replace(s.archive, '_b\.zip$', '.zip') AND o.month_no = s.month_no
  WHERE ends_with(s.archive, '_b.zip') AND NOT ends_with(o.archive, '_b.zip')
),
kept AS (
  SELECT r.* FROM raw r
  WHERE NOT EXISTS (SELECT 1 FROM dropped d WHERE d.archive = r.archive AND d.month_no = r.month_no)
)
""".replace("{member_month}", MEMBER_MONTH_SQL)

TYPED_DECLARATIONS_SQL = r"""texts AS (
  SELECT archive, member, line_no, regimen, comma,
    CASE WHEN length(replace(trim(fech), '"', '')) < 4 THEN lpad(replace(trim(fech), '"', ''), 4, '0')
         ELSE replace(trim(fech), '"', '') END AS f,
    nullif(replace(trim(adua), '"', ''), '') AS adua, nullif(replace(trim(paisgen), '"', ''), '') AS paisgen,
    nullif(replace(trim(paispro), '"', ''), '') AS paispro, nullif(replace(trim(paiscom), '"', ''), '') AS paiscom,
    nullif(replace(trim(deptodes), '"', ''), '') AS deptodes,
    nullif(replace(trim(viatrans), '"', ''), '') AS viatrans,
    nullif(replace(trim(naban), '"', ''), '') AS naban, nullif(replace(trim(coda), '"', ''), '') AS coda,
    replace(trim(pbk), '"', '') AS pbk, replace(trim(pnk), '"', '') AS pnk, replace(trim(vafodo), '"', '') AS vafodo,
    replace(trim(flete), '"', '') AS flete, replace(trim(seguros), '"', '') AS seguros,
    replace(trim(vacid), '"', '') AS vacid,
    trim(pbk) AS raw_pbk, trim(pnk) AS raw_pnk, trim(vafodo) AS raw_vafodo, trim(flete) AS raw_flete,
    trim(seguros) AS raw_seguros, trim(vacid) AS raw_vacid
  FROM {source}
),
typed AS (
  SELECT archive, member, line_no, comma, pbk, pnk, vafodo, flete, seguros, vacid, raw_pbk, raw_pnk, raw_vafodo,
    raw_flete, raw_seguros, raw_vacid,
    CASE WHEN regexp_full_match(f, '[0-9]{4}') AND TRY_CAST(substr(f, 3, 2) AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(2000 + coalesce(TRY_CAST(substr(f, 1, 2) AS INTEGER), 0),
                        greatest(1, least(12, coalesce(TRY_CAST(substr(f, 3, 2) AS INTEGER), 1))), 1) END AS month,
    CASE WHEN starts_with(adua, '1.797') THEN NULL ELSE adua END AS office,
    CASE WHEN starts_with(paisgen, '1.797') THEN NULL ELSE paisgen END AS origin,
    CASE WHEN starts_with(paispro, '1.797') THEN NULL ELSE paispro END AS shipped_from,
    CASE WHEN starts_with(paiscom, '1.797') THEN NULL ELSE paiscom END AS purchase_country,
    CASE WHEN starts_with(deptodes, '1.797') THEN NULL ELSE deptodes END AS department,
    CASE WHEN starts_with(viatrans, '1.797') THEN NULL ELSE viatrans END AS transport_mode,
    CASE WHEN starts_with(naban, '1.797') THEN NULL
         WHEN length(naban) < 10 THEN lpad(naban, 10, '0') ELSE naban END AS tariff_code,
    CASE WHEN starts_with(coda, '1.797') THEN NULL ELSE coda END AS unit,
    regimen AS regime,
    TRY_CAST(CASE WHEN comma THEN replace(replace(pbk, '.', ''), ',', '.') ELSE pbk END AS DOUBLE) AS gross_kg,
    TRY_CAST(CASE WHEN comma THEN replace(replace(pnk, '.', ''), ',', '.') ELSE pnk END AS DOUBLE) AS net_kg,
    TRY_CAST(CASE WHEN comma THEN replace(replace(vafodo, '.', ''), ',', '.') ELSE vafodo END AS DOUBLE) AS fob_usd,
    TRY_CAST(CASE WHEN comma THEN replace(replace(flete, '.', ''), ',', '.') ELSE flete END AS DOUBLE)
      AS freight_usd,
    TRY_CAST(CASE WHEN comma THEN replace(replace(seguros, '.', ''), ',', '.') ELSE seguros END AS DOUBLE)
      AS insurance_usd,
    TRY_CAST(CASE WHEN comma THEN replace(replace(vacid, '.', ''), ',', '.') ELSE vacid END AS DOUBLE) AS cif_usd
  FROM texts
)
"""

TRUSTED_COLUMNS_SQL = r"""SELECT archive, member, line_no, month, office, origin, shipped_from, purchase_country, department,
  transport_mode, tariff_code, substr(tariff_code, 1, 2) AS chapter, unit, regime,
  CASE WHEN isnan(gross_kg) OR abs(gross_kg) >= 1e300 THEN NULL ELSE gross_kg END AS gross_kg,
  CASE WHEN isnan(net_kg) OR abs(net_kg) >= 1e300 THEN NULL ELSE net_kg END AS net_kg,
  CASE WHEN isnan(fob_usd) OR abs(fob_usd) >= 1e300 THEN NULL ELSE fob_usd END AS fob_usd,
  CASE WHEN isnan(freight_usd) OR abs(freight_usd) >= 1e300 THEN NULL ELSE freight_usd END AS freight_usd,
  CASE WHEN isnan(insurance_usd) OR abs(insurance_usd) >= 1e300 THEN NULL ELSE insurance_usd END AS insurance_usd,
  CASE WHEN isnan(cif_usd) OR abs(cif_usd) >= 1e300 THEN NULL ELSE cif_usd END AS cif_usd
FROM typed
"""

TRUSTED_DECLARATIONS_SQL = ("WITH " + DELIVERED_FILES_SQL.strip() + ",\n"
                            + TYPED_DECLARATIONS_SQL.replace("{source}", "kept").strip() + "\n"
                            + TRUSTED_COLUMNS_SQL)

# Office code as grouped in series, in SQL: trimmed, leading zeros removed, '0' when nothing is left.
OFFICE_KEY_SQL = "CASE WHEN office IS NULL THEN NULL WHEN regexp_replace(trim(office), '^0+', '') = '' THEN '0' " \
                 "ELSE regexp_replace(trim(office), '^0+', '') END"
