"""Customs queries: trusted declarations, the office panel and what explains its changes.

Each query takes a SparkSession and the folder holding the stored tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import composition as comp
from harborcast.operators import series
from harborcast.sources import declarations as decl
from harborcast.sources.tables import read_table

# The office whose series the single-series reports follow.
MAIN_OFFICE = "35"


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    return decl.harmonize_declarations(read_table(spark, folder, "declarations"))


def with_office_key(df: DataFrame) -> DataFrame:
    return df.withColumn("office", decl.office_key("office"))


def office_records(spark: SparkSession, folder: str, office: str = MAIN_OFFICE) -> DataFrame:
    return decl.filter_by_code(trusted(spark, folder), "office", office)


def office_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customs series per office (the office panel)."""
    return series.monthly_series(with_office_key(trusted(spark, folder)), keys=["office"])


def harmonize_declarations(spark: SparkSession, folder: str) -> DataFrame:
    return trusted(spark, folder)


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return office_panel(spark, folder).select(
        "office", "month", "cif_usd", "fob_usd", "net_kg", "gross_kg", "n_records", "unit_value")


def dimension_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of every office by tariff chapter, by country of origin, and by both.

    Records are summed once by both; the coarser levels add those sums up. Origins
    of digits alone are padded to three, so that both spellings are one country.
    """
    digits = F.col("origin").rlike("^[0-9]{1,2}$")
    records = with_office_key(trusted(spark, folder)).withColumn(
        "origin", F.when(digits, F.lpad("origin", 3, "0")).otherwise(F.col("origin")))
    both = series.monthly_series(records, keys=["office", "chapter", "origin"])
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), chapter.alias("chapter"), origin.alias("origin")) for level, chapter, origin in (
        ("chapter", F.col("chapter"), none), ("origin", none, F.col("origin")), ("chapter_origin", F.col("chapter"), F.col("origin")))])
    sums = (both.select("office", "month", F.explode(levels).alias("_l"), *series.CUSTOMS_MEASURES, "n_records")
            .groupBy("_l.level", "office", "_l.chapter", "_l.origin", "month")
            .agg(*[F.sum(c).alias(c) for c in (*series.CUSTOMS_MEASURES, "n_records")]))
    return sums.withColumn("unit_value", F.when(F.col("net_kg") > 0, F.col("cif_usd") / F.col("net_kg")))


def filter_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return office_records(spark, folder)


def record_unit_value(spark: SparkSession, folder: str, minimum_kg: float = 0.0) -> DataFrame:
    """Value per kilogram of each declaration with a value and a net weight above the minimum."""
    t = with_office_key(trusted(spark, folder))
    return (t.filter(F.col("cif_usd").isNotNull() & F.col("net_kg").isNotNull() & (F.col("net_kg") > minimum_kg))
            .select("archive", "member", "line_no", "office", "month",
                    (F.col("cif_usd") / F.col("net_kg")).alias("unit_value")))


def change_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which tariff chapters explain the main office's value change between its last two months."""
    recs = office_records(spark, folder).filter(F.col("month").isNotNull())
    return comp.change_contribution(recs, "chapter", "cif_usd", top=10)


def unit_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return comp.unit_value_by_category(office_records(spark, folder), "chapter", top=20)


def price_mix_effect(spark: SparkSession, folder: str) -> DataFrame:
    recs = office_records(spark, folder).filter(F.col("month").isNotNull())
    return comp.price_mix_effect(recs, "chapter")


def share_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return comp.share_ranking(office_records(spark, folder), "origin", "cif_usd", top=15)


# SQL restatement (DuckDB) for the customs queries, over views named like the stored tables.
_TRUSTED = f"trusted AS ({decl.TRUSTED_DECLARATIONS_SQL})"
_OFFICE_ROWS = (f"{_TRUSTED}, office_rows AS (SELECT * FROM trusted WHERE office IS NOT NULL AND "
                f"({decl.OFFICE_KEY_SQL}) = '{MAIN_OFFICE}')")

HARMONIZE_DECLARATIONS_SQL = decl.TRUSTED_DECLARATIONS_SQL

FILTER_BY_CODE_SQL = f"WITH {_OFFICE_ROWS} SELECT * FROM office_rows"

MONTHLY_SERIES_SQL = f"""
WITH {_TRUSTED}
SELECT {decl.OFFICE_KEY_SQL} AS office, month,
  coalesce(sum(cif_usd), 0) AS cif_usd, coalesce(sum(fob_usd), 0) AS fob_usd,
  coalesce(sum(net_kg), 0) AS net_kg, coalesce(sum(gross_kg), 0) AS gross_kg, count(*) AS n_records,
  CASE WHEN coalesce(sum(net_kg), 0) > 0 THEN coalesce(sum(cif_usd), 0) / sum(net_kg) END AS unit_value
FROM trusted WHERE month IS NOT NULL GROUP BY 1, 2
"""

RECORD_UNIT_VALUE_SQL = f"""
WITH {_TRUSTED}
SELECT archive, member, line_no, {decl.OFFICE_KEY_SQL} AS office, month, cif_usd / net_kg AS unit_value
FROM trusted WHERE cif_usd IS NOT NULL AND net_kg IS NOT NULL AND net_kg > 0
"""

CHANGE_CONTRIBUTION_SQL = f"""
WITH {_OFFICE_ROWS},
cur AS (SELECT max(month) AS m FROM office_rows WHERE month IS NOT NULL),
prev AS (SELECT max(month) AS m FROM office_rows WHERE month < (SELECT m FROM cur)),
per AS (
  SELECT chapter,
    coalesce(sum(CASE WHEN month = (SELECT m FROM prev) THEN cif_usd END), 0) AS value_previous,
    coalesce(sum(CASE WHEN month = (SELECT m FROM cur) THEN cif_usd END), 0) AS value_current
  FROM office_rows WHERE month IN ((SELECT m FROM prev), (SELECT m FROM cur)) GROUP BY chapter
),
tot AS (SELECT sum(value_previous) AS p, sum(value_current) - sum(value_previous) AS c FROM per),
ranked AS (
  SELECT *, value_current - value_previous AS change,
    row_number() OVER (ORDER BY abs(value_current - value_previous) DESC, chapter ASC NULLS LAST) AS rank
  FROM per
)
SELECT CAST(rank AS INTEGER) AS rank, chapter, value_previous, value_current, change,
  100 * change / nullif((SELECT p FROM tot), 0) AS pct_of_previous_total,
  100 * change / nullif((SELECT c FROM tot), 0) AS pct_of_total_change
FROM ranked WHERE rank <= 10 AND (SELECT m FROM prev) IS NOT NULL
"""

SHARE_RANKING_SQL = f"""
WITH {_OFFICE_ROWS},
per AS (SELECT origin, coalesce(sum(cif_usd), 0) AS value FROM office_rows GROUP BY origin),
ranked AS (
  SELECT origin, value, 100 * value / nullif(sum(value) OVER (), 0) AS share_pct,
    row_number() OVER (ORDER BY value DESC, origin ASC NULLS LAST) AS rank FROM per
)
SELECT origin, value, share_pct,
  sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share_pct,
  CAST(rank AS INTEGER) AS rank
FROM ranked QUALIFY rank <= 15
"""

UNIT_VALUE_BY_CATEGORY_SQL = f"""
WITH {_OFFICE_ROWS},
per AS (SELECT chapter, coalesce(sum(cif_usd), 0) AS value, coalesce(sum(net_kg), 0) AS weight,
          count(*) AS records FROM office_rows GROUP BY chapter),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY value DESC, chapter ASC NULLS LAST) AS rank,
    100 * value / nullif(sum(value) OVER (), 0) AS value_share_pct,
    100 * weight / nullif(sum(weight) OVER (), 0) AS weight_share_pct
  FROM per
)
SELECT CAST(rank AS INTEGER) AS rank, chapter, value, weight, records,
  CASE WHEN weight > 0 THEN value / weight END AS unit_value, value_share_pct, weight_share_pct
FROM ranked WHERE rank <= 20
"""

PRICE_MIX_EFFECT_SQL = f"""
WITH {_OFFICE_ROWS},
cur AS (SELECT max(month) AS m FROM office_rows WHERE month IS NOT NULL),
prev AS (SELECT max(month) AS m FROM office_rows WHERE month < (SELECT m FROM cur)),
per AS (
  SELECT chapter,
    sum(CASE WHEN month = (SELECT m FROM prev) THEN cif_usd END) AS v0, sum(CASE WHEN month = (SELECT m FROM prev) THEN net_kg END) AS k0,
    sum(CASE WHEN month = (SELECT m FROM cur) THEN cif_usd END) AS v1, sum(CASE WHEN month = (SELECT m FROM cur) THEN net_kg END) AS k1
  FROM office_rows WHERE month IN ((SELECT m FROM prev), (SELECT m FROM cur)) AND (SELECT m FROM prev) IS NOT NULL
  GROUP BY chapter
),
w AS (
  SELECT chapter, CASE WHEN k0 > 0 THEN v0 / k0 END AS u0, CASE WHEN k1 > 0 THEN v1 / k1 END AS u1,
    k0 / nullif(sum(coalesce(k0, 0)) OVER (), 0) AS w0, k1 / nullif(sum(coalesce(k1, 0)) OVER (), 0) AS w1
  FROM per
)
SELECT chapter, u0, u1, w0, w1, coalesce(w0, 0) * (coalesce(u1, 0) - coalesce(u0, 0)) AS price_effect,
  (coalesce(w1, 0) - coalesce(w0, 0)) * coalesce(u1, 0) AS mix_effect
FROM w
"""
