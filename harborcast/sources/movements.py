"""Typing the national port-traffic table.

One narrow projection: zone, operator and cargo type are trimmed text, the
month comes from the reporting year and month numbers, and flows that are
missing or not numeric count as zero tonnes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborcast.functions.columns import decimal_number

MOVEMENT_COLUMNS = ["zone", "operator", "cargo_type", "month", "imports", "exports", "transshipment"]
FLOW_SOURCES = {"imports": "sum_importacion", "exports": "sum_exportacion", "transshipment": "sum_transbordo"}


def flow_value(c: str) -> Column:
    """Tonnes from delivered text: trimmed and parsed; null, empty or unparsable gives 0."""
    v = decimal_number(F.trim(F.col(c).cast("string")))
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def valid_month(year: Column, month: Column) -> Column:
    return F.when(month.between(1, 12) & year.isNotNull(), F.make_date(year, month, F.lit(1)))


def load_movements(raw: DataFrame) -> DataFrame:
    """Typed movements, one row per published row; exact repeats stay."""
    return raw.select(
        F.upper(F.trim("zona_portuaria")).alias("zone"),
        F.trim("sociedad_portuaria").alias("operator"),
        F.trim("tipo_carga").alias("cargo_type"),
        valid_month(F.col("anno_vigencia").cast("int"), F.col("mes_vigencia").cast("int")).alias("month"),
        *[flow_value(src).alias(name) for name, src in FLOW_SOURCES.items()],
    )


def zone_filter(movements: DataFrame, zone: str) -> DataFrame:
    """Rows of one port zone, compared after trimming and upper-casing both sides."""
    return movements.filter(F.col("zone") == zone.strip().upper())


def extract_zone_movements(movements: DataFrame, zone: str, by_operator: bool = True) -> DataFrame:
    """Sum the three flows of one zone by year, month number, cargo type and (optionally) operator."""
    keys = [F.year("month").alias("year"), F.month("month").alias("month_number"), F.col("cargo_type")]
    if by_operator:
        keys.append(F.col("operator"))
    return (zone_filter(movements, zone).groupBy(*keys)
            .agg(*[F.sum(f).alias(f) for f in FLOW_SOURCES]))
