"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder. Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "declarations", "delivery_lines", "port_traffic", "official_totals",
    "exchange_rates", "climate_index", "event_catalog", "release_specs",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
