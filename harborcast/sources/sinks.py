"""Publishing tables to a data layer.

Every publish writes a new, numbered version folder and marks it complete last,
with one empty file. Readers take the newest complete version, so they never see
a half-written table, and a publish that stops at any point leaves the version
before it in place. Earlier versions stay until whoever owns the layer removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")
COMPLETE = "_COMPLETE"
#: Spark's setting for how many files of a partitioned table a task keeps open; 0 has it sort its rows by partition.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: More partitions than rows of one task usually fall into; Spark sorts the rows that are left where there are more.
MOST_OPEN = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if n.startswith("version-"))


def new_version(spark: SparkSession, path: str) -> str:
    """An unused folder for the next version of what is published at ``path``."""
    versions = _versions(spark, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    return f"{path.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, version: str) -> None:
    """From now on, readers see ``version``."""
    fs, mark = _fs(spark, f"{version}/{COMPLETE}")
    fs.create(mark, False).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version at ``path``, or None before the first."""
    for name in reversed(_versions(spark, path)):
        fs, mark = _fs(spark, f"{path.rstrip('/')}/{name}/{COMPLETE}")
        if fs.exists(mark):
            return f"{path.rstrip('/')}/{name}"
    return None


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to the unused folder ``path`` as Parquet, UTF-8 CSV with a header, or JSON lines.

    Rows go straight to the file of their partition, so a task holds encoded
    pages of its files instead of all its rows, sorted by partition.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported table format {fmt!r}; use one of {FORMATS}")
    spark = df.sparkSession
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES, "0")
    spark.conf.set(OPEN_FILES, str(MOST_OPEN))
    try:
        if fmt == "csv":
            writer.option("header", "true").option("encoding", "UTF-8").csv(path)
        else:
            writer.format(fmt).save(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return path


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the next version of the table at ``path``."""
    version = new_version(df.sparkSession, path)
    write_table(df, f"{version}/table", fmt, partition_by)
    complete_version(df.sparkSession, version)
    return path


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a published table's current version; CSV columns are typed by inference, dates parsed."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported table format {fmt!r}; use one of {FORMATS}")
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version at {path}")
    reader = spark.read.option("header", "true").option("inferSchema", "true") if fmt == "csv" else spark.read
    return reader.format(fmt).load(f"{version}/table")


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> str:
    """Write ``df`` to the unused folder ``path`` as Parquet, cut into ``buckets`` by ``keys`` and sorted in each."""
    name = f"bucketed_{uuid.uuid4().hex}"
    # One task for each bucket, so that each becomes one file.
    (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")
    return path


def read_bucketed(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Read what ``write_bucketed`` wrote, with its buckets known to Spark, so that joins by ``keys`` need not shuffle it.

    The catalog entry that tells Spark of them is the session's own; the files stay if it goes.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    by = ", ".join(f"`{k}`" for k in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
