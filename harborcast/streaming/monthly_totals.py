"""Monthly office totals maintained incrementally with Structured Streaming.

Declaration rows arrive as files in any batches. The stream aggregates them
into partial totals keyed by (office, reference month, package, delivery
month): a late row simply updates its own reference month's group, however
late it arrives, and the state holds one entry per group, never per row.

Each micro-batch's updated groups are upserted into a versioned sink: the
previous version minus the changed keys, plus the new values, written as
version ``v=<batch id>``. A re-executed batch rewrites the same version with
the same content, and the checkpoint makes a restart resume exactly after
the last committed batch, so rows are neither lost nor counted twice.

A package that re-delivers a month already delivered is dropped when the
totals are read, because the original may arrive after its copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.functions import columns as C
from harborcast.operators.common import keyed_join
from harborcast.operators.series import CUSTOMS_MEASURES
from harborcast.sources import declarations as decl

PARTIAL_KEYS = ["office", "month", "archive", "month_no"]
VERSION_PREFIX = "v="
#: Versions that a run of the stream leaves behind.
KEPT = 3


def partial_totals(raw: DataFrame) -> DataFrame:
    """Sums and counts per (office, month, package, delivery month); works on a stream or a table."""
    comma = decl.comma_dialect()
    sources = {name: raw_name for raw_name, name in decl.NUMBER_COLUMNS.items()}
    typed = raw.select(
        "archive", C.member_month("member").alias("month_no"), C.month_from_yymm("fech").alias("month"),
        decl.office_key(C.clean_code("adua")).alias("office"),
        *[C.parse_number(sources[m], comma).alias(m) for m in CUSTOMS_MEASURES])
    return typed.groupBy(*PARTIAL_KEYS).agg(*[F.sum(m).alias(m) for m in CUSTOMS_MEASURES],
                                            F.count(F.lit(1)).alias("n_records"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, sink: str) -> list[int]:
    """Batch ids of the sink's fully written versions, ascending."""
    fs, root = _fs(spark, sink)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


class UpsertBatch:
    """foreachBatch sink: replace the changed groups in the latest committed version.

    Of the versions that this run of the stream wrote, the last ``KEPT`` stay: the
    newest, and those before it that a reader may still have open.
    """

    def __init__(self, sink: str):
        self.sink = sink.rstrip("/")
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in committed_versions(spark, self.sink) if v < batch_id]
        if earlier:
            previous = spark.read.parquet(version_path(self.sink, earlier[-1]))
            kept = keyed_join(previous, batch.select(*PARTIAL_KEYS), PARTIAL_KEYS, "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = batch
        path = version_path(self.sink, batch_id)
        merged.write.mode("overwrite").parquet(path)
        self.written = [p for p in self.written if p != path] + [path]
        for old in self.written[:-KEPT]:
            fs, place = _fs(spark, old)
            fs.delete(place, True)
        self.written = self.written[-KEPT:]


def start_monthly_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from the declarations files at ``source``; returns the StreamingQuery."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, path = _fs(spark, source)
    if fs.isFile(path):
        # A file source watches a folder: watch the file's folder for that one name.
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    stream = reader.parquet(source)
    writer = (partial_totals(stream).writeStream.outputMode("update").foreachBatch(UpsertBatch(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Monthly totals per office from the latest version, re-deliveries dropped, as the batch series."""
    versions = committed_versions(spark, sink)
    if not versions:
        raise FileNotFoundError(f"no committed version under {sink}")
    parts = spark.read.parquet(version_path(sink, versions[-1]))
    files = parts.select("archive", "month_no").distinct()
    redelivered = decl.redelivered_files(files)
    kept = parts.join(redelivered, ["archive", "month_no"], "left_anti").filter(F.col("month").isNotNull())
    out = kept.groupBy("office", "month").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in CUSTOMS_MEASURES],
        F.sum("n_records").cast("bigint").alias("n_records"))
    return out.withColumn("unit_value", F.when(F.col("net_kg") > 0, F.col("cif_usd") / F.col("net_kg")))
