"""Session settings and the shared working folder.

Jobs that cut lineage or stage outputs use the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system every
executor can reach. Only when it is unset, as in a local session, a private
temporary folder is created for this process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "harborcast", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="harborcast-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's staged output."""
    return f"{shared_dir(spark)}/harborcast/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a plain path or any file-system URI) exists, asked of the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, made by this run, when the session's JVM ends."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Have shuffle files of finished steps deleted now.

    Spark deletes them once the JVM has collected the plans that made them, which
    may not happen for a long time in a driver with memory to spare.
    """
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df, rows: int = 1_000_000):
    """``df``, a stored table of a few narrow columns, to be broadcast in a join if it has at most ``rows`` rows.

    Larger tables are left to Spark, which then shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one intermediate result, such as a backtest's detail or the
    value column of an exact-percentile report, feeds several passes: later
    stages read the stored columns instead of recomputing the plan, and the
    lineage is cut, so a lost executor does not replay the source scan. A
    columnar table is much cheaper to write and read than an RDD checkpoint. The
    table is removed by ``discard``, or when the session ends; the shuffle files
    that served to compute it go at once.
    """
    return materialize_parts([df])


def materialize_parts(parts):
    """One stored table of several DataFrames with equal columns, computed one after the other.

    A large shuffle cut into parts by key needs disk for one part at a time.
    """
    path = None
    for df in parts:
        spark = df.sparkSession
        path = path or scratch_path(spark, "stage")
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.mode("append").parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    delete_on_exit(spark, path)
    table = spark.read.parquet(path)
    table.stored_at = path
    return table


def discard(table) -> None:
    """Delete the files of ``table``, which ``materialize`` returned and nothing reads any more."""
    spark = table.sparkSession
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
