"""Reading the corpus tables, each one Parquet dataset named ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.session import broadcast_if_small, discard, materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def key_rows(docs: DataFrame, id_column: str = "doc_id", key: str = "row_key") -> DataFrame:
    """``docs`` with a whole number in ``key`` that no other row has; ids are whole numbers.

    An id is the key of its row, or of one of its rows where several have it. The
    others, and rows without an id, get the numbers after the largest id. They are
    numbered in order of their content, so that a rerun gives the same keys, and
    stored, so that every pass reads the same.
    """
    own = F.col(id_column).cast("long")
    shared = materialize(docs.groupBy(own.alias("shared_id")).count().where("count > 1 or shared_id is null").select("shared_id"))
    keyed = docs.withColumn(key, own)
    if shared.isEmpty():
        return keyed
    known = broadcast_if_small(shared)
    same = F.col(key).eqNullSafe(F.col("shared_id"))
    content = F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind))
    ordered = (keyed.join(known, same, "left_semi").withColumn("content", content)
               .repartitionByRange(key, "content").sortWithinPartitions(key, "content").drop("content"))
    listed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))

    # The place holds the partition's number in its upper bits and counts from 0 in the lower 33.
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = listed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    first = listed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    largest = docs.agg(F.coalesce(F.max(own), F.lit(0))).first()[0]
    number = F.lit(largest).cast("long") + 1 + F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    others = materialize(listed.join(first, "place", "left").join(F.broadcast(before), part == F.col("part"))
                         .withColumn(key, F.when(F.col("first"), F.col(key)).otherwise(number)).select(*docs.columns, key))
    discard(listed)
    return keyed.join(known, same, "left_anti").union(others)


def whole_rows(docs: DataFrame) -> DataFrame:
    """The columns that operators read, a ``row_key`` of each row's own, and the whole row in ``row``.

    Whatever other columns are called, they lie inside ``row``, where no operator's
    own columns can clash with them.
    """
    return key_rows(docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")))
