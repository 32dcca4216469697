"""Published office totals: keeping the latest vintage and comparing vintages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators.common import keyed_join
from harborcast.sources.sinks import complete_version, current_version, new_version, read_bucketed, write_bucketed

OFFICIAL_MEASURES = ("cif_usd", "fob_usd", "net_kg", "records")
#: Buckets of the stored table, which is never cut anew.
BUCKETS = 64


def merge_latest_vintage(official: DataFrame) -> DataFrame:
    """One row per (office, month) with the figures of the latest vintage that has it.

    ``revised`` is true when an earlier vintage also has the pair and any
    measure differs (a null differs from a number). This is the upsert of a
    vintage into a table keyed by office and month, done as one aggregation.
    """
    m = list(OFFICIAL_MEASURES)
    per = official.select(F.col("adua").alias("office"), "month", "vintage", *m)
    latest = (per.groupBy("office", "month")
              .agg(F.max_by(F.struct("vintage", *m), F.col("vintage")).alias("_l"), F.count(F.lit(1)).alias("_n"))
              .select("office", "month", "_n", "_l.*"))
    earlier = keyed_join(per, latest.select("office", "month", F.col("vintage").alias("_latest_vintage"),
                                             *[F.col(c).alias(f"_new_{c}") for c in m]),
                         ["office", "month"], "inner").filter(F.col("vintage") < F.col("_latest_vintage"))
    differs = None
    for c in m:
        d = ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        differs = d if differs is None else differs | d
    changed = (earlier.groupBy("office", "month").agg(F.bool_or(differs).alias("revised")))
    return (keyed_join(latest, changed, ["office", "month"], "left")
            .select("office", "month", "vintage", *m, F.coalesce("revised", F.lit(False)).alias("revised")))


def revision_diff(official: DataFrame) -> DataFrame:
    """Earliest against latest vintage per office, month and measure.

    One-sided months are kept with a null on the missing side and are not
    counted as revised.
    """
    bounds = official.agg(F.min("vintage").alias("_first"), F.max("vintage").alias("_last"))
    tagged = official.crossJoin(F.broadcast(bounds))
    long = tagged.select(F.col("adua").alias("office"), "month", "vintage", "_first", "_last", F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("v")) for c in OFFICIAL_MEASURES])).alias("_x"))
    long = long.select("office", "month", "vintage", "_first", "_last", "_x.variable", "_x.v")
    old = long.filter(F.col("vintage") == F.col("_first")).select("office", "month", "variable", F.col("v").alias("old_value"))
    new = long.filter(F.col("vintage") == F.col("_last")).select("office", "month", "variable", F.col("v").alias("new_value"))
    both = keyed_join(old, new, ["office", "month", "variable"], "full")
    diff = F.col("new_value") - F.col("old_value")
    return (both.withColumn("difference", diff)
            .withColumn("pct", F.when(F.col("old_value") != 0, 100 * F.col("difference") / F.col("old_value")))
            .withColumn("revised", F.coalesce(F.abs("difference") > 0, F.lit(False)))
            .select("office", "month", "variable", "old_value", "new_value", "difference", "pct", "revised"))


def _key() -> Column:
    """Office and month as one text that is never null, so that equal keys meet in one bucket."""
    return F.to_json(F.struct("office", "month"))


def vintage_join(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each key's row after ``incoming`` has arrived; both sides hold merged vintages with their ``key``.

    A figure counts as revised once any two of its vintages differ, so that the
    stored row says all that is needed about those before it.
    """
    m = list(OFFICIAL_MEASURES)
    new = incoming.select("key", F.struct("office", "month", "vintage", *m).alias("new"), F.col("revised").alias("new_revised"))
    both = stored.select("key", F.struct("office", "month", "vintage", *m).alias("old"), "revised").join(new, "key", "full")
    later = F.col("old").isNull() | (F.col("new.vintage") >= F.col("old.vintage"))
    differs = (F.col("new.vintage") != F.col("old.vintage")) & F.exists(
        F.array(*[~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in m]), lambda d: d)
    flags = [F.coalesce(c, F.lit(False)) for c in (F.col("revised"), F.col("new_revised"), differs)]
    row = F.when(later, F.col("new")).otherwise(F.col("old"))
    return both.select("key", row.alias("row"), (flags[0] | flags[1] | flags[2]).alias("revised")).select("key", "row.*", "revised")


def upsert_vintage(spark: SparkSession, stored_path: str, vintage_rows: DataFrame, buckets: int = BUCKETS) -> str:
    """Merge one or more published vintages into the stored table of the latest figures.

    The table is stored in buckets by office and month, and joined as it lies: a
    new vintage shuffles its own rows only. Late, repeated and out-of-order
    vintages land correctly. The new version becomes visible whole, so a stop
    mid-way leaves the previous one intact and a rerun with the same input
    changes nothing.
    """
    path = f"{stored_path.rstrip('/')}/latest"
    merged = merge_latest_vintage(vintage_rows).withColumn("key", _key())
    current = current_version(spark, path)
    if current:
        merged = vintage_join(read_bucketed(spark, f"{current}/table", ["key"], buckets), merged)
    version = new_version(spark, path)
    write_bucketed(merged, f"{version}/table", ["key"], buckets)
    complete_version(spark, version)
    return path
