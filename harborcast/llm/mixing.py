"""Mixing sources to target weights by entropy balancing.

A mixture asks each source for a number of words. Among all ways to repeat and
leave out documents that supply it, entropy balancing takes the one closest to
"every document once": document rates of the form exp(tilt * size), no more
than MOST_COPIES, with one tilt a source. The tilts solve a convex dual problem.
Newton iterations find them for all sources at once, each iteration one
aggregation on the cluster; a bracket around each tilt keeps a step from
leaving the range where the solution lies. Rates are then rounded to whole
copies so that a source's words come as near their target as its documents
allow.

Documents of one source and size have the same rate, so everything but the last
step works on counts by source and size. A hot source, or a hot group of copies,
is a few such counts. Sums are decimal and ties go by hash of the id, so that a
rerun gives the same mixture.

Defined results for odd rows: a null source is a source of its own, the last in
order; a null or empty text has size 0 and is taken once; repeated ids are
separate documents, told apart by nothing, and are rounded alike on a rerun as
a group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.llm.quality_rules import SPACE
from harborcast.llm.tables import documents
from harborcast.session import materialize

MOST_COPIES = 3
#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_STEPS = 40
#: Relative distance from the target at which a tilt is settled.
NEAR = 1e-7
#: Passes that each move one copy of a source to close the gap that rounding left.
CORRECTIONS = 8


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE, -1), "")).cast("long")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def word_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared out by weight, at most ``most`` times a source's own.

    What a full source cannot take goes to the others by weight. That is one
    level for all sources, the largest of those that fill the first few.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    listed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    full = F.coalesce(F.sum("source_size").over(filling), F.lit(0)) * most
    level = (F.sum("source_size").over(every) - full) / open_weight
    return (listed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(F.col("level") * F.col("weight"), most * F.col("source_size").cast("double")).alias("target")))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))


def solve_tilts(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, tilt, mean) from counts by (source, size, docs) and word targets by source."""
    sized = cells.where("size > 0")
    bounds = sized.groupBy("source").agg(F.min("size").alias("least"), F.sum("docs").alias("docs"))
    ratio = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.col("source_size"))
    state = materialize(
        targets.alias("t").join(bounds.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")))
        .withColumn("mean", F.col("source_size") / F.col("docs"))
        .select("t.source", "target", "mean", F.lit(0.0).alias("tilt"),
                (F.least(ratio, F.lit(0.0)) * F.col("mean") / F.col("least") - 1).alias("low"),
                (F.log(F.lit(float(most))) * F.col("mean") / F.col("least") + 1).alias("high"), F.lit(False).alias("settled")))
    for _ in range(MOST_STEPS):
        if state.where("not settled").isEmpty():
            break
        words = F.col("docs") * F.col("size") * _rate(most)
        slope = F.when(_rate(most) < most, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (sized.alias("c").join(state.where("not settled").alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
                .groupBy("s.source", "target", "mean", "tilt", "low", "high")
                .agg(_exact_sum(words).alias("words"), _exact_sum(slope).alias("slope")))
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        moved = (sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
                 .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
                 .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step)
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .withColumn("settled", (F.abs(F.col("words") - F.col("target")) <= NEAR * F.col("target"))
                             | (F.col("high") - F.col("low") < 1e-12))
                 .select("source", "target", "mean", F.when(F.col("settled"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                         "low", "high", "settled"))
        state = materialize(state.where("settled").unionByName(moved))
    return state.select("source", "tilt", "mean")


def round_copies(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Whole copies for each (source, size) of ``cells``, which carry a rate for each of their documents.

    Copies follow the running total of the rates from large to small documents,
    so the words are never off by more than one document; then single copies
    are added or taken away where that brings the source nearer its target.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum((F.col("docs") * F.col("rate")).cast("decimal(38,9)")).over(by_size)
    before = upto - (F.col("docs") * F.col("rate")).cast("decimal(38,9)")
    copies = F.floor(upto + F.lit(0.5).cast("decimal(2,1)")) - F.floor(before + F.lit(0.5).cast("decimal(2,1)"))
    rounded = materialize(cells.withColumn("copies", F.least(copies.cast("long"), most * F.col("docs"))))
    for _ in range(CORRECTIONS):
        gaps = (rounded.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words")).alias("r")
                .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                .select("t.source", (F.col("target") - F.col("words")).alias("gap")))
        moves = (rounded.where("size > 0").alias("c").join(gaps.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source")))
                 .select("g.source", "gap", "size", F.signum("gap").cast("long").alias("move"), "copies", "docs")
                 .where((F.col("copies") + F.col("move")).between(0, most * F.col("docs")))
                 .withColumn("left", F.abs(F.abs("gap") - F.col("size"))).where("left < abs(gap)")
                 .groupBy("source").agg(F.min(F.struct("left", "size", "move")).alias("best"))
                 .select("source", "best.size", "best.move"))
        moves = materialize(moves)
        if moves.isEmpty():
            break
        rounded = materialize(rounded.alias("c").join(
            moves.alias("m"), F.col("c.source").eqNullSafe(F.col("m.source")) & (F.col("c.size") == F.col("m.size")), "left")
            .select("c.source", "c.size", "docs", "rate", (F.col("copies") + F.coalesce("move", F.lit(0))).alias("copies")))
    return rounded


def _spread(sized: DataFrame, cells: DataFrame) -> DataFrame:
    """Copies of each document: a cell's copies dealt out evenly, the remainder by hash of the id.

    The rank inside a cell comes from counts of 1,024 hash ranges and a rank
    inside the range, so that one large cell is not one task.
    """
    order = F.xxhash64("id")
    placed = (sized.withColumn("h", order).withColumn("part", F.shiftright("h", 54)).alias("d")
              .join(cells.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size")))
              .select("d.id", "d.source", "d.size", "h", "part", F.expr("copies div docs").alias("each"), (F.col("copies") % F.col("docs")).alias("extra")))
    even = placed.where("extra = 0").select("id", "source", "size", F.col("each").alias("copies"))
    uneven = placed.where("extra > 0")
    cell = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (uneven.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(cell), F.lit(0))).drop("n"))
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.part").orderBy("h", "id")) + F.col("before")
    ranked = (uneven.alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                     & (F.col("d.size") == F.col("s.size")) & (F.col("d.part") == F.col("s.part")))
              .select("id", "d.source", "d.size", (F.col("each") + (rank <= F.col("extra")).cast("long")).alias("copies")))
    return even.union(ranked)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, copies) of every document."""
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                    count_words(F.col(text_column)).alias("size")))
    cells = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("docs")))
    sources = cells.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = materialize(word_targets(sources, weights, most))
    tilts = solve_tilts(cells, targets, most)
    rated = (cells.alias("c").join(tilts.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")), "left")
             .select("c.source", "size", "docs", F.coalesce(_rate(most), F.lit(1.0)).alias("rate")))
    copies = round_copies(rated, targets, most)
    return (_spread(sized, copies).alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select(F.col("id").alias(id_column), F.col("d.source").alias(source_column), "size", "source_size", "target", "copies"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture by source weights takes each document, in words."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
