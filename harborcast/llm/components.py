"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that its links reach.

    Each round, every node points at its smallest neighbour, pointers are
    followed to their ends, and the links are drawn again between those ends
    until none is left. Every round writes its tables, so that neither the plan
    nor the work after a lost executor grows with the number of rounds. A
    node's neighbours are only ever aggregated, never gathered.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    roots = materialize(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                        .withColumn("root", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
                             .select("node", F.least("node", "up").alias("up")))
        while True:
            above = parent.select(F.col("node").alias("up"), F.col("up").alias("higher"))
            jumped = materialize(parent.join(above, "up").select("node", F.col("higher").alias("up"),
                                                                 (F.col("higher") < F.col("up")).alias("moved")))
            parent = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        roots = materialize(roots.join(parent.withColumnRenamed("node", "root"), "root", "left")
                            .select("node", F.coalesce("up", "root").alias("root")))
        ends = parent.select(F.col("node").alias("a"), F.col("up").alias("to_a"))
        links = materialize(links.join(ends, "a").join(ends.toDF("b", "to_b"), "b")
                            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
    return roots.select("node", "root")
