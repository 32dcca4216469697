"""From raw documents to sharded training data, in five stages.

Each stage is a function of (spark, docs, folder). ``run`` writes its result to
the shared folder and reads it again as the next stage's documents, so a lost
executor costs part of one stage at most.

Rows are documents of their own even where they share an id or have none: stages
that join decisions to documents do so by a key that each row has to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.decontaminate import find_leaks
from harborcast.llm.jaccard_join import similar_groups
from harborcast.llm.mixing import mix_sources
from harborcast.llm.quality_rules import keep_good
from harborcast.llm.sharding import assign_shards, shard_names
from harborcast.llm.tables import documents, table, whole_rows
from harborcast.session import materialize


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that keep every quality threshold."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest key, of each group of near copies."""
    keyed = whole_rows(docs)
    kept = similar_groups(keyed, "row_key").where("component_id = row_key").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    keyed = whole_rows(docs)
    leaked = find_leaks(keyed, table(spark, folder, "benchmark"), "row_key").where("n_hit > 0").select("row_key")
    return keyed.join(leaked, "row_key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    keyed = whole_rows(docs)
    copies = mix_sources(keyed, id_column="row_key").where("copies > 0").select("row_key", "copies")
    repeated = F.explode(F.array_repeat("row", F.col("copies").cast("int")))
    return keyed.join(copies, "row_key").select(repeated.alias("row")).select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs, "doc_id", shard_names())


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
