"""Similarity join on word shingles with adaptive multi-match prefixes.

Each document is its set of distinct 5-word shingles, in one order for the
whole corpus: rare shingles first. Two sets that are similar enough must share
one of the first few shingles of that order, so only such prefixes are joined.
Where a document's prefix holds common shingles, a longer prefix that must
match in more places is cheaper: each document picks the number of matches
that costs least by the loads of its own shingles, and a pair is compared when
it shares as many prefix shingles as the less demanding side asks for.

The order comes from a load sketch of fixed size, counted over all documents.
It decides the cost only: the result is exact for any order. Shingles and sets
are known by 64-bit hashes.

Groups of copies never become all their pairs. Equal sets are one node from
the start. Then each node is first compared with the most central node among
those that it shares prefix shingles with, which links most of a group at
once, and only pairs that are still apart are joined after that. Before whole
sets are compared, a small bitmap of each set bounds how much two of them can
share, which drops most pairs that only have a passage in common. It grows with
the set, as a full one would bound nothing. A still smaller one, folded from it,
does so while prefixes are joined.

Defined results for odd rows: a null text, or one without words, has an empty
set and stands alone; fewer than five words are one shingle; rows without an id,
or that share one, are documents of their own, and a group is named by its
smallest id, or by a number after the largest one where it has none; an empty
table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.components import connected
from harborcast.llm.tables import documents, key_rows
from harborcast.llm.words import buffers, mix, pieces, shingle_hashes, word_hashes
from harborcast.session import broadcast_if_small, discard, materialize, materialize_parts

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
SIMILAR = 75
#: Counters of the load sketch.
LOADS = 1 << 18
#: Most matches that a prefix may ask for.
MOST_MATCHES = 8
#: Cost of comparing two sets, for each of their shingles, in joined prefix rows.
COMPARE_COST = 1 / 16
#: Fewest bits of the map that holds, for each hash slot, whether a set has an odd number of shingles there.
BITS = 1024
#: Parts, by hash, in which prefixes are joined and sets compared, so that shuffles need disk for one part at a time.
PARTS = 8
#: Numbers of 64 bits that the map is folded into where prefixes are joined.
FOLDED = 4


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct shingles of each text, a few megabytes of text at a time."""
    for piece in pieces(batch, "text"):
        shingles, ends = shingle_hashes(*word_hashes(*buffers(piece.column("text"))), k)
        sets = []
        for a, b in zip(ends[:-1], ends[1:]):
            s = np.sort(shingles[a:b])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if b > a else s)
        yield piece, sets


def _node(s: np.ndarray) -> int:
    return int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0


def _odd_slots(s: np.ndarray) -> np.ndarray:
    """Where the maps of two sets differ, exactly one of the sets has some shingle: a bound on what they don't share.

    A map has at least two slots for each shingle; their number is a power of two, so that maps can be folded.
    """
    slots = max(BITS, 1 << (2 * len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profile(docs: DataFrame, k: int) -> DataFrame:
    """A row for each document with its set's hash and size, and rows of the load sketch."""
    def run(batches):
        load = np.zeros(LOADS, np.int64)
        for batch in batches:
            for piece, sets in _sets(batch, k):
                every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                load += np.bincount((every & np.uint64(LOADS - 1)).astype(np.int64), minlength=LOADS)
                yield pa.record_batch({
                    "id": piece.column("id"), "own": piece.column("own"), "node": pa.array([_node(s) for s in sets], pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()), "slot": pa.nulls(len(sets), pa.int32()),
                    "load": pa.nulls(len(sets), pa.int64())})
        used = np.flatnonzero(load)
        yield pa.record_batch({"id": pa.nulls(len(used), pa.int64()), "own": pa.nulls(len(used), pa.int64()), "node": pa.nulls(len(used), pa.int64()),
                               "n": pa.nulls(len(used), pa.int64()), "slot": pa.array(used, pa.int32()),
                               "load": pa.array(load[used], pa.int64())})

    return docs.mapInArrow(run, "id long, own long, node long, n long, slot int, load long")


def _prefixes(docs: DataFrame, k: int, excess: np.ndarray, similar: int) -> DataFrame:
    """Each set's prefix in corpus order, and how many matches it asks for."""
    shared = docs.sparkSession.sparkContext.broadcast(excess)

    def run(batches):
        rarity = np.ceil(np.log2(shared.value + 1)).astype(np.uint64) << np.uint64(58)
        matches = np.arange(1, MOST_MATCHES + 1)
        for batch in batches:
            for _, sets in _sets(batch, k):
                nodes, sizes, needs, prefixes, odd = [], [], [], [], []
                for s in sets:
                    n = len(s)
                    if not n:
                        continue
                    slot = (s & np.uint64(LOADS - 1)).astype(np.int64)
                    key = rarity[slot] | (s >> np.uint64(6))
                    least = -(-similar * n // 100)
                    longest = n - least + min(MOST_MATCHES, least)
                    first = np.argpartition(key, longest - 1)[:longest] if longest < n else np.arange(n)
                    first = first[np.argsort(key[first])]
                    ells = matches[:min(MOST_MATCHES, least)]
                    met = np.cumsum(shared.value[slot[first]])[n - least + ells - 1]
                    need = int(ells[np.argmin(n - least + ells + met * (1 + COMPARE_COST * n / ells))])
                    nodes.append(_node(s))
                    sizes.append(n)
                    needs.append(need)
                    odd.append(_odd_slots(s))
                    prefixes.append(key[first[:n - least + need]].view(np.int64))
                lengths = np.array([len(p) for p in prefixes], np.int32)
                flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
                ends = np.concatenate((np.zeros(1, np.int32), np.cumsum(lengths, dtype=np.int32)))
                yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "n": pa.array(sizes, pa.int32()),
                                       "need": pa.array(needs, pa.int32()), "odd": pa.array(odd, pa.list_(pa.int64())),
                                       "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})

    return docs.select("text").mapInArrow(run, "node long, n int, need int, odd array<long>, prefix array<long>")


def _whole_sets(docs: DataFrame, k: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for _, sets in _sets(batch, k):
                yield pa.record_batch({"node": pa.array([_node(s) for s in sets], pa.int64()),
                                       "members": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    return docs.select("text").mapInArrow(run, "node long, members array<long>")


def _folded(odd: str, length: Column) -> Column:
    """A map laid over itself until it has ``length`` numbers: by exclusive or, it stays a map of odd slots."""
    none = F.array_repeat(F.lit(0).cast("long"), length)
    starts = F.sequence(F.lit(1), F.size(odd), length)
    return F.aggregate(starts, none, lambda laid, start: F.zip_with(laid, F.slice(odd, start, length), Column.bitwiseXOR))


def _apart(odd: str, odd_b: str) -> Column:
    """In how many slots two maps differ, the larger one folded to the size of the other."""
    length = F.least(F.size(odd), F.size(odd_b))
    return F.aggregate(F.zip_with(_folded(odd, length), _folded(odd_b, length), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda x, y: x + y)


def _may_be_similar(apart: Column, similar: int) -> Column:
    """Whether sets of n and m shingles, of which at least ``apart`` are in one alone, can be similar enough."""
    return (100 + similar) * apart <= (100 - similar) * (F.col("n") + F.col("m"))


def _similar(pairs: DataFrame, docs: DataFrame, of_nodes: DataFrame, k: int, similar: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets, cut again from one document of each node, are similar enough."""
    maps = of_nodes.select("node", "n", "odd")
    pairs = materialize(pairs.select("a", "b").join(maps.withColumnRenamed("node", "a"), "a").join(maps.toDF("b", "m", "odd_b"), "b")
                        .where(_may_be_similar(_apart("odd", "odd_b"), similar)).select("a", "b"))
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = materialize(of_nodes.join(wanted, "node", "left_semi").select("id"))
    sets = materialize(_whole_sets(docs.join(broadcast_if_small(ids), "id", "left_semi"), k))

    def compared(part: int) -> DataFrame:
        mine = F.pmod(F.col("b"), F.lit(PARTS)) == part
        both = F.size(F.array_intersect("of_a", "of_b"))
        return (sets.toDF("a", "of_a").join(broadcast_if_small(pairs.where(mine)), "a")
                .join(sets.toDF("b", "of_b").where(mine), "b")
                .where(100 * both >= similar * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))

    found = materialize_parts(compared(part) for part in range(PARTS))
    for done in (pairs, ids, sets):
        discard(done)
    return found


def _sizes_fit(n: str, m: str, similar: int):
    return (100 * F.col(n) >= similar * F.col(m)) & (100 * F.col(m) >= similar * F.col(n))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   k: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """(id, n_shingles, component_id) of every document; ids are integers."""
    docs = key_rows(docs.select(F.col(id_column).cast("long").alias("own"), F.col(text_column).alias("text")), "own", "id")
    profile = materialize(_profile(docs, k))
    loads = profile.where("slot is not null").groupBy("slot").agg(F.sum("load").alias("load")).toPandas()
    load = np.zeros(LOADS, np.float64)
    load[loads["slot"]] = loads["load"]
    excess = np.maximum(0, load - load.mean() - 4 * np.sqrt(load.mean())).astype(np.float32)
    of_docs = profile.where("slot is null").select("id", "own", "node", "n")

    prefixes = materialize(_prefixes(docs, k, excess, similar))
    of_sets = materialize(prefixes.select("node", "n", "need", F.size("prefix").alias("length"), "odd").dropDuplicates(["node"]))
    # How large a partner may be whose first matches include this row: what is left behind it bounds the overlap.
    reach = F.floor((F.col("n") - F.col("at") - 1 + F.col("need")) * (100 + similar) / similar) - F.col("n")

    def met(part: int) -> DataFrame:
        """Prefix rows of the tokens that more than one set has."""
        rows = (prefixes.select("node", F.posexplode("prefix").alias("at", "token"))
                .where(F.pmod(F.col("token"), F.lit(PARTS)) == part))
        several = (rows.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                   .where("low <> high").select("token"))
        return (rows.join(several, "token", "left_semi").distinct().join(of_sets.drop("odd"), "node")
                .select("token", "node", "n", "need", reach.alias("reach"), "length"))

    shared = materialize_parts(met(part) for part in range(PARTS))
    discard(prefixes)
    of_nodes = materialize(of_docs.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.min("own").alias("own"))
                           .join(of_sets.select("node", "n", "odd"), "node"))
    discard(of_sets)

    nodes = shared.groupBy("node").agg((F.count("*") / F.first("length")).alias("central"))
    centre = (shared.join(nodes, "node").groupBy("token")
              .agg(F.max(F.struct("central", F.col("node").alias("b"), F.col("n").alias("m"), F.col("need").alias("need_b"))).alias("c"))
              .select("token", "c.b", "c.m", "c.need_b"))
    nearest = (shared.join(centre, "token").where((F.col("node") != F.col("b")) & _sizes_fit("n", "m", similar))
               .groupBy(F.col("node").alias("a"), "b").agg(F.count("*").alias("matches"), F.min(F.least("need", "need_b")).alias("asked"))
               .where("matches >= asked").groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b")))
    links = _similar(nearest, docs, of_nodes, k, similar)
    roots = connected(links)

    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = (placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("token"))
    few_slots = [f"odd{j}" for j in range(FOLDED)]
    folded = of_nodes.select("node", _folded("odd", F.lit(FOLDED)).alias("few")).select(
        "node", *[F.col("few")[j].alias(c) for j, c in enumerate(few_slots)])
    left = materialize(placed.join(apart, "token", "left_semi").join(folded, "node")
                       .select("token", "node", "n", "need", "reach", "root", *few_slots))
    right = left.toDF("token", "b", "m", "need_b", "reach_b", "root_b", *[f"{c}_b" for c in few_slots])
    differing = reduce(add, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in few_slots])
    candidates = (left.withColumnRenamed("node", "a").join(right, "token")
                  .where((F.col("a") < F.col("b")) & (F.col("root") != F.col("root_b")) & _sizes_fit("n", "m", similar)
                         & (F.col("reach") >= F.col("m")) & (F.col("reach_b") >= F.col("n")) & _may_be_similar(differing, similar))
                  .groupBy("a", "b").agg(F.count("*").alias("matches"), F.min(F.least("need", "need_b")).alias("asked"))
                  .where("matches >= asked"))
    more = _similar(candidates, docs, of_nodes, k, similar)
    roots = connected(links.union(more))

    ids = of_nodes.select("node", "id", "own").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = ids.groupBy("root").agg(F.coalesce(F.min("own"), F.min("id")).alias("component_id"))
    groups = ids.join(names, "root").select("node", "component_id")
    return of_docs.join(groups, (of_docs["node"] == groups["node"]) & (of_docs["n"] > 0), "left").select(
        F.col("own").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "own", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the group of near copies that it belongs to."""
    return similar_groups(documents(spark, folder).select("doc_id", "text"))
