"""Sharding by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in its own order, a
permutation given by an offset and a step drawn from the shard's name. The
shards take turns: each claims the first free slot of its order, until no slot
is free. Shares differ by one slot at most, and taking a shard away moves few
rows besides its own. The table has a fixed number of slots, so its size is
bounded whatever the data holds; it is broadcast, and each row finds its shard
by one hash and one lookup, without a shuffle.

Defined results for odd rows: a null key has a fixed shard, equal keys share a
shard, an empty table gives no rows, and a column already named ``shard`` or
``slot`` is replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import documents

#: A prime, about a thousand slots a shard for 64 shards.
SLOTS = 65537
SHARDS = 64


def fill_slots(names: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of the shard that claimed it."""
    if not names or len(set(names)) != len(names) or len(names) > slots:
        raise ValueError("shards need distinct names, and no more of them than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    draws = [hashlib.sha256(name.encode()).digest() for name in names]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in draws]
    wish = [int.from_bytes(d[:8], "big") % slots for d in draws]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(names), free)):
            while owner[wish[shard]] >= 0:
                wish[shard] = (wish[shard] + step[shard]) % slots
            owner[wish[shard]] = shard
            free -= 1
    return owner


def assign_shards(df: DataFrame, key: str, names: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the slot of each row's key and the shard that owns it."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(names, slots)))), ",").cast("array<int>")
    table = df.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(F.split(F.lit("\n".join(names)), "\n"), F.col("owner") + 1).alias("shard"))
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id."""
    return assign_shards(documents(spark, folder).select("doc_id"), "doc_id", shard_names())
