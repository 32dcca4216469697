"""Exact order statistics on record-level data, by radix selection.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window that ranks values sorts a whole group in one
task, so a key that holds a third of all records would sit in a single task.
Here no record is shuffled by its key. Each value becomes a whole number of 64
bits in the same order, and a wanted rank is found 16 bits at a time: values
are counted by key and leading digit, combined before the shuffle, the running
totals of at most 65,536 digits tell which digit holds the rank, and the next
pass counts only values that begin with it. A rank is settled as soon as all
values that share its leading digits are equal, after four passes at most.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.operators.common import keyed_join
from harborcast.session import broadcast_if_small, discard, materialize

#: Bits that one pass settles, of the 64 in a value's sortable number.
DIGIT = 16

#: A function from a key's count of values to a 0-based ascending rank.
Rank = Callable[[Column], Column]


def sortable_number(v: Column) -> Column:
    """A whole number for each double, in the same order; equal only for equal doubles.

    The magnitude is a / 2**e for the largest power of two that is no larger, or
    the smallest normal one: dividing by a power of two and reading off the 52
    bits behind the point is exact. The logarithm only estimates e.
    """
    a = F.when(F.abs(v) < float("inf"), F.abs(v))
    # One less than the exponent at first, as the estimate may be one too high, then corrected upwards.
    low = F.greatest(F.lit(-1022), F.floor(F.log2(a)).cast("int") - 1)
    power = F.pow(F.lit(2.0), low)
    e = low + F.when(a / power >= 4, 2).when(a / power >= 2, 1).otherwise(0)
    bits = (e + 1022).cast("long") * (1 << 52) + (a / F.pow(F.lit(2.0), e) * float(1 << 52)).cast("long")
    size = F.when(a == 0, F.lit(0)).when(F.abs(v) == float("inf"), F.lit(2047 << 52)).otherwise(bits)
    return F.when(v < 0, -size).otherwise(size)


def _values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The stored (keys, value, sortable number) rows that all passes read; nulls and NaN are left out.

    Nulls are dropped after storing, so the filter is not pushed into the source
    projection, where it would repeat the parsing expressions.
    """
    v = F.col("_v")
    number = F.when(~F.isnan(v), sortable_number(v))
    table = materialize(df.select(*keys, F.col(value).cast("double").alias("_v")).select(*keys, "_v", number.alias("_s")))
    kept = table.filter(F.col("_s").isNotNull())
    kept.stored_at = table.stored_at
    return kept


def beside_records(records: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``records`` with the row of ``per_key`` that belongs to each; where that table is small, records stay where they are."""
    return keyed_join(records, broadcast_if_small(per_key), keys, how)


def _select(v: DataFrame, keys: list[str], ranks: Sequence[Rank]) -> DataFrame:
    """Stored (keys, _n, _x0, _x1, ...): each key's count and its values at the given ranks."""
    found = []
    open_ranks = None
    for shift in range(64 - DIGIT, -1, -DIGIT):
        digit, parent = F.shiftright("_s", shift).alias("_digit"), F.shiftright("_digit", DIGIT)
        if open_ranks is None:
            counts = v.groupBy(*keys, digit)
        else:
            begun = v.withColumn("_digit", F.shiftright("_s", shift + DIGIT))
            counts = beside_records(begun, open_ranks.select(*keys, "_digit").distinct(), [*keys, "_digit"]).groupBy(*keys, digit)
        counts = counts.agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        if open_ranks is None:
            of_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
            counts = counts.withColumn("_n", F.sum("_count").over(of_key))
            wanted = F.array(*[F.struct(F.lit(t).alias("_t"), rank(F.col("_n")).cast("long").alias("_rank")) for t, rank in enumerate(ranks)])
            before = F.coalesce(F.sum("_count").over(of_key.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            counts = counts.withColumn("_before", before).withColumn("_w", F.explode(wanted)).select("*", "_w.*")
        else:
            within = Window.partitionBy(*keys, parent).orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
            counts = counts.withColumn("_before", F.coalesce(F.sum("_count").over(within), F.lit(0))).withColumn("_parent", parent)
            counts = keyed_join(counts, open_ranks.select(*keys, F.col("_digit").alias("_parent"), "_t", "_rank", "_n"), [*keys, "_parent"])
        here = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_count"))
        placed = materialize(counts.filter(here).select(*keys, "_n", "_t", (F.col("_rank") - F.col("_before")).alias("_rank"),
                                                        "_digit", "_low", "_high"))
        found.append(placed.filter("_low = _high"))
        open_ranks = placed.filter("_low <> _high")
        if open_ranks.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return materialize(every.groupBy(*keys).agg(
        F.first("_n").alias("_n"), *[F.max(F.when(F.col("_t") == t, F.col("_low"))).alias(f"_x{t}") for t in range(len(ranks))]))


def order_statistics(df: DataFrame, keys: Sequence[str], value: str, ranks: Sequence[Rank]) -> DataFrame:
    """Each key's count ``_n`` of values, and its values ``_x0``, ``_x1``, ... at the given ascending ranks."""
    v = _values(df, keys, value)
    out = _select(v, list(keys), ranks)
    discard(v)
    return out


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact linearly interpolated percentiles per key: (keys, names...).

    For n sorted values the percentile p lies at position p (n - 1); the result
    interpolates between the values at the floor and ceiling of that position.
    """
    keys = list(keys)
    ranks: list[Rank] = []
    for p in probs:
        ranks += [lambda n, p=p: F.floor(F.lit(p) * (n - 1)), lambda n, p=p: F.ceil(F.lit(p) * (n - 1))]
    stats = order_statistics(df, keys, value, ranks)
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.col(f"_x{2 * i}"), F.col(f"_x{2 * i + 1}")
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return stats.select(*keys, *cols)


def top_share(df: DataFrame, keys: Sequence[str], value: str, cuts: Sequence[float]) -> DataFrame:
    """Share of each key's total held by its k = max(1, ceil(n c)) largest values, per cut c.

    The k-th largest value t is found as an order statistic; the top-k sum is
    then sum(v > t) + (k - count(v > t)) * t, so ties at t are counted exactly.
    Returns (keys, cut, n, k, share_pct).
    """
    keys = list(keys)
    v = _values(df, keys, value)
    stats = _select(v, keys, [lambda n, c=c: n - F.greatest(F.lit(1), F.ceil(n * F.lit(c))) for c in cuts])
    agg = [F.sum("_v").alias("_total")]
    for t in range(len(cuts)):
        agg += [F.coalesce(F.sum(F.when(F.col("_v") > F.col(f"_x{t}"), F.col("_v"))), F.lit(0.0)).alias(f"_above{t}"),
                F.count_if(F.col("_v") > F.col(f"_x{t}")).alias(f"_nabove{t}")]
    sums = keyed_join(stats, beside_records(v, stats, keys).groupBy(*keys).agg(*agg), keys, "inner")
    rows = []
    for t, c in enumerate(cuts):
        k = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(c))).cast("bigint")
        top = F.col(f"_above{t}") + (k - F.col(f"_nabove{t}")) * F.col(f"_x{t}")
        share = F.when(F.col("_total") != 0, 100 * top / F.col("_total"))
        rows.append(F.struct(F.lit(c).alias("cut"), F.col("_n").alias("n"), k.alias("k"), share.alias("share_pct")))
    return sums.select(*keys, F.explode(F.array(*rows)).alias("_c")).select(*keys, "_c.*")
