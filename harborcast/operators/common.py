"""Join and window helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls comparing equal; keys appear once in the result.

    Both sides are aliased and the right side's keys renamed, so joining a
    frame with its own aggregate is never ambiguous. For a full outer join the
    keys are coalesced.
    """
    keys = list(keys)
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__rk{i}")
    lft, rgt = left.alias("__l"), renamed.alias("__r")
    cond = [F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.__rk{i}")) for i, k in enumerate(keys)]
    if not cond:
        joined = lft.crossJoin(rgt) if how in ("inner", "cross") else lft.join(rgt, F.lit(True), how)
    else:
        c = cond[0]
        for extra in cond[1:]:
            c = c & extra
        joined = lft.join(rgt, c, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "full_outer", "outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"__l.`{k}`"), F.col(f"__r.__rk{i}")).alias(k) for i, k in enumerate(keys)]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"__r.__rk{i}").alias(k) for i, k in enumerate(keys)]
    else:
        key_cols = [F.col(f"__l.`{k}`").alias(k) for k in keys]
    rest_left = [F.col(f"__l.`{c}`").alias(c) for c in left.columns if c not in keys]
    rest_right = [F.col(f"__r.`{c}`").alias(c) for c in renamed.columns if not c.startswith("__rk")]
    return joined.select(*key_cols, *rest_left, *rest_right)


def series_window(keys: Sequence[str], order: str | Column = "month") -> WindowSpec:
    """Rows of one series in time order: the frame for lags and rolling statistics.

    A series holds one row per month, so each window partition is bounded by
    the months it spans, never by the number of records.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(order)


def series_partition(keys: Sequence[str]) -> WindowSpec:
    keys = list(keys)
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the group keys into twice the default parallelism.

    Grouped Python stages (per-series fits) are CPU-heavy but move little
    data; adaptive execution would merge their small shuffle partitions into
    one task and run every group in sequence. An explicit partition count
    keeps the groups spread over all cores.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *keys)
