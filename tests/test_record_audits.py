"""Audits of record tables that read each record once, and plans that leave records where they are.

The rows built here are made up for the tests.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from harborcast.functions.columns import parse_number
from harborcast.operators import order_stats, quality
from harborcast.sources import declarations, ingest, movements


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Tables count as large, as all but the smallest do at full scale."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_not_shuffled_by_file(spark, small, no_automatic_broadcast):
    raw = spark.read.parquet(os.path.join(small, "declarations.parquet"))
    lines = spark.read.parquet(os.path.join(small, "delivery_lines.parquet"))
    for df in (declarations.harmonize_declarations(raw), ingest.ingest_declarations(lines)):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_records_are_not_shuffled_by_series(spark, small, no_automatic_broadcast):
    records = spark.range(1000).select((F.col("id") % 3).alias("key"), F.col("id").alias("v"))
    stats = order_stats.order_statistics(records, ["key"], "v", [lambda n: n - 1])
    plan = plan_of(order_stats.beside_records(records, stats, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", " -1.5 ", "+.5", "1e3", "12d", "12f", "0x1p3", "1D", "NaN", "Infinity", "", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t", False)).collect()]
    assert got == [12.0, -1.5, 0.5, 1000.0] + [None] * 9
    flows = [r[0] for r in df.select(movements.flow_value("t")).collect()]
    assert flows == [12.0, -1.5, 0.5, 1000.0] + [0.0] * 9


def test_exclusion_counts_each_row_once(spark):
    rows = [(1, 5.0)] * 3 + [(2, None), (None, None), (None, 1.0), (3, -1.0), (4, 2.0)]
    ledger, left = quality.exclusion_ledger(spark.createDataFrame(rows, "a int, v double"), [
        ("no_a", F.col("a").isNull()), ("no_v", F.col("v").isNull()), ("negative", F.col("v") < 0), ("copy", None)])
    got = [(r.rule, r.rows_in, r.removed, r.rows_out) for r in ledger.orderBy("rule_order").collect()]
    assert got == [("no_a", 8, 2, 6), ("no_v", 6, 1, 5), ("negative", 5, 1, 4), ("copy", 4, 2, 2)]
    assert sorted(tuple(r) for r in left.collect()) == [(1, 5.0), (4, 2.0)]


def test_duplicates_tell_nulls_apart(spark):
    rows = [(None, "a", 1.0), ("a", None, 1.0), ("a", None, 1.0), ("a", None, 2.0), (None, None, -0.0), (None, None, 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, v double")
    got = {r.layer: (r.rows, r.exact_surplus, r.key_surplus) for r in quality.duplicate_audit(
        [("all", df, ["x", "y"]), ("none", df.limit(0), ["x"])]).collect()}
    assert got == {"all": (6, 2, 3), "none": (0, 0, 0)}


def test_duplicates_are_found_with_few_reads(spark, workdir):
    rows = spark.range(60).select((F.col("id") % 50).alias("k"), F.lit("a").alias("v"))
    rows.write.parquet(os.path.join(workdir, "some"))
    rows.distinct().write.parquet(os.path.join(workdir, "no"))
    some, no = (spark.read.parquet(os.path.join(workdir, name)) for name in ("some", "no"))
    found = quality.duplicate_audit([("some", some, ["k"]), ("no", no, ["k"]), ("none", no.limit(0), ["k"])])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [k#") == 1
    got = {r.layer: (r.rows, r.exact_surplus, r.key_surplus) for r in found.collect()}
    assert got == {"some": (60, 10, 10), "no": (50, 0, 0), "none": (0, 0, 0)}
    nothing = quality.duplicate_audit([("none", no.filter("k < 0"), ["k"])])
    assert [tuple(r) for r in nothing.collect()] == [("none", 0, 0, 0, 0.0)]


def test_months_are_read_from_file_names_not_records(spark):
    files = [("impo_2020.zip", "Enero.csv"), ("impo_2020_b.zip", "enero.csv"), ("impo_2020_b.zip", "Marzo.csv"), ("impo_2020.zip", "x.csv"), ("impo_2020_b.zip", "x.csv")]
    found = declarations.second_deliveries(spark.createDataFrame(files * 3, "archive string, member string"))
    assert [tuple(r) for r in found.collect()] == [("impo_2020_b.zip", "enero.csv")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "enero" in plan and not [line for line in plan.splitlines() if "Filter" in line and "enero" in line]


def test_whole_tables_are_typed_alike(spark, small):
    raw = spark.read.parquet(os.path.join(small, "declarations.parquet"))
    texts = [None, "", ' "7" ', "1.797693e+308", "1.234,5", "-3.5", "12d", "NaN", "x", "0412", "1213"]
    odd = raw.limit(len(texts)).drop("fech", "adua", "naban", "pnk", "vacid").crossJoin(
        spark.createDataFrame([(t,) * 5 for t in texts], "fech string, adua string, naban string, pnk string, vacid string"))
    for table in (raw, odd):
        one, steps = declarations.harmonize_declarations(table), declarations.harmonize_whole(table)
        assert one.dtypes == steps.dtypes and one.count() == steps.count() > 0
        assert one.exceptAll(steps).count() == 0


@pytest.mark.parametrize("most", [0, 10])
def test_only_rows_that_share_a_key_are_compared_whole(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_SHARED", most)
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "a"), (None, "a")], "k int, v string")
    repeated = quality.repeated_keys([("rows", df, ["k"])])
    assert sorted(r["_rows"] for r in repeated.collect()) == [2, 3]
    assert {r.k for r in quality.repeated_key_samples(df, ["k"], repeated).collect()} == {1, 2}
    assert quality.repeated_key_samples(df, ["k"], repeated, 2).count() == 2
    distinct, removed = quality.without_copies(df)
    assert removed == 2 and sorted(map(tuple, distinct.collect()), key=str) == sorted({tuple(r) for r in df.collect()}, key=str)


def test_profile_counts_distinct_values(spark):
    rows = [(1, 0.0, "a"), (1, -0.0, None), (None, math.nan, "a"), (3, math.nan, "")]
    df = spark.createDataFrame(rows, "`a.b` int, v double, t string")
    got = {(r.source, r.column_name): (r.n_rows, r.n_nulls, r.n_distinct, r.n_types) for r in quality.schema_profile(
        [("one", df), ("two", df.select(F.col("v").cast("int").alias("t")).limit(0))]).collect()}
    assert got == {("one", "a.b"): (4, 1, 2, 1), ("one", "v"): (4, 0, 2, 1), ("one", "t"): (4, 1, 2, 2), ("two", "t"): (0, 0, 0, 2)}
