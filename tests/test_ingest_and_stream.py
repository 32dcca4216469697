"""File jobs: line parsing against a direct parser, restartable landing, and the incremental stream."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from harborcast.plans import customs
from harborcast.sources import ingest, official
from harborcast.sources import declarations as decl
from harborcast.streaming import monthly_totals as mt
from harborcast.sources.sinks import (current_version, new_version, publish_table, read_bucketed, read_published, write_bucketed,
                                      write_table)

MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
          "noviembre", "diciembre"]


def month_no(member: str):
    folded = "".join(c for c in unicodedata.normalize("NFD", member.lower()) if unicodedata.category(c) != "Mn")
    return next((i + 1 for i, m in enumerate(MONTHS) if m in folded), None)


def clean_name(h: str) -> str:
    t = h.strip().replace('"', "").replace("ï»¿", "").strip()
    while t and not t[0].isalpha():
        t = t[1:]
    return t.upper()


def direct_parse(pdf: pd.DataFrame):
    """Per file: (separator, names, kept line numbers, malformed line numbers); and the skipped files."""
    files = {}
    for (a, m), g in pdf.sort_values("line_no").groupby(["archive", "member"]):
        lines = list(zip(g["line_no"], g["line"]))
        header = lines[0][1]
        sep = ";" if header.count(";") > header.count(",") else ","
        names = [clean_name(h) for h in header.split(sep)]
        kept, bad = [], []
        for no, line in lines[1:]:
            if line.strip() == "":
                continue
            (kept if len(line.split(sep)) == len(names) else bad).append(no)
        files[(a, m)] = (sep, names, kept, bad)
    have = {(a, month_no(m)) for (a, m) in files if not a.endswith("_b.zip")}
    skipped = {(a, m) for (a, m) in files if a.endswith("_b.zip") and (a[:-6] + ".zip", month_no(m)) in have}
    return files, skipped


def test_ingest_matches_direct_parse(spark, small):
    path = os.path.join(small, "delivery_lines.parquet")
    lines = spark.read.parquet(path)
    files, skipped = direct_parse(pd.read_parquet(path))
    records, quarantine, _ = ingest.declaration_records(lines)
    got = {(r.archive, r.member, r.line_no) for r in records.select("archive", "member", "line_no").collect()}
    want = {(a, m, n) for (a, m), f in files.items() if (a, m) not in skipped for n in f[2]}
    assert got == want
    bad = {(r.archive, r.member, r.line_no) for r in quarantine.collect()}
    assert bad == {(a, m, n) for (a, m), f in files.items() if (a, m) not in skipped for n in f[3]}
    report = {(r.archive, r.member): r for r in ingest.ingest_report(lines).collect()}
    assert set(report) == set(files)
    for key, (sep, names, kept, malformed) in files.items():
        r = report[key]
        assert (r.separator, r.n_columns, r.n_records, r.discarded_lines, r.skipped) == (
            sep, len(names), len(kept), len(malformed), key in skipped)
        assert list(r.missing_columns) == [c for c in ingest.RAW_COLUMNS if c not in names]


def test_ingest_values_follow_the_cleaning_rules(spark, small):
    lines = spark.read.parquet(os.path.join(small, "delivery_lines.parquet"))
    records = ingest.ingest_declarations(lines).alias("r")
    raw = (ingest.parsed_lines(lines).filter(F.col("status") == "record")
           .select(*decl.trusted_projection(F.col("separator") == ";")).alias("t"))
    joined = records.join(raw, ["archive", "member", "line_no"])
    assert joined.count() == records.count()
    for c in ("month", "office", "tariff_code", "cif_usd", "net_kg", "freight_usd"):
        assert joined.filter(~F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}"))).count() == 0


def test_landing_restarts_without_duplicates(spark, small, workdir):
    lines = spark.read.parquet(os.path.join(small, "delivery_lines.parquet"))
    expected = ingest.ingest_declarations(lines).count()
    out = os.path.join(workdir, "landing")
    # A run that stopped after writing records but before its ledger commit.
    ingest.ingest_declarations(lines).withColumn("year", F.year("month")).withColumn("run_id", F.lit("stopped")) \
        .write.partitionBy("year", "run_id").parquet(os.path.join(out, "records"))
    ingest.write_ingest(lines, out)
    assert ingest.read_ingested(spark, out).count() == expected
    ingest.write_ingest(lines, out)
    assert ingest.read_ingested(spark, out).count() == expected
    assert ingest.read_ingested(spark, out, "ledger").count() == lines.select("archive", "member").distinct().count()


def test_stream_restart_equals_batch(spark, tiny, workdir):
    src = os.path.join(workdir, "incoming")
    os.makedirs(src)
    pdf = pd.read_parquet(os.path.join(tiny, "declarations.parquet"))
    parts = [pdf.iloc[i::4] for i in range(4)]
    for i in range(2):
        parts[i].to_parquet(os.path.join(src, f"part-{i}.parquet"), index=False)
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    mt.start_monthly_totals(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    for i in range(2, 4):
        parts[i].to_parquet(os.path.join(src, f"part-{i}.parquet"), index=False)
    mt.start_monthly_totals(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert len(mt.committed_versions(spark, sink)) == 4
    got = mt.read_monthly_totals(spark, sink).toPandas().sort_values(["office", "month"]).reset_index(drop=True)
    want = customs.monthly_series(spark, tiny).toPandas().sort_values(["office", "month"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["n_records"].to_numpy() == want["n_records"].to_numpy()).all()
    assert got["cif_usd"].to_numpy() == pytest.approx(want["cif_usd"].to_numpy(), rel=1e-9)


def test_old_versions_of_totals_go(spark, workdir):
    sink = os.path.join(workdir, "totals")
    upsert = mt.UpsertBatch(sink)
    rows = [("1", None, "a", i, *[float(i)] * len(mt.CUSTOMS_MEASURES), 1) for i in range(5)]
    columns = ", ".join(["office string", "month date", "archive string", "month_no int", *[f"{m} double" for m in mt.CUSTOMS_MEASURES], "n_records long"])
    for i, row in enumerate(rows):
        upsert(spark.createDataFrame([row], columns), i)
        upsert(spark.createDataFrame([row], columns), i)
    assert mt.committed_versions(spark, sink) == [2, 3, 4]
    assert spark.read.parquet(mt.version_path(sink, 4)).count() == 5


def test_vintage_upsert_equals_the_merge_of_all_vintages(spark, small, workdir):
    from harborcast.sources import official

    rows = spark.read.parquet(os.path.join(small, "official_totals.parquet"))
    vintages = sorted(r.vintage for r in rows.select("vintage").distinct().collect())
    store = os.path.join(workdir, "official")
    for v in reversed(vintages):
        official.upsert_vintage(spark, store, rows.filter(F.col("vintage") == v))
    official.upsert_vintage(spark, store, rows.filter(F.col("vintage") == vintages[-1]))
    got = read_published(spark, os.path.join(store, "latest")).toPandas().sort_values(["office", "month"])
    want = official.merge_latest_vintage(rows).toPandas().sort_values(["office", "month"])
    assert len(got) == len(want)
    assert (got["vintage"].to_numpy() == want["vintage"].to_numpy()).all()
    assert (got["revised"].to_numpy() == want["revised"].to_numpy()).all()


def test_a_new_vintage_leaves_stored_rows_where_they_are(spark, small, workdir):
    rows = spark.read.parquet(os.path.join(small, "official_totals.parquet"))
    merged = official.merge_latest_vintage(rows).withColumn("key", official._key())
    stored = read_bucketed(spark, write_bucketed(merged, os.path.join(workdir, "a"), ["key"], 16), ["key"], 16)
    incoming = spark.read.parquet(write_bucketed(merged, os.path.join(workdir, "b"), ["key"], 2))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = official.vintage_join(stored, incoming)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert joined.exceptAll(merged.select(joined.columns)).isEmpty() and joined.count() == merged.count()


def test_partitioned_tables_are_written_without_sorting_their_rows(spark, workdir):
    path = os.path.join(workdir, "parts")
    rows = spark.range(500).select("id", F.when(F.col("id") % 50 > 0, F.col("id") % 50).alias("part"))
    write_table(rows, path, partition_by=["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    got = spark.read.parquet(path)
    assert got.count() == 500 and got.exceptAll(rows.select("id", F.col("part").cast("int"))).isEmpty()


def test_trusted_declarations_are_published_by_reference_year(spark, tiny, workdir):
    trusted = decl.harmonize_declarations(spark.read.parquet(os.path.join(tiny, "declarations.parquet")))
    path = os.path.join(workdir, "trusted")
    decl.write_trusted_declarations(trusted, path)
    decl.write_trusted_declarations(trusted, path)
    years = {d for d in os.listdir(os.path.join(current_version(spark, path), "table")) if d.startswith("year=")}
    assert years and len(years) == trusted.select(F.year("month")).distinct().count()
    assert read_published(spark, path).count() == trusted.count()


def test_refresh_publishes_every_layer_and_reruns_identically(spark, tiny, workdir):
    from harborcast.plans import refresh

    out = os.path.join(workdir, "published")
    refresh.run_refresh(spark, tiny, out)
    tables = ["trusted/declarations", "trusted/customs_series", "trusted/movements", "trusted/port_series",
              "trusted/analysis_declarations", "audit/duplicate_audit", "audit/continuity_report",
              "audit/movement_quality", "audit/link_coverage", "audit/exclusion_ledger",
              "audit/availability_calendar", "audit/unavailable_indicators", "surface/integrated",
              "surface/backtest_detail", "surface/model_leaderboard", "surface/champion_selection",
              "surface/conformal_intervals", "surface/interval_coverage"]
    first_version = current_version(spark, out)
    first = {t: sorted(map(tuple, spark.read.parquet(os.path.join(first_version, t)).collect()), key=repr) for t in tables}
    refresh.run_refresh(spark, tiny, out)
    for t in tables:
        again = sorted(map(tuple, spark.read.parquet(os.path.join(current_version(spark, out), t)).collect()), key=repr)
        assert again == first[t], t
    assert current_version(spark, out) != first_version


def test_a_publish_that_stops_leaves_the_table_before_it(spark, workdir):
    path = os.path.join(workdir, "table")
    write_table(spark.range(1), new_version(spark, path) + "/table")  # stopped before the first version was complete
    assert current_version(spark, path) is None
    publish_table(spark.range(3), path)
    write_table(spark.range(5), new_version(spark, path) + "/table")
    assert read_published(spark, path).count() == 3
    publish_table(spark.range(7), path)
    assert read_published(spark, path).count() == 7
