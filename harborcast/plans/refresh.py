"""The end-to-end batch refresh: both domains loaded, audited, integrated, backtested and published.

Each layer is published (staged, then swapped into place) and read back
before the next one is built from it, so the raw declarations are scanned
once and every later stage starts from a stored, lineage-free table. A
rerun on unchanged inputs rewrites every table with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import integrate as integ
from harborcast.operators import intervals, quality as qa, series
from harborcast.plans import customs, forecasting, integration, port
from harborcast.plans import quality as quality_plan
from harborcast.session import scratch_path
from harborcast.sources import declarations as decl
from harborcast.sources import movements as mv
from harborcast.sources.sinks import complete_version, new_version, write_table
from harborcast.sources.tables import read_table


def _publish(df: DataFrame, out: str, name: str, partition_by=None) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, f"{out}/{name}", partition_by=partition_by))


def run_refresh(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Build every layer as one new version under ``out``, visible at once when all is done; returns table name -> path."""
    out = new_version(spark, out)
    raw = read_table(spark, folder, "declarations")
    trusted = _publish(decl.harmonize_whole(raw).withColumn("year", F.year("month")), out,
                       "trusted/declarations", ["year"]).drop("year")
    panel = _publish(series.monthly_series(customs.with_office_key(trusted), keys=["office"]), out,
                     "trusted/customs_series")
    moves = _publish(mv.load_movements(read_table(spark, folder, "port_traffic")), out, "trusted/movements")
    flows = _publish(series.flow_totals(moves, keys=["zone"]), out, "trusted/port_series")

    layers = [
        ("raw_declarations", raw, ["archive", "member", "line_no"]),
        ("trusted_declarations", trusted, ["archive", "member", "line_no"]),
        ("movements", moves, ["zone", "operator", "cargo_type", "month"]),
        ("port_series", flows, ["zone", "month"]),
        ("customs_series", panel, ["office", "month"]),
    ]
    seen = Observation()
    repeated = qa.repeated_keys(layers, seen)
    _publish(qa.duplicate_audit(layers, repeated, seen), out, "audit/duplicate_audit")
    for i, (layer, df, key) in enumerate(layers):
        _publish(qa.repeated_key_samples(df, key, repeated.filter(F.col("_layer") == i), 5), out, f"audit/repeated_keys/{layer}")
    office_rows = trusted.filter(decl.office_key("office") == customs.MAIN_OFFICE)
    ledger, survivors = qa.exclusion_ledger(office_rows, quality_plan.analysis_rules())
    _publish(ledger, out, "audit/exclusion_ledger")
    _publish(survivors, out, "trusted/analysis_declarations")
    _publish(series.continuity_report(flows, keys=["zone"]), out, "audit/continuity_report")
    _publish(qa.movement_quality(moves, keys=["zone"]), out, "audit/movement_quality")

    office = panel.filter(F.col("office") == customs.MAIN_OFFICE)
    zone = flows.filter(F.col("zone") == port.MAIN_ZONE)
    _publish(integ.link_coverage(office, zone), out, "audit/link_coverage")
    context = [integration.exchange_rate_monthly(spark, folder), integration.climate(spark, folder)]
    integrated = _publish(integ.integrate_monthly(office.drop("office"), zone.drop("zone"), context)
                          .select(*integration.INTEGRATED_COLUMNS), out, "surface/integrated")
    calendar = _publish(integ.availability_calendar(read_table(spark, folder, "release_specs"), integrated), out,
                        "audit/availability_calendar")
    _publish(integ.unavailable_summary(calendar), out, "audit/unavailable_indicators")

    ev = forecasting.Evaluation(spark, folder, panel)
    _publish(ev.detail, out, "surface/backtest_detail")
    _publish(ev.leaderboard(), out, "surface/model_leaderboard")
    _publish(ev.champions(), out, "surface/champion_selection")
    ci = _publish(intervals.conformal_intervals(ev.champion_detail(forecasting.INTERVAL_CUTS), ["office"]), out,
                  "surface/conformal_intervals")
    _publish(intervals.interval_coverage(ci, ["office"]), out, "surface/interval_coverage")
    complete_version(spark, out)
    return {"integrated": f"{out}/surface/integrated"}


def integrated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh into a fresh folder under the shared working folder; return the integrated view."""
    out = scratch_path(spark, "refresh")
    paths = run_refresh(spark, folder, out)
    return spark.read.parquet(paths["integrated"]).select(*integration.INTEGRATED_COLUMNS)
