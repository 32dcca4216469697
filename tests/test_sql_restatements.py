"""Each query against its SQL restatement run by DuckDB over the same stored tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from harborcast.plans import customs, forecasting, ingest, integration, outlook, port, quality, series_reports

CASES = {
    "harmonize_declarations": (customs.harmonize_declarations, customs.HARMONIZE_DECLARATIONS_SQL,
                               ["archive", "member", "line_no"]),
    "filter_by_code": (customs.filter_by_code, customs.FILTER_BY_CODE_SQL, ["archive", "member", "line_no"]),
    "monthly_series": (customs.monthly_series, customs.MONTHLY_SERIES_SQL, ["office", "month"]),
    "record_unit_value": (customs.record_unit_value, customs.RECORD_UNIT_VALUE_SQL,
                          ["archive", "member", "line_no"]),
    "change_contribution": (customs.change_contribution, customs.CHANGE_CONTRIBUTION_SQL, ["rank"]),
    "share_ranking": (customs.share_ranking, customs.SHARE_RANKING_SQL, ["rank"]),
    "unit_value_by_category": (customs.unit_value_by_category, customs.UNIT_VALUE_BY_CATEGORY_SQL, ["rank"]),
    "movement_load": (port.movement_load, port.MOVEMENT_LOAD_SQL, None),
    "flow_totals": (port.flow_totals, port.FLOW_TOTALS_SQL, ["zone", "month"]),
    "zone_movement_extract": (port.zone_movement_extract, port.ZONE_MOVEMENT_EXTRACT_SQL, None),
    "category_flow_share": (port.category_flow_share, port.CATEGORY_FLOW_SHARE_SQL, ["zone", "month", "cargo_type"]),
    "concentration_by_period": (port.concentration_by_period, port.CONCENTRATION_BY_PERIOD_SQL, ["month"]),
    "resample_monthly": (integration.resample_monthly, integration.RESAMPLE_MONTHLY_SQL, ["month", "rule"]),
    "official_totals_merge": (integration.official_totals_merge, integration.OFFICIAL_TOTALS_MERGE_SQL,
                              ["office", "month"]),
    "revision_diff": (integration.revision_diff, integration.REVISION_DIFF_SQL, ["office", "month", "variable"]),
    "completeness": (quality.completeness, quality.COMPLETENESS_SQL, ["month", "variable"]),
    "unknown_codes": (quality.unknown_codes, quality.UNKNOWN_CODES_SQL, ["column_name"]),
    "lag_features": (series_reports.lag_features, series_reports.LAG_FEATURES_SQL, ["office", "month"]),
    "trailing_mean": (series_reports.trailing_mean, series_reports.TRAILING_MEAN_SQL, ["office", "month"]),
    "seasonal_index": (series_reports.seasonal_index, series_reports.SEASONAL_INDEX_SQL, ["office", "month_number"]),
    "largest_moves": (series_reports.largest_moves, series_reports.LARGEST_MOVES_SQL, ["office", "rank"]),
    "robust_zscore": (series_reports.robust_zscore, series_reports.ROBUST_ZSCORE_SQL, ["office", "month"]),
    "distribution_profile": (series_reports.distribution_profile, series_reports.DISTRIBUTION_PROFILE_SQL,
                             ["office"]),
    "series_summary": (series_reports.series_summary, series_reports.SERIES_SUMMARY_SQL, ["office", "measure"]),
    "specialization_profile": (port.specialization_profile, port.SPECIALIZATION_PROFILE_SQL,
                               ["operator", "cargo_type"]),
    "activity_matrix": (port.activity_matrix, port.ACTIVITY_MATRIX_SQL, ["operator", "year"]),
    "reporting_lifespan": (port.reporting_lifespan, port.REPORTING_LIFESPAN_SQL, ["operator"]),
    "like_for_like_concentration": (port.like_for_like_concentration, port.LIKE_FOR_LIKE_CONCENTRATION_SQL,
                                    ["year"]),
    "category_series": (port.category_series, port.CATEGORY_SERIES_SQL, ["zone", "month"]),
    "integrate_monthly": (integration.integrate_monthly, integration.INTEGRATE_MONTHLY_SQL, ["month"]),
    "link_coverage": (integration.link_coverage, integration.LINK_COVERAGE_SQL, None),
    "reconcile_totals": (integration.reconcile_totals, integration.RECONCILE_TOTALS_SQL, ["office", "month"]),
    "cross_domain_ratio": (integration.cross_domain_ratio, integration.CROSS_DOMAIN_RATIO_SQL, None),
    "value_coherence": (quality.value_coherence, quality.VALUE_COHERENCE_SQL, ["office"]),
    "weight_coherence": (quality.weight_coherence, quality.WEIGHT_COHERENCE_SQL, ["office"]),
    "monthly_coverage": (quality.monthly_coverage, quality.MONTHLY_COVERAGE_SQL, ["office", "month"]),
    "movement_quality": (quality.movement_quality, quality.MOVEMENT_QUALITY_SQL, ["zone", "flow"]),
    "event_overlay": (integration.event_overlay, integration.EVENT_OVERLAY_SQL, ["month", "event"]),
    "availability_calendar": (integration.availability_calendar, integration.AVAILABILITY_CALENDAR_SQL,
                              ["variable", "target_month"]),
    "forecast_eligibility": (quality.forecast_eligibility, integration.FORECAST_ELIGIBILITY_SQL, ["indicator"]),
    "continuity_report": (port.continuity_report, port.CONTINUITY_REPORT_SQL, ["zone"]),
    "densify_calendar": (quality.densify_calendar, quality.DENSIFY_CALENDAR_SQL, ["office", "month"]),
    "exclusion_ledger": (quality.exclusion_ledger, quality.EXCLUSION_LEDGER_SQL, ["rule_order"]),
    "stage_funnel": (quality.stage_funnel, quality.STAGE_FUNNEL_SQL, ["stage_order"]),
    "duplicate_audit": (quality.duplicate_audit, quality.DUPLICATE_AUDIT_SQL, ["layer"]),
    "code_format_audit": (quality.code_format_audit, quality.CODE_FORMAT_AUDIT_SQL, ["column_name"]),
    "concentration_index": (integration.concentration_index, integration.CONCENTRATION_INDEX_SQL, ["dimension"]),
    "rebase_index": (integration.rebase_index, integration.REBASE_INDEX_SQL, ["month"]),
    "exogenous_lags": (integration.exogenous_lags, integration.EXOGENOUS_LAGS_SQL, ["office", "month"]),
    "price_mix_effect": (customs.price_mix_effect, customs.PRICE_MIX_EFFECT_SQL, ["chapter"]),
    "rolling_features": (series_reports.rolling_features, series_reports.ROLLING_FEATURES_SQL, ["office", "month"]),
    "stationarize": (series_reports.stationarize, series_reports.STATIONARIZE_SQL, ["office", "month"]),
    "calendar_features": (forecasting.calendar_features, series_reports.CALENDAR_FEATURES_SQL, ["office", "month"]),
    "endpoint_growth": (series_reports.endpoint_growth, series_reports.ENDPOINT_GROWTH_SQL, ["office", "component"]),
    "growth_decomposition": (series_reports.growth_decomposition, series_reports.GROWTH_DECOMPOSITION_SQL,
                             ["office", "component"]),
    "subperiod_comparison": (series_reports.subperiod_comparison, series_reports.SUBPERIOD_COMPARISON_SQL,
                             ["office", "segment"]),
    "classical_decomposition": (series_reports.classical_decomposition, series_reports.CLASSICAL_DECOMPOSITION_SQL,
                                ["office", "month"]),
    "change_points": (series_reports.change_points, series_reports.CHANGE_POINTS_SQL, ["office", "split_month"]),
    "extreme_months": (series_reports.extreme_months, series_reports.EXTREME_MONTHS_SQL, ["office", "measure", "month"]),
    "extreme_cooccurrence": (series_reports.extreme_cooccurrence, series_reports.EXTREME_COOCCURRENCE_SQL,
                             ["office", "month"]),
    "autocorrelation": (series_reports.autocorrelation, series_reports.AUTOCORRELATION_SQL, ["office", "lag"]),
    "heteroscedasticity": (series_reports.heteroscedasticity, series_reports.HETEROSCEDASTICITY_SQL, ["office"]),
    "declaration_ingest": (ingest.declaration_ingest, ingest.DECLARATION_INGEST_SQL, ["archive", "member", "line_no"]),
    "ingest_report": (ingest.ingest_report, ingest.INGEST_REPORT_SQL, ["archive", "member"]),
    "member_manifest": (ingest.member_manifest, ingest.MEMBER_MANIFEST_SQL, ["archive", "member"]),
    "domain_violations": (quality.domain_violations, quality.DOMAIN_VIOLATIONS_SQL, ["variable"]),
    "value_histogram": (series_reports.value_histogram, series_reports.VALUE_HISTOGRAM_SQL, ["bin"]),
    "top_record_concentration": (series_reports.top_record_concentration, series_reports.TOP_RECORD_CONCENTRATION_SQL,
                                 ["office", "cut"]),
    "cross_correlation": (series_reports.cross_correlation, series_reports.CROSS_CORRELATION_SQL,
                          ["variable", "mode", "lag"]),
    "best_usable_lag": (series_reports.best_usable_lag, series_reports.BEST_USABLE_LAG_SQL, ["variable", "mode"]),
    "extreme_crosstab": (series_reports.extreme_crosstab, series_reports.EXTREME_CROSSTAB_SQL, ["origin", "chapter"]),
    "event_coincidence": (outlook.event_coincidence, outlook.EVENT_COINCIDENCE_SQL, ["event", "series"]),
    "feature_matrix": (forecasting.feature_matrix, forecasting.FEATURE_MATRIX_SQL, ["office", "month"]),
    "baseline_backtest": (forecasting.baseline_backtest, forecasting.BASELINE_BACKTEST_SQL,
                          ["office", "model", "n_cuts", "mode", "position"]),
    "leakage_audit": (forecasting.leakage_audit, forecasting.LEAKAGE_AUDIT_SQL, ["office", "feature"]),
    "calibrate_alerts": (forecasting.calibrate_alerts, forecasting.CALIBRATE_ALERTS_SQL, ["office"]),
    "schema_profile": (quality.schema_profile, quality.SCHEMA_PROFILE_SQL, ["source", "column_name"]),
    "unavailable_indicators": (integration.unavailable_indicators, integration.UNAVAILABLE_INDICATORS_SQL,
                               ["variable"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    fn, sql, keys = CASES[name]
    got_df = fn(spark, folder)
    got = got_df.toPandas()
    want = duck(folder).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert_same_rows(got, want, sort_by=keys)
