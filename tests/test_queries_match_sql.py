"""Check every query that has a SQL equivalent against it, on realistic and handwritten edge-case extracts."""

import pytest

from hallwatch.jobs import (
    exports,
    exports_sql,
    risk_history,
    risk_history_sql,
    warehouse,
    warehouse_sql,
)
from hallwatch.plans import (
    centers,
    centers_sql,
    dashboards,
    dashboards_sql,
    dimensions,
    dimensions_sql,
    distributions,
    distributions_sql,
    facts,
    facts_sql,
    fairness,
    fairness_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    inference,
    inference_sql,
    logistics,
    logistics_sql,
    results,
    results_sql,
    risk,
    risk_sql,
    validation,
    validation_sql,
)
from hallwatch.runtime import run_concurrently
from hallwatch.sources.extracts import Extracts
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    centers.center_ranking: centers_sql.TOP_CENTERS_BY_SCORE,
    centers.complaint_percentiles: centers_sql.TOP_CENTERS_BY_COMPLAINTS,
    centers.center_performance_summary: centers_sql.PERFORMANCE_SUMMARY,
    dashboards.executive_kpi_rollup: dashboards_sql.KEY_FIGURES_BY_PLACE,
    dashboards.candidate_cohort_results: dashboards_sql.COHORT_RESULTS,
    dashboards.state_session_trend: dashboards_sql.STATE_TRENDS,
    dashboards.operations_dashboard: dashboards_sql.SESSION_OPERATIONS,
    dimensions.build_dim_date: dimensions_sql.DATE_DIMENSION,
    dimensions.build_dim_center: dimensions_sql.CENTER_DIMENSION,
    dimensions.build_dim_session: dimensions_sql.SESSION_DIMENSION,
    dimensions.build_dim_candidate: dimensions_sql.CANDIDATE_DIMENSION,
    dimensions.build_dim_invigilator: dimensions_sql.INVIGILATOR_DIMENSION,
    distributions.score_summary: distributions_sql.SCORE_SUMMARY,
    distributions.score_histogram: distributions_sql.SCORE_HISTOGRAM,
    distributions.attendance_rate_histogram: distributions_sql.ATTENDANCE_HISTOGRAM,
    distributions.score_density_by_label: distributions_sql.SCORE_DENSITIES,
    distributions.state_score_summary: distributions_sql.STATE_SUMMARY,
    distributions.daily_complaints: distributions_sql.DAILY_COMPLAINTS,
    distributions.approx_score_quantiles: distributions_sql.SCORE_CUTOFFS,
    exports.ranked_report_export: exports_sql.RANKED_RECORDS,
    facts.build_fact_exam_performance: facts_sql.PERFORMANCE_FACT,
    facts.build_fact_complaint: facts_sql.COMPLAINT_FACT,
    facts.build_audit_facts: facts_sql.AUDIT_FACTS,
    facts.build_fact_invigilator_assignment: facts_sql.STAFFING_FACT,
    fairness.risk_index_fairness: fairness_sql.RISK_INDEX_GROUP_CORRELATIONS,
    features.center_features: features_sql.CENTER_FEATURES,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    forecasts.complaint_forecast: forecasts_sql.NATIONAL_FORECAST,
    forecasts.state_complaint_forecast: forecasts_sql.STATE_FORECASTS,
    forecasts.center_forecast_summary: forecasts_sql.CENTER_FORECAST_SUMMARY,
    inference.state_category_contingency: inference_sql.COMPLAINTS_BY_STATE_AND_CATEGORY,
    inference.infrastructure_correlations: inference_sql.INFRASTRUCTURE_CORRELATIONS,
    inference.pass_rate_intervals: inference_sql.PASS_RATE_INTERVALS,
    inference.center_score_outliers: inference_sql.MEAN_SCORE_OUTLIERS,
    inference.outlier_rule_metrics: inference_sql.OUTLIER_RULE_METRICS,
    inference.risk_index_auc: inference_sql.RISK_INDEX_AUC,
    inference.chi_square_state_tests: inference_sql.CHI_SQUARE_STATISTICS,
    inference.anova_camera_tiers: inference_sql.CAMERA_TIER_STATISTIC,
    logistics.expand_seats: logistics_sql.SEATS,
    logistics.assign_invigilators: logistics_sql.DUTY_ROSTER,
    logistics.invigilator_conflicts: logistics_sql.DOUBLE_BOOKINGS,
    logistics.room_staffing_coverage: logistics_sql.ROOM_COVERAGE,
    logistics.allocate_seats: logistics_sql.SEATED_CANDIDATES,
    results.publish_candidate_results: results_sql.CANDIDATE_RESULTS,
    results.results_from_subject_marks: results_sql.SUBJECT_RESULTS,
    risk.score_anomaly_index: risk_sql.SCORE_ANOMALY_INDEX,
    risk.complaint_index: risk_sql.COMPLAINT_INDEX,
    risk.attendance_index: risk_sql.ATTENDANCE_INDEX,
    risk.infrastructure_indexes: risk_sql.INFRASTRUCTURE_INDEXES,
    risk.historical_risk_index: risk_sql.HISTORICAL_RISK_INDEX,
    risk.composite_risk_top: risk_sql.RISKIEST_CENTERS,
    risk.high_risk_centers: risk_sql.WATCH_LIST,
    risk.risk_policy_comparison: risk_sql.POLICY_COMPARISON,
    risk_history.monthly_integrity_report: risk_history_sql.SNAPSHOT_SCORES,
    risk_history.risk_history_backfill: risk_history_sql.SCORES_AS_OF_EXAM_DATES,
    risk_history.latest_risk_movement: risk_history_sql.BAND_MOVEMENTS,
    validation.validate_required_columns: validation_sql.MISSING_VALUES,
    validation.validate_primary_keys: validation_sql.DUPLICATE_KEYS,
    validation.validate_foreign_keys: validation_sql.FOREIGN_KEY_VIOLATIONS,
    validation.validate_value_constraints: validation_sql.INVALID_VALUES,
    validation.reconcile_exam_records: validation_sql.CONSISTENCY_VIOLATIONS,
    warehouse.build_event_facts: warehouse_sql.EVENT_FACTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, query):
    run_concurrently(
        spark,
        lambda: assert_matches_sql(
            query(spark, sample_dir), sample_dir, REFERENCE_SQL[query]
        ),
        lambda: assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query]
        ),
    )


def test_results_can_be_published_from_subject_marks(spark, sample_dir):
    published_df = results.publish_candidate_results(
        spark, sample_dir, from_subjects=True
    )
    expected_sql = f"SELECT * EXCLUDE (reported_total, status_changed) FROM ({results_sql.SUBJECT_RESULTS})"
    assert_matches_sql(published_df, sample_dir, expected_sql)


def test_performance_fact_is_unchanged_by_hot_key_isolation(
    spark, sample_dir, awkward_dir
):
    for extracts_dir, hot_key_threshold in ((sample_dir, 7), (awkward_dir, 3)):
        fact_df = facts.fact_exam_performance(
            Extracts(spark, extracts_dir), hot_key_threshold
        )
        assert_matches_sql(fact_df, extracts_dir, facts_sql.PERFORMANCE_FACT)
