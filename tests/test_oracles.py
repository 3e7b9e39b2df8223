"""Every job with reference SQL gives the same rows as DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from panelindex.plans import ingest, ingest_sql, reports, reports_sql, scoring, scoring_sql, trends, trends_sql

CASES = {
    "latest_drivers": (scoring.latest_drivers, scoring_sql.LATEST_DRIVERS_SQL),
    "build_features": (scoring.features_of, scoring_sql.BUILD_FEATURES_SQL),
    "build_scores": (scoring.build_scores, scoring_sql.BUILD_SCORES_SQL),
    "build_rankings": (scoring.build_rankings, scoring_sql.BUILD_RANKINGS_SQL),
    "explain_scores": (scoring.explain_all, scoring_sql.EXPLAIN_SCORES_SQL),
    "leaderboard": (scoring.leaderboard, scoring_sql.LEADERBOARD_SQL),
    "impute_by_entity": (scoring.impute_by_entity, scoring_sql.IMPUTE_BY_ENTITY_SQL),
    "minmax_by_entity": (scoring.minmax_by_entity, scoring_sql.MINMAX_BY_ENTITY_SQL),
    "scale_fixed_range": (scoring.scale_fixed_range, scoring_sql.SCALE_FIXED_RANGE_SQL),
    "component_scores": (scoring.component_scores, scoring_sql.COMPONENT_SCORES_SQL),
    "composite_strict": (scoring.composite_strict, scoring_sql.COMPOSITE_STRICT_SQL),
    "composite_reweighted": (scoring.composite_reweighted, scoring_sql.COMPOSITE_REWEIGHTED_SQL),
    "band_label": (scoring.band_label_query, scoring_sql.BAND_LABEL_SQL),
    "contributions": (scoring.contributions, scoring_sql.CONTRIBUTIONS_SQL),
    "rolling_mean": (scoring.rolling_mean, scoring_sql.ROLLING_MEAN_SQL),
    "rolling_volatility": (scoring.rolling_volatility, scoring_sql.ROLLING_VOLATILITY_SQL),
    "trend_flag": (scoring.trend_flag, scoring_sql.TREND_FLAG_SQL),
    "daily_rank": (scoring.daily_rank, scoring_sql.DAILY_RANK_SQL),
    "rank_change": (scoring.rank_change, scoring_sql.RANK_CHANGE_SQL),
    "latest_snapshot": (scoring.latest_snapshot, scoring_sql.LATEST_SNAPSHOT_SQL),
    "trailing_days": (scoring.trailing_days, scoring_sql.TRAILING_DAYS_SQL),
    "unpivot_components": (scoring.unpivot_components, scoring_sql.UNPIVOT_COMPONENTS_SQL),
    "compare_entities": (scoring.compare_entities, scoring_sql.COMPARE_ENTITIES_SQL),
    "assemble_panel": (scoring.assemble_panel, scoring_sql.ASSEMBLE_PANEL_SQL),
    "zscore_anomalies": (reports.zscore_anomalies, reports_sql.ZSCORE_ANOMALIES_SQL),
    "top_anomalies": (reports.top_anomalies, reports_sql.TOP_ANOMALIES_SQL),
    "scores_on_anomaly_days": (reports.scores_on_anomaly_days, reports_sql.SCORES_ON_ANOMALY_DAYS_SQL),
    "entity_summary": (reports.entity_summary, reports_sql.ENTITY_SUMMARY_SQL),
    "label_distribution": (reports.label_distribution, reports_sql.LABEL_DISTRIBUTION_SQL),
    "seasonal_profile": (reports.seasonal_profile, reports_sql.SEASONAL_PROFILE_SQL),
    "monthly_average": (reports.monthly_average, reports_sql.MONTHLY_AVERAGE_SQL),
    "correlation_matrix": (reports.correlation_matrix, reports_sql.CORRELATION_MATRIX_SQL),
    "entity_profile": (reports.entity_profile, reports_sql.ENTITY_PROFILE_SQL),
    "score_distribution": (reports.score_distribution, reports_sql.SCORE_DISTRIBUTION_SQL),
    "coverage_counts": (reports.coverage_counts, reports_sql.COVERAGE_COUNTS_SQL),
    "score_history": (reports.score_history, reports_sql.SCORE_HISTORY_SQL),
    "metric_history": (reports.metric_history, reports_sql.METRIC_HISTORY_SQL),
    "rank_history": (reports.rank_history, reports_sql.RANK_HISTORY_SQL),
    "forecast_listing": (reports.forecast_listing, reports_sql.FORECAST_LISTING_SQL),
    "entity_listing": (reports.entity_listing, reports_sql.ENTITY_LISTING_SQL),
    "forecast_summary": (reports.forecast_summary, reports_sql.FORECAST_SUMMARY_SQL),
    "check_missing": (reports.check_missing, reports_sql.CHECK_MISSING_SQL),
    "check_duplicates": (reports.check_duplicates, reports_sql.CHECK_DUPLICATES_SQL),
    "check_ranges": (reports.check_ranges, reports_sql.CHECK_RANGES_SQL),
    "check_constraints": (reports.check_constraints, reports_sql.CHECK_CONSTRAINTS_SQL),
    "stress_episodes": (trends.stress_episodes, trends_sql.STRESS_EPISODES_SQL),
    "weekly_movers": (trends.weekly_movers, trends_sql.WEEKLY_MOVERS_SQL),
    "forecast_accuracy": (trends.forecast_accuracy, trends_sql.FORECAST_ACCURACY_SQL),
    "place_timeline": (trends.place_timeline, trends_sql.PLACE_TIMELINE_SQL),
    "calendar_dimension": (ingest.calendar_dimension_query, ingest_sql.CALENDAR_DIMENSION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", ["latest_drivers", "build_scores", "build_features", "build_rankings", "zscore_anomalies"])
def test_matches_reference_sql_on_smallest_scale(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf0001), sql, sf0001)
