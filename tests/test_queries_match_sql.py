"""Check each query against its SQL equivalent, if it has one, on typical, dirty and empty data."""

import pytest

from habitmap.queries import (
    alerting,
    alerting_sql,
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    components,
    components_sql,
    loading,
    loading_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.csv_activity_load: loading_sql.ACCEPTED_LINES,
    loading.csv_file_audit: loading_sql.FILE_AUDIT,
    loading.csv_schema_inference: loading_sql.INFERRED_COLUMNS,
    loading.cells_to_wide: loading_sql.WIDE_CELLS,
    loading.cell_family_export_job: loading_sql.FAMILY_ROWS,
    loading.cell_qualifier_census: loading_sql.QUALIFIER_STATS,
    loading.wide_to_cells: loading_sql.ACTIVITY_AS_CELLS,
    loading.append_cells_to_activity: loading_sql.UNIONED_SOURCES,
    loading.activity_upsert: loading_sql.MERGED_HISTORY,
    loading.events_user_day_features: loading_sql.USER_DAY_FEATURES,
    cleaning.missing_value_audit: cleaning_sql.MISSING_VALUE_AUDIT,
    cleaning.missing_median_fill: cleaning_sql.MEDIAN_FILLED,
    cleaning.iqr_fences: cleaning_sql.MEASURE_FENCES,
    cleaning.outlier_replace: cleaning_sql.CLEANED_HISTORY,
    cleaning.cell_outlier_replace: cleaning_sql.CLEANED_CELLS,
    cleaning.account_fences: cleaning_sql.ACCOUNT_FENCES,
    cleaning.rolling_fences: cleaning_sql.ROLLING_FENCES,
    cleaning.arrivals_stored_fences: cleaning_sql.CLEANED_ARRIVALS,
    components.measure_covariance: components_sql.MEASURE_COVARIANCES,
    clustering.nearest_center_assign: clustering_sql.NEAREST_CENTERS,
    clustering.best_center_set: clustering_sql.CENTER_SET_SCORES,
    clustering.point_silhouettes: clustering_sql.POINT_SILHOUETTES,
    clustering.silhouette_euclidean_exact: clustering_sql.LABEL_SILHOUETTES,
    profiles.cluster_profile: profiles_sql.CLUSTER_PROFILE,
    profiles.dense_cluster_members: profiles_sql.DENSE_MEMBERS,
    profiles.profile_cells_read: profiles_sql.PUBLISHED_PROFILE,
    profiles.profile_cells_upsert: profiles_sql.REPUBLISHED_PROFILE,
    profiles.profile_incremental_merge: profiles_sql.MERGED_PROFILE,
    profiles.account_profiles: profiles_sql.ACCOUNT_PROFILES,
    profiles.cluster_overlap: profiles_sql.CLUSTER_OVERLAP,
    profiles.cluster_drift: profiles_sql.WEEKLY_DRIFT,
    profiles.account_habit_shifts: profiles_sql.HABIT_SHIFTS,
    alerting.threshold_scoring: alerting_sql.SCORED_FEED,
    alerting.published_profile_scoring: alerting_sql.SCORED_BY_PUBLISHED_PROFILE,
    alerting.account_threshold_scoring: alerting_sql.SCORED_BY_ACCOUNT,
    alerting.threshold_sensitivity: alerting_sql.ALERT_VOLUME_GRID,
    alerting.walk_forward_backtest: alerting_sql.DAILY_BACKTEST,
    alerting.daily_top_anomalies: alerting_sql.TOP_DAILY_ANOMALIES,
    alerting.department_alert_rates: alerting_sql.DEPARTMENT_RATES,
    alerting.alert_episodes: alerting_sql.EPISODES,
    alerting.alert_precedents: alerting_sql.NEAREST_PRECEDENTS,
    streams.stream_csv_ingest: streams_sql.DAILY_TOTALS,
    streams.stream_cells_to_wide: streams_sql.WIDE_ROWS,
    streams.stream_fence_breaches: streams_sql.DAILY_OUTLIER_COUNTS,
    streams.stream_threshold_alerts: streams_sql.ALERTS,
    streams.stream_window_profiles: streams_sql.WINDOW_PROFILES,
}
REQUIRES_NONEMPTY_INPUT = {alerting.published_profile_scoring}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(query(spark, tables), run_sql(tables, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query not in REQUIRES_NONEMPTY_INPUT]
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_tables, query):
    assert_same_rows(
        query(spark, empty_tables), run_sql(empty_tables, SQL_BY_QUERY[query])
    )
