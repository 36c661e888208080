"""Each job with reference SQL gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from pitwise.plans import call_features_sql as fsql
from pitwise.plans import feature_jobs, modelling, monitoring_jobs
from pitwise.plans import modelling_sql as msql
from pitwise.plans import logged_scores_sql as lsql
from tests.helpers import same_rows

CASES = [
    (feature_jobs.load_support_calls_checked, fsql.LOAD_SUPPORT_CALLS_SQL),
    (feature_jobs.current_call_versions, fsql.CURRENT_CALL_VERSIONS_SQL),
    (feature_jobs.drop_outcome_columns, fsql.DROP_OUTCOME_COLUMNS_SQL),
    (feature_jobs.quarantine_bad_calls, fsql.QUARANTINE_BAD_CALLS_SQL),
    (feature_jobs.build_call_features, fsql.BUILD_CALL_FEATURES_SQL),
    (feature_jobs.build_call_features_reference, fsql.BUILD_CALL_FEATURES_REFERENCE_SQL),
    (feature_jobs.parse_call_instants, fsql.PARSE_CALL_INSTANTS_SQL),
    (feature_jobs.localize_checkins, fsql.LOCALIZE_CHECKINS_SQL),
    (feature_jobs.point_in_time_flags, fsql.POINT_IN_TIME_FLAGS_SQL),
    (feature_jobs.relative_call_times, fsql.RELATIVE_CALL_TIMES_SQL),
    (feature_jobs.hotel_zone_check, fsql.HOTEL_ZONE_CHECK_SQL),
    (feature_jobs.label_corrections, fsql.LABEL_CORRECTIONS_SQL),
    (feature_jobs.weekday_label_rates, fsql.WEEKDAY_LABEL_RATES_SQL),
    (modelling.split_model_rows, msql.SPLIT_MODEL_ROWS_SQL),
    (modelling.split_summary, msql.SPLIT_SUMMARY_SQL),
    (modelling.sample_calls_fraction, msql.SAMPLE_CALLS_FRACTION_SQL),
    (modelling.category_levels, msql.CATEGORY_LEVELS_SQL),
    (modelling.level_label_rates, msql.LEVEL_LABEL_RATES_SQL),
    (monitoring_jobs.clean_model_scores, lsql.CLEAN_MODEL_SCORES_SQL),
    (monitoring_jobs.logged_threshold_flags, lsql.LOGGED_THRESHOLD_FLAGS_SQL),
    (monitoring_jobs.logged_scores_with_labels, lsql.LOGGED_SCORES_WITH_LABELS_SQL),
    (monitoring_jobs.logged_model_comparison, lsql.LOGGED_MODEL_COMPARISON_SQL),
    (monitoring_jobs.logged_cutoff_counts, lsql.LOGGED_CUTOFF_COUNTS_SQL),
    (monitoring_jobs.logged_roc_curve, lsql.LOGGED_ROC_CURVE_SQL),
    (monitoring_jobs.logged_roc_at_cutoffs, lsql.LOGGED_ROC_AT_CUTOFFS_SQL),
    (monitoring_jobs.logged_auc, lsql.LOGGED_AUC_SQL),
    (monitoring_jobs.logged_auc_differences, lsql.LOGGED_AUC_DIFFERENCES_SQL),
    (monitoring_jobs.logged_best_cutoff, lsql.LOGGED_BEST_CUTOFF_SQL),
    (monitoring_jobs.forest_cutoff_rule, lsql.FOREST_CUTOFF_RULE_SQL),
    (monitoring_jobs.unscored_calls, lsql.UNSCORED_CALLS_SQL),
    (monitoring_jobs.logged_version_comparison, lsql.LOGGED_VERSION_COMPARISON_SQL),
    (monitoring_jobs.logged_confusion_by_channel, lsql.LOGGED_CONFUSION_BY_CHANNEL_SQL),
    (monitoring_jobs.logged_daily_flag_rates, lsql.LOGGED_DAILY_FLAG_RATES_SQL),
    (monitoring_jobs.logged_score_drift, lsql.LOGGED_SCORE_DRIFT_SQL),
    (feature_jobs.hotel_core_topic_rates, fsql.HOTEL_CORE_TOPIC_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, sf001, duck001, job, sql):
    ok, only_spark, only_sql = same_rows(job(spark, sf001).collect(), duck001.sql(sql).fetchall())
    assert ok, (only_spark, only_sql)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "quarantine_bad_calls", "build_call_features", "hotel_zone_check", "label_corrections",
    "logged_scores_with_labels", "logged_cutoff_counts", "logged_auc", "unscored_calls", "split_model_rows",
    "logged_score_drift", "hotel_core_topic_rates", "logged_best_cutoff", "logged_auc_differences",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_equals_reference_sql_on_odd_tables(spark, data_root, job, sql):
    import os

    from tests.conftest import duck_connection

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    ok, only_spark, only_sql = same_rows(job(spark, folder).collect(), duck_connection(folder).sql(sql).fetchall())
    assert ok, (only_spark, only_sql)
