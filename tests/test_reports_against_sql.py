"""Each report equals its reference SQL run by DuckDB over the same tables."""

import pytest
from compare import assert_same, duck

from clickcast.plans import feature_reports as fr
from clickcast.plans import encoding_reports as enc
from clickcast.plans import events_job, model_reports as mr, outcomes as oc, quality as q
from clickcast.sources import events

CASES = [
    (enc.project_columns, enc.FEATURE_COLUMNS_SQL),
    (enc.union_all, enc.CORPUS_WITH_SOURCE_SQL),
    (enc.vocabulary_fit, enc.VOCABULARY_SQL),
    (enc.category_index, enc.IMPRESSION_INDEX_SQL),
    (enc.unseen_categories, enc.UNSEEN_REQUEST_VALUES_SQL),
    (enc.one_hot_encode, enc.ONE_HOT_SLOTS_SQL),
    (enc.assemble_features, enc.ASSEMBLED_SLOTS_SQL),
    (enc.feature_layout, enc.FEATURE_LAYOUT_SQL),
    (enc.label_index, enc.CLASS_LABELS_SQL),
    (enc.standardization_scales, enc.SLOT_SCALES_SQL),
    (q.dedupe_impressions, q.DISTINCT_IMPRESSIONS_SQL),
    (q.duplicate_id_report, q.REPEATED_IDS_SQL),
    (q.ctr_by_hour, q.HOURLY_CTR_SQL),
    (q.ctr_by_feature_value, q.FEATURE_VALUE_CTR_SQL),
    (q.column_profile, q.COLUMN_PROFILE_SQL),
    (q.label_balance_by_day, q.DAILY_LABEL_BALANCE_SQL),
    (q.input_check_report, q.INPUT_CHECKS_SQL),
    (q.feature_auc_screen, q.INT_FEATURE_AUC_SQL),
    (fr.device_history_features, fr.DEVICE_HISTORY_SQL),
    (fr.feature_drift_report, fr.FEATURE_DRIFT_SQL),
    (oc.outcome_label_merge, oc.LABELED_REQUESTS_SQL),
    (oc.outcome_conflict_report, oc.OUTCOME_CONFLICTS_SQL),
    (oc.outcome_coverage_by_hour, oc.OUTCOME_COVERAGE_SQL),
    (mr.logistic_fit_one_feature, mr.ONE_FEATURE_CLOSED_FORM_SQL),
    (mr.threshold_predict, mr.SITE_RATE_PREDICTION_SQL),
    (mr.best_model_params, mr.STAGE_PARAMS_SQL),
    (mr.kfold_split, mr.HASHED_FOLDS_SQL),
    (mr.fold_class_balance, mr.FOLD_BALANCE_SQL),
    (events_job.impressions_from_events, events.EVENT_IMPRESSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)
