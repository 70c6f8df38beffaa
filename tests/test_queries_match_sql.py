"""Check that queries with exact results match their DuckDB reference SQL in column names, types and values."""

import re

import pytest

from riskframe.queries import (
    deliveries,
    deliveries_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    folds,
    folds_sql,
    importance,
    importance_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    trees,
    trees_sql,
)
from riskframe.session import materialize
from tests.support import assert_matches_sql

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

EXPECTED_SQL = {
    scoring.score_job: scoring_sql.SCORE_JOB,
    scoring.portable_model_job: scoring_sql.LAST_FOLD_MARGINS,
    scoring.sql_model_scoring: scoring_sql.LAST_FOLD_MARGINS,
    scoring.submission_job: scoring_sql.SUBMISSION_JOB,
    scoring.oof_output_job: scoring_sql.OOF_OUTPUT_JOB,
    scoring.fold_scores: scoring_sql.FOLD_SCORES,
    scoring.refitted_codes_effect: scoring_sql.REFITTED_CODES_EFFECT,
    scoring.leaf_occupancy: scoring_sql.LEAF_OCCUPANCY,
    deliveries.score_delivered_files: deliveries_sql.SCORE_DELIVERED_FILES,
    deliveries.csv_schema_inference: deliveries_sql.CSV_SCHEMA_INFERENCE,
    deliveries.csv_ingest: deliveries_sql.CSV_INGEST,
    deliveries.csv_label_scan: deliveries_sql.CSV_LABEL_SCAN,
    deliveries.csv_round_trip: deliveries_sql.CSV_ROUND_TRIP,
    deliveries.application_upsert: deliveries_sql.APPLICATION_UPSERT,
    encoding.category_vocabulary: encoding_sql.CATEGORY_VOCABULARY,
    encoding.applications_prepared: encoding_sql.APPLICATIONS_PREPARED,
    encoding.history_encode: encoding_sql.HISTORY_ENCODE,
    encoding.encode_with_stored_codes: encoding_sql.ENCODE_WITH_STORED_CODES,
    encoding.vocabulary_drift: encoding_sql.VOCABULARY_DRIFT,
    encoding.vocabulary_extend: encoding_sql.VOCABULARY_EXTEND,
    profiles.bureau_profile: profiles_sql.BUREAU_PROFILE,
    profiles.card_profile: profiles_sql.CARD_PROFILE,
    profiles.previous_profile: profiles_sql.PREVIOUS_PROFILE,
    profiles.pos_loan_profile: profiles_sql.POS_LOAN_PROFILE,
    profiles.pos_applicant_profile: profiles_sql.POS_APPLICANT_PROFILE,
    profiles.customer_order_features: profiles_sql.CUSTOMER_ORDER_FEATURES,
    features.input_key_audit: features_sql.INPUT_KEY_AUDIT,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    features.history_coverage: features_sql.HISTORY_COVERAGE,
    folds.fold_assignment: folds_sql.FOLD_ASSIGNMENT,
    folds.fold_assignment_stable: folds_sql.FOLD_ASSIGNMENT_STABLE,
    folds.fold_split: folds_sql.FOLD_SPLIT,
    evaluation.cross_validation_auc: evaluation_sql.CROSS_VALIDATION_AUC,
    evaluation.staged_auc: evaluation_sql.STAGED_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.auc_by_segment: evaluation_sql.AUC_BY_SEGMENT,
    evaluation.feature_auc_screen: evaluation_sql.FEATURE_AUC_SCREEN,
    evaluation.score_deciles: evaluation_sql.SCORE_DECILES,
    evaluation.history_outage_auc: evaluation_sql.HISTORY_OUTAGE_AUC,
    importance.importance_report: importance_sql.IMPORTANCE_REPORT,
    importance.model_store_round_trip: importance_sql.MODEL_STORE_ROUND_TRIP,
    importance.split_importance: importance_sql.SPLIT_IMPORTANCE,
    importance.top_feature_details: importance_sql.TOP_FEATURE_DETAILS,
    importance.importance_by_source: importance_sql.IMPORTANCE_BY_SOURCE,
    trees.gradient_histogram: trees_sql.GRADIENT_HISTOGRAM,
    trees.best_split_per_feature: trees_sql.BEST_SPLIT_PER_FEATURE,
}

# Together, these queries cover every operator with a separate code path for large or skewed tables.
SIZE_DEPENDENT_QUERIES = [
    encoding.history_encode,
    profiles.bureau_profile,
    profiles.pos_applicant_profile,
    deliveries.application_upsert,
    deliveries.score_delivered_files,
    evaluation.roc_curve,
    evaluation.score_deciles,
    trees.best_split_per_feature,
]


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, duck, executed_plans, query):
    assert_matches_sql(query(spark, data_dir), duck, EXPECTED_SQL[query])
    assert not SLOW_OPERATORS.search("".join(executed_plans()))


def test_plan_check_detects_slow_operators_upstream_of_checkpoint(
    spark, executed_plans
):
    materialize(spark.range(2).crossJoin(spark.range(2))).collect()
    assert SLOW_OPERATORS.search("".join(executed_plans()))


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_reference_sql(
    spark, data_dir, duck, as_if_huge, query
):
    assert_matches_sql(query(spark, data_dir), duck, EXPECTED_SQL[query])


def test_approximate_auc_is_within_tolerance(spark, data_dir, duck):
    result_df = evaluation.auc_approx(spark, data_dir)
    assert_matches_sql(
        result_df, duck, evaluation_sql.EXACT_AUC_OF_SCORES, tolerance=0.001
    )
