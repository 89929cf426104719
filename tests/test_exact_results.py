"""Test every job that is expressible in SQL against its reference query run in DuckDB."""

import pytest

from foldwise.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preprocessing,
    preprocessing_sql,
    records,
    records_sql,
    scoring,
    scoring_sql,
    searches,
    searches_sql,
)
from tests.support import assert_same_rows, get_executed_plan, run_sql

# Jobs that use the same plan regardless of group and lookup table sizes.
NON_ADAPTIVE_CASES = {
    ingestion.ingest_exam_csv: ingestion_sql.LINE_STATUS_SQL,
    ingestion.csv_type_inference: ingestion_sql.FIELD_TYPES_SQL,
    preprocessing.cleaning_audit: preprocessing_sql.SITE_CLEANING_COUNTS_SQL,
    preprocessing.quarantine_invalid_exams: preprocessing_sql.REJECTED_EXAMS_SQL,
    preprocessing.stratified_folds: preprocessing_sql.CONSECUTIVE_FOLDS_SQL,
    preprocessing.export_fold_splits: preprocessing_sql.FOLD_SPLIT_SUMMARY_SQL,
    preprocessing.balanced_class_weights: preprocessing_sql.BALANCED_WEIGHTS_SQL,
    preprocessing.scaler_fit: preprocessing_sql.SCALER_SQL,
    preprocessing.scale_later_exams: preprocessing_sql.SCALED_LATER_EXAMS_SQL,
    preprocessing.training_fold_scalers: preprocessing_sql.FOLD_SCALERS_SQL,
    preprocessing.write_feature_tables: preprocessing_sql.SCALED_FEATURES_SQL,
    exploration.numeric_histograms: exploration_sql.HISTOGRAMS_SQL,
    exploration.density_curves: exploration_sql.DENSITY_CURVES_SQL,
    exploration.box_summary: exploration_sql.BOX_PLOTS_SQL,
    exploration.box_outliers: exploration_sql.OUTLIERS_SQL,
    exploration.category_counts: exploration_sql.CODE_COUNTS_SQL,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS_SQL,
    exploration.pair_density: exploration_sql.PAIR_BINS_SQL,
    exploration.explore_exams: exploration_sql.COLUMN_DIGEST_SQL,
    scoring.store_latest_models: scoring_sql.LATEST_MODELS_SQL,
    searches.early_stopping_points: searches_sql.STOPPING_POINTS_SQL,
    searches.unfinished_executions: searches_sql.PENDING_EXECUTIONS_SQL,
    searches.prune_layer_params: searches_sql.USED_PARAMS_SQL,
    searches.vote_fold_winner_params: searches_sql.VOTED_PARAMS_SQL,
    evaluation.align_predictions: evaluation_sql.ALIGNMENT_SQL,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES_SQL,
    evaluation.fold_log_loss: evaluation_sql.LOG_LOSSES_SQL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP_SQL,
    records.replace_best_params: records_sql.LATEST_PARAMS_SQL,
    records.append_metrics_history: records_sql.METRICS_HISTORY_SQL,
}

# Jobs that switch plans for skewed groups or large lookup tables.
ADAPTIVE_CASES = {
    exploration.describe_columns: exploration_sql.COLUMN_SUMMARY_SQL,
    exploration.site_profiles: exploration_sql.SITE_SUMMARY_SQL,
    exploration.class_density_curves: exploration_sql.CLASS_DENSITY_CURVES_SQL,
    scoring.score_linear_models: scoring_sql.LINEAR_SCORES_SQL,
    scoring.score_tree_models: scoring_sql.TREE_SCORES_SQL,
    searches.rank_trials: searches_sql.TRIAL_RANKING_SQL,
    evaluation.pool_fold_predictions: evaluation_sql.POOLED_PREDICTIONS_SQL,
    evaluation.fold_metrics: evaluation_sql.FOLD_METRICS_SQL,
    evaluation.pooled_versus_fold_metrics: evaluation_sql.POOLED_AND_FOLD_METRICS_SQL,
    evaluation.roc_curves: evaluation_sql.ROC_CURVES_SQL,
    evaluation.site_metrics: evaluation_sql.SITE_METRICS_SQL,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD_SQL,
    records.evaluation_report: records_sql.RUN_METRICS_SQL,
    records.log_runs: records_sql.LEDGER_SQL,
}

ALL_CASES = NON_ADAPTIVE_CASES | ADAPTIVE_CASES


@pytest.mark.parametrize("job", ALL_CASES)
def test_matches_sql_on_edge_cases(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(ALL_CASES[job], odd_dir))


@pytest.mark.parametrize("job", NON_ADAPTIVE_CASES)
def test_matches_sql_on_small_dataset(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert_same_rows(result_df, run_sql(ALL_CASES[job], small_dir))
    assert_no_cartesian_join(result_df)


@pytest.mark.parametrize("job", ADAPTIVE_CASES)
def test_matches_sql_with_large_scale_plan(spark, small_dir, as_if_huge, job):
    result_df = job(spark, small_dir)
    assert_same_rows(result_df, run_sql(ALL_CASES[job], small_dir))
    assert_no_cartesian_join(result_df)


def assert_no_cartesian_join(df):
    plan = get_executed_plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
