"""Jobs that evaluate the stored predictions of earlier runs.

Predictions are deduplicated, and are valid only with a label of 0 or 1 and a score in [0, 1]. The
predicted class comes from the margin if present, otherwise from whether the score exceeds 0.5.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams import FEATURES, LABEL
from foldwise.functions.classification import class_from_score
from foldwise.operators import evaluation, roc_sketch
from foldwise.operators.density import binned_density_curves
from foldwise.operators.evaluation import METRICS, RankedScores
from foldwise.operators.joins import broadcast_if_small
from foldwise.operators.ordering import order_groups, union_all
from foldwise.runs import (
    PREDICTION_KEY,
    deduplicate_predictions,
    get_latest_run_per_model,
    join_predictions_to_exams,
    rank_scores,
    filter_valid_predictions,
)
from foldwise.runtime import materialize
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace


def align_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each prediction to its exam, flagging unmatched predictions and label mismatches.

    The rows are written with their features and score, partitioned by status, so 'paired' rows
    are stored separately from each type of error.
    """
    joined_df = join_predictions_to_exams(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "exams")
    )
    result_cols = (
        *PREDICTION_KEY,
        "fold",
        "run_risk",
        "site_id",
        "exam_risk",
        "status",
    )
    aligned_df = joined_df.select(*result_cols, *FEATURES, "score")
    stored_df = Workspace(spark, output_dir).replace(
        "aligned_predictions", aligned_df, ["status"]
    )
    return stored_df.select(*result_cols)


def pool_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's validation folds into one numbered table of scores and classes."""
    parts = order_groups(
        filter_valid_predictions(_read_predictions(spark, data_dir)),
        by=["run_id"],
        keys=["fold", "exam_id"],
        condense=lambda df: df.dropDuplicates(list(PREDICTION_KEY)),
        identity=PREDICTION_KEY,
    )
    return union_all(part.numbered("pos") for part in parts).selectExpr(
        *PREDICTION_KEY,
        "pos",
        "fold",
        f"label AS {LABEL}",
        "score",
        f"{class_from_score('score')} AS score_class",
        "prediction",
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five evaluation metrics for each run and fold."""
    ranked_scores = rank_scores(_read_predictions(spark, data_dir), ["run_id", "fold"])
    return evaluation.metrics(ranked_scores).select(
        "run_id", "fold", "n", "positives", *METRICS
    )


def pooled_versus_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's pooled metrics with their mean and range across its folds."""
    valid_df = filter_valid_predictions(_read_predictions(spark, data_dir))
    return evaluation.pooled_and_fold_metrics(valid_df, ["run_id"], PREDICTION_KEY)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including zero-count cells."""
    counts_df = evaluation.confusion_counts(
        deduplicate_predictions(_read_predictions(spark, data_dir)), ["run_id"]
    )
    return evaluation.confusion_matrix(counts_df, ["run_id"]).withColumnRenamed(
        "label", LABEL
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve and cumulative AUC, omitting redundant points."""
    return evaluation.roc_curve(
        rank_scores(_read_predictions(spark, data_dir), for_curves=True)
    )


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss (mean cross-entropy) of each fold and of its whole run."""
    losses_df = evaluation.fold_log_losses(
        deduplicate_predictions(_read_predictions(spark, data_dir)), ["run_id"]
    )
    return losses_df.withColumnRenamed("pooled_log_loss", "run_log_loss")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and rates at thresholds in steps of 0.05."""
    return evaluation.sweep_thresholds(
        deduplicate_predictions(_read_predictions(spark, data_dir)), ["run_id"]
    )


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model kind and site across all runs, to show where each underperforms."""
    sites_df = read_table(spark, data_dir, "exams").select("exam_id", "site_id")
    joined_df = _read_predictions_with_kind(spark, data_dir).join(sites_df, "exam_id")
    predictions_df = materialize(
        joined_df.select("kind", "site_id", "label", "score", "prediction")
    )
    metrics_df = evaluation.metrics(
        RankedScores.of(predictions_df, ["kind", "site_id"])
    )
    return metrics_df.select("kind", "site_id", "n", *METRICS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by the accuracy of their latest evaluated run.

    The latest runs are selected first, so the scores of superseded runs are never ranked.
    """
    predictions_df = _read_predictions(spark, data_dir)
    runs_df = read_table(spark, data_dir, "runs")
    evaluated_ids_df = (
        filter_valid_predictions(predictions_df).select("run_id").distinct()
    )
    latest_runs_df = materialize(
        get_latest_run_per_model(runs_df.join(evaluated_ids_df, "run_id", "left_semi"))
    )
    latest_predictions_df = predictions_df.join(
        broadcast_if_small(latest_runs_df.select("run_id")), "run_id", "left_semi"
    )
    # Materialize first: Spark only splits a skewed run in a shuffle join if the join is not
    # directly followed by a grouping on run_id.
    metrics_df = evaluation.metrics(
        rank_scores(materialize(latest_predictions_df.drop("scored_at")))
    )
    leaderboard_df = metrics_df.join(latest_runs_df, "run_id").select(
        "model_name", "run_id", "n", *METRICS
    )
    return evaluation.with_rank(leaderboard_df, "accuracy")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC with bounds at most 0.005 apart, without sorting large runs."""
    return roc_sketch.compute_auc_bounds(
        _build_run_score_sketch(spark, data_dir), ["run_id"]
    )


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve for each run, accurate to within 0.005 on both axes."""
    return roc_sketch.compute_roc_on_grid(
        _build_run_score_sketch(spark, data_dir), ["run_id"]
    )


def approx_score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score density per model kind and true class, to within 1%."""
    scores_df = _read_predictions_with_kind(spark, data_dir).selectExpr(
        "kind", f"label AS {LABEL}", "score"
    )
    return binned_density_curves(materialize(scores_df), "score", ["kind", LABEL])


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _build_run_score_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = filter_valid_predictions(_read_predictions(spark, data_dir))
    return roc_sketch.build_score_sketch(valid_df, ["run_id"], PREDICTION_KEY)


def _read_predictions_with_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    run_kinds_df = broadcast_if_small(
        read_table(spark, data_dir, "runs").select("run_id", "kind")
    )
    return deduplicate_predictions(_read_predictions(spark, data_dir)).join(
        run_kinds_df, "run_id"
    )
