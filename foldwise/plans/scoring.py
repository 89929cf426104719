"""Batch scoring and model storage jobs. Each model includes its own scaler and feature order."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.exams import filter_scorable_exams
from foldwise.learning.models import BOOSTED_TREES, LOGISTIC, NETWORK, SVM
from foldwise.learning.scoring import score, score_with_model_table
from foldwise.runtime import create_small_dataframe
from foldwise.sources.exam_csv import load_input_lines
from foldwise.sources.model_configs import load_grids
from foldwise.sources.model_store import load_model, read_model_rows, upsert_model_rows
from foldwise.sources.run_models import load_run_model, read_run_models
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace
from foldwise.study.classical import store_best_model
from foldwise.study.prediction import score_delivery
from foldwise.study.recording import record_model_rows
from foldwise.study.training_data import build_exam_training_set

_MODEL_KINDS = (LOGISTIC, SVM, BOOSTED_TREES, NETWORK)
_RUN_TOTALS_SCHEMA = """run_id bigint, n bigint, mean_score double, predicted_positives bigint,
    changed bigint"""


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete exams with every saved logistic regression and SVM model."""
    scored = _score_exams_by_model_kind(spark, data_dir, LOGISTIC, SVM)
    return scored.withColumn("prediction", F.expr("int(margin > 0)"))


def score_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete exams with every saved boosted-tree model."""
    return _score_exams_by_model_kind(spark, data_dir, BOOSTED_TREES)


def score_network_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete exams with every saved neural network."""
    return _score_exams_by_model_kind(spark, data_dir, NETWORK).drop("margin")


def store_latest_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest model of each kind into the model store and summarize the stored models."""
    workspace = Workspace(spark, output_dir)
    saved_models = read_table(spark, data_dir, "saved_models")
    upsert_model_rows(workspace, saved_models.withColumn("model_name", F.col("kind")))
    stored_models = read_model_rows(workspace).filter("model_name = kind")
    return stored_models.selectExpr(
        "kind",
        "model_id",
        "array_join(inputs.feature, ',') AS input_schema",
        """aggregate(layers, bigint(size(weights)), (total, layer) ->
            total + size(flatten(layer.kernel)) + size(layer.bias)) AS n_weights""",
        "bigint(size(flatten(trees))) AS n_nodes",
    )


def archive_run_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each saved model as a run, reload it, and compare it with its kind's current run.

    `changed` counts the complete exams whose predicted class differs from the current run's.
    """
    workspace = Workspace(spark, output_dir)
    saved_models = read_table(spark, data_dir, "saved_models").filter(
        F.col("kind").isin(*_MODEL_KINDS)
    )
    runs = saved_models.selectExpr(
        "*", "model_id AS run_id", "kind AS model_name", "kind AS experiment"
    )
    record_model_rows(workspace, runs)

    exams = filter_scorable_exams(read_table(spark, data_dir, "exams"))
    archived_models = read_run_models(workspace).join(runs, "run_id", "left_semi")
    current_runs = read_model_rows(workspace).filter("model_name = kind")
    current_runs = current_runs.selectExpr("kind", "model_id AS current_run_id")
    run_totals = [create_small_dataframe(spark, [], _RUN_TOTALS_SCHEMA)]
    for kind, run_id in current_runs.collect():
        current_predictions = score(
            exams, load_run_model(workspace, run_id)
        ).selectExpr("*", "margin > 0 now")
        models = archived_models.filter(F.col("kind") == kind).withColumnRenamed(
            "run_id", "model_id"
        )
        run_totals.append(
            score_with_model_table(current_predictions, models, ["now"])
            .groupBy("model_id")
            .agg(
                F.count("*"),
                F.avg("score"),
                F.expr("count_if(margin > 0)"),
                F.expr("count_if((margin > 0) != now)"),
            )
        )
    return (
        runs.join(F.broadcast(current_runs), "kind")
        .select("run_id", "kind", "current_run_id")
        .join(reduce(DataFrame.union, run_totals), "run_id", "left")
        .fillna({"n": 0, "predicted_positives": 0, "changed": 0})
    )


def predict_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    config_name: str = "main",
) -> DataFrame:
    """Train the configured models on the exams, save the best and use it to score unseen CSV data.

    To score with an already saved model, call `study.prediction.score_delivery` directly.
    """
    grids = load_grids(read_table(spark, data_dir, "model_configs"), config_name)
    workspace = Workspace(spark, output_dir)
    with build_exam_training_set(read_table(spark, data_dir, "exams")) as training_set:
        best_model_name = store_best_model(training_set, grids, workspace)
    lines = load_input_lines(spark, data_dir, csv_path)
    scored = score_delivery(lines, load_model(workspace, best_model_name), workspace)
    model_name_col = F.lit(best_model_name).alias("model_name")
    return scored.select("line_id", model_name_col, "status", "score", "prediction")


def _score_exams_by_model_kind(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    models = read_table(spark, data_dir, "saved_models").filter(
        F.col("kind").isin(*kinds)
    )
    exams = filter_scorable_exams(read_table(spark, data_dir, "exams"))
    scored = score_with_model_table(exams, models, ["exam_id"])
    return scored.select("model_id", "exam_id", "margin", "score", "prediction")
