"""Run tracking jobs: experiment registry, best parameters, metrics history and run ledger."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.evaluation import METRICS, metrics
from foldwise.runs import get_latest_run_per_model, rank_scores
from foldwise.runtime import materialize, run_concurrently, create_small_dataframe
from foldwise.sources import tracking
from foldwise.sources.best_params import read_best_params, store_latest_run_params
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace

HISTORY_CUTOFF = datetime(2025, 2, 15, tzinfo=UTC)


def register_experiments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register new experiments referenced by runs and return all experiments with run counts."""
    runs = read_table(spark, data_dir, "runs")
    workspace = Workspace(spark, output_dir)
    new_experiments = tracking.register(
        workspace, runs, read_table(spark, data_dir, "experiments")
    )
    run_counts = runs.groupBy("experiment").agg(F.count("*").alias("n_runs"))
    return (
        tracking.open_registry(workspace)
        .join(
            new_experiments.selectExpr("experiment", "true AS is_new"),
            "experiment",
            "left",
        )
        .join(run_counts, "experiment", "left")
        .select("experiment", "experiment_id", "is_new", "n_runs")
        .fillna({"is_new": False, "n_runs": 0})
    )


def replace_best_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's latest parameters to its JSON document and return the stored values."""
    workspace = Workspace(spark, output_dir)
    store_latest_run_params(workspace, read_table(spark, data_dir, "runs"))
    return read_best_params(workspace)


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each run's metrics to the history and save its confusion matrix and ROC curve."""
    runs = read_table(spark, data_dir, "runs")
    workspace = Workspace(spark, output_dir)
    scores = rank_scores(
        read_table(spark, data_dir, "predictions"), for_curves=True
    ).materialized()
    evaluation_id = tracking.new_evaluation_id()

    def log_metrics() -> DataFrame:
        run_metrics = metrics(scores).join(runs, "run_id", "left")
        results = materialize(run_metrics.select("run_id", "model_name", "n", *METRICS))
        tracking.append_metrics(workspace, results, evaluation_id)
        return results

    tasks = [
        log_metrics,
        lambda: tracking.store_artifacts(workspace, scores, runs, evaluation_id),
    ]
    return run_concurrently(spark, tasks)[0]


def append_metrics_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Append three batches to the metrics history and return the new rows, tagged by `call_no`.

    The batches are the runs started before the cutoff, the runs started at or after it, and each
    model's latest run (appended a second time).
    """
    runs = read_table(spark, data_dir, "runs")
    workspace = Workspace(spark, output_dir)
    run_metrics = metrics(rank_scores(read_table(spark, data_dir, "predictions")))
    results = materialize(runs.drop("params").join(run_metrics, "run_id"))
    is_before_cutoff = F.col("started_at") < F.lit(cutoff)
    batches = [
        results.filter(is_before_cutoff),
        results.filter(~is_before_cutoff),
        results.join(get_latest_run_per_model(results), "run_id", "left_semi"),
    ]
    calls = []
    for call_no, batch in enumerate(batches, 1):
        calls.append((call_no, evaluation_id := tracking.new_evaluation_id()))
        tracking.append_metrics(workspace, batch, evaluation_id)
    call_lookup = create_small_dataframe(
        spark, calls, "call_no int, evaluation_id string"
    )
    history = tracking.read_history(workspace).join(
        F.broadcast(call_lookup), "evaluation_id"
    )
    return history.select("call_no", "run_id", "model_name", *METRICS)


def log_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each run's parameters, metrics and artifacts, and return the new ledger entries."""
    runs = read_table(spark, data_dir, "runs")
    workspace = Workspace(spark, output_dir)
    scores = rank_scores(
        read_table(spark, data_dir, "predictions"), for_curves=True
    ).materialized()
    evaluation_id = tracking.new_evaluation_id()
    write_tasks = [
        lambda: tracking.append_to_ledger(
            workspace, runs, metrics(scores), evaluation_id
        ),
        lambda: tracking.store_artifacts(
            workspace, scores, runs, evaluation_id, known_only=True
        ),
    ]
    run_concurrently(spark, write_tasks)
    ledger = tracking.read_ledger(workspace)
    return ledger.filter(F.col("evaluation_id") == evaluation_id).drop("evaluation_id")
