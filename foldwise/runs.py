"""Prepare stored predictions from previous training runs for the evaluation operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.exams import FEATURES
from foldwise.functions.classification import predicted_class
from foldwise.operators.evaluation import RankedScores

# Deduplication key: rows that match on these columns are duplicates of the same prediction.
PREDICTION_KEY = ("run_id", "exam_id")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1], and add the predicted class.

    Duplicates are retained so that callers can drop them during a shuffle they already need.
    """
    return predictions.filter("risk IN (0, 1) AND score BETWEEN 0 AND 1").selectExpr(
        *PREDICTION_KEY,
        "fold",
        "risk AS label",
        "score",
        f"{predicted_class('margin', 'score')} AS prediction",
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Apply `filter_valid_predictions` and deduplicate on `PREDICTION_KEY`."""
    return filter_valid_predictions(predictions).dropDuplicates(list(PREDICTION_KEY))


def rank_scores(
    predictions: DataFrame,
    group_by: Sequence[str] = ("run_id",),
    for_curves: bool = False,
) -> RankedScores:
    """Rank the scores of the valid, deduplicated predictions within each group."""
    return RankedScores.of(
        filter_valid_predictions(predictions), group_by, PREDICTION_KEY, for_curves
    )


def get_latest_run_per_model(runs: DataFrame) -> DataFrame:
    """Return the last started `run_id` per `model_name`, breaking ties by highest ID."""
    latest_run_id = F.max_by("run_id", F.struct("started_at", "run_id"))
    return runs.groupBy("model_name").agg(latest_run_id.alias("run_id"))


def join_predictions_to_exams(predictions: DataFrame, exams: DataFrame) -> DataFrame:
    """Left join deduplicated predictions to exams and add a reconciliation `status`."""
    run_predictions = predictions.selectExpr(
        *PREDICTION_KEY, "fold", "risk AS run_risk", "score"
    )
    exam_lookup = exams.selectExpr(
        "exam_id", "true AS found", "site_id", "risk AS exam_risk", *FEATURES
    )
    return (
        run_predictions.dropDuplicates(list(PREDICTION_KEY))
        .join(exam_lookup, "exam_id", "left")
        .selectExpr(
            "* EXCEPT (found)",
            """CASE WHEN found IS NULL THEN 'no_exam'
                WHEN run_risk IS NULL OR exam_risk IS NULL THEN 'label_missing'
                WHEN run_risk != exam_risk THEN 'label_differs' ELSE 'paired' END AS status""",
        )
    )
