"""Prediction stage: apply a stored model and its scaler to input CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.exams import COMPLETE_FEATURES, VALID_CODES
from foldwise.learning.models import Model
from foldwise.learning.scoring import score
from foldwise.operators.cleaning import passes
from foldwise.sources.exam_csv import parse_lines
from foldwise.sources.workspace import Workspace

SCORED_LINES_TABLE = "scored_lines"


def score_delivery(
    lines: DataFrame, model: Model, workspace: Workspace, quoted: bool = False
) -> DataFrame:
    """Score valid lines, quarantine the rest, and return all non-header lines.

    The output table is partitioned by `status`. 'scored' lines have a `margin`, a `score` and a
    `prediction`; 'malformed', 'invalid' (bad category code) and 'incomplete' lines keep their raw
    text instead. No fitting or shuffle is needed, and a rerun overwrites the table.
    """
    status = (
        F.when(F.col("status") != "ok", "malformed")
        .when(~passes(*VALID_CODES), "invalid")
        .when(~passes(COMPLETE_FEATURES), "incomplete")
        .otherwise("scored")
    )
    classified_lines = parse_lines(lines, quoted, keep_blank=True).withColumn(
        "status", status
    )
    is_scored = F.col("status") == "scored"
    output_columns = {
        name: F.when(is_scored, F.col(name))
        for name in ("margin", "score", "prediction")
    }
    output_columns["line_text"] = F.when(~is_scored, F.col("line_text"))
    return workspace.replace(
        SCORED_LINES_TABLE,
        score(classified_lines, model).withColumns(output_columns),
        ["status"],
    )
