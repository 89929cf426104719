"""Streaming jobs that clean, audit, summarize and score incoming exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.exams import (
    COMPLETE_FEATURES,
    FEATURES,
    MEASUREMENT_COLUMNS,
    VALID_CODES,
    clean_exams,
)
from foldwise.learning.models import LOGISTIC, Model
from foldwise.learning.scoring import score
from foldwise.operators.cleaning import failed_rules, passes
from foldwise.operators.scaling import compute_scaler_statistics
from foldwise.sources.exam_csv import LINE_KEYS, parse_lines
from foldwise.sources.feature_tables import SCALER_TABLE
from foldwise.sources.model_store import get_latest_models
from foldwise.sources.tables import read_table, stream_table
from foldwise.sources.workspace import Workspace
from foldwise.streaming.sinks import StreamedTable

_SECONDS_PER_DAY = 24 * 60 * 60


def stream_ingest_exam_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Parse and clean incoming CSV lines, and return all clean records ingested so far.

    Clean records and quarantined lines (with their raw text and rejection reason) are two
    partitions of one table, so each line is parsed once and written to exactly one of them.
    """
    reason = F.when(F.col("status") == "ok", failed_rules(VALID_CODES)).otherwise(
        F.col("status")
    )
    classified_lines = (
        parse_lines(stream_table(spark, data_dir, "exam_lines"))
        .withColumn("reason", F.nullif(reason, F.lit("")))
        .selectExpr(
            *LINE_KEYS,
            *MEASUREMENT_COLUMNS,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "IF(reason IS NULL, 'clean', 'quarantine') AS outcome",
        )
    )
    table = StreamedTable(Workspace(spark, output_dir), "ingested", poll)
    ingested = table.append(classified_lines, partition_by=["outcome"])
    return ingested.filter("outcome = 'clean'").select(
        "line_id", "file_id", *MEASUREMENT_COLUMNS
    )


def stream_daily_cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Maintain exam counts per UTC day: before cleaning, after cleaning, and over a day late.

    Exams are grouped by the date of `taken_at`, falling back to `received_at` when it is null.
    """
    epoch_day = (
        f"floor(unix_seconds(coalesce(taken_at, received_at)) / {_SECONDS_PER_DAY})"
    )
    delay_micros = "unix_micros(received_at) - unix_micros(taken_at)"
    daily_counts = (
        stream_table(spark, data_dir, "exams")
        .groupBy(F.expr(f"date_from_unix_date(int({epoch_day}))").alias("exam_day"))
        .agg(
            F.count("*").alias("n_before"),
            F.count_if(passes(*VALID_CODES)).alias("n_after"),
            F.expr(
                f"count_if({delay_micros} > {_SECONDS_PER_DAY * 1_000_000}) AS n_late"
            ),
        )
    )
    table = StreamedTable(Workspace(spark, output_dir), "daily_cleaning_audit", poll)
    return table.upsert(daily_counts, ["exam_day"])


def stream_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Incrementally update the stored scaler; the state is a few running moments per feature."""
    statistics = compute_scaler_statistics(
        clean_exams(stream_table(spark, data_dir, "exams")), FEATURES
    )
    table = StreamedTable(Workspace(spark, output_dir), SCALER_TABLE, poll)
    return table.rewrite(statistics).filter("n > 0")


def stream_score_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
    kind: str = LOGISTIC,
) -> DataFrame:
    """Score incoming exams with the latest model of `kind`, flagging invalid or incomplete ones."""
    candidates = read_table(spark, data_dir, "saved_models").filter(
        F.col("kind") == kind
    )
    model_row = get_latest_models(candidates, "kind").first()
    if model_row is None:
        raise LookupError(f"there is no saved model of kind {kind!r}")
    status = (
        F.when(~passes(*VALID_CODES), "invalid")
        .when(~passes(COMPLETE_FEATURES), "incomplete")
        .otherwise("scored")
    )
    exams = stream_table(spark, data_dir, "exams").withColumn("status", status)
    scored_exams = score(exams, Model.from_row(model_row)).selectExpr(
        "exam_id",
        f"{model_row.model_id}L AS model_id",
        "status",
        "IF(status = 'scored', score, NULL) AS score",
        "IF(status = 'scored', prediction, NULL) AS prediction",
    )
    return StreamedTable(Workspace(spark, output_dir), "scored_exams", poll).append(
        scored_exams
    )
