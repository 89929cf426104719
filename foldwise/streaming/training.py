"""Monitor training runs from predictions and loss logs that may be duplicated or out of order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.classification import CONFUSION_RATES
from foldwise.operators.early_stopping import EXECUTION_KEY, stopping_points
from foldwise.operators.evaluation import confusion_counts
from foldwise.runs import PREDICTION_KEY, filter_valid_predictions
from foldwise.sources.tables import stream_table
from foldwise.sources.workspace import Workspace
from foldwise.streaming.sinks import StreamedTable


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Maintain confusion matrix counts and rates for each run.

    Duplicates can arrive at any time, so the state retains every prediction key. The state is
    partitioned by run and exam, so a large run does not cause skew.
    """
    predictions = filter_valid_predictions(
        stream_table(spark, data_dir, "predictions")
    ).select(*PREDICTION_KEY, "label", "prediction")
    deduplicated = predictions.mapInArrow(
        _deduplicate_within_batches, predictions.schema
    ).dropDuplicates(list(PREDICTION_KEY))
    run_metrics = confusion_counts(deduplicated, ["run_id"]).selectExpr(
        "*", *CONFUSION_RATES
    )
    table = StreamedTable(
        Workspace(spark, output_dir), "run_metrics", poll, large_state=True
    )
    return table.upsert(run_metrics, ["run_id"])


def stream_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Maintain each execution's stop decision and best epoch; late epochs may revise them."""
    decisions = stopping_points(stream_table(spark, data_dir, "epoch_logs")).drop(
        "stale_epochs"
    )
    table = StreamedTable(
        Workspace(spark, output_dir), "early_stopping", poll, large_state=True
    )
    return table.upsert(decisions, EXECUTION_KEY)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming deduplication has no map-side combine."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
