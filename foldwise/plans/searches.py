"""Jobs that process the trials and loss logs of random searches over network hyperparameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.early_stopping import executions_to_resume, stopping_points
from foldwise.operators.trials import (
    TRIAL_BUDGET,
    draw_trials,
    fold_winners,
    ranked_trials,
    used_params,
    vote_params,
)
from foldwise.runtime import get_task_count
from foldwise.sources.tables import read_table


def sample_search_trials(
    spark: SparkSession, data_dir: str, trials: int = TRIAL_BUDGET
) -> DataFrame:
    """Sample configurations to fill the remaining trial budget of each recorded search fold."""
    trials_by_fold = read_table(spark, data_dir, "trials").groupBy("search_id", "fold")
    trial_counts = trials_by_fold.agg(F.count("*").alias("tried"))
    return draw_trials(
        trial_counts.repartition(get_task_count(spark), "search_id", "fold"), trials
    )


def early_stopping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged execution's stopping epoch and the best epoch, whose weights are kept."""
    return stopping_points(read_table(spark, data_dir, "epoch_logs")).drop(
        "stale_epochs"
    )


def unfinished_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending executions of an interrupted search and the epoch to resume each from."""
    return executions_to_resume(*_read_trials_and_logs(spark, data_dir))


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search fold's trials by mean best validation loss."""
    return ranked_trials(*_read_trials_and_logs(spark, data_dir))


def prune_layer_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trial's parameters, excluding those for layers beyond its network's depth."""
    return used_params(read_table(spark, data_dir, "trials"))


def vote_fold_winner_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's final parameters by majority vote among the best trials per fold."""
    return vote_params(fold_winners(*_read_trials_and_logs(spark, data_dir)))


def _read_trials_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trials"), read_table(
        spark, data_dir, "epoch_logs"
    )
