"""Scalability tests: scan pruning, shuffle counts, skew handling and broadcast size limits."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from foldwise.learning.training_set import TrainingSet
from foldwise.operators.joins import broadcast_if_small
from foldwise.plans import evaluation, exploration, preprocessing, records, scoring
from foldwise.runtime import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    make_temp_path,
    get_checkpoint_dir,
)
from tests.support import get_executed_plan, settings


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        counts_plan = get_executed_plan(exploration.category_counts(spark, small_dir))
        audit_plan = get_executed_plan(preprocessing.cleaning_audit(spark, small_dir))
    assert (
        "LessThan(num_major_vessels,4)" in counts_plan
        and "cholesterol" not in counts_plan
    )
    assert "struct<site_id:bigint,num_major_vessels:int,thalassemia:int>" in audit_plan


@pytest.mark.parametrize(
    "job",
    [evaluation.fold_metrics, evaluation.roc_curves, evaluation.pool_fold_predictions],
)
def test_small_runs_are_evaluated_in_one_shuffle(spark, small_dir, job):
    assert get_executed_plan(job(spark, small_dir)).count("Exchange") == 1


def test_linear_scoring_avoids_shuffles_and_python_udfs(spark, small_dir):
    plan = get_executed_plan(scoring.score_linear_models(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_lookup_over_broadcast_limit_falls_back_to_skew_join(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) key", "hash(id)"
    )
    lookup_df = spark.range(999).withColumnRenamed("id", "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_executed_plan(
            df.join(broadcast_if_small(lookup_df), "key")
        )
        skew_conf = {
            BROADCAST_BYTES_SETTING: 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
        with settings(spark, skew_conf):
            joined_df = df.join(broadcast_if_small(lookup_df), "key")
            assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_executed_plan(joined_df)


def get_max_shuffle_read_rows(spark, job_group):
    """Return the maximum number of shuffle records read by any task in the job group."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    max_rows = 0
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
            for task in map(tasks.apply, range(tasks.size())):
                if task.taskMetrics().isDefined():
                    max_rows = max(
                        max_rows,
                        task.taskMetrics().get().shuffleReadMetrics().recordsRead(),
                    )
    return max_rows


@pytest.mark.parametrize("job", [records.log_runs, evaluation.model_leaderboard])
def test_skewed_run_is_split_across_tasks(spark, tmp_path, job):
    spark.range(0, 120_000, 1, 8).selectExpr(
        *(
            "IF(id % 2 = 0, 0, id % 101) run_id",
            "id exam_id",
            "0 fold",
            "int(id % 3 = 0) risk",
        ),
        *("pmod(hash(id), 1000003) / 1000003 score", "double(NULL) margin"),
    ).write.parquet(str(tmp_path / "predictions.parquet"))
    spark.range(100).selectExpr(
        *("id run_id", "'e' experiment", "string(id) model_name", "now() started_at"),
        "array(struct('C' AS param, '1' AS setting)) params",
    ).write.parquet(str(tmp_path / "runs.parquet"))
    skew_conf = {
        ROWS_PER_TASK_SETTING: 5000,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    spark.sparkContext.setJobGroup(job.__name__, "hot run")
    with settings(spark, skew_conf):
        assert job(spark, str(tmp_path)).select("run_id").distinct().count() == 100
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_max_shuffle_read_rows(spark, job.__name__) < 25_000


@pytest.fixture(scope="module")
def many_runs_dir(spark, tmp_path_factory):
    """Write 24,000 predictions, half in one skewed run and the rest across 100 small runs."""
    data_dir = tmp_path_factory.mktemp("many_runs")
    spark.range(0, 24_000, 1, 2).selectExpr(
        *(
            "IF(id % 2 = 0, 0, id % 101) run_id",
            "id exam_id",
            "0 fold",
            "int(id % 3 = 0) risk",
        ),
        *("pmod(hash(id), 11) / 11 score", "double(NULL) margin"),
    ).write.parquet(str(data_dir / "predictions.parquet"))
    spark.range(101).selectExpr(
        *("id run_id", "'e' experiment", "'m' model_name", "now() started_at"),
        "array(struct('C' AS param, '1' AS setting)) params",
    ).write.parquet(str(data_dir / "runs.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.pooled_versus_fold_metrics,
        records.append_metrics_history,
        evaluation.model_leaderboard,
        records.evaluation_report,
        records.log_runs,
        evaluation.pool_fold_predictions,
        evaluation.fold_metrics,
        evaluation.roc_curves,
    ],
)
def test_predictions_are_partitioned_by_row_count(
    spark, many_runs_dir, monkeypatch, job
):
    monkeypatch.setattr(
        "foldwise.operators.ordering._ROWS_PER_PARTITION", 2000, raising=False
    )
    spark.sparkContext.setJobGroup(job_group := f"dealt {job.__name__}", "many runs")
    with settings(spark, {ROWS_PER_TASK_SETTING: 2000}):
        assert job(spark, many_runs_dir).toArrow().num_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_max_shuffle_read_rows(spark, job_group) < 6000


@pytest.fixture(scope="module")
def modest_run_dir(spark, many_runs_dir, tmp_path_factory):
    """Reassign the 24,000 predictions in `many_runs_dir` so the largest run has only 2,900."""
    data_dir = tmp_path_factory.mktemp("modest_run")
    spark.read.parquet(f"{many_runs_dir}/predictions.parquet").selectExpr(
        "IF(exam_id < 2900, 100, exam_id % 100) run_id", "* EXCEPT (run_id)"
    ).write.parquet(str(data_dir / "predictions.parquet"))
    spark.read.parquet(f"{many_runs_dir}/runs.parquet").write.parquet(
        str(data_dir / "runs.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        records.append_metrics_history,
        evaluation.model_leaderboard,
        records.evaluation_report,
        records.log_runs,
        evaluation.pool_fold_predictions,
        evaluation.fold_metrics,
        evaluation.roc_curves,
    ],
)
def test_large_run_is_split_regardless_of_row_fraction(
    spark, modest_run_dir, monkeypatch, job
):
    monkeypatch.setattr("foldwise.operators.ordering._ROWS_PER_PARTITION", 700)
    spark.sparkContext.setJobGroup(job_group := f"split {job.__name__}", "modest run")
    with settings(spark, {ROWS_PER_TASK_SETTING: 700}):
        assert job(spark, modest_run_dir).toArrow().num_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < get_max_shuffle_read_rows(spark, job_group) < 2400


def test_leaderboard_filters_superseded_runs_before_ranking(spark, many_runs_dir):
    spark.sparkContext.setJobGroup(job_group := "superseded runs", "many runs")
    [top_run] = evaluation.model_leaderboard(spark, many_runs_dir).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (top_run.run_id, top_run.n, top_run.place) == (100, 118, 1)
    assert 0 < get_max_shuffle_read_rows(spark, job_group) < 1000


def test_reduce_each_runs_one_task_per_block_and_kernel(spark):
    df = spark.range(300).selectExpr("id", "id AS x", "id % 2 AS y")
    with TrainingSet.standardize(df, "id", ["x"], "y").pack(block_rows=100) as blocks:
        calls_per_task = blocks.reduce_each(
            [lambda _: [(TaskContext.get().partitionId(), 1)]] * 5
        )
    assert list(calls_per_task.values()) == [1] * 15


def test_blocks_survive_cache_clear_and_source_overwrite(spark, tmp_path):
    source_path = str(tmp_path / "rows")
    spark.range(1000).selectExpr("id", "id AS x", "id % 2 AS y").write.parquet(
        source_path
    )
    training_set = TrainingSet.standardize(
        spark.read.parquet(source_path), "id", ["x"], "y"
    )
    with training_set.pack(block_rows=100) as blocks:
        initial_sums = blocks.reduce(
            lambda block: [(block.shard, block.features.sum())]
        )
        spark.catalog.clearCache()
        spark.range(0).write.parquet(source_path, "overwrite")
        assert (
            blocks.reduce(lambda block: [(block.shard, block.features.sum())])
            == initial_sums
        )
    assert len(initial_sums) == 10


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_temp_path(spark).startswith(get_checkpoint_dir(spark) + "/")
    assert make_temp_path(spark) != make_temp_path(spark)


def test_checkpoint_dir_is_required_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=mock_sc, conf={}))
