"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from foldwise.plans.searches_sql import STOPPING_POINTS_SQL
from foldwise.streaming import exams, results_sql, training
from tests import odd_tables
from tests.support import assert_same_rows, run_sql

STREAMING_CASES = {
    exams.stream_ingest_exam_csv: ("exam_lines", results_sql.CLEAN_RECORDS_SQL),
    exams.stream_daily_cleaning_audit: ("exams", results_sql.DAILY_CLEANING_COUNTS_SQL),
    exams.stream_scaler_statistics: ("exams", results_sql.FEATURE_STATISTICS_SQL),
    exams.stream_score_exams: ("exams", results_sql.LATEST_LOGISTIC_SCORES_SQL),
    training.stream_run_metrics: ("predictions", results_sql.RUN_CONFUSION_RATES_SQL),
    training.stream_early_stopping: ("epoch_logs", STOPPING_POINTS_SQL),
}


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    [commits_dir] = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_recovers_without_data_loss_or_duplicates(spark, tmp_path, job):
    (table_name, sql), tables, output_dir = (
        STREAMING_CASES[job],
        odd_tables.tables(),
        tmp_path / "output",
    )
    data_dir = odd_tables.write(tmp_path, "saved_models", tables["saved_models"])

    odd_tables.write(tmp_path, table_name, tables[table_name][1::2], part=0)
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(sql, data_dir))

    delete_last_commit(output_dir)
    odd_tables.write(tmp_path, table_name, tables[table_name][::2], part=1)
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(sql, data_dir))


def test_snapshot_retains_keys_not_updated_by_its_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foldwise.streaming.sinks.BATCHES_PER_SNAPSHOT", 2)
    exam_rows = odd_tables.tables()["exams"]
    for part in range(4):
        data_dir = odd_tables.write(
            tmp_path, "exams", exam_rows[part * 100 :][:100], part
        )
        result = exams.stream_daily_cleaning_audit(spark, data_dir, tmp_path / "output")
    assert_same_rows(result, run_sql(results_sql.DAILY_CLEANING_COUNTS_SQL, data_dir))


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path):
    lines = odd_tables.tables()["exam_lines"]
    data_dir = odd_tables.write(tmp_path, "exam_lines", lines[:50], part=0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            exams.stream_ingest_exam_csv, spark, data_dir, poll="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            odd_tables.write(tmp_path, "exam_lines", lines[50:], part=1)
            # Wait twice: the first call may return on a trigger that began before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(results_sql.CLEAN_RECORDS_SQL, data_dir))


def test_stream_supports_single_file_source(spark, small_dir):
    result = exams.stream_score_exams(spark, small_dir)
    assert_same_rows(result, run_sql(results_sql.LATEST_LOGISTIC_SCORES_SQL, small_dir))


def test_scoring_raises_when_model_is_missing(spark, odd_dir):
    with pytest.raises(LookupError):
        exams.stream_score_exams(spark, odd_dir, kind="absent")
