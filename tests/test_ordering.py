"""Tests for running totals, row numbering, random shuffling and stratified folds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.operators.folds import plan_stratified_folds, with_balanced_weights
from foldwise.operators.ordering import (
    with_row_number,
    order_groups,
    shuffle_rows,
    union_all,
)
from foldwise.plans import preprocessing
from foldwise.runtime import ROWS_PER_TASK_SETTING, create_small_dataframe
from tests.brute_force import assign_stratified_folds
from tests.support import (
    get_executed_plan,
    to_sorted_pandas,
    settings,
    load_training_exams_pdf,
)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_and_lead_span_slices_of_skewed_null_key(spark, descending):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 100) team", "id", "id % 7 x"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: 200}):
        regular, skewed = order_groups(df, ["team"], ["id"], descending)
    assert skewed.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 300

    result = to_sorted_pandas(
        union_all(
            part.running_totals("x").with_next("id") for part in (regular, skewed)
        )
    )
    result = result.sort_values("id", ascending=not descending)
    by_team = result.groupby("team", dropna=False)
    assert len(result) == 9000
    assert (result.x_before == by_team.x.cumsum() - result.x).all()
    assert (result.x_total == by_team.x.transform("sum")).all()
    np.testing.assert_array_equal(result.id_next, by_team.id.shift(-1))


def test_slices_stay_under_half_the_task_row_limit(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: 1000}):
        [ordered] = order_groups(spark.range(0, 40_000, 1, 4), (), ["id"])
    assert ordered.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 500


def test_global_row_number_avoids_single_partition(spark):
    numbered_df = with_row_number(
        spark.range(5000).selectExpr("md5(string(id)) AS name"), ["name"]
    )
    assert list(to_sorted_pandas(numbered_df, "name").pos) == list(range(5000))
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert with_row_number(spark.range(0), ["id"]).count() == 0


def test_shuffle_rows_depends_on_seed_not_partitioning(spark):
    df = spark.range(4000)
    positions = to_sorted_pandas(shuffle_rows(df, "id"), "id").pos
    assert sorted(positions) == list(range(4000))
    assert abs(np.corrcoef(positions, positions.index)[0, 1]) < 5 / 4000**0.5
    repartitioned_df = df.orderBy(F.desc("id")).repartition(3)
    assert positions.equals(
        to_sorted_pandas(shuffle_rows(repartitioned_df, "id"), "id").pos
    )
    assert not positions.equals(
        to_sorted_pandas(shuffle_rows(df, "id", seed=1), "id").pos
    )


def test_seeded_shuffle_keeps_unlabelled_exams(spark, odd_dir):
    shuffled_pdf = to_sorted_pandas(preprocessing.seeded_shuffle(spark, odd_dir), "pos")
    assert list(shuffled_pdf.pos) == list(shuffled_pdf.index)
    assert shuffled_pdf.risk.isna().any()


@pytest.mark.parametrize(
    "labels",
    [[1] * 7 + [0] * 8, [0, 1, 0, 0, 0, 0, 1], [1], [2, 0, 1] * 4, [0, 0, 1] * 3000],
)
def test_stratified_folds_handle_extreme_and_dense_ids(spark, labels):
    ids = [-(2**63), *range(len(labels) - 2), 2**63 - 1][: len(labels)]
    df = create_small_dataframe(spark, zip(ids, labels), "id bigint, y int")
    folds_pdf = to_sorted_pandas(plan_stratified_folds(df, "id", "y").assign(df), "id")
    assert list(folds_pdf.fold) == list(assign_stratified_folds(labels))


def test_shuffled_folds_preserve_class_counts_without_exchange(spark, small_dir):
    result = preprocessing.shuffled_stratified_folds(spark, small_dir)
    folds_pdf = to_sorted_pandas(result, "exam_id")
    exams_pdf = load_training_exams_pdf(small_dir)
    expected = pd.crosstab(exams_pdf.risk, assign_stratified_folds(exams_pdf.risk))
    np.testing.assert_array_equal(pd.crosstab(folds_pdf.risk, folds_pdf.fold), expected)
    assert (
        abs(np.corrcoef(folds_pdf.fold, folds_pdf.index)[0, 1])
        < 5 / len(folds_pdf) ** 0.5
    )
    assert "Exchange" not in get_executed_plan(result)


def test_rejects_high_cardinality_or_null_labels(spark):
    with pytest.raises(ValueError, match="classes"):
        plan_stratified_folds(spark.range(100), "id", "id")
    with pytest.raises(ValueError, match="null"):
        with_balanced_weights(spark.range(3).selectExpr("nullif(id, 1) AS y"), "y")


def test_balanced_weight_is_one_for_single_class(spark):
    df = spark.range(3).withColumn("y", F.lit(1))
    assert set(to_sorted_pandas(with_balanced_weights(df, "y")).weight) == {1}
