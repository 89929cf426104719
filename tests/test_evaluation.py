"""Test exact and sketch-based evaluation metrics and ROC curves."""

import numpy as np
import pytest

from foldwise.operators.evaluation import RankedScores, curve_area, metrics, roc_curve
from foldwise.operators.roc_sketch import compute_auc_bounds, build_score_sketch
from foldwise.plans import evaluation
from foldwise.plans.shared_sql import DISTINCT_PREDICTIONS_CTE
from foldwise.runtime import ROWS_PER_TASK_SETTING, create_small_dataframe
from tests.brute_force import pairwise_auc
from tests.support import to_sorted_pandas, run_sql, settings


@pytest.fixture(params=[250_000, 100], ids=["whole", "sliced"])
def odd_runs(request, spark, odd_dir):
    """Yield valid edge-case predictions by run, with large runs ranked in one or several tasks."""
    with settings(spark, {ROWS_PER_TASK_SETTING: request.param}):
        yield dict(
            list(
                run_sql(f"WITH {DISTINCT_PREDICTIONS_CTE} FROM kept", odd_dir).groupby(
                    "run_id"
                )
            )
        )


def test_metrics_match_known_values_with_tied_scores(spark):
    rows = [(0, 0.2, 0), (0, 0.5, 0), (1, 0.5, 0), (1, 0.7, 1), (1, 0.9, 1)]
    predictions_df = create_small_dataframe(
        spark, rows, "label int, score double, prediction int"
    )
    scores = RankedScores.of(predictions_df, for_curves=True).materialized()
    result = metrics(scores).first()
    actual = (
        result.accuracy,
        result.precision,
        result.recall,
        result.f1_score,
        result.roc_auc,
    )
    assert actual == pytest.approx((0.8, 1, 2 / 3, 0.8, 11 / 12))
    assert curve_area(roc_curve(scores), "fpr", "tpr").first().area == pytest.approx(
        11 / 12
    )


def test_auc_bounds_contain_exact_auc(spark, odd_dir, odd_runs):
    results = evaluation.approx_roc_auc(spark, odd_dir).collect()
    assert {row.run_id for row in results} == set(odd_runs)
    for row in results:
        run = odd_runs[row.run_id]
        assert (row.positives, row.negatives) == (run.risk.sum(), (1 - run.risk).sum())
        if run.risk.nunique() == 1:
            assert (row.roc_auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert (
                row.auc_low - 1e-9
                <= pairwise_auc(run.risk, run.score)
                <= row.auc_high + 1e-9
            )
            assert row.auc_low <= row.roc_auc <= row.auc_high <= row.auc_low + 0.005


@pytest.mark.parametrize(
    "job", [evaluation.approx_roc_auc, evaluation.approx_roc_curves]
)
def test_sketches_are_independent_of_partitioning(spark, small_dir, job):
    expected = sorted(job(spark, small_dir).collect())
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 10, "spark.sql.shuffle.partitions": 37}
    ):
        assert sorted(job(spark, small_dir).collect()) == expected


def test_roc_curve_drops_intermediate_points(spark):
    labels = [1, 1, 1, 0, 0, 0, 1, 0]
    rows = [(label, 0.9 - i / 10, 0) for i, label in enumerate(labels)]
    predictions_df = create_small_dataframe(
        spark, rows, "label int, score double, prediction int"
    )
    curve_df = roc_curve(RankedScores.of(predictions_df, for_curves=True)).orderBy(
        "point_no"
    )
    assert curve_df.select("fp", "tp").collect() == [
        (0, 0),
        (0, 1),
        (0, 3),
        (3, 3),
        (3, 4),
        (4, 4),
    ]


def test_score_sketch_has_bounded_bin_count(spark):
    df = spark.range(30_000).selectExpr(
        "0 AS run", "id / 3e4 AS score", "id % 2 AS label"
    )
    sketch_df = build_score_sketch(df, ["run"])
    bounds = compute_auc_bounds(sketch_df, ["run"]).first()
    assert sketch_df.count() <= 4097
    assert bounds.auc_low < 0.5 < bounds.auc_high < bounds.auc_low + 0.005


def test_approx_roc_curves_are_within_error_bounds(spark, odd_dir, odd_runs):
    curves = to_sorted_pandas(evaluation.approx_roc_curves(spark, odd_dir), "step_no")
    assert set(curves.run_id) == {
        key for key, run in odd_runs.items() if run.risk.nunique() == 2
    }
    for run_id, curve in curves.groupby("run_id"):
        run = odd_runs[run_id]
        predicted_positive = (
            run.score.to_numpy() >= np.append(run.score.unique(), 2)[:, None]
        )
        fpr, tpr = (
            predicted_positive[:, run.risk == label].mean(axis=1) for label in (0, 1)
        )
        tpr_lower, tpr_upper = (
            np.array(
                [
                    tpr[fpr <= rate + offset].max(initial=0) + offset
                    for rate in curve.fpr
                ]
            )
            for offset in (-0.005, 0.005)
        )
        assert list(curve.step_no) == list(range(101))
        assert ((tpr_lower <= curve.tpr) & (curve.tpr <= tpr_upper)).all()
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1


def test_score_densities_count_distinct_predictions_of_known_runs(spark, odd_dir):
    curves = to_sorted_pandas(
        evaluation.approx_score_densities(spark, odd_dir), "point_no"
    )
    predictions = run_sql(
        f"WITH {DISTINCT_PREDICTIONS_CTE} SELECT kind, risk FROM kept JOIN runs USING (run_id)",
        odd_dir,
    )
    assert (
        curves.groupby(["kind", "risk"]).n.max().to_dict()
        == predictions.value_counts().to_dict()
    )
    for _, curve in curves.groupby(["kind", "risk"]):
        assert np.trapezoid(curve.density, curve.grid_x) == pytest.approx(1, abs=0.01)
