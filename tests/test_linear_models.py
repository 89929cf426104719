"""Test logistic regression, SVM and calibration fits against reference solvers."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from foldwise.learning.newton import compute_logistic_terms, minimize, with_intercept
from foldwise.learning.scoring import score
from foldwise.learning.training_set import TrainingSet
from tests import brute_force
from tests.support import standardized


def out_of_fold_scores(exams, scale_per_fold):
    folds = brute_force.assign_stratified_folds(exams.risk)
    scores = np.zeros(len(exams))
    for fold in range(5):
        train_mask = folds != fold
        inputs = standardized(exams, exams[train_mask] if scale_per_fold else exams)
        coefs = brute_force.logistic(
            inputs[train_mask], exams.risk[train_mask].values, 0.055, 0.8
        )
        scores[~train_mask] = brute_force.sigmoid(
            inputs[~train_mask] @ coefs[:-1] + coefs[-1]
        )
    return scores


@given(st.integers(0, 10**6), st.integers(2, 60), st.floats(1e-3, 1e3), st.floats(0, 1))
@hypothesis_settings(deadline=None, derandomize=True, max_examples=200)
def test_newton_converges_on_small_collinear_problems(seed, size, c, l1_ratio):
    features = np.random.default_rng(seed).normal(size=(3, size))
    inputs = with_intercept(np.vstack([features, features[0], 0 * features[0]]))
    labels = (features[0] + features[1] > np.median(features[0] + features[1])).astype(
        float
    )
    l1 = np.array([l1_ratio / c])
    l2 = np.array([(1 - l1_ratio) / c])

    def evaluate(_, coefs):
        return compute_logistic_terms(inputs, coefs @ inputs, labels, inputs[-1])

    solution = minimize(evaluate, np.zeros((1, 6)), l1, l2)
    *loss_grads, intercept_grad, _ = evaluate(None, solution)[0, -1]
    weights = solution[0, :-1]
    grads = loss_grads + l2 * weights
    kkt_violations = np.where(
        abs(weights) < 1e-9, abs(grads) - l1, abs(grads + l1 * np.sign(weights))
    )
    assert max(kkt_violations.max(), abs(intercept_grad)) < 1e-5


def test_inner_folds_stratify_minority_class(spark):
    df = spark.range(400).selectExpr("id", "sin(id) AS x", "int(id % 80 = 0) AS y")
    with TrainingSet.standardize(df, "id", ["x"], "y") as training_set:
        minority_counts = training_set.nested_blocks.reduce(
            lambda block: [
                (0, np.bincount(block.columns["inner_fold"], block.columns["label"]))
            ]
        )
    assert list(minority_counts[0]) == [1] * 5
