"""Test neural network math, training, scoring and random search."""

import json

import numpy as np
import pandas as pd
import pytest

from foldwise.exams import FEATURES
from foldwise.learning.training_set import TrainingSet
from foldwise.plans import scoring, searches
from tests import brute_force
from tests.support import load_clean_exams_pdf, to_sorted_pandas

LAYER_WIDTHS = (3, 5, 4, 1)


def make_interaction_training_set(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id", "sin(id) a", "cos(id * id) b", "int(a * b > 0) AS y"
    )
    return TrainingSet.standardize(df, "id", ["a", "b"], "y", shuffled=True)


def test_saved_network_scores_match_reference_forward_pass(spark, odd_dir):
    exams = load_clean_exams_pdf(odd_dir).dropna(subset=list(FEATURES))
    scored = to_sorted_pandas(scoring.score_network_models(spark, odd_dir), "exam_id")
    models = pd.read_parquet(f"{odd_dir}/saved_models.parquet").query(
        "kind == 'network'"
    )
    for model in models.itertuples():
        inputs = [
            (exams[x["feature"]] - x["center"]) / x["spread"] for x in model.inputs
        ]
        activations = np.column_stack(inputs)
        for layer in model.layers:
            output = activations @ np.stack(layer["kernel"]) + layer["bias"]
            activations = np.maximum(output, 0)
        actual = scored[scored.model_id == model.model_id].score
        np.testing.assert_allclose(
            actual, brute_force.sigmoid(output[:, 0]), atol=1e-12
        )


def test_sampled_trials_fill_budget_and_are_uniformly_distributed(spark, odd_dir):
    sampled = to_sorted_pandas(
        searches.sample_search_trials(spark, odd_dir), "trial_no"
    )
    existing_counts = pd.read_parquet(f"{odd_dir}/trials.parquet").value_counts(
        ["search_id", "fold"]
    )
    for key, fold_trials in sampled.groupby(["search_id", "fold"]):
        assert list(fold_trials.trial_no) == list(range(existing_counts[key] + 1, 301))
        assert fold_trials.learning_rate.is_unique
    assert (sampled.units.map(len) == sampled.num_layers).all()
    assert (sampled.dropouts.map(len) == sampled.num_layers).all()
    for values, choices in (
        (sampled.num_layers, range(1, 5)),
        (sampled.units.explode(), range(16, 257, 16)),
        (sampled.dropouts.explode(), [0, 0.1, 0.2, 0.3, 0.4, 0.5]),
        (sampled.batch_size, range(16, 129, 16)),
        (np.floor(2 * np.log10(sampled.learning_rate)), range(-8, -4)),
    ):
        frequencies = values.value_counts(normalize=True)
        expected = 1 / len(choices)
        assert sorted(frequencies.index) == list(choices)
        assert (
            abs(frequencies - expected).max()
            < 5 * (expected * (1 - expected) / len(values)) ** 0.5
        )
