"""Test the per-task Hessian, gradient and loss sums used by Newton's method."""

import tracemalloc

import numpy as np

from foldwise.learning.newton import compute_logistic_terms
from tests import brute_force


def test_batched_logistic_terms_match_reference_with_bounded_memory():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(14, 2000))
    logits = rng.normal(size=(36, 2000))
    targets = rng.random(2000)
    weights = rng.random(logits.shape)
    tracemalloc.start()
    terms = compute_logistic_terms(inputs, logits, targets, weights)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    probs = brute_force.sigmoid(logits)
    hessians = np.einsum("mr,ir,jr->mij", weights * probs * (1 - probs), inputs, inputs)
    losses = weights * (np.logaddexp(0, logits) - targets * logits)
    np.testing.assert_allclose(terms[:, :-1, :-1], hessians)
    np.testing.assert_allclose(
        terms[:, -1, :-1], weights * (probs - targets) @ inputs.T
    )
    np.testing.assert_allclose(terms[:, -1, -1], losses.sum(1))
    assert peak_bytes < 9 * logits.nbytes
