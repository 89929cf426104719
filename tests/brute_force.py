"""Slow reference implementations of the numerical methods, based on their textbook definitions."""

import math
from statistics import NormalDist

import numpy as np


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (signs.mean() + 1) / 2 if signs.size else math.nan


def mean_log_loss(labels, scores):
    clipped = np.clip(scores, 1e-7, 1 - 1e-7)
    return -np.log(np.where(np.asarray(labels) == 1, clipped, 1 - clipped)).mean()


def assign_stratified_folds(labels, n_folds=5):
    """Assign each row to a stratified fold. Labels must be in id order."""
    labels, folds, offset = np.asarray(labels), np.zeros(len(labels), int), 0
    for label in dict.fromkeys(labels):
        size = (labels == label).sum()
        folds[labels == label] = np.sort(np.arange(offset, offset + size) % n_folds)
        offset += size
    return folds


def logistic(features, targets, c=math.inf, l1_ratio=0.0):
    """Fit logistic regression by proximal gradient descent; return the weights and intercept."""
    inputs = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.ones(features.shape[1]), 0) / c
    step_size = 1 / (np.linalg.norm(inputs, 2) ** 2 / 4 + 1 / c)
    params = np.zeros(inputs.shape[1])
    for _ in range(200_000):
        gradient = inputs.T @ (sigmoid(inputs @ params) - targets)
        updated = params - step_size * (gradient + (1 - l1_ratio) * penalties * params)
        updated = np.sign(updated) * np.maximum(
            abs(updated) - step_size * l1_ratio * penalties, 0
        )
        if abs(updated - params).max() < 1e-10:
            return updated
        params = updated
    raise AssertionError("gradient descent did not settle")


def solve_svm_dual(features, labels, costs):
    """Solve the SVM dual by pairwise coordinate ascent; return its objective and the weights."""
    signs = 2.0 * labels - 1
    alphas = np.zeros(len(labels))
    weights = np.zeros(features.shape[1])
    for _ in range(200_000):
        slack = signs - features @ weights
        max_up, max_down = np.where(
            signs > 0, [costs - alphas, alphas], [alphas, costs - alphas]
        )
        i = np.where(max_up > 1e-12, slack, -np.inf).argmax()
        j = np.where(max_down > 1e-12, slack, np.inf).argmin()
        if slack[i] - slack[j] < 1e-4:
            break
        diff = features[i] - features[j]
        step = min(
            max_up[i], max_down[j], (slack[i] - slack[j]) / max(diff @ diff, 1e-12)
        )
        alphas[[i, j]] += step * signs[[i, j]] * [1, -1]
        weights += step * diff
    return alphas.sum() - weights @ weights / 2, weights


def svm_lower_bound(features, labels, costs):
    return solve_svm_dual(features, labels, costs)[0]


def svm(features, labels, costs):
    """Return the dual solution's weights and the best intercept that puts a row on its margin."""
    weights = solve_svm_dual(features, labels, costs)[1]
    candidates = (
        np.append(weights, intercept)
        for intercept in 2 * labels - 1 - features @ weights
    )
    return min(
        candidates, key=lambda params: svm_objective(features, labels, costs, params)
    )


def cross_validated_logistic(features, labels):
    """Return out-of-fold probabilities from unregularized logistic regression."""
    folds = assign_stratified_folds(labels)
    scores = np.zeros(len(labels))
    for fold in set(folds):
        params = logistic(features[folds != fold], labels[folds != fold])
        scores[folds == fold] = sigmoid(
            features[folds == fold] @ params[:-1] + params[-1]
        )
    return scores


def svm_objective(features, labels, costs, params):
    hinge_losses = np.maximum(
        1 - (2 * labels - 1) * (features @ params[:-1] + params[-1]), 0
    )
    return params[:-1] @ params[:-1] / 2 + costs @ hinge_losses


def boosted_margins(features, labels, n_trees, learning_rate, max_depth, gamma=0.0):
    """Return the training margins of exact greedy second-order boosting, without sampling."""
    margins = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))

    def grow_tree(node_mask, gradients, hessians, remaining_depth):
        def score(mask):
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in (features.T if remaining_depth else ())
            for threshold in np.unique(column[node_mask])
        ]
        splits = [
            split
            for split in splits
            if min(hessians[child].sum() for child in split) >= 1
        ]
        best = max(
            splits, key=lambda split: score(split[0]) + score(split[1]), default=None
        )
        if best is None or score(best[0]) + score(best[1]) - score(node_mask) < max(
            gamma, 1e-6
        ):
            return (
                node_mask
                * -gradients[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        return sum(
            grow_tree(child, gradients, hessians, remaining_depth - 1) for child in best
        )

    for _ in range(n_trees):
        probs = sigmoid(margins)
        root_mask = np.ones(len(labels), bool)
        margins += learning_rate * grow_tree(
            root_mask, probs - labels, probs * (1 - probs), max_depth
        )
    return margins


def shapiro_wilk(values):
    """Return the Shapiro-Wilk statistic and p-value, using the full vector of Royston's weights."""
    x = np.sort(values)
    n = len(values)
    normal = NormalDist()
    if n < 3 or x[0] == x[-1]:
        return math.nan, math.nan
    scores = np.array(
        [normal.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    if n > 3:
        corrections = (
            [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
            [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
        )[: 2 if n > 5 else 1]
        tails = weights[::-1][: len(corrections)] + [
            np.polyval(coeffs, n**-0.5) for coeffs in corrections
        ]
        middle = scores[len(tails) : -len(tails)]
        middle = middle * math.sqrt(1 - 2 * tails @ tails) / np.linalg.norm(middle)
        weights = np.concatenate([-tails, middle, tails[::-1]])
    w = min((weights @ x) ** 2 / (n * x.var()), 1)
    if n == 3:
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
    elif n <= 11:
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.5440], n)
        std = math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n))
        p = normal.cdf((mean + math.log(0.459 * n - 2.273 - math.log(1 - w))) / std)
    else:
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        std = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
        p = normal.cdf((mean - math.log(1 - w)) / std)
    return w, p if p >= 1e-9 else 0.0
