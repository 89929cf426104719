"""Fitted classifier parameters, serializable to and from rows of a model table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Row

from foldwise.operators.scaling import FeatureScale, Scaler

LOGISTIC = "logistic"
SVM = "svm"
BOOSTED_TREES = "boosted_trees"
NETWORK = "network"

MODEL_SCHEMA = """kind string,
    inputs array<struct<feature string, center double, spread double>>,
    intercept double, weights array<double>, platt array<double>,
    trees array<array<struct<feature string, cut double, low int, high int, leaf double>>>,
    layers array<struct<kernel array<array<double>>, bias array<double>>>"""

Layer = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A decision tree indexed by node id, with node 0 as its root.

    `splits` maps each internal node to (feature index, threshold, left child, right child); inputs
    strictly below the threshold go left. `values` has one entry per node, used only for leaves.
    """

    splits: dict[int, tuple[int, float, int, int]]
    values: list[float]

    def route(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf id for each sample in a features-by-rows matrix."""
        node_type = np.min_scalar_type(-len(self.values)).type

        def find_leaves(node_id: int) -> np.ndarray:
            if node_id not in self.splits:
                return node_type(node_id)
            feature, threshold, left, right = self.splits[node_id]
            right_leaves = find_leaves(right)
            return right_leaves + (inputs[feature] < threshold) * (
                find_leaves(left) - right_leaves
            )

        return (
            find_leaves(0) if 0 in self.splits else np.zeros(inputs.shape[1], node_type)
        )


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted classifier and its feature scaler.

    The margin is the intercept plus the weighted inputs or tree leaf values, or the output of the
    ReLU network. The probability of class 1 is 1 / (1 + exp(a * margin + b)), where (a, b)
    is `platt` for a calibrated support vector machine and (-1, 0) otherwise.
    """

    kind: str
    scaler: Scaler
    intercept: float = 0.0
    weights: Sequence[float] = ()
    platt: Sequence[float] = ()
    trees: Sequence[Tree] = ()
    layers: Sequence[Layer] = ()

    @property
    def is_linear(self) -> bool:
        """Whether the margin is a weighted sum of the inputs."""
        return self.kind in (LOGISTIC, SVM)

    @property
    def sigmoid(self) -> Sequence[float]:
        """The sigmoid parameters (a, b) that map a margin to a probability."""
        return self.platt if self.kind == SVM and self.platt else (-1.0, 0.0)

    @property
    def size_in_bytes(self) -> int:
        """The approximate serialized size of the model when sent to a task."""
        num_nodes = sum(len(tree.values) for tree in self.trees)
        num_weights = sum(kernel.size + bias.size for kernel, bias in self.layers)
        return 64 * len(self.scaler.scales) + 24 * num_nodes + 8 * num_weights

    def after_scaling(self) -> Self:
        """Return a copy with an identity scaler, for inputs that are already standardized."""
        return replace(self, scaler=Scaler.identity(self.scaler.features))

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the margins for a standardized features-by-rows matrix."""
        if self.is_linear:
            return np.asarray(self.weights) @ inputs + self.intercept
        if self.kind == NETWORK:
            return compute_network_margins(self.layers, inputs.T)
        margins = np.full(inputs.shape[1], self.intercept)
        for tree in self.trees:
            margins += np.take(tree.values, tree.route(inputs))
        return margins

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialize a model from a row matching MODEL_SCHEMA."""
        scaler = Scaler(
            tuple(FeatureScale(name, None, *scale) for name, *scale in row.inputs)
        )
        feature_index = {name: i for i, name in enumerate(scaler.features)}
        trees = [
            Tree(
                {
                    node_id: (
                        feature_index[node.feature],
                        node.cut,
                        node.low,
                        node.high,
                    )
                    for node_id, node in enumerate(nodes)
                    if node.feature is not None
                },
                [node.leaf or 0.0 for node in nodes],
            )
            for nodes in row.trees
        ]
        layers = [
            (np.array(layer.kernel), np.array(layer.bias)) for layer in row.layers
        ]
        return cls(
            row.kind, scaler, row.intercept, row.weights, row.platt, trees, layers
        )

    def to_row(self) -> tuple:
        """Serialize the model to a tuple matching MODEL_SCHEMA."""
        features = self.scaler.features

        def serialize_node(tree: Tree, node_id: int) -> tuple:
            if node_id not in tree.splits:
                return None, None, None, None, tree.values[node_id]
            feature, *rest = tree.splits[node_id]
            return features[feature], *rest, None

        return (
            self.kind,
            [(scale.feature, scale.mean, scale.scale) for scale in self.scaler.scales],
            self.intercept,
            list(self.weights),
            list(self.platt),
            [
                [serialize_node(tree, i) for i in range(len(tree.values))]
                for tree in self.trees
            ],
            [(kernel.tolist(), bias.tolist()) for kernel, bias in self.layers],
        )


def compute_network_margins(
    layers: Sequence[Layer], activations: np.ndarray
) -> np.ndarray:
    """Run a forward pass on a rows-by-features matrix, with ReLU after each hidden layer."""
    *hidden_layers, (output_kernel, output_bias) = layers
    for kernel, bias in hidden_layers:
        activations = activations @ kernel
        activations += bias
        np.maximum(activations, 0, out=activations)
    return activations @ output_kernel[:, 0] + output_bias[0]


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
