"""Stored representation of tree ensembles and vectorized inference."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from nextread.models.scorer import Scorer
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Node(NamedTuple):
    """A leaf if ``feature`` is None; otherwise a split that routes values <= ``threshold`` to index ``left_node``."""

    feature: str | None = None
    threshold: float | None = None
    null_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]


def predict_tree(tree: Tree, inputs: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the leaf value for each row. NaN represents null, and input shapes are broadcast together."""
    index_type = np.min_scalar_type(-len(tree)).type

    def find_leaf_indices(node_index: int) -> np.ndarray:
        node = tree[node_index]
        if node.feature is None:
            return index_type(node_index)
        value = inputs[node.feature]
        left = find_leaf_indices(node.left_node)
        right = find_leaf_indices(node.right_node)
        # Arithmetic on narrow integer indices is several times faster than conditional selection.
        if node.null_left:
            return left + (value > node.threshold).view(np.int8) * (right - left)
        return right + (value <= node.threshold).view(np.int8) * (left - right)

    return np.array([node.leaf_value or 0 for node in tree]).take(find_leaf_indices(0))


def predict_ensemble(
    trees: Sequence[Tree], inputs: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Sum the predictions for each row in tree order, so that identical rows get identical scores."""
    scores = np.zeros(
        np.broadcast_shapes(*(values.shape for values in inputs.values()))
    )
    for tree in trees:
        scores += predict_tree(tree, inputs)
    return scores


@dataclass(frozen=True)
class Ensemble(Scorer):
    """An additive tree ensemble: the score is the sum of one leaf value from each tree.

    Trees are evaluated over Arrow batches because hundreds of them expressed as SQL exceed JVM compilation limits.
    """

    trees: Sequence[Tree]
    version: str = "unsaved"

    kind = "trees"

    @property
    def input_names(self) -> list[str]:
        return sorted({node.feature for tree in self.trees for node in tree} - {None})

    def thresholds(self, feature: str) -> list[float]:
        return sorted(
            {
                node.threshold
                for tree in self.trees
                for node in tree
                if node.feature == feature
            }
        )

    def predict(self, inputs: Mapping[str, np.ndarray]) -> np.ndarray:
        return predict_ensemble(self.trees, inputs)

    def predict_grid(
        self, readers: Mapping[str, np.ndarray], articles: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        return predict_ensemble(self.trees, {**readers, **articles})


# Fallback when no model is stored: every article gets the same score.
CONSTANT_MODEL = Ensemble([[Node(leaf_value=0.5)]], version="constant")
