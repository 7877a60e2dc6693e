"""A linear-chain conditional random field (CRF) with binary tags (Lafferty, McCallum and Pereira, 2001).

All texts in a batch are concatenated into one chain, whose state resets at the start of each text. Forward and backward
messages are prefix products of 2x2 matrices, computed with a pairwise prefix scan, so that even a very long text needs
no per-token loop.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LOG_POTENTIAL = 30


class TokenSequences(NamedTuple):
    """Tokens of a batch of texts. ``features`` holds weight indices, with shape (feature types, tokens)."""

    features: np.ndarray
    begins_text: np.ndarray


@dataclass(frozen=True)
class Crf:
    """The first four weights score transitions 0->0, 0->1, 1->0 and 1->1. The rest are feature weights for tag 1."""

    weights: np.ndarray

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, conditioned on its full text."""
        if not len(sequences.begins_text):
            return np.zeros(0)
        _, forward, backward = self._messages(sequences)
        joint = forward * backward
        return joint[1] / joint.sum(axis=0)

    def gradient(self, sequences: TokenSequences, tags: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for ``tags``: observed minus expected transition and feature counts."""
        potentials, forward, backward = self._messages(sequences)
        joint = forward * backward
        residuals = tags - joint[1] / joint.sum(axis=0)
        feature_gradient = sum(
            np.bincount(row, residuals, len(self.weights) - 4)
            for row in sequences.features
        )
        is_transition = ~sequences.begins_text[1:]
        transitions = (
            forward[:, None, :-1] * potentials[:, :, 1:] * backward[None, :, 1:]
        ).reshape(4, -1)
        expected = transitions @ (is_transition / transitions.sum(axis=0))
        return np.concatenate(
            [
                np.bincount(2 * tags[:-1] + tags[1:], is_transition, 4) - expected,
                feature_gradient,
            ]
        )

    def _messages(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's potentials by (previous tag, current tag), and its forward and backward messages."""
        scores = self.weights[4:].take(sequences.features).sum(axis=0)
        potentials = np.repeat(
            np.exp(self.weights[:4]).reshape(2, 2, 1), len(scores), axis=2
        )
        potentials[:, :, sequences.begins_text] = 1
        potentials[:, 1] *= np.exp(
            np.clip(scores, -MAX_LOG_POTENTIAL, MAX_LOG_POTENTIAL)
        )
        reversed_potentials = np.concatenate(
            [np.ones((2, 2, 1)), potentials.transpose(1, 0, 2)[:, :, :0:-1]], axis=2
        )
        return (
            potentials,
            _prefix_products(potentials),
            _prefix_products(reversed_potentials)[:, ::-1],
        )


def fit_crf(
    examples: Sequence[tuple[TokenSequences, np.ndarray]],
    prior: Crf,
    penalty: float,
    n_steps: int,
) -> Crf:
    """Fit a CRF with Rprop, maximizing the likelihood of the tags under a Gaussian prior of precision ``penalty``."""
    weights, previous_sign = prior.weights, np.zeros(len(prior.weights))
    step_sizes = np.full(len(weights), 0.5)
    for _ in range(n_steps):
        gradient = penalty * (prior.weights - weights) + sum(
            Crf(weights).gradient(*example) for example in examples
        )
        sign_agreement = np.sign(gradient) * previous_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            2,
        )
        previous_sign = np.sign(gradient) * (sign_agreement >= 0)
        weights = weights + step_sizes * previous_sign
    return Crf(weights)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each cumulative matrix product, normalized to sum to 1."""
    size = matrices.shape[2]
    products = np.empty((2, size))
    products[:, 0] = matrices[0, :, 0]
    if size > 1:
        left = matrices[:, :, 0 : size - 1 : 2]
        right = matrices[:, :, 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, 1::2] = _prefix_products(
            pair_products / (pair_products[0, 0] + pair_products[1, 1])
        )
        odd_products = products[:, 1 : size - 1 : 2]
        even_matrices = matrices[:, :, 2::2]
        products[:, 2::2] = (
            odd_products[0] * even_matrices[0] + odd_products[1] * even_matrices[1]
        )
    return products / (products[0] + products[1])
