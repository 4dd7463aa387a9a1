"""A binary linear-chain conditional random field (CRF), trained from one label per chain.

Forward-backward is a cumulative product of 2 x 2 matrices. It is computed with a pairwise prefix scan, so a chain of
millions of nodes needs a few dozen vectorized operations per batch instead of one step per node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from adfunnel.llm.arrays import sigmoid
from adfunnel.llm.random_field import minimise_lbfgs

NODES_AT_ONCE = 1 << 16
# Assumed fraction of mislabelled training chains. It bounds the influence of any single chain on the weights.
LABEL_NOISE = 0.01
# Maximum perturbation of a node score when taking finite differences.
_FINITE_DIFFERENCE_STEP = 1e-4


@dataclass(frozen=True)
class Chains:
    """Concatenated chains. Each node has a row of `features`, a chain-start flag, and a weight within its chain."""

    features: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    def neighbourhood(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the `np.roll` shift and the validity mask for the current, previous and next node."""
        yield from [
            (0, np.ones(len(self.starts), bool)),
            (1, ~self.starts),
            (-1, ~np.roll(self.starts, -1)),
        ]


@dataclass(frozen=True)
class ChainField:
    """CRF log potentials: `node_weights[neighbour, feature]` for label 1, and `transitions[label, next label]`.

    The three rows of `node_weights` apply to the features of the current, previous and next node.
    The last column is the weight for a missing neighbour at a chain boundary.
    """

    node_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, weights: np.ndarray) -> "ChainField":
        """Build a CRF from a flat vector of node weights followed by transition weights."""
        return cls(weights[:-4].reshape(3, -1), weights[-4:].reshape(2, 2))

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each node's marginal probability of label 1."""
        scores = self.node_scores(chains)
        return sigmoid(sum(self.messages(scores, chains.starts), scores))

    def node_scores(self, chains: Chains) -> np.ndarray:
        """Compute each node's unary log odds from its own features and those of its neighbours."""
        scores = np.zeros(len(chains.starts))
        for weights, (shift, exists) in zip(self.node_weights, chains.neighbourhood()):
            feature_scores = sum(weights.take(column) for column in chains.features.T)
            scores += np.where(exists, np.roll(feature_scores, shift), weights[-1])
        return scores

    def messages(
        self, scores: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages into each node, as log odds."""
        backward = _forward_pass(
            scores[::-1], np.roll(starts, -1)[::-1], self.transitions.T
        )[::-1]
        return _forward_pass(scores, starts, self.transitions), backward

    def expectations(
        self, scores: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and expected transition counts for the given node scores."""
        forward, backward = self.messages(scores, starts)
        next_idx = np.flatnonzero(~starts)
        prev_probs = _to_label_probabilities((scores + forward)[next_idx - 1])
        next_probs = _to_label_probabilities((scores + backward)[next_idx])
        joint = prev_probs[:, None] * np.exp(self.transitions)[:, :, None] * next_probs
        return sigmoid(scores + forward + backward), (
            joint / joint.sum(axis=(0, 1))
        ).sum(axis=2)


def fit_chain_crf(
    chains: Chains, labels: np.ndarray, features: int, l2: float, steps: int
) -> ChainField:
    """Fit a CRF with `features` distinct features to the chain labels, under a Gaussian prior of precision `l2`.

    Node labels are latent: a chain's label is modelled as the label of one of its nodes, sampled by weight. The loss
    therefore depends on the weighted mean of the marginals, so a few nodes may differ from their chain's label.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = compute_loss_and_gradient(
            ChainField.from_vector(weights), chains, labels
        )
        return loss + l2 / 2 * weights @ weights, gradient + l2 * weights

    return ChainField.from_vector(
        minimise_lbfgs(objective, np.zeros(3 * (features + 1) + 4), steps)
    )


def compute_loss_and_gradient(
    crf: ChainField, chains: Chains, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood of the chain labels and its gradient.

    The gradient is the central finite difference of the expected feature counts, with the node scores perturbed
    along the gradient of the loss with respect to the marginals (Domke, 2010).
    """
    chain_ids = np.cumsum(chains.starts) - 1
    scores = crf.node_scores(chains)
    marginals = sigmoid(sum(crf.messages(scores, chains.starts), scores))
    slopes = np.where(labels == 1, 1, -1) * (1 - 2 * LABEL_NOISE)
    likelihoods = 0.5 + slopes * (
        np.bincount(chain_ids, chains.weights * marginals, len(labels)) - 0.5
    )

    marginal_grad = -(slopes / likelihoods)[chain_ids] * chains.weights
    step = _FINITE_DIFFERENCE_STEP / np.abs(marginal_grad).max(initial=1)
    stats_plus, stats_minus = (
        crf.expectations(scores + eps * marginal_grad, chains.starts)
        for eps in (step, -step)
    )
    node_grad, transition_grad = (
        (plus - minus) / (2 * step) for plus, minus in zip(stats_plus, stats_minus)
    )
    feature_grad = np.zeros_like(crf.node_weights)
    for grad_row, (shift, exists) in zip(feature_grad, chains.neighbourhood()):
        neighbour_grad = np.roll(node_grad * exists, -shift)
        grad_row += sum(
            np.bincount(column, neighbour_grad, len(grad_row))
            for column in chains.features.T
        )
        grad_row[-1] = node_grad[~exists].sum()
    return -np.log(likelihoods).sum(), np.append(feature_grad, transition_grad)


def _to_label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    positive_probs = sigmoid(log_odds)
    return np.stack([1 - positive_probs, positive_probs])


def _forward_pass(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each node's forward message as log odds. An all-ones matrix resets the state at each chain start."""
    prev_scores = np.roll(scores, 1)
    messages = np.empty(len(scores))
    carry = np.ones(2)
    for start in range(0, len(scores), NODES_AT_ONCE):
        batch = slice(start, start + NODES_AT_ONCE)
        matrices = np.where(
            starts[batch],
            1,
            _to_label_probabilities(prev_scores[batch])[:, None]
            * np.exp(transitions)[:, :, None],
        )
        products = _cumulative_matmul(matrices)
        beliefs = carry[0] * products[0] + carry[1] * products[1]
        messages[batch], carry = (
            np.log(beliefs[1] / beliefs[0]),
            beliefs[:, -1] / beliefs[:, -1].sum(),
        )
    return messages


def _cumulative_matmul(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of the 2 x 2 matrices along the last axis, each up to a scale factor."""
    products = matrices.copy()
    count = matrices.shape[2]
    if count > 1:
        products[..., 1::2] = _cumulative_matmul(
            _normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = _normalized_matmul(
            products[..., 1:-1:2], matrices[..., 2::2]
        )
    return products


def _normalized_matmul(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    product = first[:, :1] * second[0] + first[:, 1:] * second[1]
    return product / product.sum(axis=(0, 1))
