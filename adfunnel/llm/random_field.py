"""Binary conditional random fields (CRFs) over trees, with linear chains as a special case.

Sum-product inference passes messages up to the roots and back down. On a chain, these are the backward and forward
passes. All trees in a batch are processed together, one level at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from adfunnel.llm.arrays import sigmoid


@dataclass
class Forest:
    """A batch of trees stored as per-node arrays of parent index, depth, parent edge kind and feature indices.

    Roots have depth 0, and their parent and edge kind are ignored.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    def __post_init__(self):
        depth_order = np.argsort(self.depths, kind="stable")
        level_ends = np.cumsum(np.bincount(self.depths))
        self.roots, *self.levels = np.split(depth_order, level_ends[:-1])
        self.children = np.flatnonzero(self.depths)

    def node_scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each node, one column at a time to save memory."""
        return sum(
            (weights[column] for column in self.features.T),
            np.zeros(len(self.features)),
        )

    def feature_totals(self, node_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum `node_values` by feature index, returning one total for each of the `n_features` features."""
        return np.bincount(
            self.features.ravel(),
            np.repeat(node_values, self.features.shape[1]),
            n_features,
        )


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: `node_weights[feature]` for label 1, and `edge_weights[kind, parent_label, child_label]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of label 1."""
        return self.sum_product(forest)[0]

    def sum_product(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, each node's probability of label 1 given each parent label, and the log normaliser."""
        log_odds = forest.node_scores(self.node_weights)
        edge_scores = self.edge_weights[forest.edge_kinds]
        for level in reversed(forest.levels):
            message = np.logaddexp(
                edge_scores[level, :, 0],
                edge_scores[level, :, 1] + log_odds[level, None],
            )
            np.add.at(log_odds, forest.parents[level], message[:, 1] - message[:, 0])

        conditionals = sigmoid(
            edge_scores[:, :, 1] - edge_scores[:, :, 0] + log_odds[:, None]
        )
        marginals = sigmoid(log_odds)
        prob_given_zero = conditionals[:, 0]
        prob_delta = conditionals[:, 1] - conditionals[:, 0]
        for level in forest.levels:
            marginals[level] = (
                prob_given_zero[level]
                + prob_delta[level] * marginals[forest.parents[level]]
            )

        message_given_zero = np.logaddexp(
            edge_scores[:, 0, 0], edge_scores[:, 0, 1] + log_odds
        )
        return (
            marginals,
            conditionals,
            message_given_zero[forest.children].sum()
            + np.logaddexp(0, log_odds[forest.roots]).sum(),
        )

    def flattened(self) -> np.ndarray:
        """Return the node and edge weights as a single flat vector."""
        return np.concatenate([self.node_weights, self.edge_weights.ravel()])

    def with_weights(self, weights: np.ndarray) -> "RandomField":
        """Build a CRF of the same shape from a weight vector in the layout returned by `flattened`."""
        n_features = len(self.node_weights)
        return RandomField(
            weights[:n_features], weights[n_features:].reshape(self.edge_weights.shape)
        )


def fit_crf(
    forest: Forest,
    labels: np.ndarray,
    prior: RandomField,
    l2: float,
    steps: int,
    trainable_mask: RandomField | None = None,
) -> RandomField:
    """Fit a CRF by maximum a posteriori estimation, with a Gaussian prior of mean `prior` and precision `l2`.

    A weight keeps its prior value if the training data has no evidence for it or its entry in `trainable_mask` is 0.
    """

    def compute_feature_counts(
        marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        children = forest.children
        p_parent = marginals[forest.parents[children]]
        p_child = conditionals[children]
        joint = np.stack([1 - p_parent, p_parent], 1)[:, :, None] * np.stack(
            [1 - p_child, p_child], 2
        )
        edge_counts = [
            joint[forest.edge_kinds[children] == kind].sum(0)
            for kind in range(len(prior.edge_weights))
        ]
        return RandomField(
            forest.feature_totals(marginals, len(prior.node_weights)),
            np.array(edge_counts),
        ).flattened()

    labels = labels.astype(float)
    prior_mean = prior.flattened()
    observed_counts = compute_feature_counts(labels, np.stack([labels, labels], 1))
    # Diagonal preconditioning balances frequent and rare features, which greatly reduces the number of iterations.
    scale = (
        l2
        + compute_feature_counts(
            np.full(len(labels), 0.5), np.full((len(labels), 2), 0.5)
        )
        / 10
    ) ** -0.5
    scale *= 1 if trainable_mask is None else trainable_mask.flattened()

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = params * scale
        marginals, conditionals, log_normaliser = prior.with_weights(
            prior_mean + delta
        ).sum_product(forest)
        gradient = (
            compute_feature_counts(marginals, conditionals)
            - observed_counts
            + l2 * delta
        )
        return (
            log_normaliser
            - (prior_mean + delta) @ observed_counts
            + l2 / 2 * delta @ delta,
            gradient * scale,
        )

    return prior.with_weights(
        prior_mean
        + scale
        * minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(prior_mean)), steps)
    )


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search. `loss_fn` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= tolerance * max(1.0, abs(loss)):
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `gradient`, using recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction
