"""Tree-structured conditional random field (CRF) that labels nodes as content or non-content.

A content node has the unary log-potential ``features @ weights[:, 0]``, plus the pairwise ``features @ weights[:, 1]``
if its parent is also content. On a tree, sum-product gives exact marginals in one upward and one downward pass.
Messages are log-odds, and updates are vectorised over all nodes at the same depth in the forest.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from shelfrank.llm.arrays import find_run_starts

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-5


class Tree(NamedTuple):
    """The parent index, depth and feature vector of each node. Roots have depth 0."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray


class Posterior(NamedTuple):
    """The marginals P(node is content) and P(node and parent are content), and the log partition function."""

    content: np.ndarray
    with_parent: np.ndarray
    log_partition: float


class Forest:
    """One or more trees concatenated with global node indices."""

    def __init__(self, trees: Sequence[Tree]):
        self.firsts = np.cumsum([0, *(len(tree.parents) for tree in trees[:-1])])
        self.parents = np.concatenate(
            [tree.parents + offset for tree, offset in zip(trees, self.firsts)]
        )
        self.features = np.vstack([tree.features for tree in trees]).astype(np.float64)
        depths = np.concatenate([tree.depths for tree in trees])
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(order, find_run_starts(depths[order])[1:])

    def posterior(self, weights: np.ndarray) -> Posterior:
        subtree_log_odds, coupling = (self.features @ weights).T.copy()
        upward_messages = np.zeros_like(subtree_log_odds)
        for level in reversed(self.levels):
            upward_messages[level] = _message(subtree_log_odds[level], coupling[level])
            np.add.at(subtree_log_odds, self.parents[level], upward_messages[level])
        belief = subtree_log_odds.copy()
        for level in self.levels:
            belief[level] += _message(
                belief[self.parents[level]] - upward_messages[level], coupling[level]
            )
        node_marginals = _sigmoid(belief)
        edge_marginals = node_marginals[self.parents] * _sigmoid(
            subtree_log_odds + coupling
        )
        edge_marginals[self.roots] = 0
        return Posterior(
            node_marginals, edge_marginals, _softplus(subtree_log_odds).sum()
        )

    def fit(self, labels: np.ndarray, l2_penalty: float) -> np.ndarray:
        """Return the weights that maximise the L2-regularised log-likelihood of ``labels``."""
        edge_labels = labels & labels[self.parents]
        edge_labels[self.roots] = False
        observed = self.features.T @ np.column_stack([labels, edge_labels])

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            *marginals, log_partition = self.posterior(weights)
            value = log_partition + np.vdot(
                l2_penalty / 2 * weights - observed, weights
            )
            return (
                value,
                self.features.T @ np.column_stack(marginals)
                - observed
                + l2_penalty * weights,
            )

        return _minimise(loss, np.zeros_like(observed))


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _message(log_odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute the sum-product message to a neighbour, given the node's log-odds excluding that neighbour."""
    return _softplus(log_odds + coupling) - _softplus(log_odds)


def _minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``loss``, which returns (value, gradient), using BFGS with backtracking line search."""
    value, gradient = loss(point)
    inverse_hessian = np.eye(point.size)
    for _ in range(_MAX_ITERATIONS):
        step = -(inverse_hessian @ gradient.ravel()).reshape(point.shape)
        if -np.vdot(step, gradient) < _TOLERANCE * (1 + value):
            break
        step /= max(1, np.abs(step).max())
        while (trial := loss(point + step))[0] > value + 1e-4 * np.vdot(step, gradient):
            step /= 4
        gradient_delta = (trial[1] - gradient).ravel()
        curvature = np.vdot(step, gradient_delta)
        projection = np.eye(point.size) - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
        point, (value, gradient) = point + step, trial
    return point
