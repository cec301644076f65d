"""A conditional random field with one binary label per node of a forest, using exact sum-product inference.

Each node has two log-potentials for the positive label: one for a negative parent and one for a positive parent. Roots
are treated as having a positive parent. Message passing is vectorised across all trees, one level at a time.
"""

from __future__ import annotations

import numpy as np

from ledgerstar.llm.optimise import minimise


class Forest:
    """An array-backed forest. ``parents`` holds each node's parent index; a root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return ``values`` with each zero filled from the nearest ancestor that has a non-zero value."""
        filled = values.copy()
        for level in self.levels:
            filled[level] = np.where(
                filled[level], filled[level], filled[self.parents[level]]
            )
        return filled


def compute_marginals(
    forest: Forest, potentials: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the marginals P(parent = label, node = 1), indexed by label and node, and the log-partition function.

    The upward pass sends each parent the log-weight of a child's subtree under either parent label. The downward pass
    uses the parent's belief excluding the child's own message, which gives its probability given the parent's label.
    """
    incoming, messages = np.zeros((2, *potentials.shape))
    for level in reversed(forest.levels):
        messages[:, level] = np.logaddexp(
            incoming[0, level], incoming[1, level] + potentials[:, level]
        )
        for label in (0, 1):
            np.add.at(incoming[label], forest.parents[level], messages[label, level])
    roots = forest.roots
    messages[:, roots] = np.logaddexp(
        incoming[0, roots], incoming[1, roots] + potentials[:, roots]
    )

    joint_probs = np.exp(incoming[1] + potentials - messages)
    joint_probs[0, roots] = 0
    for level in forest.levels:
        parent_positive_prob = joint_probs[:, forest.parents[level]].sum(axis=0)
        joint_probs[:, level] *= [1 - parent_positive_prob, parent_positive_prob]
    return joint_probs, float(messages[1, roots].sum())


def compute_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute log-potentials from ``weights`` (a row per parent label) and ``features`` (feature indices per node)."""
    return np.array([row[features].sum(axis=1) for row in weights])


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    ridge: float,
) -> np.ndarray:
    """Fit the weights by maximum likelihood, with L2 regularisation of strength ``ridge``."""
    parent_labels = labels[forest.parents]
    parent_labels[forest.roots] = True
    observed = np.array([labels & ~parent_labels, labels & parent_labels])
    feature_sets, inverse_indices = np.unique(features, axis=0, return_inverse=True)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = compute_potentials(params.reshape(2, -1), feature_sets)[
            :, inverse_indices
        ]
        expected, log_partition = compute_marginals(forest, potentials)
        residuals = (
            np.bincount(inverse_indices, residual).repeat(feature_sets.shape[1])
            for residual in expected - observed
        )
        gradient = np.concatenate(
            [
                np.bincount(feature_sets.ravel(), residual, n_features)
                for residual in residuals
            ]
        )
        return (
            log_partition - potentials[observed].sum() + ridge * (params @ params) / 2,
            gradient + ridge * params,
        )

    return minimise(loss_and_gradient, 2 * n_features, tolerance=1e-4).reshape(2, -1)
