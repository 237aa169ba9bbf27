"""Array representation of boosted regression trees, used by tasks for scoring and feature attribution."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` for in-range indices. NumPy gathers twice as fast without bounds checking."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with squared-error loss."""

    n_estimators: int = 30
    learning_rate: float = 0.05
    max_depth: int = 3
    # Fractions of the samples and of the features that a tree may use.
    subsample: float = 1.0
    colsample: float = 1.0
    # Minimum samples per leaf, and minimum reduction in the sum of squared errors required to split.
    min_child_weight: int = 8
    gamma: float = 0.0
    seed: int = 42
    # Maximum number of roughly equal-frequency bins per feature. Splits occur only at bin edges.
    max_bins: int = 256


@dataclass(frozen=True)
class TreeEnsembles:
    """One or more tree ensembles whose nodes share a set of arrays.

    Ensemble ``e`` predicts ``base[e]`` plus the ``value`` of the leaves reached from ``roots[e]``. A node routes
    ``x[feature] <= threshold`` to node ``left`` and the rest to ``left + 1``. A leaf has an infinite threshold and
    its ``left`` points to itself. ``cover`` counts the training samples that reached a node.
    """

    base: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def staged_predictions(
        self, x: np.ndarray, ensemble_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each row's cumulative prediction after each tree of the ensemble selected by ``ensemble_ids``."""
        ensemble_ids = np.broadcast_to(ensemble_ids, len(x))
        values = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = self.roots.T.take(ensemble_ids, axis=1)
        while ((left := take_unchecked(self.left, node)) != node).any():
            node = left + (
                take_unchecked(values, row_offsets + take_unchecked(self.feature, node))
                > take_unchecked(self.threshold, node)
            )
        return (
            self.base[ensemble_ids] + take_unchecked(self.value, node).cumsum(axis=0)
        ).T

    def predict(self, x: np.ndarray, ensemble_ids: np.ndarray | int = 0) -> np.ndarray:
        """Return each row's prediction from the ensemble selected by ``ensemble_ids``."""
        return self.staged_predictions(x, ensemble_ids)[:, -1]

    def shapley(self, x: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the first ensemble's expected value and its exact Shapley values per row and feature.

        An absent feature follows both branches in proportion to their cover (Lundberg, Erion and Lee, 2018). A leaf's
        contribution is then a product with one factor per feature on its path, and the Shapley value of such a product
        is the integral of a low-degree polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly.
        """
        nodes, weights = np.polynomial.legendre.leggauss(self._depth // 2 + 1)
        inclusion_probs = (nodes + 1) / 2
        weights = weights / 2
        expected = float(self.base[0])
        attributions = np.zeros((x.shape[1], len(x)))
        for root in self.roots[0]:
            for leaf, path in self._leaves(root, x, {}):
                cover_fractions = np.array([fraction for fraction, _ in path.values()])
                expected += self.value[leaf] * cover_fractions.prod()
                # A leaf's attributions depend only on which of the path's feature conditions a row satisfies.
                patterns = (
                    np.arange(2 ** len(path))[:, None] >> np.arange(len(path)) & 1
                )
                factors = (
                    cover_fractions[:, None] * (1 - inclusion_probs)
                    + patterns[:, :, None] * inclusion_probs
                )
                by_pattern = (
                    (factors.prod(axis=1, keepdims=True) / factors)
                    @ weights
                    * (patterns - cover_fractions)
                )
                pattern = sum(
                    satisfied * 2**bit
                    for bit, (_, satisfied) in enumerate(path.values())
                )
                for feature, contributions in zip(
                    path, self.value[leaf] * by_pattern.T
                ):
                    attributions[feature] += contributions[pattern]
        return expected, attributions.T

    @property
    def _depth(self) -> int:
        depth, nodes = 0, self.roots[0]
        while len(nodes := nodes[self.left[nodes] != nodes]):
            depth = depth + 1
            nodes = np.append(self.left[nodes], self.left[nodes] + 1)
        return depth

    def _leaves(
        self, node: int, x: np.ndarray, path: dict
    ) -> Iterator[tuple[int, dict]]:
        """Yield each leaf under ``node`` with the cover fraction and matching-row mask of each feature on its path."""
        if self.left[node] == node:
            yield node, path
            return
        feature = self.feature[node]
        cover_fraction, satisfied = path.get(feature, (1.0, True))
        goes_left = x[:, feature] <= self.threshold[node]
        for child, branch_mask in (
            (self.left[node], goes_left),
            (self.left[node] + 1, ~goes_left),
        ):
            path_entry = (
                cover_fraction * self.cover[child] / self.cover[node],
                satisfied & branch_mask,
            )
            yield from self._leaves(child, x, {**path, feature: path_entry})
