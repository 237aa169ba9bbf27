"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The model is a sum of lookup tables over binned features. Main effects are fitted by cyclic boosting of shallow
single-feature trees. The feature pairs that best explain the residuals are then fitted in the same way, as
two-dimensional interaction tables.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class CyclicBoostingParams:
    """Hyperparameters for cyclic boosting."""

    n_bins: int = 64
    n_rounds: int = 80
    n_pairs: int = 6
    n_pair_rounds: int = 20
    learning_rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier. ``tables`` maps each feature or feature pair to per-bin log-odds added to ``intercept``."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: CyclicBoostingParams = CyclicBoostingParams(),
    ) -> "AdditiveModel":
        """Fit on a feature matrix and 0/1 labels. With no training rows, the model always predicts 0.5."""
        edges = [_compute_bin_edges(column, settings.n_bins) for column in features.T]
        model = cls(
            edges, math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), {}
        )
        booster = _Booster(model, model.bins(features), labels, settings)
        non_constant = [
            feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        booster.cycle(
            [(feature,) for feature in non_constant],
            _find_three_leaf_split,
            settings.n_rounds,
        )
        gains = {
            pair: _find_interaction_split(*booster.histograms(pair), settings.ridge)[0]
            for pair in combinations(non_constant, 2)
        }
        top_pairs = sorted(gains, key=gains.get, reverse=True)[: settings.n_pairs]
        booster.cycle(top_pairs, _find_interaction_split, settings.n_pair_rounds)
        return model

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each row, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


class _Booster:
    """Updates the model's tables in place with Newton steps on the logistic loss."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: list[np.ndarray],
        labels: np.ndarray,
        settings: CyclicBoostingParams,
    ):
        self._model = model
        self._bins = bins
        self._labels = labels
        self._settings = settings
        self._log_odds = np.full(len(labels), model.intercept)

    def histograms(self, term: tuple[int, ...]) -> list[np.ndarray]:
        """Return the residual and Hessian (curvature) sums for each cell of a term's table."""
        shape = [len(self._model.edges[feature]) + 1 for feature in term]
        cell_idx = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        probs = _sigmoid(self._log_odds)
        weights = self._labels - probs, probs * (1 - probs)
        return [
            np.bincount(cell_idx, weight, math.prod(shape)).reshape(shape)
            for weight in weights
        ]

    def cycle(
        self, terms: list[tuple[int, ...]], find_split: Callable, n_rounds: int
    ) -> None:
        """Add a shallow tree to each term in round-robin order, so no term absorbs an effect shared with others."""
        for term in terms * n_rounds:
            residuals, curvatures = self.histograms(term)
            _, leaf_idx = find_split(residuals, curvatures, self._settings.ridge)
            leaf_residuals, leaf_curvatures = (
                np.bincount(leaf_idx.ravel(), hist.ravel())
                for hist in (residuals, curvatures)
            )
            step = (
                self._settings.learning_rate
                * (leaf_residuals / (leaf_curvatures + self._settings.ridge))[leaf_idx]
            )
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values: half at quantiles and half in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins // 2) * len(values) / (n_bins // 2)
    )
    split_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 2]
    )
    split_idx = split_idx[split_idx < len(unique_values) - 1]
    return (unique_values[split_idx] + unique_values[split_idx + 1]) / 2


def _find_three_leaf_split(
    residuals: np.ndarray, curvatures: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Find the best two split points on one feature. Return the gain and each bin's leaf index."""
    cum_residuals, cum_curvatures = (
        np.concatenate([[0], np.cumsum(hist)]) for hist in (residuals, curvatures)
    )
    interval_scores = (cum_residuals - cum_residuals[:, None]) ** 2 / (
        np.abs(cum_curvatures - cum_curvatures[:, None]) + ridge
    )
    gains = np.triu(interval_scores[0][:, None] + interval_scores + interval_scores[-1])
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max() - interval_scores[0, -1], np.searchsorted(
        splits, np.arange(len(residuals)), "right"
    )


def _find_interaction_split(
    residuals: np.ndarray, curvatures: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Find the best split of a feature pair into four quadrants. Return the gain and each cell's leaf index."""

    def sum_quadrants(hist: np.ndarray) -> np.ndarray:
        top_left = hist.cumsum(axis=0).cumsum(axis=1)
        top_right = top_left[:, -1:] - top_left
        bottom_left = top_left[-1:] - top_left
        return np.stack(
            [
                top_left,
                top_right,
                bottom_left,
                top_left[-1, -1] - top_left - top_right - bottom_left,
            ]
        )

    gains = (sum_quadrants(residuals) ** 2 / (sum_quadrants(curvatures) + ridge)).sum(
        axis=0
    )
    (rows, columns), (split_row, split_column) = np.indices(
        gains.shape
    ), np.unravel_index(gains.argmax(), gains.shape)
    return gains.max() - gains[-1, -1], 2 * (rows > split_row) + (
        columns > split_column
    )
