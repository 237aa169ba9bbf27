"""Tests for executor-side tree fitting and Shapley values against naive reference implementations."""

import math

import numpy as np
import pytest
from tremorlake.forecasting.trees import BoostingParams, TreeEnsembles
from tremorlake.forecasting.tuning import SEARCH_SPACE, sample_trials


@pytest.fixture
def samples() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 5))
    x[:, 4] = 1
    return x, x[:, 0] * (x[:, 1] > 0) + x[:, 2] ** 2 + rng.normal(0, 0.1, 300)


def reference_greedy_tree(
    x: np.ndarray,
    residuals: np.ndarray,
    bin_edges: np.ndarray,
    depth: int,
    params: BoostingParams,
) -> np.ndarray:
    """Fit a greedy tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        x[:, feature] <= edge
        for feature, feature_edges in enumerate(bin_edges.T)
        for edge in feature_edges
    ]
    split_masks = [
        left_mask
        for left_mask in split_masks
        if min(left_mask.sum(), (~left_mask).sum()) >= params.min_child_weight
    ]

    def compute_split_sse(left_mask: np.ndarray) -> float:
        return sum(
            residuals[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
        )

    predictions = np.full(len(x), residuals.mean())
    best_split = min(split_masks, key=compute_split_sse, default=None)
    if (
        depth
        and best_split is not None
        and residuals.var() * len(x) - compute_split_sse(best_split) >= params.gamma
    ):
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_greedy_tree(
                x[mask], residuals[mask], bin_edges, depth - 1, params
            )
    return predictions


def conditional_expectation(
    model: TreeEnsembles, node: int, row: np.ndarray, known_features: tuple
) -> float:
    left = model.left[node]
    feature = model.feature[node]
    if left == node:
        return model.value[node]
    if feature in known_features:
        return conditional_expectation(
            model, left + (row[feature] > model.threshold[node]), row, known_features
        )
    return (
        sum(
            model.cover[child]
            * conditional_expectation(model, child, row, known_features)
            for child in (left, left + 1)
        )
        / model.cover[node]
    )


def test_trials_sample_all_hyperparameters():
    trials = sample_trials()
    assert len(trials) == 30 and trials == sample_trials()
    for name, (low, high) in SEARCH_SPACE.items():
        sampled_values = {getattr(trial, name) for trial in trials}
        assert low <= min(sampled_values) and max(sampled_values) <= high
        assert len(sampled_values) >= (
            min(high + 1 - low, 27) if isinstance(low, int) else 30
        )
