"""Test histogram-based tree fitting for the pooled model, including multi-block input."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.support import make_history_df, mse
from tremorlake.forecasting import histograms
from tremorlake.forecasting.trees import BoostingParams
from tremorlake.jobs.forecast import ModelData

FAST_SETTINGS = {"count": BoostingParams(n_estimators=3, learning_rate=0.3)}


@pytest.fixture(scope="module")
def data(spark) -> ModelData:
    rng = np.random.default_rng(5)
    days = np.arange(128)
    series = {
        ("count", n): (3 * np.sin(days / 4 + n) + rng.normal(0, 0.3, 128)).tolist()
        for n in range(8)
    }
    return ModelData.of(make_history_df(spark, series))


def test_all_folds_share_one_job_per_tree_level(spark, data, monkeypatch):
    monkeypatch.setattr(histograms, "SAMPLES_PER_BLOCK", 100)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "all folds")
    try:
        trees_by_fold = histograms.fit_boosted_trees(
            data.samples, data.folds, FAST_SETTINGS
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [[tree[0].sums[0] for tree in trees] for trees in trees_by_fold] == [
        [fold.n_train] * 3 for fold in data.folds
    ]
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("all folds"))
        < 2 * 3 * 3
    )


def test_level_histograms_are_exact_and_use_one_bincount_per_feature(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 16, (3, 500), np.uint8)
    labels = rng.normal(size=500)
    fit_state = histograms._FitState(
        BoostingParams(max_bins=16), 500, [np.arange(15.0)] * 3
    )
    block = 0, pa.py_buffer(bins.tobytes()), pa.py_buffer(labels.tobytes())
    fit_state.advance(fit_state.histograms(*block))
    root = fit_state.trees[0][0]
    right_mask = bins[root.feature] > root.last_bin
    expected = [
        [
            [
                np.bincount(feature_bins[mask], weights[mask], 16)
                for feature_bins in bins
            ]
            for mask in (~right_mask, right_mask)
        ]
        for weights in (np.ones(500), labels, labels * labels)
    ]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    assert np.array_equal(fit_state.histograms(*block), expected)
    assert np.bincount.call_count == len(bins)
