"""Tests for rolling windows, features, folds and recursive forecasts, using hand-computed series."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, day, make_history_df, to_sorted_rows
from tremorlake.forecasting import features
from tremorlake.forecasting.baselines import forecast_window_mean
from tremorlake.forecasting.features import LEVEL_FEATURES, TREND_FEATURES
from tremorlake.forecasting.folds import build_fold_table
from tremorlake.forecasting.recursive import extend_history


def make_series_df(spark, *series_values):
    return features.pack_series(
        make_history_df(
            spark, {("count", n): values for n, values in enumerate(series_values)}
        )
    )


def test_windows_deduplicate_rows_zero_fill_nulls_and_preserve_date_gaps(spark):
    history = make_history_df(
        spark, {("count", 1): [1, None, 3, 4, 5, 6, 7, 8, 9], ("count", 2): [1] * 7}
    )
    history = history.union(history).filter(f"fecha != '{day(4)}'")
    windows = features.rolling_windows(features.pack_series(history))
    assert to_sorted_rows(windows) == [
        ("count", 1, day(8), day(0), 7, [1, 0, 3, 4, 6, 7, 8, 9])
    ]


def test_features_for_noisy_constant_and_linear_windows(spark):
    series = make_series_df(
        spark, [1, 3, 2, 5, 4, 6, 8, 7], [0.1] * 8, [7.3 - 0.1 * x for x in range(8)]
    )
    features_df = features.with_features(features.rolling_windows(series))
    noisy, constant, linear = to_sorted_rows(
        features_df, "region_id", *LEVEL_FEATURES, *TREND_FEATURES
    )
    assert_rows_equal(
        [noisy],
        [
            (
                0,
                4.5,
                4.5,
                1,
                8,
                5.25,
                2.291288,
                0.928571,
                1.25,
                0.928571,
                0.151523,
                0.000863,
            )
        ],
    )
    assert constant == (1, 0.1, 0.1, 0.1, 0.1, 0, 0, 0, 0.1, 0, 0, 1)
    assert linear[-5:] == pytest.approx((-0.1, 7.3, -1, 0, 0), abs=1e-12)


def test_features_for_custom_window_size(spark):
    features_df = features.with_features(
        features.rolling_windows(make_series_df(spark, [2, 9, 4, 4, 11]), 5), 5
    )
    values = np.array([2, 9, 4, 4, 11])
    expected = (
        4,
        values.var(),
        *np.polyfit(range(5), values, 1),
        np.corrcoef(range(5), values)[0, 1],
    )
    assert_rows_equal(
        to_sorted_rows(
            features_df, "median", "variance", "slope", "intercept", "r_value"
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("horizon", "labels"), [(0, [8, 9, 10]), (1, [9, 10]), (3, [])]
)
def test_labels_are_offset_from_window_end_by_horizon(spark, horizon, labels):
    samples = features.build_training_samples(
        make_series_df(spark, range(1, 11)), horizon
    )
    assert to_sorted_rows(samples, "fecha", "label", "maximum") == [
        (day(n - 1), n, n - horizon) for n in labels
    ]


def test_folds_use_expanding_window_with_configured_gap(spark):
    samples = features.build_training_samples(make_series_df(spark, range(8 + 22)))
    expected = [
        (fold, day(start - 2), day(start), day(start + 2))
        for fold, start in enumerate(range(15, 30, 3))
    ]
    assert (
        to_sorted_rows(
            build_fold_table(samples, gap=1),
            "fold",
            "train_end",
            "test_start",
            "test_end",
        )
        == expected
    )
    assert build_fold_table(
        features.build_training_samples(make_series_df(spark, range(8 + 5)))
    ).isEmpty()


def test_multistep_forecast_matches_repeated_one_step_forecasts(spark):
    history = make_history_df(
        spark, {("count", 1): [5, 1, 3, 2, 5, 4, 6, 8, 7], ("count", 2): [2.5] * 8}
    )

    def forecast(panel, steps):
        return forecast_window_mean(
            features.latest_windows(features.pack_series(panel)), steps
        )

    stepwise_history = history
    for _ in range(3):
        stepwise_history = extend_history(
            stepwise_history, forecast(stepwise_history, 1)
        )
    assert to_sorted_rows(
        extend_history(history, forecast(history, 3))
    ) == to_sorted_rows(stepwise_history)
