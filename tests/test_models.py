"""Test held-out accuracy and invariants of the models, explanations and forecast jobs."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_rows_equal,
    make_region_lines_df,
    get_data_dir,
    day,
    make_events_df,
    to_sorted_pandas,
    make_history_df,
    mse,
    to_sorted_rows,
)
from tremorlake.forecasting.features import FEATURES
from tremorlake.forecasting.folds import held_out
from tremorlake.forecasting.trees import BoostingParams
from tremorlake.jobs import forecast as jobs
from tremorlake.jobs.forecast import ModelData, refresh, run_forecast
from tremorlake.plans import models
from tremorlake.sources.stored import read_report

FAST_SETTINGS = {"count": BoostingParams(n_estimators=4, learning_rate=0.3)}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def waves(spark) -> DataFrame:
    """Return low-frequency sine waves with light noise, so each window strongly predicts the next day."""
    rng = np.random.default_rng(1)
    days = np.arange(128)
    return make_history_df(
        spark,
        {
            ("count", n): (
                5 + 3 * np.sin(days / 4 + n) + rng.normal(0, 0.1, 128)
            ).tolist()
            for n in range(6)
        },
    )


@pytest.fixture(scope="module")
def data(waves) -> ModelData:
    return ModelData.of(waves)


def test_backtest_beats_constant_baseline_and_matches_final_learning_curve_round(
    spark, data_dir, store
):
    fold_metrics = to_sorted_pandas(
        models.backtest_metrics(spark, data_dir, store.folder)
    )
    assert (
        fold_metrics.eval("n_test * (constant_mse - mse)")
        .groupby(fold_metrics.metric)
        .sum()
        > 0
    ).all()
    curve = to_sorted_pandas(models.learning_curve(spark, data_dir))
    assert len(curve) == 2 * 5 * 30
    assert curve.query("round_no == 30").test_rmse.tolist() == pytest.approx(
        fold_metrics.rmse.tolist()
    )
    mean_errors = to_sorted_pandas(read_report(spark, store.path("mean_errors")))
    assert mean_errors.rmse.tolist() == pytest.approx(
        fold_metrics.groupby("metric").rmse.mean().tolist()
    )


def test_mean_curve_ends_with_last_fold_mean_predictions(spark, data_dir):
    curve = to_sorted_pandas(models.backtest_mean_curve(spark, data_dir)).set_index(
        ["metric", "fecha"]
    )
    daily_groups = to_sorted_pandas(
        models.backtest_per_region(spark, data_dir)
    ).groupby(["metric", "fecha"])
    expected = daily_groups[["actual", "predicted"]].mean()[
        daily_groups.n_train.min() > 0
    ]
    assert len(expected) and len(curve) == 5 * daily_groups.ngroups
    assert curve.loc[
        expected.index, ["mean_actual", "mean_predicted"]
    ].to_numpy() == pytest.approx(expected.to_numpy())


def test_skill_is_high_for_sine_waves_and_null_for_constant_series(
    spark, waves, tmp_path
):
    waves.union(make_history_df(spark, {("count", 9): [0.1] * 128})).write.parquet(
        str(tmp_path / "daily_history.parquet")
    )
    *wave_rows, constant_row = to_sorted_rows(
        models.forecast_skill(spark, str(tmp_path)), "region_id", "n_test", "skill"
    )
    assert all(n_test == 100 and skill > 0.4 for _, n_test, skill in wave_rows)
    assert constant_row == (9, 100, None)


def test_week_forecast_feeds_each_prediction_into_next_window(spark, data_dir):
    forecast = to_sorted_pandas(models.forecast_week(spark, data_dir))
    history = to_sorted_pandas(
        spark.read.parquet(f"{data_dir}/daily_history.parquet").distinct()
    ).fillna(0)
    for (metric, region_id), group in forecast.groupby(["metric", "region_id"]):
        observed = history[
            (history.metric == metric) & (history.region_id == region_id)
        ]
        values = [*observed.val[-8:], *group.predicted]
        assert group.window_mean.tolist() == pytest.approx(
            [np.mean(values[step : step + 8]) for step in range(7)]
        )
        assert (
            [(fecha - observed.fecha.max()).days for fecha in group.fecha]
            == group.step.tolist()
            == [1, 2, 3, 4, 5, 6, 7]
        )


def test_each_cluster_has_one_representative_nearest_to_centroid(spark, data_dir):
    samples = to_sorted_pandas(models.representative_samples(spark, data_dir))
    assert all(
        set(group.cluster_id) == set(range(30))
        for _, group in samples.groupby("metric")
    )
    for _, members in samples.groupby(["metric", "cluster_id"]):
        nearest = members[
            members.distance <= members.distance.min() + 1e-9
        ].sort_values(["fecha", "region_id"])
        assert members.index[members.is_representative].tolist() == [nearest.index[0]]


def test_explanation_lists_each_feature_once_with_ten_rules(spark, data_dir, store):
    for _, group in to_sorted_pandas(
        models.explain_forecasts(spark, data_dir, store.folder)
    ).groupby("metric"):
        assert group.feature.tolist() == sorted(FEATURES)
        assert group.sort_values("importance_rank").importance.is_monotonic_decreasing
        assert sorted(group.rule_rank.dropna()) == list(range(1, 11))
    expected_counts = {
        "shapley_values": 2 * 30 * 11,
        "rule_weights": 2 * 30 * 10,
        "top_features": 2 * 10,
    }
    assert {
        name: read_report(spark, store.path(name)).count() for name in expected_counts
    } == expected_counts


def test_run_forecast_applies_and_validates_horizon(spark, waves, store):
    same_day, next_day = (
        to_sorted_pandas(run_forecast(waves, store, n_trials=1, horizon=horizon))
        for horizon in (0, 1)
    )
    assert same_day.fecha.tolist() == next_day.fecha.tolist() and mse(same_day) < mse(
        next_day
    )
    with pytest.raises(ValueError, match="horizon"):
        run_forecast(waves, store, horizon=2)


def test_refresh_is_idempotent(spark, store):
    events_df = make_events_df(spark, [(1.0, 1.0)] * 24 * 21)
    lines_df = make_region_lines_df(spark, [(1, 0, 0, 2, 2), (2, 5, 5, 6, 6)])
    for _ in range(2):
        counts_df = refresh(events_df, lines_df, store, n_trials=2).where(
            "metric = 'count'"
        )
        expected = [
            (region_id, day(n), count)
            for region_id, count in ((1, 24), (2, 0))
            for n in range(11, 28)
        ]
        assert_rows_equal(
            to_sorted_rows(counts_df, "region_id", "fecha", "val"), expected
        )
