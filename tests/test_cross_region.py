"""Tests for cross-region ensembles: training, data leakage and feature attributions."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    day,
    to_sorted_pandas,
    make_history_df,
    mse,
    to_sorted_rows,
)
from tremorlake import workspace
from tremorlake.forecasting import cross_region
from tremorlake.forecasting.cross_region import forecast_with_context
from tremorlake.forecasting.features import FEATURES, SAMPLE_KEY, latest_windows
from tremorlake.forecasting.folds import held_out, build_full_history_folds
from tremorlake.forecasting.trees import BoostingParams
from tremorlake.jobs import forecast as jobs
from tremorlake.jobs.forecast import ModelData, explain_cross_region_models
from tremorlake.sources.stored import read_report
from tremorlake.workspace import resolve_hadoop_path, materialize, materialize_measured


def generate_noise(seed: int, n_days: int) -> list[float]:
    return np.random.default_rng(seed).normal(size=n_days).tolist()


def trailing_means(values: list[float]) -> list[float]:
    return [0.0] * 8 + [
        float(np.mean(values[n - 8 : n])) for n in range(8, len(values))
    ]


def run_cross_region_forecast(history, steps: int):
    data = ModelData.of(history)
    return to_sorted_pandas(
        forecast_with_context(
            data.samples, latest_windows(data.series), data.last, steps
        )
    )


def test_future_windows_do_not_leak_into_series_that_ends_early(spark):
    source = generate_noise(1, 120)

    def forecast_perturbed(start_day: int) -> list[float]:
        perturbed = source[:start_day] + [99.0 * (-1) ** start_day] * (120 - start_day)
        forecasts = run_cross_region_forecast(
            make_history_df(
                spark,
                {("count", 0): perturbed, ("count", 1): trailing_means(source[:110])},
            ),
            2,
        )
        return forecasts.query("region_id == 1 and kind == 'future'").predicted.tolist()

    unperturbed = forecast_perturbed(120)
    perturbed_from_step_1 = forecast_perturbed(110)
    perturbed_from_step_2 = forecast_perturbed(111)
    assert perturbed_from_step_2 == unperturbed
    assert (
        perturbed_from_step_1[0] == unperturbed[0]
        and perturbed_from_step_1[1] > unperturbed[1]
    )


def reference_boosting(
    x: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Fit boosted trees on the labeled days using exact greedy splits, and return predictions for all days."""
    predicted = np.full(len(labels), np.nanmean(labels))

    def grow_tree(node_mask: np.ndarray, residuals: np.ndarray, depth: int) -> None:
        train_mask = node_mask & ~np.isnan(labels)
        best_split = (max(params.gamma, 1e-12), None)
        for values in x.T if depth < params.max_depth else []:
            for left_mask in (
                values <= threshold for threshold in np.unique(values[train_mask])
            ):
                child_residuals = (
                    residuals[train_mask & left_mask],
                    residuals[train_mask & ~left_mask],
                )
                if min(map(len, child_residuals)) >= params.min_child_weight:
                    gain = residuals[train_mask].var() * train_mask.sum() - sum(
                        child.var() * len(child) for child in child_residuals
                    )
                    best_split = (
                        (gain, left_mask) if gain > best_split[0] + 1e-9 else best_split
                    )
        if best_split[1] is None:
            predicted[node_mask] += params.learning_rate * residuals[train_mask].mean()
        else:
            grow_tree(node_mask & best_split[1], residuals, depth + 1)
            grow_tree(node_mask & ~best_split[1], residuals, depth + 1)

    for _ in range(params.n_estimators):
        grow_tree(np.ones(len(labels), bool), labels - predicted, 0)
    return predicted


@pytest.fixture(scope="module")
def untidy() -> tuple[np.ndarray, np.ndarray]:
    """Return six source series with ties and gaps and three targets with gaps, over 70 training and 20 holdout days."""
    rng = np.random.default_rng(11)
    values = rng.normal(size=(6, 90, 3)) * [1, 1, 100] // [0.001, 1, 0.001]
    labels = rng.normal(size=(3, 90)) + (values[:3, :, 1] > 0)
    values[rng.random((6, 90)) < 0.15], labels[rng.random((3, 90)) < 0.1] = (
        -np.inf,
        np.nan,
    )
    return values, labels


def test_multi_block_training_matches_single_block(spark, monkeypatch):
    series = {
        (metric, n): generate_noise(n, 80)
        for metric, n_regions in (("count", 8), ("magnitude", 3))
        for n in range(n_regions)
    }
    data = ModelData.of(
        make_history_df(spark, series).where(
            "pmod(hash(metric, region_id, fecha), 10) > 0"
        )
    )
    params = {
        "count": BoostingParams(5),
        "magnitude": BoostingParams(2, subsample=0.8, colsample=0.7),
    }
    single_block = cross_region.fit(data.samples, data.last, params)
    monkeypatch.setattr(cross_region, "VALUES_PER_BLOCK", 2000)
    assert to_sorted_rows(
        cross_region.fit(data.samples, data.last, params).models
    ) == to_sorted_rows(single_block.models)
    prediction_dfs = cross_region.backtest(
        data.samples, data.last, params
    ), single_block.predict(held_out(data.samples, data.last))
    assert_rows_equal(
        *(to_sorted_rows(df, *SAMPLE_KEY, "predicted") for df in prediction_dfs)
    )


def test_tree_level_shuffles_residuals_and_split_candidates_but_not_features(
    spark, monkeypatch
):
    data = ModelData.of(
        make_history_df(spark, {("count", n): generate_noise(n, 60) for n in range(4)})
    )
    shuffled_columns = []

    def materialize_spy(df, **aggregates):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df.select("*")._jdf.queryExecution(), "formatted"
        )
        shuffled_columns.append(
            [
                set(re.findall(r"(\w+)#", line))
                for line in re.findall(r"\) Exchange\nInput (.*)", plan)
            ]
        )
        return materialize_measured(df, **aggregates)

    monkeypatch.setattr(cross_region, "VALUES_PER_BLOCK", 1500)
    monkeypatch.setattr(cross_region, "materialize_measured", materialize_spy)
    cross_region.fit(data.samples, data.last, {"count": BoostingParams(2)})
    assert (
        shuffled_columns[-1]
        == [{"metric", "fold", "tile", "sender", "state", "offer"}]
        * cross_region.LEVELS_PER_CHECKPOINT
    )


@pytest.mark.parametrize(
    "values_per_block", [2**22, 8000], ids=["one block", "two blocks"]
)
def test_more_groups_do_not_increase_feature_replication_or_change_predictions(
    spark, monkeypatch, values_per_block
):
    data = ModelData.of(
        make_history_df(spark, {("count", n): generate_noise(n, 160) for n in range(5)})
    )
    monkeypatch.setattr(cross_region, "parallelism", lambda df: 2)
    monkeypatch.setattr(cross_region, "VALUES_PER_BLOCK", values_per_block)

    def run_backtest():
        return to_sorted_rows(
            cross_region.backtest(
                data.samples, data.last, {"count": BoostingParams(2)}
            ),
            *SAMPLE_KEY,
            "predicted",
        )

    def materialize_spy(df):
        materialized = materialize(df)
        replication_factors.extend(
            [materialized.count() / 5] if "cuts" in df.columns else []
        )
        return materialized

    expected, replication_factors = run_backtest(), []
    monkeypatch.setattr(cross_region, "RESIDUALS_PER_GROUP", 1)
    monkeypatch.setattr(cross_region, "materialize", materialize_spy)
    assert run_backtest() == expected
    assert replication_factors == [2 if values_per_block == 2**22 else 1]


def test_tree_level_checkpoints_are_deleted_after_use(spark, monkeypatch):
    data = ModelData.of(
        make_history_df(spark, {("count", n): generate_noise(n, 60) for n in range(4)})
    )
    levels = []
    checkpoint_counts = []

    def count_checkpoints() -> int:
        paths = (
            level._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
            for level in levels
        )
        return sum(
            fs.exists(hadoop_path)
            for fs, hadoop_path in (resolve_hadoop_path(spark, path) for path in paths)
        )

    def materialize_spy(df, **aggregates):
        materialized, metrics = materialize_measured(df, **aggregates)
        levels.extend([materialized] if "growing" in aggregates else [])
        checkpoint_counts.append(count_checkpoints())
        return materialized, metrics

    monkeypatch.setattr(workspace, "RUNAWAY_ESTIMATE", float("inf"))
    monkeypatch.setattr(cross_region, "VALUES_PER_BLOCK", 1500)
    monkeypatch.setattr(cross_region, "LEVELS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(cross_region, "materialize_measured", materialize_spy)
    assert (
        cross_region.fit(
            data.samples, data.last, {"count": BoostingParams(2)}
        ).models.count()
        == 4
    )
    assert len(levels) > 2 and max(checkpoint_counts) == 2 and count_checkpoints() == 0


def test_history_without_folds_publishes_nothing_but_supports_full_history_fit(
    spark, store
):
    history = make_history_df(spark, {("count", 1): [2.0] * 11})
    assert jobs.publish_cross_region_forecasts(history, store).isEmpty()
    samples = ModelData.of(history).samples
    forecaster = cross_region.fit(
        samples, build_full_history_folds(samples), {"count": BoostingParams()}
    )
    assert to_sorted_rows(forecaster.predict(samples), "predicted") == [(2.0,)] * 3


def test_attributions_identify_source_region_and_sum_to_prediction(spark, store):
    series = {("count", n): generate_noise(n, 128) for n in range(2, 8)}
    series |= {
        ("count", 8): trailing_means(series["count", 5]),
        ("count", 9): [1.0] * 128,
        ("count", 1): generate_noise(1, 50),
    }
    late_series = make_history_df(
        spark, {("count", 10): generate_noise(10, 128)}
    ).where(f"fecha > '{day(110)}'")
    ranked = to_sorted_pandas(
        explain_cross_region_models(
            make_history_df(spark, series).union(late_series), store
        )
    )
    assert ranked.groupby("region_id").size().to_dict() == dict.fromkeys(
        range(2, 10), 10
    )

    top_feature = ranked.query("region_id == 8").iloc[0]
    assert (
        top_feature.source_region_id,
        top_feature.feature,
        top_feature.n_samples,
    ) == (5, "mean", 20)
    assert top_feature.input_mean == pytest.approx(np.mean(series["count", 8][-20:]))
    constant_region = ranked.query("region_id == 9")
    assert constant_region.feature.tolist() == sorted(FEATURES)[:10] and set(
        constant_region.source_region_id
    ) == {1}
    assert (
        not constant_region.importance.any() and constant_region.input_mean.isna().all()
    )

    for row in read_report(spark, store.path("cross_region_attributions")).collect():
        assert row.base_value + sum(
            entry.attribution for entry in row.attributions
        ) == pytest.approx(row.predicted)
