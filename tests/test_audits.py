"""Tests for multi-step backtests, the leakage audit and model-versus-baseline selection, using hand-computed cases."""

from tests.support import assert_rows_equal, day, make_history_df, to_sorted_rows
from tremorlake.forecasting.audits import (
    compute_next_day_errors,
    compute_multistep_errors,
)
from tremorlake.forecasting.baselines import select_model_or_baseline
from tremorlake.forecasting.folds import held_out
from tremorlake.jobs.forecast import ModelData, audit_horizon, serve_better_forecast
from tremorlake.sources.stored import read_report
from tremorlake.sources.tables import create_local_table

PREDICTIONS_SCHEMA = "metric string, region_id bigint, fecha date, fold int, actual double, predicted double"


def test_multistep_backtest_feeds_back_predictions_and_stops_at_series_end(spark):
    data = ModelData.of(make_history_df(spark, {("count", 1): range(14)}))

    def predict_last_value(df):
        return df.selectExpr("*", "vals[7] AS predicted")

    errors_df = compute_multistep_errors(
        data.series, data.folds, data.fold_rows, predict_last_value
    )
    errors = to_sorted_rows(
        errors_df, "step", "n_forecasts", "mae", "mse", "baseline_mse", "constant_mse"
    )
    assert [row[:4] for row in errors] == [
        (step, 6 - step, step, step**2) for step in range(1, 6)
    ]
    assert_rows_equal(
        [row[4:] for row in errors[:2]], [(4.5**2, 22.5 / 5), (5.0625**2, 31.5 / 4)]
    )


def test_model_scores_each_backtest_row_once_per_step_and_skips_baseline_rows(spark):
    data = ModelData.of(make_history_df(spark, {("count", 1): range(14)}))
    row_counts = []

    def predict_spy(df):
        row_counts.append(df.count())
        return df.selectExpr("*", "0D AS predicted")

    compute_multistep_errors(
        data.series, data.folds, data.fold_rows, predict_spy, steps=2
    )
    assert row_counts == [sum(fold.n_test for fold in data.folds)] * 2


def test_perfect_same_day_prediction_has_nonzero_next_day_error(spark):
    data = ModelData.of(
        make_history_df(spark, {("count", 1): range(0, 26, 2)}), horizon=0
    )
    perfect_predictions = held_out(data.samples, data.folds).selectExpr(
        "*", "label AS actual", "label AS predicted"
    )
    errors = compute_next_day_errors(
        perfect_predictions, data.samples, data.fold_rows, 0
    )
    expected = [(fold, fold + 1, 1, (fold + 2) ** 2, 0, 4) for fold in range(4)] + [
        (4, 5, 0, 36, 0, None)
    ]
    assert (
        to_sorted_rows(
            errors,
            "fold",
            "n_train",
            "n_next",
            "constant_mse",
            "reported_mse",
            "next_day_mse",
        )
        == expected
    )


def test_model_selection_uses_only_earlier_folds(spark):
    actuals = [0.0, 0.0, 0.0, 0.0, 0.0, None]
    model_predictions = [None, 0.0, 0.0, 5.0, 1.0, 7.0]

    def make_predictions_df(predictions):
        indexed_rows = enumerate(zip([0, 1, 1, 2, 3, None], actuals, predictions))
        return create_local_table(
            spark,
            [("count", 1, day(offset), *row) for offset, row in indexed_rows],
            PREDICTIONS_SCHEMA,
        )

    served = to_sorted_rows(
        select_model_or_baseline(
            make_predictions_df(model_predictions), make_predictions_df([1.0] * 6)
        ),
        "fecha",
        "n_evidence",
        "chosen",
        "predicted",
    )
    expected = [
        (0, "mean", 1),
        (0, "mean", 1),
        (0, "mean", 1),
        (2, "model", 5),
        (3, "mean", 1),
        (4, "mean", 1),
    ]
    assert [row[1:] for row in served] == expected


def test_series_without_model_falls_back_to_mean_and_rerun_overwrites_table(
    spark, store
):
    late_series = make_history_df(spark, {("count", 2): [3.0] * 128}).filter(
        f"fecha > '{day(115)}'"
    )
    history = make_history_df(spark, {("count", 1): [0.0, 9.0] * 64}).union(late_series)
    for _ in range(2):
        serve_better_forecast(history, store)
    served = read_report(spark, store.path("served_forecasts"))
    assert served.count() == 107 + 11
    assert set(
        to_sorted_rows(
            served.filter("region_id = 2"), "model_predicted", "chosen", "predicted"
        )
    ) == {(None, "mean", 3)}
    assert set(
        to_sorted_rows(
            served.filter("region_id = 1 AND step > 0"), "n_evidence", "chosen"
        )
    ) == {(100, "model")}


def test_history_too_short_for_folds_returns_no_rows(spark, store):
    history = make_history_df(spark, {("count", 1): range(10)})
    assert (
        serve_better_forecast(history, store).isEmpty()
        and audit_horizon(history, store, 0).isEmpty()
    )
