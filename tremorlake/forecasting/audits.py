"""Backtest diagnostics: error by forecast step and the effect of label leakage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tremorlake.forecasting.features import SAMPLE_KEY, windows_with_future_values
from tremorlake.forecasting.folds import Fold, held_out
from tremorlake.forecasting.recursive import FORECAST_DAYS, forecast_recursively


def compute_multistep_errors(
    series_df: DataFrame,
    folds: Sequence[Fold],
    folds_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    steps: int = FORECAST_DAYS,
) -> DataFrame:
    """Compute recursive forecast errors per metric and step, alongside window-mean and training-mean baselines.

    Every test sample is a forecast origin, and ``score_fn`` scores each row with the model for its ``fold``. Both the
    model and the window mean forecast recursively, using no actuals after the origin. Days past the end of a series
    are excluded.
    """
    origins_df = held_out(windows_with_future_values(series_df, steps), folds).drop(
        "fecha"
    )

    def forecast_from_origins(
        predict_fn: Callable[[DataFrame], DataFrame], is_model: bool
    ) -> DataFrame:
        return forecast_recursively(
            origins_df, predict_fn, steps, ["fold", "sequel"]
        ).withColumn("by_model", lit(is_model))

    # Forecast the window mean separately, since it needs neither the other features nor a model.
    forecasts_df = forecast_from_origins(score_fn, True).union(
        forecast_from_origins(lambda df: df.selectExpr("*", "mean AS predicted"), False)
    )
    agg_exprs = [
        "count_if(by_model) AS n_forecasts",
        "avg(abs(actual - predicted)) FILTER (WHERE by_model) AS mae",
        "avg(pow(actual - predicted, 2)) FILTER (WHERE by_model) AS mse",
        "avg(pow(actual - predicted, 2)) FILTER (WHERE NOT by_model) AS baseline_mse",
        "avg(pow(actual - train_mean, 2)) AS constant_mse",
    ]
    return (
        forecasts_df.selectExpr("*", "get(sequel, step - 1) AS actual")
        .filter("actual IS NOT NULL")
        .join(broadcast(folds_df), ["metric", "fold"])
        .groupBy("metric", "step")
        .agg(*map(expr, agg_exprs))
    )


def compute_next_day_errors(
    backtest_df: DataFrame, samples_df: DataFrame, folds_df: DataFrame, horizon: int
) -> DataFrame:
    """Compare the reported backtest MSE with the MSE on the day after each window, per metric and fold."""
    next_val_expr = f"lead(label, {1 - horizon}) OVER (PARTITION BY metric, region_id ORDER BY fecha) AS next_val"
    agg_exprs = [
        "count(next_val) AS n_next",
        "avg(pow(actual - train_mean, 2)) AS constant_mse",
        "avg(pow(actual - predicted, 2)) AS reported_mse",
        "avg(pow(next_val - predicted, 2)) AS next_day_mse",
    ]
    return (
        backtest_df.join(samples_df.selectExpr(*SAMPLE_KEY, next_val_expr), SAMPLE_KEY)
        .join(broadcast(folds_df), ["metric", "fold"])
        .groupBy("metric", lit(horizon).alias("horizon"), "fold", "n_train", "n_test")
        .agg(*map(expr, agg_exprs))
    )
