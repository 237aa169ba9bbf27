"""Baseline forecasts that need no training, used to benchmark trained models and as a fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.forecasting.errors import fold_errors
from tremorlake.forecasting.features import FEATURES, SAMPLE_KEY, WINDOW_SIZE
from tremorlake.forecasting.folds import Fold, collect_folds, build_fold_table, held_out
from tremorlake.forecasting.recursive import (
    FORECAST_DAYS,
    build_prediction_table,
    forecast_recursively,
)
from tremorlake.sources.tables import SERIES_KEY_COLUMNS
from tremorlake.workspace import materialize

BASELINES = {
    "last": "last_val",
    "mean": "mean",
    "median": "median",
    "trend": f"intercept + {WINDOW_SIZE} * slope",
}
# Squared errors below this threshold are floating-point noise on a constant series.
ZERO_ERROR_TOLERANCE = 1e-18
# Serve a model only if its cumulative squared error is lower than the window mean's by more than this margin.
MIN_IMPROVEMENT = 1e-6


def compute_baseline_errors(
    samples_df: DataFrame, baseline_names: Sequence[str] = tuple(BASELINES)
) -> DataFrame:
    """Compute the errors of the given baselines per metric, fold and ``baseline``."""
    folds_df = materialize(build_fold_table(samples_df))
    stack_args = ", ".join(f"'{name}', {BASELINES[name]}" for name in baseline_names)
    scored_df = held_out(samples_df, collect_folds(folds_df)).selectExpr(
        "metric",
        "fold",
        "label AS actual",
        f"stack({len(baseline_names)}, {stack_args}) AS (baseline, predicted)",
    )
    return fold_errors(scored_df, folds_df, ["baseline"])


def forecast_window_mean(
    windows_df: DataFrame, steps: int = FORECAST_DAYS
) -> DataFrame:
    """Recursively forecast each day as the mean of the preceding window, including earlier predictions."""
    return forecast_recursively(
        windows_df, lambda df: df.selectExpr("*", "mean AS predicted"), steps
    )


def compute_skill_scores(backtest_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Compare each series' backtest MSE with the window-mean baseline's MSE on the same days.

    ``skill`` is the relative reduction in MSE; a negative value means the model is worse than the baseline.
    """
    baseline_df = samples_df.selectExpr(
        *SAMPLE_KEY, f"features[{FEATURES.index('mean')}] AS window_mean"
    )
    return (
        backtest_df.join(baseline_df, SAMPLE_KEY)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            expr("count(*) AS n_test"),
            expr("avg(pow(actual - predicted, 2)) AS model_mse"),
            expr("avg(pow(actual - window_mean, 2)) AS baseline_mse"),
        )
        .selectExpr(
            "*",
            f"if(baseline_mse > {ZERO_ERROR_TOLERANCE}, 1 - model_mse / baseline_mse, NULL) AS skill",
        )
    )


def build_mean_predictions(
    samples_df: DataFrame, windows_df: DataFrame, folds: Sequence[Fold]
) -> DataFrame:
    """Build the prediction table for the window-mean baseline."""
    mean_expr = f"features[{FEATURES.index('mean')}] AS predicted"
    return build_prediction_table(
        held_out(samples_df, folds).selectExpr("*", "label AS actual", mean_expr),
        forecast_window_mean(windows_df),
    )


def select_model_or_baseline(model_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """For each row, select the model's prediction if the model has outperformed the window mean, else the baseline's.

    The comparison uses the series' earlier folds, limited to rows with model predictions; future dates use all folds.
    This prevents leakage, as a row's own outcome never affects which prediction is selected for it.
    """
    prior_folds_window = (
        f"PARTITION BY metric, region_id ORDER BY coalesce(fold, {2**31 - 1})"
    )
    prior_folds_window += " RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    improvement_expr = (
        "pow(actual - mean_predicted, 2) - pow(actual - model_predicted, 2)"
    )
    return (
        baseline_df.withColumnRenamed("predicted", "mean_predicted")
        .join(
            model_df.selectExpr(*SAMPLE_KEY, "predicted AS model_predicted"), SAMPLE_KEY
        )
        .selectExpr(
            "*",
            f"count({improvement_expr}) OVER ({prior_folds_window}) AS n_evidence",
            f"if(sum({improvement_expr}) OVER ({prior_folds_window}) > {MIN_IMPROVEMENT}, 'model', 'mean') AS chosen",
        )
        .selectExpr(
            "*", "if(chosen = 'model', model_predicted, mean_predicted) AS predicted"
        )
    )
