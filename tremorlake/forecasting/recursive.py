"""Recursive multi-step forecasting: each day's prediction becomes an input for the next day."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tremorlake.forecasting.features import (
    FEATURE_VECTOR,
    SAMPLE_KEY,
    WINDOW_SIZE,
    with_features,
)
from tremorlake.sources.tables import SERIES_KEY_COLUMNS

FORECAST_DAYS = 7


def forecast_recursively(
    windows: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    steps: int = FORECAST_DAYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``(metric, region_id, step, fecha, window_mean, predicted)`` for the days after the latest ``windows``.

    ``score`` adds ``predicted`` to rows with ``features``. Each series stays in one row holding its window and its
    accumulated predictions, so all steps run as one chain of projections, without a shuffle or a growing union.
    A window's ``extra_columns`` are passed through to each of its forecast days.
    """
    static_columns = [name for name in windows.columns if name != "vals"]
    state = windows.selectExpr("*", "array() AS days")
    for _ in range(steps):
        inputs = with_features(state).selectExpr(
            *static_columns, "vals", "days", "mean", f"{FEATURE_VECTOR} AS features"
        )
        state = score(inputs).selectExpr(
            *static_columns,
            f"concat(slice(vals, 2, {WINDOW_SIZE - 1}), array(predicted)) AS vals",
            "concat(days, array(struct(mean AS window_mean, predicted))) AS days",
        )
    days = state.selectExpr(
        *SERIES_KEY_COLUMNS,
        *extra_columns,
        "window_end",
        "posexplode_outer(days) AS (n, day)",
    )
    return days.selectExpr(
        *SERIES_KEY_COLUMNS,
        *extra_columns,
        "n + 1 AS step",
        "date_add(window_end, n + 1) AS fecha",
        "day.*",
    )


def build_prediction_table(backtest: DataFrame, future: DataFrame) -> DataFrame:
    """Union the out-of-fold predictions and future forecasts, with a ``kind`` column to distinguish them."""
    backtest_rows = backtest.selectExpr(
        *SAMPLE_KEY,
        "'backtest' AS kind",
        "fold",
        "int(NULL) AS step",
        "actual",
        "predicted",
    )
    future_rows = future.selectExpr(
        *SAMPLE_KEY, "'future' AS kind", "step", "predicted"
    )
    return backtest_rows.unionByName(future_rows, allowMissingColumns=True)


def extend_history(history: DataFrame, future: DataFrame) -> DataFrame:
    """Append the forecasts to the historical panel as if they were observations."""
    return history.select(*SAMPLE_KEY, "val").unionByName(
        future.selectExpr(*SAMPLE_KEY, "predicted AS val")
    )
