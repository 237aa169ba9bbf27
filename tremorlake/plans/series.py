"""Queries on the daily history that need no trained model: windows, features, folds and baselines."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.forecasting import features
from tremorlake.forecasting.baselines import (
    compute_baseline_errors,
    forecast_window_mean,
)
from tremorlake.forecasting.errors import MEASURES, mean_over_folds
from tremorlake.forecasting.features import (
    LEVEL_FEATURES,
    SAMPLE_KEY,
    TREND_FEATURES,
    WINDOW_SIZE,
)
from tremorlake.forecasting.folds import (
    N_FOLDS,
    collect_folds,
    build_fold_table,
    get_last_folds,
    filter_training_samples,
)
from tremorlake.forecasting.quartiles import estimated_quartiles, quartile_bins
from tremorlake.operators.regions import neighbouring_regions
from tremorlake.sources.tables import COUNT, read_table
from tremorlake.workspace import materialize


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pack_series(read_table(spark, data_dir, "daily_history"))


def _build_reusable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples that will be read twice. Only the packed series are materialized; samples are cheap to rebuild."""
    return features.build_training_samples(materialize(_read_series(spark, data_dir)))


def rolling_windows(
    spark: SparkSession, data_dir: str, size: int = WINDOW_SIZE
) -> DataFrame:
    """Build trailing windows over each daily series."""
    return features.rolling_windows(_read_series(spark, data_dir), size)


def rolling_stats(
    spark: SparkSession, data_dir: str, size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute summary statistics for each rolling window."""
    return features.with_features(rolling_windows(spark, data_dir, size), size).select(
        *SAMPLE_KEY, *LEVEL_FEATURES, "total"
    )


def rolling_trend(
    spark: SparkSession, data_dir: str, size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute the linear trend and its significance for each rolling window."""
    return features.with_features(rolling_windows(spark, data_dir, size), size).select(
        *SAMPLE_KEY, *TREND_FEATURES
    )


def training_samples(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Build the forecaster's training samples, each with eleven window features and a label."""
    return features.build_training_samples(_read_series(spark, data_dir), horizon).drop(
        "previous_label"
    )


def time_folds(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Build expanding-window train/test folds for each metric."""
    return build_fold_table(
        features.build_training_samples(_read_series(spark, data_dir)), n_folds
    ).drop("train_mean", "naive_mae")


def feature_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each feature of the last fold's training samples by exact quartiles."""
    samples = features.to_model_inputs(_build_reusable_samples(spark, data_dir))
    bins = quartile_bins(
        filter_training_samples(
            samples, get_last_folds(collect_folds(build_fold_table(samples)))
        )
    )
    return bins.select(
        "metric",
        "feature",
        "bin_no",
        "upper_edge",
        "n_samples",
        "bin_mean",
        "bin_std_dev",
    )


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every feature in one pass."""
    return estimated_quartiles(
        features.to_model_inputs(
            features.build_training_samples(_read_series(spark, data_dir))
        )
    )


def neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's windows with the aggregated activity of its overlapping regions."""
    neighbours = neighbouring_regions(read_table(spark, data_dir, "region_boxes"))
    return features.compute_neighbour_activity(
        _read_series(spark, data_dir), neighbours
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each region's daily event count relative to the previous eight days."""
    count_series = _read_series(spark, data_dir).filter(f"metric = '{COUNT}'")
    return features.detect_spikes(features.build_training_samples(count_series)).drop(
        "metric"
    )


def baseline_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five error metrics per fold for the window-mean baseline."""
    return compute_baseline_errors(
        _build_reusable_samples(spark, data_dir), ["mean"]
    ).select("metric", "fold", "n_test", *MEASURES)


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four baselines by their error metrics averaged across folds."""
    return mean_over_folds(
        compute_baseline_errors(_build_reusable_samples(spark, data_dir)),
        ["metric", "baseline"],
    )


def baseline_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days for each series with the window-mean baseline."""
    return forecast_window_mean(
        features.latest_windows(_read_series(spark, data_dir))
    ).drop("window_mean")
