"""Queries that train, evaluate, apply and explain boosted-tree forecasters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorlake.forecasting import explanations, per_series, pooled
from tremorlake.forecasting.audits import compute_multistep_errors
from tremorlake.forecasting.baselines import compute_skill_scores
from tremorlake.forecasting.cross_region import forecast_with_context
from tremorlake.forecasting.errors import mean_curve
from tremorlake.forecasting.features import (
    SAMPLE_KEY,
    latest_windows,
    to_model_inputs,
    pack_series,
    build_training_samples,
)
from tremorlake.forecasting.folds import held_out, build_full_history_folds
from tremorlake.forecasting.pooled import FoldModels, PooledForecaster
from tremorlake.forecasting.representatives import cluster_samples, mark_representatives
from tremorlake.forecasting.tuning import N_TRIALS, get_default_settings
from tremorlake.jobs.forecast import (
    ModelData,
    Subjects,
    audit_horizon,
    explain_forecaster,
    explain_cross_region_models,
    publish_cross_region_forecasts,
    refresh,
    report_errors,
    run_forecast,
    serve_better_forecast,
    tune_hyperparameters,
)
from tremorlake.plans.common import read_events_and_lines
from tremorlake.sources.tables import read_table
from tremorlake.store import Store
from tremorlake.workspace import run_concurrently, materialize


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def _fit_last_fold_forecaster(model_data: ModelData) -> PooledForecaster:
    return pooled.fit(
        model_data.samples, model_data.last, get_default_settings(model_data.last)
    )


def _prepare_explanation_inputs(spark: SparkSession, data_dir: str) -> list:
    model_data = ModelData.of(_read_history(spark, data_dir))
    return run_concurrently(
        spark,
        lambda: _fit_last_fold_forecaster(model_data),
        lambda: Subjects.of(model_data.samples, model_data.last),
    )


def forecast_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = N_TRIALS,
    horizon: int = 1,
) -> DataFrame:
    """Run the full model job on the daily history: tune, backtest, forecast a week, explain and write predictions."""
    return run_forecast(
        _read_history(spark, data_dir),
        Store.at(spark, output),
        n_trials=n_trials,
        horizon=horizon,
    )


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = N_TRIALS,
    horizon: int = 1,
) -> DataFrame:
    """Run a full refresh from the catalog: export the panels, run the model, publish and export its predictions."""
    predictions = refresh(
        *read_events_and_lines(spark, data_dir),
        Store.at(spark, output),
        n_trials,
        horizon
    )
    return predictions.selectExpr(
        *SAMPLE_KEY, "kind", "fold", "step", "actual", "val AS predicted"
    )


def tune_forecaster(
    spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS
) -> DataFrame:
    """Tune the boosting hyperparameters for each metric to minimise mean cross-validation error."""
    return tune_hyperparameters(
        ModelData.of(_read_history(spark, data_dir)), n_trials=n_trials
    )


def train_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a forecaster per metric on all samples, and return the in-sample predictions."""
    samples = materialize(
        to_model_inputs(
            build_training_samples(pack_series(_read_history(spark, data_dir)))
        )
    )
    full_history_folds = build_full_history_folds(samples)
    forecaster = pooled.fit(
        samples, full_history_folds, get_default_settings(full_history_folds)
    )
    forecaster.save(spark, Store.at(spark, output).path("forecaster"))
    return forecaster.predict(samples).selectExpr(
        *SAMPLE_KEY, "label", "predicted AS fitted"
    )


def score_latest_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each series' next day with the forecaster saved in ``output``. Train one first if ``output`` is None."""
    store = Store.at(spark, output)
    if output is None:
        train_forecaster(spark, data_dir, store.folder)
    forecaster = PooledForecaster.load(spark, store.path("forecaster"))
    return forecaster.forecast(
        latest_windows(pack_series(_read_history(spark, data_dir))), steps=1
    ).drop("step")


def backtest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forecaster on each expanding-window fold and return the out-of-fold predictions."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return pooled.backtest(
        model_data.samples, model_data.folds, get_default_settings(model_data.folds)
    )


def backtest_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the forecaster's five error metrics per fold, and report their means and the mean curve."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    backtest = materialize(
        pooled.backtest(
            model_data.samples, model_data.folds, get_default_settings(model_data.folds)
        )
    )
    return report_errors(backtest, model_data.fold_rows, Store.at(spark, output))


def backtest_mean_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean actual and mean out-of-fold prediction for the per-series ensembles."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return mean_curve(
        per_series.backtest(
            model_data.samples, model_data.folds, get_default_settings(model_data.folds)
        )
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each per-series ensemble's out-of-fold skill score against the window-mean baseline."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    backtest = per_series.backtest(
        model_data.samples, model_data.folds, get_default_settings(model_data.folds)
    )
    return compute_skill_scores(backtest, model_data.samples)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error after each boosting iteration for every fold."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return pooled.learning_curves(
        model_data.samples, model_data.folds, get_default_settings(model_data.folds)
    )


def forecast_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast seven days for each series with the last fold's model."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return _fit_last_fold_forecaster(model_data).forecast(
        latest_windows(model_data.series)
    )


def backtest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one ensemble per series on the last fold. Predictions are null for series with no training samples."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    backtest = per_series.backtest(
        model_data.samples, model_data.last, get_default_settings(model_data.last)
    )
    return backtest.selectExpr(
        *SAMPLE_KEY,
        "n_train",
        "actual",
        "if(n_train > 0, predicted, NULL) AS predicted"
    )


def forecast_cross_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last fold and forecast a week using per-region ensembles trained on features from all regions."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return forecast_with_context(
        model_data.samples, latest_windows(model_data.series), model_data.last
    )


def publish_cross_region(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Tune the cross-region ensembles, backtest every fold, forecast a week and publish the predictions."""
    return publish_cross_region_forecasts(
        _read_history(spark, data_dir), Store.at(spark, output), n_trials
    )


def explain_cross_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most important features for each region's forecast, with each feature's source region."""
    return explain_cross_region_models(
        _read_history(spark, data_dir), Store.at(spark, output)
    )


def serve_best_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each series' ensemble or window-mean forecast, whichever performed better on the earlier folds."""
    return serve_better_forecast(
        _read_history(spark, data_dir), Store.at(spark, output)
    )


def lead_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seven-day forecast from every held-out day and compute its error by lead time."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    models = FoldModels.fit(
        model_data.samples, model_data.folds, get_default_settings(model_data.folds)
    )
    return compute_multistep_errors(
        model_data.series, model_data.folds, model_data.fold_rows, models.predict
    )


def audit_label_leakage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure label leakage by comparing backtests that label each window with its own last day and the next day."""
    history = _read_history(spark, data_dir)
    store = Store.at(spark, output)
    same_day_audit, next_day_audit = run_concurrently(
        spark, *(partial(audit_horizon, history, store, horizon) for horizon in (0, 1))
    )
    return same_day_audit.union(next_day_audit)


def representative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the last test fold's samples and mark one representative per cluster."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    return mark_representatives(
        cluster_samples(held_out(model_data.samples, model_data.last))
    ).drop("features")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each prediction in the last test fold."""
    model_data = ModelData.of(_read_history(spark, data_dir))
    test_samples = held_out(model_data.samples, model_data.last).select(
        *SAMPLE_KEY, "features"
    )
    return explanations.shapley_values(
        test_samples, _fit_last_fold_forecaster(model_data).ensembles(test_samples)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by Shapley importance on held-out predictions."""
    return explanations.top_features(
        explanations.importances(tree_attributions(spark, data_dir))
    )


def local_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each representative prediction with ten weighted threshold rules."""
    forecaster, explanation_data = _prepare_explanation_inputs(spark, data_dir)
    representatives = explanation_data.representatives
    return explanations.local_rules(
        representatives, forecaster.ensembles(representatives), explanation_data.bins
    )


def explain_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the representative samples' Shapley importances and local rule weights into one feature list."""
    return explain_forecaster(
        *_prepare_explanation_inputs(spark, data_dir), Store.at(spark, output)
    )
