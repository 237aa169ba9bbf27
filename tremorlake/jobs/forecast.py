"""The model jobs: tune, backtest, forecast, explain and publish."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tremorlake.forecasting import cross_region, explanations, per_series
from tremorlake.forecasting.audits import compute_next_day_errors
from tremorlake.forecasting.baselines import (
    select_model_or_baseline,
    build_mean_predictions,
)
from tremorlake.forecasting.cross_region import CrossRegionForecaster, leading_inputs
from tremorlake.forecasting.errors import fold_errors, mean_curve, mean_over_folds
from tremorlake.forecasting.features import (
    SAMPLE_KEY,
    latest_windows,
    to_model_inputs,
    pack_series,
    build_training_samples,
)
from tremorlake.forecasting.folds import (
    N_FOLDS,
    Fold,
    collect_folds,
    build_fold_table,
    held_out,
    get_last_folds,
    filter_training_samples,
    count_training_samples,
    build_full_history_folds,
)
from tremorlake.forecasting.per_series import SeriesForecaster
from tremorlake.forecasting.pooled import FoldModels, PooledForecaster
from tremorlake.forecasting.quartiles import quartile_bins
from tremorlake.forecasting.recursive import build_prediction_table
from tremorlake.forecasting.representatives import choose_representatives
from tremorlake.forecasting.tuning import (
    N_TRIALS,
    best_settings,
    get_default_settings,
    sample_trials,
    rank_trials,
)
from tremorlake.jobs.publishing import publish
from tremorlake.jobs.stages import staged
from tremorlake.operators.panels import dense_panel
from tremorlake.sources.stored import get_latest_commit_path, read_report, write_report
from tremorlake.sources.tables import SERIES_KEY_COLUMNS
from tremorlake.sources.wide_csv import read_wide_csv, write_wide_csv
from tremorlake.store import Store
from tremorlake.workspace import run_concurrently, materialize

_BACKTEST_COLUMNS = [*SAMPLE_KEY, "fold", "actual", "predicted"]


@dataclass(frozen=True)
class ModelData:
    """What every model job starts from. The features are computed once, however many fits follow."""

    series: DataFrame
    samples: DataFrame
    fold_rows: DataFrame
    folds: list[Fold]

    @classmethod
    def of(cls, history: DataFrame, horizon: int = 1) -> "ModelData":
        """Pack a panel, cut it into samples and lay out its folds.

        A window is labelled by the next day, or at ``horizon`` 0 by its own last day, which its features give away.
        """
        if horizon not in (0, 1):
            raise ValueError(
                "A prediction is fed back as the next day, so the horizon must be 0 or 1"
            )
        series = materialize(pack_series(history))
        samples = materialize(to_model_inputs(build_training_samples(series, horizon)))
        fold_rows = materialize(build_fold_table(samples))
        return cls(series, samples, fold_rows, collect_folds(fold_rows))

    @property
    def last(self) -> list[Fold]:
        """Each metric's last fold, whose model forecasts and is explained."""
        return get_last_folds(self.folds)


@dataclass(frozen=True)
class Subjects:
    """The representatives to explain and the training bins to perturb them by. Neither depends on a model."""

    representatives: DataFrame
    bins: DataFrame

    @classmethod
    def of(cls, samples: DataFrame, folds: Sequence[Fold]) -> "Subjects":
        """Choose them for one fold per metric."""
        return cls(
            *run_concurrently(
                samples.sparkSession,
                lambda: choose_representatives(held_out(samples, folds)),
                lambda: materialize(
                    quartile_bins(filter_training_samples(samples, folds))
                ),
            )
        )


def tune_hyperparameters(
    data: ModelData, learner: ModuleType = per_series, n_trials: int = N_TRIALS
) -> DataFrame:
    """Every metric's trials with their mean error over the folds, and which is best."""
    trials = sample_trials(n_trials)
    return rank_trials(learner.trial_errors(data.samples, data.folds, trials), trials)


def explain_forecaster(
    forecaster: PooledForecaster | SeriesForecaster, subjects: Subjects, store: Store
) -> DataFrame:
    """Report the representatives' Shapley values and rules, and which features matter. Returns the feature list."""
    chosen = subjects.representatives
    trees = forecaster.ensembles(chosen)
    attributions, rules = run_concurrently(
        store.spark,
        lambda: write_report(
            explanations.shapley_values(chosen, trees), store.path("shapley_values")
        ),
        lambda: write_report(
            explanations.local_rules(chosen, trees, subjects.bins),
            store.path("rule_weights"),
        ),
    )
    listed = write_report(
        explanations.feature_list(attributions, rules), store.path("features")
    )
    run_concurrently(
        store.spark,
        lambda: write_report(
            explanations.top_features(listed), store.path("top_features")
        ),
        lambda: write_report(
            explanations.important_features(listed), store.path("important_features")
        ),
    )
    return listed


def explain_inputs(
    forecaster: CrossRegionForecaster, data: ModelData, store: Store
) -> DataFrame:
    """Report the last fold's ``cross_region_attributions``, and report and return each series' ``leading_inputs``."""
    explained = materialize(forecaster.attributions(held_out(data.samples, data.last)))
    non_zero = explained.withColumn(
        "attributions", expr("filter(attributions, input -> input.attribution != 0)")
    )
    write_report(non_zero, store.path("cross_region_attributions"))
    return write_report(
        leading_inputs(explained, data.samples), store.path("leading_inputs")
    )


def report_errors(backtest: DataFrame, fold_rows: DataFrame, store: Store) -> DataFrame:
    """Write ``fold_errors``, ``mean_errors`` and ``mean_curve`` and return the errors per fold."""
    per_fold, _ = run_concurrently(
        store.spark,
        lambda: write_report(
            fold_errors(backtest, fold_rows), store.path("fold_errors")
        ),
        lambda: write_report(mean_curve(backtest), store.path("mean_curve")),
    )
    write_report(mean_over_folds(per_fold), store.path("mean_errors"))
    return per_fold


def run_forecast(
    history: DataFrame,
    store: Store,
    learner: ModuleType = per_series,
    n_trials: int = N_TRIALS,
    refit: bool = False,
    horizon: int = 1,
) -> DataFrame:
    """Tune, backtest, forecast a week and explain, for every metric of a panel. Returns the prediction table.

    The week is forecast by the last fold's model, or with ``refit`` by one that has also seen the last test block.
    Tuning and reporting share their folds, so the reported errors are slightly optimistic. The trials and the
    predictions are stages: a store that already holds them for this history and these options fits nothing again.
    """
    spark = history.sparkSession
    data = ModelData.of(history, horizon)
    subjects = cache(
        lambda: (
            None if learner is cross_region else Subjects.of(data.samples, data.last)
        )
    )

    def try_settings() -> DataFrame:
        return run_concurrently(
            spark,
            lambda: materialize(tune_hyperparameters(data, learner, n_trials)),
            subjects,
        )[0]

    def predict() -> DataFrame:
        settings = best_settings(ranked)
        final = (
            [
                fold
                for fold in build_full_history_folds(data.samples)
                if fold.metric in settings
            ]
            if refit
            else data.last
        )
        backtest, forecaster, _ = run_concurrently(
            spark,
            lambda: materialize(
                learner.backtest(
                    data.samples, [f for f in data.folds if f not in final], settings
                )
            ),
            lambda: learner.fit(data.samples, final, settings),
            lambda: write_report(
                ranked.filter("is_best").drop("is_best"), store.path("best_settings")
            ),
        )
        if not refit:
            latest = forecaster.predict(
                held_out(data.samples, final)
            ).withColumnRenamed("label", "actual")
            backtest = backtest.select(_BACKTEST_COLUMNS).union(
                materialize(latest.select(_BACKTEST_COLUMNS))
            )
        predictions, *_ = run_concurrently(
            spark,
            lambda: export(
                build_prediction_table(
                    backtest, forecaster.forecast(latest_windows(data.series))
                )
            ),
            lambda: report_errors(
                backtest.filter("predicted IS NOT NULL"), data.fold_rows, store
            ),
            lambda: (
                explain_forecaster(forecaster, subjects(), store)
                if subjects()
                else explain_inputs(forecaster, data, store)
            ),
        )
        return predictions

    def export(predictions: DataFrame) -> DataFrame:
        predictions = materialize(predictions)
        write_wide_csv(
            predictions.withColumnRenamed("predicted", "val"),
            store.path("predictions_csv"),
        )
        return predictions

    options = learner.__name__, sample_trials(n_trials), refit, horizon
    ranked = staged(store, "trials", [data.series, options], try_settings)
    return staged(
        store,
        "predictions",
        [get_latest_commit_path(spark, store.path("trials"))],
        predict,
    )


def publish_cross_region_forecasts(
    history: DataFrame, store: Store, n_trials: int = N_TRIALS
) -> DataFrame:
    """Run the whole model job with ensembles that see all regions, and put its predictions in place of each metric's.

    Returns them as published, each with its ensemble's ``n_train`` and its metric's ``best_trial`` and ``mean_mse``.
    """
    predictions = run_forecast(history, store, cross_region, n_trials)
    published = publish(
        predictions.withColumnRenamed("predicted", "val"), ["metric"], store
    )
    best = read_report(store.spark, store.path("best_settings")).selectExpr(
        "metric", "trial AS best_trial", "mean_mse"
    )
    sizes = count_training_samples(
        build_training_samples(pack_series(history))
    ).withColumnRenamed("fold", "fitted_in")
    return (
        published.selectExpr("*", f"coalesce(fold, {N_FOLDS - 1}) AS fitted_in")
        .join(broadcast(best), "metric")
        .join(sizes, [*SERIES_KEY_COLUMNS, "fitted_in"], "left")
        .withColumns({"n_train": expr("coalesce(n_train, 0)"), "predicted": col("val")})
        .select(
            *SAMPLE_KEY,
            "kind",
            "fold",
            "step",
            "n_train",
            "actual",
            "predicted",
            "best_trial",
            "mean_mse",
        )
    )


def audit_horizon(history: DataFrame, store: Store, horizon: int) -> DataFrame:
    """Backtest and forecast with the untuned pooled model at one horizon, into ``horizon_<n>_predictions``.

    Returns each fold's error as the backtest reports it and as it is on the following day.
    """
    data = ModelData.of(history, horizon)
    models = FoldModels.fit(data.samples, data.folds, get_default_settings(data.folds))
    table = build_prediction_table(
        models.backtest(data.samples),
        models.latest.forecast(latest_windows(data.series)),
    )
    table = write_report(table, store.path(f"horizon_{horizon}_predictions"))
    return compute_next_day_errors(
        table.filter("kind = 'backtest'"), data.samples, data.fold_rows, horizon
    )


def serve_better_forecast(history: DataFrame, store: Store) -> DataFrame:
    """Write and return ``served_forecasts``: per series, its ensemble or its window mean, whichever has done better."""
    data = ModelData.of(history)
    settings = get_default_settings(data.folds)
    windows = latest_windows(data.series)
    forecaster = per_series.fit(data.samples, data.last, settings)
    earlier = per_series.backtest(
        data.samples, [fold for fold in data.folds if fold not in data.last], settings
    )
    earlier = earlier.withColumn("predicted", expr("if(n_train > 0, predicted, NULL)"))
    latest = forecaster.predict(held_out(data.samples, data.last)).withColumnRenamed(
        "label", "actual"
    )
    model = build_prediction_table(
        earlier.select(_BACKTEST_COLUMNS).union(latest.select(_BACKTEST_COLUMNS)),
        forecaster.forecast(windows),
    )
    fitted = (
        filter_training_samples(data.samples, data.last)
        .selectExpr(*SERIES_KEY_COLUMNS, "true AS fitted")
        .distinct()
    )
    model = model.join(fitted, SERIES_KEY_COLUMNS, "left").withColumn(
        "predicted", expr("if(fitted, predicted, NULL)")
    )
    served = select_model_or_baseline(
        model, build_mean_predictions(data.samples, windows, data.folds)
    )
    return write_report(served, store.path("served_forecasts"))


def explain_cross_region_models(history: DataFrame, store: Store) -> DataFrame:
    """Explain the untuned ensembles that see all regions, as ``explain_inputs`` does."""
    data = ModelData.of(history)
    return explain_inputs(
        cross_region.fit(data.samples, data.last, get_default_settings(data.last)),
        data,
        store,
    )


def refresh(
    events: DataFrame,
    lines: DataFrame,
    store: Store,
    n_trials: int = N_TRIALS,
    horizon: int = 1,
    learner: ModuleType = per_series,
) -> DataFrame:
    """From the catalog to served forecasts: export the panels, run the model on the files, publish and export.

    A run that stopped anywhere is finished by running it again, which passes over the stages that it had completed.
    """
    counted = events.select("event_time", "lon", "lat", "magnitude")
    panel = staged(
        store, "daily_panels", [counted, lines], lambda: dense_panel(counted, lines)
    )
    history = read_wide_csv(
        store.spark, write_wide_csv(panel, store.path("panels_csv"))
    )
    predictions = run_forecast(history, store, learner, n_trials, horizon=horizon)
    return publish(predictions.withColumnRenamed("predicted", "val"), ["metric"], store)
