"""Hyperparameter search that minimizes the mean test error over time-ordered folds."""

from collections.abc import Sequence
from dataclasses import astuple, fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tremorlake.forecasting.folds import Fold
from tremorlake.forecasting.trees import BoostingParams
from tremorlake.sources.tables import create_local_table

N_TRIALS = 30

# The inclusive range of each hyperparameter. The learning rate is searched on a log scale.
SEARCH_SPACE = {
    "n_estimators": (30, 100),
    "learning_rate": (0.01, 0.05),
    "max_depth": (1, 5),
    "subsample": (0.5, 1.0),
    "colsample": (0.7, 1.0),
    "min_child_weight": (8, 10),
    "gamma": (0.17, 0.18),
}
SETTINGS_SCHEMA = ", ".join(
    f"{field.name} {'int' if field.type is int else 'double'}"
    for field in fields(BoostingParams)
)


def get_default_settings(folds: Sequence[Fold]) -> dict[str, BoostingParams]:
    """Return the default hyperparameters for each metric in ``folds``."""
    return {fold.metric: BoostingParams() for fold in folds}


def sample_trials(n_trials: int = N_TRIALS, seed: int = 42) -> list[BoostingParams]:
    """Draw a Latin hypercube sample of the search space, with one stratum per trial for all seven hyperparameters."""
    rng = np.random.default_rng(seed)

    def sample_param(name: str) -> list:
        low, high = SEARCH_SPACE[name]
        quantiles = (rng.permutation(n_trials) + rng.random(n_trials)) / n_trials
        if isinstance(low, int):
            return (low + (high + 1 - low) * quantiles).astype(int).tolist()
        return (
            low * (high / low) ** quantiles
            if name == "learning_rate"
            else low + (high - low) * quantiles
        ).tolist()

    return [
        BoostingParams(**dict(zip(SEARCH_SPACE, values)))
        for values in zip(*map(sample_param, SEARCH_SPACE))
    ]


def rank_trials(errors: DataFrame, trials: Sequence[BoostingParams]) -> DataFrame:
    """Summarize a learner's ``trial_errors`` by metric and trial: hyperparameters, ``mean_mse`` and ``is_best``."""
    rows = [(trial_id, *astuple(trial)) for trial_id, trial in enumerate(trials)]
    settings = broadcast(
        create_local_table(errors.sparkSession, rows, f"trial int, {SETTINGS_SCHEMA}")
    )
    is_best = "row_number() OVER (PARTITION BY metric ORDER BY mean_mse, trial) = 1 AS is_best"
    mean_errors = errors.groupBy("metric", "trial").agg(expr("avg(mse) AS mean_mse"))
    return mean_errors.join(settings, "trial").selectExpr(
        "metric", "trial", *SEARCH_SPACE, "mean_mse", is_best
    )


def best_settings(ranked_trials: DataFrame) -> dict[str, BoostingParams]:
    """Return the best hyperparameters for each metric."""
    best_trials = ranked_trials.filter("is_best").collect()
    return {
        row.metric: BoostingParams(**{name: row[name] for name in SEARCH_SPACE})
        for row in best_trials
    }
