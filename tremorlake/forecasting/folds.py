"""Expanding-window cross-validation folds, split by date so that test data always follows training data."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

N_FOLDS = 5


@dataclass(frozen=True)
class Fold:
    """A train/test split for one metric: training samples through ``train_end`` and an optional test block."""

    metric: str
    fold: int
    train_end: date
    n_train: int
    train_mean: float
    test_start: date | None = None
    test_end: date | None = None
    n_test: int = 0

    def trains_on(self) -> Column:
        """Return a predicate matching this fold's training samples."""
        return (col("metric") == self.metric) & expr(f"fecha <= '{self.train_end}'")

    def tests_on(self) -> Column:
        """Return a predicate matching this fold's test samples."""
        return (col("metric") == self.metric) & expr(
            f"fecha BETWEEN '{self.test_start}' AND '{self.test_end}'"
        )


def build_fold_table(
    samples: DataFrame, n_folds: int = N_FOLDS, gap: int = 0
) -> DataFrame:
    """Return one row per metric and fold with its date ranges, sample counts and training label statistics.

    A metric's dates are split into ``n_folds + 1`` equal blocks, and the last ``n_folds`` are the test blocks. Each
    fold trains on all earlier dates except the last ``gap``. ``naive_mae`` is the mean absolute difference between a
    series' consecutive training labels. Samples are pre-aggregated by date, so only the distinct dates are sorted.
    """
    train_filter = "FILTER (WHERE day < first_test)"
    test_filter = "FILTER (WHERE day >= first_test)"
    agg_exprs = [
        f"min(fecha) {train_filter} AS train_start",
        f"max(fecha) {train_filter} AS train_end",
        f"min(fecha) {test_filter} AS test_start",
        f"max(fecha) {test_filter} AS test_end",
        f"sum(n) {train_filter} AS n_train",
        f"sum(n) {test_filter} AS n_test",
        f"try_divide(sum(label_sum) {train_filter}, sum(n) {train_filter}) AS train_mean",
        f"try_divide(sum(step_sum) {train_filter}, sum(n_steps) {train_filter}) AS naive_mae",
    ]
    return (
        samples.groupBy("metric", "fecha")
        .agg(
            expr("count(*) AS n"),
            expr("sum(label) AS label_sum"),
            expr("count(previous_label) AS n_steps"),
            expr("sum(abs(label - previous_label)) AS step_sum"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY metric ORDER BY fecha) - 1 AS day",
            "count(*) OVER (PARTITION BY metric) AS n_days",
        )
        .selectExpr(
            "*",
            f"n_days DIV {n_folds + 1} AS block",
            f"explode(sequence(0, {n_folds - 1})) AS fold",
        )
        .selectExpr("*", f"n_days - ({n_folds} - fold) * block AS first_test")
        .filter(
            f"block > 0 AND day < first_test + block AND (day >= first_test OR day < first_test - {gap})"
        )
        .groupBy("metric", "fold")
        .agg(*map(expr, agg_exprs))
        .filter("n_train > 0")
    )


def count_training_samples(samples: DataFrame) -> DataFrame:
    """Return ``(metric, region_id, fold, n_train)`` for each series that has training samples in a fold."""
    train_cutoffs = broadcast(
        build_fold_table(samples).select("metric", "fold", "train_end")
    )
    train_df = (
        samples.select("metric", "region_id", "fecha")
        .join(train_cutoffs, "metric")
        .filter("fecha <= train_end")
    )
    return train_df.groupBy("metric", "region_id", "fold").agg(
        expr("count(*) AS n_train")
    )


def collect_folds(fold_table: DataFrame) -> list[Fold]:
    """Collect the fold table (only a few rows per metric) to the driver, sorted by metric and fold."""
    rows = fold_table.selectExpr(*(field.name for field in fields(Fold))).collect()
    return sorted(
        (Fold(*row) for row in rows), key=lambda fold: (fold.metric, fold.fold)
    )


def get_last_folds(folds: Sequence[Fold]) -> list[Fold]:
    """Return the last fold for each metric."""
    return list({fold.metric: fold for fold in folds}.values())


def build_full_history_folds(samples: DataFrame) -> list[Fold]:
    """Build one fold per metric that trains on all samples and has no test block."""
    rows = (
        samples.groupBy("metric")
        .agg(*map(expr, ["max(fecha)", "count(*)", "avg(label)"]))
        .collect()
    )
    return [Fold(metric, 0, *train_stats) for metric, *train_stats in sorted(rows)]


def held_out(samples: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the test samples of ``folds``, each tagged with its ``fold`` number."""
    fold_id = coalesce(
        *(when(fold.tests_on(), fold.fold) for fold in folds), expr("int(NULL)")
    )
    return samples.withColumn("fold", fold_id).filter("fold IS NOT NULL")


def filter_training_samples(samples: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the samples in the training set of any of ``folds``."""
    return samples.filter(reduce(or_, (fold.trains_on() for fold in folds), lit(False)))
