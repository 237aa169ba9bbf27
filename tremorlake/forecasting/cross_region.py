"""Cross-region forecaster: per-series ensembles that can split on any window feature of any region in their metric.

An *input* is one feature of one source region. Its value for a sample comes from the source region's sample on the
same date, and is missing if there is none; missing values go to the left child. With R regions, each of the R
ensembles has 11 * R inputs, so the split search is inherently quadratic. It is partitioned into tiles, each pairing a
group of target regions with a block of source regions, both of bounded size.

Each input is sorted once and shuffled to its tiles once. Trees then grow level by level: each tile emits its block's
best candidate split for every open node in its group, the candidates are reduced to the best split per node, and the
tile stores its residuals and open nodes for the next level. No fitting is repeated, so extra blocks add no search
work, only one shuffle of residuals and candidates per level. With a single block, a tile trains all levels in one
pass. A fitted ensemble lists the few inputs it uses, and only those are joined for scoring.

Groups are fitted in waves with just enough tiles to occupy the cores. All waves reuse the same input replicas, and each
checkpoint is deleted once a later one is written, so disk usage does not grow with the number of groups or trees.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.forecasting.explanations import N_IMPORTANT
from tremorlake.forecasting.features import FEATURES, SAMPLE_KEY
from tremorlake.forecasting.folds import Fold, held_out
from tremorlake.forecasting.level_search import Block, Growth, Splits
from tremorlake.forecasting.per_series import ENSEMBLE_OUTPUT, ensemble_of
from tremorlake.forecasting.quartiles import FEATURE_NAMES
from tremorlake.forecasting.recursive import (
    FORECAST_DAYS,
    build_prediction_table,
    forecast_recursively,
)
from tremorlake.forecasting.trees import BoostingParams
from tremorlake.forecasting.tuning import get_default_settings
from tremorlake.operators.ordering import Ranges
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions, parallelism
from tremorlake.sources.tables import SERIES_KEY_COLUMNS
from tremorlake.workspace import (
    FIXED_PLANS,
    resolve_hadoop_path,
    materialize,
    materialize_measured,
    session_settings,
)

VALUES_PER_BLOCK = 2**22
RESIDUALS_PER_GROUP = 2**17
LEVELS_PER_CHECKPOINT = 3
MAX_TASKS_PER_CORE = 16

_LOOP_SETTINGS = FIXED_PLANS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TILE = ["metric", "fold", "tile"]
_GROWN = (
    "metric string, fold int, tile int, growing boolean, state binary, offer binary"
)
_ARRAYS = {"x": np.float64, "order": np.int32, "cuts": np.bool_}
_SORTED = "metric string, fold int, number bigint, region_id bigint, x binary, order binary, cuts binary"
_NODES = (
    "region_id bigint, base double, number int, depth int, source_region_id bigint, feature_no int, threshold double, "
    "left int, value double, cover int"
)
_SHAPLEY = "array<struct<base_value: double, predicted: double, of: array<double>>>"
_MISSING = "double('-inf')"


@dataclass(frozen=True)
class CrossRegionForecaster:
    """Fitted cross-region ensembles and the ``samples`` that supply their input values.

    ``models`` has one row per series with training samples, holding its ensemble and the ``inputs`` its nodes index.
    """

    models: DataFrame
    samples: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` using all regions' features on each row's date; null if the series has no ensemble."""
        scoring_df = self._inputs(df).join(
            self.models.hint("merge"), SERIES_KEY_COLUMNS
        )
        return df.join(
            scoring_df.selectExpr(*SAMPLE_KEY, f"{ENSEMBLE_OUTPUT} AS predicted"),
            SAMPLE_KEY,
            "left",
        )

    def forecast(self, windows: DataFrame, steps: int = FORECAST_DAYS) -> DataFrame:
        """Recursively forecast all series together from their latest ``windows``. Each day uses the source regions'
        windows for that day: observed windows while a source has samples, then windows built from its predictions.
        """
        known_features = self.samples.select(*SAMPLE_KEY, "features")

        def score(df: DataFrame) -> DataFrame:
            nonlocal known_features
            df = materialize(
                df.selectExpr("*", "date_add(window_end, size(days) + 1) AS fecha")
            )
            known_features = known_features.unionByName(
                df.select(known_features.columns)
            )
            return CrossRegionForecaster(self.models, known_features).predict(df)

        fitted_metrics = [
            row.metric for row in self.models.select("metric").distinct().collect()
        ]
        return forecast_recursively(
            windows.where(col("metric").isin(fitted_metrics)), score, steps
        )

    def attributions(self, df: DataFrame) -> DataFrame:
        """Return ``base_value``, ``predicted`` and the used inputs' Shapley values per sample of a fitted series."""
        days = expr("sort_array(collect_list(struct(fecha, features))) AS days")
        shapley_df = (
            self._inputs(df)
            .groupBy(*SERIES_KEY_COLUMNS)
            .agg(days)
            .join(self.models.hint("merge"), SERIES_KEY_COLUMNS)
        )
        shapley_udf = arrow_udf(_compute_shapley_values, _SHAPLEY)
        shapley_df = shapley_df.repartition(get_shuffle_partitions(df)).withColumn(
            "shapley", shapley_udf(struct(*shapley_df.columns))
        )
        attribution_expr = (
            f"struct(input.source_region_id, {FEATURE_NAMES}[input.feature_no] AS feature, "
            f"nullif(days.features[n], {_MISSING}) AS feature_value, shapley.of[n] AS attribution)"
        )
        return shapley_df.selectExpr(
            *SERIES_KEY_COLUMNS, "inputs", "inline_outer(arrays_zip(days, shapley))"
        ).selectExpr(
            *SERIES_KEY_COLUMNS,
            "days.fecha",
            "shapley.base_value",
            "shapley.predicted",
            f"transform(inputs, (input, n) -> {attribution_expr}) AS attributions",
        )

    def _inputs(self, df: DataFrame) -> DataFrame:
        """Build the ``features`` vector that each row's ensemble expects."""
        required_inputs = df.select(*SAMPLE_KEY).join(
            self.models.select(*SERIES_KEY_COLUMNS, "inputs"), SERIES_KEY_COLUMNS
        )
        required_inputs = required_inputs.selectExpr(
            *SAMPLE_KEY, "posexplode_outer(inputs) AS (n, input)"
        ).select(*SAMPLE_KEY, "n", "input.*")
        value_expr = f"coalesce(features[feature_no], {_MISSING}) AS value"
        features_agg = expr(
            f"sort_array(collect_list(struct(n, {value_expr}))).value AS features"
        )
        return (
            _with_source_features(required_inputs, self.samples)
            .groupBy(*SAMPLE_KEY)
            .agg(features_agg)
        )


def fit(
    samples: DataFrame, folds: Sequence[Fold], settings: Mapping[str, BoostingParams]
) -> CrossRegionForecaster:
    """Fit each series on the training samples of its metric's single fold, using that metric's ``settings``."""

    def extract_nodes(group: _Group) -> dict:
        levels = group.growth.nodes
        columns = (
            {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
            if levels
            else {}
        )
        target_idx = columns.pop("owner", [])
        return {
            "region_id": group.regions[target_idx],
            "base": group.growth.base[target_idx],
            **columns,
        }

    node_expr = "struct(number, depth, struct(source_region_id, feature_no) AS input, threshold, left, value, cover)"
    models = (
        _fit_ensembles(
            samples,
            folds,
            {metric: [params] for metric, params in settings.items()},
            extract_nodes,
            _NODES,
            keep_nodes=True,
        )
        .groupBy(*SERIES_KEY_COLUMNS, "base")
        .agg(expr(f"sort_array(collect_list({node_expr})) AS nodes"))
        .selectExpr(
            "*",
            "sort_array(array_distinct(filter(nodes, node -> node.left != node.number).input)) AS inputs",
        )
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "inputs",
            "base",
            "greatest(array_max(nodes.depth), 1) AS depth",
            "filter(nodes, node -> node.depth = 0).number AS roots",
            "transform(nodes, node -> int(greatest(array_position(inputs, node.input) - 1, 0))) AS feature",
            *(f"nodes.{name}" for name in ("threshold", "left", "value", "cover")),
        )
    )
    return CrossRegionForecaster(materialize(models), samples)


def backtest(
    samples: DataFrame, folds: Sequence[Fold], settings: Mapping[str, BoostingParams]
) -> DataFrame:
    """Return ``actual`` and ``predicted`` per test sample; ``predicted`` is null for series with no training data."""

    def extract_predictions(group: _Group) -> dict:
        target_idx, day_idx, predicted = group.predictions()
        return {
            "region_id": group.regions[target_idx],
            "fecha": group.days[day_idx],
            "actual": group.labels[target_idx, day_idx],
            "predicted": pa.array(predicted[:, 0], from_pandas=True),
        }

    columns = "region_id bigint, fecha date, actual double, predicted double"
    return _fit_ensembles(
        samples,
        folds,
        {metric: [params] for metric, params in settings.items()},
        extract_predictions,
        columns,
    )


def trial_errors(
    samples: DataFrame, folds: Sequence[Fold], trials: Sequence[BoostingParams]
) -> DataFrame:
    """Return ``(metric, fold, trial, mse)`` over test samples with a prediction; ``mse`` is null if there are none."""

    def sum_squared_errors(group: _Group) -> dict:
        target_idx, day_idx, predicted = group.predictions()
        squared_errors = np.square(predicted - group.labels[target_idx, day_idx, None])
        return {
            "trial": np.arange(len(trials)),
            "total": np.nansum(squared_errors, 0),
            "n": np.isfinite(squared_errors).sum(0),
        }

    trials_by_metric = {fold.metric: trials for fold in folds}
    partial_sums = _fit_ensembles(
        samples,
        folds,
        trials_by_metric,
        sum_squared_errors,
        "trial int, total double, n bigint",
    )
    return partial_sums.groupBy("metric", "fold", "trial").agg(
        expr("try_divide(sum(total), sum(n)) AS mse")
    )


def forecast_with_context(
    samples: DataFrame,
    windows: DataFrame,
    folds: Sequence[Fold],
    steps: int = FORECAST_DAYS,
) -> DataFrame:
    """Build the prediction table for one fold per metric: its test block and the days after the latest ``windows``.

    ``source_regions`` lists the regions whose features a series' ensemble uses. Like ``predicted``, it is null for a
    series with no training samples.
    """
    forecaster = fit(samples, folds, get_default_settings(folds))
    test_predictions = forecaster.predict(held_out(samples, folds)).withColumnRenamed(
        "label", "actual"
    )
    forecasts = forecaster.forecast(windows, steps)
    source_regions = forecaster.models.selectExpr(
        *SERIES_KEY_COLUMNS, "array_distinct(inputs.source_region_id) AS source_regions"
    )
    return build_prediction_table(test_predictions, forecasts).join(
        source_regions, SERIES_KEY_COLUMNS, "left"
    )


def leading_inputs(
    attributions: DataFrame, samples: DataFrame, n: int = N_IMPORTANT
) -> DataFrame:
    """Return each series' top ``n`` inputs by mean absolute Shapley value, breaking ties by source and feature.

    Inputs with no attribution tie at 0. The eleven from the metric's lowest region ID sort first, so only those are
    added as padding before ranking.
    """
    input_key = ["source_region_id", "feature"]
    first_regions = broadcast(
        samples.groupBy("metric").agg(expr("min(region_id) AS source_region_id"))
    )
    padding_df = _with_source_features(
        attributions.select(*SAMPLE_KEY).join(first_regions, "metric"), samples
    )
    padding_df = padding_df.selectExpr(
        "*", f"posexplode({FEATURE_NAMES}) AS (feature_no, feature)"
    )
    padding_df = padding_df.selectExpr(
        *SAMPLE_KEY,
        *input_key,
        "features[feature_no] AS feature_value",
        "0D AS attribution",
    )
    rank_expr = "row_number() OVER (PARTITION BY metric, region_id ORDER BY importance DESC, source_region_id, feature)"
    return (
        attributions.selectExpr(*SAMPLE_KEY, "inline(attributions)")
        .unionByName(padding_df)
        .groupBy(*SAMPLE_KEY, *input_key)
        .agg(
            expr("max(feature_value) AS feature_value"),
            expr("max(abs(attribution)) AS size"),
        )
        .groupBy(*SERIES_KEY_COLUMNS, *input_key)
        .agg(
            *map(
                expr,
                [
                    "avg(size) AS importance",
                    "avg(feature_value) AS input_mean",
                    "count(*) AS n_samples",
                ],
            )
        )
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            f"{rank_expr} AS importance_rank",
            *input_key,
            "importance",
            "input_mean",
            "n_samples",
        )
        .where(f"importance_rank <= {n}")
    )


def _with_source_features(df: DataFrame, samples: DataFrame) -> DataFrame:
    source_features = samples.selectExpr(
        "metric", "region_id AS source_region_id", "fecha", "features"
    )
    return join_lookup(df, source_features, ["metric", "source_region_id", "fecha"])


class _Span(NamedTuple):
    """A fold's dates, the number of leading dates used for training, and the bin limit for the training values."""

    days: np.ndarray
    n_train_days: int
    max_bins: int

    @classmethod
    def of(cls, fold: Fold, calendar: np.ndarray, max_bins: int) -> "_Span":
        days = calendar[calendar <= (fold.test_end or fold.train_end)]
        return cls(days, int((days <= fold.train_end).sum()), max_bins)


@dataclass(frozen=True)
class _Group:
    """A tile's training state: its target regions, their daily ``labels`` in one fold, and their ensembles."""

    regions: np.ndarray
    days: np.ndarray
    labels: np.ndarray
    growth: Growth

    def predictions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each test sample's target index, day index and per-trial predictions (NaN without training data)."""
        train_mask = self.growth.trains
        target_idx, day_idx = np.nonzero(
            ~np.isnan(self.labels) & (np.arange(len(self.days)) >= train_mask.shape[1])
        )
        predicted = np.where(
            train_mask.any(axis=1, keepdims=True), 0 - self.growth.residuals, np.nan
        )
        return (
            target_idx,
            day_idx,
            predicted.reshape(len(self.regions), -1, len(self.days))[
                target_idx, :, day_idx
            ],
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(
            (self.regions, self.days, self.labels, vars(self.growth)), protocol=4
        )

    @classmethod
    def from_bytes(cls, state: bytes) -> "_Group":
        *arrays, growth_fields = pickle.loads(state)
        return cls(*arrays, Growth(**growth_fields))


def _fit_ensembles(
    samples: DataFrame,
    folds: Sequence[Fold],
    trials: Mapping[str, Sequence[BoostingParams]],
    result_fn: Callable[[_Group], dict],
    columns: str,
    keep_nodes: bool = False,
) -> DataFrame:
    """Fit each series for all folds and trials of its metric. ``result_fn`` maps a fitted group to ``columns``."""
    rows_agg = expr("sort_array(collect_list(struct(fecha, label, features))) AS rows")
    series = Ranges.of(
        samples.groupBy(*SERIES_KEY_COLUMNS).agg(rows_agg), ["region_id"], by=["metric"]
    ).running_total("number")
    series, stats = materialize_measured(
        series.select(*SERIES_KEY_COLUMNS, "rows", "number"), n_regions="max(number)"
    )
    calendar_rows = (
        samples.groupBy("metric").agg(sort_array(collect_set("fecha"))).collect()
    )
    calendars = {
        metric: np.array(dates, "datetime64[D]") for metric, dates in calendar_rows
    }

    n_regions = stats["n_regions"] or 1
    n_cores = parallelism(samples)
    n_region_days = n_regions * max(map(len, calendars.values()), default=1)
    n_blocks = min(
        math.ceil(n_region_days * len(FEATURES) / VALUES_PER_BLOCK), n_regions
    )
    groups_per_wave = min(math.ceil(n_cores / n_blocks), n_regions)
    n_waves = math.ceil(
        n_region_days
        * max(map(len, trials.values()), default=1)
        / RESIDUALS_PER_GROUP
        / groups_per_wave
    )
    n_groups = min(n_waves * groups_per_wave, n_regions)

    def assign_tiles(
        df: DataFrame, group_expr: str, block_expr: str, *select_exprs: str
    ) -> DataFrame:
        assigned_df = df.selectExpr(
            "*", f"{group_expr} AS group", f"{block_expr} AS block"
        )
        return assigned_df.selectExpr(
            "metric", "fold", *select_exprs, f"int(group * {n_blocks} + block) AS tile"
        )

    fold_ids = array(
        *(when(col("metric") == fold.metric, fold.fold) for fold in folds),
        expr("int(NULL)"),
    )
    series = series.withColumn("fold", explode(array_compact(fold_ids)))
    all_groups, all_blocks = (
        f"explode(sequence(0, {n - 1}))" for n in (groups_per_wave, n_blocks)
    )
    index_columns = ("region_id", "rows.fecha AS days")
    source_block = f"(number - 1) * {n_blocks} DIV {n_regions}"
    spans = {
        (fold.metric, fold.fold): _Span.of(
            fold, calendars[fold.metric], trials[fold.metric][0].max_bins
        )
        for fold in folds
        if fold.metric in calendars
    }
    sources = series.selectExpr(
        "metric", "fold", "number", *index_columns, "flatten(rows.features) AS vals"
    )
    sources = _build_sorted_inputs(sources, spans)
    tile_step = _make_tile_step(spans, trials, n_blocks, keep_nodes)

    def repartition_by_tile(tiles: DataFrame) -> DataFrame:
        n_partitions = min(groups_per_wave * n_blocks, MAX_TASKS_PER_CORE * n_cores)
        return tiles.repartitionById(n_partitions, "tile").sortWithinPartitions(*_TILE)

    def train_next_level(groups: DataFrame) -> DataFrame:
        return (
            repartition_by_tile(groups)
            .groupBy(*_TILE)
            .cogroup(blocks.groupBy(*_TILE))
            .applyInArrow(tile_step, _GROWN)
        )

    def train_until_checkpoint(tile_states: DataFrame) -> DataFrame:
        message_columns = (
            "tile AS sender",
            f"if(block = tile % {n_blocks}, state, NULL) AS state",
            "offer",
        )
        for _ in range(LEVELS_PER_CHECKPOINT):
            tile_states = train_next_level(
                assign_tiles(
                    tile_states, f"tile DIV {n_blocks}", all_blocks, *message_columns
                )
            )
        return tile_states

    def train_first_level(wave: int) -> DataFrame:
        targets = series.where(f"number % {n_groups} DIV {groups_per_wave} = {wave}")
        return train_next_level(
            assign_tiles(
                targets,
                f"number % {n_groups} % {groups_per_wave}",
                all_blocks,
                *index_columns,
                "rows.label labels",
            )
        )

    schema = to_arrow_schema(StructType.fromDDL(columns))

    def build_result_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            result = result_fn(_Group.from_bytes(tile["state"].as_py()))
            result = pa.record_batch(
                {name: result.get(name, []) for name in schema.names}
            ).cast(schema)
            key = {
                name: pa.repeat(tile[name], len(result)) for name in ("metric", "fold")
            }
            yield pa.record_batch(key | dict(zip(schema.names, result.columns)))

    def extract_results(tile_states: DataFrame) -> DataFrame:
        return tile_states.where(f"tile % {n_blocks} = 0").mapInArrow(
            build_result_batches, f"metric string, fold int, {columns}"
        )

    def fit_wave(wave: int) -> DataFrame:
        tile_states = train_first_level(wave)
        return (
            _train_remaining_levels(
                tile_states, train_until_checkpoint, extract_results
            )
            if n_blocks > 1
            else materialize(extract_results(tile_states))
        )

    blocks = repartition_by_tile(
        assign_tiles(sources, all_groups, source_block, "region_id", *_ARRAYS)
    )
    if n_blocks == 1 and n_groups == groups_per_wave:
        return extract_results(train_first_level(0))
    with session_settings(samples.sparkSession, _LOOP_SETTINGS):
        # With a fixed plan, the checkpoint preserves partitioning and sort order, so no level reshuffles the blocks.
        blocks = materialize(blocks)
        return reduce(
            DataFrame.union, map(fit_wave, range(math.ceil(n_groups / groups_per_wave)))
        )


def _train_remaining_levels(
    tile_states: DataFrame,
    train_until_checkpoint: Callable[[DataFrame], DataFrame],
    extract_results: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Train the tiles to completion and return their materialized results, deleting all intermediate checkpoints."""
    spark = tile_states.sparkSession
    growing = True
    checkpoint_paths = []

    def delete_oldest_checkpoint() -> None:
        fs, path = resolve_hadoop_path(spark, checkpoint_paths.pop(0))
        fs.delete(path, True)

    while growing:
        tile_states, stats = materialize_measured(
            train_until_checkpoint(tile_states), growing="bool_or(growing)"
        )
        growing = stats["growing"]
        part_files = tile_states.inputFiles()
        plan = tile_states._jdf.queryExecution().analyzed()
        checkpoint_paths.append(
            part_files[0].rpartition("/")[0]
            if part_files
            else plan.rdd().getCheckpointFile().get()
        )
        if len(checkpoint_paths) > 1:
            delete_oldest_checkpoint()
    results = materialize(extract_results(tile_states))
    delete_oldest_checkpoint()
    return results


def _build_sorted_inputs(
    sources: DataFrame, spans: Mapping[tuple[str, int], _Span]
) -> DataFrame:
    """Presort each source region's inputs over a fold's dates and serialize the resulting ``Block`` arrays."""
    schema = to_arrow_schema(StructType.fromDDL(_SORTED))

    def sort_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (
            pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            (key,) = source.drop_columns(["days", "vals"]).to_pylist()
            days, n_train_days, max_bins = spans[key["metric"], key["fold"]]
            block = Block.of(
                *_align_by_day(source, "vals", days, len(FEATURES), -np.inf),
                n_train_days,
                max_bins,
            )
            yield pa.RecordBatch.from_pylist(
                [key | {name: getattr(block, name).tobytes() for name in _ARRAYS}],
                schema,
            )

    return sources.mapInArrow(sort_inputs, _SORTED)


def _assemble_block(sources: pa.Table, span: _Span) -> Block:
    """Combine rows from ``_build_sorted_inputs`` into one ``Block``, ordered by region."""
    sources, n_features = sources.sort_by("region_id"), len(FEATURES)

    def deserialize_array(name: str) -> np.ndarray:
        shape = len(sources) * n_features, (
            len(span.days) if name == "x" else span.n_train_days
        )
        return np.frombuffer(
            b"".join(sources[name].to_pylist()), _ARRAYS[name]
        ).reshape(shape)

    input_keys = sources["region_id"].to_numpy().repeat(n_features), np.tile(
        np.arange(n_features), len(sources)
    )
    return Block(*input_keys, *map(deserialize_array, _ARRAYS))


def _make_tile_step(
    spans: Mapping[tuple[str, int], _Span],
    trials: Mapping[str, Sequence[BoostingParams]],
    n_blocks: int,
    keep_nodes: bool,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile step: initialize the group or apply the last level's best splits, then search the block."""
    schema = to_arrow_schema(StructType.fromDDL(_GROWN))

    def process_tile(messages: pa.Table, sources: pa.Table) -> pa.Table:
        if not len(messages):
            return schema.empty_table()
        key = {name: messages[name][0].as_py() for name in _TILE}
        span = spans[key["metric"], key["fold"]]
        metric_trials = trials[key["metric"]]
        if "labels" in messages.column_names:
            regions, labels = _align_by_day(messages, "labels", span.days, 1, np.nan)
            labels = labels[..., 0]
            group = _Group(
                regions,
                span.days,
                labels,
                Growth.start(labels, span.n_train_days, metric_trials, keep_nodes),
            )
        else:
            group = _Group.from_bytes(messages["state"].drop_null()[0].as_py())
            if group.growth.growing:
                candidates_by_block = messages.sort_by("sender")["offer"].to_pylist()
                group.growth.advance(
                    Splits.best_of(
                        [pickle.loads(candidates) for candidates in candidates_by_block]
                    )
                )

        block = _assemble_block(sources, span)
        while n_blocks == 1 and group.growth.growing:
            group.growth.advance(group.growth.search(block))
        candidates = (
            pickle.dumps(tuple(group.growth.search(block)))
            if group.growth.growing
            else None
        )
        return pa.Table.from_pylist(
            [
                key
                | {
                    "growing": bool(candidates),
                    "state": group.to_bytes(),
                    "offer": candidates,
                }
            ],
            schema,
        )

    return process_tile


def _align_by_day(
    series: pa.Table, column: str, days: np.ndarray, width: int, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted region IDs and a ``(region, day, width)`` array of ``column`` values aligned to ``days``."""
    series = series.sort_by("region_id")
    dates = series["days"].combine_chunks()
    aligned = np.full((len(series), len(days), width), fill_value)
    row_idx = dates.value_parent_indices().to_numpy()
    dates = dates.flatten().to_numpy(zero_copy_only=False)
    values = series[column].combine_chunks().flatten().to_numpy().reshape(-1, width)
    in_range = dates <= days[-1]
    aligned[row_idx[in_range], np.searchsorted(days, dates[in_range])] = values[
        in_range
    ]
    return series["region_id"].to_numpy(), aligned


def _compute_shapley_values(models: pa.Array) -> pa.Array:
    def explain_predictions(model: dict) -> list[dict]:
        ensemble = ensemble_of(model)
        x = np.array([day["features"] for day in model["days"]])
        base_value, attributions = ensemble.shapley(x)
        pairs = zip(ensemble.predict(x), attributions)
        return [
            {
                "base_value": base_value,
                "predicted": predicted,
                "of": list(shapley_values),
            }
            for predicted, shapley_values in pairs
        ]

    return pa.array([explain_predictions(model.as_py()) for model in models])
