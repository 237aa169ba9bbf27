"""Training for the pooled learner: histogram-based gradient boosting, distributed and run for many folds at once.

Tree construction follows MLlib's ``GBTRegressor``, which caches several objects per sample and runs one job per level
of each model. Here, each sample is binned once, to one byte per feature, and stored in a block of bounded size.
A single pass over the blocks aggregates residuals by node and bin for the next level of every fold's tree. If every
fold fits in one block, no cross-task aggregation is needed and each block's task trains all levels locally.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from tremorlake.forecasting.folds import Fold, filter_training_samples
from tremorlake.forecasting.trees import BoostingParams, take_unchecked
from tremorlake.operators.skew import get_shuffle_partitions, parallelism
from tremorlake.workspace import materialize

SAMPLES_PER_BLOCK = 100_000
MIN_SAMPLES_PER_TASK = 200_000
MAX_SAMPLES_PER_TASK = 8_000_000
# Bin edges are quantiles of roughly this many samples, or of max_bins squared if that is larger.
SAMPLES_FOR_EDGES = 10_000
# Above this many tasks, partial histograms are merged in a shuffle before being collected to the driver.
MAX_COLLECTED_TASKS = 64

_BLOCK = pa.schema(
    {"fit": pa.int32(), "piece": pa.int32(), "bins": pa.binary(), "labels": pa.binary()}
)
_SUMS = pa.schema({"fit": pa.int32(), "sums": pa.binary()})


class Node(NamedTuple):
    """A tree node: the count, sum and sum of squares of its targets, plus its split unless it is a leaf.

    A split routes bins up to ``last_bin``, whose upper edge is ``threshold``, to ``left`` and the rest to ``left + 1``.
    """

    sums: list[float]
    left: int = -1
    feature: int = -1
    last_bin: int = -1
    threshold: float = math.inf
    gain: float = -1.0

    @property
    def mean(self) -> float:
        """The mean target, which is the node's prediction if it is a leaf."""
        return self.sums[1] / max(self.sums[0], 1)


def variance(sums: Sequence) -> np.ndarray:
    """Compute the population variance from a count, a sum and a sum of squares."""
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def tree_weight(tree_index: int, settings: BoostingParams) -> float:
    """Return a tree's weight. The first tree fits the labels with weight 1; later trees fit twice the residuals."""
    return settings.learning_rate / 2 if tree_index else 1.0


@dataclass
class _FitState:
    """Training state for one fold. ``opened`` lists the nodes of the last tree that are still to be split."""

    settings: BoostingParams
    n_train: int
    edges: list[np.ndarray]
    trees: list[list[Node]] = field(default_factory=lambda: [[Node([])]])
    opened: list[int] = field(default_factory=lambda: [0])
    depth: int = 0

    def binned(self, x: np.ndarray) -> np.ndarray:
        """Return the bin indices of ``x[feature, sample]``."""
        return np.array(
            [edges.searchsorted(values) for edges, values in zip(self.edges, x)],
            self._bin_type,
        )

    def histograms(self, piece: int, bins: pa.Buffer, labels: pa.Buffer) -> np.ndarray:
        """Compute the count, sum and sum of squares of a block's targets by open node, feature and bin."""
        bins, targets = np.frombuffer(bins, self._bin_type).reshape(
            len(self.edges), -1
        ), np.frombuffer(labels)
        *fitted_trees, tree = self.trees
        predicted = np.zeros(len(targets))
        n_bins = self.settings.max_bins
        for tree_index, nodes in enumerate(fitted_trees):
            values = np.array([node.mean for node in nodes]) * tree_weight(
                tree_index, self.settings
            )
            predicted += take_unchecked(values, _leaves(nodes, bins))
        targets = 2 * (targets - predicted) if fitted_trees else targets
        offsets = _leaves(tree, bins).astype(np.intp) * n_bins
        if self.settings.subsample < 1:
            draws = np.random.default_rng(
                [self.settings.seed, len(fitted_trees), piece]
            ).random(len(targets))
            bins, targets, offsets = (
                arr[..., draws < self.settings.subsample]
                for arr in (bins, targets, offsets)
            )
        # Pack each target and its square into a complex number to accumulate both in one pass.
        terms = np.empty(len(targets), complex)
        flat_indices = np.empty_like(offsets)
        terms.real, terms.imag = targets, targets * targets
        counts, totals = (
            np.zeros((len(bins), len(tree) * n_bins), dtype)
            for dtype in (float, complex)
        )
        for feature_bins, count, total in zip(bins, counts, totals):
            np.add.at(total, np.add(offsets, feature_bins, out=flat_indices), terms)
            count += np.bincount(flat_indices, minlength=len(count))
        sums = np.array([counts, totals.real, totals.imag]).reshape(
            3, len(bins), len(tree), n_bins
        )
        return sums.swapaxes(1, 2)[:, self.opened]

    def advance(self, sums: np.ndarray) -> None:
        """Split the open nodes using the merged histograms of all blocks, then start the next level or tree."""
        sums = sums.reshape(3, len(self.opened), len(self.edges), -1)
        tree = self.trees[-1]
        first_child = len(self.trees[-1])
        for i, node_id in enumerate(self.opened):
            self._split(tree, node_id, sums[:, i].cumsum(axis=2))
        self.depth += 1
        children = (
            range(first_child, len(tree))
            if self.depth < self.settings.max_depth
            else []
        )
        self.opened = [
            node_id
            for node_id in children
            if abs(variance(tree[node_id].sums)) >= np.finfo(float).eps
        ]
        if not self.opened and len(self.trees) < self.settings.n_estimators:
            self.trees.append([Node([])])
            self.opened, self.depth = [0], 0

    def _split(self, tree: list[Node], node_id: int, left: np.ndarray) -> None:
        """Apply a node's best split if its gain suffices. Ties go to the first feature, then the lowest threshold."""
        settings = self.settings
        right = left[..., -1:] - left
        n_edges = np.array([len(edges) for edges in self.edges])
        if not node_id:
            tree[0] = Node((left + right)[:, np.argmax(n_edges > 0), 0].tolist())
        size = max(tree[node_id].sums[0], 1)
        gains = (
            variance(tree[node_id].sums)
            - left[0] / size * variance(left)
            - right[0] / size * variance(right)
        )
        gains[np.minimum(left[0], right[0]) < max(settings.min_child_weight, 1)] = 0
        features = np.random.default_rng(
            [settings.seed, len(self.trees), node_id, 1]
        ).permutation(len(gains))
        gains[features[math.ceil(settings.colsample * len(gains)) :]] = 0
        feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
        # Gain is normalized by the node's sample count, so this matches gamma at the root and is less strict below it.
        gain = float(gains[feature, last_bin])
        min_gain = settings.gamma / (self.n_train * settings.subsample)
        if self.depth < settings.max_depth and gain > 0 and gain >= min_gain:
            threshold = float(self.edges[feature][last_bin])
            tree[node_id] = Node(
                tree[node_id].sums, len(tree), feature, last_bin, threshold, gain
            )
            tree += [
                Node(side[:, feature, last_bin].tolist()) for side in (left, right)
            ]

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.settings.max_bins - 1)


def fit_boosted_trees(
    samples: DataFrame, folds: Sequence[Fold], settings: Mapping[str, BoostingParams]
) -> list[list[list[Node]]]:
    """Fit each fold's trees on all of its training samples, using the ``settings`` for its metric."""
    if not folds:
        return []
    edges = _compute_bin_edges(
        samples, folds, [settings[fold.metric].max_bins for fold in folds]
    )
    fits = [
        _FitState(settings[fold.metric], fold.n_train, fold_edges)
        for fold, fold_edges in zip(folds, edges)
    ]
    blocks, n_partitions = _build_binned_blocks(samples, folds, fits)
    if max(fold.n_train for fold in folds) <= SAMPLES_PER_BLOCK:
        return _fit_single_block_trees(blocks, fits)
    while active_fits := {fit_id: fit for fit_id, fit in enumerate(fits) if fit.opened}:
        sums = _compute_partial_histograms(blocks, active_fits)
        if n_partitions > MAX_COLLECTED_TASKS:
            sums = _merge_partial_histograms(sums)
        totals = {}
        for fit_id, partial_sums in sorted(sums.collect()):
            totals[fit_id] = totals.get(fit_id, 0) + np.frombuffer(partial_sums)
        for fit_id, fit in active_fits.items():
            fit.advance(totals[fit_id])
    return [fit.trees for fit in fits]


def _leaves(tree: Sequence[Node], bins: np.ndarray) -> np.ndarray:
    """Return each sample's leaf index. Vectorized comparison of byte rows is far cheaper than a per-sample gather."""
    index_type = np.min_scalar_type(len(tree)).type

    def traverse(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.left < 0:
            return index_type(node_id)
        left = traverse(node.left)
        right = traverse(node.left + 1)
        goes_right = (bins[node.feature] > node.last_bin).view(np.uint8)
        if tree[node.left].left < 0 and tree[node.left + 1].left < 0:
            return goes_right + left
        # The unsigned subtraction may wrap around, but the addition wraps back to the correct index.
        leaf_ids = np.subtract(right, left)
        leaf_ids *= goes_right
        leaf_ids += left
        return leaf_ids

    return np.broadcast_to(traverse(0), bins.shape[1])


def _columns(table: pa.Table) -> np.ndarray:
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T
    )


def _quantile_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return equal-frequency bin edges: the midpoints between distinct values closest to each target quantile."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    n_bins = min(max_bins, len(values))
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    stride = target = len(values) / n_bins
    for i, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target) < abs(next_count - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices[: n_bins - 1]]


def _compute_bin_edges(
    samples: DataFrame, folds: Sequence[Fold], max_bins: Sequence[int]
) -> list[list[np.ndarray]]:
    """Compute candidate split thresholds per fold and feature. Large folds are downsampled by hash."""

    def compute_fold_edges(table: pa.Table) -> pa.Table:
        edges = [
            _quantile_edges(values, max_bins[table["fit"][0].as_py()]).tolist()
            for values in _columns(table)
        ]
        return pa.table(
            {
                "fit": table["fit"][:1],
                "edges": pa.array([edges], pa.list_(pa.list_(pa.float64()))),
            }
        )

    draw = expr(f"pmod(xxhash64(fecha, region_id), {2**40}) / {2**40}")
    fractions = [
        max(n_bins**2, SAMPLES_FOR_EDGES) / fold.n_train
        for fold, n_bins in zip(folds, max_bins)
    ]
    fit_ids = array(
        *(
            when(fold.trains_on() & (draw < fractions[i]), i)
            for i, fold in enumerate(folds)
        )
    )
    sampled = samples.select(explode(fit_ids).alias("fit"), "features").filter(
        "fit IS NOT NULL"
    )
    by_fit = sampled.repartitionById(len(folds), "fit").groupBy("fit")
    by_fit = dict(
        by_fit.applyInArrow(
            compute_fold_edges, "fit int, edges array<array<double>>"
        ).collect()
    )
    return [
        [np.array(feature_edges) for feature_edges in by_fit[fit_id]]
        for fit_id in range(len(folds))
    ]


def _build_binned_blocks(
    samples: DataFrame, folds: Sequence[Fold], fits: Sequence[_FitState]
) -> tuple[DataFrame, int]:
    """Return blocks of each fold's binned training samples, evenly partitioned, and the partition count.

    Block membership and row order depend only on the sample keys, which makes training deterministic.
    """
    sizes = [fold.n_train for fold in folds]
    n_cores = parallelism(samples)
    n_blocks = math.ceil(max(sizes) / SAMPLES_PER_BLOCK)
    n_waves = math.ceil(sum(sizes) / MAX_SAMPLES_PER_TASK / n_cores)
    n_partitions = min(math.ceil(sum(sizes) / MIN_SAMPLES_PER_TASK), n_waves * n_cores)

    def bin_samples(table: pa.Table) -> pa.Table:
        table = table.sort_by([("region_id", "ascending"), ("fecha", "ascending")])
        x = _columns(table)
        dates = table["fecha"].to_numpy()
        labels = table["label"].to_numpy()
        metric = table["metric"][0].as_py()
        piece = table["piece"][0].as_py()
        rows = []
        for fit_id, (fold, fit) in enumerate(zip(folds, fits)):
            if (
                fold.metric == metric
                and (train_mask := dates <= np.datetime64(fold.train_end)).any()
            ):
                arrays = {
                    "bins": fit.binned(x[:, train_mask]).tobytes(),
                    "labels": labels[train_mask].tobytes(),
                }
                rows.append({"fit": fit_id, "piece": piece, **arrays})
        return pa.Table.from_pylist(rows, _BLOCK)

    # Keep each fold's blocks contiguous so that a task emits histograms for only a few folds.
    offset, size = (
        lit([float(n) for n in counts])[col("fit")]
        for counts in (np.cumsum(sizes) - sizes, sizes)
    )
    partition_id = (
        (offset + size * (col("piece") + 0.5) / n_blocks) * (n_partitions / sum(sizes))
    ).cast("int")
    piece = f"int(pmod(xxhash64(region_id, fecha), {n_blocks})) AS piece"
    blocks = (
        filter_training_samples(samples, folds)
        .selectExpr(
            "metric", "region_id", "fecha", "features", "double(label) AS label", piece
        )
        .repartition(
            max(
                min(n_blocks * len(folds), get_shuffle_partitions(samples)),
                n_blocks // 4,
            ),
            "metric",
            "piece",
        )
        .groupBy("metric", "piece")
        .applyInArrow(bin_samples, "fit int, piece int, bins binary, labels binary")
    )
    return (
        materialize(
            blocks.repartitionById(n_partitions, partition_id).sortWithinPartitions(
                "fit", "piece"
            )
        ),
        n_partitions,
    )


def _fit_single_block_trees(
    blocks: DataFrame, fits: Sequence[_FitState]
) -> list[list[list[Node]]]:
    """Train each of ``fits`` within one task and return their trees. Each must have a single block."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_id, piece, bins, labels in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            fit = fits[fit_id.as_py()]
            while fit.opened:
                fit.advance(
                    fit.histograms(piece.as_py(), bins.as_buffer(), labels.as_buffer())
                )
            yield pa.record_batch(
                {"fit": [fit_id.as_py()], "trees": [json.dumps(fit.trees)]}
            )

    fitted = blocks.repartitionById(len(fits), "fit").mapInArrow(
        fit_partition, "fit bigint, trees string"
    )
    return [
        [[Node(*node) for node in tree] for tree in json.loads(trees)]
        for _, trees in sorted(fitted.collect())
    ]


def _compute_partial_histograms(
    blocks: DataFrame, fits: Mapping[int, _FitState]
) -> DataFrame:
    """Return ``(fit, sums)`` rows: each partition's histograms for the ``fits`` that have blocks in it."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for fit, piece, bins, labels in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            if (fit_id := fit.as_py()) in fits:
                block_sums = fits[fit_id].histograms(
                    piece.as_py(), bins.as_buffer(), labels.as_buffer()
                )
                totals[fit_id] = totals.get(fit_id, 0) + block_sums
        yield pa.record_batch(
            [list(totals), [sums.tobytes() for sums in totals.values()]], _SUMS
        )

    return blocks.mapInArrow(aggregate_partition, "fit int, sums binary")


def _merge_partial_histograms(sums: DataFrame) -> DataFrame:
    """Merge the partial histograms of any number of tasks into a few rows per fit."""

    def merge_group(table: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial_sums.as_buffer())
            for partial_sums in table.sort_by("task")["sums"]
        )
        return pa.table([table["fit"][:1], [total.tobytes()]], schema=_SUMS)

    bucketed = sums.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "*", "task % 8 AS bundle"
    )
    return bucketed.groupBy("fit", "bundle").applyInArrow(
        merge_group, "fit int, sums binary"
    )
