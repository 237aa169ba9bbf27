"""Exact maximum inner product search (MIPS) over integer vectors (Li, Chan, Yiu and Mamoulis, 2017).

Items are range-partitioned into blocks by descending norm. Every query searches the first block and uses its k-th best
score as a pruning threshold (``bar``). It is then routed only to blocks whose item norms are large enough to reach that
threshold. Blocks with no queries are not read again.

Within a block, items are also scanned by descending norm, and a query terminates early once the norms are too small.
Until then, inner products are accumulated in stages in the items' SVD basis, which concentrates most of the product in
the leading terms. A pair is pruned once the Cauchy-Schwarz bound on the remaining terms rules it out. Only the remaining
pairs are scored, using integer arithmetic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.arrays import to_padded_matrix, find_runs, ragged_indices
from tremorlake.llm.frames import materialize
from tremorlake.operators.skew import get_shuffle_partitions, parallelism
from tremorlake.sources.tables import create_local_table

COMPONENTS_PER_BLOCK = 2**20

_QUERIES_AT_ONCE = 256
_MOST_ITEMS_AT_ONCE = 1024
_N_STAGES = 4
_TIERS_PER_DOUBLING = 4
# Bounds are relaxed by this fraction of the product of the norms, which far exceeds any rounding error.
_SLACK = 1e-9
_LARGEST = 2**63 - 1
_WIDTH = "greatest(max(size(vector)), 1)"
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null, non-finite or overflows a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < 2.0**63, lit(False)))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components. Items with the query's own id are excluded. Ties go to
    the smaller id, and duplicate rows count once. Shorter vectors are zero-padded, and scores are clamped to the range
    of a long. Rows with a null id, vector or component are ignored.
    If either input is empty, so is the result. The SVD is computed on a hash-based sample of one block's worth of
    items and affects only how early pairs are pruned.
    """
    queries, items = materialize(
        _filter_valid_vectors(queries).distinct(), "queries"
    ), materialize(_filter_valid_vectors(items), "items")
    (n_queries, n_items), widths = zip(
        *(df.selectExpr("count(*)", _WIDTH).first() for df in (queries, items))
    )
    block_size = max(components_per_block // max(*widths, k), 1)
    sample = (
        items.orderBy(xxhash64("vec_id"))
        .limit(block_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    rotation = items.sparkSession.sparkContext.broadcast(
        compute_svd_rotation(to_padded_matrix(sample, max(widths), float))
    )
    n_blocks = max(math.ceil(n_items / block_size), parallelism(items))
    items_by_norm = items.repartitionByRange(n_blocks, desc("length"), "vec_id")
    items = materialize(
        items_by_norm.withColumn("block", spark_partition_id()), "blocks"
    )

    def search_tiers(
        queries_with_threshold: DataFrame,
        tiers: Sequence[_Tier],
        query_counts: Sequence[int],
    ) -> DataFrame:
        tiles = _tiles(
            queries_with_threshold,
            items,
            tiers,
            [math.ceil(n / block_size) for n in query_counts],
        )
        tiles = tiles.repartition(
            get_shuffle_partitions(items), "block", "piece"
        ).groupBy("block", "piece")
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, rotation.value, k), _FOUND
        )

    tiers = _build_tiers(items)
    candidates = search_tiers(
        queries.withColumn("bar", lit(-math.inf)), tiers[:1], [n_queries]
    )
    if remaining_tiers := tiers[1:]:
        candidates = materialize(candidates, "first-block")
        thresholds = (
            _rank_top_k(candidates, k)
            .filter(f"rank = {k} AND score > {-_LARGEST}")
            .selectExpr("query_id AS vec_id", "score")
        )
        queries_with_threshold = queries.join(thresholds, "vec_id", "left").withColumn(
            "bar", expr("coalesce(score, double('-inf'))")
        )
        queries_with_threshold = materialize(
            queries_with_threshold.drop("score"), "bars"
        )
        query_counts = queries_with_threshold.select(
            *(
                count_if(_can_reach_threshold(lit(tier.longest)))
                for tier in remaining_tiers
            )
        ).first()
        candidates = candidates.union(
            search_tiers(queries_with_threshold, remaining_tiers, query_counts)
        )
    return _rank_top_k(candidates, k)


def compute_svd_rotation(vectors: np.ndarray) -> np.ndarray:
    """Return an orthogonal matrix whose columns are the right singular vectors, by descending singular value."""
    return np.linalg.svd(vectors.T @ vectors, hermitian=True).U


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "explode(array(cast(vector AS array<bigint>))) AS vector",
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).withColumn("length", norm)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class _Tier(NamedTuple):
    """A range of consecutive blocks that are searched or pruned together, with their maximum item norm."""

    first_block: int
    last_block: int
    longest: float


def _tier_index(block: str) -> Column:
    return expr(f"int({_TIERS_PER_DOUBLING} * log2({block} + 1))").alias("tier")


def _build_tiers(items: DataFrame) -> list[_Tier]:
    """Group blocks into at most 125 geometrically growing tiers. A query searches at most 20% more than necessary."""
    tier_stats = items.groupBy(_tier_index("block")).agg(
        F.min("block"), F.max("block"), F.max("length")
    )
    return sorted(_Tier(*stats) for _, *stats in tier_stats.collect())


def _can_reach_threshold(max_norm: Column) -> Column:
    return col("length") * max_norm * (1 + _SLACK) >= col("bar")


def _tiles(
    queries: DataFrame,
    items: DataFrame,
    tiers: Sequence[_Tier],
    n_pieces: Sequence[int],
) -> DataFrame:
    """Build each tile's rows: a ``block`` of items and a hash bucket (``piece``) of queries whose results it may improve."""
    active_tiers = [(*tier, n) for tier, n in zip(tiers, n_pieces) if n]
    tier_lookup = create_local_table(
        items.sparkSession,
        active_tiers,
        "first_block int, last_block int, longest double, n_pieces bigint",
    )
    tier_lookup = broadcast(tier_lookup.select("*", _tier_index("first_block")))
    candidate_tiers = array(
        *(
            when(
                _can_reach_threshold(lit(tier.longest)),
                _tier_index(str(tier.first_block)),
            )
            for tier in tiers
        )
    )
    query_rows = queries.withColumn(
        "tier", explode(candidate_tiers.cast("array<int>"))
    ).join(tier_lookup, "tier")
    query_rows = query_rows.selectExpr(
        *(
            "vec_id",
            "vector",
            "bar",
            "explode(sequence(first_block, last_block)) AS block",
        ),
        "pmod(xxhash64(vec_id), n_pieces) AS piece",
    )
    block_filter = (
        col("block").between(active_tiers[0][0], active_tiers[-1][1])
        if active_tiers
        else lit(False)
    )
    item_rows = (
        items.filter(block_filter)
        .select("*", _tier_index("block"))
        .join(tier_lookup, "tier")
    )
    return query_rows.union(
        item_rows.selectExpr(
            "vec_id", "vector", "NULL", "block", "explode(sequence(0L, n_pieces - 1))"
        )
    )


@dataclass(frozen=True)
class _Vectors:
    """A batch of vectors. ``rests[:, s]`` is the norm of the ``rotated`` components from stage ``s`` onward."""

    ids: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, rotation: np.ndarray, stage_offsets: np.ndarray
    ) -> "_Vectors":
        rotated = rows[:, :-1].astype(float) @ rotation
        residual_norms = np.column_stack(
            [np.linalg.norm(rotated[:, start:], axis=1) for start in stage_offsets]
        )
        return cls(rows[:, -1], rows[:, :-1], rotated, residual_norms)

    def __getitem__(self, index: slice | np.ndarray) -> "_Vectors":
        return _Vectors(
            self.ids[index], self.exact[index], self.rotated[index], self.rests[index]
        )


def _search_tile(tile: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    """Return the top pairs that reach their query's threshold. Rows with a non-null ``bar`` are the queries."""
    is_query = tile["bar"].is_valid().to_numpy()
    width = len(rotation)
    rows = np.column_stack(
        [
            to_padded_matrix(tile["vector"].combine_chunks(), width, np.int64),
            tile["vec_id"].to_numpy(),
        ]
    )
    (queries, unique_idx), items = np.unique(
        rows[is_query], axis=0, return_index=True
    ), np.unique(rows[~is_query], axis=0)

    # Among duplicate vectors only the smallest ids can rank. Keep k + 1, since one may be the query itself.
    items = items[ragged_indices(find_runs(*items[:, :width].T)[1])[1] <= k]
    thresholds = tile["bar"].to_numpy()[is_query][unique_idx]
    stage_offsets = np.arange(_N_STAGES + 1) * width // _N_STAGES
    queries = _Vectors.of(queries, rotation, stage_offsets)
    items = _Vectors.of(items, rotation, stage_offsets)
    items = items[np.argsort(-items.rests[:, 0])]
    results = [np.zeros((3, 0), np.int64)]
    for batch in (
        slice(start, start + _QUERIES_AT_ONCE)
        for start in range(0, len(thresholds), _QUERIES_AT_ONCE)
    ):
        results.append(
            _scan(queries[batch], thresholds[batch], items, stage_offsets, k)
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _scan(
    queries: _Vectors,
    bar: np.ndarray,
    items: _Vectors,
    stage_offsets: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top pairs' query ids, item ids and scores. Item batches start small to raise the thresholds early."""
    top_pairs = np.zeros((3, 0), np.int64)
    start, batch_size = 0, k + 1
    while start < len(items.ids):
        active_idx = np.flatnonzero(
            queries.rests[:, 0] * items.rests[start, 0] * (1 + _SLACK) >= bar
        )
        if not active_idx.size:
            break
        batch = items[start : start + batch_size]
        query_idx, item_idx = _prune_candidates(
            queries[active_idx], batch, bar[active_idx], stage_offsets
        )
        query_idx = active_idx[query_idx]
        top_pairs = np.hstack(
            [
                top_pairs,
                [
                    query_idx,
                    batch.ids[item_idx],
                    _scores(queries, query_idx, batch, item_idx),
                ],
            ]
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], -top_pairs[2], top_pairs[0]))
        ]
        rank = ragged_indices(find_runs(top_pairs[0])[1])[1]
        query_idx, _, kth_scores = top_pairs[
            :, (rank == k - 1) & (top_pairs[2] > -_LARGEST)
        ]
        top_pairs, bar[query_idx] = top_pairs[:, rank < k], np.maximum(
            bar[query_idx], kth_scores
        )
        start = start + batch_size
        batch_size = min(2 * batch_size, _MOST_ITEMS_AT_ONCE)
    return np.array([queries.ids[top_pairs[0]], top_pairs[1], top_pairs[2]])


def _prune_candidates(
    queries: _Vectors, items: _Vectors, bar: np.ndarray, stage_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return index pairs that may reach their query's threshold. Each stage drops queries and items with no such pair."""
    query_idx = np.arange(len(queries.ids))
    item_idx = np.arange(len(items.ids))
    margin = _SLACK * np.outer(queries.rests[:, 0], items.rests[:, 0]) - bar[:, None]
    for stage in range(1, len(stage_offsets)):
        dims = slice(stage_offsets[stage - 1], stage_offsets[stage])
        margin += queries.rotated[query_idx, dims] @ items.rotated[item_idx, dims].T
        is_candidate = (
            margin
            + np.outer(queries.rests[query_idx, stage], items.rests[item_idx, stage])
            >= 0
        )
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        query_idx = query_idx[rows]
        item_idx = item_idx[columns]
        margin = margin[rows][:, columns]
    rows, columns = np.nonzero(
        (margin >= 0) & (queries.ids[query_idx, None] != items.ids[item_idx])
    )
    return query_idx[rows], item_idx[columns]


def _scores(
    queries: _Vectors, query: np.ndarray, items: _Vectors, item: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact inner product, falling back to Python integers where int64 could overflow."""
    scores = np.zeros(len(query), np.int64)
    for query_components, item_components in zip(queries.exact.T, items.exact.T):
        scores += query_components[query] * item_components[item]
    for pair_idx in np.flatnonzero(
        queries.rests[query, 0] * items.rests[item, 0] > _LARGEST / 2
    ):
        product = queries.exact[query[pair_idx]].astype(object) @ items.exact[
            item[pair_idx]
        ].astype(object)
        scores[pair_idx] = max(min(product, _LARGEST), -_LARGEST)
    return scores
