"""Approximate maximum inner product search (MIPS) using greedy beam search over a neighbour graph.

Each query keeps a *beam* of its best nodes so far. Each hop joins the best unexpanded nodes to their adjacency lists,
scores the neighbours in the tasks that hold their vectors, and merges the better ones into the beam. A query converges
once its whole beam is expanded. All queries advance in lockstep, and neither the graph nor the queries need to fit on
one machine. Node blocks and query groups (``party``) have bounded sizes. A group's visits to a block share one row.

The required beam width depends on the data, so a bounded sample of queries is also scored against every node, and the
beam width is doubled until that sample reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from tremorlake.llm.arrays import (
    sizes_to_offsets,
    byte_lengths,
    is_run_start,
    to_padded_matrix,
    find_runs,
    rebatch_to_tables,
)
from tremorlake.llm.frames import LOOP_SETTINGS, IterationCheckpointer, materialize
from tremorlake.llm.neighbour_graph import (
    MOST_BLOCK,
    NeighbourGraph,
    make_vector_serializer,
    binary_to_matrix,
    meet,
    segments_to_binary,
    iter_groups,
    binary_to_array,
    filter_valid_vectors,
)
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions, parallelism
from tremorlake.workspace import session_settings

BEAM = 256
TARGET_RECALL = 0.93
SAMPLED_QUERIES = 256
# Initial and maximum number of nodes a query expands per hop. The count doubles with each hop.
FIRST_OPENED, MOST_OPENED = 16, 256
# Limits on the queries per task, which handles one block. With few blocks each visit costs more, so the limit is lower.
VISITS_PER_TASK = 20_000
QUERIES_PER_BLOCK = 2048

_COMPONENTS_PER_BLOCK = 2**21
_QUERIES_PER_PARTY = 256
_BEAM_ENTRIES_PER_PARTY = 2**20
_ENTRY = np.dtype([("node", "<i8"), ("score", "<f8"), ("opened", "?")])
_BLOCKS = "target bigint, n_nodes bigint, vectors binary, circles binary"
_SCORED = "query bigint, nodes array<bigint>, scores array<double>"
# ``sizes[i]`` is the number of ``slots`` (node offsets within the block) visited by ``queries[i]``.
_VISITS = "target bigint, party bigint, queries binary, sizes binary, slots binary"
_BEAMS = "query bigint, party bigint, vector binary, bar double, entries binary, frontier array<bigint>"


@dataclass(frozen=True)
class SearchResult:
    """Search output: ``neighbours(query_id, rank, vec_id, score)``, the final ``beam`` width and the sample ``recall``."""

    neighbours: DataFrame
    beam: int
    recall: float


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = BEAM,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLED_QUERIES,
) -> SearchResult:
    """Find up to ``k`` top-scoring graph members for each of ``queries(vec_id, vector)``, excluding its own id.

    Scores are double-precision inner products of the original vectors. Ranks start at 1, and ties go to the smaller id.
    Queries that would be invalid as graph nodes return no rows, as does an empty graph. Rows that share an id are
    treated as one query, and each member gets its maximum score across those rows.
    """
    valid_queries = (
        filter_valid_vectors(queries).filter(lit(graph.n_nodes > 0)).distinct()
    )
    serialized = valid_queries.withColumn(
        "vector", make_vector_serializer(graph.width, "float64")("vector")
    )
    keyed_queries = materialize(
        serialized.withColumn("query", monotonically_increasing_id()), "queries"
    )
    sample = (
        keyed_queries.orderBy(xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    )
    thresholds = _compute_exact_thresholds(graph, sample, k + 1)
    n_queries = keyed_queries.count()
    steps = _Hop.over(graph)
    blocks = materialize(
        meet(
            steps.pack,
            _BLOCKS,
            f"node DIV {steps.block_size}",
            graph.nodes,
            graph.links,
        ),
        "blocks",
    )
    beam, results = max(beam, k + 1), None
    while True:
        results = _run_beam_search(
            steps, blocks, keyed_queries, n_queries, beam, results
        )
        recall = _compute_recall(results, thresholds, min(k + 1, graph.n_nodes))
        if recall >= target_recall or beam >= graph.n_nodes:
            return SearchResult(
                _rank_members(
                    graph, results.join(keyed_queries.drop("vector"), "query"), k
                ),
                beam,
                recall,
            )
        beam *= 2


def _run_beam_search(
    steps: "_Hop",
    blocks: DataFrame,
    queries: DataFrame,
    n_queries: int,
    beam: int,
    prev_results: DataFrame | None,
) -> DataFrame:
    """Return each query's final beam as ``nodes`` sorted by descending ``scores``.

    The search is seeded with a contiguous range of nodes chosen by hash, plus any ``prev_results`` from a narrower beam.
    """
    group_size = min(_BEAM_ENTRIES_PER_PARTY / beam, _QUERIES_PER_PARTY)
    n_nodes = max(steps.n_nodes, 1)
    n_groups = max(
        math.ceil(n_queries / group_size),
        min(get_shuffle_partitions(queries), n_queries // 16),
        1,
    )
    queries_per_task = min(VISITS_PER_TASK, QUERIES_PER_BLOCK * steps.n_blocks)
    checkpointer = IterationCheckpointer("beams")

    def score_candidates(
        beams: DataFrame, n_active: int, follow_links: bool
    ) -> DataFrame:
        n_replicas = min(max(math.ceil(n_active / queries_per_task), 1), n_groups)
        replicas = blocks.selectExpr(
            "*", f"explode(sequence(0L, {n_replicas - 1})) AS party"
        )
        replica_key = f"party % {n_replicas} * {steps.n_blocks} + target"
        visits = beams.select("query", "party", "frontier").mapInArrow(
            steps.route, _VISITS
        )
        if follow_links:
            visits = meet(
                steps.follow, _VISITS, replica_key, replicas.drop("vectors"), visits
            )
        all_blocks_expr = f"explode(sequence(0L, {steps.n_blocks - 1})) AS target"
        block_queries = beams.selectExpr(
            "query", "party", "vector", "bar", all_blocks_expr
        )
        return meet(
            steps.score,
            f"{_VISITS}, scores binary",
            replica_key,
            replicas.drop("circles"),
            block_queries,
            visits,
        )

    entry_node_expr = f"(pmod(xxhash64(vec_id), {n_nodes}) + n) % {n_nodes}"
    frontier_expr = f"concat(nodes, transform(sequence(1, {min(beam, n_nodes)}), n -> {entry_node_expr})) AS frontier"
    seeds = (
        queries.join(prev_results, "query")
        if prev_results
        else queries.selectExpr("*", "array() AS nodes")
    )
    seeds = seeds.selectExpr(
        "*", f"pmod(xxhash64(query), {n_groups}) AS party"
    ).repartition(get_shuffle_partitions(queries), "party")
    beams = seeds.sortWithinPartitions("party").selectExpr(
        "query",
        "party",
        "vector",
        "double(NULL) AS bar",
        "X'' AS entries",
        frontier_expr,
    )
    n_active, n_hops, results = n_queries, 0, []
    with session_settings(queries.sparkSession, LOOP_SETTINGS):
        while True:
            advance, observation = (
                partial(steps.advance, beam, min(FIRST_OPENED << n_hops, MOST_OPENED)),
                Observation(),
            )
            beams = meet(
                advance,
                _BEAMS,
                "party",
                beams.drop("frontier"),
                score_candidates(beams, n_active, n_hops > 0),
            )
            beams = checkpointer.keep(
                beams.observe(
                    observation, expr("count_if(size(frontier) > 0) AS n_queries")
                )
            )
            n_prev_active, n_active, n_hops = (
                n_active,
                observation.get["n_queries"],
                n_hops + 1,
            )
            if n_active < n_prev_active or not n_active:
                converged = beams.filter("size(frontier) = 0").select(
                    "query", "entries"
                )
                results.append(
                    materialize(converged.mapInArrow(_unpack_beams, _SCORED), "found")
                )
            if not n_active:
                return reduce(DataFrame.union, results)
            beams = beams.filter("size(frontier) > 0")


@dataclass(frozen=True)
class _Hop:
    """Executor-side steps of one beam search hop."""

    n_nodes: int
    width: int
    dtype: str
    block_size: int

    @classmethod
    def over(cls, graph: NeighbourGraph) -> "_Hop":
        """Use only as many blocks as memory and parallelism require, since query vectors are sent to every block."""
        max_block_size = min(max(_COMPONENTS_PER_BLOCK // graph.width, 1), MOST_BLOCK)
        n_cores = parallelism(graph.nodes)
        n_blocks = n_cores * max(math.ceil(graph.n_nodes / max_block_size / n_cores), 1)
        block_size = min(
            max(math.ceil(graph.n_nodes / n_blocks), graph.block_size), max_block_size
        )
        return cls(graph.n_nodes, graph.width, graph.dtype, block_size)

    @property
    def n_blocks(self) -> int:
        return max(math.ceil(self.n_nodes / self.block_size), 1)

    def pack(self, nodes: pa.Table, links: pa.Table) -> Iterator[dict]:
        """Pack a block's vector and adjacency matrices into one row, padding short lists with their first neighbour."""
        nodes = nodes.sort_by("node")
        adjacency = links.sort_by("node")["circle"].combine_chunks()
        degrees = adjacency.value_lengths().to_numpy()
        neighbours = to_padded_matrix(
            adjacency, degrees.max(), np.min_scalar_type(self.n_nodes)
        )
        yield {
            "target": [nodes["node"][0].as_py() // self.block_size],
            "n_nodes": [len(nodes)],
            "vectors": [
                binary_to_matrix(nodes["vector"], self.width, self.dtype).tobytes()
            ],
            "circles": [
                np.where(
                    np.arange(degrees.max()) < degrees[:, None],
                    neighbours,
                    neighbours[:, :1],
                ).tobytes()
            ],
        }

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield visits that route each query to the blocks holding its frontier nodes."""
        for group_id, group in (
            pair for batch in batches for pair in iter_groups(pa.table(batch), "party")
        ):
            frontier = group["frontier"].combine_chunks()
            query_idx = np.arange(len(group)).repeat(frontier.value_lengths())
            yield pa.record_batch(
                self._visits(
                    group_id,
                    group["query"].to_numpy(),
                    query_idx,
                    frontier.flatten().to_numpy(),
                )
            )

    def follow(self, block: pa.Table, visits: pa.Table) -> Iterator[dict]:
        """Expand a block's visited nodes into visits to their neighbours."""
        adjacency = binary_to_array(
            block["circles"], np.min_scalar_type(self.n_nodes)
        ).reshape(block["n_nodes"][0].as_py(), -1)
        for group_id, group in iter_groups(visits, "party"):
            query_ids, query_idx, slots = _decode_visits(group)
            yield self._visits(
                group_id, query_ids, query_idx[:, None], adjacency.take(slots, 0)
            )

    def score(
        self, block: pa.Table, block_queries: pa.Table, visits: pa.Table
    ) -> Iterator[dict]:
        """Score a block's visited nodes and yield those above their query's threshold as visits with ``scores``."""
        vectors = binary_to_array(block["vectors"], self.dtype).reshape(-1, self.width)
        block_queries = block_queries.sort_by("query")
        all_query_ids = block_queries["query"].to_numpy()
        thresholds = block_queries["bar"].to_numpy()
        query_vectors = binary_to_matrix(block_queries["vector"], self.width, "float64")
        for group_id, group in iter_groups(visits, "party"):
            query_ids, query_idx, slots = _decode_visits(group)
            positions, (starts, sizes), scores = (
                np.searchsorted(all_query_ids, query_ids),
                find_runs(query_idx),
                np.empty(len(slots)),
            )
            for query_vector, segment in zip(
                query_vectors[positions],
                map(slice, starts.tolist(), (starts + sizes).tolist()),
            ):
                np.einsum(
                    "ij,j->i",
                    vectors.take(slots[segment], 0).astype(float, copy=False),
                    query_vector,
                    out=scores[segment],
                )
            candidate_idx = np.flatnonzero(
                ~(scores <= thresholds[positions].repeat(sizes))
            )
            yield {
                "target": block["target"],
                "party": [group_id],
                "queries": [query_ids.tobytes()],
                "sizes": [
                    np.diff(np.searchsorted(candidate_idx, sizes_to_offsets(sizes)))
                    .astype(np.int32)
                    .tobytes()
                ],
                "slots": [slots[candidate_idx].tobytes()],
                "scores": [scores[candidate_idx].tobytes()],
            }

    def advance(
        self, beam: int, frontier_size: int, beams: pa.Table, candidates: pa.Table
    ) -> Iterator[dict]:
        """Merge candidates into each beam and select its top ``frontier_size`` unexpanded nodes as the next frontier."""
        beams = beams.sort_by("query")
        query_idx = np.searchsorted(
            beams["query"].to_numpy(), binary_to_array(candidates["queries"], np.int64)
        )
        query_idx = query_idx.astype(np.min_scalar_type(len(beams))).repeat(
            binary_to_array(candidates["sizes"], np.int32)
        )
        block_ids = (
            candidates["target"]
            .to_numpy()
            .repeat(byte_lengths(candidates["slots"]) // 2)
        )
        candidate_entries = np.zeros(len(query_idx), _ENTRY)
        candidate_entries["node"] = block_ids * self.block_size + binary_to_array(
            candidates["slots"], np.uint16
        )
        candidate_entries["score"] = binary_to_array(candidates["scores"], float)
        ends = np.bincount(query_idx, minlength=len(beams)).cumsum()
        updated_beams = []
        frontiers = []
        for existing, incoming in zip(
            beams["entries"],
            np.split(candidate_entries.take(query_idx.argsort(kind="stable")), ends),
        ):
            entries = np.concatenate([binary_to_array([existing], _ENTRY), incoming])
            # Deduplicate by node, preferring the existing entry because it records whether the node was expanded.
            node_ids, positions = np.divmod(
                np.sort(entries["node"] * len(entries) + np.arange(len(entries))),
                len(entries),
            )
            positions = positions[is_run_start(node_ids)]
            entries = entries.take(
                positions[np.argsort(-entries["score"][positions])[:beam]]
            )
            frontier_idx = np.flatnonzero(~entries["opened"])[:frontier_size]
            entries["opened"][frontier_idx] = True
            updated_beams.append(entries)
            frontiers.append(entries["node"][frontier_idx])
        yield {name: beams[name] for name in ("query", "party", "vector")} | {
            "bar": np.array(
                [
                    entries["score"][-1] if len(entries) == beam else np.nan
                    for entries in updated_beams
                ]
            ),
            "entries": [entries.tobytes() for entries in updated_beams],
            "frontier": pa.array(frontiers, pa.list_(pa.int64())),
        }

    def _visits(
        self, party: int, names: np.ndarray, query_idx: np.ndarray, node: np.ndarray
    ) -> dict:
        """Encode visits from the query ids ``names[query_idx]`` to ``node`` as one row per target block."""
        key_dtype = np.min_scalar_type(self.n_blocks * len(names) * MOST_BLOCK)
        query_idx = query_idx.astype(key_dtype, copy=False)
        node = node.astype(key_dtype, copy=False)
        block_ids = node // self.block_size
        visit_keys, slots = _deduplicate_pairs(
            block_ids * len(names) + query_idx, node - block_ids * self.block_size
        )
        visit_starts, sizes = find_runs(visit_keys)
        block_ids, query_idx = np.divmod(
            visit_keys[visit_starts].astype(np.int64), len(names)
        )
        block_starts, _ = find_runs(block_ids)
        return {
            "target": block_ids[block_starts],
            "party": np.full(len(block_starts), party),
            "queries": segments_to_binary(names[query_idx], block_starts),
            "sizes": segments_to_binary(sizes.astype(np.int32), block_starts),
            "slots": segments_to_binary(slots, visit_starts[block_starts]),
        }


def _deduplicate_pairs(
    keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(key, slot)`` pairs. The dtype of ``keys`` must have two spare bytes for the slot."""
    packed = np.sort(keys * MOST_BLOCK + slots, axis=None)
    packed = packed.compress(is_run_start(packed))
    return packed // MOST_BLOCK, packed.astype(np.uint16)


def _decode_visits(visits: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block's visits into unique query ids and sorted, distinct ``(query index, slot)`` pairs."""
    query_ids, query_idx = np.unique(
        binary_to_array(visits["queries"], np.int64), return_inverse=True
    )
    query_idx = query_idx.astype(
        np.min_scalar_type(len(query_ids) * MOST_BLOCK)
    ).repeat(binary_to_array(visits["sizes"], np.int32))
    return query_ids, *_deduplicate_pairs(
        query_idx, binary_to_array(visits["slots"], np.uint16)
    )


def _unpack_beams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize beam ``entries`` into ``nodes`` and ``scores`` lists."""
    for batch in batches:
        entries = binary_to_array(batch["entries"], _ENTRY)
        offsets = sizes_to_offsets(byte_lengths(batch["entries"])) // _ENTRY.itemsize
        nodes, scores = (
            pa.ListArray.from_arrays(offsets, entries[name].copy())
            for name in ("node", "score")
        )
        yield pa.record_batch(
            {"query": batch["query"], "nodes": nodes, "scores": scores}
        )


def _compute_exact_thresholds(
    graph: NeighbourGraph, sample: pa.Table, n: int
) -> dict[int, float]:
    """Compute each sampled query's ``n``-th best score by brute force. Each task emits only its local top ``n``."""
    width = graph.width
    dtype = graph.dtype
    query_ids = sample["query"].to_numpy()
    query_vectors = binary_to_matrix(sample["vector"], width, "float64")

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((len(query_ids), 0))
        for table in rebatch_to_tables(batches, 4096):
            top_scores = np.sort(
                np.hstack(
                    [
                        top_scores,
                        query_vectors
                        @ binary_to_matrix(table["vector"], width, dtype).T,
                    ]
                )
            )[:, -n:]
        yield pa.record_batch(
            {
                "query": query_ids.repeat(top_scores.shape[1]),
                "score": top_scores.ravel(),
            }
        )

    scores = graph.nodes.select("vector").mapInArrow(
        compute_top_scores, "query bigint, score double"
    )
    ranked = scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY query ORDER BY score DESC) AS rank"
    )
    return dict(ranked.filter(f"rank <= {n}").groupBy("query").min("score").collect())


def _compute_recall(results: DataFrame, bars: dict[int, float], n: int) -> float:
    """Return the fraction of sampled top-``n`` results that reach the exact thresholds in ``bars``, up to rounding."""
    sampled = (
        results.filter(col("query").isin(list(bars)))
        .select("query", F.slice("scores", 1, n))
        .collect()
    )
    hits = sum(
        score >= bars[query_id] - 1e-12 * abs(bars[query_id])
        for query_id, scores in sampled
        for score in scores
    )
    return hits / (n * len(bars)) if bars else 1.0


def _rank_members(graph: NeighbourGraph, results: DataFrame, k: int) -> DataFrame:
    """Map beam nodes to members and return the top ``k`` per query. At most ``k + 1`` duplicates of a vector matter."""
    ranked_members = graph.members.selectExpr(
        "*", "row_number() OVER (PARTITION BY node ORDER BY vec_id) AS copy"
    )
    top_nodes = (
        results.selectExpr(
            "vec_id AS query_id",
            f"get(scores, {k}) AS bar",
            "inline(arrays_zip(nodes, scores))",
        )
        .filter("bar IS NULL OR scores >= bar")
        .selectExpr("query_id", "nodes AS node", "scores AS score")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        join_lookup(
            top_nodes, ranked_members.filter(f"copy <= {k + 1}"), ["node"], "inner"
        )
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )
