"""Build an approximate k-nearest-neighbour graph by inner product, using NN-descent (Dong, Moses and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each node starts with a random candidate set (``circle``). Each
round joins the candidate sets to their members' vectors, scores the pairs within each set, and keeps every node's top
matches. A node's next candidate set consists of itself, those neighbours, and its top reverse neighbours.

Candidate sets are bounded in size, so the cost is linear in the number of nodes, even around high-degree hubs. Nodes
are range-partitioned into blocks, and consecutive candidate sets are grouped into one requester (``asker``). A vector
is shuffled once to each requester that needs it, and the requester returns only proposals that improve on a node's
current neighbours. Records with the same source and destination are packed into one binary payload (``parcel``),
because one row per vector and requester would cost far more than computing the inner products.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm.arrays import (
    to_binary_column,
    byte_lengths,
    flatten_bytes,
    mix64,
    is_run_start,
    to_padded_matrix,
    find_runs,
    iter_bounded_slices,
    rebatch_to_tables,
    ragged_indices,
)
from tremorlake.llm.frames import LOOP_SETTINGS, IterationCheckpointer, materialize
from tremorlake.operators.ordering import with_row_number
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions, parallelism
from tremorlake.workspace import session_settings

N_NEIGHBOURS = 32
MAX_ROUNDS = 12
# Convergence threshold: stop after a round that replaces at most this fraction of all neighbours.
SETTLED = 0.1
COMPONENTS_PER_BLOCK = 40 * 2**20
LEAST_BLOCK = 256
# Maximum block size, since a node's slot (its offset within the block) is stored in two bytes.
MOST_BLOCK = 2**16

_PAIRS_AT_ONCE = 2**19
_HELD_PROPOSALS = 2**20
_NODE_BITS = 40
_LINK = np.dtype([("slot", "<u2"), ("node", "<i8"), ("score", "<f8")])


class Links(NamedTuple):
    """Scored edges from a task-local ``row`` index to a global ``node`` ID."""

    row: np.ndarray
    node: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, row_idx: np.ndarray) -> "Links":
        """Build edges from a table's ``nodes`` and ``scores`` lists, using ``row_idx`` as each row's source index."""
        nodes, scores = (table[name].combine_chunks() for name in ("nodes", "scores"))
        return cls(
            row_idx.repeat(nodes.value_lengths()),
            nodes.flatten().to_numpy(),
            scores.flatten().to_numpy(),
        )

    @classmethod
    def of_parcels(cls, payloads: pa.ChunkedArray) -> "Links":
        """Deserialize edges from one block's payloads. Their row indices are slots in that block."""
        links = binary_to_array(payloads, _LINK)
        return cls(
            links["slot"].astype(np.int64), links["node"].copy(), links["score"].copy()
        )

    @classmethod
    def united(cls, *links: "Links") -> "Links":
        """Concatenate several edge lists."""
        return cls(*map(np.concatenate, zip(*links)))

    @property
    def keys(self) -> np.ndarray:
        """Each edge's ``(row, node)`` pair, packed into one integer key."""
        return self.row << _NODE_BITS | self.node

    def take(self, selection: np.ndarray) -> "Links":
        """Select edges by index array or boolean mask."""
        return Links(*(values[selection] for values in self))

    def best(self, n: int) -> "Links":
        """Deduplicate edges and return the top ``n`` per row, sorted by row and descending score."""
        by_key = self.take(np.argsort(self.keys))
        starts = np.flatnonzero(is_run_start(by_key.keys))
        deduped = by_key.take(starts)._replace(
            score=np.maximum.reduceat(by_key.score, starts)
        )
        by_score = np.argsort(-deduped.score)
        ranked = by_score[
            np.sort(deduped.row[by_score] << 32 | np.arange(len(starts))) % 2**32
        ]
        return deduped.take(ranked[ragged_indices(find_runs(deduped.row)[1])[1] < n])

    def as_parcels(self, names: np.ndarray, block_size: int) -> dict:
        """Serialize sorted edges into one payload per block. ``names`` maps row indices to ascending node IDs."""
        source_ids = names[self.row]
        links = np.empty(len(self.row), _LINK)
        links["slot"], links["node"], links["score"] = (
            source_ids % block_size,
            self.node,
            self.score,
        )
        starts, _ = find_runs(source_ids // block_size)
        return {"node": source_ids[starts], "parcel": segments_to_binary(links, starts)}

    def listed(self, values: np.ndarray) -> pa.Array:
        """Group per-edge values into one list per row. The edges must be sorted by row."""
        return pa.ListArray.from_arrays(
            np.append(find_runs(self.row)[0], len(values)), values
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph with one row in ``nodes(node, vector)`` per distinct vector, numbered from 0.

    ``members(node, vec_id)`` maps nodes to input IDs, and ``links(node, circle)`` holds the adjacency lists.
    Each vector is serialized as ``width`` values of type ``dtype``.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    n_nodes: int
    width: int
    dtype: str
    block_size: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``(vec_id, vector)`` rows with a non-null ID and a nonzero vector whose components are all finite."""
    element_type = (
        "float" if vectors.select("vector").dtypes[0][1] == "array<float>" else "double"
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
    )
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    has_no_nulls = "size(array_compact(vector)) = size(vector)"
    return typed_vectors.where(
        f"vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf') AND {has_no_nulls}"
    )


def make_vector_serializer(width: int, dtype: str) -> Callable:
    """Return a function that serializes a vector column to binary, truncating or zero-padding to ``width``."""

    def pack(vectors: pa.Array) -> pa.Array:
        return matrix_to_binary(to_padded_matrix(vectors, width, dtype))

    return lambda vector: arrow_udf(pack, "binary")(F.slice(vector, 1, width))


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column, one value per row."""
    return to_binary_column(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix[:1].nbytes,
    )


def binary_to_matrix(column: pa.ChunkedArray, width: int, dtype: str) -> np.ndarray:
    """Deserialize a binary column written by ``matrix_to_binary``."""
    return np.frombuffer(flatten_bytes(column.combine_chunks())[0], dtype).reshape(
        -1, width
    )


def segments_to_binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Serialize an array to a binary column, one value per segment. ``first`` holds the segment start offsets."""
    return to_binary_column(
        values.view(np.uint8), np.append(first, len(values)) * values.itemsize
    )


def binary_to_array(
    payloads: Iterable[pa.Scalar], dtype: np.dtype | type | str
) -> np.ndarray:
    """Deserialize payloads written by ``segments_to_binary`` into a single array."""
    return np.frombuffer(b"".join(payload.as_buffer() for payload in payloads), dtype)


def iter_groups(table: pa.Table, key: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(value, rows)`` for each distinct value of the ``key`` column."""
    table = table.sort_by(key)
    values = table[key].to_numpy()
    return (
        (int(values[start]), table[start : start + size])
        for start, size in zip(*find_runs(values))
    )


def meet(
    work: Callable[..., Iterator[dict]], columns: str, block: str, *inputs: DataFrame
) -> DataFrame:
    """Cogroup ``inputs`` by the ``block`` expression in a single shuffle and apply ``work`` to each group.

    ``work`` receives one table per input and yields any number of dicts keyed by column name. ``columns`` is the output
    schema as a DDL string. Columns missing from a dict are filled with nulls.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))
    n_inputs = len(inputs)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = [
            [batch.filter(batch["side"].to_numpy() == side) for side in range(n_inputs)]
            for batch in batches
        ]
        for result in map(
            pa.table, work(*map(pa.Table.from_batches, zip(*split_batches)))
        ):
            yield from pa.concat_tables(
                [schema.empty_table(), result], promote_options="default"
            ).to_batches()

    tagged_inputs = (
        df.selectExpr("*", f"{block} AS block", f"{side} AS side")
        for side, df in enumerate(inputs)
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_inputs
    )
    # Spark converts a long run of null arrays to Arrow in quadratic time, but empty arrays in linear time.
    array_cols = [name for name, dtype in unioned.dtypes if dtype.startswith("array")]
    unioned = unioned.withColumns(
        {name: coalesce(name, array()) for name in array_cols}
    )
    partitioned = unioned.selectExpr(
        "*", f"int(block % {get_shuffle_partitions(unioned)}) AS task"
    ).repartitionById(get_shuffle_partitions(unioned), "task")
    return partitioned.groupBy("task", "block").applyInArrow(process_group, columns)


def build_graph(
    vectors: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    max_rounds: int = MAX_ROUNDS,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> NeighbourGraph:
    """Build the nearest-neighbour graph of ``vectors(vec_id, vector)``.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. Shorter vectors are zero-padded. Identical vectors are deduplicated into one node, and duplicate rows
    into one member. Empty input returns an empty graph. Each round is checkpointed to the shared directory.
    """
    valid_vectors = filter_valid_vectors(vectors)
    distinct_vectors = (
        valid_vectors.select("vector").distinct().withColumn("hash", xxhash64("vector"))
    )
    numbered = materialize(
        with_row_number(distinct_vectors, "node", ["hash", "vector"]).selectExpr(
            "node - 1 node", "vector"
        ),
        "nodes",
    )
    n_nodes, width = numbered.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    dtype = "float32" if valid_vectors.dtypes[1][1] == "array<float>" else "float64"
    nodes = materialize(
        numbered.select(
            "node", make_vector_serializer(width, dtype)("vector").alias("vector")
        ),
        "vectors",
    )
    members = materialize(
        join_lookup(valid_vectors, numbered, ["vector"], "inner")
        .select("node", "vec_id")
        .distinct(),
        "members",
    )

    max_block_size = min(
        max(components_per_block // (2 * n_neighbours * width), 1), MOST_BLOCK
    )
    n_cores = parallelism(valid_vectors)
    block_size = min(
        max(
            math.ceil(
                n_nodes / max(n_cores, get_shuffle_partitions(valid_vectors) // 2)
            ),
            LEAST_BLOCK,
        ),
        max_block_size,
    )
    # Each requester gets its own copy of the vectors it needs, so keep requesters as large as memory allows.
    n_requesters = n_cores * max(math.ceil(n_nodes / MOST_BLOCK / n_cores), 1)
    requester_size = math.ceil(n_nodes / n_requesters)
    if n_nodes * width > components_per_block:
        requester_size = min(requester_size, max_block_size)
    steps = _Descent(
        n_nodes, n_neighbours, width, dtype, block_size, max(requester_size, block_size)
    )
    return NeighbourGraph(
        nodes,
        members,
        _descend(nodes, steps, max_rounds),
        n_nodes,
        width,
        dtype,
        block_size,
    )


def _descend(nodes: DataFrame, steps: "_Descent", max_rounds: int) -> DataFrame:
    """Run NN-descent and return each node's final candidate set.

    In the iteration state, ``nodes`` and ``scores`` hold the current neighbours, and ``fresh`` flags new candidates.
    """
    payload_schema = "node bigint, parcel binary"
    block_expr = f"node DIV {steps.block_size}"
    neighbour_schema = "node bigint, nodes array<bigint>, scores array<double>, circle array<bigint>, n_new bigint"
    state_schema = f"{neighbour_schema}, fresh array<boolean>"
    checkpointer = IterationCheckpointer("descent")
    with session_settings(nodes.sparkSession, LOOP_SETTINGS):
        state = checkpointer.keep(
            nodes.select("node").mapInArrow(steps.start, state_schema)
        )
        for _ in range(max_rounds):
            requests = state.select("node", "circle").mapInArrow(
                steps.ask, f"{payload_schema}, asker bigint"
            )
            thresholds = state.selectExpr(
                "node", f"get(scores, {steps.n_neighbours - 1}) AS bar"
            )
            responses = meet(
                steps.lend,
                f"{payload_schema}, asker bigint",
                block_expr,
                nodes,
                thresholds,
                requests,
            )
            candidates = state.selectExpr(
                f"node DIV {steps.asker_size} AS asker", "circle", "fresh"
            )
            proposals, observation = (
                meet(steps.propose, payload_schema, "asker", candidates, responses),
                Observation(),
            )
            updates = meet(
                steps.choose,
                f"{neighbour_schema}, parcel binary",
                block_expr,
                state.drop("fresh"),
                proposals,
            )
            state = checkpointer.keep(
                meet(steps.encircle, state_schema, block_expr, updates).observe(
                    observation, F.sum("n_new")
                )
            )
            if (
                observation.get["sum(n_new)"] or 0
            ) <= SETTLED * steps.n_nodes * steps.n_neighbours:
                break
    return state.select("node", "circle")


@dataclass(frozen=True)
class _Descent:
    """The executor-side steps of an NN-descent round."""

    n_nodes: int
    n_neighbours: int
    width: int
    dtype: str
    block_size: int
    asker_size: int

    def start(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Initialize each node with no neighbours and a candidate set sampled by hashing."""
        max_candidates = 2 * self.n_neighbours
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            sampled = mix64(
                (node_ids[:, None] * max_candidates + np.arange(max_candidates)).astype(
                    np.uint64
                )
            ) % np.uint64(self.n_nodes)
            sampled[:, 0] = node_ids
            candidates = Links(
                np.arange(len(node_ids)).repeat(max_candidates),
                sampled.ravel().astype(np.int64),
                np.zeros(sampled.size),
            )
            candidates = candidates.best(max_candidates)
            empty_offsets = np.zeros(len(node_ids) + 1, np.int32)
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "nodes": pa.ListArray.from_arrays(
                        empty_offsets, candidates.node[:0]
                    ),
                    "scores": pa.ListArray.from_arrays(
                        empty_offsets, candidates.score[:0]
                    ),
                    "circle": candidates.listed(candidates.node),
                    "n_new": np.zeros_like(node_ids),
                    "fresh": candidates.listed(np.ones(len(candidates.node), bool)),
                }
            )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Request the vectors of each requester's candidates, as one payload of slots per target block."""
        for table in rebatch_to_tables(batches, self.block_size):
            candidates = table["circle"].combine_chunks()
            requester_ids = table["node"].to_numpy() // self.asker_size
            for start, size in zip(*find_runs(requester_ids)):
                node_ids = np.sort(
                    candidates[start : start + size].flatten().to_numpy()
                )
                node_ids = node_ids[is_run_start(node_ids)]
                block_starts, _ = find_runs(node_ids // self.block_size)
                slots = (node_ids % self.block_size).astype(np.uint16)
                requester = np.full(len(block_starts), requester_ids[start])
                yield pa.record_batch(
                    {
                        "node": node_ids[block_starts],
                        "parcel": segments_to_binary(slots, block_starts),
                        "asker": requester,
                    }
                )

    def lend(
        self, block: pa.Table, bars: pa.Table, requests: pa.Table
    ) -> Iterator[dict]:
        """Yield one payload per requester with the vectors it requested from this block.

        Each vector carries its node's score threshold from ``bars``, which is the score of its worst neighbour.
        """
        block, records = block.sort_by("node"), np.empty(len(block), self._loan)
        vectors = binary_to_matrix(block["vector"], self.width, self.dtype)
        # Scale vectors by powers of two, which is lossless and keeps their inner products within float32 range.
        exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
        records["vector"], records["size"] = np.ldexp(
            vectors, -exponents[:, None]
        ), np.ldexp(1.0, exponents)
        records["node"], records["bar"] = (
            block["node"].to_numpy(),
            bars.sort_by("node")["bar"].to_numpy() / records["size"],
        )
        for requester, group in iter_groups(requests, "asker"):
            slots = np.flatnonzero(
                np.bincount(binary_to_array(group["parcel"], np.uint16))
            )
            yield {
                "node": block["node"][:1],
                "parcel": segments_to_binary(records.take(slots), [0]),
                "asker": [requester],
            }

    def propose(self, block: pa.Table, responses: pa.Table) -> Iterator[dict]:
        """Run the local join within each candidate set.

        An edge is proposed if at least one endpoint is a new candidate and it outscores its source's worst neighbour.
        """
        records = binary_to_array(
            (responses["parcel"][i] for i in responses["node"].to_numpy().argsort()),
            self._loan,
        )
        node_ids = records["node"].copy()
        max_candidates = 2 * self.n_neighbours
        candidates = block["circle"].combine_chunks()
        record_idx = np.searchsorted(
            node_ids, to_padded_matrix(candidates, max_candidates, np.int64)
        )
        is_padding = (
            np.arange(max_candidates) >= candidates.value_lengths().to_numpy()[:, None]
        )
        is_new = to_padded_matrix(
            block["fresh"].combine_chunks().cast(pa.list_(pa.int8())),
            max_candidates,
            bool,
        )

        proposals, chunk_size = [], max(_PAIRS_AT_ONCE // max_candidates**2, 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(record_idx), chunk_size)
        ):
            chunk_record_idx = record_idx[chunk]
            chunk_records = records.take(chunk_record_idx)
            scores = (
                chunk_records["vector"]
                @ chunk_records["vector"].transpose(0, 2, 1).copy()
            )
            scales = chunk_records["size"].copy()
            scores[:, np.arange(max_candidates), np.arange(max_candidates)] = np.nan
            scores = scores * np.where(is_padding[chunk], np.nan, scales)[:, None]
            thresholds = np.where(is_padding[chunk], np.inf, chunk_records["bar"])
            if (needs_neighbours := np.isnan(thresholds)).any():
                # A node with too few neighbours would accept every edge, so propose only its best per candidate set.
                thresholds[needs_neighbours] = np.nextafter(
                    np.fmax.reduce(scores, axis=2), -np.inf
                )[needs_neighbours]
            pair_idx = np.flatnonzero(scores > thresholds[..., None])
            src_idx = pair_idx // max_candidates
            dst_idx = pair_idx - (src_idx - src_idx // max_candidates) * max_candidates
            links = Links(
                chunk_record_idx.take(src_idx),
                chunk_records["node"].take(dst_idx),
                scores.take(pair_idx) * scales.take(src_idx),
            )
            proposals.append(
                links.take(is_new[chunk].take(src_idx) | is_new[chunk].take(dst_idx))
            )
            if (
                chunk.stop >= len(record_idx)
                or sum(len(links.row) for links in proposals) > _HELD_PROPOSALS
            ):
                yield Links.united(*proposals).best(self.n_neighbours).as_parcels(
                    node_ids, self.block_size
                )
                proposals = []

    def choose(self, block: pa.Table, proposals: pa.Table) -> Iterator[dict]:
        """Merge proposals into each node's top neighbours and count how many are new.

        Also yield payload rows, with a null ``n_new``, that send each selected node its top reverse neighbours from
        this block.
        """
        block = block.sort_by("node")
        old_links = self._links(block)
        new_links = self._best(old_links, proposals, self.n_neighbours)
        offsets = np.searchsorted(new_links.row, np.arange(len(block) + 1))
        yield {
            "node": block["node"],
            "nodes": pa.ListArray.from_arrays(offsets, new_links.node),
            "scores": pa.ListArray.from_arrays(offsets, new_links.score),
            "circle": block["circle"],
            "n_new": np.bincount(
                new_links.row[~is_in(new_links.keys, old_links.keys)],
                minlength=len(block),
            ),
        }
        node_ids, row_idx = np.unique(new_links.node, return_inverse=True)
        reverse_links = Links(
            row_idx, block["node"].to_numpy()[new_links.row], new_links.score
        ).best(self.n_neighbours - 1)
        yield reverse_links.as_parcels(node_ids, self.block_size)

    def encircle(self, updates: pa.Table) -> Iterator[dict]:
        """Build each node's next candidate set from the node itself, its neighbours and its top reverse neighbours."""
        block = updates.filter(updates["n_new"].is_valid()).sort_by("node")
        row_idx = np.arange(len(block))
        old_candidates = block["circle"].combine_chunks()
        self_loops = Links(
            row_idx, block["node"].to_numpy(), np.full(len(row_idx), np.inf)
        )
        reverse_links = self._best(
            self_loops.take(row_idx[:0]),
            updates.filter(updates["n_new"].is_null()),
            self.n_neighbours - 1,
        )
        candidates = Links.united(self_loops, self._links(block), reverse_links).best(
            2 * self.n_neighbours
        )
        old_links = Links(
            row_idx.repeat(old_candidates.value_lengths()),
            old_candidates.flatten().to_numpy(),
            None,
        )
        yield {
            **{name: block[name] for name in ("node", "nodes", "scores", "n_new")},
            "circle": candidates.listed(candidates.node),
            "fresh": candidates.listed(~is_in(candidates.keys, old_links.keys)),
        }

    @property
    def _loan(self) -> np.dtype:
        return np.dtype(
            [
                ("node", "<i8"),
                ("size", "<f8"),
                ("bar", "<f8"),
                ("vector", "<f4", (self.width,)),
            ]
        )

    @staticmethod
    def _best(links: Links, incoming: pa.Table, n: int) -> Links:
        """Merge incoming payloads into ``links`` in deterministic, bounded batches, keeping the top ``n`` per row."""
        payloads = incoming["parcel"].sort()
        for chunk in iter_bounded_slices(
            byte_lengths(payloads), _HELD_PROPOSALS * _LINK.itemsize
        ):
            links = Links.united(links, Links.of_parcels(payloads[chunk])).best(n)
        return links

    def _links(self, table: pa.Table) -> Links:
        return Links.of(table, table["node"].to_numpy() % self.block_size)


def is_in(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of which ``keys`` appear in ``lookup_keys``. Keys must be non-negative."""
    lookup_keys = np.sort(lookup_keys)
    return np.append(lookup_keys, -1)[np.searchsorted(lookup_keys, keys)] == keys
