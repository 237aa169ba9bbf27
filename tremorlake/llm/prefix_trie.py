"""Build a trie of shared conversation prefixes using vertical bitmaps (Ayres et al., 2002).

Conversations are encoded as sequences of turn digests, sorted by that encoding, and split into shards of bounded size.
Each shard maps every ``(position, turn)`` to a bitset of the conversations containing it. A depth-first traversal
intersects each node's bitset with the next position's postings to find its children, their popcounts and the
conversations that end at the node.

Because the input is sorted, a node can span shards only if it contains a shard's first or last conversation. Only these
*boundary* nodes are merged across shards. A hot prefix, such as one shared by a third of all conversations, is
therefore spread over many shards, each of which emits one row for it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm.arrays import byte_lengths, iter_bounded_slices
from tremorlake.llm.frames import materialize, materialize_and_count
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions, probe_join

CONVERSATIONS_PER_SHARD = 1024
TURNS_PER_SHARD = 2**16
DIGEST_BYTES = 16

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FIRST, _LAST = 1, 2
_SUM_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    *_SUM_COLUMNS,
    "n_words",
    "n_ends",
]
_SHARD_NODE_SCHEMA = ", ".join(
    f"{name} bigint" for name in [*_NODE_COLUMNS, "shard", "sides"]
)
_SHARD_NODE_SCHEMA += ", prefix binary, parent_prefix binary, ends array<bigint>"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and the minimum ``conv_id`` of its members.

    ``nodes`` also has ``parent_conv_id``, the counts of members (``n_convs``), children and members that end at the
    node (``n_ends``), and the last turn's ``n_words``. ``n_leaves`` and ``saved_tokens``, the number of words saved by
    processing each node only once, are aggregated over the node's subtree.

    ``ends`` lists the ``members`` that end at each node in ascending order, in bounded-size rows ordered by ``piece``.
    """

    nodes: DataFrame
    ends: DataFrame


def collect_turns(df: DataFrame, group_cols: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Aggregate ``df(conv_id, turn, role, text)`` into one row per conversation, with ``turns`` as ``(role, text)``.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role and
    text. Duplicate rows become duplicate turns. Like a document, a conversation must fit in a single task.
    """
    turn_expr = "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    turns_expr = f"transform(sort_array(collect_list({turn_expr})), said -> struct(said.role, said.text)) AS turns"
    return (
        df.select(*group_cols, "turn", "role", "text")
        .groupBy(*group_cols)
        .agg(F.expr(turns_expr))
    )


def build_prefix_trie(
    conversations: DataFrame, conversations_per_shard: int = CONVERSATIONS_PER_SHARD
) -> PrefixTrie:
    """Build the trie of ``conversations(conv_id, turns)``. The root is at depth 0 and has no text.

    A conversation with empty or null turns ends at the root, and a null turn, role or text is treated as empty. Rows
    with a null id are dropped, and duplicate rows count once per occurrence. Texts of any length are read once, to
    compute a 128-bit digest and a word count, and are never shuffled. An empty table yields no nodes, not even a root.
    """
    paths = materialize(_encode_paths(conversations), "paths")
    sorted_paths = paths.repartitionByRange(
        get_shuffle_partitions(paths), "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_NODE_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_turns = byte_lengths(batch["path"]) // DIGEST_BYTES
            for shard_slice in iter_bounded_slices(
                np.maximum(n_turns, TURNS_PER_SHARD // conversations_per_shard),
                TURNS_PER_SHARD,
            ):
                yield pa.RecordBatch.from_pylist(
                    [vars(node) for node in build_shard_nodes(batch[shard_slice])],
                    schema,
                )

    shard_nodes = materialize(
        sorted_paths.withColumn("row", monotonically_increasing_id()).mapInArrow(
            build_shards, _SHARD_NODE_SCHEMA
        ),
        "nodes",
    )
    boundary_nodes, n_boundary = materialize_and_count(
        _merge_boundary_nodes(shard_nodes.where("sides > 0").drop("ends")), "border"
    )

    def with_merged_id(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        """Where ``prefix_col`` refers to a boundary node, set ``id_col`` to its minimum member id across all shards."""
        min_ids = boundary_nodes.selectExpr(
            f"prefix AS {prefix_col}", f"conv_id AS {id_col}"
        )
        merged = join_lookup(
            df.where(f"{prefix_col} IS NOT NULL").drop(id_col),
            min_ids,
            [prefix_col],
            "inner",
            1,
            n_boundary,
        )
        return df.where(f"{prefix_col} IS NULL").unionByName(merged).drop(prefix_col)

    nodes = shard_nodes.where("sides = 0").select(*_NODE_COLUMNS, "parent_prefix")
    nodes = nodes.unionByName(boundary_nodes.drop("prefix"), allowMissingColumns=True)
    ends = shard_nodes.where("n_ends > 0").selectExpr(
        "conv_id", "depth", "shard AS piece", "ends AS members", "prefix"
    )
    nodes = with_merged_id(nodes, "parent_prefix", "parent_conv_id")
    ends = with_merged_id(ends, "prefix", "conv_id")
    return PrefixTrie(nodes, ends)


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to a subset of a trie's ``nodes``. Both are null for the root.

    The turn is read only from the node's lowest-id member, so a prefix is shuffled once however many conversations
    share it. If rows with the same id disagree on a turn, the minimum by role and text is used.
    """
    join_keys = ["conv_id", "depth"]
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id", "posexplode(turns) AS (position, said)"
    ).selectExpr(
        "conv_id",
        "position + 1L AS depth",
        "struct(coalesce(said.role, '') AS role, coalesce(said.text, '') AS text) AS said",
    )
    last_turns = (
        probe_join(nodes.select(*join_keys).distinct(), turns, join_keys, "inner")
        .groupBy(*join_keys)
        .agg(F.min("said").alias("said"))
    )
    return nodes.join(last_turns, join_keys, "left").select(
        *nodes.drop("role", "text").columns, "said.*"
    )


def _encode_paths(conversations: DataFrame) -> DataFrame:
    """Encode each conversation as ``path`` (concatenated turn digests) and ``words`` (word count per turn)."""
    role = "coalesce(said.role, '')"
    text = "coalesce(said.text, '')"
    digest = f"left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), {2 * DIGEST_BYTES})"
    valid_conversations = conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "coalesce(turns, array()) AS turns"
    )
    return valid_conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"unhex(array_join(transform(turns, said -> {digest}), '')) AS path",
        f"transform(turns, said -> regexp_count({text}, r'{_WORD_PATTERN}')) AS words",
    )


@dataclass
class _Node:
    """A shard-local trie node. A boundary node's aggregates exclude the node itself and its boundary descendants."""

    shard: int
    members: int
    parent: "_Node | None" = None
    depth: int = 0
    conv_id: int = 0
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    n_words: int = 0
    n_ends: int = 0
    sides: int = 0
    prefix: bytes | None = None
    parent_prefix: bytes | None = None
    ends: list[int] = field(default_factory=list)


def build_shard_nodes(shard: pa.RecordBatch) -> list[_Node]:
    """Build the nodes for a shard of sorted conversations. Bits are in id order, so the lowest is the minimum id."""
    id_order = np.argsort(shard["conv_id"].to_numpy(), kind="stable")
    ids, paths, word_counts = (
        shard[name].take(id_order).to_pylist() for name in ("conv_id", "path", "words")
    )
    first_row_bit = int(id_order.argmin())
    last_row_bit = int(id_order.argmax())
    turns = [
        [
            path[offset : offset + DIGEST_BYTES]
            for offset in range(0, len(path), DIGEST_BYTES)
        ]
        for path in paths
    ]
    postings = defaultdict(int)
    members_by_length = defaultdict(int)
    for bit, conv_turns in enumerate(turns):
        members_by_length[len(conv_turns)] |= 1 << bit
        for position_and_turn in enumerate(conv_turns):
            postings[position_and_turn] |= 1 << bit

    nodes = []
    stack = [_Node(shard["row"][0].as_py(), 2 ** len(ids) - 1)]
    while stack:
        nodes.append(node := stack.pop())
        min_member = _lowest_bit(node.members)
        terminal_members = node.members & members_by_length[node.depth]
        node.conv_id, node.n_convs, node.n_ends = (
            ids[min_member],
            node.members.bit_count(),
            terminal_members.bit_count(),
        )
        node.sides = (node.members >> first_row_bit & 1) * _FIRST + (
            node.members >> last_row_bit & 1
        ) * _LAST
        if node.parent:
            node.n_words = word_counts[min_member][node.depth - 1]
            node.parent_conv_id, node.parent_prefix = (
                node.parent.conv_id,
                node.parent.prefix,
            )
        if node.sides:
            hash_input = (
                node.parent_prefix + turns[min_member][node.depth - 1]
                if node.parent
                else b""
            )
            node.prefix = blake2b(hash_input, digest_size=DIGEST_BYTES).digest()
        remaining_members = node.members ^ terminal_members
        while remaining_members:
            child_members = (
                node.members
                & postings[
                    node.depth, turns[_lowest_bit(remaining_members)][node.depth]
                ]
            )
            stack.append(_Node(node.shard, child_members, node, node.depth + 1))
            remaining_members ^= child_members
        while terminal_members:
            node.ends.append(ids[_lowest_bit(terminal_members)])
            terminal_members &= terminal_members - 1

    for node in reversed(nodes):
        if not node.sides:
            node.n_leaves += node.n_children == 0
            node.saved_tokens += (node.n_convs - 1) * node.n_words
            node.parent.n_children += 1
            node.parent.n_leaves += node.n_leaves
            node.parent.saved_tokens += node.saved_tokens
    return nodes


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each boundary node into one row.

    A node's own contribution is counted in the first shard that contains it. A shard's boundary nodes form a shared
    path that branches towards its first and last conversations. Subtree totals are therefore running sums in
    descending depth order: over both branches for nodes on the shared path, otherwise over the node's own branch.
    """
    prefix_totals = partial_nodes.groupBy("prefix").agg(
        F.expr("min(shard) AS home"),
        F.expr("sum(n_convs) AS n_all"),
        F.expr("sum(n_ends) = sum(n_convs) AS is_leaf"),
    )

    def sum_over_subtree(expr: str, frame: str = "") -> str:
        shard_sum, branch_sum = (
            f"sum({expr}) OVER (PARTITION BY {keys} ORDER BY depth DESC {frame})"
            for keys in partition_keys
        )
        return f"coalesce(if(sides = {_FIRST + _LAST}, {shard_sum}, {branch_sum}), 0)"

    partition_keys = ("shard", "shard, sides")
    children_frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    sum_exprs = {
        "n_children": f"n_children + {sum_over_subtree('int(shard = home)', children_frame)}",
        "n_leaves": sum_over_subtree("n_leaves + int(shard = home AND is_leaf)"),
        "saved_tokens": sum_over_subtree(
            "saved_tokens + if(shard = home, (n_all - 1) * n_words, 0)"
        ),
    }
    return (
        join_lookup(partial_nodes, prefix_totals, ["prefix"], "inner")
        .withColumns({name: F.expr(expr) for name, expr in sum_exprs.items()})
        .groupBy("prefix", "parent_prefix", "depth", "n_words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ["n_convs", "n_ends", *_SUM_COLUMNS]),
        )
    )
