"""Test the vertical-bitmap trie against brute-force prefix enumeration. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.corpus import normalize_rows
from tremorlake.llm.prefix_trie import collect_turns, build_prefix_trie
from tremorlake.sources.tables import create_local_table

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_ends",
]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("path", "words", "said", "row", "depth", "shard")
        }
    )


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark,
            rows,
            "conv_id bigint, turns array<struct<role: string, text: string>>",
        )
    )


def assert_trie(trie, rows):
    members = defaultdict(list)
    ends = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in rows:
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaf_counts = {}
    saved_tokens = {}
    expected_nodes = []
    for prefix, conv_ids in sorted(members.items(), key=lambda node: -len(node[0])):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaf_counts[prefix] = sum(leaf_counts[child] for child in children[prefix]) or 1
        saved_tokens[prefix] = (
            sum(saved_tokens[child] for child in children[prefix])
            + (len(conv_ids) - 1) * n_words
        )
        parent_id = min(members[prefix[:-1]]) if prefix else None
        stats = (
            len(children[prefix]),
            leaf_counts[prefix],
            saved_tokens[prefix],
            len(ends.get(prefix, [])),
        )
        expected_nodes.append(
            (min(conv_ids), len(prefix), parent_id, len(conv_ids), *stats)
        )
        children[prefix[:-1]].add(prefix)
    assert normalize_rows(trie.nodes.select(COLUMNS)) == normalize_rows(expected_nodes)

    actual_ends = defaultdict(list)
    for piece in sorted(trie.ends.collect(), key=lambda row: row.piece):
        actual_ends[piece.conv_id, piece.depth] += piece.members
    assert actual_ends == {
        (min(members[prefix]), len(prefix)): sorted(conv_ids)
        for prefix, conv_ids in ends.items()
    }


def generate_branching_conversations(n_conversations):
    rng = random.Random(n_conversations)
    turns = [
        ("user", "one"),
        ("user", "two\twords"),
        ("assistant", "one"),
        ("use", "rone"),
    ]
    ids = rng.sample(range(-50, 5000), n_conversations)
    return [
        (conv_id, rng.choices(turns, [8, 3, 1, 1], k=rng.randint(0, 6)))
        for conv_id in ids
    ]


@pytest.mark.parametrize("conversations_per_shard", [1, 16, 1024])
def test_nodes_and_end_lists_match_brute_force(spark, conversations_per_shard):
    rows = generate_branching_conversations(600)
    assert_trie(
        build_prefix_trie(make_conversations_df(spark, rows), conversations_per_shard),
        rows,
    )


def test_duplicate_conversations_are_split_across_shards(spark, as_if_vast):
    rows = generate_branching_conversations(200) + [
        (conv_id, [("user", "one"), ("user", "again")]) for conv_id in range(6000, 6400)
    ]
    trie = build_prefix_trie(make_conversations_df(spark, rows), 8)
    assert_trie(trie, rows)
    assert trie.ends.agg(F.max(size("members"))).first()[0] == 8


def test_handles_edge_case_conversations(spark):
    many_turns = [("user", f"turn {i}") for i in range(1500)]
    long_turn = [("user", "é x \r\n" * 100_000)]
    rows = [
        (1, many_turns),
        (2, many_turns[:1200]),
        (3, long_turn),
        (4, long_turn),
        (4, long_turn),
        (5, []),
        (6, [("", "")]),
    ]
    rows_with_nulls = [(7, None), (8, [None]), (9, [(None, None)]), (None, long_turn)]
    assert_trie(
        build_prefix_trie(make_conversations_df(spark, rows + rows_with_nulls)),
        [*rows, (7, []), (8, [("", "")]), (9, [("", "")])],
    )
    assert_trie(build_prefix_trie(make_conversations_df(spark, [])), [])


def test_turns_sort_nulls_first_and_break_ties_by_role_and_text(spark):
    rows = [
        (1, 2, "b", "x"),
        (1, 2, "a", "z"),
        (1, 2, "a", None),
        (1, None, None, "first"),
        (1, 2, "b", "x"),
    ]
    turns_df = with_conflicting_columns(
        create_local_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )
    expected = [(1, [("", "first"), ("a", ""), ("a", "z"), ("b", "x"), ("b", "x")])]
    assert normalize_rows(collect_turns(turns_df)) == normalize_rows(expected)
