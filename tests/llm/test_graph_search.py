"""Test neighbour graph construction and beam search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import normalize_rows
from tremorlake.llm import graph_search, neighbour_graph
from tremorlake.llm.graph_search import search_graph
from tremorlake.llm.neighbour_graph import build_graph
from tremorlake.sources.tables import create_local_table

MATRIX = np.random.default_rng(3).normal(size=(3000, 10)) * np.random.default_rng(
    4
).uniform(0.8, 1.2, (3000, 1))
ITEMS = list(enumerate(MATRIX.tolist()))


def make_vectors_df(spark, rows):
    df = create_local_table(spark, rows, "vec_id bigint, vector array<double>")
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("node", "nodes", "score", "query", "block", "hash")
        }
    )


def brute_force_top_k(queries, items, k):
    ids = np.array([vec_id for vec_id, _ in items])
    matrix = np.array([vector for _, vector in items])
    for query_id, query in queries:
        scores = (matrix * query).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        )


def validate_and_compute_recall(actual, queries, items, k):
    """Assert that the returned rows have valid ranks and scores, then return recall@k against brute force."""
    actual, expected = sorted(actual.collect()), list(
        brute_force_top_k(queries, items, k)
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    query_vectors = dict(queries)
    item_vectors = dict(items)
    inner_products = [
        np.dot(query_vectors[row.query_id], item_vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(inner_products, rel=1e-13)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(make_vectors_df(spark, ITEMS), n_neighbours=12)


def test_nn_descent_finds_most_true_neighbours(graph):
    adjacency = dict(graph.links.collect())
    node_by_vec_id = {vec_id: node for node, vec_id in graph.members.collect()}
    assert len(adjacency) == len(ITEMS) and max(map(len, adjacency.values())) <= 24
    assert (
        np.mean(
            [
                node_by_vec_id[neighbour_id] in adjacency[node_by_vec_id[query_id]]
                for query_id, _, neighbour_id, _ in brute_force_top_k(ITEMS, ITEMS, 5)
            ]
        )
        > 0.9
    )


def test_beam_widens_until_unseen_queries_reach_target_recall(spark, graph):
    queries = list(
        enumerate(np.random.default_rng(5).normal(size=(60, 10)).tolist(), start=10_000)
    )
    result = search_graph(
        graph, make_vectors_df(spark, queries), 10, beam=11, target_recall=0.98
    )
    assert 11 < result.beam < 100 and result.recall >= 0.98
    assert validate_and_compute_recall(
        result.neighbours, queries, ITEMS, 10
    ) == pytest.approx(result.recall, abs=0.02)


def test_duplicate_vectors_share_one_node_and_skewed_blocks_are_split(
    spark, as_if_vast, monkeypatch
):
    monkeypatch.setattr(graph_search, "VISITS_PER_TASK", 10)
    items = ITEMS[:100] + [(vec_id, ITEMS[7][1]) for vec_id in range(100, 300)]
    graph = build_graph(
        make_vectors_df(spark, items), max_rounds=1, components_per_block=64 * 10 * 30
    )
    assert (graph.n_nodes, graph.block_size) == (100, 30)
    assert (
        validate_and_compute_recall(
            search_graph(graph, make_vectors_df(spark, items[::5]), 4).neighbours,
            items[::5],
            items,
            4,
        )
        == 1
    )


def test_vectors_and_visits_are_shuffled_in_batches_without_changing_results(
    spark, monkeypatch
):
    items = ITEMS[:400]
    original_meet = neighbour_graph.meet
    row_counts = []

    def build_and_search(**build_kwargs):
        graph = build_graph(
            make_vectors_df(spark, items), n_neighbours=8, max_rounds=2, **build_kwargs
        )
        result = search_graph(
            graph, make_vectors_df(spark, items[::10]), 4, beam=16, target_recall=0
        )
        return sorted(graph.links.collect()), sorted(result.neighbours.collect())

    def record_row_count(func, columns, block, *inputs):
        row_counts.append(inputs[-1].count())
        return original_meet(func, columns, block, *inputs)

    two_block_result = build_and_search()
    for module in (neighbour_graph, graph_search):
        monkeypatch.setattr(module, "meet", record_row_count)
    assert build_and_search(components_per_block=16 * 10 * 50) == two_block_result
    assert max(row_counts) < 2 * len(items)


def test_handles_edge_case_rows(spark):
    items = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -2.0]),
        (4, [2.0**400, 2.0**400]),
        (5, [2.0**-400, 0.0]),
    ]
    invalid_vectors = [
        [0.0, -0.0],
        [],
        None,
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *items,
            items[0],
            (6, [1.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 7),
        ],
    )
    items.append((6, [1.0, 0.0]))
    graph = build_graph(vectors_df)
    assert normalize_rows(search_graph(graph, vectors_df).neighbours) == normalize_rows(
        brute_force_top_k(items, items, 20)
    )
    assert search_graph(graph, make_vectors_df(spark, [])).neighbours.collect() == []


@pytest.mark.parametrize("items", [[], [(1, [2.0])]], ids=["no node", "one node"])
def test_handles_empty_and_single_node_graphs(spark, items):
    neighbours_df = search_graph(
        build_graph(make_vectors_df(spark, items)),
        make_vectors_df(spark, [(1, [1.0]), (2, [3.0, 9.0])]),
    ).neighbours
    assert normalize_rows(neighbours_df) == normalize_rows(
        [(2, 1, 1, 6.0)] if items else []
    )
