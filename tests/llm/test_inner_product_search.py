"""Test the pruned top-k inner product search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import normalize_rows
from tremorlake.llm import inner_product_search
from tremorlake.llm.inner_product_search import (
    quantize,
    compute_svd_rotation,
    top_inner_products,
)
from tremorlake.sources.tables import create_local_table


def make_vectors_df(spark, rows):
    return create_local_table(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).withColumn("score", lit("extra"))


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        products = {
            (sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        }
        ranked = sorted(
            (-max(min(product, 2**63 - 1), 1 - 2**63), vec_id)
            for product, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_skewed_vectors(n_rows):
    rng = np.random.default_rng(n_rows)
    return (
        rng.normal(size=(n_rows, 16))
        * 300
        * 0.7 ** np.arange(16)
        * rng.lognormal(size=(n_rows, 1))
    ).astype(int)


@pytest.mark.parametrize("components_per_block", [400, 2**20])
@pytest.mark.parametrize(
    "matrix",
    [generate_skewed_vectors(600), np.random.default_rng(1).integers(-1, 2, (600, 3))],
)
def test_results_equal_brute_force(spark, matrix, components_per_block):
    items = list(enumerate(matrix.tolist()))
    top_k_df = top_inner_products(
        make_vectors_df(spark, items[::10]),
        make_vectors_df(spark, items),
        10,
        components_per_block,
    )
    assert normalize_rows(top_k_df) == normalize_rows(
        brute_force_top_k(items[::10], items, 10)
    )


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    pair_counts = []
    original_scores = inner_product_search._scores
    monkeypatch.setattr(
        inner_product_search,
        "_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_scores(*args),
    )
    ids = np.arange(20_000)
    matrix = generate_skewed_vectors(len(ids))
    thresholds = pa.array(np.full(len(ids), -np.inf), mask=ids >= 100)
    tile = pa.table({"vec_id": ids, "vector": matrix.tolist(), "bar": thresholds})
    assert (
        len(
            inner_product_search._search_tile(
                tile, compute_svd_rotation(matrix.astype(float)), 10
            )
        )
        == 1000
    )
    assert sum(pair_counts) < 0.01 * 100 * len(ids)


def test_low_norm_items_are_pruned(spark, monkeypatch):
    tile_dfs = []
    original_tiles = inner_product_search._tiles
    monkeypatch.setattr(
        inner_product_search,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    items = list(enumerate(generate_skewed_vectors(2000).tolist()))
    top_k_df = top_inner_products(
        make_vectors_df(spark, items[::20]), make_vectors_df(spark, items), 10, 50 * 16
    )
    assert normalize_rows(top_k_df) == normalize_rows(
        brute_force_top_k(items[::20], items, 10)
    )
    n_blocks, n_query_block_pairs = (
        tile_dfs[0]
        .union(tile_dfs[1])
        .selectExpr("count(DISTINCT block)", "count(bar)")
        .first()
    )
    assert n_blocks < 40 / 2 and n_query_block_pairs < 100 * 40 / 5


def test_handles_edge_case_rows(spark):
    items = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [-2, 7, 1]),
        (5, [2**62, 2**62]),
        (6, [-(2**62), 2**62 - 1]),
        (3, [5]),
    ]
    vectors_df = make_vectors_df(
        spark, [*items, (None, [9, 9]), (8, None), (9, [1, None])]
    )
    assert normalize_rows(top_inner_products(vectors_df, vectors_df)) == normalize_rows(
        brute_force_top_k(items[:-1], items, 10)
    )
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (empty_df, empty_df),
    ]:
        assert top_inner_products(queries_df, candidates_df).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([float("nan")],),
        ([-float("inf")],),
        ([1e30],),
    ]
    quantized = (
        create_local_table(spark, rows, "v array<float>")
        .select(quantize(col("v"), 1024))
        .collect()
    )
    assert [vector for (vector,) in quantized] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]
