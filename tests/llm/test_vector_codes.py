"""Test product quantization over Hilbert-sorted blocks against a reference k-means implementation."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import normalize_rows
from tremorlake.llm.vector_codes import Blocks, compress_vectors, hilbert_keys
from tremorlake.sources.tables import create_local_table


def make_vectors_df(spark, rows):
    df = create_local_table(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("kept", "code", "error", "order", "n_rows", "x")
        }
    )


def reference_product_quantization(rows, n_subspaces, n_centroids, n_iterations):
    """Return the codebooks and each ``(vec_id, code, error)``, computed with arbitrary-precision Python integers."""
    sub_dim = -(-max(len(vector) for _, vector in rows) // n_subspaces)
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subspaces = [
        [
            (vector + [0] * sub_dim * n_subspaces)[i * sub_dim :][:sub_dim]
            for _, vector in rows
        ]
        for i in range(n_subspaces)
    ]
    codebooks = [subvectors[:n_centroids] for subvectors in subspaces]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), centroid_id)
            for centroid_id, centroid in enumerate(codebook)
        )

    for _, (subvectors, codebook) in product(
        range(n_iterations), zip(subspaces, codebooks)
    ):
        assignments = [
            find_nearest_centroid(subvector, codebook)[1] for subvector in subvectors
        ]
        for centroid_id in set(assignments):
            members = [
                subvector
                for subvector, assigned_id in zip(subvectors, assignments)
                if assigned_id == centroid_id
            ]
            codebook[centroid_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    matches_per_row = zip(
        *(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
            for subvectors, codebook in zip(subspaces, codebooks)
        )
    )
    encoded = (
        (
            bytes(n for _, n in matches),
            min(sum(distance for distance, _ in matches), 2**63 - 1),
        )
        for matches in matches_per_row
    )
    return codebooks, [
        (vec_id, *code_and_error) for (vec_id, _), code_and_error in zip(rows, encoded)
    ]


def generate_clustered_vectors(n_rows, n_dims):
    rng = np.random.default_rng(n_rows)
    return (
        rng.normal(0, 3000, (9, n_dims))[rng.integers(9, size=n_rows)]
        + rng.normal(0, 60, (n_rows, n_dims))
    ) // 1


@pytest.mark.parametrize(
    ("matrix", "components_per_segment"),
    [
        (generate_clustered_vectors(500, 12), 2**20),
        (
            np.vstack([generate_clustered_vectors(200, 12), np.full((150, 12), -128)]),
            12 * 37,
        ),
        (np.random.default_rng(2).integers(-1, 2, (300, 12)), 12 * 50),
    ],
    ids=["clusters", "many copies in many segments", "ties"],
)
def test_codes_match_reference_k_means(spark, matrix, components_per_segment):
    rows = list(enumerate(matrix.astype(int).tolist()))
    compressed = compress_vectors(
        make_vectors_df(spark, rows),
        4,
        7,
        3,
        components_per_segment=components_per_segment,
    )
    codebooks, codes = reference_product_quantization(rows, 4, 7, 3)
    assert compressed.codebooks == codebooks and normalize_rows(
        compressed.codes
    ) == normalize_rows(codes)
    for row in compressed.decoded().collect():
        assert np.square(matrix[row.vec_id] - row.vector).sum() == row.error


def test_handles_edge_case_vectors(spark):
    extreme_rows = [
        (5, [2**62, -(2**63), 3]),
        (6, [2**62 + 2, 2**63 - 1]),
        (9, [2**40, 1, -(2**62)]),
        (9, [2**40, 0, 2**62]),
    ]
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (3, [5]),
        (3, [4]),
        (None, [9, 9, 9]),
        (-4, [-2, 7, 1]),
        *extreme_rows,
    ]
    vectors_df = make_vectors_df(spark, [*rows, (7, None), (8, [1, None])])
    for n_centroids in (3, 16):
        compressed, (codebooks, codes) = compress_vectors(
            vectors_df, 2, n_centroids, 2
        ), reference_product_quantization(rows, 2, n_centroids, 2)
        assert compressed.codebooks == codebooks and normalize_rows(
            compressed.codes
        ) == normalize_rows(codes)


def test_empty_input_returns_empty_codebooks(spark):
    compressed = compress_vectors(make_vectors_df(spark, []), 2)
    assert compressed.codebooks == [[], []] and compressed.decoded().collect() == []


@pytest.mark.parametrize(("side", "n_axes"), [(16, 2), (8, 3), (4, 5)])
def test_consecutive_hilbert_cells_are_adjacent(side, n_axes):
    cells = np.array(list(product(range(side), repeat=n_axes)))
    assert set(
        np.abs(np.diff(cells[np.argsort(hilbert_keys(cells))], axis=0)).sum(axis=1)
    ) == {1}


def test_most_blocks_of_clustered_subvectors_have_one_candidate_centroid():
    subvectors = generate_clustered_vectors(20_000, 8).astype(np.int64)
    centroids = np.random.default_rng(20_000).normal(0, 3000, (9, 8)).astype(np.int64)
    assert np.mean(Blocks.of(subvectors).shortlists(centroids).sum(axis=1) == 1) > 0.95
