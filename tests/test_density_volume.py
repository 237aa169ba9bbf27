"""Tests that density clustering prunes redundant edges before computing connected components."""

import numpy as np

from tests.support import make_events_df, to_sorted_rows
from tremorlake.operators import components
from tremorlake.spatial import density


def test_uniform_grid_forms_one_cluster_with_fewer_edges_than_events(
    spark, monkeypatch
):
    grid_points = [
        (lon, lat) for lon in np.arange(20) / 70 for lat in np.arange(20) / 70
    ]
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return components.connected_components(edges)

    monkeypatch.setattr(density, "connected_components", connected_components_spy)
    clustered = density.density_clusters(
        make_events_df(spark, np.array(grid_points).tolist())
    )
    assert to_sorted_rows(clustered, "role", "cluster_id") == [
        ("core", "e00000")
    ] * len(grid_points)
    assert edge_counts[0] < len(grid_points)


def test_spanning_edges_preserve_components_of_two_cliques(spark):
    edges = (
        spark.range(0, 40_000, 1, 2)
        .selectExpr("id DIV 200 AS a", "id % 200 AS b")
        .filter("a % 2 = b % 2")
    )
    spanning_edges = components.reduce_to_spanning_links(edges, links_at_once=1000)
    assert spanning_edges.count() < 400
    assert to_sorted_rows(components.connected_components(spanning_edges)) == [
        (node, node % 2) for node in range(200)
    ]
    assert components.reduce_to_spanning_links(edges.filter("a < 0")).isEmpty()
