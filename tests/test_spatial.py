"""Tests that compare the spatial joins with brute-force results on edge-case coordinates."""

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    make_region_lines_df,
    brute_force_distances_km,
    make_events_df,
    timestamp_at_day,
    to_sorted_rows,
)
from tremorlake.operators import nearby, skew
from tremorlake.operators.regions import get_usable_lines
from tremorlake.sources.tables import create_local_table
from tremorlake.spatial.boxes import BoxGrid
from tremorlake.spatial.closest import assign_nearest_site
from tremorlake.spatial.density import density_clusters
from tremorlake.spatial.neighbours import PLANE, SPHERE, find_candidate_sites

INVALID_POSITIONS = [(None, None), (10.0, None), (181.0, 0.0), (0.0, -91.0)]


@pytest.fixture(scope="module")
def epicentres() -> np.ndarray:
    """Return uniform points, a dense cluster, duplicate points, and clusters at the antimeridian and the pole."""
    rng = np.random.default_rng(7)
    antimeridian_points = rng.normal([180, -40], 0.2, (300, 2))
    antimeridian_points[:, 0] = (antimeridian_points[:, 0] + 180) % 360 - 180
    point_groups = [
        rng.uniform([-180, -90], [180, 90], (2500, 2)),
        rng.normal([-31, 0], 0.08, (2500, 2)),
        np.tile([-31.0, 0.01], (600, 1)),
        antimeridian_points,
        rng.uniform([-180, 89.8], [180, 90], (200, 2)),
    ]
    return rng.permutation(np.concatenate(point_groups))


@pytest.fixture(scope="module")
def homes() -> np.ndarray:
    edge_cases = [
        [-31, 0.01],
        [-31.02, 0],
        [-31.45, 0],
        [-29, 1],
        [180, -40],
        [-179.99, -40.3],
        [133, 89.9],
        [0, -89.9],
    ]
    return np.concatenate(
        [edge_cases, np.random.default_rng(8).uniform([-180, -90], [180, 90], (25, 2))]
    )


def make_positions_df(spark, positions: np.ndarray):
    return create_local_table(
        spark,
        [(n, *position) for n, position in enumerate(positions.tolist())],
        "n long, lon double, lat double",
    )


@pytest.mark.parametrize("k", [1, 100])
def test_nearest_events_match_brute_force(spark, many_partitions, epicentres, homes, k):
    queries_df = nearby.with_query_coordinates(make_positions_df(spark, homes))
    result_df = nearby.nearest_events(
        queries_df, make_events_df(spark, [*epicentres.tolist(), *INVALID_POSITIONS]), k
    )
    distances = brute_force_distances_km(homes, epicentres)
    expected = []
    for home_idx, nearest_indices in enumerate(
        distances.argsort(axis=1, kind="stable")[:, :k].tolist()
    ):
        newest_first = sorted(nearest_indices, reverse=True)
        expected += [
            (
                home_idx,
                rank,
                f"e{event_idx:05d}",
                newest_first.index(event_idx) + 1,
                distances[home_idx, event_idx],
            )
            for rank, event_idx in enumerate(nearest_indices, start=1)
        ]
    columns = ["n", "nearness_rank", "event_id", "recency_rank", "distance_km"]
    assert_rows_equal(
        to_sorted_rows(
            result_df.join(queries_df, ["query_lon", "query_lat"]), *columns
        ),
        expected,
    )


def test_hot_run_is_distributed_across_partitions(spark, as_if_vast):
    clustered_points = np.random.default_rng(6).normal([10, 10], 0.01, (400, 2))
    sites_df = make_positions_df(spark, np.array([[10.0, 10.0]]))
    result_df = find_candidate_sites(
        nearby.with_query_coordinates(make_positions_df(spark, clustered_points)).drop(
            "n"
        ),
        sites_df,
        "n",
        1,
        SPHERE,
    )
    partition_ids = [
        partition_id
        for partition_id, _ in to_sorted_rows(
            result_df.selectExpr("spark_partition_id() AS task", "n")
        )
    ]
    assert len(partition_ids) == len(clustered_points)
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


@pytest.mark.parametrize(("title_length", "broadcast"), [(10, True), (10_000, False)])
def test_sites_are_broadcast_only_when_rows_are_narrow(
    spark, many_partitions, homes, monkeypatch, title_length, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    sites_df = make_positions_df(spark, homes).selectExpr(
        "*", f"repeat('x', {title_length}) AS title"
    )
    result_df = find_candidate_sites(
        nearby.with_query_coordinates(make_positions_df(spark, homes)).drop("n"),
        sites_df,
        "n",
        1,
        SPHERE,
    )
    assert (
        "SortMergeJoin" not in result_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_approximate_search_stays_within_error_bound_in_dense_cluster(
    spark, epicentres, homes
):
    queries_df = nearby.with_query_coordinates(make_positions_df(spark, homes))
    result_df = nearby.approximate_nearest_events(
        queries_df, make_events_df(spark, epicentres.tolist()), 5
    )
    rows = to_sorted_rows(
        result_df.join(queries_df, ["query_lon", "query_lat"]),
        "n",
        "nearness_rank",
        "distance_km",
    )
    exact_distances = np.sort(brute_force_distances_km(homes, epicentres), axis=1)[
        :, :5
    ]
    assert (
        np.array(rows)[:, 2].reshape(exact_distances.shape)
        <= 1.1 * exact_distances + 0.5
    ).all()


@pytest.mark.parametrize("n_events", [0, 3])
def test_returns_all_events_when_fewer_than_k(spark, homes, n_events):
    events_df = make_events_df(
        spark, [(float(n), 0.0) for n in range(n_events)] + INVALID_POSITIONS
    )
    assert nearby.nearest_events(
        nearby.with_query_coordinates(make_positions_df(spark, homes)), events_df
    ).count() == n_events * len(homes)


def test_nearest_to_position_searches_across_antimeridian(spark):
    result_df = nearby.nearest_to_position(
        make_events_df(spark, [(-179.9, 0.0), (179.0, 0.0), (170.0, 0.0)]),
        179.9,
        0,
        k=2,
    )
    assert to_sorted_rows(result_df, "event_id", "nearness_rank", "recency_rank") == [
        ("e00000", 1, 2),
        ("e00001", 2, 1),
    ]


def test_activity_within_radius_matches_brute_force(
    spark, many_partitions, epicentres, homes
):
    events_df = make_events_df(spark, [*epicentres.tolist(), *INVALID_POSITIONS])
    expected = []
    for home_idx, distances in enumerate(brute_force_distances_km(homes, epicentres)):
        nearby_indices = np.flatnonzero(distances <= 50)
        activity_stats = (
            (timestamp_at_day(int(nearby_indices.max()) / 24), distances.min())
            if len(nearby_indices)
            else (None, None)
        )
        expected.append((home_idx, len(nearby_indices), None, *activity_stats))
    assert_rows_equal(
        to_sorted_rows(
            nearby.with_nearby_activity(make_positions_df(spark, homes), events_df, 50)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [10, 10_000], ids=["shuffled", "broadcast"]
)
@pytest.mark.parametrize("geometry", [SPHERE, PLANE], ids=["sphere", "plane"])
def test_nearest_site_matches_brute_force(
    spark, epicentres, geometry, max_broadcast_rows
):
    points = epicentres[:1500]
    sites = epicentres[1400:4400]
    points_df = make_positions_df(spark, points).withColumnRenamed("n", "point")
    result_df = assign_nearest_site(
        points_df, make_positions_df(spark, sites), "n", geometry, max_broadcast_rows
    )
    distances = (
        brute_force_distances_km(points, sites)
        if geometry is SPHERE
        else np.linalg.norm(points[:, None] - sites, axis=2)
    )
    assert to_sorted_rows(result_df, "point", "n") == list(
        enumerate(distances.argmin(axis=1).tolist())
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_nearest_site_breaks_ties_by_lowest_id_with_or_without_broadcast(
    spark, max_broadcast_rows
):
    points = np.array(
        [(lon, lat) for lon in range(-170, 170, 17) for lat in range(-50, 50, 10)],
        float,
    )
    sites = np.vstack([points + [0.5, 0], points - [0.5, 0]])
    points_df = make_positions_df(spark, points).withColumnRenamed("n", "point")
    result_df = assign_nearest_site(
        points_df, make_positions_df(spark, sites), "n", SPHERE, max_broadcast_rows
    )
    assert to_sorted_rows(result_df, "point", "n") == [
        (n, n) for n in range(len(points))
    ]


def test_nearest_site_is_null_without_sites(spark, homes):
    result_df = assign_nearest_site(
        make_positions_df(spark, homes[:1]).drop("n"),
        make_positions_df(spark, homes[:0]),
        "n",
    )
    assert to_sorted_rows(result_df, "n") == [(None,)]


def brute_force_dbscan(
    positions: np.ndarray, radius_km: float, min_events: int
) -> list[tuple]:
    neighbours = brute_force_distances_km(positions, positions) <= radius_km
    is_core = neighbours.sum(axis=1) >= min_events
    labels = np.full(len(positions), -1)
    for start in np.flatnonzero(is_core):
        frontier = np.zeros(len(positions), dtype=bool)
        frontier[start] = labels[start] < 0
        while frontier.any():
            labels[frontier] = start
            frontier = neighbours[frontier & is_core].any(axis=0) & (labels < 0)
    return [
        (
            f"e{n:05d}",
            "core" if is_core[n] else "noise" if label < 0 else "border",
            None if label < 0 else f"e{label:05d}",
        )
        for n, label in enumerate(labels)
    ]


def test_density_clusters_match_brute_force(spark, epicentres):
    rng = np.random.default_rng(9)
    # Space dense clusters about one radius apart, so that individual event pairs determine which clusters merge.
    dense_clusters = [
        rng.normal([60 + 0.0525 * n, 0.01 * n], 0.0022, (25, 2)) for n in range(30)
    ]
    positions = np.concatenate(
        [epicentres[:3000], *dense_clusters, rng.normal([100, 50], 0.2, (600, 2))]
    )
    expected = brute_force_dbscan(positions, 5, 10)
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert 3 < len({row[2] for row in expected[3000:3750]}) < 28
    assert_rows_equal(
        to_sorted_rows(
            density_clusters(
                make_events_df(spark, [*positions.tolist(), *INVALID_POSITIONS])
            )
        ),
        expected,
    )


@pytest.fixture(scope="module")
def boxes() -> np.ndarray:
    """Return bounding boxes from point-sized to larger than the globe, including duplicates and swapped corners."""
    rng = np.random.default_rng(3)
    corners = rng.integers(-40, 40, (150, 2)).astype(float)
    random_boxes = np.hstack(
        [corners, corners + rng.choice([0, 0.001, 0.5, 2, 3, 8, 30], (150, 2))]
    )
    return np.concatenate(
        [
            random_boxes,
            random_boxes[:5],
            [[5, 5, 1, 1], [170, 80, 180, 90], [-500, -500, 500, 0]],
        ]
    )


@pytest.mark.parametrize(
    ("max_broadcast_rows", "broadcast"),
    [(0, {False}), (200, {False, True}), (10_000, {True})],
)
def test_first_box_matches_linear_search(
    spark, boxes, as_if_vast, monkeypatch, max_broadcast_rows, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    grid = BoxGrid.build(
        get_usable_lines(
            make_region_lines_df(spark, [(0, *box) for box in boxes.tolist()])
        )
    )
    assert set(grid.grids.values()) == broadcast
    random_points = np.random.default_rng(4).uniform(-60, 60, (500, 2))
    points = np.concatenate(
        [boxes[:-1, :2], boxes[:-1, 2:], random_points, np.tile(boxes[0, :2], (200, 1))]
    )
    inside = (
        (points[:, None] >= boxes[:, :2]) & (points[:, None] <= boxes[:, 2:])
    ).all(axis=2)
    expected = [int(row.argmax()) + 1 if row.any() else None for row in inside] + [
        None
    ] * len(INVALID_POSITIONS)
    actual = to_sorted_rows(
        grid.first_box(make_events_df(spark, [*points.tolist(), *INVALID_POSITIONS])),
        "event_id",
        "line_no",
    )
    assert [line_no for _, line_no in actual] == expected


@pytest.mark.parametrize("pairs_per_tile", [4, skew.ROWS_PER_SALT])
def test_touching_pairs_match_brute_force(spark, boxes, monkeypatch, pairs_per_tile):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", pairs_per_tile)
    unique_boxes = np.unique(boxes, axis=0)
    grid = BoxGrid.build(
        get_usable_lines(
            make_region_lines_df(spark, [(0, *box) for box in unique_boxes.tolist()])
        )
    )
    low = unique_boxes[:, :2]
    high = unique_boxes[:, 2:]
    intersects = (np.maximum(low[:, None], low) <= np.minimum(high[:, None], high)).all(
        axis=2
    )
    expected = (np.argwhere(np.triu(intersects, 1)) + 1).tolist()
    assert (
        sorted(sorted(pair) for pair in to_sorted_rows(grid.touching_pairs()))
        == expected
    )


def test_box_components_match_transitive_closure_of_intersections(spark, boxes):
    overlapping_boxes = np.random.default_rng(5).normal(
        [100, 50, 103, 52], 0.3, (60, 4)
    )
    unique_boxes = np.unique(np.concatenate([boxes[:150], overlapping_boxes]), axis=0)
    low = unique_boxes[:, :2]
    high = unique_boxes[:, 2:]
    reachable = (np.maximum(low[:, None], low) <= np.minimum(high[:, None], high)).all(
        axis=2
    )
    for _ in range(8):
        reachable = reachable @ reachable
    grid = BoxGrid.build(
        get_usable_lines(
            make_region_lines_df(spark, [(0, *box) for box in unique_boxes.tolist()])
        )
    )
    component_ids = np.array(to_sorted_rows(grid.components()))[:, 1]
    assert ((component_ids[:, None] == component_ids) == reachable).all()
