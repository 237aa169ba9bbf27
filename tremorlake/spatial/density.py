"""Exact density-based clustering (DBSCAN) of epicentres, using the grid method of Gan and Tao (2015).

Space is partitioned into cubes small enough that all events in a cube are neighbours. A cube with enough events is
*dense*: its events are all core points of the same cluster, so they need no pairwise comparison. Only events in the
remaining *sparse* cubes are compared individually, and the number of those near any event is bounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tremorlake.functions.geo import chord_length, is_valid_position
from tremorlake.operators.components import (
    connected_components,
    reduce_to_spanning_links,
)
from tremorlake.operators.skew import (
    broadcast_if_small,
    join_lookup,
    split_by_bloom_filter,
    repartition_if_small,
)
from tremorlake.spatial.extents import (
    AXES,
    EXTENT_COLUMNS,
    POINT_EXTENT_AGGS,
    box_distance_expr,
    point_distance_expr,
)
from tremorlake.spatial.neighbours import SPHERE
from tremorlake.workspace import run_concurrently, materialize, materialize_and_count

# A cube's three indexes are packed into one integer at 21 bits each, which determines the minimum radius.
INDEX_BITS = 21
MIN_RADIUS_KM = 0.02
# Width, in radii, of the blocks used as the join key for neighbour searches.
BLOCK_RADII = 5
SPLIT_FACTOR = 4
# After this many splits a sub-cube is smaller than double precision can resolve.
MAX_SPLITS = 21

_SHAPE = [
    *POINT_EXTENT_AGGS,
    *(f"min_by({axis}, xxhash64(x, y, z)) AS {axis}" for axis in AXES),
]
_SHAPE_STRUCT = f"struct({', '.join([*EXTENT_COLUMNS, *AXES])})"
_POINT = ["event_id", "cube", *AXES]


def density_clusters(
    events: DataFrame, radius_km: float = 5.0, min_events: int = 10
) -> DataFrame:
    """Run DBSCAN and return ``(event_id, role, cluster_id)`` for every event with a valid position.

    An event with at least ``min_events`` within ``radius_km``, including itself, is 'core'. Connected core events
    form a cluster, identified by their lowest event id. A non-core event with a core neighbour is 'border' and takes
    the lowest cluster id among its core neighbours; all other events are 'noise'.
    """
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"radius_km must be at least {MIN_RADIUS_KM}")
    radius = chord_length(radius_km)
    cube_width = radius / 3**0.5 * (1 - 1e-9)
    points = materialize(
        repartition_if_small(
            events.filter(is_valid_position()).select("event_id", "lon", "lat"),
            "event_id",
        )
        .selectExpr("event_id", *SPHERE.coordinates())
        .selectExpr("*", f"{_grid_key_expr('', cube_width)} AS cube")
    )
    cubes = points.groupBy("cube").agg(*map(expr, ["count(*) AS size", *_SHAPE]))
    dense_cubes = materialize(
        cubes.filter(f"size >= {min_events}").selectExpr(
            "cube", f"{_SHAPE_STRUCT} AS shape"
        )
    )

    def classify_and_link() -> tuple[DataFrame, DataFrame]:
        classified_points = materialize(
            _classify_core_points(points, dense_cubes, radius, min_events)
        )
        return classified_points, materialize(
            _find_core_adjacencies(classified_points, radius)
        )

    (classified, adjacencies), dense_edges = run_concurrently(
        events.sparkSession,
        classify_and_link,
        lambda: _find_dense_cube_edges(points, dense_cubes, radius, cube_width),
    )
    edges = (
        adjacencies.filter("event_id IS NULL")
        .selectExpr("own_cube AS a", "cube AS b")
        .unionByName(dense_edges)
    )
    core_points = classified.filter("is_core").select("event_id", "cube")
    cluster_ids = _assign_cluster_ids(core_points, connected_components(edges))

    border_points = (
        adjacencies.filter("event_id IS NOT NULL")
        .join(cluster_ids, "cube")
        .select("event_id", "cluster_id")
    )
    non_core = (
        border_points.unionByName(
            classified.filter("NOT is_core").select("event_id"),
            allowMissingColumns=True,
        )
        .groupBy("event_id")
        .agg(expr("min(cluster_id) AS cluster_id"))
        .selectExpr(
            "event_id",
            "if(cluster_id IS NULL, 'noise', 'border') AS role",
            "cluster_id",
        )
    )
    return non_core.unionByName(
        join_lookup(core_points, cluster_ids, ["cube"]).selectExpr(
            "event_id", "'core' role", "cluster_id"
        )
    )


def _pack_indexes_expr(indexes: list[str]) -> str:
    return " + ".join(
        f"({index} << {INDEX_BITS * position})"
        for position, index in enumerate(indexes)
    )


def _grid_key_expr(prefix: str, width: float) -> str:
    return _pack_indexes_expr([f"floor({prefix}{axis} / {width}D)" for axis in AXES])


def _replicate_to_nearby_blocks(
    df: DataFrame, prefix: str, max_distance: float, width: float
) -> DataFrame:
    """Replicate each row to every ``block`` within ``max_distance`` of its point along each axis."""
    replicated = df
    for axis in AXES:
        bounds = ", ".join(
            f"floor(({prefix}{axis} {sign} {max_distance}D) / {width}D)"
            for sign in "-+"
        )
        replicated = replicated.selectExpr(
            "*", f"explode(sequence({bounds})) AS block_{axis}"
        )
    return replicated.selectExpr(
        *df.columns,
        f"{_pack_indexes_expr([f'block_{axis}' for axis in AXES])} AS block",
    )


def _join_neighbours(
    sparse: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join each sparse event, with its columns prefixed by ``own_``, to all ``candidates`` within the radius."""
    width = BLOCK_RADII * radius
    probes = _replicate_to_nearby_blocks(
        sparse.toDF(*(f"own_{name}" for name in sparse.columns)), "own_", radius, width
    )
    indexed = candidates.selectExpr("*", f"{_grid_key_expr('', width)} AS block")
    return join_lookup(indexed, probes, ["block"], "inner").filter(
        f"{point_distance_expr('own_', '')} <= {radius}D"
    )


def _classify_core_points(
    points: DataFrame, dense_cubes: DataFrame, radius: float, min_events: int
) -> DataFrame:
    """Flag each event with ``is_dense`` (its cube is dense) and ``is_core`` (it is a core point)."""
    dense_flags = dense_cubes.selectExpr("cube", "true AS is_dense")
    flagged = materialize(
        join_lookup(points, dense_flags, ["cube"], n_lookup_rows=dense_cubes.count())
    )
    sparse = (
        _join_neighbours(
            flagged.filter("is_dense IS NULL").select(*_POINT),
            points.drop("cube"),
            radius,
        )
        .selectExpr(*(f"own_{name} AS {name}" for name in _POINT))
        .groupBy(*_POINT)
        .agg(expr("false AS is_dense"), expr(f"count(*) >= {min_events} AS is_core"))
    )
    return sparse.unionByName(
        flagged.filter("is_dense").selectExpr("*", "true AS is_core")
    )


def _find_core_adjacencies(classified: DataFrame, radius: float) -> DataFrame:
    """Pair each non-core ``event_id`` with every ``cube`` that contains one of its core neighbours.

    Rows with a null id are edges from ``own_cube`` to ``cube`` that preserve the connectivity of sparse core events.
    """
    sparse = classified.filter("NOT is_dense")
    core_points = classified.filter("is_core").select("cube", *AXES)
    core_pairs = _join_neighbours(sparse.filter("is_core"), core_points, radius)
    # A null-safe comparison adds no not-null filter to the core points, so both joins reuse the same shuffle.
    edges = reduce_to_spanning_links(
        core_pairs.filter("NOT own_cube <=> cube").selectExpr(
            "own_cube AS a", "cube AS b"
        )
    )
    border_points = _join_neighbours(
        sparse.filter("NOT is_core"), core_points, radius
    ).selectExpr("own_event_id AS event_id", "cube")
    return border_points.distinct().unionByName(
        edges.toDF("own_cube", "cube"), allowMissingColumns=True
    )


def _find_dense_cube_edges(
    points: DataFrame, dense_cubes: DataFrame, radius: float, cube_width: float
) -> DataFrame:
    """Return spanning edges ``(a, b)`` connecting dense cubes that contain neighbouring events.

    One representative event per cube is compared first. If those are too far apart but the bounding boxes are within
    the radius, both cubes are subdivided and the test is repeated until every pair is confirmed or ruled out.
    """
    pair_keys = ["a_cube", "b_cube"]
    is_connected = f"{point_distance_expr('a.', 'b.')} <= {radius}D"
    is_candidate = f"{box_distance_expr('a.', 'b.')} <= {radius}D"
    # The representative events of two linked cubes are at most three radii apart.
    width = BLOCK_RADII * radius
    pairs = materialize(
        _replicate_to_nearby_blocks(
            dense_cubes.toDF("a_cube", "a"), "a.", 3 * radius, width
        )
        .join(
            dense_cubes.selectExpr(
                "cube AS b_cube",
                "shape AS b",
                f"{_grid_key_expr('shape.', width)} AS block",
            ),
            "block",
        )
        .filter(f"a_cube < b_cube AND {is_candidate}")
        .drop("block")
    )
    edges = pairs.filter(is_connected).select(*pair_keys)
    unresolved = pairs.filter(f"NOT {is_connected}")
    for depth in range(MAX_SPLITS + 1):
        pending, n_pending = materialize_and_count(unresolved)
        if not n_pending:
            return reduce_to_spanning_links(
                edges.selectExpr("a_cube AS a", "b_cube AS b")
            )
        pairs = materialize(
            _split(points, pending, cube_width, depth).filter(is_candidate)
        )
        new_edges, n_new_edges = materialize_and_count(
            pairs.filter(is_connected).select(*pair_keys).distinct()
        )
        edges = edges.unionByName(new_edges)
        unresolved = pairs.filter(f"NOT {is_connected}").join(
            broadcast_if_small(new_edges, n_new_edges), pair_keys, "left_anti"
        )
    raise RuntimeError(
        f"{n_pending} pairs of dense cubes are still undecided after {MAX_SPLITS} splits"
    )


def _split(
    points: DataFrame, pairs: DataFrame, cube_width: float, depth: int
) -> DataFrame:
    """Replace the sub-cubes ``a`` and ``b``, already split ``depth`` times, with their children."""

    def subcube_expr(prefix: str, n_splits: int) -> str:
        return f"array({', '.join(f'floor({prefix}{axis} / {cube_width}D * {SPLIT_FACTOR**n_splits})' for axis in AXES)})"

    parents = pairs.selectExpr("explode(array(a, b)) AS shape").selectExpr(
        f"{subcube_expr('shape.', depth)} AS parent"
    )
    indexed = points.selectExpr(
        *AXES,
        f"{subcube_expr('', depth)} AS parent",
        f"{subcube_expr('', depth + 1)} AS part",
    )
    # Most events are outside the unresolved sub-cubes, so filter them out before the shuffle.
    indexed, _ = split_by_bloom_filter(
        indexed, xxhash64("parent"), parents, xxhash64("parent")
    )
    children = (
        join_lookup(indexed, parents, ["parent"], "left_semi")
        .groupBy("parent", "part")
        .agg(*map(expr, _SHAPE))
        .selectExpr("parent", f"{_SHAPE_STRUCT} AS child")
    )
    for side in ("a", "b"):
        pairs = pairs.selectExpr(
            "*", f"{subcube_expr(f'{side}.', depth)} AS parent"
        ).join(children, "parent")
        pairs = pairs.drop("parent", side).withColumnRenamed("child", side)
    return pairs


def _assign_cluster_ids(core_points: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(cube, cluster_id)`` for every cube with a core event."""
    min_ids = materialize(
        core_points.groupBy("cube")
        .agg(expr("min(event_id) AS event_id"))
        .join(components.withColumnRenamed("node", "cube"), "cube", "left")
        .selectExpr("cube", "event_id", "coalesce(component, cube) AS component")
    )
    cluster_ids = min_ids.groupBy("component").agg(expr("min(event_id) AS cluster_id"))
    return materialize(
        join_lookup(min_ids, cluster_ids, ["component"]).select("cube", "cluster_id")
    )
