"""Nearest-site assignment for every row of a very large table."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from tremorlake.functions.geo import z_order
from tremorlake.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from tremorlake.spatial.extents import AXES
from tremorlake.spatial.neighbours import (
    PER_SEARCH,
    SEARCH,
    SLACK,
    SPHERE,
    Geometry,
    find_candidate_sites,
)

# A block of this many point-site distances fits in the CPU cache.
DISTANCES_PER_BLOCK = 16_384


def sort_by_space_filling_curve(points: DataFrame) -> DataFrame:
    """Sort each partition in Z-order; spatially local batches make ``assign_nearest_site`` several times faster."""
    return (
        points.selectExpr("*", f"{z_order('lon', 'lat')} AS _curve")
        .sortWithinPartitions("_curve")
        .drop("_curve")
    )


def assign_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    geometry: Geometry = SPHERE,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the nearest site's numeric ``site_id`` to ``points(lon, lat, ...)``, breaking ties by lowest id.

    Distances within the geometry's rounding tolerance count as ties. The id is null only if ``sites`` is empty.
    Up to ``max_broadcast_rows`` sites are broadcast, which avoids shuffling the points; larger site tables fall back
    to the shuffle-based nearest-neighbour join, with the same result.
    """
    sites = sites.select(site_id, "lon", "lat")
    local_sites = (
        sites.selectExpr(site_id, *geometry.coordinates())
        .limit(max_broadcast_rows + 1)
        .toArrow()
        .sort_by(site_id)
    )
    if local_sites.num_rows == 0:
        return points.selectExpr("*", f"CAST(NULL AS bigint) AS {site_id}")
    if local_sites.num_rows > max_broadcast_rows:
        positions = points.selectExpr("lon AS query_lon", "lat AS query_lat").distinct()
        nearest = (
            find_candidate_sites(positions, sites, site_id, 1, geometry)
            .selectExpr("*", f"min(straight) OVER ({PER_SEARCH}) AS least")
            .groupBy(*SEARCH)
            .agg(
                expr(
                    f"min({site_id}) FILTER (WHERE straight <= least + {geometry.rounding}D) AS {site_id}"
                )
            )
            .selectExpr("query_lon AS lon", "query_lat AS lat", site_id)
        )
        return join_lookup(points, nearest, ["lon", "lat"]).selectExpr(
            *points.columns, site_id
        )

    broadcast_sites = points.sparkSession.sparkContext.broadcast(
        (
            local_sites[site_id].to_numpy(),
            np.array([local_sites[axis].to_numpy() for axis in AXES]),
        )
    )
    tolerance = geometry.rounding

    @pandas_udf("bigint")
    def nearest_site_udf(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        return pd.Series(
            _find_nearest_ids(np.array([x, y, z]), *broadcast_sites.value, tolerance)
        )

    return points.withColumn(
        site_id, nearest_site_udf(*map(expr, geometry.embed("lon", "lat")))
    )


def _find_nearest_ids(
    points: np.ndarray, ids: np.ndarray, sites: np.ndarray, tolerance: float
) -> np.ndarray:
    """Find each point's nearest site id, bisecting the points until few enough candidates remain for brute force.

    ``points`` and ``sites`` have one row per axis, and the sites must be sorted by their ``ids``.
    """
    low, high = points.min(axis=1), points.max(axis=1)
    diameter = np.linalg.norm(high - low)
    centre_distances = _pairwise_distances((low + high)[:, None] / 2, sites)[0]
    is_candidate = centre_distances <= centre_distances.min() + diameter + SLACK
    ids = ids[is_candidate]
    sites = sites[:, is_candidate]

    n_points = points.shape[1]
    if diameter == 0 or len(ids) == 1 or n_points * len(ids) <= DISTANCES_PER_BLOCK:
        distances = _pairwise_distances(points if diameter else points[:, :1], sites)
        is_nearest = distances <= distances.min(axis=1, keepdims=True) + tolerance
        return np.resize(ids[is_nearest.argmax(axis=1)], n_points)

    order = np.argpartition(points[np.argmax(high - low)], n_points // 2)
    nearest_ids = np.empty(n_points, dtype=ids.dtype)
    for half in (order[: n_points // 2], order[n_points // 2 :]):
        nearest_ids[half] = _find_nearest_ids(
            points.take(half, axis=1), ids, sites, tolerance
        )
    return nearest_ids


def _pairwise_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.subtract.outer(point_coords, site_coords) ** 2
            for point_coords, site_coords in zip(points, sites)
        )
    )
