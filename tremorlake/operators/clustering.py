"""Derive regions by clustering earthquake epicentres."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.rings import box_ring
from tremorlake.operators.catalog import filter_valid_coordinates
from tremorlake.operators.kmeans import cluster_points
from tremorlake.operators.regions import BBOX_AGGREGATES, get_usable_lines
from tremorlake.operators.skew import join_lookup, repartition_if_small
from tremorlake.spatial.closest import assign_nearest_site, sort_by_space_filling_curve
from tremorlake.spatial.neighbours import PLANE
from tremorlake.workspace import materialize, materialize_and_count

N_REGIONS = 195


def cluster_epicentres(
    events: DataFrame, k: int = N_REGIONS, seed: int = 1
) -> DataFrame:
    """Assign a ``region_id`` from 0 to k - 1 to each event with valid coordinates.

    K-means runs on the distinct positions, weighted by event count. With fewer than k positions, each gets its own region.
    """
    positions = (
        filter_valid_coordinates(events)
        .groupBy("lon", "lat")
        .agg(expr("double(count(*)) AS weight"))
    )
    positions, n_positions = materialize_and_count(
        positions.selectExpr("array(lon, lat) AS vector", "weight")
    )
    assignments = cluster_points(positions, n_positions, k, [seed]).selectExpr(
        "vector[0] AS lon", "vector[1] AS lat", "bigint(cluster_id) AS region_id"
    )
    clustered_events = join_lookup(
        filter_valid_coordinates(events),
        assignments,
        ["lon", "lat"],
        n_lookup_rows=n_positions,
    )
    return clustered_events.select(*events.columns, "region_id")


def compute_cluster_boxes(clustered_events: DataFrame) -> DataFrame:
    """Compute each cluster's size, centroid and bounding box. ``coordinates`` holds the box in region-file format."""
    aggregates = [
        "count(*) AS n_events",
        "avg(lon) AS mean_lon",
        "avg(lat) AS mean_lat",
        *BBOX_AGGREGATES,
    ]
    boxes = clustered_events.groupBy("region_id").agg(*map(expr, aggregates))
    return boxes.selectExpr("*", f"to_json(array({box_ring()})) AS coordinates")


def refine_centres(
    events: DataFrame, region_lines: DataFrame, iterations: int = 5
) -> DataFrame:
    """Run Lloyd's algorithm on planar lon/lat degrees, with an initial centroid at the midpoint of each usable box.

    MLlib's k-means does not accept initial centroids and holds all centroids in one process. Here they stay in a DataFrame.
    """
    positions = materialize(
        sort_by_space_filling_curve(
            repartition_if_small(filter_valid_coordinates(events).select("lon", "lat"))
        )
    )
    centroids = get_usable_lines(region_lines).selectExpr(
        "line_no",
        "(min_lon + max_lon) / 2 AS lon",
        "(min_lat + max_lat) / 2 AS lat",
        "0L AS n_events",
    )
    centroid_aggregates = [
        f"coalesce(avg({axis}), max(old_{axis})) AS {axis}" for axis in ("lon", "lat")
    ]
    for _ in range(iterations):
        previous_centroids = centroids.selectExpr(
            "line_no", "lon AS old_lon", "lat AS old_lat"
        )
        centroids = materialize(
            assign_nearest_site(positions, centroids, "line_no", PLANE)
            .unionByName(previous_centroids, allowMissingColumns=True)
            .groupBy("line_no")
            .agg(
                *map(
                    expr,
                    [
                        *centroid_aggregates,
                        "count(lon) AS n_events",
                        "count(old_lon) > 0 AS is_centre",
                    ],
                )
            )
            .filter("is_centre")
            .drop("is_centre")
        )
    return centroids
