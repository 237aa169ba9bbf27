"""Parse the region file and assign points to regions.

``lines`` are the file's rows, ``(line_no, region_id, coordinates)``. Bounding boxes may overlap, and a point is
assigned to the first usable line that contains it; if that line's id is null, the point has no region.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tremorlake.functions.rings import box_ring, parse_rings, unquote
from tremorlake.functions.values import optimizer_barrier
from tremorlake.operators.catalog import (
    CELL_COLUMNS,
    filter_valid_coordinates,
    with_degree_cell,
)
from tremorlake.operators.skew import tiled_join, join_lookup
from tremorlake.spatial.boxes import BBOX_COLUMNS, BoxGrid
from tremorlake.workspace import materialize

BBOX_AGGREGATES = [
    "min(lon) AS min_lon",
    "min(lat) AS min_lat",
    "max(lon) AS max_lon",
    "max(lat) AS max_lat",
]
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_STATUS_SQL = r"""CASE
    WHEN text IS NULL OR text RLIKE r'^(?U)\s*\z' THEN 'empty'
    WHEN rings IS NULL THEN 'malformed'
    WHEN size(rings) = 0 OR size(get(rings, 0)) < 4 THEN 'too_short'
    ELSE 'usable'
END"""
# In the first ring, point 0 is the box's minimum corner and point 2 is its maximum corner.
_CORNER_SUBSCRIPTS = {
    "min_lon": "[0][0]",
    "min_lat": "[0][1]",
    "max_lon": "[2][0]",
    "max_lat": "[2][1]",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, if it is 'usable', its ``rings`` and its bounding box as written."""
    return (
        lines.selectExpr("line_no", "region_id", f"{unquote('coordinates')} AS text")
        .selectExpr("*", f"{optimizer_barrier(parse_rings('text'))} AS rings")
        .selectExpr("line_no", "region_id", f"{_STATUS_SQL} AS status", "rings")
        .selectExpr(
            "*",
            *(
                f"if(status = 'usable', rings[0]{subscript}, NULL) AS {name}"
                for name, subscript in _CORNER_SUBSCRIPTS.items()
            ),
        )
    )


def get_usable_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that define a bounding box."""
    return parse_lines(lines).filter("status = 'usable'").drop("status")


def region_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null region ids of the usable lines."""
    return (
        get_usable_lines(lines)
        .filter("region_id IS NOT NULL")
        .select("region_id")
        .distinct()
    )


def build_region_grid(lines: DataFrame) -> BoxGrid:
    """Build a spatial index of the usable lines. Reuse it when assigning regions to several tables."""
    return BoxGrid.build(get_usable_lines(lines))


def events_in_regions(events: DataFrame, grid: BoxGrid) -> DataFrame:
    """Return the events that fall within a region, with their ``region_id``."""
    return (
        grid.first_box(filter_valid_coordinates(events))
        .filter("region_id IS NOT NULL")
        .drop("line_no")
    )


def compute_envelopes(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the bounding box of each region's events, both as bounds and as a closed ring."""
    return (
        events_in_regions(events.select("lon", "lat"), build_region_grid(lines))
        .groupBy("region_id")
        .agg(*map(expr, ["count(*) AS n_events", *BBOX_AGGREGATES]))
        .selectExpr("*", f"{box_ring()} AS ring")
    )


def magnitude_quantiles(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each region's maximum magnitude and its approximate 50th, 90th and 99th percentiles."""
    events_with_magnitude = events.select("lon", "lat", "magnitude").filter(
        "magnitude IS NOT NULL"
    )
    return (
        events_in_regions(events_with_magnitude, build_region_grid(lines))
        .groupBy("region_id")
        .agg(
            expr("count(*) AS n_events"),
            expr("max(magnitude) AS max_magnitude"),
            expr(
                f"percentile_approx(magnitude, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            "region_id",
            "n_events",
            "max_magnitude",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def find_uncovered_cells(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the one-degree cells that contain events with no region."""
    return (
        build_region_grid(lines)
        .first_box(
            with_degree_cell(events.select("lon", "lat", "magnitude", "event_time"))
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("count(*) AS n_events"),
            expr("count_if(region_id IS NULL) AS n_uncovered"),
            expr("max(magnitude) FILTER (WHERE region_id IS NULL) AS max_magnitude"),
            expr("max(event_time) FILTER (WHERE region_id IS NULL) AS last_time"),
        )
        .filter("n_uncovered > 0")
    )


def _with_first_copy(lines: DataFrame, grid: BoxGrid) -> DataFrame:
    """Return usable lines with ``first_copy``, the lowest line number with the same box (null if the box is empty)."""
    first_copies = grid.boxes.selectExpr(*BBOX_COLUMNS, "line_no AS first_copy")
    return join_lookup(
        get_usable_lines(lines).drop("rings"), first_copies, BBOX_COLUMNS
    )


def compute_box_shadowing(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the events inside each usable line's box, and how many are assigned to it rather than an earlier box."""
    grid = build_region_grid(lines)
    assigned_events = grid.first_box(
        filter_valid_coordinates(events).select("lon", "lat")
    ).selectExpr("lon", "lat", "line_no AS winner")
    counts = (
        grid.holding_boxes(assigned_events)
        .groupBy(col("line_no").alias("first_copy"))
        .agg(expr("count(*) AS n_inside"), expr("count_if(winner = line_no) AS n_won"))
    )
    return (
        join_lookup(_with_first_copy(lines, grid), counts, ["first_copy"])
        .selectExpr(
            "line_no",
            "region_id",
            "n_inside",
            "if(line_no = first_copy, n_won, 0) AS n_won",
        )
        .fillna({"n_inside": 0, "n_won": 0})
        .selectExpr("*", "try_divide(n_inside - n_won, n_inside) AS lost_share")
    )


def _join_intersecting_boxes(grid: BoxGrid, box_values: DataFrame) -> DataFrame:
    """Self-join ``box_values(first_copy, value)`` into ``(a, x, b, y)`` for intersecting or equal boxes ``a``, ``b``."""
    pairs = materialize(
        grid.touching_pairs().unionByName(
            grid.boxes.selectExpr("line_no AS a", "line_no AS b")
        )
    )
    box_values = materialize(box_values)
    return tiled_join(
        tiled_join(pairs, box_values.toDF("a", "x"), ["a"]),
        box_values.toDF("b", "y"),
        ["b"],
    )


def find_overlaps(lines: DataFrame) -> DataFrame:
    """Return each pair of usable lines whose boxes overlap or touch, with the area of their intersection."""
    grid = build_region_grid(lines)
    box_lines = _with_first_copy(lines, grid).selectExpr(
        "first_copy", f"struct(line_no, region_id, {', '.join(BBOX_COLUMNS)})"
    )
    overlap_lengths = [
        f"(least(x.max_{axis}, y.max_{axis}) - greatest(x.min_{axis}, y.min_{axis}))"
        for axis in ("lon", "lat")
    ]
    return (
        _join_intersecting_boxes(grid, box_lines)
        .filter("a != b OR x.line_no < y.line_no")
        .selectExpr(
            "least(x, y).line_no AS line_a",
            "greatest(x, y).line_no AS line_b",
            "least(x, y).region_id AS region_a",
            "greatest(x, y).region_id AS region_b",
            f"{' * '.join(overlap_lengths)} AS overlap_area",
            "a = b AS same_box",
        )
    )


def neighbouring_regions(lines: DataFrame) -> DataFrame:
    """Return ``(region_id, neighbour_id)`` pairs, in both directions, for different regions whose boxes overlap."""
    grid = build_region_grid(lines)
    box_regions = (
        _with_first_copy(lines, grid).select("first_copy", "region_id").distinct()
    )
    region_pairs = _join_intersecting_boxes(grid, box_regions).filter("x != y")
    return region_pairs.selectExpr(
        "stack(2, x, y, y, x) AS (region_id, neighbour_id)"
    ).distinct()


def find_overlap_groups(lines: DataFrame) -> DataFrame:
    """Assign each usable line to a connected component of overlapping boxes, identified by its lowest line number."""
    grid = build_region_grid(lines)
    components = grid.components().withColumnRenamed("line_no", "first_copy")
    members = materialize(
        join_lookup(
            _with_first_copy(lines, grid), components, ["first_copy"]
        ).selectExpr(
            "line_no",
            "region_id",
            "coalesce(component, first_copy, line_no) AS component",
        )
    )
    groups = members.groupBy("component").agg(
        expr("min(line_no) AS group_id"), expr("count(*) AS group_size")
    )
    return join_lookup(members, groups, ["component"]).drop("component")
