"""Ready-to-render map layers: heatmap points and plate boundaries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.dates import utc_date
from tremorlake.functions.geo import haversine_km
from tremorlake.functions.rings import vertex_mean
from tremorlake.functions.values import log_weight, zero_if_missing, ceil_count
from tremorlake.operators.catalog import (
    CELL_COLUMNS,
    filter_valid_coordinates,
    with_degree_cell,
)
from tremorlake.operators.published import dated, filter_valid_dates
from tremorlake.operators.regions import get_usable_lines
from tremorlake.operators.skew import join_lookup, repartition_if_small
from tremorlake.sources.tables import COUNT, MAGNITUDE
from tremorlake.spatial.closest import assign_nearest_site, sort_by_space_filling_curve

# A larger longitude difference between consecutive vertices indicates an antimeridian crossing.
MAX_LONGITUDE_STEP = 180

_HEAT_POINT_COLUMNS = ["fecha", "line_no", "region_id", "lat", "lon"]
_PATH_AGGREGATES = [
    "min(line_no) AS first_line_no",
    "count(*) AS n_points",
    "sort_array(collect_list(struct(line_no, array(lat, lon) AS point))).point AS points",
]


def _heat_points(
    lines: DataFrame, forecasts: DataFrame, metric: str, day: date | None, centred: bool
) -> DataFrame:
    """Build a point per usable line and date of ``metric``, with its ``val`` (0 if missing) and the date's ``peak``."""
    forecasts = forecasts.filter(
        f"metric = '{metric}'" + (f" AND fecha = '{day}'" if day else "")
    )
    daily_peaks = (
        filter_valid_dates(forecasts).groupBy("fecha").agg(expr("max(val) AS peak"))
    )
    lon_sql = "(min_lon + max_lon) / 2" if centred else vertex_mean("rings", 0)
    lat_sql = "(min_lat + max_lat) / 2" if centred else vertex_mean("rings", 1)
    points = (
        get_usable_lines(lines)
        .selectExpr("line_no", "region_id", f"{lat_sql} AS lat", f"{lon_sql} AS lon")
        .withColumn(
            "dates",
            daily_peaks.selectExpr("collect_list(struct(fecha, peak))").scalar(),
        )
        .selectExpr("line_no", "region_id", "lat", "lon", "inline(dates)")
    )
    forecast_points = join_lookup(
        points, dated(forecasts).drop("metric"), ["region_id", "fecha"]
    )
    return forecast_points.selectExpr(
        *_HEAT_POINT_COLUMNS, f"{zero_if_missing('val')} AS val", "peak"
    )


def magnitude_layer(
    lines: DataFrame,
    forecasts: DataFrame,
    day: date | None = None,
    centred: bool = False,
) -> DataFrame:
    """Build heatmap points weighted by the raw forecast magnitude, for one ``day`` or for all dates.

    Each point is the mean of its line's vertices, including the closing one, or the bounding box centre if ``centred``.
    """
    return _heat_points(lines, forecasts, MAGNITUDE, day, centred).selectExpr(
        *_HEAT_POINT_COLUMNS, "val AS weight"
    )


def count_layer(
    lines: DataFrame,
    forecasts: DataFrame,
    day: date | None = None,
    centred: bool = False,
) -> DataFrame:
    """Build heatmap points weighted by the forecast count, log-scaled to the daily maximum, with counts rounded up."""
    return _heat_points(lines, forecasts, COUNT, day, centred).selectExpr(
        *_HEAT_POINT_COLUMNS,
        f"{log_weight('val', 'peak')} AS weight",
        f"{ceil_count('val')} AS quake_count",
    )


def observed_layer(events: DataFrame) -> DataFrame:
    """Build a daily heatmap of observed events on a one-degree grid. The grid size bounds each window partition."""
    return (
        with_degree_cell(
            events.selectExpr(
                "lon", "lat", "magnitude", f"{utc_date('event_time')} AS fecha"
            )
        )
        .groupBy("fecha", *CELL_COLUMNS)
        .agg(expr("count(*) AS n_events"), expr("avg(magnitude) AS mean_magnitude"))
        .selectExpr(
            "*",
            f"{log_weight('n_events', 'max(n_events) OVER (PARTITION BY fecha)')} AS weight",
        )
    )


def plate_paths(vertices: DataFrame) -> DataFrame:
    """Return each plate's ``[lat, lon]`` points in file order."""
    return (
        vertices.dropna(subset=["plate", "lat", "lon"])
        .groupBy("plate")
        .agg(*map(expr, _PATH_AGGREGATES))
    )


def split_at_antimeridian(
    vertices: DataFrame, max_step: float = MAX_LONGITUDE_STEP
) -> DataFrame:
    """Split plate paths at the antimeridian for rendering on a flat map. A trailing single-point segment is dropped."""
    window = "OVER (PARTITION BY plate ORDER BY line_no)"
    return (
        vertices.dropna(subset=["plate", "lat", "lon"])
        .selectExpr(
            "*",
            f"abs(lon - lag(lon) {window}) > {max_step} AS jumps",
            f"lead(lon) {window} IS NULL AS ends",
        )
        .selectExpr("*", f"int(count_if(jumps) {window}) AS segment_no")
        .groupBy("plate", "segment_no")
        .agg(*map(expr, [*_PATH_AGGREGATES, "any(ends) AS is_last"]))
        .filter("n_points > 1 OR NOT is_last")
        .drop("is_last")
    )


def nearest_plate_vertex(events: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the line, plate and distance of the nearest boundary vertex for each event with valid coordinates."""
    vertices = filter_valid_coordinates(vertices).filter("plate IS NOT NULL")
    epicentres = sort_by_space_filling_curve(
        repartition_if_small(
            filter_valid_coordinates(events).select("event_id", "lon", "lat"),
            "event_id",
        )
    )
    matched_events = assign_nearest_site(epicentres, vertices, "line_no")
    vertex_lookup = vertices.selectExpr(
        "line_no", "plate", "lon AS vertex_lon", "lat AS vertex_lat"
    )
    return join_lookup(matched_events, vertex_lookup, ["line_no"]).selectExpr(
        "event_id",
        "line_no",
        "plate",
        f"{haversine_km('lon', 'lat', 'vertex_lon', 'vertex_lat')} AS distance_km",
    )
