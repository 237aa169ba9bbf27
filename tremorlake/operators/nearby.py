"""Nearest-neighbour and radius searches for earthquakes, using great-circle distance and ignoring depth."""

from pyspark.sql import DataFrame

from tremorlake.functions.dates import MAX_EPOCH_MS
from tremorlake.functions.geo import haversine_km
from tremorlake.operators.catalog import filter_valid_coordinates
from tremorlake.operators.skew import join_lookup
from tremorlake.spatial.neighbours import (
    PER_SEARCH,
    QUERY,
    SPHERE_IN_METRES,
    find_nearest_sites,
    summarise_within_radius,
)
from tremorlake.spatial.site_index import SiteIndex

N_NEAREST = 100
APPROXIMATE_STRETCH = 1.1
APPROXIMATE_LEEWAY_KM = 0.5


def with_query_coordinates(df: DataFrame) -> DataFrame:
    """Rename ``lon`` and ``lat`` to the join keys used by search results."""
    return df.withColumnsRenamed(dict(zip(("lon", "lat"), QUERY)))


def distinct_positions(queries: DataFrame) -> DataFrame:
    """Return the distinct non-null query positions, so that users at the same location share one search."""
    return queries.select(*QUERY).dropna().distinct()


def nearest_events(
    queries: DataFrame, events: DataFrame, k: int = N_NEAREST
) -> DataFrame:
    """Find the ``k`` nearest events per distinct query position, with ``distance_km``, ranked by distance and recency."""
    neighbours = find_nearest_sites(
        queries, filter_valid_coordinates(events), "event_id", k
    ).withColumnRenamed("distance", "distance_km")
    return _with_recency_rank(neighbours, PER_SEARCH)


def nearest_events_in_metres(
    queries: DataFrame, events: DataFrame, k: int = N_NEAREST
) -> DataFrame:
    """Like ``nearest_events``, with the ``distance_m`` that a spatial database would report."""
    neighbours = find_nearest_sites(
        queries, filter_valid_coordinates(events), "event_id", k, SPHERE_IN_METRES
    )
    return _with_recency_rank(
        neighbours.withColumnRenamed("distance", "distance_m"), PER_SEARCH
    )


def nearest_indexed_events(
    queries: DataFrame, index: SiteIndex, k: int = N_NEAREST
) -> DataFrame:
    """Like ``nearest_events_in_metres``, but search all events in a stored index and include its detail columns."""
    all_time_queries = queries.selectExpr(
        *QUERY, f"timestamp_millis({MAX_EPOCH_MS + 1}) AS as_of"
    )
    neighbours = index.nearest(
        all_time_queries, k, SPHERE_IN_METRES, detailed=True
    ).drop("as_of")
    return _with_recency_rank(
        neighbours.withColumnRenamed("distance", "distance_m"), PER_SEARCH
    )


def approximate_nearest_events(
    queries: DataFrame, events: DataFrame, k: int = N_NEAREST
) -> DataFrame:
    """Like ``nearest_events``, but the distance at each rank may be up to 1.1 times the exact one, plus 0.5 km.

    Within an earthquake swarm, the search stops early once it has found ``k`` events within this tolerance.
    """
    tolerance = {"stretch": APPROXIMATE_STRETCH, "leeway_km": APPROXIMATE_LEEWAY_KM}
    neighbours = find_nearest_sites(
        queries, filter_valid_coordinates(events), "event_id", k, **tolerance
    )
    return neighbours.withColumnRenamed("distance", "distance_km")


def nearest_to_position(
    events: DataFrame, lon: float, lat: float, k: int = N_NEAREST
) -> DataFrame:
    """Find the ``k`` events nearest to one position. Each task computes a local top-k, which avoids a shuffle."""
    distance_sql = haversine_km(f"{float(lon)}D", f"{float(lat)}D", "lon", "lat")
    neighbours = (
        filter_valid_coordinates(events)
        .selectExpr("*", f"{distance_sql} AS distance_km")
        .orderBy("distance_km", "event_id")
        .limit(k)
    )
    ranked = neighbours.selectExpr(
        "*", "row_number() OVER (ORDER BY distance_km, event_id) AS nearness_rank"
    )
    return _with_recency_rank(ranked)


def _with_recency_rank(neighbours: DataFrame, partition_clause: str = "") -> DataFrame:
    rank_sql = f"row_number() OVER ({partition_clause} ORDER BY event_time DESC, nearness_rank)"
    return neighbours.selectExpr("*", f"{rank_sql} AS recency_rank")


def with_nearby_activity(
    df: DataFrame, events: DataFrame, radius_km: float
) -> DataFrame:
    """Add the count, maximum magnitude, latest time and minimum distance of events within ``radius_km`` of each row."""
    queries = with_query_coordinates(df)
    sites = filter_valid_coordinates(events).select(
        "event_id", "lon", "lat", "magnitude", "event_time"
    )
    max_columns = {"max_magnitude": "magnitude", "last_time": "event_time"}
    nearby_stats = summarise_within_radius(
        distinct_positions(queries), sites, "event_id", radius_km, max_columns
    )
    passthrough_columns = [name for name in queries.columns if name not in QUERY]
    return join_lookup(queries, nearby_stats, QUERY).selectExpr(
        *passthrough_columns,
        "coalesce(n_sites, 0) n_events",
        *max_columns,
        "nearest_km",
    )
