"""Queries that join users with earthquakes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.alerts import (
    deliver_alerts,
    deliver_alert_responses,
    update_event_index,
)
from tremorlake.operators import nearby
from tremorlake.operators.alerts import compute_region_exposure
from tremorlake.operators.catalog import filter_lookback_window
from tremorlake.operators.skew import join_lookup
from tremorlake.operators.users import geocode, get_geocoded_user_places
from tremorlake.plans.common import TODAY
from tremorlake.sources.tables import PLACE_COLUMNS, read_table, read_tables
from tremorlake.spatial.neighbours import QUERY
from tremorlake.store import Store

_USERS_AND_EVENTS = ["app_users", "geocoder_hits", "earthquakes"]
_ALERT_TABLES = [*_USERS_AND_EVENTS, "region_boxes", "published_forecasts"]


def user_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Build and deliver every user's alert: their region's forecast and the 100 nearest earthquakes."""
    return deliver_alerts(
        *read_tables(spark, data_dir, *_ALERT_TABLES), today, Store.at(spark, output)
    )


def answer_alert_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Respond to each alert request with that day's forecast for the user's region and the 100 nearest earthquakes.

    If ``output`` is set, a spatial index of that store's catalog is built there once and reused by later runs.
    """
    store = Store.at(spark, output, data_dir)
    requests, users, hits, events, *other_tables = read_tables(
        spark, data_dir, "app_requests", *_ALERT_TABLES
    )
    if output is None:
        return deliver_alert_responses(
            requests, users, hits, events, *other_tables, store
        )
    update_event_index(store)
    return deliver_alert_responses(
        requests, users, hits, store.event_index, *other_tables, store
    )


def region_exposure(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the user count, observed activity and current forecast for each region."""
    return compute_region_exposure(*read_tables(spark, data_dir, *_ALERT_TABLES), today)


def nearest_events(
    spark: SparkSession, data_dir: str, k: int = nearby.N_NEAREST
) -> DataFrame:
    """Return the ``k`` nearest earthquakes for each user address, ranked by distance and by recency."""
    users, hits, events = read_tables(spark, data_dir, *_USERS_AND_EVENTS)
    places = nearby.with_query_coordinates(get_geocoded_user_places(users, hits))
    events = events.select("event_id", "lon", "lat", "event_time", "magnitude")
    neighbours = nearby.nearest_events(nearby.distinct_positions(places), events, k)
    joined = join_lookup(places, neighbours, QUERY, "inner", growth=k)
    return joined.select(
        *PLACE_COLUMNS,
        "event_id",
        "nearness_rank",
        "recency_rank",
        "distance_km",
        "event_time",
        "magnitude"
    )


def nearest_events_approx(
    spark: SparkSession, data_dir: str, k: int = nearby.N_NEAREST
) -> DataFrame:
    """Return the approximate ``k`` nearest earthquakes per address, within 10% plus 0.5 km of the exact distances."""
    users, hits, events = read_tables(spark, data_dir, *_USERS_AND_EVENTS)
    places = nearby.with_query_coordinates(get_geocoded_user_places(users, hits))
    neighbours = nearby.approximate_nearest_events(
        nearby.distinct_positions(places), events.select("event_id", "lon", "lat"), k
    )
    joined = join_lookup(places, neighbours, QUERY, "inner", growth=k)
    return joined.select(*PLACE_COLUMNS, "nearness_rank", "event_id", "distance_km")


def nearest_to_point(
    spark: SparkSession,
    data_dir: str,
    lon: float = 179.9,
    lat: float = 0.0,
    k: int = nearby.N_NEAREST,
) -> DataFrame:
    """Return the ``k`` earthquakes nearest to a point, ranked by distance and by recency."""
    event_columns = ["event_id", "title", "event_time", "magnitude", "lat", "lon"]
    return nearby.nearest_to_position(
        read_table(spark, data_dir, "earthquakes").select(*event_columns), lon, lat, k
    )


def recent_events_near_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 16),
    radius_km: float = 50.0,
) -> DataFrame:
    """Summarise the earthquakes within ``radius_km`` of each user in the ten days before ``as_of``."""
    users, hits, events = read_tables(spark, data_dir, *_USERS_AND_EVENTS)
    user_locations = (
        geocode(users.select("user_id", *PLACE_COLUMNS), hits)
        .filter("lon IS NOT NULL")
        .select("user_id", "lon", "lat")
    )
    return nearby.with_nearby_activity(
        user_locations, filter_lookback_window(events, as_of), radius_km
    )
