"""Streaming queries that process all available data from a source table and return the sink table.

Rerunning with the same ``output`` resumes from the checkpoint and reads only new files. Passing a trigger ``interval``
keeps the stream running.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorlake.forecasting.features import SAMPLE_KEY
from tremorlake.jobs.alerts import update_event_index
from tremorlake.jobs.panels import read_activity
from tremorlake.operators.alerts import locate_users
from tremorlake.operators.nearby import (
    N_NEAREST,
    with_query_coordinates,
    distinct_positions,
)
from tremorlake.operators.regions import build_region_grid
from tremorlake.operators.skew import join_lookup
from tremorlake.operators.users import get_geocoded_user_places
from tremorlake.sources.tables import (
    ADDRESS_COLUMNS,
    EVENT_COLUMNS,
    PLACE_COLUMNS,
    read_table,
    read_tables,
    stream_table,
)
from tremorlake.spatial.neighbours import QUERY
from tremorlake.store import Store
from tremorlake.streaming.accounts import (
    answer_alert_requests,
    process_alert_requests_point_in_time,
    maintain_addresses,
)
from tremorlake.streaming.events import maintain_neighbours, maintain_panel
from tremorlake.streaming.polls import ingest_polls
from tremorlake.streaming.series import maintain_windows, read_full_windows


def ingest_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest a stream of overlapping polls, deduplicate their events and return those added to the catalog."""
    store = Store.at(spark, output, data_dir)
    ingest_polls(stream_table(spark, data_dir, "feed_polls"), store, interval)
    return (
        store.catalog.read()
        .filter("poll_id IS NOT NULL")
        .select(*EVENT_COLUMNS, "poll_id")
    )


def stream_daily_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily counts and mean magnitudes per region from the event stream."""
    store = Store.at(spark, output)
    region_boxes = read_table(spark, data_dir, "region_boxes")
    maintain_panel(
        stream_table(spark, data_dir, "earthquakes"), region_boxes, store, interval
    )
    return read_activity(store.live_panel).drop("n_added")


def stream_nearest_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each address's 100 nearest earthquakes from the event stream."""
    store = Store.at(spark, output)
    places = with_query_coordinates(
        get_geocoded_user_places(
            *read_tables(spark, data_dir, "app_users", "geocoder_hits")
        )
    )
    maintain_neighbours(
        stream_table(spark, data_dir, "earthquakes"),
        distinct_positions(places),
        store,
        interval,
    )
    return join_lookup(
        places, store.neighbours.read(), QUERY, "inner", growth=N_NEAREST
    ).selectExpr(
        *PLACE_COLUMNS,
        "nearest.event_id AS event_ids",
        "array_max(nearest.distance_km) AS farthest_km",
        "array_max(nearest.event_time) AS newest_time",
    )


def stream_latest_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each series' latest window and its statistics from the stream of daily values."""
    store = Store.at(spark, output)
    maintain_windows(stream_table(spark, data_dir, "daily_history"), store, interval)
    return read_full_windows(store).select(
        *SAMPLE_KEY, "vals", "mean", "median", "std_dev", "slope"
    )


def stream_address_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply a stream of address changes and return the updated users. Late changes never overwrite newer ones."""
    store = Store.at(spark, output, data_dir)
    maintain_addresses(
        stream_table(spark, data_dir, "address_changes"), store, interval
    )
    return (
        store.users.read()
        .filter("change_id IS NOT NULL")
        .select("user_id", "change_id", "changed_at", *ADDRESS_COLUMNS)
    )


def stream_alert_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Respond to a stream of alert requests with the forecast for the user's region on the request date."""
    store = Store.at(spark, output)
    users, geocoder_hits, region_boxes = read_tables(
        spark, data_dir, "app_users", "geocoder_hits", "region_boxes"
    )
    user_locations = locate_users(users, geocoder_hits, build_region_grid(region_boxes))
    forecasts = read_table(spark, data_dir, "published_forecasts")
    answer_alert_requests(
        stream_table(spark, data_dir, "app_requests"),
        user_locations,
        forecasts,
        store,
        interval,
    )
    return store.answers.read()


def point_in_time_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Respond to each alert request using the user's address and the known events as of the request time.

    The catalog's spatial index is built once, and polled events are added to it. Reruns with the same ``output``
    process only new polls, address changes and requests; existing responses never change.
    """
    store = Store.at(spark, output, data_dir)
    update_event_index(store)
    ingest_polls(stream_table(spark, data_dir, "feed_polls"), store)
    process_alert_requests_point_in_time(
        stream_table(spark, data_dir, "app_requests"),
        partial(read_table, spark, data_dir),
        store,
    )
    return store.timely_answers.read()
