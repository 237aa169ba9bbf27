"""Jobs that build and deliver alerts, either to all users or on request."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.operators.alerts import (
    build_alert_responses,
    attach_events,
    attach_known_events,
    attach_listings,
    build_event_listings,
    get_home_forecasts,
    find_events_to_display,
    locate_users,
    get_verdicts_at_request_time,
)
from tremorlake.operators.catalog import filter_valid_coordinates
from tremorlake.operators.nearby import (
    with_query_coordinates,
    distinct_positions,
    nearest_events_in_metres,
    nearest_indexed_events,
)
from tremorlake.operators.published import ServedForecasts
from tremorlake.operators.regions import build_region_grid
from tremorlake.operators.skew import probe_join
from tremorlake.operators.users import (
    get_geocoded_user_places,
    with_address_at_request_time,
)
from tremorlake.sources.stored import commit
from tremorlake.sources.tables import PLACE_COLUMNS
from tremorlake.spatial.boxes import BoxGrid
from tremorlake.spatial.site_index import SiteIndex
from tremorlake.store import Store
from tremorlake.workspace import run_concurrently, materialize

# known_at is the fetch time. Imported or revised events have none, so it falls back to the event time.
_INDEX_COLUMNS = [
    *("event_id", "lon", "lat", "event_time", "title", "magnitude"),
    "coalesce(fetched_at, event_time) AS known_at",
    "poll_id IS NOT NULL AS polled",
]


def _write_alerts_jsonl(alerts: DataFrame, path: str) -> None:
    """Write the ``json`` column as gzipped JSON Lines. Co-located users share events, which compresses well."""
    commit(
        alerts.sparkSession,
        alerts.select("json").write.format("text").option("compression", "gzip"),
        path,
    )


def deliver_alerts(
    users: DataFrame,
    geocoder_hits: DataFrame,
    events: DataFrame,
    region_lines: DataFrame,
    forecasts: DataFrame,
    today: date,
    store: Store,
) -> DataFrame:
    """Write one JSON line per user to ``alerts``, gzipped, and return the alerts as a DataFrame."""
    spark = users.sparkSession
    positions = distinct_positions(
        with_query_coordinates(get_geocoded_user_places(users, geocoder_hits))
    )
    home_forecasts, listings = run_concurrently(
        spark,
        lambda: materialize(
            get_home_forecasts(
                locate_users(users, geocoder_hits, build_region_grid(region_lines)),
                forecasts,
                today,
            )
        ),
        lambda: materialize(
            build_event_listings(find_events_to_display(positions, events))
        ),
    )
    alerts = attach_listings(home_forecasts, listings)
    _write_alerts_jsonl(alerts, store.path("alerts"))
    return alerts.drop("json")


def deliver_alert_responses(
    requests: DataFrame,
    users: DataFrame,
    geocoder_hits: DataFrame,
    events: DataFrame | SiteIndex,
    region_lines: DataFrame,
    forecasts: DataFrame,
    store: Store,
) -> DataFrame:
    """Write one JSON line per alert request to ``full_answers``, gzipped, and return a row per request and event.

    Only requesting users are located, and their positions are deduplicated so that each is searched once.
    A DataFrame of ``events`` is sorted for the search. With a stored index, only files near those positions are read.
    """

    def find_nearest_events(positions: DataFrame) -> DataFrame:
        if isinstance(events, SiteIndex):
            return nearest_indexed_events(positions, events)
        return find_events_to_display(positions, events, nearest_events_in_metres)

    requesters = probe_join(
        requests.filter("route = 'alert'").select("user_id").distinct(),
        users,
        ["user_id"],
        "inner",
    )
    user_locations, served_forecasts = run_concurrently(
        store.spark,
        lambda: materialize(
            locate_users(
                materialize(requesters.select("user_id", *PLACE_COLUMNS)),
                geocoder_hits,
                build_region_grid(region_lines),
            )
        ),
        lambda: ServedForecasts.of(forecasts),
    )
    responses = materialize(
        build_alert_responses(requests, user_locations, served_forecasts)
    )
    nearby_events = materialize(
        find_nearest_events(distinct_positions(with_query_coordinates(responses)))
    )
    _write_alerts_jsonl(
        attach_listings(responses, build_event_listings(nearby_events)),
        store.path("full_answers"),
    )
    return attach_events(responses, nearby_events)


def update_event_index(store: Store) -> None:
    """Sync the event index with the catalog. After the initial load, only new catalog commits are read."""
    catalog, index = store.catalog, store.event_index
    version = catalog.version()
    indexed_version = index.through()
    if indexed_version is None:
        index.add(
            filter_valid_coordinates(catalog.read(version)).selectExpr(*_INDEX_COLUMNS),
            version,
        )
    elif version > indexed_version:
        changes = filter_valid_coordinates(
            catalog.read_changes(indexed_version, version)
        ).selectExpr(*_INDEX_COLUMNS, "change")
        changes = materialize(
            changes.groupBy(*changes.columns[:-1]).agg(expr("sum(change) AS change"))
        )
        inserts, deletes = (
            changes.filter(f"change {op} 0").drop("change") for op in "><"
        )
        if deletes.isEmpty():
            index.add(inserts, version)
        else:
            index.revise(inserts, deletes, version)


def answer_requests_point_in_time(
    requests: DataFrame,
    users: DataFrame,
    address_changes: DataFrame,
    geocoder_hits: DataFrame,
    grid: BoxGrid,
    forecasts: ServedForecasts,
    store: Store,
) -> None:
    """Append responses for alert requests not yet in ``timely_answers``, using the data known at request time.

    Events come from the stored index, so a small batch reads only a few index files and does not scan the catalog.
    """
    alert_requests = (
        requests.filter("route = 'alert'")
        .select("request_id", "user_id", "requested_at")
        .distinct()
    )

    def evaluate_requests() -> DataFrame:
        with_addresses = materialize(
            with_address_at_request_time(
                materialize(alert_requests), users, address_changes
            )
        )
        return materialize(
            get_verdicts_at_request_time(with_addresses, geocoder_hits, grid, forecasts)
        )

    verdicts, _ = run_concurrently(
        store.spark, evaluate_requests, lambda: update_event_index(store)
    )
    store.timely_answers.append_missing(
        attach_known_events(verdicts, store.event_index)
    )
