"""Alerts: the forecast for a user's region and the earthquakes nearest to their home."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.dates import format_iso_timestamp, utc_date
from tremorlake.functions.geo import haversine_km
from tremorlake.functions.values import format_decimal, ceil_count
from tremorlake.operators.nearby import (
    N_NEAREST,
    with_query_coordinates,
    nearest_events,
)
from tremorlake.operators.published import ServedForecasts, current_forecast
from tremorlake.operators.regions import (
    events_in_regions,
    build_region_grid,
    region_ids,
)
from tremorlake.operators.skew import join_lookup, probe_join
from tremorlake.operators.users import geocode
from tremorlake.sources.tables import PLACE_COLUMNS
from tremorlake.spatial.boxes import BoxGrid
from tremorlake.spatial.neighbours import QUERY, SEARCH
from tremorlake.spatial.site_index import SiteIndex
from tremorlake.workspace import materialize

VERDICT_COLUMNS = ["status", "region_id", "magnitude", "quake_count"]
_KEEP_NULLS_OPTIONS = "map('ignoreNullFields', 'false')"
_STATUS_SQL = """CASE
    WHEN is_user IS NULL THEN 'no_user'
    WHEN lon IS NULL THEN 'no_address'
    WHEN region_id IS NULL THEN 'no_region'
    WHEN forecast_magnitude IS NULL THEN 'no_forecast'
    ELSE 'ok'
END"""


def locate_users(
    users: DataFrame, geocoder_hits: DataFrame, grid: BoxGrid
) -> DataFrame:
    """Return each user with the ``lon``, ``lat`` and ``region_id`` of their address, or nulls where unknown."""
    positions = geocode(users.select("user_id", *PLACE_COLUMNS), geocoder_hits).select(
        "user_id", "lon", "lat"
    )
    return grid.first_box(positions).selectExpr(
        "user_id", "true AS is_user", "lon", "lat", "region_id"
    )


def _with_verdict(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return df.selectExpr("*", f"{_STATUS_SQL} AS status").selectExpr(
        *passthrough_columns,
        "status",
        "region_id",
        f"if(status = 'ok', {format_decimal('forecast_magnitude')}, NULL) AS magnitude",
        f"if(status = 'ok', {ceil_count('forecast_count')}, NULL) AS quake_count",
    )


def get_home_forecasts(
    homes: DataFrame, forecasts: DataFrame, today: date
) -> DataFrame:
    """Return each home's position, status and, if the status is 'ok', its region's forecast formatted for display."""
    with_forecast = join_lookup(
        homes, current_forecast(forecasts, today), ["region_id"]
    )
    return _with_verdict(with_forecast, "user_id", "lon", "lat")


def build_alert_responses(
    requests: DataFrame, homes: DataFrame, forecasts: ServedForecasts
) -> DataFrame:
    """Build one response per distinct alert request, using the forecasts served on the request's UTC date."""
    alert_requests = requests.filter("route = 'alert'").selectExpr(
        "request_id", "user_id", f"{utc_date('requested_at')} AS day"
    )
    with_home = join_lookup(alert_requests.distinct(), homes, ["user_id"])
    return _with_verdict(
        forecasts.attach(with_home, "day"), "request_id", "user_id", "lon", "lat"
    )


def get_verdicts_at_request_time(
    requests: DataFrame,
    geocoder_hits: DataFrame,
    grid: BoxGrid,
    forecasts: ServedForecasts,
) -> DataFrame:
    """Geocode the requests from ``with_address_at_request_time`` and add the verdict for each request's UTC date."""
    positions = geocode(
        requests,
        probe_join(
            requests.select(*PLACE_COLUMNS).distinct(),
            geocoder_hits,
            PLACE_COLUMNS,
            "inner",
        ),
    ).drop(*PLACE_COLUMNS)
    homes = materialize(
        grid.first_box(positions).selectExpr("*", f"{utc_date('requested_at')} AS day")
    )
    passthrough_columns = [
        "request_id",
        "user_id",
        "change_id",
        "requested_at",
        "lon",
        "lat",
    ]
    return _with_verdict(forecasts.attach(homes, "day"), *passthrough_columns)


def attach_known_events(
    verdicts: DataFrame, index: SiteIndex, k: int = N_NEAREST
) -> DataFrame:
    """Add the ``k`` nearest events known as of ``requested_at`` to the output of ``get_verdicts_at_request_time``."""
    queries = with_query_coordinates(verdicts).withColumnRenamed(
        "requested_at", "as_of"
    )
    join_keys = [*QUERY, "as_of"]
    newest_first_sql = "sort_array(collect_list(struct(-unix_micros(event_time), nearness_rank, event_id))).event_id"
    listings = (
        index.nearest(queries.select(*join_keys).dropna().distinct(), k)
        .groupBy(*SEARCH, "as_of")
        .agg(
            *map(
                expr,
                [
                    f"{newest_first_sql} AS ids",
                    "count_if(polled) AS n_polled",
                    "max(distance) AS farthest_km",
                ],
            )
        )
    )
    return join_lookup(queries, listings, join_keys, growth=k).selectExpr(
        *queries.drop(*join_keys).columns,
        "if(query_lon IS NULL, NULL, coalesce(ids, array())) AS event_ids",
        "if(query_lon IS NULL, NULL, coalesce(n_polled, 0)) AS n_polled",
        "farthest_km",
    )


def find_events_to_display(
    positions: DataFrame,
    events: DataFrame,
    search: Callable[[DataFrame, DataFrame], DataFrame] = nearest_events,
) -> DataFrame:
    """Return the events that ``search`` finds per query position. Titles are joined afterwards, for matches only."""
    matches = search(positions, events.select("event_id", "lon", "lat", "event_time"))
    return probe_join(
        matches, events.select("event_id", "title", "magnitude"), ["event_id"], "inner"
    )


def build_event_listings(display_events: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_events_to_display`` into one listing per query position.

    Each listing has ``event_ids`` and ``events_json``, both ordered newest first, and ``nearest_km``.
    """
    distance_sql = haversine_km(*QUERY, "lon", "lat")
    event_struct_sql = (
        f"named_struct('id', event_id, 'title', title, 'time', {format_iso_timestamp('event_time')}, 'magnitude', magnitude, "
        f"'lat', lat, 'lon', lon, 'distance_km', {format_decimal('distance_km')})"
    )
    entry_sql = f"struct(recency_rank, event_id, to_json({event_struct_sql}, {_KEEP_NULLS_OPTIONS}) AS json)"
    return (
        display_events.withColumn("distance_km", expr(distance_sql))
        .selectExpr(*SEARCH, "distance_km", f"{entry_sql} AS entry")
        .groupBy(*SEARCH)
        .agg(
            expr("sort_array(collect_list(entry)) AS entries"),
            expr("min(distance_km) AS nearest_km"),
        )
        .selectExpr(
            *QUERY,
            "entries.event_id AS event_ids",
            "array_join(entries.json, ',') events_json",
            "nearest_km",
        )
    )


def attach_listings(verdicts: DataFrame, listings: DataFrame) -> DataFrame:
    """Join verdicts to the event listing for their ``lon`` and ``lat``, and serialize the full alert as ``json``."""
    passthrough_columns = verdicts.drop("lon", "lat").columns
    verdict_json_sql = (
        f"to_json(struct({', '.join(passthrough_columns)}), {_KEEP_NULLS_OPTIONS})"
    )
    events_json_sql = (
        "if(query_lon IS NULL, 'null', concat('[', coalesce(events_json, ''), ']'))"
    )
    return join_lookup(
        with_query_coordinates(verdicts), listings, QUERY, growth=N_NEAREST
    ).selectExpr(
        *passthrough_columns,
        "if(query_lon IS NULL, NULL, coalesce(event_ids, array())) AS event_ids",
        "nearest_km",
        f"""concat(trim(TRAILING '}}' FROM {verdict_json_sql}), ',"events":', {events_json_sql}, '}}') AS json""",
    )


def attach_events(responses: DataFrame, display_events: DataFrame) -> DataFrame:
    """Return one row per response and event displayed at its position.

    A response with no events keeps a single row with ``recency_rank`` 0.
    """
    events = display_events.withColumnRenamed("magnitude", "event_magnitude")
    return join_lookup(
        with_query_coordinates(responses), events, QUERY, growth=N_NEAREST
    ).selectExpr(
        "request_id",
        "coalesce(recency_rank, 0) AS recency_rank",
        "user_id",
        *VERDICT_COLUMNS,
        *(
            "nearness_rank",
            "event_id",
            "title",
            "event_time",
            "event_magnitude",
            "lat",
            "lon",
            "distance_m",
        ),
    )


def compute_region_exposure(
    users: DataFrame,
    geocoder_hits: DataFrame,
    events: DataFrame,
    region_lines: DataFrame,
    forecasts: DataFrame,
    today: date,
) -> DataFrame:
    """Return each region's user count, observed event statistics and current forecast."""
    grid = build_region_grid(region_lines)
    user_counts = (
        locate_users(users, geocoder_hits, grid)
        .groupBy("region_id")
        .agg(expr("count(*) AS n_users"))
    )
    event_stats = (
        events_in_regions(events.select("lon", "lat", "magnitude"), grid)
        .groupBy("region_id")
        .agg(expr("count(*) AS n_events"), expr("max(magnitude) AS max_magnitude"))
    )
    return (
        region_ids(region_lines)
        .join(user_counts, "region_id", "left")
        .join(event_stats, "region_id", "left")
        .join(
            current_forecast(forecasts, today).drop("magnitude_date", "count_date"),
            "region_id",
            "left",
        )
        .fillna({"n_users": 0, "n_events": 0})
    )
