"""Filters and aggregations for the event catalog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.dates import LOOKBACK_DAYS, in_lookback, utc_month
from tremorlake.functions.geo import is_valid_position, floor_degree

CELL_COLUMNS = ["cell_lon", "cell_lat"]


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep rows whose coordinates are non-null and within the valid range."""
    return events.filter(is_valid_position())


def with_month(events: DataFrame) -> DataFrame:
    """Add ``event_month``, the catalog's partition column."""
    return events.drop("event_month").selectExpr(
        "*", f"{utc_month('event_time')} AS event_month"
    )


def filter_lookback_window(
    events: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep events from the ``days`` full UTC days before ``as_of``, pruning ``event_month`` partitions if present."""
    if "event_month" in events.columns:
        events = events.filter(
            f"event_month BETWEEN '{as_of - timedelta(days=days):%Y-%m}' AND '{as_of:%Y-%m}'"
        )
    return events.filter(in_lookback("event_time", as_of, days))


def with_degree_cell(events: DataFrame) -> DataFrame:
    """Keep events with valid coordinates and add the south-west corner of their one-degree grid cell."""
    return filter_valid_coordinates(events).selectExpr(
        "*", f"{floor_degree('lon')} AS cell_lon", f"{floor_degree('lat')} AS cell_lat"
    )


def monthly_inventory(catalog: DataFrame) -> DataFrame:
    """Compute event counts, time range and maximum magnitude per ``event_month`` and network."""
    return catalog.groupBy("event_month", "network").agg(
        expr("count(*) AS n_events"),
        expr(f"count_if({is_valid_position()}) AS n_located"),
        expr("count(magnitude) AS n_with_magnitude"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
        expr("max(magnitude) AS max_magnitude"),
    )
