"""Queries for the map layers and the published forecasts they display."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.forecasting.errors import errors, mean_curve
from tremorlake.jobs.publishing import export_map_layers
from tremorlake.operators import layers, published
from tremorlake.operators.panels import dense_panel
from tremorlake.plans.common import TODAY
from tremorlake.sources.tables import SERIES_KEY_COLUMNS, read_table, read_tables
from tremorlake.sources.wide_csv import read_wide_files, wide_lines, write_wide_csv
from tremorlake.store import Store


def magnitude_heat(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Build the magnitude heatmap layer, one weighted point per bounding box, for ``day`` or all forecast dates."""
    return layers.magnitude_layer(
        *read_tables(spark, data_dir, "region_boxes", "published_forecasts"), day
    )


def count_heat(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Build the event-count heatmap layer (log-scaled weights, integer counts) for ``day`` or all forecast dates."""
    return layers.count_layer(
        *read_tables(spark, data_dir, "region_boxes", "published_forecasts"), day
    )


def observed_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed earthquakes into daily heatmap layers on a one-degree grid."""
    return layers.observed_layer(read_table(spark, data_dir, "earthquakes"))


def plate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plate boundaries as drawable lines, split where they cross the antimeridian."""
    return layers.split_at_antimeridian(read_table(spark, data_dir, "plate_vertices"))


def export_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both heatmap layers for each date and the plate boundaries as JSON, and return the layer index."""
    tables = read_tables(
        spark, data_dir, "region_boxes", "published_forecasts", "plate_vertices"
    )
    return export_map_layers(*tables, Store.at(spark, output))


def event_plate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest plate boundary vertex and its distance for each earthquake."""
    return layers.nearest_plate_vertex(
        *read_tables(spark, data_dir, "earthquakes", "plate_vertices")
    )


def forecast_date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last forecast date for each metric."""
    return published.date_extent(read_table(spark, data_dir, "published_forecasts"))


def map_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag map requests for dates that the forecasts do not cover."""
    return published.request_coverage(
        *read_tables(spark, data_dir, "app_requests", "published_forecasts")
    )


def current_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each region's magnitude and count forecasts for ``today``, falling back to the latest date."""
    return published.current_forecast(
        read_table(spark, data_dir, "published_forecasts"), today
    )


def forecast_on_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 21)
) -> DataFrame:
    """Return each region's forecast values for ``day``, filling missing values with 0."""
    return published.values_on_day(
        *read_tables(spark, data_dir, "published_forecasts", "region_boxes"), day
    )


def export_wide_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the published forecasts as wide CSV files, then read back and return their rows."""
    panel = published.dated(read_table(spark, data_dir, "published_forecasts"))
    csv_dir = write_wide_csv(panel, Store.at(spark, output).path("published_csv"))
    return wide_lines(read_wide_files(spark, csv_dir)).selectExpr(
        "metric",
        "fecha",
        "bigint(size(vals)) AS n_columns",
        "bigint(size(array_compact(vals))) AS n_filled",
        "vals",
    )


def _read_published_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, events, region_boxes = read_tables(
        spark, data_dir, "published_forecasts", "earthquakes", "region_boxes"
    )
    return published.join_actuals(forecasts, dense_panel(events, region_boxes))


def published_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-region error metrics for the published forecasts against catalog actuals."""
    return errors(
        _read_published_with_actuals(spark, data_dir),
        SERIES_KEY_COLUMNS,
        "count(*) AS n_days",
    )


def published_mean_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actuals and published forecasts, averaged across regions."""
    return mean_curve(_read_published_with_actuals(spark, data_dir))
