"""Queries on daily activity per region."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.panels import (
    export_panels,
    update_panel_incrementally,
    read_activity,
)
from tremorlake.operators.catalog import with_month
from tremorlake.operators.feed import get_first_seen_features
from tremorlake.operators.panels import cumulative_counts, daily_activity
from tremorlake.plans.common import read_events_and_lines, read_polled_features
from tremorlake.sources.tables import read_table
from tremorlake.store import Store


def daily_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, mean magnitude and heatmap weight per region and day."""
    return daily_activity(*read_events_and_lines(spark, data_dir))


def cumulative_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's gap-filled daily counts with a running total."""
    return cumulative_counts(*read_events_and_lines(spark, data_dir))


def export_daily_panels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export mean magnitude and event count per region and day as wide-format model input files."""
    return export_panels(
        *read_events_and_lines(spark, data_dir), Store.at(spark, output)
    )


def update_daily_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly polled events to the catalog and merge them into the stored daily panel, including late arrivals."""
    store = Store.at(spark, output, data_dir)
    store.catalog.append_missing(
        with_month(get_first_seen_features(read_polled_features(spark, data_dir)))
    )
    update_panel_incrementally(read_table(spark, data_dir, "region_boxes"), store)
    return read_activity(store.panel)
