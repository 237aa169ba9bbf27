"""Shared defaults and input readers for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.skew import repartition_if_small
from tremorlake.sources.geojson import parse_polls
from tremorlake.sources.tables import read_table, read_tables

# Queries never read the system clock, so reruns are deterministic. Pass a date to override this default.
TODAY = date(2025, 1, 22)


def read_events_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the event catalog and the lines of the region file."""
    return read_tables(spark, data_dir, "earthquakes", "region_boxes")


def read_polled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored polls and parse each feature into event columns and a rejection reason, if any."""
    return parse_polls(
        repartition_if_small(
            read_table(spark, data_dir, "feed_polls"), "poll_id"
        ).dropDuplicates(["poll_id"])
    )
