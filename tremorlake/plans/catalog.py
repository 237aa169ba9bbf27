"""Queries on the feed and the event catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.dates import LOOKBACK_DAYS, format_iso_timestamp, utc_date
from tremorlake.jobs.catalog import export_for_database, import_events, merge_revisions
from tremorlake.operators import feed
from tremorlake.operators.catalog import filter_lookback_window
from tremorlake.operators.skew import repartition_if_small
from tremorlake.plans.common import read_polled_features
from tremorlake.sources.tables import read_table
from tremorlake.store import Store
from tremorlake.workspace import materialize


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "earthquakes")


def feed_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid feed documents and features with their rejection reasons."""
    quarantine = Store.at(spark, output).quarantine
    quarantine.append_missing(
        feed.get_rejected_features(read_polled_features(spark, data_dir))
    )
    return quarantine.read()


def poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, rejected, previously seen and newly stored features in each poll."""
    features = materialize(
        read_polled_features(spark, data_dir).select(
            *feed.ARRIVAL_ORDER, "event_id", "reason"
        )
    )
    return feed.summarize_polls(
        read_table(spark, data_dir, "feed_polls"),
        features,
        _read_events(spark, data_dir),
    )


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events with later feed revisions that first-write-wins loading does not apply."""
    return feed.find_unapplied_revisions(
        read_polled_features(spark, data_dir), _read_events(spark, data_dir)
    )


def merge_revised_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the catalog, keeping the latest revision of each event."""
    return merge_revisions(
        read_polled_features(spark, data_dir), Store.at(spark, output, data_dir)
    )


def feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's reporting delay for new events, in days, to validate the polling window."""
    return feed.compute_reporting_delays(
        read_polled_features(spark, data_dir), _read_events(spark, data_dir)
    )


def feed_distinct_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events per day across overlapping polls."""
    return feed.estimate_distinct_ids_per_day(read_polled_features(spark, data_dir))


def import_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the catalog into a table partitioned by month, then read it back and return summary statistics."""
    return import_events(_read_events(spark, data_dir), Store.at(spark, output))


def export_spatial_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalog as load files for the spatial database, with 2-D and 3-D points, and read them back."""
    return export_for_database(
        repartition_if_small(_read_events(spark, data_dir)), Store.at(spark, output)
    )


def recent_events(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 10),
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The events of the whole UTC days before a date, with their time as day, epoch milliseconds and ISO text."""
    return filter_lookback_window(
        _read_events(spark, data_dir), as_of, days
    ).selectExpr(
        "event_id",
        "event_time",
        f"{utc_date('event_time')} AS fecha",
        "unix_millis(event_time) AS epoch_ms",
        f"{format_iso_timestamp('event_time')} AS iso_time",
        "magnitude",
        "lon",
        "lat",
    )
