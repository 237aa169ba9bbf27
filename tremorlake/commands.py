"""Commands that run the service on external sources: a feed, GeoJSON and CSV files, or a database.

``store`` is the folder that a command maintains. If ``data_dir`` is set, its tables seed the store's catalog, users
and published forecasts; pass the same ``data_dir`` on every run.
"""

import os
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tremorlake.forecasting import cross_region, per_series, pooled
from tremorlake.forecasting.tuning import N_TRIALS
from tremorlake.functions.dates import LOOKBACK_DAYS
from tremorlake.jobs import catalog, retention
from tremorlake.jobs import forecast as model_jobs
from tremorlake.jobs.alerts import (
    deliver_alerts,
    deliver_alert_responses,
    update_event_index,
)
from tremorlake.jobs.publishing import export_map_layers, publish_files
from tremorlake.jobs.regions import check_region_file
from tremorlake.operators.catalog import monthly_inventory
from tremorlake.sources.database import Database
from tremorlake.sources.geojson import stream_poll_files
from tremorlake.sources.ordered_csv import read_plate_file, read_region_file
from tremorlake.sources.tables import COUNT, MAGNITUDE, SCHEMAS
from tremorlake.sources.wide_csv import read_wide_csv
from tremorlake.store import Store
from tremorlake.streaming.polls import ingest_polls, poll_endpoint

PASSWORD_VARIABLE = "TREMORLAKE_DATABASE_PASSWORD"
LEARNERS = {"per_series": per_series, "pooled": pooled, "cross_region": cross_region}
Learner = Literal["per_series", "pooled", "cross_region"]


def fetch(
    spark: SparkSession,
    endpoint: str,
    landing: str,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    hours: int = 24,
) -> DataFrame:
    """Download the ``days`` days before ``as_of`` from a feed as GeoJSON files, ``hours`` hours per request."""
    return catalog.fetch_events(
        spark, endpoint, as_of - timedelta(days=days), as_of, landing, hours
    )


def ingest(
    spark: SparkSession, source: str, store: str, data_dir: str | None = None
) -> DataFrame:
    """Load new events from a folder of GeoJSON files into the catalog."""
    return monthly_inventory(
        catalog.ingest_files(source, Store.at(spark, store, data_dir))
    )


def watch(
    spark: SparkSession,
    source: str,
    store: str,
    data_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest a folder of GeoJSON files as a stream, reading each file only once."""
    target_store = Store.at(spark, store, data_dir)
    ingest_polls(stream_poll_files(spark, source), target_store, interval)
    return monthly_inventory(target_store.catalog.read())


def poll(
    spark: SparkSession,
    endpoint: str,
    store: str,
    first: date,
    last: date | None = None,
    data_dir: str | None = None,
    interval: str | None = None,
    hours: int = 24 * LOOKBACK_DAYS,
) -> DataFrame:
    """Poll a feed for each day with a ten-day lookback and store the new events. Reruns make only pending requests.

    ``last`` defaults to today. If ``interval`` is set, polling continues as new days become available.
    """
    target_store = Store.at(spark, store, data_dir)
    return poll_endpoint(
        endpoint, first, last, target_store, interval=interval, hours_per_request=hours
    )


def export_database(
    spark: SparkSession, store: str, data_dir: str | None = None
) -> DataFrame:
    """Export the stored catalog as files for loading into a PostGIS table with PostgreSQL's COPY."""
    target_store = Store.at(spark, store, data_dir)
    return catalog.export_for_database(target_store.catalog.read(), target_store)


def import_database(
    spark: SparkSession,
    url: str,
    store: str,
    user: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Import events and users over JDBC. The password is read from TREMORLAKE_DATABASE_PASSWORD."""
    credentials = {"user": user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        url, {name: value for name, value in credentials.items() if value}, connections
    )
    return catalog.import_database(database, Store.at(spark, store))


def check_regions(spark: SparkSession, region_file: str, store: str) -> DataFrame:
    """Validate a region CSV file and report its unusable lines."""
    return check_region_file(
        read_region_file(spark, region_file), Store.at(spark, store)
    )


def forecast(
    spark: SparkSession,
    magnitude_csv: str,
    count_csv: str,
    store: str,
    learner: Learner = "per_series",
    n_trials: int = N_TRIALS,
    refit: bool = False,
    horizon: int = 1,
) -> DataFrame:
    """Tune, backtest, forecast and explain using wide-format CSV files of magnitude and count history."""
    history_df = read_wide_csv(spark, magnitude_csv, MAGNITUDE).unionByName(
        read_wide_csv(spark, count_csv, COUNT)
    )
    return model_jobs.run_forecast(
        history_df, Store.at(spark, store), LEARNERS[learner], n_trials, refit, horizon
    )


def refresh(
    spark: SparkSession,
    region_file: str,
    store: str,
    data_dir: str | None = None,
    n_trials: int = N_TRIALS,
    learner: Learner = "per_series",
) -> DataFrame:
    """Export the stored catalog's panels, run the model, and publish and export its predictions."""
    target_store = Store.at(spark, store, data_dir)
    region_lines_df = read_region_file(spark, region_file)
    return model_jobs.refresh(
        target_store.catalog.read(),
        region_lines_df,
        target_store,
        n_trials,
        learner=LEARNERS[learner],
    )


def publish(
    spark: SparkSession, source: str, store: str, data_dir: str | None = None
) -> DataFrame:
    """Publish the wide-format forecast files in the ``metric=<name>`` partitions of a source folder."""
    return publish_files(source, Store.at(spark, store, data_dir))


def alerts(
    spark: SparkSession,
    region_file: str,
    geocoder_hits: str,
    store: str,
    today: date,
    data_dir: str | None = None,
) -> DataFrame:
    """Deliver an alert to every stored user, based on the stored catalog and forecasts."""
    target_store = Store.at(spark, store, data_dir)
    hits_df = spark.read.schema(SCHEMAS["geocoder_hits"]).parquet(geocoder_hits)
    users_df = target_store.users.read()
    events_df = target_store.catalog.read()
    forecasts_df = target_store.published.read()
    return deliver_alerts(
        users_df,
        hits_df,
        events_df,
        read_region_file(spark, region_file),
        forecasts_df,
        today,
        target_store,
    )


def answer(
    spark: SparkSession,
    requests: str,
    region_file: str,
    geocoder_hits: str,
    store: str,
    data_dir: str | None = None,
) -> DataFrame:
    """Deliver full responses to a Parquet table of alert requests, using the stored users, forecasts and event index.

    The first run builds the index. Later runs read only new catalog commits and index files near the requesting users.
    """
    target_store = Store.at(spark, store, data_dir)
    requests_df = spark.read.schema(SCHEMAS["app_requests"]).parquet(requests)
    hits_df = spark.read.schema(SCHEMAS["geocoder_hits"]).parquet(geocoder_hits)
    users_df = target_store.users.read()
    region_lines_df = read_region_file(spark, region_file)
    forecasts_df = target_store.published.read()
    update_event_index(target_store)
    return deliver_alert_responses(
        requests_df,
        users_df,
        hits_df,
        target_store.event_index,
        region_lines_df,
        forecasts_df,
        target_store,
    )


def map_layers(
    spark: SparkSession,
    region_file: str,
    plate_file: str,
    store: str,
    data_dir: str | None = None,
) -> DataFrame:
    """Export heatmaps of the stored forecasts, along with plate boundaries, as JSON map layers."""
    target_store = Store.at(spark, store, data_dir)
    region_lines_df = read_region_file(spark, region_file)
    vertices_df = read_plate_file(spark, plate_file)
    return export_map_layers(
        region_lines_df, target_store.published.read(), vertices_df, target_store
    )


def compact(
    spark: SparkSession,
    table: Literal[
        "catalog",
        "quarantine",
        "users",
        "orphan_changes",
        "panel",
        "live_panel",
        "neighbours",
        "windows",
    ],
    store: str,
    data_dir: str | None = None,
) -> DataFrame:
    """Compact a stored table into a single commit, after which its earlier commit folders are no longer read."""
    stored_table = getattr(Store.at(spark, store, data_dir), table)
    stored_table.compact()
    return stored_table.read()


def spent_folders(spark: SparkSession, store: str) -> DataFrame:
    """List obsolete commit folders and their sizes. No job will read them again, so a retention policy can delete them."""
    return retention.find_obsolete_folders(Store.at(spark, store))
