"""Definitions of the tables shared by batch and streaming jobs, stored under one root directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.catalog import with_month
from tremorlake.operators.published import dated
from tremorlake.sources.id_table import IdTable
from tremorlake.sources.stored import StoredTable
from tremorlake.sources.tables import SCHEMAS, SERIES_KEY_COLUMNS, read_table
from tremorlake.spatial.neighbours import QUERY
from tremorlake.spatial.site_index import SiteIndex
from tremorlake.workspace import new_scratch_path


@dataclass(frozen=True)
class Store:
    """A root directory of maintained tables, reports and exports.

    If ``data_dir`` is set, the catalog, users and published forecasts are seeded from the tables in that directory.
    """

    spark: SparkSession
    folder: str
    data_dir: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, data_dir: str | None = None
    ) -> "Store":
        """Return the store in ``folder``, defaulting to a new one in the shared checkpoint directory."""
        return cls(
            spark,
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store"),
            data_dir,
        )

    def path(self, name: str) -> str:
        """Return the path of a table, report or export."""
        return f"{self.folder}/{name}"

    def tables(self) -> dict[str, StoredTable]:
        """Return the maintained tables, keyed by name."""
        members = {
            name: getattr(self, name)
            for name, member in vars(Store).items()
            if isinstance(member, property)
        }
        return {
            name: member
            for name, member in members.items()
            if isinstance(member, StoredTable)
        }

    @property
    def catalog(self) -> StoredTable:
        """The event catalog, partitioned by month. Events from the feed record their source poll and feature."""
        schema = f"{SCHEMAS['earthquakes']}, poll_id bigint, fetched_at timestamp, feature_no int, event_month string"
        seed = self._seed("earthquakes", with_month)
        return StoredTable(
            self.spark,
            self.path("catalog"),
            schema,
            ["event_id"],
            seed,
            partition_by=["event_month"],
        )

    @property
    def event_ids(self) -> IdTable:
        """A bucketed lookup table of catalog event ids, each with its source poll, feature and fetch time."""
        schema = "event_id string, fetched_at timestamp, poll_id bigint, feature_no int"
        return IdTable(self.catalog, self.path("event_ids"), schema)

    @property
    def event_index(self) -> SiteIndex:
        """A spatial index of the catalog events that have coordinates, with all event columns shown in alerts."""
        schema = (
            "event_id string, lon double, lat double, event_time timestamp, known_at timestamp, polled boolean, "
            "title string, magnitude double"
        )
        return SiteIndex(
            self.spark,
            self.path("event_index"),
            schema,
            "event_id",
            details=["title", "magnitude"],
        )

    @property
    def poll_log(self) -> StoredTable:
        """An audit log of daily endpoint polls, each with its ``batch`` id and the resulting catalog version."""
        schema = (
            "end_date date, start_date date, n_responses bigint, n_failed bigint, n_invalid bigint, n_known bigint, "
            "n_stored bigint, catalog_size bigint, newest_time timestamp, batch bigint, through bigint"
        )
        return StoredTable(self.spark, self.path("poll_log"), schema, ["end_date"])

    @property
    def quarantine(self) -> StoredTable:
        """Rejected feed documents and features, with the rejection reason."""
        schema = "poll_id bigint, feature_no int, event_id string, reason string"
        return StoredTable(
            self.spark, self.path("quarantine"), schema, ["poll_id", "feature_no"]
        )

    @property
    def users(self) -> StoredTable:
        """Users, each with their originating sign-up and latest address change, if any."""
        schema = f"{SCHEMAS['app_users']}, signup_id bigint, change_id bigint, changed_at timestamp"
        return StoredTable(
            self.spark, self.path("users"), schema, ["user_id"], self._seed("app_users")
        )

    @property
    def orphan_changes(self) -> StoredTable:
        """Address changes with no matching user."""
        schema = "change_id bigint, changed_at timestamp, user_id bigint"
        return StoredTable(
            self.spark, self.path("orphan_changes"), schema, ["change_id"]
        )

    @property
    def published(self) -> StoredTable:
        """Published forecasts. Externally delivered rows have a ``file_id``; internally generated rows have a ``kind``.

        A series is written only when it changes. A withdrawn series is stored as one tombstone row with a null date.
        """
        schema = (
            "metric string, region_id bigint, fecha date, val double, "
            "file_id bigint, kind string, fold int, step int, actual double"
        )
        seed = self._seed("published_forecasts", dated)
        return StoredTable(
            self.spark,
            self.path("published"),
            schema,
            SERIES_KEY_COLUMNS,
            seed,
            unique=False,
        )

    @property
    def panel(self) -> StoredTable:
        """Additive daily aggregates of the catalog per region. Polled events are aggregated separately."""
        return self._panel("panel")

    @property
    def live_panel(self) -> StoredTable:
        """The same aggregates as ``panel``, computed from an event stream."""
        return self._panel("live_panel")

    @property
    def neighbours(self) -> StoredTable:
        """The nearest streamed events so far for each query position, sorted by ascending distance."""
        nearest_type = "array<struct<distance_km: double, event_id: string, event_time: timestamp>>"
        schema = f"query_lon double, query_lat double, nearest {nearest_type}"
        return StoredTable(self.spark, self.path("neighbours"), schema, QUERY)

    @property
    def windows(self) -> StoredTable:
        """A sliding window of the latest streamed dates and values per series; partial until enough have arrived."""
        schema = (
            "metric string, region_id bigint, dates array<date>, vals array<double>"
        )
        return StoredTable(self.spark, self.path("windows"), schema, SERIES_KEY_COLUMNS)

    @property
    def answers(self) -> StoredTable:
        """Responses to alert requests."""
        schema = "request_id bigint, user_id bigint, status string, region_id bigint, magnitude double, quake_count bigint"
        return StoredTable(self.spark, self.path("answers"), schema, ["request_id"])

    @property
    def timely_answers(self) -> StoredTable:
        """Full point-in-time responses to alert requests, using the address and events as of the request time."""
        schema = (
            "request_id bigint, user_id bigint, change_id bigint, status string, region_id bigint, magnitude double, "
            "quake_count bigint, event_ids array<string>, n_polled bigint, farthest_km double"
        )
        return StoredTable(
            self.spark, self.path("timely_answers"), schema, ["request_id"]
        )

    def _panel(self, name: str) -> StoredTable:
        """Define a panel table. ``through`` is the last catalog version or micro-batch id merged into each row."""
        schema = (
            "region_id bigint, fecha date, polled boolean, n_events bigint, n_magnitudes bigint, magnitude_sum double, "
            "through bigint"
        )
        return StoredTable(
            self.spark, self.path(name), schema, ["region_id", "fecha", "polled"]
        )

    def _seed(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame | None:
        return (
            transform(read_table(self.spark, self.data_dir, name))
            if self.data_dir
            else None
        )
