"""Deduplicate overlapping polls and compare them with the catalog. ``features`` is always ``parse_polls`` output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tremorlake.functions.dates import LOOKBACK_DAYS, utc_date
from tremorlake.functions.geo import haversine_km, is_valid_position
from tremorlake.operators.ordering import first_per_key, last_per_key
from tremorlake.operators.skew import probe_join
from tremorlake.sources.geojson import DOCUMENT_LEVEL_FEATURE_NO
from tremorlake.sources.tables import EVENT_COLUMNS

ARRIVAL_ORDER = ["fetched_at", "poll_id", "feature_no"]
MICROSECONDS_PER_DAY = 86_400_000_000
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def filter_valid_features(features: DataFrame) -> DataFrame:
    """Return the features that have an id, an event time and valid coordinates."""
    return features.filter("reason IS NULL").drop("reason")


def get_rejected_features(features: DataFrame) -> DataFrame:
    """Return the documents and features that failed validation, with the rejection reason."""
    event_id_sql = "if(reason = 'no_id', NULL, event_id) AS event_id"
    return features.filter("reason IS NOT NULL").selectExpr(
        "poll_id", "feature_no", event_id_sql, "reason"
    )


def get_first_seen_features(features: DataFrame) -> DataFrame:
    """Return the earliest valid feature for each event id, by arrival order."""
    return first_per_key(filter_valid_features(features), ["event_id"], ARRIVAL_ORDER)


def get_latest_revisions(features: DataFrame) -> DataFrame:
    """Return the latest valid feature for each event id, by arrival order."""
    return last_per_key(filter_valid_features(features), ["event_id"], ARRIVAL_ORDER)


def find_new_events(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return first-seen features not in the catalog. All ids are checked, since a revision may change the event time."""
    return probe_join(
        get_first_seen_features(features),
        catalog.select("event_id"),
        ["event_id"],
        "left_anti",
    )


def find_new_or_earlier_features(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return new events (``is_new``) and features that were fetched before the version stored in the catalog.

    Upserting these makes the catalog independent of the order in which polls are loaded. ``catalog`` may also contain
    superseded rows.
    """
    arrival_struct = f"struct({', '.join(ARRIVAL_ORDER)})"
    stored_arrivals = catalog.selectExpr("event_id", f"{arrival_struct} AS stored")
    first_seen = first_per_key(
        probe_join(
            get_first_seen_features(features), stored_arrivals, ["event_id"], "left"
        ),
        ["event_id"],
        ["stored"],
    )
    # Imported or revised rows have no fetch time. Nulls sort first, so no feature can precede them.
    return (
        first_seen.selectExpr("*", "stored IS NULL AS is_new")
        .filter(f"is_new OR {arrival_struct} < stored")
        .drop("stored")
    )


def find_catalog_changes(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest revisions that differ from the catalog, with ``outcome`` 'inserted' or 'updated'."""
    event_struct = f"struct({', '.join(EVENT_COLUMNS)})"
    return (
        probe_join(
            get_latest_revisions(features),
            catalog.selectExpr("event_id", f"{event_struct} AS stored"),
            ["event_id"],
            "left",
        )
        .filter(f"NOT stored <=> {event_struct}")
        .selectExpr("*", "if(stored IS NULL, 'inserted', 'updated') AS outcome")
        .drop("stored")
    )


def find_unapplied_revisions(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return stored events whose time, magnitude or position differs from the latest revision, with the differences."""
    compared_columns = ["event_time", "magnitude", "lon", "lat"]
    revisions = get_latest_revisions(
        features.select("event_id", *compared_columns, *ARRIVAL_ORDER, "reason")
    )
    values_struct = f"struct({', '.join(compared_columns)})"
    distance_sql = haversine_km("stored.lon", "stored.lat", "lon", "lat")
    return (
        probe_join(
            revisions,
            catalog.selectExpr("event_id", f"{values_struct} AS stored"),
            ["event_id"],
            "inner",
        )
        .filter(f"NOT stored <=> {values_struct}")
        .selectExpr(
            "event_id",
            "poll_id",
            "stored.magnitude AS stored_magnitude",
            "magnitude AS feed_magnitude",
            "unix_millis(event_time) - unix_millis(stored.event_time) AS time_shift_ms",
            f"if({is_valid_position('stored.lon', 'stored.lat')}, {distance_sql}, NULL) AS moved_km",
        )
    )


def summarize_polls(
    polls: DataFrame, features: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report whether each poll was readable and count its invalid, already known and newly stored features."""
    feature_counts = features.groupBy("poll_id").agg(
        expr(f"min(feature_no) != {DOCUMENT_LEVEL_FEATURE_NO} AS readable"),
        expr(f"count_if(feature_no != {DOCUMENT_LEVEL_FEATURE_NO}) AS n_features"),
        expr("count_if(reason IS NULL) AS n_valid"),
    )
    stored_counts = (
        find_new_events(features, catalog)
        .groupBy("poll_id")
        .agg(expr("count(*) AS n_stored"))
    )
    return (
        polls.select("poll_id", "fetched_at")
        .dropDuplicates(["poll_id"])
        .join(feature_counts, "poll_id", "left")
        .join(stored_counts, "poll_id", "left")
        .fillna({"readable": True, "n_features": 0, "n_valid": 0, "n_stored": 0})
        .selectExpr(
            "poll_id",
            "fetched_at",
            "readable",
            "n_features",
            "n_features - n_valid AS n_invalid",
            "n_valid - n_stored AS n_known",
            "n_stored",
        )
    )


def summarize_poll_days(
    responses: DataFrame,
    features: DataFrame,
    inserted: DataFrame,
    initial_stats: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize daily polls by ``end_date``: response and feature counts, and the resulting catalog statistics.

    ``inserted`` holds the added features. ``initial_stats`` is one row: the prior ``catalog_size`` and ``newest_time``.
    """
    error_flags = (
        f"feature_no = {DOCUMENT_LEVEL_FEATURE_NO} AS failed",
        "reason IS NOT NULL AND NOT failed AS invalid",
    )
    return (
        responses.selectExpr("end_date", "poll_id AS response")
        .unionByName(
            features.selectExpr("end_date", *error_flags, "reason IS NULL AS valid"),
            allowMissingColumns=True,
        )
        .unionByName(
            inserted.select("end_date", "event_time"), allowMissingColumns=True
        )
        .groupBy("end_date")
        .agg(
            expr("count(response) AS n_responses"),
            *(
                expr(f"count_if({status}) AS n_{status}")
                for status in ("failed", "invalid", "valid")
            ),
            expr("count(event_time) AS n_stored"),
            expr("max(event_time) AS newest"),
        )
        .withColumn(
            "before",
            initial_stats.select(struct("catalog_size", "newest_time")).scalar(),
        )
        .selectExpr(
            "end_date",
            f"date_sub(end_date, {lookback_days}) AS start_date",
            *(
                "n_responses",
                "n_failed",
                "n_invalid",
                "n_valid - n_stored AS n_known",
                "n_stored",
            ),
            "before.catalog_size + sum(n_stored) OVER (ORDER BY end_date) AS catalog_size",
            "greatest(before.newest_time, max(newest) OVER (ORDER BY end_date)) AS newest_time",
        )
    )


def compute_reporting_delays(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count new events by network and reporting delay in whole days, with the cumulative share per network."""
    delay_micros = "(unix_micros(fetched_at) - unix_micros(event_time))"
    delay_days = f"int(({delay_micros} - pmod({delay_micros}, {MICROSECONDS_PER_DAY})) DIV {MICROSECONDS_PER_DAY})"
    cumulative_share = "sum(n_events) OVER (PARTITION BY network ORDER BY days_late) / sum(n_events) OVER (PARTITION BY network)"
    return (
        find_new_events(
            features.select(
                "event_id", "event_time", "network", *ARRIVAL_ORDER, "reason"
            ),
            catalog,
        )
        .selectExpr("network", f"{delay_days} AS days_late")
        .groupBy("network", "days_late")
        .agg(expr("count(*) AS n_events"))
        .selectExpr("*", f"{cumulative_share} AS share_seen")
    )


def estimate_distinct_ids_per_day(features: DataFrame) -> DataFrame:
    """Return the exact count of valid features and a HyperLogLog estimate of distinct ids for each event date."""
    return (
        filter_valid_features(features)
        .selectExpr(f"{utc_date('event_time')} AS fecha", "event_id")
        .groupBy("fecha")
        .agg(
            expr("count(*) AS n_copies"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(event_id, {SKETCH_BITS})) AS n_ids"
            ),
        )
    )
