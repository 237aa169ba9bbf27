"""Streaming ingestion into the catalog, either from externally fetched polls or by polling the feed directly."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, desc, expr, window

from tremorlake.functions.dates import LOOKBACK_DAYS
from tremorlake.jobs.catalog import quarantine_rejects
from tremorlake.operators import feed
from tremorlake.operators.catalog import with_month
from tremorlake.operators.ordering import first_per_key
from tremorlake.operators.skew import broadcast_if_small, get_shuffle_partitions
from tremorlake.sources.endpoint import stream_polls, utc_today
from tremorlake.sources.geojson import parse_polls
from tremorlake.store import Store
from tremorlake.streaming.runner import run_foreach_batch
from tremorlake.workspace import (
    run_concurrently,
    materialize,
    materialize_and_count,
    materialize_measured,
)

# Polls overlap by the lookback window, so duplicates of an id keep arriving for that long.
DEDUP_RETENTION = f"{LOOKBACK_DAYS} days"
POLLS_PER_BATCH = 31


def deduplicate_features(
    features: DataFrame, memory: str = DEDUP_RETENTION
) -> DataFrame:
    """Deduplicate a feature stream in update mode, keeping rejected rows and the earliest record so far per id.

    ``memory`` is the window duration: the state store holds ids for the current window and at most the previous one.
    Windows use processing time, so no feature is dropped as late. An id whose state has expired is just emitted again.
    """
    reject_key = expr("if(reason IS NULL, NULL, struct(poll_id, feature_no))").alias(
        "rejected"
    )
    record_struct = f"struct({', '.join([*feed.ARRIVAL_ORDER, 'batch_time', *features.drop(*feed.ARRIVAL_ORDER).columns])})"
    return (
        features.withColumn("batch_time", current_timestamp())
        .withWatermark("batch_time", memory)
        .groupBy(window("batch_time", memory), "event_id", reject_key)
        .agg(
            expr(f"min({record_struct}) AS earliest"),
            expr("max(batch_time) AS last_batch"),
        )
        .filter("earliest.batch_time = last_batch")
        .select(*(f"earliest.{name}" for name in features.columns))
    )


def ingest_polls(
    polls: DataFrame,
    store: Store,
    interval: str | None = None,
    memory: str = DEDUP_RETENTION,
) -> None:
    """Write one catalog row per event, keeping the record from its earliest poll even if polls arrive out of order."""
    catalog = store.catalog

    def write_events(features: DataFrame) -> None:
        updates = feed.find_new_or_earlier_features(
            features, store.event_ids.look_up(feed.filter_valid_features(features))
        )
        updates, metrics = materialize_measured(
            with_month(updates), n_replacing="count_if(NOT is_new)"
        )
        (catalog.upsert if metrics["n_replacing"] else catalog.append)(updates)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        features, n_features = materialize_and_count(batch_df)
        if n_features:
            run_concurrently(
                store.spark,
                lambda: quarantine_rejects(features, store),
                lambda: write_events(features),
            )

    features = parse_polls(polls.repartition(get_shuffle_partitions(polls), "poll_id"))
    run_foreach_batch(
        catalog,
        deduplicate_features(features, memory),
        process_batch,
        interval,
        "update",
    )


def poll_endpoint(
    endpoint: str,
    start_date: date,
    end_date: date | None,
    store: Store,
    polls_per_batch: int = POLLS_PER_BATCH,
    interval: str | None = None,
    hours_per_request: int = 24 * LOOKBACK_DAYS,
) -> DataFrame:
    """Poll a feed for each date from ``start_date`` to ``end_date`` (or today) and return the full poll log.

    Each poll requests the ten days before its date and appends events not yet in the catalog. Unparseable or invalid
    records are counted and quarantined. A request that gets no response stops the stream and leaves its poll pending.
    If ``interval`` is set, the stream keeps running after the backfill and polls at the start of each new day.
    """
    poll_log = store.poll_log

    def run_stream(until_date: date | None, trigger_interval: str | None) -> None:
        polls = stream_polls(
            store.spark, endpoint, start_date, until_date, hours_per_request
        )
        run_foreach_batch(
            poll_log,
            polls,
            lambda batch_df, batch_id: _load_daily_polls(batch_df, batch_id, store),
            trigger_interval,
        )

    def get_last_polled_date() -> date:
        return poll_log.read().agg(F.max("end_date")).first()[
            0
        ] or start_date - timedelta(days=1)

    store.event_ids.build()
    backfill_end_date = min(end_date or date.max, utc_today())
    while (last_polled_date := get_last_polled_date()) < backfill_end_date:
        run_stream(
            min(last_polled_date + timedelta(days=polls_per_batch), backfill_end_date),
            None,
        )
    if interval:
        run_stream(end_date, interval)
    return poll_log.read().drop("batch", "through")


def _load_daily_polls(batch_df: DataFrame, batch_id: int, store: Store) -> None:
    """Load a micro-batch of daily polls. The poll log is written last, so any logged batch is fully committed."""
    catalog, poll_log = store.catalog, store.poll_log
    previous_stats = poll_log.read().orderBy(desc("end_date")).limit(1)
    last_batch_id, logged_version = previous_stats.select(
        "batch", "through"
    ).first() or (None, None)
    if batch_id == last_batch_id:
        return
    responses = materialize(batch_df)
    features = materialize(parse_polls(responses.filter("poll_id IS NOT NULL")))
    valid_features = feed.filter_valid_features(features)
    existing_ids = (
        store.event_ids.look_up(valid_features)
        .groupBy("event_id")
        .agg(expr("collect_set(poll_id) AS stored_by"))
    )
    # An interrupted attempt may already have written these events. They still count as new for this poll.
    new_events, metrics = materialize_measured(
        first_per_key(valid_features, ["event_id"], ["end_date", *feed.ARRIVAL_ORDER])
        .join(existing_ids, "event_id", "left")
        .filter("stored_by IS NULL OR array_contains(stored_by, poll_id)"),
        n_stored_before="count(stored_by)",
    )
    if logged_version != catalog.version():
        replayed_ids = broadcast_if_small(
            new_events.filter("stored_by IS NOT NULL").select("event_id"),
            metrics["n_stored_before"],
        )
        other_events = catalog.read().join(replayed_ids, "event_id", "left_anti")
        previous_stats = other_events.selectExpr(
            "count(*) AS catalog_size", "max(event_time) AS newest_time"
        )
    run_concurrently(
        store.spark,
        lambda: quarantine_rejects(features, store),
        lambda: catalog.append(with_month(new_events.filter("stored_by IS NULL"))),
    )
    catalog.merge_small_commits()
    poll_summaries = feed.summarize_poll_days(
        responses, features, new_events, previous_stats
    )
    poll_log.append(
        poll_summaries.selectExpr(
            "*", f"{batch_id}L AS batch", f"{catalog.version()}L AS through"
        )
    )
