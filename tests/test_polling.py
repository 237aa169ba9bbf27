"""Test feed polling, deduplication state and ID lookups. All responses, including malformed ones, are synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    day,
    make_feed_response,
    make_events_df,
    feature,
    timestamp_at_day,
    to_sorted_rows,
    table,
)
from tremorlake.operators.catalog import with_month
from tremorlake.sources import id_table, stored
from tremorlake.sources.id_table import IdTable
from tremorlake.sources.tables import stream_table
from tremorlake.streaming.polls import ingest_polls, poll_endpoint
from tremorlake.workspace import FIXED_PLANS, session_settings

FEED_RESPONSES = {
    10: make_feed_response(
        feature("e00000", 0), feature("a", 8), feature("a", 9), feature("", 9)
    ),
    11: "<html>Busy</html>",
    12: make_feed_response(feature("a", 11), feature("late", 3), feature("b", 11)),
    13: make_feed_response(),
}
EXPECTED_POLL_STATS = [
    (day(10), day(0), 1, 0, 1, 2, 1, 2, timestamp_at_day(8)),
    (day(11), day(1), 1, 1, 0, 0, 0, 2, timestamp_at_day(8)),
    (day(12), day(2), 1, 0, 0, 1, 2, 4, timestamp_at_day(11)),
    (day(13), day(3), 1, 0, 0, 0, 0, 4, timestamp_at_day(11)),
]


def make_fake_endpoint(directory: Path, *days: int) -> str:
    """Create a file-backed endpoint that serves polls for the given days and fails for any other day."""
    directory.mkdir()
    for day_offset in days:
        (directory / f"{day(day_offset - 10)}_{day(day_offset)}").write_text(
            FEED_RESPONSES[day_offset]
        )
    return directory.as_uri() + "/{start}_{end}"


def test_restart_fetches_only_pending_polls(spark, store, tmp_path):
    store.catalog.replace(with_month(make_events_df(spark, [(1.0, 1.0)])))
    with pytest.raises(StreamingQueryException, match=f"{day(12)} failed"):
        poll_endpoint(
            make_fake_endpoint(tmp_path / "early", 10, 11, 13),
            day(10),
            day(13),
            store,
            polls_per_batch=2,
        )
    assert store.poll_log.read().count() == 2
    assert (
        to_sorted_rows(
            poll_endpoint(
                make_fake_endpoint(tmp_path / "late", 12, 13), day(10), day(13), store
            )
        )
        == EXPECTED_POLL_STATS
    )
    assert (
        to_sorted_rows(
            poll_endpoint(
                make_fake_endpoint(tmp_path / "none"), day(10), day(13), store
            )
        )
        == EXPECTED_POLL_STATS
    )
    assert to_sorted_rows(store.quarantine.read(), "reason") == [
        ("bad_document",),
        ("no_id",),
    ]


@pytest.mark.parametrize("stopped_after", ["catalog", "poll_log"])
def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    spark, store, tmp_path, monkeypatch, stopped_after
):
    def commit_then_fail(session, writer, location, kind, commit=stored.commit):
        commit(session, writer, location, kind)
        if location == store.path(stopped_after):
            raise OSError("stopped")

    store.catalog.replace(with_month(make_events_df(spark, [(1.0, 1.0)])))
    endpoint = make_fake_endpoint(tmp_path / "feed", *FEED_RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stored, "commit", commit_then_fail)
        poll_endpoint(endpoint, day(10), day(12), store)
    assert (
        to_sorted_rows(poll_endpoint(endpoint, day(10), day(13), store))
        == EXPECTED_POLL_STATS
    )
    assert to_sorted_rows(store.catalog.read(), "event_id") == [
        ("a",),
        ("b",),
        ("e00000",),
        ("late",),
    ]


@pytest.fixture
def ingest(spark, store, tmp_path, monkeypatch):
    """Provide a helper that appends a poll, restarts the stream and returns the IDs looked up in the catalog."""
    lookup_rows, look_up = [], IdTable.look_up
    monkeypatch.setattr(
        IdTable,
        "look_up",
        lambda self, df: lookup_rows.extend(df.collect()) or look_up(self, df),
    )

    def ingest_poll(fetch_day: int, event_ids: str, **options) -> list[str]:
        poll = {
            "poll_id": fetch_day,
            "fetched_at": timestamp_at_day(fetch_day),
            "body": make_feed_response(
                *(feature(event_id, 0) for event_id in event_ids)
            ),
        }
        table(spark, "feed_polls", [poll]).write.mode("append").parquet(
            str(tmp_path / "feed_polls.parquet")
        )
        lookup_rows.clear()
        ingest_polls(stream_table(spark, str(tmp_path), "feed_polls"), store, **options)
        return sorted(row.event_id for row in lookup_rows)

    return ingest_poll


def test_state_store_deduplicates_ids_but_much_earlier_poll_takes_precedence(
    store, ingest
):
    assert ingest(500, "aab") == ["a", "b"]
    assert ingest(501, "abc") == ["c"]
    assert ingest(1, "bd") == ["b", "d"]
    assert to_sorted_rows(store.catalog.read(), "event_id", "poll_id") == [
        ("a", 500),
        ("b", 1),
        ("c", 501),
        ("d", 1),
    ]


def test_catalog_deduplicates_ids_after_state_expires(spark, store, ingest):
    ingest(1, "abc", memory="1 second")
    time.sleep(2)
    assert ingest(2, "ad", memory="1 second") == ["a", "d"]
    state_df = spark.read.format("statestore").load(
        f"{store.catalog.location}/_progress"
    )
    assert to_sorted_rows(state_df.select("key.event_id")) == [("a",), ("d",)]
    assert to_sorted_rows(store.catalog.read(), "event_id", "poll_id") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 2),
    ]


def make_sequential_events_df(spark, *bounds: int):
    return spark.range(*bounds).selectExpr(
        "concat('e', id) AS event_id", "id AS poll_id", "'2024-01' AS event_month"
    )


def test_small_lookup_prunes_scan_and_large_lookup_avoids_id_table_shuffle(
    spark, store, many_partitions, monkeypatch
):
    monkeypatch.setattr(id_table, "ROW_GROUP_BYTES", 2**14)
    store.catalog.replace(make_sequential_events_df(spark, 200_000))
    store.event_ids.build()

    def find_id_scan(df):
        """Return the bucketed ID scan in an executed plan and the names of its ancestor nodes."""
        queue = [(df._jdf.queryExecution().executedPlan(), [])]
        for node, ancestors in queue:
            if "Bucketed: true" in node.verboseStringWithOperatorId():
                return node, ancestors
            children = node.children()
            queue += [
                (children.apply(n), [*ancestors, node.nodeName()])
                for n in range(children.size())
            ]

    with session_settings(
        spark,
        FIXED_PLANS | {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
    ):
        small_lookup_df = store.event_ids.look_up(
            make_sequential_events_df(spark, 199_990, 200_010)
        )
        assert sorted(row.poll_id for row in small_lookup_df.collect()) == list(
            range(199_990, 200_000)
        )
        assert (
            find_id_scan(small_lookup_df)[0].metrics().apply("numOutputRows").value()
            < 200_000 / 10
        )
    with session_settings(spark, FIXED_PLANS):
        large_lookup_df = store.event_ids.look_up(
            make_sequential_events_df(spark, 194_000, 206_000)
        )
        assert (
            len(large_lookup_df.collect()) == 6000
            and "Exchange" not in find_id_scan(large_lookup_df)[1]
        )
    assert not spark.catalog.listTables() and not any(
        "/catalog/" in file for file in large_lookup_df.inputFiles()
    )


def test_id_table_reflects_catalog_appends_and_overwrites(spark, store, monkeypatch):
    for name, value in {
        "MAX_LOOSE_COMMITS": 1,
        "LEAST_BUCKETS": 2,
        "IDS_PER_BUCKET": 10,
    }.items():
        monkeypatch.setattr(id_table, name, value)

    def get_matched_poll_ids() -> list[int]:
        return sorted(
            row.poll_id
            for row in store.event_ids.look_up(
                make_sequential_events_df(spark, 35, 100)
            ).collect()
        )

    store.catalog.replace(make_sequential_events_df(spark, 40))
    store.event_ids.build()
    for poll_id in range(40, 45):
        store.catalog.append(make_sequential_events_df(spark, poll_id, poll_id + 1))
        assert get_matched_poll_ids() == list(range(35, poll_id + 1))
    assert [part[:3] for part in store.event_ids._contents()[0]] == [
        (0, 1, 8),
        (2, 5, 2),
    ]
    store.catalog.replace(make_sequential_events_df(spark, 37))
    assert get_matched_poll_ids() == [35, 36]
