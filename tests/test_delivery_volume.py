"""Tests for the output size of delivered alerts. All users and requests are synthetic."""

import json

import pytest

from tests.support import (
    make_region_lines_df,
    day,
    make_events_df,
    timestamp_at_day,
    make_address,
    table,
)
from tremorlake.jobs import alerts
from tremorlake.sources.stored import get_latest_commit_path
from tremorlake.workspace import get_folder_size_bytes

N_USERS = 200


@pytest.fixture
def town(spark) -> tuple:
    """Return users who share one address, plus the matching geocoder hits, events, regions and forecasts."""
    forecast = {"region_id": 1, "metric": "magnitude", "fecha": str(day(0)), "val": 2.0}
    return (
        table(
            spark,
            "app_users",
            [{"user_id": n, **make_address("A")} for n in range(N_USERS)],
        ),
        table(
            spark,
            "geocoder_hits",
            [{**make_address("A"), "hit_rank": 0, "lon": 1.0, "lat": 0.0}],
        ),
        make_events_df(spark, [(n / 7, n / 13) for n in range(120)]),
        make_region_lines_df(spark, [(1, 0, -1, 2, 1)]),
        table(spark, "published_forecasts", [forecast]),
    )


def assert_complete_and_compressed(spark, location: str) -> None:
    commit_path = get_latest_commit_path(spark, location)
    lines = [row.value for row in spark.read.text(commit_path).collect()]
    assert [len(json.loads(line)["events"]) for line in lines] == [100] * N_USERS
    assert get_folder_size_bytes(spark, commit_path) < sum(map(len, lines)) / 10


def test_alerts_for_shared_address_are_complete_and_compressed(spark, store, town):
    alerts.deliver_alerts(*town, day(0), store)
    assert_complete_and_compressed(spark, store.path("alerts"))


def test_alert_responses_for_shared_address_are_complete_and_compressed(
    spark, store, town
):
    requests = [
        {
            "request_id": n,
            "user_id": n,
            "route": "alert",
            "requested_at": timestamp_at_day(0),
        }
        for n in range(N_USERS)
    ]
    alerts.deliver_alert_responses(table(spark, "app_requests", requests), *town, store)
    assert_complete_and_compressed(spark, store.path("full_answers"))
