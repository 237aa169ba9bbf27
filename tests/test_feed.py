"""Tests for parsing, fetching and storing the feed. All documents, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import (
    day,
    make_feed_response,
    feature,
    make_polls_df,
    to_sorted_rows,
    table,
)
from tremorlake.operators import feed
from tremorlake.sources.endpoint import FeedSource, fetch_polls
from tremorlake.sources.geojson import (
    parse_polls,
    read_features,
    read_poll_files,
    write_poll_files,
)
from tremorlake.sources.tables import read_table


def test_feature_is_flattened_with_defaults(spark):
    quake = feature(
        "a",
        0,
        (5, 6),
        time=1704067200123,
        mag=0,
        magType="",
        alerta="",
        alert="green",
        title='é "x"\n',
    )
    (row,) = (
        parse_polls(make_polls_df(spark, make_feed_response(quake)))
        .toArrow()
        .to_pylist()
    )
    assert row["event_time"] == datetime(2024, 1, 1, 0, 0, 0, 123000, UTC)
    assert (row["magnitude"], row["magnitude_type"], row["alert_level"]) == (
        0,
        None,
        "green",
    )
    assert (row["lon"], row["lat"], row["depth_km"], row["title"], row["reason"]) == (
        5,
        6,
        None,
        'é "x"\n',
        None,
    )


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    quake = feature(
        "a",
        0,
        (5, 6, "7"),
        mag="4.5",
        title=12,
        tsunami=1.0,
        sig=2**40,
        gap=True,
        net=["x"],
        dmin=1e-3,
    )
    null_columns = [
        "magnitude",
        "title",
        "tsunami",
        "significance",
        "azimuthal_gap",
        "network",
        "depth_km",
    ]
    parsed = parse_polls(make_polls_df(spark, make_feed_response(quake)))
    assert to_sorted_rows(parsed, "event_id", "station_distance", *null_columns) == [
        ("a", 0.001, *[None] * len(null_columns))
    ]


def test_invalid_features_are_rejected_individually(spark):
    body = make_feed_response(
        None,
        5,
        feature("", 0),
        feature(7, 0),
        feature("text-time", 0, time="1704067200000"),
        {"id": "no-properties", "properties": "x"},
        feature("short", 0, (1,)),
        {**feature("no-geometry", 0), "geometry": None},
        feature("far", 0, (180.5, 0)),
        feature("good", 0, (-180, 90)),
    )
    parsed = parse_polls(make_polls_df(spark, body))
    reasons = ["no_id"] * 4 + ["no_time"] * 2 + ["no_position"] * 2 + ["out_of_range"]
    assert to_sorted_rows(
        feed.get_rejected_features(parsed), "feature_no", "reason"
    ) == list(enumerate(reasons))
    assert to_sorted_rows(
        feed.filter_valid_features(parsed), "event_id", "feature_no"
    ) == [("good", 9)]


def test_document_must_be_valid_json_with_features_array(spark):
    valid_body = make_feed_response(feature("a", 0))
    invalid_bodies = [None, "", "<html>", '{"features":{}}', "{'features':[]}"]
    invalid_bodies += [
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
    ]
    invalid_bodies += [
        valid_body + ',"x":1',
        f"{valid_body},{valid_body}",
        valid_body + ',{"seal":1}]',
        valid_body + "]",
        '{"features":[{"a":1,"a":2}',
    ]
    parsed = parse_polls(make_polls_df(spark, *invalid_bodies, make_feed_response()))
    assert to_sorted_rows(feed.get_rejected_features(parsed)) == [
        (poll_id, -1, None, "bad_document") for poll_id in range(len(invalid_bodies))
    ]
    assert parsed.count() == len(invalid_bodies)


def test_duplicate_json_keys_do_not_drop_features_with_default_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    other_features = [
        feature("a", 0),
        None,
        5,
        {"id": "d", "properties": "x"},
        feature("e", 0, mag="4", title="t"),
    ]
    body = make_feed_response(
        feature("b", 1, url=1, twin=2, mag=1.5, again=2.5), *other_features
    )
    expected = to_sorted_rows(
        parse_polls(make_polls_df(spark, body.replace('"mag": 1.5', '"mag": 2.5')))
    )
    parsed = parse_polls(
        make_polls_df(spark, body.replace("twin", "url").replace("again", "mag"))
    )
    assert len(expected) == 6 and to_sorted_rows(parsed) == expected


def test_string_encoded_feature_is_rejected_with_or_without_duplicate_keys(spark):
    body = make_feed_response(
        json.dumps(feature("in a string", 0)),
        feature("a", 0, title='\\"\\', mag=1, again=2),
    )
    for text in (body, body.replace("again", "mag")):
        parsed = to_sorted_rows(
            parse_polls(make_polls_df(spark, text)),
            "feature_no",
            "event_id",
            "title",
            "reason",
        )
        assert parsed == [(0, None, None, "no_id"), (1, "a", '\\"\\', None)]


def test_polls_round_trip_through_files(spark, tmp_path):
    polls = make_polls_df(
        spark,
        json.dumps(
            {"features": [feature("a", 0, title="島")]}, indent=2, ensure_ascii=False
        ),
        None,
    )
    write_poll_files(polls.union(polls), str(tmp_path))
    assert to_sorted_rows(
        read_poll_files(spark, str(tmp_path)), "poll_id", "fetched_at"
    ) == to_sorted_rows(polls.drop("body"))
    assert to_sorted_rows(read_features(spark, str(tmp_path)), "poll_id", "title") == [
        (0, "島")
    ]


@pytest.fixture
def endpoint(tmp_path) -> str:
    """Return the URL template of a three-day feed. As in real feeds, a midnight event appears on both adjacent days."""
    daily_features = [
        [feature("a", 0.5), feature("midnight", 1)],
        [feature("midnight", 1)],
        [feature("next", 3)],
    ]
    for offset, features in enumerate(daily_features):
        (tmp_path / f"{day(offset)}.geojson").write_text(make_feed_response(*features))
    return tmp_path.as_uri() + "/{start}.geojson"


def test_day_filter_pushdown_prunes_requests(spark, endpoint):
    polls = fetch_polls(spark, endpoint, day(-50), day(50)).filter(
        f"day > '{day(0)}' AND day <= '{day(2)}'"
    )
    assert to_sorted_rows(polls.filter("body != ''"), "day") == [(day(1),), (day(2),)]


def test_requests_cover_exact_time_range():
    options = {
        "endpoint": "https://feed.example/query?format=geojson",
        "start": "2024-01-01",
        "end": "2024-01-02",
    }
    reader = FeedSource(options | {"hours_per_request": "18"}).reader(None)
    assert [request.address.partition("&")[2] for request in reader.partitions()] == [
        "starttime=2024-01-01T00:00:00&endtime=2024-01-01T18:00:00",
        "starttime=2024-01-01T18:00:00&endtime=2024-01-02T00:00:00",
    ]
