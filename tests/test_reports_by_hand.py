"""Test reports against hand-computed results on small inputs. All names and addresses are synthetic."""

import math

from tests.support import (
    assert_rows_equal,
    make_region_lines_df,
    day,
    make_feed_response,
    feature,
    make_forecasts_df,
    make_history_df,
    timestamp_at_day,
    make_address,
    make_polls_df,
    to_sorted_rows,
    table,
)
from tremorlake.forecasting import features
from tremorlake.operators import feed
from tremorlake.operators.alerts import compute_region_exposure
from tremorlake.operators.regions import neighbouring_regions
from tremorlake.operators.users import find_region_changes, find_ungeocoded_places
from tremorlake.plans.maps import published_accuracy
from tremorlake.sources.geojson import parse_polls

KM_PER_DEGREE = 6371 * math.pi / 180
BOXES = [(1, 0, -1, 2, 1), (2, 3, -1, 5, 1)]


def make_geocoder_hits_df(spark):
    lon_by_city = {"West": 1.0, "Westside": 2.0, "East": 4.0, "Sea": 9.0}
    hits = [
        {**make_address(city), "hit_rank": 0, "lon": lon, "lat": 0.0}
        for city, lon in lon_by_city.items()
    ]
    return table(spark, "geocoder_hits", hits)


def make_users_df(spark, *cities):
    return table(
        spark,
        "app_users",
        [{"user_id": n, **make_address(city)} for n, city in enumerate(cities)],
    )


def make_address_changes_df(spark, *changes):
    rows = [
        {
            "change_id": n,
            "changed_at": timestamp_at_day(n),
            "user_id": user_id,
            **make_address(city),
        }
        for n, user_id, city in changes
    ]
    return table(spark, "address_changes", rows)


def make_catalog_df(spark, *events):
    rows = [
        {
            "event_id": event_id,
            "event_time": timestamp_at_day(day_offset),
            "lon": lon,
            "lat": 0.0,
            "magnitude": magnitude,
        }
        for event_id, day_offset, lon, magnitude in events
    ]
    return table(spark, "earthquakes", rows)


def test_places_to_geocode(spark):
    signups_df = table(spark, "signups", [{"signup_id": 1, **make_address("New")}] * 2)
    changes_df = make_address_changes_df(spark, (1, 0, "Newer"), (2, 0, "East"))
    ungeocoded_df = find_ungeocoded_places(
        make_users_df(spark, "West", "New", "New", None),
        signups_df,
        changes_df,
        make_geocoder_hits_df(spark),
    )
    assert to_sorted_rows(
        ungeocoded_df, "city", "n_users", "n_signups", "n_changes"
    ) == [("New", 2, 1, 0), ("Newer", 0, 0, 1)]


def test_region_changes(spark):
    changes_df = make_address_changes_df(
        spark,
        (2, 0, "East"),
        (1, 0, "Sea"),
        (3, 1, "Westside"),
        (4, 2, "Sea"),
        (5, 3, "New"),
    )
    region_changes_df = find_region_changes(
        make_users_df(spark, *["West"] * 5),
        changes_df,
        make_geocoder_hits_df(spark),
        make_region_lines_df(spark, BOXES),
    )
    assert_rows_equal(
        to_sorted_rows(region_changes_df),
        [
            (0, 1, 2, 3 * KM_PER_DEGREE),
            (2, 1, None, 8 * KM_PER_DEGREE),
            (3, 1, None, None),
        ],
    )


def test_region_exposure(spark):
    events_df = make_catalog_df(
        spark, ("a", 0, 4.0, 2.5), ("b", 0, 5.0, None), ("c", 0, 9.0, 8.0)
    )
    forecasts_df = make_forecasts_df(
        spark,
        ("magnitude", 1, day(0), 3.0),
        ("magnitude", 1, day(1), 9),
        ("count", 2, day(1), 4),
    )
    users_df = make_users_df(spark, "West", "Westside", "Sea")
    exposure_df = compute_region_exposure(
        users_df,
        make_geocoder_hits_df(spark),
        events_df,
        make_region_lines_df(spark, BOXES),
        forecasts_df,
        day(0),
    )
    assert to_sorted_rows(exposure_df) == [
        (1, 2, 0, None, 3.0, None),
        (2, 0, 2, 2.5, None, 4.0),
    ]


def test_feed_delay(spark):
    # The polls are fetched on days 100 and 101.
    first_response = make_feed_response(
        *(
            feature(event_id, day_offset, net="x")
            for event_id, day_offset in [("old", 0), ("a", 99.5), ("b", 98), ("c", 100)]
        )
    )
    second_response = make_feed_response(
        feature("a", 99.5, net="x"), feature("d", 98.5, net="x"), feature("e", 101.5)
    )
    catalog_df = make_catalog_df(spark, ("old", 0, 1.0, None))
    delays_df = feed.compute_reporting_delays(
        parse_polls(make_polls_df(spark, first_response, second_response)), catalog_df
    )
    assert to_sorted_rows(delays_df) == [
        (None, -1, 1, 1.0),
        ("x", 0, 2, 0.5),
        ("x", 2, 2, 1.0),
    ]


def test_unapplied_revisions(spark):
    catalog_df = make_catalog_df(
        spark, ("moved", 0, 1.0, 4.0), ("restored", 0, 1.0, 4.0)
    )
    first_response = make_feed_response(
        feature("moved", 0, (1, 0), mag=4.0), feature("restored", 0, (1, 0), mag=5.0)
    )
    second_response = make_feed_response(
        feature("moved", 0.5, (2, 0), mag=4.5),
        feature("restored", 0, (1, 0), mag=4),
        feature("new", 0),
    )
    revisions_df = feed.find_unapplied_revisions(
        parse_polls(make_polls_df(spark, first_response, second_response)), catalog_df
    )
    assert_rows_equal(
        to_sorted_rows(revisions_df),
        [("moved", 1, 4.0, 4.5, 43_200_000, KM_PER_DEGREE)],
    )


def test_poll_report(spark):
    first_response = make_feed_response(
        feature("old", 0), feature("a", 0), feature("a", 0), None
    )
    polls_df = make_polls_df(
        spark,
        first_response,
        make_feed_response(feature("a", 0), feature("b", 0)),
        "<html>",
        make_feed_response(),
    )
    report_df = feed.summarize_polls(
        polls_df, parse_polls(polls_df), make_catalog_df(spark, ("old", 0, 1.0, None))
    )
    expected = [
        (0, True, 4, 1, 2, 1),
        (1, True, 2, 0, 1, 1),
        (2, False, 0, 0, 0, 0),
        (3, True, 0, 0, 0, 0),
    ]
    assert to_sorted_rows(report_df.drop("fetched_at")) == expected


def test_neighbour_features(spark):
    lines_df = make_region_lines_df(
        spark, [(1, 0, 0, 2, 1), (2, 2, 0, 4, 1), (3, 3, 0, 5, 1), (4, 8, 0, 9, 1)]
    )
    values = {
        ("count", 1): [1] * 8,
        ("count", 2): [2] * 8 + [10],
        ("count", 3): [6] * 8,
        ("count", 4): [4] * 8,
    }
    activity_df = features.compute_neighbour_activity(
        features.pack_series(make_history_df(spark, values)),
        neighbouring_regions(lines_df),
    )
    assert to_sorted_rows(activity_df.drop("metric")) == [
        (1, day(7), 1, 1, 2, 2),
        (2, day(7), 2, 2, 3.5, 6),
        (2, day(8), 3, 0, None, None),
        (3, day(7), 6, 1, 2, 2),
        (4, day(7), 4, 0, None, None),
    ]


def test_activity_spikes(spark):
    values = {
        ("count", 1): [1, 3] * 4 + [6],
        ("count", 2): [1, 3] * 4 + [5],
        ("count", 3): [2] * 9 + [3],
    }
    spikes_df = features.detect_spikes(
        features.build_training_samples(
            features.pack_series(make_history_df(spark, values))
        )
    )
    assert to_sorted_rows(spikes_df.drop("metric")) == [
        (1, day(8), 6, 2, 1, 4),
        (3, day(9), 3, 2, 0, None),
    ]


def test_published_accuracy(spark, tmp_path):
    forecast_rows = [
        ("count", 1, day(n), val)
        for n, val in [(0, 5), (0, 5), (1, 1), (2, None), (9, 1)]
    ]
    tables = {
        "published_forecasts": make_forecasts_df(
            spark, *forecast_rows, ("magnitude", 2, day(0), 2)
        ),
        "earthquakes": make_catalog_df(
            spark, ("a", 0, 1.0, 1.0), ("b", 0, 1.0, 1.0), ("c", 2, 1.0, 1.0)
        ),
        "region_boxes": make_region_lines_df(spark, BOXES),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = [
        ("count", 1, 2, 2.0, 5.0, math.sqrt(5), 2.0),
        ("magnitude", 2, 1, 2.0, 4.0, 2.0, None),
    ]
    assert_rows_equal(
        to_sorted_rows(published_accuracy(spark, str(tmp_path))), expected
    )
