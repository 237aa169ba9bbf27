"""Tests for users, sign-ups and alerts. All names, emails and addresses are synthetic."""

import json

import numpy as np
import pytest

from tests.support import (
    make_region_lines_df,
    get_data_dir,
    day,
    make_events_df,
    timestamp_at_day,
    make_address,
    to_sorted_rows,
    table,
)
from tremorlake.jobs.accounts import apply_address_changes, fetch_profiles, register
from tremorlake.jobs.alerts import deliver_alerts, deliver_alert_responses
from tremorlake.operators.registration import (
    resolve_signups,
    partition_by_conflict_group,
)
from tremorlake.operators.users import validate_form_fields, match_logins
from tremorlake.sources.stored import get_latest_commit_path, read_report
from tremorlake.sources.tables import read_tables


def make_signup(
    index: int, username: str | None, email_prefix: str, postal_code: str = "1"
) -> dict:
    return {
        "signup_id": 1000 - index,
        "submitted_at": timestamp_at_day(index // 2),
        "username": username,
        "email": f"{email_prefix}@mail.example",
        "postal_code": postal_code,
    }


def reference_signup_outcomes(signups, users) -> list[tuple]:
    taken_keys = {
        (name, value)
        for user in users.collect()
        for name, value in user.asDict().items()
    }
    outcomes = []
    for row in (
        validate_form_fields(signups)
        .distinct()
        .orderBy("submitted_at", "signup_id")
        .collect()
    ):
        requested_keys = {
            (name, row[name]) for name in ("username", "email") if row[name] is not None
        }
        outcomes.append(
            (
                row.signup_id,
                row.reason or ("taken" if requested_keys & taken_keys else "accepted"),
            )
        )
        if outcomes[-1][1] == "accepted":
            taken_keys |= requested_keys
    return sorted(outcomes)


def test_form_validation_requires_full_ascii_match_without_trimming(spark):
    emails = ["a@b.co", "a@b", "a@b.co\n", " a@b.co", "é@b.co", "", None]
    codes = ["04001", "X1", "12\n", "١٢", "1 ", "", None]
    rows = [
        {"user_id": n, "email": email, "postal_code": code}
        for n, (email, code) in enumerate(zip(emails, codes))
    ]
    actual = to_sorted_rows(
        validate_form_fields(table(spark, "app_users", rows)),
        "user_id",
        "email_ok",
        "postal_code_ok",
    )
    assert actual == [(n, n == 0, n == 0) for n in range(len(rows))]


@pytest.mark.parametrize("signups_per_task", [12, 1000])
def test_signup_outcomes_match_sequential_reference(spark, signups_per_task):
    rng = np.random.default_rng(2)
    conflict_chain = [
        make_signup(2 * n, f"chain{n // 2}", f"chain{(n + 1) // 2}") for n in range(30)
    ]
    random_signups = [
        make_signup(
            n,
            rng.choice([None, "hot", f"u{rng.integers(25)}"]),
            f"m{rng.integers(40)}",
            "1X"[n % 9 == 0],
        )
        for n in range(100, 220)
    ]
    signups = table(
        spark, "signups", conflict_chain + random_signups + random_signups[:5]
    )
    users = table(
        spark,
        "app_users",
        [{"user_id": 7, "username": "u3"}, {"user_id": 2, "email": "m1@mail.example"}],
    )
    resolved = to_sorted_rows(
        resolve_signups(signups, users, signups_per_task),
        "signup_id",
        "outcome",
        "user_id",
    )
    assert [row[:2] for row in resolved] == reference_signup_outcomes(signups, users)
    new_ids = sorted(
        user_id for _, outcome, user_id in resolved if outcome == "accepted"
    )
    assert new_ids == list(range(8, 8 + len(new_ids)))


def test_conflict_chains_are_distributed_across_partitions(spark):
    chains = [
        make_signup(40 * n + c, f"c{c}-{n // 2}", f"c{c}-{(n + 1) // 2}")
        for c in range(40)
        for n in range(20)
    ]
    signups = table(spark, "signups", chains)
    users = table(spark, "app_users", [])
    assignments = (
        partition_by_conflict_group(signups, 15)
        .selectExpr("spark_partition_id() AS task", "component")
        .toArrow()
        .to_pandas()
    )
    assert (
        assignments.task.nunique() > 4
        and assignments.value_counts().tolist() == [15] * 40
    )
    assert to_sorted_rows(
        resolve_signups(signups, users), "signup_id", "outcome"
    ) == reference_signup_outcomes(signups, users)


def test_sample_signup_outcomes_match_sequential_reference(spark):
    signups, users = read_tables(spark, get_data_dir("sf0.01"), "signups", "app_users")
    assert to_sorted_rows(
        resolve_signups(signups, users), "signup_id", "outcome"
    ) == reference_signup_outcomes(signups, users)


def test_register_is_idempotent(spark, store):
    signups = table(
        spark,
        "signups",
        [
            make_signup(0, "ana", "a"),
            make_signup(2, "ana", "b"),
            make_signup(4, None, "b"),
        ],
    )
    first_run = to_sorted_rows(register(signups, store))
    assert [row[3:] for row in first_run] == [
        ("accepted", 2),
        ("taken", None),
        ("accepted", 1),
    ]
    assert to_sorted_rows(register(signups, store)) == first_run
    assert to_sorted_rows(store.users.read(), "user_id", "username", "postal_code") == [
        (1, "ana", "1"),
        (2, None, "1"),
    ]


def test_address_change_overwrites_full_address_without_inserting_users(spark, store):
    store.users.replace(
        table(
            spark,
            "app_users",
            [{"user_id": n, "street": "Old", "city": "Old"} for n in (1, 2)],
        )
    )
    changes = [
        (5, 1, 1, "Newest"),
        (4, 1, 1, "Tied"),
        (9, 0, 1, "Older"),
        (6, 2, 3, "Unknown"),
        (7, 2, None, "Nobody"),
    ]
    rows = [
        {
            "change_id": n,
            "changed_at": timestamp_at_day(offset),
            "user_id": user_id,
            "city": city,
        }
        for n, offset, user_id, city in changes
    ]
    for _ in range(2):
        apply_address_changes(table(spark, "address_changes", rows * 2), store)
        users = to_sorted_rows(
            store.users.read(), "user_id", "street", "city", "change_id"
        )
        assert users == [(1, None, "Newest", 5), (2, "Old", "Old", None)]
        assert to_sorted_rows(store.orphan_changes.read(), "change_id") == [(6,), (7,)]


def test_login_counts_each_matching_user_once(spark):
    user_rows = [(3, "k", "k"), (2, "other", "k"), (1, None, None)]
    users = table(
        spark,
        "app_users",
        [dict(zip(("user_id", "username", "email"), user)) for user in user_rows],
    )
    requests = [
        {"request_id": n, "route": "login", "login_key": key}
        for n, key in enumerate(["k", "K", None])
    ]
    matched = match_logins(table(spark, "app_requests", requests * 2), users)
    assert to_sorted_rows(matched) == [
        (0, 2, 2, "other", "k"),
        (1, 0, None, None, None),
        (2, 0, None, None, None),
    ]


def test_requests_for_unknown_profiles_are_reported(spark, store):
    requests = table(
        spark,
        "app_requests",
        [{"route": "profile", "user_id": user_id} for user_id in (1, 1, 5, None)],
    )
    users = table(spark, "app_users", [{"user_id": 1}, {"user_id": 2}])
    assert to_sorted_rows(fetch_profiles(requests, users, store), "user_id") == [(1,)]
    assert to_sorted_rows(read_report(spark, store.path("unknown_profiles"))) == [
        (None,),
        (5,),
    ]


def deliver_and_read_alerts(spark, store, events) -> tuple[list[tuple], list[dict]]:
    city_lons = {"Served": 1.0, "Unserved": 3.0, "Outside": 9.0}
    users = table(
        spark,
        "app_users",
        [
            {"user_id": n, **make_address(city)}
            for n, city in enumerate([*city_lons, None])
        ],
    )
    hits = [
        {**make_address(city), "hit_rank": n, "lon": lon + n, "lat": 0.0}
        for city, lon in city_lons.items()
        for n in (0, 9)
    ]
    forecast_rows = [
        ("magnitude", 5, 2.125),
        ("magnitude", 6, 9.0),
        ("count", 4, 9.0),
        ("count", 7, 0.2),
    ]
    forecasts = [
        {"region_id": 1, "metric": metric, "fecha": str(day(n)), "val": val}
        for metric, n, val in forecast_rows
    ]
    lines = make_region_lines_df(spark, [(1, 0, -1, 2, 1), (2, 2, -1, 4, 1)])
    hits = table(spark, "geocoder_hits", hits)
    forecasts = table(spark, "published_forecasts", forecasts)
    alerts = to_sorted_rows(
        deliver_alerts(users, hits, events, lines, forecasts, day(5), store)
    )
    lines = spark.read.text(
        get_latest_commit_path(spark, store.path("alerts"))
    ).collect()
    return alerts, sorted(
        (json.loads(line.value) for line in lines), key=lambda alert: alert["user_id"]
    )


def test_alerts_include_status_and_list_events_newest_first(spark, store):
    alerts, delivered = deliver_and_read_alerts(
        spark, store, make_events_df(spark, [(1.0, 0.0), (2.0, 0.0)])
    )
    event_ids = ["e00001", "e00000"]
    assert [alert[1:6] for alert in alerts] == [
        ("ok", 1, 2.13, 1, event_ids),
        ("no_forecast", 2, None, None, event_ids),
        ("no_region", None, None, None, event_ids),
        ("no_address", None, None, None, None),
    ]
    assert delivered[0]["events"][0] == {
        "id": "e00001",
        "title": None,
        "time": "2024-01-01T01:00:00.000Z",
        "magnitude": None,
        "lat": 0,
        "lon": 2,
        "distance_km": 111.19,
    }
    assert (
        delivered[0]["magnitude"],
        delivered[3]["status"],
        delivered[3]["events"],
    ) == (2.13, "no_address", None)


def test_alerts_without_events_have_empty_event_lists(spark, store):
    alerts, delivered = deliver_and_read_alerts(
        spark, store, make_events_df(spark, [(None, None)])
    )
    assert [alert[5:] for alert in alerts] == [([], None)] * 3 + [(None, None)]
    assert delivered[0]["events"] == []


def test_delivers_one_full_response_per_alert_request_to_requester_only(spark, store):
    users = table(
        spark,
        "app_users",
        [
            {"user_id": n, **make_address(city)}
            for n, city in enumerate(["A", "A", "unknown"])
        ],
    )
    hits = table(
        spark,
        "geocoder_hits",
        [{**make_address("A"), "hit_rank": 0, "lon": 180.0, "lat": 0.0}],
    )
    requests = [
        (10, 0, "alert"),
        (10, 0, "alert"),
        (11, 2, "alert"),
        (12, None, "alert"),
        (13, 1, "map"),
    ]
    requests = [
        {
            "request_id": n,
            "user_id": user_id,
            "route": route,
            "requested_at": timestamp_at_day(0),
        }
        for n, user_id, route in requests
    ]
    forecast = {
        "region_id": 7,
        "metric": "magnitude",
        "fecha": str(day(3)),
        "val": 4.125,
    }
    tables = make_events_df(spark, [(-179.0, 0.0), (178.0, 0.0)]), make_region_lines_df(
        spark, [(7, 170, -1, 180, 1)]
    )
    responses = deliver_alert_responses(
        table(spark, "app_requests", requests),
        users,
        hits,
        *tables,
        table(spark, "published_forecasts", [forecast]),
        store,
    )
    assert to_sorted_rows(
        responses,
        "request_id",
        "recency_rank",
        "status",
        "nearness_rank",
        "magnitude",
        "distance_m",
    ) == [
        (10, 1, "ok", 2, 4.13, pytest.approx(6_371_009 * np.pi / 90)),
        (10, 2, "ok", 1, 4.13, pytest.approx(6_371_009 * np.pi / 180)),
        (11, 0, "no_address", None, None, None),
        (12, 0, "no_user", None, None, None),
    ]
    lines = to_sorted_rows(
        spark.read.text(get_latest_commit_path(spark, store.path("full_answers")))
    )
    full_response, *empty_responses = (json.loads(line) for (line,) in lines)
    assert [
        (event["id"], event["distance_km"]) for event in full_response["events"]
    ] == [("e00001", 222.39), ("e00000", 111.19)]
    assert (full_response["request_id"], full_response["magnitude"]) == (10, 4.13)
    assert [response["events"] for response in empty_responses] == [None, None]
