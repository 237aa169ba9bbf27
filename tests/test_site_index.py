"""Tests for the persisted spatial index against brute force, and for the alerts it serves. All users are synthetic."""

import json

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    get_data_dir,
    brute_force_distances_km,
    make_feed_response,
    make_events_df,
    feature,
    timestamp_at_day,
    make_address,
    format_box_ring,
    to_sorted_rows,
    table,
)
from tremorlake import commands
from tremorlake.jobs.alerts import update_event_index
from tremorlake.operators.catalog import with_month
from tremorlake.operators.ordering import join_as_of
from tremorlake.plans import alerts, alerts_sql
from tremorlake.plans.streams import point_in_time_alerts
from tremorlake.sources.stored import get_latest_commit_path
from tremorlake.sources.tables import create_local_table
from tremorlake.spatial import neighbours, site_index
from tremorlake.spatial.site_index import SiteIndex
from tremorlake.store import Store

SITES_SCHEMA = "site int, lon double, lat double, known_at timestamp"
HOTSPOT = (-31.0, 0.01)
QUERY_POINTS = [
    HOTSPOT,
    (-31.02, 0.0),
    (-29.0, 1.0),
    (180.0, -40.0),
    (133.0, 89.9),
    (0.0, -89.9),
    (77.0, 12.0),
]


@pytest.fixture(scope="module")
def sites() -> np.ndarray:
    """Return (id, lon, lat, day first known) rows: uniform points, a dense cluster and duplicates at one hotspot."""
    rng = np.random.default_rng(7)
    point_groups = [
        rng.uniform([-180, -90], [180, 90], (3000, 2)),
        rng.normal([-31, 0], 0.08, (2000, 2)),
        [HOTSPOT] * 1000,
    ]
    return np.column_stack(
        [
            np.arange(6000),
            rng.permutation(np.vstack(point_groups)),
            rng.integers(100, size=6000),
        ]
    )


@pytest.fixture
def index(spark, tmp_path, monkeypatch) -> SiteIndex:
    monkeypatch.setattr(site_index, "LEAST_SITES_PER_FILE", 250)
    return SiteIndex(spark, str(tmp_path / "index"), SITES_SCHEMA, "site")


def make_sites_df(spark, sites: np.ndarray):
    return create_local_table(
        spark,
        [
            (int(site), lon, lat, timestamp_at_day(day))
            for site, lon, lat, day in sites.tolist()
        ],
        SITES_SCHEMA,
    )


def search_and_verify(
    index: SiteIndex,
    sites: np.ndarray,
    k: int,
    query_points=QUERY_POINTS,
    days=(-1, 0, 7, 98, 99),
):
    queries = [
        (lon, lat, timestamp_at_day(day)) for lon, lat in query_points for day in days
    ]
    result_df = index.nearest(
        create_local_table(
            index.spark, queries, "query_lon double, query_lat double, as_of timestamp"
        ),
        k,
    )
    expected = set()
    for position, distances in zip(
        query_points, brute_force_distances_km(np.array(query_points), sites[:, 1:3])
    ):
        sites_by_distance = sites[np.lexsort((sites[:, 0], distances))]
        for day in days:
            nearest_ids = sites_by_distance[sites_by_distance[:, 3] <= day][:k, 0]
            expected |= {
                (*position, timestamp_at_day(day), rank, site)
                for rank, site in enumerate(nearest_ids, 1)
            }
    assert sorted(
        to_sorted_rows(
            result_df, "query_lon", "query_lat", "as_of", "nearness_rank", "site"
        )
    ) == sorted(expected)
    return result_df


def test_add_preserves_existing_files_and_small_query_prunes_files(
    spark, index, sites, tmp_path
):
    index.add(make_sites_df(spark, sites[:5700]), 1)
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    index.add(make_sites_df(spark, sites[5700:]), 2)
    assert index.through() == 2 and mtimes == {
        file: file.stat().st_mtime_ns for file in mtimes
    }
    assert spark.read.parquet(f"{index.location}/sites").count() == len(sites)
    search_and_verify(index, sites, 100)

    single_query_df = search_and_verify(index, sites, 10, [(77.0, 12.0)], [98])
    assert (
        0
        < sum("/sites/" in file for file in single_query_df.inputFiles())
        < index.files.read().count() / 2
    )
    assert (
        "rangepartitioning"
        not in single_query_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_index_with_many_files_matches_brute_force(
    spark, index, sites, as_if_vast, monkeypatch
):
    for name, value in {
        "LEAST_SITES_PER_FILE": 20,
        "FILES_PER_SEGMENT": 70,
        "MAX_LISTED_FILES": 3,
    }.items():
        monkeypatch.setattr(site_index, name, value)
    index.add(make_sites_df(spark, sites), 1)
    search_and_verify(index, sites, 5)


def test_large_files_prune_colocated_sites_unless_k_requires_them(
    spark, index, sites, monkeypatch
):
    monkeypatch.setattr(site_index, "LEAST_SITES_PER_FILE", 6000)
    index.add(make_sites_df(spark, sites), 1)
    assert (
        spark.read.parquet(f"{index.location}/runs")
        .filter(f"level = 0 AND outnumbered < {2**62}")
        .count()
        > 50
    )
    for k in (128, 300):
        search_and_verify(index, sites, k)


def test_merges_small_segments_and_relocates_revised_sites(
    spark, index, sites, monkeypatch
):
    monkeypatch.setattr(site_index, "SEGMENTS_PER_TIER", 2)
    search_and_verify(index, sites[:0], 3)
    for batch_id, batch in enumerate(
        [sites[:1200], sites[1200:1300], sites[1300:1400]]
    ):
        index.add(make_sites_df(spark, batch), batch_id)
    assert to_sorted_rows(
        index.files.read().groupBy("segment").sum("size").drop("segment")
    ) == [(200,), (1200,)]

    files_before = set(to_sorted_rows(index.files.read(), "file", "segment"))
    revised_sites = np.array([[0, 77.0, 12.0, 0]])
    index.revise(
        make_sites_df(spark, revised_sites), make_sites_df(spark, sites[:1]), 3
    )
    assert (
        len(files_before - set(to_sorted_rows(index.files.read(), "file", "segment")))
        == 1
    )
    search_and_verify(
        index,
        np.vstack([revised_sites, sites[1:1400]]),
        20,
        [*QUERY_POINTS, tuple(sites[0, 1:3] + 1e-6)],
    )


def test_alert_requests_use_stored_index_without_sorting_catalog(
    spark, tmp_path, monkeypatch
):
    data_dir = get_data_dir("sf0.001")
    update_event_index(Store.at(spark, tmp_path, data_dir))
    for module in (neighbours, site_index):
        monkeypatch.delattr(module, "z_order")
    responses_df = alerts.answer_alert_requests(spark, data_dir, str(tmp_path))
    assert_matches_sql(responses_df, alerts_sql.ANSWER_ALERT_REQUESTS, data_dir)


def test_response_includes_revised_titles_without_reading_catalog(
    spark, store, tmp_path
):
    events_df = with_month(make_events_df(spark, [(1.0, 1.0), (2.0, 2.0)])).drop(
        "title", "magnitude"
    )
    store.catalog.append(
        events_df.selectExpr("*", "'First' AS title", "1D AS magnitude")
    )
    update_event_index(store)
    store.catalog.upsert(
        events_df.filter("lon = 2").selectExpr("*", "'Revised' AS title")
    )
    update_event_index(store)
    # Deliberately corrupt the catalog files so that any attempt to read them fails.
    for file in (tmp_path / "store" / "catalog").rglob("*.parquet"):
        file.write_bytes(b"not a table")

    requests_path, regions_path, hits_path = (
        tmp_path / name for name in ("requests", "regions.csv", "hits")
    )
    request = {
        "request_id": 1,
        "requested_at": timestamp_at_day(3),
        "route": "alert",
        "user_id": 1,
    }
    table(spark, "app_requests", [request]).write.parquet(str(requests_path))
    regions_path.write_text(
        f'new_cluster_id,coordinates\n4,"{format_box_ring(0, 0, 2, 2)}"\n'
    )
    table(
        spark,
        "geocoder_hits",
        [{**make_address("Town"), "hit_rank": 0, "lon": 1.0, "lat": 1.0}],
    ).write.parquet(str(hits_path))
    store.users.replace(
        table(spark, "app_users", [{"user_id": 1, **make_address("Town")}])
    )

    responses_df = commands.answer(
        spark, str(requests_path), str(regions_path), str(hits_path), store.folder
    )
    actual = to_sorted_rows(
        responses_df,
        "recency_rank",
        "nearness_rank",
        "region_id",
        "title",
        "event_magnitude",
    )
    assert actual == [(1, 2, 4, "Revised", None), (2, 1, 4, "First", 1.0)]
    payload = json.loads(
        spark.read.text(get_latest_commit_path(spark, store.path("full_answers")))
        .first()
        .value
    )
    assert [event["title"] for event in payload["events"]] == ["Revised", "First"]


def test_as_of_join_propagates_hot_key_versions_across_range_partitions(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    keys = [1] * 150 + [2, 3, 3, None]
    versions = [(key, int(rng.integers(60)), n) for n, key in enumerate(keys[135:])] + [
        (2, None, None)
    ]
    queries = [(n, key, int(rng.integers(60))) for n, key in enumerate([*keys, 0, 4])]
    joined_df = join_as_of(
        create_local_table(spark, queries, "n int, key int, moment int"),
        "moment",
        create_local_table(
            spark, versions, "key int, since int, version int"
        ).selectExpr("*", "true AS found"),
        "key",
        ["since", "version"],
    )

    def get_expected_match(key, as_of):
        candidates = [
            (-1 if since is None else since, version)
            for version_key, since, version in versions
            if version_key == key is not None
        ]
        candidates = [pair for pair in candidates if pair[0] <= as_of]
        return (max(candidates)[1], True) if candidates else (None, None)

    assert to_sorted_rows(joined_df, "n", "version", "found") == [
        (n, *get_expected_match(key, as_of)) for n, key, as_of in queries
    ]


def test_responses_are_point_in_time_and_unchanged_by_late_data(spark, tmp_path):
    def append_rows(name: str, *rows: dict) -> None:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / f"{name}.parquet")
        )

    def make_request(request_id: int, day: float, user_id: int = 1) -> dict:
        return {
            "request_id": request_id,
            "requested_at": timestamp_at_day(day),
            "route": "alert",
            "user_id": user_id,
        }

    def collect_responses() -> list[tuple]:
        responses_df = point_in_time_alerts(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return to_sorted_rows(
            responses_df, "request_id", "change_id", "status", "event_ids", "n_polled"
        )

    make_events_df(spark, [(1.0, 1.0)]).write.parquet(
        str(tmp_path / "earthquakes.parquet")
    )
    append_rows("region_boxes")
    append_rows("published_forecasts")
    append_rows(
        "geocoder_hits", {**make_address("Town"), "hit_rank": 0, "lon": 1.0, "lat": 1.5}
    )
    append_rows("app_users", {"user_id": 1, **make_address("Town")})
    append_rows(
        "address_changes",
        {"change_id": 7, "changed_at": timestamp_at_day(9), "user_id": 1},
    )
    append_rows(
        "feed_polls",
        {
            "poll_id": 1,
            "fetched_at": timestamp_at_day(5),
            "body": make_feed_response(feature("polled", 2)),
        },
    )
    append_rows(
        "app_requests",
        make_request(1, -1),
        make_request(2, 4),
        make_request(3, 5),
        make_request(4, 9),
        make_request(5, 9, user_id=2),
    )
    initial_responses = [
        (1, None, "no_region", [], 0),
        (2, None, "no_region", ["e00000"], 0),
        (3, None, "no_region", ["polled", "e00000"], 1),
        (4, 7, "no_address", None, None),
        (5, None, "no_user", None, None),
    ]
    assert collect_responses() == initial_responses

    append_rows(
        "feed_polls",
        {
            "poll_id": 2,
            "fetched_at": timestamp_at_day(3),
            "body": make_feed_response(feature("polled", -5)),
        },
    )
    append_rows(
        "address_changes",
        {
            "change_id": 8,
            "changed_at": timestamp_at_day(1),
            "user_id": 1,
            **make_address("Town"),
        },
    )
    append_rows(
        "app_requests", make_request(2, 4), make_request(6, 4), make_request(7, 6)
    )
    assert collect_responses() == [
        *initial_responses,
        *(
            (request_id, 8, "no_region", ["e00000", "polled"], 1)
            for request_id in (6, 7)
        ),
    ]
