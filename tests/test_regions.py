"""Test region file parsing, region assignment and region rebuilding."""

import json

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    make_region_lines_df,
    get_data_dir,
    day,
    make_events_df,
    format_box_ring,
    to_sorted_rows,
)
from tremorlake.jobs.regions import check_region_file, rebuild_regions
from tremorlake.operators import regions
from tremorlake.operators.clustering import refine_centres
from tremorlake.sources.ordered_csv import read_region_file
from tremorlake.sources.stored import get_latest_commit_path, read_report
from tremorlake.sources.tables import SCHEMAS, read_table, create_local_table

SQUARE = format_box_ring(0, 0, 1, 1)
EXPECTED_STATUSES = {
    SQUARE: "usable",
    f'"{SQUARE}"': "usable",
    " [[[0,0],\n[0,1e0],[1,1],[1,0]], []] ": "usable",
    str([[[0, 0], [0, 1], [1, 1]] + [[1, 0]] * 20_000]): "usable",
    None: "empty",
    " \t": "empty",
    '""': "empty",
    "[[[1,": "malformed",
    SQUARE + "]": "malformed",
    SQUARE[1:-1]: "malformed",
    SQUARE.replace("1", "null", 1): "malformed",
    SQUARE.replace("1", '"1"', 1): "malformed",
    SQUARE.replace("1", "NaN", 1): "malformed",
    SQUARE.replace("1", "1, 5", 1): "malformed",
    "[]": "too_short",
    "[[[0,0],[0,1],[1,1]]]": "too_short",
}


def test_region_file_validation_reports_status_per_line(spark, store):
    lines_df = create_local_table(
        spark,
        [(n, n, text) for n, text in enumerate(EXPECTED_STATUSES)],
        SCHEMAS["region_boxes"],
    )
    expected = [
        (n, status, 1.0 if status == "usable" else None)
        for n, status in enumerate(EXPECTED_STATUSES.values())
    ]
    assert (
        to_sorted_rows(
            check_region_file(lines_df, store), "line_no", "status", "max_lat"
        )
        == expected
    )
    assert (
        read_report(spark, store.path("unusable_lines")).count()
        == len(EXPECTED_STATUSES) - 4
    )


def test_region_lines_are_numbered_in_file_order(spark, many_partitions, tmp_path):
    ids = np.random.default_rng(1).permutation(60).tolist()
    for name, file_ids in (("b.csv", ids[20:]), ("a.csv", ids[:20])):
        (tmp_path / name).write_text(
            "new_cluster_id,coordinates\r\n"
            + "".join(f'{n},"{SQUARE}"\r\n' for n in file_ids)
        )
    (tmp_path / "c.csv").write_text('new_cluster_id,coordinates\n\nx,"""[]"""\n')
    expected = [
        (line_no, region_id, SQUARE) for line_no, region_id in enumerate(ids, start=1)
    ] + [(61, None, '"[]"')]
    assert to_sorted_rows(read_region_file(spark, str(tmp_path))) == expected


def test_first_matching_box_takes_precedence_even_with_null_id(spark):
    lines_df = make_region_lines_df(
        spark,
        [
            (7, 0, 0, 10, 10),
            (None, 14, 14, 15, 15),
            (3, 5, 5, 15, 15),
            (9, 30, 30, 20, 20),
        ],
    )
    events_df = make_events_df(
        spark, [(7.0, 7.0), (10.0, 10.0), (12.0, 12.0), (15.0, 15.0), (25.0, 25.0)]
    )
    assignments = to_sorted_rows(
        regions.build_region_grid(lines_df).first_box(events_df),
        "event_id",
        "line_no",
        "region_id",
    )
    assert [row[1:] for row in assignments] == [
        (1, 7),
        (1, 7),
        (3, 3),
        (2, None),
        (None, None),
    ]


def test_duplicate_box_overlaps_original_and_is_assigned_no_events(spark):
    lines_df = make_region_lines_df(
        spark,
        [
            (1, 0, 0, 2, 2),
            (2, 2, 0, 4, 2),
            (3, 0, 0, 2, 2),
            (4, 1, 1, 0, 0),
            (4, 1, 1, 0, 0),
        ],
    )
    shadowing = to_sorted_rows(
        regions.compute_box_shadowing(
            make_events_df(spark, [(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)]), lines_df
        )
    )
    assert [row[2:] for row in shadowing] == [
        (2, 2, 0.0),
        (2, 1, 0.5),
        (2, 0, 1.0),
        (0, 0, None),
        (0, 0, None),
    ]
    overlaps = to_sorted_rows(
        regions.find_overlaps(lines_df), "line_a", "line_b", "overlap_area", "same_box"
    )
    assert overlaps == [(1, 2, 0.0, False), (1, 3, 4.0, True), (2, 3, 0.0, False)]
    groups = to_sorted_rows(
        regions.find_overlap_groups(lines_df), "line_no", "group_id", "group_size"
    )
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_refine_centres_uses_event_means_and_breaks_ties_by_line_order(spark):
    lines_df = make_region_lines_df(
        spark, [(1, 0, 0, 2, 2), (2, 0, 0, 2, 2), (3, 50, 50, 52, 52)]
    )
    centres_df = refine_centres(
        make_events_df(spark, [(2.0, 1.0), (2.0, 1.0), (5.0, 4.0), (None, 1.0)]),
        lines_df,
        iterations=1,
    )
    assert_rows_equal(
        to_sorted_rows(centres_df),
        [(1, 3.0, 2.0, 3), (2, 1.0, 1.0, 0), (3, 51.0, 51.0, 0)],
    )


def test_rebuilt_regions_are_compact_cover_all_events_and_round_trip(spark, store):
    events_df = read_table(spark, get_data_dir("sf0.001"), "earthquakes")
    rebuilt_regions = (
        rebuild_regions(events_df, store)
        .toArrow()
        .to_pandas()
        .set_index("region_id")
        .sort_index()
    )
    members = (
        read_report(spark, store.path("event_regions"))
        .toArrow()
        .to_pandas()
        .join(rebuilt_regions, "region_id")
    )
    assert rebuilt_regions.index.tolist() == list(range(195))
    assert (
        rebuilt_regions.n_events.sum()
        == len(members)
        == events_df.dropna(subset=["lon", "lat"]).count()
    )
    assert members.eval("min_lon <= lon <= max_lon and min_lat <= lat <= max_lat").all()
    within_cluster_variance = members.eval(
        "(lon - mean_lon) ** 2 + (lat - mean_lat) ** 2"
    ).mean()
    assert within_cluster_variance < 0.01 * (members.lon.var() + members.lat.var())

    lines_df = read_region_file(
        spark, get_latest_commit_path(spark, store.path("region_file"))
    )
    expected = [
        (region_id + 1, region_id, box.min_lon, box.max_lat)
        for region_id, box in rebuilt_regions.iterrows()
    ]
    assert (
        to_sorted_rows(
            regions.get_usable_lines(lines_df),
            "line_no",
            "region_id",
            "min_lon",
            "max_lat",
        )
        == expected
    )


@pytest.mark.parametrize("k", [3, 10])
def test_nearly_identical_positions_get_separate_regions(spark, store, k):
    events_df = make_events_df(
        spark, [(0.1, 0.1)] * 3 + [(0.1 + 1e-9, 0.1), (0.1, 0.1 + 1e-9), (None, None)]
    )
    rebuilt_regions = to_sorted_rows(
        rebuild_regions(events_df, store, k), "n_events", "coordinates"
    )
    assert [n_events for n_events, _ in rebuilt_regions] == [1, 1, 3]
    assert json.loads(rebuilt_regions[-1][1]) == [[[0.1, 0.1]] * 5]
