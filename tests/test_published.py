"""Test wide-format files, publishing, and map layers built from published forecasts."""

import json
from pathlib import Path

import numpy as np

from tests.support import (
    assert_rows_equal,
    make_region_lines_df,
    day,
    make_forecasts_df,
    to_sorted_rows,
    table,
)
from tremorlake.operators import layers, published
from tremorlake.sources.ordered_csv import read_plate_file

PANEL_SCHEMA = "metric string, region_id bigint, fecha date, val double"


def test_current_forecast_uses_today_or_falls_back_to_latest_date(spark):
    rows = [("magnitude", 1, day(n), float(n)) for n in (1, 2, 9)]
    forecasts_df = make_forecasts_df(
        spark, *rows, ("magnitude", 2, day(1), 5.0), ("count", 1, "", 1.0)
    )
    assert to_sorted_rows(published.current_forecast(forecasts_df, day(2))) == [
        (1, day(2), 2.0, None, None)
    ]
    assert to_sorted_rows(published.current_forecast(forecasts_df, day(3))) == [
        (1, day(9), 9.0, None, None)
    ]


def test_map_requests_without_forecasts_report_no_data(spark):
    requests = [
        {"request_id": n, "route": "map", "fecha": text}
        for n, text in enumerate(["2024-01-01", "2024-13-01"])
    ]
    coverage_df = published.request_coverage(
        table(spark, "app_requests", requests), make_forecasts_df(spark)
    )
    assert to_sorted_rows(coverage_df) == [(0, day(0), "no_data"), (1, None, "no_date")]


def test_count_weights_scale_by_daily_max_including_regions_without_boxes(spark):
    lines_df = make_region_lines_df(
        spark, [(1, 0, 0, 10, 10), (2, 0, 0, 10, 10), (None, 0, 0, 10, 10)]
    )
    forecasts_df = make_forecasts_df(
        spark,
        ("count", 1, day(0), 3.0),
        ("count", 2, day(0), -1.5),
        ("count", 8, day(0), 15.0),
    )
    heatmap_rows = to_sorted_rows(
        layers.count_layer(lines_df, forecasts_df),
        "line_no",
        "lon",
        "weight",
        "quake_count",
    )
    assert_rows_equal(
        heatmap_rows, [(1, 4.0, 0.5, 3), (2, 4.0, None, -1), (3, 4.0, 0.0, 0)]
    )
    assert (
        to_sorted_rows(
            layers.count_layer(lines_df, forecasts_df, day(0), centred=True), "lon"
        )
        == [(5.0,)] * 3
    )
    assert layers.count_layer(lines_df, forecasts_df, day(1)).isEmpty()


def test_plate_paths_split_only_at_longitude_jumps_over_180_degrees(spark, tmp_path):
    csv_path = tmp_path / "plates.csv"
    csv_path.write_text(
        'plate,lat,lon\nA,0,170\n"B, b",0,-90\nA,1,-170\nA,,0\nA,2,-160\n"B, b",1,90\nA,3,175\nC,0,0\n'
    )
    assert to_sorted_rows(
        layers.split_at_antimeridian(read_plate_file(spark, str(csv_path)))
    ) == [
        ("A", 0, 1, 1, [[0, 170]]),
        ("A", 1, 3, 2, [[1, -170], [2, -160]]),
        ("B, b", 0, 2, 2, [[0, -90], [1, 90]]),
    ]
