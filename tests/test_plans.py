"""Check physical plans for properties that only matter at scale, such as shuffles and join strategies."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import make_region_lines_df, get_data_dir, make_events_df
from tremorlake.operators.regions import build_region_grid
from tremorlake.plans import (
    accounts,
    alerts,
    catalog,
    maps,
    panels,
    regions,
    series,
    streams,
)
from tremorlake.sources.tables import stream_table
from tremorlake.spatial.boxes import BoxGrid
from tremorlake.streaming.events import maintain_panel

FORBIDDEN_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture
def intermediate_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed or saved during a test."""
    plans = []
    dataframe_class = type(spark.range(0))
    checkpoint = dataframe_class.checkpoint
    save = DataFrameWriter.save
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: plans.append(plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, path: plans.append(plan(writer._df)) or save(writer, path),
    )
    return plans


@pytest.mark.parametrize(
    "query",
    [
        accounts.register_users,
        accounts.resolve_logins,
        alerts.answer_alert_requests,
        alerts.user_alerts,
        alerts.recent_events_near_users,
        maps.export_map,
        maps.event_plate_distance,
        maps.forecast_on_day,
        maps.map_request_coverage,
        panels.export_daily_panels,
        regions.density_clusters,
        regions.region_overlap_groups,
        regions.region_shadowing,
        series.neighbour_features,
    ],
)
def test_plans_avoid_all_pairs_joins_and_row_wise_python_udfs(
    spark, data_dir, intermediate_plans, query
):
    final_plan = plan(query(spark, data_dir))
    assert not [
        name
        for name in FORBIDDEN_OPERATORS
        for plan_text in [*intermediate_plans, final_plan]
        if name in plan_text
    ]


def test_region_assignment_avoids_shuffle_and_prunes_columns(spark, data_dir):
    plan_text = plan(regions.assign_regions(spark, data_dir))
    assert "Exchange hashpartitioning" not in plan_text
    assert "ReadSchema: struct<event_id:string,lon:double,lat:double>" in plan_text


def test_non_broadcast_box_join_shuffles_events_once_per_grid(spark, as_if_vast):
    grid = build_region_grid(make_region_lines_df(spark, [(1, 0, 0, 5, 5)]))
    assert (
        plan(grid.first_box(make_events_df(spark, [(1.0, 1.0)]))).count(
            "Exchange hashpartitioning(_cell#"
        )
        == 1
    )


def test_feature_generation_uses_single_shuffle(spark, data_dir, as_if_vast):
    plan_text = plan(series.training_samples(spark, data_dir))
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_collect_set")


def test_date_filter_is_pushed_down_to_scan(spark, data_dir):
    pushed_filters = plan(catalog.recent_events(spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThanOrEqual(event_time" in pushed_filters


def test_poll_lookup_avoids_full_shuffle_of_large_catalog(spark, data_dir, as_if_vast):
    plan_lines = plan(catalog.feed_delay(spark, data_dir)).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "earthquakes.parquet" in line
    )
    assert "BroadcastHashJoin" in "".join(plan_lines[scan_index - 2 : scan_index])


@pytest.mark.parametrize("query", [alerts.user_alerts, alerts.answer_alert_requests])
def test_titles_are_filtered_before_shuffle(
    spark, data_dir, as_if_vast, intermediate_plans, query
):
    query(spark, data_dir)
    plan_lines = "\n".join(intermediate_plans).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "earthquakes.parquet" in line and "title" in line
    )
    assert "BroadcastHashJoin" in "".join(plan_lines[scan_index - 2 : scan_index])


def test_skewed_event_stream_is_spread_across_partitions(
    spark, store, tmp_path, as_if_vast, monkeypatch
):
    partition_ids, first_box = [], BoxGrid.first_box

    def first_box_spy(grid: BoxGrid, points: DataFrame) -> DataFrame:
        assigned_df = first_box(grid, points)
        partition_ids.extend(
            partition_id
            for partition_id, _ in assigned_df.selectExpr(
                "spark_partition_id()", "region_id"
            ).collect()
        )
        return assigned_df

    monkeypatch.setattr(BoxGrid, "first_box", first_box_spy)
    make_events_df(spark, [(1 + n / 1e6, 1.0) for n in range(2000)]).write.parquet(
        str(tmp_path / "earthquakes.parquet")
    )
    maintain_panel(
        stream_table(spark, str(tmp_path), "earthquakes"),
        make_region_lines_df(spark, [(1, 0, 0, 5, 5)]),
        store,
    )
    assert (
        len(partition_ids)
        == sum(row.n_events for row in store.live_panel.read().collect())
        == 2000
    )
    assert max(map(partition_ids.count, set(partition_ids))) < 2000 / 3


def test_request_stream_reads_forecasts_once(spark, data_dir, intermediate_plans):
    streams.stream_alert_requests(spark, data_dir)
    assert "".join(intermediate_plans).count("published_forecasts.parquet") == 1
