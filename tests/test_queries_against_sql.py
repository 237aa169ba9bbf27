"""Compare each SQL-expressible named query with its DuckDB reference, and approximations with exact values."""

import numpy as np
import pytest

from tests.support import assert_matches_sql, get_data_dir, to_sorted_rows, run_sql
from tremorlake.forecasting.features import FEATURES
from tremorlake.plans import (
    accounts,
    accounts_sql,
    alerts,
    alerts_sql,
    catalog,
    catalog_sql,
    maps,
    maps_sql,
    panels,
    panels_sql,
    regions,
    regions_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tremorlake.sources.tables import PLACE_COLUMNS

SQL_MODULE_BY_QUERY_MODULE = {
    accounts: accounts_sql,
    alerts: alerts_sql,
    catalog: catalog_sql,
    maps: maps_sql,
    panels: panels_sql,
    regions: regions_sql,
    series: series_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, sql in vars(sql_module).items()
    if name.isupper()
    and getattr(getattr(query_module, name.lower(), None), "__module__", None)
    == query_module.__name__
]
SIZE_DEPENDENT_QUERIES = {
    "answer_alert_requests",
    "count_heat",
    "density_clusters",
    "export_wide_forecasts",
    "ingest_feed_stream",
    "merge_revised_events",
    "neighbour_features",
    "point_in_time_alerts",
    "recent_events_near_users",
    "region_overlap_groups",
    "region_overlaps",
    "region_shadowing",
    "resolve_logins",
    "stream_alert_requests",
    "stream_daily_panel",
    "update_addresses",
    "user_alerts",
}


@pytest.fixture
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in CASES if case.id in SIZE_DEPENDENT_QUERIES]
)
def test_large_input_plan_matches_sql(spark, data_dir, as_if_vast, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def assert_quantile(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate - 1e-6).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate + 1e-6).sum() <= (1 - quantile + rank_error) * len(
        values
    ) + 1


def test_distinct_event_estimates_are_within_five_percent(spark, data_dir):
    approx_rows = to_sorted_rows(catalog.feed_distinct_events_approx(spark, data_dir))
    exact_rows = to_sorted_rows(run_sql(catalog_sql.EXACT_DISTINCT_EVENTS, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(
        abs(actual[2] - expected[2]) <= max(0.05 * expected[2], 2)
        for actual, expected in zip(approx_rows, exact_rows)
    )


def test_magnitude_quantiles_are_within_rank_error(spark, data_dir):
    magnitudes = dict(to_sorted_rows(run_sql(regions_sql.REGION_MAGNITUDES, data_dir)))
    approx_rows = to_sorted_rows(regions.magnitude_quantiles_approx(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [
        (key, len(values), max(values)) for key, values in magnitudes.items()
    ]
    for region_id, _, _, *estimates in approx_rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_quantile(np.array(magnitudes[region_id]), estimate, quantile, 0.005)


def test_feature_quartiles_are_within_rank_error(spark, data_dir):
    samples = run_sql(series_sql.TRAINING_SAMPLES, data_dir).to_pandas()
    approx_rows = to_sorted_rows(series.feature_quartiles_approx(spark, data_dir))
    assert len(approx_rows) == 2 * len(FEATURES)
    for metric, feature, n_samples, *estimates in approx_rows:
        values = samples.loc[samples.metric == metric, feature].to_numpy()
        assert n_samples == len(values)
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75)):
            assert_quantile(values, estimate, quantile, 0.01)


def test_approximate_neighbours_are_within_distance_bound(spark, data_dir):
    columns = [*PLACE_COLUMNS, "nearness_rank", "distance_km"]
    approx_rows = to_sorted_rows(
        alerts.nearest_events_approx(spark, data_dir), *columns
    )
    exact_rows = to_sorted_rows(run_sql(alerts_sql.NEAREST_EVENTS, data_dir), *columns)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert all(
        expected[-1] - 1e-6 <= actual[-1] <= 1.1 * expected[-1] + 0.5
        for actual, expected in zip(approx_rows, exact_rows)
    )
