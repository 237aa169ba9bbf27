"""Shared test helpers for comparing results with reference SQL and building small DataFrames."""

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake.sources.tables import SCHEMAS, create_local_table

FIRST_DAY = date(2024, 1, 1)


def get_data_dir(name: str) -> str:
    """Return the path of a sample data directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows of ``columns`` (default: all), sorted by the non-float, non-nested columns with nulls first."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    arrow_table = arrow_table.select(columns or arrow_table.column_names)
    excluded_type_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_keys = [
        (field.name, "ascending")
        for field in arrow_table.schema
        if not any(check(field.type) for check in excluded_type_checks)
    ]
    sorted_table = (
        arrow_table.sort_by(sort_keys, null_placement="at_start")
        if sort_keys
        else arrow_table
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def same(left, right) -> bool:
    """Return whether two values, rows or lists of rows are equal within floating-point tolerance."""
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(same, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows match in order, within floating-point tolerance."""
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not same(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first (got, expected): {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as a DuckDB query, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build the named input table from partial row dicts, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_table(
        spark,
        [tuple(row.get(column) for column in columns) for row in rows],
        SCHEMAS[name],
    )


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=offset)


def timestamp_at_day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after midnight UTC on ``FIRST_DAY``."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def make_events_df(spark: SparkSession, coordinates: Iterable[tuple]) -> DataFrame:
    """Build events with IDs ``e00000``, ``e00001``, ... at the given ``(lon, lat)`` coordinates, one hour apart."""
    rows = (
        {
            "event_id": f"e{i:05d}",
            "event_time": timestamp_at_day(i / 24),
            "lon": lon,
            "lat": lat,
        }
        for i, (lon, lat) in enumerate(coordinates)
    )
    return table(spark, "earthquakes", rows)


def format_box_ring(west: float, south: float, east: float, north: float) -> str:
    """Serialize a bounding box as a closed polygon ring in the region file's format."""
    return str(
        [[[west, south], [west, north], [east, north], [east, south], [west, south]]]
    )


def make_region_lines_df(spark: SparkSession, boxes: Iterable[tuple]) -> DataFrame:
    """Build region file lines, numbered from 1, from ``(region_id, west, south, east, north)`` tuples."""
    rows = [
        (line_number, region_id, format_box_ring(*box))
        for line_number, (region_id, *box) in enumerate(boxes, start=1)
    ]
    return create_local_table(spark, rows, SCHEMAS["region_boxes"])


def make_history_df(
    spark: SparkSession, series: dict[tuple[str, int], Iterable[float | None]]
) -> DataFrame:
    """Build a daily history table with one time series per ``(metric, region_id)``, each starting on ``FIRST_DAY``."""
    rows = [
        (region_id, metric, day(offset), value)
        for (metric, region_id), values in series.items()
        for offset, value in enumerate(values)
    ]
    return create_local_table(spark, rows, SCHEMAS["daily_history"])


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to a pandas DataFrame with sorted rows."""
    return pd.DataFrame(to_sorted_rows(df), columns=df.columns)


def mse(predictions: pd.DataFrame) -> float:
    """Return the mean squared error over rows that have an actual value."""
    return ((predictions.actual - predictions.predicted) ** 2).mean()


def make_forecasts_df(spark: SparkSession, *forecasts: tuple) -> DataFrame:
    """Build a published forecasts table from ``(metric, region_id, fecha, val)`` tuples."""
    rows = [
        (region_id, metric, str(fecha), val)
        for metric, region_id, fecha, val in forecasts
    ]
    return create_local_table(spark, rows, SCHEMAS["published_forecasts"])


def brute_force_distances_km(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise great-circle distances in km between ``(lon, lat)`` origins and targets."""
    lon, lat = origins[:, :1], origins[:, 1:]
    cos_lat_product = np.cos(np.radians(lat)) * np.cos(np.radians(targets[:, 1]))
    haversine = (
        np.sin(np.radians(targets[:, 1] - lat) / 2) ** 2
        + cos_lat_product * np.sin(np.radians(targets[:, 0] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def feature(
    event_id, day_offset: float, coordinates: tuple = (1, 2), **properties
) -> dict:
    """Build a GeoJSON feature for an event ``day_offset`` days after ``FIRST_DAY``."""
    epoch_ms = round(timestamp_at_day(day_offset).timestamp() * 1000)
    return {
        "id": event_id,
        "properties": {"time": epoch_ms, **properties},
        "geometry": {"coordinates": coordinates},
    }


def make_feed_response(*features) -> str:
    """Build a feed response body containing the given features as a GeoJSON FeatureCollection."""
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_polls_df(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Build one feed poll per response body, numbered from 0 and fetched one day apart."""
    rows = [
        (poll_id, timestamp_at_day(100 + poll_id), body)
        for poll_id, body in enumerate(bodies)
    ]
    return create_local_table(spark, rows, SCHEMAS["feed_polls"])


def make_address(city: str | None) -> dict:
    """Build a dummy address with the given city and fixed values for the other fields."""
    return {"postal_code": "01000", "city": city, "province": "P", "country": "C"}


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total shuffle records written across its executed plan."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
