"""Queries over the published forecasts that serve alerts and maps.

``forecasts`` has columns ``(metric, region_id, fecha, val)``. ``fecha`` may be a string, and rows may be duplicated.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from tremorlake.functions.dates import date_literal, parse_date_strict
from tremorlake.functions.values import optimizer_barrier
from tremorlake.operators.ordering import first_per_key
from tremorlake.operators.regions import region_ids
from tremorlake.operators.skew import join_lookup
from tremorlake.sources.tables import COUNT, MAGNITUDE, SERIES_KEY_COLUMNS
from tremorlake.workspace import materialize_measured

_PARSED_DATE_SQL = parse_date_strict("string(fecha)")


def filter_valid_dates(forecasts: DataFrame) -> DataFrame:
    """Parse ``fecha`` as a date and drop rows where it is invalid. Duplicates are kept."""
    return forecasts.selectExpr(
        *SERIES_KEY_COLUMNS, f"{optimizer_barrier(_PARSED_DATE_SQL)} AS fecha", "val"
    ).filter("fecha IS NOT NULL")


def dated(forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts to one row per series and valid date, keeping the maximum value."""
    return (
        filter_valid_dates(forecasts)
        .groupBy(*SERIES_KEY_COLUMNS, "fecha")
        .agg(expr("max(val) AS val"))
    )


def available_dates(forecasts: DataFrame, metric: str) -> DataFrame:
    """Return the distinct valid dates of a metric. The result is small: at most one row per calendar day."""
    return (
        filter_valid_dates(forecasts)
        .filter(f"metric = '{metric}'")
        .select("fecha")
        .distinct()
    )


def date_extent(forecasts: DataFrame) -> DataFrame:
    """Return each metric's first and last date, number of dates, and number of rows without a valid date."""
    return (
        forecasts.selectExpr(
            "metric", "fecha", f"{_PARSED_DATE_SQL} AS day", "region_id"
        )
        .selectExpr(
            "metric",
            "fecha",
            "day",
            "if(day IS NULL, region_id, NULL) AS undated_region",
        )
        .distinct()
        .groupBy("metric")
        .agg(
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("count(day) AS n_dates"),
            expr("count_if(day IS NULL) AS n_undated"),
        )
    )


def _resolve_serving_dates(forecasts: DataFrame, today: date) -> dict[str, date | None]:
    """Return each metric's serving date: ``today`` if available, otherwise its latest date, even a future one."""
    sql_template = "max_by(fecha, struct(fecha <=> {today}, fecha)) FILTER (WHERE metric = '{metric}') AS {metric}"
    date_exprs = [
        sql_template.format(today=date_literal(today), metric=metric)
        for metric in (MAGNITUDE, COUNT)
    ]
    return filter_valid_dates(forecasts).selectExpr(*date_exprs).first().asDict()


def current_forecast(forecasts: DataFrame, today: date) -> DataFrame:
    """Return each region's magnitude and count on the serving dates. Date fallback is per metric, never per region."""
    serving_dates = _resolve_serving_dates(forecasts, today)
    predicates = [
        f"(metric = '{metric}' AND fecha = '{day}')"
        for metric, day in serving_dates.items()
        if day
    ]
    aggregates = [
        expr(f"max(val) FILTER (WHERE metric = '{metric}') AS forecast_{metric}")
        for metric in serving_dates
    ]
    return (
        forecasts.filter(" OR ".join(predicates) or "false")
        .groupBy("region_id")
        .agg(*aggregates)
        .selectExpr(
            "region_id",
            f"{date_literal(serving_dates[MAGNITUDE])} AS magnitude_date",
            "forecast_magnitude",
            f"{date_literal(serving_dates[COUNT])} AS count_date",
            "forecast_count",
        )
    )


@dataclass(frozen=True)
class ServedForecasts:
    """Forecasts materialized for repeated lookups: the deduplicated ``cells`` and each metric's available ``dates``."""

    cells: DataFrame
    dates: dict[str, list[date]]

    @classmethod
    def of(cls, forecasts: DataFrame) -> "ServedForecasts":
        """Materialize the forecasts and collect each metric's dates (at most one per calendar day) in a single pass."""
        date_aggregates = {
            metric: f"collect_set(if(metric = '{metric}', fecha, NULL))"
            for metric in (MAGNITUDE, COUNT)
        }
        return cls(*materialize_measured(dated(forecasts), **date_aggregates))

    def attach(self, df: DataFrame, date_column: str) -> DataFrame:
        """Add ``forecast_magnitude`` and ``forecast_count``, resolving each row's serving date from ``date_column``."""
        for metric, dates in self.dates.items():
            serving_date = when(
                col(date_column).isin(dates), col(date_column)
            ).otherwise(max(dates, default=None))
            lookup = self.cells.filter(f"metric = '{metric}'")
            lookup = lookup.selectExpr(
                "region_id", "fecha AS _served", f"val AS forecast_{metric}"
            )
            df = join_lookup(
                df.withColumn("_served", serving_date), lookup, ["region_id", "_served"]
            ).drop("_served")
        return df


def values_on_day(forecasts: DataFrame, lines: DataFrame, day: date) -> DataFrame:
    """Return every region's value on ``day`` for each metric available that day, filling missing values with 0."""
    day_forecasts = forecasts.filter(f"fecha = '{day}'")
    metrics = day_forecasts.selectExpr("collect_set(metric)").scalar()
    return (
        region_ids(lines)
        .withColumn("metrics", metrics)
        .selectExpr("explode(metrics) AS metric", "region_id")
        .join(
            day_forecasts.groupBy(*SERIES_KEY_COLUMNS).agg(expr("max(val) AS val")),
            SERIES_KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "coalesce(val, 0D) AS val",
            "val IS NULL AS is_filled_in",
        )
    )


def request_coverage(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the requested date of each map request and whether the magnitude forecasts cover it."""
    dates = available_dates(forecasts, MAGNITUDE)
    status_sql = """CASE
        WHEN asked_date IS NULL THEN 'no_date'
        WHEN asked_date < extent.first OR asked_date > extent.last THEN 'out_of_range'
        WHEN available THEN 'ok'
        ELSE 'no_data'
    END"""
    return (
        requests.filter("route = 'map'")
        .selectExpr("request_id", f"{parse_date_strict('fecha')} AS asked_date")
        .distinct()
        .join(
            broadcast(dates.selectExpr("fecha AS asked_date", "true AS available")),
            "asked_date",
            "left",
        )
        .withColumn(
            "extent",
            dates.selectExpr(
                "struct(min(fecha) AS first, max(fecha) AS last)"
            ).scalar(),
        )
        .selectExpr("request_id", "asked_date", f"{status_sql} AS status")
    )


def get_latest_series(cells: DataFrame) -> DataFrame:
    """Return each series' cells from its latest wide-format file, keeping the first row for duplicate dates."""
    latest_files = cells.groupBy(*SERIES_KEY_COLUMNS).agg(
        expr("max(struct(written_at, file_id)).file_id AS file_id")
    )
    latest_cells = join_lookup(
        cells.drop("written_at"),
        latest_files,
        [*SERIES_KEY_COLUMNS, "file_id"],
        "left_semi",
    )
    return first_per_key(latest_cells, [*SERIES_KEY_COLUMNS, "fecha"], ["row_no"]).drop(
        "row_no"
    )


def find_changed_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return all ``after`` rows of the series that changed. A deleted series yields one tombstone with a null date."""
    cell_struct = f"struct({', '.join(name for name in before.columns if name not in SERIES_KEY_COLUMNS)})"
    combined = before.selectExpr("*", "true AS is_old").unionByName(
        after, allowMissingColumns=True
    )
    return (
        combined.groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            expr(
                f"sort_array(collect_list({cell_struct}) FILTER (WHERE is_old)) AS old"
            ),
            expr(
                f"sort_array(collect_list({cell_struct}) FILTER (WHERE is_old IS NULL)) AS new"
            ),
        )
        .filter("old != new")
        .selectExpr(*SERIES_KEY_COLUMNS, "inline_outer(new)")
    )


def join_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Join non-null forecasts (``predicted``) to the panel's values (``actual``) on series key and date."""
    predictions = dated(forecasts.filter("val IS NOT NULL")).withColumnRenamed(
        "val", "predicted"
    )
    return predictions.join(
        panel.withColumnRenamed("val", "actual"), [*SERIES_KEY_COLUMNS, "fecha"]
    )
