"""Trailing windows over daily series and the features computed from them.

A series has at most one row per day, so its length is bounded by the date range. A single shuffle packs each series
into one row, and windows, features and labels are all derived from that row without another shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.statistics import correlation_p_value, median, total
from tremorlake.functions.values import optimizer_barrier, zero_if_missing
from tremorlake.operators.skew import join_lookup, repartition_if_small
from tremorlake.sources.tables import SERIES_KEY_COLUMNS

WINDOW_SIZE = 8
LEVEL_FEATURES = ["mean", "median", "minimum", "maximum", "variance", "std_dev"]
TREND_FEATURES = ["slope", "intercept", "r_value", "std_err", "p_value"]
FEATURES = [*LEVEL_FEATURES, *TREND_FEATURES]
# Quantize features to steps of about 1e-12 so that splits cannot separate values differing only by rounding error.
FEATURE_VECTOR = (
    f"array({', '.join(f'rint({name} * {2**40}) / {2**40}' for name in FEATURES)})"
)
SAMPLE_KEY = [*SERIES_KEY_COLUMNS, "fecha"]

SPIKE_DEVIATIONS = 3
SPIKE_MARGIN = 1e-6


def pack_series(history: DataFrame) -> DataFrame:
    """Pack each series into one row of date-ordered ``dates`` and ``vals``.

    Exact duplicates are removed, nulls become 0, and missing dates are not filled.
    """
    days_agg = expr(
        f"sort_array(collect_set(struct(fecha, {zero_if_missing('val')} AS val))) AS days"
    )
    packed_df = (
        repartition_if_small(history, *SERIES_KEY_COLUMNS)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(days_agg)
    )
    return packed_df.selectExpr(
        *SERIES_KEY_COLUMNS, "days.fecha AS dates", "days.val AS vals"
    )


def _explode_window_starts(series: DataFrame, span: int) -> DataFrame:
    eligible_series = series.filter(f"size(vals) >= {span}")
    return eligible_series.selectExpr(
        "*", f"explode(sequence(0, size(vals) - {span})) AS start"
    )


def rolling_windows(series: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each full window with its end and start dates, its last row's index in the series, and its ``vals``."""
    return _explode_window_starts(series, size).selectExpr(
        *SERIES_KEY_COLUMNS,
        f"dates[start + {size - 1}] AS fecha",
        "dates[start] AS first_date",
        f"start + {size - 1} AS time_index",
        f"slice(vals, start + 1, {size}) AS vals",
    )


def latest_windows(series: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return the latest full window of each series, skipping series shorter than ``size``."""
    eligible_series = series.filter(f"size(vals) >= {size}")
    return eligible_series.selectExpr(
        *SERIES_KEY_COLUMNS,
        "element_at(dates, -1) AS window_end",
        f"slice(vals, -{size}, {size}) AS vals",
    )


def windows_with_future_values(
    series: DataFrame, horizon: int, size: int = WINDOW_SIZE
) -> DataFrame:
    """Return each window that has a next row, with that row's ``fecha`` and up to ``horizon`` values starting there."""
    return _explode_window_starts(series, size + 1).selectExpr(
        *SERIES_KEY_COLUMNS,
        f"dates[start + {size}] AS fecha",
        f"dates[start + {size - 1}] AS window_end",
        f"slice(vals, start + {size + 1}, {horizon}) AS sequel",
        f"slice(vals, start + 1, {size}) AS vals",
    )


def with_features(windows: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Add the eleven features and ``total``, computed from each row's ``vals``.

    Variance is the population variance. The trend is the least-squares line over x = 0, 1, ...; for a constant window
    its slope, correlation and standard error are exactly 0 and its p-value is 1.
    """
    if size < 3:
        raise ValueError("A trend's significance needs windows of at least 3 rows")
    value_cols, deviation_cols = (
        [f"_{prefix}{x}" for x in range(size)] for prefix in ("value", "deviation")
    )
    x_mean = (size - 1) / 2
    ss_x = size * (size**2 - 1) / 12
    ss_xy = total(
        f"{x_mean - x}D * ({value_cols[-1 - x]} - {value_cols[x]})"
        for x in range(size // 2)
    )
    ss_residual = total(
        f"pow({deviation} - slope * {x - x_mean}D, 2)"
        for x, deviation in enumerate(deviation_cols)
    )
    correlation_expr = f"slope * sqrt({ss_x / size}D / variance)"
    # Unpack with a generator so the values remain plain columns when a later filter inlines a feature expression.
    unpack_expr = f"inline(array(struct({', '.join(f'coalesce(vals[{x}], 0D)' for x in range(size))})))"
    return (
        windows.selectExpr("*", f"{unpack_expr} AS ({', '.join(value_cols)})")
        .selectExpr(
            "*",
            f"{total(value_cols)} AS total",
            f"least({', '.join(value_cols)}) AS minimum",
            f"greatest({', '.join(value_cols)}) AS maximum",
            f"{median(value_cols)} AS median",
            f"{ss_xy} / {ss_x}D AS slope",
            f"if(minimum = maximum, minimum, total / {size}) AS mean",
            *(
                f"{value} - mean AS {deviation}"
                for value, deviation in zip(value_cols, deviation_cols)
            ),
            f"{total(f'pow({deviation}, 2)' for deviation in deviation_cols)} / {size} AS variance",
            "sqrt(variance) AS std_dev",
            f"mean - slope * {x_mean}D AS intercept",
            f"if(variance = 0, 0D, least(greatest({correlation_expr}, -1D), 1D)) AS r_value",
            f"sqrt({ss_residual} / {(size - 2) * ss_x}D) AS std_err",
            f"{correlation_p_value('r_value', size - 2)} AS p_value",
        )
        .drop(*value_cols, *deviation_cols)
    )


def build_training_samples(
    series: DataFrame, horizon: int = 1, size: int = WINDOW_SIZE
) -> DataFrame:
    """Pair each window's features with a ``label`` and ``fecha`` taken ``horizon`` rows after the window's end.

    At horizon 0 the label is the window's own last value, so the sample describes a day instead of forecasting it.
    ``previous_label`` is the label of the previous sample in the series.
    """
    label_idx = f"start + {size - 1 + horizon}"
    windows = _explode_window_starts(series, size + horizon).selectExpr(
        *SERIES_KEY_COLUMNS,
        f"dates[{label_idx}] AS fecha",
        f"dates[start + {size - 1}] AS window_end",
        f"vals[start + {size - 1}] AS last_val",
        f"vals[{label_idx}] AS label",
        f"if(start > 0, get(vals, {label_idx} - 1), NULL) AS previous_label",
        f"slice(vals, start + 1, {size}) AS vals",
    )
    columns = [
        *SAMPLE_KEY,
        "window_end",
        "last_val",
        *FEATURES,
        "label",
        "previous_label",
    ]
    return with_features(windows, size).selectExpr(*columns)


def to_model_inputs(samples: DataFrame) -> DataFrame:
    """Convert samples to the model input schema, with the eleven features in a single array column."""
    return samples.selectExpr(
        *SAMPLE_KEY, f"{FEATURE_VECTOR} AS features", "label", "previous_label"
    )


def detect_spikes(
    samples: DataFrame, z_threshold: float = SPIKE_DEVIATIONS
) -> DataFrame:
    """Return the days that exceed the preceding window's mean by more than ``z_threshold`` standard deviations."""
    window_stats_expr = f"{optimizer_barrier('struct(mean, std_dev)')} AS level"
    return (
        samples.selectExpr(*SAMPLE_KEY, "label AS val", window_stats_expr)
        .selectExpr(
            *SAMPLE_KEY,
            "val",
            "level.mean AS window_mean",
            "level.std_dev AS window_std_dev",
        )
        .filter(
            f"val - (window_mean + {z_threshold} * window_std_dev) > {SPIKE_MARGIN}"
        )
        .selectExpr("*", "try_divide(val - window_mean, window_std_dev) AS z_score")
    )


def compute_neighbour_activity(series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each window's mean with the count, mean and maximum of its neighbours' window means on the same day.

    Packed series are joined to ``neighbours(region_id, neighbour_id)``, giving one row per edge, not per edge and day.
    """
    neighbour_series = join_lookup(
        neighbours,
        series.withColumnRenamed("region_id", "neighbour_id"),
        ["neighbour_id"],
        "inner",
    )
    combined_series = series.unionByName(neighbour_series, allowMissingColumns=True)
    mean_expr = (
        f"{total(f'vals[start + {x}]' for x in range(WINDOW_SIZE))} / {WINDOW_SIZE}"
    )
    neighbour_agg_suffix = "(mean) FILTER (WHERE neighbour_id IS NOT NULL)"
    return (
        _explode_window_starts(combined_series, WINDOW_SIZE)
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            f"dates[start + {WINDOW_SIZE - 1}] AS fecha",
            "neighbour_id",
            f"{mean_expr} AS mean",
        )
        .groupBy(*SAMPLE_KEY)
        .agg(
            expr("max(mean) FILTER (WHERE neighbour_id IS NULL) AS own_mean"),
            expr(f"count{neighbour_agg_suffix} AS n_neighbours"),
            expr(f"avg{neighbour_agg_suffix} AS neighbour_mean"),
            expr(f"max{neighbour_agg_suffix} AS neighbour_max"),
        )
        .filter("own_mean IS NOT NULL")
    )
