"""DuckDB SQL for the queries on windows, features, folds and baselines."""

from tremorlake.plans.common_sql import BOXES_CTE, OVERLAPS_CTE, WINDOWS_CTE

_LEVEL = "mean, median, minimum, maximum, variance, std_dev"
_TREND = "slope, intercept, r_value, std_err, p_value"

_SAMPLES = f"""{WINDOWS_CTE},
samples AS MATERIALIZED (
    SELECT metric, region_id, next_date AS fecha, fecha AS window_end, vals[8] AS last_val, {_LEVEL}, {_TREND},
           next_val AS label
    FROM described WHERE next_date IS NOT NULL)"""

_FOLDS = f"""{_SAMPLES},
calendars AS (SELECT metric, list(DISTINCT fecha ORDER BY fecha) AS dates FROM samples GROUP BY metric),
blocks AS (
    SELECT *, len(dates) // 6 AS t, len(dates) - (5 - fold) * t AS n_before
    FROM calendars, (SELECT CAST(unnest(range(5)) AS INTEGER) AS fold) WHERE t > 0),
folds AS (
    SELECT metric, fold, dates[1] AS train_start, dates[n_before] AS train_end, dates[n_before + 1] AS test_start,
           dates[n_before + t] AS test_end
    FROM blocks)"""

_BASELINE_ERRORS = f"""{_FOLDS},
steps AS (
    SELECT metric, fold, abs(label - lag(label) OVER (PARTITION BY metric, fold, region_id ORDER BY fecha)) AS step
    FROM samples JOIN folds USING (metric) WHERE fecha <= train_end),
scored AS (
    SELECT metric, fold, label, unnest(['last', 'mean', 'median', 'trend']) AS baseline,
           label - unnest([last_val, mean, median, intercept + 8 * slope]) AS error
    FROM samples JOIN folds USING (metric) WHERE fecha BETWEEN test_start AND test_end),
errors AS (
    SELECT metric, fold, baseline, count(*) AS n_test, avg(abs(error)) AS mae, avg(error * error) AS mse,
           sqrt(mse) AS rmse, mae / nullif(max(naive), 0) AS mase, mae / nullif(avg(abs(label)), 0) AS wape
    FROM scored JOIN (SELECT metric, fold, avg(step) AS naive FROM steps GROUP BY ALL) USING (metric, fold)
    GROUP BY metric, fold, baseline)"""

ROLLING_WINDOWS = f"WITH {WINDOWS_CTE} SELECT metric, region_id, fecha, first_date, time_index, vals FROM windows"

ROLLING_STATS = f"WITH {WINDOWS_CTE} SELECT metric, region_id, fecha, {_LEVEL}, total FROM described"

ROLLING_TREND = (
    f"WITH {WINDOWS_CTE} SELECT metric, region_id, fecha, {_TREND} FROM described"
)

TRAINING_SAMPLES = f"WITH {_SAMPLES} SELECT * FROM samples"

TIME_FOLDS = f"""
WITH {_FOLDS}
SELECT folds.*, count(*) FILTER (fecha <= train_end) AS n_train,
       count(*) FILTER (fecha BETWEEN test_start AND test_end) AS n_test
FROM folds JOIN samples USING (metric) GROUP BY ALL"""

FEATURE_QUARTILE_BINS = f"""
WITH {_FOLDS},
training AS (SELECT samples.* FROM samples JOIN folds USING (metric) WHERE fold = 4 AND fecha <= train_end),
long AS (SELECT metric, feature, value FROM training UNPIVOT (value FOR feature IN ({_LEVEL}, {_TREND}))),
edges AS (SELECT metric, feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM long GROUP BY ALL),
binned AS (
    SELECT *, CAST(len([edge FOR edge IN q IF value - edge > 1e-7]) AS INTEGER) AS bin_no
    FROM long JOIN edges USING (metric, feature))
SELECT metric, feature, bin_no, q[bin_no + 1] AS upper_edge, count(*) AS n_samples, avg(value) AS bin_mean,
       stddev_pop(value) AS bin_std_dev
FROM binned GROUP BY ALL"""

NEIGHBOUR_FEATURES = f"""
WITH {WINDOWS_CTE}, {BOXES_CTE}, {OVERLAPS_CTE},
links AS (SELECT DISTINCT a.region_id, b.region_id AS other FROM overlapping WHERE a.region_id <> b.region_id)
SELECT own.metric, own.region_id, own.fecha, own.mean AS own_mean, count(near.mean) AS n_neighbours,
       avg(near.mean) AS neighbour_mean, max(near.mean) AS neighbour_max
FROM fits own LEFT JOIN links USING (region_id)
LEFT JOIN fits near ON near.region_id = other AND near.metric = own.metric AND near.fecha = own.fecha
GROUP BY ALL"""

ACTIVITY_SPIKES = f"""
WITH {_SAMPLES}
SELECT region_id, fecha, label AS val, mean AS window_mean, std_dev AS window_std_dev,
       CASE WHEN minimum < maximum THEN (label - mean) / std_dev END AS z_score
FROM samples WHERE metric = 'count' AND label - mean - 3 * std_dev > 1e-6"""

BASELINE_FOLD_METRICS = f"WITH {_BASELINE_ERRORS} SELECT * EXCLUDE (baseline) FROM errors WHERE baseline = 'mean'"

COMPARE_BASELINES = f"""
WITH {_BASELINE_ERRORS}
SELECT metric, baseline, avg(mae) AS mae, avg(mse) AS mse, avg(rmse) AS rmse, avg(mase) AS mase, avg(wape) AS wape
FROM errors GROUP BY ALL"""

BASELINE_WEEK_FORECAST = f"""
WITH RECURSIVE {WINDOWS_CTE},
ahead(metric, region_id, step, fecha, vals) AS (
    SELECT metric, region_id, 0, fecha, vals FROM windows WHERE next_date IS NULL
    UNION ALL
    SELECT metric, region_id, step + 1, fecha + 1, list_append(vals[2:], list_avg(vals)) FROM ahead WHERE step < 7)
SELECT metric, region_id, step, fecha, vals[8] AS predicted FROM ahead WHERE step > 0"""
