"""DuckDB SQL for the map queries."""

from tremorlake.plans.common_sql import (
    BOXES_CTE,
    CURRENT_FORECAST_CTE,
    DATED_FORECASTS_CTE,
    DENSE_PANEL_CTE,
    LOCATED_CTE,
    distance_km,
    strict_date_sql,
    utc_day,
)

_HEAT_POINTS = f"""{BOXES_CTE}, {DATED_FORECASTS_CTE},
heat AS (
    SELECT metric, fecha, line_no, region_id, list_avg([p[2] FOR p IN flatten(rings)]) AS lat,
           list_avg([p[1] FOR p IN flatten(rings)]) AS lon, coalesce(val, 0) AS v, peak
    FROM boxes CROSS JOIN (SELECT metric, fecha, greatest(max(val), 1) AS peak FROM dated GROUP BY ALL)
    LEFT JOIN dated USING (metric, region_id, fecha))"""

MAGNITUDE_HEAT = f"""
WITH {_HEAT_POINTS} SELECT fecha, line_no, region_id, lat, lon, v AS weight FROM heat WHERE metric = 'magnitude'"""

COUNT_HEAT = f"""
WITH {_HEAT_POINTS}
SELECT fecha, line_no, region_id, lat, lon, CASE WHEN v > -1 THEN ln(1 + v) / ln(1 + peak) END AS weight,
       CAST(ceil(v) AS BIGINT) AS quake_count
FROM heat WHERE metric = 'count'"""

EXPORT_MAP = f"""
SELECT layer, fecha, count(*) AS n_points, min(weight) AS min_weight, max(weight) AS max_weight
FROM (
    SELECT 'magnitude' AS layer, fecha, weight FROM ({MAGNITUDE_HEAT})
    UNION ALL SELECT 'count', fecha, weight FROM ({COUNT_HEAT}))
GROUP BY ALL"""

OBSERVED_HEAT = f"""
WITH {LOCATED_CTE}
SELECT *, ln(1 + n_events) / ln(1 + max(n_events) OVER (PARTITION BY fecha)) AS weight
FROM (
    SELECT {utc_day("event_time")} AS fecha, CAST(floor(lon) AS INTEGER) AS cell_lon,
           CAST(floor(lat) AS INTEGER) AS cell_lat, count(*) AS n_events, avg(magnitude) AS mean_magnitude
    FROM located GROUP BY ALL)"""

PLATE_SEGMENTS = """
WITH steps AS (
    SELECT *, abs(lon - lag(lon) OVER (PARTITION BY plate ORDER BY line_no)) AS step
    FROM plate_vertices WHERE plate IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
numbered AS (
    SELECT *, CAST(count(*) FILTER (step > 180) OVER (PARTITION BY plate ORDER BY line_no) AS INTEGER) AS segment_no
    FROM steps)
SELECT plate, segment_no, min(line_no) AS first_line_no, count(*) AS n_points,
       list([lat, lon] ORDER BY line_no) AS points
FROM numbered GROUP BY plate, segment_no
QUALIFY n_points > 1 OR segment_no < max(segment_no) OVER (PARTITION BY plate)"""

EVENT_PLATE_DISTANCE = f"""
WITH {LOCATED_CTE},
vertices AS (
    SELECT lon, lat, min(line_no) AS line_no FROM plate_vertices
    WHERE plate IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY ALL),
closest AS (
    SELECT event_id, arg_min(line_no, distance + line_no * 1e-14) AS line_no, min(distance) AS distance_km
    FROM (SELECT event_id, line_no, {distance_km("e", "v")} AS distance FROM located e, vertices v) GROUP BY event_id)
SELECT event_id, line_no, plate, distance_km
FROM located LEFT JOIN closest USING (event_id) LEFT JOIN plate_vertices USING (line_no)"""

FORECAST_DATE_EXTENT = f"""
SELECT metric, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS n_dates,
       count(*) - count(day) AS n_undated
FROM (SELECT DISTINCT *, {strict_date_sql("fecha")} AS day FROM published_forecasts) GROUP BY metric"""

MAP_REQUEST_COVERAGE = f"""
WITH {DATED_FORECASTS_CTE}, available AS (SELECT DISTINCT fecha FROM dated WHERE metric = 'magnitude')
SELECT *, CASE
    WHEN asked_date IS NULL THEN 'no_date'
    WHEN asked_date NOT BETWEEN (SELECT min(fecha) FROM available) AND (SELECT max(fecha) FROM available)
        THEN 'out_of_range'
    WHEN asked_date IN (SELECT fecha FROM available) THEN 'ok'
    ELSE 'no_data' END AS status
FROM (SELECT DISTINCT request_id, {strict_date_sql("fecha")} AS asked_date FROM app_requests WHERE route = 'map')"""

CURRENT_FORECAST = f"""
WITH {CURRENT_FORECAST_CTE}
SELECT region_id, (SELECT fecha FROM served WHERE metric = 'magnitude') AS magnitude_date, forecast_magnitude,
       (SELECT fecha FROM served WHERE metric = 'count') AS count_date, forecast_count
FROM current_values"""

FORECAST_ON_DAY = f"""
WITH {BOXES_CTE}, that_day AS (SELECT DISTINCT * FROM published_forecasts WHERE fecha = '2025-01-21')
SELECT metric, region_id, coalesce(that_day.val, 0) AS val, that_day.val IS NULL AS is_filled_in
FROM regions CROSS JOIN (SELECT DISTINCT metric FROM that_day) LEFT JOIN that_day USING (metric, region_id)"""

EXPORT_WIDE_FORECASTS = f"""
WITH {DATED_FORECASTS_CTE}
SELECT metric, fecha, count(*) AS n_columns, count(val) AS n_filled, list(val ORDER BY region_id) AS vals
FROM (SELECT DISTINCT metric, region_id FROM dated) JOIN (SELECT DISTINCT metric, fecha FROM dated) USING (metric)
LEFT JOIN dated USING (metric, region_id, fecha) GROUP BY ALL"""

_PAIRS = f"""{DENSE_PANEL_CTE}, {DATED_FORECASTS_CTE},
pairs AS (
    SELECT metric, region_id, fecha, panel.val AS actual, dated.val AS predicted
    FROM dated JOIN panel USING (metric, region_id, fecha) WHERE dated.val IS NOT NULL)"""

PUBLISHED_ACCURACY = f"""
WITH {_PAIRS}
SELECT metric, region_id, count(*) AS n_days, avg(abs(actual - predicted)) AS mae,
       avg(pow(actual - predicted, 2)) AS mse, sqrt(mse) AS rmse, mae / nullif(avg(abs(actual)), 0) AS wape
FROM pairs GROUP BY metric, region_id"""

PUBLISHED_MEAN_CURVE = f"""
WITH {_PAIRS}
SELECT metric, fecha, CAST(row_number() OVER (PARTITION BY metric ORDER BY fecha) - 1 AS INTEGER) AS time_index,
       count(*) AS n_regions, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
FROM pairs GROUP BY metric, fecha"""
