"""DuckDB reference SQL for the queries that join users with earthquakes."""

from tremorlake.plans.common_sql import (
    ASSIGNED_CTE,
    BOXES_CTE,
    CURRENT_FORECAST_CTE,
    DATED_FORECASTS_CTE,
    REQUEST_STATUS_CTE,
    LOCATED_CTE,
    NEAREST_EVENTS_CTE,
    PLACE_COLUMNS,
    USER_POINTS_CTE,
    VERDICT_COLUMNS,
    distance_km,
    assign_regions_sql,
    utc_day,
)

USER_ALERTS = f"""
WITH {LOCATED_CTE}, {BOXES_CTE}, {USER_POINTS_CTE}, {NEAREST_EVENTS_CTE}, {CURRENT_FORECAST_CTE},
listings AS (
    SELECT {PLACE_COLUMNS}, list(event_id ORDER BY recency_rank) AS event_ids, min(distance_km) AS nearest_km
    FROM nearest GROUP BY ALL),
judged AS (
    SELECT *, CASE
        WHEN lon IS NULL THEN 'no_address'
        WHEN region_id IS NULL THEN 'no_region'
        WHEN forecast_magnitude IS NULL THEN 'no_forecast'
        ELSE 'ok' END AS status
    FROM {assign_regions_sql("user_points", "user_id")} LEFT JOIN current_values USING (region_id))
SELECT user_id, {VERDICT_COLUMNS}, CASE WHEN lon IS NOT NULL THEN coalesce(event_ids, []) END AS event_ids, nearest_km
FROM judged LEFT JOIN listings USING ({PLACE_COLUMNS})"""

ANSWER_ALERT_REQUESTS = f"""
WITH {LOCATED_CTE}, {BOXES_CTE}, {USER_POINTS_CTE}, {NEAREST_EVENTS_CTE}, {DATED_FORECASTS_CTE}, {REQUEST_STATUS_CTE},
answers AS (SELECT request_id, user_id, {PLACE_COLUMNS}, {VERDICT_COLUMNS} FROM judged)
SELECT request_id, coalesce(recency_rank, 0) AS recency_rank, user_id, status, region_id, a.magnitude, quake_count,
       nearness_rank, event_id, title, e.event_time, e.magnitude AS event_magnitude, lat, lon,
       distance_km / 6371 * 6371009 AS distance_m
FROM answers a LEFT JOIN nearest USING ({PLACE_COLUMNS}) LEFT JOIN earthquakes e USING (event_id)"""

REGION_EXPOSURE = f"""
WITH {ASSIGNED_CTE}, {USER_POINTS_CTE}, {CURRENT_FORECAST_CTE}, homes AS {assign_regions_sql("user_points", "user_id")}
SELECT region_id, (SELECT count(*) FROM homes WHERE region_id = r.region_id) AS n_users,
       (SELECT count(*) FROM assigned WHERE region_id = r.region_id) AS n_events,
       (SELECT max(magnitude) FROM assigned WHERE region_id = r.region_id) AS max_magnitude,
       forecast_magnitude, forecast_count
FROM regions r LEFT JOIN current_values USING (region_id)"""

NEAREST_EVENTS = f"""
WITH {LOCATED_CTE}, {USER_POINTS_CTE}, {NEAREST_EVENTS_CTE}
SELECT {PLACE_COLUMNS}, event_id, nearness_rank, recency_rank, distance_km, event_time, magnitude FROM nearest"""

NEAREST_TO_POINT = f"""
WITH {LOCATED_CTE},
chosen AS (
    SELECT event_id, title, event_time, magnitude, e.lat, e.lon, {distance_km("p", "e")} AS distance_km,
           CAST(row_number() OVER (ORDER BY distance_km, event_id) AS INTEGER) AS nearness_rank
    FROM located e, (SELECT CAST(179.9 AS DOUBLE) AS lon, 0 AS lat) p QUALIFY nearness_rank <= 100)
SELECT *, CAST(row_number() OVER (ORDER BY event_time DESC, nearness_rank) AS INTEGER) AS recency_rank FROM chosen"""

RECENT_EVENTS_NEAR_USERS = f"""
WITH {LOCATED_CTE}, {USER_POINTS_CTE},
recent AS (SELECT * FROM located WHERE {utc_day("event_time")} BETWEEN DATE '2025-01-06' AND DATE '2025-01-15')
SELECT user_id, count(event_id) AS n_events, max(magnitude) AS max_magnitude, max(event_time) AS last_time,
       min({distance_km("u", "e")}) AS nearest_km
FROM user_points u LEFT JOIN recent e ON {distance_km("u", "e")} <= 50
WHERE u.lon IS NOT NULL GROUP BY user_id"""
