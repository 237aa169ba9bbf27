"""DuckDB SQL for the contents of the streaming sink tables after all available input is processed."""

from tremorlake.plans.common_sql import (
    ASSIGNED_CTE,
    BOXES_CTE,
    DATED_FORECASTS_CTE,
    EVENT_COLUMNS,
    FEATURES_CTE,
    REQUEST_STATUS_CTE,
    LATEST_CHANGES_CTE,
    LOCATED_CTE,
    NEAREST_EVENTS_CTE,
    PLACE_COLUMNS,
    SERVED_REQUESTS_CTE,
    USER_POINTS_CTE,
    VERDICT_COLUMNS,
    WINDOWS_CTE,
    distance_km,
    assign_regions_sql,
)

INGEST_FEED_STREAM = (
    f"WITH {FEATURES_CTE} SELECT {EVENT_COLUMNS}, poll_id FROM new_events"
)

STREAM_DAILY_PANEL = f"""
WITH {ASSIGNED_CTE}
SELECT region_id, fecha, count(*) AS n_events, avg(magnitude) AS mean_magnitude FROM assigned GROUP BY ALL"""

STREAM_NEAREST_EVENTS = f"""
WITH {LOCATED_CTE}, {USER_POINTS_CTE}, {NEAREST_EVENTS_CTE}
SELECT {PLACE_COLUMNS}, list(event_id ORDER BY nearness_rank) AS event_ids, max(distance_km) AS farthest_km,
       max(event_time) AS newest_time
FROM nearest GROUP BY ALL"""

STREAM_LATEST_WINDOWS = f"""
WITH {WINDOWS_CTE}
SELECT metric, region_id, fecha, vals, mean, median, std_dev, slope FROM described WHERE next_date IS NULL"""

STREAM_ADDRESS_CHANGES = f"""
WITH {LATEST_CHANGES_CTE}
SELECT user_id, change_id, changed_at, street, house_number, {PLACE_COLUMNS}
FROM latest_changes SEMI JOIN app_users USING (user_id)"""

STREAM_ALERT_REQUESTS = f"""
WITH {BOXES_CTE}, {USER_POINTS_CTE}, {DATED_FORECASTS_CTE}, {REQUEST_STATUS_CTE}
SELECT request_id, user_id, {VERDICT_COLUMNS} FROM judged"""

POINT_IN_TIME_ALERTS = f"""
WITH {LOCATED_CTE}, {FEATURES_CTE}, {BOXES_CTE}, {USER_POINTS_CTE}, {DATED_FORECASTS_CTE}, {SERVED_REQUESTS_CTE},
addresses AS (
    SELECT user_id, change_id, changed_at, {PLACE_COLUMNS} FROM address_changes SEMI JOIN app_users USING (user_id)
    UNION ALL SELECT user_id, NULL, NULL, {PLACE_COLUMNS} FROM app_users),
homes AS MATERIALIZED (
    SELECT request_id, requested_at, change_id, lon, lat
    FROM asked JOIN addresses USING (user_id) LEFT JOIN best_hits USING ({PLACE_COLUMNS})
    WHERE changed_at IS NULL OR changed_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
known AS MATERIALIZED (
    SELECT event_id, event_time, lon, lat, event_time AS known_at, false AS polled FROM located
    UNION ALL SELECT event_id, event_time, lon, lat, fetched_at, true FROM new_events),
listings AS (
    SELECT request_id, list(event_id ORDER BY event_time DESC, distance_km, event_id) AS event_ids,
           count(*) FILTER (polled) AS n_polled, max(distance_km) AS farthest_km
    FROM (SELECT request_id, e.*, {distance_km("h", "e")} AS distance_km
          FROM homes h JOIN known e ON known_at <= requested_at WHERE h.lon IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_km, event_id) <= 100)
    GROUP BY request_id),
judged AS (
    SELECT *, CASE
        WHEN home.request_id IS NULL THEN 'no_user'
        WHEN lon IS NULL THEN 'no_address'
        WHEN region_id IS NULL THEN 'no_region'
        WHEN forecast_magnitude IS NULL THEN 'no_forecast'
        ELSE 'ok' END AS status
    FROM asked LEFT JOIN {assign_regions_sql("homes", "request_id")} home USING (request_id)
    LEFT JOIN served_values USING (day, region_id))
SELECT request_id, user_id, change_id, {VERDICT_COLUMNS},
       CASE WHEN lon IS NOT NULL THEN coalesce(event_ids, []) END AS event_ids,
       CASE WHEN lon IS NOT NULL THEN coalesce(n_polled, 0) END AS n_polled, farthest_km
FROM judged LEFT JOIN listings USING (request_id)"""
