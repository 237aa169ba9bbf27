"""DuckDB common table expressions (CTEs) and SQL helpers shared by the ``*_sql`` modules."""

LOCATED_CTE = (
    "located AS (SELECT * FROM earthquakes WHERE abs(lon) <= 180 AND abs(lat) <= 90)"
)

PLACE_COLUMNS = "postal_code, city, province, country"
EVENT_COLUMNS = """event_id, title, event_time, magnitude, magnitude_type, alert_level, tsunami, station_distance,
    azimuthal_gap, significance, lon, lat, depth_km, network"""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in km between the ``lon``/``lat`` points of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)) / (1 + 4e-16))"""


def _extract_json_value(path: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(f, '$.{path}') IN ({json_types}) THEN TRY_CAST(f ->> '$.{path}' AS {sql_type}) END"


def _text(path: str) -> str:
    return _extract_json_value(path, "'VARCHAR'", "VARCHAR")


def _extract_json_integer(path: str, sql_type: str = "INTEGER") -> str:
    return _extract_json_value(path, "'BIGINT', 'UBIGINT'", sql_type)


def _extract_json_number(path: str) -> str:
    return _extract_json_value(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


FEATURES_CTE = f"""
documents AS MATERIALIZED (
    SELECT poll_id, fetched_at,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN json_extract(body, '$.features[*]') END
           END AS elements
    FROM (SELECT DISTINCT * FROM feed_polls)),
features AS MATERIALIZED (
    SELECT poll_id, fetched_at, CAST(n - 1 AS INTEGER) AS feature_no,
           {_text("id")} AS event_id,
           {_text("properties.title")} AS title,
           make_timestamptz(1000 * {_extract_json_integer("properties.time", "BIGINT")}) AS event_time,
           {_extract_json_number("properties.mag")} AS magnitude,
           nullif({_text("properties.magType")}, '') AS magnitude_type,
           coalesce(nullif({_text("properties.alerta")}, ''), nullif({_text("properties.alert")}, '')) AS alert_level,
           {_extract_json_integer("properties.tsunami")} AS tsunami,
           {_extract_json_number("properties.dmin")} AS station_distance,
           {_extract_json_number("properties.gap")} AS azimuthal_gap,
           {_extract_json_integer("properties.sig")} AS significance,
           {_extract_json_number("geometry.coordinates[0]")} AS lon,
           {_extract_json_number("geometry.coordinates[1]")} AS lat,
           {_extract_json_number("geometry.coordinates[2]")} AS depth_km,
           {_text("properties.net")} AS network
    FROM (SELECT poll_id, fetched_at, unnest(elements) AS f, generate_subscripts(elements, 1) AS n FROM documents)),
valid AS (
    SELECT * FROM features WHERE event_id <> '' AND event_time IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90),
new_events AS (
    SELECT * FROM valid ANTI JOIN earthquakes USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, poll_id, feature_no) = 1),
revisions AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, poll_id DESC, feature_no DESC) = 1)"""

BOXES_CTE = r"""
line_texts AS (
    SELECT line_no, region_id, regexp_replace(coordinates, '(?s)^"(.*)"$', '\1') AS text FROM region_boxes),
line_rings AS (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(text, '["a-df-zA-DF-Z]')
                   THEN TRY_CAST(CAST(text AS JSON) AS DOUBLE[][][]) END AS rings
    FROM line_texts),
lines AS MATERIALIZED (
    SELECT line_no, region_id, rings, CASE
        WHEN text IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
        WHEN rings IS NULL OR list_count(rings) < len(rings)
            OR len([p FOR p IN flatten(rings) IF p IS NULL OR len(p) <> 2 OR list_count(p) <> 2]) > 0 THEN 'malformed'
        WHEN coalesce(len(rings[1]), 0) < 4 THEN 'too_short'
        ELSE 'usable' END AS status
    FROM line_rings),
boxes AS MATERIALIZED (
    SELECT line_no, region_id, rings, rings[1][1][1] AS min_lon, rings[1][1][2] AS min_lat,
           rings[1][3][1] AS max_lon, rings[1][3][2] AS max_lat
    FROM lines WHERE status = 'usable'),
regions AS (SELECT DISTINCT region_id FROM boxes WHERE region_id IS NOT NULL)"""

OVERLAPS_CTE = """
overlapping AS (
    SELECT a, b FROM boxes a, boxes b
    WHERE greatest(a.min_lon, b.min_lon) <= least(a.max_lon, b.max_lon)
      AND greatest(a.min_lat, b.min_lat) <= least(a.max_lat, b.max_lat))"""


def assign_regions_sql(table: str, key: str) -> str:
    """Return a subquery that adds the ``line_no`` and ``region_id`` of the first of ``boxes`` containing each point."""
    return f"""(
    SELECT p.*, first_box.line_no, boxes.region_id
    FROM {table} p
    LEFT JOIN (
        SELECT {key}, min(line_no) AS line_no
        FROM {table} JOIN boxes ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
        GROUP BY ALL) first_box USING ({key})
    LEFT JOIN boxes USING (line_no))"""


ASSIGNED_CTE = f"""{LOCATED_CTE}, {BOXES_CTE},
placed_events AS {assign_regions_sql("located", "event_id")},
assigned AS (SELECT *, {utc_day("event_time")} AS fecha FROM placed_events WHERE region_id IS NOT NULL)"""

DENSE_PANEL_CTE = f"""{ASSIGNED_CTE},
days AS (
    SELECT CAST(unnest(generate_series(
        {utc_day("min(event_time)")}, {utc_day("max(event_time)")}, INTERVAL 1 DAY)) AS DATE) AS fecha
    FROM earthquakes),
dense AS (
    SELECT region_id, fecha, count(event_id) AS n_events, coalesce(avg(magnitude), 0) AS magnitude
    FROM regions CROSS JOIN days LEFT JOIN assigned USING (region_id, fecha) GROUP BY ALL),
panel AS (
    SELECT 'magnitude' AS metric, region_id, fecha, magnitude AS val FROM dense
    UNION ALL SELECT 'count', region_id, fecha, n_events FROM dense)"""


def strict_date_sql(column: str) -> str:
    """Return SQL that parses a string strictly as YYYY-MM-DD, yielding null for anything else."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({column} AS DATE) END"


DATED_FORECASTS_CTE = f"""
dated AS (
    SELECT * FROM (SELECT DISTINCT metric, region_id, {strict_date_sql("fecha")} AS fecha, val FROM published_forecasts)
    WHERE fecha IS NOT NULL)"""

CURRENT_FORECAST_CTE = f"""{DATED_FORECASTS_CTE},
served AS (
    SELECT metric, coalesce(max(fecha) FILTER (fecha = DATE '2025-01-22'), max(fecha)) AS fecha
    FROM dated WHERE metric IN ('magnitude', 'count') GROUP BY metric),
current_values AS (
    SELECT region_id, max(val) FILTER (metric = 'magnitude') AS forecast_magnitude,
           max(val) FILTER (metric = 'count') AS forecast_count
    FROM dated JOIN served USING (metric, fecha) GROUP BY region_id)"""

USER_POINTS_CTE = f"""
best_hits AS (
    SELECT {PLACE_COLUMNS}, arg_min(lon, hit_rank) AS lon, arg_min(lat, hit_rank) AS lat, count(DISTINCT hit_rank) AS n_hits
    FROM geocoder_hits GROUP BY ALL),
user_points AS (SELECT user_id, {PLACE_COLUMNS}, lon, lat, n_hits FROM app_users LEFT JOIN best_hits USING ({PLACE_COLUMNS}))"""

LATEST_CHANGES_CTE = """
latest_changes AS (
    SELECT * FROM address_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

NEAREST_EVENTS_CTE = f"""
by_nearness AS (
    SELECT {PLACE_COLUMNS}, event_id, event_time, magnitude, {distance_km("a", "e")} AS distance_km,
           CAST(row_number() OVER (PARTITION BY {PLACE_COLUMNS} ORDER BY distance_km, event_id) AS INTEGER) AS nearness_rank
    FROM (SELECT DISTINCT {PLACE_COLUMNS}, lon, lat FROM user_points WHERE lon IS NOT NULL) a, located e
    QUALIFY nearness_rank <= 100),
nearest AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY {PLACE_COLUMNS} ORDER BY event_time DESC, nearness_rank) AS INTEGER)
              AS recency_rank
    FROM by_nearness)"""

VERDICT_COLUMNS = """status, region_id,
    CASE WHEN status = 'ok' THEN CAST(round(CAST(forecast_magnitude AS DECIMAL(28, 12)), 2) AS DOUBLE) END AS magnitude,
    CASE WHEN status = 'ok' THEN CAST(ceil(forecast_count) AS BIGINT) END AS quake_count"""

WINDOWS_CTE = """
history AS (SELECT DISTINCT metric, region_id, fecha, coalesce(val, 0) AS val FROM daily_history),
windows AS (
    SELECT metric, region_id, fecha, min(fecha) OVER trailing_rows AS first_date,
           CAST(row_number() OVER in_order - 1 AS INTEGER) AS time_index, list(val) OVER trailing_rows AS vals,
           lead(fecha) OVER in_order AS next_date, lead(val) OVER in_order AS next_val
    FROM history
    WINDOW in_order AS (PARTITION BY metric, region_id ORDER BY fecha),
           trailing_rows AS (PARTITION BY metric, region_id ORDER BY fecha ROWS 7 PRECEDING)
    QUALIFY time_index >= 7),
fits AS (
    SELECT metric, region_id, fecha, avg(y) AS mean, median(y) AS median, min(y) AS minimum, max(y) AS maximum,
           var_pop(y) AS variance, stddev_pop(y) AS std_dev, sum(y) AS total, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) = max(y) THEN 0 ELSE least(greatest(corr(y, x), -1), 1) END AS r_value
    FROM (SELECT metric, region_id, fecha, unnest(vals) AS y, unnest(range(8)) AS x FROM windows) GROUP BY ALL),
described AS (
    SELECT *, 1 - r_value * r_value AS rest, sqrt(rest * variance / 5.25 / 6) AS std_err,
           greatest(1 - abs(r_value) * (1 + rest / 2 + 3 * rest * rest / 8), 0) AS p_value
    FROM windows JOIN fits USING (metric, region_id, fecha))"""


SERVED_REQUESTS_CTE = f"""
asked AS (
    SELECT DISTINCT request_id, user_id, requested_at, {utc_day("requested_at")} AS day
    FROM app_requests WHERE route = 'alert'),
served AS (
    SELECT day, metric, coalesce(max(fecha) FILTER (fecha = day), max(fecha)) AS fecha
    FROM (SELECT DISTINCT day FROM asked), (SELECT DISTINCT metric, fecha FROM dated) GROUP BY day, metric),
served_values AS (
    SELECT day, region_id, max(val) FILTER (metric = 'magnitude') AS forecast_magnitude,
           max(val) FILTER (metric = 'count') AS forecast_count
    FROM served JOIN dated USING (metric, fecha) GROUP BY ALL)"""

REQUEST_STATUS_CTE = f"""{SERVED_REQUESTS_CTE},
judged AS (
    SELECT *, CASE
        WHEN homes.user_id IS NULL THEN 'no_user'
        WHEN lon IS NULL THEN 'no_address'
        WHEN region_id IS NULL THEN 'no_region'
        WHEN forecast_magnitude IS NULL THEN 'no_forecast'
        ELSE 'ok' END AS status
    FROM asked LEFT JOIN {assign_regions_sql("user_points", "user_id")} homes USING (user_id)
    LEFT JOIN served_values USING (day, region_id))"""
