"""DuckDB reference SQL for the feed and catalog queries."""

from tremorlake.plans.common_sql import (
    EVENT_COLUMNS,
    FEATURES_CTE,
    distance_km,
    utc_day,
)

FEED_REJECTS = f"""
WITH {FEATURES_CTE}
SELECT poll_id, -1 AS feature_no, NULL AS event_id, 'bad_document' AS reason FROM documents WHERE elements IS NULL
UNION ALL
SELECT poll_id, feature_no, nullif(event_id, ''), CASE
    WHEN coalesce(event_id, '') = '' THEN 'no_id'
    WHEN event_time IS NULL THEN 'no_time'
    WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
    ELSE 'out_of_range' END
FROM features ANTI JOIN valid USING (poll_id, feature_no)"""

POLL_REPORT = f"""
WITH {FEATURES_CTE}
SELECT poll_id, fetched_at, readable, n_features, n_features - n_valid AS n_invalid, n_valid - n_stored AS n_known,
       n_stored
FROM (
    SELECT poll_id, fetched_at, elements IS NOT NULL AS readable, coalesce(len(elements), 0) AS n_features,
           (SELECT count(*) FROM valid WHERE poll_id = d.poll_id) AS n_valid,
           (SELECT count(*) FROM new_events WHERE poll_id = d.poll_id) AS n_stored
    FROM documents d)"""

IGNORED_REVISIONS = f"""
WITH {FEATURES_CTE}
SELECT event_id, poll_id, e.magnitude AS stored_magnitude, r.magnitude AS feed_magnitude,
       epoch_us(r.event_time) // 1000 - epoch_us(e.event_time) // 1000 AS time_shift_ms,
       CASE WHEN abs(e.lon) <= 180 AND abs(e.lat) <= 90 THEN {distance_km("e", "r")} END AS moved_km
FROM earthquakes e JOIN revisions r USING (event_id)
WHERE (e.event_time, e.magnitude, e.lon, e.lat) IS DISTINCT FROM (r.event_time, r.magnitude, r.lon, r.lat)"""

MERGE_REVISED_EVENTS = f"""
WITH {FEATURES_CTE},
changed AS (SELECT {EVENT_COLUMNS} FROM revisions EXCEPT SELECT {EVENT_COLUMNS} FROM earthquakes)
SELECT *, CASE WHEN event_id IN (SELECT event_id FROM earthquakes) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL SELECT {EVENT_COLUMNS}, 'kept' FROM earthquakes ANTI JOIN changed USING (event_id)"""

FEED_DELAY = f"""
WITH {FEATURES_CTE},
delays AS (
    SELECT network, CAST(floor((epoch_us(fetched_at) - epoch_us(event_time)) / 86400e6) AS INTEGER) AS days_late,
           cume_dist() OVER (PARTITION BY network ORDER BY days_late) AS share_seen
    FROM new_events)
SELECT network, days_late, count(*) AS n_events, max(share_seen) AS share_seen FROM delays GROUP BY ALL"""

EXACT_DISTINCT_EVENTS = f"""
WITH {FEATURES_CTE}
SELECT {utc_day("event_time")} AS fecha, count(*) AS n_copies, count(DISTINCT event_id) AS n_ids
FROM valid GROUP BY ALL"""

IMPORT_CATALOG = f"""
SELECT strftime({utc_day("event_time")}, '%Y-%m') AS event_month, network, count(*) AS n_events,
       count(*) FILTER (abs(lon) <= 180 AND abs(lat) <= 90) AS n_located, count(magnitude) AS n_with_magnitude,
       min(event_time) AS first_time, max(event_time) AS last_time, max(magnitude) AS max_magnitude
FROM earthquakes GROUP BY ALL"""

RECENT_EVENTS = f"""
SELECT event_id, event_time, {utc_day("event_time")} AS fecha, epoch_us(event_time) // 1000 AS epoch_ms,
       strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_time, magnitude, lon, lat
FROM earthquakes WHERE fecha BETWEEN DATE '2024-12-31' AND DATE '2025-01-09'"""


def _little_endian(column: str) -> str:
    hex_digits = f"lpad(hex({column}::BIT::UBIGINT), 16, '0')"
    return " || ".join(f"{hex_digits}[{pos}:{pos + 1}]" for pos in range(15, 0, -2))


EXPORT_SPATIAL_CATALOG = f"""
SELECT event_id AS id, title AS titulo, event_time AS fecha, magnitude AS magnitud,
       nullif(magnitude_type, '') AS tipomagnitud, nullif(alert_level, '') AS alerta, tsunami,
       station_distance AS distanciaminepicentro, azimuthal_gap AS coberturaangular, significance AS significancia,
       '01010000A0E6100000' || flat || {_little_endian("depth_km")} AS coordenadas,
       '0101000020E6100000' || flat AS coordenadas2d,
       CASE WHEN flat IS NOT NULL THEN lon END AS lon, CASE WHEN flat IS NOT NULL THEN lat END AS lat,
       CASE WHEN flat IS NOT NULL THEN depth_km END AS depth_km
FROM (SELECT *, {_little_endian("lon")} || {_little_endian("lat")} AS flat FROM earthquakes)"""
