"""DuckDB SQL for the region queries."""

from tremorlake.plans.common_sql import (
    ASSIGNED_CTE,
    BOXES_CTE,
    LOCATED_CTE,
    OVERLAPS_CTE,
    distance_km,
)

ASSIGN_REGIONS = f"""
WITH {ASSIGNED_CTE} SELECT event_id, line_no, region_id FROM earthquakes LEFT JOIN placed_events USING (event_id)"""

REGION_ENVELOPES = f"""
WITH {ASSIGNED_CTE}
SELECT region_id, count(*) AS n_events, min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon,
       max(lat) AS max_lat,
       [[min_lon, min_lat], [min_lon, max_lat], [max_lon, max_lat], [max_lon, min_lat], [min_lon, min_lat]] AS ring
FROM assigned GROUP BY region_id"""

REGION_SHADOWING = f"""
WITH {ASSIGNED_CTE}
SELECT b.line_no, b.region_id, count(event_id) AS n_inside, count(*) FILTER (e.line_no = b.line_no) AS n_won,
       (n_inside - n_won) / nullif(n_inside, 0) AS lost_share
FROM boxes b LEFT JOIN placed_events e ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
GROUP BY b.line_no, b.region_id"""

UNCOVERED_CELLS = f"""
WITH {ASSIGNED_CTE}
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat, count(*) AS n_events,
       count(*) - count(region_id) AS n_uncovered, max(magnitude) FILTER (region_id IS NULL) AS max_magnitude,
       max(event_time) FILTER (region_id IS NULL) AS last_time
FROM placed_events GROUP BY ALL HAVING n_uncovered > 0"""

REGION_MAGNITUDES = f"""
WITH {ASSIGNED_CTE} SELECT region_id, list(magnitude) AS magnitudes FROM assigned WHERE magnitude IS NOT NULL GROUP BY 1"""

REGION_OVERLAPS = f"""
WITH {BOXES_CTE}, {OVERLAPS_CTE}
SELECT a.line_no AS line_a, b.line_no AS line_b, a.region_id AS region_a, b.region_id AS region_b,
       (least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon))
           * (least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat)) AS overlap_area,
       (a.min_lon, a.min_lat, a.max_lon, a.max_lat) = (b.min_lon, b.min_lat, b.max_lon, b.max_lat) AS same_box
FROM overlapping WHERE a.line_no < b.line_no"""

REGION_OVERLAP_GROUPS = f"""
WITH RECURSIVE {BOXES_CTE}, {OVERLAPS_CTE},
links AS MATERIALIZED (SELECT a.line_no AS source, b.line_no AS target FROM overlapping),
reached(line_no, other) AS (
    SELECT line_no, line_no FROM boxes UNION SELECT line_no, target FROM reached JOIN links ON source = other)
SELECT line_no, region_id, min(other) AS group_id, count(*) AS group_size
FROM reached JOIN boxes USING (line_no) GROUP BY ALL"""

_LLOYD_STEP = """
centres_{after} AS MATERIALIZED (
    SELECT line_no, coalesce(avg(e.lon), c.lon) AS lon, coalesce(avg(e.lat), c.lat) AS lat, count(e.lon) AS n_events
    FROM centres_{before} c
    LEFT JOIN (
        SELECT e.lon, e.lat, min((pow(e.lon - c.lon, 2) + pow(e.lat - c.lat, 2), line_no))[2] AS line_no
        FROM located e, centres_{before} c GROUP BY event_id, e.lon, e.lat) e USING (line_no)
    GROUP BY line_no, c.lon, c.lat)"""

REFINE_REGION_CENTRES = f"""
WITH {LOCATED_CTE}, {BOXES_CTE},
centres_0 AS (SELECT line_no, (min_lon + max_lon) / 2 AS lon, (min_lat + max_lat) / 2 AS lat FROM boxes),
{",".join(_LLOYD_STEP.format(before=step, after=step + 1) for step in range(5))}
SELECT * FROM centres_5"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {LOCATED_CTE},
banded AS (SELECT event_id, lon, lat, floor(lat / 0.05) AS band FROM located),
neighbours AS MATERIALIZED (
    SELECT a.event_id, b.event_id AS other
    FROM (SELECT *, band + unnest([-1, 0, 1]) AS near FROM banded) a JOIN banded b ON a.near = b.band
    WHERE {distance_km("a", "b")} <= 5),
cores AS MATERIALIZED (SELECT event_id FROM neighbours GROUP BY event_id HAVING count(*) >= 10),
core_neighbours AS MATERIALIZED (SELECT * FROM neighbours WHERE other IN (SELECT event_id FROM cores)),
reached(event_id, cluster_id) AS (
    SELECT event_id, event_id FROM core_neighbours GROUP BY event_id HAVING min(other) = event_id
    UNION SELECT n.event_id, cluster_id FROM reached r JOIN core_neighbours n ON n.other = r.event_id)
SELECT event_id, CASE
    WHEN event_id IN (SELECT event_id FROM cores) THEN 'core'
    WHEN min(cluster_id) IS NOT NULL THEN 'border'
    ELSE 'noise' END AS role, min(cluster_id) AS cluster_id
FROM located LEFT JOIN reached USING (event_id) GROUP BY event_id"""
