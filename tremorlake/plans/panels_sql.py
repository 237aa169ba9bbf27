"""DuckDB SQL for the daily activity queries."""

from tremorlake.plans.common_sql import (
    ASSIGNED_CTE,
    BOXES_CTE,
    DENSE_PANEL_CTE,
    FEATURES_CTE,
    LOCATED_CTE,
    assign_regions_sql,
    utc_day,
)

DAILY_REGION_STATS = f"""
WITH {ASSIGNED_CTE}
SELECT *, ln(1 + n_events) / ln(1 + max(n_events) OVER (PARTITION BY fecha)) AS heat_weight
FROM (SELECT region_id, fecha, count(*) AS n_events, avg(magnitude) AS mean_magnitude FROM assigned GROUP BY ALL)"""

CUMULATIVE_REGION_COUNTS = f"""
WITH {DENSE_PANEL_CTE}
SELECT region_id, fecha, n_events,
       CAST(sum(n_events) OVER (PARTITION BY region_id ORDER BY fecha) AS BIGINT) AS total_events
FROM dense"""

EXPORT_DAILY_PANELS = f"WITH {DENSE_PANEL_CTE} SELECT * FROM panel"

UPDATE_DAILY_PANEL = f"""
WITH {FEATURES_CTE}, {LOCATED_CTE}, {BOXES_CTE},
enlarged AS (SELECT * FROM located UNION ALL BY NAME SELECT * FROM new_events)
SELECT region_id, {utc_day("event_time")} AS fecha, count(*) AS n_events, count(poll_id) AS n_added,
       avg(magnitude) AS mean_magnitude
FROM {assign_regions_sql("enlarged", "event_id")} WHERE region_id IS NOT NULL GROUP BY ALL"""
