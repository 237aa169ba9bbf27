"""DuckDB reference SQL for the user account queries."""

from tremorlake.plans.common_sql import (
    BOXES_CTE,
    LATEST_CHANGES_CTE,
    PLACE_COLUMNS,
    USER_POINTS_CTE,
    distance_km,
    assign_regions_sql,
)

VALIDATE_USERS = r"""
SELECT user_id,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS email_ok,
       coalesce(regexp_full_match(postal_code, '[0-9]+'), false) AS postal_code_ok,
       CASE WHEN NOT email_ok THEN 'bad_email' WHEN NOT postal_code_ok THEN 'bad_postal_code' END AS reason
FROM app_users"""

UPDATE_ADDRESSES = f"""
WITH {LATEST_CHANGES_CTE}
SELECT user_id, username, email, c.* EXCLUDE (user_id, change_id, changed_at), change_id
FROM app_users JOIN latest_changes c USING (user_id)
UNION ALL SELECT *, NULL FROM app_users ANTI JOIN latest_changes USING (user_id)"""

RESOLVE_LOGINS = """
WITH matches AS (
    SELECT request_id, count(DISTINCT u.user_id) AS n_matches, min(u.user_id) AS user_id
    FROM app_requests LEFT JOIN app_users u ON login_key = email OR login_key = username
    WHERE route = 'login' GROUP BY request_id)
SELECT request_id, n_matches, user_id, username, email FROM matches LEFT JOIN app_users USING (user_id)"""

USER_PROFILES = "SELECT * FROM app_users WHERE user_id IN (SELECT user_id FROM app_requests WHERE route = 'profile')"

GEOCODE_USERS = f"WITH {USER_POINTS_CTE} SELECT user_id, lon, lat, coalesce(n_hits, 0) AS n_hits FROM user_points"

PLACES_TO_GEOCODE = f"""
SELECT {PLACE_COLUMNS}, count(DISTINCT user_id) AS n_users, count(DISTINCT signup_id) AS n_signups,
       count(DISTINCT change_id) AS n_changes
FROM (FROM app_users UNION ALL BY NAME FROM signups UNION ALL BY NAME SELECT * EXCLUDE (user_id) FROM address_changes)
ANTI JOIN geocoder_hits USING ({PLACE_COLUMNS})
WHERE postal_code || city || province || country IS NOT NULL GROUP BY ALL"""

REGION_MOVES = f"""
WITH {BOXES_CTE}, {USER_POINTS_CTE}, {LATEST_CHANGES_CTE},
new_points AS (SELECT user_id, lon, lat FROM latest_changes LEFT JOIN best_hits USING ({PLACE_COLUMNS}))
SELECT user_id, o.region_id AS old_region_id, n.region_id AS new_region_id, {distance_km("o", "n")} AS moved_km
FROM {assign_regions_sql("user_points", "user_id")} o JOIN {assign_regions_sql("new_points", "user_id")} n USING (user_id)
WHERE o.region_id IS DISTINCT FROM n.region_id"""
