"""Account validation, logins, profiles, address changes and geocoding. All string comparisons are exact."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.geo import haversine_km
from tremorlake.operators.ordering import join_as_of, last_per_key
from tremorlake.operators.regions import build_region_grid
from tremorlake.operators.skew import join_lookup, probe_join
from tremorlake.sources.tables import ADDRESS_COLUMNS, PLACE_COLUMNS, USER_COLUMNS
from tremorlake.workspace import materialize_and_count

# Registration form validation rules; each pattern must match the entire string.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
POSTAL_CODE_PATTERN = r"[0-9]+"

EDIT_ORDER = ["changed_at", "change_id"]


def validate_form_fields(df: DataFrame) -> DataFrame:
    """Add ``email_ok``, ``postal_code_ok`` and a rejection ``reason``, which is null for valid rows."""
    return df.selectExpr(
        "*",
        rf"coalesce(email RLIKE r'^{EMAIL_PATTERN}\z', false) AS email_ok",
        rf"coalesce(postal_code RLIKE r'^{POSTAL_CODE_PATTERN}\z', false) AS postal_code_ok",
        "CASE WHEN NOT email_ok THEN 'bad_email' WHEN NOT postal_code_ok THEN 'bad_postal_code' END AS reason",
    )


def match_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Match each login request by email or username, returning the match count and the user with the lowest ID.

    Users are indexed by both login keys, which turns the OR condition into an equi-join with one row per key.
    """
    accounts = (
        users.selectExpr(
            "explode(array_distinct(array(email, username))) login_key",
            "user_id",
            "username",
            "email",
        )
        .filter("login_key IS NOT NULL")
        .groupBy("login_key")
        .agg(
            expr("count(*) AS n_matches"),
            expr("min(struct(user_id, username, email)) AS account"),
        )
    )
    logins = (
        requests.filter("route = 'login'").select("request_id", "login_key").distinct()
    )
    matched = join_lookup(logins, accounts, ["login_key"])
    return matched.selectExpr(
        "request_id", "coalesce(n_matches, 0) AS n_matches", "account.*"
    )


def _profile_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("route = 'profile'").select("user_id").distinct()


def get_requested_profiles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the users whose profile was requested at least once."""
    return users.select(*USER_COLUMNS).join(
        _profile_requests(requests), "user_id", "left_semi"
    )


def unknown_profiles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the requested profile IDs that match no user, including null."""
    return _profile_requests(requests).join(
        users.select("user_id"), "user_id", "left_anti"
    )


def get_updated_users(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Return users whose latest change is newer than the last one applied, with the full address from that change.

    ``users`` may also contain superseded row versions.
    """
    updated_columns = [*ADDRESS_COLUMNS, *EDIT_ORDER]
    latest = last_per_key(
        changes.filter("user_id IS NOT NULL").select("user_id", *updated_columns),
        ["user_id"],
        EDIT_ORDER,
    )
    version_expr = f"struct({', '.join(EDIT_ORDER)})"
    existing = users.selectExpr(
        *(name for name in users.columns if name not in updated_columns),
        f"{version_expr} AS applied",
    )
    matched = last_per_key(
        probe_join(latest, existing, ["user_id"], "inner"), ["user_id"], ["applied"]
    )
    return matched.filter(f"applied < {version_expr}").drop("applied")


def with_address_at_request_time(
    requests: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add to each request the user's place as of ``requested_at`` and the ``change_id`` that set it.

    ``users`` must hold the addresses from before any of the ``changes``. For unknown users, all added columns are
    null, including ``is_user``.
    """
    requesters = probe_join(
        requests.select("user_id").distinct(),
        users.select("user_id", *PLACE_COLUMNS),
        ["user_id"],
        "inner",
    )
    requesters, n_requesters = materialize_and_count(requesters)
    edits = changes.select("user_id", *EDIT_ORDER, *PLACE_COLUMNS)
    edits = join_lookup(
        edits,
        requesters.select("user_id"),
        ["user_id"],
        "left_semi",
        n_lookup_rows=n_requesters,
    )
    address_history = edits.unionByName(
        requesters, allowMissingColumns=True
    ).selectExpr("*", "true AS is_user")
    return join_as_of(
        requests, "requested_at", address_history, "user_id", EDIT_ORDER
    ).drop("changed_at")


def orphan_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct address changes whose ``user_id`` is null or unknown."""
    distinct_changes = changes.select("user_id", *EDIT_ORDER).distinct()
    known_ids = probe_join(
        distinct_changes.select("user_id").distinct(),
        users.select("user_id"),
        ["user_id"],
        "left_semi",
    )
    return join_lookup(distinct_changes, known_ids, ["user_id"], "left_anti")


def get_best_hits(hits: DataFrame) -> DataFrame:
    """Return the coordinates of the top-ranked geocoder hit and the distinct hit count for each place."""
    return hits.groupBy(*PLACE_COLUMNS).agg(
        expr("min_by(lon, hit_rank) AS lon"),
        expr("min_by(lat, hit_rank) AS lat"),
        expr("count(DISTINCT hit_rank) AS n_hits"),
    )


def geocode(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` and ``n_hits`` by joining on the place columns. Unmatched rows get null coordinates."""
    geocoded = join_lookup(df, get_best_hits(hits), PLACE_COLUMNS)
    return geocoded.selectExpr(
        *df.columns, "lon", "lat", "coalesce(n_hits, 0) AS n_hits"
    )


def get_geocoded_user_places(users: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the distinct user places that have a geocoder hit, with their ``lon`` and ``lat``."""
    return (
        get_best_hits(hits)
        .drop("n_hits")
        .join(users.select(*PLACE_COLUMNS).distinct(), PLACE_COLUMNS, "left_semi")
    )


def find_ungeocoded_places(
    users: DataFrame, signups: DataFrame, changes: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return places with no null fields and no stored geocoder hit, with their user, sign-up and change counts."""
    sources = {
        "n_users": (users, "user_id"),
        "n_signups": (signups, "signup_id"),
        "n_changes": (changes, "change_id"),
    }
    place_references = reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(*PLACE_COLUMNS, f"'{name}' AS kind", f"{key} AS id")
            for name, (df, key) in sources.items()
        ),
    )
    return (
        place_references.dropna()
        .distinct()
        .groupBy(*PLACE_COLUMNS)
        .agg(*(expr(f"count_if(kind = '{name}') AS {name}") for name in sources))
        .join(hits.select(*PLACE_COLUMNS).distinct(), PLACE_COLUMNS, "left_anti")
    )


def find_region_changes(
    users: DataFrame, changes: DataFrame, hits: DataFrame, region_lines: DataFrame
) -> DataFrame:
    """Return users whose latest address change moves them between, into or out of regions, with the distance moved."""
    place_expr = f"struct({', '.join(PLACE_COLUMNS)})"
    latest = last_per_key(
        changes.selectExpr("user_id", *EDIT_ORDER, f"{place_expr} AS new"),
        ["user_id"],
        EDIT_ORDER,
    )
    unpivoted = users.join(latest, "user_id").selectExpr(
        "user_id", f"stack(2, 'old', {place_expr}, 'new', new) AS (side, place)"
    )
    pivot_exprs = [
        expr(f"max({name}) FILTER (WHERE side = '{side}') AS {side}_{name}")
        for side in ("old", "new")
        for name in ("region_id", "lon", "lat")
    ]
    moved_km = haversine_km("old_lon", "old_lat", "new_lon", "new_lat")
    return (
        build_region_grid(region_lines)
        .first_box(
            geocode(unpivoted.select("user_id", "side", "place.*"), hits).select(
                "user_id", "side", "lon", "lat"
            )
        )
        .groupBy("user_id")
        .agg(*pivot_exprs)
        .filter("NOT old_region_id <=> new_region_id")
        .selectExpr(
            "user_id", "old_region_id", "new_region_id", f"{moved_km} AS moved_km"
        )
    )
