"""Jobs that maintain and serve the users table."""

from pyspark.sql import DataFrame

from tremorlake.operators.registration import resolve_signups
from tremorlake.operators.users import (
    get_updated_users,
    orphan_changes,
    get_requested_profiles,
    unknown_profiles,
)
from tremorlake.sources.stored import write_report
from tremorlake.store import Store
from tremorlake.workspace import run_concurrently, materialize

DECISION_COLUMNS = ["signup_id", "username", "email", "outcome", "user_id"]


def register(signups: DataFrame, store: Store) -> DataFrame:
    """Insert accepted sign-ups into the users table and return every sign-up's outcome. Reruns are idempotent."""
    existing_users = store.users.read()
    registered = (
        existing_users.filter("signup_id IS NOT NULL")
        .selectExpr("*", "'accepted' AS outcome")
        .select(*DECISION_COLUMNS)
    )
    decisions = materialize(
        resolve_signups(
            signups.join(registered, "signup_id", "left_anti"), existing_users
        )
    )
    store.users.append_missing(decisions.filter("outcome = 'accepted'"))
    previously_accepted = registered.join(
        signups.select("signup_id").distinct(), "signup_id", "left_semi"
    )
    return decisions.select(*DECISION_COLUMNS).unionByName(previously_accepted)


def apply_address_changes(changes: DataFrame, store: Store) -> None:
    """Upsert each changed user's latest address and record the changes that match no user."""
    user_versions = store.users.read_versions()
    run_concurrently(
        store.spark,
        lambda: store.users.upsert(get_updated_users(changes, user_versions)),
        lambda: store.orphan_changes.append_missing(
            orphan_changes(changes, user_versions)
        ),
    )


def fetch_profiles(requests: DataFrame, users: DataFrame, store: Store) -> DataFrame:
    """Return the requested profiles and write ids that match no user to the ``unknown_profiles`` report."""
    write_report(unknown_profiles(requests, users), store.path("unknown_profiles"))
    return get_requested_profiles(requests, users)
