"""Queries on user accounts."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.accounts import apply_address_changes, fetch_profiles, register
from tremorlake.operators.users import (
    validate_form_fields,
    geocode,
    match_logins,
    find_region_changes,
    find_ungeocoded_places,
)
from tremorlake.sources.tables import (
    PLACE_COLUMNS,
    USER_COLUMNS,
    read_table,
    read_tables,
)
from tremorlake.store import Store


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all stored users against the registration form's rules."""
    validated = validate_form_fields(read_table(spark, data_dir, "app_users"))
    return validated.select("user_id", "email_ok", "postal_code_ok", "reason")


def register_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process pending sign-ups in order and insert the accepted ones into the users table."""
    return register(
        read_table(spark, data_dir, "signups"), Store.at(spark, output, data_dir)
    )


def update_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply pending address changes and return the users table."""
    store = Store.at(spark, output, data_dir)
    apply_address_changes(read_table(spark, data_dir, "address_changes"), store)
    return store.users.read().select(*USER_COLUMNS, "change_id")


def resolve_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each login request to an account by email or username."""
    return match_logins(*read_tables(spark, data_dir, "app_requests", "app_users"))


def user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the requested profiles and report requested IDs that match no user."""
    requests, users = read_tables(spark, data_dir, "app_requests", "app_users")
    return fetch_profiles(requests, users, Store.at(spark, output))


def geocode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each user with the top-ranked hit for their address."""
    users, hits = read_tables(spark, data_dir, "app_users", "geocoder_hits")
    return geocode(users.select("user_id", *PLACE_COLUMNS), hits).drop(*PLACE_COLUMNS)


def places_to_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding backlog: the distinct submitted places that have no stored geocoder hit."""
    return find_ungeocoded_places(
        *read_tables(
            spark, data_dir, "app_users", "signups", "address_changes", "geocoder_hits"
        )
    )


def region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose alert region differs after their address changes are applied."""
    tables = read_tables(
        spark, data_dir, "app_users", "address_changes", "geocoder_hits", "region_boxes"
    )
    return find_region_changes(*tables)
