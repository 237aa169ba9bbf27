"""Streaming jobs for address changes and alert requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tremorlake.jobs.accounts import apply_address_changes
from tremorlake.jobs.alerts import answer_requests_point_in_time
from tremorlake.operators.alerts import build_alert_responses
from tremorlake.operators.published import ServedForecasts
from tremorlake.operators.regions import build_region_grid
from tremorlake.store import Store
from tremorlake.streaming.runner import run_foreach_batch
from tremorlake.workspace import materialize


def maintain_addresses(
    changes: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Apply a stream of address changes, ignoring any that are older than the user's last applied change."""
    run_foreach_batch(
        store.users,
        changes,
        lambda batch_df, _batch_id: apply_address_changes(batch_df, store),
        interval,
    )


def answer_alert_requests(
    requests: DataFrame,
    user_locations: DataFrame,
    forecasts: DataFrame,
    store: Store,
    interval: str | None = None,
) -> None:
    """Write one response per alert request, using the forecast served for the user's region on the request date."""
    user_locations, served_forecasts, responses_table = (
        materialize(user_locations),
        ServedForecasts.of(forecasts),
        store.answers,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        responses_table.append_missing(
            build_alert_responses(batch_df, user_locations, served_forecasts)
        )

    alert_requests = requests.filter("route = 'alert'").select(
        "request_id", "requested_at", "route", "user_id"
    )
    run_foreach_batch(responses_table, alert_requests, process_batch, interval)


def process_alert_requests_point_in_time(
    requests: DataFrame,
    read_input: Callable[[str], DataFrame],
    store: Store,
    interval: str | None = None,
) -> None:
    """Write one full response per alert request, using the address and events as of the request time.

    ``read_input`` loads an input table by name. Each micro-batch reloads users, address changes and geocoder hits, and
    picks up any events newly added to the store's catalog.
    """
    grid = build_region_grid(read_input("region_boxes"))
    served_forecasts = ServedForecasts.of(read_input("published_forecasts"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        answer_requests_point_in_time(
            batch_df,
            *map(read_input, ("app_users", "address_changes", "geocoder_hits")),
            grid,
            served_forecasts,
            store
        )

    alert_requests = requests.filter("route = 'alert'").select(
        "request_id", "requested_at", "route", "user_id"
    )
    run_foreach_batch(store.timely_answers, alert_requests, process_batch, interval)
