"""Streaming jobs that maintain daily aggregates and nearest neighbours from events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.geo import EARTH_RADIUS_KM
from tremorlake.jobs.panels import merge_panel_totals, get_high_water_mark
from tremorlake.operators.nearby import N_NEAREST, nearest_events
from tremorlake.operators.panels import daily_totals
from tremorlake.operators.regions import build_region_grid
from tremorlake.spatial.neighbours import QUERY, SEARCH
from tremorlake.store import Store
from tremorlake.streaming.runner import run_foreach_batch
from tremorlake.workspace import materialize


def maintain_panel(
    events: DataFrame,
    region_lines: DataFrame,
    store: Store,
    interval: str | None = None,
) -> None:
    """Incrementally aggregate events by region and day, regardless of how late they arrive.

    Regions are assigned per micro-batch so that grid cells skewed by an earthquake swarm can be counted and split. The
    query is stateless: the panel records the last merged batch id, and a replayed batch is skipped.
    """
    grid = build_region_grid(region_lines)
    panel = store.live_panel

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_high_water_mark(panel) != batch_id:
            merge_panel_totals(
                panel,
                daily_totals(batch_df, grid).selectExpr("*", "false AS polled"),
                batch_id,
            )

    run_foreach_batch(
        panel,
        events.select("lon", "lat", "magnitude", "event_time"),
        process_batch,
        interval,
    )


def maintain_neighbours(
    events: DataFrame,
    positions: DataFrame,
    store: Store,
    interval: str | None = None,
    k: int = N_NEAREST,
) -> None:
    """Maintain the ``k`` nearest events for each distinct query position.

    Only the current micro-batch is searched. Once a position has ``k`` neighbours, the distance to the farthest one
    bounds its search radius.
    """
    positions, neighbours_table = materialize(positions), store.neighbours
    radius_expr = (
        f"2 * sin(get(nearest, {k - 1}).distance_km / {2 * EARTH_RADIUS_KM}D) AS reach"
    )
    merge_expr = f"slice(sort_array(array_union(coalesce(nearest, array()), found)), 1, {k}) AS merged"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = neighbours_table.read()
        neighbours_table.upsert(
            nearest_events(
                positions.join(existing_df, QUERY, "left").selectExpr(
                    *QUERY, radius_expr
                ),
                batch_df,
                k,
            )
            .groupBy(*SEARCH)
            .agg(
                expr("collect_list(struct(distance_km, event_id, event_time)) AS found")
            )
            .join(existing_df, QUERY, "left")
            .selectExpr(*QUERY, "nearest", merge_expr)
            .filter("NOT merged <=> nearest")
            .selectExpr(*QUERY, "merged AS nearest")
        )

    run_foreach_batch(
        neighbours_table,
        events.select("event_id", "lon", "lat", "event_time"),
        process_batch,
        interval,
    )
