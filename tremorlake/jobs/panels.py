"""Jobs that export and maintain the daily panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tremorlake.operators.panels import (
    MEAN_MAGNITUDE,
    REGION_DAY,
    add_totals,
    daily_totals,
    dense_panel,
)
from tremorlake.operators.regions import build_region_grid
from tremorlake.operators.skew import probe_join
from tremorlake.sources.stored import StoredTable
from tremorlake.sources.wide_csv import read_wide_csv, write_wide_csv
from tremorlake.store import Store
from tremorlake.workspace import materialize

_POLLED_EXPR = "poll_id IS NOT NULL AS polled"


def export_panels(
    events: DataFrame, region_lines: DataFrame, store: Store
) -> DataFrame:
    """Write the dense magnitude and count panels to ``panels_csv`` in wide format, then read them back."""
    return read_wide_csv(
        store.spark,
        write_wide_csv(dense_panel(events, region_lines), store.path("panels_csv")),
    )


def update_panel_incrementally(
    region_lines: DataFrame, store: Store, rebuild: bool = False
) -> None:
    """Update the stored panel to the current catalog version.

    The initial load aggregates the full catalog. Later runs read only new commits and upsert only the affected days,
    so the job is idempotent. Set ``rebuild`` after changing the regions.
    """
    catalog, panel = store.catalog, store.panel
    version = catalog.version()
    high_water_mark = get_high_water_mark(panel)
    if rebuild or high_water_mark is None:
        totals = daily_totals(
            catalog.read(version).selectExpr("*", _POLLED_EXPR),
            build_region_grid(region_lines),
            ["polled"],
        )
        panel.replace(totals.withColumn("through", lit(version).cast("bigint")))
    elif version > high_water_mark:
        changes = catalog.read_changes(high_water_mark, version).selectExpr(
            "*", _POLLED_EXPR
        )
        merge_panel_totals(
            panel,
            daily_totals(
                changes, build_region_grid(region_lines), ["polled"], "change"
            ),
            version,
        )


def get_high_water_mark(panel: StoredTable) -> int | None:
    """Return the last commit or batch merged into the panel. It is stored with the totals to keep them consistent."""
    return panel.read_versions().agg(F.max("through")).first()[0]


def merge_panel_totals(
    panel: StoredTable, totals: DataFrame, high_water_mark: int
) -> None:
    """Add ``totals`` to the existing totals for the same region and day, and upsert the result."""
    totals = materialize(totals)
    existing_totals = probe_join(
        totals.select(*panel.key), panel.read().drop("through"), panel.key, "inner"
    )
    panel.upsert(
        add_totals(
            totals.unionByName(existing_totals),
            panel.key,
            f"{high_water_mark}L AS through",
        )
    )


def read_activity(panel: StoredTable) -> DataFrame:
    """Return the event count, polled event count and mean magnitude per region and day from a stored panel."""
    totals = add_totals(
        panel.read(), REGION_DAY, "sum(if(polled, n_events, 0)) AS n_added"
    ).filter("n_events > 0")
    return totals.selectExpr(
        *REGION_DAY, "n_events", "n_added", f"{MEAN_MAGNITUDE} AS mean_magnitude"
    )
