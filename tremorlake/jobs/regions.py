"""Jobs that validate and rebuild the region file."""

from pyspark.sql import DataFrame

from tremorlake.operators.clustering import (
    N_REGIONS,
    compute_cluster_boxes,
    cluster_epicentres,
)
from tremorlake.operators.regions import parse_lines
from tremorlake.sources.ordered_csv import write_region_file
from tremorlake.sources.stored import write_report
from tremorlake.store import Store
from tremorlake.workspace import materialize


def check_region_file(region_lines: DataFrame, store: Store) -> DataFrame:
    """Return each line's validation status and bounding box, and write invalid lines to ``unusable_lines``."""
    parsed_lines = parse_lines(region_lines).drop("rings")
    invalid_lines = parsed_lines.filter("status != 'usable'").selectExpr(
        "line_no", "region_id", "status AS reason"
    )
    write_report(invalid_lines, store.path("unusable_lines"))
    return parsed_lines


def rebuild_regions(events: DataFrame, store: Store, k: int = N_REGIONS) -> DataFrame:
    """Cluster the epicentres, write ``event_regions`` and a ``region_file``, and return the regions."""
    assignments = write_report(
        cluster_epicentres(events.select("event_id", "lon", "lat"), k),
        store.path("event_regions"),
    )
    regions = materialize(compute_cluster_boxes(assignments))
    write_region_file(regions, store.path("region_file"))
    return regions
