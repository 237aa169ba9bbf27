"""Queries that assign events to regions, analyse bounding box overlaps and build new regions."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.regions import rebuild_regions
from tremorlake.operators import regions
from tremorlake.operators.clustering import N_REGIONS, refine_centres
from tremorlake.plans.common import read_events_and_lines
from tremorlake.sources.tables import read_table
from tremorlake.spatial import density
from tremorlake.store import Store


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event the line number and region of the first bounding box that contains it."""
    events, region_boxes = read_events_and_lines(spark, data_dir)
    return (
        regions.build_region_grid(region_boxes)
        .first_box(events.select("event_id", "lon", "lat"))
        .drop("lon", "lat")
    )


def region_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum bounding box of the events assigned to each region."""
    return regions.compute_envelopes(*read_events_and_lines(spark, data_dir))


def region_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the events inside each bounding box are assigned to earlier boxes."""
    return regions.compute_box_shadowing(*read_events_and_lines(spark, data_dir))


def uncovered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with earthquakes outside every region, a sign that the regions need rebuilding."""
    return regions.find_uncovered_cells(*read_events_and_lines(spark, data_dir))


def magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate magnitude quantiles for each region."""
    return regions.magnitude_quantiles(*read_events_and_lines(spark, data_dir))


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping bounding boxes, where region assignment depends only on file order."""
    return regions.find_overlaps(read_table(spark, data_dir, "region_boxes"))


def region_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping bounding boxes into connected components."""
    return regions.find_overlap_groups(read_table(spark, data_dir, "region_boxes"))


def build_regions(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = N_REGIONS
) -> DataFrame:
    """Cluster all epicentres into regions and write a new region file."""
    return rebuild_regions(
        read_table(spark, data_dir, "earthquakes"), Store.at(spark, output), k
    )


def refine_region_centres(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Run k-means on the epicentres, using the current box centres as initial centroids."""
    return refine_centres(*read_events_and_lines(spark, data_dir), iterations)


def density_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0, min_events: int = 10
) -> DataFrame:
    """Find earthquake swarms and aftershock zones with DBSCAN, which needs no preset number of clusters."""
    return density.density_clusters(
        read_table(spark, data_dir, "earthquakes"), radius_km, min_events
    )
