"""A persistent spatial index of geographic sites for point-in-time nearest-neighbour queries.

The index stores the run hierarchy from ``neighbours`` as Parquet. Each append creates a new *segment*: its sites are
written to files in Z-order, alongside summary statistics for each run of consecutive sites. The ``files`` table is the
manifest, with one summary per file. A query prunes files using the manifest, then prunes runs using the summaries of
the remaining files, and reads sites only from files that still contain a candidate run.

A site is visible from its ``known_at`` timestamp. Each summary records when its first, second, fourth site and so on
became visible, which gives a query a lower bound on the number of sites visible at its as-of time.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tremorlake.functions.geo import z_order
from tremorlake.operators.skew import probe_join
from tremorlake.sources.stored import StoredTable
from tremorlake.sources.tables import empty_table
from tremorlake.spatial.extents import (
    AXES,
    EXTENT_COLUMNS,
    BOX_EXTENT_AGGS,
    POINT_EXTENT_AGGS,
    point_distance_expr,
)
from tremorlake.spatial.neighbours import (
    FAN_OUT_BITS,
    PER_SEARCH,
    QUERY,
    QUERY_IN_SPACE,
    ROW_BITS,
    RUN_BITS,
    SEARCH,
    SPHERE,
    TOP_BITS,
    Geometry,
    prune_candidates,
    expand_runs,
    repartition_searches,
    prepare_searches,
)
from tremorlake.workspace import materialize, materialize_and_count

# Target number of files per segment, subject to the minimum and maximum sites per file.
FILES_PER_SEGMENT = 32
LEAST_SITES_PER_FILE = 1000
MOST_SITES_PER_FILE = 1_000_000
# Compact a size tier at this many segments, so a site is rewritten only when the index grows by this factor.
SEGMENTS_PER_TIER = 8
MAX_LISTED_FILES = 10_000

_LEVELS_IN_FILE = 4
_RUNGS = [2**bit for bit in range(8)]
_TIMES = [*(f"known_{threshold}" for threshold in _RUNGS), "all_known", "outnumbered"]
_SUMMARY = ", ".join(
    [
        "size bigint",
        *(f"{name} double" for name in EXTENT_COLUMNS),
        *(f"{name} bigint" for name in _TIMES),
    ]
)
_OF_RUNS = [
    "sum(size) AS size",
    *BOX_EXTENT_AGGS,
    "max(all_known) AS all_known",
    "max(outnumbered) AS outnumbered",
]
_EARLIEST_RUNGS = [
    f"min(known_{threshold}) AS known_{threshold}" for threshold in _RUNGS
]
_NEVER = 2**63 - 1


@dataclass(frozen=True)
class SiteIndex:
    """A spatial index of sites whose ``schema`` includes a unique ``site_id``, ``lon``, ``lat`` and ``known_at``.

    A segment is committed only once the ``files`` manifest lists it, so an interrupted write leaves the index
    unchanged. Every write records a version as its high-water mark, such as the last indexed source table commit.

    ``details`` lists display-only columns, such as titles. They are joined in after ranking.
    """

    spark: SparkSession
    location: str
    schema: str
    site_id: str
    details: Sequence[str] = ()

    @property
    def files(self) -> StoredTable:
        """The manifest table, with one summary row per committed file."""
        schema = f"file bigint, segment string, {_SUMMARY}, through bigint"
        return StoredTable(self.spark, f"{self.location}/files", schema, ["file"])

    def through(self) -> int | None:
        """Return the version recorded by the last write, or ``None`` if the index is empty."""
        return (
            self.files.read().agg(F.max("through")).first()[0]
            if self.files.exists()
            else None
        )

    def add(self, sites: DataFrame, version: int) -> None:
        """Append new sites as a segment. Existing sites are read only when a size tier needs compaction."""
        self.files.append(
            self._write_segment(sites).selectExpr("*", f"{version}L AS through")
        )
        tiers = defaultdict(list)
        for segment, size in self.files.read().groupBy("segment").sum("size").collect():
            tiers[
                int(math.log(max(size / LEAST_SITES_PER_FILE, 1), SEGMENTS_PER_TIER))
            ].append(segment)
        if segments_to_compact := [
            segment
            for tier in tiers.values()
            if len(tier) >= SEGMENTS_PER_TIER
            for segment in tier
        ]:
            files_to_compact = self.files.read().filter(
                col("segment").isin(segments_to_compact)
            )
            self._replace(
                files_to_compact, self._read("sites", files_to_compact)[0], version
            )

    def revise(self, sites: DataFrame, deleted_sites: DataFrame, version: int) -> None:
        """Delete the ids in ``deleted_sites`` and insert ``sites``. Only files with a deleted site are rewritten."""
        deleted_ids = deleted_sites.select(self.site_id)
        files = self.files.read()
        matches = probe_join(
            deleted_ids,
            self._read("sites", files)[0].select(self.site_id, "file"),
            [self.site_id],
            "inner",
        )
        affected_files = materialize(files.join(matches, "file", "left_semi"))
        retained_sites = self._read("sites", affected_files)[0].join(
            deleted_ids, self.site_id, "left_anti"
        )
        self._replace(
            affected_files,
            retained_sites.unionByName(sites, allowMissingColumns=True),
            version,
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        geometry: Geometry = SPHERE,
        detailed: bool = False,
    ) -> DataFrame:
        """Find the ``k`` nearest sites visible at ``as_of`` for distinct ``queries(query_lon, query_lat, as_of)``.

        Returns the ``SEARCH`` columns, ``as_of``, the site columns, the spherical ``distance`` in the units of
        ``geometry`` and a 1-based ``nearness_rank``, with ties broken by ``site_id``. The ``details`` columns are
        included only if ``detailed`` is true.
        """

        def search_level(
            frontier: DataFrame, runs: DataFrame, parent_expr: str, n_runs: int
        ) -> DataFrame:
            as_of_micros = "unix_micros(as_of)"
            lower_bounds = [
                f"if(known_{threshold} <= {as_of_micros}, {threshold}, 0)"
                for threshold in _RUNGS
            ]
            candidates = expand_runs(
                frontier, runs.selectExpr("*", f"{parent_expr} AS parent"), 2 * n_runs
            )
            candidates = candidates.filter(
                f"known_1 <= {as_of_micros} AND (outnumbered > {as_of_micros} OR {k} > {_RUNGS[-1]})"
            )
            min_visible = expr(
                f"if(all_known <= {as_of_micros}, size, greatest({', '.join(lower_bounds)}))"
            )
            return prune_candidates(
                candidates.withColumn("size", min_visible), k, also=["as_of"]
            )

        def read_candidate_files(
            frontier: DataFrame, kind: str, file_expr: str
        ) -> tuple[DataFrame, DataFrame, int]:
            frontier, n_rows = materialize_and_count(
                frontier.select(*SEARCH, "as_of", "reach", "parent")
            )
            candidate_files = files.join(
                frontier.selectExpr(f"{file_expr} AS file").distinct(),
                "file",
                "left_semi",
            )
            return repartition_searches(
                frontier, SPHERE, n_rows << FAN_OUT_BITS
            ), *self._read(kind, candidate_files)

        files = self.files.read()
        parent_run = f"run >> {FAN_OUT_BITS}"
        file_stats = files.selectExpr(
            "count(*)", "max(file)", "max(size)", "sum(size)"
        ).first()
        n_files, max_file_id, max_file_sites, n_sites = (n or 0 for n in file_stats)
        roots_expr = (
            f"explode(sequence(0L, {2 ** (TOP_BITS - FAN_OUT_BITS) - 1}L)) AS parent"
        )
        searches = prepare_searches(queries, SPHERE, ["as_of"], 2 * n_sites)
        frontier = searches.selectExpr(
            *QUERY_IN_SPACE, "as_of", "double('inf') AS reach", roots_expr
        )
        for shift in reversed(
            range(
                0,
                max(max_file_id.bit_length() - TOP_BITS, 0) + FAN_OUT_BITS,
                FAN_OUT_BITS,
            )
        ):
            frontier = search_level(
                frontier,
                _merge_run_summaries(files, f"file >> {shift} AS run"),
                parent_run,
                n_files >> shift,
            )

        frontier, runs, n_sites = read_candidate_files(frontier, "runs", "parent")
        top_level = min(
            len(
                range(TOP_BITS, (max_file_sites >> RUN_BITS).bit_length(), FAN_OUT_BITS)
            ),
            _LEVELS_IN_FILE - 1,
        )
        for level in range(top_level, -1, -1):
            n_runs = n_sites >> (RUN_BITS + level * FAN_OUT_BITS)
            frontier = search_level(
                frontier,
                runs.filter(f"level = {level}"),
                "file" if level == top_level else parent_run,
                n_runs,
            )

        frontier, sites, n_sites = read_candidate_files(
            frontier, "sites", f"parent >> {ROW_BITS - RUN_BITS}"
        )
        rank_expr = (
            f"row_number() OVER ({PER_SEARCH}, as_of ORDER BY distance, {self.site_id})"
        )
        base_columns = [name for name in self._columns if name not in self.details]
        neighbours = (
            expand_runs(
                frontier,
                sites.selectExpr(*base_columns, "run AS parent"),
                2 * n_sites,
                derived=SPHERE.coordinates(),
            )
            .filter(
                f"known_at <= as_of AND {point_distance_expr('query_', '')} <= reach"
            )
            .selectExpr(
                *SEARCH,
                "as_of",
                *base_columns,
                f"{geometry.distance(*QUERY, 'lon', 'lat')} AS distance",
            )
            .selectExpr("*", f"{rank_expr} AS nearness_rank")
            .filter(f"nearness_rank <= {k}")
        )
        return (
            probe_join(
                neighbours,
                sites.select(self.site_id, *self.details),
                [self.site_id],
                "inner",
            )
            if detailed
            else neighbours
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _replace(
        self, removed_files: DataFrame, sites: DataFrame, version: int
    ) -> None:
        retained_files = (
            self.files.read()
            .drop("through")
            .join(removed_files.select("file"), "file", "left_anti")
        )
        self.files.replace(
            retained_files.unionByName(self._write_segment(sites)).selectExpr(
                "*", f"{version}L AS through"
            )
        )

    def _write_segment(self, sites: DataFrame) -> DataFrame:
        """Write Z-ordered sites and their run summaries as a new segment, and return the file-level summaries."""
        sites, n_sites = materialize_and_count(
            sites.selectExpr(*self._columns, f"{z_order('lon', 'lat')} AS _curve")
        )
        sites_per_file = min(
            max(n_sites / FILES_PER_SEGMENT, LEAST_SITES_PER_FILE), MOST_SITES_PER_FILE
        )
        first_file_id = (
            self.files.read().selectExpr("coalesce(max(file) + 1, 0)").first()[0]
        )
        segment_dir = f"segment={uuid.uuid4().hex}"
        sort_columns = ["_curve", "lon", "lat", self.site_id]
        (
            sites.repartitionByRange(
                max(math.ceil(n_sites / sites_per_file), 1), *sort_columns
            )
            .sortWithinPartitions(*sort_columns)
            .selectExpr(
                *self._columns,
                f"monotonically_increasing_id() + {first_file_id << ROW_BITS} AS _slot",
            )
            .selectExpr(
                *self._columns,
                f"_slot >> {RUN_BITS} AS run",
                f"_slot >> {ROW_BITS} AS file",
            )
            .write.parquet(f"{self.location}/sites/{segment_dir}", partitionBy="file")
        )
        runs = (
            _build_run_summaries(self._scan("sites", [segment_dir]))
            .repartition("file")
            .sortWithinPartitions("file", "level")
        )
        runs.write.parquet(f"{self.location}/runs/{segment_dir}", partitionBy="file")
        return _merge_run_summaries(
            self._scan("runs", [segment_dir]).filter(f"level = {_LEVELS_IN_FILE - 1}"),
            "file",
            "segment",
        )

    def _read(self, kind: str, files: DataFrame) -> tuple[DataFrame, int]:
        """Return the sites or run summaries of ``files``, along with their total site count.

        Up to ``MAX_LISTED_FILES`` files are read by explicit partition path, which avoids listing any other files.
        """
        file_rows = files.select("segment", "file", "size").take(MAX_LISTED_FILES + 1)
        if len(file_rows) <= MAX_LISTED_FILES:
            sizes = {
                f"segment={segment}/file={file_id}": size
                for segment, file_id, size in file_rows
            }
            return self._scan(kind, [*sizes]), sum(sizes.values())
        sizes = {
            f"segment={segment}": size
            for segment, size in files.groupBy("segment").sum("size").collect()
        }
        return self._scan(kind, [*sizes]).join(
            files.select("file"), "file", "left_semi"
        ), sum(sizes.values())

    def _scan(self, kind: str, partition_paths: list[str]) -> DataFrame:
        data_schema = self.schema if kind == "sites" else f"level int, {_SUMMARY}"
        schema = f"{data_schema}, run bigint, segment string, file bigint"
        if not partition_paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{kind}"
        )
        return reader.parquet(
            *(f"{self.location}/{kind}/{path}" for path in partition_paths)
        )


def _merge_run_summaries(runs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate run summaries by ``keys``.

    Each merged ``known_<n>`` is an upper bound: a group reaches n visible sites no later than any of its runs does.
    """
    return runs.groupBy(*map(expr, keys)).agg(*map(expr, [*_OF_RUNS, *_EARLIEST_RUNGS]))


def _build_run_summaries(sites: DataFrame) -> DataFrame:
    """Build the run summaries for every ``level`` of each file in ``sites``. Timestamps are in microseconds.

    For a run whose sites share one position, ``outnumbered`` is the time by which ``_RUNGS[-1]`` sites with lower ids
    are visible at that position. From then on, queries with ``k <= _RUNGS[-1]`` can prune the run.
    """
    window = (
        f"OVER (PARTITION BY file ORDER BY run ROWS {_RUNGS[-1] >> RUN_BITS} PRECEDING)"
    )
    prune_conditions = [
        f"sum(size) {window} > {_RUNGS[-1]}",
        *(f"min(min_{c}) {window} = max(max_{c}) {window}" for c in AXES),
    ]
    leaf_runs = (
        sites.selectExpr(
            "file", "run", "unix_micros(known_at) AS known", *SPHERE.coordinates()
        )
        .groupBy("file", "run")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS size",
                    *POINT_EXTENT_AGGS,
                    "sort_array(collect_list(known)) AS times",
                ],
            )
        )
        .selectExpr("*", "array_max(times) AS all_known")
        .selectExpr(
            "*",
            f"if({' AND '.join(prune_conditions)}, max(all_known) {window}, {_NEVER}L) AS outnumbered",
        )
    )
    exact_stats = leaf_runs.selectExpr("*", "explode(array(0, 1)) AS from_level")
    exact_stats = exact_stats.groupBy(
        "file", "from_level", expr(f"run >> from_level * {FAN_OUT_BITS} AS run")
    ).agg(*map(expr, [*_OF_RUNS, "sort_array(flatten(collect_list(times))) AS times"]))
    threshold_exprs = (
        f"get(times, {threshold - 1}) AS known_{threshold}" for threshold in _RUNGS
    )
    level_expr = (
        f"explode(sequence(from_level, from_level * {_LEVELS_IN_FILE - 1})) AS level"
    )
    run_expr = f"run >> (level - from_level) * {FAN_OUT_BITS} AS run"
    return _merge_run_summaries(
        exact_stats.selectExpr("*", *threshold_exprs, level_expr),
        "file",
        "level",
        run_expr,
    )
