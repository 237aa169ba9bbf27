"""Exact nearest-neighbour and radius joins between two large tables of positions.

Sites are range-sorted along a space-filling curve and grouped into runs of sixteen. Sixteen runs form a parent run,
and so on, giving a packed R-tree in which each run is summarised by its size and bounding box. Runs are balanced by
row count rather than area, so even a swarm containing a third of all sites causes no skew.

A search joins its queries to the summaries from the coarsest level down. At each level a query prunes the runs that
cannot affect its result, so it visits a few hundred rows per level regardless of the number of sites. Small levels
are broadcast. For larger levels, nearby queries are batched into *query groups* of bounded size. A run is shuffled
once to each group that needs it and joined to the queries locally, so the resulting pairs are never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when, xxhash64
from pyspark.sql.types import NumericType, TimestampType

from tremorlake.functions.geo import (
    EARTH_RADIUS_KM,
    chord_length,
    haversine_km,
    sphere_distance_m,
    unit_vector,
    z_order,
)
from tremorlake.operators.skew import (
    max_facts_per_salt,
    can_broadcast,
    join_lookup,
    get_shuffle_partitions,
    split_by_bloom_filter,
)
from tremorlake.spatial.extents import (
    AXES,
    BOX_EXTENT_AGGS,
    POINT_EXTENT_AGGS,
    max_distance_expr,
    min_distance_expr,
    point_distance_expr,
)
from tremorlake.workspace import (
    materialize,
    materialize_and_count,
    materialize_measured,
)

RUN_BITS = 4
FAN_OUT_BITS = 4
TOP_BITS = 6
# monotonically_increasing_id() stores the row number in these low bits and the partition id above them.
ROW_BITS = 33
# Tolerance for floating-point error between a 3D distance bound and the final distance.
SLACK = 1e-12
# Bytes of text that count as one narrow numeric row when estimating broadcast size.
TEXT_BYTES_PER_ROW = 100
# Approximate maximum rows a query visits per level, and the number of such pairs a task can sort in memory.
PAIRS_PER_SEARCH = 500
PAIRS_PER_TASK = 2_000_000

QUERY = ["query_lon", "query_lat"]
# Searches are partitioned by a hash of their position or query group, so grouping by these columns needs no shuffle.
SEARCH = ["query_hash", *QUERY]
PER_SEARCH = f"PARTITION BY {', '.join(SEARCH)}"
QUERY_IN_SPACE = [*SEARCH, *(f"query_{axis}" for axis in AXES)]


@dataclass(frozen=True)
class Geometry:
    """A distance metric and a 3D embedding whose Euclidean distances preserve the metric's ordering."""

    distance: Callable[[str, str, str, str], str]
    embed: Callable[[str, str], tuple[str, str, str]]
    # Rounding tolerance of the embedding: Euclidean distances this close are treated as equal.
    rounding: float = 0.0

    def coordinates(self, prefix: str = "") -> list[str]:
        """Return expressions projecting ``<prefix>lon`` and ``<prefix>lat`` to ``<prefix>x``, ``y`` and ``z``."""
        return [
            f"{value} AS {prefix}{axis}"
            for value, axis in zip(self.embed(f"{prefix}lon", f"{prefix}lat"), AXES)
        ]


SPHERE = Geometry(haversine_km, unit_vector, rounding=1e-15)
SPHERE_IN_METRES = Geometry(sphere_distance_m, unit_vector, SPHERE.rounding)
PLANE = Geometry(
    lambda lon1, lat1, lon2, lat2: f"sqrt(pow({lon2} - {lon1}, 2) + pow({lat2} - {lat1}, 2))",
    lambda lon, lat: (lon, lat, "0D"),
)


@dataclass(frozen=True)
class SiteRuns:
    """Spatial index of sites tagged by ``run``, with run ``summaries`` for every ``level`` from 0 to ``top``."""

    sites: DataFrame
    summaries: DataFrame
    top: int
    n_sites: int
    text_bytes: int
    geometry: Geometry

    @classmethod
    def build(
        cls,
        sites: DataFrame,
        site_id: str,
        geometry: Geometry,
        maxima: Mapping[str, str],
        k: int | None = None,
    ) -> "SiteRuns":
        """Sort and index ``sites``. ``maxima`` maps each extra summary column to the column whose maximum it stores.

        If ``k`` is given, runs whose sites all share a position with at least ``k`` lower-id sites are pruned, since
        none of their sites can be among any query's ``k`` nearest.
        """
        text_cols = (
            field.name
            for field in sites.schema
            if not isinstance(field.dataType, NumericType | TimestampType)
        )
        sorted_sites, metrics = materialize_measured(
            sites.selectExpr("*", f"{z_order('lon', 'lat')} AS _curve")
            .orderBy("_curve", "lon", "lat", site_id)
            .selectExpr(
                *sites.columns,
                *geometry.coordinates(),
                "monotonically_increasing_id() AS _slot",
            ),
            n_sites="count(*)",
            text_bytes=" + ".join(
                [
                    "0",
                    *(
                        f"coalesce(sum(octet_length(string({name}))), 0)"
                        for name in text_cols
                    ),
                ]
            ),
            last_row=f"coalesce(max(_slot & {2**ROW_BITS - 1}), 0)",
            last_partition=f"coalesce(max(_slot >> {ROW_BITS}), 0)",
        )
        partition_shift = (metrics["last_row"] >> RUN_BITS).bit_length()
        run_id = f"(_slot >> {ROW_BITS} << {partition_shift}) + ((_slot & {2**ROW_BITS - 1}) >> {RUN_BITS})"
        indexed = sorted_sites.selectExpr(*sites.columns, *AXES, f"{run_id} AS run")
        run_id_bits = partition_shift + metrics["last_partition"].bit_length()
        top_level = len(range(TOP_BITS, run_id_bits, FAN_OUT_BITS))

        site_aggs = [
            "count(*) AS size",
            *POINT_EXTENT_AGGS,
            *(f"max({col}) AS {name}" for name, col in maxima.items()),
        ]
        run_aggs = [
            "sum(size) AS size",
            *BOX_EXTENT_AGGS,
            *(f"max({name}) AS {name}" for name in maxima),
        ]
        leaves = indexed.groupBy("run").agg(*map(expr, site_aggs))
        if k is not None:
            is_coincident = " AND ".join(
                [
                    f"size = {2**RUN_BITS}",
                    *(f"min_{axis} = max_{axis}" for axis in AXES),
                ]
            )
            rank = f"row_number() OVER (PARTITION BY min_x, min_y, min_z, if({is_coincident}, -1, run) ORDER BY run)"
            leaves = leaves.selectExpr("*", f"{rank} AS in_pile").filter(
                f"in_pile <= {math.ceil(k / 2**RUN_BITS)}"
            )
        summaries = (
            leaves.selectExpr("*", f"explode(sequence(0, {top_level})) AS level")
            .groupBy("level", expr(f"run >> level * {FAN_OUT_BITS}").alias("run"))
            .agg(*map(expr, run_aggs))
        )
        return cls(
            indexed,
            materialize(summaries),
            top_level,
            metrics["n_sites"],
            metrics["text_bytes"],
            geometry,
        )

    @property
    def levels(self) -> range:
        """The levels from coarsest to finest."""
        return range(self.top, -1, -1)

    @property
    def roots(self) -> str:
        """A SQL generator expression for the top level's parent ids, where every search starts."""
        return f"explode(sequence(0L, {2 ** (TOP_BITS - FAN_OUT_BITS) - 1}L))"

    @property
    def as_narrow_rows(self) -> int:
        """The estimated size of the sites, as an equivalent number of narrow numeric rows."""
        return self.n_sites + self.text_bytes // TEXT_BYTES_PER_ROW

    def with_children(
        self, frontier: DataFrame, level: int, how: str = "inner"
    ) -> DataFrame:
        """Join each row to the summaries of its ``parent`` run's children at ``level``."""
        children = self.summaries.filter(f"level = {level}").selectExpr(
            "*", f"run >> {FAN_OUT_BITS} AS parent"
        )
        return expand_runs(
            frontier, children, self.n_sites >> (RUN_BITS + level * FAN_OUT_BITS), how
        )

    def with_sites(self, frontier: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to the sites in its ``parent``, a leaf-level run."""
        sites = self.sites.drop(*AXES).withColumnRenamed("run", "parent")
        return expand_runs(
            frontier, sites, self.as_narrow_rows, how, self.geometry.coordinates()
        )


def expand_runs(
    frontier: DataFrame,
    children: DataFrame,
    n_children: int,
    how: str = "inner",
    derived: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ``children`` of its ``parent`` run, adding the columns ``derived`` from them."""
    if not can_broadcast(n_children):
        # Materialize the frontier so that finding the required runs does not recompute the traversal so far.
        frontier, n_rows = materialize_and_count(frontier)
        if how == "inner":
            return _join_colocated(frontier, children, derived, n_rows << FAN_OUT_BITS)
    return join_lookup(
        frontier,
        children.selectExpr("*", *derived),
        ["parent"],
        how,
        2**FAN_OUT_BITS,
        n_children,
    )


def _join_colocated(
    frontier: DataFrame, children: DataFrame, derived: Sequence[str], n_pairs: int
) -> DataFrame:
    """Inner join on ``parent`` within each query group's partition, filtering unreferenced runs before the shuffle."""
    keys = ["query_hash", "parent"]
    required_runs = frontier.select(*keys).distinct()
    candidates, _ = split_by_bloom_filter(
        children, xxhash64("parent"), frontier, xxhash64("parent")
    )
    matched_children = join_lookup(
        required_runs, candidates, ["parent"], "inner", 2**FAN_OUT_BITS
    )
    search_structs, child_structs = (
        df.select(*keys, struct(*df.drop(*keys).columns).alias(name))
        for df, name in ((frontier, "_search"), (matched_children, "_content"))
    )
    enriched_child = struct(*children.drop("parent").columns, *map(expr, derived))
    return (
        _repartition_by_query(
            search_structs.unionByName(child_structs, allowMissingColumns=True), n_pairs
        )
        .select("*", "_content.*")
        .withColumn("_content", when(F.col("_search").isNull(), enriched_child))
        .groupBy(*keys)
        .agg(
            expr("collect_list(_search) AS _searches"),
            expr("collect_list(_content) AS _contents"),
        )
        .selectExpr(*keys, "_contents", "inline(_searches)")
        .selectExpr(*frontier.columns, "inline(_contents)")
    )


def _repartition_by_query(searches: DataFrame, n_pairs: int = 0) -> DataFrame:
    return searches.repartition(
        max(get_shuffle_partitions(searches), math.ceil(n_pairs / PAIRS_PER_TASK)),
        "query_hash",
    )


def find_nearest_sites(
    queries: DataFrame,
    sites: DataFrame,
    site_id: str,
    k: int,
    geometry: Geometry = SPHERE,
    stretch: float = 1.0,
    leeway_km: float = 0.0,
) -> DataFrame:
    """Find the ``k`` nearest ``sites(lon, lat, ...)`` for each distinct position in ``queries(query_lon, query_lat)``.

    Returns the ``SEARCH`` columns, the site's columns, ``distance`` and a 1-based ``nearness_rank``, with ties broken
    by ``site_id``. An optional ``reach`` column in ``queries`` caps the search at that distance in the 3D embedding.

    On the sphere, a cheaper approximate search allows distances up to ``stretch`` times exact plus ``leeway_km``.
    """
    return (
        find_candidate_sites(queries, sites, site_id, k, geometry, stretch, leeway_km)
        .selectExpr(
            *SEARCH,
            *sites.columns,
            f"{geometry.distance(*QUERY, 'lon', 'lat')} AS distance",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({PER_SEARCH} ORDER BY distance, {site_id}) AS nearness_rank",
        )
        .filter(f"nearness_rank <= {k}")
    )


def find_candidate_sites(
    queries: DataFrame,
    sites: DataFrame,
    site_id: str,
    k: int,
    geometry: Geometry,
    stretch: float = 1.0,
    leeway_km: float = 0.0,
) -> DataFrame:
    """Return the candidates for ``find_nearest_sites``, with their 3D Euclidean distance as ``straight``."""
    runs = SiteRuns.build(sites, site_id, geometry, {}, k)
    allowed = "near"
    if stretch > 1 or leeway_km:
        allowed = f"2 * sin(least({stretch} * asin(least(near / 2, 1)) + {leeway_km / EARTH_RADIUS_KM / 2}D, pi() / 2))"
    search_radius = "reach" if "reach" in queries.columns else "NULL"
    frontier = prepare_searches(
        queries, geometry, n_sites=runs.as_narrow_rows
    ).selectExpr(
        *QUERY_IN_SPACE,
        f"coalesce({search_radius} + {SLACK}, double('inf')) AS reach",
        f"{runs.roots} AS parent",
    )
    for level in runs.levels:
        frontier = prune_candidates(runs.with_children(frontier, level), k, allowed)
    return (
        runs.with_sites(frontier)
        .selectExpr(
            *SEARCH,
            *sites.columns,
            "reach",
            f"{point_distance_expr('query_', '')} AS straight",
        )
        .filter("straight <= reach")
    )


def prepare_searches(
    queries: DataFrame, geometry: Geometry, also: Sequence[str] = (), n_sites: int = 0
) -> DataFrame:
    """Add 3D coordinates to the queries and partition them by position and the extra key columns in ``also``.

    If ``n_sites`` is too large to broadcast, the queries are sorted in Z-order and partitioned by query group.
    """
    keys = [*QUERY, *also]
    if can_broadcast(n_sites):
        return repartition_searches(
            queries.withColumn("query_hash", xxhash64(*keys)), geometry
        )
    queries, n_queries = materialize_and_count(
        queries.selectExpr("*", f"{z_order(*QUERY)} AS _curve")
    )
    range_partitioned = queries.repartitionByRange("_curve", *keys).selectExpr(
        "*", "spark_partition_id() AS _stretch"
    )
    rank = (
        f"dense_rank() OVER (PARTITION BY _stretch ORDER BY _curve, {', '.join(keys)})"
    )
    group_key = f"xxhash64(_stretch, {rank} DIV {max_facts_per_salt(PAIRS_PER_SEARCH)}) AS query_hash"
    grouped_queries = materialize(
        range_partitioned.selectExpr("* EXCEPT (_curve, _stretch)", group_key)
    )
    return repartition_searches(grouped_queries, geometry, n_queries * PAIRS_PER_SEARCH)


def repartition_searches(
    searches: DataFrame, geometry: Geometry, n_pairs: int = 0
) -> DataFrame:
    """Repartition by ``query_hash`` into enough partitions for ``n_pairs`` joined rows, and add 3D coordinates."""
    return _repartition_by_query(searches, n_pairs).selectExpr(
        "*", *geometry.coordinates("query_")
    )


def prune_candidates(
    candidates: DataFrame, k: int, allowed: str = "near", also: Sequence[str] = ()
) -> DataFrame:
    """Tighten each query's ``reach`` to a radius guaranteed to contain ``k`` sites, and prune unneeded runs.

    ``allowed`` is a SQL expression for the largest acceptable distance when the exact distance is ``near``.
    """
    query_cols = [*QUERY_IN_SPACE, *also]
    partition_by = ", ".join([PER_SEARCH, *also])
    n_preceding = f"sum(size) OVER ({partition_by} ORDER BY far, run ROWS UNBOUNDED PRECEDING) - size"
    upper_bound = (
        f"min(if(n_before + size >= {k}, far + {SLACK}, NULL)) OVER ({partition_by})"
    )
    return (
        candidates.selectExpr(
            *query_cols,
            "reach",
            "run",
            "size",
            f"{min_distance_expr('query_', '')} AS near",
            f"{max_distance_expr('query_', '')} AS far",
        )
        .filter("near <= reach")
        .selectExpr("*", f"{n_preceding} AS n_before")
        .selectExpr(
            *query_cols,
            "run",
            "near",
            "n_before",
            f"least(reach, {upper_bound}) AS reach",
        )
        .filter(f"n_before < {k} OR {allowed} <= reach")
        .selectExpr(*query_cols, "reach", "run AS parent")
    )


def summarise_within_radius(
    queries: DataFrame,
    sites: DataFrame,
    site_id: str,
    radius_km: float,
    maxima: Mapping[str, str],
) -> DataFrame:
    """Return ``n_sites``, ``maxima`` and ``nearest_km`` per distinct query position with sites within ``radius_km``.

    A run entirely inside the radius contributes its precomputed summary. Only runs that cross the boundary or may
    contain the nearest site are expanded, so a query inside a swarm does not scan all of the swarm's events.
    """
    runs = SiteRuns.build(sites, site_id, SPHERE, maxima)
    radius = chord_length(radius_km)
    frontier = prepare_searches(queries, SPHERE).selectExpr(
        *QUERY_IN_SPACE, "NULL AS settled", f"{runs.roots} AS parent"
    )
    min_distance = min_distance_expr("query_", "")
    max_distance = max_distance_expr("query_", "")
    use_summary = (
        f"far < {radius - SLACK}D AND near > min(far) OVER ({PER_SEARCH}) + {SLACK}"
    )
    summary = f"struct({', '.join(['size', *maxima])})"
    # Already summarised rows pass through later joins under negative keys, which match no run and avoid skew.
    join_key = f"if(settled IS NULL, run, query_hash | {-(2**63)}L)"
    for level in runs.levels:
        frontier = (
            runs.with_children(frontier, level, "left")
            .selectExpr("*", f"{min_distance} AS near", f"{max_distance} AS far")
            .filter(
                f"settled IS NOT NULL OR (run IS NOT NULL AND near <= {radius + SLACK}D)"
            )
            .selectExpr(
                *QUERY_IN_SPACE,
                "run",
                f"coalesce(settled, if({use_summary}, {summary}, NULL)) AS settled",
            )
            .selectExpr(*QUERY_IN_SPACE, "settled", f"{join_key} AS parent")
        )
    return (
        runs.with_sites(frontier, "left")
        .selectExpr("*", f"{haversine_km(*QUERY, 'lon', 'lat')} AS distance")
        .filter(f"settled IS NOT NULL OR distance <= {radius_km}")
        .groupBy(*SEARCH)
        .agg(
            expr("sum(coalesce(settled.size, 1)) AS n_sites"),
            *(
                expr(f"max(coalesce(settled.{name}, {col})) AS {name}")
                for name, col in maxima.items()
            ),
            expr("min(distance) AS nearest_km"),
        )
    )
