"""Spatial joins between longitude-latitude bounding boxes and the points or other boxes they intersect.

Boxes are indexed in a multi-level grid. Each box is assigned to the level that matches its size, so it covers at most
nine by nine cells regardless of its extent. A point is looked up once per populated grid level.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, xxhash64

from tremorlake.functions.geo import is_valid_position
from tremorlake.operators.components import connected_components
from tremorlake.operators.skew import (
    can_broadcast,
    find_hot_keys,
    tiled_join,
    join_lookup,
    add_salt,
)
from tremorlake.workspace import materialize, materialize_measured

BBOX_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]

# Grid level g indexes boxes whose longer side is up to 8^g degrees; the finest cells are about three metres wide.
GRID_SCALE_FACTOR = 8
CELLS_PER_SIDE = 8
MIN_GRID_LEVEL = -4

_CELL_COLUMNS = ["_grid", "_column", "_row"]
_CELL_WIDTH_EXPR = f"(pow({GRID_SCALE_FACTOR}, _grid) / {CELLS_PER_SIDE})"
_CELL_KEY_EXPR = f"xxhash64({', '.join(_CELL_COLUMNS)})"
_MATCH_EXPR = "if(_hit_line_no IS NULL, NULL, struct(_hit_line_no AS line_no, _hit_region_id AS region_id))"


def _cell_index_expr(degrees: str) -> str:
    return f"floor({degrees} / {_CELL_WIDTH_EXPR})"


def _contains_point_expr(prefix: str = "") -> str:
    return f"lon >= {prefix}min_lon AND lon <= {prefix}max_lon AND lat >= {prefix}min_lat AND lat <= {prefix}max_lat"


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    for index_col, axis in (("_column", "lon"), ("_row", "lat")):
        cell_range = f"sequence({_cell_index_expr(f'min_{axis}')}, {_cell_index_expr(f'max_{axis}')})"
        boxes = boxes.selectExpr("*", f"explode({cell_range}) AS {index_col}")
    return boxes


def _with_cell(points: DataFrame, grid_expr: str) -> DataFrame:
    with_grid = points.selectExpr("*", f"{grid_expr} AS _grid")
    return with_grid.selectExpr(
        "*",
        f"{_cell_index_expr('lon')} AS _column",
        f"{_cell_index_expr('lat')} AS _row",
    )


def _find_intersecting_boxes(
    candidate_pairs: DataFrame, id_col: str = "line_no"
) -> DataFrame:
    """Return the ``id_col`` values of each same-cell pair of boxes ``a`` and ``b`` that intersect."""
    west = "greatest(a.min_lon, b.min_lon)"
    south = "greatest(a.min_lat, b.min_lat)"
    return (
        candidate_pairs.filter("a.home < _grid OR a.line_no < b.line_no")
        .filter(
            f"{west} <= least(a.max_lon, b.max_lon) AND {south} <= least(a.max_lat, b.max_lat)"
        )
        # A pair appears in every shared cell; deduplicate by keeping the cell with the overlap's south-west corner.
        .filter(
            f"_column = {_cell_index_expr(west)} AND _row = {_cell_index_expr(south)}"
        )
        .selectExpr(f"a.{id_col} AS a", f"b.{id_col} AS b")
    )


@dataclass(frozen=True)
class BoxGrid:
    """Grid index of a table's non-empty boxes, deduplicated to the lowest ``line_no``. Bounds are inclusive.

    ``grids`` maps each populated level to whether its index entries, one per box and cell, can be broadcast.
    """

    boxes: DataFrame
    grids: dict[int, bool]

    @classmethod
    def build(cls, lines: DataFrame) -> "BoxGrid":
        """Index ``lines(line_no, region_id, min_lon, min_lat, max_lon, max_lat)`` and flag broadcastable levels."""
        longest_side = f"greatest(max_lon - min_lon, max_lat - min_lat, pow({GRID_SCALE_FACTOR}, {MIN_GRID_LEVEL}))"
        n_cells = " * ".join(
            f"({_cell_index_expr(f'max_{axis}')} - {_cell_index_expr(f'min_{axis}')} + 1)"
            for axis in ("lon", "lat")
        )
        boxes, metrics = materialize_measured(
            lines.filter("min_lon <= max_lon AND min_lat <= max_lat")
            .groupBy(*BBOX_COLUMNS)
            .agg(
                expr("min(line_no) AS line_no"),
                expr("min_by(region_id, line_no) AS region_id"),
            )
            .selectExpr(
                "*", f"int(ceil(log({GRID_SCALE_FACTOR}, {longest_side}))) AS _grid"
            ),
            grids="collect_set(_grid)",
            n_entries=f"coalesce(sum({n_cells}), 0)",
        )
        if can_broadcast(metrics["n_entries"]):
            return cls(boxes, dict.fromkeys(sorted(metrics["grids"]) or [0], True))
        entry_counts = boxes.groupBy("_grid").agg(expr(f"sum({n_cells})")).collect()
        return cls(
            boxes,
            {
                level: can_broadcast(n_entries)
                for level, n_entries in sorted(entry_counts)
            },
        )

    def first_box(self, points: DataFrame) -> DataFrame:
        """Add ``line_no`` and ``region_id`` of the first box containing each row's ``lon`` and ``lat``, or nulls.

        Each point is joined to the boxes that contain it, then an anti join drops all but the lowest ``line_no``.
        This avoids aggregation, so it supports streaming input. Broadcast levels do not shuffle the points; every
        other level shuffles them once, with hot cells salted for batch input.
        """
        contains_point = expr(f"_cell = _hit_cell AND {_contains_point_expr('_hit_')}")
        has_earlier = expr(
            f"_cell = _rival_cell AND _rival_line_no < _hit_line_no AND {_contains_point_expr('_rival_')}"
        )
        result = points.selectExpr("*", "NULL AS _first")
        for level in self.grids:
            probes, entries = self._by_cell(result, points, level)
            hits, other_hits = (
                entries.toDF(*(f"_{role}_{name}" for name in entries.columns))
                for role in ("hit", "rival")
            )
            first_matches = probes.join(hits, contains_point, "left").join(
                other_hits, has_earlier, "left_anti"
            )
            result = first_matches.selectExpr(
                *points.columns, f"least(_first, {_MATCH_EXPR}) AS _first"
            )
        return result.selectExpr(*points.columns, "_first.line_no", "_first.region_id")

    def holding_boxes(self, points: DataFrame) -> DataFrame:
        """Return one row per valid point and containing box, with the box's ``line_no``."""
        entries = _explode_to_cells(self.boxes.drop("region_id"))
        probes = _with_cell(points.filter(is_valid_position()), self._every_grid)
        if all(self.grids.values()):
            candidates = probes.join(broadcast(entries), _CELL_COLUMNS)
        else:
            candidates = join_lookup(probes, entries, _CELL_COLUMNS, "inner")
        return candidates.filter(_contains_point_expr()).selectExpr(
            *points.columns, "line_no"
        )

    def touching_pairs(self) -> DataFrame:
        """Return the line numbers ``(a, b)`` of distinct boxes that intersect, one row per pair."""
        probes, entries = self._meetings(self.boxes)
        return _find_intersecting_boxes(tiled_join(probes, entries, _CELL_COLUMNS))

    def components(self) -> DataFrame:
        """Return connected components of overlapping boxes as ``(line_no, component)``, labelled by a member's line.

        Many boxes at one location would produce a quadratic number of pairs. To avoid this, boxes containing the same
        grid point are first linked in a star graph, and only boxes in different partial components are compared.
        """
        anchors = _explode_to_cells(self.boxes).selectExpr(
            "*",
            f"_column * {_CELL_WIDTH_EXPR} AS lon",
            f"_row * {_CELL_WIDTH_EXPR} AS lat",
        )
        anchors = anchors.filter(_contains_point_expr()).selectExpr(
            "lon", "lat", "line_no AS a"
        )
        hubs = anchors.groupBy("lon", "lat").agg(expr("min(a) AS b"))
        star_labels = connected_components(
            join_lookup(anchors, hubs, ["lon", "lat"])
        ).toDF("line_no", "part")
        labelled = self.boxes.join(star_labels, "line_no", "left").withColumn(
            "part", coalesce("part", "line_no")
        )
        labelled = materialize(labelled)

        probes, entries = self._meetings(labelled)
        probes = probes.selectExpr("*", "a.part AS a_part")
        entries = entries.selectExpr("*", "b.part AS b_part")
        candidates = materialize(
            tiled_join(probes, entries.drop("b").distinct(), _CELL_COLUMNS).filter(
                "a_part != b_part"
            )
        )
        components = connected_components(
            _find_intersecting_boxes(
                tiled_join(candidates, entries, [*_CELL_COLUMNS, "b_part"]), "part"
            )
        )
        merged = join_lookup(
            labelled, components.withColumnRenamed("node", "part"), ["part"]
        )
        return merged.selectExpr("line_no", "coalesce(component, part) AS component")

    def _meetings(self, boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Explode boxes to cells for a self-join: ``a`` at its own and all coarser levels, ``b`` at its own only."""
        box_struct = f"struct({', '.join(boxes.drop('_grid').columns)}, home)"
        boxes = boxes.selectExpr("*", "_grid AS home")
        probes = (
            boxes.drop("_grid")
            .selectExpr("*", f"{self._every_grid} AS _grid")
            .filter("_grid >= home")
        )
        return (
            _explode_to_cells(probes).selectExpr(*_CELL_COLUMNS, f"{box_struct} AS a"),
            _explode_to_cells(boxes).selectExpr(*_CELL_COLUMNS, f"{box_struct} AS b"),
        )

    @property
    def _every_grid(self) -> str:
        return f"explode(array({', '.join(map(str, self.grids))}))"

    def _by_cell(
        self, partial_result: DataFrame, points: DataFrame, level: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``partial_result`` with join key ``_cell`` and one level's index entries with join key ``cell``."""
        cell_key = f"if({is_valid_position()}, {_CELL_KEY_EXPR}, NULL) AS _cell"
        probes = _with_cell(partial_result, str(level)).selectExpr(
            *partial_result.columns, cell_key
        )
        entries = _explode_to_cells(self.boxes.filter(f"_grid = {level}"))
        entries = entries.selectExpr(
            f"{_CELL_KEY_EXPR} AS _cell", "line_no", "region_id", *BBOX_COLUMNS
        )
        if self.grids[level]:
            entries = broadcast(entries)
        elif not points.isStreaming:
            # Detect hot keys on the input points; using the partial result would recompute all earlier levels' joins.
            hot_keys = find_hot_keys(
                _with_cell(points, str(level)).selectExpr(cell_key), ["_cell"]
            )
            probes, entries = (
                side.withColumn("_cell", xxhash64("_cell", "_salt")).drop("_salt")
                for side in add_salt(probes, entries, ["_cell"], hot_keys)
            )
        return probes, entries.withColumnRenamed("_cell", "cell")
