"""SQL expressions for 3D points ``x, y, z`` and their bounding boxes ``min_x .. max_z``.

Arguments are column name prefixes, such as ``""``, ``"query_"`` or ``"a."`` for the fields of a struct.
"""

from tremorlake.functions.statistics import total

AXES = ("x", "y", "z")
EXTENT_COLUMNS = [f"{bound}_{axis}" for bound in ("min", "max") for axis in AXES]
POINT_EXTENT_AGGS = [
    f"{bound}({axis}) AS {bound}_{axis}" for bound in ("min", "max") for axis in AXES
]
BOX_EXTENT_AGGS = [
    f"{bound}({bound}_{axis}) AS {bound}_{axis}"
    for bound in ("min", "max")
    for axis in AXES
]


def _norm_expr(deltas: list[str]) -> str:
    return f"sqrt({total(f'{delta} * {delta}' for delta in deltas)})"


def point_distance_expr(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two points."""
    return _norm_expr([f"({a}{axis} - {b}{axis})" for axis in AXES])


def min_distance_expr(point: str, box: str) -> str:
    """Return SQL for the minimum distance from ``point`` to any point in the box."""
    return _norm_expr(
        [
            f"greatest({box}min_{c} - {point}{c}, {point}{c} - {box}max_{c}, 0D)"
            for c in AXES
        ]
    )


def max_distance_expr(point: str, box: str) -> str:
    """Return SQL for the maximum distance from ``point`` to any point in the box."""
    return _norm_expr(
        [
            f"greatest({point}{c} - {box}min_{c}, {box}max_{c} - {point}{c})"
            for c in AXES
        ]
    )


def box_distance_expr(a: str, b: str) -> str:
    """Return SQL for the minimum distance between two boxes."""
    return _norm_expr(
        [
            f"greatest({a}min_{c} - {b}max_{c}, {b}min_{c} - {a}max_{c}, 0D)"
            for c in AXES
        ]
    )
