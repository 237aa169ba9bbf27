"""Polygon rings: arrays of ``[lon, lat]`` points, stored as JSON in the region file."""

_SPACE = r"[ \t\r\n]*+"
_NUMBER = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_SPACE}"
_PAIR = rf"\[{_SPACE}{_NUMBER},{_SPACE}{_NUMBER}\]{_SPACE}"


def _array_pattern(element: str) -> str:
    return rf"\[{_SPACE}(?:{element}(?:,{_SPACE}{element})*+)?\]{_SPACE}"


# Spark's JSON parser also accepts nulls, NaN, extra coordinates and trailing text, so validate the structure first.
RINGS_PATTERN = rf"^{_SPACE}{_array_pattern(_array_pattern(_PAIR))}\z"


def unquote(text: str) -> str:
    """Strip one pair of enclosing double quotes from ``text``."""
    return rf"""regexp_replace({text}, r'(?s)^"(.*)"\z', '$1')"""


def parse_rings(text: str) -> str:
    """Parse rings from JSON ``text``, returning null unless it is exactly an array of arrays of number pairs."""
    return f"if({text} RLIKE r'{RINGS_PATTERN}', from_json({text}, 'array<array<array<double>>>'), NULL)"


def vertex_mean(rings: str, axis: int) -> str:
    """Compute the mean longitude (axis 0) or latitude (axis 1) over all ring vertices, including closing points."""
    points = f"flatten({rings})"
    return f"try_divide(aggregate({points}, 0D, (total, vertex) -> total + vertex[{axis}]), size({points}))"


def box_ring(
    west: str = "min_lon",
    south: str = "min_lat",
    east: str = "max_lon",
    north: str = "max_lat",
) -> str:
    """Convert a bounding box to a closed ring: south-west, north-west, north-east, south-east, south-west."""
    corners = [
        (west, south),
        (west, north),
        (east, north),
        (east, south),
        (west, south),
    ]
    return f"array({', '.join(f'array({lon}, {lat})' for lon, lat in corners)})"
