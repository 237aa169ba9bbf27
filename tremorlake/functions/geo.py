"""Geospatial position and distance functions. Coordinates are WGS 84 degrees."""

import math

EARTH_RADIUS_KM = 6371.0
# The mean radius of the WGS 84 ellipsoid to the metre, which spatial databases use for distances on a sphere.
MEAN_RADIUS_M = 6_371_009.0

# Maps each byte to its bits interleaved with zeros, which equals reading its binary digits in base 4.
_MORTON_LOOKUP = f"CAST(split('{','.join(str(int(f'{byte:b}', 4)) for byte in range(256))}', ',') AS array<bigint>)"


def is_valid_position(lon: str = "lon", lat: str = "lat") -> str:
    """Check that longitude and latitude are non-null and within their valid ranges."""
    return f"({lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90)"


def point(lon: str, lat: str, depth_km: str = "NULL") -> str:
    """Build a struct of ``lon``, ``lat`` and ``depth_km``."""
    return f"named_struct('lon', double({lon}), 'lat', double({lat}), 'depth_km', double({depth_km}))"


def central_angle(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the central angle in radians with the haversine formula, or null if any coordinate is null."""
    haversine = (
        f"(pow(sin(radians({lat2} - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - ({lon1})) / 2), 2))"
    )
    # For antipodal points, rounding error can push the haversine just above 1.
    return f"(2 * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0))))"


def haversine_km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the great-circle distance in kilometres."""
    return f"({EARTH_RADIUS_KM}D * {central_angle(lon1, lat1, lon2, lat2)})"


def sphere_distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the great-circle distance in metres, using the same radius as spatial databases."""
    return f"({MEAN_RADIUS_M}D * {central_angle(lon1, lat1, lon2, lat2)})"


def unit_vector(lon: str, lat: str) -> tuple[str, str, str]:
    """Convert a position to x, y and z on the unit sphere, avoiding special cases at the antimeridian and poles."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def chord_length(distance_km: float) -> float:
    """Return the Euclidean distance between the unit vectors of two positions ``distance_km`` apart."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def z_order(lon: str, lat: str) -> str:
    """Compute a position's Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        quantized = (
            f"floor(least(greatest({degrees} + 180, 0), 360) * {(2**31 - 1) / 360}D)"
        )
        return " | ".join(
            f"shiftleft({_MORTON_LOOKUP}[int({quantized} >> {bit} & 255)], {2 * bit})"
            for bit in (0, 8, 16, 24)
        )

    return f"(shiftleft({spread_bits(lon)}, 1) | {spread_bits(lat)})"


def floor_degree(degrees: str) -> str:
    """Round a coordinate down to a whole degree."""
    return f"int(floor({degrees}))"
