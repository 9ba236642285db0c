"""Coordinate and distance functions using a spherical Earth model."""

EARTH_RADIUS_METRES = 6_371_000


def is_valid_position(latitude: str, longitude: str) -> str:
    """Check that coordinates are in range and not (0, 0), the sentinel for a missing position."""
    return (
        f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180 "
        f"AND ({latitude} <> 0 OR {longitude} <> 0))"
    )


def haversine_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance in metres using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_METRES} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def to_cartesian(latitude: str, longitude: str) -> tuple[str, str, str]:
    """Convert to Earth-centred (x, y, z) in metres, continuous at the poles and antimeridian."""
    xy_radius = f"{EARTH_RADIUS_METRES} * cos(radians({latitude}))"
    return (
        f"{xy_radius} * cos(radians({longitude}))",
        f"{xy_radius} * sin(radians({longitude}))",
        f"{EARTH_RADIUS_METRES} * sin(radians({latitude}))",
    )
