"""Spatial grid indexing that turns a radius search into an equi-join.

Apply `with_grid_cell` to one side of the join and `explode_nearby_cells` to the other. Every pair
of points within the radius then matches exactly once on `cell`, and distant points never match.
Cells are cubes in 3D Cartesian space, so they are the same size everywhere on the globe.
"""

from pyspark.sql import DataFrame

from tramyard.functions.geo import to_cartesian

# Larger cells mean fewer copies of each point but more candidate pairs to check.
_RADII_PER_CELL = 4


def with_grid_cell(
    points: DataFrame, latitude: str, longitude: str, radius: int
) -> DataFrame:
    """Add the grid `cell` that contains each point."""
    cell_size = radius * _RADII_PER_CELL
    x, y, z = (
        f"floor({axis} / {cell_size})" for axis in to_cartesian(latitude, longitude)
    )
    return points.selectExpr("*", f"struct({x} AS _x, {y} AS _y, {z} AS _z) AS cell")


def explode_nearby_cells(
    points: DataFrame, latitude: str, longitude: str, radius: int
) -> DataFrame:
    """Explode each point into one row per `cell` within `radius` metres of it (at most eight)."""
    cell_size = radius * _RADII_PER_CELL
    exploded = points
    for name, axis in zip(("_x", "_y", "_z"), to_cartesian(latitude, longitude)):
        low, high = (f"floor(({axis} {sign} {radius}) / {cell_size})" for sign in "-+")
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {name}"
        )
    return exploded.selectExpr(*points.columns, "struct(_x, _y, _z) AS cell")
