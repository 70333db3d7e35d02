"""Square grid cells in the city's projected coordinate system, measured in feet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.keys import all_not_null

POINT = ("x_coordinate", "y_coordinate")
CELL = ("cell_x", "cell_y")


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are non-null and the point is not the geocoder's fallback (0, 0)."""
    return all_not_null(*POINT) & F.expr("x_coordinate != 0 OR y_coordinate != 0")


def point_to_cell(cell_size: int) -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` for the grid cell containing the row's point."""
    return [
        floor_div(F.col(axis), cell_size).alias(name) for axis, name in zip(POINT, CELL)
    ]


def explode_neighbor_cells(radius: int) -> Column:
    """Explode to one row per cell in the square neighborhood centered on the row's cell.

    The output columns are ``near_x``, ``near_y`` and ``ring``, the Chebyshev distance: 0 for the center,
    1 for the eight adjacent cells, and so on.
    """
    offsets = range(-radius, radius + 1)
    cells = (
        f"struct(cell_x + {dx} AS near_x, cell_y + {dy} AS near_y, {max(abs(dx), abs(dy))} AS ring)"
        for dx in offsets
        for dy in offsets
    )
    return F.expr(f"inline(array({', '.join(cells)}))")
