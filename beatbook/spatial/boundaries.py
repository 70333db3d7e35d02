"""Point-in-polygon matching of incidents to the published area boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.grid import CELL, POINT, point_to_cell, has_valid_coordinates
from beatbook.storage.scratch import materialize

# Maximum width of the largest polygon in grid cells, which bounds the index size per polygon.
_CELLS_ACROSS = 12
# Up to this extent, products of coordinate differences fit in a bigint.
_MAX_BIGINT_EXTENT = 1e9


def locate_in_areas(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Compare each geolocated incident's recorded area with the area whose polygon covers its point.

    A polygon covers its interior (by the even-odd rule), edges and vertices, all tested in integer arithmetic.
    ``status`` is OUTSIDE, FILLED, AGREES or DIFFERS. Each incident joins to at most one row of a grid index,
    which holds the few edges relevant to its cell, so there is no join fan-out or re-aggregation.
    """
    polygons = areas.filter(
        "size(boundary) >= 3 AND forall(boundary, c -> c.x IS NOT NULL AND c.y IS NOT NULL)"
    )
    spans = (
        F.expr(f"double(array_max(boundary.{axis})) - array_min(boundary.{axis})")
        for axis in "xy"
    )
    max_extent = polygons.agg(F.max(F.greatest(*spans))).first()[0] or 0
    cell_size = int(max_extent // _CELLS_ACROSS) + 1
    numeric_type = "bigint" if max_extent < _MAX_BIGINT_EXTENT else "decimal(20, 0)"

    points = current.filter(has_valid_coordinates()).select(
        "id",
        F.col("community_area").cast("string").alias("recorded_area"),
        *POINT,
        *point_to_cell(cell_size),
    )
    covering_areas = F.filter(
        "candidates", lambda area: _covers_point(area.edges, numeric_type)
    ).community_area
    return (
        points.join(
            materialize(_build_grid_index(polygons, cell_size)), list(CELL), "left"
        )
        .withColumn("covering", F.coalesce(covering_areas, F.array()))
        .selectExpr(
            "id",
            "recorded_area",
            "if(array_contains(covering, recorded_area), recorded_area, array_min(covering)) AS boundary_area",
            "bigint(size(covering)) AS covering_areas",
            """CASE WHEN size(covering) = 0 THEN 'OUTSIDE' WHEN recorded_area IS NULL THEN 'FILLED'
            WHEN array_contains(covering, recorded_area) THEN 'AGREES' ELSE 'DIFFERS' END AS status""",
        )
    )


def _build_grid_index(polygons: DataFrame, cell_size: int) -> DataFrame:
    """Index polygons by the cells their bounding box intersects, keeping the edges in each cell's y range."""

    def build_upward_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.col("boundary")[(index + 1) % F.size("boundary")]
        low = F.when(vertex.y <= next_vertex.y, vertex)
        high = F.when(vertex.y <= next_vertex.y, next_vertex)
        return F.struct(
            low.otherwise(next_vertex).alias("low"),
            high.otherwise(vertex).alias("high"),
        )

    def explode_cells(axis: str) -> Column:
        bounds = (
            bound_fn(f"boundary.{axis}") for bound_fn in (F.array_min, F.array_max)
        )
        return F.explode(F.sequence(*(floor_div(bound, cell_size) for bound in bounds)))

    def overlaps_cell_y(edge: Column) -> Column:
        return F.col("cell_y").between(
            floor_div(edge.low.y, cell_size), floor_div(edge.high.y, cell_size)
        )

    return (
        polygons.withColumn("edges", F.transform("boundary", build_upward_edge))
        .withColumn("cell_y", explode_cells("y"))
        .withColumn("edges", F.filter("edges", overlaps_cell_y))
        .withColumn("cell_x", explode_cells("x"))
        .groupBy(*CELL)
        .agg(F.collect_list(F.struct("community_area", "edges")).alias("candidates"))
    )


def _covers_point(edges: Column, numeric_type: str) -> Column:
    """Test the row's point by ray casting: true if it is on an edge or an eastward ray crosses an odd number."""
    x, y = (F.col(axis).cast(numeric_type) for axis in POINT)
    outside, on_edge = 0, 2

    def update_state(state: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (
            vertex[axis].cast(numeric_type)
            for vertex in (edge.low, edge.high)
            for axis in "xy"
        )
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            F.when((state == on_edge) | ~y.between(y1, y2), state)
            .when((cross_product > 0) & (y < y2), 1 - state)
            .when(
                (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)),
                on_edge,
            )
            .otherwise(state)
        )

    return F.aggregate(edges, F.lit(outside), update_state) != outside
