"""Grid-based hotspot detection. Incidents are aggregated per cell first, so grid size bounds all later work."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import to_wide_integer
from beatbook.functions.grid import (
    CELL,
    point_to_cell,
    explode_neighbor_cells,
    has_valid_coordinates,
)
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import calendar_year
from beatbook.functions.statistics import SIGNIFICANT_Z
from beatbook.operators.components import connected_components
from beatbook.storage.scratch import materialize


def getis_ord_scores(current: DataFrame, cell_size: int = 1320) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of each occupied cell's 3x3 neighbourhood, ignoring empty cells."""
    cells = materialize(
        current.filter(has_valid_coordinates())
        .groupBy(*point_to_cell(cell_size))
        .count()
    )
    count = to_wide_integer(F.col("count"))
    moments = cells.agg(F.count("*"), F.sum(count), F.sum(count * count)).first()
    n, total, sum_of_squares = (int(value or 0) for value in moments)

    neighbourhoods = (
        cells.select(explode_neighbor_cells(1), "count")
        .groupBy(F.col("near_x").alias("cell_x"), F.col("near_y").alias("cell_y"))
        .agg(
            F.max(F.when(F.col("ring") == 0, F.col("count"))).alias("incidents"),
            F.count("*").alias("neighbours"),
            F.sum("count").alias("local_incidents"),
        )
        .filter("incidents IS NOT NULL")
    )
    # Scale the numerator and denominator by n so that the subtractions use exact integer arithmetic.
    neighbours = F.col("neighbours")
    numerator = (
        to_wide_integer(F.col("local_incidents")) * n
        - to_wide_integer(neighbours) * total
    )
    denominator = math.sqrt(n * sum_of_squares - total**2) * F.sqrt(
        F.try_divide(neighbours * (n - neighbours), F.lit(n - 1))
    )
    scored = neighbourhoods.withColumn(
        "z", F.try_divide(numerator.cast("double"), denominator)
    )
    return scored.withColumn(
        "is_hot", F.coalesce(F.col("z") > SIGNIFICANT_Z, F.lit(False))
    )


def dense_regions(current: DataFrame, cell_size: int = 660) -> DataFrame:
    """Group cells with at least 1.5 times their year's mean count into connected regions, per year."""
    cells = (
        current.filter(has_valid_coordinates() & all_not_null("incident_date"))
        .groupBy(
            calendar_year("incident_date").alias("year"), *point_to_cell(cell_size)
        )
        .agg(F.count("*").alias("incidents"))
    )
    yearly_totals = cells.groupBy("year").agg(
        F.count("*").alias("cells"), F.sum("incidents").alias("total")
    )
    is_dense = 2 * to_wide_integer(F.col("incidents")) * F.col("cells") >= 3 * F.col(
        "total"
    )
    dense = materialize(
        cells.join(yearly_totals, "year")
        .filter(is_dense)
        .select(*cells.columns, _node_id(*CELL).alias("node"))
    )

    # Emit one edge per pair of adjacent cells, from the cell with the greater (x, y).
    edges = (
        dense.select("year", "node", *CELL, explode_neighbor_cells(1))
        .filter("(near_x, near_y) < (cell_x, cell_y)")
        .select(
            F.col("node").alias("beside"), _node_id("near_x", "near_y").alias("node")
        )
        .join(dense, "node", "left_semi")
    )
    members = dense.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    regions = members.groupBy("root").agg(
        F.min(F.struct(*CELL)).alias("first"),
        F.count("*").alias("region_cells"),
        F.sum("incidents").alias("region_incidents"),
    )
    return members.join(regions, "root").selectExpr(
        *cells.columns,
        "first.cell_x AS region_x",
        "first.cell_y AS region_y",
        "region_cells",
        "region_incidents"
    )


def _node_id(x_col: str, y_col: str) -> Column:
    return F.concat_ws(" ", "year", x_col, y_col)
