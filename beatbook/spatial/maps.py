"""Map layers that scale to any number of incidents: density tiles, a heat map and sampled points."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div, sum_if
from beatbook.functions.grid import CELL, POINT, point_to_cell, has_valid_coordinates
from beatbook.functions.keys import all_not_null
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import calendar_year
from beatbook.operators.selection import most_frequent
from beatbook.storage.scratch import materialize

# An eighth of a mile, half a mile and two miles, in feet.
TILE_SIZES = (660, 2640, 10560)


def density_tiles(
    staged: DataFrame,
    sizes: Sequence[int] = TILE_SIZES,
    rules: OffenseRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute total and violent incident counts and the top category per tile size, year and occupied cell.

    Incidents are aggregated once on the finest common grid, then rolled up to each zoom level.
    """
    base_size = math.gcd(*sizes)
    counts = (
        staged.filter(has_valid_coordinates() & all_not_null("incident_date"))
        .groupBy(
            *point_to_cell(base_size),
            calendar_year("incident_date").alias("year"),
            "crime_category",
        )
        .count()
    )
    tiles = (
        F.struct(
            F.lit(size).cast("bigint").alias("cell_size"),
            *(floor_div(F.col(axis), size // base_size).alias(axis) for axis in CELL),
        )
        for size in sizes
    )
    return (
        counts.select(F.inline(F.array(*tiles)), "year", "crime_category", "count")
        .groupBy("cell_size", *CELL, "year", "crime_category")
        .agg(F.sum("count").alias("count"))
        .groupBy("cell_size", *CELL, "year")
        .agg(
            F.sum("count").alias("incidents"),
            sum_if(rules.is_violent("crime_category"), "count").alias(
                "violent_incidents"
            ),
            most_frequent(F.col("crime_category"), "count").alias("top_category"),
        )
    )


def density_surface(
    current: DataFrame, spacing: int = 500, bandwidth: int = 1000
) -> DataFrame:
    """Estimate the yearly quartic kernel density at the grid nodes, in incidents per million square feet.

    Each incident contributes to the few nodes within the bandwidth. Contributions are aggregated
    map-side, so the shuffle is bounded by the grid size.
    """
    radius_steps = math.ceil(bandwidth / spacing)
    steps = F.explode(
        F.lit([step * spacing for step in range(1 - radius_steps, radius_steps + 1)])
    )
    node_offsets = current.filter(
        has_valid_coordinates() & all_not_null("incident_date")
    ).select(calendar_year("incident_date").alias("year"), *POINT)
    for axis, coordinate in zip("xy", POINT):
        offset = F.col("step") - F.pmod(coordinate, F.lit(spacing))
        node_offsets = node_offsets.withColumn("step", steps).withColumn(
            f"d{axis}", offset
        )
    kernel_term = F.expr(f"{bandwidth**2} - dx * dx - dy * dy")
    scale = 1_000_000 * 3 / (math.pi * bandwidth**6)
    nodes = (
        node_offsets.filter(kernel_term > 0)
        .groupBy(
            "year",
            F.try_add(POINT[0], "dx").alias("node_x"),
            F.try_add(POINT[1], "dy").alias("node_y"),
        )
        .agg(
            F.count("*").alias("incidents"),
            (F.sum(kernel_term.cast("double") * kernel_term) * scale).alias("density"),
        )
    )
    return nodes.filter(all_not_null("node_x", "node_y"))


def sample_points(
    current: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by year and category, with weights that sum to the stratum size.

    The incidents with the smallest id hashes are selected, so the sample does not depend on input order
    or retries. Each task shuffles only its local top-k, so no task receives a large stratum in full.
    """
    stratum_cols = ["year", "crime_category"]
    point_cols = ("id", "incident_date", "latitude", "longitude")
    geocoded = current.filter(all_not_null("crime_category", *point_cols)).withColumn(
        "year", calendar_year("incident_date")
    )
    points = materialize(geocoded.select(*stratum_cols, *point_cols))
    stratum_window = Window.partitionBy(*stratum_cols)
    hash_rank = F.row_number().over(
        stratum_window.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    )
    sampled = points.withColumn("lot", hash_rank).filter(F.col("lot") <= per_stratum)
    stratum_sizes = points.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols,
        F.row_number()
        .over(stratum_window.orderBy("id"))
        .cast("bigint")
        .alias("draw_no"),
        *point_cols,
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))).alias(
            "weight"
        ),
    )
