"""Geometric median of each area: the point that minimises the total distance to its incidents.

Iterating over individual rows would take dozens of passes. Instead, each pass aggregates an area's points
into the centroids of narrow wedges (polar bins) around its current centre, and one task solves this
bounded-size summary. Replacing points with their centroid never increases a sum of distances, so the
summary's optimum is also a lower bound on the true optimum. An area has converged once its centre's exact
cost is within tolerance of that bound, which takes two or three passes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.grid import POINT
from beatbook.functions.keys import AREA, all_not_null
from beatbook.operators.combining import union_all
from beatbook.storage.scratch import materialize

# Maximum relative error of a centre's total distance compared with the optimum.
TOLERANCE = 1e-4

# The distance from the centre to a wedge's centroid understates its points' mean distance by at most 0.002%.
_SECTORS = 512
_RING_RATIO = 1.2
_MAX_PASSES = 50
_MAX_CUTS = 2_000
_STEP_SCHEMA = ", ".join(
    [
        *(f"{column} bigint" for column in AREA),
        "centre_x double, centre_y double, cost double, is_final boolean",
    ]
)


def geometric_medians(staged: DataFrame) -> DataFrame:
    """Compute the geometric median, the mean distance to it, and the centroid per district, area and ward."""
    join_keys = list(AREA)
    valid_rows = staged.filter(all_not_null(*AREA, *POINT))
    points = materialize(
        valid_rows.selectExpr(
            *AREA, "double(x_coordinate) AS x", "double(y_coordinate) AS y"
        )
    )
    # Clamp so that the mean of identical points is exactly that point, despite floating-point error in the sum.
    centroids = materialize(
        points.groupBy(*AREA).agg(
            F.count("*").alias("points"),
            *(
                F.expr(
                    f"least(greatest(avg({axis}), min({axis})), max({axis})) AS mean_{axis}"
                )
                for axis in "xy"
            ),
        )
    )
    centres = centroids.selectExpr(*AREA, "mean_x AS centre_x", "mean_y AS centre_y")
    converged = []
    for _ in range(_MAX_PASSES):
        refined = materialize(
            _aggregate_wedges(points.join(centres, join_keys))
            .groupBy(*AREA)
            .applyInArrow(_refine_centre, _STEP_SCHEMA)
        )
        converged.append(refined.filter("is_final"))
        centres = refined.filter("NOT is_final").select(*AREA, "centre_x", "centre_y")
        if centres.isEmpty():
            return centroids.join(union_all(converged), join_keys).selectExpr(
                *AREA,
                "points",
                "centre_x",
                "centre_y",
                "cost / points AS mean_distance",
                "mean_x",
                "mean_y",
            )
    raise RuntimeError(
        f"some centres were not within {TOLERANCE:.2%} of the best after {_MAX_PASSES} passes"
    )


def _aggregate_wedges(points: DataFrame) -> DataFrame:
    """Compute each wedge's point count, mean offset from the centre, and exact cost (total distance)."""
    offsets = points.selectExpr(
        "*",
        "x - centre_x AS dx",
        "y - centre_y AS dy",
        "sqrt(dx * dx + dy * dy) AS distance",
    )
    sector = F.floor(F.atan2("dy", "dx") * (_SECTORS / math.tau)).alias("sector")
    ring = F.floor(F.log(_RING_RATIO, "distance")).alias("ring")
    return offsets.groupBy(*AREA, "centre_x", "centre_y", sector, ring).agg(
        F.count("*").alias("weight"),
        F.avg("dx").alias("dx"),
        F.avg("dy").alias("dy"),
        F.sum("distance").alias("cost"),
    )


def _refine_centre(wedges: pa.Table) -> pa.Table:
    """Keep an area's centre if it is provably within tolerance; otherwise move it to the wedges' weighted median."""
    wedges = wedges.sort_by([("sector", "ascending"), ("ring", "ascending")])
    offsets = wedges["dx"].to_numpy() + 1j * wedges["dy"].to_numpy()
    median_offset, lower_bound = _weighted_geometric_median(
        offsets, wedges["weight"].to_numpy().astype(float)
    )
    cost = wedges["cost"].to_numpy().sum()
    has_converged = bool(cost <= lower_bound * (1 + 0.9 * TOLERANCE))
    (result,) = wedges.select([*AREA, "centre_x", "centre_y"]).slice(0, 1).to_pylist()
    if not has_converged:
        result["centre_x"] += median_offset.real
        result["centre_y"] += median_offset.imag
    return pa.Table.from_pylist([result | {"cost": cost, "is_final": has_converged}])


def _weighted_geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[complex, float]:
    """Return the weighted geometric median of points in the complex plane and a lower bound on its cost.

    Uses the ellipsoid method, which, unlike Weiszfeld's algorithm, does not slow down when the median lies
    on or near an input point.
    """
    estimate = best_estimate = 0j
    best_cost, lower_bound = math.inf, 0.0
    # These two vectors span the ellipse. The median is within twice the mean distance from any starting point.
    basis_u = complex(2 * (weights @ np.abs(points)) / weights.sum())
    basis_v = basis_u * 1j
    for _ in range(_MAX_CUTS):
        offsets = estimate - points
        distances = np.abs(offsets)
        cost = float(weights @ distances)
        gradient_conj = complex(
            (weights / np.where(distances > 0, distances, np.inf)) @ offsets
        ).conjugate()
        gradient_u = (basis_u * gradient_conj).real
        gradient_v = (basis_v * gradient_conj).real
        max_improvement = math.hypot(gradient_u, gradient_v)
        lower_bound = max(lower_bound, cost - max_improvement)
        if cost < best_cost:
            best_estimate, best_cost = estimate, cost
        if best_cost <= lower_bound * (1 + TOLERANCE / 20):
            break
        ascent_axis = (basis_u * gradient_u + basis_v * gradient_v) / max_improvement
        tangent_axis = (basis_v * gradient_u - basis_u * gradient_v) / max_improvement
        estimate = estimate - ascent_axis / 3
        basis_u = ascent_axis * 2 / 3
        basis_v = tangent_axis * 2 / math.sqrt(3)
    return best_estimate, lower_bound
