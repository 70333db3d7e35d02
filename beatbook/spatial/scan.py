"""Space-time permutation scan (Kulldorff et al., 2005) for detecting clusters from incident data alone.

A candidate is a square of cells over a few consecutive weeks. If location and time are independent, its
expected count is the square's share of all incidents times the citywide count in those weeks. This
controls for persistent hotspots and seasonality, so only local, temporary excesses are detected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import sum_if, sum_over_partition
from beatbook.functions.grid import (
    CELL,
    point_to_cell,
    explode_neighbor_cells,
    has_valid_coordinates,
)
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import week_start
from beatbook.operators.combining import union_all
from beatbook.storage.scratch import materialize

_CANDIDATE_KEY = [*CELL, "radius", "last_week", "weeks"]
_CELL_WEEK_KEYS = ["near_x", "near_y", "week"]


def scan_for_clusters(
    current: DataFrame,
    cell_size: int = 1320,
    max_radius: int = 2,
    durations: Sequence[int] = (1, 2, 4, 8),
    alpha: float = 0.05,
) -> DataFrame:
    """Return significant, non-overlapping clusters with their extent in feet, date range and test statistics.

    ``p_value`` is a Bonferroni-corrected Chernoff bound on the probability that any candidate scores this
    high by chance. It is conservative and requires no Monte Carlo replications.
    """
    counts = materialize(
        current.filter(has_valid_coordinates() & all_not_null("incident_date"))
        .groupBy(
            *point_to_cell(cell_size),
            F.unix_date(week_start("incident_date")).alias("last_week"),
        )
        .count()
    )
    total, num_cells, span_days = counts.agg(
        F.sum("count"), F.count_distinct(*CELL), F.max("last_week") - F.min("last_week")
    ).first()
    num_candidates = max(
        1, num_cells * ((span_days or 0) // 7 + 1) * (max_radius + 1) * len(durations)
    )

    observed = F.col("observed")
    expected = F.col("expected")
    log_likelihood_ratio = F.col("log_likelihood_ratio")
    significant = materialize(
        _compute_observed_counts(counts, max_radius, durations)
        .join(
            materialize(_compute_city_totals(counts, durations)), ["last_week", "weeks"]
        )
        .withColumn("expected", F.col("in_square") / (total or 1) * F.col("in_city"))
        .withColumn(
            "log_likelihood_ratio",
            observed * F.log(observed / expected) - (observed - expected),
        )
        .filter(
            (observed > expected)
            & (log_likelihood_ratio > math.log(num_candidates / alpha))
        )
    )
    return _select_non_overlapping(significant, max_radius).select(
        *_extent_columns(cell_size),
        "observed",
        "expected",
        (observed / expected).alias("relative_risk"),
        "log_likelihood_ratio",
        (F.exp(-log_likelihood_ratio) * num_candidates).alias("p_value"),
    )


def _extent_columns(cell_size: int) -> list[Column]:
    """Build the columns for a candidate's bounding square in feet and its date range."""
    return [
        ((F.col("cell_x") - F.col("radius")) * cell_size).alias("west_x"),
        ((F.col("cell_y") - F.col("radius")) * cell_size).alias("south_y"),
        ((2 * F.col("radius") + 1).cast("bigint") * cell_size).alias("side_feet"),
        F.expr("date_from_unix_date(last_week - 7 * (weeks - 1))").alias("first_day"),
        F.expr("date_from_unix_date(last_week + 6)").alias("last_day"),
    ]


def _compute_observed_counts(
    counts: DataFrame, max_radius: int, durations: Sequence[int]
) -> DataFrame:
    """Compute each candidate's observed count and its square's all-time total. Weeks are keyed by their Monday."""
    radii = range(max_radius + 1)
    square_counts = (
        counts.select(explode_neighbor_cells(max_radius), "last_week", "count")
        .withColumnsRenamed({"near_x": "cell_x", "near_y": "cell_y"})
        .join(counts.select(*CELL).distinct(), list(CELL), "left_semi")
        .groupBy(*CELL, "last_week")
        .agg(
            *(
                sum_if(F.col("ring") <= radius, "count").alias(f"within_{radius}")
                for radius in radii
            )
        )
    )
    cell_window = Window.partitionBy(*CELL).orderBy("last_week")
    candidate_structs = (
        F.struct(
            F.lit(radius).alias("radius"),
            F.lit(weeks).alias("weeks"),
            F.sum(f"within_{radius}")
            .over(cell_window.rangeBetween(-7 * (weeks - 1), 0))
            .alias("observed"),
            sum_over_partition(f"within_{radius}", *CELL).alias("in_square"),
        )
        for radius in radii
        for weeks in durations
    )
    rolling_counts = square_counts.withColumn("shapes", F.array(*candidate_structs))
    return rolling_counts.select(*CELL, "last_week", F.inline("shapes")).filter(
        "observed > 1"
    )


def _compute_city_totals(counts: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Compute rolling citywide incident counts for each duration."""
    return (
        counts.groupBy("last_week")
        .agg(F.sum("count").alias("count"))
        .withColumn("weeks", F.explode(F.lit(list(durations))))
        .withColumn(
            "last_week",
            F.expr("explode(sequence(last_week, last_week + 7 * (weeks - 1), 7))"),
        )
        .groupBy("last_week", "weeks")
        .agg(F.sum("count").alias("in_city"))
    )


def _select_non_overlapping(candidates: DataFrame, max_radius: int) -> DataFrame:
    """Greedily select non-overlapping candidates in descending order of log-likelihood ratio.

    Each iteration accepts all candidates that rank first in every cell-week they cover, and discards only
    the candidates that overlap them.
    """
    accepted = [candidates.limit(0)]
    remaining = candidates
    while not remaining.isEmpty():
        cell_weeks = _explode_cell_weeks(remaining, max_radius)
        best_candidate = F.max(
            F.struct(
                "log_likelihood_ratio",
                -F.col("radius"),
                -F.col("weeks"),
                *_CANDIDATE_KEY,
            )
        )
        best_per_cell_week = cell_weeks.groupBy(*_CELL_WEEK_KEYS).agg(
            best_candidate.alias("winner")
        )
        top_rank_counts = best_per_cell_week.groupBy(
            *(f"winner.{column}" for column in _CANDIDATE_KEY)
        ).count()
        local_maxima = top_rank_counts.filter(
            "count = (2 * radius + 1) * (2 * radius + 1) * weeks"
        )
        accepted.append(
            materialize(remaining.join(local_maxima, _CANDIDATE_KEY, "left_semi"))
        )
        overlapping = cell_weeks.join(
            _explode_cell_weeks(accepted[-1], max_radius), _CELL_WEEK_KEYS, "left_semi"
        )
        remaining = materialize(
            remaining.join(overlapping, _CANDIDATE_KEY, "left_anti")
        )
    return union_all(accepted)


def _explode_cell_weeks(candidates: DataFrame, max_radius: int) -> DataFrame:
    """Explode each candidate into one row per cell and week that it covers."""
    return (
        candidates.select("*", explode_neighbor_cells(max_radius))
        .filter("ring <= radius")
        .withColumn(
            "week",
            F.expr("explode(sequence(last_week - 7 * (weeks - 1), last_week, 7))"),
        )
    )
