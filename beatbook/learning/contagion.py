"""A self-exciting point process model of risk (Mohler et al., 2011), discretised by grid cell and day.

A cell's expected count on a day is

    cell background rate * citywide seasonality + the sum over channels of offspring * exposure,

where a *channel* pairs a distance (same cell, or its eight neighbours) with a lag range, *exposure* is
the recent incident count in that channel per cell and day, and *offspring* is the expected number of
incidents that one incident triggers through it.

The model is fitted by maximum likelihood. Given the offspring, each cell's background rate is solved
independently on the executors. The driver collects only sums and updates the offspring with Newton's method.
"""

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import sum_if
from beatbook.functions.grid import (
    CELL,
    point_to_cell,
    explode_neighbor_cells,
    has_valid_coordinates,
)
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import date_literal
from beatbook.storage.scratch import materialize

# Number of cells in each ring around an incident, and the inclusive lag ranges in days.
_CELLS_PER_RING = (1, 8)
_LAG_RANGES = ((1, 3), (4, 7), (8, 21))
_CHANNELS = [
    (ring, min_lag, max_lag)
    for ring in range(len(_CELLS_PER_RING))
    for min_lag, max_lag in _LAG_RANGES
]

_MAX_PASSES = 60
# Fitting stops when the expected relative improvement in log-likelihood falls below this.
_CONVERGENCE_TOLERANCE = 1e-7
_MIN_BACKGROUND_RATE = 1e-9


def split_risk(
    current: DataFrame, cell_size: int = 660, as_of: dt.date | None = None
) -> DataFrame:
    """Decompose each non-empty cell's incidents up to ``as_of``, and its next-day risk, into background and contagion.

    Incidents dated after ``as_of`` (default: the latest load date) are dropped as data entry errors. The output
    column ``as_of`` is the latest remaining incident date. It is constant across rows, as are ``branching_ratio``
    (the expected number of incidents triggered by one incident) and ``mean_delay_days`` (their mean lag).
    """
    daily_counts = materialize(
        current.filter(has_valid_coordinates() & all_not_null("incident_date"))
        .groupBy(*point_to_cell(cell_size), F.unix_date("incident_date").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.max(date_literal(as_of) if as_of else "loaded_at").alias("known_at"),
        )
    )
    cutoff_day = daily_counts.agg(F.unix_date(F.max("known_at").cast("date"))).first()[
        0
    ]
    counts = daily_counts.filter(F.col("day") <= F.lit(cutoff_day)).drop("known_at")
    city_counts = dict(counts.groupBy("day").sum("count").collect()) or {0: 1}
    cells = materialize(_build_cell_series(counts, city_counts))
    offspring = _fit_offspring(cells, _compute_total_exposure(city_counts))

    branching_ratio = float(offspring.sum())
    weighted_lag = float(
        offspring @ [(min_lag + max_lag) / 2 for _, min_lag, max_lag in _CHANNELS]
    )
    schema = """cell_x bigint, cell_y bigint, incidents bigint, background_incidents double,
        contagion_incidents double, background_risk double, contagion_risk double"""
    return cells.mapInArrow(
        partial(_score_cells, offspring=offspring), schema
    ).withColumns(
        {
            "contagion_share": F.col("contagion_incidents") / F.col("incidents"),
            "branching_ratio": F.lit(branching_ratio),
            "mean_delay_days": F.try_divide(
                F.lit(weighted_lag), F.lit(branching_ratio)
            ),
            "as_of": F.date_from_unix_date(F.lit(max(city_counts))),
        }
    )


def _build_cell_series(counts: DataFrame, city_counts: dict[int, int]) -> DataFrame:
    """Return one row per cell with the count, seasonality and exposures of each incident day and the forecast day."""
    next_day = max(city_counts) + 1
    forecast_rows = (
        counts.select(*CELL)
        .distinct()
        .withColumns({"day": F.lit(next_day), "count": F.lit(0)})
    )
    ring_counts = (
        counts.unionByName(forecast_rows)
        .select(explode_neighbor_cells(len(_CELLS_PER_RING) - 1), "day", "count")
        .groupBy(
            F.col("near_x").alias("cell_x"), F.col("near_y").alias("cell_y"), "day"
        )
        .agg(
            (F.min("ring") == 0).alias("is_listed"),
            *(
                sum_if(F.col("ring") == ring, "count").alias(f"ring_{ring}")
                for ring in range(len(_CELLS_PER_RING))
            ),
        )
    )
    cell_window = Window.partitionBy(*CELL).orderBy("day")
    exposures = (
        F.coalesce(
            F.sum(f"ring_{ring}").over(cell_window.rangeBetween(-max_lag, -min_lag)),
            F.lit(0),
        )
        / (_CELLS_PER_RING[ring] * (max_lag - min_lag + 1))
        for ring, min_lag, max_lag in _CHANNELS
    )
    seasonality = counts.sparkSession.createDataFrame(
        _estimate_seasonality(city_counts)
    )
    return (
        ring_counts.withColumn("exposure", F.array(*exposures))
        .filter("is_listed")
        # Small enough to broadcast: at most one row per calendar day.
        .join(F.broadcast(seasonality), "day")
        .groupBy(*CELL)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, ring_0 AS count, season, exposure))) AS days"
            )
        )
    )


def _estimate_seasonality(
    city_counts: dict[int, int], half_width: int = 30
) -> pa.Table:
    """Estimate each day's background share from a citywide moving average. The forecast day reuses the last value."""
    days = np.array(sorted(city_counts))
    counts = np.bincount(days - days[0], [city_counts[day] for day in days])
    window = np.ones(2 * half_width + 1)
    moving_avg = (
        np.convolve(counts, window) / np.convolve(np.ones_like(counts), window)
    )[half_width:-half_width]
    shares = moving_avg[days - days[0]] / moving_avg.sum()
    return pa.table(
        {
            "day": np.append(days, days[-1] + 1).astype(np.int32),
            "season": np.append(shares, shares[-1]),
        }
    )


def _compute_total_exposure(city_counts: dict[int, int]) -> np.ndarray:
    """Sum each channel's exposure over all cells and days, prorating incidents whose lag range has not yet elapsed."""
    counts = np.array(list(city_counts.values()))
    age_days = max(city_counts) - np.array(list(city_counts))
    elapsed = [
        np.clip((age_days - min_lag + 1) / (max_lag - min_lag + 1), 0, 1)
        for _, min_lag, max_lag in _CHANNELS
    ]
    return np.array(elapsed) @ counts


def _fit_offspring(cells: DataFrame, total_exposure: np.ndarray) -> np.ndarray:
    """Maximise the profile likelihood with Newton's method, halving any step that overshoots."""
    offspring = best_offspring = np.where(total_exposure > 0, 0.02, 0.0)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_PASSES):
        log_likelihood, gradient, curvature = _evaluate_likelihood(
            cells, offspring, total_exposure
        )
        if log_likelihood < best_log_likelihood:
            offspring = (offspring + best_offspring) / 2
            continue
        best_offspring = offspring
        best_log_likelihood = log_likelihood
        step = _newton_step(offspring, gradient, curvature)
        if gradient @ step < _CONVERGENCE_TOLERANCE * max(1.0, abs(log_likelihood)):
            return best_offspring
        offspring = offspring + step
    raise RuntimeError(f"the contagion model did not converge in {_MAX_PASSES} passes")


def _evaluate_likelihood(
    cells: DataFrame, offspring: np.ndarray, total_exposure: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood, gradient and curvature (negative Hessian) in one pass over the cells."""
    size = len(offspring)
    terms = cells.select("days").mapInArrow(
        partial(_compute_likelihood_terms, offspring=offspring),
        "term long, value double",
    )
    sums = np.zeros(1 + size + size * size)
    for term, value in terms.groupBy("term").sum("value").collect():
        sums[term] = value
    curvature = sums[1 + size :].reshape(size, size) + 1e-6 * np.eye(size)
    return (
        sums[0] - offspring @ total_exposure,
        sums[1 : 1 + size] - total_exposure,
        curvature,
    )


def _newton_step(
    offspring: np.ndarray, slope: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Find the step that maximises the quadratic approximation by coordinate ascent, keeping offspring non-negative."""
    step = np.zeros(len(offspring))
    for channel in np.tile(np.arange(len(offspring)), 500):
        unconstrained_delta = (slope[channel] - curvature[channel] @ step) / curvature[
            channel, channel
        ]
        step[channel] = max(step[channel] + unconstrained_delta, -offspring[channel])
    return step


class _CellBatch:
    """Flattened daily series for a batch of cells, with maximum-likelihood background rates for the given offspring."""

    def __init__(self, days: pa.ListArray, offspring: np.ndarray):
        flat_days = days.flatten()
        self.sizes = days.value_lengths().to_numpy()
        self.count, self.season = (
            flat_days.field(name).to_numpy() for name in ("count", "season")
        )
        self.exposure = (
            flat_days.field("exposure").flatten().to_numpy().reshape(len(flat_days), -1)
        )
        self.contagion = self.exposure @ offspring

        # The optimal rate satisfies sum(count / (rate + contagion / season)) = 1. The reciprocal of
        # that sum is nearly linear in the rate, so Newton's method converges quickly.
        rate = np.full(len(days), _MIN_BACKGROUND_RATE)
        for _ in range(20):
            inverse = 1 / (np.repeat(rate, self.sizes) + self.contagion / self.season)
            total = self.per_cell(self.count * inverse)
            rate = np.maximum(
                rate + total * (total - 1) / self.per_cell(self.count * inverse**2),
                _MIN_BACKGROUND_RATE,
            )
        self.has_background = rate > _MIN_BACKGROUND_RATE
        self.background = np.repeat(rate, self.sizes) * self.season
        self.risk = self.background + self.contagion

    def per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.sizes.cumsum() - self.sizes)


def _compute_likelihood_terms(
    batches: Iterator[pa.RecordBatch], offspring: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's contribution to the log-likelihood, gradient and curvature as one flat vector."""
    for batch in batches:
        cells = _CellBatch(batch["days"], offspring)
        log_likelihood = cells.count @ (
            np.log(cells.risk) - cells.background / cells.risk
        )
        weight = cells.count / cells.risk**2
        weighted_exposure = cells.exposure * weight[:, None]
        # Fitted background rates fall as offspring grows, which reduces the curvature (Schur complement).
        coupling = cells.per_cell(weighted_exposure * cells.season[:, None])
        correction = (
            coupling.T
            * (cells.has_background / cells.per_cell(weight * cells.season**2))
            @ coupling
        )
        curvature = weighted_exposure.T @ cells.exposure - correction
        values = np.concatenate(
            [[log_likelihood], cells.risk @ weighted_exposure, curvature.ravel()]
        )
        yield pa.record_batch({"term": np.arange(len(values)), "value": values})


def _score_cells(
    batches: Iterator[pa.RecordBatch], offspring: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _CellBatch(batch["days"], offspring)
        next_day_indices = cells.sizes.cumsum() - 1
        yield pa.record_batch(
            {
                "cell_x": batch["cell_x"],
                "cell_y": batch["cell_y"],
                "incidents": cells.per_cell(cells.count),
                "background_incidents": cells.per_cell(
                    cells.count * cells.background / cells.risk
                ),
                "contagion_incidents": cells.per_cell(
                    cells.count * cells.contagion / cells.risk
                ),
                "background_risk": cells.background[next_day_indices],
                "contagion_risk": cells.contagion[next_day_indices],
            }
        )
