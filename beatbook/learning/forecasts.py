"""Top-down forecasts of incident counts for many locations at once.

Individual locations are too noisy to estimate seasonality, so they share the citywide pattern. The city
total is forecast from previous years and allocated by each location's share, adjusted for the location's
trend according to its statistical significance. All history is used, with exponentially decaying weights.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div, sum_if
from beatbook.functions.grid import CELL, point_to_cell, has_valid_coordinates
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import month_number
from beatbook.operators.numbering import add_row_numbers
from beatbook.storage.scratch import materialize

_HALF_LIFE_YEARS = 8
# Trends are shrunk towards zero, and ignored unless their squared z-score exceeds this.
_TREND_SHRINKAGE = 3.0
# Minimum fraction of its share that a location retains under a downward trend.
_MIN_RETAINED_SHARE = 0.05
# Relative standard deviations of changes in citywide annual growth, of the seasonal terms, and of the
# residual noise that does not shrink as counts grow (overdispersion).
_CHANGEPOINT_SD = 0.03
_SEASONALITY_SD = 0.15
_WEATHER_SD = 0.02
_FIT_ITERATIONS = 50
# Changepoints of the citywide trend, in years before the forecast start.
_CHANGEPOINT_YEARS = (1, 2, 3, 4, 5, 7, 10, 15, 25, 50)


@dataclass(frozen=True)
class SharedSeasonalityModel:
    """Forecasting model for counts by ``period``, where period 0 is the first to be forecast."""

    periods_per_year: int
    horizon: int

    def forecast(
        self, counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Return ``forecasts`` over the horizon, plus ``extra_aggs``, for each location that has history."""
        period = F.col("period")
        city_counts = dict(
            sorted(counts.filter(period < 0).groupBy("period").sum("count").collect())
        )
        periods = np.array(list(city_counts))
        weighted = self._weight(periods) * list(city_counts.values())
        total = float(weighted.sum()) or 1.0
        mean_period = float(weighted @ periods) / total
        sum_sq = float(weighted @ (periods - mean_period) ** 2) or 1.0
        slope_variance = (
            float(weighted * self._weight(periods) @ (periods - mean_period) ** 2)
            / sum_sq
            / sum_sq
        )

        location_stats = (
            counts.withColumn(
                "weighted", self._weight(F.least(period, F.lit(0))) * F.col("count")
            )
            .withColumn("moment", (period - mean_period) * F.col("weighted"))
            .groupBy(*keys)
            .agg(
                sum_if(period < 0, "count").alias("history"),
                (_sum_history("weighted") / total).alias("share"),
                (_sum_history("moment") / sum_sq).alias("slope"),
                *extra_aggs,
            )
            .filter("history > 0")
        )
        share, slope = F.col("share"), F.col("slope")
        shrinkage = F.greatest(
            1 - F.try_divide(_TREND_SHRINKAGE * share * slope_variance, slope * slope),
            F.lit(0.0),
        )

        def forecast_location(city_total: Column, step: Column) -> Column:
            return city_total * F.greatest(
                share + shrinkage * slope * (step - mean_period),
                _MIN_RETAINED_SHARE * share,
            )

        forecasts = F.transform(
            F.lit(self._city_forecast(city_counts)), forecast_location
        )
        return location_stats.withColumn("forecasts", forecasts).drop("share", "slope")

    def _weight(self, period: np.ndarray | Column) -> np.ndarray | Column:
        return 2.0 ** (period / (_HALF_LIFE_YEARS * self.periods_per_year))

    def _city_forecast(self, city_counts: dict[int, int]) -> list[float]:
        """Forecast citywide counts with a log-linear model: a piecewise linear trend and two annual harmonics.

        Periods far below the median count are probably gaps in the feed and are down-weighted. Residuals are
        clipped so that a single spike is not fitted as seasonality.
        """
        if not city_counts:
            return [0.0] * self.horizon
        periods = np.arange(min(city_counts), self.horizon)
        counts = np.array([city_counts.get(period, 0) for period in periods])
        median_count = np.median(list(city_counts.values()))
        completeness = np.minimum((counts + 3) / (median_count / 2), 1)
        weights = (periods < 0) * self._weight(periods) * completeness**4

        years = periods / self.periods_per_year
        trend_terms = [
            np.maximum(years, -years_ago) for years_ago in _CHANGEPOINT_YEARS
        ]
        fourier_terms = [
            func(2 * np.pi * frequency * years)
            for frequency in (1, 2)
            for func in (np.sin, np.cos)
        ]
        terms = np.array([np.ones(len(periods)), *trend_terms, *fourier_terms])
        penalty = np.diag(
            [
                0,
                *[_CHANGEPOINT_SD**-2] * len(trend_terms),
                *[_SEASONALITY_SD**-2] * len(fourier_terms),
            ]
        )

        fitted = np.full(len(periods), median_count)
        for _ in range(_FIT_ITERATIONS):
            noise_sd = np.sqrt(1 / fitted + _WEATHER_SD**2)
            target = np.log(fitted) + np.clip(
                counts / fitted - 1, -3 * noise_sd, 3 * noise_sd
            )
            weighted_terms = terms * weights / noise_sd**2
            fitted = np.exp(
                np.linalg.solve(
                    weighted_terms @ terms.T + penalty, weighted_terms @ target
                )
                @ terms
            )
        return fitted[periods >= 0].tolist()


def _sum_history(column: str) -> Column:
    """Sum a column over historical periods, using decimals so that the result does not depend on row order."""
    return F.sum(
        F.when(F.col("period") < 0, F.col(column).cast("decimal(36, 16)"))
    ).cast("double")


def weekly_district_forecast(
    current: DataFrame, cutoff: dt.date, weeks: int = 12
) -> DataFrame:
    """Forecast weekly counts per district from ``cutoff``, alongside the actual and prior-year counts."""
    week = floor_div(F.datediff("incident_date", F.lit(cutoff)), 7).alias("period")
    valid_incidents = current.filter(all_not_null("incident_date", "police_district"))
    counts = materialize(valid_incidents.groupBy("police_district", week).count())
    entry = F.when(F.col("period").between(-52, weeks), F.struct("period", "count"))
    model = SharedSeasonalityModel(periods_per_year=52, horizon=weeks)
    districts = model.forecast(
        counts,
        ["police_district"],
        F.map_from_entries(F.collect_list(entry)).alias("seen"),
    )
    return districts.select(
        "*", F.posexplode("forecasts").alias("ahead", "forecast")
    ).select(
        "police_district",
        F.date_add(F.lit(cutoff), 7 * F.col("ahead")).alias("week_start"),
        "forecast",
        F.expr("coalesce(seen[ahead], 0) AS actual"),
        F.expr("coalesce(seen[ahead - 52], 0) AS last_year"),
    )


def hot_cell_forecast(
    current: DataFrame,
    first_month: dt.date,
    months: int = 3,
    cell_size: int = 1320,
    hot_percent: int = 5,
) -> DataFrame:
    """Return each cell's forecast and actual count for ``months`` from ``first_month``, flagging top cells as hot."""
    month = (month_number("incident_date") - month_number(F.lit(first_month))).alias(
        "period"
    )
    valid_incidents = current.filter(
        has_valid_coordinates() & all_not_null("incident_date")
    )
    counts = materialize(
        valid_incidents.groupBy(*point_to_cell(cell_size), month).count()
    )
    actual = sum_if(F.col("period").between(0, months - 1), "count").alias("actual")
    cells = SharedSeasonalityModel(periods_per_year=12, horizon=months).forecast(
        counts, CELL, actual
    )
    predicted = F.aggregate(
        "forecasts", F.lit(0.0), lambda total, forecast: total + forecast
    )
    scored = (
        cells.withColumn("predicted", predicted)
        .withColumn("coolness", -F.col("predicted"))
        .drop("forecasts")
    )
    ranked = add_row_numbers(scored, ("coolness", *CELL), "rank")
    num_hot_cells = (ranked.count() * hot_percent + 99) // 100
    return ranked.select(
        *CELL,
        "history",
        "actual",
        "predicted",
        (F.col("rank") <= num_hot_cells).alias("is_hot"),
    )
