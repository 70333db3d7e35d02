"""Trend statistics for a time series of counts stored in an array column."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided critical z-value at the 5% significance level.
SIGNIFICANT_Z = 1.96


@dataclass(frozen=True)
class SparseSeries:
    """Counts for ``length`` periods. ``busy`` holds the positive counts in time order: index ``at``, count ``level``."""

    busy: Column
    length: int

    def kendall_score(self) -> Column:
        """Compute the Mann-Kendall S statistic: the number of increasing pairs minus decreasing pairs."""

        def score_period(period: Column, index: Column) -> Column:
            nonzero_score = _array_sum(
                F.slice(self.busy, 1, index),
                lambda earlier: F.signum(period.level - earlier.level),
            )
            zeros_before = period.at - index
            zeros_after = self._quiet() - zeros_before
            return nonzero_score + zeros_before - zeros_after

        return _array_sum(self.busy, score_period)

    def kendall_variance(self) -> Column:
        """Compute the tie-corrected variance of S under the null hypothesis of no trend."""
        counts = self.busy.level

        def variance_term(size: Column) -> Column:
            return size.cast("bigint") * (size - 1) * (2 * size + 5)

        def tie_term(count: Column) -> Column:
            return variance_term(F.size(F.filter(counts, lambda x: x == count)))

        tie_correction = variance_term(self._quiet()) + _array_sum(
            F.array_distinct(counts), tie_term
        )
        return (variance_term(F.lit(self.length)) - tie_correction) / 18

    def median_slope(self) -> Column:
        """Compute Sen's slope, the median pairwise slope. Short-circuits to 0 if both counts are zero in most pairs."""
        num_pairs = self.length * (self.length - 1) // 2
        if not num_pairs:
            return F.lit(None).cast("double")
        # Each step is applied to a one-element array, so that its input is evaluated once rather than per period.
        median = F.array(F.map_from_entries(self.busy))
        for step in (self._filled, _sorted_slopes, _median_of_sorted):
            median = F.transform(median, step)
        return F.when(self._quiet() * (self._quiet() - 1) > num_pairs, 0.0).otherwise(
            median[0]
        )

    def _quiet(self) -> Column:
        return self.length - F.size(self.busy).cast("bigint")

    def _filled(self, counts_by_period: Column) -> Column:
        periods = F.sequence(F.lit(0), F.lit(self.length - 1))
        return F.transform(
            periods,
            lambda period: F.coalesce(
                F.try_element_at(counts_by_period, period), F.lit(0)
            ),
        )


def _array_sum(values: Column, func: Callable[..., Column]) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.transform(values, func), zero, lambda acc, x: acc + x.cast("bigint")
    )


def _sorted_slopes(series: Column) -> Column:
    def slopes_to(later: Column, j: Column) -> Column:
        return F.transform(
            F.slice(series, 1, j), lambda earlier, i: (later - earlier) / (j - i)
        )

    return F.sort_array(F.flatten(F.transform(series, slopes_to)))


def _median_of_sorted(ordered: Column) -> Column:
    size = F.size(ordered)
    return (ordered[F.shiftright(size - 1, 1)] + ordered[F.shiftright(size, 1)]) / 2
