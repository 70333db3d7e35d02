"""Window functions for groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatbook.storage.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by the column ``order``, which is unique within a group.

    ``slice_of`` splits each group into contiguous slices and must be non-decreasing in ``order``.
    Windows then run per slice, and one summary row per slice carries values across slice boundaries.
    Without it, each group is a single window partition.
    """

    keys: Sequence[str]
    order: str
    slice_of: Column | None = None

    def with_running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        if self.slice_of is None:
            return df.withColumn(output_col, F.sum(amount).over(self._rows_so_far()))
        sliced_df = df.withColumn(_SLICE, self.slice_of)
        totals_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            F.sum(amount).alias("_carry")
        )
        carry_df = totals_df.withColumn(
            "_carry", F.sum("_carry").over(self._slices()) - F.col("_carry")
        )
        partial_df = sliced_df.withColumn(
            output_col, F.sum(amount).over(self._rows_so_far(_SLICE))
        )
        return self._combine(
            partial_df, carry_df, output_col, F.col(output_col) + F.col("_carry")
        )

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's ``value``, which must be non-null. A group's first row gets null."""
        return self._with_neighbour(df, value, output_col, 1)

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the next row's ``value``, which must be non-null. A group's last row gets null."""
        return self._with_neighbour(df, value, output_col, -1)

    def _with_neighbour(
        self, df: DataFrame, value: Column, output_col: str, lag: int
    ) -> DataFrame:
        if self.slice_of is None:
            return df.withColumn(output_col, F.lag(value, lag).over(self._rows()))
        sliced_df = df.withColumn(_SLICE, self.slice_of)
        boundary_agg = F.max_by if lag > 0 else F.min_by
        boundaries_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            boundary_agg(value, self.order).alias("_carry")
        )
        carry_df = boundaries_df.withColumn(
            "_carry", F.lag("_carry", lag).over(self._slices())
        )
        partial_df = sliced_df.withColumn(
            output_col, F.lag(value, lag).over(self._rows(_SLICE))
        )
        return self._combine(
            partial_df, carry_df, output_col, F.coalesce(output_col, "_carry")
        )

    def _combine(
        self,
        partial_df: DataFrame,
        carry_df: DataFrame,
        output_col: str,
        result: Column,
    ) -> DataFrame:
        return (
            partial_df.join(carry_df, [*self.keys, _SLICE])
            .withColumn(output_col, result)
            .drop(_SLICE, "_carry")
        )

    def _rows(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _rows_so_far(self, *extra_keys: str) -> WindowSpec:
        return self._rows(*extra_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)


def find_hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Return the keys with roughly ``rows_per_task`` rows or more.

    Counts are estimated from a sample, which is enough to choose between two plans that give the same result.
    """
    fraction = min(1.0, 100 / rows_per_task)
    sample_counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return materialize(
        sample_counts_df.filter(F.col("count") >= rows_per_task * fraction).select(key)
    )
