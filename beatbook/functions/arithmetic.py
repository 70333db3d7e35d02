"""Ratios and exact integer arithmetic."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_over_partition(column: str, *keys: str) -> Column:
    """Sum the column over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    return F.sum(column).over(Window.partitionBy(*keys))


def share_of_partition(column: str, *keys: str) -> Column:
    """Return the row's value as a fraction of ``sum_over_partition``."""
    return F.col(column) / sum_over_partition(column, *keys)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def to_wide_integer(column: Column) -> Column:
    """Cast to ``decimal(38, 0)`` so that the product of two counts cannot overflow."""
    return column.cast("decimal(38, 0)")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for non-negative fractions. Doubles lose order and ties for operands near 1e8.

    The key is the integer quotient followed by 54 decimal places; any two distinct bigint fractions
    differ within the first 38. The denominator must be positive.
    """
    digit_groups = [f"{numerator} div {denominator}"]
    remainder = f"{numerator} % {denominator}"
    for _ in range(3):
        scaled_remainder = f"(CAST({remainder} AS decimal(19, 0)) * {10**18}BD)"
        digit_groups.append(f"{scaled_remainder} div {denominator}")
        remainder = f"{scaled_remainder} % {denominator}"
    return F.expr(f"array({', '.join(digit_groups)})")
