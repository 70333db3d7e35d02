"""Select one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` descending with nulls last.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles
    only one row of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def most_frequent(value: Column, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct((-F.col(count_col)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
