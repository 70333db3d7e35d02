"""Partition work across tasks or into time ranges."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.periods import timestamp_literal


def spread(df: DataFrame) -> DataFrame:
    """Repartition newly read rows across all cores before they are parsed.

    Spark splits files by their compressed size, which leaves cores idle when a small file holds a lot of
    text. An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def split_time_ranges(df: DataFrame, timestamp_col: str, n_ranges: int) -> list[Column]:
    """Return filters that split the rows into up to ``n_ranges`` consecutive time ranges with similar row counts.

    Rows with the same timestamp stay together. An empty input yields one range, so a job still creates its tables.
    """
    quantiles = [i / n_ranges for i in range(1, n_ranges + 1)]
    upper_bounds = (
        df.agg(
            F.percentile_approx(timestamp_col, quantiles, accuracy=100 * n_ranges)
        ).first()[0]
        or []
    )
    cumulative_filters = [
        F.lit(False),
        *(
            F.col(timestamp_col) <= timestamp_literal(bound)
            for bound in sorted(set(upper_bounds))[:-1]
        ),
        F.lit(True),
    ]
    return [
        current & ~previous
        for previous, current in itertools.pairwise(cumulative_filters)
    ]
