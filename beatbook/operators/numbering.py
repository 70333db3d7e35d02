"""Gapless row numbers in a global order, without shuffling all rows to a single partition."""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.storage.scratch import materialize

# monotonically_increasing_id() stores a row's position in these low bits and its partition id in the upper bits.
POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column ``output_col``, counting from ``start`` in ascending ``order_by``, nulls last.

    The rows are range-partitioned, sorted and materialized, so later recomputation cannot change their
    positions. A row's number is its position in its partition plus the size of all earlier partitions.
    """
    sort_cols = [F.asc_nulls_last(column) for column in order_by]
    # Breaking ties by input partition lets a very large run of equal rows span several range partitions.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols, "_origin")
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols)
        .drop("_origin")
        .withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_place", POSITION_BITS))

    # Collects only one row per shuffle partition, regardless of the input size.
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    partition_starts = itertools.accumulate(partition_sizes.values(), initial=start)
    offsets = [
        first - (partition_id << POSITION_BITS)
        for partition_id, first in zip(partition_sizes, partition_starts)
    ]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": pa.array(partition_sizes, pa.int64()),
                "_shift": pa.array(offsets, pa.int64()),
            }
        )
    )
    row_number = F.col("_place") + F.col("_shift")
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        row_number.alias(output_col), *df.columns
    )
