"""Unions, null-safe joins, and upserts."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.storage.tables import Table, get_partition_names


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_key_hash(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep every row whose ``key`` occurs in ``keys_df``, plus rare false positives from hash collisions.

    Joining on hashes keeps the right side small. It also lets Spark split a hot key, which it
    will not do if a later step could reuse the join's partitioning.
    """
    hashes_df = keys_df.select(F.xxhash64(key).alias("_hash")).distinct()
    return df.join(hashes_df, F.xxhash64(key) == F.col("_hash"), "left_semi")


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition: Column,
    batch_id: str,
) -> None:
    """Upsert ``updates_df`` into the table by ``keys``, rewriting only the partitions its rows fall in."""
    affected_partitions = get_partition_names(updates_df, partition)
    unmatched_df = null_safe_join(
        table.read(affected_partitions, updates_df.schema),
        updates_df.select(*keys),
        keys,
        "left_anti",
    )
    table.replace_partitions(
        affected_partitions, unmatched_df.unionByName(updates_df), partition, batch_id
    )
