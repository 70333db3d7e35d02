"""Maintain derived tables incrementally, without rebuilding them from the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.arithmetic import sum_if
from beatbook.functions.periods import month_partition
from beatbook.plans.dimensions import (
    merge_location_totals,
    build_location_dimension,
    location_totals,
)
from beatbook.plans.marts import compute_daily_mart
from beatbook.storage.warehouse import Warehouse


def refresh_daily_mart(warehouse: Warehouse) -> list[str]:
    """Incrementally refresh the daily mart of current incidents and return the rewritten months.

    The mart records the last version of the current incident table that it processed. Month partitions
    whose files have changed since then are recomputed, or dropped if empty. Any number of merges can
    therefore run between refreshes, and an interrupted refresh is safe to rerun.
    """
    incidents_table = warehouse[catalog.CURRENT_INCIDENTS]
    mart_table = warehouse[catalog.CURRENT_DAILY_MART]
    latest_version = incidents_table.version()
    processed_version = incidents_table.version(
        max(map(int, mart_table.version().batches), default=0)
    )
    changed_months = sorted(
        month
        for month in latest_version.partitions | processed_version.partitions
        if latest_version.partitions.get(month)
        != processed_version.partitions.get(month)
    )
    daily_df = compute_daily_mart(incidents_table.read(changed_months))
    mart_table.replace_partitions(
        changed_months,
        daily_df,
        month_partition("date"),
        batch=str(latest_version.number),
    )
    return changed_months


def merge_into_dim_location(
    warehouse: Warehouse, staged_df: DataFrame, batch_id: str
) -> DataFrame:
    """Merge a batch of staged rows into the location dimension. Idempotent per ``batch_id``.

    Means are not additive, so the underlying sums and counts are stored as state. Returns the dimension
    with ``added_incidents`` and ``is_new``, which describe what the last batch added.
    """
    state_table = warehouse[catalog.LOCATION_TOTALS]
    incoming_df = location_totals(staged_df)
    existing_df = state_table.read(if_missing=incoming_df.schema).select(
        *incoming_df.columns
    )
    is_added = F.col("is_added")
    totals_df = merge_location_totals(
        existing_df.withColumn("is_added", F.lit(False)).union(
            incoming_df.withColumn("is_added", F.lit(True))
        ),
        sum_if(is_added, "total_incidents").alias("added_incidents"),
        F.bool_and(is_added).alias("is_new"),
    )
    totals_df = state_table.replace(totals_df, batch=batch_id).read()
    warehouse[catalog.DIM_LOCATION].replace(build_location_dimension(totals_df))
    return build_location_dimension(totals_df, "added_incidents", "is_new")
