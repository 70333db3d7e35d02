"""First-arrival tracking for incidents, used for stable surrogate keys and completeness metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.arithmetic import sum_over_partition
from beatbook.functions.periods import month_number, month_start
from beatbook.operators.numbering import add_row_numbers
from beatbook.storage.scratch import short_lived_scratch
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import Warehouse


def get_first_arrivals(staged_df: DataFrame) -> DataFrame:
    """Return each id's ``first_loaded_at`` and its earliest date in that load as ``first_incident_date``."""
    first_arrival = F.min(
        F.struct("loaded_at", F.isnull("incident_date"), "incident_date")
    ).alias("first")
    arrivals_df = staged_df.filter("id IS NOT NULL").groupBy("id").agg(first_arrival)
    return arrivals_df.selectExpr(
        "id",
        "first.loaded_at AS first_loaded_at",
        "first.incident_date AS first_incident_date",
    )


def assign_surrogate_keys(warehouse: Warehouse, staged_df: DataFrame) -> Table:
    """Assign the next available surrogate keys to new ids in the staged loads.

    The key table is append-only, so duplicates, later versions and replayed loads never change a key.
    Applying loads one at a time in chronological order gives the same keys as applying them together.
    """
    table = warehouse[catalog.INCIDENT_KEYS]
    new_ids_df = get_first_arrivals(staged_df)
    key_count = 0
    if table.exists():
        keys_df = table.read()
        new_ids_df = new_ids_df.join(keys_df.select("id"), "id", "left_anti")
        key_count = keys_df.count()
    order_columns = ("first_loaded_at", "first_incident_date", "id")
    with short_lived_scratch(warehouse.spark):
        return table.append(
            add_row_numbers(
                new_ids_df, order_columns, "incident_key", start=key_count + 1
            )
        )


def build_arrival_triangle(arrivals_df: DataFrame) -> DataFrame:
    """Compute each month's counts and completeness by load lag. A single fetch of the month covers lags up to 1."""
    lag_months = month_number("first_loaded_at") - month_number("first_incident_date")
    counts_df = (
        arrivals_df.filter("first_incident_date IS NOT NULL")
        .groupBy(
            month_start("first_incident_date").alias("month_start"),
            lag_months.cast("bigint").alias("lag_months"),
        )
        .agg(F.count("*").alias("incidents"))
    )
    cumulative = F.sum("incidents").over(
        Window.partitionBy("month_start").orderBy("lag_months")
    )
    return counts_df.withColumns(
        {
            "cumulative": cumulative,
            "completeness": cumulative / sum_over_partition("incidents", "month_start"),
            "missed_by_window": F.col("lag_months") > 1,
        }
    )
