"""Routing of rows by whether they fall in their load's target month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.periods import month_number, month_start
from beatbook.plans.staging import stage
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming.runner import run_stream

_ON_TIME = "ON_TIME"


def with_route(staged_df: DataFrame) -> DataFrame:
    """Add ``route``: ON_TIME if the incident is from the month before its load, else LATE, EARLY or UNDATED."""
    lag = F.col("lag")
    route = (
        F.when(lag == 1, _ON_TIME)
        .when(lag > 1, "LATE")
        .when(lag < 1, "EARLY")
        .otherwise("UNDATED")
    )
    with_lag_df = staged_df.withColumn(
        "lag", month_number("loaded_at") - month_number("incident_date")
    )
    return with_lag_df.withColumn("route", route).drop("lag")


def route_rows(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Append on-time rows to the main table and all others, with their route, to a side table."""
    main_table = warehouse[catalog.ON_TIME_ROWS]
    side_table = warehouse[catalog.OUT_OF_WINDOW_ROWS]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        main_table.divide_with(
            side_table, batch_df, ["route"], append=True, batch=batch_id
        )

    routed_df = with_route(stage(raw)).withColumn(
        "route", F.nullif("route", F.lit(_ON_TIME))
    )
    run_stream(routed_df, warehouse, "route_rows", write_batch, interval)


def build_routing_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct month count and date range per load and route, from both output tables."""
    on_time_df = (
        warehouse[catalog.ON_TIME_ROWS].read().withColumn("route", F.lit(_ON_TIME))
    )
    routed_df = on_time_df.unionByName(warehouse[catalog.OUT_OF_WINDOW_ROWS].read())
    return routed_df.groupBy("loaded_at", "route").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(month_start("incident_date")).alias("months_touched"),
        F.min("incident_date").alias("oldest_date"),
        F.max("incident_date").alias("newest_date"),
    )
