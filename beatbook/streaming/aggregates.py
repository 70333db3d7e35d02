"""Streaming aggregations over raw rows, with each change upserted into a table.

There is no watermark, because a row counts towards its event date however late it arrives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.keys import all_not_null
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import month_partition
from beatbook.operators.combining import upsert
from beatbook.plans.marts import DAILY_KEY, compute_daily_mart
from beatbook.plans.staging import stage
from beatbook.storage.scratch import materialize
from beatbook.storage.tables import get_nearby_month_partitions
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming.runner import run_stream

# Burst windows last 24 hours and slide every six, so each spans four six-hour slots.
_WINDOW_DURATION = "24 hours"
_SLIDE_DURATION = "6 hours"


def keep_daily_mart(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    rules: OffenseRules = DEFAULT_RULES,
) -> None:
    """Incrementally update the daily mart from the stream, recording each group's latest load time.

    The totals are held in Spark's streaming state, which is bounded by the size of the mart.
    """
    mart_table = warehouse[catalog.LIVE_DAILY_MART]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Spark commits its state only when the batch is fully consumed, so a retried batch must be read too.
        upsert(
            mart_table,
            materialize(batch_df, warehouse.spark),
            DAILY_KEY,
            month_partition("date"),
            batch_id,
        )

    daily_totals_df = compute_daily_mart(
        stage(raw), rules, last_loaded_at=F.max("loaded_at")
    )
    run_stream(daily_totals_df, warehouse, "keep_daily_mart", write_batch, interval)


def alert_on_bursts(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    at_least: int = 3,
    rules: OffenseRules = DEFAULT_RULES,
) -> None:
    """Upsert an alert when a beat has ``at_least`` distinct violent incidents in a 24-hour sliding window.

    Streaming state would need a set of ids per window, which grows too large for a busy beat. Instead each
    batch is aggregated to one row per beat, id and slot and appended to a table, and the affected windows
    are recomputed from their month partitions.
    """
    observations_table = warehouse[catalog.VIOLENT_OBSERVATIONS]
    alerts_table = warehouse[catalog.BURST_ALERTS]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        slots_df = batch_df.groupBy(
            "beat",
            "id",
            F.window("incident_timestamp", _SLIDE_DURATION).start.alias("slot"),
        ).agg(
            F.min("incident_timestamp").alias("first_at"),
            F.max("incident_timestamp").alias("last_at"),
        )
        new_df = materialize(slots_df, warehouse.spark)
        observations_df = observations_table.append(
            new_df, month_partition("slot"), batch_id
        ).read(get_nearby_month_partitions(new_df, "slot", days=1))
        windows_df = _aggregate_affected_windows(observations_df, new_df)
        alerts_df = materialize(windows_df.filter(F.col("incidents") >= at_least))
        upsert(
            alerts_table,
            alerts_df,
            ("beat", "window_start"),
            F.year("window_start").cast("string"),
            batch_id,
        )

    is_relevant = rules.is_violent("crime_category") & all_not_null(
        "id", "beat", "incident_timestamp"
    )
    violent_df = (
        stage(raw).filter(is_relevant).select("beat", "id", "incident_timestamp")
    )
    run_stream(violent_df, warehouse, "alert_on_bursts", write_batch, interval)


def _aggregate_affected_windows(
    observations_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Aggregate ``observations_df`` over each window that contains a row of ``new_df``."""
    max_offset = f"(INTERVAL {_WINDOW_DURATION} - INTERVAL {_SLIDE_DURATION})"
    nearby_slots_df = materialize(
        new_df.selectExpr("beat", "slot AS origin")
        .withColumn(
            "slot",
            F.expr(
                f"explode(sequence(origin - {max_offset}, origin + {max_offset}, INTERVAL {_SLIDE_DURATION}))"
            ),
        )
        .groupBy("beat", "slot")
        .agg(F.expr("bool_or(slot = origin) AS is_touched"))
    )
    # Count each id once per window, in the first of the window's slots where it appears.
    previous_slot = F.lag("slot").over(Window.partitionBy("beat", "id").orderBy("slot"))
    windows_df = (
        observations_df.join(nearby_slots_df, ["beat", "slot"])
        .withColumn("seen_before", previous_slot)
        .withColumn("day", F.window("slot", _WINDOW_DURATION, _SLIDE_DURATION))
        .groupBy(
            "beat",
            F.col("day.start").alias("window_start"),
            F.col("day.end").alias("window_end"),
        )
        .agg(
            F.expr(
                "count_if(seen_before IS NULL OR seen_before < day.start) AS incidents"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.bool_or("is_touched").alias("is_touched"),
        )
    )
    return windows_df.filter("is_touched").drop("is_touched")
