"""Street block analysis: crime sprees within a block and crime concentration across blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import (
    floor_div,
    sum_if,
    sum_over_partition,
    to_wide_integer,
)
from beatbook.functions.conversions import canonical
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import MICROS_PER_HOUR, calendar_year, epoch_micros

_PLACE_KEY = ("block", "crime_category")


def sprees(current: DataFrame, max_gap_hours: int = 72, at_least: int = 3) -> DataFrame:
    """Sessionize incidents by block and category into sprees with no gap longer than ``max_gap_hours``.

    Timestamps are bucketed into slots of ``max_gap_hours``. A spree cannot break within a slot, so incidents
    are pre-aggregated by slot and the slots are sessionized. Even for the busiest block, the number of slots
    is bounded by the date range. Each case is counted once per spree, in the first slot where it appears.
    """
    time_window = Window.partitionBy(*_PLACE_KEY).orderBy(
        "started_at", "case_last_seen"
    )
    gap = F.col("started_at") - F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spree_start = F.coalesce(
        gap > F.expr(f"INTERVAL {max_gap_hours} HOURS"), F.lit(True)
    )
    first_slot = F.max(F.when(F.col("opens_run"), F.col("slot"))).over(time_window)
    is_new_case = F.expr("case_last_seen IS NULL OR case_last_seen < first_slot")
    return (
        _aggregate_by_slot(current, max_gap_hours)
        .withColumn("opens_run", is_spree_start)
        .withColumn("first_slot", first_slot)
        .groupBy(*_PLACE_KEY, "first_slot")
        .agg(*_merge_totals(cases=sum_if(is_new_case, "cases")))
        .filter(F.col("incidents") >= at_least)
        .drop("first_slot")
    )


def _aggregate_by_slot(current: DataFrame, slot_hours: int) -> DataFrame:
    """Aggregate incidents by block, category, slot and the previous slot in which the case appeared there."""
    case_slots = (
        current.filter(all_not_null(*_PLACE_KEY, "incident_timestamp"))
        .withColumns(
            {"block": canonical("block"), "micros": epoch_micros("incident_timestamp")}
        )
        .groupBy(
            *_PLACE_KEY,
            "case_number",
            floor_div(F.col("micros"), slot_hours * MICROS_PER_HOUR).alias("slot"),
        )
        .agg(
            F.min("incident_timestamp").alias("started_at"),
            F.max("incident_timestamp").alias("ended_at"),
            F.count("*").alias("incidents"),
            F.count_if("was_arrested").alias("arrests"),
        )
    )
    case_last_seen = F.lag("slot").over(
        Window.partitionBy(*_PLACE_KEY, "case_number").orderBy("slot")
    )
    return (
        case_slots.withColumn("case_last_seen", case_last_seen)
        .groupBy(*_PLACE_KEY, "slot", "case_last_seen")
        .agg(*_merge_totals(cases=F.count("case_number")))
    )


def _merge_totals(cases: Column) -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("incidents").alias("incidents"),
        cases.alias("cases"),
        F.sum("arrests").alias("arrests"),
    ]


def concentration(current: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and the fewest blocks covering 25% and 50% of incidents, per year and category.

    Blocks with the same incident count are interchangeable, so this works on a small frequency table of counts.
    The pairwise Gini sum is derived from the number of blocks above and below each count.
    """
    group_cols = ("year", "crime_category")
    histogram = (
        current.filter(all_not_null("incident_date", "block", "crime_category"))
        .groupBy(
            calendar_year("incident_date").alias("year"),
            "crime_category",
            canonical("block").alias("block"),
        )
        .agg(F.count("*").alias("level"))
        .groupBy(*group_cols, "level")
        .agg(
            F.count("*").alias("blocks"),
            F.sum("level").alias("incidents"),
            F.min("block").alias("block"),
        )
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(F.desc("level"))
    cumulative = histogram.withColumns(
        {
            "blocks_above": F.sum("blocks").over(descending_window) - F.col("blocks"),
            "incidents_above": F.sum("incidents").over(descending_window)
            - F.col("incidents"),
            "all_blocks": sum_over_partition("blocks", *group_cols),
            "all_incidents": sum_over_partition("incidents", *group_cols),
        }
    )

    def count_blocks_for_share(denominator: int) -> Column:
        remaining = (
            f"((all_incidents + {denominator - 1}) div {denominator} - incidents_above)"
        )
        return F.expr(
            f"sum(if({remaining} > 0, least(blocks, ({remaining} + level - 1) div level), 0))"
        )

    pairwise_diff_sum = F.sum(
        to_wide_integer(F.col("incidents"))
        * F.expr("all_blocks - blocks - 2 * blocks_above")
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("blocks").alias("blocks"),
        count_blocks_for_share(4).alias("blocks_for_quarter"),
        count_blocks_for_share(2).alias("blocks_for_half"),
        F.max_by("block", "level").alias("top_block"),
        F.max("level").alias("top_block_incidents"),
        (pairwise_diff_sum.cast("double") / F.sum("blocks") / F.sum("incidents")).alias(
            "gini"
        ),
    )
