"""Bounded-size summaries: sketches, quantiles and top-N counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import (
    MICROS_PER_HOUR,
    calendar_year,
    epoch_micros,
    month_start,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_monthly_sketches(staged: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of cases and blocks per district and month."""
    sketches = staged.groupBy(
        "police_district", month_start("incident_date").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("case_number", _SKETCH_BITS).alias("cases"),
        F.hll_sketch_agg("block", _SKETCH_BITS).alias("blocks"),
    )
    return sketches.filter("month_start IS NOT NULL")


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct cases and blocks per district by month, by year and overall."""
    periods_expr = """stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', date(NULL))
        AS (grain, period_start)"""
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("police_district", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("cases", "blocks")
            ),
        )
    )


def compute_update_lag_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in whole hours from an incident to its last update, by year and category."""
    lag_micros = epoch_micros("updated_on") - epoch_micros("incident_timestamp")
    lag_stats = (
        staged.withColumn("micros", lag_micros)
        .withColumn("hours", floor_div(F.col("micros"), MICROS_PER_HOUR))
        .groupBy(calendar_year("incident_date").alias("year"), "crime_category")
        .agg(
            F.count("hours").alias("row_count"),
            F.min("hours").alias("min_hours"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
            F.max("hours").alias("max_hours"),
        )
    )
    quantile_exprs = ("at[0] AS p50_hours", "at[1] AS p90_hours", "at[2] AS p99_hours")
    return lag_stats.filter("row_count > 0").selectExpr(
        "year", "crime_category", "row_count", "min_hours", *quantile_exprs, "max_hours"
    )


def busiest_places(staged: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` most frequent (block, location description) pairs.

    The ``estimate`` column is exact. Hash aggregation spills to disk and each task then keeps only
    its local ``top_n`` rows. This bounds memory like a frequency sketch, without requiring a single
    task to merge large sketches from all the others.
    """
    place_keys = ("block", "location_description")
    place_counts = staged.filter(all_not_null(*place_keys)).groupBy(*place_keys).count()
    top_places = place_counts.orderBy(F.desc("count"), *place_keys).limit(top_n)
    ranked = top_places.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("count")).alias("rank"), *place_keys))
        ).alias("top")
    )
    return ranked.select(F.posexplode("top").alias("index", "pair")).select(
        (F.col("index") + 1).cast("bigint").alias("position"),
        "pair.block",
        "pair.location_description",
        (-F.col("pair.rank")).alias("estimate"),
        place_counts.agg(F.sum("count")).scalar().alias("total_rows"),
    )
