"""Time-series reports on incident counts.

Each report aggregates the staged rows in a single pass. Its windows and arrays then hold one entry
per day, week or month, so their size is bounded by the date range rather than the number of incidents.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import to_wide_integer
from beatbook.functions.keys import all_not_null
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import (
    date_literal,
    month_number,
    month_start,
    week_start,
)
from beatbook.functions.statistics import SIGNIFICANT_Z, SparseSeries
from beatbook.storage.scratch import materialize


class _IncidentCounts(NamedTuple):
    """Aggregated incident counts and the date range they cover."""

    rows: DataFrame
    first_day: dt.date
    last_day: dt.date


def _count_dated_incidents(staged: DataFrame, *keys: Column | str) -> _IncidentCounts:
    """Count dated rows by ``keys`` and compute the date range in one pass. The range includes rows with null keys."""
    counts = materialize(
        staged.groupBy(*keys).agg(
            F.count("incident_date").alias("incidents"),
            F.min("incident_date").alias("first_day"),
            F.max("incident_date").alias("last_day"),
        )
    ).filter("incidents > 0")
    first_day, last_day = counts.agg(F.min("first_day"), F.max("last_day")).first()
    return _IncidentCounts(
        counts.drop("first_day", "last_day"),
        first_day or dt.date.min,
        last_day or dt.date.min,
    )


def rolling_totals(staged: DataFrame) -> DataFrame:
    """Return a zero-filled daily series per district with 7-day, 28-day and year-to-date totals."""
    counts, first_day, last_day = _count_dated_incidents(
        staged, F.col("incident_date").alias("date"), "police_district"
    )
    counts = counts.filter("police_district IS NOT NULL")
    date_spine = F.explode(F.sequence(date_literal(first_day), date_literal(last_day)))
    district_dates = (
        counts.select("police_district").distinct().withColumn("date", date_spine)
    )
    daily_counts = district_dates.join(
        counts, ["date", "police_district"], "left"
    ).fillna(0, ["incidents"])

    district_window = Window.partitionBy("police_district").orderBy("date")
    ytd_window = Window.partitionBy("police_district", F.year("date")).orderBy("date")
    sum_28d = F.sum("incidents").over(district_window.rowsBetween(-27, 0))
    prior_28d = F.coalesce(
        F.sum("incidents").over(district_window.rowsBetween(-55, -28)), F.lit(0)
    )
    return daily_counts.withColumns(
        {
            "sum_7d": F.sum("incidents").over(district_window.rowsBetween(-6, 0)),
            "sum_28d": sum_28d,
            "prior_28d": prior_28d,
            "change_28d": F.try_divide(sum_28d - prior_28d, prior_28d),
            "year_to_date": F.sum("incidents").over(ytd_window),
        }
    )


def year_over_year(staged: DataFrame) -> DataFrame:
    """Compare each month with the same month of the prior year, per community area and category.

    Each count is emitted twice, for its own month and for the month a year later, so groups that
    dropped to zero appear without an outer join.
    """
    group_keys = ("community_area", "crime_category")
    counts, _, last_day = _count_dated_incidents(
        staged, month_start("incident_date").alias("month"), *group_keys
    )
    stack_expr = "stack(2, month, incidents, 0L, add_months(month, 12), 0L, incidents) AS (month_start, now, then)"
    monthly_counts = (
        counts.selectExpr(*group_keys, stack_expr)
        .filter(F.col("month_start") <= date_literal(last_day))
        .groupBy("month_start", *group_keys)
        .agg(F.sum("now").alias("incidents"), F.sum("then").alias("prior_incidents"))
    )
    change = F.col("incidents") - F.col("prior_incidents")
    return monthly_counts.withColumns(
        {"change": change, "change_rate": F.try_divide(change, "prior_incidents")}
    )


def weekly_clock(staged: DataFrame, rules: OffenseRules = DEFAULT_RULES) -> DataFrame:
    """Count incidents for each of the 168 hours of the week, per district and severity."""
    hour_of_week = (F.dayofweek("incident_date") - 1) * 24 + F.hour(
        "incident_timestamp"
    )
    severity = rules.severity("crime_category").alias("severity_level")
    counts, first_day, last_day = _count_dated_incidents(
        staged, "police_district", severity, hour_of_week.alias("slot")
    )
    # Day ordinals that are multiples of seven are Sundays.
    first_ordinal = first_day.toordinal()
    last_ordinal = last_day.toordinal()
    weekday_counts = [
        (last_ordinal - weekday) // 7 - (first_ordinal - 1 - weekday) // 7
        for weekday in range(7)
    ]

    hourly_histograms = (
        counts.filter("police_district IS NOT NULL")
        .groupBy("police_district", "severity_level")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "incidents"))).alias(
                "clock"
            ),
            F.sum("incidents").alias("in_week"),
        )
    )
    weekday = F.expr("int(slot div 24)")
    incidents = F.coalesce(F.try_element_at("clock", "slot"), F.lit(0))
    return hourly_histograms.withColumn(
        "slot", F.expr("explode(sequence(0, 167))")
    ).select(
        "police_district",
        "severity_level",
        (weekday + 1).cast("bigint").alias("day_of_week_us"),
        (F.col("slot") % 24).cast("bigint").alias("hour"),
        incidents.alias("incidents"),
        (incidents / F.col("in_week")).alias("weekly_share"),
        F.try_divide(incidents, F.lit(weekday_counts)[weekday]).alias("per_day"),
    )


def weekly_spikes(
    staged: DataFrame, baseline_weeks: int = 8, sigmas: int = 3, at_least: int = 3
) -> DataFrame:
    """Find weekly counts more than ``sigmas`` standard deviations above the trailing mean, per district and category.

    Weeks without incidents add nothing to the sums, so no zero-filling is needed. The inequality is squared
    and rearranged to use integer arithmetic, so a count exactly on the threshold never raises an alert.
    """
    group_keys = ("police_district", "crime_category")
    counts, first_day, _ = _count_dated_incidents(
        staged, week_start("incident_date").alias("week_start"), *group_keys
    )
    baseline_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    count = to_wide_integer(F.col("incidents"))
    weekly_counts = counts.filter(all_not_null(*group_keys)).withColumns(
        {
            "total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0)),
        }
    )
    total = F.col("total")
    scaled_deviation = count * baseline_weeks - total
    scaled_variance = F.col("squares") * baseline_weeks - total * total
    has_baseline = (
        F.datediff("week_start", date_literal(first_day)) >= 7 * baseline_weeks
    )
    is_spike = (
        (count >= at_least)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * sigmas**2)
    )
    return weekly_counts.filter(has_baseline & is_spike).select(
        "week_start",
        *group_keys,
        "incidents",
        (total.cast("double") / baseline_weeks).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_weeks).alias("baseline_sd"),
    )


def beat_trends(staged: DataFrame) -> DataFrame:
    """Compute the Mann-Kendall test and Theil-Sen slope for each beat's monthly counts.

    The series is sparse: months with incidents are stored and empty months are only counted, so an
    outlier date centuries away lengthens the series without making it expensive to compute.
    """
    counts, first_day, last_day = _count_dated_incidents(
        staged, "beat", month_number("incident_date").alias("month")
    )
    num_months = (
        (last_day.year - first_day.year) * 12 + last_day.month - first_day.month + 1
    )
    month_index = F.col("month") - month_number(date_literal(first_day))
    nonzero_months = F.sort_array(
        F.collect_list(
            F.struct(month_index.alias("at"), F.col("incidents").alias("level"))
        )
    )
    beats = (
        counts.filter("beat IS NOT NULL")
        .groupBy("beat")
        .agg(F.sum("incidents").alias("incidents"), nonzero_months.alias("busy"))
    )
    series = SparseSeries(F.col("busy"), num_months)
    s, z = F.col("s"), F.col("z")
    return (
        beats.withColumns({"s": series.kendall_score(), "slope": series.median_slope()})
        .withColumn(
            "z",
            F.when(s == 0, 0.0).otherwise(
                (s - F.signum(s)) / F.sqrt(series.kendall_variance())
            ),
        )
        .withColumn(
            "trend",
            F.when(z > SIGNIFICANT_Z, "RISING")
            .when(z < -SIGNIFICANT_Z, "FALLING")
            .otherwise("NONE"),
        )
        .drop("busy")
    )
