"""Feed coverage checks: daily volume anomalies and offense descriptions with no category mapping."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.conversions import canonical
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import date_literal
from beatbook.operators.combining import union_all
from beatbook.storage.scratch import materialize

# The median of a squared standard normal variable.
_CHI_SQUARED_MEDIAN = 0.4549


def volume_anomalies(
    all_sources: DataFrame,
    weeks: int = 4,
    sigmas: int = 4,
    until: dt.date | None = None,
) -> DataFrame:
    """Flag daily volumes as MISSING, THIN or SURGE for each source with day-level date precision.

    The baseline, ``usual``, is the rolling median for the same weekday over up to ``weeks`` non-empty days on either
    side, making it robust to outages and spikes. A day is flagged if it deviates from the baseline by more than
    ``sigmas`` times the source's estimated standard deviation, floored at that of a Poisson count. A day with no
    incidents uses the forward-filled baseline and is flagged if a zero count is comparably unlikely.

    Gaps are checked from a source's first non-anomalous day through ``until``, which defaults to the last
    non-anomalous day across all sources. This catches feeds that have stopped, without letting a single incident
    with a mistyped year extend the date range.
    """
    dated = all_sources.filter("date_precision = 'day' AND incident_date IS NOT NULL")
    counts = dated.groupBy("source", F.col("incident_date").alias("date")).agg(
        F.count("*").alias("incidents")
    )
    weekday_window = Window.partitionBy("source", F.weekday("date")).orderBy("date")
    window_counts = F.sort_array(
        F.collect_list("incidents").over(weekday_window.rowsBetween(-weeks, weeks))
    )
    chi_squared = F.expr("(incidents - usual) * (incidents - usual) / usual")
    # From here on the grain is one row per source and calendar day.
    daily_stats = materialize(
        counts.withColumns(
            {"around": window_counts, "next": F.lead("date").over(weekday_window)}
        )
        .withColumn(
            "usual",
            F.expr(
                "(around[(size(around) - 1) div 2] + around[size(around) div 2]) / 2"
            ),
        )
        .withColumn(
            "typical",
            F.median(chi_squared).over(Window.partitionBy("source"))
            / _CHI_SQUARED_MEDIAN,
        )
        .withColumn("limit", sigmas**2 * F.greatest("typical", F.lit(1.0)))
        .withColumn("is_odd", chi_squared > F.col("limit"))
    )
    normal_days = daily_stats.filter("NOT is_odd")
    end_date = date_literal(until) if until else normal_days.agg(F.max("date")).scalar()
    missing_days = (
        daily_stats.filter("2 * usual > limit")
        .withColumn("last", F.least(F.date_sub("next", 1), end_date))
        .filter("date + 7 <= last")
        .selectExpr(
            "source",
            "explode(sequence(date + 7, last, INTERVAL 7 DAYS)) AS date",
            "0L AS incidents",
            "usual",
        )
        .join(normal_days.groupBy("source").agg(F.min("date").alias("start")), "source")
        .filter("date > start")
        .drop("start")
    )
    finding = "CASE WHEN incidents = 0 THEN 'MISSING' WHEN incidents < usual THEN 'THIN' ELSE 'SURGE' END AS finding"
    return (
        daily_stats.filter("is_odd")
        .select(missing_days.columns)
        .union(missing_days)
        .selectExpr("*", finding)
    )


def crosswalk_coverage(
    staged_by_source: Mapping[str, DataFrame], crosswalk: DataFrame
) -> DataFrame:
    """Return the mapping status of each ``source`` and ``offense_text`` pair in the feeds or the crosswalk.

    UNMAPPED incidents have no category, CONFLICTING ones get the lexicographically smallest of several,
    and an UNUSED crosswalk entry matches no incidents.
    """
    key_columns = ("source", "offense_text")
    incidents = union_all(
        df.withColumn("source", F.lit(source))
        for source, df in staged_by_source.items()
    )
    mappings = crosswalk.select(
        F.col("source_name").alias("source"),
        canonical("offense_text").alias("offense_text"),
        "crime_category",
    )
    status = """CASE WHEN incidents = 0 THEN 'UNUSED' WHEN categories = 0 THEN 'UNMAPPED'
        WHEN categories > 1 THEN 'CONFLICTING' ELSE 'MAPPED' END"""
    return (
        union_all([incidents.groupBy(*key_columns).count(), mappings])
        .filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("incidents"),
            F.count_distinct("crime_category").alias("categories"),
            F.min("crime_category").alias("crime_category"),
        )
        .withColumn("status", F.expr(status))
    )
