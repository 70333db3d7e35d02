"""Survival analysis of the time from report to arrest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import sum_if
from beatbook.functions.periods import month_number
from beatbook.storage.scratch import materialize


def arrest_curves(timelines: DataFrame) -> DataFrame:
    """Estimate the cumulative share of reports with an arrest, by offense and elapsed ``months``.

    Recent reports are right-censored, so a simple proportion would be too low. In this Kaplan-Meier estimate
    a report is at risk (``waiting``) only until its arrest or the last month in which the feed has a report.
    """
    counts = materialize(
        timelines.filter("month_start IS NOT NULL")
        .groupBy(
            "offense_text",
            month_number("month_start").alias("start"),
            month_number("arrest_month").alias("end"),
        )
        .count()
    )
    last_month = counts.agg(F.max("start")).scalar()
    elapsed_months = (F.least("end", last_month) - F.col("start")).cast("bigint")
    duration_counts = (
        counts.withColumns(
            {"months": elapsed_months, "is_arrest": F.col("end") <= last_month}
        )
        .groupBy("offense_text", "months")
        .agg(
            F.sum("count").alias("waiting"),
            sum_if(F.col("is_arrest"), "count").alias("arrests"),
        )
    )
    offense_window = Window.partitionBy("offense_text")
    survival_probability = F.product(1 - F.col("arrests") / F.col("waiting")).over(
        offense_window.orderBy("months")
    )
    at_risk = duration_counts.withColumn(
        "waiting", F.sum("waiting").over(offense_window.orderBy(F.desc("months")))
    )
    return at_risk.withColumn("arrested_share", 1 - survival_probability)
