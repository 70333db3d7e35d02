"""Normalised metrics for comparing areas, districts and cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import (
    fraction_sort_key,
    share_of_partition,
    sum_over_partition,
)
from beatbook.functions.keys import all_not_null
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import calendar_year, month_start
from beatbook.storage.scratch import materialize

# Harm weight per incident for each severity level, from LOW to CRITICAL.
HARM_WEIGHTS = (1, 2, 4, 8)


def area_risk(
    current: DataFrame, areas: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Rank community areas within each year by severity-weighted incidents per thousand residents."""
    harm_weight = F.lit(list(HARM_WEIGHTS))[rules.severity_rank("crime_category")]
    area_key = F.col("community_area").cast("string").alias("community_area")
    totals = materialize(
        current.filter("incident_date IS NOT NULL")
        .groupBy(calendar_year("incident_date").alias("year"), area_key)
        .agg(F.count("*").alias("incidents"), F.sum(harm_weight).alias("harm"))
    )
    years = totals.agg(F.collect_set("year")).scalar()
    has_residents = F.col("residents") > 0
    risk_window = Window.partitionBy("year").orderBy(
        F.when(has_residents, fraction_sort_key("harm", "residents")).desc()
    )
    return (
        areas.select("community_area", "area_name", "residents", years.alias("years"))
        .withColumn("year", F.explode("years"))
        .drop("years")
        .join(totals, ["year", "community_area"], "left")
        .fillna(0, ["incidents", "harm"])
        .withColumn(
            "harm_per_1000",
            F.when(has_residents, 1000 * F.col("harm") / F.col("residents")),
        )
        .withColumn(
            "risk_rank",
            F.when(has_residents, F.rank().over(risk_window).cast("bigint")),
        )
    )


def case_mix_arrests(current: DataFrame) -> DataFrame:
    """Compare each district's observed arrests with those expected from citywide rates for its case mix."""
    stratum = ("year", "crime_category", "is_domestic")
    district_strata = (
        current.filter(
            all_not_null(
                "incident_date", "police_district", "crime_category", "was_arrested"
            )
        )
        .withColumns(
            {
                "year": calendar_year("incident_date"),
                "is_domestic": F.col("is_domestic").eqNullSafe(True),
            }
        )
        .groupBy(*stratum, "police_district")
        .agg(
            F.count("*").alias("incidents"), F.count_if("was_arrested").alias("arrests")
        )
        .withColumn(
            "chance",
            sum_over_partition("arrests", *stratum)
            / sum_over_partition("incidents", *stratum),
        )
    )
    incidents = F.sum("incidents")
    arrests = F.sum("arrests")
    expected_arrests = F.expr("sum(incidents * chance)")
    return district_strata.groupBy("year", "police_district").agg(
        incidents.alias("incidents"),
        arrests.alias("arrests"),
        (arrests / incidents).alias("arrest_rate"),
        expected_arrests.alias("expected_arrests"),
        F.expr("sqrt(sum(incidents * chance * (1 - chance)))").alias("expected_sd"),
        F.try_divide(arrests, expected_arrests).alias("arrest_ratio"),
    )


def city_months(all_sources: DataFrame) -> DataFrame:
    """Compute each category's share, arrest rate and volume relative to its monthly mean, per source and month."""
    monthly_stats = (
        all_sources.filter("incident_date IS NOT NULL")
        .groupBy(
            "source",
            month_start("incident_date").alias("month_start"),
            "crime_category",
        )
        .agg(
            F.count("*").alias("incidents"),
            F.avg(F.col("was_arrested").cast("int")).alias("arrest_rate"),
        )
    )
    active_months = F.size(
        F.collect_set("month_start").over(Window.partitionBy("source"))
    )
    monthly_mean = sum_over_partition("incidents", "source", "crime_category") / F.col(
        "active_months"
    )
    return monthly_stats.withColumn("active_months", active_months).select(
        "source",
        "month_start",
        "crime_category",
        "incidents",
        share_of_partition("incidents", "source", "month_start").alias(
            "share_of_month"
        ),
        "arrest_rate",
        (F.col("incidents") / monthly_mean).alias("level_index"),
    )
