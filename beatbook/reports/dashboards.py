"""Dashboard extracts from the marts and the fact table, one per chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import (
    fraction_sort_key,
    safe_divide,
    share_of_partition,
    sum_if,
    sum_over_partition,
)
from beatbook.functions.keys import AREA, all_not_null
from beatbook.functions.offenses import SEVERITY_LEVELS

_TREND_MEASURES = ("total_incidents", "violent_incidents", "arrests")
_AREA_LEVELS = ("city", "district", "area", "ward")


def daily_trend(daily_mart: DataFrame) -> DataFrame:
    """Sum incidents, violent incidents and arrests per day, district and category."""
    grouped = daily_mart.filter("date IS NOT NULL").groupBy(
        "date", "police_district", "crime_category"
    )
    return grouped.agg(*(F.sum(measure).alias(measure) for measure in _TREND_MEASURES))


def district_ranking(yearly_mart: DataFrame) -> DataFrame:
    """Rank districts within each year by incident count and by arrest rate. Ties share a rank."""
    district_totals = (
        yearly_mart.filter(all_not_null("year", "police_district"))
        .groupBy("year", "police_district")
        .agg(
            F.sum("total_incidents").alias("total_incidents"),
            F.sum("arrests").alias("arrests"),
        )
    )
    year_window = Window.partitionBy("year")
    arrest_rate_window = year_window.orderBy(
        fraction_sort_key("arrests", "total_incidents").desc()
    )
    return district_totals.withColumns(
        {
            "arrest_rate": safe_divide("arrests", "total_incidents"),
            "share_of_year": share_of_partition("total_incidents", "year"),
            "incident_rank": F.rank()
            .over(year_window.orderBy(F.desc("total_incidents")))
            .cast("bigint"),
            "arrest_rate_rank": F.rank().over(arrest_rate_window).cast("bigint"),
        }
    )


def all_map_points(events: DataFrame) -> DataFrame:
    """Return the fact or staged rows that have coordinates, with their category and source-reported year."""
    map_columns = (
        "id",
        "incident_date",
        "location_description",
        "was_arrested",
        "is_domestic",
        "latitude",
        "longitude",
    )
    return events.filter(all_not_null("latitude", "longitude")).select(
        *map_columns, "incident_year", "crime_category"
    )


def map_points(events: DataFrame, year: int, category: str) -> DataFrame:
    """Return the map points for the given year and category."""
    predicate = (F.col("crime_category") == category) & (F.col("incident_year") == year)
    return (
        all_map_points(events).filter(predicate).drop("incident_year", "crime_category")
    )


def area_rollup(daily_mart: DataFrame) -> DataFrame:
    """Roll up totals from ward to city level, per year and overall, broken down by severity.

    The mart is pre-aggregated by year, so only that small result is expanded for the eight grouping sets.
    """
    severity = F.col("severity_level")
    severity_filters = {
        level.lower(): severity == level for level in SEVERITY_LEVELS
    } | {"unclassified": severity.isNull()}
    yearly_totals = daily_mart.groupBy("year", *AREA).agg(
        *(F.sum(measure).alias(measure) for measure in _TREND_MEASURES),
        *(
            sum_if(condition, "total_incidents").alias(name)
            for name, condition in severity_filters.items()
        ),
    )
    grouping_sets = [
        [*period, *AREA[:depth]]
        for period in (["year"], [])
        for depth in range(len(_AREA_LEVELS))
    ]
    depth = len(AREA) - sum(F.grouping(column) for column in AREA)
    totals = yearly_totals.groupingSets(grouping_sets, "year", *AREA).agg(
        F.lit(list(_AREA_LEVELS))[depth].alias("area_level"),
        F.when(F.grouping("year") == 0, "year").otherwise("all").alias("period"),
        *(
            F.sum(measure).alias(measure)
            for measure in (*_TREND_MEASURES, *severity_filters)
        ),
    )
    arrest_rate = safe_divide("arrests", "total_incidents").alias("arrest_rate")
    return totals.select(
        "area_level",
        "period",
        "year",
        *AREA,
        *_TREND_MEASURES,
        arrest_rate,
        *severity_filters,
    )


def top_categories(daily_mart: DataFrame, count: int = 3) -> DataFrame:
    """Return the top categories per area and quarter, with their location quotient (area share / city share)."""
    group_keys = ("year_quarter", *AREA)
    totals = (
        daily_mart.filter(all_not_null("date", "police_district", "crime_category"))
        .groupBy(*group_keys, "crime_category")
        .agg(F.sum("total_incidents").alias("incidents"))
    )
    city_totals = totals.groupBy("year_quarter", "crime_category").agg(
        F.sum("incidents").alias("in_city")
    )
    city_shares = city_totals.withColumn(
        "city_share", share_of_partition("in_city", "year_quarter")
    )
    position = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("incidents"), "crime_category")
    )
    ranked = totals.withColumns(
        {"position": position, "in_area": sum_over_partition("incidents", *group_keys)}
    )
    return (
        ranked.filter(F.col("position") <= count)
        .join(city_shares, ["year_quarter", "crime_category"])
        .selectExpr(
            *group_keys,
            "bigint(position) AS position",
            "crime_category",
            "incidents",
            "incidents / in_area AS area_share",
            "incidents / in_area / city_share AS location_quotient",
        )
    )
