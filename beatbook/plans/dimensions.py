"""The crime type, location and date dimensions, each derived from the staged rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.keys import (
    AREA,
    CRIME_TYPE,
    all_not_null,
    crime_type_key,
    date_key,
    location_key,
)
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import calendar_year, year_quarter

_INCIDENT_STAT_COLUMNS = ("total_incidents", "first_seen_date", "last_seen_date")
_CENTROID_COLUMNS = (
    "latitude_sum",
    "latitude_count",
    "longitude_sum",
    "longitude_count",
)


def _aggregate_incident_stats() -> list[Column]:
    return [
        F.count("*").alias("total_incidents"),
        F.min("incident_date").alias("first_seen_date"),
        F.max("incident_date").alias("last_seen_date"),
    ]


def _merge_incident_stats() -> list[Column]:
    return [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.sum, F.min, F.max), _INCIDENT_STAT_COLUMNS)
    ]


def crime_type_totals(staged: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate incident counts and date ranges by crime type, description and any ``extra_keys``.

    Grouping by description, instead of taking its minimum here, keeps the full scan a hash aggregate:
    ``min`` on a string column would force a sort aggregate.
    """
    return staged.groupBy(*CRIME_TYPE, "crime_description", *extra_keys).agg(
        *_aggregate_incident_stats()
    )


def classify_crime_types(
    totals: DataFrame, rules: OffenseRules, *extra_keys: str
) -> DataFrame:
    """Build the crime type dimension from ``crime_type_totals``, also grouping by any ``extra_keys``."""
    crime_types = totals.groupBy(*CRIME_TYPE, *extra_keys).agg(
        F.min("crime_description").alias("crime_description"), *_merge_incident_stats()
    )
    return crime_types.select(
        crime_type_key().alias("crime_type_key"),
        "crime_category",
        "crime_description",
        "fbi_code",
        *_INCIDENT_STAT_COLUMNS,
        rules.is_violent("crime_category").alias("is_violent_crime"),
        rules.is_against_property("crime_category").alias("is_property_crime"),
        rules.severity("crime_category").alias("severity_level"),
        *extra_keys,
    )


def crime_type_dimension(
    staged: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per category and FBI code (exact match), with classification flags and severity."""
    return classify_crime_types(crime_type_totals(staged), rules)


def merge_location_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge ``location_totals`` from multiple batches into one row per area."""
    return totals.groupBy(*AREA).agg(
        F.min("location_description").alias("location_description"),
        *(F.sum(column).alias(column) for column in _CENTROID_COLUMNS),
        *_merge_incident_stats(),
        *extra_aggs,
    )


def location_totals(staged: DataFrame) -> DataFrame:
    """Compute partial aggregates for the location dimension, excluding rows with a null district, area or ward."""
    by_description = (
        staged.filter(all_not_null(*AREA))
        .groupBy(*AREA, "location_description")
        .agg(
            F.sum("latitude").alias("latitude_sum"),
            F.count("latitude").alias("latitude_count"),
            F.sum("longitude").alias("longitude_sum"),
            F.count("longitude").alias("longitude_count"),
            *_aggregate_incident_stats(),
        )
    )
    return merge_location_totals(by_description)


def build_location_dimension(totals: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the location dimension from ``location_totals``."""
    return totals.select(
        location_key().alias("location_key"),
        *AREA,
        "location_description",
        F.try_divide("latitude_sum", "latitude_count").alias("avg_latitude"),
        F.try_divide("longitude_sum", "longitude_count").alias("avg_longitude"),
        *_INCIDENT_STAT_COLUMNS,
        *passthrough_columns,
    )


def location_dimension(staged: DataFrame) -> DataFrame:
    """Return one row per district, community area and ward, with the centroid of its incidents."""
    return build_location_dimension(location_totals(staged))


def build_date_spine(df: DataFrame, date_column: str = "incident_date") -> DataFrame:
    """Return one row per day from the minimum to the maximum date, or a single null row if there are no dates."""
    date_range = df.agg(
        F.sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return date_range.select(F.explode_outer("days").alias("date"))


def date_dimension(staged: DataFrame) -> DataFrame:
    """Build the date dimension over the incident date range, including days without incidents.

    ``iso_year`` is the plain calendar year, so 2024-12-30 is week 1 of 2024; published reports rely on
    this grouping. Days of the week are numbered from Sunday = 1.
    """
    date = F.col("date")
    attributes = {
        "date_key": date_key(date),
        "date": date,
        "year": calendar_year(date),
        "month": F.month(date).cast("bigint"),
        "day_of_month": F.dayofmonth(date).cast("bigint"),
        "month_name": F.date_format(date, "MMMM"),
        "month_name_short": F.monthname(date),
        "quarter": F.quarter(date).cast("bigint"),
        "year_quarter": year_quarter(date),
        "iso_year": calendar_year(date),
        "iso_week": F.weekofyear(date).cast("bigint"),
        "day_of_week_us": F.dayofweek(date).cast("bigint"),
        "day_name_short": F.dayname(date),
        "day_name": F.date_format(date, "EEEE"),
        "is_weekend": date.isNotNull() & (F.weekday(date) >= 5),
        "is_month_start": date.isNotNull() & (F.dayofmonth(date) == 1),
        "is_month_end": date.isNotNull() & (F.last_day(date) == date),
    }
    return build_date_spine(staged).select(
        *(expr.alias(name) for name, expr in attributes.items())
    )
