"""The daily and yearly marts.

Attributes come from the dimensions. An incident without a location key therefore has a null district, area
and ward, and one without a crime type key has a null category and is neither a violent nor a property crime.

Each mart can be built from the persisted fact and dimension tables, or directly from staged rows. The direct
path gives the same result as freshly built dimensions, using one aggregation and no joins.

Crime type keys collide if a ``|`` in the values produces the same ``category|code`` string. When colliding
types fall in the same daily mart group, the one with the shorter category supplies the attributes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import safe_divide, sum_if
from beatbook.functions.keys import (
    AREA,
    CRIME_TYPE,
    all_not_null,
    crime_type_key,
    date_key,
)
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import calendar_year, year_quarter

DAILY_KEY = ("date_key", *AREA, "crime_type_key")
YEARLY_KEY = ("year", *AREA)

_DATE_ATTRIBUTES = ("date_key", "date", "year", "month", "year_quarter")
_TYPE_ATTRIBUTES = ("crime_type_key", "crime_category", "severity_level")
_TYPE_FLAGS = ("is_violent_crime", "is_property_crime")
_CRIME_TYPE_GROUP_COLUMNS = ["crime_type_key", "category_length"]


def daily_mart(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, types: DataFrame
) -> DataFrame:
    """Aggregate incident, violent crime and arrest counts and rates by day, area and crime type."""
    valid_types = types.filter(all_not_null(*CRIME_TYPE)).withColumn(
        "category_length", F.length("crime_category")
    )
    enriched = (
        fact.groupBy("date_key", "location_key", "crime_type_key")
        .agg(*_measures(), _category_length())
        .join(dates.select(*_DATE_ATTRIBUTES), "date_key", "left")
        .join(locations.select("location_key", *AREA), "location_key", "left")
        .join(
            valid_types.select(*_TYPE_ATTRIBUTES, *_TYPE_FLAGS, "category_length"),
            _CRIME_TYPE_GROUP_COLUMNS,
            "left",
        )
    )
    return _select_daily_columns(enriched)


def yearly_mart(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate incident, arrest and domestic incident counts and rates by calendar year and area."""
    with_year = fact.join(dates.select("date_key", "year"), "date_key", "left")
    return _sum_by_year(
        with_year.join(locations.select("location_key", *AREA), "location_key", "left")
    )


def compute_daily_mart(
    staged: DataFrame, rules: OffenseRules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Compute the daily mart from batch or streaming staged rows, appending any ``extra_aggs`` as columns."""
    grouped = _to_daily_events(staged).groupBy(
        "date", *AREA, F.expr("crime_category || '|' || fbi_code AS type")
    )
    totals = grouped.agg(
        *_measures(),
        _category_length(),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    with_crime_type = totals.selectExpr(
        "*",
        "left(type, category_length) AS crime_category",
        "substr(type, category_length + 2) AS fbi_code",
    )
    return _select_daily_columns(
        with_crime_type.withColumns(_daily_attributes(rules)), *extra_aggs
    )


def compute_unaggregated_daily_mart(
    staged: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Project each staged row to the daily mart schema without aggregating.

    Reports that sum the mart get the same totals from these rows and avoid a shuffle at the mart's fine grain.
    """
    measures = {
        "total_incidents": F.col("incident_count"),
        "arrests": F.expr("if(was_arrested, incident_count, 0)"),
        "domestic_incidents": F.expr("if(is_domestic, incident_count, 0)"),
    }
    return _select_daily_columns(
        _to_daily_events(staged).withColumns(measures | _daily_attributes(rules))
    )


def compute_yearly_mart(staged: DataFrame) -> DataFrame:
    """Compute the yearly mart directly from staged rows."""
    return _sum_by_year(
        _to_events(staged).withColumn("year", calendar_year("incident_date"))
    )


def _nullify_partial_key(*columns: str) -> dict[str, Column]:
    """Set all natural key columns to null if any is null, matching the result of a dimension lookup."""
    return {column: F.when(all_not_null(*columns), F.col(column)) for column in columns}


def _to_events(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {**_nullify_partial_key(*AREA), "incident_count": F.lit(1)}
    )


def _to_daily_events(staged: DataFrame) -> DataFrame:
    return _to_events(staged).withColumns(
        {**_nullify_partial_key(*CRIME_TYPE), "date": F.col("incident_date")}
    )


def _daily_attributes(rules: OffenseRules) -> dict[str, Column]:
    """Return expressions that derive the date and crime type dimension attributes without a join."""
    category = F.col("crime_category")
    return {
        "date_key": date_key("date"),
        "year": calendar_year("date"),
        "month": F.month("date").cast("bigint"),
        "year_quarter": year_quarter("date"),
        "crime_type_key": crime_type_key(),
        "severity_level": F.when(category.isNotNull(), rules.severity(category)),
        "is_violent_crime": rules.is_violent(category),
        "is_property_crime": rules.is_against_property(category),
    }


def _category_length() -> Column:
    return F.min(F.length("crime_category")).alias("category_length")


def _measures() -> list[Column]:
    return [
        F.sum("incident_count").alias("total_incidents"),
        sum_if(F.col("was_arrested"), "incident_count").alias("arrests"),
        sum_if(F.col("is_domestic"), "incident_count").alias("domestic_incidents"),
    ]


def _select_daily_columns(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the daily mart columns. Each row has one crime type, so its flags apply to all of its incidents."""
    violent_count, property_count = (
        F.expr(f"if({flag}, total_incidents, 0)") for flag in _TYPE_FLAGS
    )
    return totals.withColumn("violent_incidents", violent_count).select(
        *_DATE_ATTRIBUTES,
        *AREA,
        *_TYPE_ATTRIBUTES,
        "total_incidents",
        "violent_incidents",
        property_count.alias("property_incidents"),
        "arrests",
        "domestic_incidents",
        safe_divide("violent_incidents", "total_incidents").alias(
            "violent_incident_rate"
        ),
        safe_divide("arrests", "total_incidents").alias("arrest_rate"),
        *extra_columns,
    )


def _sum_by_year(events: DataFrame) -> DataFrame:
    totals = events.groupBy(*YEARLY_KEY).agg(
        F.count("*").alias("total_event_rows"), *_measures()
    )
    return totals.withColumns(
        {
            "arrest_rate": safe_divide("arrests", "total_incidents"),
            "domestic_rate": safe_divide("domestic_incidents", "total_incidents"),
        }
    )
