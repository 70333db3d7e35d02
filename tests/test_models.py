"""Tests for the staging, dimension, fact and mart models against hand-computed expected results."""

import datetime as dt
import hashlib

import pytest

from beatbook.plans.dimensions import (
    crime_type_dimension,
    date_dimension,
    location_dimension,
)
from beatbook.plans.fact import fact_events
from beatbook.plans.marts import (
    daily_mart,
    compute_daily_mart,
    yearly_mart,
    compute_yearly_mart,
)
from beatbook.plans.staging import stage
from beatbook.schemas import SchemaMismatchError
from tests.support import make_incident, make_raw_df, make_staged_df, values


def compute_surrogate_key(natural_key: str) -> str:
    return hashlib.md5(natural_key.encode()).hexdigest().encode().hex()


def test_strict_staging_allows_missing_values_but_raises_on_invalid_values(spark):
    assert values(
        stage(make_raw_df(spark, make_incident(ward="", date=None)), strict=True),
        "id",
        "ward",
    ) == [("1", None)]
    with pytest.raises(Exception, match="cannot convert ward: N/A"):
        stage(make_raw_df(spark, make_incident(ward="N/A")), strict=True).collect()


def test_staging_validates_raw_schema(spark):
    raw_df = make_raw_df(spark, make_incident())
    with pytest.raises(
        SchemaMismatchError,
        match="beat should be string but is missing; ward should be string but is int",
    ):
        stage(raw_df.drop("beat").withColumn("ward", raw_df.ward.cast("int")))


def test_crime_type_key_treats_null_code_as_empty_and_requires_category(spark):
    rows = (
        make_incident(),
        make_incident(description="ALL TAKEN"),
        make_incident(fbi_code=None),
        make_incident(primary_type=None),
    )
    crime_types_df = crime_type_dimension(make_staged_df(spark, *rows))
    assert values(
        crime_types_df,
        "crime_category",
        "fbi_code",
        "crime_type_key",
        "crime_description",
        "total_incidents",
    ) == [
        (None, "06", None, "BICYCLE TAKEN", 1),
        ("THEFT", None, compute_surrogate_key("THEFT|"), "BICYCLE TAKEN", 1),
        ("THEFT", "06", compute_surrogate_key("THEFT|06"), "ALL TAKEN", 2),
    ]


def test_location_dimension_requires_all_key_columns_and_averages_coordinates_independently(
    spark,
):
    rows = (
        make_incident(),
        make_incident(district="7.0", latitude="38.75", longitude=None),
        make_incident(ward=None),
    )
    locations_df = location_dimension(make_staged_df(spark, *rows))
    columns = ("location_key", "avg_latitude", "avg_longitude", "total_incidents")
    assert values(locations_df, *columns) == [
        (compute_surrogate_key("7|12|3"), 38.5, -41.85, 2)
    ]


def test_date_dimension_is_contiguous_across_year_boundary(spark):
    dates_df = date_dimension(
        make_staged_df(
            spark, make_incident(date="2024-12-29"), make_incident(date="2025-01-01")
        )
    )
    assert values(
        dates_df,
        "date_key",
        "year_quarter",
        "iso_year",
        "iso_week",
        "day_of_week_us",
        "day_name",
    ) == [
        (20241229, "2024-Q4", 2024, 52, 1, "Sunday"),
        (20241230, "2024-Q4", 2024, 1, 2, "Monday"),
        (20241231, "2024-Q4", 2024, 1, 3, "Tuesday"),
        (20250101, "2025-Q1", 2025, 1, 4, "Wednesday"),
    ]
    for flag, day in {
        "is_weekend": 29,
        "is_month_end": 31,
        "is_month_start": 1,
    }.items():
        assert values(dates_df.filter(flag), "day_of_month") == [day]


def test_date_dimension_has_single_null_row_when_all_dates_are_null(spark):
    assert values(date_dimension(make_staged_df(spark, make_incident(date=None)))) == [
        (None,) * 14 + (False,) * 3
    ]


def test_incidents_with_null_join_keys_are_retained_with_null_attributes(spark):
    staged_df = make_staged_df(
        spark,
        make_incident(id="9", primary_type="ROBBERY", arrest="True"),
        make_incident(id="10", primary_type="ROBBERY", arrest=None, year="1999"),
        make_incident(id=None, primary_type="ROBBERY", fbi_code=None),
        make_incident(id="1", date=None, ward=None),
    )
    dates_df = date_dimension(staged_df)
    locations_df = location_dimension(staged_df)
    crime_types_df = crime_type_dimension(staged_df)
    fact_df = fact_events(staged_df, dates_df, locations_df, crime_types_df)
    assert values(fact_df, "crime_event_key", "id") == [
        (1, "10"),
        (2, "9"),
        (3, None),
        (4, "1"),
    ]

    daily_df = daily_mart(fact_df, dates_df, locations_df, crime_types_df)
    incident_date = dt.date(2024, 3, 9)
    measures = (
        "total_incidents",
        "violent_incidents",
        "property_incidents",
        "arrest_rate",
    )
    assert values(daily_df, "date", "police_district", "crime_category", *measures) == [
        (None, None, "THEFT", 1, 0, 1, 0.0),
        (incident_date, 7, None, 1, 0, 0, 0.0),
        (incident_date, 7, "ROBBERY", 2, 2, 2, 0.5),
    ]
    assert values(daily_df) == values(compute_daily_mart(staged_df))
    assert values(yearly_mart(fact_df, dates_df, locations_df)) == values(
        compute_yearly_mart(staged_df)
    )
    assert values(compute_yearly_mart(staged_df), "year", "total_incidents") == [
        (None, 1),
        (2024, 3),
    ]
