"""Tests for the tables written by the data quality gates. The invalid values are synthetic."""

from beatbook import catalog
from beatbook.quality.gates import check_conversions, quarantine
from tests.support import make_incident, make_raw_df, values


def test_cast_failures_are_stored_once_per_failing_column(spark, warehouse):
    check_conversions(
        warehouse,
        make_raw_df(
            spark,
            make_incident(id="1", ward=""),
            make_incident(id="2", ward=" ", date="soon"),
        ),
    )
    failures_df = warehouse[catalog.CAST_FAILURES].read()
    assert values(failures_df, "id", "column_name", "raw_value") == [
        ("2", "date", "soon"),
        ("2", "ward", " "),
    ]


def test_quarantine_preserves_raw_values_and_rerun_overwrites_both_tables(
    spark, warehouse
):
    quarantine(
        warehouse, make_raw_df(spark, make_incident(id="old"), make_incident(id=None))
    )
    rows = (
        make_incident(id="1", year=None),
        make_incident(id="2", date="soon", latitude="NaN"),
    )
    quarantined_df = quarantine(warehouse, make_raw_df(spark, *rows))
    assert values(warehouse[catalog.CLEAN_INCIDENTS].read(), "id") == ["1"]
    assert values(quarantined_df, "id", "raw.date", "reasons") == [
        ("2", "soon", "missing_time,half_point")
    ]
