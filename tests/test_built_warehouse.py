"""Tests against a built warehouse: mart totals, partition pruning, catalog descriptions and published extracts."""

import datetime as dt
import re

import pytest

from beatbook import catalog
from beatbook.cli import main
from beatbook.learning import queries as learning
from beatbook.plans.marts import compute_daily_mart
from beatbook.quality.data_tests import run_tests
from beatbook.quality.documentation import build_column_catalog
from beatbook.reports import queries as reports
from beatbook.reports.publishing import publish_extracts
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import TableName, Warehouse
from tests.support import (
    assert_matches_sql,
    make_incident,
    get_query_plan,
    stopped_before_publishing,
    values,
    write_inputs,
)

CUTOFF = dt.date(2024, 4, 1)
FIRST_MONTH = dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    rows = [
        make_incident(id="1", primary_type="A|B", fbi_code="C"),
        make_incident(id="2", primary_type="A", fbi_code="B|C"),
        make_incident(
            id="3", primary_type="A|B", fbi_code="C", date="2023-05-01", year="2023"
        ),
        make_incident(id="4", date="2024-04-02", latitude=None),
    ]
    boundary = [
        {"x": 510_000 + dx, "y": 1_210_000 + dy}
        for dx, dy in ((-9, -9), (9, -9), (9, 9), (-9, 9))
    ]
    areas = [{"community_area": "12", "residents": 1000, "boundary": boundary}]
    shire_rows = [{"report_id": 1, "report_month": "2024-01"}]
    return write_inputs(
        tmp_path_factory.mktemp("data"),
        incident_raw=rows,
        community_areas=areas,
        shire_reports=shire_rows,
    )


@pytest.fixture(scope="module")
def built(spark, data, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("warehouse"))
    for command in (
        ["adopt", "--rows", f"{data}/incident_raw.parquet"],
        ["build"],
        ["consolidate"],
        ["harmonise", "--data", data],
        ["import-areas", "--areas", f"{data}/community_areas.parquet"],
        ["publish", "--run-date", "2024-04-18"],
    ):
        assert main([*command, "--warehouse", root]) == 0
    return Warehouse(spark, root)


def read_dashboard_extract(warehouse: Warehouse, name: str):
    return warehouse[TableName("DASHBOARD", name)].read()


def test_crime_types_with_colliding_keys_count_once_in_both_daily_mart_paths(built):
    mart_df = built[catalog.DAILY_MART].read()
    assert values(mart_df, "crime_category", "total_incidents") == [
        ("A", 2),
        ("A|B", 1),
        ("THEFT", 1),
    ]
    assert values(mart_df) == values(
        compute_daily_mart(built[catalog.STAGED_INCIDENTS].read())
    )


@pytest.mark.parametrize(
    ("view", "condition", "rows"),
    [
        ("fct_crime_events", "incident_year = 2023", 1),
        ("mart_crime_daily_by_area", "year = 2024", 2),
        ("stg_all_sources", "source = 'metro' AND year = 2024", 3),
        ("current_incidents", "part = '2024-03'", 2),
        ("incident_map", "incident_year = 2024", 2),
    ],
)
def test_sql_filters_prune_partitions(spark, built, view, condition, rows):
    built.create_views()
    filtered_df = spark.sql(f"SELECT * FROM {view} WHERE {condition}")
    assert "DataFilters: []" in get_query_plan(
        filtered_df
    ) and "PartitionFilters: []" not in get_query_plan(filtered_df)
    assert filtered_df.count() == rows


def test_data_tests_scan_fact_table_once(built):
    assert (
        len(
            re.findall("FileScan.*/fct_crime_events/", get_query_plan(run_tests(built)))
        )
        == 1
    )


def test_catalog_describes_every_table_and_tested_column(spark, built):
    columns_df = build_column_catalog(built)
    assert columns_df.count() == 21 + 10 + 10 + 17 + 15 + 18 + 10
    assert columns_df.filter(
        "table_description IS NULL OR tests != '' AND column_description IS NULL"
    ).isEmpty()
    assert values(
        columns_df.filter("column_name = 'date_key'").drop(
            "table_description", "column_description"
        )
    ) == [
        ("CORE", "dim_date", "date_key", 1, "bigint", "not_null,unique", None, 338),
        (
            "MART",
            "fct_crime_events",
            "date_key",
            5,
            "bigint",
            "not_null,relationships",
            "dim_date",
            4,
        ),
        (
            "MART",
            "mart_crime_daily_by_area",
            "date_key",
            1,
            "bigint",
            "not_null,relationships",
            "dim_date",
            3,
        ),
    ]
    fact_table = Table(spark, built[catalog.FACT_EVENTS].path)
    assert (
        fact_table.version().description
        and "source" in fact_table.read().schema["incident_year"].metadata["comment"]
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("daily_trend", "daily_trend"),
        ("area_ranking", "district_ranking"),
        ("area_risk_index", "area_risk"),
        ("area_from_boundary", "boundary_areas"),
        ("city_monthly_comparison", "city_months"),
    ],
)
def test_extracts_match_reference_sql(built, data, name, statement):
    assert_matches_sql(read_dashboard_extract(built, name), statement, data)


def test_published_forecasts_and_map_points_match_queries_over_inputs(
    spark, built, data
):
    forecast_df = learning.forecast_weekly_incidents(spark, data, CUTOFF)
    hot_cells_df = learning.predict_hot_cells(spark, data, FIRST_MONTH)
    assert values(read_dashboard_extract(built, "forecast_weekly_incidents")) == values(
        forecast_df
    )
    assert values(read_dashboard_extract(built, "predict_hot_cells")) == values(
        hot_cells_df
    )
    points_df = reports.incident_map(spark, data, 2023, "A|B")
    assert values(
        read_dashboard_extract(built, "incident_map").filter("incident_year = 2023"),
        *points_df.columns,
    ) == values(points_df)


def test_republish_leaves_source_tables_unchanged_and_interrupted_extract_readable(
    built,
):
    versions_before = {
        name: built[name].version()
        for name in built.table_names()
        if name.layer != "DASHBOARD"
    }
    with stopped_before_publishing(TableName("DASHBOARD", "incident_map")):
        publish_extracts(built, CUTOFF, FIRST_MONTH, "incident_map")
    assert read_dashboard_extract(built, "incident_map").count() == 3
    assert values(publish_extracts(built, CUTOFF, FIRST_MONTH)) == [
        ("area_from_boundary", 4, 4),
        ("area_ranking", 2, 4),
        ("area_risk_index", 2, 4),
        ("city_monthly_comparison", 5, 5),
        ("daily_trend", 3, 4),
        ("forecast_weekly_incidents", 12, 1),
        ("incident_map", 3, 3),
        ("predict_hot_cells", 1, 1),
    ]
    assert {name: built[name].version() for name in versions_before} == versions_before
