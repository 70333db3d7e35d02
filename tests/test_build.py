"""Tests for warehouse builds, audit logging, snapshots, data tests and refreshes, including failure recovery."""

import datetime as dt
import json
from dataclasses import replace
from unittest import mock

import pytest

from beatbook import catalog
from beatbook.functions.offenses import DEFAULT_RULES
from beatbook.plans.audit import AuditLog
from beatbook.plans.build import MODELS, BuildFailed, build, select_models
from beatbook.plans.dimensions import crime_type_dimension
from beatbook.plans.refresh import refresh_month
from beatbook.plans.snapshots import take_snapshot
from beatbook.quality.data_tests import (
    NOT_NULL,
    UNIQUE,
    accepted_values,
    relationships,
    run_tests,
    store_failures,
)
from beatbook.quality.diagnostics import reconcile_layers
from beatbook.schemas import FEED_RECORDS
from beatbook.sources.feed import land_history
from beatbook.storage.warehouse import TableName
from tests.support import (
    make_df,
    make_incident,
    make_raw_df,
    make_staged_df,
    stopped_before_publishing,
    values,
)

DIMENSIONS = ["dim_crime_type", "dim_location", "dim_date"]
MARTS = ["fct_crime_events", "mart_crime_daily_by_area", "mart_crime_area_snapshot"]


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 12, 18, hour)


def get_table_versions(warehouse) -> dict[str, int]:
    return {
        table.name: warehouse[table].version().number
        for table in warehouse.table_names()
    }


@pytest.mark.parametrize(
    ("selection", "tables"),
    [
        (None, ["stg_incidents", *DIMENSIONS, *MARTS]),
        ("dim_date", ["dim_date"]),
        ("+fct_crime_events", ["stg_incidents", *DIMENSIONS, "fct_crime_events"]),
        ("dim_location+", ["dim_location", *MARTS]),
        ("layer:mart", MARTS),
    ],
)
def test_model_selection(warehouse, selection, tables):
    assert [model.table.name for model in select_models(warehouse, selection)] == tables


def test_unknown_selection_raises(warehouse):
    with pytest.raises(ValueError, match="selects no table"):
        build(warehouse, "dim_weather")


def test_failed_model_skips_downstream_models_and_build_resumes_from_failure(
    spark, warehouse
):
    def fail(staged_df):
        raise RuntimeError("no calendar today")

    warehouse[catalog.RAW_INCIDENTS].replace(make_raw_df(spark, make_incident()))
    patched_models = [
        replace(model, compute=fail) if model.table == catalog.DIM_DATE else model
        for model in MODELS
    ]
    with pytest.raises(BuildFailed) as exc_info:
        build(warehouse, models=patched_models)
    assert exc_info.value.tables == ["dim_date", *MARTS]

    build(warehouse, run_id=exc_info.value.run_id)
    assert {warehouse[model.table].version().number for model in MODELS} == {1}
    assert values(AuditLog(warehouse).read(), "model_name", "status") == [
        ("mart_crime_daily_by_area", "SUCCESS")
    ]

    warehouse[catalog.RAW_INCIDENTS].append(
        make_raw_df(spark, make_incident(date="2023-01-01"))
    )
    build(warehouse, "stg_incidents")
    assert values(reconcile_layers(warehouse), "year", "balanced") == [
        (2023, False),
        (2024, True),
    ]


@pytest.mark.parametrize(
    ("sweep", "crashed_run"), [(True, (at(4), "SUCCESS")), (False, (None, "STARTED"))]
)
def test_successful_run_closes_earlier_crashed_runs_of_same_model(
    warehouse, sweep, crashed_run
):
    audit_log = AuditLog(warehouse)
    for hour, model in ((1, "mart"), (2, "other")):
        with pytest.raises(TimeoutError), audit_log.run(model, at(hour)):
            raise TimeoutError
    with audit_log.run("mart", at(3), at(4), sweep):
        assert values(audit_log.read(), "status") == ["STARTED"] * 3
    assert values(audit_log.read()) == [
        ("mart", at(1), *crashed_run),
        ("mart", at(3), at(4), "SUCCESS"),
        ("other", at(2), None, "STARTED"),
    ]


def test_snapshots_version_only_tracked_columns_and_are_idempotent(spark, warehouse):
    def make_crime_types_df(*categories, rules=DEFAULT_RULES):
        return crime_type_dimension(
            make_staged_df(
                spark, *(make_incident(primary_type=name) for name in categories)
            ),
            rules,
        )

    take_snapshot(
        warehouse, make_crime_types_df("ARSON", "THEFT", "VANISHING", None), at(1)
    )
    updated_df = make_crime_types_df(
        "ARSON",
        "ARSON",
        "THEFT",
        "NEW",
        None,
        rules=DEFAULT_RULES.extended(high=("THEFT",)),
    )
    with stopped_before_publishing(catalog.CRIME_TYPE_SNAPSHOT):
        take_snapshot(warehouse, updated_df, at(3))
    for _ in range(2):
        take_snapshot(warehouse, updated_df, at(3))
    with pytest.raises(ValueError, match="already has a run after"):
        take_snapshot(warehouse, updated_df, at(2))

    history_df = warehouse[catalog.CRIME_TYPE_SNAPSHOT].read()
    assert values(
        history_df,
        "crime_category",
        "valid_from",
        "valid_to",
        "severity_level",
        "total_incidents",
    ) == [
        (None, at(1), None, "LOW", 1),
        (None, at(3), None, "LOW", 1),
        ("ARSON", at(1), None, "HIGH", 1),
        ("NEW", at(3), None, "LOW", 1),
        ("THEFT", at(1), at(3), "LOW", 1),
        ("THEFT", at(3), None, "HIGH", 1),
        ("VANISHING", at(1), None, "LOW", 1),
    ]


def test_data_tests_report_failing_rows_and_only_not_null_flags_nulls(spark, warehouse):
    child = TableName("MART", "child")
    parent = TableName("CORE", "parent")
    for table, codes in {
        child: ["a", "b", "b", "b", "c", None, None],
        parent: ["a", None],
    }.items():
        warehouse[table].replace(
            make_df(spark, [{"code": code} for code in codes], "code string")
        )
    suite = {
        child: {
            "code": [NOT_NULL, UNIQUE, accepted_values("a"), relationships(parent)]
        },
        parent: {"code": [UNIQUE]},
    }
    assert values(run_tests(warehouse, suite=suite).drop("column_name")) == [
        ("child", "accepted_values", 2, False),
        ("child", "not_null", 2, False),
        ("child", "relationships", 4, False),
        ("child", "unique", 1, False),
        ("parent", "unique", 0, True),
    ]
    failing_rows = values(
        store_failures(warehouse, suite=suite).read(), "test_name", "offender"
    )
    assert len(failing_rows) == 9
    assert {("not_null", '{"code":null}'), ("unique", '{"code":"b","count":3}')} < set(
        failing_rows
    )


def test_build_interrupted_after_publishing_mart_closes_audit_row_on_resume(
    spark, warehouse
):
    warehouse[catalog.RAW_INCIDENTS].replace(make_raw_df(spark, make_incident()))
    with mock.patch.object(AuditLog, "finish", side_effect=OSError), pytest.raises(
        BuildFailed
    ):
        build(warehouse, run_id="first")
    assert values(AuditLog(warehouse).read(), "status") == ["STARTED"]
    build(warehouse, run_id="first")
    assert values(AuditLog(warehouse).read(), "status") == ["SUCCESS"]

    with pytest.raises(TimeoutError), AuditLog(warehouse).run(catalog.DAILY_MART.name):
        raise TimeoutError
    build(warehouse, run_id="first")
    assert values(AuditLog(warehouse).read(), "status") == ["STARTED", "SUCCESS"]


def test_refresh_after_backfill_does_not_double_count_month(spark, landing, warehouse):
    feed_df = make_df(
        spark, [{"record_id": 1, "payload": '{"date": "2025-11-05"}'}], FEED_RECORDS
    )
    for job in (land_history, refresh_month):
        job(feed_df, landing, warehouse, dt.date(2025, 12, 18))
    assert values(warehouse[catalog.DAILY_MART].read(), "total_incidents") == [1]


def test_monthly_refresh_resumes_from_failed_step(spark, landing, warehouse):
    payload = json.dumps(make_incident(date="2025-11-05", loaded_at=None))
    feed_df = make_df(spark, [{"record_id": 1, "payload": payload}], FEED_RECORDS)
    with stopped_before_publishing(catalog.CRIME_TYPE_SNAPSHOT):
        refresh_month(feed_df, landing, warehouse, dt.date(2025, 12, 18))
    committed_versions = get_table_versions(warehouse)
    for _ in range(2):
        report_df = refresh_month(feed_df, landing, warehouse, dt.date(2025, 12, 18))
    assert get_table_versions(warehouse) == committed_versions | {
        "crime_type_snapshot": 1,
        "data_test_report": 1,
    }
    assert values(report_df, "passed") == [True] * 30
    assert values(
        warehouse[catalog.DAILY_MART].read(), "date_key", "total_incidents"
    ) == [(20251105, 1)]
