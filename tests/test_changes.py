"""Tests for corrections and incremental maintenance, covering rewrite scope and idempotency."""

import datetime as dt

from beatbook import catalog
from beatbook.changes.arrivals import assign_surrogate_keys
from beatbook.changes.corrections import merge_corrections, read_merged_incidents
from beatbook.changes.current import read_current, write_current_table
from beatbook.changes.history import build_version_history
from beatbook.changes.upkeep import merge_into_dim_location, refresh_daily_mart
from beatbook.changes.withdrawals import apply_withdrawal_notices
from beatbook.plans.marts import compute_daily_mart
from beatbook.plans.staging import read_staged
from beatbook.schemas import WITHDRAWAL_NOTICES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_incident,
    run_sql,
    make_staged_df,
    stopped_before_publishing,
    values,
)

LATER_TIMESTAMP = "2024-06-01T00:00:00.000"


def test_tie_breaking_uses_unselected_columns(spark, awkward_data):
    actual_df = read_current(spark, awkward_data, "x_coordinate", "y_coordinate")
    expected = run_sql(
        "SELECT id, x_coordinate, y_coordinate FROM {current_incidents}", awkward_data
    )
    assert_same_rows(actual_df.toArrow(), expected)


def test_merge_is_atomic_and_idempotent(spark, warehouse):
    current_table = write_current_table(
        warehouse,
        make_staged_df(
            spark, *(make_incident(id=incident_id) for incident_id in "123")
        ),
    )
    rows_before = values(current_table.read())
    corrections_df = make_staged_df(
        spark,
        make_incident(id="1", updated_on=LATER_TIMESTAMP, ward=None),
        make_incident(id="2", ward="9"),
        make_incident(id="4", date=None),
    )
    with stopped_before_publishing(catalog.CURRENT_INCIDENTS):
        merge_corrections(warehouse, corrections_df)
    assert values(current_table.read()) == rows_before

    merge_corrections(warehouse, corrections_df)
    merged_rows = values(read_merged_incidents(warehouse), "id", "ward", "action")
    assert merged_rows == [
        ("1", None, "UPDATED"),
        ("2", 3, "STALE"),
        ("3", 3, "UNTOUCHED"),
        ("4", 3, "INSERTED"),
    ]

    merged_version = current_table.version()
    merge_corrections(warehouse, corrections_df)
    assert current_table.version() == merged_version


def test_mart_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    rows = (
        make_incident(id="1", date="2024-01-05"),
        make_incident(id="2", date="2024-02-05"),
        make_incident(id="3", date=None),
    )
    current_table = write_current_table(warehouse, make_staged_df(spark, *rows))
    mart_table = warehouse[catalog.CURRENT_DAILY_MART]
    refresh_daily_mart(warehouse)
    february_partition = mart_table.version().partitions["2024-02"]

    corrections = (
        make_incident(id=incident_id, date="2024-05-05", updated_on=LATER_TIMESTAMP)
        for incident_id in "13"
    )
    merge_corrections(warehouse, make_staged_df(spark, *corrections))
    with stopped_before_publishing(catalog.CURRENT_DAILY_MART):
        refresh_daily_mart(warehouse)
    assert refresh_daily_mart(warehouse) == ["2024-01", "2024-05", "undated"]
    assert refresh_daily_mart(warehouse) == []

    assert sorted(mart_table.version().partitions) == ["2024-02", "2024-05"]
    assert mart_table.version().partitions["2024-02"] == february_partition
    assert values(mart_table.read()) == values(compute_daily_mart(current_table.read()))


def test_withdrawn_versions_stay_deleted_but_newer_versions_are_reinserted(
    spark, warehouse
):
    rows = [
        make_incident(id="tie", date="2024-01-05"),
        make_incident(id="blank", updated_on=None),
        make_incident(id="stays"),
    ]
    current_table = write_current_table(
        warehouse,
        make_staged_df(
            spark,
            *rows,
            make_incident(id="later", date=None, updated_on=LATER_TIMESTAMP)
        ),
    )
    refresh_daily_mart(warehouse)
    cutoff = dt.datetime(2024, 3, 15, 15, 40)
    withdrawals = [
        ("tie", cutoff),
        ("tie", cutoff),
        ("blank", cutoff),
        ("later", cutoff),
        ("stays ", cutoff),
        ("stays", None),
        (None, cutoff),
    ]
    notices_df = make_df(
        spark,
        [
            {"id": incident_id, "withdrawn_at": withdrawn_at}
            for incident_id, withdrawn_at in withdrawals
        ],
        WITHDRAWAL_NOTICES,
    )
    with stopped_before_publishing(catalog.CURRENT_INCIDENTS):
        apply_withdrawal_notices(warehouse, notices_df)
    apply_withdrawal_notices(warehouse, notices_df)
    assert refresh_daily_mart(warehouse) == ["2024-01", "2024-03"]
    assert values(
        warehouse[catalog.CURRENT_DAILY_MART].read(), "month", "total_incidents"
    ) == [(None, 1), (3, 1)]

    apply_withdrawal_notices(warehouse, notices_df)
    merge_corrections(warehouse, make_staged_df(spark, *rows))
    assert refresh_daily_mart(warehouse) == []
    merge_corrections(
        warehouse,
        make_staged_df(spark, make_incident(id="tie", updated_on=LATER_TIMESTAMP)),
    )
    assert values(current_table.read(), "id") == ["later", "stays", "tie"]


def test_surrogate_keys_are_stable_across_loads(spark, warehouse):
    assign_surrogate_keys(
        warehouse,
        make_staged_df(spark, make_incident(id="b"), make_incident(id="a", date=None)),
    )
    may_load = {"loaded_at": dt.datetime(2024, 5, 18), "date": "2020-01-01"}
    for _ in range(2):
        key_table = assign_surrogate_keys(
            warehouse,
            make_staged_df(
                spark,
                make_incident(id="a", **may_load),
                make_incident(id="c", **may_load),
            ),
        )
    assert values(key_table.read(), "incident_key", "id") == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]


def test_dim_location_merge_is_idempotent_per_batch(spark, warehouse):
    merge_into_dim_location(
        warehouse,
        make_staged_df(
            spark, make_incident(latitude="38"), make_incident(latitude=None)
        ),
        "first",
    )
    for _ in range(2):
        merge_into_dim_location(
            warehouse,
            make_staged_df(
                spark, make_incident(latitude="39"), make_incident(ward="4")
            ),
            "second",
        )
    locations_df = warehouse[catalog.DIM_LOCATION].read()
    assert values(locations_df, "ward", "avg_latitude", "total_incidents") == [
        (3, 38.5, 3),
        (4, 38.25, 1),
    ]


def test_version_history_is_unchanged_when_skewed_id_is_split_across_tasks(
    spark, awkward_data
):
    staged_df = read_staged(spark, awkward_data, "incident_raw", "incident_corrections")
    assert_matches_sql(
        build_version_history(staged_df, rows_per_task=4),
        "incident_versions",
        awkward_data,
    )
