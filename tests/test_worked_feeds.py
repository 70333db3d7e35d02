"""Tests for neighbouring jurisdictions' feeds, schema drift and corrections against hand-computed results."""

import datetime as dt

from beatbook.changes import queries as changes
from beatbook.sources import queries as sources
from tests.support import make_incident, values

MARCH = dt.date(2024, 3, 1)


def test_harbor_staging_keeps_latest_amendment_and_parses_hour_24_as_next_midnight(
    on_tables,
):
    amended_fields = dict(
        from_date=" 02/29/2024",
        from_time="24:00:00",
        offense_text="(null)",
        arrest_made="y",
        lat=0.0,
        lon=0.0,
    )
    complaints = [
        dict(complaint_no=1, report_date="12/31/2023", precinct=9),
        dict(complaint_no=1, report_date="03/01/2024", **amended_fields),
        dict(
            complaint_no=2,
            from_date="02/30/2024",
            from_time="10:00:00",
            offense_text=" fraud ",
            lat=0.0,
            lon=1.0,
        ),
    ]
    assert values(
        on_tables(sources.stage_harbor_complaints, harbor_complaints=complaints)
    ) == [
        (
            1,
            MARCH,
            True,
            dt.date(2024, 2, 29),
            dt.datetime(2024, 3, 1),
            None,
            None,
            None,
            None,
        ),
        (2, None, None, None, None, "FRAUD", None, 0.0, 1.0),
    ]


def test_shire_staging_selects_latest_dated_outcome(on_tables):
    outcomes = [
        dict(outcome_month=month, outcome=outcome)
        for month, outcome in (
            ("2024-05", "fine"),
            ("2024-05", "caution"),
            ("2024-13", " arrest"),
        )
    ]
    reports = [
        dict(
            report_id=1,
            report_month="2024-03",
            category="drugs",
            location=dict(latitude="1", longitude=""),
            outcomes=outcomes,
        ),
        dict(
            report_id=2,
            report_month="2024-3",
            location=dict(latitude="1", longitude="2", street=" Mill "),
            outcomes=[],
        ),
    ]
    assert values(
        on_tables(sources.stage_shire_reports, shire_reports=reports).drop(
            "neighbourhood"
        )
    ) == [
        (1, MARCH, "DRUGS", None, None, None, 3, "caution", True),
        (2, None, None, "Mill", 1.0, 2.0, 0, None, None),
    ]


def test_schema_drift_compares_with_previous_header_in_same_folder(on_tables):
    headers = [
        ("a", "id,ward,beat"),
        ("b", "id"),
        ("a", '"open'),
        ("a", "zone,ward,id"),
    ]
    lines = [
        dict(
            file_path=f"{folder}/metro_crime_{day}.csv",
            delivered_at=dt.datetime(2025, 1, day),
            line_no=1,
            line=header,
        )
        for day, (folder, header) in enumerate(headers, 1)
    ]
    assert values(
        on_tables(sources.landed_schema_drift, landed_lines=lines).drop(
            "delivered_at", "missing"
        )
    ) == [
        ("a/metro_crime_1.csv", 3, None, None, None, None),
        ("a/metro_crime_4.csv", 3, "zone", "beat", 1, False),
        ("b/metro_crime_2.csv", 1, None, None, None, None),
    ]


def test_fields_are_counted_by_month_and_json_type(on_tables):
    payloads = [
        '{"date": "2024-03-01", "n": "1", "n": 1}',
        '{"date": "2024-03-02", "n": "1"}',
        '{"n": null}',
        "{}",
        "[1]",
    ]
    records = [
        {"record_id": record_id, "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]
    assert values(on_tables(sources.feed_field_profile, feed_records=records)) == [
        (None, "n", "null", 1, 0.5),
        (MARCH, "date", "string", 2, 1.0),
        (MARCH, "n", "number", 1, 0.5),
        (MARCH, "n", "string", 1, 0.5),
    ]


def test_correction_produces_field_changes_yearly_restatement_and_reclassification_flow(
    on_tables,
):
    correction = make_incident(
        updated_on="2024-03-20",
        primary_type="robbery",
        date="2023-03-09T21:30:00",
        iucr=None,
        ward="03",
    )
    tables = dict(
        incident_raw=[make_incident(beat=None)], incident_corrections=[correction]
    )
    assert dict(
        values(
            on_tables(changes.correction_field_changes, **tables), "column_name", "kind"
        )
    ) == {
        "beat": "filled",
        "iucr": "cleared",
        **dict.fromkeys(
            ("crime_category", "incident_date", "incident_timestamp"), "changed"
        ),
    }
    restated_df = on_tables(changes.yearly_mart_restatement, **tables)
    assert values(
        restated_df, "year", "incidents_before", "incidents_after", "change"
    ) == [
        (2023, 0, 1, "ADDED"),
        (2024, 1, 0, "REMOVED"),
    ]
    assert values(on_tables(changes.reclassification_flows, **tables)) == [
        ("THEFT", "ROBBERY", 1, 1, "up", 5.0, 1.0)
    ]


def test_late_arrival_triangle_counts_incident_in_its_first_load(on_tables):
    june = dt.datetime(2024, 6, 1)
    rows = [
        make_incident(),
        make_incident(loaded_at=june),
        make_incident(id="2", loaded_at=june),
    ]
    assert values(on_tables(changes.late_arrival_triangle, incident_raw=rows)) == [
        (MARCH, 1, 1, 1, 0.5, False),
        (MARCH, 3, 1, 2, 1.0, True),
    ]
