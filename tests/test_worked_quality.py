"""Tests for the data quality checks on small, deliberately flawed inputs against hand-computed results."""

import datetime as dt

import pytest

from beatbook.quality import queries
from beatbook.quality.coverage import volume_anomalies
from tests.support import make_df, make_incident, values

APRIL = dt.datetime(2024, 4, 18, 6)
MAY = dt.datetime(2024, 5, 18, 6)
NEW_YEAR = dt.date(2024, 1, 1)


def collect_volume_anomalies(spark, **daily_counts: dict[int, int]) -> list[tuple]:
    rows = [
        dict(source=source, day=day, count=count)
        for source in daily_counts
        for day, count in daily_counts[source].items()
    ]
    incidents_df = make_df(spark, rows, "source string, day int, count int").selectExpr(
        "source",
        f"DATE '{NEW_YEAR}' + day AS incident_date",
        "explode(array_repeat('day', count)) AS date_precision",
    )
    return values(
        volume_anomalies(incidents_df).selectExpr(
            "source", f"datediff(date, '{NEW_YEAR}') AS day", "finding"
        )
    )


@pytest.mark.parametrize(
    ("usual", "changed", "expected"),
    [
        (1000, {100: 0}, {100: "MISSING"}),
        (
            100,
            dict.fromkeys(range(60, 130), 0),
            dict.fromkeys(range(60, 130), "MISSING"),
        ),
        (100, {50: 140, 51: 141, 52: 60, 53: 59}, {51: "SURGE", 53: "THIN"}),
        (100, {-9000: 1, 9000: 1}, {-9000: "THIN", 9000: "THIN"}),
    ],
)
def test_volume_check_flags_only_anomalous_days_in_stable_feed(
    spark, usual, changed, expected
):
    assert collect_volume_anomalies(
        spark, metro=dict.fromkeys(range(200), usual) | changed
    ) == [("metro", *anomaly) for anomaly in expected.items()]


def test_volume_check_flags_stopped_feed_but_not_high_variance_feed(spark):
    high_variance_counts = {day: 1000 + 150 * (day * 3 % 5 - 2) for day in range(100)}
    assert collect_volume_anomalies(
        spark, metro=high_variance_counts, harbor=dict.fromkeys(range(90), 50)
    ) == [("harbor", day, "MISSING") for day in range(90, 100)]


def test_not_null_check_reports_cause_of_each_failure(on_tables):
    failures_df = on_tables(
        queries.dq_not_null_rows,
        incident_raw=[
            make_incident(id="", date="02/30", primary_type=None),
            make_incident(id=" "),
        ],
    )
    assert values(failures_df, "column_name", "cause", "raw_value") == [
        ("crime_category", "missing", None),
        ("id", "empty", ""),
        ("incident_timestamp", "unconvertible", "02/30"),
    ]


def test_cast_failures_include_whitespace_but_not_empty_strings(on_rows):
    rows = [
        make_incident(ward=ward)
        for ward in ("N/A", "N/A", " ", "", None, "1e2147483647")
    ]
    assert values(on_rows(queries.stage_cast_failures, rows)) == [
        (APRIL, "ward", 4, 3, " ")
    ]


def test_duplicate_ids_are_classified_as_repeat_revised_or_conflict(on_tables):
    overrides_by_id = {
        "1": dict(ward="03", loaded_at=MAY),
        "2": dict(updated_on="2024-04-01"),
        "3": dict(ward="4"),
    }
    rows = [
        make_incident(id=key, **fields)
        for key, overrides in overrides_by_id.items()
        for fields in ({}, overrides)
    ]
    assert values(
        on_tables(
            queries.dq_duplicate_ids, incident_raw=[*rows, make_incident(id="01")]
        )
    ) == [
        ("1", 2, 1, 2, APRIL, MAY, "repeat"),
        ("2", 2, 2, 1, APRIL, APRIL, "revised"),
        ("3", 2, 2, 1, APRIL, APRIL, "conflict"),
    ]


def test_category_is_suspect_when_edit_distance_is_within_quarter_of_length(on_rows):
    rows = [
        make_incident(primary_type=name)
        for name in ("theft", "THEFT ", "BURGLA", "BURGL")
    ]
    assert values(
        on_rows(queries.dq_unlisted_categories, rows),
        "crime_category",
        "nearest_accepted",
        "distance",
        "suspect",
    ) == [
        ("BURGL", "BURGLARY", 3, False),
        ("BURGLA", "BURGLARY", 2, True),
        ("THEFT ", "THEFT", 0, True),
    ]


def test_orphan_key_check_ignores_partially_null_keys(on_rows):
    corrections = [make_incident(date="2024-03-10", ward="04")] * 2 + [
        make_incident(fbi_code="6", ward=None, district="9")
    ]
    assert values(
        on_rows(
            queries.dq_orphan_keys, [make_incident()], incident_corrections=corrections
        ).drop("first_loaded_at")
    ) == [
        ("crime_type", "THEFT|6", 1, 1),
        ("date", "2024-03-10", 2, 1),
        ("location", "7|12|4", 2, 1),
    ]


def test_row_is_counted_once_per_null_key(on_rows):
    rows = [
        make_incident(),
        make_incident(ward=None, district="?", fbi_code=""),
        make_incident(date=None),
    ]
    assert values(on_rows(queries.dq_null_key_causes, rows)) == [
        (None, "date_key", "incident_date", 1, 1.0),
        (dt.date(2024, 3, 1), "crime_type_key", "fbi_code", 1, 0.5),
        (dt.date(2024, 3, 1), "location_key", "police_district,ward", 1, 0.5),
    ]


def test_column_profile_uses_raw_strings_per_load(on_rows):
    rows = [
        *(make_incident(ward=ward) for ward in ("7", "07", "", None)),
        make_incident(ward=None, loaded_at=MAY),
    ]
    assert values(
        on_rows(queries.dq_column_profile, rows)
        .filter("column_name = 'ward'")
        .drop("column_name")
    ) == [
        (APRIL, 4, 1, 1, 2, 2, "07", 1, 0.5, None),
        (MAY, 1, 1, 0, 0, None, None, None, 1.0, 0.5),
    ]


def test_offense_text_is_classified_as_mapped_unmapped_conflicting_or_unused(on_tables):
    crosswalk = [
        dict(source_name="shire", offense_text=text, crime_category=category)
        for text, category in zip("abbd", "WXYZ")
    ]
    reports = [
        {"report_id": report_id, "category": text}
        for report_id, text in enumerate("AABC")
    ]
    assert values(
        on_tables(
            queries.dq_crosswalk_coverage,
            shire_reports=reports,
            offense_crosswalk=crosswalk,
        ).drop("source")
    ) == [
        ("A", 2, 1, "W", "MAPPED"),
        ("B", 1, 2, "X", "CONFLICTING"),
        ("C", 1, 0, None, "UNMAPPED"),
        ("D", 0, 1, "Z", "UNUSED"),
    ]


def test_crashed_run_closed_by_later_run_is_not_counted_as_clean(on_tables):
    def make_run(start: int, end: int | None) -> dict:
        times = [
            offset and APRIL + dt.timedelta(seconds=offset) for offset in (start, end)
        ]
        return dict(
            model_name="mart",
            run_started_at=times[0],
            run_finished_at=times[1],
            status="SUCCESS",
        )

    runs = [
        make_run(1, 60),
        make_run(50, 60),
        make_run(50, 60),
        make_run(100, 130),
        make_run(200, None),
    ]
    assert values(on_tables(queries.audit_run_health, run_audit=runs)) == [
        ("mart", dt.date(2024, 4, 1), 4, 1, 1, 2, 20.0, pytest.approx(29), 30.0)
    ]


def test_reports_cluster_transitively_by_case_number_and_identical_details(on_rows):
    match_keys = [("A", "x"), ("A", "y"), ("B", "y"), (None, None), (None, None)]
    clusters_df = on_rows(
        queries.duplicate_report_clusters,
        [make_incident(case_number=case, block=block) for case, block in match_keys],
    )
    assert values(clusters_df.drop("cluster_started_at")) == [
        *((member, "0", 3, 2) for member in "012"),
        ("3", "3", 1, 0),
        ("4", "4", 1, 0),
    ]
