"""Test report queries against hand-calculated results for small synthetic datasets."""

import datetime as dt
import math

from pytest import approx

from beatbook.reports import queries
from tests.support import make_incident, values

DAY = dt.date(2024, 3, 9)


def month(month_number: int, year: int = 2024) -> dt.date:
    return dt.date(year, month_number, 1)


def test_daily_trend_counts_duplicates_and_groups_null_keys(on_rows):
    robbery = make_incident(primary_type="ROBBERY", arrest="Y")
    rows = [
        robbery,
        robbery,
        make_incident(ward=None),
        make_incident(fbi_code=None),
        make_incident(date=None),
    ]
    assert values(on_rows(queries.daily_trend, rows)) == [
        (DAY, None, "THEFT", 1, 0, 0),
        (DAY, 7, None, 1, 0, 0),
        (DAY, 7, "ROBBERY", 2, 2, 2),
    ]


def test_area_ranking_ranks_ties_equally_and_skips_next_rank(on_rows):
    arrest_flags = {"1": "YN", "2": "YYNN", "3": "NN", None: "Y"}
    rows = [
        make_incident(district=district, arrest=flag)
        for district in arrest_flags
        for flag in arrest_flags[district]
    ]
    assert values(on_rows(queries.area_ranking, rows)) == [
        (2024, 1, 2, 1, 0.5, 0.25, 2, 1),
        (2024, 2, 4, 2, 0.5, 0.5, 1, 1),
        (2024, 3, 2, 0, 0.0, 0.25, 2, 3),
    ]


def test_incident_map_filters_by_year_column_and_exact_category(on_rows):
    rows = [
        make_incident(date=None),
        make_incident(year="2023"),
        make_incident(primary_type="theft"),
        make_incident(latitude="NaN"),
    ]
    assert values(on_rows(queries.incident_map, rows)) == [
        ("0", None, "STREET", False, False, 38.25, -41.85)
    ]


def test_area_rollup_distinguishes_null_areas_from_subtotals(on_rows):
    rollup_df = on_rows(
        queries.area_rollup,
        [make_incident(primary_type="ARSON"), make_incident(ward=None, fbi_code=None)],
    )
    city_and_district_df = rollup_df.filter(
        "period = 'all' AND area_level IN ('city', 'district')"
    )
    assert rollup_df.count() == 14
    assert values(
        city_and_district_df,
        "area_level",
        "police_district",
        "total_incidents",
        "high",
        "unclassified",
    ) == [
        ("city", None, 2, 1, 1),
        ("district", None, 1, 0, 1),
        ("district", 7, 1, 1, 0),
    ]


def test_top_categories_break_ties_by_name_and_compute_share_of_area_total(on_rows):
    rows = [
        make_incident(primary_type=category, ward=ward)
        for ward, categories in (("1", "DDCBA"), ("2", "AAAAA"))
        for category in categories
    ]
    result_df = on_rows(queries.top_categories_per_area, rows).filter("ward = 1")
    assert values(result_df, *result_df.columns[4:]) == [
        (1, "D", 2, 0.4, 2.0),
        (2, "A", 1, 0.2, approx(1 / 3)),
        (3, "B", 1, 0.2, 2.0),
    ]


def test_rolling_trend_fills_missing_dates_and_resets_year_to_date_total(on_rows):
    trend_df = on_rows(
        queries.rolling_district_trend,
        [make_incident(date=day) for day in ("2023-12-10", "2023-12-31", "2024-01-07")],
    )
    assert trend_df.count() == 29
    assert values(trend_df)[-2:] == [
        (dt.date(2024, 1, 6), 7, 0, 1, 2, 0, None, 0),
        (dt.date(2024, 1, 7), 7, 1, 1, 2, 1, 1.0, 1),
    ]


def test_year_over_year_change_includes_drops_to_zero_and_excludes_future_months(
    on_rows,
):
    rows = [
        make_incident(date="2023-03-01", community_area=None),
        make_incident(date="2023-04-01"),
        make_incident(),
    ]
    assert values(
        on_rows(queries.year_over_year_change, rows).drop("crime_category")
    ) == [
        (month(3, 2023), None, 1, 0, 1, None),
        (month(4, 2023), 12, 1, 0, 1, None),
        (month(3), None, 0, 1, -1, -1.0),
        (month(3), 12, 1, 0, 1, None),
    ]


def test_hour_weekday_profile_includes_all_hours_and_averages_over_weekday_occurrences(
    on_rows,
):
    profile_df = on_rows(
        queries.hour_weekday_profile,
        [make_incident(), make_incident(date="2024-03-16", primary_type=None)],
    )
    assert profile_df.count() == 168
    assert values(profile_df.filter("incidents > 0")) == [
        (7, "LOW", 7, 0, 1, 0.5, 0.5),
        (7, "LOW", 7, 21, 1, 0.5, 0.5),
    ]


def test_spike_alerts_flag_rise_over_flat_baseline_but_not_exactly_three_stddevs(
    on_rows,
):
    weekly_counts = {
        "FLAT": [2] * 8 + [3],
        "EDGE": [0, 2] * 4 + [4],
        "OVER": [0, 2] * 4 + [5],
        "FEW": [0] * 8 + [2],
    }
    rows = [
        make_incident(
            primary_type=category, date=str(month(1) + dt.timedelta(weeks=week))
        )
        for category, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    week_start = dt.date(2024, 2, 26)
    assert values(on_rows(queries.weekly_spike_alerts, rows)) == [
        (week_start, 7, "FLAT", 3, 2.0, 0.0),
        (week_start, 7, "OVER", 5, 1.0, 1.0),
    ]


def test_beat_trend_detects_steady_increase_and_no_trend_in_constant_series(on_rows):
    monthly_counts = {"1": range(5), "2": [1] * 5}
    rows = [
        make_incident(beat=beat, date=str(month(month_number)))
        for beat in monthly_counts
        for month_number, count in enumerate(monthly_counts[beat], 1)
        for _ in range(count)
    ]
    assert values(on_rows(queries.beat_trend_test, rows)) == [
        (1, 10, 10, 1.0, approx(9 / math.sqrt(300 / 18)), "RISING"),
        (2, 5, 0, 0.0, 0.0, "NONE"),
    ]


def test_area_risk_index_ranks_harm_per_capita_with_ties_and_nulls(on_rows):
    areas = [
        {"community_area": str(area), "residents": residents}
        for area, residents in enumerate((8000, 1000, 0, 5), 1)
    ]
    rows = [
        make_incident(community_area="01", primary_type="homicide"),
        *(make_incident(community_area=area) for area in "239"),
    ]
    assert values(
        on_rows(queries.area_risk_index, rows, community_areas=areas).drop(
            "year", "area_name"
        )
    ) == [
        ("1", 8000, 1, 8, 1.0, 1),
        ("2", 1000, 1, 1, 1.0, 1),
        ("3", 0, 1, 1, None, None),
        ("4", 5, 0, 0, 0.0, 3),
    ]


def test_expected_arrests_are_adjusted_for_case_mix(on_rows):
    rows = [
        make_incident(district="1", arrest="Y", domestic=None),
        make_incident(district="2"),
        make_incident(district="3", domestic="Y"),
    ]
    assert values(on_rows(queries.arrest_rate_case_mix, rows)) == [
        (2024, 1, 1, 1, 1.0, 0.5, 0.5, 2.0),
        (2024, 2, 1, 0, 0.0, 0.5, 0.5, 0.0),
        (2024, 3, 1, 0, 0.0, 0.0, 0.0, None),
    ]


def test_city_monthly_comparison_uses_all_city_months_as_baseline(on_rows):
    rows = [
        make_incident(arrest="Y"),
        make_incident(arrest=None),
        make_incident(date="2024-05-01", primary_type=None, arrest=None),
    ]
    assert values(on_rows(queries.city_monthly_comparison, rows)) == [
        ("metro", month(3), "THEFT", 2, 1.0, 1.0, 2.0),
        ("metro", month(5), None, 1, 1.0, None, 2.0),
    ]


def test_approx_heavy_blocks_breaks_ties_by_block(on_rows):
    rows = [make_incident(block=block) for block in ("B", "A", "C", "C", None)]
    assert values(on_rows(queries.approx_heavy_blocks, rows)) == [
        (1, "C", "STREET", 2, 4),
        (2, "A", "STREET", 1, 4),
        (3, "B", "STREET", 1, 4),
    ]


def test_months_to_arrest_censors_reports_at_end_of_observation(on_rows):
    arrest_outcomes = [{"outcome_month": "2024-02", "outcome": "arrest"}]
    report_histories = [
        ("2024-01", arrest_outcomes),
        ("2024-01", []),
        ("2024-03", None),
    ]
    reports = [
        {"report_id": report_id, "report_month": report_month, "outcomes": outcomes}
        for report_id, (report_month, outcomes) in enumerate(report_histories)
    ]
    assert values(on_rows(queries.months_to_arrest, shire_reports=reports)) == [
        (None, 0, 3, 0, 0.0),
        (None, 1, 2, 1, 0.5),
        (None, 2, 1, 0, 0.5),
    ]
