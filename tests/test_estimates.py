"""Tests comparing sketch estimates and approximate quantiles with exact results."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from beatbook.reports.summaries import (
    distinct_estimates,
    build_monthly_sketches,
    compute_update_lag_quantiles,
)
from beatbook.storage.scratch import materialize
from tests.support import make_incident, make_staged_df


def test_materialized_monthly_sketches_roll_up_to_longer_periods(spark):
    rng = random.Random(14)
    months = ("2023-12-01", "2024-01-01", "2024-02-01")
    rows = [
        make_incident(date=rng.choice(months), case_number=str(rng.randrange(9000)))
        for _ in range(12_000)
    ]
    rows += [
        make_incident(date=months[0], district=None, case_number=None, block=block)
        for block in ("a", "A", "a", None)
    ]
    rows_by_period = defaultdict(list)
    for row in rows:
        month = dt.date.fromisoformat(row["date"])
        district = row["district"] and int(row["district"])
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            rows_by_period[district, *period].append(row)

    sketches_df = materialize(
        build_monthly_sketches(make_staged_df(spark, *rows, make_incident(date=None)))
    )
    estimates = {row[:3]: row for row in distinct_estimates(sketches_df).collect()}
    assert estimates.keys() == rows_by_period.keys()
    for period, period_rows in rows_by_period.items():
        assert estimates[period].row_count == len(period_rows)
        for estimate_column, source_column in {
            "cases": "case_number",
            "blocks": "block",
        }.items():
            exact_count = len(
                {period_row[source_column] for period_row in period_rows} - {None}
            )
            assert estimates[period][estimate_column] == pytest.approx(
                exact_count, rel=0.03
            )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(15)
    start = dt.datetime(2024, 3, 1)
    lag_minutes = {
        "THEFT": [int(rng.expovariate(1e-5)) - 5000 for _ in range(9000)],
        None: [-1],
    }
    rows = [
        make_incident(
            primary_type=category,
            date=start.isoformat(),
            updated_on=str(start + dt.timedelta(minutes=lag)),
        )
        for category, lags in lag_minutes.items()
        for lag in lags
    ]
    groups = compute_update_lag_quantiles(
        make_staged_df(
            spark, *rows, make_incident(primary_type="ARSON", updated_on=None)
        )
    ).collect()
    assert {group.crime_category for group in groups} == lag_minutes.keys()
    for group in groups:
        lag_hours = [lag // 60 for lag in lag_minutes[group.crime_category]]
        assert (group.row_count, group.min_hours, group.max_hours) == (
            len(lag_hours),
            min(lag_hours),
            max(lag_hours),
        )
        for probability, quantile in {
            0.5: group.p50_hours,
            0.9: group.p90_hours,
            0.99: group.p99_hours,
        }.items():
            assert quantile in lag_hours
            assert sum(lag < quantile for lag in lag_hours) <= (
                probability + 0.002
            ) * len(lag_hours)
            assert sum(lag <= quantile for lag in lag_hours) >= (
                probability - 0.002
            ) * len(lag_hours)
