"""Tests for the ML models: holdout accuracy, recovery of simulated effects, and insufficient training data."""

import datetime as dt
import math

import numpy as np
import pytest

from beatbook.learning import contagion, queries
from beatbook.learning.arrests import fit_scorecard
from beatbook.learning.contagion import split_risk
from beatbook.learning.forecasts import hot_cell_forecast, weekly_district_forecast
from beatbook.learning.segments import segment_profiles
from tests.support import (
    make_df,
    make_incident,
    run_sql,
    make_staged_df,
    values,
    write_inputs,
)

HOLDOUT_DATE = "2025-03-01"


@pytest.fixture
def city(sample_data) -> str:
    return str(sample_data / "sf0.01")


def write_incident_inputs(tmp_path, *rows: dict) -> str:
    return write_inputs(
        tmp_path,
        incident_raw=[{**row, "id": f"{index:03d}"} for index, row in enumerate(rows)],
    )


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_arrest_model_outperforms_base_rate_on_holdout(spark, city):
    predictions = queries.predict_arrest(spark, city).dropna().toPandas()
    base_rate_sql = "SELECT avg(was_arrested::INT) FROM {current_incidents} WHERE incident_date < '2025-01-01'"
    base_rate = run_sql(base_rate_sql, city)[0][0].as_py()
    assert log_loss(
        predictions.was_arrested, predictions.arrest_probability
    ) < 0.85 * log_loss(predictions.was_arrested, base_rate)
    assert predictions.arrest_probability.mean() == pytest.approx(
        predictions.was_arrested.mean(), abs=0.04
    )


@pytest.mark.parametrize(
    ("past", "chance"),
    [([], 0.5), ([None], 0.5), (["Y", "Y"], 0.75), (["Y", "N"], 0.5)],
)
def test_arrest_model_handles_minimal_training_data(spark, tmp_path, past, chance):
    holdout_row = make_incident(
        date=HOLDOUT_DATE,
        primary_type="UNSEEN",
        location_description=None,
        district=None,
        arrest="N",
    )
    data_dir = write_incident_inputs(
        tmp_path,
        holdout_row,
        make_incident(date=None),
        *(make_incident(arrest=flag) for flag in past),
    )
    assert values(queries.predict_arrest(spark, data_dir), "arrest_probability") == [
        pytest.approx(chance, abs=1e-3)
    ]


def test_text_classifier_is_accurate_on_holdout(spark, city):
    predictions = queries.classify_offense_text(spark, city).toPandas()
    labelled = predictions.dropna(subset="label")
    assert (labelled.label == labelled.predicted_label).mean() > 0.85
    assert predictions.confidence.between(0, 1).all()


def test_text_classifier_is_case_insensitive_and_does_not_truncate(spark, tmp_path):
    training_rows = [
        *[make_incident(primary_type=" arson", description="FIRE SET")] * 2,
        *[make_incident()] * 3,
    ]
    texts = ("fire set", "unheard " * 2000 + "Fire", None)
    holdout_rows = [
        make_incident(date=HOLDOUT_DATE, description=text, location_description=None)
        for text in texts
    ]
    predictions_df = queries.classify_offense_text(
        spark, write_incident_inputs(tmp_path, *holdout_rows, *training_rows)
    )
    assert values(predictions_df, "id", "predicted_label") == [
        ("000", "ARSON"),
        ("001", "ARSON"),
        ("002", "THEFT"),
    ]


def test_text_classifier_predicts_null_without_training_data(spark, tmp_path):
    data_dir = write_incident_inputs(
        tmp_path, make_incident(primary_type=None, date=None), make_incident(date=None)
    )
    assert values(queries.classify_offense_text(spark, data_dir)) == [
        ("000", None, None, None)
    ]


def test_weekly_forecast_outperforms_prior_year_baseline(spark, city):
    forecasts = queries.forecast_weekly_incidents(spark, city).toPandas()
    assert set(forecasts.groupby("police_district").size()) == {12}
    assert (forecasts.forecast - forecasts.actual).abs().sum() < 0.95 * (
        forecasts.last_year - forecasts.actual
    ).abs().sum()


def test_weekly_forecast_does_not_leak_post_cutoff_data(spark):
    cutoff = dt.date(2025, 6, 2)
    daily_history = [(1, -day) for day in range(1, 7 * 110 + 1)]
    district_offsets = [*daily_history, *[(1, 0)] * 500, (2, 0), (3, -5000), (None, -1)]
    rows = [
        {"police_district": district, "incident_date": cutoff + dt.timedelta(offset)}
        for district, offset in district_offsets
    ]
    incidents_df = make_df(spark, rows, "police_district bigint, incident_date date")
    forecast_df = weekly_district_forecast(incidents_df, cutoff, weeks=1)
    assert values(forecast_df.drop("forecast")) == [
        (1, cutoff, 500, 7),
        (3, cutoff, 0, 0),
    ]
    history_only_forecast_df = weekly_district_forecast(
        incidents_df.where(f"incident_date < '{cutoff}'"), cutoff, weeks=1
    )
    assert values(forecast_df, "forecast") == values(
        history_only_forecast_df, "forecast"
    )


def test_weekly_forecast_uses_full_history(spark):
    cutoff = dt.date(2025, 6, 2)
    dates_df = spark.range(1, 7 * 52 * 9 + 1).selectExpr(
        "id", f"date_sub(DATE '{cutoff}', int(id)) AS incident_date"
    )

    def compute_forecasts(district_expr: str) -> list[tuple]:
        incidents_df = dates_df.selectExpr(
            "incident_date", f"{district_expr} AS police_district"
        )
        return values(
            weekly_district_forecast(incidents_df, cutoff, weeks=1),
            "police_district",
            "forecast",
        )

    assert compute_forecasts("1") == [(1, pytest.approx(7))]
    (_, recent_history_forecast), (_, old_history_forecast) = compute_forecasts(
        "if(id > 8 * 365, 2, 1)"
    )
    assert (
        recent_history_forecast != pytest.approx(7, rel=0.01)
        and old_history_forecast > 0
    )


def test_hot_cell_hit_rate_is_comparable_to_historical_baseline(spark, city):
    cells = queries.predict_hot_cells(spark, city).toPandas()
    top_n = math.ceil(len(cells) / 20)

    def get_top_cells(column):
        return cells.sort_values(
            [column, "cell_x", "cell_y"], ascending=[False, True, True]
        ).head(top_n)

    assert set(cells.index[cells.is_hot]) == set(get_top_cells("predicted").index)
    assert (
        get_top_cells("predicted").actual.sum()
        >= 0.9 * get_top_cells("history").actual.sum()
    )
    assert cells.predicted.sum() == pytest.approx(cells.actual.sum(), rel=0.25)


def test_rising_cell_outranks_declining_cell_with_higher_historical_count(spark):
    def make_monthly_rows(x, counts):
        months = [
            dt.date(2023 + month // 12, month % 12 + 1, 9)
            for month in range(len(counts))
        ]
        return [
            dict(x_coordinate=x, y_coordinate=0, incident_date=day)
            for day in np.repeat(months, counts)
        ]

    rising_rows = make_monthly_rows(-1, range(27))
    declining_rows = make_monthly_rows(1320, range(30, 3, -1))
    edge_case_rows = [
        *make_monthly_rows(0, [99] * 27),
        *make_monthly_rows(5000, [0] * 24 + [99]),
        {"x_coordinate": 1, "y_coordinate": 1},
        {},
    ]
    incidents_df = make_df(
        spark,
        rising_rows + declining_rows + edge_case_rows,
        "x_coordinate bigint, y_coordinate bigint, incident_date date",
    )
    assert values(hot_cell_forecast(incidents_df, dt.date(2025, 1, 1))) == [
        (-1, 0, 276, 75, pytest.approx(75, rel=0.05), True),
        (1, 0, 444, 15, pytest.approx(15, rel=0.2), False),
    ]


def test_every_beat_is_assigned_to_nearest_centroid(spark, city):
    beats = queries.segment_beats(spark, city).toPandas().set_index("beat").sort_index()
    classes_sql = """SELECT beat, ifnull(listed, '') AS class FROM {current_incidents}
        LEFT JOIN {offense_classes} ON upper(crime_category) = listed WHERE crime_category IS NOT NULL"""
    profiles = (
        run_sql(classes_sql, city)
        .to_pandas()
        .groupby("beat")
        .value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    centroids = profiles.groupby(beats.segment.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(beats.segment.unique()) == [1, 2, 3, 4, 5]
    assert list(beats.segment) == list(distances.argmin(axis=1) + 1)
    assert list(beats.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (beats.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segment_count_does_not_exceed_distinct_profile_count(spark, tmp_path):
    beat_categories = [
        ("1", "ARSON"),
        ("2", "theft"),
        ("3", "ARSON"),
        ("3", "Arson"),
        ("4", None),
        (None, "ROBBERY"),
    ]
    data_dir = write_incident_inputs(
        tmp_path,
        *(
            make_incident(beat=beat, primary_type=category)
            for beat, category in beat_categories
        ),
    )
    assert values(queries.segment_beats(spark, data_dir)) == [
        (1, 1, 1, 0.0),
        (2, 1, 2, 0.0),
        (3, 2, 1, 0.0),
    ]


def test_clustering_assigns_every_profile_in_large_input(spark):
    profile_expr = "transform(sequence(0, 4), kind -> if(kind = least(id div 1499, 4), 1D, id % 1499 / 1E6))"
    profiles_df = spark.range(6000).selectExpr(
        "id AS beat", "1L AS incidents", f"{profile_expr} AS profile"
    )
    segment_sizes_df = segment_profiles(profiles_df).groupBy("segment").count()
    assert values(segment_sizes_df) == [
        (1, 1499),
        (2, 1499),
        (3, 1499),
        (4, 1499),
        (5, 4),
    ]


def test_rare_category_in_high_cardinality_feature_gets_its_own_weight(spark):
    common_rows = [
        make_incident(primary_type=f"KIND {index}", arrest=flag)
        for index in range(299)
        for flag in "YN" * 11
    ]
    rare_rows = [make_incident(primary_type="ZZ RARE", arrest="Y")] * 20
    scorecard_df = fit_scorecard(make_staged_df(spark, *common_rows, *rare_rows)).where(
        "feature = 'category'"
    )
    weights = dict(values(scorecard_df, "value", "log_odds"))
    assert (
        len(weights) == 300
        and weights.pop("ZZ RARE") > 1.5
        and max(map(abs, weights.values())) < 0.1
    )


def simulate_self_exciting_incidents(spark, branching_ratio: float, *extra_rows: dict):
    rng = np.random.default_rng(16)
    cells = rng.choice(100, 4000, p=rng.dirichlet(np.full(100, 2)))
    generation, events = np.column_stack([cells, rng.integers(1000, size=4000)]), []
    while len(generation):
        events += generation[generation[:, 1] < 1000].tolist()
        generation = np.repeat(
            generation, rng.poisson(branching_ratio, len(generation)), axis=0
        )
        generation[:, 1] += rng.integers(1, 4, len(generation))
    rows = [
        {
            "x_coordinate": 2000 * cell,
            "y_coordinate": 1,
            "incident_date": dt.date(2021, 1, 1) + dt.timedelta(day),
        }
        for cell, day in events
    ]
    incidents_df = make_df(
        spark,
        [*rows, {}, *extra_rows],
        "x_coordinate bigint, y_coordinate bigint, incident_date date",
    )
    return incidents_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2023-10-18 06:00:00' AS loaded_at"
    ), len(events)


@pytest.mark.parametrize("branching_ratio", [0.0, 0.4])
def test_split_risk_separates_contagion_from_nonuniform_background(
    spark, branching_ratio
):
    incidents_df, event_count = simulate_self_exciting_incidents(spark, branching_ratio)
    risks = split_risk(incidents_df).toPandas()

    assert risks.incidents.sum() == event_count
    assert list(
        risks.background_incidents + risks.contagion_incidents
    ) == pytest.approx(list(risks.incidents))
    assert risks.branching_ratio[0] == pytest.approx(branching_ratio, abs=0.06)
    assert risks.contagion_incidents.sum() / event_count == pytest.approx(
        branching_ratio, abs=0.06
    )


def test_mistyped_year_does_not_affect_risk_estimates(spark):
    mistyped_row = {
        "x_coordinate": 2000,
        "y_coordinate": 1,
        "incident_date": dt.date(2052, 3, 9),
    }
    baseline_risks, risks_with_typo = (
        split_risk(
            simulate_self_exciting_incidents(spark, 0.4, *extra_rows)[0]
        ).toPandas()
        for extra_rows in ([], [mistyped_row])
    )
    assert set(risks_with_typo.as_of) == {dt.date(2023, 9, 27)}
    for column in ("background_risk", "contagion_risk"):
        assert risks_with_typo[column].sum() == pytest.approx(
            baseline_risks[column].sum()
        )


def test_split_risk_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(contagion, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        split_risk(
            simulate_self_exciting_incidents(spark, 0.4)[0], as_of=dt.date(2022, 1, 1)
        )
