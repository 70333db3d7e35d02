"""Tests for the spatial jobs, using brute-force references, dense locations and synthetic clusters."""

import datetime as dt
import random

import numpy as np
import pytest

from beatbook.changes.current import read_current
from beatbook.functions.grid import POINT
from beatbook.functions.periods import MICROS_PER_HOUR
from beatbook.plans.dimensions import location_dimension
from beatbook.plans.staging import read_staged
from beatbook.spatial.centres import TOLERANCE, geometric_medians
from beatbook.spatial.crowds import split_dense_boxes
from beatbook.spatial.maps import sample_points
from beatbook.spatial.near_repeats import near_repeats
from beatbook.spatial.nearest import fill_from_nearest
from beatbook.spatial.scan import scan_for_clusters
from tests.support import (
    assert_matches_sql,
    make_df,
    make_incident,
    make_staged_df,
    values,
    write_inputs,
)

START = dt.datetime(2024, 1, 1)


def at(x, y, hours=0, **fields) -> dict:
    date = (START + dt.timedelta(hours=hours)).isoformat()
    return make_incident(x_coordinate=str(x), y_coordinate=str(y), date=date, **fields)


@pytest.mark.parametrize("rows_per_task", [250_000, 60])
def test_near_repeats_in_dense_area_match_all_pairs_count(
    spark, tmp_path, rows_per_task
):
    rng = random.Random(11)
    # Coarse steps put many pairs exactly on the distance and time thresholds, and the points span box boundaries.
    points = [
        [rng.randrange(-700, 700, step) for _ in "xy"]
        for step in (1, 100)
        for _ in range(700)
    ]
    rows = [
        at(x, y, 12 * rng.randrange(130), id=str(i)) for i, (x, y) in enumerate(points)
    ]
    data_dir = write_inputs(
        tmp_path, incident_raw=[*rows, at(2**63 - 1, -(2**63), id="far")]
    )
    current_df = read_current(
        spark, data_dir, "incident_timestamp", "crime_category", *POINT
    )
    assert_matches_sql(
        near_repeats(current_df, rows_per_task=rows_per_task), "near_repeats", data_dir
    )


def test_nearest_location_matches_sql_with_small_candidate_chunks(spark, awkward_data):
    staged_df = read_staged(spark, awkward_data)
    filled_df = fill_from_nearest(
        staged_df, location_dimension(staged_df), candidates_per_row=3
    )
    assert_matches_sql(filled_df, "nearest_locations", awkward_data)


def grid_search_min_total_distance(points: np.ndarray) -> float:
    """Estimate the minimum total distance to the points by repeatedly refining a grid around its best node."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    steps = np.linspace(-1, 1, 21)
    for _ in range(120):
        nodes = (centre + radius * (steps[:, None] + 1j * steps)).ravel()
        costs = np.abs(nodes[:, None] - points).sum(axis=1)
        centre = nodes[costs.argmin()]
        radius = radius * 0.7
    return costs.min()


def test_geometric_medians_are_within_tolerance_of_grid_search(spark):
    rng = random.Random(12)
    base_points = [
        (500_000 + rng.randrange(4000), 1_200_000 + rng.randrange(900))
        for _ in range(300)
    ]
    wards = [
        [*base_points, (0, 0), (0, 0), (10**12, 5)],
        [*base_points[:20], *[base_points[0]] * 15],
        [(0, 0), (1000, 1), (2000, 0), (90_000, 2)],
        [(1, 1), (8, 9)],
        [(123_457, 7)] * 3,
    ]
    rows = [
        at(x, y, ward=str(ward)) for ward, points in enumerate(wards) for x, y in points
    ]
    centres = (
        geometric_medians(
            make_staged_df(spark, *rows, at("N/A", 1), at(1, 1, ward=None))
        )
        .orderBy("ward")
        .collect()
    )
    for centre, pairs in zip(centres, wards, strict=True):
        points = np.array([complex(*pair) for pair in pairs])
        cost = np.abs(points - complex(centre.centre_x, centre.centre_y)).sum()
        assert cost <= grid_search_min_total_distance(points) * (1 + TOLERANCE)
        assert centre.mean_distance * centre.points == pytest.approx(cost)
        assert complex(centre.mean_x, centre.mean_y) == pytest.approx(points.mean())


def test_sample_is_uniform_weighted_and_order_independent(spark):
    rows = [at(1, 1, hours=i, id=str(i), latitude=str(i)) for i in range(2000)]
    rows += [
        at(1, 1, id="rare", primary_type="theft"),
        at(1, 1, id="nowhere", latitude=None),
    ]
    sample = (
        sample_points(make_staged_df(spark, *rows))
        .orderBy("crime_category", "draw_no")
        .collect()
    )
    assert set(sample) == set(
        sample_points(make_staged_df(spark, *reversed(rows)).repartition(3)).collect()
    )

    *common_rows, rare_row = sample
    assert (rare_row.id, rare_row.stratum_size, rare_row.weight) == ("rare", 1, 1.0)
    assert [(row.draw_no, row.id) for row in common_rows] == list(
        enumerate(sorted({row.id for row in common_rows}), 1)
    )
    assert [row.weight for row in common_rows] == [10.0] * 200
    quantiles = np.sort([row.latitude for row in common_rows]) / 2000
    assert np.abs(quantiles - np.linspace(0, 1, 200)).max() < 0.12


def test_scan_detects_outbreak_but_ignores_persistent_hotspot_and_seasonal_peak(spark):
    rng = random.Random(13)

    def generate_incidents(count, days, origin=1, size=13_000):
        return [
            {"incident_date": START.date() + dt.timedelta(rng.choice(days))}
            | {axis: origin + rng.randrange(size) for axis in POINT}
            for _ in range(count)
        ]

    baseline = [
        *generate_incidents(3000, range(364)),
        *generate_incidents(1500, range(364), size=500),
        *generate_incidents(900, range(180, 200)),
    ]
    outbreak = generate_incidents(60, range(70, 84), origin=8000, size=1000)
    invalid = [
        {"incident_date": START.date(), "x_coordinate": 0, "y_coordinate": 0}
    ] * 200 + [{}]
    df = make_df(
        spark,
        baseline + outbreak + invalid,
        "incident_date date, x_coordinate bigint, y_coordinate bigint",
    )
    (cluster,) = scan_for_clusters(df).collect()
    assert (cluster.west_x, cluster.south_y, cluster.side_feet) == (7920, 7920, 1320)
    assert (cluster.first_day, cluster.last_day) == (
        dt.date(2024, 3, 11),
        dt.date(2024, 3, 24),
    )

    in_area = np.array(
        [all(7920 <= row[axis] < 9240 for axis in POINT) for row in baseline + outbreak]
    )
    in_period = np.array(
        [
            cluster.first_day <= row["incident_date"] <= cluster.last_day
            for row in baseline + outbreak
        ]
    )
    assert cluster.observed == (in_area & in_period).sum()
    assert cluster.expected == pytest.approx(in_area.sum() * in_period.mean())
    assert cluster.p_value < 1e-6


def test_scan_detects_outbreak_near_much_stronger_one(spark):
    def make_row(x, y, day):
        return {
            "x_coordinate": 1320 * x + 5,
            "y_coordinate": 1320 * y + 5,
            "incident_date": START.date() + dt.timedelta(day),
        }

    baseline = [
        make_row(x, y, 7 * week)
        for x in range(12)
        for y in range(8)
        for week in range(40)
    ]
    rows = baseline + [make_row(3, 4, 70)] * 200 + [make_row(7, 4, 70)] * 40
    clusters_df = scan_for_clusters(
        make_df(
            spark, rows, "incident_date date, x_coordinate bigint, y_coordinate bigint"
        )
    )
    assert values(clusters_df, "west_x", "south_y", "side_feet", "observed") == [
        (3960, 5280, 1320, 201),
        (9240, 5280, 1320, 41),
    ]


@pytest.mark.parametrize("feet, hours", [(4000, 1344), (300, 100), (1, 100)])
def test_split_dense_boxes_output_grows_subquadratically(spark, feet, hours):
    def count_output_rows(num_incidents: int) -> int:
        axes = {"x": feet, "y": feet, "t": hours * MICROS_PER_HOUR}
        axis_exprs = [
            f"pmod(xxhash64(id, '{axis}'), {size}) AS {axis}"
            for axis, size in axes.items()
        ]
        df = spark.range(num_incidents).selectExpr(
            "string(id)", "0 AS box", "1L AS weight", "0L AS at", *axis_exprs
        )
        return split_dense_boxes(
            df, ["box"], 500, 168 * MICROS_PER_HOUR, rows_per_task=500
        ).meetings.count()

    assert count_output_rows(32_000) < 10 * count_output_rows(8_000)
