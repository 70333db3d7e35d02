"""Tests for the spatial jobs on small synthetic inputs against hand-computed results."""

import datetime as dt
import math

from pytest import approx

from beatbook.spatial import queries
from tests.support import make_incident, values


def at(x: int, y: int = 1, **fields) -> dict:
    return make_incident(x_coordinate=str(x), y_coordinate=str(y), **fields)


def test_density_tiles_floor_coordinates_roll_up_and_exclude_fallback_point(on_rows):
    tiles_df = on_rows(
        queries.map_density_tiles,
        [at(-1), at(659), at(660, primary_type="BATTERY"), at(0, 0)],
    )
    assert values(tiles_df.filter("cell_size < 10000").drop("cell_y", "year")) == [
        (660, -1, 1, 0, "THEFT"),
        (660, 0, 1, 0, "THEFT"),
        (660, 1, 1, 1, "BATTERY"),
        (2640, -1, 1, 0, "THEFT"),
        (2640, 0, 2, 1, "BATTERY"),
    ]


def test_kernel_density_covers_nodes_strictly_within_bandwidth(on_rows):
    nodes_df = on_rows(queries.kernel_density_surface, [at(500, 0)])
    assert nodes_df.count() == 9
    peak = 3 / math.pi
    assert values(nodes_df.filter("node_x = 500"), "node_y", "density") == [
        (-500, approx(peak * 9 / 16)),
        (0, approx(peak)),
        (500, approx(peak * 9 / 16)),
    ]


def test_isolated_hotspot_among_four_low_count_cells_has_z_score_of_two(on_rows):
    cells_df = on_rows(
        queries.hotspot_scores, [at(1320 * cell) for cell in (0, 1, 4, 6, *[8] * 6)]
    ).drop("cell_y")
    assert values(cells_df.filter("cell_x IN (0, 8)")) == [
        (0, 1, 2, 2, approx(-1 / math.sqrt(1.5)), False),
        (8, 6, 1, 6, approx(2), True),
    ]


def test_diagonally_adjacent_cells_at_density_threshold_form_one_region(on_rows):
    cells = [(0, 1), (1, 2), (3, 2)] * 3 + [(2, 2), (7, 7), (9, 9)]
    regions_df = on_rows(
        queries.hotspot_regions, [at(660 * x, 660 * y) for x, y in cells]
    )
    assert values(regions_df.drop("year")) == [
        (0, 1, 3, 0, 1, 2, 6),
        (1, 2, 3, 0, 1, 2, 6),
        (3, 2, 3, 3, 2, 1, 3),
    ]


def test_spree_ends_only_when_gap_exceeds_72_hours(on_rows):
    days = (
        "2024-03-01",
        "2024-03-04",
        "2024-03-07",
        "2024-03-10T00:00:00.000001",
        "2024-03-11",
    )
    rows = [
        make_incident(date=day, block=block, arrest=flag)
        for day, block, flag in zip(days, ("a ", *"AAAA"), "YNNYY")
    ]
    assert values(on_rows(queries.block_sprees, rows)) == [
        ("A", "THEFT", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 7), 3, 1, 1)
    ]


def test_block_concentration_50_percent_threshold_is_inclusive(on_rows):
    rows = [make_incident(block=block) for block in "cCCBBA"]
    assert values(on_rows(queries.block_concentration, rows)) == [
        (2024, "THEFT", 6, 3, 1, 1, "C", 3, approx(8 / 36))
    ]


def test_point_on_shared_vertex_or_edge_matches_both_areas(on_rows):
    polygons = {"9": [(1, 1), (5, 1), (5, 5)], "10": [(1, 1), (1, 5), (5, 5)]}
    areas = [
        {"community_area": area, "boundary": [{"x": x, "y": y} for x, y in ring]}
        for area, ring in polygons.items()
    ]
    points = [(5, 5, "9"), (3, 3, None), (4, 2, "10"), (6, 5, "9")]
    result_df = on_rows(
        queries.area_from_boundary,
        [at(x, y, community_area=area) for x, y, area in points],
        community_areas=areas,
    )
    assert values(result_df) == [
        ("0", "9", "9", 2, "AGREES"),
        ("1", None, "10", 2, "FILLED"),
        ("2", "10", "9", 1, "DIFFERS"),
        ("3", "9", None, 0, "OUTSIDE"),
    ]


def test_nearest_location_must_match_non_null_incident_fields(on_rows):
    known = [
        make_incident(ward="1", latitude="39.25"),
        make_incident(ward="2", latitude="41"),
        make_incident(district="8"),
    ]
    filled_df = on_rows(
        queries.nearest_location_fill,
        [make_incident(ward=None), make_incident(ward=None, district="9"), *known],
    )
    assert values(filled_df, "id", "ward", "distance_m", "candidates") == [
        ("0", 1, 111_195, 2),
        ("1", None, None, 0),
    ]
