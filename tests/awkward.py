"""Edge-case rows for every input table: nulls, ties, inconsistent formats, a skewed id and a spatial hotspot.

All data, including the malformed JSON and CSV, is synthetic.
"""

import csv
import datetime as dt
import io
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from beatbook.schemas import RAW_FIELDS
from beatbook.sources.inputs import input_path
from tests.support import make_incident, write_inputs

_NUMBERS = (
    "7",
    "007",
    "7.0",
    " 12 ",
    "6.5",
    "-2.5",
    "1e1",
    "+3",
    "N/A",
    "7\t",
    "٧",
    "9223372036854775808",
)
_DEGREES = ("38.3", "-41.8", " 38 ", "3.83e1", ".5", "0", "NaN", "38,2", "1e999", "38d")
_FLAGS = ("True", "true", "Y", " t ", "0", "NO", "on", "unknown")
_TIMES = (
    "2024-03-09 21:30:00",
    "2024-03-12T21:30:00",
    "2024-03-16T21:30:00.000001",
    "2024-03-16T21:30:00.000",
    "2023-03-09",
    " 2024-12-30 ",
    "2024-09-29T02:30:00.000",
    "2020-02-29T23:59:59.999999",
    "2025-11-30T23:59:59.999",
    "2024-02-30T00:00:00.000",
    "2024-03-09T24:00:00.000",
    "2024-03-09T21:30:00Z",
    "03/09/2024",
)
_TEXTS = (
    " ",
    "a,b",
    'say "no"',
    "back\\slash",
    "two\nlines",
    "two\r\nlines",
    "～",
    "\U0001f6b2",
    "x" * 3000,
)
_EDGE_CASE_VALUES = {
    "case_number": ("C2", "C3", "c1", " "),
    "date": _TIMES,
    "block": ("001xx n mill st ", "002XX N MILL ST", " "),
    "iucr": ("810", "0820"),
    "primary_type": (
        "theft",
        "THEFT ",
        "ROBBERY",
        "Battery",
        "HOMICIDE",
        "CRIMINAL SEXUAL ASSAULT",
        "BURGLRY",
        " ",
    ),
    "description": _TEXTS,
    "location_description": _TEXTS,
    "arrest": _FLAGS,
    "domestic": _FLAGS,
    "beat": _NUMBERS,
    "district": _NUMBERS,
    "ward": _NUMBERS,
    "community_area": _NUMBERS,
    "fbi_code": ("6", "03", " "),
    "x_coordinate": ("0", "510300", "510500", "510501", "509999.5", "-1", "-660"),
    "y_coordinate": ("0", "1210400", "1209500", "-1", "1210000.4"),
    "year": ("2023", "2024.0", "24", "soon"),
    "updated_on": _TIMES,
    "latitude": _DEGREES,
    "longitude": _DEGREES,
}

_PAYLOADS = (
    '{"id": "a", "date": "2025-11-01", "ID": "b", "a,b": 1, "ward": 7, "arrest": "true", "domestic": true}',
    '{"id": "first", "date": "2025-10-01", "id": "last", "date": "2025-11-02", "block": null, "tags": []}',
    '{"date": "2025-11-03", "description": "a \\": 1.5, \\\\", "latitude": 38.25, "location": {"at":[1,true]}}',
    '  {"date": "2025-12-01T00:00:00.000"}  ',
    '{"date": 20251101}',
    '{"date": "2025-11-04"} trailing',
    '{"date": "2025-11-04"}, {"date": "2025-11-05"}',
    "{'date': '2025-11-04'}",
    '[{"date": "2025-11-04"}]',
    '{"date": "2025-11-04", "id": ',
    "{}",
    "null",
    "",
)

# (path, lines) pairs, delivered on consecutive days.
_DELIVERIES = (
    ("odd/metro_crime_a.csv", ["id,date", '1,"open']),
    (
        "odd/metro_crime_a.csv",
        ['"date",id,id,extra', "2024-01-01,first,second,x", '"",,,'],
    ),
    (
        "odd/metro_crime_a.csv",
        ['"date",id,id,extra', '"",,,', "2024-01-01,first,second,x"],
    ),
    ("odd/metro_crime_a.csv", ["id,date", "1,2,3"]),
    ("odd/metro_crime_b.csv", ["id", "", "id", " "]),
    ("odd/metro_crime_b.csv", ["id"]),
    ("odd/metro_crime_c.csv", ["id,date", 'a"b"c,1']),
    ("odd/metro_crime_d.csv", ['id,"date', "1,2"]),
    ("odd/metro_crime_e.csv", ["id,date", "1,2", ""]),
    ("odd/metro_crime_f.csv", ["id,date", '1,"opens', 'closes"']),
    ("odd/metro_crime_g.csv", ["id,date", "1,2\n3,4"]),
    ("odd/metro_crime_h.csv", ["id,date", "1,2\r"]),
    ("_odd name/50% [ü]/../metro_crime_+.csv", ["id,ward", "1,2"]),
    ("metro_crime_.csv", ["ID,id", "1,2"]),
    ("odd/metro_crime_a.csv.bak", ["id", '"']),
)


def write_edge_case_inputs(sample_dir: Path, output_dir: Path) -> str:
    """Write the sample tables with edge-case rows appended and return the new data directory."""
    rng = random.Random(7)
    extra_rows = {
        "incident_raw": generate_edge_case_incidents(
            rng, 900, [dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 4, 6)]
        ),
        "incident_corrections": generate_edge_case_incidents(
            rng, 300, [dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 2)]
        ),
        "incident_withdrawals": _generate_withdrawals(random.Random(8)),
        "feed_records": _generate_feed_records(rng),
        "landed_lines": _generate_landed_lines(rng),
        "harbor_complaints": _generate_harbor_complaints(rng),
        "shire_reports": _generate_shire_reports(rng),
        "run_audit": _generate_model_runs(rng),
        "offense_crosswalk": [
            {
                "source_name": "harbor",
                "offense_text": " odd ",
                "crime_category": "THEFT",
            },
            {"source_name": "harbor", "offense_text": "ODD", "crime_category": "ARSON"},
            {"source_name": "shire", "offense_text": None, "crime_category": "THEFT"},
            {"source_name": None, "offense_text": "ODD", "crime_category": "THEFT"},
        ],
        "community_areas": _generate_areas(),
    }
    tables = {
        name: pq.read_table(input_path(str(sample_dir), name)).to_pylist() + rows
        for name, rows in extra_rows.items()
    }
    return write_inputs(output_dir, **tables)


def generate_edge_case_incidents(
    rng: random.Random, count: int, load_times: list[dt.datetime]
) -> list[dict]:
    """Generate variations of one incident. About a third share one id, and some rows are duplicated."""
    rows = []
    for _ in range(count):
        overrides = {
            name: rng.choice((*pool, "", None))
            for name, pool in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.35
        }
        incident_id = (
            "77"
            if rng.random() < 1 / 3
            else rng.choice((*map(str, range(250)), "077", " ", "", None))
        )
        rows.append(
            make_incident(id=incident_id, loaded_at=rng.choice(load_times), **overrides)
        )
    return rows + rows[:20]


def _generate_feed_records(rng: random.Random) -> list[dict]:
    records = [
        {name: row[name] for name in RAW_FIELDS}
        for row in generate_edge_case_incidents(rng, 60, [None])
    ]
    records += [record | {"date": "2025-11-09"} for record in records]
    payloads = [
        *_PAYLOADS,
        *(json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records),
    ]
    return [
        {"record_id": -index, "payload": payload}
        for index, payload in enumerate(payloads, 1)
    ]


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    def to_csv_record(fields) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rows = generate_edge_case_incidents(rng, 60, [None])
    full_schema_lines = [
        to_csv_record(RAW_FIELDS),
        *(to_csv_record([row[name] for name in RAW_FIELDS]) for row in rows),
    ]
    bom_delivery = ("odd/metro_crime_marked.csv", ["\ufeffid,ward", "\ufeff1,2"])
    return [
        dict(
            file_path=path,
            delivered_at=dt.datetime(2025, 3, day, microsecond=day),
            line_no=5 * index - 7,
            line=line,
        )
        for day, (path, lines) in enumerate(
            [
                *_DELIVERIES,
                ("odd/metro_crime_full.csv", full_schema_lines),
                bom_delivery,
            ],
            1,
        )
        for index, line in enumerate(lines)
    ]


def _generate_random_rows(rng: random.Random, count: int, **value_pools) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in value_pools.items()}
        for _ in range(count)
    ]


def _generate_harbor_complaints(rng: random.Random) -> list[dict]:
    dates = ("03/09/2024", " 12/31/2024 ", "02/30/2024", "3/9/2024", "(null)", "", None)
    return _generate_random_rows(
        rng,
        200,
        complaint_no=range(-80, 0),
        from_date=dates,
        from_time=("21:30:00", "24:00:00", "24:00:01", "9:30:00", " 00:00:00", None),
        report_date=dates,
        offense_text=("odd", "ODD ", " (null) ", "(NULL)", "", None),
        precinct=(1, -1, None),
        arrest_made=("Y", " n ", "yes", None),
        lat=(0.0, 40.5, math.nan, math.inf, None),
        lon=(0.0, -73.5, None),
    )


def _generate_shire_reports(rng: random.Random) -> list[dict]:
    months = ("2024-03", " 2024-04 ", "2024-07", "2024-13", "2024-3", "", None)
    outcomes = ("arrest", " arrest ", "Arrest", "fine", "", None)
    outcome_records = [
        *_generate_random_rows(rng, 20, outcome_month=months, outcome=outcomes),
        None,
    ]
    locations = _generate_random_rows(
        rng,
        12,
        latitude=_DEGREES,
        longitude=(*_DEGREES, None),
        street=(" Mill ", "", None),
    )
    reports = _generate_random_rows(
        rng,
        100,
        report_month=months,
        category=("odd", " Burglary ", " ", None),
        neighbourhood=(" N1 ", "", None),
        location=(*locations, None),
        outcomes=(
            *(rng.sample(outcome_records, 3) for _ in range(20)),
            [],
            [None],
            None,
        ),
    )
    return [report | {"report_id": -index} for index, report in enumerate(reports, 1)]


def _generate_withdrawals(rng: random.Random) -> list[dict]:
    timestamps = (
        dt.datetime(2000, 1, 1),
        dt.datetime(2024, 3, 15, 15, 40),
        dt.datetime(2026, 1, 1),
        None,
    )
    notices = _generate_random_rows(
        rng,
        200,
        id=(*map(str, range(260)), "077", "77 ", " ", "", None),
        withdrawn_at=timestamps,
    )
    return [notice | {"notice_id": -index} for index, notice in enumerate(notices, 1)]


def _generate_model_runs(rng: random.Random) -> list[dict]:
    timestamps = [
        dt.datetime(2025, 1, 31, 22) + dt.timedelta(seconds=1234.5 * step)
        for step in range(12)
    ]
    return _generate_random_rows(
        rng,
        60,
        model_name=("mart_crime_daily_by_area", "Mart_Crime_Daily_By_Area"),
        run_started_at=timestamps,
        run_finished_at=(*timestamps, None, None),
        status=("STARTED", "SUCCESS"),
    )


def _generate_areas() -> list[dict]:
    boundaries = {
        "100": [(510000, 1210000), (510500, 1210000), (510500, 1210400)],
        "101": [
            (509000, 1209000),
            (511000, 1211000),
            (511000, 1209000),
            (509000, 1211000),
        ],
        "-3": [(-660, -1), (0, -1), (0, 1210000)],
        "102": [(510000, 1210000), (510500, 1210000)],
        "103": [(0, 0), (None, 1), (9_000_000, 9_000_000)],
        "104": [],
    }
    return [
        {
            "community_area": area,
            "residents": int(area) * 10,
            "boundary": [{"x": x, "y": y} for x, y in vertices],
        }
        for area, vertices in boundaries.items()
    ]
