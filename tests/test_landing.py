"""Tests for landing the JSON feed as CSV. All payloads, including malformed ones, are synthetic."""

import csv
import datetime as dt
import json
from pathlib import Path

import pytest

from beatbook import catalog
from beatbook.schemas import FEED_RECORDS, HARBOR_COMPLAINTS, SHIRE_REPORTS
from beatbook.sources.feed import land_history, land_month
from beatbook.sources.forces import SHIRE
from beatbook.sources.ingestion import ingest_feeds
from beatbook.sources.loader import Loader
from tests.support import make_df, settings, stopped_before_publishing, values

JANUARY_RUN = dt.date(2026, 1, 10)
DECEMBER_KEY = "metro/metro_crime_20251201.csv"


def feed(spark, *payloads):
    texts = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    return make_df(
        spark,
        [
            {"record_id": record_id, "payload": text}
            for record_id, text in enumerate(texts)
        ],
        FEED_RECORDS,
    )


def read_landed_parts(tmp_path: Path, key: str) -> list[list[dict]]:
    """Return the records in each part file of the key's latest delivery, parsed by an independent CSV reader."""
    delivery_dir = max(
        (tmp_path / "landing" / key).glob("delivered=*.done")
    ).with_suffix("")
    parts = []
    for path in sorted(delivery_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.DictReader(csv_file, strict=True)))
    return parts


def test_land_month_preserves_field_values(spark, landing, warehouse, tmp_path):
    text = ' é, "quoted" \\ and\r\nbroken\n'
    payloads = (
        {
            "date": "2025-12-02",
            "note": text,
            "arrest": True,
            "ward": 7,
            "Ward": None,
            "at": {"x": [1, "a"]},
        },
        '{"date": "1999-01-01", "date": "2025-12-03", "ward": 1.50, "arrest": "true", "note": -0}',
        '{"date": "2025-12-04", "ward": 1E+2, "arrest": false, "note": "\\u0074rue"}',
    )
    assert land_month(feed(spark, *payloads), landing, warehouse, JANUARY_RUN) == [
        DECEMBER_KEY
    ]
    first, second, third = sum(read_landed_parts(tmp_path, DECEMBER_KEY), [])
    assert list(first) == ["Ward", "arrest", "at", "date", "note", "ward"]
    assert json.loads(first.pop("at")) == {"x": [1, "a"]}
    assert first == {
        "Ward": "",
        "arrest": "True",
        "date": "2025-12-02",
        "note": text,
        "ward": "7",
    }
    assert (second["ward"], second["arrest"], second["note"]) == ("1.50", "true", "-0")
    assert (third["ward"], third["arrest"], third["note"]) == ("1E+2", "False", "true")


def test_land_month_sorts_by_date_across_part_files(
    spark, landing, warehouse, tmp_path
):
    december_dates = [
        f"2025-12-{day:02d}T{hour:02d}:00:00"
        for day in range(1, 32)
        for hour in range(0, 24, 6)
    ]
    input_dates = [
        "2025-11-30T23:59:59.999",
        *reversed(december_dates),
        "2026-01-01T00:00:00.000",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        land_month(
            feed(spark, *({"date": date} for date in input_dates)),
            landing,
            warehouse,
            JANUARY_RUN,
        )
    parts = read_landed_parts(tmp_path, DECEMBER_KEY)
    assert len(parts) > 1
    assert [record["date"] for part in parts for record in part] == december_dates


def test_empty_month_lands_no_files_and_reports_rejects(spark, landing, warehouse):
    payloads = ({"date": "2025-11-30"}, '{"date": "2025-12-', "[]", {"error": "busy"})
    assert land_month(feed(spark, *payloads), landing, warehouse, JANUARY_RUN) == []
    assert landing.deliveries().isEmpty()
    rejects = values(warehouse[catalog.FEED_REJECTS].read(), "record_id", "reason")
    assert rejects == [(1, "not_an_object"), (2, "not_an_object"), (3, "no_date")]


def test_rerun_overwrites_only_target_month(spark, landing, warehouse, tmp_path):
    for version, run_date in (
        ("old", dt.date(2025, 12, 5)),
        ("old", JANUARY_RUN),
        ("new", JANUARY_RUN),
    ):
        feed_df = feed(
            spark,
            {"date": "2025-11-05", "id": version},
            {"date": "2025-12-05", "id": version},
        )
        land_month(feed_df, landing, warehouse, run_date)
    assert read_landed_parts(tmp_path, "metro/metro_crime_20251101.csv") == [
        [{"date": "2025-11-05", "id": "old"}]
    ]
    assert read_landed_parts(tmp_path, DECEMBER_KEY) == [
        [{"date": "2025-12-05", "id": "new"}]
    ]
    Loader(warehouse).load_folder(landing)
    assert values(Loader(warehouse).raw_table(), "date", "id") == [
        ("2025-11-05", "old"),
        ("2025-12-05", "new"),
    ]


@pytest.mark.parametrize(
    "jobs", [(land_history, land_month), (land_month, land_history)]
)
def test_backfill_and_monthly_run_do_not_duplicate_deliveries(
    spark, landing, warehouse, jobs
):
    for job in jobs:
        job(feed(spark, {"date": "2025-12-05"}), landing, warehouse, JANUARY_RUN)
    assert landing.deliveries().count() == 1


def test_interrupted_source_resumes_without_affecting_other_sources(
    spark, landing, warehouse
):
    report = {
        "report_id": 5,
        "report_month": "2025-12",
        "location": {"latitude": "1.5"},
        "category": " a,b ",
    }
    feeds = {
        "shire": make_df(spark, [report, {"report_id": 6}], SHIRE_REPORTS),
        "harbor": make_df(
            spark,
            [{"complaint_no": 7, "from_date": "12/31/2025", "lat": 0.25}] * 2,
            HARBOR_COMPLAINTS,
        ),
    }
    with stopped_before_publishing(catalog.RAW_SHIRE):
        ingest_feeds(feeds, landing, warehouse, JANUARY_RUN)
    harbor_version = warehouse[catalog.RAW_HARBOR].version()
    ingest_feeds(feeds, landing, warehouse, JANUARY_RUN)

    assert warehouse[catalog.RAW_HARBOR].version() == harbor_version
    assert (
        values(warehouse[catalog.RAW_HARBOR].read(), "complaint_no", "lat", "lon")
        == [("7", "0.25", None)] * 2
    )
    assert values(warehouse[catalog.RAW_SHIRE].read(), "category", "location") == [
        (" a,b ", '{"latitude":"1.5"}')
    ]
    assert values(
        warehouse[SHIRE.own(catalog.FEED_REJECTS)].read(), "record_id", "reason"
    ) == [(6, "no_date")]


def test_mistyped_year_lands_in_its_own_partition(spark, landing, warehouse):
    keys = land_history(
        feed(spark, {"date": "0224-03-09"}), landing, warehouse, JANUARY_RUN
    )
    assert keys == ["metro/year=0224/month=03/metro_crime_02240301.csv"]


def test_interrupted_backfill_retries_only_incomplete_months(spark, landing, warehouse):
    feed_df = feed(
        spark,
        {"date": "2025-09-05"},
        {"date": "2025-11-05", "id": "1"},
        {"date": "2026-01-05"},
    )
    september_key, november_key = (
        f"metro/year=2025/month={month}/metro_crime_2025{month}01.csv"
        for month in ("09", "11")
    )
    with stopped_before_publishing(november_key):
        land_history(feed_df, landing, warehouse, JANUARY_RUN)
    assert land_history(feed_df, landing, warehouse, JANUARY_RUN) == [november_key]
    assert values(landing.deliveries(), "file_path") == [september_key, november_key]
