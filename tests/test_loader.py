"""Tests for loading CSV files from the landing zone. All files, including malformed ones, are synthetic."""

import csv
import datetime as dt
import io
import random
import re

import pytest

from beatbook import catalog
from beatbook.schemas import LANDED_LINES
from beatbook.sources.lines import restore_archive
from beatbook.sources.loader import Loader
from beatbook.streaming.ingest import auto_ingest, read_ingested_incidents
from tests.support import (
    write_landing_file,
    make_df,
    get_query_plan,
    settings,
    stopped_before_publishing,
    values,
)


@pytest.fixture
def drop(landing, tmp_path):
    return lambda name, text, day=1: write_landing_file(
        tmp_path / "landing" / name, text, day
    )


def test_load_is_idempotent_atomic_per_file_and_maps_columns_by_header(
    warehouse, landing, drop
):
    drop("metro_crime_a.csv", "id,ward\r\n1,5\r\n")
    drop("desk/metro_crime_b.csv", "extra,beat,id\nx,7,2")
    drop("metro_crime_c.csv", "id,ward\n3,5\n4\n")
    drop("metro_crime_d.csv.tmp", "id\n9\n")
    loader = Loader(warehouse)
    loader.load_folder(landing)
    drop("metro_crime_a.csv", "id,ward\n1,6\n", day=2)
    drop("metro_crime_c.csv", "id,ward\n3,5\n", day=2)
    for _ in range(2):
        loader.load_folder(landing)

    assert values(loader.raw_table(), "id", "ward", "beat", "loaded_at") == [
        ("1", "5", None, dt.datetime(2025, 1, 1)),
        ("2", None, "7", dt.datetime(2025, 1, 1)),
        ("3", "5", None, dt.datetime(2025, 1, 2)),
    ]
    assert values(
        loader.history(), "file_path", "status", "first_bad_line", "content_changed"
    ) == [
        ("desk/metro_crime_b.csv", "LOADED", None, None),
        ("metro_crime_a.csv", "LOADED", None, None),
        ("metro_crime_a.csv", "SKIPPED", None, True),
        ("metro_crime_c.csv", "ABORTED", 3, None),
        ("metro_crime_c.csv", "LOADED", None, None),
        ("metro_crime_d.csv.tmp", "IGNORED", None, None),
    ]
    quarantined_df = warehouse[catalog.MALFORMED_FILES].read()
    assert values(quarantined_df, "line_no", "line") == [
        (1, "id,ward"),
        (2, "3,5"),
        (3, "4"),
    ]


def test_load_interrupted_before_log_commit_does_not_lose_or_duplicate_rows(
    warehouse, landing, drop
):
    drop("metro_crime_a.csv", "id\n1\n1\n")
    drop("metro_crime_b.csv", 'id\n"2\n')
    loader = Loader(warehouse)
    with stopped_before_publishing(catalog.LOAD_LOG):
        loader.load_folder(landing)
    drop("metro_crime_a.csv", "id\n9\n", day=2)
    loader.load_folder(landing)
    assert values(loader.raw_table(), "id") == ["1", "1"]
    assert values(loader.history(), "status") == ["ABORTED", "LOADED", "SKIPPED"]
    assert warehouse[catalog.MALFORMED_FILES].read().count() == 2


def test_redelivered_file_replaces_rows_only_if_well_formed(warehouse, landing, drop):
    for name in "abcd":
        drop(f"metro_crime_{name}.csv", f"id\nold {name}\n")
    loader = Loader(warehouse, replace=True)
    loader.load_folder(landing)
    for name, text in {"a": "id\nnew a\n", "b": "id\n", "c": "id\nnew,c\n"}.items():
        drop(f"metro_crime_{name}.csv", text, day=2)
    loader.load_folder(landing)
    assert values(loader.raw_table(), "id") == ["new a", "old c", "old d"]


def test_multiline_records_are_parsed_across_input_splits(
    spark, warehouse, landing, drop
):
    rng = random.Random(5)
    records = [
        (f"{index:04d}", "".join(rng.choices(['"', ",", "\n", "\r\n", "ab"], k=9)))
        for index in range(400)
    ]
    records.append(("long", "a line that spans several splits\n" * 200))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "description"), *records])
    drop("metro_crime_long.csv", buffer.getvalue())
    loader = Loader(warehouse)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loader.load_folder(landing)
    assert values(loader.raw_table(), "id", "description") == records


@pytest.mark.parametrize("ending", [[], ['a stray " quote', "and one more line"]])
def test_file_with_unclosed_quote_is_quarantined_line_by_line(
    spark, warehouse, landing, drop, ending
):
    lines = [
        "id",
        '"open',
        *(f"ordinary line {index}" for index in range(600)),
        *ending,
    ]
    drop("metro_crime_open.csv", "\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        Loader(warehouse).load_folder(landing)
    assert values(Loader(warehouse).history(), "status", "first_bad_line") == [
        ("ABORTED", 2)
    ]
    assert values(warehouse[catalog.MALFORMED_FILES].read(), "line_no", "line") == list(
        enumerate(lines, 1)
    )


def test_single_line_records_are_numbered_without_a_shuffle(landing, drop, tmp_path):
    drop("metro_crime_a.csv", 'id\n1\n"2\n3"\n4\n')
    records_df = landing.read([str(tmp_path / "landing/metro_crime_a.csv")])
    assert values(records_df, "line_no", "line") == [
        (1, "id"),
        (2, "1"),
        (3, '"2\n3"'),
        (5, "4"),
    ]
    assert not re.search(r"Window|Exchange \w+partitioning", get_query_plan(records_df))


def test_batched_load_does_not_create_a_partition_per_file(warehouse, landing, drop):
    for index in range(5):
        drop(f"metro_crime_{index}.csv", f"id\n{index}\n")
    Loader(warehouse, deliveries_per_load=3).load_folder(landing)
    raw_table = warehouse[catalog.RAW_INCIDENTS]
    assert (values(raw_table.read(), "id"), list(raw_table.version().partitions)) == (
        list("01234"),
        ["2025-01-01"],
    )


def test_single_file_batches_load_first_valid_delivery_per_path(
    spark, warehouse, landing
):
    lines = [
        {
            "file_path": "metro_crime_a.csv",
            "delivered_at": dt.datetime(2025, 1, day),
            "line_no": line_no,
            "line": line,
        }
        for day, record in enumerate(['"broken', "good", "later"], 1)
        for line_no, line in enumerate(["id", record])
    ]
    restore_archive(make_df(spark, lines, LANDED_LINES), landing)
    auto_ingest(landing, warehouse, files_per_batch=1)
    assert values(read_ingested_incidents(warehouse), "id") == ["good"]
    assert values(Loader(warehouse).history(), "status") == [
        "ABORTED",
        "LOADED",
        "SKIPPED",
    ]


def test_auto_ingest_resumes_tolerates_malformed_file_and_loads_corrected_version(
    warehouse, landing, drop
):
    drop("metro_crime_a.csv", "id,ward\n1,007\n")
    drop("metro_crime_b.csv", 'id,ward\n2,"8\n')
    with stopped_before_publishing(catalog.INGESTED_INCIDENTS):
        auto_ingest(landing, warehouse)
    drop("metro_crime_c.csv", "ward,id\n9,3\n", day=2)
    auto_ingest(landing, warehouse)
    assert values(read_ingested_incidents(warehouse), "id", "ward") == [
        ("1", 7),
        ("3", 9),
    ]
    assert values(Loader(warehouse).raw_table(), "id", "ward") == [
        ("1", "007"),
        ("3", "9"),
    ]
    assert values(Loader(warehouse).history(), "status") == [
        "ABORTED",
        "LOADED",
        "LOADED",
    ]

    drop("metro_crime_b.csv", "id,ward\n2,8\n", day=3)
    auto_ingest(landing, warehouse)
    assert values(read_ingested_incidents(warehouse), "id") == ["1", "2", "3"]
