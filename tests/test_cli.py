"""End-to-end CLI tests, from a feed on disk to validated marts. All feeds and files are synthetic."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from beatbook import catalog
from beatbook.cli import get_folder_queries, main
from beatbook.functions.periods import previous_month
from beatbook.storage.warehouse import TableName
from tests.support import (
    write_landing_file,
    make_incident,
    make_raw_df,
    values,
    write_inputs,
)


@pytest.fixture
def run(warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.root, *map(str, options)]
    )


def test_monthly_pipeline_runs_from_jsonl_feed_to_validated_mart(
    run, warehouse, tmp_path, capsys
):
    last_month = previous_month(dt.date.today())[0]
    records = [
        make_incident(date=str(last_month), loaded_at=None, ward=ward)
        for ward in ("3", None)
    ]
    write_landing_file(tmp_path / "feed.jsonl", "\n".join(map(json.dumps, records)))
    write_landing_file(tmp_path / "rules.json", '{"critical": ["THEFT"]}')

    assert (
        run(
            "land", "--feed", tmp_path / "feed.jsonl", "--landing", tmp_path / "landing"
        )
        == 0
    )
    assert capsys.readouterr().out == f"metro/metro_crime_{last_month:%Y%m%d}.csv\n"
    assert run("load", "--landing", tmp_path / "landing") == 0
    assert run("build", "--strict", "--rules", tmp_path / "rules.json") == 0
    assert run("snapshot", "--run-at", "2026-01-01T00:00:00") == 0
    assert run("test", "--select", "layer:CORE") == 0
    assert run("test", "--select", "mart_crime_area_snapshot") == 1
    assert (run("reconcile"), run("quarantine")) == (0, 0)
    # The records are dated last month, but their year and updated_on values are still in 2024.
    assert (
        values(warehouse[catalog.QUARANTINE].read(), "reasons")
        == ["year_mismatch,updated_too_early"] * 2
    )

    statement = "SELECT severity_level, sum(total_incidents) AS incidents FROM mart_crime_daily_by_area GROUP BY ALL"
    assert run("sql", "--statement", statement, "--output", tmp_path / "answer") == 0
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"severity_level": "CRITICAL", "incidents": 2}
    ]
    assert values(warehouse[catalog.CRIME_TYPE_SNAPSHOT].read(), "valid_from") == [
        dt.datetime(2026, 1, 1)
    ]


def test_malformed_file_fails_only_the_first_load(run, tmp_path):
    write_landing_file(tmp_path / "landing/metro_crime_1.csv", "id\n1,2\n")
    assert [run("load", "--landing", tmp_path / "landing") for _ in range(2)] == [1, 0]


def test_invalid_value_fails_cast_check_and_strict_build_preserves_existing_table(
    run, warehouse, tmp_path, caplog
):
    data_dir = write_inputs(
        tmp_path / "data",
        incident_raw=[make_incident()],
        incident_corrections=[make_incident(ward="N/A")],
    )
    run("adopt", "--rows", f"{data_dir}/incident_raw.parquet")
    assert (
        run("check-casts"),
        run("build", "--strict", "--select", "stg_incidents"),
    ) == (0, 0)
    run("adopt", "--rows", f"{data_dir}/incident_corrections.parquet")
    assert run("check-casts") == 1
    assert run("build", "--strict") == 1
    assert "cannot convert ward: N/A" in caplog.text
    assert values(warehouse[catalog.STAGED_INCIDENTS].read(), "ward") == [3]


def test_merged_corrections_persist_after_rebuild_and_propagate_to_analyses(
    run, warehouse, tmp_path
):
    corrections = [
        make_incident(updated_on="2024-06-01", arrest="True"),
        make_incident(id="2"),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        incident_raw=[make_incident()],
        incident_corrections=corrections,
    )
    run("adopt", "--rows", f"{data_dir}/incident_raw.parquet")
    run("consolidate")
    for _ in range(2):
        run("merge", "--rows", f"{data_dir}/incident_corrections.parquet")
    assert warehouse[catalog.RAW_CORRECTIONS].read().count() == 2
    history = values(
        warehouse[catalog.INCIDENT_HISTORY].read(), "id", "was_arrested", "is_current"
    )
    assert history == [("1", False, False), ("1", True, True), ("2", False, True)]
    assert values(
        warehouse[catalog.CURRENT_DAILY_MART].read(), "total_incidents", "arrests"
    ) == [(2, 1)]
    run("consolidate")
    run("analyse", "--select", "case_mix_arrests")
    assert values(
        warehouse[TableName("REPORT", "case_mix_arrests")].read(),
        "incidents",
        "arrests",
    ) == [(2, 1)]
    assert values(warehouse[catalog.INCIDENT_KEYS].read(), "incident_key", "id") == [
        (1, "1"),
        (2, "2"),
    ]


def test_reharmonising_one_source_leaves_other_sources_unchanged(
    run, warehouse, tmp_path
):
    first_dir = write_inputs(
        tmp_path / "first",
        incident_raw=[make_incident()],
        shire_reports=[{"report_id": 1}],
    )
    second_dir = write_inputs(
        tmp_path / "second", shire_reports=[{"report_id": 2, "report_month": "2024-01"}]
    )
    run("harmonise", "--data", first_dir)
    run("harmonise", "--data", second_dir, "--sources", "shire")
    assert values(warehouse[catalog.ALL_SOURCES].read(), "source", "source_id") == [
        ("metro", "1"),
        ("shire", "2"),
    ]


def test_backfill_loads_only_selected_source_from_shared_landing_zone(
    run, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "data",
        harbor_complaints=[{"complaint_no": 7, "from_date": "01/31/2024"}],
    )
    write_landing_file(tmp_path / "landing/metro/metro_crime_20240101.csv", "id\n1\n")
    assert (
        run(
            "backfill",
            "--data",
            data_dir,
            "--landing",
            tmp_path / "landing",
            "--sources",
            "harbor",
        )
        == 0
    )
    loaded_rows = values(
        warehouse[catalog.RAW_HARBOR].read(), "file_path", "complaint_no"
    )
    assert loaded_rows == [("harbor/year=2024/month=01/harbor_crime_20240101.csv", "7")]
    assert not warehouse[catalog.RAW_INCIDENTS].exists()


def test_streaming_commands_process_available_data_and_exit(run, warehouse, tmp_path):
    arrest_correction = make_incident(
        arrest="True", updated_on="2024-04-19", loaded_at=dt.datetime(2024, 4, 20)
    )
    for inbox, row in {
        "incidents": make_incident(),
        "corrections": arrest_correction,
    }.items():
        make_raw_df(warehouse.spark, row).write.parquet(str(tmp_path / inbox))
    write_landing_file(tmp_path / "landing/metro_crime_1.csv", "id\n7\n")

    assert run("ingest", "--landing", tmp_path / "landing") == 0
    assert run("stream", "--job", "route-rows", "--inbox", tmp_path / "incidents") == 0
    assert (
        run(
            "follow-up",
            "--inbox",
            tmp_path / "incidents",
            "--corrections-inbox",
            tmp_path / "corrections",
        )
        == 0
    )
    assert values(warehouse[catalog.INGESTED_INCIDENTS].read(), "id") == ["7"]
    assert values(warehouse[catalog.ON_TIME_ROWS].read(), "id") == ["1"]
    assert values(warehouse[catalog.ARREST_FOLLOWUPS].read(), "days_between") == [2]


def test_compaction_supersedes_appended_directories(run, warehouse, capsys):
    for _ in range(11):
        warehouse[TableName("META", "notes")].append(warehouse.spark.range(1))
    assert (run("compact"), run("tables"), run("tables", "--superseded")) == (0, 0, 0)
    table_listing, *superseded_dirs = capsys.readouterr().out.splitlines()
    assert (table_listing, len(superseded_dirs)) == ("META.notes, version 12", 11)


def test_query_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        incident_raw=[
            make_incident(),
            make_incident(id="2", year="2023", primary_type="ARSON"),
        ],
    )
    options = [
        "--data",
        data_dir,
        "--year",
        "2023",
        "--category",
        "ARSON",
        "--output",
        str(tmp_path / "map"),
    ]
    assert main(["query", "incident_map", *options]) == 0
    assert pq.read_table(tmp_path / "map")["id"].to_pylist() == ["2"]


def test_every_query_has_a_docstring():
    assert [
        name for name, query in get_folder_queries().items() if not query.__doc__
    ] == []
