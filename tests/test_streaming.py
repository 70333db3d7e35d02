"""Tests that streaming results are independent of batch boundaries and restarts."""

import datetime as dt
import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from beatbook import catalog
from beatbook.schemas import RAW_INCIDENTS
from beatbook.streaming import aggregates, routing, versions
from beatbook.streaming.runner import read_inbox
from tests.awkward import generate_edge_case_incidents
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_incident,
    stopped_before_publishing,
    values,
    write_inputs,
)


def generate_loads(seed: int, *months: int) -> list[dict]:
    rows = generate_edge_case_incidents(
        random.Random(seed), 280, [dt.datetime(2024, month, 18) for month in months]
    )
    return sorted(rows, key=lambda row: row["loaded_at"])


def write_inbox_file(inbox: Path, rows) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, RAW_INCIDENTS), inbox / "_unfinished")
    (inbox / "_unfinished").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def run_with_restart(spark, warehouse, tmp_path, job, stops_at) -> str:
    """Run three batches that split loads, interrupting the second. Return a directory with all input rows."""
    rows = generate_loads(8, 4, 5)
    inbox = tmp_path / "inbox"
    first_batch, second_batch, third_batch = itertools.batched(rows, 100)
    write_inbox_file(inbox, first_batch)
    stream_df = read_inbox(spark, str(inbox))
    job(stream_df, warehouse)
    write_inbox_file(inbox, second_batch)
    with stopped_before_publishing(stops_at):
        job(stream_df, warehouse)
    write_inbox_file(inbox, third_batch)
    job(stream_df, warehouse)
    return write_inputs(tmp_path / "all", incident_raw=rows)


@pytest.mark.parametrize(
    ("job", "stops_at", "result", "statement"),
    [
        (
            aggregates.keep_daily_mart,
            catalog.LIVE_DAILY_MART,
            catalog.LIVE_DAILY_MART,
            "live_daily_mart",
        ),
        (
            aggregates.alert_on_bursts,
            catalog.BURST_ALERTS,
            catalog.BURST_ALERTS,
            "burst_alerts",
        ),
        (
            versions.drop_repeats,
            catalog.DEDUPLICATED_VERSIONS,
            catalog.DEDUPLICATED_VERSIONS,
            "distinct_versions",
        ),
        (
            versions.restate_counts,
            catalog.LATEST_VERSIONS,
            catalog.MONTHLY_COUNTS,
            "monthly_counts",
        ),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, warehouse, tmp_path, job, stops_at, result, statement
):
    data_dir = run_with_restart(spark, warehouse, tmp_path, job, stops_at)
    assert_matches_sql(warehouse[result].read(), statement, data_dir)


def test_routing_writes_exactly_once_after_failure_between_sinks(
    spark, warehouse, tmp_path
):
    data_dir = run_with_restart(
        spark, warehouse, tmp_path, routing.route_rows, catalog.OUT_OF_WINDOW_ROWS
    )
    report_df = routing.build_routing_report(warehouse)
    assert_matches_sql(report_df, "route_counts", data_dir)
    stored_counts = dict(
        warehouse[catalog.OUT_OF_WINDOW_ROWS].read().groupBy("route").count().collect()
    )
    stored_counts["ON_TIME"] = warehouse[catalog.ON_TIME_ROWS].read().count()
    assert stored_counts == dict(report_df.groupBy("route").sum("row_count").collect())


def test_stream_with_trigger_interval_processes_rows_until_stopped(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, [make_incident(id="1")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            routing.route_rows,
            read_inbox(spark, str(inbox)),
            warehouse,
            "200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_inbox_file(inbox, [make_incident(id="2")])
            while (
                query.isActive and warehouse[catalog.ON_TIME_ROWS].version().number < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert values(warehouse[catalog.ON_TIME_ROWS].read(), "id") == ["1", "2"]


def test_arrests_are_matched_when_corrections_arrive_before_incidents(
    spark, warehouse, tmp_path
):
    incidents = generate_loads(9, 1, 5)
    corrections = generate_loads(10, 8, 9)
    write_inbox_file(tmp_path / "incidents", incidents[:50])
    write_inbox_file(tmp_path / "corrections", corrections[:250])
    streams = [
        read_inbox(spark, str(tmp_path / name)) for name in ("incidents", "corrections")
    ]
    with stopped_before_publishing(catalog.ARREST_FOLLOWUPS):
        versions.follow_up_arrests(*streams, warehouse)
    for name, remaining_rows in {
        "incidents": incidents[50:],
        "corrections": corrections[250:],
    }.items():
        write_inbox_file(tmp_path / name, remaining_rows)
        versions.follow_up_arrests(*streams, warehouse)
    matches_df = warehouse[catalog.ARREST_FOLLOWUPS].read()
    data_dir = write_inputs(
        tmp_path / "all", incident_raw=incidents, incident_corrections=corrections
    )
    assert not matches_df.isEmpty()
    assert_matches_sql(matches_df, "arrest_followups", data_dir)


@pytest.mark.parametrize(
    ("job", "memory"),
    [
        (versions.restate_counts, catalog.LATEST_VERSIONS),
        (aggregates.alert_on_bursts, catalog.VIOLENT_OBSERVATIONS),
        (
            lambda df, warehouse: versions.follow_up_arrests(df, df, warehouse),
            catalog.ARREST_OBSERVATIONS,
        ),
    ],
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, warehouse, tmp_path, job, memory
):
    def make_incident_for_year(year: int) -> dict:
        return make_incident(
            id=f"{year}0000",
            primary_type="BATTERY",
            date=f"{year}-03-09",
            loaded_at=dt.datetime(year, 4, 1),
        )

    write_inbox_file(tmp_path / "inbox", map(make_incident_for_year, range(2021, 2025)))
    stream_df = read_inbox(spark, str(tmp_path / "inbox"))
    job(stream_df, warehouse)
    # The other years' files are deliberately corrupted, so reading any of them would fail the batch.
    other_year_files = (
        warehouse[memory]
        .read()
        .filter("id != '20240000'")
        .selectExpr("input_file_name()")
        .collect()
    )
    for (file,) in other_year_files:
        Path(urlparse(file).path).write_text("no longer Parquet")
    write_inbox_file(tmp_path / "inbox", [make_incident_for_year(2024)])
    job(stream_df, warehouse)
    assert len(other_year_files) == 3 and warehouse[memory].version().number == 2
