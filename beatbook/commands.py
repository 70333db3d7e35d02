"""CLI command implementations.

Each command takes the warehouse and its own options. It returns False if a data quality check fails,
which results in a non-zero exit status.
"""

import datetime as dt

from pyspark.sql import DataFrame

from beatbook import catalog
from beatbook.changes import upkeep, withdrawals
from beatbook.changes.consolidation import apply_corrections, consolidate_all
from beatbook.functions.offenses import OffenseRules
from beatbook.plans import build as builds
from beatbook.plans.analyses import ANALYSES
from beatbook.plans.refresh import refresh_month
from beatbook.plans.snapshots import take_snapshot
from beatbook.quality import gates
from beatbook.quality.data_tests import run_tests, store_failures
from beatbook.quality.diagnostics import reconcile_layers
from beatbook.quality.documentation import build_column_catalog
from beatbook.reports.publishing import publish_extracts
from beatbook.schemas import COMMUNITY_AREAS, RAW_INCIDENTS, WITHDRAWAL_NOTICES
from beatbook.sources import neighbours
from beatbook.sources.feed import land_history, land_month, read_feed
from beatbook.sources.ingestion import ingest_feeds
from beatbook.sources.inputs import read_validated_parquet, read_input
from beatbook.sources.landing import LandingFolder
from beatbook.sources.loader import Loader
from beatbook.sources.queries import read_fetched_feeds, read_staged_feeds
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming import aggregates, routing, versions
from beatbook.streaming.ingest import auto_ingest
from beatbook.streaming.runner import read_inbox

STREAM_JOBS = {
    "daily-mart": aggregates.keep_daily_mart,
    "beat-bursts": aggregates.alert_on_bursts,
    "drop-repeats": versions.drop_repeats,
    "restated-counts": versions.restate_counts,
    "route-rows": routing.route_rows,
}

_MAX_PREVIEW_ROWS = 100


def write_or_show(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows as Parquet to ``output``, which must not exist yet, or print a preview if it is not set."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_PREVIEW_ROWS, truncate=False)


def land(
    warehouse: Warehouse,
    feed: str,
    landing: str,
    run_date: dt.date | None,
    history: bool,
) -> None:
    """Write the feed's previous month to the landing folder as CSV, or every complete month with --history."""
    job = land_history if history else land_month
    keys = job(
        read_feed(warehouse.spark, feed),
        LandingFolder(warehouse.spark, landing),
        warehouse,
        run_date,
    )
    print("\n".join(keys) or "nothing to land")


def load(
    warehouse: Warehouse,
    landing: str,
    pattern: str | None,
    replace: bool,
    output: str | None,
) -> bool:
    """Load new CSV files into the raw table. Fails if any file is malformed."""
    loader = Loader(warehouse, pattern, replace)
    previous_history = loader.history()
    loader.load_folder(LandingFolder(warehouse.spark, landing))
    new_entries = loader.history().subtract(previous_history).drop("fingerprint")
    write_or_show(new_entries.orderBy("status", "file_path"), output)
    return new_entries.filter("status = 'ABORTED'").isEmpty()


def backfill(
    warehouse: Warehouse,
    data: str,
    landing: str,
    sources: list[str],
    run_date: dt.date | None,
) -> None:
    """Land every complete month of the given source feeds, and load each source into its own raw table."""
    spark = warehouse.spark
    ingest_feeds(
        read_fetched_feeds(spark, data, sources),
        LandingFolder(spark, landing),
        warehouse,
        run_date,
    )


def adopt(warehouse: Warehouse, rows: str) -> None:
    """Register an existing Parquet dataset of raw rows in the raw table, without copying it."""
    warehouse[catalog.RAW_INCIDENTS].adopt(rows, RAW_INCIDENTS)


def ingest(
    warehouse: Warehouse, landing: str, pattern: str | None, every: str | None
) -> None:
    """Load and stage CSV files as they arrive."""
    auto_ingest(
        LandingFolder(warehouse.spark, landing), warehouse, every, pattern=pattern
    )


def harmonise(warehouse: Warehouse, data: str, sources: list[str]) -> None:
    """Overwrite the given sources' staging tables and their rows in the shared incident table."""
    staged = read_staged_feeds(warehouse.spark, data, sources)
    for source in staged.keys() & neighbours.STAGED_TABLES.keys():
        staged[source] = (
            warehouse[neighbours.STAGED_TABLES[source]].replace(staged[source]).read()
        )
    crosswalk = read_input(warehouse.spark, data, "offense_crosswalk")
    neighbours.store_sources(warehouse, neighbours.harmonise(staged, crosswalk))


def build(
    warehouse: Warehouse,
    select: str | None,
    run_id: str | None,
    rules: OffenseRules,
    strict: bool,
) -> None:
    """Build the staging, dimension, fact and mart tables, or a selection of them."""
    builds.build(warehouse, select, run_id, builds.warehouse_models(rules, strict))
    write_or_show(builds.build_report(warehouse, select))


def snapshot(warehouse: Warehouse, run_at: dt.datetime | None) -> None:
    """Merge the stored crime type dimension into its history table."""
    take_snapshot(warehouse, warehouse[catalog.DIM_CRIME_TYPE].read(), run_at)


def test(warehouse: Warehouse, select: str | None, keep_offenders: bool) -> bool:
    """Run the declared data tests and store the report. Fails if any test fails."""
    if keep_offenders:
        store_failures(warehouse, select)
    return _all_passed(
        warehouse[catalog.TEST_REPORT].replace(run_tests(warehouse, select)).read()
    )


def refresh(
    warehouse: Warehouse,
    feed: str,
    landing: str,
    run_date: dt.date | None,
    rules: OffenseRules,
) -> bool:
    """Run one month end to end: land, load, build, snapshot and test. Fails if any test fails."""
    spark = warehouse.spark
    return _all_passed(
        refresh_month(
            read_feed(spark, feed),
            LandingFolder(spark, landing),
            warehouse,
            run_date,
            rules,
        )
    )


def check_casts(warehouse: Warehouse, output: str | None) -> bool:
    """Store the raw rows with cast failures that would abort a strict build. Fails if there are any."""
    failures = gates.check_conversions(
        warehouse, warehouse[catalog.RAW_INCIDENTS].read()
    )
    write_or_show(failures.orderBy("loaded_at", "column_name"), output)
    return failures.isEmpty()


def quarantine(warehouse: Warehouse, output: str | None) -> None:
    """Split the raw rows into a clean staging table and a quarantine table."""
    write_or_show(
        gates.quarantine(warehouse, warehouse[catalog.RAW_INCIDENTS].read())
        .groupBy("reasons")
        .count(),
        output,
    )


def reconcile(warehouse: Warehouse) -> bool:
    """Reconcile yearly totals across the built layers. Fails on any mismatch."""
    yearly_totals = reconcile_layers(warehouse)
    write_or_show(yearly_totals.orderBy("year"))
    return yearly_totals.filter("NOT balanced").isEmpty()


def consolidate(warehouse: Warehouse) -> None:
    """Rebuild the current incidents, their history and their mart from the raw rows, corrections and withdrawals."""
    consolidate_all(warehouse)


def merge(warehouse: Warehouse, rows: str) -> None:
    """Store corrections and merge them into the current incidents, their history, their keys and their mart."""
    apply_corrections(
        warehouse, read_validated_parquet(warehouse.spark, rows, RAW_INCIDENTS)
    )
    write_or_show(warehouse[catalog.MERGE_LOG].read().groupBy("action").count())


def withdraw(warehouse: Warehouse, notices: str) -> None:
    """Remove the incidents that the source has withdrawn from the current incidents and their mart."""
    withdrawals.apply_withdrawal_notices(
        warehouse, read_validated_parquet(warehouse.spark, notices, WITHDRAWAL_NOTICES)
    )
    upkeep.refresh_daily_mart(warehouse)


def import_areas(warehouse: Warehouse, areas: str) -> None:
    """Import the published community areas required by the risk and boundary extracts."""
    warehouse[catalog.COMMUNITY_AREAS].replace(
        read_validated_parquet(warehouse.spark, areas, COMMUNITY_AREAS)
    )


def publish(
    warehouse: Warehouse,
    select: str | None,
    run_id: str | None,
    run_date: dt.date | None,
) -> None:
    """Publish all dashboard extracts, or the selected one. Forecasts start at the end of the last complete month."""
    first_month = (run_date or dt.date.today()).replace(day=1)
    first_week = first_month - dt.timedelta(first_month.weekday())
    write_or_show(publish_extracts(warehouse, first_week, first_month, select, run_id))


def describe(warehouse: Warehouse, output: str | None) -> None:
    """List the built tables' columns with their types, descriptions and declared tests."""
    write_or_show(build_column_catalog(warehouse), output)


def analyse(warehouse: Warehouse, select: str | None, run_id: str | None) -> None:
    """Build the reports, map layers and models, or a selection of them. Run build and consolidate first."""
    builds.build(warehouse, select, run_id, ANALYSES)


def stream(warehouse: Warehouse, job: str, inbox: str, every: str | None) -> None:
    """Run a streaming job on raw Parquet files as they arrive in a folder."""
    STREAM_JOBS[job](read_inbox(warehouse.spark, inbox), warehouse, every)


def follow_up(
    warehouse: Warehouse, inbox: str, corrections_inbox: str, every: str | None
) -> None:
    """Join the incident and correction streams to record subsequent arrests."""
    streams = (
        read_inbox(warehouse.spark, folder) for folder in (inbox, corrections_inbox)
    )
    versions.follow_up_arrests(*streams, warehouse, every)


def sql(warehouse: Warehouse, statement: str, output: str | None) -> None:
    """Run a Spark SQL statement with every warehouse table registered as a view."""
    warehouse.create_views()
    write_or_show(warehouse.spark.sql(statement), output)


def compact(warehouse: Warehouse) -> None:
    """Compact the small files left by appends in every table. Must not run concurrently with other writers."""
    for name in warehouse.table_names():
        warehouse[name].compact()


def tables(warehouse: Warehouse, superseded: bool) -> None:
    """List the tables, or with --superseded the folders that they no longer use."""
    for name in warehouse.table_names():
        table = warehouse[name]
        if superseded:
            for folder in table.superseded_folders():
                print(folder)
        else:
            print(f"{name.layer}.{name.name}, version {table.version().number}")


def _all_passed(report: DataFrame) -> bool:
    write_or_show(report.orderBy("passed", "table_name", "column_name", "test_name"))
    return report.filter("NOT passed").isEmpty()
