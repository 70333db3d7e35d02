"""End-to-end warehouse jobs that run on a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from beatbook import catalog
from beatbook.functions.conversions import canonical
from beatbook.functions.offenses import DEFAULT_RULES
from beatbook.plans import dimensions, marts, snapshots
from beatbook.plans.build import build, build_report, rebuild_daily_mart
from beatbook.plans.refresh import refresh_month
from beatbook.plans.staging import read_staged, staged_table
from beatbook.schemas import RAW_INCIDENTS
from beatbook.sources.inputs import EXTRACT_DATE, input_path, read_input
from beatbook.sources.landing import LandingFolder
from beatbook.storage.warehouse import Warehouse

YEARLY_SNAPSHOTS = tuple(dt.datetime(year, 1, 1) for year in range(2022, 2027))

# The source renamed this category, and the new name defaulted to the lowest severity.
RENAMED_CATEGORY = ("CRIMINAL SEXUAL ASSAULT",)
RULES_EDITED_AT = dt.datetime(2026, 2, 1)


def create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw layer reads the raw incidents in ``data_dir`` in place."""
    warehouse = Warehouse.temporary(spark)
    warehouse[catalog.RAW_INCIDENTS].adopt(
        input_path(data_dir, "incident_raw"), RAW_INCIDENTS
    )
    return warehouse


def create_built_warehouse(
    spark: SparkSession, data_dir: str, selection: str | None = None
) -> Warehouse:
    """Create a warehouse with ``create_raw_warehouse`` and build the selected tables."""
    warehouse = create_raw_warehouse(spark, data_dir)
    build(warehouse, selection)
    return warehouse


def stage_incidents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the staged table: every raw row, with columns renamed and cast."""
    staged = staged_table(read_input(spark, data_dir, "incident_raw"), strict)
    return Warehouse.temporary(spark)[catalog.STAGED_INCIDENTS].replace(staged).read()


def build_dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crime type dimension."""
    crime_types = dimensions.crime_type_dimension(read_staged(spark, data_dir))
    return (
        Warehouse.temporary(spark)[catalog.DIM_CRIME_TYPE].replace(crime_types).read()
    )


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension."""
    locations = dimensions.location_dimension(read_staged(spark, data_dir))
    return Warehouse.temporary(spark)[catalog.DIM_LOCATION].replace(locations).read()


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    dates = dimensions.date_dimension(read_staged(spark, data_dir))
    return Warehouse.temporary(spark)[catalog.DIM_DATE].replace(dates).read()


def build_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and everything it depends on."""
    return create_built_warehouse(spark, data_dir, f"+{catalog.FACT_EVENTS.name}")[
        catalog.FACT_EVENTS
    ].read()


def build_mart_daily_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart directly from the raw rows, with audit logging."""
    return rebuild_daily_mart(
        Warehouse.temporary(spark), read_staged(spark, data_dir)
    ).read()


def build_mart_area_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly mart directly from the raw rows."""
    mart = marts.compute_yearly_mart(read_staged(spark, data_dir))
    return Warehouse.temporary(spark)[catalog.YEARLY_MART].replace(mart).read()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven tables from their persisted upstream tables and return the build report."""
    return build_report(create_built_warehouse(spark, data_dir))


def rebuild_marts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mart after appending corrections and rebuilding staging and marts, but not dimensions."""
    warehouse = create_built_warehouse(spark, data_dir, "layer:STAGE")
    build(warehouse, "layer:CORE")
    warehouse[catalog.RAW_INCIDENTS].adopt(
        input_path(data_dir, "incident_corrections"), RAW_INCIDENTS
    )
    build(warehouse, "layer:STAGE")
    build(warehouse, "layer:MART")
    return warehouse[catalog.YEARLY_MART].read()


def monthly_refresh(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Run one complete monthly refresh on top of the raw incidents and return the daily mart."""
    warehouse = create_raw_warehouse(spark, data_dir)
    feed = read_input(spark, data_dir, "feed_records")
    refresh_month(feed, LandingFolder.temporary(spark), warehouse, run_date)
    return warehouse[catalog.DAILY_MART].read()


def snapshot_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime type history after backfilling a snapshot for each January 1."""
    return _create_snapshot_warehouse(read_staged(spark, data_dir))[
        catalog.CRIME_TYPE_SNAPSHOT
    ].read()


def snapshot_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime type history after the yearly snapshots and one more with updated rules.

    The last snapshot normalizes categories and classifies the renamed category as violent and critical.
    """
    staged = read_staged(spark, data_dir)
    warehouse = _create_snapshot_warehouse(staged)
    rules = DEFAULT_RULES.extended(violent=RENAMED_CATEGORY, critical=RENAMED_CATEGORY)
    types = dimensions.crime_type_dimension(
        staged.withColumn("crime_category", canonical("crime_category")), rules
    )
    snapshots.take_snapshot(warehouse, types, RULES_EDITED_AT)
    return warehouse[catalog.CRIME_TYPE_SNAPSHOT].read()


def type_as_of_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged row to the crime type version that was valid at the time of the incident."""
    return snapshots.with_type_as_of(
        read_staged(spark, data_dir), snapshot_crime_types(spark, data_dir)
    )


def _create_snapshot_warehouse(staged: DataFrame) -> Warehouse:
    warehouse = Warehouse.temporary(staged.sparkSession)
    snapshots.backfill_snapshots(warehouse, staged, YEARLY_SNAPSHOTS)
    return warehouse
