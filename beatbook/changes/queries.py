"""End-to-end versioning and correction jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes import arrivals, corrections, history, upkeep
from beatbook.changes.current import (
    build_current_table,
    read_current,
    write_current_table,
)
from beatbook.changes.withdrawals import apply_withdrawal_notices
from beatbook.functions.keys import AREA
from beatbook.functions.periods import timestamp_literal
from beatbook.operators.combining import prefilter_by_key_hash
from beatbook.plans.staging import read_staged, stage
from beatbook.sources.inputs import read_input
from beatbook.storage.warehouse import Warehouse

_CORRECTIONS_TABLE = "incident_corrections"
_ALL_LOAD_TABLES = ("incident_raw", _CORRECTIONS_TABLE)


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current incident table, keeping the latest version of each id."""
    return write_current_table(
        Warehouse.temporary(spark), read_staged(spark, data_dir)
    ).read()


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections and return the current incidents with each id's merge action."""
    return corrections.read_merged_incidents(
        _build_corrected_warehouse(spark, data_dir)
    )


def correction_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that merging the corrections makes to each incident."""
    return corrections.get_field_changes(_build_merge_plan(spark, data_dir))


def yearly_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for the yearly metrics that the corrections change."""
    current_df = read_current(
        spark, data_dir, "incident_date", "was_arrested", "is_domestic", *AREA
    )
    return corrections.compute_yearly_restatement(
        current_df, _build_merge_plan(spark, data_dir)
    )


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart of current incidents, then refresh only the months affected by corrections."""
    warehouse = Warehouse.temporary(spark)
    write_current_table(warehouse, read_staged(spark, data_dir))
    upkeep.refresh_daily_mart(warehouse)
    corrections.merge_corrections(
        warehouse, read_staged(spark, data_dir, _CORRECTIONS_TABLE)
    )
    upkeep.refresh_daily_mart(warehouse)
    return warehouse[catalog.CURRENT_DAILY_MART].read()


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart of corrected incidents after deleting those that the source has withdrawn."""
    warehouse = _build_corrected_warehouse(spark, data_dir)
    upkeep.refresh_daily_mart(warehouse)
    apply_withdrawal_notices(
        warehouse, read_input(spark, data_dir, "incident_withdrawals")
    )
    upkeep.refresh_daily_mart(warehouse)
    return warehouse[catalog.CURRENT_DAILY_MART].read()


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each incident's time, type, area and arrest flag."""
    history_df = history.build_version_history(
        read_staged(spark, data_dir, *_ALL_LOAD_TABLES)
    )
    return (
        Warehouse.temporary(spark)[catalog.INCIDENT_HISTORY].replace(history_df).read()
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident category transitions and whether they raise or lower severity."""
    return history.compute_reclassification_flows(
        history.build_version_history(read_staged(spark, data_dir, *_ALL_LOAD_TABLES))
    )


def append_fact_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surrogate key table from loads before the first correction, then append keys for the rest."""
    warehouse = Warehouse.temporary(spark)
    staged_df = read_staged(spark, data_dir, *_ALL_LOAD_TABLES)
    if (
        first_correction_at := read_staged(spark, data_dir, _CORRECTIONS_TABLE)
        .agg(F.min("loaded_at"))
        .first()[0]
    ):
        is_before_corrections = F.col("loaded_at") < timestamp_literal(
            first_correction_at
        )
        arrivals.assign_surrogate_keys(
            warehouse, staged_df.filter(is_before_corrections)
        )
        staged_df = staged_df.filter(~is_before_corrections)
    return arrivals.assign_surrogate_keys(warehouse, staged_df).read()


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's incident counts and completeness by load lag."""
    return arrivals.build_arrival_triangle(
        arrivals.get_first_arrivals(read_staged(spark, data_dir, *_ALL_LOAD_TABLES))
    )


def merge_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the raw incidents, then merge in the corrections as additional rows."""
    warehouse = Warehouse.temporary(spark)
    upkeep.merge_into_dim_location(warehouse, read_staged(spark, data_dir), "history")
    return upkeep.merge_into_dim_location(
        warehouse, read_staged(spark, data_dir, _CORRECTIONS_TABLE), "corrections"
    )


def _build_corrected_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    write_current_table(warehouse, read_staged(spark, data_dir))
    corrections.merge_corrections(
        warehouse, read_staged(spark, data_dir, _CORRECTIONS_TABLE)
    )
    return warehouse


def _build_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the merge without a stored current table, so only corrected ids need staging and deduplication."""
    raw_df, corrections_df = (
        read_input(spark, data_dir, name) for name in _ALL_LOAD_TABLES
    )
    return corrections.plan_merge(
        build_current_table(stage(prefilter_by_key_hash(raw_df, corrections_df, "id"))),
        stage(corrections_df),
    )
