"""End-to-end data quality jobs, each run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.changes.current import read_current
from beatbook.operators.combining import union_all
from beatbook.plans import dimensions
from beatbook.plans.queries import create_built_warehouse
from beatbook.plans.staging import read_staged
from beatbook.quality import coverage, diagnostics, gates
from beatbook.quality.data_tests import run_tests, store_failures
from beatbook.quality.documentation import build_column_catalog
from beatbook.quality.duplicates import DUPLICATE_REPORT_KEY, report_clusters
from beatbook.quality.run_health import run_health
from beatbook.sources.inputs import read_input
from beatbook.sources.queries import read_harmonised_feeds, read_staged_feeds
from beatbook.storage.warehouse import Warehouse


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report the failures of every declared test."""
    return run_tests(create_built_warehouse(spark, data_dir))


def data_test_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and store the rows and values that fail its declared tests."""
    return store_failures(create_built_warehouse(spark, data_dir)).read()


def document_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list its columns with their types, descriptions and declared tests."""
    return build_column_catalog(create_built_warehouse(spark, data_dir))


def stage_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cast failures that would abort strict staging, by load and column."""
    return gates.check_conversions(
        Warehouse.temporary(spark), read_input(spark, data_dir, "incident_raw")
    )


def quarantine_bad_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return them with the rules they violate."""
    quarantined = gates.quarantine(
        Warehouse.temporary(spark), read_input(spark, data_dir, "incident_raw")
    )
    incident_columns = (
        "id",
        "case_number",
        "incident_timestamp",
        "incident_year",
        "crime_category",
        "updated_on",
    )
    return quarantined.select(
        *incident_columns, "latitude", "longitude", "loaded_at", "reasons"
    )


def dq_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the staged table's not-null tests, each with its cause."""
    return gates.find_not_null_failures(read_input(spark, data_dir, "incident_raw"))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates, areas and crime types in the corrections that are missing from the raw incidents' dimensions."""
    staged = read_staged(spark, data_dir)
    return gates.find_orphan_values(
        read_staged(spark, data_dir, "incident_corrections"),
        dimensions.build_date_spine(staged),
        dimensions.location_dimension(staged),
        dimensions.crime_type_dimension(staged),
    )


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and classify them as repeats, revisions or conflicts."""
    return diagnostics.find_duplicate_ids(read_staged(spark, data_dir))


def dq_unlisted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that default to the lowest severity because no rule matches them."""
    return diagnostics.unlisted_categories(read_staged(spark, data_dir))


def dq_null_key_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the causes of null dimension keys in fact rows, by month."""
    return diagnostics.null_key_causes(read_staged(spark, data_dir))


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reconcile totals across its layers."""
    return diagnostics.reconcile_layers(create_built_warehouse(spark, data_dir))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field in every load."""
    return diagnostics.profile_columns(read_input(spark, data_dir, "incident_raw"))


def dq_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a feed's incident volume was zero, abnormally low or abnormally high."""
    return coverage.volume_anomalies(
        union_all(read_harmonised_feeds(spark, data_dir, ("metro", "harbor")).values())
    )


def dq_crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unused crosswalk mappings for the neighbouring forces' offense descriptions."""
    feeds = read_staged_feeds(spark, data_dir, ("harbor", "shire"))
    return coverage.crosswalk_coverage(
        feeds, read_input(spark, data_dir, "offense_crosswalk")
    )


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run counts, masked failures and durations per model and month."""
    return run_health(read_input(spark, data_dir, "run_audit"))


def duplicate_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current incidents that describe the same event."""
    return report_clusters(
        read_current(spark, data_dir, "case_number", *DUPLICATE_REPORT_KEY)
    )
