"""End-to-end landing, loading and harmonisation jobs that run on a directory of input tables."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.plans.staging import stage
from beatbook.schemas import RAW_FIELDS
from beatbook.sources import drift, feed, neighbours
from beatbook.sources.forces import FORCES
from beatbook.sources.ingestion import ingest_feeds, ingestion_report
from beatbook.sources.inputs import EXTRACT_DATE, read_input
from beatbook.sources.landing import LandingFolder
from beatbook.sources.lines import restore_archive, with_positions
from beatbook.sources.loader import Loader
from beatbook.storage.scratch import materialize
from beatbook.storage.warehouse import Warehouse

# Per force: (input table, staging function).
_FEEDS = {
    "metro": ("incident_raw", stage),
    "harbor": ("harbor_complaints", neighbours.stage_harbor),
    "shire": ("shire_reports", neighbours.stage_shire),
}
SOURCES = tuple(_FEEDS)


def land_month(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Land the month before ``run_date`` as CSV, then read the file back and return its contents."""
    landing = LandingFolder.temporary(spark)
    feed.land_month(
        read_input(spark, data_dir, "feed_records"),
        landing,
        Warehouse.temporary(spark),
        run_date,
    )
    fields = (*RAW_FIELDS, "location")
    return feed.read_landed(landing, fields).selectExpr(
        "file_key", "array_join(columns, ',') AS header", *fields
    )


def land_history(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Backfill every complete month as CSV and return the file manifest."""
    landing = LandingFolder.temporary(spark)
    feed.land_history(
        read_input(spark, data_dir, "feed_records"),
        landing,
        Warehouse.temporary(spark),
        run_date,
    )
    return feed.build_landing_manifest(landing)


def ingest_all_sources(
    spark: SparkSession, data_dir: str, run_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Land and load every complete month for all three forces, and reconcile each file with its raw rows."""
    landing = LandingFolder.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    ingest_feeds(
        read_fetched_feeds(spark, data_dir, SOURCES), landing, warehouse, run_date
    )
    return ingestion_report(landing, warehouse)


def read_fetched_feeds(
    spark: SparkSession, data_dir: str, sources: Collection[str]
) -> dict[str, DataFrame]:
    """Read the unprocessed feed records for the given forces."""
    return {
        source: read_input(spark, data_dir, FORCES[source].feed) for source in sources
    }


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first well-formed delivery of each landed path and return the raw table."""
    landing = LandingFolder.temporary(spark)
    loader = Loader(Warehouse.temporary(spark))
    restore_archive(read_input(spark, data_dir, "landed_lines"), landing)
    loader.load_folder(landing)
    return loader.raw_table()


def replace_reloaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each path's first delivery, then its redeliveries in replace mode, and return the raw table."""
    loader = Loader(Warehouse.temporary(spark), replace=True)
    archive = read_input(spark, data_dir, "landed_lines")
    first_deliveries = materialize(
        archive.groupBy("file_path").agg(F.min("delivered_at").alias("delivered_at"))
    )
    for join_type in ("left_semi", "left_anti"):
        loader.load_lines(
            with_positions(
                archive.join(first_deliveries, first_deliveries.columns, join_type)
            )
        )
    return loader.raw_table()


def load_history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader and return its log: each delivery's status and, if skipped, whether its content changed."""
    loader = Loader(Warehouse.temporary(spark))
    loader.load_lines(with_positions(read_input(spark, data_dir, "landed_lines")))
    return loader.history().drop("fingerprint")


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each landed file's columns with the previous file's."""
    return drift.detect_header_changes(read_input(spark, data_dir, "landed_lines"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's JSON fields and their types by month."""
    return drift.profile_fields(read_input(spark, data_dir, "feed_records"))


def stage_harbor_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the harbor force's staging table."""
    staged = neighbours.stage_harbor(read_input(spark, data_dir, "harbor_complaints"))
    return Warehouse.temporary(spark)[catalog.HARBOR_COMPLAINTS].replace(staged).read()


def stage_shire_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shire force's staging table."""
    staged = neighbours.stage_shire(read_input(spark, data_dir, "shire_reports"))
    return Warehouse.temporary(spark)[catalog.SHIRE_REPORTS].replace(staged).read()


def read_staged_feeds(
    spark: SparkSession, data_dir: str, sources: Collection[str]
) -> dict[str, DataFrame]:
    """Read and stage the given forces' input tables. The other forces' tables need not exist."""
    return {
        source: stage_fn(read_input(spark, data_dir, table))
        for source, (table, stage_fn) in _FEEDS.items()
        if source in sources
    }


def read_harmonised_feeds(
    spark: SparkSession, data_dir: str, sources: Collection[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the given forces' incidents and map them to the common schema."""
    crosswalk = read_input(spark, data_dir, "offense_crosswalk")
    return neighbours.harmonise(read_staged_feeds(spark, data_dir, sources), crosswalk)


def harmonise_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incident table for all three forces, with a common schema and categories."""
    return (
        neighbours.store_sources(
            Warehouse.temporary(spark), read_harmonised_feeds(spark, data_dir)
        )
        .read()
        .drop("year")
    )
