"""Land multiple forces' feeds concurrently and load each into its own raw table."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.combining import union_all
from beatbook.session import run_concurrently
from beatbook.sources.feed import land_history, read_landed
from beatbook.sources.forces import FORCES
from beatbook.sources.landing import LandingFolder
from beatbook.sources.loader import Loader
from beatbook.storage.warehouse import Warehouse


def ingest_feeds(
    feeds: Mapping[str, DataFrame],
    landing: LandingFolder,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
) -> None:
    """Land and load every complete month that has not been ingested yet, for each force in ``feeds``.

    A failure in one force does not block the others. A rerun resumes each force where it stopped.
    """

    def ingest_force(force_name: str) -> None:
        land_history(
            feeds[force_name], landing, warehouse, run_date, FORCES[force_name]
        )
        Loader(warehouse, force=FORCES[force_name]).load_folder(landing, [force_name])

    run_concurrently(warehouse.spark, ingest_force, feeds)


def ingestion_report(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Reconcile each landed monthly file with the rows loaded into its force's raw table, one row per file."""
    landed_counts = (
        read_landed(landing, [])
        .groupBy("file_key", "columns")
        .agg(F.count("*").alias("records"))
    )
    loaded_counts = union_all(
        Loader(warehouse, force=force)
        .raw_table()
        .groupBy(F.col("file_path").alias("file_key"))
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct(force.id_field).alias("distinct_ids"),
            F.count_if(F.expr(force.latitude) != "").alias("with_latitude"),
        )
        for force in FORCES.values()
    )
    return (
        landed_counts.join(loaded_counts, "file_key", "left")
        .fillna(0)
        .select(
            F.substring_index("file_key", "/", 1).alias("source"),
            F.regexp_replace("file_key", r".*(\d{4})(\d\d)01\.csv", "$1-$2-01")
            .try_cast("date")
            .alias("month_start"),
            "file_key",
            F.array_join("columns", ",").alias("header"),
            "records",
            *loaded_counts.columns[1:],
        )
    )
