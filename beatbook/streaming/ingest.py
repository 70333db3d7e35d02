"""Continuous ingestion: from the landing folder through the raw table into a staged table."""

from pyspark.sql import DataFrame

from beatbook import catalog
from beatbook.plans.staging import STAGED_COLUMNS, stage
from beatbook.sources.forces import METRO
from beatbook.sources.landing import LandingFolder
from beatbook.sources.loader import Loader
from beatbook.storage.tables import create_empty_df
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming.runner import run_stream


def auto_ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 10_000,
    pattern: str | None = None,
) -> None:
    """Load and stage files as they arrive in the landing folder.

    The stream contains only the paths of new files; the loader reads them in parallel. A malformed file
    is skipped and logged as ABORTED, and does not stop the stream. A stream reports each path only
    once, so aborted files are retried at startup and with every batch in case they were repaired in place.
    """

    def append_staged(raw_df: DataFrame, batch_id: str) -> None:
        warehouse[catalog.INGESTED_INCIDENTS].append(
            _stage_with_file_path(raw_df), batch=batch_id
        )

    loader = Loader(warehouse, pattern, on_loaded=append_staged)

    def load_batch(new_files_df: DataFrame, _: str) -> None:
        loader.retry_aborted(landing)
        # The collect is bounded: a batch contains at most ``files_per_batch`` paths.
        if paths := [row.place for row in new_files_df.collect()]:
            loader.load_folder(landing, sorted(set(paths)))

    loader.retry_aborted(landing)
    run_stream(
        landing.watch(files_per_batch), warehouse, "auto_ingest", load_batch, interval
    )


def read_ingested_incidents(warehouse: Warehouse) -> DataFrame:
    """Read the staged rows ingested so far, each with its ``file_path``."""
    schema = _stage_with_file_path(
        create_empty_df(warehouse.spark, METRO.raw_schema)
    ).schema
    return warehouse[catalog.INGESTED_INCIDENTS].read(if_missing=schema)


def _stage_with_file_path(raw_df: DataFrame) -> DataFrame:
    return stage(raw_df).selectExpr("file_path", *STAGED_COLUMNS)
