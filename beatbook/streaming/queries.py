"""Entry points that run each streaming job to completion over a folder of input tables.

The tables are replayed in ``waves`` of loads, and the job stops and resumes between them.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook import catalog
from beatbook.changes.current import INCIDENT_COLUMNS
from beatbook.functions.keys import AREA, CRIME_TYPE
from beatbook.operators.combining import union_all
from beatbook.operators.partitioning import split_time_ranges
from beatbook.plans.staging import STAGED_COLUMNS, raw_fields
from beatbook.sources.inputs import read_input
from beatbook.sources.landing import LandingFolder
from beatbook.sources.lines import restore_archive
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming import aggregates, ingest, routing, versions
from beatbook.streaming.replay import replay_loads

WAVES = 2

_RAW = "incident_raw"
_CORRECTIONS = "incident_corrections"


def stream_auto_ingest(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Ingest the landing folder as a file stream and return the staged rows."""
    landing = LandingFolder.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    archive_df = read_input(spark, data_dir, "landed_lines")
    for wave_filter in split_time_ranges(archive_df, "delivered_at", waves):
        restore_archive(archive_df.filter(wave_filter), landing)
        ingest.auto_ingest(landing, warehouse)
    return ingest.read_ingested_incidents(warehouse)


def stream_daily_mart(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the daily mart, built incrementally from the stream of raw rows."""
    columns = ("incident_date", *AREA, *CRIME_TYPE, "was_arrested", "is_domestic")
    loads_df = _read_loads(spark, data_dir, [_RAW], columns)
    return _replay_into_warehouse(aggregates.keep_daily_mart, [loads_df], waves)[
        catalog.LIVE_DAILY_MART
    ].read()


def stream_beat_bursts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return alerts for beats with several violent incidents in a 24-hour sliding window."""
    loads_df = _read_loads(
        spark, data_dir, [_RAW], ("id", "beat", "incident_timestamp", "crime_category")
    )
    return _replay_into_warehouse(aggregates.alert_on_bursts, [loads_df], waves)[
        catalog.BURST_ALERTS
    ].read()


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return incident versions deduplicated across loads."""
    loads_df = _read_loads(spark, data_dir, [_RAW], STAGED_COLUMNS)
    return _replay_into_warehouse(versions.drop_repeats, [loads_df], waves)[
        catalog.DEDUPLICATED_VERSIONS
    ].read()


def stream_restated_counts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return monthly counts, restated as corrections move incidents between groups."""
    loads_df = _read_loads(
        spark, data_dir, [_RAW, _CORRECTIONS], ("id", *versions.COUNTED_VERSION)
    )
    return _replay_into_warehouse(versions.restate_counts, [loads_df], waves)[
        catalog.MONTHLY_COUNTS
    ].read()


def stream_late_row_routing(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return a summary of each load's on-time, late, early and undated rows."""
    loads_df = _read_loads(spark, data_dir, [_RAW, _CORRECTIONS], INCIDENT_COLUMNS)
    return routing.build_routing_report(
        _replay_into_warehouse(routing.route_rows, [loads_df], waves)
    )


def stream_arrest_followups(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Return the arrests recorded by corrections after an incident was loaded without one."""
    columns = ("id", "was_arrested", "updated_on")
    tables = [
        _read_loads(spark, data_dir, [name], columns) for name in (_RAW, _CORRECTIONS)
    ]
    return _replay_into_warehouse(versions.follow_up_arrests, tables, waves)[
        catalog.ARREST_FOLLOWUPS
    ].read()


def _read_loads(
    spark: SparkSession, data_dir: str, tables: Sequence[str], staged: Sequence[str]
) -> DataFrame:
    """Union the tables, selecting ``loaded_at`` and the raw fields needed to derive the ``staged`` columns."""
    return union_all(read_input(spark, data_dir, name) for name in tables).select(
        "loaded_at", *raw_fields(staged)
    )


def _replay_into_warehouse(
    job: Callable[..., None], tables: Sequence[DataFrame], waves: int
) -> Warehouse:
    warehouse = Warehouse.temporary(tables[0].sparkSession)
    replay_loads(tables, waves, partial(job, warehouse=warehouse))
    return warehouse
