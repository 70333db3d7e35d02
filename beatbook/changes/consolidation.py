"""Keep the current incidents, version history, surrogate keys and daily mart in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes.arrivals import assign_surrogate_keys
from beatbook.changes.corrections import merge_corrections
from beatbook.changes.current import write_current_table
from beatbook.changes.history import build_version_history
from beatbook.changes.upkeep import refresh_daily_mart
from beatbook.changes.withdrawals import remove_withdrawn
from beatbook.functions.arithmetic import to_wide_integer
from beatbook.functions.keys import id_bucket
from beatbook.operators.combining import union_all
from beatbook.plans.staging import stage
from beatbook.schemas import RAW_INCIDENTS
from beatbook.storage.scratch import materialize, short_lived_scratch
from beatbook.storage.tables import get_partition_names
from beatbook.storage.warehouse import Warehouse


def consolidate_all(warehouse: Warehouse) -> None:
    """Rebuild the current incidents, history, keys and daily mart from all raw rows, corrections and withdrawals."""
    write_current_table(warehouse, stage(warehouse[catalog.RAW_INCIDENTS].read()))
    if warehouse[catalog.RAW_CORRECTIONS].exists():
        merge_corrections(warehouse, stage(warehouse[catalog.RAW_CORRECTIONS].read()))
    if warehouse[catalog.WITHDRAWALS].exists():
        remove_withdrawn(warehouse)
    staged_df = stage(_read_all_loads(warehouse))
    warehouse[catalog.INCIDENT_HISTORY].replace(
        build_version_history(staged_df), id_bucket()
    )
    assign_surrogate_keys(warehouse, staged_df)
    refresh_daily_mart(warehouse)


def apply_corrections(warehouse: Warehouse, corrections_df: DataFrame) -> None:
    """Append raw corrections and propagate them to the current incidents, history, keys and daily mart.

    The batch is identified by its row count and checksum, so a repeated or resumed run appends it only once.
    """
    row_count, checksum = corrections_df.agg(
        F.count("*"), F.sum(to_wide_integer(F.xxhash64(F.to_json(F.struct("*")))))
    ).first()
    warehouse[catalog.RAW_CORRECTIONS].append(
        corrections_df, batch=f"{row_count} rows with checksum {checksum}"
    )
    merge_corrections(warehouse, stage(corrections_df))
    _rebuild_histories(warehouse, corrections_df)
    assign_surrogate_keys(warehouse, stage(corrections_df))
    refresh_daily_mart(warehouse)


def _rebuild_histories(warehouse: Warehouse, corrections_df: DataFrame) -> None:
    """Rebuild the full history of each corrected id, since a late-arriving version can fall anywhere in it."""
    table = warehouse[catalog.INCIDENT_HISTORY]
    with short_lived_scratch(warehouse.spark):
        ids_df = materialize(corrections_df.select("id").distinct())
        rebuilt_df = build_version_history(
            materialize(
                stage(_read_all_loads(warehouse).join(ids_df, "id", "left_semi"))
            )
        )
        buckets = get_partition_names(ids_df, id_bucket())
        unchanged_df = table.read(buckets).join(ids_df, "id", "left_anti")
        table.replace_partitions(
            buckets, unchanged_df.unionByName(rebuilt_df), id_bucket()
        )


def _read_all_loads(warehouse: Warehouse) -> DataFrame:
    corrections_df = warehouse[catalog.RAW_CORRECTIONS].read(if_missing=RAW_INCIDENTS)
    return union_all([warehouse[catalog.RAW_INCIDENTS].read(), corrections_df])
