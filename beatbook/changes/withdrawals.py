"""Delete incidents that the source has withdrawn.

A notice withdraws every version of its id updated at or before the withdrawal time. Notices are stored as
tombstones, so merging a withdrawn version again does not restore the incident, but merging a later version does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook import catalog
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import month_partition
from beatbook.storage.scratch import materialize, short_lived_scratch
from beatbook.storage.tables import get_partition_names
from beatbook.storage.warehouse import Warehouse

_NOTICE_SCHEMA = "id string, withdrawn_at timestamp_ntz"


def apply_withdrawal_notices(warehouse: Warehouse, notices_df: DataFrame) -> None:
    """Store notices with a new id or a later timestamp, and delete their incidents from the current table.

    Duplicates and notices with a null id or timestamp are ignored. An interrupted run is safe to rerun.
    """
    incoming_df = _get_latest_notices(
        notices_df.filter(all_not_null("id", "withdrawn_at"))
    )
    existing_df = read_latest_notices(warehouse).withColumnRenamed(
        "withdrawn_at", "known_at"
    )
    new_notices_df = incoming_df.join(existing_df, "id", "left").filter(
        "known_at IS NULL OR withdrawn_at > known_at"
    )
    warehouse[catalog.WITHDRAWALS].append(new_notices_df.drop("known_at"))
    remove_withdrawn(warehouse)


def remove_withdrawn(warehouse: Warehouse) -> None:
    """Atomically apply all stored notices to the current table, rewriting only month partitions with deletions."""
    table = warehouse[catalog.CURRENT_INCIDENTS]
    partition_expr = month_partition("incident_date")
    with short_lived_scratch(warehouse.spark):
        with_notices_df = table.read().join(read_latest_notices(warehouse), "id")
        withdrawn_df = materialize(
            with_notices_df.filter(is_withdrawn("updated_on")).select(
                "id", "incident_date"
            )
        )
        if affected_months := get_partition_names(withdrawn_df, partition_expr):
            table.replace_partitions(
                affected_months,
                table.read(affected_months).join(withdrawn_df, "id", "left_anti"),
                partition_expr,
            )


def read_latest_notices(warehouse: Warehouse) -> DataFrame:
    """Read each withdrawn ``id`` with its latest ``withdrawn_at``."""
    return _get_latest_notices(
        warehouse[catalog.WITHDRAWALS].read(
            if_missing=StructType.fromDDL(_NOTICE_SCHEMA)
        )
    )


def is_withdrawn(updated_on_column: str) -> Column:
    """Return whether ``withdrawn_at`` is at or after the update time. A null update time is treated as earliest."""
    return F.expr(
        f"coalesce(withdrawn_at >= {updated_on_column}, withdrawn_at IS NOT NULL)"
    )


def _get_latest_notices(notices_df: DataFrame) -> DataFrame:
    return notices_df.groupBy("id").agg(F.max("withdrawn_at").alias("withdrawn_at"))
