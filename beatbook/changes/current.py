"""Deduplicate the append-only raw layer to the latest version of each incident."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.periods import month_partition
from beatbook.operators.selection import top_row_per_key
from beatbook.plans.staging import STAGED_COLUMNS, read_staged
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import Warehouse

INCIDENT_COLUMNS = (*STAGED_COLUMNS, "block", "loaded_at")

# Order by update time first, so a late-arriving old version cannot replace a newer one. The remaining
# columns are tie-breakers that make the result independent of the input order.
_RECENCY_COLUMNS = ("updated_on", "loaded_at")
_PRECEDENCE_COLUMNS = tuple(dict.fromkeys((*_RECENCY_COLUMNS, *INCIDENT_COLUMNS[1:])))


def get_precedence_columns(
    columns: Iterable[str] = INCIDENT_COLUMNS,
) -> tuple[str, ...]:
    """Return the shortest prefix of the deduplication sort order that covers the given columns.

    Rows that tie on the prefix are equal in those columns, so the rest need not be read, cast or shuffled.
    """
    return _PRECEDENCE_COLUMNS[
        : 1
        + max(_PRECEDENCE_COLUMNS.index(column) for column in columns if column != "id")
    ]


def current_incidents(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given columns from the latest version of each incident."""
    return top_row_per_key(
        staged_df.filter("id IS NOT NULL"), ["id"], get_precedence_columns(columns)
    ).select("id", *columns)


def build_current_table(staged_df: DataFrame) -> DataFrame:
    """Return all columns of each incident's latest version, with the incident's row count as ``versions``."""
    latest_row = F.max(F.struct(*get_precedence_columns())).alias("winner")
    latest_df = (
        staged_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(latest_row, F.count("*").alias("versions"))
    )
    return latest_df.select("id", "winner.*", "versions").selectExpr(
        *INCIDENT_COLUMNS, "versions"
    )


def write_current_table(warehouse: Warehouse, staged_df: DataFrame) -> Table:
    """Overwrite the current incident table, partitioned by month to limit how much a merge rewrites."""
    return warehouse[catalog.CURRENT_INCIDENTS].replace(
        build_current_table(staged_df), month_partition("incident_date")
    )


def read_current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Apply ``current_incidents`` to the raw incidents in ``data_dir``, using one scan and one shuffle."""
    return current_incidents(read_staged(spark, data_dir), *columns)
