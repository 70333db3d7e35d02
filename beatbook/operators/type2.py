"""Merge the current state of a slowly changing dimension (SCD) into its type 2 history."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.periods import timestamp_literal


def to_open_versions(current_df: DataFrame, key: str, run_at: dt.datetime) -> DataFrame:
    """Add the SCD columns that make each row an open version, valid from ``run_at``."""
    version_key = F.concat(
        F.coalesce(key, F.lit("")), F.lit(f"|{run_at.isoformat(' ', 'seconds')}")
    )
    return current_df.withColumns(
        {
            "scd_id": F.md5(version_key),
            "updated_at": timestamp_literal(run_at),
            "valid_from": timestamp_literal(run_at),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )


def merge_versions(
    history_df: DataFrame, incoming_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge the newer versions in ``incoming_df`` into the history by comparing them with its open rows.

    A new key is inserted. A key whose ``tracked_cols`` changed has its open row closed and the incoming
    version inserted. All other rows are unchanged, even if their key is missing from ``incoming_df``. A null
    key never matches, so it is inserted every time. A key has one open row and one incoming version, so
    each window partition holds at most two rows.
    """
    versions_df = history_df.unionByName(incoming_df)
    is_compared = F.col("valid_to").isNull() & F.col(key).isNotNull()
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    changes_df = (
        versions_df.filter(is_compared)
        .withColumn(
            "_is_repeat", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("NOT _is_repeat")
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )
    return versions_df.filter(~is_compared).unionByName(changes_df.drop("_is_repeat"))
