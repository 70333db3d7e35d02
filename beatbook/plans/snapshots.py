"""SCD Type 2 snapshots and point-in-time lookups for the crime type dimension."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.keys import CRIME_TYPE
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import timestamp_literal, utc_now
from beatbook.operators.type2 import to_open_versions, merge_versions
from beatbook.plans.dimensions import classify_crime_types, crime_type_totals
from beatbook.storage.scratch import materialize
from beatbook.storage.warehouse import Warehouse

# A change in any of these creates a new version. Counts and dates are not tracked, so they go stale in the history.
CHECKED_COLUMNS = (
    "crime_description",
    "severity_level",
    "is_violent_crime",
    "is_property_crime",
)


def take_snapshot(
    warehouse: Warehouse, crime_types: DataFrame, run_at: dt.datetime | None = None
) -> None:
    """Merge the ``crime_types`` dimension into the SCD Type 2 history table.

    Rerunning with the same ``run_at`` is a no-op. A new ``run_at`` must be later than all previous runs,
    since versions would otherwise end before they begin.
    """
    run_at = run_at or utc_now()
    table = warehouse[catalog.CRIME_TYPE_SNAPSHOT]
    previous_runs = [
        dt.datetime.fromisoformat(batch) for batch in table.version().batches
    ]
    if run_at not in previous_runs and any(run > run_at for run in previous_runs):
        raise ValueError(f"the history already has a run after {run_at}")
    incoming = to_open_versions(crime_types, "crime_type_key", run_at)
    history = table.read(if_missing=incoming.schema)
    table.replace(
        merge_versions(history, incoming, "crime_type_key", CHECKED_COLUMNS),
        batch=run_at.isoformat(),
    )


def backfill_snapshots(
    warehouse: Warehouse,
    staged: DataFrame,
    run_times: Sequence[dt.datetime],
    rules: OffenseRules = DEFAULT_RULES,
) -> None:
    """Backfill a snapshot for each run time, using only the rows loaded before it.

    The staged rows are scanned once, regardless of the number of runs.
    """
    run_times = sorted(run_times)
    first_run = sum(
        (
            (F.col("loaded_at") >= timestamp_literal(run_at)).cast("int")
            for run_at in run_times
        ),
        F.lit(0),
    )
    totals = crime_type_totals(staged, first_run.alias("first_run")).filter(
        F.col("first_run") < len(run_times)
    )
    run_indices = F.explode(F.sequence("first_run", F.lit(len(run_times) - 1)))
    crime_types = materialize(
        classify_crime_types(totals.withColumn("run", run_indices), rules, "run")
    )
    for run_index, run_at in enumerate(run_times):
        take_snapshot(
            warehouse, crime_types.filter(F.col("run") == run_index).drop("run"), run_at
        )


def with_type_as_of(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Join each incident to its point-in-time crime type version and to the type's current description.

    Both are equi-joins on the crime type, which has at most one candidate version per snapshot run.
    """
    versions = history.select(
        *CRIME_TYPE,
        F.col("valid_from").alias("version_from"),
        "valid_to",
        F.col("crime_description").alias("description_then"),
        F.col("severity_level").alias("severity_then"),
    )
    as_of_condition = F.expr(
        """incident.crime_category = version.crime_category AND incident.fbi_code = version.fbi_code
        AND version_from <= incident_timestamp AND (valid_to IS NULL OR incident_timestamp < valid_to)"""
    )
    current = history.filter("valid_to IS NULL").selectExpr(
        *CRIME_TYPE, "crime_description AS description_now"
    )
    incidents_as_of = (
        staged.select("id", "incident_timestamp", *CRIME_TYPE)
        .alias("incident")
        .join(versions.alias("version"), as_of_condition, "left")
        .select("incident.*", "version_from", "description_then", "severity_then")
    )
    return incidents_as_of.join(current, list(CRIME_TYPE), "left").select(
        *incidents_as_of.columns, "description_now"
    )
