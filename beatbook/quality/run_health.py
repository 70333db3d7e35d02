"""Build health metrics computed from the audit table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div, sum_if
from beatbook.functions.periods import epoch_micros, month_start
from beatbook.operators.ordered_groups import OrderedGroups
from beatbook.storage.scratch import materialize

_GROUP_COLUMNS = ["model_name", "month_start"]
_MICROS_PER_SECOND = 1_000_000
_PERCENTILES = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}


def run_health(audit: DataFrame) -> DataFrame:
    """Report runs, unfinished runs, masked failures and exact successful-run durations per model and month.

    A successful run also sets the finish time of earlier crashed runs. Among runs that share a finish time,
    only those with the latest start actually finished then; the others are counted as ``swept``.
    """
    is_finished = F.col("run_finished_at").isNotNull()
    run_counts = (
        audit.distinct()
        .groupBy("model_name", "run_finished_at", "run_started_at")
        .count()
    )
    # Aggregate to one row per finish time and month to keep window partitions small, even after a long outage.
    runs_by_finish = run_counts.groupBy(
        "model_name",
        "run_finished_at",
        month_start("run_started_at").alias("month_start"),
    ).agg(
        F.sum("count").alias("runs"),
        F.max("run_started_at").alias("last_start"),
        F.max_by("count", "run_started_at").alias("last_runs"),
    )
    is_latest = F.col("last_start") == F.max("last_start").over(
        Window.partitionBy("model_name", "run_finished_at")
    )
    runs_by_finish = materialize(
        runs_by_finish.withColumns(
            {
                "clean": F.when(is_finished & is_latest, F.col("last_runs")).otherwise(
                    0
                ),
                "micros": epoch_micros("run_finished_at") - epoch_micros("last_start"),
            }
        )
    )
    totals = materialize(
        runs_by_finish.groupBy(*_GROUP_COLUMNS).agg(
            F.sum("runs").alias("runs"),
            sum_if(~is_finished, "runs").alias("unfinished"),
            (sum_if(is_finished, "runs") - F.sum("clean")).alias("swept"),
            F.sum("clean").alias("clean_runs"),
        )
    )

    durations = (
        runs_by_finish.filter("clean > 0")
        .groupBy(*_GROUP_COLUMNS, "micros")
        .agg(F.sum("clean").alias("clean"))
    )
    by_duration = OrderedGroups(
        _GROUP_COLUMNS, "micros", floor_div(F.col("micros"), _MICROS_PER_SECOND)
    )
    percentiles = (
        by_duration.with_running_total(durations, F.col("clean"), "rank")
        .join(totals.select(*_GROUP_COLUMNS, "clean_runs"), _GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            *(
                (_percentile(q) / _MICROS_PER_SECOND).alias(name)
                for name, q in _PERCENTILES.items()
            )
        )
    )
    return totals.join(percentiles, _GROUP_COLUMNS, "left")


def _percentile(q: float) -> Column:
    """Aggregate ranked durations to the linearly interpolated value at position ``q * (n - 1)``."""
    position = q * (F.col("clean_runs") - 1)
    lower = F.min(F.when(F.col("rank") > F.floor(position), F.col("micros")))
    upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col("micros")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
