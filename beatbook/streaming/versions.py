"""Streaming jobs that need state for every incident they have processed.

This state is as large as the data, so it is kept in Parquet tables rather than Spark's state store.
Each micro-batch is pre-aggregated to avoid skew from hot ids, and then joined with only the
relevant partitions of the state table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes.current import get_precedence_columns
from beatbook.functions.arithmetic import sum_if
from beatbook.functions.keys import all_not_null, id_bucket
from beatbook.functions.periods import month_partition, month_start
from beatbook.plans.staging import STAGED_COLUMNS, stage
from beatbook.storage.scratch import materialize
from beatbook.storage.tables import get_nearby_month_partitions, get_partition_names
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming.runner import run_stream

# The columns that determine which version of an id is counted, and in which group.
COUNTED_VERSION = get_precedence_columns(
    ["incident_date", "police_district", "crime_category", "was_arrested"]
)


def drop_repeats(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Deduplicate staged rows across batches, appending each distinct row with its first load time.

    The output table also serves as the deduplication state. Duplicates share their incident month, id and
    timestamps, so only stored rows that match the batch on these are read in full and compared with it.
    """
    table = warehouse[catalog.DEDUPLICATED_VERSIONS]
    month = month_partition("incident_date")
    key_hash = F.xxhash64("id", "incident_timestamp", "updated_on").alias("likeness")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        rows = stage(batch_df).selectExpr(
            *STAGED_COLUMNS, "loaded_at AS first_loaded_at", "true AS is_new"
        )
        if table.exists():
            batch_keys_df = materialize(
                rows.select("incident_date", key_hash), warehouse.spark
            )
            stored_df = table.read(get_partition_names(batch_keys_df, month)).select(
                "*", key_hash
            )
            stored_hashes_df, batch_hashes_df = (
                df.select("likeness").distinct() for df in (stored_df, batch_keys_df)
            )
            shared_hashes_df = materialize(
                stored_hashes_df.join(batch_hashes_df, "likeness")
            )
            candidates_df = stored_df.join(
                shared_hashes_df, "likeness", "left_semi"
            ).drop("likeness")
            rows = rows.unionByName(candidates_df.withColumn("is_new", F.lit(False)))
        versions_df = rows.groupBy(*STAGED_COLUMNS).agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.bool_and("is_new").alias("is_new"),
        )
        table.append(versions_df.filter("is_new").drop("is_new"), month, batch_id)

    run_stream(raw, warehouse, "drop_repeats", write_batch, interval)


def restate_counts(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Maintain monthly counts in which each id is counted once, using its latest version.

    A row that supersedes its id's latest version decrements the old group and increments the new one.
    Counts are committed before the new versions, so a retried batch either sees the same previous versions
    or is a no-op. Versions are bucketed by id, and superseded ones are removed when a bucket is compacted.
    """
    counts_table = warehouse[catalog.MONTHLY_COUNTS]
    versions_table = warehouse[catalog.LATEST_VERSIONS]
    group_keys = ("month_start", "police_district", "crime_category")

    def write_batch(rows: DataFrame, batch_id: str) -> None:
        incoming_df = materialize(_get_latest_versions(rows), warehouse.spark)
        stored_df = versions_table.read(
            get_partition_names(incoming_df, id_bucket()), incoming_df.schema
        )
        previous_df = _get_latest_versions(
            stored_df.join(incoming_df, "id", "left_semi")
        ).withColumnRenamed("version", "beaten")
        updates_df = materialize(
            incoming_df.join(previous_df, "id", "left").filter(
                "beaten IS NULL OR version > beaten"
            )
        )
        deltas_df = (
            updates_df.selectExpr("stack(2, version, 1L, beaten, -1L) AS (moved, sign)")
            .filter("moved IS NOT NULL")
            .select(
                "moved.*",
                month_start("moved.incident_date").alias("month_start"),
                "sign",
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("sign").alias("incidents"),
                sum_if(F.col("was_arrested"), "sign").alias("arrests"),
            )
        )
        totals_df = (
            deltas_df.unionByName(counts_table.read(if_missing=deltas_df.schema))
            .groupBy(*group_keys)
            .agg(
                F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")
            )
        )
        counts_table.replace(totals_df.filter("incidents > 0"), batch=batch_id)
        versions_table.append(updates_df.drop("beaten"), id_bucket(), batch_id).compact(
            reduce=_get_latest_versions
        )

    versions_df = (
        stage(raw)
        .filter("id IS NOT NULL")
        .select("id", F.struct(*COUNTED_VERSION).alias("version"))
    )
    run_stream(versions_df, warehouse, "restate_counts", write_batch, interval)


def follow_up_arrests(
    incidents: DataFrame,
    corrections: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    within_days: int = 180,
) -> None:
    """Join two streams: incidents loaded without an arrest, and later corrections that record one.

    Spark's stream-stream join would produce the Cartesian product of each id's duplicates on both sides.
    Here each side is aggregated to one row per id and load before the join. State never expires, so either
    stream may run arbitrarily far ahead of the other.
    """
    observations_table = warehouse[catalog.ARREST_OBSERVATIONS]
    followups_table = warehouse[catalog.ARREST_FOLLOWUPS]

    def write_batch(rows: DataFrame, batch_id: str) -> None:
        # Per id and load, the earliest non-arrest update and the latest arrest update cover all possible matches.
        updated_on_agg = F.expr(
            "if(was_arrested, max(updated_on), min(updated_on)) AS updated_on"
        )
        new_df = materialize(
            rows.groupBy("id", "was_arrested", "loaded_at").agg(updated_on_agg),
            warehouse.spark,
        )
        months = get_nearby_month_partitions(new_df, "loaded_at", within_days)
        nearby_df = observations_table.append(
            new_df, month_partition("loaded_at"), batch_id
        ).read(months)
        matches_df = (
            _join_arrest_followups(new_df, nearby_df, within_days)
            .union(_join_arrest_followups(nearby_df, new_df, within_days))
            .distinct()
        )
        new_matches_df = matches_df.join(
            followups_table.read(months, matches_df.schema),
            matches_df.columns,
            "left_anti",
        )
        followups_table.append(
            new_matches_df, month_partition("arrest_loaded_at"), batch_id
        )

    combined_df = (
        stage(incidents)
        .filter("NOT was_arrested")
        .union(stage(corrections).filter("was_arrested"))
    )
    valid_df = combined_df.filter(all_not_null("id", "updated_on")).select(
        "id", "was_arrested", "loaded_at", "updated_on"
    )
    run_stream(valid_df, warehouse, "follow_up_arrests", write_batch, interval)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("version").alias("version"))


def _join_arrest_followups(
    earlier_df: DataFrame, later_df: DataFrame, within_days: int
) -> DataFrame:
    """Join non-arrest rows in ``earlier_df`` to subsequent arrests in ``later_df`` loaded within ``within_days``."""
    open_df = earlier_df.filter("NOT was_arrested").selectExpr(
        "id", "loaded_at AS open_loaded_at", "updated_on AS opened"
    )
    arrests_df = later_df.filter("was_arrested").selectExpr(
        "id", "loaded_at AS arrest_loaded_at", "updated_on AS arrested"
    )
    return (
        open_df.join(arrests_df, "id")
        .filter("arrested > opened")
        .filter(
            f"arrest_loaded_at BETWEEN open_loaded_at AND open_loaded_at + INTERVAL {within_days} DAYS"
        )
        .withColumn(
            "days_between",
            F.datediff("arrest_loaded_at", "open_loaded_at").cast("bigint"),
        )
        .drop("opened", "arrested")
    )
