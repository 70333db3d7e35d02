"""Upsert corrections into the current incidents and report the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes.current import INCIDENT_COLUMNS, build_current_table
from beatbook.changes.withdrawals import is_withdrawn, read_latest_notices
from beatbook.functions.arithmetic import sum_if
from beatbook.functions.periods import month_partition
from beatbook.operators.combining import union_all
from beatbook.plans.marts import YEARLY_KEY, compute_yearly_mart
from beatbook.storage.scratch import materialize
from beatbook.storage.tables import get_partition_names
from beatbook.storage.warehouse import Warehouse

_COMPARED_COLUMNS = tuple(
    column
    for column in INCIDENT_COLUMNS
    if column not in ("id", "updated_on", "loaded_at")
)


def plan_merge(current_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return each corrected id's existing row (``old``, if any), latest correction (``new``) and merge ``action``.

    An unmatched id is INSERTED. A matched id is UPDATED only if the correction has a strictly later
    ``updated_on``, with null treated as earliest; otherwise the correction is STALE.
    """
    source_df = materialize(build_current_table(corrections_df))
    # Semi join on the few corrected ids to filter the large table before it is shuffled.
    matched_df = current_df.join(source_df.select("id"), "id", "left_semi")
    action_sql = """CASE
        WHEN old IS NULL THEN 'INSERTED'
        WHEN coalesce(new.updated_on > old.updated_on, new.updated_on IS NOT NULL) THEN 'UPDATED'
        ELSE 'STALE'
    END AS action"""
    joined_df = source_df.selectExpr("id", "struct(*) AS new").join(
        matched_df.selectExpr("id", "struct(*) AS old"), "id", "left"
    )
    return joined_df.selectExpr("id", action_sql, "old", "new")


def merge_corrections(warehouse: Warehouse, corrections_df: DataFrame) -> None:
    """Atomically upsert staged corrections into the current incident table, and log the merge plan.

    Only month partitions that lose or gain a row are rewritten. Merging the same rows again marks them stale.
    Versions that the source has withdrawn are skipped and logged with the action WITHDRAWN.
    """
    table = warehouse[catalog.CURRENT_INCIDENTS]
    with_notices_df = plan_merge(table.read(), corrections_df).join(
        read_latest_notices(warehouse), "id", "left"
    )
    action = F.when(is_withdrawn("new.updated_on"), "WITHDRAWN").otherwise(
        F.col("action")
    )
    plan_df = (
        warehouse[catalog.MERGE_LOG]
        .replace(with_notices_df.withColumn("action", action).drop("withdrawn_at"))
        .read()
    )
    replaced_df = _get_replaced_rows(plan_df)
    upserted_df = _get_upserted_rows(plan_df)
    partition_expr = month_partition("incident_date")
    if affected_months := get_partition_names(
        replaced_df.union(upserted_df), partition_expr
    ):
        unchanged_df = table.read(affected_months).join(
            replaced_df.select("id"), "id", "left_anti"
        )
        table.replace_partitions(
            affected_months, unchanged_df.unionByName(upserted_df), partition_expr
        )


def read_merged_incidents(warehouse: Warehouse) -> DataFrame:
    """Read the current incidents, each with its ``action`` from the last merge."""
    actions_df = warehouse[catalog.MERGE_LOG].read().select("id", "action")
    incidents_df = (
        warehouse[catalog.CURRENT_INCIDENTS].read().join(actions_df, "id", "left")
    )
    return incidents_df.selectExpr(
        *INCIDENT_COLUMNS, "coalesce(action, 'UNTOUCHED') AS action"
    )


def get_field_changes(plan_df: DataFrame) -> DataFrame:
    """Return one row per updated incident and column whose typed value changed."""
    differences_sql = ", ".join(
        f"""if(old.{column} <=> new.{column}, NULL, struct('{column}' AS column_name,
        CASE WHEN old.{column} IS NULL THEN 'filled' WHEN new.{column} IS NULL THEN 'cleared'
        ELSE 'changed' END AS kind))""" for column in _COMPARED_COLUMNS
    )
    return (
        plan_df.filter("action = 'UPDATED'")
        .withColumn("differences", F.expr(f"array_compact(array({differences_sql}))"))
        .selectExpr(
            "id",
            "inline(differences)",
            "old.updated_on AS old_updated_on",
            "new.updated_on AS new_updated_on",
            "bigint(size(differences)) AS columns_changed",
        )
    )


def compute_yearly_restatement(current_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return before and after metrics for the yearly mart groups that the planned merge changes.

    The new metrics are derived by subtracting the replaced rows and adding the upserted rows, so the
    current incidents are aggregated only once.
    """
    plan_df = materialize(plan_df)
    signed_inputs = (
        (current_df, True, 1),
        (_get_replaced_rows(plan_df), False, -1),
        (_get_upserted_rows(plan_df), False, 1),
    )
    signed_totals_df = union_all(
        compute_yearly_mart(df).withColumns(
            {"is_published": F.lit(is_published), "sign": F.lit(sign)}
        )
        for df, is_published, sign in signed_inputs
    )
    metric_columns = {
        "incidents": "total_incidents",
        "arrests": "arrests",
        "domestic": "domestic_incidents",
    }
    aggregations = []
    for metric, column in metric_columns.items():
        aggregations.append(
            sum_if(F.col("is_published"), column).alias(f"{metric}_before")
        )
        aggregations.append(
            F.sum(F.col("sign") * F.col(column)).alias(f"{metric}_after")
        )
    change_sql = "CASE WHEN incidents_before = 0 THEN 'ADDED' WHEN incidents_after = 0 THEN 'REMOVED' ELSE 'CHANGED' END"
    has_changed = " OR ".join(
        f"{metric}_before != {metric}_after" for metric in metric_columns
    )
    return (
        signed_totals_df.groupBy(*YEARLY_KEY)
        .agg(*aggregations)
        .filter(has_changed)
        .withColumn("change", F.expr(change_sql))
    )


def _get_replaced_rows(plan_df: DataFrame) -> DataFrame:
    return plan_df.filter("action = 'UPDATED'").select("old.*")


def _get_upserted_rows(plan_df: DataFrame) -> DataFrame:
    row = F.col("new").withField(
        "versions", F.expr("new.versions + coalesce(old.versions, 0)")
    )
    return (
        plan_df.filter("action IN ('INSERTED', 'UPDATED')")
        .select(row.alias("row"))
        .select("row.*")
    )
