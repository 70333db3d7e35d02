"""Build the SCD Type 2 history of each incident from all loaded versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.changes.current import get_precedence_columns
from beatbook.functions.arithmetic import floor_div, share_of_partition
from beatbook.functions.conversions import canonical
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import MICROS_PER_HOUR, epoch_micros
from beatbook.operators.ordered_groups import OrderedGroups, find_hot_keys
from beatbook.operators.selection import top_row_per_key
from beatbook.storage.scratch import materialize

TRACKED_COLUMNS = (
    "incident_timestamp",
    "crime_category",
    "fbi_code",
    "police_district",
    "community_area",
    "ward",
    "was_arrested",
)


def build_version_history(
    staged_df: DataFrame, rows_per_task: int = 100_000
) -> DataFrame:
    """Return one row per ``updated_on`` interval in which an incident's tracked columns were unchanged.

    Non-skewed ids need one shuffle. A hot key with more than about ``rows_per_task`` rows, such as a
    placeholder id, is split into hourly buckets and processed across many tasks.
    """
    order_columns = get_precedence_columns(TRACKED_COLUMNS)
    versions_df = staged_df.filter("id IS NOT NULL").select("id", *order_columns)
    hot_ids_df = find_hot_keys(versions_df, "id", rows_per_task)

    def deduplicate_updates(df: DataFrame) -> DataFrame:
        deduplicated_df = top_row_per_key(
            df.filter("updated_on IS NOT NULL"), ["id", "updated_on"], order_columns[1:]
        )
        return deduplicated_df.select(
            "id", "updated_on", F.struct(*TRACKED_COLUMNS).alias("tracked")
        )

    by_id = OrderedGroups(["id"], "updated_on")
    non_skewed_df = deduplicate_updates(
        versions_df.join(hot_ids_df, "id", "left_anti").repartition("id")
    )
    history_df = _number_versions(_drop_unchanged_rows(non_skewed_df, by_id), by_id)
    if hot_ids_df.isEmpty():
        return history_df
    by_hour = OrderedGroups(
        ["id"], "updated_on", floor_div(epoch_micros("updated_on"), MICROS_PER_HOUR)
    )
    skewed_df = materialize(
        deduplicate_updates(versions_df.join(hot_ids_df, "id", "left_semi"))
    )
    return history_df.union(
        _number_versions(materialize(_drop_unchanged_rows(skewed_df, by_hour)), by_hour)
    )


def compute_reclassification_flows(
    history_df: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the frequency, median days to change and severity direction of each category transition."""
    revised_df = materialize(
        history_df.filter("version_no > 1 OR NOT is_current").select(
            "id",
            "version_no",
            canonical("crime_category").alias("category"),
            F.datediff("valid_to", "valid_from").alias("days"),
        )
    )
    previous_df = revised_df.selectExpr(
        "id", "version_no + 1 AS version_no", "category AS from_category", "days"
    )
    next_df = revised_df.selectExpr("id", "version_no", "category AS to_category")
    severity_delta = rules.severity_rank("to_category") - rules.severity_rank(
        "from_category"
    )
    flows_df = (
        previous_df.join(next_df, ["id", "version_no"])
        .filter("from_category != to_category")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("id").alias("incidents"),
            F.when(severity_delta > 0, "up")
            .when(severity_delta < 0, "down")
            .otherwise("same")
            .alias("direction"),
            # The exact median stores one counter per distinct value of days instead of buffering rows.
            F.median("days").alias("median_days"),
        )
    )
    return flows_df.withColumn(
        "share_of_from", share_of_partition("changes", "from_category")
    )


def _drop_unchanged_rows(updates_df: DataFrame, groups: OrderedGroups) -> DataFrame:
    return (
        groups.with_previous(updates_df, F.col("tracked"), "before")
        .filter("NOT tracked <=> before")
        .drop("before")
    )


def _number_versions(changes_df: DataFrame, groups: OrderedGroups) -> DataFrame:
    numbered_df = groups.with_running_total(changes_df, F.lit(1), "version_no")
    return groups.with_next(numbered_df, F.col("updated_on"), "valid_to").selectExpr(
        "id",
        "version_no",
        "tracked.*",
        "updated_on AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
