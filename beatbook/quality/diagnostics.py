"""Diagnostics for issues the declared tests miss: duplicates, misspellings, null keys and drift between loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.arithmetic import sum_if, sum_over_partition
from beatbook.functions.conversions import canonical
from beatbook.functions.keys import AREA, CRIME_TYPE
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import calendar_year, month_start
from beatbook.operators.combining import prefilter_by_key_hash, union_all
from beatbook.operators.selection import most_frequent
from beatbook.plans.staging import STAGED_COLUMNS
from beatbook.quality.gates import matching_condition_names
from beatbook.schemas import RAW_FIELDS
from beatbook.storage.scratch import materialize
from beatbook.storage.warehouse import Warehouse

_KEY_SOURCE_COLUMNS = {
    "date_key": ("incident_date",),
    "location_key": AREA,
    "crime_type_key": CRIME_TYPE,
}


def find_duplicate_ids(staged: DataFrame) -> DataFrame:
    """Return the ids that occur more than once, classified by ``kind``.

    ``repeat``: all rows are identical after staging. ``conflict``: two versions have the same ``updated_on``,
    so the correct one is ambiguous. ``revised``: the versions can be ordered by ``updated_on``.
    """
    rows_with_id = staged.filter("id IS NOT NULL")
    duplicate_ids = materialize(
        rows_with_id.groupBy("id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )
    version_counts = (
        prefilter_by_key_hash(
            rows_with_id.selectExpr(*STAGED_COLUMNS), duplicate_ids, "id"
        )
        .distinct()
        .groupBy("id", "updated_on")
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("distinct_versions"), F.count("*").alias("updates"))
    )
    kind_expr = "CASE distinct_versions WHEN 1 THEN 'repeat' WHEN updates THEN 'revised' ELSE 'conflict' END AS kind"
    return duplicate_ids.join(version_counts, "id").selectExpr(
        "id",
        "copies",
        "distinct_versions",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        kind_expr,
    )


def unlisted_categories(
    staged: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Return categories missing from the rules, each with its nearest match. A close match suggests a typo."""
    categories = staged.groupBy("crime_category").agg(
        F.count("*").alias("incidents"),
        F.min("incident_date").alias("first_seen_date"),
        F.max("incident_date").alias("last_seen_date"),
    )
    edit_distances = F.transform(
        F.lit(rules.categories),
        lambda name: F.struct(
            F.levenshtein(canonical("crime_category"), name).alias("edits"),
            name.alias("name"),
        ),
    )
    return (
        categories.filter(~F.upper("crime_category").isin(rules.categories))
        .withColumn("nearest", F.array_min(edit_distances))
        .selectExpr(
            *categories.columns,
            "nearest.name AS nearest_accepted",
            "bigint(nearest.edits) AS distance",
            "4L * nearest.edits <= length(nearest.name) AS suspect",
        )
    )


def null_key_causes(staged: DataFrame) -> DataFrame:
    """Count fact rows with a null dimension key by month, key and the null source columns that cause it."""
    causes = [
        matching_condition_names(
            {column: F.isnull(column) for column in source_columns}
        ).alias(key)
        for key, source_columns in _KEY_SOURCE_COLUMNS.items()
    ]
    pattern_counts = staged.groupBy(
        month_start("incident_date").alias("month_start"), *causes
    ).count()
    return (
        pattern_counts.withColumn(
            "month_rows", sum_over_partition("count", "month_start")
        )
        .unpivot(
            ["month_start", "count", "month_rows"],
            list(_KEY_SOURCE_COLUMNS),
            "key_name",
            "null_columns",
        )
        .filter("null_columns != ''")
        .groupBy("month_start", "key_name", "null_columns")
        .agg(
            F.sum("count").alias("incidents"),
            (F.sum("count") / F.max("month_rows")).alias("share"),
        )
    )


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Compare yearly incident and arrest counts across the stored layers and flag whether they match."""
    year = calendar_year("incident_date").alias("year")
    incidents = F.sum("total_incidents")
    arrests = F.sum("arrests")
    staged = warehouse[catalog.STAGED_INCIDENTS].read().groupBy(year)
    fact = warehouse[catalog.FACT_EVENTS].read().groupBy(year)
    daily = warehouse[catalog.DAILY_MART].read().groupBy("year")
    yearly = warehouse[catalog.YEARLY_MART].read().groupBy("year")
    layer_totals = [
        staged.agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if("was_arrested").alias("staged_arrests"),
        ),
        fact.agg(F.count("*").alias("fact_rows")),
        daily.agg(
            incidents.alias("daily_incidents"),
            arrests.alias("daily_arrests"),
            sum_if(F.isnull("police_district"), "total_incidents").alias(
                "without_area"
            ),
            sum_if(F.isnull("crime_type_key"), "total_incidents").alias("without_type"),
        ),
        yearly.agg(
            incidents.alias("yearly_incidents"), arrests.alias("yearly_arrests")
        ),
    ]
    metrics = (
        *(
            "staged_rows",
            "fact_rows",
            "distinct_ids",
            "daily_incidents",
            "yearly_incidents",
        ),
        *(
            "staged_arrests",
            "daily_arrests",
            "yearly_arrests",
            "without_area",
            "without_type",
        ),
    )
    balanced_expr = """staged_rows = fact_rows AND fact_rows = daily_incidents AND daily_incidents = yearly_incidents
        AND staged_arrests = daily_arrests AND daily_arrests = yearly_arrests"""
    totals = (
        union_all(layer_totals)
        .groupBy("year")
        .agg(*(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in metrics))
    )
    return totals.withColumn("balanced", F.expr(balanced_expr))


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each raw field per load: missing values, cardinality and most frequent value, all exact."""
    value_counts = (
        raw_df.select(
            "loaded_at", F.posexplode(F.array(*RAW_FIELDS)).alias("field", "value")
        )
        .groupBy("loaded_at", "field", "value")
        .count()
    )
    is_non_empty = F.col("value") != ""
    non_empty_value = F.when(is_non_empty, F.col("value"))
    profile = value_counts.groupBy("loaded_at", "field").agg(
        F.lit(list(RAW_FIELDS))[F.col("field")].alias("column_name"),
        F.sum("count").alias("total_rows"),
        sum_if(F.isnull("value"), "count").alias("nulls"),
        sum_if(~is_non_empty, "count").alias("empties"),
        F.count(non_empty_value).alias("distinct_values"),
        F.max(F.length(non_empty_value)).cast("bigint").alias("max_length"),
        most_frequent(non_empty_value, "count").alias("top_value"),
        F.max(F.when(is_non_empty, F.col("count"))).alias("top_count"),
    )
    return (
        profile.withColumn("gap_rate", F.expr("(`nulls` + empties) / total_rows"))
        .withColumn(
            "previous_gap_rate",
            F.lag("gap_rate").over(Window.partitionBy("field").orderBy("loaded_at")),
        )
        .drop("field")
    )
