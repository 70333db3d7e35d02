"""Data quality checks on raw rows before they are loaded into the dimension and fact tables."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.keys import AREA, CRIME_TYPE, all_not_null
from beatbook.operators.combining import union_all
from beatbook.plans.staging import CONVERTED_FIELDS, FIELDS, stage
from beatbook.quality.data_tests import NOT_NULL, WAREHOUSE_TESTS
from beatbook.schemas import RAW_FIELDS
from beatbook.storage.scratch import materialize
from beatbook.storage.warehouse import Warehouse

# Conditions that make a staged row invalid for analysis. A condition that evaluates to null is not a violation.
QUARANTINE_RULES = {
    "missing_id": "id IS NULL",
    "missing_time": "incident_timestamp IS NULL",
    "missing_category": "crime_category IS NULL",
    "year_mismatch": "incident_year != year(incident_date)",
    "updated_too_early": "updated_on < incident_timestamp",
    "half_point": "isnull(latitude) != isnull(longitude)",
    "fallback_point": "x_coordinate = 0 AND y_coordinate = 0",
}


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _explode_matching_conditions(conditions: dict[str, Column]) -> Column:
    """Explode the names of the true conditions into one row each."""
    return F.explode(
        F.regexp_extract_all(matching_condition_names(conditions), F.lit("[^,]+"), 0)
    )


def _column_value_by_name(key_column: str, columns: dict[str, str]) -> Column:
    """Look up each row's ``key_column`` value in ``columns`` and return the value of the mapped column."""
    return F.expr(
        f"CASE {key_column} {' '.join(f'WHEN {key!r} THEN {column}' for key, column in columns.items())} END"
    )


def find_unconvertible_rows(raw_df: DataFrame) -> DataFrame:
    """Return raw rows that would abort strict staging, once per failing ``column_name``, with its ``raw_value``."""
    failure_conditions = {field.source: field.fails() for field in CONVERTED_FIELDS}
    failed_rows = materialize(
        raw_df.filter(functools.reduce(operator.or_, failure_conditions.values()))
    )
    raw_value = _column_value_by_name(
        "column_name", {source: source for source in failure_conditions}
    )
    return failed_rows.withColumn(
        "column_name", _explode_matching_conditions(failure_conditions)
    ).withColumn("raw_value", raw_value)


def check_conversions(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Store cast failures and summarise them by load and column. An empty result means the check passed."""
    failed_rows = (
        warehouse[catalog.CAST_FAILURES].replace(find_unconvertible_rows(raw_df)).read()
    )
    return failed_rows.groupBy("loaded_at", "column_name").agg(
        F.count("*").alias("failures"),
        F.count_distinct("raw_value").alias("distinct_values"),
        F.min("raw_value").alias("example"),
    )


def quarantine(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Split the staged rows into the clean and quarantine tables, and return the quarantined rows.

    Quarantined rows keep their raw values in the ``raw`` struct and list the violated rules in ``reasons``.
    """
    reasons = matching_condition_names(
        {name: F.expr(rule) for name, rule in QUARANTINE_RULES.items()}
    )
    checked_rows = (
        stage(raw_df.withColumn("raw", F.struct(*RAW_FIELDS)))
        .withColumn("reasons", F.nullif(reasons, F.lit("")))
        .withColumn("raw", F.when(F.col("reasons").isNotNull(), F.col("raw")))
    )
    quarantine_table = warehouse[catalog.QUARANTINE]
    warehouse[catalog.CLEAN_INCIDENTS].divide_with(
        quarantine_table, checked_rows, ["reasons", "raw"], append=False
    )
    return quarantine_table.read()


def find_not_null_failures(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw row and failed not-null test of the staged table, with the raw value and cause."""
    column_tests = WAREHOUSE_TESTS[catalog.STAGED_INCIDENTS]
    sources = {
        field.name: f"raw.{field.source}"
        for field in FIELDS
        if NOT_NULL in column_tests.get(field.name, ())
    }
    cause_expr = "CASE WHEN raw_value IS NULL THEN 'missing' WHEN raw_value = '' THEN 'empty' ELSE 'unconvertible' END"
    return (
        stage(
            raw_df.withColumn(
                "raw",
                F.struct(*(source.removeprefix("raw.") for source in sources.values())),
            )
        )
        .withColumn(
            "column_name",
            _explode_matching_conditions({name: F.isnull(name) for name in sources}),
        )
        .withColumn("raw_value", _column_value_by_name("column_name", sources))
        .selectExpr(
            "column_name",
            f"{cause_expr} AS cause",
            "raw_value",
            "id",
            "case_number",
            "loaded_at",
        )
    )


def find_orphan_values(
    staged: DataFrame,
    date_dim: DataFrame,
    location_dim: DataFrame,
    crime_type_dim: DataFrame,
) -> DataFrame:
    """Return newly staged natural keys that are missing from the dimensions. Keys containing a null are skipped."""
    dimensions = {
        "date": date_dim.select(F.col("date").alias("incident_date")),
        "location": location_dim.select(*AREA),
        "crime_type": crime_type_dim.select(*CRIME_TYPE),
    }
    orphans = union_all(
        staged.filter(all_not_null(*dim_keys.columns))
        .join(dim_keys, dim_keys.columns, "left_anti")
        .withColumns(
            {
                "dimension": F.lit(name),
                "missing_value": F.concat_ws("|", *dim_keys.columns),
            }
        )
        for name, dim_keys in dimensions.items()
    )
    return orphans.groupBy("dimension", "missing_value").agg(
        F.count("*").alias("orphan_rows"),
        F.count_distinct("id").alias("orphan_ids"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
