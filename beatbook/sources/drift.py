"""Schema drift detection for the feed and the landed files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.csv_text import field_count, split_record
from beatbook.functions.json_text import json_type, lookup_value
from beatbook.functions.periods import month_start
from beatbook.schemas import RAW_FIELDS
from beatbook.sources.feed import raw_json_values, parse_feed
from beatbook.sources.forces import METRO
from beatbook.sources.landing import DELIVERY_KEY
from beatbook.sources.lines import extract_headers, path_matches


def detect_header_changes(
    archive: DataFrame, pattern: str = METRO.file_pattern
) -> DataFrame:
    """Compare each delivery's header with the previous one in its folder and with the raw table's fields.

    Added, dropped or reordered columns would silently misalign values in a positional load.
    """
    folder = F.regexp_replace("file_path", r"[^/]*\z", "")
    folder_window = Window.partitionBy(folder).orderBy("delivered_at", "file_path")
    headers = (
        extract_headers(archive.filter(path_matches(pattern)))
        .filter(field_count(F.col("header")).isNotNull())
        .withColumn("names", split_record(F.col("header")))
        .withColumn("earlier", F.lag("names").over(folder_window))
    )
    current_columns = F.col("names")
    previous_columns = F.col("earlier")
    moved_columns = F.filter(
        F.array_intersect(current_columns, previous_columns),
        lambda name: F.array_position(current_columns, name)
        != F.array_position(previous_columns, name),
    )
    return headers.select(
        *DELIVERY_KEY,
        F.size(current_columns).cast("bigint").alias("column_count"),
        _format_array_difference(current_columns, previous_columns).alias("added"),
        _format_array_difference(previous_columns, current_columns).alias("dropped"),
        F.array_size(moved_columns).cast("bigint").alias("moved_columns"),
        (current_columns == previous_columns).alias("same_header"),
        _format_array_difference(F.lit(list(RAW_FIELDS)), current_columns).alias(
            "missing"
        ),
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Count JSON objects per month, field and value type.

    Payloads have few distinct schemas, so they are aggregated by schema before being exploded into fields.
    """
    schema_counts = (
        parse_feed(feed)
        .filter("keys IS NOT NULL")
        .groupBy(
            month_start("incident_timestamp").alias("month_start"),
            "keys",
            F.transform(raw_json_values(), json_type).alias("types"),
        )
        .count()
    )
    # Append a null sentinel field to every payload; its count gives the monthly total.
    field = F.explode(
        F.array_append(F.array_distinct("keys"), F.lit(None).cast("string"))
    )
    field_type = lookup_value(F.col("field"), "keys", "types")
    field_counts = (
        schema_counts.withColumn("field", field)
        .groupBy("month_start", "field", field_type.alias("json_type"))
        .agg(F.sum("count").alias("records"))
    )
    monthly_total = F.max("records").over(Window.partitionBy("month_start"))
    return field_counts.withColumn("share", F.col("records") / monthly_total).filter(
        "field IS NOT NULL"
    )


def _format_array_difference(left: Column, right: Column) -> Column:
    return F.array_join(F.sort_array(F.array_except(left, right)), ",")
