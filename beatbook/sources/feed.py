"""Read police force feeds and land each as one CSV file per month.

Landing only converts the format: every top-level key seen in a month becomes a column, in sorted order,
with no renaming, type casting or deduplication.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from beatbook import catalog
from beatbook.functions.conversions import to_timestamp
from beatbook.functions.csv_text import split_record
from beatbook.functions.json_text import (
    has_unambiguous_literals,
    json_type,
    members,
    extract_raw_literals,
    lookup_value,
)
from beatbook.functions.periods import month_start, previous_month
from beatbook.operators.partitioning import spread
from beatbook.schemas import FEED_RECORDS
from beatbook.session import run_concurrently
from beatbook.sources.forces import METRO, Force
from beatbook.sources.inputs import read_validated_parquet
from beatbook.sources.landing import DELIVERY_KEY, LandingFolder
from beatbook.sources.lines import read_fields
from beatbook.sources.neighbours import event_date
from beatbook.storage.scratch import materialize, short_lived_scratch
from beatbook.storage.tables import create_empty_df
from beatbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# File key templates for monthly runs and backfills. A month keeps the key it was first landed under, so it is never
# duplicated in the landing folder.
_MONTHLY_KEY = "{force}/{force}_crime_{year:04d}{month:02d}01.csv"
_HISTORY_KEY = "{force}/year={year:04d}/month={month:02d}/{force}_crime_{year:04d}{month:02d}01.csv"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read fetched records from a ``.parquet`` table, or from JSON Lines files for any other path."""
    if path.rstrip("/").endswith(".parquet"):
        return read_validated_parquet(spark, path, FEED_RECORDS)
    return spark.read.text(path).select(
        F.xxhash64("value").alias("record_id"), F.col("value").alias("payload")
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add each payload's ``keys``, their ``texts``, and its ``incident_timestamp``.

    The arrays are null if the payload is not a JSON object. They run from the last member to the first,
    so that a search finds the last of repeated keys, which is the one that counts.
    """
    # Exploding a one-element array prevents downstream filters from parsing the payload again.
    parsed = spread(feed).withColumn(
        "members", F.explode(F.array(members(F.col("payload"))))
    )
    array_columns = {
        "keys": F.reverse(F.map_keys("members")),
        "texts": F.reverse(F.map_values("members")),
    }
    date = lookup_value(F.lit("date"), "keys", "texts")
    with_date = parsed.withColumns(array_columns).withColumn(
        "date", F.explode(F.array(date))
    )
    return with_date.withColumn("incident_timestamp", to_timestamp("date")).drop(
        "members", "date"
    )


def raw_json_values() -> Column:
    """Return the raw JSON literals of a parsed payload, in the same order as its ``keys``."""
    return F.reverse(F.map_values(extract_raw_literals(F.col("payload"))))


def is_landed(landing: LandingFolder, month: dt.date) -> bool:
    """Return whether the month containing this date has been landed by a monthly run or a backfill."""
    return not landing.deliveries(
        _month_file_keys(METRO, 100 * month.year + month.month)
    ).isEmpty()


def land_month(
    feed: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    force: Force = METRO,
) -> list[str]:
    """Land the calendar month before ``run_date`` (default: today), replacing any earlier delivery of that month.

    Returns the file keys written, or an empty list if the month has no records.
    """
    start, end = previous_month(run_date or dt.date.today())
    day = F.col("incident_timestamp").cast("date")
    with short_lived_scratch(landing.spark):
        return _write_monthly_files(
            _extract_records(feed, force, (day >= start) & (day < end), warehouse),
            force,
            landing,
            backfill=False,
        )


def land_history(
    feed: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    force: Force = METRO,
) -> list[str]:
    """Backfill every complete month before ``run_date`` into year/month partitions and return the keys written.

    Months that are already landed are skipped, so an interrupted backfill can resume.
    """
    in_complete_month = (
        F.col("incident_timestamp").cast("date")
        < previous_month(run_date or dt.date.today())[1]
    )
    with short_lived_scratch(landing.spark):
        return _write_monthly_files(
            _extract_records(feed, force, in_complete_month, warehouse),
            force,
            landing,
            backfill=True,
        )


def read_landed(landing: LandingFolder, field_names: Sequence[str]) -> DataFrame:
    """Read landed monthly records, returning ``file_key``, the header's ``columns`` and the requested fields."""
    # Landing writes one file per force and calendar month.
    monthly_files = landing.deliveries().filter(
        r"file_path RLIKE r'^(\w+)/(year=\d+/month=\d+/)?\1_crime_\d{6}01\.csv$'"
    )
    locations = [row.location for row in monthly_files.collect()]
    if not locations:
        fields_ddl = "".join(f", `{name}` string" for name in field_names)
        return create_empty_df(
            landing.spark,
            StructType.fromDDL(f"file_key string, columns array<string>{fields_ddl}"),
        )
    lines = landing.read(locations)
    headers = (
        lines.filter("position = 1")
        .select(*DELIVERY_KEY, F.col("line").alias("header"))
        .distinct()
    )
    records = read_fields(lines, materialize(headers), field_names)
    return records.select(
        F.col("file_path").alias("file_key"),
        split_record(F.col("header")).alias("columns"),
        *field_names,
    )


def build_landing_manifest(landing: LandingFolder) -> DataFrame:
    """Read back the landed files and return one summary row per file."""
    records = read_landed(landing, ["id", "date"]).withColumn(
        "incident_timestamp", to_timestamp("date")
    )
    file_stats = records.groupBy("file_key", "columns").agg(
        month_start(F.min("incident_timestamp")).alias("month_start"),
        F.array_join("columns", ",").alias("header"),
        F.size("columns").cast("bigint").alias("column_count"),
        F.count("*").alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("incident_timestamp").alias("first_incident"),
        F.max("incident_timestamp").alias("last_incident"),
    )
    return file_stats.drop("columns")


def _month_file_keys(force: Force, month: int) -> list[str]:
    """Return the monthly and backfill file keys for a month given as yyyyMM."""
    return [
        template.format(force=force.name, year=month // 100, month=month % 100)
        for template in (_MONTHLY_KEY, _HISTORY_KEY)
    ]


def _format_csv_values() -> Column:
    """Format parsed values for CSV: numbers verbatim, booleans as True or False, everything else as text."""

    def capitalize_boolean(text: Column) -> Column:
        return (
            F.when(text == "false", "False")
            .when(text == "true", "True")
            .otherwise(text)
        )

    def format_by_type(text: Column, raw_literal: Column) -> Column:
        value_type = json_type(raw_literal)
        return (
            F.when(value_type == "number", raw_literal)
            .when(value_type == "boolean", capitalize_boolean(text))
            .otherwise(text)
        )

    is_unambiguous = F.col("keys").isNull() | has_unambiguous_literals(F.col("payload"))
    return F.when(is_unambiguous, F.transform("texts", capitalize_boolean)).otherwise(
        F.zip_with("texts", raw_json_values(), format_by_type)
    )


def _parse_records(feed: DataFrame, force: Force) -> DataFrame:
    """Return each record's ``keys``, ``cells``, timestamp and ``payload``, serializing nested columns as JSON."""
    if force == METRO:
        return parse_feed(feed).withColumn("cells", _format_csv_values())
    cells = (
        (
            F.col(field.name).cast("string")
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name)
        )
        for field in feed.schema
    )
    return feed.select(
        F.col(force.id_field).alias("record_id"),
        event_date(force.name).cast("timestamp_ntz").alias("incident_timestamp"),
        F.lit(feed.columns).alias("keys"),
        F.array(*cells).alias("cells"),
        F.to_json(F.struct("*")).alias("payload"),
    )


def _extract_records(
    feed: DataFrame, force: Force, date_filter: Column, warehouse: Warehouse
) -> DataFrame:
    """Return records matching ``date_filter``, partitioned by ``month``.

    Records without a date are written to the force's rejects table.
    """
    timestamp = F.col("incident_timestamp")
    rejected_payload = F.when(timestamp.isNull(), F.col("payload"))
    month = 100 * F.year(timestamp) + F.month(timestamp)
    filtered = _parse_records(feed, force).filter(F.coalesce(date_filter, F.lit(True)))
    columns = (
        "record_id",
        timestamp,
        "keys",
        "cells",
        rejected_payload.alias("payload"),
        month.alias("month"),
    )
    records = materialize(filtered.select(*columns), divided_by=["month"])

    reason_expr = "if(keys IS NULL, 'not_an_object', 'no_date') AS reason"
    rejects_table = warehouse[force.own(catalog.FEED_REJECTS)]
    rejects_table.replace(
        records.filter("month IS NULL").selectExpr("record_id", reason_expr, "payload")
    )
    if rejected_count := rejects_table.read().count():
        log.warning(
            "%d %s records could not be landed; see %s",
            rejected_count,
            force.name,
            rejects_table.path,
        )
    return records.filter("month IS NOT NULL").drop("payload")


def _write_monthly_files(
    records: DataFrame, force: Force, landing: LandingFolder, backfill: bool
) -> list[str]:
    """Write each month with the sorted union of its field names as the header, and return the file keys written."""
    field_names = records.select("month", F.explode("keys").alias("name")).distinct()
    # Collects only one row per calendar month.
    monthly_headers = (
        field_names.groupBy("month")
        .agg(F.sort_array(F.collect_list("name")).alias("header"))
        .collect()
    )
    deliveries = landing.deliveries(
        [key for row in monthly_headers for key in _month_file_keys(force, row.month)]
    )
    existing_keys = {row.file_path for row in deliveries.collect()}
    files_to_write = {}
    for row in monthly_headers:
        monthly_key, history_key = _month_file_keys(force, row.month)
        if not backfill:
            files_to_write[
                history_key if history_key in existing_keys else monthly_key
            ] = row
        elif not existing_keys & {monthly_key, history_key}:
            files_to_write[history_key] = row

    def write_month(key: str) -> None:
        month, header = files_to_write[key]
        cells = F.transform(
            F.lit(header), lambda name: lookup_value(name, "keys", "cells")
        ).alias("cells")
        sort_keys = ["incident_timestamp", "record_id"]
        landing.deliver(
            key,
            header,
            records.filter(F.col("month") == month).select(*sort_keys, cells),
            sort_keys,
        )

    run_concurrently(landing.spark, write_month, sorted(files_to_write))
    return sorted(files_to_write)
