"""Staging for the two neighbouring forces' feeds, and a harmonised incident table for all three forces."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook import catalog, schemas
from beatbook.functions.conversions import canonical, to_double
from beatbook.functions.periods import calendar_year
from beatbook.operators.combining import union_all
from beatbook.operators.selection import top_row_per_key
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import Warehouse

STAGED_TABLES = {"harbor": catalog.HARBOR_COMPLAINTS, "shire": catalog.SHIRE_REPORTS}

# Per force: (ID column, date column, date precision, area column).
_SOURCE_LAYOUTS = {
    "metro": ("id", "incident_date", "day", "police_district"),
    "harbor": ("complaint_no", "incident_date", "day", "precinct"),
    "shire": ("report_id", "month_start", "month", "neighbourhood"),
}


def _clean_text(text: Column | str, *placeholders: str) -> Column:
    """Trim the text, returning null if the result is empty or a placeholder."""
    return F.when(~F.trim(text).isin("", *placeholders), F.trim(text))


def _parse_us_date(text: Column) -> Column:
    pattern = r"^(\d\d)/(\d\d)/((?!0000)\d{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def _parse_time_of_day(text: Column) -> Column:
    """Parse ``HH:mm:ss`` as an interval since midnight. 24:00:00 is the end of the day."""
    parts = (text.substr(start, 2).cast("int") for start in (1, 4, 7))
    is_valid_time = text.rlike(r"^(?:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)\z")
    return F.when(is_valid_time, F.make_dt_interval(F.lit(0), *parts))


def _parse_month(text: Column) -> Column:
    return F.when(text.rlike(r"^(?!0000)\d{4}-(?:0[1-9]|1[0-2])\z"), text.cast("date"))


def event_date(force: str) -> Column:
    """Parse the event date of a fetched harbor or shire record, at the precision that force provides."""
    return {
        "harbor": _parse_us_date(F.trim("from_date")),
        "shire": _parse_month(F.trim("report_month")),
    }[force]


def stage_harbor(complaints: DataFrame) -> DataFrame:
    """Parse complaints and deduplicate to the latest amendment of each, breaking ties by the greatest values."""
    schemas.require_schema(complaints, schemas.HARBOR_COMPLAINTS)
    incident_date = event_date("harbor")
    arrest_flag = canonical("arrest_made")
    has_coordinates = F.expr(
        "abs(lat) < double('Infinity') AND abs(lon) < double('Infinity') AND (lat != 0 OR lon != 0)"
    )
    parsed = complaints.select(
        "complaint_no",
        _parse_us_date(F.trim("report_date")).alias("report_date"),
        F.when(arrest_flag.isin("Y", "N"), arrest_flag == "Y").alias("was_arrested"),
        incident_date.alias("incident_date"),
        (
            incident_date.cast("timestamp_ntz")
            + _parse_time_of_day(F.trim("from_time"))
        ).alias("incident_timestamp"),
        F.upper(_clean_text("offense_text", "(null)")).alias("offense_text"),
        F.col("precinct").cast("bigint"),
        F.when(has_coordinates, F.col("lat")).alias("latitude"),
        F.when(has_coordinates, F.col("lon")).alias("longitude"),
    )
    return top_row_per_key(parsed, ["complaint_no"], parsed.columns[1:])


def stage_shire(reports: DataFrame) -> DataFrame:
    """Flatten each report into one typed row. ``was_arrested`` is null until the report has an outcome."""
    schemas.require_schema(reports, schemas.SHIRE_REPORTS)

    def to_recency_key(entry: Column) -> Column:
        month = _parse_month(F.trim(entry.outcome_month))
        outcome = _clean_text(entry.outcome)
        sort_key = F.struct(
            (-F.unix_date(month)).alias("age"), outcome.alias("outcome")
        )
        return F.when(month.isNotNull() & outcome.isNotNull(), sort_key)

    has_coordinates = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    outcome_count = F.coalesce(F.array_size("outcomes"), F.lit(0)).cast("bigint")
    has_arrest = F.exists(
        "outcomes", lambda entry: F.trim(entry.outcome).eqNullSafe("arrest")
    )
    return reports.withColumns(
        {axis: to_double(f"location.{axis}") for axis in ("latitude", "longitude")}
    ).select(
        "report_id",
        event_date("shire").alias("month_start"),
        F.upper(_clean_text("category")).alias("offense_text"),
        _clean_text("neighbourhood").alias("neighbourhood"),
        _clean_text("location.street").alias("street"),
        F.when(has_coordinates, F.col("latitude")).alias("latitude"),
        F.when(has_coordinates, F.col("longitude")).alias("longitude"),
        outcome_count.alias("outcome_count"),
        F.array_min(F.transform("outcomes", to_recency_key)).outcome.alias(
            "last_outcome"
        ),
        F.when(outcome_count > 0, has_arrest).alias("was_arrested"),
    )


def shire_timelines(reports: DataFrame) -> DataFrame:
    """Return each report's offense, ``month_start``, and earliest ``arrest_month`` in or after that month."""
    report_month = event_date("shire")

    def get_arrest_month(entry: Column) -> Column:
        month = _parse_month(F.trim(entry.outcome_month))
        return F.when(
            (F.trim(entry.outcome) == "arrest") & (month >= report_month), month
        )

    return schemas.require_schema(reports, schemas.SHIRE_REPORTS).select(
        F.upper(_clean_text("category")).alias("offense_text"),
        report_month.alias("month_start"),
        F.array_min(F.transform("outcomes", get_arrest_month)).alias("arrest_month"),
    )


def harmonise(
    staged: Mapping[str, DataFrame], crosswalk: DataFrame
) -> dict[str, DataFrame]:
    """Map each force's staged rows to the common schema and the metro force's crime categories."""
    return {
        source: _select_common_columns(_with_category(df, crosswalk, source), source)
        for source, df in staged.items()
    }


def store_sources(warehouse: Warehouse, harmonised: Mapping[str, DataFrame]) -> Table:
    """Overwrite the given sources in the common table, adding ``year`` and partitioning by source and year."""
    table = warehouse[catalog.ALL_SOURCES]
    incidents = union_all(harmonised.values()).withColumn(
        "year", calendar_year("incident_date")
    )
    stale_partitions = [
        name
        for name in table.version().partitions
        if name.partition("/")[0] in harmonised
    ]
    return table.replace_partitions(stale_partitions, incidents, ["source", "year"])


def _with_category(staged: DataFrame, crosswalk: DataFrame, source: str) -> DataFrame:
    if source == "metro":
        return staged.withColumn("crime_category", canonical("crime_category"))
    # The crosswalk is maintained manually, so deduplicate it to one category per offense text before the join.
    categories = (
        crosswalk.filter(F.col("source_name") == source)
        .groupBy(canonical("offense_text").alias("offense_text"))
        .agg(F.min("crime_category").alias("crime_category"))
    )
    return staged.join(categories, "offense_text", "left")


def _select_common_columns(df: DataFrame, source: str) -> DataFrame:
    id_col, date_col, precision, area_col = _SOURCE_LAYOUTS[source]
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("string").alias("source_id"),
        F.col(date_col).alias("incident_date"),
        F.lit(precision).alias("date_precision"),
        F.col(area_col).cast("string").alias("area"),
        "crime_category",
        "was_arrested",
        "latitude",
        "longitude",
    )
