"""Schema definitions and validation for all warehouse inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def raw_table_schema(fields: Sequence[str]) -> StructType:
    """Build a raw table schema: delivery metadata columns followed by the source fields as strings."""
    return _struct(file_path=_TEXT, loaded_at=_TIME, **dict.fromkeys(fields, _TEXT))


# Field names as they appear in the source. The raw layer stores all of them as strings.
RAW_FIELDS = (
    "id",
    "case_number",
    "date",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    "x_coordinate",
    "y_coordinate",
    "year",
    "updated_on",
    "latitude",
    "longitude",
)

RAW_INCIDENTS = _struct(**dict.fromkeys(RAW_FIELDS, _TEXT), loaded_at=_TIME)
WITHDRAWAL_NOTICES = _struct(notice_id=_LONG, id=_TEXT, withdrawn_at=_TIME)
FEED_RECORDS = _struct(record_id=_LONG, payload=_TEXT)
LANDED_LINES = _struct(
    file_path=_TEXT, delivered_at=_TIME, line_no=IntegerType(), line=_TEXT
)
RUN_AUDIT = _struct(
    model_name=_TEXT, run_started_at=_TIME, run_finished_at=_TIME, status=_TEXT
)
OFFENSE_CROSSWALK = _struct(source_name=_TEXT, offense_text=_TEXT, crime_category=_TEXT)
HARBOR_COMPLAINTS = _struct(
    complaint_no=_LONG,
    from_date=_TEXT,
    from_time=_TEXT,
    report_date=_TEXT,
    offense_text=_TEXT,
    precinct=IntegerType(),
    arrest_made=_TEXT,
    lat=DoubleType(),
    lon=DoubleType(),
)
SHIRE_REPORTS = _struct(
    report_id=_LONG,
    report_month=_TEXT,
    category=_TEXT,
    neighbourhood=_TEXT,
    location=_struct(latitude=_TEXT, longitude=_TEXT, street=_TEXT),
    outcomes=ArrayType(_struct(outcome_month=_TEXT, outcome=_TEXT)),
)
COMMUNITY_AREAS = _struct(
    community_area=_TEXT,
    area_name=_TEXT,
    residents=_LONG,
    boundary=ArrayType(_struct(x=_LONG, y=_LONG)),
)


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate that ``df`` has every expected column and type, then return it. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df
