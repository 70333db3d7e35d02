"""Staging: rename and cast the raw string columns to the warehouse schema, one row per raw row."""

import functools
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.conversions import (
    to_boolean,
    to_double,
    to_text,
    to_timestamp,
    to_whole_number,
)
from beatbook.operators.combining import union_all
from beatbook.schemas import RAW_FIELDS, RAW_INCIDENTS, require_schema
from beatbook.sources.inputs import read_input


class StagedField(NamedTuple):
    """A staged column, its raw source field, and the conversion between them."""

    name: str
    source: str
    convert: Callable[[str], Column]

    def value(self) -> Column:
        return self.convert(self.source)

    def fails(self) -> Column:
        """Return whether the raw value fails conversion. Nulls and empty strings are not failures."""
        return to_text(self.source).isNotNull() & self.value().isNull()

    def strict_value(self) -> Column:
        error_message = F.concat(F.lit(f"cannot convert {self.source}: "), self.source)
        return F.coalesce(
            self.value(), F.when(F.col(self.source) != "", F.raise_error(error_message))
        )


FIELDS = (
    StagedField("id", "id", to_text),
    StagedField("case_number", "case_number", to_text),
    StagedField("incident_timestamp", "date", to_timestamp),
    StagedField("incident_year", "year", to_whole_number),
    StagedField("crime_category", "primary_type", to_text),
    StagedField("crime_description", "description", to_text),
    StagedField("location_description", "location_description", to_text),
    StagedField("was_arrested", "arrest", to_boolean),
    StagedField("is_domestic", "domestic", to_boolean),
    StagedField("police_district", "district", to_whole_number),
    StagedField("ward", "ward", to_whole_number),
    StagedField("community_area", "community_area", to_whole_number),
    StagedField("latitude", "latitude", to_double),
    StagedField("longitude", "longitude", to_double),
    StagedField("updated_on", "updated_on", to_timestamp),
    StagedField("beat", "beat", to_whole_number),
    StagedField("iucr", "iucr", to_text),
    StagedField("fbi_code", "fbi_code", to_text),
    StagedField("x_coordinate", "x_coordinate", to_whole_number),
    StagedField("y_coordinate", "y_coordinate", to_whole_number),
)
CONVERTED_FIELDS = tuple(field for field in FIELDS if field.convert is not to_text)

_NAMES = [field.name for field in FIELDS]
# incident_date is derived from incident_timestamp and placed right after it.
STAGED_COLUMNS = (*_NAMES[:3], "incident_date", *_NAMES[3:])


def raw_fields(staged_columns: Collection[str]) -> list[str]:
    """Return the raw fields that the given staged columns are derived from."""
    source_by_column = {field.name: field.source for field in FIELDS} | {
        "incident_date": "date"
    }
    required_fields = {
        source_by_column.get(column, column) for column in staged_columns
    }
    return [field for field in RAW_FIELDS if field in required_fields]


def stage(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the staged columns, followed by ``block`` and any non-source columns such as ``loaded_at``.

    Rows are not filtered or deduplicated. A value that cannot be converted becomes null, or fails the job
    if ``strict`` is set. Also supports streaming DataFrames.
    """
    require_schema(raw, RAW_INCIDENTS)
    passthrough_columns = [column for column in raw.columns if column not in RAW_FIELDS]
    return (
        raw.select(*_typed_columns(strict), *passthrough_columns)
        .withColumn("incident_date", F.expr("date(incident_timestamp)"))
        .selectExpr(*STAGED_COLUMNS, "block", *passthrough_columns)
    )


def staged_table(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage the raw rows and select only the staged table's columns."""
    return stage(raw, strict).selectExpr(*STAGED_COLUMNS)


def read_staged(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read, union and stage the given input tables, defaulting to the raw incidents."""
    return stage(
        union_all(
            read_input(spark, data_dir, name) for name in tables or ["incident_raw"]
        )
    )


@functools.cache
def _typed_columns(strict: bool) -> tuple[Column, ...]:
    columns = (
        (field.strict_value() if strict else field.value()).alias(field.name)
        for field in FIELDS
    )
    return (*columns, to_text("block").alias("block"))
