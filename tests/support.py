"""Helpers for building small test inputs and comparing results. All incidents are synthetic."""

import contextlib
import datetime as dt
import io
import math
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.plain_sql import expand_references
from beatbook.plans.staging import stage
from beatbook.schemas import RAW_INCIDENTS
from beatbook.sources.inputs import INPUT_SCHEMAS, input_path
from beatbook.storage.files import FileSystem
from beatbook.storage.warehouse import TableName

_DEFAULT_INCIDENT = {
    "id": "1",
    "case_number": "C1",
    "date": "2024-03-09T21:30:00.000",
    "block": "001XX N MILL ST",
    "iucr": "0810",
    "primary_type": "THEFT",
    "description": "BICYCLE TAKEN",
    "location_description": "STREET",
    "arrest": "False",
    "domestic": "False",
    "beat": "0712",
    "district": "007",
    "ward": "3",
    "community_area": "12",
    "fbi_code": "06",
    "x_coordinate": "510000",
    "y_coordinate": "1210000",
    "year": "2024",
    "updated_on": "2024-03-15T15:40:00.000",
    "latitude": "38.25",
    "longitude": "-41.85",
    "loaded_at": dt.datetime(2024, 4, 18, 6),
}


def make_incident(**fields) -> dict:
    """Return a valid raw incident row with the given fields overridden."""
    return _DEFAULT_INCIDENT | fields


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, *incidents: dict) -> DataFrame:
    return make_df(spark, incidents, RAW_INCIDENTS)


def make_staged_df(spark: SparkSession, *incidents: dict) -> DataFrame:
    return stage(make_raw_df(spark, *incidents))


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables to a data directory and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def write_landing_file(path: Path, text: str, day: int = 1) -> None:
    """Simulate an upstream file delivery, with its modification time set to the given day of January 2025."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    mtime = dt.datetime(2025, 1, day, tzinfo=dt.UTC).timestamp()
    os.utime(path, (mtime, mtime))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls first) as tuples, or as scalars if there is only one column."""
    sorted_rows = _sort_rows(df.select(*columns or df.columns).collect())
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB over a data directory, expanding ``{name}`` references to stored statements."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{input_path(str(data_dir), name)}'"
            )
        return connection.sql(expand_references(query)).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that the DataFrame matches the stored statement's columns, types and values, ignoring row order."""
    expected = run_sql(f"FROM {{{statement}}}", data_dir)
    assert (
        expected.num_rows or allow_empty
    ), f"{statement} gives no rows here, so comparing with it proves nothing"
    assert_same_rows(df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} are not {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(_sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextlib.contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as printed by ``explain``."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain(mode)
    return output.getvalue()


@contextlib.contextmanager
def stopped_before_publishing(target: TableName | str) -> Iterator[None]:
    """Inject a failure after data for the table or path is written but before it is visible; expect the block to raise."""
    path_fragment = target if isinstance(target, str) else f"/{target.name}/"
    original_publish = FileSystem.publish_text

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if path_fragment in path:
            raise OSError("stopped by the test")
        original_publish(fs, path, text)

    with mock.patch.object(FileSystem, "publish_text", publish_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert (
        "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"
    ), exc_info.value


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_rows(rows) -> list:
    """Sort rows with nulls first, rounding floats in the sort key so summation error does not affect the order."""

    def sort_key(value) -> tuple:
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
