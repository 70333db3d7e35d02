"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook import schemas

# Default run date for queries. It is fixed to keep their results reproducible.
EXTRACT_DATE = dt.date(2025, 12, 18)

INPUT_SCHEMAS = {
    "incident_raw": schemas.RAW_INCIDENTS,
    "incident_corrections": schemas.RAW_INCIDENTS,
    "incident_withdrawals": schemas.WITHDRAWAL_NOTICES,
    "feed_records": schemas.FEED_RECORDS,
    "landed_lines": schemas.LANDED_LINES,
    "harbor_complaints": schemas.HARBOR_COMPLAINTS,
    "shire_reports": schemas.SHIRE_REPORTS,
    "run_audit": schemas.RUN_AUDIT,
    "offense_crosswalk": schemas.OFFENSE_CROSSWALK,
    "community_areas": schemas.COMMUNITY_AREAS,
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, validate its schema and select the expected columns."""
    return schemas.require_schema(spark.read.parquet(path), expected_schema).selectExpr(
        *expected_schema.names
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and validate an input table from ``data_dir``."""
    return read_validated_parquet(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )
