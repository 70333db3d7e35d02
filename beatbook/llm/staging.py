"""Materialize intermediate results of corpus jobs to shared storage, so they stay compact and survive executor loss."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from beatbook.session import default_settings
from beatbook.storage.files import FileSystem, escape_glob_path
from beatbook.storage.scratch import create_scratch_folder

_SETTINGS = {
    # Shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row holds an entire text or block, so limit Arrow batches by size rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def write_table(
    df: DataFrame, output_dir: str, *partition_columns: str, compression: str = "zstd"
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``output_dir`` must not already exist."""
    with default_settings(df.sparkSession, _SETTINGS):
        df.write.parquet(
            output_dir, partitionBy=partition_columns or None, compression=compression
        )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob_path(output_dir))
        .select(df.columns)
    )


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Compute ``df`` once and store it under ``scratch_dir``, which defaults to an application-scoped directory."""
    parent_dir = scratch_dir or create_scratch_folder(df.sparkSession, "corpus")
    return write_table(df, f"{parent_dir}/rows-{uuid.uuid4().hex}")


def write_bucketed_table(
    df: DataFrame, output_dir: str, bucket_column: str, n_buckets: int
) -> DataFrame:
    """Like ``write_table``, but bucket the output so that grouping or joining on ``bucket_column`` avoids a shuffle."""
    spark = df.sparkSession
    with default_settings(spark, _SETTINGS), _temp_table_name(spark) as table_name:
        df.write.bucketBy(n_buckets, bucket_column).saveAsTable(
            table_name,
            "parquet",
            path=_qualify_path(spark, output_dir),
            compression="zstd",
        )
    return read_bucketed_table(
        spark, output_dir, df.schema.toNullable().toDDL(), bucket_column, n_buckets
    )


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, bucket_column: str, n_buckets: int
) -> DataFrame:
    """Recursively read all ``write_bucketed_table`` output under ``path`` as a single bucketed table."""
    clauses = f"USING parquet OPTIONS (recursiveFileLookup true) CLUSTERED BY ({bucket_column}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {clauses} LOCATION {_qualify_path(spark, path)!r}"
        )
        return spark.table(table_name)


def _qualify_path(spark: SparkSession, path: str) -> str:
    return FileSystem(spark, path).qualified(path)


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table leaves its files in place.
    """
    table_name = f"beatbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
