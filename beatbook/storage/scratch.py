"""Scratch space on shared cluster storage, so that intermediate results survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from beatbook.storage.files import FileSystem, escape_glob_path, write_parquet

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).make_session_folder(root, prefix)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using the ``spark`` session if given.

    This truncates the lineage and gives the planner accurate size statistics, so joins broadcast the
    result if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise. The output is
    partitioned by the ``divided_by`` columns, which come last in the schema and allow partition pruning.
    """
    spark = spark or df.sparkSession
    folder = f"{_scoped_folder.get() or create_scratch_folder(spark, 'step')}/rows-{uuid.uuid4().hex}"
    write_parquet(df, folder, *divided_by)
    return spark.read.schema(df.schema).parquet(escape_glob_path(folder))


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[str]:
    """Redirect ``materialize`` output to a temporary folder that is deleted when the context exits."""
    root = _get_scratch_root(spark)
    with FileSystem(spark, root).working_folder(root, "block") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield folder
        finally:
            _scoped_folder.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="beatbook-")
