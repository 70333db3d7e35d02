"""File operations on any Hadoop-compatible file system configured in Spark."""

import contextlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from beatbook.session import CODEGEN_METHOD_LIMIT_SETTINGS, default_settings


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_parquet(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``df`` as Parquet with codegen settings suited to wide rows. ``path`` must not already exist."""
    with default_settings(df.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
        df.write.parquet(path, partitionBy=partition_columns or None)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._make_unique_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextlib.contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        folder = self._make_unique_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` instead of overwriting."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def _make_unique_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder
