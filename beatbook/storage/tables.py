"""Parquet tables with atomic commits.

Spark's ``overwrite`` removes the old files before the new ones exist, so a failed job leaves no table.
Here every write goes to a new folder and is then committed by publishing a small numbered manifest that
lists the active folders. Readers see the old or the new table, never a mix, and nothing is deleted.
A table supports one writer at a time.
"""

import bisect
import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatbook.descriptions import TableDescription
from beatbook.functions.periods import month_partition
from beatbook.schemas import require_schema
from beatbook.storage.files import FileSystem, escape_glob_path, write_parquet

# Each write goes to a data=<name> folder. Spark treats it as another partition level, so one scan can span all writes.
_DATA_COLUMN = "data"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

Partitioning = Column | Sequence[str] | None


class TableNotFoundError(LookupError):
    """The table has not been written yet."""


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: the folders of each partition and the IDs of the applied batches."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    description: str | None = None

    def following(
        self,
        schema: StructType,
        dropped_partitions: Collection[str],
        added_folders: dict[str, str],
        batch: str | None,
    ) -> "Version":
        """Return the next version, removing ``dropped_partitions`` and then appending ``added_folders``."""
        retained = {
            name: folders
            for name, folders in self.partitions.items()
            if name not in dropped_partitions
        }
        partitions = retained | {
            name: [*retained.get(name, ()), folder]
            for name, folder in added_folders.items()
        }
        return Version(
            self.number + 1, schema.jsonValue(), partitions, self._batches_with(batch)
        )

    def _batches_with(self, batch: str | None) -> list[str]:
        if batch is None:
            return self.batches
        stream, sep, _ = batch.partition("#")
        return [
            *(
                applied
                for applied in self.batches
                if not (sep and applied.startswith(stream + sep))
            ),
            batch,
        ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def get_partition_names(rows: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition names for ``rows``."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


def get_nearby_month_partitions(
    rows: DataFrame, timestamp_col: str, days: int
) -> list[str]:
    """Return the month partitions within ``days`` days of any row's timestamp."""
    dates_df = rows.selectExpr(f"date({timestamp_col}) AS day").distinct()
    nearby_dates_df = dates_df.selectExpr(
        f"explode(sequence(day - {days}, day + {days})) AS day"
    )
    return get_partition_names(nearby_dates_df, month_partition("day"))


class Table:
    """A versioned Parquet table stored under ``path``.

    A ``partition`` argument can be a list of table columns, which enables partition pruning on them; each
    partition is then named by its values, joined with ``/``. It can also be an expression that returns each
    row's partition name: a non-null string of letters, digits, ``-`` and ``_``.

    Writes with a ``batch`` ID are idempotent, which makes jobs safe to restart. For IDs of the form
    ``<stream>#<number>``, only the latest per stream is retained, because a stream retries only its last
    batch. Every write stores the ``description``, with column descriptions saved as column comments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        description: TableDescription | None = None,
    ):
        self.spark = spark
        self._description = description
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the latest. Version 0 is the table before its first write."""
        number = self._latest_number() if number is None else number
        if not number:
            return Version()
        return Version(**json.loads(self._files.read_text(self._version_file(number))))

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def has_batch(self, batch: str) -> bool:
        return batch in self.version().batches

    def read(
        self,
        partitions: Collection[str] | None = None,
        if_missing: StructType | None = None,
        with_part: bool = False,
    ) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result.

        A table that was never written reads as empty if ``if_missing`` provides a schema. ``with_part``
        adds the ``part`` column to a table partitioned by an expression, so that SQL can prune partitions too.
        """
        version = self.version()
        if not version.number and if_missing is None:
            raise TableNotFoundError(f"{self.path} has not been built")
        schema = StructType.fromJson(version.schema) if version.number else if_missing
        selected_partitions = (
            version.partitions if partitions is None else sorted(set(partitions))
        )
        folders = [
            folder
            for name in selected_partitions
            for folder in version.partitions.get(name, ())
        ]
        if not folders:
            return _align_to_schema(create_empty_df(self.spark, schema), schema)
        if not all(map(_levels, folders)):
            return self.spark.read.schema(schema).parquet(*map(self._locate, folders))
        hidden_cols = [name for name in _levels(folders[0]) if name not in schema.names]
        read_schema = StructType(
            [
                *schema,
                *(
                    StructField(name, StringType())
                    for name in (_DATA_COLUMN, *hidden_cols)
                ),
            ]
        )
        rows = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*map(self._locate, folders))
        )
        return _align_to_schema(rows, schema, *hidden_cols if with_part else ())

    def replace(
        self, rows: DataFrame, partition: Partitioning = None, batch: str | None = None
    ) -> "Table":
        """Overwrite the whole table with ``rows``."""
        return self.replace_partitions(
            self.version().partitions, rows, partition, batch
        )

    def append(
        self, rows: DataFrame, partition: Partitioning = None, batch: str | None = None
    ) -> "Table":
        """Append ``rows`` to the table."""
        return self.replace_partitions((), rows, partition, batch)

    def replace_partitions(
        self,
        names: Collection[str],
        rows: DataFrame,
        partition: Partitioning,
        batch: str | None = None,
    ) -> "Table":
        """Atomically drop the named partitions and append ``rows``. Other files are not touched."""
        current = self.version()
        if batch not in current.batches:
            self._publish(
                current.following(
                    rows.schema, set(names), self._write(rows, partition), batch
                )
            )
        return self

    def divide_with(
        self,
        side_table: "Table",
        rows: DataFrame,
        side_columns: Sequence[str],
        append: bool,
        batch: str | None = None,
    ) -> None:
        """Split ``rows`` between two tables in one pass.

        Rows where the first of ``side_columns`` is non-null go to ``side_table``. The rest go to this table,
        without those columns.
        """
        staging_path = f"{self.path}/{_generate_folder_name()}"
        write_parquet(
            rows.withColumn("aside", F.col(side_columns[0]).isNotNull()),
            staging_path,
            "aside",
        )
        self._take_over(
            f"{staging_path}/aside=false",
            rows.drop(*side_columns).schema,
            append,
            batch,
        )
        side_table._take_over(f"{staging_path}/aside=true", rows.schema, append, batch)

    def adopt(self, parquet_path: str, schema: StructType) -> "Table":
        """Validate existing Parquet data against ``schema`` and register it in place, at most once per path.

        Any additional table columns read as null for these rows.
        """
        require_schema(self.spark.read.parquet(escape_glob_path(parquet_path)), schema)
        current = self.version()
        schema = StructType.fromJson(current.schema) if current.number else schema
        folder = FileSystem(self.spark, parquet_path).qualified(parquet_path)
        if folder not in current.batches:
            self._publish(
                current.following(schema, (), {_UNPARTITIONED: folder}, batch=folder)
            )
        return self

    def compact(
        self,
        most_folders: int = 10,
        reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact each partition that has more than ``most_folders`` folders, applying ``reduce`` to its rows."""
        for name, folders in self.version().partitions.items():
            if len(folders) > most_folders:
                partition = (
                    F.lit(name)
                    if f"/{_PARTITION_COLUMN}=" in folders[0]
                    else _levels(folders[0])
                )
                self.replace_partitions(
                    [name], reduce(self.read([name])).hint("rebalance"), partition
                )

    def superseded_folders(self) -> list[str]:
        """List folders unreferenced by the latest version, for a retention job to clean up while no writer runs."""
        active_folders = {
            folder
            for folders in self.version().partitions.values()
            for folder in folders
        }
        depths = {
            folder.partition("/")[0]: folder.count("/") for folder in active_folders
        }
        all_folders = []
        for name in self._files.names(self.path):
            if name.startswith(_DATA_COLUMN):
                all_folders += self._partition_folders(
                    name, depths.get(name, 0)
                ).values()
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _write(self, rows: DataFrame, partition: Partitioning) -> dict[str, str]:
        """Write the rows to a new, uncommitted folder and return each partition's folder."""
        folder = _generate_folder_name()
        if isinstance(partition, Column):
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            rows = rows.withColumn(_PARTITION_COLUMN, partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partition = [_PARTITION_COLUMN]
        write_parquet(rows, f"{self.path}/{folder}", *partition or ())
        return self._partition_folders(folder, len(partition or ()))

    def _partition_folders(self, folder: str, depth: int) -> dict[str, str]:
        paths = [folder]
        for _ in range(depth):
            paths = [
                f"{p}/{name}"
                for p in paths
                for name in self._files.names(f"{self.path}/{p}")
                if "=" in name
            ]
        return {"/".join(re.findall(r"/\w+=([^/]*)", p)): p for p in paths}

    def _take_over(
        self, source_path: str, schema: StructType, append: bool, batch: str | None
    ) -> None:
        current = self.version()
        if batch in current.batches:
            return
        added_folders = {}
        if self._files.exists(source_path):
            added_folders[_UNPARTITIONED] = folder = _generate_folder_name()
            self._files.move(source_path, f"{self.path}/{folder}")
        self._publish(
            current.following(
                schema, () if append else current.partitions, added_folders, batch
            )
        )

    def _publish(self, version: Version) -> None:
        if self._description:
            version = replace(version, description=self._description.table)
            for column in version.schema["fields"]:
                comment = self._description.columns.get(column["name"])
                column["metadata"] = {"comment": comment} if comment else {}
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )

    def _locate(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders use relative paths so that the table can be copied or moved."""
        return escape_glob_path(
            f"{self.path}/{folder}" if folder.startswith(_DATA_COLUMN) else folder
        )

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on version numbers having no gaps."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def _generate_folder_name() -> str:
    return f"{_DATA_COLUMN}={uuid.uuid4().hex}"


def _levels(folder: str) -> list[str]:
    """Return the partition column names in a managed folder's path, or an empty list for an external folder."""
    return (
        re.findall(r"/(\w+)=", folder) if folder.startswith(f"{_DATA_COLUMN}=") else []
    )


def _align_to_schema(
    rows: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Select the schema's columns in order and with their comments, followed by ``extra_columns``."""
    columns = (
        (
            F.col(col.name).alias(col.name, metadata=col.metadata)
            if col.metadata
            else col.name
        )
        for col in schema
    )
    return rows.select(*columns, *extra_columns)
