"""Warehouse layout: one folder per layer, with one subfolder per table."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from beatbook.descriptions import DESCRIPTIONS
from beatbook.storage.files import FileSystem
from beatbook.storage.scratch import create_scratch_folder
from beatbook.storage.tables import Table


class TableName(NamedTuple):
    """A table name and its declared layer, if any."""

    layer: str | None
    name: str


class Warehouse:
    """The collection of tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, default_layer: str = "PUBLIC"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_layer = default_layer

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def layer_of(self, table: TableName) -> str:
        """Return the declared layer, trimmed but otherwise unchanged, or the default layer if missing or blank."""
        return (table.layer or "").strip() or self.default_layer

    def __getitem__(self, table: TableName) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{self.layer_of(table)}/{table.name}",
            DESCRIPTIONS.get(table.name),
        )

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables that record its batches."""
        return f"{self.root}/_streams/{job_name}"

    def table_names(self) -> list[TableName]:
        """List the tables that have been written."""
        fs = FileSystem(self.spark, self.root)
        layers = [layer for layer in fs.names(self.root) if not layer.startswith("_")]
        names = [
            TableName(layer, name)
            for layer in layers
            for name in fs.names(f"{self.root}/{layer}")
        ]
        return [name for name in names if self[name].exists()]

    def create_views(self) -> None:
        """Register every table as a Spark SQL temporary view of the same name."""
        for table in self.table_names():
            self[table].read(with_part=True).createOrReplaceTempView(table.name)
