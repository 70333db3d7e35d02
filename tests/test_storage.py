"""Tests for atomic table writes, warehouse layers and scratch storage."""

import re
import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from beatbook.schemas import RAW_INCIDENTS, SchemaMismatchError
from beatbook.storage.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from beatbook.storage.tables import TableNotFoundError, Table
from beatbook.storage.warehouse import TableName, Warehouse
from tests.support import get_query_plan, stopped_before_publishing, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table] with *odd* name"))


def test_reading_missing_table_raises(table):
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_or_interrupted_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="no such luck"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('no such luck')) AS id"
            )
        )
    with stopped_before_publishing("/versions/"):
        table.replace(spark.range(9))
    assert values(table.read()) == [0, 1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(spark.range(2)).read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (values(snapshot_df), values(table.read())) == ([0, 1], [10, 11])
    assert len(table.superseded_folders()) == 1


def test_appending_named_batch_is_idempotent(spark, table):
    for batch in ("backfill", "stream#0", "stream#0", "stream#1", "backfill"):
        table.append(spark.range(1), batch=batch)
    assert table.read().count() == 3
    assert table.version().batches == ["backfill", "stream#1"]


def test_replace_partitions_overwrites_and_clears_in_one_write(spark, table):
    partition_col = (F.col("id") % 3).cast("string")
    table.replace(spark.range(6), partition_col).replace_partitions(
        ["0", "1"], spark.range(9, 10), partition_col
    )
    assert values(table.read()) == [2, 5, 9]
    assert values(table.read(["0", "1"])) == [9]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "part=0",
        "part=1",
    ]


def test_partition_pruning_works_across_writes(spark, table):
    for start in (0, 4):
        table.append(
            spark.range(start, start + 4).selectExpr("nullif(id % 3, 0) AS kind", "id"),
            ["kind"],
        )
    assert values(table.read().filter("kind IS NULL")) == [
        (None, 0),
        (None, 3),
        (None, 6),
    ]
    assert re.search(
        r"PartitionFilters: \[[^\]]*kind#\d+L = 1",
        get_query_plan(table.read().filter("kind = 1")),
    )
    table.compact(most_folders=1)
    assert values(table.read(["1"])) == [(1, 1), (1, 4), (1, 7)]
    assert len(table.superseded_folders()) == 2


def test_latest_version_is_found_after_every_write(spark, table):
    assert [table.append(spark.range(0)).version().number for _ in range(9)] == list(
        range(1, 10)
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_compaction_preserves_rows_and_batch_ids(spark, table, partitioned):
    for i in range(3):
        table.append(
            spark.range(i, i + 1), F.lit("only") if partitioned else None, f"load {i}"
        )
    table.compact(most_folders=2)
    assert values(table.read()) == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1
    assert table.has_batch("load 0")


def test_split_overwrite_clears_table_that_receives_no_rows(spark, table, tmp_path):
    side_table = Table(spark, str(tmp_path / "side"))
    for note_expr in ("if(id = 0, 'odd', NULL)", "string(NULL)"):
        table.divide_with(
            side_table,
            spark.range(2).withColumn("note", F.expr(note_expr)),
            ["note"],
            append=False,
        )
    assert (
        values(table.read()),
        values(side_table.read()),
        side_table.read().columns,
    ) == ([0, 1], [], ["id", "note"])


def test_copied_table_reads_its_own_files(spark, tmp_path):
    Table(spark, str(tmp_path / "original")).replace(spark.range(2))
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    copied_df = Table(spark, str(tmp_path / "copy")).read()
    assert values(copied_df) == [0, 1]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_adopt_validates_schema_and_is_idempotent(table, sample_data):
    with pytest.raises(
        SchemaMismatchError, match="case_number should be string but is missing"
    ):
        table.adopt(str(sample_data / "sf0.001/run_audit.parquet"), RAW_INCIDENTS)
    for _ in range(2):
        table.adopt(str(sample_data / "sf0.001/incident_raw.parquet"), RAW_INCIDENTS)
    assert table.version().number == 1


@pytest.mark.parametrize(
    ("declared", "layer"),
    [("CORE", "CORE"), (" Core ", "Core"), (None, "DEV"), (" ", "DEV")],
)
def test_table_path_uses_declared_or_default_layer(spark, tmp_path, declared, layer):
    warehouse = Warehouse(spark, str(tmp_path), default_layer="DEV")
    assert warehouse[TableName(declared, "things")].path.endswith(
        f"{tmp_path}/{layer}/things"
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_input_files(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    outer_files = get_input_files(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in outer_files + scoped_files
    )
    assert {file.exists() for file in outer_files} == {True}
    assert {file.exists() for file in scoped_files} == {False}


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "step")
