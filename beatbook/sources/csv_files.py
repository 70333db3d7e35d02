"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it
is inside a quoted field. This module reads files as plain text using normal input splits. A physical line
with an odd number of quotes is a *boundary line* (the ``hinge`` column): these alternately open and close
multiline records. The number of preceding boundary lines therefore determines which record a line belongs
to, and computing it needs only one count from each earlier split.

Files are scanned once, and only fragments of multiline records are shuffled.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.csv_text import is_record
from beatbook.storage.files import escape_glob_path
from beatbook.storage.scratch import materialize


def read_records(
    spark: SparkSession, locations: Sequence[str], group_keys: Mapping[str, Column]
) -> DataFrame:
    """Return one row per CSV record, with its text as ``line`` and its starting physical line as ``line_no``.

    ``group_keys`` derives extra columns from ``file`` (the URL) and ``modified`` (the modification time). Files
    with equal keys are parts of one logical file: each header is line 1, and other lines are numbered
    consecutively across parts. Lines in an unterminated or malformed quoted field are returned as separate rows.
    """
    raw_lines = spark.read.text(
        [escape_glob_path(path) for path in locations], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS split",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split_id",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS hinge""",
        "value AS line",
    )
    schema_template = raw_lines.selectExpr(
        "*", "bigint(NULL) AS row", "bigint(NULL) AS hinges"
    )
    lines = materialize(
        raw_lines.mapInArrow(_count_within_splits, schema_template.schema)
    )
    numbered_lines = (
        lines.join(materialize(_compute_split_offsets(lines, group_keys)), "split_id")
        .withColumn(
            "line_no",
            F.expr("if(split = 0 AND row = 1, 1, lines_before + row + int(split > 0))"),
        )
        .withColumn("earlier_hinges", F.expr("hinges_before + hinges - hinge"))
    )
    is_fragment = F.expr("hinge = 1 OR earlier_hinges % 2 = 1")
    columns = (
        *group_keys,
        "line_no",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
    )
    reassembled = materialize(
        _reassemble_records(
            numbered_lines.filter(is_fragment), list(group_keys)
        ).selectExpr(*columns)
    )
    return numbered_lines.filter(~is_fragment).selectExpr(*columns).union(reassembled)


def _count_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add running counts of lines and boundary lines per split. A window function would shuffle all the text."""
    current_split_id = None
    row_count = 0
    boundary_count = 0
    for batch in batches:
        split_ids = batch["split_id"].to_numpy()
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(batch)]
        ):
            if split_ids[start] != current_split_id:
                current_split_id = split_ids[start]
                row_count = 0
                boundary_count = 0
            chunk = batch.slice(start, end - start)
            row_numbers = row_count + np.arange(1, len(chunk) + 1)
            cumulative_boundaries = boundary_count + np.cumsum(
                chunk["hinge"], dtype=np.int64
            )
            row_count = row_numbers[-1]
            boundary_count = cumulative_boundaries[-1]
            yield chunk.append_column("row", pa.array(row_numbers)).append_column(
                "hinges", pa.array(cumulative_boundaries)
            )


def _compute_split_offsets(
    lines: DataFrame, group_keys: Mapping[str, Column]
) -> DataFrame:
    """Count the lines and boundary lines that precede each input split."""
    has_header = (F.col("split") == 0).cast("int")
    split_counts = lines.groupBy("split_id", "file", "modified", "split").agg(
        (F.count("*") - has_header).alias("lines"), F.sum("hinge").alias("hinges")
    )
    group_window = Window.partitionBy(*group_keys).orderBy(
        F.length("file"), "file", "split"
    )
    file_window = Window.partitionBy(*group_keys, "file").orderBy("split")
    return split_counts.withColumns(dict(group_keys)).select(
        "split_id",
        *group_keys,
        (F.sum("lines").over(group_window) - F.col("lines")).alias("lines_before"),
        (F.sum("hinges").over(file_window) - F.col("hinges")).alias("hinges_before"),
    )


def _reassemble_records(fragments: DataFrame, group_keys: list[str]) -> DataFrame:
    """Concatenate the fragments of well-formed records, validating each fragment after balancing its quotes."""
    starts_in_quotes = F.expr("earlier_hinges % 2 = 1")
    ends_in_quotes = starts_in_quotes != (F.col("hinge") == 1)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "line", F.when(ends_in_quotes, '"')
    )
    is_valid = is_record(F.regexp_replace(balanced_line, r"\r\z", ""))

    fragments = fragments.withColumn("record", F.expr("earlier_hinges div 2"))
    records = fragments.groupBy("file", "record").agg(
        (F.bool_and(is_valid) & (F.sum("hinge") == 2)).alias("is_sound"),
        F.min("line_no").alias("start"),
    )
    record_starts = materialize(records.filter("is_sound").drop("is_sound"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        fragments.join(record_starts, ["file", "record"], "left")
        .groupBy(*group_keys, "file", F.coalesce("start", "line_no").alias("start"))
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
        .withColumnRenamed("start", "line_no")
    )
