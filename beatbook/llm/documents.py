"""Helpers for processing document text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.llm.arrays import lengths_to_offsets, is_run_start

# Approximate bytes of text a task processes at a time. A single longer text is not split.
BATCH_BYTES = 2 << 20

KEY_TYPE = "struct<unnamed: boolean, doc_id: long, version: long>"


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build the key for joining results back to their source rows. It is never null, distinguishes different texts
    with the same id, and sorts by ``doc_id`` with nulls last."""
    text_hash = F.xxhash64(document_text()).alias("version")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), document_id(), text_hash
    ).alias("key")


def to_keyed_documents(documents: DataFrame) -> DataFrame:
    """Return ``key`` and the full row as a ``document`` struct, avoiding name collisions with intermediate columns."""
    return documents.select(document_key(), F.struct("*").alias("document"))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which ``column`` totals less than ``target_bytes``, excluding each slice's last row."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    boundaries = [
        *np.flatnonzero(is_run_start(lengths_to_offsets(lengths)[:-1] // target_bytes)),
        len(batch),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, end - start)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded batch slices, each paired with its texts as UTF-8 bytes."""
    for batch in batches:
        for batch_slice in slice_batch(batch, "text", target_bytes):
            yield batch_slice, batch_slice["text"].cast(pa.large_binary()).fill_null(
                b""
            ).to_pylist()


def map_texts(
    documents: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    by_key: bool = False,
) -> DataFrame:
    """Apply ``func`` to batches of text, returning ``doc_id`` (``key`` if ``by_key``) and the ``output_ddl`` columns."""
    id_col, ddl = (
        (document_key(), f"key {KEY_TYPE}")
        if by_key
        else (document_id(), "doc_id long")
    )
    ddl += f", {output_ddl}"
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield pa.record_batch([batch.column(0), *func(texts)], schema=schema)

    return documents.select(id_col, document_text()).mapInArrow(map_batches, ddl)


def filter_texts(
    documents: DataFrame, predicate: Callable[[list[bytes]], Sequence[bool]]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns. Does not shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield batch.filter(pa.array(predicate(texts), pa.bool_()))

    return documents.mapInArrow(filter_batches, documents.schema)
