"""A compressed binary format for tokenized corpora that supports parallel reads and writes.

A corpus is a directory with two entries:

* ``blocks/shard=<position of its first token>/*.parquet``: one row per block of whole documents, encoded with
  ``beatbook.llm.rans``. Shard names sort in token stream order, and so do the blocks within each shard.
* ``table.json``: the frequency table shared by all blocks. It is written last, so a corpus without it is incomplete.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.arrays import to_binary_array, concat_bytes, lengths_to_offsets
from beatbook.llm.documents import arrow_schema, document_id, document_text, slice_batch
from beatbook.llm.rans import (
    Checkpoint,
    RansCodec,
    CorruptTokensError,
    normalize_frequencies,
)
from beatbook.llm.staging import write_table
from beatbook.llm.tokens import ID_TYPE, build_token_stream
from beatbook.storage.files import FileSystem, escape_glob_path
from beatbook.storage.scratch import short_lived_scratch

_FORMAT = "interleaved-rans/1"

_BLOCK_SCHEMA = (
    "position long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary,"
    " checkpoints array<struct<token: long, n_tokens: long, word: long, states: binary, ids_crc32: long>>,"
    " crc32 long, shard string"
)


def write_tokens(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token IDs in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``, and a text longer than ``block_tokens`` produces an oversized block.
    Null document IDs sort last. Rows with the same ``doc_id`` are all written, ordered by text hash. Other columns
    are ignored, and empty input produces a corpus with no blocks.
    """
    sort_keys = [F.asc_nulls_last("doc_id"), "version"]
    texts_df = documents_df.select(document_id(), document_text()).withColumn(
        "version", F.xxhash64("text")
    )
    # Break ties by input partition so that a large run of identical rows can span several range partitions.
    partitioned_df = texts_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    with short_lived_scratch(documents_df.sparkSession) as scratch_dir:
        tokens_df = build_token_stream(
            partitioned_df.sortWithinPartitions(*sort_keys),
            tokenizer_file,
            end_id,
            scratch_dir,
        )
        frequencies = normalize_frequencies(_count_ids(tokens_df))
        schema = arrow_schema(_BLOCK_SCHEMA)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _encode_blocks(batches, RansCodec(frequencies), block_tokens):
                yield pa.RecordBatch.from_pylist([block], schema)

        blocks_df = tokens_df.mapInArrow(encode, _BLOCK_SCHEMA).sortWithinPartitions(
            "shard", "position"
        )
        write_table(blocks_df, f"{output_dir}/blocks", "shard", compression="none")
    header = json.dumps(
        {"format": _FORMAT, "end_id": end_id, "frequencies": frequencies.tolist()}
    )
    FileSystem(documents_df.sparkSession, output_dir).publish_text(
        f"{output_dir}/table.json", header
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Decode a corpus into one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job with ``CorruptTokensError``.
    """
    blocks_df, frequencies = _open_corpus(spark, corpus_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies.value)
        for block in _iter_verified_blocks(batches):
            ids = np.concatenate(
                [
                    codec.decode(block["payload"], checkpoint)
                    for checkpoint in block["checkpoints"]
                ]
            )
            offsets = lengths_to_offsets(block["lengths"])
            columns = [
                pa.array(block["doc_ids"], pa.int64()),
                block["position"] + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, offsets)],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return blocks_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, corpus_dir: str, start: int, end: int
) -> DataFrame:
    """Read the token IDs at positions ``[start, end)`` as rows of ``start`` and ``ids``.

    Only blocks that overlap the range are read, and decoding starts from the nearest preceding checkpoint.
    """
    blocks_df, frequencies = _open_corpus(spark, corpus_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies.value)
        for block in _iter_verified_blocks(batches):
            for checkpoint in block["checkpoints"]:
                base = block["position"] + checkpoint.token
                overlap_start = max(start, base)
                overlap_end = min(end, base + checkpoint.n_tokens)
                if overlap_start < overlap_end:
                    ids = codec.decode(block["payload"], checkpoint)[
                        overlap_start - base : overlap_end - base
                    ]
                    yield pa.record_batch(
                        {"start": [overlap_start], "ids": [ids.tobytes()]}
                    )

    overlapping_df = blocks_df.filter(
        (F.col("position") < end) & (F.col("position") + F.col("n_tokens") > start)
    )
    return overlapping_df.mapInArrow(decode, "start long, ids binary")


def _count_ids(tokens_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token ID. The result and each task's partial counts are bounded by vocabulary size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_counts = np.bincount(
                np.frombuffer(concat_bytes(batch["ids"]), ID_TYPE),
                minlength=len(counts),
            )
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(count, "id long, uses long")
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["uses"].to_numpy(), minlength=1)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], codec: RansCodec, block_tokens: int
) -> Iterator[dict]:
    shard = prev_end = None
    for batch in _iter_contiguous_slices(batches, block_tokens):
        ids = np.frombuffer(concat_bytes(batch["ids"]), ID_TYPE)
        position = batch["position"][0].as_py()
        shard = shard if position == prev_end else f"{position:019d}"
        prev_end = position + len(ids)
        payload, checkpoints = codec.encode(ids)
        block = {
            "position": position,
            "n_tokens": len(ids),
            "doc_ids": batch["doc_id"].to_pylist(),
            "lengths": batch["n_tokens"].to_pylist(),
            "payload": payload,
            "checkpoints": checkpoints,
        }
        yield block | {"crc32": _checksum(block), "shard": shard}


def _iter_contiguous_slices(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``block_tokens`` tokens whose documents are contiguous in the token stream."""
    for batch in batches:
        for chunk in slice_batch(batch, "ids", block_tokens * ID_TYPE.itemsize):
            has_gap = (
                np.diff(chunk["position"].to_numpy())
                != chunk["n_tokens"].to_numpy()[:-1]
            )
            boundaries = [0, *(np.flatnonzero(has_gap) + 1), len(chunk)]
            yield from (
                chunk.slice(start, end - start)
                for start, end in zip(boundaries, boundaries[1:])
            )


def _checksum(block: dict) -> int:
    """Compute the CRC-32 of a block's payload and location metadata. Checkpoint checksums cover the decoded IDs."""
    token_ranges = [
        [checkpoint.token, checkpoint.n_tokens] for checkpoint in block["checkpoints"]
    ]
    metadata = [
        block["position"],
        block["n_tokens"],
        block["doc_ids"],
        block["lengths"],
        token_ranges,
    ]
    return zlib.crc32(block["payload"], zlib.crc32(json.dumps(metadata).encode()))


def _iter_verified_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            (block,) = batch.slice(index, 1).to_pylist()
            block["checkpoints"] = [
                Checkpoint(**fields) for fields in block["checkpoints"]
            ]
            if _checksum(block) != block["crc32"]:
                raise CorruptTokensError(
                    f"the block at position {block['position']} does not match its checksum"
                )
            yield block


def _open_corpus(spark: SparkSession, corpus_dir: str) -> tuple[DataFrame, Broadcast]:
    header = json.loads(
        FileSystem(spark, corpus_dir).read_text(f"{corpus_dir}/table.json")
    )
    if header["format"] != _FORMAT:
        raise ValueError(f"{corpus_dir} has format {header['format']}, not {_FORMAT}")
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(
        escape_glob_path(f"{corpus_dir}/blocks")
    )
    return blocks_df, spark.sparkContext.broadcast(np.array(header["frequencies"]))
