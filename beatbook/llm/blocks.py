"""Materialized blocks of hashed words, so that jobs can scan a corpus repeatedly without tokenising it again."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import dense_rank_rows
from beatbook.llm.documents import (
    KEY_TYPE,
    arrow_schema,
    document_key,
    document_text,
    iter_text_batches,
)
from beatbook.llm.parcels import pack, unpack
from beatbook.llm.staging import materialize
from beatbook.llm.words import split_words

# Processing a block takes about 200 bytes of task memory per word. Up to one row is shuffled per (block, shard)
# pair, so larger corpora benefit from larger blocks; in the worst case each n-gram is shuffled as a separate row.
BLOCK_WORDS = 1 << 20

_BLOCK_SCHEMA = f"keys array<{KEY_TYPE}>, size long, lengths binary, vocabulary binary, codes binary"


def build_word_blocks(
    documents: DataFrame, block_words: int, workspace: str
) -> DataFrame:
    """Group whole documents into blocks of about ``block_words``, splitting on ASCII whitespace and lowercasing A-Z.

    A block has a unique ``address``, its documents' ``keys`` and ``lengths``, its ``size`` (words plus documents),
    a ``vocabulary`` of 63-bit word hashes, and ``codes`` holding each word's index into that vocabulary.
    """
    schema = arrow_schema(_BLOCK_SCHEMA)

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for rows, texts in iter_text_batches(batches, block_words):
            words = split_words(texts, lower=True)
            buffer.append(
                (rows["key"], words.counts, (words.hashes() >> 1).view(np.int64))
            )
            size += len(words.starts) + len(texts)
            if size >= block_words:
                yield _build_block(buffer, size, schema)
                buffer, size = [], 0
        if buffer:
            yield _build_block(buffer, size, schema)

    blocks = documents.select(document_key(), document_text()).mapInArrow(
        generate_blocks, _BLOCK_SCHEMA
    )
    return materialize(
        blocks.withColumn("address", F.monotonically_increasing_id()), workspace
    )


def estimate_num_shards(blocks: DataFrame, block_words: int) -> int:
    """Estimate the shard count that gives about ``block_words`` keys per shard, assuming one key per word."""
    return math.ceil((blocks.agg(F.sum("size")).first()[0] or 1) / block_words)


def get_word_hashes(block: dict) -> np.ndarray:
    return unpack(block["vocabulary"]).view(np.uint64)[unpack(block["codes"])]


def _build_block(
    parts: list[tuple[pa.Array, np.ndarray, np.ndarray]], size: int, schema: pa.Schema
) -> pa.RecordBatch:
    keys, lengths, hashes = zip(*parts)
    keys, hashes = pa.concat_arrays(keys), np.concatenate(hashes)
    ranks, unique_idx = dense_rank_rows(hashes)
    # Assign the smallest codes to the most frequent words for better compression.
    by_freq = np.argsort(-np.bincount(ranks), kind="stable")
    packed = [
        [pack(column)]
        for column in (
            np.concatenate(lengths),
            hashes[unique_idx[by_freq]],
            np.argsort(by_freq)[ranks],
        )
    ]
    return pa.record_batch(
        [pa.ListArray.from_arrays([0, len(keys)], keys), [size], *packed], schema
    )
