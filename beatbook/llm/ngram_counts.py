"""Vocabulary building and n-gram counting into sharded tables.

A shard is one row whose ``entries`` are packed columns: the word ids of its n-grams in ascending order, their counts,
and their weights, initialised to 0. The shards of order 0 are the vocabulary, and hold word hashes and word ids.
See ``beatbook.llm.parcels`` for how keys are routed to shards.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import parcels
from beatbook.llm.arrays import narrowed, lengths_to_offsets, argsort_rows, is_run_start
from beatbook.llm.blocks import estimate_num_shards, build_word_blocks
from beatbook.llm.documents import KEY_TYPE, arrow_schema
from beatbook.llm.parcels import (
    Columns,
    RoutedKeys,
    pack,
    pack_sorted,
    route,
    unpack,
    unpack_narrow,
)
from beatbook.llm.staging import (
    read_bucketed_table,
    materialize,
    write_bucketed_table,
    write_table,
)
from beatbook.operators.numbering import POSITION_BITS
from beatbook.storage.scratch import short_lived_scratch

SHARD_SCHEMA = "address long, entries array<binary>"

# Largest count tracked in the count-of-counts histogram.
LARGE_COUNT = 6

# Word id 0 is reserved for out-of-vocabulary words.
_START, _END, _FIRST_WORD = 1, 2, 3

# Spark's default limit for a bucketed table.
_MAX_BUCKETS = 100_000

_COUNTED_SHARD_SCHEMA = (
    f"{SHARD_SCHEMA}, total long, n_distinct long, count_of_counts array<long>"
)
_ENCODED_BLOCK_SCHEMA = (
    f"address long, keys array<{KEY_TYPE}>, lengths binary, ids binary"
)


class Sharding(NamedTuple):
    """Shard layout with ``per_order`` consecutive addresses per order, stored in ``buckets`` to avoid shuffles."""

    per_order: int
    buckets: int

    def write(self, shards_df: DataFrame, output_dir: str) -> DataFrame:
        return write_bucketed_table(shards_df, output_dir, "address", self.buckets)

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        return read_bucketed_table(
            spark, input_dir, SHARD_SCHEMA, "address", self.buckets
        )

    def of(self, order: int) -> range:
        return range(order * self.per_order, (order + 1) * self.per_order)

    def route_ngrams(
        self, ids: np.ndarray, lengths: np.ndarray, order: int
    ) -> RoutedKeys:
        """Route the n-gram at each position to its shard, skipping n-grams that cross a document boundary."""
        ids, num_windows, is_valid = (
            narrowed(ids),
            max(len(ids) - order + 1, 0),
            np.ones(len(ids), bool),
        )
        for shift in range(1, order):
            is_valid[(np.cumsum(lengths) - shift)[lengths >= shift]] = False
        return route(
            [ids[i : i + num_windows] for i in range(order)],
            self.of(order),
            where=is_valid[:num_windows],
        )


class NgramStats(NamedTuple):
    """Statistics for one order: total occurrences, distinct n-grams, and how many occur 0, 1, 2, ... times."""

    total: int
    distinct: int
    count_of_counts: list[int]


def count_ngrams(
    documents: DataFrame, output_dirs: Sequence[str], words_per_block: int
) -> tuple[Sharding, dict[int, DataFrame]]:
    """Write the vocabulary to ``output_dirs[0]`` and the n-gram counts of order n to ``output_dirs[n]``.

    The number of shards scales with the corpus, so each holds at most about ``words_per_block`` n-grams.
    """
    spark = documents.sparkSession
    with short_lived_scratch(spark) as ids_dir:
        with short_lived_scratch(spark) as hashes_dir:
            blocks_df = build_word_blocks(documents, words_per_block, hashes_dir)
            num_shards = estimate_num_shards(blocks_df, words_per_block)
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            sharding = Sharding(
                num_shards,
                min(num_shards * len(output_dirs), num_partitions, _MAX_BUCKETS),
            )
            vocab_df = sharding.write(
                _build_vocabulary(blocks_df, sharding), output_dirs[0]
            )
            encoded_df = materialize(
                _with_word_ids(blocks_df, vocab_df, sharding, hashes_dir).drop("keys"),
                ids_dir,
            )
        orders = range(1, len(output_dirs))
        return sharding, {
            order: sharding.write(
                _count_ngrams_of_order(encoded_df, sharding, order), output_dirs[order]
            )
            for order in orders
        }


def compute_ngram_stats(counts_df: DataFrame) -> NgramStats:
    """Aggregate shard statistics for one order. The start marker is not a token, so unigram stats exclude it."""
    columns = [
        "total",
        "n_distinct",
        *(F.get("count_of_counts", count) for count in range(LARGE_COUNT + 1)),
    ]
    total, distinct, *count_of_counts = (
        value or 0 for value in counts_df.agg(*map(F.sum, columns)).first()
    )
    return NgramStats(total, distinct, count_of_counts)


def encode_documents(
    documents: DataFrame,
    vocab_df: DataFrame,
    sharding: Sharding,
    words_per_block: int,
    num_parts: int,
    scratch_dir: str,
) -> list[DataFrame]:
    """Encode documents as blocks of word ids, distributed round-robin across 1 to ``num_parts`` DataFrames."""
    with short_lived_scratch(documents.sparkSession) as hashes_dir:
        encoded_df = _with_word_ids(
            build_word_blocks(documents, words_per_block, hashes_dir),
            vocab_df,
            sharding,
            hashes_dir,
        )
        round_robin_key = F.shiftright("address", POSITION_BITS) + F.col(
            "address"
        ).bitwiseAND((1 << POSITION_BITS) - 1)
        encoded_df = write_table(
            encoded_df.withColumn("part", round_robin_key % num_parts),
            f"{scratch_dir}/coded",
            "part",
        )
    nonempty_parts = [
        row.part for row in encoded_df.select("part").distinct().collect()
    ]
    return [
        encoded_df.filter(F.col("part") == part).drop("part")
        for part in nonempty_parts or [0]
    ]


def _sum_counts_by_key(messages: pa.Table) -> tuple[Columns, np.ndarray]:
    *keys, counts = map(narrowed, parcels.decode_messages(messages))
    order = argsort_rows(*keys)
    keys = [column.take(order) for column in keys]
    offsets = np.flatnonzero(np.append(is_run_start(*keys), True))
    return [column.take(offsets[:-1]) for column in keys], np.diff(
        lengths_to_offsets(counts.take(order)).take(offsets)
    )


def _build_vocabulary(blocks_df: DataFrame, sharding: Sharding) -> DataFrame:
    """Assign word ids by descending count per shard, interleaved across shards so frequent words get small ids."""
    schema = arrow_schema(SHARD_SCHEMA)

    def emit_word_counts(block: dict) -> list[pa.Table]:
        routed = route([unpack(block["vocabulary"])], sharding.of(0))
        return [
            routed.parcels(
                block["address"], routed.sums(np.bincount(unpack(block["codes"])))
            )
        ]

    def assign_ids(messages: pa.Table) -> pa.Table:
        address, (words, counts) = messages["target"][0].as_py(), _sum_counts_by_key(
            messages
        )
        ids = (
            _FIRST_WORD
            + np.argsort(np.argsort(-counts, kind="stable")) * sharding.per_order
            + address
        )
        return pa.table([[address], [pack_sorted([*words, ids])]], schema)

    return (
        parcels.emit_messages(blocks_df.drop("keys"), emit_word_counts)
        .groupBy("target")
        .applyInArrow(assign_ids, SHARD_SCHEMA)
    )


def _with_word_ids(
    blocks_df: DataFrame, vocab_df: DataFrame, sharding: Sharding, scratch_dir: str
) -> DataFrame:
    """Encode each document in each block as a start marker, its word ids and an end marker."""
    schema = arrow_schema(_ENCODED_BLOCK_SCHEMA)
    shards = sharding.of(0)

    def request_word_ids(block: dict) -> list[pa.Table]:
        return [route([unpack(block["vocabulary"])], shards).parcels(block["address"])]

    def encode_block(block: dict, replies: pa.Table) -> pa.Table:
        word_ids = route([unpack(block["vocabulary"])], shards).spread(
            *parcels.decode_replies(replies, shards, width=1)
        )
        lengths = unpack(block["lengths"])
        word_ids = narrowed(word_ids)
        offsets = lengths_to_offsets(lengths + 2)
        ids = np.zeros(offsets[-1], word_ids.dtype)
        ids[offsets[:-1]], ids[offsets[1:] - 1] = _START, _END
        ids[ids == 0] = word_ids.take(unpack(block["codes"]))
        return pa.table(
            [[block["address"]], [block["keys"]], [pack(lengths + 2)], [pack(ids)]],
            schema,
        )

    replies_df = parcels.look_up(
        parcels.emit_messages(
            blocks_df.select("address", "vocabulary"), request_word_ids
        ),
        vocab_df,
        width=1,
    )
    # Materialize the small replies so the requests can be freed before the blocks are shuffled.
    return parcels.deliver(
        materialize(replies_df, scratch_dir),
        blocks_df,
        encode_block,
        _ENCODED_BLOCK_SCHEMA,
    )


def _count_ngrams_of_order(
    encoded_df: DataFrame, sharding: Sharding, order: int
) -> DataFrame:
    schema = arrow_schema(_COUNTED_SHARD_SCHEMA)

    def emit_ngram_counts(block: dict) -> list[pa.Table]:
        routed = sharding.route_ngrams(
            unpack_narrow(block["ids"]), unpack(block["lengths"]), order
        )
        return [routed.parcels(block["address"], routed.counts())]

    def merge_counts(messages: pa.Table) -> pa.Table:
        ngrams, counts = _sum_counts_by_key(messages)
        entries = pack_sorted([*ngrams, counts, np.zeros_like(counts)])
        non_start_counts = counts[ngrams[-1] != _START]
        count_of_counts = np.bincount(
            non_start_counts[non_start_counts <= LARGE_COUNT], minlength=LARGE_COUNT + 1
        )
        row = [
            messages["target"][0].as_py(),
            entries,
            non_start_counts.sum(),
            len(non_start_counts),
            count_of_counts,
        ]
        return pa.table([[value] for value in row], schema)

    return (
        parcels.emit_messages(encoded_df, emit_ngram_counts)
        .groupBy("target")
        .applyInArrow(merge_counts, _COUNTED_SHARD_SCHEMA)
    )
