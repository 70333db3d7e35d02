"""Tests for the array utilities shared by the operators."""

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm import parcels
from beatbook.llm.arrays import CHUNK_SIZE, merge_spans, dense_rank_rows, argsort_rows
from beatbook.llm.ngram_counts import Sharding
from beatbook.llm.words import split_words
from tests.llm.corpus import words_of

no_deadline = settings(deadline=None, database=None)
numbers = st.integers(0, 3) | st.builds(
    lambda seed: random.Random(seed).getrandbits(seed % 64), st.integers(0, 999)
)
triples = st.lists(st.tuples(numbers, numbers, numbers), max_size=30)


def to_column_arrays(rows: list[tuple]) -> list[np.ndarray]:
    return [np.array([row[index] for row in rows], np.int64) for index in range(3)]


@no_deadline
@given(st.lists(st.text("ab\x00é \n\x0b ", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words([text.encode() for text in texts])
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@no_deadline
@given(triples)
def test_dense_rank_follows_sort_order_for_any_bit_width(rows):
    ranks, unique_indices = dense_rank_rows(*to_column_arrays(rows))
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[unique_indices[rank]] for rank in ranks] == rows


@no_deadline
@given(triples)
def test_argsort_is_stable_for_any_bit_width(rows):
    assert argsort_rows(*to_column_arrays(rows)).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@no_deadline
@given(triples.filter(bool), triples, st.booleans())
def test_sharded_lookup_returns_table_index_of_each_key(
    query_keys, other_keys, chained
):
    shards = range(5, 8)
    table_keys = sorted({*query_keys[::2], *other_keys})

    def handle_requests(batch: pa.Table) -> pa.Table:
        return parcels.build_replies(
            batch,
            [
                parcels.find_key_indices(
                    parcels.decode_messages(batch, chained),
                    to_column_arrays(table_keys),
                )
            ],
        )

    routed = [
        parcels.route(to_column_arrays(keys), shards)
        for keys in (query_keys, other_keys)
    ]
    requests = pa.concat_tables(
        block.parcels(origin, chained=chained) for origin, block in enumerate(routed)
    )
    requests_by_shard = [
        requests.filter(requests["target"].to_numpy() == shard) for shard in shards
    ]
    replies = pa.concat_tables(
        handle_requests(batch) for batch in reversed(requests_by_shard) if len(batch)
    )
    (indices,) = parcels.decode_replies(
        replies.filter(replies["target"].to_numpy() == 0), shards, width=1
    )
    assert routed[0].spread(indices).tolist() == [
        [*table_keys, key].index(key) for key in query_keys
    ]


@no_deadline
@given(triples)
def test_pack_unpack_round_trip(rows):
    columns = to_column_arrays(sorted(rows))
    assert np.array_equal(parcels.unpack_sorted(parcels.pack_sorted(columns)), columns)


@pytest.mark.parametrize("bits", [7, 8, 16, 23, 28, 32, 35, 63])
def test_sort_pack_route_and_lookup_across_multiple_chunks(bits):
    random_ints = np.random.default_rng(bits).integers
    size = 2 * CHUNK_SIZE + 5
    columns = [
        random_ints(1 << bits, size=size) >> random_ints(bits, size=size)
        for _ in range(3)
    ]
    rows = list(zip(*(column.tolist() for column in columns)))
    assert argsort_rows(*columns).tolist() == sorted(range(size), key=rows.__getitem__)

    index_by_key = {
        row: index for index, row in enumerate(sorted(set(rows[CHUNK_SIZE // 2 :])))
    }
    key_columns = parcels.unpack_sorted(
        parcels.pack_sorted(to_column_arrays(list(index_by_key)))
    )
    routed = parcels.route(columns, range(7))
    indices = parcels.find_key_indices(
        parcels.decode_messages(routed.parcels(0)), key_columns
    )
    assert routed.spread(indices).tolist() == [
        index_by_key.get(row, len(index_by_key)) for row in rows
    ]


@no_deadline
@given(st.lists(st.lists(numbers, max_size=6), max_size=6), st.integers(1, 5))
def test_ngrams_respect_document_boundaries_and_are_sharded_by_hash(texts, order):
    ids = np.array(sum(texts, []), np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    routed = Sharding(3, 1).route_ngrams(ids, lengths, order)
    actual_counts = collections.Counter()
    messages = routed.parcels(0, routed.counts())
    for index, target in enumerate(messages["target"].to_pylist()):
        *ngrams, counts = parcels.decode_messages(messages.slice(index, 1))
        assert set((parcels.shard_hashes(ngrams) >> 32) * 3 >> 32) == {
            target - 3 * order
        }
        actual_counts.update(
            zip(*(np.repeat(column, counts).tolist() for column in ngrams))
        )
    expected = (
        tuple(text[i : i + order])
        for text in texts
        for i in range(len(text) - order + 1)
    )
    assert actual_counts == collections.Counter(expected)


@pytest.mark.parametrize(
    ("step", "bytes_per_word"), [("route", 40), ("encode", 34), ("decode", 40)]
)
def test_trigram_shuffle_peak_memory_stays_within_budget(step, bytes_per_word):
    random_ints = np.random.default_rng(0).integers
    lengths = np.full(1000, 500)
    ids = random_ints(1 << 23, size=lengths.sum()) >> random_ints(
        20, size=lengths.sum()
    )
    sharding = Sharding(100, 1)
    routed = sharding.route_ngrams(ids, lengths, 3)
    messages = routed.parcels(0)
    steps = {
        "route": lambda: sharding.route_ngrams(ids, lengths, 3),
        "encode": lambda: routed.parcels(0),
        "decode": lambda: parcels.decode_messages(messages),
    }
    tracemalloc.start()
    try:
        steps[step]()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak / len(ids) < bytes_per_word


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5, 20]), np.array([12, 5, 3, 8, 21]))
    assert list(zip(starts, ends)) == [(0, 8), (9, 12), (20, 21)]
