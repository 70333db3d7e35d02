"""Batched message passing over Spark's shuffle, for counting and looking up n-grams without one row per n-gram.

A corpus has about as many distinct n-grams as words, so one row each would be many times larger than the text.
Instead, each block of text deduplicates its keys and sends all keys for the same shard as a single row of varints,
called a message (or *parcel*). Shards are assigned by a hash of the whole key, and a key is sent to its shard about
once per block, so even very frequent words or phrases do not cause skew.

Blocks and shards are rows with a unique ``address``. Keys and values are lists of non-negative integer columns,
which are int64 when decoded from a message.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from beatbook.llm.arrays import (
    to_binary_array,
    chunks,
    concat_bytes,
    mix64,
    narrow_type,
    narrowed,
    lengths_to_offsets,
    segment_sums,
    is_run_start,
)

Columns = list[np.ndarray]

MESSAGE_SCHEMA = "target long, origin long, size long, fields array<binary>"

# Odd hash multipliers: one for assigning keys to shards, another for lookups within a shard.
_TO_SHARD = np.uint64(0x9E3779B97F4A7C15)
_IN_SHARD = np.uint64(0xD1342543DE82EF95)


class RoutedKeys(NamedTuple):
    """Keys sorted by shard. ``order`` indexes into the ``size`` original keys, and ``offsets`` delimits runs of equal
    keys. Each run is sent as one deduplicated key, and ``sizes`` holds the number sent to each of ``shards``.
    """

    keys: Columns
    order: np.ndarray
    size: int
    offsets: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with the original keys, by deduplicated key."""
        return np.diff(
            lengths_to_offsets(narrowed(values).take(self.order)).take(self.offsets)
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter one value per deduplicated key back to the original key positions. Filtered-out keys get 0."""
        result = np.zeros(self.size, values.dtype)
        for chunk in chunks(len(self.offsets) - 1):
            offsets = self.offsets[chunk.start : chunk.stop + 1]
            result[self.order[offsets[0] : offsets[-1]]] = np.repeat(
                values[chunk], np.diff(offsets)
            )
        return result

    def parcels(
        self, origin: int, *values: np.ndarray, chained: bool = False
    ) -> pa.Table:
        """Build one message per shard from the deduplicated keys and their value columns.

        ``chained`` XOR-delta encodes the first key column, which saves space if it is nearly sorted.
        """
        first, *others = (column.take(self.offsets[:-1]) for column in self.keys)
        if chained:
            previous = np.roll(first, 1)
            previous[lengths_to_offsets(self.sizes)[:-1]] = 0
            first ^= previous
        return _build_message_table(
            self.shards,
            np.full(len(self.shards), origin),
            self.sizes,
            [first, *others, *values],
        )


def shard_hashes(keys: Columns) -> np.ndarray:
    return mix64(_combine_keys(keys, _TO_SHARD))


def route(
    keys: Columns,
    shards: range,
    hashes: np.ndarray | None = None,
    where: np.ndarray | None = None,
) -> RoutedKeys:
    """Partition keys across the addresses in ``shards`` by the upper 32 bits of ``hashes`` (default ``shard_hashes``).

    If the mask ``where`` is given, only the selected keys are routed.
    """
    size = len(keys[0])
    packed = np.arange(size, dtype=np.uint64)
    index_mask = np.uint64((1 << size.bit_length()) - 1)
    for chunk in chunks(size):
        chunk_hashes = (
            shard_hashes([column[chunk] for column in keys])
            if hashes is None
            else hashes[chunk]
        )
        packed[chunk] |= chunk_hashes & ~index_mask
    packed = packed if where is None else packed[where]
    packed.sort()
    lower_bounds = (
        (np.arange(len(shards), dtype=np.uint64) << 32) + (len(shards) - 1)
    ) // len(shards) << 32
    shard_offsets = np.append(np.searchsorted(packed, lower_bounds), len(packed))
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = [narrowed(column).take(order) for column in keys]
    offsets = np.flatnonzero(np.append(is_run_start(*sorted_keys), True))
    sizes = np.diff(np.searchsorted(offsets, shard_offsets))
    nonempty_shards = np.flatnonzero(sizes)
    return RoutedKeys(
        sorted_keys,
        order,
        size,
        offsets,
        nonempty_shards + shards.start,
        sizes[nonempty_shards],
    )


def decode_messages(messages: pa.Table, chained: bool = False) -> Columns:
    """Decode the key and value columns of messages built by ``RoutedKeys.parcels``, in message order."""
    first, *others = _decode_fields(messages)
    if chained:
        sizes = messages["size"].to_numpy()
        prefix_xor = np.bitwise_xor.accumulate(first)
        first = prefix_xor ^ np.repeat(
            (prefix_xor ^ first)[lengths_to_offsets(sizes)[:-1]], sizes
        )
    return [first, *others]


def build_replies(requests: pa.Table, values: Columns) -> pa.Table:
    """Build a reply to each request's sender. ``values`` must align with the keys in ``decode_messages(requests)``."""
    return _build_message_table(
        requests["origin"], requests["target"], requests["size"].to_numpy(), values
    )


def filter_by_origin(messages: pa.Table, shards: range) -> pa.Table:
    """Return the messages whose origin is in ``shards``, sorted by origin."""
    return messages.filter(
        (pc.field("origin") >= shards.start) & (pc.field("origin") < shards.stop)
    ).sort_by("origin")


def decode_replies(replies: pa.Table, shards: range, width: int) -> Columns:
    """Decode the ``width`` value columns returned by ``shards``, aligned with the deduplicated keys sent to them."""
    shard_replies = filter_by_origin(replies, shards)
    return (
        _decode_fields(shard_replies)
        if len(shard_replies)
        else [np.zeros(0, np.int64)] * width
    )


def find_key_indices(query_keys: Columns, keys: Columns) -> np.ndarray:
    """Return the index of each query key in the distinct ``keys``, or the number of keys if it is not found."""
    return _probe_hash_table(
        _combine_keys(query_keys, _IN_SHARD), _combine_keys(keys, _IN_SHARD)
    )


def emit_messages(
    df: DataFrame, build_messages: Callable[[dict], Iterable[pa.Table]]
) -> DataFrame:
    """Generate the messages for every block or shard in ``df``, one row at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                for messages in build_messages(batch.slice(index, 1).to_pylist()[0]):
                    yield from messages.to_batches()

    return df.mapInArrow(process_batches, MESSAGE_SCHEMA)


def deliver(
    messages_df: DataFrame,
    targets_df: DataFrame,
    handler: Callable[[dict | None, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to each target row and its messages. The row is None if the address does not exist."""

    def process_group(rows: pa.Table, messages: pa.Table) -> pa.Table:
        return handler(rows.to_pylist()[0] if len(rows) else None, messages)

    return (
        targets_df.groupBy("address")
        .cogroup(messages_df.groupBy("target"))
        .applyInArrow(process_group, schema)
    )


def look_up(requests_df: DataFrame, shards_df: DataFrame, width: int) -> DataFrame:
    """Reply with the first ``width`` values for each requested key in its shard's ``entries``, or zeros if missing."""

    def handle_requests(shard: dict | None, requests: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        query_keys = decode_messages(requests)
        if not shard:
            return build_replies(requests, [np.zeros_like(query_keys[0])] * width)
        entries = unpack_sorted(shard["entries"][: len(query_keys) + width])
        indices = find_key_indices(query_keys, entries[: len(query_keys)])
        return build_replies(
            requests,
            [
                np.pad(column, (0, 1)).take(indices)
                for column in entries[len(query_keys) :]
            ],
        )

    return deliver(
        requests_df,
        shards_df.select("address", "entries"),
        handle_requests,
        MESSAGE_SCHEMA,
    )


def pack(column: np.ndarray) -> bytes:
    """Compress a column as byte planes, least significant first, omitting the high planes that are all zero."""
    width = max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
    planes = np.empty((width, len(column)), np.uint8)
    for chunk in chunks(len(column)):
        for byte_index in range(width):
            planes[byte_index, chunk] = column[chunk] >> 8 * byte_index
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return unpack_narrow(packed).astype(np.int64, copy=False)


def unpack_narrow(packed: bytes) -> np.ndarray:
    """Decompress a packed column into its ``narrow_type``."""
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(packed[0], -1)
    column = planes[-1].astype(narrow_type(256 ** len(planes) - 1))
    for chunk in chunks(len(column)):
        values = column[chunk]
        for plane in planes[-2::-1, chunk]:
            values <<= 8
            values |= plane
    return column


def pack_sorted(columns: Columns) -> list[bytes]:
    """Pack columns, delta encoding the first, which must be sorted in ascending order."""
    return [pack(np.diff(np.pad(columns[0], (1, 0)))), *map(pack, columns[1:])]


def unpack_sorted(packed: Sequence[bytes]) -> Columns:
    """Decode the output of ``pack_sorted``. All columns but the first use their ``narrow_type``."""
    deltas = unpack(packed[0])
    return [np.cumsum(deltas, out=deltas), *map(unpack_narrow, packed[1:])]


def _combine_keys(keys: Columns, multiplier: np.uint64) -> np.ndarray:
    combined = np.zeros(len(keys[0]), np.uint64)
    for chunk in chunks(len(combined)):
        acc = combined[chunk]
        for column in keys:
            acc += column[chunk].astype(np.uint64)
            acc *= multiplier
    return combined


def _probe_hash_table(query_hashes: np.ndarray, key_hashes: np.ndarray) -> np.ndarray:
    """Implement ``find_key_indices`` on hashes. Each slot holds one; the few collisions are rehashed recursively."""
    sentinel = len(key_hashes)
    slot_bits = len(key_hashes).bit_length() + 1
    indices = np.full(len(query_hashes), sentinel)
    needs_retry = np.empty(len(query_hashes), bool)
    if not len(query_hashes) or not len(key_hashes):
        return indices
    key_indices = np.arange(sentinel, dtype=np.min_scalar_type(sentinel))
    table = np.full(1 << slot_bits, sentinel, key_indices.dtype)
    slots = (key_hashes >> (64 - slot_bits)).view(np.int64)
    table[slots] = key_indices
    collisions = np.flatnonzero(table.take(slots) != key_indices)
    for chunk in chunks(len(query_hashes)):
        indices[chunk] = table.take(
            (query_hashes[chunk] >> (64 - slot_bits)).view(np.int64)
        )
        needs_retry[chunk] = (
            key_hashes.take(indices[chunk], mode="clip") != query_hashes[chunk]
        ) & (indices[chunk] < sentinel)
    unresolved = np.flatnonzero(needs_retry)
    indices[unresolved] = np.append(collisions, sentinel)[
        _probe_hash_table(
            mix64(query_hashes[unresolved]), mix64(key_hashes[collisions])
        )
    ]
    return indices


def _build_message_table(
    targets: Sequence[int], origins: Sequence[int], sizes: np.ndarray, columns: Columns
) -> pa.Table:
    by_column = pa.concat_arrays([_to_varints(column, sizes) for column in columns])
    by_message = by_column.take(
        np.arange(len(by_column)).reshape(len(columns), -1).T.ravel()
    )
    fields = pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1, dtype=np.int32) * len(columns), by_message
    )
    return pa.table(
        {"target": targets, "origin": origins, "size": sizes, "fields": fields}
    )


def _decode_fields(messages: pa.Table) -> Columns:
    fields = messages["fields"]
    return [
        _from_varints(concat_bytes(pc.list_element(fields, index)))
        for index in range(len(fields[0]))
    ]


def _to_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode values as unsigned LEB128 varints, split into binary segments of ``lengths`` values each."""
    values = narrowed(values)
    width = (int(values.max(initial=0)).bit_length() + 6) // 7
    if width <= 1:
        return to_binary_array(values, lengths_to_offsets(lengths))
    encoded = []
    sizes = np.ones(len(values), np.uint8)
    for chunk in chunks(len(values)):
        remaining = values[chunk]
        varint_bytes = np.empty((len(remaining), width), np.uint8)
        is_used = np.ones((len(remaining), width), bool)
        for byte_index in range(width - 1):
            has_more = remaining > 0x7F
            varint_bytes[:, byte_index] = remaining.astype(np.uint8) | has_more.view(
                np.uint8
            ) * np.uint8(0x80)
            is_used[:, byte_index + 1], remaining = has_more, remaining >> 7
            sizes[chunk] += has_more.view(np.uint8)
        varint_bytes[:, -1] = remaining
        encoded.append(np.compress(is_used.ravel(), varint_bytes.ravel()))
    return to_binary_array(
        np.concatenate(encoded), lengths_to_offsets(segment_sums(sizes, lengths))
    )


def _from_varints(encoded: bytes) -> np.ndarray:
    varint_bytes = np.frombuffer(encoded, np.uint8)
    if varint_bytes.max(initial=0) < 0x80:
        return varint_bytes.astype(np.int64)
    uint32_windows = np.ndarray(
        len(encoded) + 8, "<u4", encoded + bytes(11), strides=(1,)
    )
    # Decode in place: each value overwrites its own start offset.
    values = np.flatnonzero(np.append(True, varint_bytes[:-1] < 0x80))
    for chunk in chunks(len(values)):
        starts = values[chunk]
        values[chunk] = _decode_varints_at(
            uint32_windows[starts[0] : starts[-1] + 9].copy(), starts - starts[0]
        )
    return values


def _decode_varints_at(uint32_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at the byte offsets in ``starts``, four bytes at a time."""
    values = uint32_windows.take(starts)
    stop_bits = ~values & 0x80808080
    values &= stop_bits ^ (stop_bits - 1)
    values = values & 0x007F007F | (values & 0x7F007F00) >> 1
    values = values & 0x00003FFF | (values & 0x3FFF0000) >> 2
    if len(incomplete := np.flatnonzero(stop_bits == 0)):
        values = values.astype(np.int64)
        values[incomplete] |= (
            _decode_varints_at(uint32_windows, starts[incomplete] + 4).astype(np.int64)
            << 28
        )
    return values
