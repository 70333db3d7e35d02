"""NumPy routines for runs, ranges and hashes, used inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Intermediate arrays of this length stay in the processor's cache, and their memory is reused rather than mapped anew.
CHUNK_SIZE = 1 << 15


def chunks(length: int) -> list[slice]:
    """Slices in which to take a long array through several steps."""
    return [slice(start, start + CHUNK_SIZE) for start in range(0, length, CHUNK_SIZE)]


def narrow_type(largest: int) -> np.dtype:
    """The smallest unsigned type that holds a value, but int64 beyond 32 bits, as uint64 and int64 mix to floats."""
    return np.min_scalar_type(largest) if largest < 1 << 32 else np.dtype(np.int64)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in their ``narrow_type``: fast to reorder, but with no room left for arithmetic."""
    return values.astype(narrow_type(int(values.max(initial=0))), copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of a result depends on every bit of its input."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each start and length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces with these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each piece, which does not depend on the pieces around it. An empty piece sums to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def dense_rank_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows of non-negative int64 columns from 0, in ascending order.

    Returns the number of each row, and for each number the index of a row that has it.
    """
    key = columns[0]
    for column in columns[1:]:
        span = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * span >= 2**63:
            key = dense_rank_rows(key)[0]
        if len(key) * span >= 2**63:
            column, span = dense_rank_rows(column)[0], len(column)
        key = key * span + column
    ordered, order = sort_with_indices(key)
    is_new = is_run_start(ordered)
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, order[np.flatnonzero(is_new)]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Indexes that sort the rows of non-negative integer columns, keeping equal rows in their order.

    This is a radix sort of the rows' bits laid end to end, by digits as wide as fit into 64 bits beside an index.
    """
    size = len(columns[0])
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    index_bits, order = size.bit_length(), None
    for done in range(0, max(sum(widths), 1), 64 - index_bits):
        shifts = [sum(widths[index + 1 :]) - done for index in range(len(columns))]
        packed = np.zeros(size, np.uint64)
        for column, width, shift in zip(columns, widths, shifts):
            if -width < shift < 64 - index_bits:
                for chunk in chunks(size):
                    packed[chunk] |= (
                        column[chunk].astype(np.uint64)
                        >> max(-shift, 0)
                        << (max(shift, 0) + index_bits)
                    )
        packed = packed.take(order) if done else packed
        packed |= np.arange(size, dtype=np.min_scalar_type(size))
        packed.sort()
        packed &= np.uint64((1 << index_bits) - 1)
        order = order.take(packed.view(np.int64)) if done else packed.view(np.int64)
    return order


def argsort_by_prefix(keys: np.ndarray) -> np.ndarray:
    """Indexes that order 64-bit keys by as many of their leading bits as fit into 64 beside an index."""
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    packed = keys >> np.uint64(
        max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    )
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    return packed.view(np.int64)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys sorted, and the index that each had. Several times faster than ``argsort``."""
    order = argsort_by_prefix(keys)
    ordered = keys[order]
    if (ordered[1:] >= ordered[:-1]).all():
        return ordered, order
    touch_up = np.argsort(ordered, kind="stable")
    return ordered[touch_up], order[touch_up]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open spans that overlap or touch, and put them in order."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut at these element offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> bytes:
    """All the values of a binary column, end to end."""
    return b"".join(values.to_numpy(zero_copy_only=False))
