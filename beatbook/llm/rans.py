"""Static range asymmetric numeral system (rANS) coding of token IDs (Duda, "Asymmetric numeral systems", 2013).

A block's IDs are interleaved round-robin across lanes. Each lane has its own 64-bit state, and all lanes share one
stream of 32-bit words, so a single vectorized NumPy operation advances them all. A checkpoint stores the lane states
and the stream offset, which is enough to start decoding from that point.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from beatbook.llm.tokens import ID_TYPE

_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")

# Between symbols, each state stays in [2**31, 2**63).
_STATE_LOWER_BOUND = 1 << 31

# Number of IDs each lane encodes between checkpoints. Keeps checkpoint overhead near 1% of the block size.
_STEPS_PER_CHECKPOINT = 512
_MAX_LANES = 1024


class CorruptTokensError(ValueError):
    """Raised when stored tokens are truncated or fail checksum verification."""


class Checkpoint(NamedTuple):
    """Decoder state and checksum for the ``n_tokens`` IDs starting at offset ``token`` in a block."""

    token: int
    n_tokens: int
    word: int
    states: bytes
    ids_crc32: int


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies that sum to a power of two. Nonzero counts stay nonzero."""
    is_nonzero = counts > 0
    total = 1 << max(12, int(is_nonzero.sum()).bit_length() + 5)
    frequencies = is_nonzero + np.floor(
        counts / max(counts.sum(), 1) * (total - is_nonzero.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks of token IDs using a shared frequency table."""

    def __init__(self, frequencies: Sequence[int]):
        frequencies = np.asarray(frequencies, np.int64)
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._slot_ids = lengths_to_segment_ids(frequencies).astype(ID_TYPE)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block and return its payload and checkpoints. IDs are encoded in reverse so they decode in order."""
        frequencies = self._frequencies[ids]
        first_slots = self._first_slots[ids]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        n_lanes = min(len(ids) // _STEPS_PER_CHECKPOINT + 1, _MAX_LANES)
        checkpoint_interval = n_lanes * _STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _STATE_LOWER_BOUND, _STATE)
        words, cursor, checkpoints = np.empty(len(ids), _WORD), len(ids), []
        for offset in reversed(range(0, len(ids), n_lanes)):
            lane_frequencies = frequencies[offset : offset + n_lanes]
            active = states[: len(lane_frequencies)]
            overflow_lanes = np.flatnonzero(
                active >> (63 - self._bits) >= lane_frequencies
            )
            cursor -= len(overflow_lanes)
            words[cursor : cursor + len(overflow_lanes)] = (
                active[overflow_lanes] & 0xFFFFFFFF
            )
            active[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(active, lane_frequencies)
            active[:] = (
                (quotient << self._bits)
                + remainder
                + first_slots[offset : offset + n_lanes]
            )
            if offset % checkpoint_interval == 0:
                segment = ids[offset : offset + checkpoint_interval]
                checkpoints.append(
                    Checkpoint(
                        offset,
                        len(segment),
                        cursor,
                        states.tobytes(),
                        zlib.crc32(segment),
                    )
                )
        return words[cursor:].tobytes(), [
            ckpt._replace(word=ckpt.word - cursor) for ckpt in reversed(checkpoints)
        ]

    def decode(self, payload: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the IDs between this checkpoint and the next, and verify their checksum."""
        words = np.frombuffer(payload, _WORD)
        cursor = checkpoint.word
        states = np.frombuffer(checkpoint.states, _STATE).copy()
        ids = np.empty(checkpoint.n_tokens, ID_TYPE)
        for offset in range(0, len(ids), len(states)):
            active = states[: len(ids) - offset]
            slots = active & ((1 << self._bits) - 1)
            symbols = ids[offset : offset + len(active)] = self._slot_ids[
                slots.view(np.int64)
            ].astype(np.int64)
            active[:] = (
                self._frequencies[symbols] * (active >> self._bits)
                + slots
                - self._first_slots[symbols]
            )
            underflow_lanes = np.flatnonzero(active < _STATE_LOWER_BOUND)
            if cursor + len(underflow_lanes) > len(words):
                raise CorruptTokensError("a block ends too early")
            active[underflow_lanes] = (
                active[underflow_lanes] << 32
                | words[cursor : cursor + len(underflow_lanes)]
            )
            cursor += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint.ids_crc32:
            raise CorruptTokensError("decoded ids do not match their checksum")
        return ids
