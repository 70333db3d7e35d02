"""Vectorized splitting of a batch of UTF-8 texts into hashed words and n-grams."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import mix64, lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
_PUNCTUATION = string.punctuation.encode()

# Byte-to-class lookup tables, one per splitting mode. A word is a run of bytes of the same non-zero class.
WHITESPACE_SPLIT_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
PUNCTUATION_SPLIT_CLASSES = bytes(
    WHITESPACE_SPLIT_CLASSES[byte] + (byte in _PUNCTUATION) for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts, in order: their byte offsets in ``data``, and the word count per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, stable across processes."""
        sizes = self.ends - self.starts
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_ids] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_ids] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes, word_ids, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return mix64(hashes + sizes.view(np.uint64))


def split_words(
    texts: Sequence[bytes],
    classes: bytes = WHITESPACE_SPLIT_CLASSES,
    lower: bool = False,
) -> Words:
    """Split the texts into words. ``lower`` lowercases ASCII letters only."""
    data = b" ".join([b"", *texts, b" " * 7])
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(data.translate(classes), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    return Words(data, starts, boundaries[start_indices + 1], counts)


def window_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` words that fits within a single text."""
    return concat_ranges(
        lengths_to_offsets(counts)[:-1], np.maximum(counts - width + 1, 0)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, ignoring text boundaries; see ``window_starts``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def byte_spans(
    text: bytes, start_words: np.ndarray, end_words: np.ndarray, classes: bytes
) -> np.ndarray:
    """Convert half-open word spans to half-open byte spans, one (start, end) row each."""
    words = split_words([text], classes)
    return np.column_stack([words.starts[start_words], words.ends[end_words - 1]]) - 1


def character_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
