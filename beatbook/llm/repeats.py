"""Exact deduplication of long passages using a sparse suffix array.

Each window of ``min_words`` words has an *anchor*: the position of its minimizer, or smallest seed, where a seed is
a hashed word n-gram (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows have the same anchor offset, so only the suffixes at anchors are needed, about one per 18 words.

1. Drop seeds that occur only once, since their suffixes cannot match any other.
2. Sort the remaining suffixes and compute the longest common prefix (LCP) of each adjacent pair.
3. Extend the matches to the left one word at a time to determine exactly which windows are identical.
4. Merge each document's repeated windows into passages.

To limit skew, hot seeds are salted into several parts that are sorted separately. Only the first occurrence of each
window in a part is then compared across parts.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    dense_rank_rows,
    is_run_start,
)
from beatbook.llm.documents import (
    KEY_TYPE,
    arrow_schema,
    document_key,
    document_text,
    iter_text_batches,
)
from beatbook.llm.staging import materialize
from beatbook.llm.words import (
    WHITESPACE_SPLIT_CLASSES,
    byte_spans,
    character_offsets,
    split_words,
    window_hashes,
    window_starts,
)
from beatbook.storage.scratch import short_lived_scratch

_SEED_SCHEMA = f"key {KEY_TYPE}, seed long, anchors long"
_SUFFIX_SCHEMA = f"key {KEY_TYPE}, seed long, parts long, position long, before binary, suffix binary"
_MATCH_SCHEMA = (
    f"key {KEY_TYPE}, start long, end long, is_copy boolean, fingerprint binary"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_repeated_words long, n_removed_words long, repeated_spans {_SPANS_TYPE},"
    f" removed_spans {_SPANS_TYPE}, kept_text string"
)


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, seed hash, word position, and the word range its windows cover."""

    texts: np.ndarray
    seeds: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_passages(
    documents_df: DataFrame,
    min_words: int = 50,
    seed_words: int = 16,
    part_suffixes: int = 1000,
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping only the first occurrence of each.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document ID and then by
    position, so repeats within a single document also count. Returns one row per input row with:

    * ``doc_id`` and ``n_words``.
    * ``n_repeated_words`` and ``repeated_spans``: passages that also occur elsewhere, including first occurrences.
    * ``n_removed_words`` and ``removed_spans``: passages that duplicate an earlier occurrence.
    * ``kept_text``: the text without the removed spans. Spans are half-open code point offsets.

    Null or empty text is returned as an empty string. Rows with the same ID and text are treated as one document and
    get the same result. Null IDs sort last, ties on ID are broken by text hash, and other columns are ignored.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError(f"seed_words must be from 1 to min_words, not {seed_words}")
    texts_df = documents_df.select(document_key(), document_text())
    with short_lived_scratch(documents_df.sparkSession) as scratch_dir:
        shared_seeds_df = _find_shared_seeds(
            texts_df, min_words, seed_words, part_suffixes, scratch_dir
        )
        suffixes_df = _extract_suffixes(
            texts_df.join(shared_seeds_df, "key"), min_words, seed_words
        )
        matches_df = materialize(
            _match_adjacent_suffixes(suffixes_df, min_words, seed_words), scratch_dir
        )
        spans_df = (
            matches_df.filter("fingerprint IS NULL")
            .drop("fingerprint")
            .union(_match_across_parts(matches_df, scratch_dir))
        )
        # The collected set is bounded: a document has at most a few spans per word.
        spans_df = materialize(
            spans_df.groupBy("key").agg(
                F.collect_set(F.struct("start", "end", "is_copy")).alias("spans")
            )
        )
    return _cut(texts_df.join(spans_df, "key", "left"))


def _select_anchors(texts: list[bytes], min_words: int, seed_words: int) -> _Anchors:
    words = split_words(texts)
    seeds = window_hashes(words.hashes(), seed_words)
    # Pack each seed's index into the low 32 bits, so a window's minimum locates its smallest seed (leftmost on ties).
    minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    n_seeds = min_words - seed_words + 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    windows = window_starts(words.counts, min_words)
    seed_indices = (minima[windows] & 0xFFFFFFFF).view(np.int64)
    is_first = is_run_start(seed_indices)
    offsets = lengths_to_offsets(words.counts)
    text_ids = np.searchsorted(offsets, seed_indices[is_first], "right") - 1
    positions = (
        seed_indices[is_first],
        windows[is_first],
        windows[np.roll(is_first, -1)] + min_words,
    )
    return _Anchors(
        text_ids,
        seeds[seed_indices[is_first]].view(np.int64),
        *(pos - offsets[text_ids] for pos in positions),
    )


def _find_shared_seeds(
    texts_df: DataFrame,
    min_words: int,
    seed_words: int,
    part_suffixes: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the ``seeds`` per ``key`` that have multiple anchors in the corpus, each with its number of ``parts``."""
    schema = arrow_schema(_SEED_SCHEMA)

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            anchors = _select_anchors(texts, min_words, seed_words)
            run_starts = np.flatnonzero(is_run_start(anchors.texts, anchors.seeds))
            counts = np.diff(run_starts, append=len(anchors.seeds))
            yield pa.record_batch(
                [
                    batch["key"].take(anchors.texts[run_starts]),
                    anchors.seeds[run_starts],
                    counts,
                ],
                schema,
            )

    with short_lived_scratch(texts_df.sparkSession) as seeds_dir:
        seeds_df = materialize(
            texts_df.mapInArrow(count_seeds, _SEED_SCHEMA), seeds_dir
        )
        totals_df = (
            seeds_df.groupBy("seed")
            .agg(F.sum("anchors").alias("anchors"))
            .filter("anchors > 1")
        )
        shared_df = materialize(
            totals_df.select(
                "seed", F.ceil(F.col("anchors") / part_suffixes).alias("parts")
            ),
            seeds_dir,
        )
        by_document = seeds_df.join(shared_df, "seed").groupBy("key")
        return materialize(
            by_document.agg(F.collect_set(F.struct("seed", "parts")).alias("seeds")),
            scratch_dir,
        )


def _extract_suffixes(
    texts_df: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Extract the ``suffix`` and left context (``before``) of each shared-seed anchor, bounded by its windows."""
    schema = arrow_schema(_SUFFIX_SCHEMA)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            anchors, shared_seeds = (
                _select_anchors(texts, min_words, seed_words),
                batch["seeds"].flatten(),
            )
            indices = pc.index_in(anchors.seeds, shared_seeds.field("seed"))
            anchors = _Anchors(
                *(
                    column[indices.is_valid().to_numpy(zero_copy_only=False)]
                    for column in anchors
                )
            )
            # End every word with a space so that suffixes with the same leading words sort next to each other.
            normalized_texts = [b" ".join([*text.split(), b""]) for text in texts]
            words = split_words(normalized_texts)
            offsets = lengths_to_offsets(words.counts)[anchors.texts]
            starts, splits = (
                words.starts[offsets + pos].tolist()
                for pos in (anchors.starts, anchors.positions)
            )
            ends = (words.ends[offsets + anchors.ends - 1] + 1).tolist()
            columns = [
                batch["key"].take(anchors.texts),
                anchors.seeds,
                shared_seeds.field("parts").take(indices.drop_null()),
            ]
            before, suffix = (
                [words.data[a:b] for a, b in zip(*bounds)]
                for bounds in ((starts, splits), (splits, ends))
            )
            yield pa.record_batch([*columns, anchors.positions, before, suffix], schema)

    return texts_df.mapInArrow(extract, _SUFFIX_SCHEMA)


def _match_adjacent_suffixes(
    suffixes_df: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    schema = arrow_schema(_MATCH_SCHEMA)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_part(batches):
            for indices, *columns in _extend_matches(
                batch, min_words, min_words - seed_words
            ):
                yield pa.record_batch([batch["key"].take(indices), *columns], schema)

    salted_df = suffixes_df.withColumn(
        "part", F.xxhash64("seed", F.pmod(F.xxhash64("key", "position"), "parts"))
    )
    return (
        salted_df.drop("seed")
        .repartition("part")
        .sortWithinPartitions("part", "suffix")
        .mapInArrow(match, _MATCH_SCHEMA)
    )


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the sorted suffixes so that no part is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_part_start = np.flatnonzero(is_run_start(combined["part"].to_numpy()))[-1]
        pending = [combined.slice(last_part_start)]
        if last_part_start:
            yield combined.slice(0, last_part_start)
    yield from pending


def _extend_matches(
    batch: pa.RecordBatch, min_words: int, max_extension: int
) -> Iterator[tuple]:
    """Extend sorted suffix matches to the left, yielding row indices, word spans, duplicate flags and fingerprints.

    Only a window's first occurrence within one part of a salted seed gets a fingerprint. These spans are candidates
    for matching across parts and may turn out to be unique.
    """
    left, right = (
        split_words(batch[column].to_pylist()) for column in ("before", "suffix")
    )
    left_hashes = left.hashes() >> 1
    left_ends = lengths_to_offsets(left.counts)[1:]
    positions = batch["position"].to_numpy()
    lcp_lengths = _common_prefix_lengths(right.hashes(), right.counts, min_words)
    ranks = _rank_by_position(batch)
    is_salted = batch["parts"].to_numpy() > 1
    is_repeat, is_duplicate, is_candidate = np.zeros(
        (3, max_extension + 1, len(batch)), bool
    )

    # Suffixes share a context ID as long as the left context compared so far is identical.
    active = np.arange(len(batch))
    context_ids = np.zeros(len(batch), np.int64)
    for extension in range(max_extension + 1):
        if extension:
            can_extend = left.counts[active] >= extension
            active = active[can_extend]
            context_ids, _ = dense_rank_rows(
                context_ids[can_extend],
                left_hashes[left_ends[active] - extension].view(np.int64),
            )
        has_window = right.counts[active] >= min_words - extension
        indices = active[has_window]
        window_ids, representatives = dense_rank_rows(
            np.cumsum(lcp_lengths < min_words - extension)[indices],
            context_ids[has_window],
        )
        min_ranks = ranks[indices[representatives]]
        max_ranks = ranks[indices[representatives]]
        np.minimum.at(min_ranks, window_ids, ranks[indices])
        np.maximum.at(max_ranks, window_ids, ranks[indices])
        is_repeat[extension, indices] = (min_ranks != max_ranks)[window_ids]
        is_duplicate[extension, indices] = min_ranks[window_ids] != ranks[indices]
        is_candidate[extension, indices] = (
            is_salted[indices] & ~is_duplicate[extension, indices]
        )

    for duplicate_flag, mask in ((False, is_repeat), (True, is_duplicate)):
        # Every window of a suffix contains its anchor, so the windows merge into one contiguous span.
        indices = np.flatnonzero(mask.any(axis=0))
        starts = positions[indices] - max_extension + mask[::-1, indices].argmax(axis=0)
        ends = positions[indices] + min_words - mask[:, indices].argmax(axis=0)
        yield indices, starts, ends, np.full(len(indices), duplicate_flag), pa.nulls(
            len(indices), pa.binary()
        )
    extensions, indices = np.nonzero(is_candidate)
    starts = positions[indices] - extensions
    fingerprints = _compute_fingerprints(batch, indices, extensions, min_words)
    yield indices, starts, starts + min_words, np.full(
        len(indices), False
    ), fingerprints


def _common_prefix_lengths(
    word_hashes: np.ndarray, counts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the number of leading words each suffix shares with the previous suffix."""
    padded = np.zeros((len(counts), max_length + 1), np.uint64)
    padded[lengths_to_segment_ids(counts), concat_ranges(0, counts)] = word_hashes
    is_mismatch = (padded[1:] != padded[:-1]) | (
        np.arange(max_length + 1) >= counts[1:, None]
    )
    return np.concatenate([[0], is_mismatch.argmax(axis=1)])


def _rank_by_position(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank, ordered by document key and position."""
    columns = [
        column.cast(pa.int64()).fill_null(0).to_numpy()
        for column in (*batch["key"].flatten(), batch["position"])
    ]
    order = np.lexsort(columns[::-1])
    return np.cumsum(is_run_start(*(column[order] for column in columns)))[
        np.argsort(order)
    ]


def _compute_fingerprints(
    batch: pa.RecordBatch, indices: np.ndarray, extensions: np.ndarray, min_words: int
) -> list[bytes]:
    before, suffix = (
        batch[column].take(indices).to_pylist() for column in ("before", "suffix")
    )
    windows = (
        [*head.split()[head.count(b" ") - extension :], *tail.split()][:min_words]
        for head, tail, extension in zip(before, suffix, extensions.tolist())
    )
    return [
        hashlib.blake2b(b" ".join(window), digest_size=16).digest()
        for window in windows
    ]


def _match_across_parts(matches_df: DataFrame, scratch_dir: str) -> DataFrame:
    candidates_df = matches_df.filter("fingerprint IS NOT NULL").withColumn(
        "place", F.struct("key", "start")
    )
    windows_df = candidates_df.groupBy("fingerprint").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    repeated_df = materialize(
        windows_df.filter("first != last").drop("last"), scratch_dir
    )
    return candidates_df.join(repeated_df, "fingerprint").selectExpr(
        "key", "start", "end", "place != first AS is_copy"
    )


def _cut(texts_df: DataFrame) -> DataFrame:
    schema = arrow_schema(_RESULT_SCHEMA)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            fields = [
                field.to_numpy(zero_copy_only=False)
                for field in batch["spans"].flatten().flatten()
            ]
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["spans"]).fill_null(0)
            )
            spans = (
                [field[start:end] for field in fields]
                for start, end in zip(offsets, offsets[1:])
            )
            results = zip(
                *(
                    _remove_duplicate_spans(text, *doc_spans)
                    for text, doc_spans in zip(texts, spans)
                )
            )
            yield pa.record_batch(
                [batch["key"].field("doc_id"), split_words(texts).counts, *results],
                schema,
            )

    return texts_df.mapInArrow(remove_spans, _RESULT_SCHEMA)


def _remove_duplicate_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_duplicate: np.ndarray
) -> tuple:
    if not len(starts):
        return 0, 0, [], [], text.decode(errors="replace")
    repeated = merge_spans(starts, ends)
    removed = merge_spans(starts[is_duplicate], ends[is_duplicate])
    byte_offsets = byte_spans(
        text, *map(np.concatenate, zip(repeated, removed)), WHITESPACE_SPLIT_CLASSES
    )
    spans = list(map(tuple, character_offsets(text, byte_offsets).tolist()))
    n_repeated = len(repeated[0])
    boundaries = [0, *byte_offsets[n_repeated:].ravel(), len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    word_counts = (
        int((span_ends - span_starts).sum())
        for span_starts, span_ends in (repeated, removed)
    )
    return (
        *word_counts,
        spans[:n_repeated],
        spans[n_repeated:],
        deduped_text.decode(errors="replace"),
    )
