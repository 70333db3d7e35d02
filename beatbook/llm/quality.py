"""Quality filtering by a likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A document's score is the mean log ratio of its n-grams. A fixed threshold keeps
filtering deterministic. Case and punctuation are preserved, since they are the main signal of low-quality text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import mix64, lengths_to_segment_ids, segment_sums
from beatbook.llm.documents import (
    document_id,
    document_text,
    filter_texts,
    map_texts,
    iter_text_batches,
)
from beatbook.llm.words import (
    PUNCTUATION_SPLIT_CLASSES,
    WHITESPACE,
    Words,
    split_words,
    window_hashes,
    window_starts,
)

# Broadcast up to this many trusted ids to avoid shuffling the texts. Larger sets use a shuffle join.
_BROADCAST_IDS = 2_000_000

_PSEUDO_COUNT = 3

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, log_ratio double"
)


class QualityRules(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. Text similar to the trusted text scores about 0 or above; the default
    rejects text whose typical n-gram is less than 0.7 times as likely in trusted text as in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.35


class _QualityResults(NamedTuple):
    n_words: np.ndarray
    word_chars: list[int]
    n_symbols: list[int]
    n_dup_lines: list[int]
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    log_ratio: np.ndarray


def fit_log_ratios(
    documents: DataFrame, trusted_df: DataFrame, num_buckets: int = 1 << 16
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in trusted text to its probability in all ``documents``.

    ``trusted_df`` lists the ``doc_id`` of the trusted documents; null, unknown and duplicate ids have no effect.
    All n-grams are counted in a single pass. Corpus counts are scaled to the size of the trusted text and both get
    the same pseudo-counts, so rare n-grams carry little weight, and without trusted text only the base rules reject.
    """
    ids_df = trusted_df.select(
        document_id(), F.lit(True).alias("is_trusted")
    ).distinct()
    if trusted_df.count() <= _BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    flagged_df = documents.select(document_id(), document_text()).join(
        ids_df, "doc_id", "left"
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for rows, texts in iter_text_batches(batches):
            is_trusted = rows["is_trusted"].is_valid().to_numpy(zero_copy_only=False)
            for features, counts in _hash_ngram_features(texts, num_buckets):
                raw_counts += np.bincount(features, minlength=num_buckets)
                target_counts += np.bincount(
                    features[np.repeat(is_trusted, counts)], minlength=num_buckets
                )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    counts_df = flagged_df.select("text", "is_trusted").mapInArrow(
        count_features, "bucket long, raw long, target long"
    )
    totals = (
        counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), num_buckets)
        for name in ("raw", "target")
    )
    scaled_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + _PSEUDO_COUNT) / (scaled_counts + _PSEUDO_COUNT))


def assess_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and the filter decision for each row. Words are separated by ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: the text has too few words or too high a share of repeated words.
    * ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    * ``kept``: the base rules pass and ``log_ratio`` is at or above the threshold.

    Null or empty text gets 0 for every metric and is rejected. Duplicate rows get the same result, null ids are
    preserved, and other columns are ignored.
    """
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)
    return map_texts(
        documents,
        lambda texts: _judge(texts, log_ratios_bc.value, rules),
        _QUALITY_SCHEMA,
    )


def filter_by_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, preserving all columns."""
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)
    return filter_texts(
        documents, lambda texts: _judge(texts, log_ratios_bc.value, rules).kept
    )


def _hash_ngram_features(
    texts: list[bytes], num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's hash bucket and the n-gram count per text, first for unigrams and then for bigrams."""
    words = split_words(texts, PUNCTUATION_SPLIT_CLASSES)
    hashes = words.hashes()
    for width in (1, 2):
        ngrams = window_hashes(hashes, width)[window_starts(words.counts, width)]
        yield ((ngrams >> 32) * num_buckets >> 32).view(np.int64), np.maximum(
            words.counts - width + 1, 0
        )


def _judge(
    texts: list[bytes], log_ratios: np.ndarray, rules: QualityRules
) -> _QualityResults:
    total, n_features = 0.0, 0
    for features, counts in _hash_ngram_features(texts, len(log_ratios)):
        total = total + segment_sums(log_ratios[features], counts)
        n_features = n_features + counts
    log_ratio = total / np.maximum(n_features, 1)

    words = split_words(texts)
    n_repeat_words = _count_repeated_words(words)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return _QualityResults(
        n_words=words.counts,
        word_chars=[
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (log_ratio >= rules.min_log_ratio),
        log_ratio=log_ratio,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    starts = window_starts(words.counts, width)
    ngram_hashes = window_hashes(words.hashes(), width)[starts] + mix64(
        lengths_to_segment_ids(words.counts)[starts]
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(width)] = True
    return segment_sums(is_repeated, words.counts)
