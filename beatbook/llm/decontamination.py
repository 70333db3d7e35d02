"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions, answers and documents share the same normalisation: ASCII letters are lowercased, and non-alphanumeric
ASCII characters are treated as separators. The automaton indexes every word window of the benchmark items, so each
document is scanned once with no shuffle. Matches are then mapped back to offsets in the original text.

Every task loads the automaton, which uses roughly 400 bytes per byte of benchmark text. The benchmark's size is
therefore checked before it is collected. If it exceeds ``automaton_bytes``, it is split into chunks that are matched
separately, which gives the same result.
"""

import collections
import math
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import merge_spans
from beatbook.llm.documents import filter_texts, to_keyed_documents, map_texts
from beatbook.llm.staging import materialize
from beatbook.llm.words import ALPHANUMERIC_CLASSES, byte_spans, character_offsets
from beatbook.operators.combining import union_all

_AUTOMATON_BYTES = 1 << 20

_SEPARATORS_TO_SPACES = bytes(
    byte if ALPHANUMERIC_CLASSES[byte] else 0x20 for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_SCAN_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"

# Sort the spans, then merge those that overlap or are adjacent.
_MERGE_SPANS_SQL = """aggregate(array_sort(spans), slice(spans, 1, 0), (merged, span) -> CASE
    WHEN span.end_word <= try_element_at(merged, -1).end_word THEN merged
    WHEN span.first_word <= try_element_at(merged, -1).end_word THEN array_append(
        slice(merged, 1, size(merged) - 1),
        struct(element_at(merged, -1).start, span.end, element_at(merged, -1).first_word, span.end_word))
    ELSE array_append(merged, span) END)"""


class _BenchmarkIndex(NamedTuple):
    """An automaton that yields window ids, plus each window's word count and item ids, indexed by window id."""

    automaton: ahocorasick.Automaton
    widths: np.ndarray
    item_ids: list[tuple[str, ...]]

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        return (
            list(self.automaton.iter(_join_padded_words(words)))
            if self.item_ids
            else []
        )


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window_size: int = 10,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document.

    Searches for every run of ``window_size`` consecutive words in the benchmark's ``columns`` (e.g. question and
    answer). A shorter text forms a single window; a text that is null or has no words forms none. Rows with the same
    ``item_id`` belong to one item. Rows with a null ``item_id`` are matched but not reported in ``item_ids``.

    ``n_hit`` counts the words covered by any match, once each even if matches overlap. ``item_ids`` lists the matched
    items in lexicographic order. ``spans`` holds the contiguous runs of matched words as half-open ranges, both in
    code points of the original text and in words. Null or empty text has zero words. Duplicate rows get identical
    results, null ids are preserved, and other columns are ignored.
    """
    first_chunk, *extra_chunks = _split_benchmark(benchmark, columns, automaton_bytes)
    matches_df = _scan(documents, _broadcast_index(first_chunk, window_size))
    if extra_chunks:
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(f"more_{name}")
            for name in ("item_ids", "spans")
        )
        matches_df = (
            matches_df.join(
                _find_matches(documents, extra_chunks, window_size)
                .groupBy("key")
                .agg(*agg_exprs),
                "key",
                "left",
            )
            .withColumns(
                {
                    name: F.expr(f"nvl({name} || more_{name}, {name})")
                    for name in ("item_ids", "spans")
                }
            )
            .withColumns(
                {
                    "item_ids": F.array_sort(F.array_distinct("item_ids")),
                    "spans": F.expr(_MERGE_SPANS_SQL),
                }
            )
        )
    n_hit_sql = "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit"
    return matches_df.selectExpr(
        "key.doc_id", "n_words", n_hit_sql, "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window_size: int = 10,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows that have no ``find_benchmark_text`` match, preserving all columns."""
    first_chunk, *extra_chunks = _split_benchmark(benchmark, columns, automaton_bytes)
    index_bc = _broadcast_index(first_chunk, window_size)
    clean_df = filter_texts(
        documents,
        lambda texts: [
            not _BenchmarkIndex(*index_bc.value).matches(_split_words(text))
            for text in texts
        ],
    )
    if not extra_chunks:
        return clean_df
    return (
        to_keyed_documents(clean_df)
        .join(_find_matches(documents, extra_chunks, window_size), "key", "left_anti")
        .select("document.*")
    )


def _split_benchmark(
    benchmark: DataFrame, columns: Sequence[str], automaton_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct ``(item_id, text)`` pairs into chunks of about ``automaton_bytes`` of text."""
    text_col = F.explode(
        F.array(*(F.col(name).cast("string").cast("binary") for name in columns))
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), text_col.alias("text"))
        .filter("length(text) > 0")
        .distinct()
    )
    num_chunks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / automaton_bytes
    )
    return [
        items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        )
        for chunk_id in range(num_chunks)
    ]


def _broadcast_index(items: DataFrame, window_size: int) -> Broadcast:
    ids_by_pattern = collections.defaultdict(set)
    for item_id, text in items.collect():
        words = _split_words(bytes(text))
        for start in range(max(len(words) - window_size, 0) + bool(words)):
            ids_by_pattern[_join_padded_words(words[start : start + window_size])].add(
                item_id
            )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, pattern in enumerate(ids_by_pattern):
        automaton.add_word(pattern, window_id)
    automaton.make_automaton()
    widths = np.array([pattern.count(" ") - 1 for pattern in ids_by_pattern], np.int64)
    index = (
        automaton if ids_by_pattern else None,
        widths,
        [tuple(ids - {None}) for ids in ids_by_pattern.values()],
    )
    return items.sparkSession.sparkContext.broadcast(index)


def _scan(documents: DataFrame, index_bc: Broadcast) -> DataFrame:
    def scan_batch(texts: list[bytes]) -> list[list]:
        index = _BenchmarkIndex(*index_bc.value)
        return [
            list(column) for column in zip(*(_locate(text, index) for text in texts))
        ]

    return map_texts(documents, scan_batch, _SCAN_SCHEMA, by_key=True)


def _find_matches(
    documents: DataFrame, chunks: list[DataFrame], window_size: int
) -> DataFrame:
    """Return the matching rows for each benchmark chunk. Chunks run sequentially, so a task holds only one automaton."""
    match_dfs = []
    for chunk in chunks:
        index_bc = _broadcast_index(chunk, window_size)
        match_dfs.append(
            materialize(_scan(documents, index_bc).filter("size(spans) > 0"))
        )
        index_bc.unpersist()
    return union_all(match_dfs)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_SEPARATORS_TO_SPACES).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _locate(
    text: bytes, index: _BenchmarkIndex
) -> tuple[int, list[str], list[tuple[int, ...]]]:
    words = _split_words(text)
    if not (matches := index.matches(words)):
        return len(words), [], []
    match_ends, window_ids = np.array(matches).T
    ends = np.searchsorted(np.cumsum([len(word) + 1 for word in words]), match_ends) + 1
    starts, ends = merge_spans(ends - index.widths[window_ids], ends)
    char_spans = character_offsets(
        text, byte_spans(text, starts, ends, ALPHANUMERIC_CLASSES)
    )
    item_ids = {
        item_id
        for window_id in set(window_ids.tolist())
        for item_id in index.item_ids[window_id]
    }
    return (
        len(words),
        sorted(item_ids),
        list(map(tuple, np.column_stack([char_spans, starts, ends]).tolist())),
    )
