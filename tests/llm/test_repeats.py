"""Tests for repeated passage removal."""

import collections
import random
import re

import pytest

from beatbook.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import values


def brute_force_repeated_spans(rows, min_words):
    ngram_index = collections.defaultdict(set)
    for doc_id, text in rows:
        words = words_of(text)
        for pos in range(len(words) - min_words + 1):
            ngram_index[tuple(words[pos : pos + min_words])].add(
                (doc_id is None, doc_id, text, pos)
            )
    for doc_id, text in rows:
        words, word_spans = words_of(text), [
            match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ]
        repeated, removed = set(), set()
        for pos in range(len(words) - min_words + 1):
            if len(occurrences := ngram_index[tuple(words[pos : pos + min_words])]) > 1:
                repeated.update(range(pos, pos + min_words))
                removed.update(
                    range(pos, pos + min_words)
                    if min(occurrences) != (doc_id is None, doc_id, text, pos)
                    else ()
                )

        def to_char_spans(positions):
            starts = [
                word_spans[pos][0]
                for pos in sorted(positions)
                if pos - 1 not in positions
            ]
            return list(
                zip(
                    starts,
                    [
                        word_spans[pos][1]
                        for pos in sorted(positions)
                        if pos + 1 not in positions
                    ],
                )
            )

        kept_text = text or ""
        for start, end in reversed(to_char_spans(removed)):
            kept_text = kept_text[:start] + kept_text[end:]
        yield doc_id, len(words), len(repeated), len(removed), to_char_spans(
            repeated
        ), to_char_spans(removed), kept_text


def collect_results(result_df):
    return sort_rows(
        (*row[:4], *(list(map(tuple, spans)) for spans in row[4:6]), row[6])
        for row in result_df.collect()
    )


@pytest.mark.parametrize("part_suffixes", [1000, 3])
def test_matches_brute_force_for_passage_shared_by_many_documents(spark, part_suffixes):
    rng = random.Random(2)
    passage = generate_text(1, 90).split()
    original = generate_text(2, 400)
    quotes = (
        " ".join(passage[rng.randrange(25) : rng.randrange(60, 91)]) for _ in range(40)
    )
    texts = [
        *(
            f"{generate_text(seed, seed % 30)}\n{quote}  é {generate_text(seed + 1000, 20)}"
            for seed, quote in enumerate(quotes, 100)
        ),
        *(apply_random_edits(original, seed, seed) for seed in range(8)),
    ]
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts),
        (None, original),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), part_suffixes=part_suffixes
    )
    assert collect_results(result_df) == sort_rows(brute_force_repeated_spans(rows, 50))


def test_finds_matches_that_are_not_adjacent_in_sort_order(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "a\x01", "ab"], k=150)))
        for doc_id in range(30)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=10, seed_words=3, part_suffixes=100
    )
    assert collect_results(result_df) == sort_rows(brute_force_repeated_spans(rows, 10))


def test_default_minimum_repeat_length_is_fifty_words(spark):
    passage = [f"w{number}" for number in range(50)]
    rows = [
        (2, " ".join(["b", *passage, "c"])),
        (1, "\n".join(passage)),
        (3, " ".join(["d", *passage[1:], "e"])),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert values(
        result_df, "doc_id", "n_repeated_words", "n_removed_words", "kept_text"
    ) == [
        (1, 50, 0, rows[1][1]),
        (2, 50, 50, "b  c"),
        (3, 0, 0, rows[2][1]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
