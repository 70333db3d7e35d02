"""Tests for quality metrics and the likelihood-ratio filter."""

import collections

import pytest

from beatbook.llm import quality
from beatbook.llm.quality import assess_quality, fit_log_ratios, filter_by_quality
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import make_df, values

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 1500)) for doc_id in range(80)]
# Deliberately corrupted synthetic text.
LOW_QUALITY_ROWS = [
    (100 + seed, f"{symbol * 3} ".join(generate_text(seed, 900, 90_000).split()))
    for seed, symbol in enumerate("|#$|#$")
]


def make_trusted_df(spark, doc_ids):
    return make_df(spark, [{"doc_id": doc_id} for doc_id in doc_ids], "doc_id long")


def compute_expected_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = collections.Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def log_ratios(spark):
    return fit_log_ratios(
        make_documents_df(spark, CLEAN_ROWS + LOW_QUALITY_ROWS),
        make_trusted_df(spark, [*range(40), 0, None, 555]),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark, log_ratios):
    unique_words = [f"w{number}" for number in range(50)]
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(unique_words)),
        (2, " ".join(unique_words[:49])),
        (3, " ".join(unique_words[:45] + unique_words[:15])),
        (4, " ".join(unique_words[:44] + unique_words[:15])),
        (5, "a\n \n \na\na \nA\n\r\n\r\na"),
    ]
    results = assess_quality(make_documents_df(spark, rows), log_ratios).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert [
        row.base_failed
        for row in sorted(row for row in results if row.doc_id in (1, 2, 3, 4))
    ] == [0, 1, 0, 1]


def test_drops_low_quality_text_passing_base_rules_and_keeps_unlabeled_clean_text(
    spark, log_ratios
):
    docs_df = make_documents_df(spark, CLEAN_ROWS + LOW_QUALITY_ROWS)
    assert assess_quality(docs_df, log_ratios).filter("base_failed").isEmpty()
    assert values(filter_by_quality(docs_df, log_ratios)) == values(
        make_documents_df(spark, CLEAN_ROWS)
    )


def test_fit_is_independent_of_partitioning_and_join_strategy(
    spark, log_ratios, monkeypatch
):
    monkeypatch.setattr(quality, "_BROADCAST_IDS", 0)
    assert (
        fit_log_ratios(
            make_documents_df(spark, LOW_QUALITY_ROWS + CLEAN_ROWS, 7),
            make_trusted_df(spark, range(40)),
        )
        == log_ratios
    ).all()


def test_log_ratios_are_zero_without_trusted_documents(spark):
    assert fit_log_ratios(
        make_documents_df(spark, make_edge_case_rows()), make_trusted_df(spark, [])
    ) == pytest.approx(0, abs=1e-12)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        assess_quality(
            empty_df, fit_log_ratios(empty_df, make_trusted_df(spark, [1]))
        ).collect()
        == []
    )
