"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re

from beatbook.llm.decontamination import drop_contaminated, find_benchmark_text
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, values

QUESTION = "Which of the éleven rivers runs north from the old salt mine to the sea"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Blue whale"),
    (3, None),
    (4, "?!"),
    (None, "solo"),
    (5, "again " * 12),
]


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def brute_force_contamination(doc_id, text, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        width = min(len(tokenize(item_text)), 10)
        ngrams = {
            tuple(tokenize(item_text)[i : i + width])
            for i in range(len(tokenize(item_text)) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_matches_brute_force_on_edge_case_rows_and_items(spark):
    items = [
        *BENCHMARK_ITEMS,
        (6, " ".join(generate_text(907, 30_000, vocabulary=5000).split()[-14:])),
    ]
    nine_words = " ".join(QUESTION.split()[:9])
    rows = [
        *make_edge_case_rows(),
        (1, f"{QUESTION}? BLUE-whale"),
        (2, nine_words),
        (3, "darkblue whale, blue whales"),
    ]
    result_df = find_benchmark_text(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(*row, items) for row in rows
    )


def test_span_offsets_refer_to_original_text(spark):
    excerpt = "OF the\n  éleven -- rivers (runs) NORTH from the old salt"
    text = f"Ünïcödé 🙂 first. {excerpt}! Then: blue...whale"
    (result,) = find_benchmark_text(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    assert [text[span.start : span.end] for span in result.spans] == [
        excerpt,
        "blue...whale",
    ]
    assert result.item_ids == ["10", "9"]


def test_questions_and_answers_are_matched_separately(spark):
    benchmark_df = make_df(
        spark,
        [{"item_id": "q1", "q": "two plus two", "a": "exactly four"}],
        "item_id string, q string, a string",
    )
    rows = [
        (1, "It is exactly four."),
        (2, "two exactly"),
        (3, None),
        (4, "Two plus two?"),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), benchmark_df, ["q", "a"]
    )
    assert values(clean_df) == values(make_documents_df(spark, rows[1:3]))


def test_empty_inputs_produce_no_matches(spark):
    assert values(
        find_benchmark_text(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [], [])]
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_benchmark_text(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    words = generate_text(1, 200).split()
    benchmark_df = make_benchmark_df(
        spark, [(i % 7, " ".join(words[i : i + i % 13 + 3])) for i in range(0, 200, 9)]
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 200)),
            (1, generate_text(1, 200)),
            (None, " ".join(words[50:90])),
            (2, "clean"),
        ],
    )
    assert values(
        find_benchmark_text(docs_df, benchmark_df, automaton_bytes=400)
    ) == values(find_benchmark_text(docs_df, benchmark_df))
    assert values(
        drop_contaminated(docs_df, benchmark_df, automaton_bytes=400), "doc_id"
    ) == [2]
