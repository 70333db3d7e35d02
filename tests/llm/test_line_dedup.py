"""Tests for deduplicating lines that occur in many documents."""

import collections
import random

from beatbook.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_shared_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
)
from tests.support import values

BANNER = "Exactly forty code points are in this é."


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = collections.defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        shared_mask = [
            len(normalize(line)) >= 40 and len(docs_by_line[normalize(line)]) >= 5
            for line in lines
        ]
        kept_lines = [
            line
            for line, is_shared in zip(lines, shared_mask)
            if not is_shared or max(docs_by_line[normalize(line)])[1] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_matches_brute_force_with_skewed_line_frequency(spark):
    rng = random.Random(1)
    line_pool = [
        f"Line number {number} is long enough to be compared with others"
        for number in range(150)
    ]
    variants = [
        BANNER,
        f" \t{BANNER}\r",
        BANNER.replace("Exactly", "EXACTLY"),
        BANNER.upper(),
        BANNER[1:],
        "",
    ]
    texts = (
        "\n".join(rng.choices(line_pool, k=4) + rng.choices(variants, k=5))
        for _ in range(200)
    )
    rows = [
        *zip([*range(150), None, None, 7, 7, 149], texts),
        (-1, f"{BANNER}\nstays\n" * 100_000),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows + rows[:3])
    result_df = apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df)).select(
        "document.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_line_dedup(rows + rows[:3])
    )


def test_dedup_requires_five_documents_and_keeps_all_copies_in_max_doc_id(spark):
    below_threshold_line = BANNER.replace("forty", "FORTÝ")
    rows = [
        (
            doc_id,
            f"top\n{BANNER}\n{BANNER}\n{below_threshold_line * (doc_id > 1)}\n{BANNER}",
        )
        for doc_id in range(1, 6)
    ]
    bitmaps_df = build_keep_bitmaps(make_documents_df(spark, rows))
    assert values(bitmaps_df, "key.doc_id", "keep_flips") == [
        (doc_id, [1, 3, 4, 5]) for doc_id in range(1, 5)
    ]


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    docs_df = make_documents_df(
        spark, [*((doc_id, BANNER) for doc_id in range(5)), (8, None)]
    )
    deduped_df = drop_shared_lines(docs_df)
    assert (
        values(deduped_df.drop("text")) == values(docs_df.drop("text"))
        and deduped_df.columns == docs_df.columns
    )
    assert values(deduped_df, "doc_id", "text") == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, BANNER),
        (8, None),
    ]
    assert not any(
        operator in deduped_df._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "MapInArrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).collect() == []
