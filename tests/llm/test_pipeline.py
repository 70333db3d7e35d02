"""Tests for the five pipeline stages from raw documents to packed sequences."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values

FOOTER = "Every one of these pages ends with the very same footer"
# Synthetic benchmark item.
QUESTION = "which of the eleven rivers runs north from the old salt mine"

ROWS = [
    *((doc_id, f"{generate_text(doc_id, 1500)}\n{FOOTER}") for doc_id in range(60)),
    (60, " ### ".join(generate_text(60, 900).split())),
    (61, apply_random_edits(generate_text(3, 1500), seed=1, edits=10)),
    (62, generate_text(4, 1500)),
    (63, f"{generate_text(63, 1500)} {QUESTION.upper()}"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in [*ROWS, (64, "short")]
        ],
        "labels": [
            {"doc_id": doc_id, "quality": quality}
            for doc_id, quality in enumerate([1] * 40 + [None])
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_packs_only_clean_documents(spark, data_dir):
    segments_df = corpus_pipeline.run(spark, data_dir)
    assert values(segments_df.filter("start = 0"), "doc_id") == list(range(60))
    *full_sequences, (last_sequence_id, _) = values(
        segments_df.groupBy("sequence_id").sum("length")
    )
    assert full_sequences == [
        (sequence_id, 1024) for sequence_id in range(last_sequence_id)
    ]


def test_cleaning_stages_handle_edge_case_rows_and_preserve_schema(spark, data_dir):
    docs_df = make_documents_df(spark, ROWS + make_edge_case_rows()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        rows = result_df.collect()
        assert all(
            row.n_chars == (row.text and len(row.text) or row.n_chars) for row in rows
        )
        affected_ids[name] = {row.doc_id for row in set(docs_df.collect()) - set(rows)}
    assert {60, 900, 901, 908} <= affected_ids["quality"] and not affected_ids[
        "quality"
    ] & {*range(60), 61, 62, 63}
    assert affected_ids["line_dedup"] == set(range(59))
    assert (affected_ids["near_duplicates"], affected_ids["decontamination"]) == (
        {61, 62},
        {63},
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []
