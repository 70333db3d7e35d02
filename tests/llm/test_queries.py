"""Test the corpus queries on the smallest sample against brute-force references and its labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from beatbook.llm import queries
from beatbook.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm import (
    test_decontamination,
    test_jaccard,
    test_line_dedup,
    test_quality,
    test_repeats,
)
from tests.llm.test_katz import ReferenceKatzModel
from tests.support import values


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def rows(data) -> list[tuple]:
    return sorted(table(data, "documents", "doc_id", "text"))


def table(data: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def tokenize_documents(
    rows: list[tuple], file_name: str, end_id: int
) -> dict[int, np.ndarray]:
    encode = Tokenizer.from_file(tokenizer_path(file_name)).encode
    return {
        doc_id: np.array([*encode(text, add_special_tokens=False).ids, end_id], ID_TYPE)
        for doc_id, text in rows
    }


def test_quality_verdicts_match_labels(spark, data, rows):
    actual = values(queries.quality_verdicts(spark, data))
    labels = dict(table(data, "labels", "doc_id", "quality"))
    assert [row[:7] for row in actual] == [
        test_quality.compute_expected_metrics(*row) for row in rows
    ]
    assert all(
        is_kept == labels[doc_id]
        for doc_id, *_, failed, is_kept, _ in actual
        if doc_id in labels and not failed
    )


def test_repeated_passages(spark, data, rows):
    expected = [
        (*row[:4], digest(row[-1]))
        for row in test_repeats.brute_force_repeated_spans(rows, 50)
    ]
    assert (
        values(
            queries.repeated_passages(spark, data).drop(
                "repeated_spans", "removed_spans", "has_repeat"
            )
        )
        == expected
    )


def test_language_model_trains_on_all_but_held_out_fold(spark, data, rows):
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if assign_fold(doc_id, 7) != 2], order=3
    )
    for row, (doc_id, text) in zip(
        sorted(queries.language_model_scores(spark, data).collect()), rows, strict=True
    ):
        assert (row.doc_id, row.held_out, row.train_tokens) == (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            reference.totals[()],
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.row(text)
        )


def test_shared_line_removal(spark, data, rows):
    expected = [
        (*row[:3], digest(row[3]))
        for row in test_line_dedup.brute_force_line_dedup(rows)
    ]
    assert values(queries.shared_line_removal(spark, data)) == expected


def test_benchmark_overlap(spark, data, rows):
    benchmark_items = table(data, "benchmark", "item_id", "text")
    overlaps = (
        test_decontamination.brute_force_contamination(*row, benchmark_items)
        for row in rows
    )
    expected = [
        (*row, len(item_ids), digest(",".join(item_ids)), row[2] > 0)
        for *row, item_ids in overlaps
    ]
    assert values(
        queries.benchmark_overlap(spark, data).drop("spans")
    ) == expected and any(row[-1] for row in expected)


def test_near_duplicate_groups(spark, data, rows):
    assert values(queries.near_duplicate_groups(spark, data)) == list(
        test_jaccard.brute_force_clusters(rows, 5, 75)
    )


def test_packed_pieces_match_tokenizer_ids(spark, data, rows):
    ids_by_doc = tokenize_documents(rows, "byte_bpe_50k.json", 0)
    pieces = queries.packed_pieces(spark, data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )


def test_token_files_round_trip_tokenizer_ids(spark, data, rows):
    ids_by_doc = tokenize_documents(rows, "word_bpe_49k.json", 1)
    starts = np.cumsum([0, *map(len, ids_by_doc.values())])
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert values(queries.token_file_contents(spark, data)) == expected


def test_toxicity_outperforms_all_negative_baseline_on_held_out_documents(
    spark, sample_data
):
    data = str(sample_data / "sf0.01")
    labels = dict(table(data, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in scored_rows)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(label != predicted for label, predicted in outcomes)
        <= sum(label for label, _ in outcomes) / 2
    )


def test_license_is_detected_exactly_for_documents_with_license_line(spark, data, rows):
    expected_ids = [
        doc_id for doc_id, text in rows if "icense" in text or "rights reserved" in text
    ]
    assert (
        expected_ids
        and values(
            queries.document_licenses(spark, data).filter("license IS NOT NULL"),
            "doc_id",
        )
        == expected_ids
    )
