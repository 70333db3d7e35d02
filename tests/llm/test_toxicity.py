"""Tests for the toxicity model trained on document-level labels. All insults are synthetic."""

import math
import random

import pytest

from beatbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import make_df, values

INSULTS = ["grubnik", "Snarfwit", "dölthead"]


def make_labels_df(spark, rows):
    return make_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
        "doc_id long, toxic int",
    )


def make_toxic_sentence(doc_id: int) -> str:
    return f"Vé {generate_text(doc_id, 1).strip('.,')} {random.Random(doc_id).choice(INSULTS)} ka"


def make_document_text(doc_id: int) -> str:
    toxic_sentence = f" {make_toxic_sentence(doc_id)}!" * (doc_id % 5 == 0)
    return f"{generate_text(doc_id, 20 + doc_id % 7 * 40)}.{toxic_sentence} {generate_text(doc_id + 1000, 60)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (5, 1),
        (None, 1),
        (6, None),
        (900, 0),
        (907, 0),
    ]
    rows = [
        *((doc_id, make_document_text(doc_id)) for doc_id in range(400)),
        *make_edge_case_rows(),
    ]
    return fit_toxicity(make_documents_df(spark, rows), make_labels_df(spark, labels))


def test_classifies_held_out_documents_and_flags_toxic_sentences(spark, model):
    for row in score_toxicity(
        make_documents_df(
            spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(300, 400)]
        ),
        model,
    ).collect():
        is_toxic = row.doc_id % 5 == 0
        assert row.score > 0.9 if is_toxic else row.score < 0.1
        flagged_sentences = [
            make_document_text(row.doc_id)[span.start : span.end]
            for span in row.offending
        ]
        assert flagged_sentences == [make_toxic_sentence(row.doc_id)] * is_toxic


def test_document_score_is_noisy_or_of_sentence_scores_and_leak(spark, model):
    text = "Ka 3.5 lo. A grubnik? Mi\nren Snarfwit ... tu"
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, text)]), model, min_sentence_score=0
    ).collect()
    assert [text[span.start : span.end] for span in row.offending] == [
        "Ka 3.5 lo",
        "A grubnik",
        "Mi",
        "ren Snarfwit",
        "tu",
    ]
    non_toxic_prob = math.prod(1 - span.score for span in row.offending) / (
        1 + math.exp(model.leak)
    )
    assert 1 - row.score == pytest.approx(non_toxic_prob)


def test_flags_standalone_insult_that_only_co_occurred_in_training(spark):
    def make_text(doc_id):
        return (
            generate_text(doc_id, 40)
            + ". Ka grubnik." * (doc_id % 4 == 0)
            + " Lo snarfwit." * (doc_id % 8 == 0)
        )

    documents_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)]
    )
    fitted_model = fit_toxicity(
        documents_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
        ),
    )
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, "Mi ren. Tu snarfwit.")]), fitted_model
    ).collect()
    assert [(span.start, span.end) for span in row.offending] == [(8, 19)]


def test_edge_case_rows_score_low_unless_they_end_in_an_insult(spark, model):
    rows = [*make_edge_case_rows(), (1, f"{generate_text(1, 30_000)} grubnik")]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert scored_df.count() == len(rows) and values(
        scored_df.filter("NOT score BETWEEN 0 AND 0.3"), "doc_id"
    ) == [1]


def test_training_sample_respects_row_and_character_limits(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(100)]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    )
    assert len(fit_toxicity(documents_df, labels_df, max_examples=2).cues) == 0
    assert len(fit_toxicity(documents_df, labels_df, max_characters=1).cues) == 0


def test_score_falls_back_to_prior_without_training_examples(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert values(
        score_toxicity(make_documents_df(spark, [(1, None)]), empty_model), "score"
    ) == [pytest.approx(0.01, abs=1e-3)]
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
