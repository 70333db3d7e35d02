"""Tests for the Katz backoff model."""

import collections
import functools
import math

import pytest

from beatbook.llm.arrays import CHUNK_SIZE
from beatbook.llm.katz import (
    fit_katz,
    good_turing_discounts,
    load_katz,
    score_documents,
)
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import values

START, END = " start", " end"
TRAINING_ROWS = [
    *((doc_id, generate_text(doc_id, 150, vocabulary=120)) for doc_id in range(30)),
    *make_edge_case_rows(),
]


def tokens_of(text):
    return [START, *words_of(ascii_lower(text)), END]


class ReferenceKatzModel:
    """Textbook Katz model that computes each backoff weight by summing over the words observed after the context."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = collections.defaultdict(collections.Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for length in range(min(order, i + 1)):
                    self.followers[tuple(tokens[i - length : i])][tokens[i]] += 1
        self.followers, self.weight = dict(self.followers), functools.cache(self.weight)
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }
        count_of_counts = collections.Counter(
            (len(h), count)
            for h, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.discounts = [
            good_turing_discounts([count_of_counts[length, r] for r in range(7)])
            for length in range(order)
        ]

    def weight(self, context):
        seen_words = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in seen_words
        )
        if not context:
            return leftover_mass / (len(seen_words) + 1)
        return leftover_mass / (
            1 - math.fsum(self.probability(context[1:], word) for word in seen_words)
        )

    def probability(self, context, word):
        if count := self.followers.get(context, {}).get(word):
            return (
                self.discounts[len(context)][min(count, 6)]
                * count
                / self.totals[context]
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        tokens = tokens_of(text)
        unigrams = self.followers[()]
        contexts = [
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        ]
        add_one_score = sum(
            math.log10((unigrams[word] + 1) / (self.totals[()] + len(unigrams) + 1))
            for word in tokens[1:]
        )
        katz_score = sum(map(math.log10, map(self.probability, contexts, tokens[1:])))
        return (
            len(contexts),
            sum(word in unigrams for word in tokens[1:]),
            add_one_score,
            katz_score,
        )


@pytest.fixture(scope="module")
def trigrams(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_katz(make_documents_df(spark, TRAINING_ROWS), model_dir, block_words=4000)
    return load_katz(spark, model_dir)


def assert_scores_match(scores_df, rows, reference_model):
    expected_rows = sorted(
        (str(doc_id), *reference_model.row(text)) for doc_id, text in rows
    )
    for actual, expected in zip(
        sorted((str(row[0]), *row[1:]) for row in scores_df.collect()),
        expected_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-8, abs=1e-7
        )


def test_sharded_trigram_scores_match_reference_model(spark, trigrams):
    rows = [
        *TRAINING_ROWS,
        *(
            (100 + seed, generate_text(100 + seed, 200, vocabulary=9000).upper())
            for seed in range(10)
        ),
    ]
    assert trigrams.summary.sharding.per_order > 5
    scores_df = score_documents(
        make_documents_df(spark, rows), trigrams, block_words=700, passes=2
    )
    assert_scores_match(
        scores_df, rows, ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    )


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference_model(spark, tmp_path, order):
    rows = [
        (doc_id, generate_text(doc_id, 12 * doc_id, vocabulary=6))
        for doc_id in range(12)
    ]
    model = fit_katz(
        make_documents_df(spark, rows[:9]), str(tmp_path), order, block_words=200
    )
    scores_df = score_documents(make_documents_df(spark, rows), model, passes=1)
    assert_scores_match(
        scores_df, rows, ReferenceKatzModel([text for _, text in rows[:9]], order)
    )


def test_multi_chunk_block_with_counts_at_dtype_limit_matches_reference_model(
    spark, tmp_path
):
    rows = [
        (0, "again " * 0xFFFF),
        *(
            (doc_id, generate_text(doc_id, CHUNK_SIZE // 8, vocabulary=500))
            for doc_id in range(1, 13)
        ),
    ]
    model = fit_katz(make_documents_df(spark, rows[:10]), str(tmp_path))
    scores_df = score_documents(make_documents_df(spark, rows).coalesce(1), model)
    assert_scores_match(
        scores_df, rows, ReferenceKatzModel([text for _, text in rows[:10]], 3)
    )


def test_reference_model_probabilities_sum_to_one_per_context():
    reference_model = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    vocabulary = reference_model.followers[()]
    for context in [
        (),
        (START,),
        ("ka",),
        ("ka", "lo"),
        ("again", "again"),
        ("unseen", "ka"),
        ("ka", "unseen"),
    ]:
        unseen_mass = (len(vocabulary) + 1) * reference_model.probability(
            context, "unseen"
        )
        assert unseen_mass > 0
        assert unseen_mass + math.fsum(
            reference_model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_discounts_match_formula_and_handle_irregular_counts():
    assert good_turing_discounts([0, 1000, 300, 150, 90, 60, 40])[1:6] == pytest.approx(
        [(ratio - 0.24) / 0.76 for ratio in (0.6, 0.75, 0.8, 300 / 360, 0.8)]
    )
    for irregular_counts in (
        [0] * 7,
        [0, 5, 0, 0, 0, 0, 0],
        [0, 1000, 300, 150, 90, 200, 40],
        [0, 1, 9, 9, 9, 9, 9],
    ):
        assert all(
            0 < discount < 1 for discount in good_turing_discounts(irregular_counts)[1:]
        )


def test_fit_and_score_handle_empty_input(spark, tmp_path):
    model = fit_katz(make_documents_df(spark, []), str(tmp_path), order=2)
    assert values(score_documents(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(make_documents_df(spark, []), model).collect() == []
