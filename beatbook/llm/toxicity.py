"""Sentence-level toxicity scoring, trained on document-level labels.

A sentence's toxicity is a logistic function of its words and word stems, and a document is toxic if any of its
sentences is. This is the noisy-or model of multiple-instance learning (Maron and Lozano-Pérez, "A framework for
multiple-instance learning", 1998). Fitting it attributes each document label to the sentences that explain it.
A *leak* term accounts for toxicity that no sentence explains, so that length alone does not make a text look toxic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    dense_rank_rows,
)
from beatbook.llm.documents import (
    arrow_schema,
    document_id,
    document_text,
    map_texts,
    iter_text_batches,
)
from beatbook.llm.staging import materialize
from beatbook.llm.words import (
    ALPHANUMERIC_CLASSES,
    WHITESPACE,
    Words,
    character_offsets,
    split_words,
)
from beatbook.storage.scratch import short_lived_scratch

_STEM_BYTES = (4, 6)

# Minimum G statistic (p = 0.01) for a candidate word or stem, which must also at least double the odds of a toxic label.
_MIN_EVIDENCE = 6.63

# A feature is proven if at least this fraction of its examples is toxic, and their count is at least sqrt(n_toxic).
_PROVEN_SHARE = 0.95

_FIRST_BIAS, _STEPS, _STEP_SIZE = -8.0, 400, 0.3

_BAG_SCHEMA = "toxic boolean, n_sentences long, sentences array<long>, cues array<long>"
_SCORE_SCHEMA = "score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"


class ToxicityModel(NamedTuple):
    """Feature hashes (``cues``) and their weights, plus the log odds of a featureless sentence and of the leak."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences(NamedTuple):
    """The sentences of a batch of texts: the count per text, and the word offsets that delimit each sentence."""

    words: Words
    counts: np.ndarray
    offsets: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and 63-bit hash of every word and stem."""
        hash_arrays = [
            self.words.hashes(),
            *(mix64(self.words.hashes(size) + size) for size in _STEM_BYTES),
        ]
        return np.tile(
            lengths_to_segment_ids(np.diff(self.offsets)), len(hash_arrays)
        ), (np.concatenate(hash_arrays) >> 1).view(np.int64)

    def holding(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of the given features, sorted by sentence."""
        sentence_ids, hashes = self.features()
        feature_ids = (
            pc.index_in(hashes, pa.array(feature_hashes))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        sentence_ids = sentence_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        order = np.argsort(sentence_ids, kind="stable")
        return sentence_ids[order], feature_ids[order]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_characters: int = 250_000_000,
    l1_penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a model on ``labels``, rows of ``doc_id`` and ``toxic`` (0 or 1), and the full texts of those documents.

    Training uses a deterministic sample of at most ``max_examples`` labelled ids, downsampled further if their texts
    exceed ``max_characters``. Spark selects features from that sample and reduces each example to its per-sentence
    features; only these are collected for the optimiser.

    The L1 regularisation strength is ``l1_penalty`` times the square root of the number of examples, which removes
    uninformative features. Proven features are exempt; otherwise an insult that only ever co-occurs with others
    would be removed too.

    Null labels and ids are ignored. Identical texts are deduplicated into one example, which is toxic if any of its
    labels is. With no examples, every text scores 0.01.
    """
    labels_by_id = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        document_id()
    )
    sample_df = labels_by_id.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_df = sample_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled_df = documents.select(document_id(), document_text()).join(
        F.broadcast(sample_df), "doc_id"
    )
    with short_lived_scratch(documents.sparkSession) as workspace:
        examples_df = materialize(
            labelled_df.groupBy("text").agg(F.bool_or("toxic").alias("toxic")),
            workspace,
        )
        fraction = max_characters / (
            examples_df.agg(F.sum(F.length("text"))).first()[0] or 1
        )
        examples_df = examples_df.filter(F.xxhash64("text") / 2.0**64 + 0.5 <= fraction)
        n_examples, n_toxic = examples_df.agg(F.count("*"), F.count_if("toxic")).first()
        feature_hashes, toxic_rates, is_proven = _select_candidate_features(
            examples_df, n_examples, n_toxic
        )
        penalties = np.where(is_proven, 0, l1_penalty * n_examples**0.5)
        weights, bias, leak = _maximise_likelihood(
            _build_bags(examples_df, feature_hashes), toxic_rates, penalties
        )
    return ToxicityModel(feature_hashes[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Score each row, returning ``doc_id``, a ``score`` from 0 to 1, ``n_sentences`` and the ``offending`` sentences.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by whitespace. It is flagged if its own score
    is at least ``min_sentence_score``, and is reported as half-open code point offsets from its first word to its last.

    Scores depend only on the text, so duplicate rows score the same and other columns are ignored. A null or empty
    text has no sentences and scores the leak probability. A null id stays null.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        documents,
        lambda texts: _score_texts(
            texts, ToxicityModel(*broadcast_model.value), min_sentence_score
        ),
        _SCORE_SCHEMA,
    )


def _split_sentences(texts: list[bytes]) -> _Sentences:
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    data = np.frombuffer(words.data, np.uint8)
    text_offsets = lengths_to_offsets(words.counts)
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    for breaks in (
        terminators[np.isin(data[terminators + 1], list(WHITESPACE))],
        np.flatnonzero(data == ord("\n")),
    ):
        is_boundary[np.searchsorted(words.starts, breaks)] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _Sentences(words, np.diff(np.searchsorted(offsets, text_offsets)), offsets)


def _log_odds_to_hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Return the hazard, the negative log probability of being non-toxic. Hazards are additive under a noisy-or."""
    return np.logaddexp(0, log_odds)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _score_texts(
    texts: list[bytes], model: ToxicityModel, min_sentence_score: float
) -> list:
    sentences = _split_sentences(texts)
    sentence_ids, feature_ids = sentences.holding(model.cues)
    hazards = _log_odds_to_hazard(
        model.bias
        + np.bincount(sentence_ids, model.weights[feature_ids], sentences.counts.sum())
    )
    probabilities = _hazard_to_probability(hazards)
    text_ids = lengths_to_segment_ids(sentences.counts)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offending = [[] for _ in texts]

    flagged = np.flatnonzero(probabilities >= min_sentence_score)
    spans = np.column_stack(
        [
            sentences.words.starts[sentences.offsets[flagged]],
            sentences.words.ends[sentences.offsets[flagged + 1] - 1],
        ]
    )
    for text_id, first, count in zip(
        *np.unique(text_ids[flagged], return_index=True, return_counts=True)
    ):
        text_slice = slice(first, first + count)
        char_spans = character_offsets(
            texts[text_id], spans[text_slice] - text_starts[text_id]
        )
        offending[text_id] = list(
            zip(*char_spans.T.tolist(), probabilities[flagged[text_slice]].tolist())
        )
    return [
        _hazard_to_probability(
            _log_odds_to_hazard(model.leak) + segment_sums(hazards, sentences.counts)
        ),
        sentences.counts,
        offending,
    ]


def _select_candidate_features(
    examples_df: DataFrame, n_examples: int, n_toxic: int
) -> list[np.ndarray]:
    """Return the features associated with toxic examples, their smoothed toxic rates, and whether each is proven."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            sentences = _split_sentences(texts)
            sentence_ids, hashes = sentences.features()
            text_ids, (feature_ids, first_indices) = lengths_to_segment_ids(
                sentences.counts
            )[sentence_ids], dense_rank_rows(hashes)
            _, distinct_indices = dense_rank_rows(feature_ids, text_ids)
            toxic_indices = distinct_indices[
                batch["toxic"].to_numpy(zero_copy_only=False)[
                    text_ids[distinct_indices]
                ]
            ]
            counts = [
                np.bincount(feature_ids[indices], minlength=len(first_indices))
                for indices in (distinct_indices, toxic_indices)
            ]
            yield pa.record_batch(
                [hashes[first_indices], *counts], ["cue", "holders", "toxic"]
            )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    partial_counts_df = examples_df.mapInArrow(
        count_features, "cue long, holders long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    total_with = F.col("holders")
    toxic_with = F.col("toxic")
    total_without = n_examples - total_with
    toxic_without = n_toxic - toxic_with
    split_log_likelihood = log_likelihood(toxic_with, total_with) + log_likelihood(
        toxic_without, total_without
    )
    is_significant = (
        2 * (split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_examples)))
        >= _MIN_EVIDENCE
    )
    doubles_odds = toxic_with * (total_without - toxic_without) >= 2 * toxic_without * (
        total_with - toxic_with
    )
    is_proven = (toxic_with >= _PROVEN_SHARE * total_with) & (
        toxic_with >= n_toxic**0.5
    )
    candidates_df = counts_df.filter((toxic_with > 1) & doubles_odds & is_significant)
    candidates_df = candidates_df.select(
        "cue",
        (toxic_with / (total_with + 2)).alias("rate"),
        is_proven.alias("is_proven"),
    )
    return [
        column.to_numpy() for column in candidates_df.toArrow().sort_by("cue").columns
    ]


def _build_bags(examples_df: DataFrame, feature_hashes: np.ndarray) -> pa.Table:
    """Collect one bag per example: its label, its sentence count, and which features occur in which sentences."""
    schema = arrow_schema(_BAG_SCHEMA)

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            sentences = _split_sentences(texts)
            sentence_ids, feature_ids = sentences.holding(feature_hashes)
            bag_offsets = np.searchsorted(
                sentence_ids, lengths_to_offsets(sentences.counts)
            )
            list_columns = [
                pa.ListArray.from_arrays(bag_offsets, values)
                for values in (sentence_ids, feature_ids)
            ]
            yield pa.record_batch(
                [batch["toxic"], sentences.counts, *list_columns], schema
            )

    return examples_df.mapInArrow(extract_bags, _BAG_SCHEMA).toArrow()


def _maximise_likelihood(
    bags: pa.Table, toxic_rates: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit the non-negative weights, the bias and the leak with full-batch Adam.

    Weights are initialised from the features' toxic rates. Starting from zero, the leak would explain everything first.
    """
    is_toxic = bags["toxic"].to_numpy()
    feature_ids = pc.list_flatten(bags["cues"]).to_numpy()
    entry_bag_ids = pc.list_parent_indices(bags["cues"]).to_numpy()
    sentence_ids, first_indices = dense_rank_rows(
        entry_bag_ids, pc.list_flatten(bags["sentences"]).to_numpy()
    )
    bag_ids = entry_bag_ids[first_indices]
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        bag_ids, minlength=len(bags)
    )

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        hazards = _log_odds_to_hazard(
            bias + np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        )
        bag_hazards = (
            _log_odds_to_hazard(leak)
            + n_featureless * _log_odds_to_hazard(bias)
            + np.bincount(bag_ids, hazards, len(bags))
        )
        bag_grad = 1 - is_toxic / _hazard_to_probability(bag_hazards)
        sentence_grad = bag_grad[bag_ids] * _hazard_to_probability(hazards)
        bias_grad = (
            sentence_grad.sum()
            + bag_grad
            @ n_featureless
            * _hazard_to_probability(_log_odds_to_hazard(bias))
        )
        # One empty pseudo-example that is 1% toxic keeps the leak probability away from 0 and 1.
        leak_grad = (bag_grad.sum() + 1) * _hazard_to_probability(
            _log_odds_to_hazard(leak)
        ) - 0.01
        return np.append(
            np.bincount(feature_ids, sentence_grad[sentence_ids], len(weights))
            + penalties,
            [bias_grad, leak_grad],
        )

    params = np.append(
        np.log(toxic_rates / (1 - toxic_rates)) - _FIRST_BIAS,
        [_FIRST_BIAS, np.log(0.01)],
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], float(params[-2]), float(params[-1])
