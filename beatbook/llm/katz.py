"""A Katz backoff language model with fully distributed n-gram tables.

Counts use Good-Turing discounting. The probability mass freed in each context is redistributed to the next shorter
context, weighted so that the probabilities of all words sum to 1 (Katz, "Estimation of probabilities from sparse
data", 1987):

    P(w | h) = discounted count(h w) / count(h)                if h w was seen
             = backoff(h) * P(w | h without its first word)    otherwise

Text is split on ASCII whitespace and ASCII letters are lowercased. Each text has a start marker, used only as
context, and an end marker, which counts as a token. N-grams are sharded within each order, with no frequency cutoff.
The driver holds only a few count-of-counts statistics.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.llm import ngram_counts, parcels
from beatbook.llm.arrays import chunks, narrowed, segment_sums
from beatbook.llm.blocks import BLOCK_WORDS
from beatbook.llm.documents import arrow_schema
from beatbook.llm.ngram_counts import LARGE_COUNT, SHARD_SCHEMA, Sharding
from beatbook.llm.parcels import (
    MESSAGE_SCHEMA,
    pack,
    route,
    unpack,
    unpack_narrow,
    unpack_sorted,
)
from beatbook.llm.staging import materialize
from beatbook.llm.words import window_starts
from beatbook.operators.combining import union_all
from beatbook.storage.files import FileSystem
from beatbook.storage.scratch import short_lived_scratch

# Discount large counts slightly, so a context with only large counts still reserves mass for unseen words.
_RETAINED_MASS = 0.9999

# Quantisation step for log10 backoff weights, which are stored with the sign in the lowest bit.
_WEIGHT_UNIT = 2.0**-30

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class ModelSummary(NamedTuple):
    """Model metadata stored outside the tables. ``discounts[n - 1]`` holds the ``good_turing_discounts`` of order n."""

    sharding: Sharding
    tokens: int
    distinct_tokens: int
    unseen_share: float
    discounts: list[list[float]]

    def kept_share(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array(self.discounts[order - 1])[np.minimum(counts, LARGE_COUNT)]


class KatzModel(NamedTuple):
    """A persisted model: its summary, vocabulary and n-gram shards."""

    summary: ModelSummary
    vocabulary: DataFrame
    ngrams: DataFrame


def fit_katz(
    documents: DataFrame,
    output_dir: str,
    order: int = 3,
    block_words: int = BLOCK_WORDS,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` and write it to a new directory, with one table per order.

    Null or empty text contributes only an end token, and duplicate rows are counted each time they occur. Ids and
    other columns are ignored. Empty input produces a model with no known words.
    """
    spark = documents.sparkSession
    with short_lived_scratch(spark) as scratch_dir:
        # The vocabulary and highest-order n-grams need no backoff weights, so write them directly to the output.
        ngram_dirs = [
            f"{scratch_dir if n < order else output_dir}/ngrams/order={n}"
            for n in range(1, order + 1)
        ]
        sharding, counts_by_order = ngram_counts.count_ngrams(
            documents, [f"{output_dir}/vocabulary", *ngram_dirs], block_words
        )
        summary = _summarise(sharding, counts_by_order)
        prev_suffix_counts = []
        for n in range(1, order):
            suffix_counts = materialize(
                _lookup_suffix_counts(
                    counts_by_order[n + 1], counts_by_order[n], sharding, n
                ),
                scratch_dir,
            )
            continuations = _sum_continuation_counts(
                counts_by_order[n + 1], suffix_counts, sharding, n
            )
            weighted_df = _with_backoff_weights(
                counts_by_order[n],
                union_all([continuations, *prev_suffix_counts]),
                summary,
                n,
            )
            sharding.write(weighted_df, f"{output_dir}/ngrams/order={n}")
            prev_suffix_counts = [suffix_counts]
    FileSystem(spark, output_dir).publish_text(
        f"{output_dir}/summary.json", json.dumps(summary._asdict())
    )
    return load_katz(spark, output_dir)


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load a model saved by ``fit_katz``. The summary is written last, so a partially written model never loads."""
    metadata = json.loads(
        FileSystem(spark, model_dir).read_text(f"{model_dir}/summary.json")
    )
    summary = ModelSummary(Sharding(*metadata.pop("sharding")), **metadata)
    return KatzModel(
        summary,
        *(
            summary.sharding.read(spark, f"{model_dir}/{name}")
            for name in ("vocabulary", "ngrams")
        ),
    )


def score_documents(
    documents: DataFrame,
    model: KatzModel,
    block_words: int = BLOCK_WORDS,
    passes: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each document.

    ``score`` is the log10 probability of the whole text, including its end token. Out-of-vocabulary words equally
    share the mass freed by unigram discounting, assuming there are ``distinct_tokens + 1`` of them. ``unigram_score``
    is a baseline: the log10 probability under a unigram model with add-one smoothing. ``n_known`` counts the tokens
    seen in training.

    Null or empty text counts as one token. Duplicate rows get identical scores, null ids are preserved, and other
    columns are ignored. The corpus is scored in ``passes`` sequential chunks, which reduces peak shuffle storage
    without affecting the results.
    """
    summary = model.summary
    sharding = model.summary.sharding
    schema = arrow_schema(_SCORE_SCHEMA)

    def build_requests(block: dict) -> Iterator[pa.Table]:
        token_ids = unpack_narrow(block["ids"])
        lengths = unpack(block["lengths"])
        for order in range(1, len(summary.discounts) + 1):
            yield sharding.route_ngrams(token_ids, lengths, order).parcels(
                block["address"]
            )

    def build_score_table(block: dict, received: pa.Table) -> pa.Table:
        return pa.table(
            [
                [key["doc_id"] for key in block["keys"]],
                *_score_block(block, received, summary),
            ],
            schema,
        )

    with short_lived_scratch(documents.sparkSession) as scratch_dir:
        score_dfs = []
        for blocks in ngram_counts.encode_documents(
            documents, model.vocabulary, sharding, block_words, passes, scratch_dir
        ):
            replies = parcels.look_up(
                parcels.emit_messages(blocks.drop("keys"), build_requests),
                model.ngrams,
                width=2,
            )
            score_dfs.append(
                materialize(
                    parcels.deliver(replies, blocks, build_score_table, _SCORE_SCHEMA)
                )
            )
    return union_all(score_dfs)


def good_turing_discounts(count_of_counts: list[int]) -> list[float]:
    """Return the retained fraction of each count from 0 to ``LARGE_COUNT``. The last also applies to larger counts.

    If the count-of-counts are too irregular to give ratios between 0 and 1, the discounting cutoff is lowered. If no
    cutoff works, falls back to halving singleton counts.
    """
    n = count_of_counts
    for cutoff in range(LARGE_COUNT - 1, 1, -1):
        if (
            all(n[1 : cutoff + 1])
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            ratios = [
                ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                for r in range(1, cutoff + 1)
            ]
            if all(0 < ratio < _RETAINED_MASS for ratio in ratios):
                return [0.0, *ratios, *[_RETAINED_MASS] * (LARGE_COUNT - cutoff)]
    return [0.0, 0.5, *[_RETAINED_MASS] * (LARGE_COUNT - 1)]


def _summarise(
    sharding: Sharding, counts_by_order: dict[int, DataFrame]
) -> ModelSummary:
    ngram_stats = [
        ngram_counts.compute_ngram_stats(df) for df in counts_by_order.values()
    ]
    discounts = [good_turing_discounts(stats.count_of_counts) for stats in ngram_stats]
    unigram_stats = ngram_stats[0]
    tokens_by_count = (
        np.arange(LARGE_COUNT) * unigram_stats.count_of_counts[:LARGE_COUNT]
    )
    discounted_total = np.dot(
        [*tokens_by_count, unigram_stats.total - tokens_by_count.sum()], discounts[0]
    )
    unseen_share = 1 - float(discounted_total) / max(unigram_stats.total, 1)
    return ModelSummary(
        sharding, unigram_stats.total, unigram_stats.distinct, unseen_share, discounts
    )


def _lookup_suffix_counts(
    higher_order_df: DataFrame,
    lower_order_df: DataFrame,
    sharding: Sharding,
    order: int,
) -> DataFrame:
    """Return lookup replies with the count of the ``order``-word suffix of each n-gram in ``higher_order_df``."""

    def build_requests(shard: dict) -> list[pa.Table]:
        suffixes = [unpack(column) for column in shard["entries"][1 : order + 1]]
        return [route(suffixes, sharding.of(order)).parcels(shard["address"])]

    return parcels.look_up(
        parcels.emit_messages(higher_order_df, build_requests), lower_order_df, width=1
    )


def _decode_suffix_counts(
    ngrams: list[np.ndarray], received: pa.Table, sharding: Sharding
) -> np.ndarray:
    shards = sharding.of(len(ngrams) - 1)
    return route(ngrams[1:], shards).spread(
        *parcels.decode_replies(received, shards, width=1)
    )


def _sum_continuation_counts(
    higher_order_df: DataFrame,
    suffix_replies: DataFrame,
    sharding: Sharding,
    order: int,
) -> DataFrame:
    """Build messages with the summed continuation counts and suffix counts for each ``order``-word context.

    Counts are summed separately for each applicable pair of discounts, so the sums remain integers.
    """

    def aggregate_shard(shard: dict, received: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_sorted(shard["entries"][:-1])
        suffix_counts = _decode_suffix_counts(ngrams, received, sharding)
        discount_keys = np.minimum(counts, LARGE_COUNT) * (
            LARGE_COUNT + 1
        ) + np.minimum(suffix_counts, LARGE_COUNT)
        # The discount key only changes the lower half of the context hash, so it routes to that context's shard.
        hashes = parcels.shard_hashes(ngrams[:-1]) ^ discount_keys.view(np.uint64) << 26
        routed = route([*ngrams[:-1], discount_keys], sharding.of(order), hashes)
        return routed.parcels(
            shard["address"], routed.sums(counts), routed.sums(suffix_counts)
        )

    return parcels.deliver(
        suffix_replies, higher_order_df, aggregate_shard, MESSAGE_SCHEMA
    )


def _with_backoff_weights(
    contexts: DataFrame, messages: DataFrame, summary: ModelSummary, order: int
) -> DataFrame:
    """Add each context's backoff weight: the mass freed by discounting, divided by the remaining lower-order mass."""
    sharding = summary.sharding
    schema = arrow_schema(SHARD_SCHEMA)

    def compute_weights(shard: dict, received: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_sorted(shard["entries"][:-1])
        suffix_counts = (
            _decode_suffix_counts(ngrams, received, sharding)
            if order > 1
            else summary.tokens
        )
        weights = np.ones(len(counts))
        if len(
            continuations := parcels.filter_by_origin(received, sharding.of(order + 1))
        ):
            *context_keys, discount_keys, count_sums, suffix_sums = (
                parcels.decode_messages(continuations)
            )
            context_indices = parcels.find_key_indices(context_keys, ngrams)
            count_buckets, suffix_buckets = np.divmod(discount_keys, LARGE_COUNT + 1)
            freed_mass = (
                np.bincount(
                    context_indices,
                    (1 - summary.kept_share(order + 1, count_buckets)) * count_sums,
                    len(counts),
                )
                / counts
            )
            lower_order_mass = (
                np.bincount(
                    context_indices,
                    summary.kept_share(order, suffix_buckets) * suffix_sums,
                    len(counts),
                )
                / suffix_counts
            )
            weights = np.where(freed_mass > 0, freed_mass / (1 - lower_order_mass), 1.0)
        quantised = np.rint(np.log10(weights) / _WEIGHT_UNIT).astype(np.int64)
        entries = [
            *shard["entries"][:-1],
            pack(np.abs(quantised) << 1 | (quantised < 0)),
        ]
        return pa.table([[shard["address"]], [entries]], schema)

    return parcels.deliver(messages, contexts, compute_weights, SHARD_SCHEMA)


def _score_block(
    block: dict, received: pa.Table, summary: ModelSummary
) -> list[np.ndarray]:
    token_ids = unpack_narrow(block["ids"])
    lengths = unpack(block["lengths"])
    sharding = summary.sharding
    max_order = len(summary.discounts)
    # Count and backoff weight of the n-gram ending at each position, keyed by order; 0 if unseen or incomplete.
    counts = {}
    weights = {0: np.zeros(len(token_ids), np.uint8)}
    for order in range(1, max_order + 1):
        routed = sharding.route_ngrams(token_ids, lengths, order)
        reply_counts, reply_weights = map(
            narrowed, parcels.decode_replies(received, sharding.of(order), width=2)
        )
        counts[order] = np.pad(routed.spread(reply_counts), (order - 1, 0))
        if order < max_order:
            weights[order] = np.pad(routed.spread(reply_weights), (order - 1, 0))

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.full(
                len(positions),
                np.log10(summary.unseen_share / (summary.distinct_tokens + 1)),
            )
        is_seen = counts[order][positions] > 0
        seen = positions[is_seen]
        unseen = positions[~is_seen]
        count = counts[order][seen].astype(np.int64)
        context_count = counts[order - 1][seen - 1] if order > 1 else summary.tokens
        weight = weights[order - 1][unseen - 1].astype(np.int64)
        log_probs = np.empty(len(positions))
        log_probs[is_seen] = np.log10(
            summary.kept_share(order, count) * count / context_count
        )
        log_probs[~is_seen] = (weight >> 1) * (
            1 - 2 * (weight & 1)
        ) * _WEIGHT_UNIT + log_probability(order - 1, unseen)
        return log_probs

    token_positions = window_starts(lengths, 2) + 1
    n_tokens = lengths - 1
    unigram_counts = counts[1][token_positions]
    unigram_scores = np.empty(len(token_positions))
    katz_scores = np.empty(len(token_positions))
    for chunk in chunks(len(token_positions)):
        unigram_scores[chunk] = np.log10(
            (unigram_counts[chunk] + 1.0)
            / (summary.tokens + summary.distinct_tokens + 1)
        )
        katz_scores[chunk] = log_probability(max_order, token_positions[chunk])
    return [
        n_tokens,
        *(
            segment_sums(values, n_tokens)
            for values in (unigram_counts > 0, unigram_scores, katz_scores)
        ),
    ]
