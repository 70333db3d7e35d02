"""Tests for the Jaccard similarity join on shingles."""

import random

import numpy as np
import pytest

from beatbook.llm.jaccard import drop_near_duplicates, link_documents
from beatbook.llm.tiles import build_incidence_matrix, count_overlaps
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import values


def brute_force_clusters(rows, width, threshold_percent):
    def get_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [get_shingles(words_of(ascii_lower(text))) for _, text in rows]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = [index]
        for node in component:
            component += [
                neighbor for neighbor in neighbors[node] if neighbor not in component
            ]
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), min_doc_id, len(neighbors[index])


def make_numbered_words(count: int, start: int = 0) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize("width, percent, stripe_rows", [(5, 75, 8), (2, 50, 512)])
def test_matches_brute_force_with_large_clusters_chains_and_templates(
    spark, width, percent, stripe_rows
):
    rng = random.Random(width)
    original = generate_text(1, 120)
    template = generate_text(2, 100)
    texts = [
        *(apply_random_edits(original, seed, seed % 5) for seed in range(70)),
        *(
            f"{template} {generate_text(seed, rng.randrange(30))}"
            for seed in range(100, 150)
        ),
        *(
            f"{generate_text(3, 40)} {make_numbered_words(n_unique, 1000 * variant * n_unique)}"
            for n_unique in (2, 10)
            for variant in (1, 2, 3)
        ),
        *(
            f"{generate_text(4, 40)} {make_numbered_words(10, 1000 * variant + 500)}"
            for variant in (1, 2, 3)
        ),
        *(make_numbered_words(60, start) for start in range(0, 120, 6)),
        *(generate_text(seed, 6, vocabulary=3) for seed in range(30)),
        *["Two words", "two  WORDS", "two words more", "Solo", original.upper()],
    ]
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts),
        (None, original),
        *make_edge_case_rows(),
    ]
    clusters_df = link_documents(
        make_documents_df(spark, rows),
        width,
        percent,
        block_words=3000,
        stripe_rows=stripe_rows,
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        brute_force_clusters(rows, width, percent)
    )


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    at_threshold_rows = [
        (3, make_numbered_words(16)),
        (2, make_numbered_words(13)),
        (2, make_numbered_words(13)),
        (None, make_numbered_words(16)),
    ]
    unmatched_rows = [
        (5, make_numbered_words(17, 100)),
        (6, make_numbered_words(13, 100)),
        (7, ""),
        (8, ""),
        (9, None),
    ]
    assert values(
        drop_near_duplicates(
            make_documents_df(spark, at_threshold_rows + unmatched_rows)
        )
    ) == values(make_documents_df(spark, [at_threshold_rows[1], *unmatched_rows]))


def test_empty_input_produces_no_clusters(spark):
    assert link_documents(make_documents_df(spark, [])).collect() == []


def test_sparse_product_matches_dense_product():
    density = np.where(np.arange(9000) % 3, 0.01, 0.5)
    left, right = (
        np.random.default_rng(n_rows).random((n_rows, 9000)) < density
        for n_rows in (90, 70)
    )
    overlaps = count_overlaps(
        *(
            build_incidence_matrix(len(matrix), *np.nonzero(matrix))
            for matrix in (left, right)
        )
    )
    assert np.array_equal(overlaps, left.astype(float) @ right.T)
