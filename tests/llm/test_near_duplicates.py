"""Tests for DartMinHash and near-duplicate clustering, checked against exact pairwise similarities."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from signalframe.llm.dart_minhash import compute_signatures
from signalframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from signalframe.llm.text import mix64
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_from_rows,
    make_documents,
    ids,
    plain_words,
    make_text,
    replace_words,
    with_clashing_columns,
    make_words,
)


def brute_force_classes(texts):
    shingle_counts = [
        Counter(zip(*(plain_words(text)[shift:] for shift in range(5))))
        for text in texts
    ]
    class_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (shingle_counts[i] & shingle_counts[j]).total() / (
            shingle_counts[i] | shingle_counts[j]
        ).total() >= 0.8:
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def compute_class_ids(df, similarity=SimilarityConfig()):
    rows = cluster_near_duplicates(df, similarity).collect()
    assert all(row.is_duplicate == (row.class_id != row.doc_id) for row in rows)
    return [row.class_id for row in sorted(rows)]


@pytest.mark.parametrize("scale", [0.001, 1, 5000])
@pytest.mark.parametrize("n_elements", [2, 300])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(scale, n_elements):
    rng = np.random.default_rng(n_elements)
    weights = scale * rng.exponential(size=(2, n_elements))
    elements = np.tile(mix64(np.arange(n_elements, dtype=np.uint64)), 2)
    first, second = compute_signatures(
        elements, weights.ravel(), np.repeat([0, 1], n_elements), 2, 4000
    )
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(400, dtype=np.uint64))
    weights = np.arange(400) % 5 + 1.0
    batch_signatures = compute_signatures(
        elements, weights, np.arange(400) // 10, 40, 64
    )
    for row, indices in enumerate(np.arange(400).reshape(40, 10)):
        assert (
            compute_signatures(
                elements[indices], weights[indices], np.zeros(10, int), 1, 64
            )
            == batch_signatures[row]
        ).all()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_size=1, block_size=8)],
)
def test_clusters_match_brute_force(spark, as_if_large, similarity):
    """Cluster edited variants with similarities on both sides of the threshold.

    With large LSH buckets and a small block size, most edges come from the tiled pairwise comparison.
    """
    rng = Random(1)
    variants = [make_words(120, seed) for seed in range(4)]
    for step in range(160):
        variants.append(
            replace_words(
                rng.choice(variants),
                rng.sample(range(120), rng.randint(0, 4)),
                f"e{step}x",
            )
        )
    texts = [" ".join(variant) for variant in rng.sample(variants, len(variants))]
    expected = brute_force_classes(texts)
    assert 10 < len(set(expected)) < 100
    assert compute_class_ids(make_documents(spark, texts), similarity) == expected


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    first = make_words(104, 1)
    second = make_words(104, 2)
    documents = [
        first,
        first[:84],
        second,
        second[:83],
        make_words(30, 3) * 2,
        make_words(30, 3) * 4,
    ]
    assert compute_class_ids(make_documents(spark, map(" ".join, documents))) == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


def test_clusters_large_groups_of_exact_and_near_duplicates(spark):
    base_words = make_words(200, 0)
    near_duplicates = [
        " ".join(replace_words(base_words, [i % 200], f"c{i}x")) for i in range(700)
    ]
    texts = (
        [make_text(50, 1)] * 700
        + near_duplicates
        + [make_text(50, seed) for seed in range(2, 702)]
    )
    assert compute_class_ids(make_documents(spark, texts)) == [0] * 700 + [
        700
    ] * 700 + list(range(1400, 2100))


def test_duplicate_rows_do_not_change_clusters(spark):
    rng, base_words = Random(2), make_words(150, 0)
    texts = [
        " ".join(
            replace_words(base_words, rng.sample(range(150), 4 - i // 10), f"c{i}x")
        )
        for i in range(40)
    ]
    assert compute_class_ids(
        make_documents_from_rows(spark, [*enumerate(texts)] * 300)
    ) == brute_force_classes(texts)


def test_handles_edge_case_rows(spark):
    long_doc = make_words(150_000, 5)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Two words",
        "two WORDS.",
        "two",
        " ".join(long_doc),
        " ".join(long_doc[900:]),
    ]
    rows = [
        *enumerate(texts),
        (10, make_text(9, 1)),
        (10, make_text(9, 1)),
        (11, make_text(9, 1)),
        (None, make_text(9, 2)),
    ]
    corpus_df = with_clashing_columns(make_documents_from_rows(spark, rows))
    assert compute_class_ids(corpus_df) == [0, 0, 2, 2, 4, 5, 5, 7, 8, 8, 10, 10]
    reordered_df = corpus_df.select(corpus_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(reordered_df)
    assert deduplicated_df.columns == reordered_df.columns
    assert ids(deduplicated_df) == [0, 2, 4, 5, 7, 8, 10]


def test_keeps_longest_text_per_doc_id(spark):
    expected = [(0, "the longest", "b"), (1, None, None), (2, "alone", None)]
    duplicates = [(0, "short", "a"), (0, "the longest", "c"), (1, None, None)]
    corpus_df = create_small_table(
        spark, duplicates + expected, "doc_id BIGINT, text STRING, kept STRING"
    ).repartition(3)
    assert sorted(drop_near_duplicates(corpus_df).collect()) == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
