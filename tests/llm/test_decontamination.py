"""Tests for spaced-seed decontamination, checked against brute-force comparison of document and benchmark windows."""

from itertools import combinations
from random import Random

import numpy as np

from signalframe.llm.decontamination import (
    SEED_MASKS,
    SUBSTITUTIONS,
    WINDOW,
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    ids,
    make_text,
    replace_words,
    with_clashing_columns,
    make_words,
)


def make_benchmark(spark, rows):
    return create_small_table(spark, rows, "item_id BIGINT, text STRING")


def brute_force_overlap(doc_words, item_words):
    match_matrix = np.equal.outer(np.array(doc_words, str), item_words)
    for shift in range(1 - len(item_words), len(doc_words)):
        matches = np.flatnonzero(match_matrix.diagonal(-shift)) + max(shift, 0)
        windows = [
            matches[(matches >= start) & (matches < start + WINDOW)]
            for start in matches
        ]
        if covered := [
            position
            for window in windows
            if len(window) >= WINDOW - SUBSTITUTIONS
            for position in window
        ]:
            yield min(covered), max(covered) + 1


def test_seed_masks_tolerate_substitutions_at_any_positions():
    seeds = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    assert all(
        any(seed.isdisjoint(mismatches) for seed in seeds)
        for mismatches in combinations(range(WINDOW), SUBSTITUTIONS)
    )


def test_overlaps_match_brute_force(spark, as_if_large):
    rng = Random(0)
    items = [make_words(rng.randint(10, 40), -seed) for seed in range(1, 9)]
    documents = []
    for seed in range(200):
        passage = rng.choice(items)[rng.randrange(4) :]
        edited = replace_words(
            passage,
            rng.sample(range(len(passage)), int(len(passage) * rng.random() / 2)),
        )
        documents.append(
            make_words(rng.randrange(8), 100 + seed)
            + edited
            + make_words(rng.randrange(8), 500 + seed)
        )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc_words in enumerate(documents)
        for item_id, item_words in enumerate(items)
        for span in brute_force_overlap(doc_words, item_words)
    ]
    corpus_df = make_documents(spark, map(" ".join, documents))
    overlaps_df = find_benchmark_overlaps(
        corpus_df, make_benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert 50 < len(expected) < 190
    assert sorted(overlaps_df.collect()) == expected


def test_detects_passage_with_every_fourth_word_replaced(spark):
    item = make_words(40, 1)
    obfuscated = "!! ".join(replace_words(item, range(3, 40, 4))).upper()
    result_df = detect_contamination(
        make_documents(spark, [obfuscated, " ".join(item[:9])]),
        make_benchmark(spark, [(7, " ".join(item))]),
    )
    assert sorted(result_df.collect()) == [(0, True, 1, 7, 39), (1, False, 0, None, 0)]


def test_short_items_require_full_match_and_items_below_min_length_are_ignored(spark):
    short_item = make_words(8, 1)
    too_short_item = make_text(7, 2)
    corpus_df = make_documents(
        spark,
        [
            f"so {' '.join(short_item)}",
            " ".join(replace_words(short_item, [7])),
            too_short_item,
        ],
    )
    assert ids(
        drop_contaminated(
            corpus_df,
            make_benchmark(spark, [(0, " ".join(short_item)), (1, too_short_item)]),
        )
    ) == [1, 2]


def test_handles_edge_case_rows(spark):
    item = make_text(20, 1)
    other_item = make_text(20, 2)
    rows = [
        (0, None),
        (1, ""),
        (2, f"{make_text(150_000, 3)} {item}"),
        *[(3, other_item), (4, "a")] * 2,
        (None, item),
    ]
    corpus_df = with_clashing_columns(make_documents_from_rows(spark, rows))
    benchmark_df = make_benchmark(
        spark, [(9, item), (5, item), (5, item), (None, other_item), (1, None), (2, "")]
    )
    benchmark_df = with_clashing_columns(benchmark_df)
    result_df = detect_contamination(corpus_df, benchmark_df)
    assert ids(result_df) == [0, 1, 2, 3, 3, 4, 4]
    assert [collect_by_id(result_df)[doc_id][1:] for doc_id in (2, 3)] == [
        (True, 2, 5, 20),
        (True, 1, None, 20),
    ]
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns and ids(clean_df) == [0, 1, 4, 4]


def test_handles_empty_corpus_or_benchmark(spark):
    assert detect_contamination(
        make_documents(spark, []), make_benchmark(spark, [(0, make_text(20, 0))])
    ).isEmpty()
    assert ids(
        drop_contaminated(
            make_documents(spark, [make_text(20, 0)]), make_benchmark(spark, [])
        )
    ) == [0]
