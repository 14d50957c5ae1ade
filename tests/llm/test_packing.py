"""Tests for sequence packing plans and the round trip between documents and packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalframe.llm.packing import pack_chunks, build_sequences, tokenize_and_chunk
from signalframe.llm.packing_plan import (
    pack_best_fit_decreasing,
    find_exact_combinations,
    plan_sequences,
    solve_repeat_counts,
)
from signalframe.llm.tokenizer import get_default_tokenizer_path
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_from_rows,
    make_documents,
    make_text,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_uses_each_chunk_once_within_max_length(counts):
    used_counts = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            used_counts[length] += repeats
    assert used_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("seed", range(3))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    histogram = np.r_[0, np.random.default_rng(seed).integers(0, 10_000, 48)].astype(
        float
    )
    patterns = find_exact_combinations(histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns]
    )
    repeats = solve_repeat_counts(patterns, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (patterns.sum(axis=1) == 48).all() and repeats.min() >= 0
    assert neg_gradient.max() < 0.11 and np.abs(neg_gradient[repeats > 0]).max() < 1e-6


def test_least_squares_finds_exact_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert plan_sequences(histogram) == {(4, 3, 3): 600}
    assert pack_best_fit_decreasing(histogram).total() == 700


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "é\0 中",
        make_text(30_000, 0),
        *(make_text(seed % 37, seed) for seed in range(300)),
        *["same"] * 150,
    ]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(make_documents(spark, texts)),
        get_default_tokenizer_path(),
        64,
        end_id=0,
    )
    packed_df = pack_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 64, pad_id=70_000).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    tokens_by_doc = defaultdict(list)
    token_counts = Counter()
    for chunk in sorted(packed_df.collect()):
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and chunk.offset in sequences[chunk.sequence_id].piece_offsets
        )
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        tokens_by_doc[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        token_counts[chunk.sequence_id] += chunk.length
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    for sequence_id, n_tokens in token_counts.items():
        assert (
            np.frombuffer(sequences[sequence_id].ids, "<u4") == 70_000
        ).tolist() == [False] * n_tokens + [True] * (64 - n_tokens)
    assert token_counts.total() > 0.995 * 64 * len(sequences)


def test_packs_duplicate_rows_and_null_ids(spark):
    corpus_df = make_documents_from_rows(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    packed_df = pack_chunks(
        tokenize_and_chunk(corpus_df, get_default_tokenizer_path(), 8, 0), 8
    ).orderBy("offset")
    assert packed_df.select("doc_id", "sequence_id", "offset").collect() == [
        (1, 0, 0),
        (1, 0, 3),
        (None, 0, 6),
    ]


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    chunks_df = create_small_table(
        spark, [(doc_id, 0, 1 + doc_id**2 % 7) for doc_id in range(200)], PIECE_SCHEMA
    )
    baseline_df = pack_chunks(chunks_df.coalesce(1), 8)
    wide_df = pack_chunks(
        with_clashing_columns(chunks_df)
        .selectExpr("*", "1 AS first", "2 AS piece")
        .repartition(5),
        8,
    )
    assert sorted(wide_df.select(*baseline_df.columns).collect()) == sorted(
        baseline_df.collect()
    )
    assert wide_df.select("score", "first", "piece").distinct().collect() == [
        ("other", 1, 2)
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(create_small_table(spark, [(1, 0, length)], PIECE_SCHEMA), 8)


def test_handles_empty_input(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            make_documents(spark, []), get_default_tokenizer_path(), 8, 0
        ),
        8,
    ).isEmpty()
