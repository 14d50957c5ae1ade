"""Tests for word splitting, sampling, calibration and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalframe.llm.components import connected_components
from signalframe.llm.learning import bounded_sample, fit_platt_scaling, sigmoid
from signalframe.llm.text import select_id_and_text, compute_slice_ranges, split_words
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import plain_words


@settings(max_examples=200)
@given(st.lists(st.text("abAéЖ7 _-\n😀", max_size=12), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    tokens = split_words(pa.array(texts))
    words = [
        texts[row][start:end].lower()
        for row, start, end in zip(tokens.owners, tokens.starts, tokens.ends)
    ]
    assert words == [word for text in texts for word in plain_words(text)]
    assert (
        len(set(words))
        == len(set(tokens.hashes))
        == len(set(zip(words, tokens.hashes)))
    )


def test_splits_han_characters_into_separate_words():
    tokens = split_words(pa.array(["ab中文c"]))
    assert list(zip(tokens.starts, tokens.ends)) == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_slice_ranges_cover_each_text_exactly_once():
    texts = pa.array(["", "x" * 9000, "", "y" * 100] * 5)
    ranges = compute_slice_ranges(texts, 4000)
    assert len(ranges) > 5
    assert pa.concat_arrays([texts[row_range] for row_range in ranges]) == texts
    assert compute_slice_ranges(texts[:0]) == []


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted for this test.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_id_and_text(malformed_df).collect() == [(1, "a�b")]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), ["id"], 50).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 50
    assert bounded_sample(spark.range(9), ["id"], 50).count() == 9


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    ) == pytest.approx([3, -1], abs=0.1)
    assert np.isfinite(fit_platt_scaling(margins, margins > 0)).all()


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(
    spark, as_if_large
):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
        (901, None),
    ]
    components_df = connected_components(
        create_small_table(spark, edges * 2, "a BIGINT, b BIGINT")
    )
    assert sorted(components_df.collect()) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 400), 500]),
    ]


def test_connected_components_handles_empty_input(spark):
    assert connected_components(
        create_small_table(spark, [], "a STRING, b STRING")
    ).isEmpty()
