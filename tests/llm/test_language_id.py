"""Tests for language identification: error-correcting output codes and held-out accuracy on synthetic languages."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from signalframe.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    ids,
    make_text,
    with_clashing_columns,
)

# Each synthetic language samples six consonants from a shared set of twelve.
LANGUAGES = {
    f"l{index}": "".join(Random(index).sample("bdfgkmnprsжλ", 6)) for index in range(8)
}


def make_labelled_documents(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_table(
        spark, rows_with_ids, "doc_id BIGINT, text STRING, lang STRING"
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*LANGUAGES] * 30 + ["l0"] * 300
    rows = [
        (make_text(10 + seed % 50, seed, LANGUAGES[lang]), lang)
        for seed, lang in enumerate(labels)
    ]
    invalid_rows = [(None, "l1"), ("123", "digits"), ("words without a language", None)]
    return fit_language_model(
        with_clashing_columns(make_labelled_documents(spark, rows + invalid_rows)),
        calibration_rows=400,
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (5, 8), (8, 13), (100, 18)]
)
def test_codewords_meet_min_hamming_distance(n_languages, distance):
    codewords = build_codewords(n_languages)
    assert (
        min(np.sum(first != second) for first, second in combinations(codewords, 2))
        >= distance
    )
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors(model):
    logits = 4.0 * model.code
    logits[:, :5] *= -1
    assert model.distances(logits).argmin(axis=1).tolist() == list(
        range(len(LANGUAGES))
    )


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    reliability = np.array([[1, 0.1, 0.1]] * 2)
    weighted_model = LanguageModel(("a", "b"), codewords, None, None, reliability)
    assert weighted_model.distances(np.array([[3.0, -3.0, -3.0]])).argmin() == 0


def test_identifies_language_of_held_out_texts(spark, model):
    labels = [*LANGUAGES] * 10
    texts = [
        make_text(25, 9000 + seed, LANGUAGES[lang]).upper()
        for seed, lang in enumerate(labels)
    ]
    predictions = sorted(
        identify_languages(make_documents(spark, texts), model).collect()
    )
    assert model.languages == tuple(LANGUAGES)
    assert [row.lang_pred for row in predictions] == labels
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_prediction_uses_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    def make_mixed_text(n_l1_words, n_l2_words):
        return f"{make_text(n_l1_words, 1, LANGUAGES['l1'])} {make_text(n_l2_words, 2, LANGUAGES['l2'])}"

    predictions = collect_by_id(
        identify_languages(
            make_documents(
                spark, [make_mixed_text(3000, 150_000), make_mixed_text(500, 500)]
            ),
            model,
        )
    )
    assert (
        predictions[0].lang_pred,
        predictions[0].ambiguous,
        predictions[1].ambiguous,
    ) == ("l2", False, True)


def test_calibration_handles_rare_language(spark):
    labels = ["l0", "l1"] * 1500 + ["l2"] * 4
    rows = [
        (make_text(60, seed, LANGUAGES[lang]), lang) for seed, lang in enumerate(labels)
    ]
    model = fit_language_model(
        make_labelled_documents(spark, rows), calibration_rows=60
    )
    prediction = identify_languages(
        make_documents(spark, [make_text(60, -1, LANGUAGES["l2"])]), model
    ).first()
    assert (prediction.lang_pred, prediction.ambiguous) == ("l2", False)


def test_handles_edge_case_rows(spark, model):
    rows = [(0, None), (1, ""), (2, "12 ?!"), (3, "中"), (3, "中"), (None, "bada")]
    result_df = identify_languages(
        with_clashing_columns(make_documents_from_rows(spark, rows)), model
    )
    predictions = collect_by_id(result_df)
    assert ids(result_df) == [0, 1, 2, 3, 3, None]
    assert [predictions[doc_id][1:] for doc_id in range(3)] == [("und", 0, True)] * 3
    assert predictions[3].lang_pred in LANGUAGES and predictions[3].ambiguous
    assert identify_languages(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0, True)),
        ([("abc", "x")], ("x", 1, False)),
        ([("abc", "y"), ("abc", "x")], ("x", 0.5, True)),
    ],
)
def test_handles_empty_single_language_and_tied_training_data(spark, rows, expected):
    model = fit_language_model(make_labelled_documents(spark, rows))
    assert (
        identify_languages(make_documents(spark, ["abc"]), model).first()[1:]
        == expected
    )
