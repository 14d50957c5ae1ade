"""Tests for text normalization, term matching, toxicity scoring and lexicon training. The toxic terms are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalframe.llm.lexicon import TermMatcher, normalize_texts
from signalframe.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity
from signalframe.sources.tables import create_small_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    ids,
    make_text,
    with_clashing_columns,
)

LEXICON = Lexicon({"trash": 6.0, "blight*": 4.0}, bias=-3.0)
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("", " "),
        ("Such,  TRASH!!\n", " such trash "),
        ("tr4sh 7r@5h $illy s!lly w0r57", " trash trash silly silly worst "),
        ("тrаѕh ｔrash tr​ash t̶rash", " trash trash trash trash "),
        ("455 $5 word$$$ 3.14", " 455 5 word 3 14 "),
        ("Réê Straße", " réê straße "),
    ],
)
def test_normalization_reverses_obfuscation_and_preserves_numbers_and_accents(
    text, folded
):
    assert normalize_texts(["a1", text, "!b"]) == [" ai ", folded, " ib "]


@settings(max_examples=200)
@given(st.text("ab ", max_size=30))
def test_term_matcher_agrees_with_regex(text):
    [normalized] = normalize_texts([text])
    patterns = {"a": "(?= a )", "ab*": "(?= ab)", "b a": "(?= b a )"}
    expected = [
        index
        for index, pattern in enumerate(patterns.values())
        for _ in re.finditer(pattern, normalized)
    ]
    assert sorted(TermMatcher(patterns).find(normalized)) == expected


def test_allowlisted_phrase_suppresses_only_contained_matches():
    matcher = TermMatcher(["trash", "loser", "scum*"], ["trash can", "scumble*"])
    assert matcher.find(
        *normalize_texts(["A TRASH-can, trashy scumbled trash, you 1oser scum"])
    ) == [0, 1, 2]


def test_score_decreases_with_document_length(spark):
    texts = [f"b1ighted trash {make_text(n_words - 2, 0)}" for n_words in (300, 2400)]
    rows_by_id = collect_by_id(score_toxicity(make_documents(spark, texts), LEXICON))
    expected = [
        1 / (1 + math.exp(3 - 10 * length_factor)) for length_factor in (0.5, 0.2)
    ]
    assert [rows_by_id[doc_id].score for doc_id in (0, 1)] == pytest.approx(expected)


def test_fitted_lexicon_generalizes_to_held_out_documents_and_unseen_suffixes(spark):
    def make_document_text(doc_id):
        suffix = "".join("bcdfghjkmn"[int(digit)] for digit in str(doc_id))
        toxic_terms = ["", "quixwit quixwit", f"jyxoq{suffix} jyxoqa{suffix}"][
            doc_id % 10 if doc_id % 10 < 3 else 0
        ]
        return f"{make_text(30 + doc_id % 70, doc_id)} {toxic_terms} {make_text(20, -doc_id)}"

    corpus_df = with_clashing_columns(
        make_documents(spark, [*map(make_document_text, range(600)), None])
    )
    labels = [(doc_id, int(doc_id % 10 in (1, 2))) for doc_id in range(400)] + [
        (0, 0),
        (600, 0),
        (401, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = fit_lexicon(
        corpus_df, create_small_table(spark, labels, LABEL_SCHEMA), max_labelled=300
    )
    assert "quixwit" in lexicon.weights and all(
        term.startswith(("quixwit", "jyx")) for term in lexicon.weights
    )
    assert ids(drop_toxic(corpus_df, lexicon)) == [
        doc_id for doc_id in range(601) if doc_id % 10 not in (1, 2)
    ]


@pytest.mark.parametrize("rows", [[], [(0, 0), (1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_labels(spark, rows):
    corpus_df = make_documents(spark, ["some trash", None])
    lexicon = fit_lexicon(corpus_df, create_small_table(spark, rows, LABEL_SCHEMA))
    assert lexicon.weights == {} and ids(drop_toxic(corpus_df, lexicon)) == [0, 1]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, f"{make_text(150_000, 0)} {'trash ' * 2000}"),
        (3, "ok"),
        (3, "ok"),
        (None, "trash"),
    ]
    corpus_df = with_clashing_columns(make_documents_from_rows(spark, rows))
    scores_df = score_toxicity(corpus_df, LEXICON)
    assert ids(scores_df) == [0, 1, 2, 3, 3, None]
    assert (
        collect_by_id(scores_df)[0].score
        == collect_by_id(scores_df)[1].score
        == pytest.approx(1 / (1 + math.exp(3)))
    )
    assert drop_toxic(corpus_df, LEXICON).columns == corpus_df.columns
    assert ids(drop_toxic(corpus_df, LEXICON)) == [0, 1, 3, 3]
    assert score_toxicity(make_documents(spark, []), LEXICON).isEmpty()


def test_drops_document_with_score_equal_to_threshold(spark):
    assert drop_toxic(
        make_documents(spark, ["any text"]), Lexicon({}, bias=0.0), threshold=0.5
    ).isEmpty()
