"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalframe.llm.license_templates import TEMPLATES, LicenseTemplate
from signalframe.llm.licenses import find_licenses
from signalframe.llm.patience import align, longest_increasing_subsequence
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


def matches(spark, texts, *args):
    rows_by_id = collect_by_id(find_licenses(make_documents(spark, texts), *args))
    return [rows_by_id[doc_id].matches for doc_id in range(len(texts))]


@settings(max_examples=100)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(max_examples=300)
@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[left] == template[right] for left, right in pairs)
    assert all(a < b and c < d for (a, c), (b, d) in pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_aligns_repeated_words_in_gaps_around_anchors():
    assert align("the A the x B the".split(), "the A the B the".split()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 4),
    ]


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"{make_text(40, 1)} 😀\n{template.text.upper()}\n{make_text(40, 2)}"
        for template in TEMPLATES
    ]
    for template, text, [match] in zip(
        TEMPLATES, texts, matches(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.end] == template.text.upper().rstrip(".")


def test_coverage_is_fraction_of_template_words_matched(spark):
    template_words = make_words(50, 3)
    variants = [
        replace_words(template_words, range(0, 50, 5)),
        template_words[:20] + make_words(20, 4) + template_words[20:],
        template_words[:10] + template_words[15:],
        replace_words(template_words, range(0, 44, 4)),
        template_words[25:] + template_words[:25],
    ]
    texts = [
        f"{make_text(99, 5)} {' '.join(variant)} {make_text(99, 6)}"
        for variant in variants
    ]
    actual = matches(
        spark, texts, [LicenseTemplate("Made-Up", " ".join(template_words))]
    )
    assert [[match.coverage for match in doc_matches] for doc_matches in actual] == [
        [0.8],
        [1],
        [0.9],
        [],
        [],
    ]


def test_notice_without_required_keywords_does_not_match(spark):
    texts = [
        "Released under the Artistic License.",
        "Licensed under the Apache License, Version 1.0",
        "All rights",
    ]
    assert matches(spark, texts) == [[], [], []]


@pytest.mark.parametrize(
    "notice", ["All rights reserved. ", "Released under the MIT License.\n"]
)
def test_matches_every_occurrence_of_repeated_notice(spark, notice):
    [doc_matches] = matches(spark, [notice * 40])
    assert [(match.start, match.coverage) for match in doc_matches] == [
        (i * len(notice), 1) for i in range(40)
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"{make_text(200_000, 0)} All rights reserved"
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, "all rights"),
        (3, "all rights"),
        (4, "reserved"),
        (None, "?"),
    ]
    result_df = find_licenses(
        with_clashing_columns(make_documents_from_rows(spark, rows)), TEMPLATES
    )
    assert ids(result_df) == [0, 1, 2, 3, 3, 4, None]
    assert [
        (row.doc_id, match.end) for row in result_df.collect() for match in row.matches
    ] == [(2, len(long_text))]
    assert find_licenses(make_documents(spark, [])).isEmpty()
