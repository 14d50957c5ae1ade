"""Score toxicity with a weighted lexicon, and fit lexicons from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.learning import Adam, bounded_sample, sigmoid
from signalframe.llm.lexicon import TermMatcher, normalize_texts
from signalframe.llm.text import (
    select_id_and_text,
    sanitize_text,
    compute_slice_ranges,
    slice_text_batches,
)
from signalframe.operators.relational import aggregate
from signalframe.operators.skew import broadcast_if_small
from signalframe.sources.workspace import materialize

THRESHOLD = 0.3

# Common benign phrases that contain an otherwise abusive word.
EXCEPTIONS = (
    "dirty laundry",
    "dumb luck",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Added to every word count as smoothing, so a single hit doesn't give a very short text an extreme score.
_WORD_PSEUDOCOUNT = 100

# Cap the fitted bias so that a text with no hits scores at most 0.1.
_MAX_BIAS = math.log(1 / 9)

_STEM_LENGTHS = range(3, 9)
# Minimum toxic document count and minimum toxic to non-toxic frequency ratio for a candidate term.
_LEAST_SUPPORT, _LEAST_RATIO = 3, 10
# A stem must cover several words. If one word contributes more than this fraction, the stem only adds false positives.
_MAX_TOP_WORD_FRACTION = 0.6
_L1_PENALTY = 0.15
_L2_PENALTY = 0.003
_STEPS = 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms in ``TermMatcher`` syntax.

    The log odds that a text is toxic are ``bias + sum(hit weights) * sqrt(100 / (100 + word count))``.
    The square root keeps a toxic passage from being diluted too much in a long text.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTIONS


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for every row.

    Null and empty texts score the same as texts with no hits. Texts are never truncated, duplicate rows get the same
    score, and other columns are not read. Empty input produces empty output.
    """
    return documents.select("doc_id", _score(documents, lexicon).alias("score"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all their columns. Scoring is per row and needs no shuffle."""
    return documents.filter(_score(documents, lexicon) < threshold)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_labelled: int = 20_000,
    max_terms: int = 5000,
) -> Lexicon:
    """Fit lexicon terms and weights, in any language, from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_labelled`` labelled documents are sampled by a hash of the ID. The ``max_terms`` most discriminative
    words and stems are passed to a sparse logistic regression, which selects and weights the final terms.
    Null labels are ignored and examples are deduplicated. The lexicon is empty if there are no toxic examples.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = broadcast_if_small(
        materialize(bounded_sample(valid_labels, ["doc_id", "toxic"], max_labelled))
    )
    normalized = (
        select_id_and_text(documents)
        .join(sampled_labels, "doc_id")
        .mapInArrow(_normalize_examples, "toxic INT, text STRING")
    )
    examples = materialize(normalized.distinct())

    terms = _select_candidate_terms(examples, max_terms)
    compute_rates = partial(_compute_hit_rates, terms, exceptions)
    rates = examples.mapInArrow(
        compute_rates, "toxic INT, terms ARRAY<INT>, rates ARRAY<DOUBLE>"
    )
    training_table = (
        rates.groupBy(*rates.columns)
        .count()
        .orderBy(*rates.columns)
        .limit(max_labelled)
        .toArrow()
    )
    weights, bias = _fit_weights(training_table, len(terms))
    return Lexicon(
        {
            term: weight
            for term, weight in zip(terms, weights, strict=True)
            if weight > 0
        },
        bias,
        exceptions,
    )


def _score(documents: DataFrame, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in text_batches:
            normalized = (
                text
                for row_slice in compute_slice_ranges(texts)
                for text in normalize_texts(texts[row_slice].to_pylist())
            )
            raw_scores = [
                sum(weights[term_index] for term_index in matcher.find(text))
                * _length_factor(text)
                for text in normalized
            ]
            yield pa.array(sigmoid(lexicon.bias + np.array(raw_scores, float)))

    return toxicity(sanitize_text(documents))


def _length_factor(normalized_text: str) -> float:
    return math.sqrt(
        _WORD_PSEUDOCOUNT / (_WORD_PSEUDOCOUNT + normalized_text.count(" ") - 1)
    )


def _normalize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "text": normalize_texts(batch["text"].to_pylist()),
            }
        )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems most frequent in toxic texts, among those that are much rarer in non-toxic texts.

    Each word gets a weight (``mass``) that decreases with text length, so long texts, which contain nearly every word,
    don't dominate. The weights are integers, so their sums don't depend on row order.
    """
    weighted = examples.selectExpr(
        "toxic",
        "split(trim(text), ' ') AS words",
        f"1000000 DIV (size(words) + {_WORD_PSEUDOCOUNT}) AS mass",
    )
    class_counts = dict(weighted.groupBy("toxic").count().collect())
    sum_exprs = {
        "support": "sum(toxic)",
        "toxic_mass": "sum(toxic * mass)",
        "other_mass": "sum((1 - toxic) * mass)",
    }
    word_stats = aggregate(
        weighted.selectExpr("toxic", "mass", "explode(array_distinct(words)) AS word"),
        ["word"],
        sum_exprs,
    )
    stems_sql = ", ".join(
        f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    exploded = word_stats.filter("word != ''").selectExpr(
        *sum_exprs, f"explode(array_compact(array(word, {stems_sql}))) AS term"
    )
    term_stats = aggregate(
        exploded,
        ["term"],
        {name: f"sum({name})" for name in sum_exprs}
        | {"top_word_mass": "max(toxic_mass)"},
    )
    n_toxic = class_counts.get(1, 1)
    n_other = class_counts.get(0, 1)
    # Raise the minimum support as toxic texts increase, since more words then occur in only a few of them by chance.
    candidates = (
        term_stats.filter(f"support >= {max(_LEAST_SUPPORT, math.log2(n_toxic) - 1.5)}")
        .filter(f"toxic_mass / {n_toxic} >= {_LEAST_RATIO} * other_mass / {n_other}")
        .filter(
            f"NOT endswith(term, '*') OR top_word_mass <= {_MAX_TOP_WORD_FRACTION} * toxic_mass"
        )
    )
    return [
        row.term
        for row in candidates.orderBy(F.desc("toxic_mass"), "term")
        .limit(max_terms)
        .collect()
    ]


def _compute_hit_rates(
    terms: list[str], exceptions: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = TermMatcher(terms, exceptions)
    for batch in slice_text_batches(batches):
        hits = [
            (Counter(matcher.find(text)), _length_factor(text))
            for text in batch["text"].to_pylist()
        ]
        rates = [
            [count * factor for count in counts.values()] for counts, factor in hits
        ]
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "terms": pa.array(
                    [list(counts) for counts, _ in hits], pa.list_(pa.int32())
                ),
                "rates": pa.array(rates, pa.list_(pa.float64())),
            }
        )


def _fit_weights(examples: pa.Table, n_terms: int) -> tuple[list[float], float]:
    """Fit non-negative weights and a bias. An L1 penalty selects the terms, then a refit removes the L1 shrinkage."""
    row_indices = pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy()
    term_indices, rates = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "rates")
    )
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["count"].to_numpy()
    weights = np.zeros(n_terms)
    bias = np.array(_MAX_BIAS)

    def run_gradient_descent(
        l1_penalty: float, upper_bounds: np.ndarray | float
    ) -> None:
        optimizer = Adam([weights, bias])
        for step in range(_STEPS):
            errors = sample_weights * (
                sigmoid(
                    bias
                    + np.bincount(
                        row_indices, weights[term_indices] * rates, len(labels)
                    )
                )
                - labels
            )
            gradient = (
                np.bincount(term_indices, errors[row_indices] * rates, n_terms)
                + l1_penalty
                + _L2_PENALTY * weights
            )
            optimizer.step([gradient, errors.sum()], rate=0.2 * (1 - step / _STEPS))
            np.clip(weights, 0, upper_bounds, out=weights)
            np.minimum(bias, _MAX_BIAS, out=bias)

    run_gradient_descent(_L1_PENALTY, upper_bounds=np.inf)
    run_gradient_descent(0, upper_bounds=np.where(weights > 0, np.inf, 0))
    return weights.round(3).tolist(), round(float(bias), 3)
