"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword. For each bit, a linear classifier over character n-grams separates the
languages that have the bit set from the rest. The predicted language is the one whose codeword is nearest to the
classifier outputs under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which tolerates a few bit errors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from signalframe.llm.learning import fit_platt_scaling, stratified_sample
from signalframe.llm.text import (
    build_alphabet,
    to_code_points,
    select_id_and_text,
    matrix_to_list_array,
    sanitize_text,
    slice_text_batches,
)
from signalframe.operators.relational import aggregate
from signalframe.operators.skew import broadcast_if_small
from signalframe.sources.workspace import materialize

UNDETERMINED = "und"

# N-grams are hashed into 2 ** 17 buckets, with bucket 0 reserved for "no n-gram". Together with the language limit,
# this bounds the size of the counts collected to the driver and of the broadcast model (at most 42 MB).
_BUCKET_BITS, _MOST_LANGUAGES = 17, 256
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Additive smoothing for relative frequencies, so that an n-gram unseen in training gets zero weight.
_SMOOTHING = 1e-6
# Added to a text's n-gram count when averaging margins, which lowers confidence for very short texts.
_NGRAM_PSEUDOCOUNT = 30


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``code`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (buckets, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Return the distance from each row of per-bit logits to each language's codeword.

        The distance is the mean logistic loss over all bits, weighted by each classifier's accuracy on that language.
        """
        losses = np.logaddexp(0, -logits[:, None, :] * self.code)
        return (losses * self.reliability).sum(axis=2) / self.reliability.sum(axis=1)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five, else the best of many random codes."""
    if n_languages <= 5:
        split_masks = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return (split_masks >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.resize([1, -1], (n_languages, 1)).repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    rng = np.random.default_rng(0)
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    documents: DataFrame, calibration_rows: int = 10_000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no language label or no letters.

    N-grams are counted over all rows. Each bit's weights are the log ratios of n-gram frequencies between its positive
    and negative classes, with all languages weighted equally regardless of size. Platt scaling and classifier
    reliability are estimated on at most ``calibration_rows`` documents, split evenly across languages. A model fitted
    on empty input predicts undetermined for every text.
    """
    labelled_df = documents.filter("lang IS NOT NULL").select(
        "doc_id", "lang", sanitize_text(documents)
    )
    languages, frequencies = _compute_ngram_frequencies(labelled_df)
    if len(languages) < 2:
        one_bit = np.ones((1, 1))
        return LanguageModel(
            languages,
            one_bit,
            np.zeros((_NUM_BUCKETS, 1), np.float32),
            np.zeros(1),
            one_bit,
        )
    code = build_codewords(len(languages))
    positive_freqs, negative_freqs = (
        frequencies.T @ (mask / mask.sum(axis=0)) + _SMOOTHING
        for mask in (code > 0, code < 0)
    )
    weights = np.log(positive_freqs / negative_freqs).astype(np.float32)

    labels, margins = _sample_margins(labelled_df, languages, weights, calibration_rows)
    slopes, intercepts = np.array(
        [
            fit_platt_scaling(*bit_data)
            for bit_data in zip(margins.T, code[labels].T > 0, strict=True)
        ]
    ).T
    is_correct = (margins * slopes + intercepts) * code[labels] > 0
    reliability = [
        (is_correct[labels == label].sum(axis=0) + 1) / (np.sum(labels == label) + 2)
        for label in range(len(languages))
    ]
    return LanguageModel(
        languages,
        code,
        weights * slopes.astype(np.float32),
        intercepts,
        np.array(reliability),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, least_ratio: float = 4.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row, based on its full text.

    A prediction is ambiguous unless the second-nearest codeword is at least ``least_ratio`` times as far away as the
    nearest. Very short and mixed-language texts are typically ambiguous. Ties are broken alphabetically by language.
    Null texts and texts with no letters are undetermined and ambiguous, with a score of 0. Duplicate rows are
    preserved, other columns are not read, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    return select_id_and_text(documents).mapInArrow(
        partial(_predict_language_batches, broadcast_model, least_ratio), schema
    )


def _compute_ngram_frequencies(
    labelled_df: DataFrame,
) -> tuple[tuple[str, ...], np.ndarray]:
    partial_counts_df = labelled_df.drop("doc_id").mapInArrow(
        _count_ngrams, "lang STRING, bucket BIGINT, count BIGINT"
    )
    counts_df = materialize(
        aggregate(partial_counts_df, ["lang", "bucket"], {"count": "sum(count)"})
    )
    languages = tuple(
        sorted(
            row.lang
            for row in counts_df.select("lang")
            .distinct()
            .limit(_MOST_LANGUAGES + 1)
            .collect()
        )
    )
    if len(languages) > _MOST_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {_MOST_LANGUAGES} different values"
        )
    table = counts_df.toArrow()
    frequencies = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    frequencies[_get_language_indices(table, languages), table["bucket"].to_numpy()] = (
        table["count"].to_numpy()
    )
    return languages, frequencies / frequencies.sum(axis=1, keepdims=True)


def _sample_margins(
    labelled_df: DataFrame,
    languages: tuple[str, ...],
    weights: np.ndarray,
    sample_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_weights = labelled_df.sparkSession.sparkContext.broadcast(weights)

    def compute_margin_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            margins, has_letters = _compute_margins(
                batch["text"], broadcast_weights.value
            )
            yield batch.drop_columns("text").append_column(
                "margins", matrix_to_list_array(margins)
            ).filter(has_letters)

    eligible_df = labelled_df.select("doc_id", "lang").filter(
        labelled_df.lang.isin(*languages)
    )
    sample_df = materialize(
        stratified_sample(
            eligible_df, ["doc_id"], "lang", sample_size // len(languages)
        )
    )
    margins_df = labelled_df.join(
        broadcast_if_small(sample_df), sample_df.columns, "left_semi"
    ).mapInArrow(
        compute_margin_batches, "doc_id BIGINT, lang STRING, margins ARRAY<DOUBLE>"
    )
    table = margins_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    return _get_language_indices(table, languages), pc.list_flatten(
        table["margins"]
    ).to_numpy().reshape(-1, weights.shape[1])


def _get_language_indices(table: pa.Table, languages: tuple[str, ...]) -> np.ndarray:
    return pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and start position, along with the text offsets.

    An n-gram spans at most one word and its surrounding boundaries. Any non-letter character is a word boundary.
    """
    code_points, text_offsets = to_code_points(pc.utf8_lower(texts).to_pylist())
    n_chars = len(code_points)
    letters = np.pad(
        code_points * np.strings.isalpha(build_alphabet(code_points)).take(code_points),
        (0, _MAX_NGRAM_LENGTH),
    )
    is_letter = letters > 0
    second_is_letter = is_letter[1 : n_chars + 1]
    third_is_letter = is_letter[2 : n_chars + 2]
    buckets = np.empty((_MAX_NGRAM_LENGTH, n_chars), np.int32)
    hashes = np.ones(n_chars, np.uint32)
    for offset, in_word in enumerate(
        [
            is_letter[:n_chars],
            is_letter[:n_chars] | second_is_letter,
            second_is_letter,
            second_is_letter & third_is_letter,
        ]
    ):
        hashes = (
            (hashes >> 15 ^ hashes) + letters[offset : offset + n_chars]
        ) * _HASH_MULTIPLIER
        buckets[offset] = np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * in_word
    return buckets, text_offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_NUM_BUCKETS, np.int64)
            for chunk in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                counts += np.bincount(
                    _hash_ngrams(chunk["text"])[0].ravel(), minlength=_NUM_BUCKETS
                )
            buckets = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's smoothed mean n-gram weight per bit, and a mask of the texts with at least one n-gram."""
    buckets, text_offsets = _hash_ngrams(texts)
    weight_sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for row in range(len(texts)):
        unique_buckets, counts = np.unique_counts(
            buckets[:, text_offsets[row] : text_offsets[row + 1]]
        )
        counts[unique_buckets == 0] = 0
        weight_sums[row], ngram_counts[row] = (
            counts.astype(np.float32) @ weights.take(unique_buckets, axis=0),
            counts.sum(),
        )
    return weight_sums / (ngram_counts + _NGRAM_PSEUDOCOUNT)[:, None], ngram_counts > 0


def _predict_language_batches(
    shared: Broadcast, least_ratio: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    label_names = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_text_batches(batches):
        margins, has_letters = _compute_margins(batch["text"], model.weights)
        is_determined = has_letters & bool(model.languages)
        distances = model.distances(margins + model.intercepts)
        nearest, second_nearest = np.sort(
            np.pad(distances, [(0, 0), (0, 1)], constant_values=np.inf)
        )[:, :2].T
        # Two codewords differ in about half their bits, so the log odds between them are twice the distance gap.
        scores = 1 / np.exp(2 * (nearest[:, None] - distances)).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": label_names.take(
                    np.where(
                        is_determined, distances.argmin(axis=1), len(model.languages)
                    )
                ),
                "score": scores * is_determined,
                "ambiguous": (second_nearest < least_ratio * nearest) | ~is_determined,
            }
        )
