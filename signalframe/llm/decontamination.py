"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if ``WINDOW`` consecutive words match with at most ``SUBSTITUTIONS`` mismatches,
ignoring case and punctuation. Items too short for that must match in full, and items with fewer than
``min_item_words`` words are too short to indicate contamination and never match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.text import (
    GOLDEN_RATIO_64,
    Words,
    select_id_and_text,
    matrix_to_list_array,
    mix64,
    sanitize_text,
    split_words,
    slice_text_batches,
)
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import broadcast_if_small, lookup_join
from signalframe.sources.workspace import materialize

WINDOW, SUBSTITUTIONS = 13, 3

# A seed hashes the words at a mask's "1" positions. For any placement of substitutions in a window, at least one mask
# fits with no substitution at a "1" position, so every overlap is guaranteed to share a seed.
SEED_MASKS = ("11111", "110111", "111011", "10100111")

# Bit offsets into the seed from which the Bloom filter probe positions are taken.
_BLOOM_PROBE_SHIFTS = (0, 11, 22, 33)
_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 1 << 29

_SEEDS_SCHEMA = "seed BIGINT, position BIGINT, n_words BIGINT, context ARRAY<INT>"


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_item_words: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the word span of every overlap with a benchmark item (``item_id``, ``text``).

    The span is the zero-based range [``start_word``, ``end_word``) in the document. An inserted or deleted word splits
    a passage into two overlaps. Duplicate rows in either table have no effect. Items with a null id are reported as
    null, and documents with a null id are dropped. Null or empty texts never match, and long texts are searched in
    full. Other columns are ignored, and the result is empty if either table is empty.

    The corpus is scanned once and its texts are never shuffled. A Bloom filter of the benchmark seeds, at most 64 MB,
    prefilters document seeds before the join, and each remaining seed includes its context words for verification.
    Skewed seeds, from passages shared by many documents, are spread over several tasks.
    """
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text(benchmark))
    seeds = items.mapInArrow(
        partial(_extract_seed_batches, "item_id", None),
        f"item_id BIGINT, {_SEEDS_SCHEMA}",
    )
    eligible_seeds = seeds.filter(f"n_words >= {min_item_words}").selectExpr(
        "*",
        "context AS item_context",
        f"least(n_words, {WINDOW - SUBSTITUTIONS}) AS needed",
    )
    position_aggs = {"item_position": "min(position)"}
    item_seeds = materialize(
        aggregate(
            eligible_seeds, ["seed", "item_id", "item_context", "needed"], position_aggs
        )
    )

    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    hits = texts.mapInArrow(
        partial(_extract_seed_batches, "doc_id", _build_bloom_filter(item_seeds)),
        f"doc_id BIGINT, {_SEEDS_SCHEMA}",
    )
    spans = _verify_hits(lookup_join(materialize(hits), item_seeds, ["seed"], "doc_id"))
    span_aggs = {"start_word": "min(start_word)", "end_word": "max(end_word)"}
    return aggregate(spans, ["doc_id", "item_id", "shift"], span_aggs).drop("shift")


def detect_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the longest overlap's ``item_id`` and word count for each row.

    Rows with a null ``doc_id`` are dropped. Ties for the longest overlap are broken by the lowest ``item_id``.
    """
    summary_aggs = {
        "n_items": "count(DISTINCT struct(item_id))",
        "item_id": "min_by(item_id, struct(start_word - end_word, item_id))",
        "overlap_words": "max(end_word - start_word)",
    }
    overlap_stats = aggregate(
        find_benchmark_overlaps(documents, benchmark), ["doc_id"], summary_aggs
    )
    doc_stats = (
        documents.select("doc_id")
        .filter("doc_id IS NOT NULL")
        .join(overlap_stats, "doc_id", "left")
    )
    return doc_stats.fillna(0, ["n_items", "overlap_words"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *summary_aggs
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap a benchmark item or have a null ``doc_id``."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    )
    clean_docs = documents.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    )
    return clean_docs.to(documents.schema)


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MOST_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    set_bits = seeds.selectExpr(f"explode(array({probes})) AS bit").selectExpr(
        "bit", "bit DIV 64 AS word"
    )
    nonzero_words = aggregate(
        set_bits, ["word"], {"bits": "bit_or(shiftleft(1L, int(bit % 64)))"}
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Keep hits that lie in a window with enough matching words, and return each span from first to last match.

    Bit ``i`` of a mask corresponds to word ``i`` of the context, which is centered on the seed's first word. The
    context is zero-padded beyond the text boundaries.
    """
    positions = range(2 * WINDOW - 1)
    equal_mask = " + ".join(
        f"IF(context[{i}] = item_context[{i}] AND context[{i}] != 0, {1 << i}, 0)"
        for i in positions
    )
    windows = [f"equal & {(1 << WINDOW) - 1 << start}" for start in range(WINDOW)]
    matched_mask = " | ".join(
        f"IF(bit_count({window}) >= needed, {window}, 0)" for window in windows
    )
    # explode() prevents the optimizer from inlining the long comparison expression at every reference.
    compared = with_columns(
        hits.selectExpr("*", f"explode(array({equal_mask})) AS equal"),
        {"matched": matched_mask},
    )
    return compared.filter("matched > 0").selectExpr(
        "doc_id",
        "item_id",
        "position - item_position AS shift",
        f"position - {WINDOW - 1} + bit_count((matched & -matched) - 1) AS start_word",
        f"position - {WINDOW - 1} + length(bin(matched)) AS end_word",
    )


def _extract_seed_batches(
    key: str, bloom: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each text, prefiltered by the Bloom filter ``bloom`` if provided."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        seeds_per_mask = [
            _compute_seeds(words, mask, bloom.value if bloom else None)
            for mask in SEED_MASKS
        ]
        seeds, seed_starts = (
            np.concatenate(arrays) for arrays in zip(*seeds_per_mask, strict=True)
        )
        if not len(seeds):
            continue
        row_indices = words.owners[seed_starts]
        text_starts = words.bounds[row_indices]
        text_ends = words.bounds[row_indices + 1]
        context_indices = seed_starts[:, None] + np.arange(1 - WINDOW, WINDOW)
        in_bounds = (context_indices >= text_starts[:, None]) & (
            context_indices < text_ends[:, None]
        )
        yield pa.record_batch(
            {
                key: batch[key].take(row_indices),
                "seed": seeds.view(np.int64),
                "position": seed_starts - text_starts,
                "n_words": text_ends - text_starts,
                "context": matrix_to_list_array(
                    (
                        words.hashes.take(context_indices, mode="clip").astype(np.int32)
                        | 1
                    )
                    * in_bounds
                ),
            }
        )


def _compute_seeds(
    words: Words, mask: str, bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.full(max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= GOLDEN_RATIO_64
            seeds += words.hashes[offset : offset + len(seeds)]
    seed_starts = np.flatnonzero(
        words.owners[: len(seeds)] == words.owners[len(mask) - 1 :]
    )
    seeds = mix64(seeds[seed_starts])
    for shift in _BLOOM_PROBE_SHIFTS if bloom is not None else ():
        bit_indices = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        present = np.flatnonzero(
            bloom.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        )
        seeds = seeds[present]
        seed_starts = seed_starts[present]
    return seeds, seed_starts
