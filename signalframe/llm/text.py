"""Represent texts as flat NumPy arrays of characters and words for vectorized processing of document batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.session import set_defaults

# Small enough that arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Per-row overhead added to each text's size, which caps the row count in a slice of very short texts.
_ROW_BYTES = 1024

# Code point ranges for Kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (slice(0x3040, 0x3100), slice(0x3400, 0xA000))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words in a batch of texts, as flat arrays. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


def sanitize_text(documents: DataFrame) -> Column:
    """Prepare the ``text`` column for Python workers by filling nulls with empty strings and replacing invalid UTF-8.

    Also lowers the session's Arrow batch size limit unless it is already set. Each task holds several off-heap copies
    of a batch, and long texts fill batches up to Spark's default limit.
    """
    set_defaults(
        documents.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text(documents))


def compute_slice_ranges(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> list[slice]:
    """Return row slices of ``texts`` of about ``target_bytes`` each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
        if stop > start
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in compute_slice_ranges(batch["text"], target_bytes):
            yield batch[row_slice]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the concatenated code points and the padded texts' offsets."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    return code_points, offsets([len(text) + 2 for text in texts])


def build_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Return all characters up to the highest code point (at least all of ASCII), for building lookup tables."""
    return np.arange(max(code_points.max(), 127) + 1, dtype="<u4").view("<U1")


def split_words(texts: pa.Array) -> Words:
    """Split texts into case-insensitive alphanumeric words. Each Kana or Han character is a separate word.

    ``starts`` and ``ends`` are code point offsets within the source text, whose index is given by ``owners``.
    """
    code_points, text_bounds = to_code_points(pc.utf8_lower(texts).to_pylist())
    class_lookup = np.strings.isalnum(build_alphabet(code_points)).astype(np.uint8)
    for script_range in _UNSPACED_SCRIPT_RANGES:
        class_lookup[script_range] *= 2
    char_classes = class_lookup.take(code_points)
    is_boundary = (char_classes[:-1] & char_classes[1:]) != 1
    starts = np.flatnonzero(is_boundary & (char_classes[1:] > 0)) + 1
    ends = np.flatnonzero(is_boundary & (char_classes[:-1] > 0)) + 1
    bounds = np.searchsorted(starts, text_bounds)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    text_starts = text_bounds[text_indices] + 1
    return Words(
        _hash_runs(code_points, starts, ends),
        starts - text_starts,
        ends - text_starts,
        text_indices,
        bounds,
    )


def _hash_runs(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range as a difference of prefix sums, rescaled to be position-independent."""
    powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
    prefix_sums = np.cumsum(powers * code_points)
    mod_inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1])
        * powers[len(code_points) - 1 - starts]
        * mod_inverse
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group ``i`` into ``counts[i]`` items, returning each item's group index and zero-based position in it."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - offsets(counts)[group_indices]


def runs_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``values`` between consecutive ``bounds``."""
    byte_offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return runs_to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
        matrix.ravel(),
    )
