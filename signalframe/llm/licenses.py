"""Detect license notices and license texts in documents using template alignment."""

import math
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from signalframe.llm.license_templates import TEMPLATES, LicenseTemplate
from signalframe.llm.patience import align
from signalframe.llm.text import (
    Words,
    select_id_and_text,
    split_words,
    slice_text_batches,
)

# Maximum length of a match, including inserted words, as a multiple of the template length.
_MAX_SPAN_RATIO = 1.5


class LicenseMatch(NamedTuple):
    license: str
    start: int
    end: int
    matched_words: int
    coverage: float


_MATCH_TYPE = pa.struct(
    zip(
        LicenseMatch._fields,
        [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()],
        strict=True,
    )
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and license ``matches``, ordered by position, without a shuffle.

    Each match contains the ``license``, the ``start`` and exclusive ``end`` offsets in code points, the number of
    ``matched_words``, and the ``coverage`` (fraction of template words matched). Case and punctuation are ignored.
    Overlaps are resolved by most matched words, then highest coverage, then alphabetically by license. Every occurrence
    of a repeated notice is reported. Null and empty texts have no matches, and long texts are never truncated.
    Duplicate rows are preserved, other columns are not read, and empty input produces empty output.
    """
    finders = [_TemplateMatcher(template, min_coverage) for template in templates]
    return select_id_and_text(documents).mapInArrow(
        partial(_scan_batches, finders), from_arrow_schema(_RESULT_SCHEMA)
    )


class _TemplateMatcher:
    """Matcher for a single template that aligns only the text windows able to reach the minimum coverage.

    A match can omit only a limited number of template words, so it must contain all but that many of the longest ones
    close together. These anchor words (``clues``) are rare in unrelated text, which makes them a selective pre-filter.
    """

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        words = split_words(pa.array([template.text]))
        self._license = template.license
        self._words = words.hashes.tolist()
        self._key_words = set(
            split_words(pa.array([template.key_words])).hashes.tolist()
        )
        self._needed = max(1, math.ceil(round(min_coverage * len(self._words), 9)))
        self._span = math.ceil(_MAX_SPAN_RATIO * len(self._words))
        self._needed_clues = math.ceil(self._needed / 2)
        n_anchors = len(self._words) - self._needed + self._needed_clues
        self.clues = np.unique(
            words.hashes[
                np.argsort(words.starts - words.ends, kind="stable")[:n_anchors]
            ]
        )

    def find(
        self, words: Words, anchor_positions: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield (row index, match) pairs, given the positions of this template's anchor words in ``words``."""
        last_anchors = anchor_positions[self._needed_clues - 1 :]
        first_anchors = anchor_positions[: len(last_anchors)]
        last_match_end = 0
        for anchor_pos in first_anchors[
            (last_anchors - first_anchors < self._span)
            & (words.owners[first_anchors] == words.owners[last_anchors])
        ].tolist():
            if anchor_pos < last_match_end:
                continue
            row = words.owners[anchor_pos]
            template_offset = self._words.index(words.hashes[anchor_pos])
            max_insertions = self._span - len(self._words)
            start = max(
                anchor_pos - template_offset - max_insertions,
                words.bounds[row],
                last_match_end,
            )
            window = words.hashes[
                start : min(
                    anchor_pos - template_offset + self._span, words.bounds[row + 1]
                )
            ].tolist()
            if not self._key_words.issubset(window):
                continue
            aligned = [pos for pos, _ in align(window, self._words)]
            if len(aligned) >= self._needed and self._key_words <= {
                window[pos] for pos in aligned
            }:
                last_match_end = start + aligned[-1] + 1
                char_span = int(words.starts[start + aligned[0]]), int(
                    words.ends[last_match_end - 1]
                )
                yield row, LicenseMatch(
                    self._license,
                    *char_span,
                    len(aligned),
                    len(aligned) / len(self._words)
                )


def _scan_batches(
    finders: list[_TemplateMatcher], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors = np.array(
        sorted({anchor for finder in finders for anchor in finder.clues}), np.uint64
    )
    anchor_masks = [np.isin(anchors, finder.clues) for finder in finders]
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        anchor_ids = (
            pc.index_in(words.hashes, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        anchor_positions = np.flatnonzero(anchor_ids >= 0)
        anchor_ids = anchor_ids[anchor_positions]
        matches_by_row = [[] for _ in range(len(batch))]
        for finder, anchor_mask in zip(finders, anchor_masks, strict=True):
            for row, match in finder.find(
                words, anchor_positions[anchor_mask[anchor_ids]]
            ):
                matches_by_row[row].append(match)
        yield pa.record_batch(
            [
                batch["doc_id"],
                [_drop_overlapping_matches(matches) for matches in matches_by_row],
            ],
            schema=_RESULT_SCHEMA,
        )


def _drop_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    non_overlapping: list[LicenseMatch] = []
    for match in sorted(
        matches,
        key=lambda match: (-match.matched_words, -match.coverage, match.license),
    ):
        index = bisect(non_overlapping, match.start, key=lambda other: other.end)
        if index == len(non_overlapping) or match.end <= non_overlapping[index].start:
            non_overlapping.insert(index, match)
    return non_overlapping
