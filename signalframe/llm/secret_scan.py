"""Detect and redact secrets, using regex rules for well-known formats and a classifier for all other candidates."""

import re
from bisect import bisect
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalframe.llm.learning import bounded_sample
from signalframe.llm.secret_examples import generate_synthetic_findings
from signalframe.llm.secret_network import AFTER, BEFORE, Finding, SecretModel, train
from signalframe.llm.text import (
    select_id_and_text,
    sanitize_text,
    compute_slice_ranges,
    slice_text_batches,
)
from signalframe.sources.workspace import materialize

MODEL_KIND = "model"


class Rule(NamedTuple):
    """A regex rule. ``pattern`` must capture at least ``min_length`` characters; ``hint`` is a regex to prefilter texts."""

    kind: str
    pattern: str
    min_length: int
    hint: str


RULES = (
    Rule(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        "(?i)passw|secret|token|api_?key",
    ),
    Rule("access", "(AKIA[A-Z0-9]+)", 18, "AKIA"),
    Rule("hex", "([0-9a-f]{16,})", 16, "[0-9a-f]{16}"),
)

# Candidates are passwords in URLs, assigned values and long token-like strings.
_CANDIDATE_PATTERNS = (
    re.compile(r"""://[^\s:/@]+:([^\s/@]+)@"""),
    re.compile(r"""[:=] *+["']?([^\s"'<>,;]{6,})"""),
    re.compile(r"([A-Za-z0-9+/_.-]{16,}={0,2})"),
)
# Filter out plain words by requiring a digit or two lowercase-to-uppercase transitions.
_NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z].*?[a-z][A-Z]")
_DOMAIN_PATTERN = re.compile(r"(?i)(?:[a-z0-9-]+\.)+[a-z]{2,6}\.?")


class Span(NamedTuple):
    """A match in code point offsets, with ``end`` exclusive. ``value_start`` skips an assignment's name and operator."""

    kind: str
    start: int
    end: int
    value_start: int
    probability: float | None = None


_SPAN_TYPE = pa.struct(
    zip(
        Span._fields,
        [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()],
        strict=True,
    )
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})
_FINDINGS_SCHEMA = pa.schema(
    {name: pa.string() for name in Finding._fields} | {"is_secret": pa.bool_()}
)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, without a shuffle. Spans are sorted by start, then in ``RULES`` order.

    Each rule produces leftmost, non-overlapping matches, but matches from different rules may overlap. Rule matches
    are always kept. The model adds a ``MODEL_KIND`` span, with its probability, for each candidate that meets the
    threshold and is not already covered by rule spans. Null or empty text has no spans, and long text is never
    truncated. Duplicate rows are reported separately, other columns are not read, and empty input produces empty output.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_scan_batches, model), from_arrow_schema(_RESULT_SCHEMA)
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret value in the ``text`` column with ``mask``. All rows are kept, and null text stays null."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for row_slice in compute_slice_ranges(texts)
            for text, spans in zip(
                texts[row_slice], _find_all_spans(texts[row_slice], model), strict=True
            )
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(redact_texts(sanitize_text(documents)), "text")
    )


def auto_label_findings(documents: DataFrame) -> DataFrame:
    """Label the unambiguous candidates in the corpus, returning ``before``, ``value``, ``after`` and ``is_secret``.

    Access keys and values assigned to credential names are labelled as secrets, and email address parts as non-secrets.
    """
    return select_id_and_text(documents).mapInArrow(
        _auto_label_batches, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def fit_secret_model(
    findings: DataFrame, min_recall: float = 0.98, max_findings: int = 2000
) -> SecretModel:
    """Train on the synthetic examples plus up to ``max_findings`` labelled findings, e.g. from ``auto_label_findings``.

    Findings are deduplicated and sampled by hash. Rows with a null value or label are dropped, and null context is
    treated as empty. The model achieves at least ``min_recall`` on the calibration holdout set.
    """
    cleaned = (
        findings.select(*_FINDINGS_SCHEMA.names)
        .dropna(subset=["value", "is_secret"])
        .fillna("")
        .distinct()
    )
    sample = bounded_sample(
        materialize(cleaned), _FINDINGS_SCHEMA.names, max_findings
    ).collect()
    return train(
        generate_synthetic_findings()
        + [(Finding(*fields), bool(label)) for *fields, label in sample],
        min_recall,
    )


def _find_rule_spans(texts: pa.Array, strings: list[str]) -> list[list[Span]]:
    spans = [[] for _ in strings]
    for kind, pattern, min_length, hint in RULES:
        for row in np.flatnonzero(pc.match_substring_regex(texts, hint)):
            matches = (
                match
                for match in re.finditer(pattern, strings[row])
                if len(match[1]) >= min_length
            )
            spans[row] += (
                Span(kind, *match.span(), match.start(1)) for match in matches
            )
    return spans


def _find_candidates(text: str) -> list[tuple[int, int]]:
    matches = (
        match
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
        if _NON_WORD_PATTERN.search(match[1])
    )
    return sorted(
        {
            (match.start(1), match.start(1) + len(match[1].rstrip(".")))
            for match in matches
        }
    )


def _extract_finding(text: str, start: int, end: int) -> Finding:
    return Finding(
        text[max(start - BEFORE, 0) : start], text[start:end], text[end : end + AFTER]
    )


def _find_all_spans(texts: pa.Array, model: SecretModel) -> list[list[Span]]:
    strings = texts.to_pylist()
    spans = _find_rule_spans(texts, strings)
    rule_ranges = [
        _merge_ranges((span.start, span.end) for span in row_spans)
        for row_spans in spans
    ]
    candidates = [
        (row, start, end)
        for row, text in enumerate(strings)
        for start, end in _find_candidates(text)
    ]
    probabilities = model.probabilities(
        [_extract_finding(strings[row], start, end) for row, start, end in candidates]
    )
    for (row, start, end), probability in zip(
        candidates, probabilities.tolist(), strict=True
    ):
        if probability >= model.threshold and not _is_covered(
            rule_ranges[row], start, end
        ):
            spans[row].append(Span(MODEL_KIND, start, end, start, probability))
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges into a sorted list of disjoint ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _is_covered(merged_ranges: list[list[int]], start: int, end: int) -> bool:
    index = bisect(merged_ranges, start, key=lambda interval: interval[0])
    return index > 0 and end <= merged_ranges[index - 1][1]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    bounds = [
        0,
        *chain.from_iterable(
            _merge_ranges((span.value_start, span.end) for span in spans)
        ),
        len(text),
    ]
    return mask.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _scan_batches(
    model: SecretModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            [batch["doc_id"], _find_all_spans(batch["text"], model)],
            schema=_RESULT_SCHEMA,
        )


def _auto_label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        strings, rows = batch["text"].to_pylist(), []
        for text, spans in zip(
            strings, _find_rule_spans(batch["text"], strings), strict=True
        ):
            secret_ranges = _merge_ranges(
                (span.value_start, span.end) for span in spans if span.kind != "hex"
            )
            for start, end in (
                _find_candidates(text) if secret_ranges or "@" in text else ()
            ):
                finding = _extract_finding(text, start, end)
                if (
                    is_secret := _is_covered(secret_ranges, start, end)
                ) or _is_in_email_address(finding):
                    rows.append(finding._asdict() | {"is_secret": is_secret})
        yield pa.RecordBatch.from_pylist(rows, _FINDINGS_SCHEMA)


def _is_in_email_address(finding: Finding) -> bool:
    is_local_part = finding.before[-1:].isspace() and finding.after.startswith("@")
    return is_local_part or (
        finding.before.endswith("@")
        and _DOMAIN_PATTERN.fullmatch(finding.value) is not None
    )
