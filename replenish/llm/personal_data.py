"""Detect and redact personal data (PII) with gradient boosting over candidate spans.

High-recall generators produce overlapping candidate spans. Boosted trees score each on its format
and context, and a calibrated threshold per kind selects the spans to redact. Strict matches for
email addresses, IP addresses, card numbers and international phone numbers are marked ``certain``
and always redacted. The model also detects obfuscated addresses, national phone numbers, IPv6,
mistyped card numbers, bank accounts, national ids and birth dates.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import apply_batch_udf
from replenish.llm.columns import unique_column_name, sanitized_text
from replenish.llm.span_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    find_candidate_spans,
    span_features,
    find_candidate_lines,
)
from replenish.llm.span_examples import generate_synthetic_examples
from replenish.llm.span_model import SpanModel, fit_span_model

_SPAN_TYPE = (
    "struct<kind: string, start: int, end: int, certain: boolean, probability: double>"
)
_DETECTION_FIELDS = f"spans array<{_SPAN_TYPE}>, changed string"
_SCORING_BATCH_SIZE = 4096


def fit_detector(
    labeled_df: DataFrame | None = None, max_examples: int = 8000
) -> SpanModel:
    """Train on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Rows are sampled by hash and collected to the driver. Null ``spans`` are treated as empty. If
    ``labeled_df`` is None, the model trains on ``max_examples`` synthetic sentences.
    """
    if labeled_df is None:
        return fit_span_model(generate_synthetic_examples(max_examples))
    examples_df = labeled_df.select(
        sanitized_text().alias("text"), F.array_compact("spans").alias("spans")
    )
    sample = (
        examples_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    return fit_span_model(
        (row.text, [Span(s.kind, s.start, s.end) for s in row.spans or []])
        for row in sample
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` (ordered by start, then kind) and ``redacted_text`` columns.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``certain`` flag and a
    ``probability``. Strict matches may overlap, in which case they share one placeholder. Overlaps
    between candidates are resolved by highest probability, then longest span, then earliest start.

    Every row is scanned in full without a shuffle, regardless of its id or duplicates. Null or
    empty text has no spans and is unchanged. Existing columns with these names are overwritten.
    """
    temp_col = unique_column_name(docs, "found")
    detection = F.col(temp_col)
    output_cols = {
        "spans": detection["spans"],
        "redacted_text": F.coalesce(detection["changed"], "text"),
    }
    return (
        docs.withColumn(temp_col, _build_detection_column(docs, model))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span ``find_personal_data`` detects with a placeholder such as ``[EMAIL]``."""
    return docs.withColumn(
        "text", F.coalesce(_build_detection_column(docs, model)["changed"], "text")
    )


def detect_spans(
    text: str, model: SpanModel
) -> list[tuple[str, int, int, bool, float]]:
    """Return the strict matches in ``text``, plus selected candidates they do not fully cover."""
    lines = find_candidate_lines(text)
    detections = [(*span, True, 1.0) for span in find_strict_spans(text, lines)]
    strict_mask = np.zeros(len(text), bool)
    selected_mask = np.zeros(len(text), bool)
    for _, start, end, _, _ in detections:
        strict_mask[start:end] = True
    candidates = _select_likely_spans(text, find_candidate_spans(text, lines), model)
    for span, probability in sorted(
        candidates, key=lambda c: (-c[1], c[0].start - c[0].end, c[0].start)
    ):
        span_slice = slice(span.start, span.end)
        if not selected_mask[span_slice].any() and not strict_mask[span_slice].all():
            selected_mask[span_slice] = True
            detections.append((*span, False, probability))
    return sorted(
        detections, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _select_likely_spans(
    text: str, candidates: Iterator[Span], model: SpanModel
) -> Iterator[tuple[Span, float]]:
    thresholds = dict(zip(PII_KINDS, model.thresholds))
    while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
        probabilities = model.probabilities(
            np.array([span_features(text, span) for span in spans])
        )
        yield from (
            (s, p)
            for s, p in zip(spans, probabilities.tolist())
            if p >= thresholds[s.kind]
        )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _build_detection_column(docs: DataFrame, model: SpanModel) -> Column:
    """Build a struct of spans and redacted text. Unchanged text is null to avoid serialising it."""

    def detect_batch(texts: pa.Array) -> list[list]:
        spans = [[]] * len(texts)
        redacted_texts = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[i].as_py()
            if detections := detect_spans(text, model):
                spans[i], redacted_texts[i] = detections, _redact_spans(
                    text, detections
                )
        return [spans, redacted_texts]

    return apply_batch_udf(
        docs.sparkSession, sanitized_text(), lambda: detect_batch, _DETECTION_FIELDS
    )
