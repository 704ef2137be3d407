"""Test rule-based PII detection against reference regexes, and the model on held-out sentences.

All addresses, numbers and accounts in this file are synthetic.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replenish.llm.personal_data import (
    detect_spans,
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from replenish.llm.span_candidates import (
    find_candidate_spans,
    span_features,
    find_candidate_lines,
)
from replenish.llm.span_examples import generate_synthetic_examples
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return fit_detector()


TEXT_FRAGMENTS = "a|é|😀|@|.|-|+| |(|)|\n|_|0|1|255|256|007|1.2|x.org|4111|1111 1111|4111111111111111|+1 "


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS.split("|")), min_size=6, max_size=30).map(
        "".join
    )
)
def test_rule_based_spans_match_reference(model, text):
    assert [
        span[:3] for span in detect_spans(text, model) if span[3]
    ] == reference_pii_spans(text)


def test_detects_held_out_pii_with_low_brier_score(model):
    n_correct = n_detected = n_true = 0
    features, labels = [], []
    for text, true_spans in generate_synthetic_examples(2000, seed=1):
        detected_spans = detect_spans(text, model)
        n_correct += sum(
            any(s[1] <= t.start and t.end <= s[2] for s in detected_spans)
            for t in true_spans
        )
        n_true += len(true_spans)
        n_detected += any(true_spans or not span[3] for span in detected_spans)
        for span in find_candidate_spans(text, find_candidate_lines(text)):
            features.append(span_features(text, span))
            labels.append(span in true_spans)
    assert n_correct > 0.97 * n_true and n_correct > 0.95 * n_detected
    assert np.square(model.probabilities(np.array(features)) - labels).mean() < 0.02


def test_uses_context_and_format_to_detect_pii_beyond_strict_patterns(spark, model):
    expected_redactions = {
        "😀 Mail jo@example.com or +1 (202) 555-0147.": "😀 Mail [EMAIL] or [PHONE].",
        "Write to jo [at] example [dot] com today": "Write to [EMAIL] today",
        "Ring (202) 555-0147 after six": "Ring [PHONE] after six",
        "Phone: 2025550147": "Phone: [PHONE]",
        "She was born 04.05.1987 in Bonn": "She was born [BIRTH_DATE] in Bonn",
        "Pay DE89 3704 0044 0532 0130 00 now": "Pay [IBAN] now",
        "SSN 123-45-6789": "SSN [NATIONAL_ID]",
        "from 2001:db8::42:8329 and 192.0.2.7": "from [IP] and [IP]",
        "Visa 4111 1111 1111 1112": "Visa [CARD]",
        "4111111111111111@192.0.2.7 overlaps": "[EMAIL] overlaps",
    }
    non_pii_texts = [
        "Order 2025550147",
        "Published 04.05.1987",
        "At 12:30:45, see it at example.com",
    ]
    non_pii_texts += [
        "Version 2.0, pages 101-117, 1 250 000 sold in 1999-2004",
        "ab12345678901234cd",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate([*expected_redactions, *non_pii_texts])]
    )
    redacted = dict(
        collect_sorted(find_personal_data(docs_df, model), "text", "redacted_text")
    )
    assert redacted == expected_redactions | dict(zip(non_pii_texts, non_pii_texts))


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a.", "@", "+1", "a@", "a at "])
def test_long_repetitive_input_avoids_quadratic_runtime(model, run):
    text = f"{run * (60_000 // len(run))} ; jo@example.com"
    assert detect_spans(text, model)[-1][:3] == ("email", len(text) - 14, len(text))


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark, model):
    long_text = generate_text(1, 50_000)
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (99, f"{long_text} jo@example.com")]
    )
    docs_df = with_conflicting_columns(docs_df, "spans", "found", "changed")
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(
        [*make_edge_case_rows(), (99, f"{long_text} [EMAIL]")]
    )
    pii_df = find_personal_data(docs_df, model).filter("size(spans) > 0")
    assert collect_sorted(pii_df, "doc_id", "found") == [(99, "mine")]
    assert find_personal_data(make_documents_df(spark, []), model).collect() == []


def test_fits_detector_on_custom_annotations(spark):
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    examples = generate_synthetic_examples(1500, seed=2)
    rows = [
        (text, [s for s in spans if s.kind != "birth_date"] or None)
        for text, spans in examples
    ]
    custom_model = fit_detector(
        table(spark, [*rows, (None, None)], schema), max_examples=1200
    )
    assert [
        span[0]
        for span in detect_spans("Born 04.05.1987, call (202) 555-0147", custom_model)
    ] == ["phone"]
    with pytest.raises(ValueError, match="too few"):
        fit_detector(table(spark, [], schema))
