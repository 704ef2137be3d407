"""Test text metrics against a reference, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replenish.llm.quality_rules import (
    QualityRule,
    count_text,
    fit_label_model,
    filter_by_quality,
    quality_report,
)
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASIC_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text()
    | st.lists(st.sampled_from(["a ", "a ", "a ", "b\n", "é# ", "\r\n"]), min_size=12)
)
def test_counts_match_reference(parts):
    assert count_text("".join(parts))[:5] == plain_counts("".join(parts))


def test_reports_metrics_and_flags_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    report_df = quality_report(
        with_conflicting_columns(make_documents_df(spark, rows), "counts", "kept")
    )
    expected_counts = [(doc_id, *plain_counts(text or "")) for doc_id, text in rows]
    expected = [(*row, row[1] < 20, row[1] >= 20) for row in expected_counts]
    assert collect_sorted(
        report_df, "doc_id", *BASIC_METRIC_COLUMNS, "base_failed", "kept"
    ) == sort_rows(expected)


def test_enforces_hard_limits_at_exact_boundaries(spark):
    def make_repeated_text(n_filler_words):
        return f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"

    rows = [
        *enumerate(
            [
                generate_text(0, 19),
                generate_text(0, 20),
                make_repeated_text(69),
                make_repeated_text(70),
            ]
        )
    ]
    report_df = quality_report(make_documents_df(spark, rows))
    assert collect_sorted(report_df.filter("base_failed"), "doc_id") == [(0,), (2,)]


def test_label_model_recovers_known_accuracies_without_labels(spark):
    accuracy_on_good = [0.99, 0.9, 0.95, 0.6, 0.8]
    accuracy_on_bad = [0.6, 0.9, 0.4, 0.45, 0.8]
    rng, rule_names = random.Random(0), "abcde"

    def simulate_metrics(is_good):
        correct_flags = [
            rng.random() < accuracy
            for accuracy in (accuracy_on_good if is_good else accuracy_on_bad)
        ]
        return [
            None if rng.random() < 0.2 else float(is_correct != is_good)
            for is_correct in correct_flags
        ]

    rows = [simulate_metrics(rng.random() < 0.7) for _ in range(30_000)]
    metrics_df = table(spark, rows, ", ".join(f"{name} DOUBLE" for name in rule_names))
    rules = [
        QualityRule(name, lambda counts, name=name: counts[name], 0.5, 0.5)
        for name in rule_names
    ]
    model = fit_label_model(metrics_df, F.struct(*rule_names), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(model.accuracy_on_good, accuracy_on_good, atol=0.03)
    assert np.allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.03)


def test_filter_tolerates_one_failed_rule_but_not_several(spark):
    good_texts = [generate_text(n) for n in range(100)]
    good_texts += [generate_text(n).rstrip(".") for n in range(100, 130)]
    good_texts += [
        generate_text(130).translate(
            str.maketrans("abcdefghijklmnopr", "абцдефгхийклмнопр")
        )
    ]
    junk_texts = [generate_text(n).replace(" ", "$$$ ") for n in range(15)]
    junk_texts += [generate_text(n).upper().replace(" ", "!! ") for n in range(15)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(good_texts + junk_texts)]),
        "counts",
        "n_words",
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "counts") == [
        (n, "mine") for n in range(len(good_texts))
    ]


def test_preserves_clean_corpus_and_handles_empty_input(spark):
    clean_df = make_documents_df(
        spark, [(n, generate_text(n, 20 + n)) for n in range(300)]
    )
    assert filter_by_quality(clean_df).count() == 300
    assert quality_report(make_documents_df(spark, [])).collect() == []
