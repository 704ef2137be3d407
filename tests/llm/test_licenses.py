"""Test the containment join against brute force, and license labeling on realistic notices."""

import random
import re
from fractions import Fraction

import pytest

from replenish.llm.license_notices import NOTICES, LICENSE_PHRASES, NoticeTemplate
from replenish.llm.licenses import containment_join, scan_licenses
from tests.helpers import assert_rows_equal, sort_rows, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_license_matches(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("(?:[a-z0-9]|[^\0-\x7f])+", lowered)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    letters = "abcdefghijklmnop"

    def sample_words(max_size):
        return set(rng.choices(letters, range(1, 17), k=rng.randint(1, max_size)))

    templates = [frozenset(sample_words(14) - {"p"} or "a") for _ in range(15)]
    blocks = [(n, sorted(sample_words(30))) for n in range(200)] + [(200, [])]
    expected = [
        (n, template_id, len(template & set(words)) / len(template))
        for n, words in blocks
        for template_id, template in enumerate(templates)
        if len(template & set(words)) >= Fraction(threshold) * len(template)
    ]
    blocks_df = table(spark, blocks, "n INT, words ARRAY<STRING>")
    assert_rows_equal(
        containment_join(blocks_df, templates, float(threshold)).drop("words"), expected
    )


def test_phrase_positions_match_reference_on_edge_case_rows(spark):
    texts = [
        "MIT-LICENSE, the Apache\nLicense; mit_license (GNU general  public license)",
        "émit license, mit licenseé, mit license, MİT license, license mit, general public",
        f"{generate_text(0, 40_000)} MIT License",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "words", "row", "labels", "blocks"
    )
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    expected = [(doc_id, *reference_license_matches(text)) for doc_id, text in rows]
    scanned_rows = scan_licenses(docs_df).collect()
    assert sort_rows(
        [row[name] for name in columns] for row in scanned_rows
    ) == sort_rows(expected)
    assert all(row.labels == row.base_labels and row.score == 0 for row in scanned_rows)


def test_labels_every_notice_regardless_of_block_boundaries(spark):
    cases = [(notice, offset) for notice in NOTICES for offset in range(36, 70)]
    texts = [
        "\n# ".join(
            [generate_text(1, offset), *notice.text.split(), generate_text(2, 70)]
        )
        for notice, offset in cases
    ]
    for row in scan_licenses(make_documents_df(spark, [*enumerate(texts)])).collect():
        assert row.labels == sorted({cases[row.doc_id][0].label, *row.base_labels})
        assert row.score == 1


def test_reworded_notice_must_meet_threshold_and_contain_required_word(spark):
    notice = NoticeTemplate(
        "own", "one two three four five six seven eight nine ten", needs="ten"
    )
    texts = [
        notice.text.replace(phrase, "other") for phrase in ("five", "four five", "ten")
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [*enumerate(texts)]), [notice], {}
    )
    expected = [(0, ["own"], 0.9), (1, [], 0), (2, [], 0)]
    assert collect_sorted(scanned_df, "doc_id", "labels", "score") == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
