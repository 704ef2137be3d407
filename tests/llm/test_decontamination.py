"""Planted benchmark items are found, as a search of all windows finds them, and nothing else."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from replenish.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
)
from replenish.llm.hamming_index import HammingIndex
from replenish.llm.shingles import WordHasher
from tests.helpers import assert_rows_equal, sort_rows, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 12 + 5 * n)) for n in range(14)]


def shingles(text):
    words = re.findall(r"\w+", text.casefold())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_max_overlap(text, item_text):
    doc_freq = Counter(
        shingle
        for _, other_text in BENCHMARK_ITEMS
        for shingle in set(shingles(other_text))
    )

    def sum_idf_weights(counts):
        return sum(
            n * math.ceil(16 * math.log1p(len(BENCHMARK_ITEMS) / doc_freq[s]))
            for s, n in counts.items()
        )

    item_counts = Counter(shingles(item_text))
    text_shingles = shingles(text)
    windows = (
        Counter(text_shingles[i : i + item_counts.total()])
        for i in range(len(text_shingles))
    )
    return max(
        sum_idf_weights(item_counts & window) for window in windows
    ) / sum_idf_weights(item_counts)


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 4), (3, 4), (9, 5), (17, 6)])
def test_hamming_index_search_matches_brute_force(radius, n_blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 21)) for n in range(900)
    ]
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius, n_blocks)
    pairs = [(i, j) for i in range(900) for j in range(60)]
    expected = [
        (i, j) for i, j in pairs if (queries[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert list(zip(*index.search(np.array(queries, np.uint64)))) == expected


def test_word_hash_ignores_position_case_and_unicode_form():
    hashes, offsets = WordHasher()(
        ["Straße, café 日本", "", "...", "x  STRASSE\ncafé!日 本 ab ba"]
    )
    assert list(offsets) == [0, 4, 4, 4, 11]
    assert list(hashes[:4]) == list(hashes[5:9]) and len(set(hashes)) == 7


def test_edited_item_detection_matches_brute_force(spark):
    rng, rows, ground_truth = random.Random(1), [], {}
    for doc_id in range(280):
        item_id, item_text = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        words = item_text.split()
        for pos in rng.sample(range(len(words) - 1), doc_id % 3):
            words[pos : pos + 1] = rng.choice([[], ["edit"], [words[pos], "edit"]])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 40)} {' '.join(words)} {generate_text(-doc_id, 9)}",
            )
        )
        ground_truth[doc_id] = item_id, brute_force_max_overlap(rows[-1][1], item_text)
    report_df = contamination_report(
        make_documents_df(spark, rows), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    actual = {
        r.doc_id: (r.best_item, r.similarity)
        for r in report_df.filter("contaminated").collect()
    }
    expected_ids = {
        doc_id for doc_id, (_, similarity) in ground_truth.items() if similarity >= 0.8
    }
    assert 150 < len(expected_ids) < 250 and len(actual) >= 0.99 * len(expected_ids)
    assert actual == {
        doc_id: ground_truth[doc_id] for doc_id in expected_ids if doc_id in actual
    }


@pytest.mark.parametrize("index_bytes", [MatchConfig.index_bytes, 30_000])
def test_detects_complete_items_regardless_of_formatting_or_scan_count(
    spark, index_bytes
):
    edge_case_items = [
        (20, "Only three words"),
        (21, "Yes"),
        (22, None),
        (23, ""),
        (None, generate_text("no id")),
    ]
    items = [
        *BENCHMARK_ITEMS,
        *edge_case_items,
        BENCHMARK_ITEMS[2],
        (99, BENCHMARK_ITEMS[2][1].upper()),
    ]
    texts = [
        BENCHMARK_ITEMS[0][1],
        f"{generate_text(1)}\n{BENCHMARK_ITEMS[2][1].upper().replace(' ', ' -- ')}!!",
        f"{generate_text(2, 32_760)} {BENCHMARK_ITEMS[5][1]} {generate_text(3, 40_000)} {BENCHMARK_ITEMS[3][1]}",
        "It has only three words, yes.",
        generate_text("no id"),
        " ".join(BENCHMARK_ITEMS[9][1].split()[:28]),
        " ".join(BENCHMARK_ITEMS[9][1].split()[28:]),
        " ".join(reversed(BENCHMARK_ITEMS[9][1].split())),
    ]
    docs_df = table(spark, [*enumerate(texts)], "doc_id BIGINT, text STRING").coalesce(
        1
    )
    config = MatchConfig(index_bytes=index_bytes)
    expected_matches = [(0, 1, 0), (1, 1, 2), (2, 2, 3), (3, 1, 20), (4, 1, None)]
    expected = [
        (doc_id, True, n_items, best_item, 1.0)
        for doc_id, n_items, best_item in expected_matches
    ]
    expected += [(doc_id, False, 0, None, None) for doc_id in (5, 6, 7)]
    assert_rows_equal(
        contamination_report(docs_df, table(spark, items, BENCHMARK_SCHEMA), config),
        expected,
    )


def test_instruction_shared_by_all_items_is_not_flagged(spark):
    instruction = generate_text("instruction", 70)
    items = [(n, f"{instruction} {generate_text(n, 10)}") for n in range(40)]
    docs_df = make_documents_df(
        spark, [(1, f"{instruction} {generate_text('other', 10)}"), (2, items[7][1])]
    )
    report_df = contamination_report(docs_df, table(spark, items, BENCHMARK_SCHEMA))
    assert collect_sorted(report_df, "doc_id", "n_items", "best_item") == [
        (1, 0, None),
        (2, 1, 7),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_drops_contaminated_rows_and_preserves_clean_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("replenish.scaling.BROADCAST_BYTES", broadcast_bytes)
    contaminated_rows = [
        (doc_id, BENCHMARK_ITEMS[4][1]) for doc_id in (51, None, 70, 70)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows]),
        "key",
        "matches",
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA), "width"
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    report_df = contamination_report(
        make_documents_df(spark, make_edge_case_rows(100)),
        table(spark, [], BENCHMARK_SCHEMA),
    )
    expected = sort_rows((doc_id, False) for doc_id, _ in set(make_edge_case_rows(100)))
    assert collect_sorted(report_df, "doc_id", "contaminated") == expected
    assert contamination_report(
        make_documents_df(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
