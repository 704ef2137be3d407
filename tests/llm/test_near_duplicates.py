"""Test SimHash fingerprints, Hamming pairs and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from replenish.llm.components import find_component_roots
from replenish.llm.near_duplicates import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.helpers import sort_rows, get_physical_plan, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows):
    fingerprints = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows
    ]
    nodes = {simhash for _, simhash in fingerprints}
    components = reference_connected_components(
        nodes, [p for p in combinations(nodes, 2) if hamming_distance(*p) <= 2]
    )

    def get_group_id(node):
        return min(
            (
                i
                for i, simhash in fingerprints
                if simhash in components[node] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, simhash, get_group_id(simhash)) for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def corpus():
    words = generate_text("original", 500).split()
    edited_rows = [
        (200 - n, " ".join([*words[: 9 * n], "edit", *words[9 * n + 1 :]]))
        for n in range(50)
    ]
    return [
        *make_edge_case_rows(40_000),
        *edited_rows,
        *((300 + n, generate_text(50).upper()) for n in range(40)),
    ]


@pytest.mark.parametrize(
    ("radius", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 8)]
)
def test_hamming_pairs_match_brute_force(spark, radius, segment_bits):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(8))]:
        flippable_bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 6)]
        flip_masks = (
            sum(1 << b for b in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(30)
        )
        fingerprints |= {to_signed_int64(centre ^ mask) for mask in flip_masks}
    pairs_df = find_hamming_pairs(
        table(spark, zip(fingerprints), "fingerprint BIGINT"), radius, segment_bits
    )
    expected = {
        frozenset(p)
        for p in combinations(fingerprints, 2)
        if hamming_distance(*p) <= radius
    }
    assert set(map(frozenset, pairs_df.collect())) == expected


def test_finds_component_roots_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(199, n) for n in range(100, 199)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert collect_sorted(
        find_component_roots(table(spark, edges, "a BIGINT, b BIGINT"))
    ) == sort_rows(expected)


def test_groups_match_brute_force(spark, corpus):
    expected = reference_duplicate_groups(corpus)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, corpus), "fingerprint", "component_id", "key"
    )
    assert collect_sorted(near_duplicate_groups(docs_df)) == sort_rows(expected)
    transitive_matches = (
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    assert any(transitive_matches)


def test_keeps_one_row_per_group_without_extra_shuffle(spark, corpus, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, corpus), "key", "rank", "root"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert "Exchange" not in get_physical_plan(deduplicated_df).partition("Window")[0]
    # Duplicate doc_id 51 identifies two groups because its two texts are unrelated.
    group_ids = [
        *{group_id for _, _, group_id in reference_duplicate_groups(corpus)},
        51,
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "key") == sort_rows(
        (group_id, "mine") for group_id in group_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
