"""Finding benchmark items in a corpus, by SimHash over item-sized windows.

A window of each item length slides word by word over each document. Its SimHash is looked up in a
multi-index of the items of that length, which returns every item within a Hamming radius. Each such
candidate is verified by exact weighted-shingle similarity: the share of the item's shingle weight
that the window holds.

A shingle weighs by its rarity among the items, so an instruction that all items share counts for
little. A shingle that no item has weighs nothing. Most windows therefore have too little weight to
match any item, and that exact bound spares fingerprinting them.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import apply_batch_udf
from replenish.llm.columns import (
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from replenish.llm.hamming_index import HammingIndex
from replenish.llm.shingles import WordHasher, shingle_hashes
from replenish.scaling import can_broadcast, salted_join
from replenish.sources.folders import materialize

_BYTES_PER_SHINGLE, _BYTES_PER_ITEM = 64, 512
_FILTER_BITS = 22
_SCAN_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and memory budget for the contamination search.

    A window at ``min_similarity`` is about 9.5 bits from its item, so the default ``radius`` gives
    over 99% recall on those borderline windows; an exact copy has distance zero. Items shorter than
    a shingle must match in full. Items under ``min_item_words`` are too short to indicate
    contamination and are skipped.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6
    min_item_words: int = 3
    index_bytes: int = 128 * 2**20

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or min(self.shingle_words, self.min_item_words) < 1
        ):
            raise ValueError(
                "min_similarity lies in (0, 1], and word counts are positive"
            )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    width: int
    shingles: np.ndarray
    weights: np.ndarray


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report benchmark contamination for each document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``best_item`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored. Items with the same words are deduplicated to the smallest id, and similarity ties also
    go to the smallest id. Null and empty texts on either side never match; long texts are not
    truncated. Duplicate rows produce one row, and a null id is treated like any other id. Other
    columns are ignored. An empty benchmark marks all documents clean, and an empty corpus returns
    no rows.
    """
    matches = _find_matches(docs, benchmark, rule)
    sort_key = F.when(
        F.col("similarity").isNotNull(), F.struct(-F.col("similarity"), "item_id")
    )
    report = matches.groupBy("key").agg(
        (F.count("similarity") > 0).alias("contaminated"),
        F.count_distinct(F.when(F.col("similarity").isNotNull(), F.col("item"))).alias(
            "n_items"
        ),
        F.min(sort_key)["item_id"].alias("best_item"),
        F.max("similarity").alias("similarity"),
    )
    return report.select(
        "key.doc_id", "contaminated", "n_items", "best_item", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` would flag, preserving all columns.

    Texts are shuffled only if the list of contaminated documents is too large to broadcast.
    """
    matches = _find_matches(docs, benchmark, rule).filter(
        F.col("similarity").isNotNull()
    )
    contaminated = materialize(matches.select("key.*").distinct(), "contaminated")
    key_col = unique_column_name(docs, "key")
    contaminated_keys = contaminated.select(F.struct("*").alias(key_col))
    contaminated_keys = (
        F.broadcast(contaminated_keys)
        if can_broadcast(contaminated)
        else contaminated_keys
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig
) -> DataFrame:
    """Return each row's ``key`` with its matching items, or nulls. Scans once per item group."""
    schema = "matches array<struct<item: long, item_id: long, similarity: double>>"
    scans, n_items = [], 0
    for items in _iter_item_groups(benchmark, rule):
        scanner_factory = partial(_build_scanner, items, n_items, rule)
        matches = apply_batch_udf(
            docs.sparkSession, sanitized_text(), scanner_factory, schema
        )["matches"]
        doc_matches = docs.select(row_key().alias("key"), matches.alias("matches"))
        scans.append(doc_matches.select("key", F.inline_outer("matches")))
        n_items += len(items)
    return reduce(lambda a, b: a.union(b), scans)


def _iter_item_groups(
    benchmark: DataFrame, rule: MatchConfig
) -> Iterator[list[_BenchmarkItem]]:
    """Yield groups of weighted items whose index fits in ``rule.index_bytes`` for broadcasting."""
    fixed_bytes = _BYTES_PER_ITEM + HammingIndex.bytes_per_fingerprint(
        rule.radius, rule.n_blocks
    )
    group, group_bytes = [], 0
    for row in _compute_item_weights(benchmark, rule).toLocalIterator():
        item_bytes = fixed_bytes + _BYTES_PER_SHINGLE * len(row.shingles)
        if group and group_bytes + item_bytes > rule.index_bytes:
            yield group
            group, group_bytes = [], 0
        shingles = np.array(row.shingles, np.int64).view(np.uint64)
        group.append(
            _BenchmarkItem(row.item_id, row.width, shingles, np.array(row.weights))
        )
        group_bytes += item_bytes
    yield group


def _compute_item_weights(benchmark: DataFrame, rule: MatchConfig) -> DataFrame:
    """Return each distinct item's shingles with integer inverse-item-frequency weights."""

    def build_shingler():
        hash_words = WordHasher()

        def shingle_batch(texts: pa.Array) -> list:
            word_hashes, offsets = hash_words(texts.to_pylist())
            widths = np.clip(np.diff(offsets), 1, rule.shingle_words)
            shingles_per_text = [
                shingle_hashes(word_hashes[a:b], w)
                for (a, b), w in zip(pairwise(offsets), widths)
            ]
            return [
                np.diff(offsets),
                widths,
                [hashes.view(np.int64) for hashes in shingles_per_text],
            ]

        return shingle_batch

    schema = "n_words long, width long, shingles array<long>"
    shingle_struct = apply_batch_udf(
        benchmark.sparkSession, sanitized_text(), build_shingler, schema
    )
    items = with_struct_fields(
        benchmark.select(F.col("item_id").cast("long"), "text"), shingle_struct
    )
    items = items.filter(F.col("n_words") >= rule.min_item_words).groupBy(
        "width", "shingles"
    )
    items = materialize(items.agg(F.min("item_id").alias("item_id")), "benchmark-items")

    item_cols = [F.xxhash64("shingles").alias("item"), "item_id", "width"]
    occurrences = items.select(*item_cols, F.explode("shingles").alias("shingle"))
    distinct_item_shingles = items.select(
        F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    weight = F.ceil(16 * F.log1p(items.count() / F.count("*"))).alias("weight")
    weighted_shingles = salted_join(
        occurrences,
        distinct_item_shingles.groupBy("shingle").agg(weight),
        ["shingle"],
        "item",
    )
    weighted_items = weighted_shingles.groupBy("item", "item_id", "width").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("own")
    )
    array_cols = F.col("own.shingle").alias("shingles"), F.col("own.weight").alias(
        "weights"
    )
    return materialize(
        weighted_items.select("item_id", "width", *array_cols), "weighted-items"
    )


def _build_scanner(items: list[_BenchmarkItem], first_number: int, rule: MatchConfig):
    """Build a function that maps an Arrow array of texts to a list of matches per text."""
    items_by_width = defaultdict(dict)
    for item_idx, item in enumerate(items, first_number):
        items_by_width[item.width][item_idx] = item
    searches = [
        _WindowSearch(group, width, rule) for width, group in items_by_width.items()
    ]
    hash_words = WordHasher()

    def scan_batch(texts: pa.Array) -> list[list]:
        word_hashes, offsets = hash_words(texts.to_pylist())
        matches = [[] for _ in range(len(texts))]
        for search in searches:
            for (doc_idx, item_idx), similarity in search.best_matches(
                word_hashes, offsets
            ).items():
                matches[doc_idx].append(
                    (item_idx, items[item_idx - first_number].item_id, similarity)
                )
        return [matches]

    return scan_batch


class _WindowSearch:
    """Sliding-window search for items with ``width``-word shingles. Lengths are in shingles."""

    def __init__(self, items: dict[int, _BenchmarkItem], width: int, rule: MatchConfig):
        self._items = items
        self._width = width
        self._min_similarity = rule.min_similarity
        shingles = np.concatenate([item.shingles for item in items.values()])
        self._shingles, first_indices = np.unique(shingles, return_index=True)
        self._weights = np.concatenate([item.weights for item in items.values()])[
            first_indices
        ]
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._shingles >> (64 - _FILTER_BITS)] = True

        indices_by_length = defaultdict(list)
        for item_idx, item in items.items():
            indices_by_length[len(item.shingles)].append(item_idx)
        self._sizes = []
        for length, item_indices in indices_by_length.items():
            group = [items[item_idx] for item_idx in item_indices]
            bit_sums = np.array(
                [
                    _simhash_bit_weights(item.shingles, item.weights).sum(axis=0)
                    for item in group
                ]
            )
            index = HammingIndex(_fingerprints(bit_sums), rule.radius, rule.n_blocks)
            min_weight = max(
                int(rule.min_similarity * min(item.weights.sum() for item in group)), 1
            )
            self._sizes.append((length, min_weight, index, np.array(item_indices)))
        self._longest = max(indices_by_length)
        self._least_needed = min(min_weight for _, min_weight, _, _ in self._sizes)

    def best_matches(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the highest verified similarity for each matching (document, item) pair."""
        shingles, weights, doc_indices = self._weighted_shingles(word_hashes, offsets)
        doc_ends = np.searchsorted(doc_indices, doc_indices, "right")
        best_scores: dict[tuple[int, int], float] = {}
        for chunk_start in range(0, len(shingles), _SCAN_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _SCAN_CHUNK_SIZE + self._longest)
            chunk_doc_ends = (
                doc_ends[chunk_start : chunk_start + _SCAN_CHUNK_SIZE] - chunk_start
            )
            for start, end, item_idx in self._candidates(
                shingles[chunk], weights[chunk], chunk_doc_ends
            ):
                pair = int(doc_indices[chunk_start + start]), item_idx
                if best_scores.get(pair) != 1:
                    similarity = _weighted_containment(
                        shingles[chunk_start + start : chunk_start + end],
                        self._items[item_idx],
                    )
                    if similarity >= best_scores.get(pair, self._min_similarity):
                        best_scores[pair] = similarity
        return best_scores

    def _weighted_shingles(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return shingles, weights and document indices for texts with enough weight to match."""
        shingles = shingle_hashes(word_hashes, self._width)
        filter_hits = np.flatnonzero(
            self._filter.take((shingles >> (64 - _FILTER_BITS)).view(np.int64))
        )
        slots = np.searchsorted(self._shingles, shingles[filter_hits]) % len(
            self._shingles
        )
        weights = np.zeros(len(shingles), np.int32)
        weights[filter_hits] = self._weights[slots] * (
            self._shingles[slots] == shingles[filter_hits]
        )
        doc_weights = np.bincount(
            np.searchsorted(offsets, filter_hits, "right") - 1, weights[filter_hits]
        )
        doc_indices = np.flatnonzero(doc_weights >= self._least_needed)
        spans = [
            np.arange(offsets[doc_idx], offsets[doc_idx + 1] - self._width + 1)
            for doc_idx in doc_indices
        ]
        positions = np.concatenate([np.arange(0), *spans])
        return (
            shingles[positions],
            weights[positions],
            np.repeat(doc_indices, [len(span) for span in spans]),
        )

    def _candidates(
        self, shingles, weights, doc_ends
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, item index) for each window within the Hamming radius of an item.

        Windows are truncated at document boundaries.
        """
        has_weight = weights > 0
        cumulative_counts = np.concatenate([[0], np.cumsum(has_weight)])
        cumulative_weights = np.concatenate([[0], np.cumsum(weights)])
        cumulative_bit_sums = np.zeros((cumulative_counts[-1] + 1, 64), np.int64)
        np.cumsum(
            _simhash_bit_weights(shingles[has_weight], weights[has_weight]),
            axis=0,
            out=cumulative_bit_sums[1:],
        )
        for length, min_weight, index, item_indices in self._sizes:
            ends = np.minimum(np.arange(length, length + len(doc_ends)), doc_ends)
            starts = np.flatnonzero(
                cumulative_weights[ends] - cumulative_weights[: len(doc_ends)]
                >= min_weight
            )
            if len(starts):
                ends = ends[starts]
                bit_sums = (
                    cumulative_bit_sums[cumulative_counts[ends]]
                    - cumulative_bit_sums[cumulative_counts[starts]]
                )
                window_indices, match_indices = index.search(_fingerprints(bit_sums))
                yield from zip(
                    starts[window_indices],
                    ends[window_indices],
                    item_indices[match_indices].tolist(),
                )


def _simhash_bit_weights(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's signed weight for each of the 64 bits: positive if the bit is set."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).view(np.int8)
    return (2 * bits - 1) * weights[:, None]


def _fingerprints(bit_sums: np.ndarray) -> np.ndarray:
    return np.packbits(bit_sums > 0).view(np.uint64)


def _weighted_containment(window: np.ndarray, item: _BenchmarkItem) -> float:
    """Return the fraction of the item's shingle weight in the window, by multiset intersection."""
    item_shingles = item.shingles.tolist()
    weight_by_shingle = dict(zip(item_shingles, item.weights.tolist()))
    overlap = Counter(item_shingles) & Counter(window.tolist())
    return sum(weight_by_shingle[shingle] * n for shingle, n in overlap.items()) / int(
        item.weights.sum()
    )
