"""Detect near-duplicate documents by joining SimHash fingerprints on a segment-popcount embedding.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a grid
cell. Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells
never exceeds the Hamming distance between their fingerprints. The range join expands each side to
cells within half the maximum distance; fingerprints that share a cell are then compared exactly.

With two-bit segments, two unrelated fingerprints share a cell with probability about 2**-45. The
join therefore scales linearly to tens of billions of documents, with no cap on cells or candidates.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.llm.batches import apply_text_udf
from replenish.llm.columns import row_key, unique_column_name
from replenish.llm.components import find_component_roots
from replenish.scaling import salted_join
from replenish.sources.folders import materialize

_HASH_SEED = 42


def simhash(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle is
    treated as one shingle, and text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the cluster.

    Clusters are the connected components of fingerprints that differ by at most ``max_distance``
    bits. Fingerprints are deduplicated before pairs are generated. Null and empty texts have
    fingerprint zero, so they cluster together; long texts are not truncated. Duplicate rows are
    preserved. Rows with a null id are clustered as usual, but ``component_id`` is null only if the
    cluster has no other id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    assignments = salted_join(
        clusters.drop("first"), component_ids, ["root"], "fingerprint"
    ).drop("root")
    doc_rows = fingerprints.select(
        "key.doc_id", "fingerprint", F.monotonically_increasing_id().alias("row")
    )
    return salted_join(doc_rows, assignments, ["fingerprint"], "row").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` cluster, preserving all columns.

    The smallest id is kept, with nulls last. Ties on id are broken by a content hash.
    """
    clusters = _cluster_fingerprints(_fingerprints(docs, shingle_words), max_distance)
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    canonical_keys = (
        clusters.groupBy("root")
        .agg(F.min("first")["key"].alias(key_col))
        .select(key_col)
    )
    # Spark also applies the one-row limit before the shuffle, so duplicate rows do not cause skew.
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    content_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    keyed_docs = docs.withColumns({key_col: row_key(), rank_col: content_hash})
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Find all pairs (``a``, ``b``) of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear more than once and in either order. Let ``a`` be the fingerprint with more
    bits set: a shortest path from its cell to ``b``'s has at least as many decrements as
    increments, so ``a`` is expanded by decrements only. The number of rows per fingerprint grows as
    ``(64 / segment_bits) ** (max_distance / 2)``; wider segments suit larger distances, at the cost
    of more candidates per cell.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segment_bits is 2, 4, 8 or 16, and max_distance is not negative"
        )
    popcounts = [
        F.shiftleft(
            F.bit_count(
                _extract_segment(F.col("fingerprint"), offset, segment_bits)
            ).cast("long"),
            offset,
        )
        for offset in range(0, 64, segment_bits)
    ]
    cells = fingerprints.select(
        "fingerprint", reduce(lambda a, b: a.bitwiseOR(b), popcounts).alias("cell")
    )
    expand_cells = partial(_expand_to_neighbour_cells, cells, segment_bits)
    left_cells = expand_cells(max_distance - max_distance // 2, [-1]).withColumnRenamed(
        "fingerprint", "a"
    )
    right_cells = expand_cells(max_distance // 2, [-1, 1]).withColumnRenamed(
        "fingerprint", "b"
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Force a sort-merge join: Spark estimates the exploded size from its input, and would broadcast
    # far more data than it expects.
    candidates = left_cells.join(right_cells.hint("merge"), "cell")
    return candidates.filter(distance.between(1, max_distance)).select("a", "b")


def _extract_segment(bits: Column, offset: Column | int, width: int) -> Column:
    return F.call_function("shiftrightunsigned", bits, F.lit(offset)).bitwiseAND(
        2**width - 1
    )


def _expand_to_neighbour_cells(
    cells: DataFrame, width: int, n_steps: int, directions: list[int]
) -> DataFrame:
    """Pair each fingerprint with every cell reachable in at most ``n_steps`` unit steps."""
    moves = [
        [0, 0],
        *([offset, delta] for offset in range(0, 64, width) for delta in directions),
    ]
    offset, delta = F.col("move")[0], F.col("move")[1]
    popcount = _extract_segment(F.col("cell"), offset, width)
    neighbour_cell = F.col("cell").bitwiseXOR(
        F.call_function("shiftleft", popcount.bitwiseXOR(popcount + delta), offset)
    )
    for step in range(n_steps):
        candidate_moves = cells.withColumn("move", F.explode(F.lit(moves)))
        valid_moves = candidate_moves.filter((popcount + delta).between(0, width))
        cells = valid_moves.select("fingerprint", neighbour_cell.alias("cell"))
        cells = cells.distinct() if step else cells
    return cells


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_struct = apply_text_udf(
        docs.sparkSession, lambda text: (simhash(text, shingle_words),), "bits long"
    )
    fingerprints = docs.select(
        row_key().alias("key"), simhash_struct["bits"].alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its component's ``root``."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    roots = find_component_roots(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    )
    clusters = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clusters.withColumn("root", F.coalesce("root", "fingerprint"))
