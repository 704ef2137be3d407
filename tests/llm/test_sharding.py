"""Test that the permutation is bijective and shards are balanced, contiguous and deterministic."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from replenish.llm.sharding import assign_shards, permute_index, write_shards
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def collect_permuted_indices(spark, size, seed=0):
    return [
        row[0]
        for row in spark.range(size)
        .select(permute_index(F.col("id"), size, seed))
        .collect()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 10, 17, 64, 1025])
def test_permutation_is_bijective(spark, size):
    assert sorted(collect_permuted_indices(spark, size)) == list(range(size))


def test_permutation_is_uncorrelated_with_input_order_other_seeds_and_neighbours(spark):
    first = collect_permuted_indices(spark, 5000)
    second = collect_permuted_indices(spark, 5000, seed=1)
    for a, b in [(range(5000), first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05


def test_permutation_stays_in_range_for_a_trillion_rows(spark):
    size = 10**12 + 1
    last_rows = (
        spark.range(size - 500, size).select(permute_index(F.col("id"), size)).collect()
    )
    assert len({row[0] for row in last_rows if 0 <= row[0] < size}) == 500


def test_assigns_shard_and_slot_by_id_rank_regardless_of_partitioning(spark):
    ids = [n * n - 90 for n in range(300)]
    expected = [
        (i, position % 7, position // 7)
        for i, position in zip(ids, collect_permuted_indices(spark, 300, seed=5))
    ]
    docs_df = make_documents_df(spark, [(i, "same text") for i in reversed(ids)])
    for input_df in (docs_df, docs_df.repartition(11)):
        assert (
            collect_sorted(
                assign_shards(input_df, 7, seed=5), "doc_id", "shard", "slot"
            )
            == expected
        )


def test_shards_are_balanced_and_contiguous_with_edge_case_and_duplicate_rows(
    spark, folder
):
    rows = [*make_edge_case_rows(), *[(8, "flood")] * 100]
    conflicting_columns = ["shard", "place", "task", "origin", "count"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), *conflicting_columns
    )
    sharded_df = assign_shards(docs_df, 4)
    assert collect_sorted(sharded_df, "doc_id", "text", "place") == sort_rows(
        (*row, "mine") for row in rows
    )
    assert collect_sorted(sharded_df) == collect_sorted(
        assign_shards(docs_df.repartition(5), 4)
    )

    write_shards(sharded_df, folder)
    slots_by_shard = defaultdict(list)
    for path in sorted(Path(folder).glob("shard=*/*.parquet")):
        slots_by_shard[path.parent.name] += pq.read_table(path)["slot"].to_pylist()
    assert list(slots_by_shard.values()) == [
        list(range(len(rows[shard::4]))) for shard in range(4)
    ]


def test_handles_single_row_and_empty_input(spark):
    assert collect_sorted(assign_shards(make_documents_df(spark, [(5, None)]), 24)) == [
        (5, None, 0, 0)
    ]
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
