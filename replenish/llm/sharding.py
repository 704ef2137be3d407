"""Deterministic shuffling and sharding using a Feistel permutation of global row indices.

Rows are indexed in key order, and a seeded permutation maps each index to a position in the
shuffled corpus. Shard and slot are the remainder and quotient of that position by the shard count.
This avoids a random sort, and the same rows and seed produce the same layout on any cluster. Only
built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.llm.columns import unique_column_name
from replenish.sources.folders import materialize

_FEISTEL_ROUNDS = 8
# monotonically_increasing_id() stores the row counter in these low bits, below the partition id.
_COUNTER_BITS = 33


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, with contiguous slots and shard sizes within one row.

    Requires one range shuffle, so select only the columns you need. Null keys sort first. Rows with
    the same key are ordered by a hash of all their values, and duplicate rows each get their own
    slot. Text content, including null text, gets no special handling. Existing ``shard`` or
    ``slot`` columns are overwritten, and empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    index_col = unique_column_name(df, "place")
    indexed_df, n_rows = _add_row_index(df, key, index_col)
    permuted_df = indexed_df.withColumn(
        index_col, permute_index(F.col(index_col), n_rows, seed)
    )
    shard = F.col(index_col) % n_shards
    slot = _integer_divide(F.col(index_col), n_shards)
    return permuted_df.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        index_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file name order matching slot order.

    Each task writes a range of slots, so parallelism is not limited by the number of shards.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, size: int, seed: int = 0) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``size - 1``.

    The Feistel network permutes a near-square grid that just covers ``size`` (Black and Rogaway,
    2002). Out-of-range results are re-encrypted until they are in range (cycle walking). A walk
    never revisits an out-of-range cell, so the number of such cells bounds both the walk length and
    the number of rows that need a walk.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)

    def apply_round_pair(cell: Column, round_id: Column) -> Column:
        def apply_round(
            value: Column, other_half: Column, side: int, modulus: int
        ) -> Column:
            round_hash = F.xxhash64(
                F.lit(seed).cast("long"), round_id, F.lit(side), other_half
            )
            return (value + F.pmod(round_hash, F.lit(modulus))) % modulus

        row = apply_round(cell["row"], cell["column"], 0, height)
        return F.struct(
            row.alias("row"), apply_round(cell["column"], row, 1, width).alias("column")
        )

    def encrypt(value: Column) -> Column:
        cell = F.struct(
            _integer_divide(value, width).alias("row"), (value % width).alias("column")
        )
        round_ids = F.lit(list(range(_FEISTEL_ROUNDS // 2)))
        return F.aggregate(
            round_ids,
            cell,
            apply_round_pair,
            lambda acc: acc["row"] * width + acc["column"],
        )

    def walk_step(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(value, height * width - size)
        return F.when(value < size, value).otherwise(
            F.aggregate(steps, value, walk_step)
        )

    return F.transform(F.array(encrypt(index.cast("long"))), cycle_walk)[0]


def _add_row_index(
    df: DataFrame, key: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row index in key order, and the row count.

    Only the per-partition counts are moved to a single partition.
    """
    hash_col = unique_column_name(df, "content")
    salt_col = unique_column_name(df, "origin")
    # Salt with the source partition id so that heavily duplicated rows spread across tasks.
    salted_df = df.withColumns(
        {
            hash_col: F.xxhash64(F.to_json(F.struct("*"))),
            salt_col: F.spark_partition_id(),
        }
    )
    sorted_df = salted_df.repartitionByRange(
        *key, hash_col, salt_col
    ).sortWithinPartitions(*key, hash_col)
    # Spark samples range boundaries randomly, so materialize before anything depends on the ids.
    indexed_df = sorted_df.drop(hash_col, salt_col).withColumn(
        index_col, F.monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df, "numbered-rows")

    partition_col = unique_column_name(indexed_df, "task")
    offset_col = unique_column_name(indexed_df, "before")
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright(index_col, _COUNTER_BITS)
    )
    counts_df = indexed_df.groupBy(partition_col).count()
    offset = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    joined_df = indexed_df.join(
        F.broadcast(counts_df.select(partition_col, offset.alias(offset_col))),
        partition_col,
    )
    row_index = F.col(offset_col) + F.col(index_col).bitwiseAND(2**_COUNTER_BITS - 1)
    return (
        joined_df.withColumn(index_col, row_index).drop(partition_col, offset_col),
        indexed_df.count(),
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
