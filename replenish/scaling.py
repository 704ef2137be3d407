"""Helpers that avoid single-task bottlenecks caused by data skew and global ordering."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.sources.folders import materialize, is_local_session

RANGE_PARTITION_COL = "_slice"

BROADCAST_BYTES = 64 * 2**20
# Per-row hash table overhead, excluding the column values.
_ROW_OVERHEAD_BYTES = 64
# Larger than any realistic shuffle partition count.
_MAX_SALTS = 1_000_000


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for operations that Spark cannot size adaptively.

    Uses ``spark.sql.shuffle.partitions`` if set, and otherwise one partition per core. On a
    cluster the fallback is at least Spark's default of 200, since executors may still be starting.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured:
        return int(configured)
    return max(
        spark.sparkContext.defaultParallelism, 1 if is_local_session(spark) else 200
    )


def can_broadcast(df: DataFrame) -> bool:
    """Scan a table of strings, scalars and numeric arrays to check it fits the broadcast limit."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    row_bytes += sum(
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    row_bytes += sum(8 * F.zeroifnull(F.array_size(name)) for name in array_cols)
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``can_broadcast``; otherwise return it unchanged."""
    return F.broadcast(df) if can_broadcast(df) else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = 10_000,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``df`` in proportion to its size.

    ``spread_by`` is a column of ``df`` that varies within a join key. ``lookup`` rows are
    replicated only for hot keys. The hot key list is broadcast, so it is capped at the most
    frequent keys; any other key has less than 1 / ``max_hot_keys`` of the rows and joins unsalted.
    """
    on = list(on)
    key_counts = df.groupBy(on).count().filter(F.col("count") > rows_per_salt)
    top_keys = key_counts.orderBy(F.desc("count"), *on).limit(max_hot_keys)
    required_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS))
    hot_keys = F.broadcast(top_keys.select(*on, required_salts.alias("_ways")))
    num_salts = F.coalesce("_ways", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*on, "_salt"], how)
        .drop("_salt")
    )


def assign_range_partitions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the partition ID as ``RANGE_PARTITION_COL``.

    Spark picks range boundaries from a random sample, so the result is materialized: every later
    action, and every retry after executor loss, must see the same partition assignments.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        RANGE_PARTITION_COL, F.spark_partition_id()
    )
    return materialize(partitioned, "slices")


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums of non-null values, sorted by ``order``, for ``by`` groups of any size.

    Each name in ``totals`` becomes a running sum that includes the current row, and
    ``<name>_overall`` holds the group total. Range partitions are summed in parallel; only their
    subtotals, one row per partition and group, are shuffled to a single task.
    """
    partitioned = assign_range_partitions(df, *by, *order)
    keys = [*by, RANGE_PARTITION_COL]
    group_window = Window.partitionBy(*by).orderBy(RANGE_PARTITION_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(keys).agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in totals
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in totals),
    )
    local_window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(value).over(local_window)
        for name, value in totals.items()
    }
    return partitioned.join(offsets, keys).withColumns(running_sums)


def exact_median(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact median of ``value_col`` for each non-null ``by`` group.

    Avoids ``F.median``, which would collect each group in a single task.
    """
    value_counts = df.select(*by, value_col).dropna().groupBy(*by, value_col).count()
    ranked = running_totals(value_counts, [value_col], {"_upto": F.col("count")}, by)
    midpoint = F.col("_upto_overall") / 2
    spans_midpoint = (F.col("_upto") >= midpoint) & (
        F.col("_upto") - F.col("count") <= midpoint
    )
    return (
        ranked.filter(spans_midpoint)
        .groupBy(*by)
        .agg(F.avg(value_col).alias(value_col))
    )
