"""Daily seasonal index per category, controlling for the demand levels of its active SKUs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.scaling import cached, can_broadcast, salted_join
from replenish.sources.folders import (
    materialize,
    temporary_tables,
    new_scratch_path,
    write_parquet,
)


def category_day_index(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit units = SKU level * day index within each category using alternating updates.

    Sales are pre-aggregated to one row per category and day, and one row per category and SKU
    with an array of the SKU's days. Each iteration then shuffles only sums per category and day,
    and no category is processed entirely by a single task.
    """
    output_path = new_scratch_path(sales.sparkSession, "day-index")
    with temporary_tables():
        with cached(
            sales.filter("category IS NOT NULL AND units_sold >= 0")
        ) as valid_sales:
            days = materialize(_assign_day_ids(valid_sales), "category-days")
            sku_totals = materialize(
                _aggregate_skus(valid_sales, days), "category-members"
            )
        broadcast_days = can_broadcast(days)
        days = days.withColumn("day_index", F.lit(1.0))
        for i in range(num_iterations):
            days = _refit_day_indexes(
                materialize(days, "category-days") if i else days,
                sku_totals,
                broadcast_days,
            )
        return write_parquet(
            days.select("category", "date", "n_skus", "day_index"), output_path
        )


def _assign_day_ids(sales: DataFrame) -> DataFrame:
    """Aggregate by category and day, adding consecutive IDs and offsets (``place``) per category."""
    days = (
        sales.groupBy("category", "date")
        .agg(F.count("*").alias("n_skus"), F.sum("units_sold").alias("units"))
        .repartition("category")
        .sortWithinPartitions("category", "date")
        .withColumn("day_id", F.monotonically_increasing_id())
    )
    day_offset = F.col("day_id") - F.min("day_id").over(Window.partitionBy("category"))
    return days.withColumn("place", day_offset.cast("int"))


def _aggregate_skus(sales: DataFrame, days: DataFrame) -> DataFrame:
    sales_by_sku = sales.join(days, ["category", "date"]).groupBy("category", "sku_id")
    return sales_by_sku.agg(
        F.sum("units_sold").alias("units"),
        F.sort_array(F.collect_list("place")).alias("places"),
    )


def _refit_day_indexes(
    days: DataFrame, sku_totals: DataFrame, broadcast_days: bool
) -> DataFrame:
    """Run one iteration: update SKU levels from day indexes, then day indexes from SKU levels."""
    sorted_indexes = F.sort_array(F.collect_list(F.struct("day_id", "day_index")))[
        "day_index"
    ]
    category_indexes = days.groupBy("category").agg(
        F.min("day_id").alias("first_id"), sorted_indexes.alias("indexes")
    )
    if broadcast_days:
        skus = sku_totals.join(F.broadcast(category_indexes), "category")
    else:
        skus = salted_join(
            sku_totals, category_indexes, ["category"], spread_by="sku_id"
        )
    index_sum = F.aggregate(
        "places", F.lit(0.0), lambda acc, i: acc + F.col("indexes")[i]
    )
    level_sums = (
        skus.withColumn("level", _divide_or_zero(F.col("units"), index_sum))
        .withColumn("place", F.explode("places"))
        .groupBy((F.col("first_id") + F.col("place")).alias("day_id"))
        .agg(F.sum("level").alias("levels"))
    )
    day_index = _divide_or_zero(F.col("units"), F.col("levels"))
    return (
        level_sums.join(days, "day_id")
        .withColumn("day_index", day_index)
        .drop("levels")
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
