"""Late corrections to daily sales: upserts and deletes that may be duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.schemas import SKU_DAY_KEY


def get_invalid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the distinct invalid updates with their rejection ``reason``."""
    return (
        updates_df.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid updates. Deletes have ``is_deleted`` set and null value columns."""
    is_upsert = F.col("change_type") == "upsert"
    return updates_df.filter(_rejection_reason().isNull()).select(
        *SKU_DAY_KEY,
        "update_id",
        (~is_upsert).alias("is_deleted"),
        F.when(is_upsert, F.col("category")).alias("category"),
        F.when(is_upsert, F.col("units_sold")).alias("units_sold"),
    )


def get_latest_per_sku_day(
    valid_updates_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the latest ``get_valid_updates`` row per SKU and day, plus any ``extra_aggs``."""
    latest_update = F.max(F.struct("update_id", "is_deleted", "category", "units_sold"))
    latest_df = valid_updates_df.groupBy(SKU_DAY_KEY).agg(
        latest_update.alias("newest"), *extra_aggs
    )
    return latest_df.select(
        *SKU_DAY_KEY, "newest.*", *latest_df.columns[len(SKU_DAY_KEY) + 1 :]
    )


def resolve_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest valid update for each SKU and day, regardless of arrival order."""
    return get_latest_per_sku_day(get_valid_updates(updates_df))


def get_affected_skus(updates_df: DataFrame) -> DataFrame:
    """Return the SKUs that have valid updates, each with its ``first_corrected`` date."""
    return (
        get_valid_updates(updates_df)
        .groupBy("sku_id")
        .agg(F.min("date").alias("first_corrected"))
    )


def apply_updates(sales: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return ``sales`` with the upserts and deletes in ``updates_df`` applied."""
    latest_df = resolve_updates(updates_df)
    unchanged_df = sales.join(latest_df, SKU_DAY_KEY, "left_anti").select(sales.columns)
    return unchanged_df.unionByName(
        latest_df.filter("NOT is_deleted").select(sales.columns)
    )


def _rejection_reason() -> Column:
    is_valid_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return (
        F.when(F.col("sku_id").isNull(), "missing_sku")
        .when(F.col("date").isNull(), "missing_date")
        .when(~is_valid_type, "bad_change_type")
    )
