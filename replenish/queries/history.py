"""Load, validate, correct and export the sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import orders, panel, seller_files
from replenish.plans import loading, upkeep
from replenish.plans.stages import publish_sales
from replenish.queries.inputs import load_sales_series
from replenish.sources import csv_files
from replenish.sources.folders import new_scratch_path, write_parquet
from replenish.sources.tables import read_table

_UNKNOWN = "(unknown)"


def load_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load sellers' sales files into one typed table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "sales_csv_lines")
    return loading.load_seller_files(
        lines, out_dir or new_scratch_path(spark, "seller-sales")
    )


def rejected_sales_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid lines in sellers' files, with their rejection reasons."""
    validated = seller_files.validate_lines(
        read_table(spark, data_dir, "sales_csv_lines")
    )
    return loading.quarantine_lines(
        validated, out_dir or new_scratch_path(spark, "quarantine")
    )


def publish_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the order log into gap-filled daily sales per SKU, written as CSV and Parquet."""
    order_lines = read_table(spark, data_dir, "order_lines")
    catalog = read_table(spark, data_dir, "sku_catalog")
    out_dir = out_dir or new_scratch_path(spark, "published")
    daily_sales = orders.daily_sales_from_orders(order_lines, catalog)
    sales = write_parquet(daily_sales, f"{out_dir}/published_sales.parquet")
    publish_sales(sales, out_dir)
    return sales


def order_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per day by status: duplicate, invalid, late, not in the catalog or valid."""
    catalog = read_table(spark, data_dir, "sku_catalog")
    return orders.order_log_audit(read_table(spark, data_dir, "order_lines"), catalog)


def daily_sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments to daily sales per brand and type; per-part data is too sparse to model."""
    lines = read_table(spark, data_dir, "lineitem")
    daily_shipments = panel.daily_quantities(
        lines, "l_partkey", "l_shipdate", "l_quantity"
    )
    parts = read_table(spark, data_dir, "part").groupBy(
        F.col("p_partkey").alias("product_id")
    )
    # Deduplicate labels per part and default missing ones, so no units are double-counted or lost.
    labels = parts.agg(F.max(F.struct("p_brand", "p_type")).alias("label"))
    brand, part_type = (
        F.coalesce(f"label.{name}", F.lit(_UNKNOWN)) for name in ("p_brand", "p_type")
    )
    labelled = daily_shipments.join(labels, "product_id", "left").withColumns(
        {"family": F.concat_ws(" ", brand, part_type), "p_type": part_type}
    )
    return panel.daily_sales_grid(
        labelled, "date", sku="family", category="p_type", units="units"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sales input before a run: row count, SKU count, date range and volume."""
    return panel.dataset_summary(read_table(spark, data_dir, "daily_sales"))


def sales_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each SKU for duplicates, date gaps, missing values and category changes."""
    return panel.grain_audit(read_table(spark, data_dir, "daily_sales"))


def fill_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps to get one row per SKU and day, so that lags and windows count calendar days."""
    return panel.fill_gaps(load_sales_series(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated history, sorted by SKU and date."""
    return panel.sort_series(load_sales_series(spark, data_dir))


def export_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as sorted CSV, then read it back and return it with row numbers."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/daily_sales.csv"
    csv_files.write_sales_csv(load_sales_series(spark, data_dir), path)
    return csv_files.read_sales_csv(spark, path, row_numbers=True, multiline=True)


def merge_sales_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving updates, inserts and deletes into the stored history."""
    return upkeep.merge_sales_updates(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_updates"),
        out_dir or new_scratch_path(spark, "history"),
    )


def append_order_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the order log's new days to the stored history."""
    return upkeep.append_order_days(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "order_lines"),
        out_dir or new_scratch_path(spark, "history"),
    )
