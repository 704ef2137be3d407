"""Shared input loaders for queries."""

from pyspark.sql import DataFrame, SparkSession

from replenish.operators.backtest import time_ordered_split
from replenish.operators.features import build_features
from replenish.operators.inventory import demand_uncertainty, sku_demand_stats
from replenish.operators.panel import distinct_days, sku_series
from replenish.sources.tables import read_table


def load_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated daily sales for aggregations and joins."""
    return distinct_days(read_table(spark, data_dir, "daily_sales"))


def load_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated daily sales for window functions partitioned by SKU."""
    return sku_series(read_table(spark, data_dir, "daily_sales"))


def load_unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_sales_series``, but prune the category column from the scan."""
    sales = read_table(spark, data_dir, "daily_sales")
    return sku_series(sales.select("sku_id", "date", "units_sold"))


def load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default features and flag each SKU's latest rows as ``is_test``."""
    return time_ordered_split(build_features(load_sales_series(spark, data_dir)))


def load_planning_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand per SKU, with uncertainty derived from the saved metrics."""
    stats = sku_demand_stats(load_daily_sales(spark, data_dir))
    return demand_uncertainty(stats, read_table(spark, data_dir, "saved_metrics"))
