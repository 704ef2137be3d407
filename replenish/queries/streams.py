"""Queries that backfill the streaming jobs from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from replenish.operators.inventory import plan_stock
from replenish.queries.inputs import load_planning_demand
from replenish.sources.folders import new_scratch_path
from replenish.sources.tables import read_table
from replenish.streaming.accuracy import ForecastAccuracyStream
from replenish.streaming.orders import (
    DailySalesStream,
    DemandTrendStream,
    LatestFeaturesStream,
)
from replenish.streaming.replay import Feed, replay
from replenish.streaming.sales import SalesInboxStream, SalesUpdatesStream
from replenish.streaming.stock import ReorderAlertsStream, RunningPlanStream


def stream_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the order stream into daily units per SKU, handling duplicates and late data."""
    job = DailySalesStream(spark, out_dir or new_scratch_path(spark, "stream"))
    return replay(job, _build_order_feed(spark, data_dir))


def stream_demand_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track seven-day demand per category from the order stream."""
    catalog = read_table(spark, data_dir, "sku_catalog")
    job = DemandTrendStream(
        spark, out_dir or new_scratch_path(spark, "stream"), catalog
    )
    return replay(job, _build_order_feed(spark, data_dir))


def stream_latest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the lag and rolling features for each SKU's next forecast."""
    job = LatestFeaturesStream(spark, out_dir or new_scratch_path(spark, "stream"))
    return replay(job, _build_order_feed(spark, data_dir))


def stream_sales_csv_inbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest seller files as they arrive and maintain a per-file audit log."""
    job = SalesInboxStream(spark, out_dir or new_scratch_path(spark, "stream"))
    lines = read_table(spark, data_dir, "sales_csv_lines")
    return replay(job, Feed("sales_csv_lines", lines, together=["file_name"]))


def stream_sales_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest correction per SKU and day, handling out-of-order updates."""
    job = SalesUpdatesStream(spark, out_dir or new_scratch_path(spark, "stream"))
    updates = read_table(spark, data_dir, "sales_updates")
    return replay(job, Feed("sales_updates", updates, arrival="received_at"))


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each model's daily accuracy from separate forecast and sales streams."""
    job = ForecastAccuracyStream(spark, out_dir or new_scratch_path(spark, "stream"))
    forecasts = _build_feed(spark, data_dir, "forecast_log")
    sales = _build_feed(spark, data_dir, "daily_sales")
    return replay(job, forecasts, sales)


def stream_running_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each SKU's stock plan as daily sales arrive."""
    job = RunningPlanStream(spark, out_dir or new_scratch_path(spark, "stream"))
    return replay(job, _build_feed(spark, data_dir, "daily_sales"))


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a stock count shows a SKU falling to its reorder point."""
    plan = plan_stock(load_planning_demand(spark, data_dir))
    job = ReorderAlertsStream(spark, out_dir or new_scratch_path(spark, "stream"), plan)
    return replay(job, _build_feed(spark, data_dir, "stock_counts"))


def _build_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    return Feed(name, read_table(spark, data_dir, name))


def _build_order_feed(spark: SparkSession, data_dir: str) -> Feed:
    order_lines = read_table(spark, data_dir, "order_lines")
    return Feed(
        "order_lines",
        order_lines.drop("order_id", "channel", "note"),
        arrival="received_at",
    )
