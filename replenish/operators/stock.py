"""Compare stock on hand with the plan: reorder suggestions, low-stock alerts and excess stock."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY
from replenish.functions.stock import replenishment_order_qty
from replenish.operators.panel import sku_categories
from replenish.scaling import RANGE_PARTITION_COL, assign_range_partitions

READING_FIELDS = (
    "counted_at TIMESTAMP_NTZ, count_id BIGINT, on_hand BIGINT, stock_position BIGINT"
)


def get_stock_readings(counts: DataFrame) -> DataFrame:
    """Drop counts with a null SKU or ``on_hand``, and add ``stock_position`` (on hand + on order)."""
    position = F.col("on_hand") + F.zeroifnull("on_order")
    return counts.filter("sku_id IS NOT NULL AND on_hand IS NOT NULL").select(
        "count_id", "sku_id", "counted_at", "on_hand", position.alias("stock_position")
    )


def get_current_stock(counts: DataFrame) -> DataFrame:
    """Return the latest stock reading for each SKU."""
    latest = (
        get_stock_readings(counts)
        .groupBy("sku_id")
        .agg(_latest_reading_expr().alias("last"))
    )
    return latest.select("sku_id", "last.*")


def reorder_suggestions(plan: DataFrame, counts: DataFrame) -> DataFrame:
    """Return SKUs at or below their reorder point, with the order quantity needed to exceed it."""
    position = F.col("stock_position")
    reorder_point = F.col("reorder_point_units")
    lot_size = F.col("economic_order_qty_units")
    low_stock = plan.join(get_current_stock(counts), "sku_id").filter(
        (lot_size > 0) & (position <= reorder_point)
    )
    order_qty = replenishment_order_qty(position, reorder_point, lot_size)
    return low_stock.select(
        "sku_id", "count_id", position, reorder_point, order_qty.alias("order_units")
    )


def stock_cover(
    stats: DataFrame, counts: DataFrame, lead_time: int = DEFAULT_POLICY.lead_time_days
) -> DataFrame:
    """Compute each SKU's days of cover at mean demand, excluding and including open orders.

    ``runs_out`` flags SKUs that would stock out before an order placed now arrives. ``stats``
    comes from ``inventory.sku_demand_stats``.
    """

    def days_of_cover(units_col: str) -> Column:
        return F.greatest(units_col, F.lit(0)) / F.col("avg_daily_demand")

    active_skus = stats.filter("avg_daily_demand > 0").join(
        get_current_stock(counts), "sku_id"
    )
    return active_skus.select(
        "sku_id",
        "counted_at",
        "on_hand",
        days_of_cover("on_hand").alias("days_on_hand"),
        days_of_cover("stock_position").alias("days_with_orders"),
        (days_of_cover("stock_position") < lead_time).alias("runs_out"),
    )


def excess_stock_by_category(
    levels: DataFrame, counts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum the units and value held above safety stock plus one order quantity, per category.

    ``levels`` is the unrounded plan from ``inventory.with_stock_levels``.
    """
    max_stock = F.col("safety_stock_units") + F.col("economic_order_qty_units")
    stock_limits = levels.select("sku_id", max_stock.alias("limit")).dropna()
    excess = F.greatest(F.col("on_hand") - F.col("limit"), F.lit(0.0))
    return (
        stock_limits.join(get_current_stock(counts), "sku_id")
        .join(sku_categories(catalog, "unit_cost"), "sku_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_skus"),
            F.count_if(excess > 0).alias("n_overstocked"),
            F.sum(excess).alias("excess_units"),
            F.sum(excess * F.zeroifnull("unit_cost")).alias("excess_value"),
        )
    )


def get_monthly_closing_readings(readings: DataFrame) -> DataFrame:
    """Collect each SKU's last reading per month into ``closings``, an array of ``READING_FIELDS``."""
    month = F.trunc(F.col("counted_at").cast("date"), "month")
    monthly = readings.groupBy("sku_id", month).agg(
        _latest_reading_expr().alias("last")
    )
    return monthly.groupBy("sku_id").agg(
        F.sort_array(F.collect_list("last")).alias("closings")
    )


def get_readings_since(readings: DataFrame) -> DataFrame:
    """Return each SKU's deduplicated readings from its ``since`` value on, plus the preceding one."""
    dedup_key = F.when(F.col("counted_at") >= F.col("since"), F.col("count_id"))
    deduplicated = readings.groupBy("sku_id", "since", dedup_key).agg(
        _latest_reading_expr().alias("reading")
    )
    return deduplicated.select("sku_id", "since", "reading.*")


def reorder_alerts(readings: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the readings where a SKU's stock position moves to, or starts at, a low level.

    Low means at or below the reorder point. ``readings`` must be distinct. Readings per SKU are
    unbounded, so each is compared with its predecessor within evenly sized range partitions. Only
    the last reading of each partition is carried over to the next.
    """
    partitioned = assign_range_partitions(readings, "sku_id", "counted_at", "count_id")
    partition_cols = ["sku_id", RANGE_PARTITION_COL]
    closing_positions = partitioned.groupBy(partition_cols).agg(
        _latest_reading_expr()["stock_position"].alias("closing")
    )
    opening_position = F.lag("closing").over(
        Window.partitionBy("sku_id").orderBy(RANGE_PARTITION_COL)
    )
    partition_context = closing_positions.select(
        *partition_cols, opening_position.alias("opening")
    ).join(plan.select("sku_id", "reorder_point_units"), "sku_id")

    position = F.col("stock_position")
    reorder_point = F.col("reorder_point_units")
    reading_window = Window.partitionBy(partition_cols).orderBy(
        "counted_at", "count_id"
    )
    was_low = (
        F.coalesce(F.lag(position).over(reading_window), "opening") <= reorder_point
    )
    return (
        partitioned.join(partition_context, partition_cols)
        .withColumn("was_low", F.coalesce(was_low, F.lit(False)))
        .filter((position <= reorder_point) & ~F.col("was_low"))
        .select(*readings.columns, reorder_point)
    )


def _latest_reading_expr() -> Column:
    return F.max(F.struct("counted_at", "count_id", "on_hand", "stock_position"))
