"""Inventory planning pipelines and queries for reordering, working capital and service levels."""

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import costs, inventory, policies, service, stock
from replenish.plans import stages, upkeep
from replenish.queries.inputs import (
    load_planning_demand,
    load_daily_sales,
    load_unit_series,
)
from replenish.sources import csv_files
from replenish.sources.folders import new_scratch_path
from replenish.sources.tables import read_table


def sales_to_plan_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: profile demand, backtest three models per SKU, then plan stock."""
    sales = read_table(spark, data_dir, "daily_sales")
    return stages.run_pipeline(sales, out_dir or new_scratch_path(spark, "run")).plan


def orders_to_plan_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a stock plan from order lines, using the naive forecast error as the uncertainty."""
    result = stages.run_from_orders(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "sku_catalog"),
        out_dir or new_scratch_path(spark, "run"),
    )
    return result.plan.drop("sigma_source")


def inventory_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute safety stock, reorder point and order quantity per SKU from the saved metrics."""
    plan = stages.run_planning_stage(
        load_daily_sales(spark, data_dir),
        read_table(spark, data_dir, "saved_metrics"),
        out_dir or new_scratch_path(spark, "plan"),
    )
    return plan.drop("sigma_source")


def export_plan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stock plan for purchasing as CSV sorted by SKU, then read it back."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/stock_plan.csv"
    csv_files.write_plan_csv(
        inventory.plan_stock(load_planning_demand(spark, data_dir)), path
    )
    return csv_files.read_plan_csv(spark, path, row_numbers=True, multiline=True)


def refresh_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the plan only for SKUs affected by sales corrections."""
    plan = upkeep.refresh_plan(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_updates"),
        read_table(spark, data_dir, "saved_metrics"),
        out_dir or new_scratch_path(spark, "plan"),
    )
    return plan.drop("service_level_target", "lead_time_days")


def sku_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and annual demand and its standard deviation over each SKU's full history."""
    return inventory.sku_demand_stats(load_daily_sales(spark, data_dir))


def demand_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's planning demand statistics and the source of its uncertainty estimate."""
    return load_planning_demand(spark, data_dir).drop("last_date")


def best_model_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock plan using the forecast error of each SKU's most accurate model."""
    metrics = read_table(spark, data_dir, "saved_metrics")
    return inventory.best_model_plan(load_daily_sales(spark, data_dir), metrics)


def forecast_based_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock plan from forecast demand instead of the historical mean."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return inventory.forecast_based_plan(
        load_daily_sales(spark, data_dir), forecast_log
    )


def sparse_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock plan from shipment lines with intermittent demand (zero on most days)."""
    line_items = read_table(spark, data_dir, "lineitem")
    return inventory.sparse_demand_plan(
        line_items, "l_partkey", "l_shipdate", "l_quantity"
    )


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing policy values, reject invalid policies and flag the effective versions."""
    return policies.validate_policies(read_table(spark, data_dir, "inventory_policies"))


def policy_inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock plan using per-SKU lead times, service levels and costs."""
    inventory_policies = read_table(spark, data_dir, "inventory_policies")
    return policies.policy_inventory_plan(
        load_planning_demand(spark, data_dir), inventory_policies
    )


def monthly_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time stock plan for each month end."""
    inventory_policies = read_table(spark, data_dir, "inventory_policies")
    return policies.monthly_plan_history(
        load_unit_series(spark, data_dir), inventory_policies
    )


def service_level_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the safety stock cost of higher service levels and longer lead times."""
    return inventory.service_level_tradeoff(load_planning_demand(spark, data_dir))


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs due for reorder and their suggested order quantities."""
    plan = inventory.plan_stock(load_planning_demand(spark, data_dir))
    return stock.reorder_suggestions(plan, read_table(spark, data_dir, "stock_counts"))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per SKU and flag projected stockouts within the lead time."""
    stats = sku_demand_stats(spark, data_dir)
    return stock.stock_cover(stats, read_table(spark, data_dir, "stock_counts"))


def excess_stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of stock above the planned maximum, by category."""
    return stock.excess_stock_by_category(
        inventory.with_stock_levels(load_planning_demand(spark, data_dir)),
        read_table(spark, data_dir, "stock_counts"),
        read_table(spark, data_dir, "sku_catalog"),
    )


def inventory_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plan's annual ordering and holding costs by category."""
    catalog = read_table(spark, data_dir, "sku_catalog")
    return costs.inventory_cost_by_category(
        load_planning_demand(spark, data_dir), catalog
    )


def budget_limited_order_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost order quantities that use 20% less working capital."""
    stats = sku_demand_stats(spark, data_dir)
    return costs.budget_limited_order_qty(
        stats, read_table(spark, data_dir, "sku_catalog")
    )


def reorder_point_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the reorder point covered actual five-day demand."""
    return service.reorder_point_coverage(*_load_sales_and_plan(spark, data_dir))


def empirical_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's empirical reorder point with the planned one."""
    return service.empirical_reorder_points(*_load_sales_and_plan(spark, data_dir))


def reorder_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each SKU's plan and report lost sales, stockout days, orders and stock on hand."""
    return service.reorder_rule_backtest(*_load_sales_and_plan(spark, data_dir))


def approx_lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of five-day demand relative to its mean, by category."""
    catalog = read_table(spark, data_dir, "sku_catalog")
    return service.lead_time_demand_quantiles(
        load_unit_series(spark, data_dir), catalog
    )


def _load_sales_and_plan(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales = load_unit_series(spark, data_dir)
    return sales, inventory.inventory_plan(
        sales, read_table(spark, data_dir, "saved_metrics")
    )
