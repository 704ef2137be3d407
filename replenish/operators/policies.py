"""Versioned per-SKU procurement policies and the stock plans derived from them."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, InventoryPolicy
from replenish.functions.moments import Moments
from replenish.functions.stock import service_level_z, stock_levels
from replenish.operators.inventory import QUANTITY_COLUMNS, round_quantities

POLICY_TERMS = tuple(asdict(DEFAULT_POLICY))


def with_policy_status(
    policies: DataFrame, defaults: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill null terms from ``defaults`` and add ``status``: 'ok' or the first failed check."""
    service_level = F.col("service_level")
    status = (
        F.when((service_level <= 0) | (service_level >= 1), "bad_service_level")
        .when(F.col("holding_cost") <= 0, "bad_holding_cost")
        .when(F.col("lead_time_days") < 0, "bad_lead_time")
        .when(F.col("order_cost") < 0, "bad_order_cost")
        .otherwise("ok")
    )
    return policies.fillna(asdict(defaults)).withColumn("status", status)


def current_policies(
    policies: DataFrame, defaults: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest valid policy for each SKU that has one."""
    valid_policies = with_policy_status(policies, defaults).filter("status = 'ok'")
    return (
        valid_policies.groupBy("sku_id")
        .agg(_latest_version())
        .select("sku_id", "version.*")
    )


def validate_policies(
    policies: DataFrame, defaults: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every policy with defaults applied, its status and an ``is_current`` flag."""
    # Join on the policy ID rather than the SKU, so a SKU with many versions is not a hot key.
    current_ids = current_policies(policies, defaults).select(
        "policy_id", F.lit(True).alias("is_current")
    )
    flagged = (
        with_policy_status(policies, defaults)
        .join(current_ids, "policy_id", "left")
        .fillna(False)
    )
    return flagged.select("policy_id", "sku_id", *POLICY_TERMS, "status", "is_current")


def policy_inventory_plan(
    demand: DataFrame, policies: DataFrame, defaults: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a stock plan from ``inventory.demand_uncertainty`` using each SKU's current policy."""
    demand_with_policy = demand.join(
        current_policies(policies, defaults), "sku_id", "left"
    )
    return round_quantities(
        _with_policy_stock_levels(demand_with_policy, defaults, sigma="sigma")
    ).select(
        "sku_id",
        "policy_id",
        "lead_time_days",
        "service_level",
        service_level_z(F.col("service_level")).alias("z"),
        *QUANTITY_COLUMNS,
    )


def monthly_plan_history(
    sales: DataFrame, policies: DataFrame, defaults: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the unrounded point-in-time plan as of the end of each month with sales.

    Sales and policies are each aggregated to one row per SKU and month, then unioned. A single
    cumulative window accumulates the demand moments and forward-fills the policy terms.
    """
    monthly_sales = sales.groupBy("sku_id", F.last_day("date").alias("month_end")).agg(
        F.lit(True).alias("has_sales"), *Moments.of(F.col("units_sold")).as_columns()
    )
    monthly_policies = (
        with_policy_status(policies, defaults)
        .filter("status = 'ok'")
        .groupBy("sku_id", F.last_day("valid_from").alias("month_end"))
        .agg(_latest_version())
    )
    cumulative_window = Window.partitionBy("sku_id").orderBy("month_end")
    moments = Moments.carried()
    timeline = monthly_sales.unionByName(
        monthly_policies, allowMissingColumns=True
    ).select(
        "sku_id",
        "month_end",
        "has_sales",
        F.max("version").over(cumulative_window).alias("version"),
        *moments.map(lambda moment: F.sum(moment).over(cumulative_window)).as_columns(),
    )
    monthly_demand = timeline.filter("has_sales").select(
        "*",
        "version.*",
        moments.mean.alias("avg_daily_demand"),
        moments.std.alias("demand_std"),
    )
    return _with_policy_stock_levels(
        monthly_demand, defaults, sigma="demand_std"
    ).select(
        "sku_id",
        "month_end",
        "policy_id",
        "avg_daily_demand",
        "demand_std",
        *QUANTITY_COLUMNS,
    )


def _latest_version() -> Column:
    return F.max(F.struct("valid_from", "policy_id", *POLICY_TERMS)).alias("version")


def _with_policy_stock_levels(
    demand: DataFrame, defaults: InventoryPolicy, sigma: str
) -> DataFrame:
    policy_columns = {name: F.col(name) for name in POLICY_TERMS}
    levels = stock_levels(F.col("avg_daily_demand"), F.col(sigma), **policy_columns)
    return demand.fillna(asdict(defaults)).withColumns(levels)
