"""Inventory plan costs and budget-constrained order quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, InventoryPolicy
from replenish.functions.stock import economic_order_qty
from replenish.operators.inventory import with_stock_levels
from replenish.operators.panel import sku_categories
from replenish.sources.folders import materialize

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a step this small leaves error near machine precision.
_CONVERGENCE_TOLERANCE = 1e-8


def inventory_cost_by_category(
    demand_df: DataFrame,
    catalog_df: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sum annual ordering and holding costs per category from ``inventory.demand_uncertainty``."""
    plan_df = with_stock_levels(
        demand_df.filter("avg_daily_demand > 0 AND sigma IS NOT NULL"), policy
    )
    order_qty = F.col("economic_order_qty_units")
    orders_per_year = F.sum(F.col("annual_demand") / order_qty)
    avg_stock = F.sum(order_qty / 2 + F.col("safety_stock_units"))
    costs_df = (
        plan_df.join(sku_categories(catalog_df), "sku_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_skus"),
            orders_per_year.alias("orders_per_year"),
            (orders_per_year * policy.order_cost).alias("ordering_cost"),
            avg_stock.alias("avg_stock_units"),
            (avg_stock * policy.holding_cost).alias("holding_cost"),
        )
    )
    total_cost = F.col("ordering_cost") + F.col("holding_cost")
    return costs_df.withColumn(
        "cost_share", F.try_divide(total_cost, costs_df.agg(F.sum(total_cost)).scalar())
    )


def budget_limited_order_qty(
    stats_df: DataFrame,
    catalog_df: DataFrame,
    budget_share: float = 0.8,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute minimum-cost order quantities subject to a budget on cycle stock capital.

    The budget is ``budget_share`` of the unconstrained capital. The optimum applies the same
    interest rate, ``capital_charge`` (a Lagrange multiplier), to every SKU's capital. Solving for
    it takes a few aggregations over one row per SKU.
    """
    if not 0 < budget_share <= 1:
        raise ValueError(
            f"budget_share must be above 0 and at most 1, got {budget_share}"
        )
    priced_df = stats_df.join(catalog_df, "sku_id").filter(
        "avg_daily_demand > 0 AND unit_cost > 0"
    )
    skus_df = materialize(
        priced_df.select("sku_id", "annual_demand", "unit_cost"), "priced-demand"
    )
    charge = _solve_capital_charge(skus_df, budget_share, policy)
    return skus_df.select(
        "sku_id",
        _order_qty(0.0, policy).alias("economic_order_qty_units"),
        _order_qty(charge, policy).alias("limited_order_qty_units"),
        F.lit(charge).alias("capital_charge"),
    )


def _holding_cost(charge: float, policy: InventoryPolicy) -> Column:
    return policy.holding_cost + charge * F.col("unit_cost")


def _order_qty(charge: float, policy: InventoryPolicy) -> Column:
    holding_cost = _holding_cost(charge, policy)
    return economic_order_qty(F.col("annual_demand"), policy.order_cost, holding_cost)


def _solve_capital_charge(
    skus_df: DataFrame, budget_share: float, policy: InventoryPolicy
) -> float:
    """Run Newton's method on 1 / capital^2, which is concave and nearly linear in the charge."""
    charge, budget = 0.0, None
    for _ in range(_MAX_ITERATIONS):
        sku_capital = F.col("unit_cost") * _order_qty(charge, policy) / 2
        sku_decline_rate = (
            sku_capital * F.col("unit_cost") / (2 * _holding_cost(charge, policy))
        )
        capital, decline_rate = skus_df.agg(
            F.sum(sku_capital), F.sum(sku_decline_rate)
        ).first()
        if not capital:
            return charge
        budget = budget or budget_share * capital
        step = ((capital / budget) ** 2 - 1) * capital / (2 * decline_rate)
        charge += step
        if abs(step) <= _CONVERGENCE_TOLERANCE * charge:
            return charge
    raise ArithmeticError(
        f"the capital charge did not settle in {_MAX_ITERATIONS} steps"
    )
