"""Backtest the stock plan's service level against historical demand."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, InventoryPolicy
from replenish.functions.calendar import is_sale_season
from replenish.functions.quantiles import approximate_quantiles
from replenish.operators.panel import fill_gaps, lead_time_windows, sku_categories


def reorder_point_coverage(
    sales: DataFrame, plan: DataFrame, lead_time: int = DEFAULT_POLICY.lead_time_days
) -> DataFrame:
    """Compute how often the reorder point covered lead-time demand, overall and in sale season."""
    reorder_point = F.col("reorder_point_units")
    is_covered = (F.col("window_units") <= reorder_point).cast("int")
    return (
        plan.select("sku_id", reorder_point)
        .filter(reorder_point.isNotNull())
        .join(lead_time_windows(sales, lead_time), "sku_id", "left")
        .groupBy("sku_id", reorder_point)
        .agg(
            F.count(is_covered).alias("n_windows"),
            F.zeroifnull(F.sum(is_covered)).alias("n_covered"),
            F.avg(is_covered).alias("coverage"),
            F.avg(F.when(is_sale_season("date") == 1, is_covered)).alias(
                "sale_coverage"
            ),
        )
    )


def empirical_reorder_points(
    sales: DataFrame, plan: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the planned reorder point with the lowest one that would have met the service level.

    The estimate is distribution-free, so it also accounts for promotional peaks and bulk orders.
    """
    demand_window = Window.partitionBy("sku_id").orderBy("window_units")
    sufficient_units = F.when(
        F.col("covered") >= policy.service_level, F.col("window_units")
    )
    empirical_points = (
        lead_time_windows(sales, policy.lead_time_days)
        .withColumn("covered", F.cume_dist().over(demand_window))
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.min(sufficient_units).alias("needed_units"),
        )
    )
    comparison = empirical_points.join(
        plan.select("sku_id", "reorder_point_units"), "sku_id", "left"
    )
    shortfall = F.col("needed_units") - F.col("reorder_point_units")
    return comparison.withColumn("shortfall_units", shortfall)


def lead_time_demand_quantiles(
    sales: DataFrame, catalog: DataFrame, lead_time: int = DEFAULT_POLICY.lead_time_days
) -> DataFrame:
    """Compute approximate quantiles of lead-time demand per category, normalised by SKU mean."""
    with_mean = sales.withColumn(
        "mean", F.avg("units_sold").over(Window.partitionBy("sku_id"))
    )
    windows = lead_time_windows(
        with_mean.select("sku_id", "date", "units_sold", "mean"), lead_time
    )
    demand_ratio = F.col("window_units") / (lead_time * F.col("mean"))
    return (
        windows.filter("mean > 0")
        .join(sku_categories(catalog), "sku_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_windows"),
            *approximate_quantiles(demand_ratio, [50, 95, 99]),
        )
    )


def reorder_rule_backtest(
    sales: DataFrame, plan: DataFrame, lead_time: int = DEFAULT_POLICY.lead_time_days
) -> DataFrame:
    """Simulate each SKU's plan over its history and report lost sales, orders and average stock.

    Initial stock is the reorder point plus one order quantity. Each day, the simulation receives
    due orders, fills demand from stock, and reorders if stock plus open orders is at or below the
    reorder point. State carries over between days, so each SKU is aggregated in date order.
    """
    if lead_time < 1:
        raise ValueError(f"lead_time must be at least one day, got {lead_time}")
    demand = F.greatest("units_sold", F.lit(0)).alias("demand")
    demand_series = (
        fill_gaps(sales.select("sku_id", "date", "units_sold"))
        .groupBy("sku_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", demand)))["demand"].alias(
                "days"
            ),
            F.sum(demand).alias("demand_units"),
        )
    )
    reorder_params = plan.selectExpr(
        "sku_id",
        "bigint(reorder_point_units) AS point",
        "bigint(economic_order_qty_units) AS lot",
    )
    reorder_point = F.col("point")
    lot_size = F.col("lot")
    # State fields for cumulative units sold, lagged by 1 to lead_time days.
    lag_fields = [f"sold_{days_ago}" for days_ago in range(1, lead_time + 1)]

    def simulate_day(state: Column, daily_demand: Column) -> Column:
        # Total orders equal the whole lots sold so far, and each arrives one lead time later.
        prev_sold = state[lag_fields[0]]
        lagged_sold = state[lag_fields[-1]]
        total_supply = reorder_point + lot_size + lagged_sold - lagged_sold % lot_size
        total_sold = F.least(total_supply, prev_sold + daily_demand)
        return F.struct(
            (
                state["short_days"]
                + (prev_sold + daily_demand > total_supply).cast("bigint")
            ).alias("short_days"),
            (
                state["orders"]
                + (total_sold - total_sold % lot_size > prev_sold).cast("bigint")
            ).alias("orders"),
            (state["held"] + (total_supply - total_sold)).alias("held"),
            total_sold.alias(lag_fields[0]),
            *(
                state[newer].alias(older)
                for newer, older in itertools.pairwise(lag_fields)
            ),
        )

    zero = F.lit(0).cast("bigint")
    initial_state = F.struct(
        *(zero.alias(name) for name in ["short_days", "orders", "held", *lag_fields])
    )
    planned_skus = demand_series.join(
        reorder_params.filter("point > 0 AND lot > 0"), "sku_id"
    )
    return planned_skus.withColumn(
        "end", F.aggregate("days", initial_state, simulate_day)
    ).select(
        "sku_id",
        "demand_units",
        (F.col("demand_units") - F.col("end")[lag_fields[0]]).alias("lost_units"),
        F.col("end.short_days").alias("stockout_days"),
        F.col("end.orders").alias("n_orders"),
        (F.col("end.held") / F.size("days")).alias("avg_on_hand"),
    )
