"""Stock plans: safety stock, reorder point and order quantity from demand and its uncertainty."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import DAYS_PER_YEAR, DEFAULT_POLICY, FOREST, InventoryPolicy
from replenish.functions import stock
from replenish.functions.accuracy import rmse
from replenish.functions.moments import Moments
from replenish.functions.rounding import round_half_even
from replenish.operators.forecast_log import actual_sales, latest_forecasts
from replenish.operators.metrics import best_model_metrics, select_model_metrics
from replenish.operators.panel import daily_quantities
from replenish.schemas import SKU_DAY_KEY

QUANTITY_COLUMNS = (
    "safety_stock_units",
    "reorder_point_units",
    "economic_order_qty_units",
)


def sku_demand_stats(sales: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of daily units over each SKU's full history.

    ``sales`` may be a streaming DataFrame.
    """
    moments = Moments.of(F.col("units_sold"))
    return sales.groupBy("sku_id").agg(
        F.max("date").alias("last_date"),
        moments.n.alias("n_days"),
        moments.mean.alias("avg_daily_demand"),
        (moments.mean * DAYS_PER_YEAR).alias("annual_demand"),
        moments.std.alias("demand_std"),
    )


def demand_uncertainty(
    stats: DataFrame, metrics: DataFrame, model: str = FOREST
) -> DataFrame:
    """Add ``sigma``: the model's RMSE, or ``demand_std`` for a SKU without a metrics row.

    A null RMSE produces a null sigma, so that a failed backtest is visible in the plan.
    """
    return _with_sigma(stats, select_model_metrics(metrics, model)).drop("model")


def with_stock_levels(
    demand: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
    mean: str = "avg_daily_demand",
    sigma: str = "sigma",
) -> DataFrame:
    """Add the unrounded ``QUANTITY_COLUMNS``, computed from the ``mean`` and ``sigma`` columns."""
    return demand.withColumns(
        stock.stock_levels(F.col(mean), F.col(sigma), **asdict(policy))
    )


def round_quantities(stock_levels: DataFrame) -> DataFrame:
    """Round to whole units. Apply this last: the reorder point needs the unrounded safety stock."""
    return stock_levels.withColumns(
        {name: round_half_even(F.col(name)) for name in QUANTITY_COLUMNS}
    )


def plan_stock(
    demand: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a rounded stock plan from ``demand_uncertainty`` output, appending ``keep`` columns."""
    return round_quantities(with_stock_levels(demand, policy)).select(
        "sku_id",
        round_half_even(F.col("avg_daily_demand"), 1).alias("avg_daily_demand"),
        round_half_even(F.col("sigma"), 1).alias("forecast_rmse"),
        *QUANTITY_COLUMNS,
        F.lit(policy.service_level).alias("service_level_target"),
        F.lit(int(policy.lead_time_days)).alias("lead_time_days"),
        *keep,
    )


def inventory_plan(
    sales: DataFrame,
    metrics: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
    model: str = FOREST,
) -> DataFrame:
    """Build one stock plan row per SKU in ``sales`` from its mean demand and ``model``'s RMSE."""
    return plan_stock(
        demand_uncertainty(sku_demand_stats(sales), metrics, model), policy
    )


def best_model_plan(
    sales: DataFrame, metrics: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the stock plan using the RMSE of each SKU's most accurate model."""
    demand = _with_sigma(sku_demand_stats(sales), best_model_metrics(metrics))
    plan = plan_stock(demand, policy, keep=["model"])
    return plan.select(
        "sku_id", "model", "avg_daily_demand", "forecast_rmse", *QUANTITY_COLUMNS
    )


def forecast_based_plan(
    sales: DataFrame, forecast_log: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build an unrounded plan from the forest model's future forecasts and historical RMSE.

    Future forecasts are those dated after the SKU's last sales date.
    """
    forecast = F.col("forest_units")
    future_forecast = F.when(F.col("date") > F.col("last_date"), forecast)
    demand = (
        latest_forecasts(forecast_log)
        .filter(forecast.isNotNull())
        .join(actual_sales(sales, forecast_log), SKU_DAY_KEY, "left")
        .join(sales.groupBy("sku_id").agg(F.max("date").alias("last_date")), "sku_id")
        .groupBy("sku_id")
        .agg(
            F.count(future_forecast).alias("n_future_days"),
            F.avg(future_forecast).alias("forecast_daily_demand"),
            rmse(F.col("units_sold"), forecast).alias("forecast_rmse"),
        )
        .filter("n_future_days > 0")
    )
    return with_stock_levels(demand, policy, "forecast_daily_demand", "forecast_rmse")


def sparse_demand_plan(
    transactions: DataFrame,
    product: str,
    time: str,
    quantity: str,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build an unrounded plan from any transaction table, given its column names.

    Days without demand count as zeros but are never materialized: total variance is decomposed into
    the variance within demand days and the variance between demand and zero-demand days.
    """
    daily_demand = daily_quantities(transactions, product, time, quantity).filter(
        "product_id IS NOT NULL"
    )
    n_days = (F.datediff(F.max("date"), F.min("date")) + 1).cast("bigint")
    n_demand_days = F.count("*")
    ss_within = F.when(
        F.min("units") < F.max("units"), F.var_pop("units") * n_demand_days
    ).otherwise(0.0)
    ss_between = (
        F.pow(F.avg("units"), 2) * n_demand_days * (n_days - n_demand_days) / n_days
    )
    demand = daily_demand.groupBy("product_id").agg(
        n_days.alias("n_days"),
        n_demand_days.alias("n_demand_days"),
        (F.sum("units") / n_days).alias("avg_daily_demand"),
        F.sqrt(F.try_divide(ss_within + ss_between, n_days - 1)).alias("demand_std"),
    )
    return with_stock_levels(demand, policy, sigma="demand_std")


def service_level_tradeoff(
    demand: DataFrame,
    service_pcts: Sequence[int] = (90, 95, 99),
    lead_times: Sequence[int] = (2, 5, 10),
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute safety stock and its annual holding cost for each service level and lead time.

    ``demand`` is the output of ``demand_uncertainty``.
    """
    scenarios = [
        F.struct(
            F.lit(pct).alias("service_pct"),
            F.lit(days).alias("lead_time_days"),
            stock.service_level_z(pct / 100).alias("z"),
        )
        for pct in service_pcts
        for days in lead_times
    ]
    mean = F.col("avg_daily_demand")
    lead_time = F.col("lead_time_days")
    safety_stock = stock.safety_stock(F.col("sigma"), F.col("z"), lead_time)
    valid_demand = demand.dropna(subset=["avg_daily_demand", "sigma"])
    return valid_demand.select("*", F.inline(F.array(*scenarios))).select(
        "sku_id",
        "service_pct",
        "lead_time_days",
        safety_stock.alias("safety_stock_units"),
        stock.reorder_point(mean, safety_stock, lead_time).alias("reorder_point_units"),
        (safety_stock * policy.holding_cost).alias("safety_cost"),
    )


def _with_sigma(stats: DataFrame, model_metrics: DataFrame) -> DataFrame:
    has_metrics = F.col("model").isNotNull()
    sigma = F.when(has_metrics, F.col("rmse")).otherwise(F.col("demand_std"))
    sigma_source = F.coalesce("model", F.lit("sales"))
    joined = stats.join(
        model_metrics.select("sku_id", "model", "rmse"), "sku_id", "left"
    )
    return joined.withColumns({"sigma": sigma, "sigma_source": sigma_source}).drop(
        "rmse"
    )
