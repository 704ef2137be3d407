"""Deduplicate the production forecast log and evaluate its forecasts against actual sales."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import BOOSTING, FOREST, NAIVE
from replenish.functions.calendar import is_sale_season
from replenish.functions.quantiles import approximate_quantiles
from replenish.functions.rounding import zero_below
from replenish.operators.backtest import evaluate_forecasts, stack_models
from replenish.operators.panel import sku_categories
from replenish.scaling import salted_join
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.folders import materialize

# Maps each model to its prediction column in the log.
LOG_MODELS: Mapping[str, str] = {
    NAIVE: "naive_units",
    FOREST: "forest_units",
    BOOSTING: "boosting_units",
}


def latest_forecast_aggregates() -> list[Column]:
    """Return aggregates that select the latest forecast's ID and predictions, including nulls."""
    predictions = [
        F.max_by(name, "forecast_id").alias(name) for name in LOG_MODELS.values()
    ]
    return [F.max("forecast_id").alias("forecast_id"), *predictions]


def latest_forecasts(log_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each SKU and day."""
    return log_df.groupBy(SKU_DAY_KEY).agg(*latest_forecast_aggregates())


def actual_sales(
    sales: DataFrame, log_df: DataFrame, days_earlier: int = 0
) -> DataFrame:
    """Return non-null sales starting ``days_earlier`` days before the log's first date.

    Older history is filtered out at the scan.
    """
    start_date = log_df.agg(F.date_sub(F.min("date"), days_earlier)).scalar()
    actuals_df = sales.filter(F.col("date") >= start_date).filter(
        F.col("units_sold").isNotNull()
    )
    return actuals_df.withColumn("actual", F.col("units_sold").cast("double"))


def unpivot_log(log_df: DataFrame) -> DataFrame:
    """Unpivot to one row per forecast and model; ``is_latest`` flags the latest per SKU and day."""
    # Join on the ID rather than SKU and day so a frequently revised day does not become a hot key.
    latest_df = latest_forecasts(log_df).select(
        "forecast_id", F.lit(True).alias("is_latest")
    )
    flagged_df = (
        _deduplicate_forecasts(log_df)
        .join(latest_df, "forecast_id", "left")
        .fillna(False)
    )
    unpivoted_df = stack_models(flagged_df, LOG_MODELS)
    return unpivoted_df.select(
        "forecast_id", *SKU_DAY_KEY, "model", "prediction", "is_latest"
    )


def scored_forecasts(log_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each model's latest ``prediction`` to the ``actual``, where both are non-null."""
    joined_df = latest_forecasts(log_df).join(actual_sales(sales, log_df), SKU_DAY_KEY)
    return stack_models(joined_df, LOG_MODELS)


def error_by_horizon(log_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute error metrics by model and forecast horizon, including superseded forecasts."""
    forecasts_df = _deduplicate_forecasts(
        log_df, F.datediff("date", "issued_at").alias("horizon_days")
    )
    joined_df = salted_join(
        forecasts_df, actual_sales(sales, log_df), SKU_DAY_KEY, spread_by="forecast_id"
    )
    unpivoted_df = stack_models(joined_df, LOG_MODELS)
    return evaluate_forecasts(
        unpivoted_df, ["model", "horizon_days"], count_as="n_pairs"
    )


def sale_season_bias(scored_df: DataFrame) -> DataFrame:
    """Sum under-forecast and over-forecast units, inside and outside the sale season."""
    residual = F.col("actual") - F.col("prediction")
    return (
        scored_df.filter(F.col("category").isNotNull())
        .groupBy("category", "model", is_sale_season("date").alias("is_sale_season"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("units_sold").alias("actual_units"),
            F.sum(F.greatest(residual, F.lit(0.0))).alias("under_units"),
            F.sum(F.greatest(-residual, F.lit(0.0))).alias("over_units"),
        )
    )


def error_quantiles(scored_df: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of actual minus prediction."""
    quantiles = approximate_quantiles(
        F.col("actual") - F.col("prediction"), [5, 50, 95]
    )
    grouped = scored_df.filter(F.col("category").isNotNull()).groupBy(
        "category", "model"
    )
    return grouped.agg(F.count("*").alias("n_pairs"), *quantiles)


def reconcile_forecasts(
    log_df: DataFrame, sales: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Reconcile the forest's SKU forecasts with a category forecast so that the totals match.

    The category forecast is the total sales of the same SKUs a week earlier. The least-squares
    adjustment splits the discrepancy equally among the n SKUs and the category itself.
    """
    prior_week_df = actual_sales(sales, log_df, days_earlier=7).select(
        "sku_id", F.date_add("date", 7).alias("date"), "units_sold"
    )
    base_df = (
        latest_forecasts(log_df)
        .filter(F.col("forest_units").isNotNull())
        .join(prior_week_df, SKU_DAY_KEY)
        .join(sku_categories(catalog_df), "sku_id")
        .select(
            *SKU_DAY_KEY,
            "category",
            F.col("forest_units").alias("base_units"),
            "units_sold",
        )
    )
    base_df = materialize(base_df, "base-forecasts")
    category_base = F.sum("units_sold").cast("double")
    sku_total = F.sum("base_units")
    n = F.count("*")
    adjustment = (category_base - sku_total) / (n + 1)
    category_df = base_df.groupBy("category", "date").agg(
        category_base.alias("category_base"),
        adjustment.alias("share"),
        (sku_total + n * adjustment).alias("reconciled"),
    )
    return salted_join(
        base_df, category_df, ["category", "date"], spread_by="sku_id"
    ).select(
        *SKU_DAY_KEY,
        "category",
        zero_below(F.col("base_units"), 1e-9).alias("base_units"),
        "category_base",
        zero_below(F.col("base_units") + F.col("share"), 1e-9).alias(
            "reconciled_units"
        ),
        zero_below(F.col("reconciled"), 1e-9).alias("category_reconciled"),
    )


def _deduplicate_forecasts(log_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return log_df.select(
        "forecast_id", *SKU_DAY_KEY, *LOG_MODELS.values(), *extra_columns
    ).distinct()
