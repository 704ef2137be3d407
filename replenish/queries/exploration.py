"""Exploratory demand analysis: trends, weekdays, promotions, rankings and the order log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from replenish.models import regression
from replenish.operators import orders, profiling, promotions, seasonal_index
from replenish.operators.inventory import sku_demand_stats
from replenish.plans.stages import run_profile_stage
from replenish.queries.inputs import (
    load_daily_sales,
    load_sales_series,
    load_unit_series,
)
from replenish.scaling import cached
from replenish.sources.folders import new_scratch_path
from replenish.sources.tables import read_table


def demand_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each SKU's trend and weekday profile, and summarise each category."""
    with cached(load_sales_series(spark, data_dir)) as sales:
        return run_profile_stage(
            sales, out_dir or new_scratch_path(spark, "profile")
        ).categories


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each SKU's demand with a trailing seven-row mean."""
    return profiling.demand_trend(load_unit_series(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's mean demand for all seven days of the week."""
    return profiling.complete_weekdays(
        profiling.weekday_profile(load_unit_series(spark, data_dir))
    )


def weekday_pivot(
    spark: SparkSession, data_dir: str, skus: Sequence[str] = ()
) -> DataFrame:
    """Pivot the weekday profiles of ``skus``, defaulting to the three best sellers."""
    sales = load_unit_series(spark, data_dir)
    if not skus:
        return profiling.best_seller_weekdays(sales)
    selected_sales = sales.filter(sales["sku_id"].isin(*skus))
    return profiling.weekday_pivot(
        profiling.weekday_profile(selected_sales), list(dict.fromkeys(skus))
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume and variability per category, without writing the rest of the profile."""
    return profiling.category_summary(load_sales_series(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand per category with a seven-day moving average."""
    return profiling.category_trend(load_sales_series(spark, data_dir))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly demand by SKU, category and shop, with year-over-year growth."""
    return profiling.demand_rollup(load_sales_series(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when demand deviated sharply from its recent level."""
    return profiling.demand_spikes(load_unit_series(spark, data_dir))


def volume_variability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by volume, with each SKU's ABC class and demand variability."""
    return profiling.volume_ranking(load_daily_sales(spark, data_dir))


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's demand as smooth, erratic, intermittent or lumpy."""
    return profiling.demand_patterns(load_daily_sales(spark, data_dir))


def tag_promo_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every sales row with the sale-season flag and the promotion strength."""
    return promotions.tag_promo_days(load_daily_sales(spark, data_dir))


def tag_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every sales row with matching annual campaigns from the promotion calendar."""
    campaigns = read_table(spark, data_dir, "promo_calendar")
    tagged = promotions.tag_campaigns(load_sales_series(spark, data_dir), campaigns)
    return tagged.select("sku_id", "date", "n_campaigns", "promo_id", "promo_strength")


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift as a multiple of a category's baseline demand."""
    campaigns = read_table(spark, data_dir, "promo_calendar")
    return promotions.campaign_lift(load_sales_series(spark, data_dir), campaigns)


def seasonal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekend and promotion demand multipliers for each SKU."""
    return promotions.seasonal_uplift(load_daily_sales(spark, data_dir))


def trend_season_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each SKU's base demand, trend, weekend effect and promotion effect by least squares."""
    return regression.trend_season_regression(load_daily_sales(spark, data_dir))


def category_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's daily seasonal index, controlling for new and discontinued SKUs."""
    return seasonal_index.category_day_index(load_sales_series(spark, data_dir))


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs whose recent orders have drifted from the historical mean used for planning."""
    stats = sku_demand_stats(load_daily_sales(spark, data_dir))
    return orders.demand_drift(stats, read_table(spark, data_dir, "order_lines"))


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct SKUs sell each day and in each trailing 30-day window."""
    return orders.active_skus(read_table(spark, data_dir, "order_lines"))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's twenty best-selling SKUs in the order log."""
    return orders.weekly_best_sellers(read_table(spark, data_dir, "order_lines"))
