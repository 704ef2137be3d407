"""Feature engineering and training data queries."""

from pyspark.sql import DataFrame, SparkSession

from replenish.functions import calendar
from replenish.operators import backtest, features
from replenish.plans import upkeep
from replenish.queries.inputs import (
    load_holdout_split,
    load_daily_sales,
    load_sales_series,
    load_unit_series,
)
from replenish.sources.folders import new_scratch_path
from replenish.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five lags, six rolling statistics and six calendar features per SKU and day."""
    return features.build_features(load_sales_series(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add units sold lagged by 1, 2, 3, 7 and 14 rows to each sales row."""
    return features.lag_features(load_unit_series(spark, data_dir))


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means over the preceding 7, 14 and 30 rows to each sales row."""
    return features.rolling_mean_features(load_unit_series(spark, data_dir))


def rolling_std_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling standard deviations over the preceding 7, 14 and 30 rows to each sales row."""
    return features.rolling_std_features(load_unit_series(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six calendar features and the weekday name per SKU and day."""
    columns = calendar.calendar_features("date") | {
        "weekday_name": calendar.weekday_name("date")
    }
    return (
        load_daily_sales(spark, data_dir).select("sku_id", "date").withColumns(columns)
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales rows with a missing category or missing units."""
    return features.drop_incomplete_rows(load_sales_series(spark, data_dir))


def long_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 4- and 52-week lags and quarterly and annual rolling stats, keeping warm-up rows."""
    sales = load_unit_series(spark, data_dir)
    return features.history_features(sales, lags=[28, 364], windows=[91, 365]).drop(
        "units_sold"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, target, holdout flag and an array of the 17 features in model order."""
    return features.feature_matrix(load_holdout_split(spark, data_dir))


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the day after each SKU's last observation."""
    return features.next_day_features(load_unit_series(spark, data_dir))


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the split of each SKU's history into dropped, training and test rows."""
    return backtest.split_summary(
        load_sales_series(spark, data_dir), load_holdout_split(spark, data_dir)
    )


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored features after sales corrections and return the changed rows."""
    changes = upkeep.refresh_features(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_updates"),
        out_dir or new_scratch_path(spark, "features"),
    )
    return changes.select(
        "sku_id", "date", "change_type", "units_sold", "lag_1", "roll_mean_30"
    )
