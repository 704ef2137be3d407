"""Time-based train/test splits per SKU, and evaluation of forecasts against actual sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import FOREST, NAIVE, TEST_FRACTION
from replenish.functions.accuracy import mae, mape, rmse
from replenish.functions.rounding import round_half_even
from replenish.operators.panel import series_window
from replenish.schemas import SKU_DAY_KEY

ERROR_METRICS = {"mae": mae, "rmse": rmse, "mape_pct": mape}


def time_ordered_split(
    features_df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test``, true for the last ``test_fraction`` of each SKU's rows (at least one)."""
    if not 0 < test_fraction < 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, got {test_fraction}")
    sku_window = series_window()
    n = F.count("*").over(
        sku_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_test = F.greatest(F.lit(1), F.floor(n * test_fraction))
    return features_df.withColumn(
        "is_test", F.row_number().over(sku_window) > n - n_test
    )


def split_summary(sales: DataFrame, split_df: DataFrame) -> DataFrame:
    """Return dropped, train and test row counts and split date ranges for each SKU in ``sales``."""
    train_date = F.when(~F.col("is_test"), F.col("date"))
    test_date = F.when(F.col("is_test"), F.col("date"))
    split_stats_df = split_df.groupBy("sku_id").agg(
        F.count(train_date).alias("n_train"),
        F.count(test_date).alias("n_test"),
        F.min(train_date).alias("train_start"),
        F.max(train_date).alias("train_end"),
        F.min(test_date).alias("test_start"),
        F.max(test_date).alias("test_end"),
    )
    summary_df = sales.groupBy("sku_id").count().join(split_stats_df, "sku_id", "left")
    n_dropped = F.col("count") - F.col("n_train") - F.col("n_test")
    return summary_df.fillna(0).select(
        "sku_id", n_dropped.alias("n_dropped"), *split_stats_df.columns[1:]
    )


def naive_forecast(split_df: DataFrame) -> DataFrame:
    """Predict each test row using the previous row's units sold."""
    return split_df.filter("is_test").select(
        *SKU_DAY_KEY,
        F.lit(NAIVE).alias("model"),
        F.col("units_sold").cast("double").alias("actual"),
        F.col("lag_1").alias("prediction"),
    )


def stack_models(wide_df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Unpivot per-model columns into ``model`` and ``prediction``, dropping null predictions.

    ``models`` maps each label to its column. All other columns are repeated on each output row.
    """
    id_columns = [name for name in wide_df.columns if name not in models.values()]
    stack_args = [
        arg for label, column in models.items() for arg in (F.lit(label), column)
    ]
    stack_expr = F.stack(F.lit(len(models)), *stack_args).alias("model", "prediction")
    return wide_df.select(*id_columns, stack_expr).filter(
        F.col("prediction").isNotNull()
    )


def evaluate_forecasts(
    predictions_df: DataFrame,
    by: Sequence[str] = ("sku_id", "model"),
    count_as: str = "n_test",
    digits: int | None = None,
) -> DataFrame:
    """Compute MAE, RMSE and MAPE of ``prediction`` vs. ``actual``, rounded to ``digits`` if set."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    metrics = {
        name: metric_fn(actual, prediction) for name, metric_fn in ERROR_METRICS.items()
    }
    if digits is not None:
        metrics = {
            name: round_half_even(metric, digits) for name, metric in metrics.items()
        }
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias(count_as),
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def forecast_vs_actual(predictions_df: DataFrame, model: str = FOREST) -> DataFrame:
    """Return one model's predictions with the actuals and a ``residual`` column."""
    model_df = predictions_df.filter(F.col("model") == model).drop("model")
    return model_df.withColumn("residual", F.col("actual") - F.col("prediction"))


def compare_models(metrics_df: DataFrame) -> DataFrame:
    """Add each model's RMSE relative to the naive baseline and its RMSE rank within the SKU.

    ``metrics_df`` holds the results of a single backtest, with only a few models per SKU.
    """
    sku_window = Window.partitionBy("sku_id")
    naive_rmse = F.max(F.when(F.col("model") == NAIVE, F.col("rmse"))).over(sku_window)
    return metrics_df.withColumns(
        {
            "rmse_vs_naive": F.try_divide("rmse", naive_rmse),
            "rmse_rank": F.rank().over(sku_window.orderBy("rmse")),
        }
    )


def rolling_origin_backtest(
    features_df: DataFrame,
    forecast_columns: Sequence[str] = ("lag_1", "lag_7", "roll_mean_7"),
) -> DataFrame:
    """Evaluate feature columns as one-step-ahead forecasts, per SKU and calendar month."""
    wide_df = features_df.select(
        "sku_id",
        F.trunc("date", "month").alias("month_start"),
        F.col("units_sold").alias("actual"),
        *forecast_columns,
    )
    predictions_df = stack_models(wide_df, {name: name for name in forecast_columns})
    return evaluate_forecasts(
        predictions_df, ["sku_id", "month_start", "model"], count_as="n_days"
    )
