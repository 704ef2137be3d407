"""Accuracy reports for issued forecasts and saved models."""

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import backtest, forecast_log, metrics
from replenish.queries.inputs import load_daily_sales
from replenish.sources import csv_files
from replenish.sources.folders import new_scratch_path
from replenish.sources.tables import read_table


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the forecast log from one column per model to one row per model."""
    return forecast_log.unpivot_log(_read_forecast_log(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest issued random forest forecasts with actual sales."""
    comparison = backtest.forecast_vs_actual(_load_scored_forecasts(spark, data_dir))
    return comparison.select(
        "sku_id", "date", "forecast_id", "actual", "prediction", "residual"
    )


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE of the issued forecasts, per SKU and model."""
    return backtest.evaluate_forecasts(
        _load_scored_forecasts(spark, data_dir), count_as="n_days"
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by forecast horizon."""
    return forecast_log.error_by_horizon(
        _read_forecast_log(spark, data_dir), load_daily_sales(spark, data_dir)
    )


def sale_season_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast bias inside and outside the sale season."""
    return forecast_log.sale_season_bias(_load_scored_forecasts(spark, data_dir))


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate forecast error quantiles per category and model."""
    return forecast_log.error_quantiles(_load_scored_forecasts(spark, data_dir))


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile SKU and category forecasts so that the SKUs sum to their category total."""
    sales = load_daily_sales(spark, data_dir)
    catalog = read_table(spark, data_dir, "sku_catalog")
    return forecast_log.reconcile_forecasts(
        _read_forecast_log(spark, data_dir), sales, catalog
    )


def select_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest metrics per SKU, which are used for planning."""
    return metrics.select_model_metrics(read_table(spark, data_dir, "saved_metrics"))


def model_skill_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each model beats the naive baseline, per category."""
    saved_metrics = read_table(spark, data_dir, "saved_metrics")
    return metrics.skill_by_category(
        saved_metrics, read_table(spark, data_dir, "sku_catalog")
    )


def export_metrics_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metrics CSV used for planning, then read it back and return it."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/metrics.csv"
    saved_metrics = metrics.deduplicate_metrics(
        read_table(spark, data_dir, "saved_metrics")
    )
    csv_files.write_metrics_csv(saved_metrics, path)
    return csv_files.read_metrics_csv(spark, path, row_numbers=True, multiline=True)


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_log.scored_forecasts(
        _read_forecast_log(spark, data_dir), load_daily_sales(spark, data_dir)
    )
