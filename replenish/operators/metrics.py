"""Stored accuracy metrics: validation, model selection and comparison with the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import FOREST, MODEL_ORDER, NAIVE
from replenish.functions.accuracy import model_rank
from replenish.operators.backtest import ERROR_METRICS
from replenish.operators.panel import sku_categories
from replenish.scaling import exact_median, salted_join


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate to one row per SKU and model. Conflicting metrics fail the job."""
    metric_values = F.struct(*ERROR_METRICS)
    bounds = metrics.groupBy("sku_id", "model").agg(
        F.min(metric_values).alias("low"), F.max(metric_values).alias("high")
    )
    conflict_error = F.raise_error(
        F.format_string("conflicting metrics for %s, %s", "sku_id", "model")
    )
    is_consistent = F.when(F.col("low") == F.col("high"), True).otherwise(
        conflict_error
    )
    return bounds.filter(is_consistent).select("sku_id", "model", "low.*")


def select_model_metrics(metrics: DataFrame, model: str = FOREST) -> DataFrame:
    """Return the metrics for ``model``, deduplicated to one row per SKU."""
    return deduplicate_metrics(metrics.filter(F.col("model") == model))


def best_model_metrics(metrics: DataFrame) -> DataFrame:
    """Select the standard model with the lowest RMSE per SKU. Ties go to the simpler model."""
    candidates = metrics.filter(
        F.col("model").isin(*MODEL_ORDER) & F.col("rmse").isNotNull()
    )
    best_model = F.min(F.struct("rmse", model_rank(F.col("model")), "model"))
    best_per_sku = candidates.groupBy("sku_id").agg(best_model.alias("best"))
    return best_per_sku.select("sku_id", "best.model", "best.rmse")


def skill_by_category(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute win counts and median RMSE ratio against the naive model, per category and model."""
    naive_metrics = select_model_metrics(metrics, NAIVE).select(
        "sku_id", F.struct(*ERROR_METRICS).alias("naive")
    )
    baselines = naive_metrics.join(sku_categories(catalog), "sku_id")
    rmse_ratio = F.when(F.col("naive.rmse") > 0, F.col("rmse") / F.col("naive.rmse"))
    candidates = deduplicate_metrics(metrics.filter(F.col("model") != NAIVE))
    joined = salted_join(candidates, baselines, ["sku_id"], spread_by="model")

    group_keys = ["category", "model"]
    win_counts = joined.groupBy(group_keys).agg(
        F.count("*").alias("n_skus"),
        F.count_if(F.col("mae") < F.col("naive.mae")).alias("mae_wins"),
        F.count_if(F.col("rmse") < F.col("naive.rmse")).alias("rmse_wins"),
        F.count_if(F.col("mape_pct") < F.col("naive.mape_pct")).alias("mape_wins"),
    )
    medians = exact_median(
        joined.withColumn("median_rmse_ratio", rmse_ratio),
        "median_rmse_ratio",
        group_keys,
    )
    return win_counts.join(medians, group_keys, "left")
