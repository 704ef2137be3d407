"""The four stages from sales to stock plan, and the pipelines that run them.

Each stage overwrites only its own outputs in ``out_dir``:

``daily_sales.csv``             one row per SKU and day
``demand_trend.parquet``        each SKU's seven-row moving average
``weekday_profile.parquet``     each SKU's mean per weekday
``category_summary.parquet``    volume and variability per category
``holdout_forecasts.parquet``   every model's test predictions
``forecast_vs_actual.parquet``  the planning model's test predictions and residuals
``metrics.csv``                 MAE, RMSE and MAPE per SKU and model
``demand_uncertainty.parquet``  the unrounded inputs to the plan
``stock_plan.csv``              safety stock, reorder point and order quantity
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import (
    DEFAULT_FEATURES,
    DEFAULT_POLICY,
    FOREST,
    NAIVE,
    TEST_FRACTION,
    FeatureSpec,
    InventoryPolicy,
)
from replenish.models.ensembles import STANDARD_MODELS, backtest_forecasts
from replenish.models.per_sku import Model, NaiveBaseline
from replenish.operators import inventory
from replenish.operators.backtest import evaluate_forecasts, forecast_vs_actual
from replenish.operators.metrics import deduplicate_metrics
from replenish.operators.orders import daily_sales_from_orders
from replenish.operators.panel import sku_series
from replenish.operators.profiling import DemandProfile, demand_profile
from replenish.scaling import cached
from replenish.schemas import SALES_COLUMNS
from replenish.sources import csv_files
from replenish.sources.folders import check_safe_to_overwrite, write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings. Safety stock uses ``planning_model``'s error even if another scores better."""

    models: Sequence[Model] = STANDARD_MODELS
    planning_model: str = FOREST
    features: FeatureSpec = DEFAULT_FEATURES
    test_fraction: float = TEST_FRACTION
    policy: InventoryPolicy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        if self.planning_model not in [model.name for model in self.models]:
            raise ValueError(
                f"the planning model {self.planning_model!r} is not being backtested"
            )


STANDARD_RUN = RunSettings()
NAIVE_RUN = RunSettings(models=(NaiveBaseline(),), planning_model=NAIVE)


class SalesSummary(NamedTuple):
    n_rows: int
    n_skus: int


class RunResult(NamedTuple):
    counts: SalesSummary
    metrics: DataFrame
    plan: DataFrame


def publish_sales(sales: DataFrame, out_dir: str) -> SalesSummary:
    """Write the daily sales CSV for downstream stages, and return its row and SKU counts."""
    path = f"{out_dir}/daily_sales.csv"
    csv_files.write_sales_csv(sales, path)
    counts = SalesSummary(*sales.agg(F.count("*"), F.count_distinct("sku_id")).first())
    log.info("wrote %d sales rows of %d SKUs to %s", *counts, path)
    return counts


def run_profile_stage(sales: DataFrame, out_dir: str) -> DemandProfile:
    """Write the trend, weekday and category tables."""
    profile = demand_profile(sales)
    return DemandProfile(
        write_parquet(profile.trend, f"{out_dir}/demand_trend.parquet"),
        write_parquet(profile.weekdays, f"{out_dir}/weekday_profile.parquet"),
        write_parquet(profile.categories, f"{out_dir}/category_summary.parquet"),
    )


def run_backtest_stage(
    sales: DataFrame, out_dir: str, settings: RunSettings = STANDARD_RUN
) -> DataFrame:
    """Backtest the models, write their forecasts and metrics, and return the metrics.

    The forecasts are materialized first and the other outputs are derived from them, so each model
    is fitted exactly once.
    """
    forecasts = write_parquet(
        backtest_forecasts(
            sales, settings.models, settings.features, settings.test_fraction
        ),
        f"{out_dir}/holdout_forecasts.parquet",
    )
    planning_forecasts = forecast_vs_actual(forecasts, settings.planning_model)
    write_parquet(planning_forecasts, f"{out_dir}/forecast_vs_actual.parquet")
    metrics = evaluate_forecasts(forecasts, digits=2)
    csv_files.write_metrics_csv(metrics, f"{out_dir}/metrics.csv")
    return metrics


def run_planning_stage(
    sales: DataFrame | str,
    metrics: DataFrame | str,
    out_dir: str,
    policy: InventoryPolicy = DEFAULT_POLICY,
    model: str = FOREST,
    multiline: bool = False,
) -> DataFrame:
    """Write the stock plan CSV, and return the plan with the ``sigma_source`` of each row.

    Each input is a DataFrame or the path of a CSV file, in which ``multiline`` allows quoted line
    breaks. Conflicting metrics for any SKU and model fail the job before an existing plan is
    overwritten.
    """
    if isinstance(sales, str):
        raw_sales = csv_files.read_sales_csv(
            SparkSession.active(), sales, multiline=multiline
        )
        sales = sku_series(raw_sales)
    if isinstance(metrics, str):
        metrics = csv_files.read_metrics_csv(
            sales.sparkSession, metrics, multiline=multiline
        )
    deduplicate_metrics(metrics).count()
    demand = inventory.demand_uncertainty(
        inventory.sku_demand_stats(sales), metrics, model
    )
    demand = write_parquet(demand, f"{out_dir}/demand_uncertainty.parquet")
    plan = inventory.plan_stock(demand, policy, keep=["sigma_source"])
    csv_files.write_plan_csv(plan, f"{out_dir}/stock_plan.csv")
    return plan


def run_pipeline(
    raw_sales: DataFrame, out_dir: str, settings: RunSettings = STANDARD_RUN
) -> RunResult:
    """Run all four stages on raw daily sales."""
    check_safe_to_overwrite(f"{out_dir}/daily_sales.csv", source=raw_sales)
    with cached(sku_series(raw_sales.select(SALES_COLUMNS))) as sales:
        run_profile_stage(sales, out_dir)
        return _run_stages(sales, out_dir, settings)


def run_from_orders(
    order_lines: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    settings: RunSettings = NAIVE_RUN,
) -> RunResult:
    """Build daily sales, metrics and a stock plan from the raw order log."""
    with cached(daily_sales_from_orders(order_lines, catalog)) as sales:
        return _run_stages(sales, out_dir, settings)


def _run_stages(sales: DataFrame, out_dir: str, settings: RunSettings) -> RunResult:
    counts = publish_sales(sales, out_dir)
    metrics = run_backtest_stage(sales, out_dir, settings)
    plan = run_planning_stage(
        sales, metrics, out_dir, settings.policy, settings.planning_model
    )
    return RunResult(counts, metrics, plan)
