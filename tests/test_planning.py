"""Tests for inventory planning, policy history, backtests and reorder alerts."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from replenish.config import BOOSTING, FOREST, NAIVE, InventoryPolicy
from replenish.operators import inventory, policies, service, stock
from tests.helpers import assert_rows_equal, day, collect_sorted, make_sales_rows, table


def metrics(spark, *rows):
    metric_rows = [(sku, model, None, rmse, None) for sku, model, rmse in rows]
    return table(spark, metric_rows, "saved_metrics")


def test_inventory_plan_with_default_policy(spark):
    totals = {"electronics": 1759, "fashion": 2859, "home": 1014}
    sales = [
        row
        for sku, total in totals.items()
        for row in make_sales_rows(sku, [total] + [0] * 9)
    ]
    rmse_rows = [
        (sku, FOREST, rmse) for sku, rmse in zip(totals, [64.68, 101.64, 17.76])
    ]
    assert collect_sorted(
        inventory.inventory_plan(table(spark, sales), metrics(spark, *rmse_rows))
    ) == [
        ("electronics", 175.9, 64.7, 238, 1117, 896, 0.95, 5),
        ("fashion", 285.9, 101.6, 374, 1803, 1142, 0.95, 5),
        ("home", 101.4, 17.8, 65, 572, 680, 0.95, 5),
    ]


def test_plan_without_metrics_uses_sales_stddev_and_rounds_last(spark):
    plan = inventory.inventory_plan(
        table(spark, make_sales_rows("ramp", range(1, 41))), metrics(spark)
    )
    assert collect_sorted(plan) == [("ramp", 20.5, 11.7, 43, 145, 306, 0.95, 5)]


def test_undefined_plan_values_are_null(spark):
    sales = (
        make_sales_rows("single", [8])
        + make_sales_rows("failed", [7, 9])
        + make_sales_rows("returns", [-2, -2])
    )
    metrics_df = metrics(spark, ("failed", FOREST, None), ("delisted", FOREST, 1.0))
    plan = inventory.inventory_plan(
        table(spark, sales + make_sales_rows("unknown", [None])), metrics_df
    )
    assert collect_sorted(
        plan, "sku_id", "forecast_rmse", *inventory.QUANTITY_COLUMNS
    ) == [
        ("failed", None, None, None, 191),
        ("returns", 0, 0, -10, None),
        ("single", None, None, None, 191),
        ("unknown", None, None, None, None),
    ]


def test_plan_rejects_conflicting_metrics_but_allows_exact_duplicates(spark):
    sales = table(spark, make_sales_rows("a", [1, 2]))
    row = ("a", FOREST, 3.0)
    assert len(inventory.inventory_plan(sales, metrics(spark, row, row)).collect()) == 1
    with pytest.raises(
        SparkRuntimeException, match="conflicting metrics for a, RandomForest"
    ):
        inventory.inventory_plan(
            sales, metrics(spark, row, ("a", FOREST, None))
        ).collect()


def test_inventory_plan_with_custom_policy_and_model(spark):
    policy = InventoryPolicy(
        lead_time_days=4, service_level=0.25, order_cost=10, holding_cost=73
    )
    metrics_df = metrics(spark, ("a", FOREST, 1.0), ("a", NAIVE, 100.0))
    plan = inventory.inventory_plan(
        table(spark, make_sales_rows("a", [100])), metrics_df, policy, NAIVE
    )
    assert collect_sorted(plan) == [("a", 100, 100, -135, 265, 100, 0.25, 4)]


def test_best_model_plan_prefers_simpler_model_on_tie(spark):
    metrics_df = metrics(
        spark, ("a", BOOSTING, 2.0), ("a", FOREST, 2.0), ("a", "other", 1.0)
    )
    plan = inventory.best_model_plan(
        table(spark, make_sales_rows("a", [1])), metrics_df
    )
    assert collect_sorted(plan, "model") == [(FOREST,)]


def test_monthly_plan_history_uses_policy_as_of_month_end(spark):
    sales = table(spark, [(day(n), "a", "Toys", 5) for n in (0, 31, 100)])
    versions = [(9, "a", day(31), 1), (2, "a", day(59), 1), (3, "a", day(60), 1)]
    versions += [(4, "a", day(61), -1), (5, "a", day(121), 1)]
    history = policies.monthly_plan_history(
        sales, table(spark, versions, "inventory_policies")
    )
    policy_by_month = dict(collect_sorted(history, "month_end", "policy_id"))
    assert policy_by_month == {day(30): None, day(59): 2, day(120): 3}


def test_backtest_order_arrives_after_lead_time(spark):
    plan_schema = (
        "sku_id STRING, reorder_point_units DOUBLE, economic_order_qty_units DOUBLE"
    )
    plan = table(spark, [("a", 4.0, 6.0)], plan_schema)
    sales = table(spark, make_sales_rows("a", [6, 6, 6]))
    assert_rows_equal(
        service.reorder_rule_backtest(sales, plan, lead_time=1),
        [("a", 18, 0, 0, 3, 4.0)],
    )
    longer_lead_time_df = service.reorder_rule_backtest(sales, plan, lead_time=2)
    assert_rows_equal(longer_lead_time_df, [("a", 18, 2, 1, 2, 4 / 3)])


def test_reorder_alert_state_is_preserved_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    noon = datetime.datetime(2024, 1, 1, 12)
    counts = table(
        spark, [(i, "a", noon, i // 7 % 3, None) for i in range(100)], "stock_counts"
    )
    plan = table(spark, [("a", 1.0)], "sku_id STRING, reorder_point_units DOUBLE")
    alerts = stock.reorder_alerts(stock.get_stock_readings(counts), plan)
    assert collect_sorted(alerts, "count_id") == [(i,) for i in range(0, 100, 21)]
