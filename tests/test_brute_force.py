"""Compare iterative and approximate queries with single-machine reference implementations."""

import collections
import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from replenish.models.regression import trend_season_regression
from replenish.operators.orders import active_skus
from replenish.queries import accuracy, exploration, planning
from replenish.queries.catalog import load_reference_sql
from tests.helpers import assert_rows_equal, connect_duckdb, day, collect_sorted, table

REFERENCE_SQL = load_reference_sql()


def load_units_by_sku(data_dir, where="units_sold IS NOT NULL"):
    query = f"SELECT DISTINCT sku_id, date, units_sold FROM daily_sales WHERE {where} ORDER BY date"
    units_by_sku = collections.defaultdict(dict)
    for sku, date, units in connect_duckdb(data_dir).sql(query).fetchall():
        units_by_sku[sku][date] = units
    return units_by_sku


def test_category_day_index(spark, any_shop):
    query = "SELECT DISTINCT * FROM daily_sales WHERE category IS NOT NULL AND units_sold >= 0"
    rows = [
        ((c, sku), (c, date), n)
        for date, sku, c, n in connect_duckdb(any_shop).sql(query).fetchall()
    ]

    def rescale(group_key_pos, weight_key_pos, weights):
        unit_totals = collections.Counter()
        weight_totals = collections.Counter()
        for row in rows:
            unit_totals[row[group_key_pos]] += row[2]
            weight_totals[row[group_key_pos]] += weights[row[weight_key_pos]]
        return {
            key: unit_totals[key] / total if total else 0.0
            for key, total in weight_totals.items()
        }

    sku_counts = collections.Counter(row[1] for row in rows)
    index = dict.fromkeys(sku_counts, 1.0)
    for _ in range(10):
        index = rescale(1, 0, rescale(0, 1, index))
    expected = [(*key, sku_counts[key], value) for key, value in index.items()]
    assert_rows_equal(exploration.category_day_index(spark, any_shop), expected)


def test_budget_limited_order_qty(spark, any_shop):
    query = "SELECT sku_id, unit_cost FROM sku_catalog WHERE unit_cost > 0"
    costs = dict(connect_duckdb(any_shop).sql(query).fetchall())
    mean_demand = {
        sku: np.mean(list(daily_units.values()))
        for sku, daily_units in load_units_by_sku(any_shop).items()
    }
    skus = [sku for sku in costs if mean_demand.get(sku, 0) > 0]

    def compute_order_qty(sku, multiplier):
        return math.sqrt(
            2 * 365 * mean_demand[sku] * 50 / (8 + multiplier * costs[sku])
        )

    def compute_capital(multiplier):
        return sum(costs[sku] * compute_order_qty(sku, multiplier) / 2 for sku in skus)

    low, high = 0.0, 1e6
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_capital(mid) > 0.8 * compute_capital(0)
            else (low, mid)
        )
    expected = [
        (sku, compute_order_qty(sku, 0), compute_order_qty(sku, low), low)
        for sku in skus
    ]
    assert_rows_equal(
        planning.budget_limited_order_qty(spark, any_shop), expected, tolerance=1e-12
    )


def test_trend_season_regression(spark, any_shop):
    promo_strength = {
        row[1]: row[4]
        for row in connect_duckdb(any_shop)
        .sql(REFERENCE_SQL["tag_promo_days"])
        .fetchall()
    }
    expected = []
    for sku, daily_units in load_units_by_sku(any_shop).items():
        if len(daily_units) >= 30:
            start_date = min(daily_units)
            x = np.array(
                [
                    (1, (d - start_date).days, d.weekday() >= 5, promo_strength[d])
                    for d in daily_units
                ]
            )
            feature_indices = [0, *np.flatnonzero(np.ptp(x, axis=0))]
            coefs = dict(
                zip(
                    feature_indices,
                    np.linalg.lstsq(x[:, feature_indices], list(daily_units.values()))[
                        0
                    ],
                )
            )
            expected.append((sku, len(daily_units), *map(coefs.get, range(4))))
    assert_rows_equal(
        exploration.trend_season_regression(spark, any_shop), expected, tolerance=1e-8
    )


def test_regression_returns_nulls_for_collinear_weekends_and_promotions(spark):
    october = [day(i, datetime.date(2024, 10, 1)) for i in range(15)]
    dates = [d for d in map(day, range(10, 70)) if d.weekday() < 5]
    dates += [d for d in october if d.weekday() >= 5]
    sales_df = table(spark, [(date, "a", "Toys", i) for i, date in enumerate(dates)])
    assert_rows_equal(
        trend_season_regression(sales_df), [("a", len(dates), None, None, None, None)]
    )


def assert_quantiles(df, values_by_group, probabilities):
    actual = {
        row[: -len(probabilities) - 1]: row[-len(probabilities) - 1 :]
        for row in collect_sorted(df)
    }
    assert actual and actual.keys() == values_by_group.keys()
    for group, (count, *quantiles) in actual.items():
        values = np.array(values_by_group[group])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles):
            assert np.mean(values <= quantile) >= probability - 0.005
            assert np.mean(values < quantile) <= probability + 0.005


def test_lead_time_demand_quantiles(spark, any_shop):
    categories = dict(
        connect_duckdb(any_shop)
        .sql("SELECT sku_id, category FROM sku_catalog")
        .fetchall()
    )
    demand_ratios = collections.defaultdict(list)
    for sku, daily_units in load_units_by_sku(any_shop).items():
        mean = sum(daily_units.values()) / len(daily_units)
        for date in daily_units:
            window = [daily_units.get(day(i, date)) for i in range(5)]
            if mean > 0 and categories.get(sku) is not None and None not in window:
                demand_ratios[(categories[sku],)].append(sum(window) / (5 * mean))
    quantiles_df = planning.approx_lead_time_demand(spark, any_shop)
    assert_quantiles(quantiles_df, demand_ratios, [0.5, 0.95, 0.99])


def test_forecast_error_quantiles(spark, any_shop):
    query = f"""
        SELECT category, model, list(units_sold - prediction)
        FROM ({REFERENCE_SQL["stack_models"]}) JOIN (SELECT DISTINCT * FROM daily_sales) USING (sku_id, date)
        WHERE is_latest AND category IS NOT NULL AND units_sold IS NOT NULL
        GROUP BY ALL
    """
    errors = {row[:2]: row[2] for row in connect_duckdb(any_shop).sql(query).fetchall()}
    quantiles_df = accuracy.approx_forecast_error_quantiles(spark, any_shop)
    assert_quantiles(quantiles_df, errors, [0.05, 0.5, 0.95])


def test_active_sku_counts_are_exact_within_sketch_capacity(spark, any_shop):
    query = """
        SELECT ordered_at::DATE, list(DISTINCT sku_id), count(DISTINCT order_id)
        FROM order_lines
        WHERE sku_id IS NOT NULL AND ordered_at IS NOT NULL AND units > 0
        GROUP BY ALL
    """
    daily_rows = connect_duckdb(any_shop).sql(query).fetchall()

    def get_trailing_skus(end_date):
        return {
            sku
            for date, skus, _ in daily_rows
            if 0 <= (end_date - date).days < 30
            for sku in skus
        }

    expected = [
        (date, len(skus), n_orders, len(get_trailing_skus(date)))
        for date, skus, n_orders in daily_rows
    ]
    assert_rows_equal(exploration.approx_active_skus(spark, any_shop), expected)


def test_high_cardinality_sku_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    orders_df = spark.range(200_000).select(
        F.col("id").alias("order_id"),
        F.col("id").cast("string").alias("sku_id"),
        F.date_add(F.lit(day(0)), (F.col("id") >= 80_000).cast("int")).alias(
            "ordered_at"
        ),
        F.lit(1).alias("units"),
    )
    estimates = collect_sorted(active_skus(orders_df))
    assert estimates[1][1:] == pytest.approx((120_000, 120_000, 200_000), rel=0.03)
    assert (
        collect_sorted(
            active_skus(orders_df.union(orders_df.filter("id > 999")).repartition(3))
        )
        == estimates
    )
