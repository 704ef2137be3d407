"""Tests for column expressions and config validation."""

import datetime
import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replenish.config import FeatureSpec, InventoryPolicy, Promotion
from replenish.functions import accuracy, calendar, stock
from replenish.functions.moments import Moments
from replenish.functions.rounding import round_half_even
from tests.helpers import assert_rows_equal, day, table


def evaluate_expression(spark, expression, values, data_type):
    df = table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


@pytest.mark.parametrize("year", [2023, 2024])
def test_sale_season_and_promotion_boundaries(spark, year):
    expected_by_mmdd = {
        930: (0, 0.0),
        1001: (1, 1.0),
        1015: (1, 1.0),
        1016: (1, 0.0),
        1019: (1, 0.0),
        1020: (1, 1.0),
        1105: (1, 1.0),
        1106: (0, 0.0),
        1224: (0, 0.0),
        1225: (1, 0.6),
        101: (1, 0.6),
        102: (0, 0.0),
    }
    dates = [datetime.date(year, mmdd // 100, mmdd % 100) for mmdd in expected_by_mmdd]
    flags = evaluate_expression(spark, calendar.is_sale_season, dates, "DATE")
    strengths = evaluate_expression(spark, calendar.promo_strength, dates, "DATE")
    assert list(zip(flags, strengths)) == list(expected_by_mmdd.values())


def test_year_has_44_sale_days_and_40_promotion_days(spark):
    dates = [day(i, datetime.date(2023, 1, 1)) for i in range(365)]
    strengths = evaluate_expression(spark, calendar.promo_strength, dates, "DATE")
    assert sum(evaluate_expression(spark, calendar.is_sale_season, dates, "DATE")) == 44
    assert (strengths.count(1.0), strengths.count(0.6)) == (32, 8)


def test_overlapping_promotions_use_max_strength(spark):
    promotions = (Promotion(102, 102, 0.9), Promotion(1230, 103, 0.2))
    dates = [day(i) for i in range(4)]
    strengths = evaluate_expression(
        spark, lambda d: calendar.promo_strength(d, promotions), dates, "DATE"
    )
    assert strengths == [0.2, 0.9, 0.2, 0.0]


def test_weeks_start_on_monday(spark):
    week = [day(i) for i in range(7)]
    assert evaluate_expression(spark, calendar.day_of_week, week, "DATE") == list(
        range(7)
    )
    assert evaluate_expression(spark, calendar.is_weekend, week, "DATE") == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert evaluate_expression(spark, calendar.weekday_name, week[::6], "DATE") == [
        "Monday",
        "Sunday",
    ]


def test_ties_round_to_even(spark):
    assert evaluate_expression(
        spark, round_half_even, [2.5, 3.5, -2.5, None], "DOUBLE"
    ) == [2, 4, -2, None]
    rounded = evaluate_expression(
        spark, lambda x: round_half_even(x, 2), [2.665, 2.675], "DOUBLE"
    )
    assert rounded == [2.66, 2.68]
    assert str(evaluate_expression(spark, round_half_even, [-0.3], "DOUBLE")) == "[0.0]"


def test_zero_actuals_are_included_in_mae_and_rmse_but_not_mape(spark):
    rows = [
        ("some", 0, 5),
        ("some", 10, 12),
        ("some", 20, 15),
        ("all", 0, 1),
        ("all", 0, 1),
    ]
    y_true, y_pred = F.col("y"), F.col("p")
    grouped = table(spark, rows, "zeros STRING, y INT, p INT").groupBy("zeros")
    metrics_df = grouped.agg(
        accuracy.mae(y_true, y_pred),
        accuracy.rmse(y_true, y_pred),
        accuracy.mape(y_true, y_pred),
    )
    assert_rows_equal(
        metrics_df, [("some", 4.0, 18**0.5, 22.5), ("all", 1.0, 1.0, None)]
    )


def test_service_level_z_matches_normal_quantile(spark):
    levels = [
        1e-300,
        1e-12,
        0.001,
        0.074,
        0.075,
        0.4,
        0.5,
        0.9,
        0.925,
        0.95,
        0.99,
        1 - 1e-15,
    ]
    expected = [statistics.NormalDist().inv_cdf(level) for level in levels]
    quantiles = evaluate_expression(spark, stock.service_level_z, levels, "DOUBLE")
    assert quantiles == pytest.approx(expected, 1e-14)
    assert (
        evaluate_expression(
            spark, stock.service_level_z, [0.0, 1.0, 95.0, None], "DOUBLE"
        )
        == [None] * 4
    )


def test_economic_order_qty_is_null_for_negative_demand(spark):
    quantities = evaluate_expression(
        spark, stock.economic_order_qty, [-1.0, 0.0, 8.0, None], "DOUBLE"
    )
    assert quantities == [None, 0.0, 10.0, None]


def test_replenishment_brings_inventory_strictly_above_reorder_point(spark):
    def compute_order_qty(inventory_position):
        return stock.replenishment_order_qty(
            inventory_position, F.lit(20.0), F.lit(10.0)
        )

    assert evaluate_expression(
        spark, compute_order_qty, [21, 20, 11, 10, -1], "BIGINT"
    ) == [0, 10, 10, 20, 30]


UNITS_STRATEGY = (
    st.integers(-50, 50)
    | st.integers(2**20 - 2, 2**20 + 2)
    | st.integers(-(10**17), 10**17)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(UNITS_STRATEGY, min_size=2, max_size=40), min_size=1, max_size=20)
)
@example([[7] * 49, [10**17] * 30, [10**17, 10**17 + 1], [10**18 - 1, 0, 0], [-3, -4]])
def test_moments_are_exact_at_any_magnitude(spark, groups):
    rows = [(i, value) for i, group in enumerate(groups) for value in [*group, None]]
    moments = Moments.of(F.col("x"))
    result = (
        table(spark, rows, "i INT, x BIGINT")
        .groupBy("i")
        .agg(moments.mean, moments.std)
    )
    expected = [
        (i, statistics.mean(g), statistics.stdev(g)) for i, g in enumerate(groups)
    ]
    assert_rows_equal(result, expected, tolerance=1e-15)


@pytest.mark.parametrize(
    ("setting", "values"),
    [
        (InventoryPolicy, {"service_level": 1.0}),
        (InventoryPolicy, {"service_level": 0.0}),
        (InventoryPolicy, {"service_level": float("nan")}),
        (InventoryPolicy, {"holding_cost": 0}),
        (InventoryPolicy, {"lead_time_days": -1}),
        (InventoryPolicy, {"lead_time_days": 2.5}),
        (InventoryPolicy, {"order_cost": -1}),
        (FeatureSpec, {"lags": (0,)}),
        (FeatureSpec, {"lags": (1, 1)}),
        (FeatureSpec, {"windows": (1,)}),
        (Promotion, {"start_mmdd": 230, "end_mmdd": 301}),
    ],
)
def test_rejects_invalid_config(setting, values):
    with pytest.raises(ValueError):
        setting(**values)
