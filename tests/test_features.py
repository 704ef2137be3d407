"""Tests for feature engineering, the holdout split and the naive backtest."""

import datetime
import random
import statistics

import pytest

from replenish.config import FeatureSpec
from replenish.operators import features
from replenish.operators.backtest import (
    naive_forecast,
    split_summary,
    time_ordered_split,
)
from replenish.operators.panel import fill_gaps
from tests.helpers import assert_rows_equal, day, collect_sorted, make_sales_rows, table

SEPTEMBER = datetime.date(2023, 9, 1)


def make_increasing_sales(n_days, sku_id="ramp"):
    return make_sales_rows(sku_id, range(1, n_days + 1), SEPTEMBER)


def make_train_test_split(spark, rows):
    return time_ordered_split(features.build_features(table(spark, rows)))


def test_first_feature_row_for_increasing_sales(spark):
    matrix = collect_sorted(
        features.feature_matrix(
            features.build_features(table(spark, make_increasing_sales(40)))
        )
    )
    assert len(matrix) == 10
    assert matrix[0][:3] == ("ramp", datetime.date(2023, 10, 1), 31.0)
    assert matrix[0][3] == pytest.approx(
        [
            30,
            29,
            28,
            24,
            17,
            27,
            23.5,
            15.5,
            2.160247,
            4.1833,
            8.803408,
            6,
            1,
            1,
            10,
            274,
            1,
        ]
    )


def test_lags_use_row_offsets_and_include_filled_gaps(spark):
    sales_df = table(spark, [(day(0), "a", "Toys", 5), (day(2), "a", "Toys", 7)])
    assert collect_sorted(features.lag_features(sales_df), "date", "lag_1")[-1] == (
        day(2),
        5.0,
    )
    assert collect_sorted(features.lag_features(fill_gaps(sales_df)), "date", "lag_1")[
        -1
    ] == (day(2), 0.0)


def test_rolling_statistics_require_full_preceding_window(spark):
    sales_df = table(spark, make_sales_rows("a", [1, 3, 5, 9, None, 1]))
    rolling_df = features.rolling_std_features(
        features.rolling_mean_features(sales_df, [3]), [3]
    )
    assert [
        row[1:]
        for row in collect_sorted(rolling_df, "date", "roll_mean_3", "roll_std_3")
    ] == [
        *[(None, None)] * 3,
        (3.0, 2.0),
        (17 / 3, pytest.approx(statistics.stdev([3, 5, 9]))),
        (None, None),
    ]


def test_outlier_outside_window_does_not_affect_rolling_statistics(spark):
    rolling_df = features.history_features(
        table(spark, make_sales_rows("a", [10**18, *[4] * 8])), [], [7]
    )
    assert collect_sorted(rolling_df, "date", "roll_mean_7", "roll_std_7")[-1] == (
        day(8),
        4.0,
        0.0,
    )


def test_drops_null_units_row_and_next_30_rows(spark):
    units = [None if n == 35 else n for n in range(1, 71)]
    feature_rows = collect_sorted(
        features.build_features(table(spark, make_sales_rows("a", units))), "units_sold"
    )
    assert [n for (n,) in feature_rows] == [31, 32, 33, 34, 66, 67, 68, 69, 70]


def test_null_category_row_is_dropped_but_used_for_lags(spark):
    rows = [
        (date, sku, None if n == 35 else category, n)
        for date, sku, category, n in make_increasing_sales(40)
    ]
    lag_by_units = dict(
        collect_sorted(
            features.build_features(table(spark, rows)), "units_sold", "lag_1"
        )
    )
    assert 35 not in lag_by_units and lag_by_units[36] == 35


def test_custom_feature_spec_drops_only_incomplete_rows(spark):
    spec = FeatureSpec(lags=(1, 9), windows=(2, 4))
    sales_df = table(
        spark, make_sales_rows("a", [None if n % 17 == 0 else n for n in range(60)])
    )
    unfiltered_df = features.history_features(sales_df, spec.lags, spec.windows)
    complete_df = features.drop_incomplete_rows(unfiltered_df)
    assert_rows_equal(
        features.build_features(sales_df, spec).select(complete_df.columns),
        complete_df.collect(),
    )


def test_features_have_no_target_or_cross_sku_leakage(spark):
    units = random.Random(1).choices(range(50), k=60)

    def collect_features(perturbed_units):
        rows = make_sales_rows(
            "a", [*units[:45], perturbed_units, *units[46:]]
        ) + make_sales_rows("b", units)
        return set(
            collect_sorted(
                features.build_features(table(spark, rows)).drop("units_sold")
            )
        )

    affected_keys = {row[:2] for row in collect_features(0) ^ collect_features(999)}
    assert affected_keys == {(day(i), "a") for i in range(46, 60)}


def test_next_day_features_match_training_features(spark):
    units = random.Random(2).choices(range(50), k=41)
    next_day_df = features.next_day_features(
        table(spark, make_sales_rows("a", units[:-1]))
    )
    training_df = features.build_features(
        table(spark, make_sales_rows("a", units))
    ).select(next_day_df.columns)
    assert collect_sorted(next_day_df) == collect_sorted(training_df)[-1:]


def test_short_and_long_series_are_split_in_time_order(spark):
    start = datetime.date(2023, 1, 1)
    rows = [
        row
        for n in (30, 31, 32, 730)
        for row in make_sales_rows(f"{n:03d}", [1] * n, start)
    ]
    summary_df = split_summary(table(spark, rows), make_train_test_split(spark, rows))
    assert collect_sorted(summary_df) == [
        ("030", 30, 0, 0, None, None, None, None),
        ("031", 30, 0, 1, None, None, *[day(30, start)] * 2),
        ("032", 30, 1, 1, *[day(30, start)] * 2, *[day(31, start)] * 2),
        ("730", 30, 595, 105, *(day(n, start) for n in (30, 624, 625, 729))),
    ]


def test_naive_forecast_predicts_one_step_ahead(spark):
    forecasts_df = naive_forecast(
        make_train_test_split(spark, make_increasing_sales(50))
    )
    assert collect_sorted(forecasts_df, "actual", "prediction") == [
        (48, 47),
        (49, 48),
        (50, 49),
    ]
