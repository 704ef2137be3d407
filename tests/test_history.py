"""Tests for building, cleaning and profiling the daily sales table."""

import datetime
import itertools

import pytest
from pyspark.errors import SparkRuntimeException

from replenish.operators import panel, profiling
from tests.helpers import (
    assert_rows_equal,
    day,
    get_physical_plan,
    collect_sorted,
    make_sales_rows,
    table,
)


def test_transactions_are_aggregated_daily_with_gaps_filled(spark):
    def make_timestamp(offset, hour):
        return datetime.datetime.combine(day(offset), datetime.time(hour))

    rows = [
        (7, make_timestamp(0, 9), "Toys", 2.0),
        (7, make_timestamp(0, 23), "Toys", 3.0),
        (7, make_timestamp(2, 0), "Toys", 7.0),
    ]
    rows += [
        (8, make_timestamp(5, 1), None, None),
        (None, make_timestamp(0, 1), "Toys", 1.0),
        (7, None, "Toys", 1.0),
    ]
    transactions_df = table(
        spark, rows, "item INT, at TIMESTAMP_NTZ, shelf STRING, n DOUBLE"
    )
    grid_df = panel.daily_sales_grid(
        transactions_df, date="at", sku="item", category="shelf", units="n"
    )
    assert_rows_equal(
        grid_df, [*make_sales_rows("7", [5, 0, 7]), (day(5), "8", None, 0)]
    )


def test_fill_gaps_forward_fills_category(spark):
    rows = [
        (day(0), "a", None, 1),
        (day(2), "a", "Toys", None),
        (day(3), "a", None, -2),
    ]
    filled_df = panel.fill_gaps(table(spark, [*rows, (day(5), "a", "Tools", 4)]))
    assert collect_sorted(
        filled_df.filter("is_filled"), "date", "category", "units_sold"
    ) == [
        (day(1), None, 0),
        (day(4), "Toys", 0),
    ]


@pytest.mark.parametrize("without_copies", [panel.sku_series, panel.distinct_days])
def test_drops_duplicates_and_null_keys(spark, without_copies):
    rows = [
        *make_sales_rows("a", [1, None], category=None),
        *make_sales_rows("a ", [1]),
    ]
    raw_df = table(
        spark, rows * 5 + [(None, "a", "Toys", 1), (day(0), None, "Toys", 1)]
    )
    assert_rows_equal(without_copies(raw_df), rows)


def test_sku_series_presorts_interleaved_skus_and_orders_each_by_date(spark):
    rows_by_sku = {
        f"s{n}": make_sales_rows(f"s{n}", range(20, 0, -1)) for n in range(300)
    }
    interleaved_rows = sorted(
        2 * [row for rows in rows_by_sku.values() for row in rows]
    )
    columns = ["date", "sku_id", "category", "units_sold"]
    sales_df = panel.sku_series(table(spark, interleaved_rows).select(columns[::-1]))
    assert sales_df.columns == columns[::-1]
    assert (
        "Sort [pmod(hash(sku_id"
        in get_physical_plan(sales_df).partition("partial_collect_set")[2]
    )
    sku_groups = itertools.groupby(
        sales_df.select(columns).collect(), key=lambda row: row.sku_id
    )
    assert sorted((sku, [*map(tuple, rows)]) for sku, rows in sku_groups) == sorted(
        rows_by_sku.items()
    )


def test_conflicting_daily_rows_raise_and_fail_grain_audit(spark):
    sales_df = table(spark, make_sales_rows("a", [1]) + make_sales_rows("a", [2]))
    with pytest.raises(SparkRuntimeException, match="different rows for one day of a"):
        panel.sku_series(sales_df).collect()
    audit = collect_sorted(
        panel.grain_audit(sales_df),
        "n_days",
        "repeated_rows",
        "missing_days",
        "is_clean",
    )
    assert audit == [(1, 1, 0, False)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejects_malformed_dates(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    parsed_df = panel.parse_dates(
        table(spark, [("2024-01-02",), (None,)], "date STRING")
    )
    assert_rows_equal(parsed_df, [(day(1),), (None,)])
    with pytest.raises(SparkRuntimeException, match="malformed date: 2023-02-29"):
        panel.parse_dates(table(spark, [("2023-02-29",)], "date STRING")).collect()


def test_as_sales_casts_columns_and_rejects_fractional_units(spark):
    def cast_to_sales(*units):
        schema = (
            "units_sold DOUBLE, sku_id INT, note STRING, category STRING, date STRING"
        )
        rows = [
            (units_sold, 7, "x", "Toys", str(day(i)))
            for i, units_sold in enumerate(units)
        ]
        return panel.as_sales(table(spark, rows, schema))

    assert_rows_equal(
        cast_to_sales(12.0, float("nan"), None), make_sales_rows("7", [12, None, None])
    )
    with pytest.raises(SparkRuntimeException, match="malformed units_sold: 2.5"):
        cast_to_sales(2.5).collect()


def test_sort_series_orders_by_sku_then_date(spark):
    rows = make_sales_rows("B", [1, 2]) + make_sales_rows("a", [3, 4])
    assert [
        tuple(row) for row in panel.sort_series(table(spark, rows[::-1])).collect()
    ] == rows


def test_trend_includes_current_row_and_requires_full_window(spark):
    trend_df = profiling.demand_trend(
        table(spark, make_sales_rows("a", [*range(1, 9), None]))
    )
    assert [value for _, value in collect_sorted(trend_df, "date", "trend_7")] == [
        None
    ] * 6 + [4, 5, None]


def test_missing_weekdays_have_null_mean(spark):
    profile_df = profiling.weekday_profile(
        table(spark, make_sales_rows("a", [1, 2, 3, 4, 5]))
    )
    weekday_rows = collect_sorted(profiling.complete_weekdays(profile_df))
    assert weekday_rows[4:] == [
        ("a", 4, "Friday", 1, 5.0),
        ("a", 5, "Saturday", 0, None),
        ("a", 6, "Sunday", 0, None),
    ]


def test_weekday_pivot_has_one_column_per_requested_sku(spark):
    sales_df = table(
        spark,
        make_sales_rows("a.1", range(14))
        + make_sales_rows("b", [9])
        + make_sales_rows("c", [1]),
    )
    pivot_df = profiling.weekday_pivot(
        profiling.weekday_profile(sales_df), ["b", "a.1", "absent"]
    )
    assert pivot_df.columns == ["day_of_week", "weekday_name", "b", "a.1", "absent"]
    assert collect_sorted(pivot_df)[::6] == [
        (0, "Monday", 9.0, 3.5, None),
        (6, "Sunday", None, 9.5, None),
    ]


@pytest.mark.parametrize("level", [10, 10**15])
def test_exactly_three_standard_deviations_is_not_a_spike(spark, level):
    baseline = [level + delta for delta in [7, -7, 3, -3] + [0] * 26]
    rows = make_sales_rows("on", [*baseline, level + 6]) + make_sales_rows(
        "past", [*baseline, level - 7]
    )
    spikes_df = profiling.demand_spikes(table(spark, rows))
    assert collect_sorted(spikes_df, "sku_id", "roll_std_30", "direction") == [
        ("past", 2.0, "down")
    ]


def test_abc_volume_class_boundaries(spark):
    totals = {"a": 80, "b": 15, "c": 3, "d": 1, "e": 1, "none": 0}
    sales_df = table(
        spark, [(day(0), sku, "Toys", units) for sku, units in totals.items()]
    )
    ranking = collect_sorted(
        profiling.volume_ranking(sales_df), "sales_rank", "sku_id", "volume_class"
    )
    assert ranking == list(zip(range(1, 6), "abcde", "ABCCC"))
