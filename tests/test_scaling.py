"""Tests for physical plan scalability and the correctness of skew handling."""

import itertools
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from replenish import scaling
from replenish.operators.panel import sku_series
from replenish.queries.catalog import get_all_queries
from replenish.sources.stored import row_changes
from replenish.sources.tables import read_table
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted, table

QUERIES = get_all_queries()


@pytest.fixture
def large_plans(configure):
    """Disable automatic broadcast joins and AQE to simulate query plans for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "demand_spikes",
        "feature_matrix",
        "fill_sales_gaps",
        "long_window_features",
        "next_day_features",
        "weekday_profile",
    ],
)
def test_series_queries_shuffle_once_and_avoid_python_udfs(
    spark, shop, large_plans, capsys, name
):
    df = QUERIES[name](spark, shop)
    assert get_physical_plan(df).count("Exchange") == 1
    assert not re.search("Python|Pandas", get_physical_plan(df))
    df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("name", ["refresh_features", "refresh_plan"])
def test_refresh_filters_out_unchanged_skus_before_shuffle(
    spark, shop, large_plans, monkeypatch, name
):
    plans = []

    def row_changes_spy(before, after, key):
        plans.append(get_physical_plan(after))
        return row_changes(before, after, key)

    monkeypatch.setattr("replenish.plans.upkeep.row_changes", row_changes_spy)
    QUERIES[name](spark, shop)
    (plan,) = plans
    before_first_shuffle = plan[plan.index("partial_collect_set") :].partition(
        "FileScan"
    )[0]
    assert re.search("BroadcastHashJoin.*LeftSemi", before_first_shuffle)
    assert "Exchange" not in before_first_shuffle


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(QUERIES["demand_drift"](spark, shop))
    assert "GreaterThan(units,0)" in plan
    assert not re.search("note|channel|category", plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, large_plans, how
):
    key = F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 9)
    skewed_df = spark.range(3000).withColumn("key", key)
    lookup = table(
        spark, [(key, str(key)) for key in range(7)], "key BIGINT, label STRING"
    )
    salted = scaling.salted_join(
        skewed_df, lookup, ["key"], "id", how, rows_per_salt=50, max_hot_keys=3
    )
    assert_rows_equal(salted, skewed_df.join(lookup, "key", how).collect())
    assert max(salted.rdd.glom().map(len).collect()) < 1000


def test_running_totals_span_partitions_and_reset_per_group(spark, large_plans):
    values = random.Random(0).choices(range(-5, 50), k=300)
    rows = [("big", i, value) for i, value in enumerate(values)] + [("small", 0, 7)]
    df = table(spark, rows, "g STRING, i INT, v INT")
    totals = scaling.running_totals(df, ["i"], {"upto": F.col("v")}, by=["g"])
    assert totals.select(scaling.RANGE_PARTITION_COL).distinct().count() == 8
    cumulative_sums = enumerate(itertools.accumulate(values))
    expected = [
        ("big", i, running_total, sum(values)) for i, running_total in cumulative_sums
    ]
    assert collect_sorted(totals, "g", "i", "upto", "upto_overall") == [
        *expected,
        ("small", 0, 7, 7),
    ]


def test_exact_median(spark, large_plans):
    rng = random.Random(1)
    group_specs = itertools.product((1, 2, 4, 101, 400), (2, 900))
    groups = [
        [rng.randrange(spread) / 4 for _ in range(size)] for size, spread in group_specs
    ]
    rows = [(g, value) for g, values in enumerate(groups) for value in [*values, None]]
    medians = scaling.exact_median(table(spark, rows, "g INT, v DOUBLE"), "v", ["g"])
    assert_rows_equal(
        medians, list(enumerate(map(statistics.median, groups))), tolerance=0
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_day_index",
        "export_sales_csv",
        "load_sales_csv",
        "rejected_sales_lines",
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_shop, large_plans, monkeypatch, name
):
    expected = QUERIES[name](spark, awkward_shop).collect()
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    assert_rows_equal(QUERIES[name](spark, awkward_shop), expected)
