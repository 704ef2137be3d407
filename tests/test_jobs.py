"""Tests for batch job outputs, failure handling and idempotency."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from replenish.config import NAIVE
from replenish.operators.corrections import apply_updates
from replenish.operators.features import build_features, next_day_features
from replenish.operators.panel import sku_series
from replenish.operators.seller_files import validate_lines, summarize_files
from replenish.plans import stages, upkeep
from replenish.plans.loading import load_seller_files
from replenish.sources.csv_files import read_metrics_csv, read_sales_csv
from replenish.sources.tables import read_table
from tests.helpers import (
    connect_duckdb,
    read_csv_lines,
    day,
    collect_sorted,
    make_sales_rows,
    table,
)

SALES_ROWS = (
    make_sales_rows("a", [n % 11 for n in range(90)])
    + make_sales_rows("b", range(31))
    + make_sales_rows("c", [4, 6])
)


def read_outputs(spark, output_dir):
    return {
        path.name: (
            read_csv_lines(path)
            if path.suffix == ".csv"
            else collect_sorted(spark.read.parquet(str(path)))
        )
        for path in Path(output_dir).iterdir()
    }


def make_updates_df(spark, *rows):
    update_rows = [
        (update_id, None, change_type, day(offset), "a", "Toys", units)
        for update_id, change_type, offset, units in rows
    ]
    return table(spark, update_rows, "sales_updates")


def test_run_from_orders_is_idempotent(spark, awkward_shop, folder):
    inputs = [
        read_table(spark, awkward_shop, name) for name in ("order_lines", "sku_catalog")
    ]
    counts = stages.run_from_orders(*inputs, folder).counts
    outputs = read_outputs(spark, folder)
    assert counts == (
        len(outputs["daily_sales.csv"][1]),
        len(outputs["stock_plan.csv"][1]),
    )
    stages.run_from_orders(*inputs, folder)
    assert read_outputs(spark, folder) == outputs


def test_pipeline_does_not_overwrite_its_input(spark, tmp_path):
    output_dir = str(tmp_path / "with a blank")
    stages.publish_sales(table(spark, SALES_ROWS), output_dir)
    outputs = read_outputs(spark, output_dir)
    with pytest.raises(FileExistsError, match="own input"):
        stages.run_pipeline(
            read_sales_csv(spark, f"{output_dir}/daily_sales.csv"), output_dir
        )
    assert read_outputs(spark, output_dir) == outputs


def test_conflicting_metrics_for_any_model_raise_and_preserve_existing_plan(
    spark, folder
):
    rows = [("a", NAIVE, 1.0, 1.0, 1.0), ("a", NAIVE, 1.0, 1.0, 2.0)]
    stages.run_planning_stage(
        table(spark, SALES_ROWS), table(spark, rows[:1], "saved_metrics"), folder
    )
    outputs = read_outputs(spark, folder)
    with pytest.raises(SparkRuntimeException, match="conflicting metrics"):
        stages.run_planning_stage(
            table(spark, SALES_ROWS), table(spark, rows, "saved_metrics"), folder
        )
    assert read_outputs(spark, folder) == outputs


def test_load_quarantines_invalid_lines_and_failed_strict_load_preserves_output(
    spark, folder
):
    def make_lines_df(*lines):
        numbered_lines = enumerate(["date,sku_id,category,units_sold", *lines], 1)
        return table(
            spark, [("f.csv", *line) for line in numbered_lines], "sales_csv_lines"
        )

    # Synthetic test data: a day-first date and a very long quoted field.
    invalid_line = "02/01/2024,a,Toys,2"
    long_field = 'x,"' * 50_000
    escaped_field = long_field.replace('"', '""')
    load_seller_files(make_lines_df("2024-01-05,replaced,Toys,1"), folder, strict=True)
    loaded_rows = collect_sorted(
        load_seller_files(
            make_lines_df(f'2024-01-01,a,"{escaped_field}",1', invalid_line), folder
        )
    )
    assert loaded_rows == make_sales_rows("a", [1], category=long_field)
    assert read_outputs(spark, folder)["rejected_lines.parquet"] == [
        ("f.csv", 3, "bad_date", invalid_line)
    ]
    with pytest.raises(ValueError, match="malformed date in f.csv, line 2"):
        load_seller_files(make_lines_df(invalid_line), folder, strict=True)
    assert read_outputs(spark, folder)["sales.parquet"] == loaded_rows


def test_file_summary_has_null_total_on_overflow(spark):
    lines = ["date,sku_id,category,units_sold", *[f"2024-01-01,a,,{'9' * 18}"] * 10]
    lines_df = table(
        spark, [("f.csv", *line) for line in enumerate(lines, 1)], "sales_csv_lines"
    )
    assert collect_sorted(summarize_files(lines_df, validate_lines(lines_df))) == [
        ("f.csv", 10, 0, None, day(0))
    ]


def test_merge_ignores_replayed_and_stale_updates(spark, folder):
    def merge_updates(*rows):
        sales_df = table(spark, make_sales_rows("a", [1, 2, 3]))
        merged_df = upkeep.merge_sales_updates(
            sales_df, make_updates_df(spark, *rows), folder
        )
        return collect_sorted(merged_df, "date", "units_sold", "update_id")

    updates = [(8, "upsert", 0, None), (9, "delete", 1, None), (10, "UPSERT", 2, 0)]
    assert (
        merge_updates(*updates)
        == merge_updates(*updates)
        == [(day(0), None, 8), (day(2), 3, None)]
    )
    rejected_df = upkeep.get_stored_tables(spark, folder).rejected_updates.read()
    assert collect_sorted(rejected_df, "update_id", "reason") == [
        (10, "bad_change_type")
    ]
    assert (
        merge_updates((1, "delete", 0, None), (2, "upsert", 1, 50)) == merge_updates()
    )
    assert merge_updates((11, "upsert", 1, 7))[1] == (day(1), 7, 11)


def test_append_order_days_is_idempotent(spark, awkward_shop, folder):
    sales_df, orders_df = (
        read_table(spark, awkward_shop, name) for name in ("daily_sales", "order_lines")
    )
    single_batch_rows = collect_sorted(
        upkeep.append_order_days(sales_df, orders_df, f"{folder}/at_once")
    )
    upkeep.append_order_days(
        sales_df, orders_df.filter("ordered_at < '2023-12-01'"), folder
    )
    for _ in range(2):
        assert (
            collect_sorted(upkeep.append_order_days(sales_df, orders_df, folder))
            == single_batch_rows
        )


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_shop, folder):
    sales_df = read_table(spark, awkward_shop, "daily_sales")
    updates_df = read_table(spark, awkward_shop, "sales_updates")
    upkeep.refresh_features(sales_df, updates_df.filter("update_id < 30"), folder)
    assert not upkeep.refresh_features(sales_df, updates_df, folder).isEmpty()
    stored_df = upkeep.get_stored_tables(spark, folder).features.read()
    assert collect_sorted(stored_df) == collect_sorted(
        build_features(sku_series(apply_updates(sales_df, updates_df)))
    )
    assert upkeep.refresh_features(sales_df, updates_df, folder).isEmpty()


def test_plan_refresh_writes_only_affected_skus(spark, folder):
    def run_refresh(*rows):
        sales_df = table(spark, make_sales_rows("a", [1]) + make_sales_rows("b", [2]))
        empty_metrics_df = table(spark, [], "saved_metrics")
        plan_df = upkeep.refresh_plan(
            sales_df, make_updates_df(spark, *rows), empty_metrics_df, folder
        )
        written_df = spark.read.parquet(str(max(Path(folder, "plan").iterdir())))
        return collect_sorted(
            plan_df, "sku_id", "avg_daily_demand", "refreshed"
        ), collect_sorted(written_df, "sku_id")

    assert run_refresh((1, "upsert", 0, 9)) == (
        [("a", 9, True), ("b", 2, False)],
        [("a",)],
    )
    assert run_refresh((1, "upsert", 0, 9)) == ([("a", 9, True), ("b", 2, False)], [])
    assert run_refresh((1, "upsert", 0, 9), (2, "delete", 0, None)) == (
        [("b", 2, False)],
        [("a",)],
    )
