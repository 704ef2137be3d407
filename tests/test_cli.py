"""End-to-end tests for the CLI."""

import os
import shutil

import pytest

from replenish.cli import main
from replenish.plans.stages import run_planning_stage
from replenish.queries.history import publish_daily_sales
from replenish.sources.csv_files import read_plan_csv
from tests.helpers import (
    read_csv_lines,
    collect_sorted,
    make_sales_rows,
    make_weekly_units,
)


@pytest.fixture
def sales_file(tmp_path):
    lines = [
        ",".join(map(str, row)) for row in make_sales_rows("a", make_weekly_units(140))
    ]
    path = tmp_path / "sales.csv"
    path.write_text("\n".join(["date,sku_id,category,units_sold", *lines]))
    return str(path)


def test_run_writes_and_prints_stock_plan(spark, sales_file, folder, capsys):
    main(["run", "--sales", sales_file, "--out", folder, "--lead-time-days", "7"])
    assert read_csv_lines(f"{folder}/stock_plan.csv")[1] == [
        "a,128.6,0.0,0.0,900.0,766.0,0.95,7"
    ]
    assert "reorder_point_units" in capsys.readouterr().out


def test_stages_run_individually(spark, sales_file, folder):
    main(["load", "--files", sales_file, "--out", folder, "--strict"])
    common_args = ["--sales", f"{folder}/sales.parquet", "--out", folder]
    main(["profile", *common_args])
    main(["backtest", *common_args])
    main(
        [
            "plan",
            *common_args,
            "--metrics",
            f"{folder}/metrics.csv",
            "--model",
            "Naive Baseline",
        ]
    )
    main(["forecast", *common_args, "--days", "1"])
    assert read_csv_lines(f"{folder}/stock_plan.csv")[1] == [
        "a,128.6,55.9,206.0,848.0,766.0,0.95,5"
    ]
    assert (
        collect_sorted(spark.read.parquet(f"{folder}/category_summary.parquet"))[0][-1]
        == 18000
    )
    assert (
        spark.read.parquet(f"{folder}/lead_time_forecast.parquet").first().prediction
        == 100
    )


def test_follow_processes_inbox_files(spark, shop, sales_file, tmp_path, capsys):
    input_files = {"sales_files": sales_file}
    input_files |= {
        name: f"{shop}/{name}.parquet" for name in ("forecast_log", "daily_sales")
    }
    for name, file in input_files.items():
        (tmp_path / name).mkdir()
        shutil.copy(file, tmp_path / name)

    def run_follow(job):
        main(["follow", job, "--inbox", str(tmp_path), "--out", str(tmp_path / job)])
        return capsys.readouterr().out

    assert "|18000" in run_follow("sales-files")
    assert "RandomForest" in run_follow("forecast-accuracy")
    with pytest.raises(SystemExit, match="reorder-alerts needs --plan"):
        run_follow("reorder-alerts")


def test_weekday_pivot_accepts_sku_option(spark, awkward_shop, folder):
    query_args = [
        "--tables",
        awkward_shop,
        "--out",
        folder,
        "--sku",
        "constant",
        "--sku",
        "absent",
    ]
    main(["query", "weekday_pivot", *query_args])
    pivot_df = spark.read.parquet(f"{folder}/weekday_pivot/result.parquet")
    assert collect_sorted(pivot_df, "constant", "absent") == [(7.0, None)] * 7
    with pytest.raises(SystemExit, match="takes no --sku"):
        main(["query", "demand_trend", *query_args])


def test_plan_supports_multiline_csv(spark, tmp_path, folder):
    sales_path = tmp_path / "sales.csv"
    metrics_path = tmp_path / "metrics.csv"
    lines = [f'2024-01-0{day},"a\nb","Toys\nand games",{day}' for day in (1, 3)]
    sales_path.write_text("\n".join(["date,sku_id,category,units_sold", *lines]))
    metrics_path.write_text('sku_id,model,MAE,RMSE,MAPE_%\n"a\nb",RandomForest,1,4,1\n')
    main(
        [
            "plan",
            "--sales",
            str(sales_path),
            "--metrics",
            str(metrics_path),
            "--out",
            folder,
            "--multiline",
        ]
    )
    written = read_plan_csv(spark, f"{folder}/stock_plan.csv", multiline=True).first()
    returned = run_planning_stage(
        str(sales_path), str(metrics_path), folder, multiline=True
    ).first()
    assert written[:3] == returned[:3] == ("a\nb", 2.0, 4.0)


def test_command_leaves_no_files_in_shared_checkpoint_dir(spark, shop, folder):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = sorted(os.listdir(checkpoint_dir))
    main(["query", "export_sales_csv", "--tables", shop])
    assert publish_daily_sales(spark, shop, folder).count() > 0
    assert sorted(os.listdir(checkpoint_dir)) == files_before
