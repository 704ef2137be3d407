"""The command line: ``python -m replenish --help``."""

import argparse
import inspect
import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from replenish.config import FOREST, MODEL_ORDER, TEST_FRACTION, InventoryPolicy
from replenish.operators.panel import as_sales, sku_series
from replenish.plans import forecasting, loading, stages
from replenish.queries.catalog import get_all_queries
from replenish.scaling import cached, get_shuffle_partitions
from replenish.sources import csv_files
from replenish.sources.folders import temporary_tables, write_parquet
from replenish.streaming.accuracy import ForecastAccuracyStream
from replenish.streaming.job import StreamJob
from replenish.streaming.orders import (
    DailySalesStream,
    DemandTrendStream,
    LatestFeaturesStream,
)
from replenish.streaming.sales import SalesInboxStream, SalesUpdatesStream
from replenish.streaming.stock import ReorderAlertsStream, RunningPlanStream

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # The JVM never compiles a longer method; beyond this size Spark splits the code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_SALES_HELP = (
    "daily sales: Parquet if the path ends in .parquet, otherwise CSV with a header"
)
_STREAM_JOBS: dict[str, Callable[[SparkSession, argparse.Namespace], StreamJob]] = {
    "sales-files": lambda spark, args: SalesInboxStream(spark, args.out),
    "sales-updates": lambda spark, args: SalesUpdatesStream(spark, args.out),
    "daily-sales": lambda spark, args: DailySalesStream(spark, args.out),
    "latest-features": lambda spark, args: LatestFeaturesStream(spark, args.out),
    "forecast-accuracy": lambda spark, args: ForecastAccuracyStream(spark, args.out),
    "running-plan": lambda spark, args: RunningPlanStream(spark, args.out),
    "demand-trend": lambda spark, args: DemandTrendStream(
        spark, args.out, spark.read.parquet(_get_required_option(args, "catalog"))
    ),
    "reorder-alerts": lambda spark, args: ReorderAlertsStream(
        spark,
        args.out,
        csv_files.read_plan_csv(spark, _get_required_option(args, "plan")),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(_format_query_list(), end="")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("replenish").setLevel(logging.INFO)
    settings = _SESSION_DEFAULTS | dict(setting.split("=", 1) for setting in args.conf)
    builder = SparkSession.builder.appName("replenish").config(map=settings)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    spark.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    with temporary_tables():
        args.command(spark, args).show(args.show, truncate=False)


def _format_query_list() -> str:
    lines = []
    for module, queries in itertools.groupby(
        get_all_queries().values(), inspect.getmodule
    ):
        lines += [
            module.__doc__,
            *(f"  {q.__name__:32} {q.__doc__}" for q in queries),
            "",
        ]
    return "\n".join(lines)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """profile demand, backtest the forecasters and plan stock"""
    settings = stages.RunSettings(
        planning_model=args.model,
        test_fraction=args.test_fraction,
        policy=_build_policy(args),
    )
    return stages.run_pipeline(
        _read_raw_sales(spark, args), args.out, settings
    ).plan.orderBy("sku_id")


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write the trend, weekday and category tables"""
    with cached(sku_series(_read_raw_sales(spark, args))) as sales:
        return stages.run_profile_stage(sales, args.out).categories.orderBy("category")


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """score the forecasters on each SKU's latest days and write the metrics file"""
    settings = stages.RunSettings(test_fraction=args.test_fraction)
    metrics = stages.run_backtest_stage(
        sku_series(_read_raw_sales(spark, args)), args.out, settings
    )
    return metrics.orderBy("sku_id", "model")


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write the stock plan from sales and a metrics file"""
    metrics = (
        spark.read.parquet(args.metrics) if _is_parquet(args.metrics) else args.metrics
    )
    sales = sku_series(_read_raw_sales(spark, args))
    terms = _build_policy(args), args.model, args.multiline
    return stages.run_planning_stage(sales, metrics, args.out, *terms).orderBy("sku_id")


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """forecast the days after each SKU's history with a forest of its own"""
    sales = sku_series(_read_raw_sales(spark, args))
    if not args.saved_forests:
        forecasting.train_forests(sales, args.out)
    return forecasting.forecast_lead_time(sales, args.out, args.days).orderBy(
        "sku_id", "date"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load sellers' CSV files into one table, setting bad lines aside"""
    return loading.load_seller_files(
        csv_files.read_lines(spark, args.files), args.out, args.strict
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """keep a stored table current from the files that land in an inbox"""
    job = _STREAM_JOBS[args.job](spark, args)
    job.start(*job.streams_from(args.inbox), every=args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named query on a folder of the shop's tables"""
    query = get_all_queries()[args.name]
    accepted = inspect.signature(query).parameters
    if args.sku and "skus" not in accepted:
        raise SystemExit(f"{args.name} takes no --sku")
    options = {"skus": args.sku} if args.sku else {}
    if not args.out:
        return query(spark, args.tables, **options)
    folder = f"{args.out}/{args.name}"
    options |= {"out_dir": folder} if "out_dir" in accepted else {}
    return write_parquet(
        query(spark, args.tables, **options), f"{folder}/result.parquet"
    )


def _get_required_option(args: argparse.Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"{args.job} needs --{option}")
    return getattr(args, option)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_raw_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if _is_parquet(args.sales):
        return as_sales(spark.read.parquet(args.sales))
    return csv_files.read_sales_csv(spark, args.sales, multiline=args.multiline)


def _build_policy(args: argparse.Namespace) -> InventoryPolicy:
    return InventoryPolicy(
        *(getattr(args, term.name) for term in fields(InventoryPolicy))
    )


def _build_parser() -> argparse.ArgumentParser:
    session, job, holdout, policy = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    session.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    job.add_argument("--sales", required=True, help=_SALES_HELP)
    job.add_argument(
        "--multiline", action="store_true", help="CSV values may hold line breaks"
    )
    job.add_argument("--out", required=True, help="the output folder")
    holdout.add_argument("--test-fraction", type=float, default=TEST_FRACTION)
    policy.add_argument(
        "--model", choices=MODEL_ORDER, default=FOREST, help="whose error to use"
    )
    for term in fields(InventoryPolicy):
        option = f"--{term.name.replace('_', '-')}"
        policy.add_argument(
            option, type=term.type, default=term.default, help="(%(default)s)"
        )

    parser = argparse.ArgumentParser(
        "replenish", description="Forecast demand and plan stock."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=command.__doc__, parents=[*shared, session]
        )
        added.set_defaults(command=command)
        return added

    add(_run, job, holdout, policy)
    add(_profile, job)
    add(_backtest, job, holdout)
    add(_plan, job, policy).add_argument(
        "--metrics", required=True, help="CSV or .parquet"
    )
    forecast = add(_forecast, job)
    forecast.add_argument("--days", type=int, default=InventoryPolicy.lead_time_days)
    forecast.add_argument(
        "--saved-forests", action="store_true", help="reuse those in --out"
    )
    load = add(_load)
    load.add_argument("--files", required=True, help="a folder or pattern of CSV files")
    load.add_argument("--out", required=True, help="the output folder")
    load.add_argument("--strict", action="store_true", help="fail on a malformed date")
    follow = add(_follow)
    follow.add_argument("job", choices=_STREAM_JOBS)
    follow.add_argument(
        "--inbox", required=True, help="a folder with one subfolder per table"
    )
    follow.add_argument("--out", required=True, help="the job's own folder")
    follow.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    follow.add_argument(
        "--catalog", help="the SKU catalogue as Parquet, for demand-trend"
    )
    follow.add_argument("--plan", help="the stock plan CSV, for reorder-alerts")
    query = add(_query)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--sku", action="append", help="for weekday_pivot; may be repeated"
    )
    query.add_argument(
        "--out", help="write the result and any other output to OUT/NAME"
    )
    commands.add_parser("list", help="list the named queries").set_defaults(
        command=None
    )
    return parser
