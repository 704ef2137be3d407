"""Run one corpus query: ``python -m replenish.llm NAME --tables corpus/ --out results``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from replenish.llm import queries
from replenish.sources.folders import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(
        "replenish.llm",
        epilog="\n".join(
            f"{name:24} {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--out", required=True, help="write the result to a new folder OUT/NAME"
    )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(args.name).config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    query = queries_by_name[args.name]
    out_dir = f"{args.out}/{args.name}"
    options = {"out_dir": out_dir} if query is queries.token_store_round_trip else {}
    with temporary_tables():
        query(spark, args.tables, **options).write.parquet(f"{out_dir}/result.parquet")
    spark.read.parquet(f"{out_dir}/result.parquet").show()


if __name__ == "__main__":
    main()
