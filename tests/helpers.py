"""Helpers for building test DataFrames and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replenish import schemas

MONDAY = datetime.date(2024, 1, 1)


def day(offset, start=MONDAY):
    return start + datetime.timedelta(days=offset)


def make_sales_rows(sku_id, units, start=MONDAY, category="Toys"):
    """Build sales rows for consecutive days."""
    return [
        (day(i, start), sku_id, category, units_sold)
        for i, units_sold in enumerate(units)
    ]


def make_weekly_units(n_days, weekday_units=100, weekend_units=200):
    """Build daily units starting on a Monday, with fixed weekday and weekend values."""
    return [weekend_units if i % 7 >= 5 else weekday_units for i in range(n_days)]


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema="daily_sales"):
    """Create a DataFrame from ``rows``; ``schema`` is a ``TABLE_SCHEMAS`` key or a DDL string."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), schemas.TABLE_SCHEMAS.get(schema, schema)
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def is_close(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(is_close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert that ``df`` has the expected rows in any order, with floats within ``tolerance``."""
    actual, expected = collect_sorted(df), sort_rows(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not is_close(a, e, tolerance)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in [*schemas.TABLE_SCHEMAS, "lineitem", "part"]:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_csv_lines(path):
    """Return the header and data lines of a CSV output folder, reading part files in name order."""
    parts = [
        p.read_text(encoding="utf-8").splitlines()
        for p in sorted(Path(path).glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return header, [line for lines in parts for line in lines[1:]]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
