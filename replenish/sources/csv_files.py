"""CSV readers and writers for sales, metrics and stock plans, plus line-based text readers.

Each output is a directory of part files, each with its own header. Rows are globally sorted when
the part files are read in name order, so no single task has to write the whole table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from replenish import schemas
from replenish.functions.accuracy import model_rank
from replenish.scaling import can_broadcast
from replenish.sources.folders import materialize, get_overwrite_writer
from replenish.sources.tables import BATCH_BYTES, get_file_stream_reader

# Maps error metric columns to their CSV header names.
METRICS_HEADER = {"mae": "MAE", "rmse": "RMSE", "mape_pct": "MAPE_%"}

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def write_sales_csv(sales: DataFrame, path: str) -> None:
    """Write daily sales sorted by SKU and date, overwriting existing output."""
    _write(sales, path, schemas.SALES_SCHEMA, schemas.SKU_DAY_KEY, {})


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Write metrics sorted by SKU and model: naive, forest, boosting, then others by name."""
    order = ["sku_id", model_rank(F.col("model")).asc_nulls_last(), "model"]
    _write(metrics, path, schemas.METRICS_SCHEMA, order, METRICS_HEADER)


def write_plan_csv(plan: DataFrame, path: str) -> None:
    """Write a stock plan sorted by SKU, overwriting existing output."""
    _write(plan, path, schemas.PLAN_SCHEMA, ["sku_id"], {})


def read_sales_csv(
    spark: SparkSession, path: str, row_numbers: bool = False, multiline: bool = False
) -> DataFrame:
    """Read daily sales from CSV files with identical headers, resolving columns by name.

    A malformed value fails the job; use ``operators.seller_files`` for potentially corrupt files.
    ``row_numbers`` adds ``row_no``, a global row number across the files in name order.
    ``multiline`` allows line breaks in quoted values, but limits parallelism to one task per file.
    """
    return _read_csv(spark, path, schemas.SALES_SCHEMA, {}, row_numbers, multiline)


def read_metrics_csv(
    spark: SparkSession, path: str, row_numbers: bool = False, multiline: bool = False
) -> DataFrame:
    """Read metrics from CSV. See ``read_sales_csv`` for options and error handling."""
    return _read_csv(
        spark, path, schemas.METRICS_SCHEMA, METRICS_HEADER, row_numbers, multiline
    )


def read_plan_csv(
    spark: SparkSession, path: str, row_numbers: bool = False, multiline: bool = False
) -> DataFrame:
    """Read a stock plan from CSV. See ``read_sales_csv`` for options and error handling."""
    return _read_csv(spark, path, schemas.PLAN_SCHEMA, {}, row_numbers, multiline)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name`` (the full path), ``line_no`` and ``line_text``."""
    return add_line_numbers(_with_file_metadata(spark.read.text(path)))


def stream_text(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream text files from ``input_dir``; apply ``add_line_numbers`` to each micro-batch."""
    return _with_file_metadata(
        get_file_stream_reader(spark, batch_bytes).text(input_dir)
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Convert a ``stream_text`` batch to the ``read_lines`` schema, stripping any leading BOM."""
    without_bom = F.regexp_replace("value", "\\A\ufeff", "")
    return _add_row_numbers(df, restart_by=["_file"]).select(
        F.col("_file").alias("file_name"),
        F.col("row_no").alias("line_no"),
        F.when(F.col("row_no") == 1, without_bom)
        .otherwise(F.col("value"))
        .alias("line_text"),
    )


def _write(
    df: DataFrame,
    path: str,
    schema: str,
    order: Sequence[Column | str],
    header_map: Mapping[str, str],
) -> None:
    sorted_df = (
        df.select(StructType.fromDDL(schema).names)
        .orderBy(*order)
        .withColumnsRenamed(header_map)
    )
    get_overwrite_writer(sorted_df, path).options(**_CSV_OPTIONS).csv(path)


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header_map: Mapping[str, str],
    row_numbers: bool,
    multiline: bool,
) -> DataFrame:
    # An explicit schema is applied by position, so read columns as strings and cast them by name.
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, enforceSchema=False, multiLine=multiline, mode="FAILFAST"
    )
    typed_cols = [
        _cast_field(raw_df[f"`{header_map.get(field.name, field.name)}`"], field)
        for field in StructType.fromDDL(schema)
    ]
    if not row_numbers:
        return raw_df.select(typed_cols)
    typed_df = _with_file_metadata(raw_df).select(*typed_cols, "_file", "_block")
    return _add_row_numbers(typed_df, restart_by=[]).drop("_file")


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    if isinstance(field.dataType, IntegralType):
        # Tools that store nullable integers as floats write values such as 12.0.
        text = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
            text
        )
    cast_error = F.raise_error(F.concat(F.lit(f"malformed {field.name}: "), text))
    value = F.coalesce(
        text.try_cast(field.dataType), F.when(text.isNotNull(), cast_error)
    )
    return value.alias(field.name)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _block"
    )


def _add_row_numbers(df: DataFrame, restart_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``: the position within a file block plus the row count of preceding blocks.

    The window runs only over per-block row counts. The input is materialized first, because the
    IDs that order rows within a block depend on how Spark assigns files to tasks.
    """
    indexed = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()), "numbered-rows"
    )
    block_stats = indexed.groupBy("_file", "_block").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*restart_by).orderBy("_file", "_block")
    )
    offsets = block_stats.select(
        "_file", "_block", (running_count - F.col("last_id")).alias("_shift")
    )
    offsets = F.broadcast(offsets) if can_broadcast(block_stats) else offsets
    return (
        indexed.join(offsets, ["_file", "_block"])
        .select((F.col("_id") + F.col("_shift")).alias("row_no"), *df.columns)
        .drop("_block")
    )
