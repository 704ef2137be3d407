"""Batch and streaming readers for the shop's Parquet tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from replenish.schemas import TABLE_SCHEMAS

BATCH_BYTES = 8 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, inbox: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream table ``name`` from the Parquet files in ``inbox`` and its subdirectories."""
    return (
        get_file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(inbox)
    )


def get_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Return a file stream reader limited to ``batch_bytes`` per micro-batch, if set.

    ``maxFileAge`` is raised because Spark by default skips files more than a week older than the
    newest one, which can exclude files that were moved into the directory.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
